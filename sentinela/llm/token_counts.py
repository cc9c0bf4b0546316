"""Token counts for the sections of documents.

Tokens can reach across the border of two sections, so encoding sections one by one gives other tokens than
encoding the document.  Here each whole document is encoded once, its tokens are mapped to places in the text,
and tokens and sections, both in text order, are joined by place.  A token across a border belongs to the
section that holds most of its bytes, the earlier one if equal; so the counts of a document add up to its tokens.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from sentinela.llm.bpe import chunks, load, read_vocabulary

#: Begin and end of sections in code points; in order, without overlap.
Sections = Callable[[str], list[tuple[int, int]]]


def lines(text: str) -> list[tuple[int, int]]:
    """Every line with its line feed."""
    return [m.span() for m in re.finditer(r"[^\n]*\n|[^\n]+", text)]


def attribute(text: str, token_bytes: np.ndarray, sections: list[tuple[int, int]]) -> tuple[np.ndarray, int]:
    """Tokens of each section, and those that touch none."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    place = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))  # of each character in the bytes
    begins, ends = place[np.array(sections, int).reshape(-1, 2)].T
    last = np.cumsum(token_bytes)
    first = last - token_bytes
    low = np.searchsorted(ends, first, side="right")  # first section that ends behind the token's begin
    high = np.searchsorted(begins, last, side="left")  # first section that begins behind its end
    counts = np.bincount(low[high - low == 1], minlength=len(begins))
    for i in np.flatnonzero(high - low > 1):
        held = np.minimum(ends[low[i]:high[i]], last[i]) - np.maximum(begins[low[i]:high[i]], first[i])
        counts[low[i] + held.argmax()] += 1
    return counts, int((high <= low).sum())


def count(docs: DataFrame, sections: Sections = lines, id_col: str = "doc_id", text_col: str = "text",
          vocabulary: str | None = None) -> DataFrame:
    """(id, section, start, end, n_tokens): one row per section of a document, numbered from 0.

    Tokens in no section are counted in a row with a null section, which every document without sections has
    too; so null and empty texts give one such row with 0 tokens.  Repeated rows are counted each by itself.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))  # one file of a fixed size
    schema = T.StructType([docs.schema[id_col], *(T.StructField(c, T.LongType()) for c in ("section", "start", "end", "n_tokens"))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(spec.value)
        sizes = np.array([len(b) for b in bpe.bytes_of])
        for batch in batches:
            for rows, texts in chunks(batch, text_col):
                out = []
                for i, (text, ids) in enumerate(zip(texts, bpe.encode(texts))):
                    parts = sections(text)
                    counts, rest = attribute(text, sizes[ids], parts)
                    out += [(i, n, *part, c) for n, (part, c) in enumerate(zip(parts, counts.tolist()))]
                    if rest or not parts:
                        out.append((i, None, None, None, rest))
                of, *columns = zip(*out)
                yield pa.RecordBatch.from_arrays([rows.column(id_col).take(pa.array(of)), *(pa.array(c, pa.int64()) for c in columns)],
                                                 names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(run, schema)
