"""Byte-level BPE encoding and decoding of whole text columns.

A word is encoded by guessing first and merging only where the guess is wrong:

1. *Speculate*: a greedy longest match over the vocabulary proposes tokens for every new word.
2. *Verify*: a sequence is the BPE encoding exactly if every adjacent pair of its tokens is compatible, that
   is, if no merge across their border comes before the merges that build the two tokens.  All pairs of a
   batch are tested together with array operations.
3. *Merge*: only words with an incompatible pair go through the merge rules, many words side by side.

Decoding looks up the bytes of every id and joins them.  Words already encoded are remembered per worker, up
to a fixed number, so the cost of common words is one look-up.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: How byte-level BPE splits a text into words before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same for texts of ASCII characters only, which are found faster so.
ASCII_WORD_PATTERN = (r"'(?:[stmd]|re|ve|ll)| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+"
                      r"|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")
#: Words remembered per worker process, and characters worked on at a time; they bound memory, not results.
REMEMBERED_WORDS = 200_000
CHUNK_CHARS = 1_000_000
#: Bytes from which a word's merges are kept in a heap.
LONG_WORD = 100
NEVER = np.iinfo(np.int64).max


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """Encoder and decoder for a byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        model, before = spec["model"], spec["pre_tokenizer"] or {}
        if model["type"] != "BPE" or before.get("type") != "ByteLevel" or spec["normalizer"] or before["add_prefix_space"]:
            raise ValueError("only byte-level BPE without normalizer and prefix space is supported")
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("added tokens that strip or need whole words are not supported")
        byte = _byte_characters()
        vocab = {bytes(byte[c] for c in t): i for t, i in model["vocab"].items() if t not in added}
        self.added = added
        self.added_pattern = regex.compile("|".join(map(regex.escape, sorted(added, key=len, reverse=True)))) if added else None
        self.any_words, self.ascii_words = regex.compile(WORD_PATTERN).findall, re.compile(ASCII_WORD_PATTERN).findall
        size = max([*vocab.values(), *added.values()]) + 1
        self.bytes_of = [b""] * size
        for t, i in [*vocab.items(), *((t.encode(), i) for t, i in added.items())]:
            self.bytes_of[i] = t
        self.base = [vocab[bytes([b])] for b in range(256)]

        # The merge that makes each token: its place in the merge order and its two parts.
        self.rank, self.left, self.right = np.full(size, -1), np.arange(size), np.arange(size)
        #: Pair of tokens -> merge order and token made, in one number (order * size + token).
        self.due: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = (bytes(byte[c] for c in t) for t in (pair.split(" ") if isinstance(pair, str) else pair))
            a, b, made = vocab[a], vocab[b], vocab[a + b]
            self.due[a, b] = rank * size + made
            if self.rank[made] < 0:
                self.rank[made], self.left[made], self.right[made] = rank, a, b
        keys = np.array([a * size + b for a, b in self.due])
        order = np.argsort(keys)
        self.size, self.pair_keys = size, keys[order]
        merges = np.array([*self.due.values()])
        self.pair_ranks = merges[order] // size
        self.made = np.zeros(len(model["merges"]), int)  # the token that each merge makes
        self.made[merges // size] = merges % size

        # Greedy matching uses only tokens whose own bytes are encoded as that token.
        made = np.flatnonzero(self.rank >= 0)
        whole = made[self.compatible(self.left[made], self.right[made], until=self.rank[made])]
        usable = {*self.base, *whole.tolist()}
        self.match = {t: i for t, i in vocab.items() if i in usable}
        self.starts = {t[:k] for t in self.match for k in range(1, len(t) + 1)}
        #: Words with their ids as 32-bit numbers in a row.
        self.known: dict[str, bytes] = self.added_ids()
        self.older: dict[str, bytes] = {}

    def added_ids(self) -> dict[str, bytes]:
        return {t: np.int32(i).tobytes() for t, i in self.added.items()}

    def merge_order(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Place in the merge order of each pair of tokens, NEVER if they don't merge."""
        keys = a * self.size + b
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """For each pair of neighbouring tokens, whether BPE leaves their border unmerged (before merge ``until``).

        Goes back in time: undoes the later of the two tokens' merges again and again and checks at each step
        that merging across the border would have come after the merge that was undone.
        """
        a, b = a.copy(), b.copy()
        ends_a = np.full(len(a), NEVER) if until is None else until.copy()
        ends_b = ends_a.copy() if until is None else until - 1
        good, open_ = np.ones(len(a), bool), np.arange(len(a))
        while len(open_):
            x, y = a[open_], b[open_]
            merge = self.merge_order(x, y)
            # Equal merges run from left to right, so a tie goes to the pair further left.
            crossed = (merge < ends_a[open_]) & (merge <= ends_b[open_]) & (merge < NEVER)
            good[open_[crossed]] = False
            rx, ry = self.rank[x], self.rank[y]
            undo_a = rx > ry
            i, j = open_[undo_a], open_[~undo_a]
            ends_a[i], a[i] = rx[undo_a], self.right[x[undo_a]]
            ends_b[j], b[j] = ry[~undo_a], self.left[y[~undo_a]]
            open_ = open_[~crossed & (np.maximum(rx, ry) >= 0)]
        return good

    def propose(self, word: bytes) -> list[int]:
        """Greedy longest match."""
        out, at, end = [], 0, len(word)
        match, starts = self.match, self.starts
        while at < end:
            stop = at + 1
            best, best_stop = self.base[word[at]], stop
            while stop < end:
                stop += 1
                piece = word[at:stop]
                if piece not in starts:
                    break
                if piece in match:
                    best, best_stop = match[piece], stop
            out.append(best)
            at = best_stop
        return out

    def merge(self, words: list[bytes]) -> list[np.ndarray]:
        """The merge rules in order, each from left to right: every round makes the next merge of each word."""
        out = [np.array(self.merge_long(w)) if len(w) > LONG_WORD else None for w in words]
        short = [k for k, ids in enumerate(out) if ids is None]
        ids = np.array(self.base)[np.frombuffer(b"".join(words[k] for k in short), np.uint8)]
        of = np.repeat(short, [len(words[k]) for k in short]).astype(int)

        def due_at(i: np.ndarray) -> np.ndarray:
            after = np.minimum(i + 1, len(ids) - 1)
            return np.where((of[i] == of[after]) & (i < after), self.merge_order(ids[i], ids[after]), NEVER)

        due = due_at(np.arange(len(ids)))
        while len(ids):
            starts = np.flatnonzero(np.diff(of, prepend=-1))
            next_ = np.repeat(np.minimum.reduceat(due, starts), np.diff(starts, append=len(of)))
            ready = next_ == NEVER
            if ready.any():
                ends = np.flatnonzero(np.diff(of[ready], append=-1)) + 1
                for k, part in zip(of[ready][ends - 1].tolist(), np.split(ids[ready], ends[:-1])):
                    out[k] = part
                ids, of, due, next_ = ids[~ready], of[~ready], due[~ready], next_[~ready]
            at = np.flatnonzero(due == next_)
            at = at[np.diff(of[at], prepend=-1) != 0]  # the first place in each word
            ids[at] = self.made[due[at]]
            ids, of, due = (np.delete(x, at + 1) for x in (ids, of, due))
            at -= np.arange(len(at))
            due[at] = due_at(at)
            before = at[at > 0] - 1
            due[before] = due_at(before)
        return out

    def merge_long(self, word: bytes) -> list[int]:
        """The same for one word with a heap of the merges due, so that time grows little faster than the word's length."""
        ids, due, size = [self.base[b] for b in word], self.due, self.size
        end = len(ids)
        after, before = [*range(1, end + 1)], [*range(-1, end - 1)]
        heap = [(due[p], i, *p) for i, p in enumerate(zip(ids, ids[1:])) if p in due]
        heapq.heapify(heap)
        while heap:
            merge, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j == end or ids[j] != b:
                continue  # one of the two has been merged since
            ids[i], ids[j], after[i] = merge % size, -1, after[j]
            if after[i] < end:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < end and (pair := (ids[k], ids[after[k]])) in due:
                    heapq.heappush(heap, (due[pair], k, *pair))
        return [t for t in ids if t >= 0]

    def learn(self, words: Iterable[str]) -> None:
        """Encode words not seen before and remember them."""
        words = list(words)
        raw = [w.encode("utf-8", "replace") for w in words]
        found = [self.propose(w) for w in raw]
        flat = np.fromiter(chain.from_iterable(found), np.int64)
        ends = np.cumsum([len(f) for f in found], dtype=int)
        inner = np.ones(max(len(flat) - 1, 0), bool)
        inner[ends[:-1] - 1] = False
        at = np.flatnonzero(inner)
        bad = at[~self.compatible(flat[at], flat[at + 1])]
        data, stops = flat.astype(np.int32).tobytes(), (4 * ends).tolist()
        self.known.update(zip(words, (data[a:b] for a, b in zip([0, *stops], stops))))
        wrong = np.unique(np.searchsorted(ends, bad, side="right")).tolist()
        merged = self.merge([raw[k] for k in wrong])
        self.known.update((words[k], ids.astype(np.int32).tobytes()) for k, ids in zip(wrong, merged))

    def words(self, text: str) -> list[str]:
        return (self.ascii_words if text.isascii() else self.any_words)(text)

    def split(self, text: str) -> list[str]:
        """The words of a text; added tokens stand alone."""
        if not self.added_pattern or not self.added_pattern.search(text):
            return self.words(text)
        out, at = [], 0
        for m in self.added_pattern.finditer(text):
            out += [*self.words(text[at:m.start()]), m[0]]
            at = m.end()
        return out + self.words(text[at:])

    def encode_words(self, texts: list[str]) -> list[list[str]]:
        """Words of each text; afterwards ``known`` has the ids of all of them."""
        split = [self.split(t) for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.older = self.added_ids(), self.known
        new = set(chain.from_iterable(split)).difference(self.known)
        again = new.intersection(self.older)
        self.known.update((w, self.older[w]) for w in again)
        self.learn(new - again)
        return split

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in self.encode_words(texts)]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load(spec: str) -> ByteBpe:
    """The encoder for a vocabulary file's content, built once per process."""
    return ByteBpe(spec)


def read_vocabulary(path: str | None = None) -> str:
    """Content of a vocabulary file; by default the 50k byte-level one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def chunks(batch: pa.RecordBatch, text_col: str) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of a batch with about ``CHUNK_CHARS`` of text each (one row at least), and their texts (null: empty)."""
    texts, start, size = [], 0, 0
    for i, text in enumerate(batch.column(text_col)):
        text = text.as_py() or ""
        texts.append(text)
        size += len(text)
        if size >= CHUNK_CHARS or i == batch.num_rows - 1:
            yield batch.slice(start, i + 1 - start), texts
            texts, start, size = [], i + 1, 0


def encode(docs: DataFrame, text_col: str = "text", ids_col: str = "token_ids", decoded_col: str | None = None,
           vocabulary: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """Add the token ids of a text column, and on request the text decoded from them.

    A null text counts as empty and gives no tokens.  ``keep`` names the columns to carry over (all by
    default); columns named like a new one are replaced.  Rows are independent, so repeated rows and ties need
    no rule, and no data moves between tasks.  ``vocabulary`` is the path of a byte-level BPE file that the
    driver can read.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))  # one file of a fixed size
    new = [ids_col, *([decoded_col] if decoded_col else [])]
    keep = [c for c in (docs.columns if keep is None else keep) if c not in new]
    types = {ids_col: T.ArrayType(T.IntegerType()), decoded_col: T.StringType()}
    schema = T.StructType([*(docs.schema[c] for c in keep), *(T.StructField(c, types[c]) for c in new)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(spec.value)
        for batch in batches:
            for rows, texts in chunks(batch, text_col):
                ids = bpe.encode(texts)
                ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                out = [rows.column(c) for c in keep]
                out.append(pa.ListArray.from_arrays(ends, np.concatenate(ids)))
                if decoded_col:
                    out.append(pa.array([bpe.decode(x) for x in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(out, names=[*keep, *new])

    return docs.select(*dict.fromkeys([*keep, text_col])).mapInArrow(run, schema)


def decode(tokens: DataFrame, ids_col: str = "token_ids", text_col: str = "text",
           vocabulary: str | None = None) -> DataFrame:
    """Add the text that a column of token ids stands for; null ids give a null text, an unknown id fails."""
    spec = tokens.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    keep = [c for c in tokens.columns if c != text_col]
    schema = T.StructType([*(tokens.schema[c] for c in keep), T.StructField(text_col, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(spec.value)
        for rows in batches:
            texts = [None if x.as_py() is None else bpe.decode(np.array(x.as_py(), int)) for x in rows.column(ids_col)]
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in keep), pa.array(texts, pa.string())],
                                             names=[*keep, text_col])

    return tokens.mapInArrow(run, schema)
