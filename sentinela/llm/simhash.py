"""Near-duplicate documents by SimHash fingerprints, found with a Golay code.

A fingerprint has 64 bits; documents are linked if theirs differ in few of them.  Fingerprints are cut into three
segments.  If two differ in at most three bits, some two segments differ in at most one bit each (otherwise the
differences would add up to more), so it is enough to find pairs that are that close in two segments:

1. A binary Golay code assigns every segment to its nearest codeword, at most three bits away.  One changed bit can
   move a segment to another codeword, but only to one of a few; a segment's keys are the codewords that it reaches.
2. For every two segments, a fingerprint is filed under (keys of one, codeword of the other) and the reverse.  Of two
   close fingerprints, one then meets the other in at least one bucket.
3. The members of a bucket are compared bit by bit, and links are grouped by union-find.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.llm.bpe import chunks
from sentinela.llm.columns import join_evenly
from sentinela.llm.components import connected
from sentinela.llm.shingles import LOWER
from sentinela.operators.skew import PARTS, split_keys
from sentinela.sources.tables import new_run_dir, write_snapshot

#: First bit and number of bits of each segment; the code's words have 23 bits, the missing ones count as 0.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Members of a bucket that are compared in one go.
BLOCK = 4096
#: Hashes whose bits are unpacked at a time.
HASHES = 1 << 16

GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the binary Golay code


def _remainders() -> np.ndarray:
    """Remainder of x^i divided by the generator, for each of the 23 places."""
    out, x = [], 1
    for _ in range(23):
        out.append(x)
        x = x << 1 ^ (GENERATOR if x >> 10 & 1 else 0)
    return np.array(out)


def _errors() -> np.ndarray:
    """The at most three bits to change, for each of the 2,048 remainders."""
    at, table = _remainders(), np.zeros(2048, np.int64)
    for n in (1, 2, 3):
        for places in combinations(range(23), n):
            table[np.bitwise_xor.reduce(at[list(places)])] = sum(1 << p for p in places)
    return table


REMAINDERS, ERRORS = _remainders(), _errors()


def codeword(words: np.ndarray) -> np.ndarray:
    """Number (12 bits) of the codeword nearest to each 23-bit word."""
    remainder = np.zeros_like(words)
    for place, r in enumerate(REMAINDERS.tolist()):
        remainder ^= (words >> place & 1) * r
    return (words ^ ERRORS[remainder]) >> 11


def bucket_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every bucket of every fingerprint: (position of the fingerprint, bucket)."""
    own, reached = [], []
    for begin, bits in SEGMENTS:
        word = (prints >> np.uint64(begin) & np.uint64((1 << bits) - 1)).astype(np.int64)
        own.append(codeword(word))
        near = np.sort(np.column_stack([own[-1], *(codeword(word ^ 1 << place) for place in range(bits))]), axis=1)
        row, column = np.nonzero(np.diff(near, axis=1, prepend=-1))
        reached.append((row, near[row, column]))
    rows, keys = [], []
    for number, (i, j) in enumerate(combinations(range(len(SEGMENTS)), 2)):
        for (row, key), other, swap in ((reached[i], own[j], False), (reached[j], own[i], True)):
            first, second = (other[row], key) if swap else (key, other[row])
            rows.append(row)
            keys.append(number << 24 | first << 12 | second)
    both = np.unique(np.concatenate(rows) << 26 | np.concatenate(keys))
    return both >> 26, both & (1 << 26) - 1


def fingerprints(texts: list[str], size: int) -> np.ndarray:
    """SimHash of each text: a bit is set if it is set in more than half of the hashes of its word shingles."""
    hashes: list[int] = []
    ends = []
    for text in texts:
        words = text.encode("utf-8", "replace").translate(LOWER).split()
        joined = b" ".join(words)
        stops = np.cumsum([len(w) + 1 for w in words]) - 1 if words else np.array([], int)
        starts = np.concatenate([[0], stops[:-1] + 1]).tolist() if words else []
        n = min(size, max(len(words), 1))
        hashes += [xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, stops[n - 1:].tolist())]
        ends.append(len(hashes))
    counts = np.diff(ends, prepend=0)
    of, set_, values = np.repeat(np.arange(len(texts)), counts), np.zeros((len(texts), 64), np.int64), np.array(hashes, np.uint64)
    for begin in range(0, len(values), HASHES):
        block = of[begin:begin + HASHES]
        first = np.flatnonzero(np.diff(block, prepend=-1))
        bits = np.unpackbits(values[begin:begin + HASHES].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_[block[first]] += np.add.reduceat(bits, first, axis=0, dtype=np.int64)
    return np.packbits(2 * set_ > counts[:, None], axis=1, bitorder="little").view("<u8").ravel()


def close_links(groups: np.ndarray, prints: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Links between fingerprints of the same group that differ in at most ``bits`` bits, enough to connect them.

    ``groups`` is sorted.  Every two members are compared, but pairs already connected give no further link.
    """
    root, links = np.arange(len(prints)), []
    at, step = np.arange(len(prints)), 1
    while len(at := at[at < len(prints) - step]) and len(at := at[groups[at] == groups[at + step]]):
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= bits]
        while len(near := near[root[near] != root[near + step]]):
            # Every root takes the smallest root that it meets; the rest is done in the next turn.
            low, high = np.minimum(root[near], root[near + step]), np.maximum(root[near], root[near + step])
            high, first = np.unique(high, return_index=True)
            links += zip(prints[near[first]].tolist(), prints[near[first] + step].tolist())
            root[high] = low[first]
            while not np.array_equal(root, up := root[root]):
                root = up
        step += 1
    return links


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows sorted by (bucket, x, y) as arrays of group numbers and fingerprints; no group is cut in two."""
    columns = ("bucket", "x", "y", "fingerprint")
    kept = None
    for batch in batches:
        rows = np.column_stack([batch.column(c).to_numpy().astype(np.int64) for c in columns])
        rows = rows if kept is None else np.concatenate([kept, rows])
        new = np.flatnonzero((rows[1:, :3] != rows[:-1, :3]).any(axis=1)) + 1
        done = new[-1] if len(new) else 0  # the last group may go on in the next batch
        if done:
            yield np.searchsorted(new, np.arange(done), side="right"), rows[:done, 3]
        kept = rows[done:]
    if kept is not None and len(kept):
        yield np.zeros(len(kept), np.int64), kept[:, 3]


def link(prints: DataFrame, bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints which differ in at most ``bits`` (up to 3) bits."""
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("fingerprint").to_numpy()
            row, bucket = bucket_keys(own.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(bucket.astype(np.int32)), pa.array(own[row])], names=["bucket", "fingerprint"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, own in whole_groups(batches):
            links = close_links(group, own.view(np.uint64), bits)
            sides = np.array(links, np.uint64).reshape(-1, 2).T.copy().view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(side) for side in sides], names=["a", "b"])

    members = prints.select("fingerprint").mapInArrow(file, "bucket int, fingerprint long")
    # A bucket of more than BLOCK members is cut into parts, and every two parts meet in a group of their own.
    crowded = split_keys(members, ["bucket"], BLOCK)
    parts = F.coalesce(PARTS, F.lit(1).cast("long"))
    dealt = (members.join(F.broadcast(crowded), "bucket", "left")
             .select("bucket", "fingerprint", F.pmod(F.xxhash64("fingerprint"), parts).alias("mine"),
                     F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("other"))
             .select("bucket", F.least("mine", "other").alias("x"), F.greatest("mine", "other").alias("y"), "fingerprint"))
    return dealt.repartition("bucket", "x", "y").sortWithinPartitions("bucket", "x", "y").mapInArrow(compare, "a long, b long")


def group(docs: DataFrame, size: int = 3, bits: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint, component_id) for every document; ``component_id`` is the smallest id reachable over links.

    Documents are linked if their fingerprints differ in at most ``bits`` bits, up to 3.  A text of fewer than ``size``
    words is one shingle; null and empty texts have fingerprint 0 and are linked like any other.  Repeated rows
    and ids each give a row.  Rows without an id take part and belong to the component of their text.
    """
    spark = docs.sparkSession

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in chunks(batch, "text"):
                yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(fingerprints(texts, size).view(np.int64))],
                                                 names=["id", "fingerprint"])

    plain = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = write_snapshot(plain.mapInArrow(sign, "id long, fingerprint long"), new_run_dir(spark, "fingerprints"))
    classes = write_snapshot(signed.groupBy("fingerprint").agg(F.min("id").alias("first")), new_run_dir(spark, "classes"))
    reached = connected(link(classes, bits)).withColumnRenamed("node", "fingerprint")
    placed = classes.join(reached, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    # One component may hold a third of all fingerprints, and one fingerprint a third of all documents.
    of_class = join_evenly(placed.select("fingerprint", "component"), smallest, ["component"]).select("fingerprint", "component_id")
    return join_evenly(signed, of_class, ["fingerprint"]).select("id", "fingerprint", "component_id")
