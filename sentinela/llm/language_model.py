"""Language-model scores from a log-frequency Bloom filter.

The model holds the exact count of every word and a Bloom filter of every pair of neighbouring words, with the pairs'
counts on a logarithmic scale: a pair of level L is entered once for every level up to L, and its count is read back
by asking for level 1, 2, 3 and so on until a level is missing.

Both are kept in pieces, one per range of hashes, and the number of pieces grows with the training texts, so a piece
always fits a task.  No piece needs to know the others:

1. Training sends every task's distinct words and pairs, with their counts, to their pieces.
2. Scoring does the same with the distinct words and pairs of each shard of texts, a few bytes for each.  A piece
   answers with a count or level for each, in the order asked, and the shard then scores its texts.

A pair's probability is mixed with that of the word alone, so unseen pairs keep a share.  After any word, the
probabilities of all words add up to one, but for the filter's false hits.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.llm.bpe import chunks
from sentinela.llm.phrases import narrow, size_of, widen
from sentinela.llm.shingles import hashes_of, mix, split_words
from sentinela.sources.tables import drop_table, new_run_dir, write_snapshot

#: Share of a pair's own probability in the mixture, and probes per level.
PAIR_SHARE, PROBES = 0.6, 3
#: Stands for the end of a text, and before its first word.
END = np.uint64(1)
#: Tokens that are gathered before they are counted or asked for, and bytes of text per piece of the model.
SHARD, PIECE = 1 << 21, 1 << 23
#: Bits of a pair's hash beside the number of its piece, which has few enough pairs to tell them apart by these.
SHORT = 30
#: Bits of a word's hash that tell which word a pair begins with.
WORD = 40


def tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, one end after each text, and the number of each one's text."""
    data, starts, of = split_words(texts)
    ends = np.cumsum(np.bincount(of, minlength=len(texts)).astype(int))
    return np.insert(hashes_of(data, starts), ends, END), np.insert(of, ends, np.arange(len(texts)))


def words_before(words: np.ndarray) -> np.ndarray:
    return np.concatenate([[END], words[:-1]]).astype(np.uint64)


def pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A key for each word together with the one before it."""
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + words)


def short(keys: np.ndarray, ranges: int) -> np.ndarray:
    """The bits of keys that follow the number of their piece."""
    return keys << np.uint64(ranges) >> np.uint64(64 - SHORT)


def pack(numbers: np.ndarray, kind: type = np.uint8) -> bytes:
    """Numbers that mostly fit a small type; the others follow in full."""
    most = np.iinfo(kind).max
    large = numbers[numbers >= most]
    size = size_of(large.max(initial=0))
    return bytes([size]) + np.uint32(len(numbers)).tobytes() + np.minimum(numbers, most).astype(kind).tobytes() + narrow(large, size)


def unpack(data: bytes, kind: type = np.uint8) -> np.ndarray:
    n = int(np.frombuffer(data, np.uint32, 1, 1)[0])
    numbers = np.frombuffer(data, kind, n, 5).astype(np.int64)
    numbers[numbers == np.iinfo(kind).max] = widen(data[5 + n * np.dtype(kind).itemsize:], data[0]).astype(np.int64)
    return numbers


class LogBloom:
    """Bloom filter of keys with levels."""

    def __init__(self, bits: bytes | np.ndarray):
        self.bits = np.frombuffer(bits, np.uint8)

    @staticmethod
    def places(keys: np.ndarray, level: int, size: int) -> Iterator[np.ndarray]:
        draw = mix(keys + np.uint64(level * 0xD1B54A32D192ED03 % 2**64))
        for i in range(PROBES):
            yield (((draw & np.uint64(0xFFFFFFFF)) + np.uint64(i) * (draw >> np.uint64(32) | np.uint64(1))) % np.uint64(size * 8)).astype(np.int64)

    @classmethod
    def of(cls, keys: np.ndarray, levels: np.ndarray) -> LogBloom:
        """A filter with two bytes for each entry, one entry per key and level."""
        size = max(64, 2 * int(levels.sum()))
        bits = np.zeros(size * 8, bool)
        for level in range(1, int(levels.max(initial=0)) + 1):
            for at in cls.places(keys[levels >= level], level, size):
                bits[at] = True
        return cls(np.packbits(bits, bitorder="little"))

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Level of each key, 0 if absent."""
        out, open_, level = np.zeros(len(keys), np.int64), np.arange(len(keys)), 0
        while len(open_):
            level += 1
            there = np.ones(len(open_), bool)
            for at in self.places(keys[open_], level, len(self.bits)):
                there &= (self.bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
            open_ = open_[there]
            out[open_] = level
        return out


def rounded(level: np.ndarray) -> np.ndarray:
    """The count that a level stands for: the largest power of two in it."""
    return np.where(level > 0, 2.0 ** (level - 1), 0)


@dataclass
class Model:
    total: int
    distinct: int
    pieces: DataFrame  # range, words, counts, follow, bits
    ranges: int  # bits of a key that number its piece


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of each one's numbers."""
    order = np.argsort(keys)
    keys, n = keys[order], n[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[first], np.add.reduceat(n, first) if len(first) else n


def _cuts(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where each piece begins in a sorted list of keys, with the end."""
    return np.searchsorted((keys >> np.uint64(64 - ranges)).astype(np.int64), np.arange((1 << ranges) + 1))


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array | None, np.ndarray, np.ndarray]]:
    """Ids, tokens and token numbers per text of about ``SHARD`` tokens at a time."""
    parts, size = [], 0
    for batch in batches:
        for rows, texts in chunks(batch, "text"):
            words, of = tokens(texts)
            parts.append((rows.column("id"), words, np.bincount(of, minlength=len(texts))))
            size += len(words)
            if size >= SHARD:
                yield pa.concat_arrays([p[0] for p in parts]), np.concatenate([p[1] for p in parts]), np.concatenate([p[2] for p in parts])
                parts, size = [], 0
    if parts:
        yield pa.concat_arrays([p[0] for p in parts]), np.concatenate([p[1] for p in parts]), np.concatenate([p[2] for p in parts])


def train(texts: DataFrame) -> Model:
    """Learn from every row of a table with a column ``text`` (null: empty)."""
    spark = texts.sparkSession
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(4, (size // PIECE).bit_length())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found, _ in _gathered(batches):
            before = words_before(found)
            words, n_words = np.unique(found, return_counts=True)
            pairs, first, n_pairs = np.unique(pair_keys(before, found), return_index=True, return_counts=True)
            before, w, p = before[first] >> np.uint64(64 - WORD), _cuts(words, ranges), _cuts(pairs, ranges)
            rows = []
            for i, (a, b, c, d) in enumerate(zip(w, w[1:], p, p[1:])):
                # Pairs that begin with the same word lie side by side, so the word is sent once.
                order = c + np.argsort(before[c:d], kind="stable")
                begins, runs = np.unique(before[order], return_counts=True)
                rows.append((i, narrow(words[a:b], 8), pack(n_words[a:b]), narrow(short(pairs[order], ranges), 4), pack(n_pairs[order]),
                             narrow(begins, 5), pack(runs)))
            kinds = [pa.int32(), *[pa.binary()] * 6]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                                             names=["range", "words", "n_words", "pairs", "n_pairs", "before", "runs"])

    def fill(table: pa.Table) -> pa.Table:
        joined = lambda c, read: np.concatenate([read(x) for x in table.column(c).to_pylist()])
        words, n = _summed(joined("words", lambda x: widen(x, 8)), joined("n_words", unpack))
        every = joined("pairs", lambda x: widen(x, 4))
        before = np.repeat(joined("before", lambda x: widen(x, 5)), joined("runs", unpack))
        pairs, n_pairs = _summed(every, joined("n_pairs", unpack))
        levels = np.frexp(n_pairs.astype(float))[1].astype(np.int64)
        first = np.unique(every, return_index=True)[1]
        before, follow = _summed(before[first], rounded(levels))
        return pa.table({"range": table.column("range").slice(0, 1), "words": [words.tobytes()], "counts": [n.tobytes()], "n": [int(n.sum())],
                         "distinct": [len(words)], "before": [before.tobytes()], "follow": [follow.tobytes()],
                         "bits": [LogBloom.of(pairs, levels).bits.tobytes()]})

    plain = texts.select(F.lit(0).alias("id"), "text")
    path = new_run_dir(spark, "language-model")
    filled = write_snapshot(
        plain.mapInArrow(count, "range int, " + ", ".join(f"{c} binary" for c in ("words", "n_words", "pairs", "n_pairs", "before", "runs")))
        .groupBy("range").applyInArrow(fill, "range int, words binary, counts binary, n long, distinct long, before binary, follow binary, bits binary"), path)

    # The pairs that begin with a word lie in many pieces; their sum goes to the piece of the word.
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for before, follow in zip(*(batch.column(c).to_pylist() for c in ("before", "follow"))):
                before, follow = np.frombuffer(before, np.uint64), np.frombuffer(follow)
                cuts = _cuts(before << np.uint64(64 - WORD), ranges)
                rows = [(i, before[a:b].tobytes(), follow[a:b].tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate((pa.int32(), pa.binary(), pa.binary()))],
                                                 names=["range", "before", "follow"])

    def attach(piece: pa.Table, sums: pa.Table) -> pa.Table:
        if not piece.num_rows:
            return piece.select(["range", "words", "counts", "follow", "bits"])
        words = np.frombuffer(piece.column("words")[0].as_py(), np.uint64)
        before, follow = (np.frombuffer(b"".join(sums.column(c).to_pylist()), k) for c, k in (("before", np.uint64), ("follow", float)))
        before, follow = _summed(before, follow)
        at = _find(before, words >> np.uint64(64 - WORD))
        total = np.where(at >= 0, follow[at], 0.0) if len(follow) else np.zeros(len(words))
        return piece.select(["range", "words", "counts"]).append_column("follow", pa.array([total.tobytes()], pa.binary())).append_column(
            "bits", piece.column("bits"))

    sums = filled.select("before", "follow").mapInArrow(send, "range int, before binary, follow binary")
    pieces = filled.select("range", "words", "counts", "follow", "bits").groupBy("range").cogroup(sums.groupBy("range")).applyInArrow(
        attach, "range int, words binary, counts binary, follow binary, bits binary")
    total, distinct = (int(x or 0) for x in filled.agg(F.sum("n"), F.sum("distinct")).first())
    pieces = write_snapshot(pieces, new_run_dir(spark, "language-model"))
    drop_table(spark, path, created_here=True)
    return Model(total, distinct, pieces, ranges)


def _find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Place of each key in a sorted table, -1 if absent."""
    if not len(table):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, base_score, score) for every document.

    ``base_score`` is the sum of log10 of the words' add-one probabilities, ``score`` the log10 probability under
    the pair model.  A null text is an empty one: its only token is the end.  Every row is scored by itself, also
    where rows share an id or have none.
    """
    spark, ranges, scale = docs.sparkSession, model.ranges, model.total + model.distinct + 1
    id_type = docs.schema[id_col].dataType.simpleString()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, (ids, found, lengths) in enumerate(_gathered(batches)):
            words, at = np.unique(found, return_inverse=True)
            # Common words get small numbers, which compress well.
            order = np.argsort(-np.bincount(at), kind="stable")
            place = np.empty(len(order), np.uint64)
            place[order] = np.arange(len(order))
            yield pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId() << 32 | i], pa.int64()), pa.ListArray.from_arrays([0, len(ids)], ids),
                 pa.array([lengths.astype(np.int64)], pa.list_(pa.int64())), pa.array([words[order].tobytes()], pa.binary()),
                 pa.array([zlib.compress(narrow(place[at], size_of(len(words))), 1)], pa.binary())],
                names=["shard", "ids", "lengths", "words", "sequence"])

    def read(words: bytes, sequence: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct words of a shard in order, its text as places among them, and the text's hashes."""
        listed = np.frombuffer(words, np.uint64)
        found = listed[widen(zlib.decompress(sequence), size_of(len(listed))).astype(np.int64)]
        listed = np.sort(listed)
        return listed, np.searchsorted(listed, found), found

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, words, sequence in zip(*(batch.column(c).to_pylist() for c in ("shard", "words", "sequence"))):
                listed, _, found = read(words, sequence)
                pairs = np.unique(pair_keys(words_before(found), found))
                w, p = _cuts(listed, ranges), _cuts(pairs, ranges)
                # Sorted hashes are close to each other, so their distances take half the bytes.
                rows = [(i, shard, int(a), int(c), narrow(listed[a:b], 8), pack(np.diff(short(pairs[c:d], ranges).astype(np.int64), prepend=0), np.uint16))
                        for i, (a, b, c, d) in enumerate(zip(w, w[1:], p, p[1:])) if b > a or d > c]
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                                                 names=["range", "shard", "at_word", "at_pair", "words", "pairs"])

    def answer(asked: pa.Table, piece: pa.Table) -> pa.Table:
        known, counts, follow, bits = (piece.column(c)[0].as_py() if piece.num_rows else b"" for c in ("words", "counts", "follow", "bits"))
        known, counts, follow = np.frombuffer(known, np.uint64), np.frombuffer(counts, np.int64), np.frombuffer(follow)
        out = []
        for words, pairs in zip(*(asked.column(c).to_pylist() for c in ("words", "pairs"))):
            at = _find(known, widen(words, 8))
            n, after = (np.where(at >= 0, x[at], 0) if len(known) else np.zeros(len(at), x.dtype) for x in (counts, follow))
            keys = np.cumsum(unpack(pairs, np.uint16)).astype(np.uint64)
            level = LogBloom(bits).levels(keys) if bits else np.zeros(len(keys), np.int64)
            out.append((n.astype(np.int64).tobytes(), after.tobytes(), level.astype(np.uint8).tobytes()))
        return pa.table([*(asked.column(c) for c in ("shard", "at_word", "at_pair")), *(pa.array([o[i] for o in out], pa.binary()) for i in range(3))],
                        names=["shard", "at_word", "at_pair", "counts", "follow", "levels"])

    def finish(shard: pa.Table, answers: pa.Table) -> pa.Table:
        listed, at, found = read(*(shard.column(c)[0].as_py() for c in ("words", "sequence")))
        pairs, of_pair = np.unique(pair_keys(words_before(found), found), return_inverse=True)
        n, follow, level = np.zeros(len(listed), np.int64), np.zeros(len(listed)), np.zeros(len(pairs), np.int64)
        for where, at_word, at_pair, *data in zip(*(answers.column(c).to_pylist() for c in ("at_word", "at_word", "at_pair", "counts", "follow", "levels"))):
            for into, begin, values in ((n, at_word, np.frombuffer(data[0], np.int64)), (follow, at_word, np.frombuffer(data[1])),
                                        (level, at_pair, np.frombuffer(data[2], np.uint8))):
                into[begin:begin + len(values)] = values
        end = np.searchsorted(listed, END)  # every text ends, so the end is among the words
        after = follow[np.concatenate([[end], at[:-1]])]
        alone = (n[at] + 1) / scale
        pair = rounded(level)[of_pair] / np.maximum(after, 1)
        both = np.where(after > 0, (1 - PAIR_SHARE) * alone + PAIR_SHARE * np.minimum(pair, 1), alone)
        lengths = np.asarray(shard.column("lengths")[0].values)
        begins = np.cumsum(lengths) - lengths
        add = lambda x: np.add.reduceat(x, begins)
        return pa.table({"id": shard.column("ids")[0].values, "n_tokens": pa.array(lengths), "n_known": pa.array(add((n[at] > 0).astype(np.int64))),
                         "base_score": pa.array(add(np.log10(alone))), "score": pa.array(add(np.log10(both)))})

    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shards = write_snapshot(plain.mapInArrow(gather, f"shard long, ids array<{id_type}>, lengths array<long>, words binary, sequence binary"),
                            new_run_dir(spark, "shards"))
    asked = shards.select("shard", "words", "sequence").mapInArrow(ask, "range int, shard long, at_word long, at_pair long, words binary, pairs binary")
    answers = asked.groupBy("range").cogroup(model.pieces.groupBy("range")).applyInArrow(
        answer, "shard long, at_word long, at_pair long, counts binary, follow binary, levels binary")
    return shards.groupBy("shard").cogroup(answers.groupBy("shard")).applyInArrow(
        finish, f"id {id_type}, n_tokens long, n_known long, base_score double, score double")
