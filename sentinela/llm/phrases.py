"""Collocations: phrases whose words occur together far more often than by chance.

All counts are exact.  A phrase can only be frequent if both phrases that it consists of, without its last and
without its first word, are frequent, so phrases are found one length after the other:

1. Tasks cut texts into words and keep each shard of about a million words as a row of numbers.
2. At every length, two neighbouring numbers of frequent phrases are packed into one number for the longer phrase.
   An invertible permutation scatters these; the leading bits (quotient) give the place in a counting quotient
   filter, and the rest (remainder) is stored there in full, with a counter.  No two phrases are ever mixed up.
3. Filters are cut into equal ranges of quotients and the shards' filters merged range by range.  Since a common
   phrase is one entry per shard, and entries are scattered evenly, no range is larger than the others.
4. The frequent phrases of a range get new numbers, which go back to the shards for the next length.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentinela.llm.shingles import mix
from sentinela.sources.tables import new_run_dir, write_snapshot

#: Words of a shard, at about which it is closed; bits of a quotient, so that a full filter has a place per word.
SHARD, QUOTIENT = 1 << 20, 20
#: Words of the whole corpus per range of quotients, which bounds the entries that one task merges.
RANGE = 1 << 21
#: Small letters for capitals, one mark for all that ends a piece, and blanks between words.
TEXT = bytes.maketrans(string.ascii_uppercase.encode() + b".,;:!?\r\v\f\t", string.ascii_lowercase.encode() + b"\n" * 9 + b" ")
KEYS = [np.uint64(k * 0x9E3779B97F4A7C15 % 2**64) for k in range(1, 5)]


def permute(left: np.ndarray, right: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Scatter pairs of numbers with ``bits`` bits each over all such pairs, one to one."""
    mask = np.uint64((1 << bits) - 1)
    for key in KEYS:
        left, right = right, left ^ mix(right + key) & mask
    return left, right


def restore(left: np.ndarray, right: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that ``permute`` has scattered."""
    mask = np.uint64((1 << bits) - 1)
    for key in reversed(KEYS):
        left, right = right ^ mix(left + key) & mask, left
    return left, right


def narrow(numbers: np.ndarray, size: int) -> bytes:
    """Numbers in ``size`` bytes each."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].tobytes()


def widen(data: bytes, size: int) -> np.ndarray:
    if not size:
        return np.zeros(0, np.uint64)
    rows = np.frombuffer(data, np.uint8).reshape(-1, size)
    return np.pad(rows, ((0, 0), (0, 8 - size))).view("<u8").ravel().astype(np.uint64)


def size_of(most: int) -> int:
    return (int(most).bit_length() + 7) // 8


def deflate(numbers: np.ndarray, size: int) -> bytes:
    """As ``narrow``, compressed: texts in numbers repeat themselves and have many zeros."""
    return zlib.compress(narrow(numbers, size), 1)


def inflate(data: bytes, size: int) -> np.ndarray:
    return widen(zlib.decompress(data), size)


ANSWER = "shard long, begin long, size int, numbers binary, "
SEQUENCE = "shard long, size int, sequence binary"
WORD = pa.struct([("lang", pa.string()), ("word", pa.string()), ("id", pa.int64()), ("n", pa.int64())])
PAIR = pa.struct([(f, pa.int64()) for f in ("left", "right", "id", "n")])


def numbered(frequent: np.ndarray, number: int, ranges: int) -> np.ndarray:
    """A number of its own, in all ranges, for every frequent entry of the range with this number; 0 for the others."""
    return np.where(frequent, (np.cumsum(frequent) - 1 << ranges) + number + 1, 0).astype(np.uint64)


def answers(table: pa.Table, back: list[np.ndarray], found: list[dict], kind: pa.DataType) -> pa.Table:
    """The new numbers for each shard's entries of a range, and one row with the frequent entries themselves."""
    rows = [(s, b, size_of(x.max()), x) for s, b, x in zip(table.column("shard").to_pylist(), table.column("begin").to_pylist(), back) if x.any()]
    rows = [(s, b, size, deflate(x, size), None) for s, b, size, x in rows] + ([(None, None, None, None, found)] if found else [])
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.list_(kind))
    return pa.table([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=["shard", "begin", "size", "numbers", "found"])


def returned(numbers: pa.Table, entries: int) -> np.ndarray:
    """The new numbers of all entries of a shard, from the answers of all ranges."""
    out = np.zeros(entries, np.uint64)
    for begin, size, data in zip(*(numbers.column(c).to_pylist() for c in ("begin", "size", "numbers"))):
        values = inflate(data, size)
        out[begin:begin + len(values)] = values
    return out


def sequence_of(text: pa.Table, numbers: np.ndarray) -> pa.Table:
    """A shard's text in new numbers; no row if it holds none."""
    some = bool(numbers.any())
    size = size_of(numbers.max(initial=0))
    return pa.table({"shard": text.column("shard").slice(0, int(some)), "size": pa.array([size] * some, pa.int32()),
                     "sequence": pa.array([deflate(numbers, size)] * some, pa.binary())})


def give_back(merged: DataFrame, texts: DataFrame, renumber: Callable[[pa.Table, pa.Table], pa.Table]) -> tuple[DataFrame, DataFrame]:
    """The frequent entries of all ranges, and the texts renumbered by them."""
    back = merged.where("shard is not null").select("shard", "begin", "size", "numbers")
    renumbered = texts.groupBy("shard").cogroup(back.groupBy("shard")).applyInArrow(renumber, SEQUENCE)
    return merged.select(F.explode("found").alias("f")).select("f.*"), write_snapshot(renumbered, new_run_dir(texts.sparkSession, "sequences"))


class QuotientFilter:
    """Exact counters of number pairs within one range of quotients, two bits and the remainder's bytes for each.

    ``bits`` is the length of either number and at least ``QUOTIENT``.  A quotient's entries lie side by side; in
    the bit list, every entry is a one, and a zero ends each quotient's run.  Counters take one byte, and large
    ones follow apart.
    """

    FIELDS = ("runs", "remainders", "counts", "large")

    def __init__(self, bits: int, ranges: int):
        self.bits, self.places = bits, 1 << QUOTIENT - ranges
        self.rest = bits - QUOTIENT
        self.sizes = ((self.rest + 7) // 8, (bits + 7) // 8)

    def pack(self, left: np.ndarray, right: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes, bytes, bytes]:
        """Sorted pairs of one range and their counts as the four fields."""
        runs = np.zeros(len(left) + self.places, bool)
        runs[(left >> np.uint64(self.rest)).astype(np.int64) % self.places + np.arange(len(left))] = True
        low = left & np.uint64((1 << self.rest) - 1)
        return (np.packbits(runs).tobytes(), narrow(low, self.sizes[0]) + narrow(right, self.sizes[1]),
                np.minimum(counts, 255).astype(np.uint8).tobytes(), narrow(counts[counts >= 255], 8))

    def unpack(self, number: int, runs: bytes, remainders: bytes, counts: bytes, large: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The pairs and counts of a packed filter for the range with that number."""
        n = len(counts)
        at = np.flatnonzero(np.unpackbits(np.frombuffer(runs, np.uint8)))
        quotient = (at - np.arange(n) + number * self.places).astype(np.uint64)
        cut = n * self.sizes[0]
        low = widen(remainders[:cut], self.sizes[0]) if cut else np.uint64(0)
        total = np.frombuffer(counts, np.uint8).astype(np.int64)
        total[total == 255] = widen(large, 8).astype(np.int64)
        return quotient << np.uint64(self.rest) | low, widen(remainders[cut:], self.sizes[1]), total


class Neighbours:
    """The distinct pairs of neighbouring phrases in a shard, in the order of a filter."""

    def __init__(self, sequence: bytes, size: int, bits: int):
        numbers = inflate(sequence, size)
        self.n = max(len(numbers) - 1, 0)
        self.at = np.flatnonzero((numbers[:-1] > 0) & (numbers[1:] > 0))
        left, right = permute(numbers[self.at], numbers[self.at + 1], bits)
        self.order = np.lexsort((right, left))
        left, right = left[self.order], right[self.order]
        new = np.concatenate([[True], (left[1:] != left[:-1]) | (right[1:] != right[:-1])])[:len(left)]
        self.entry = np.cumsum(new) - 1
        first = np.flatnonzero(new)
        self.left, self.right, self.counts = left[first], right[first], np.diff(first, append=len(left))

    def ranges(self, bits: int, ranges: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the ranges that have entries, and where each begins, with the end."""
        number = (self.left >> np.uint64(bits - ranges)).astype(np.int64)
        begin = np.flatnonzero(np.diff(number, prepend=-1))
        return number[begin], np.append(begin, len(number))

    def renumbered(self, numbers: np.ndarray) -> np.ndarray:
        """The sequence of longer phrases, from a number for every entry."""
        out = np.zeros(self.n, np.uint64)
        out[self.at[self.order]] = numbers[self.entry]
        return out


def shards(docs: DataFrame) -> DataFrame:
    """(lang, text) to (shard, lang, words, hashes, counts, size, sequence): words, their counts, and the texts as numbers.

    Words are numbered from 1 in the order of their hashes; a 0 in the sequence ends a piece of text.  Shards hold
    texts of one language.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        class Numbers(dict):
            def __missing__(self, word: bytes) -> int:
                self[word] = number = len(self) + 1
                return number

        open_: dict[str, tuple[Numbers, list[int]]] = {}
        done, waiting = 0, 0

        def close() -> pa.RecordBatch:
            rows = []
            for lang, (words, sequence) in open_.items():
                numbers = np.array(sequence, np.int64)
                hashes, listed = np.array([zlib.crc32(w) for w in words], np.int64), list(words)
                order = np.argsort(hashes, kind="stable")
                place = np.zeros(len(order) + 1, np.uint64)
                place[order + 1] = np.arange(1, len(order) + 1)
                rows.append((TaskContext.get().partitionId() << 32 | done + len(rows), lang, [listed[i].decode() for i in order.tolist()],
                             hashes[order], np.bincount(numbers, minlength=len(order) + 1)[1:][order],
                             size_of(len(order)), deflate(place[numbers], size_of(len(order)))))
            kinds = (pa.int64(), pa.string(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                                              names=["shard", "lang", "words", "hashes", "counts", "size", "sequence"])

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                words, sequence = open_.setdefault(lang, (Numbers(), []))
                before = len(sequence)
                for piece in (text.as_py() or "").encode("utf-8", "replace").translate(TEXT).split(b"\n"):
                    if found := piece.split():
                        sequence.extend(map(words.__getitem__, found))
                        sequence.append(0)
                waiting += len(sequence) - before
                if waiting >= SHARD:
                    yield close()
                    done, waiting = done + len(open_), 0
                    open_.clear()
        yield close()

    return docs.mapInArrow(run, "shard long, lang string, words array<string>, hashes array<long>, counts array<long>, size int, sequence binary")


def number_words(parts: DataFrame, ranges: int, min_count: int) -> tuple[DataFrame, DataFrame]:
    """Frequent words (lang, word, id, n), and every shard's text in their numbers.

    As for phrases, each shard's words are cut into ranges (of hashes here), and the shards are merged range by range.
    """
    spark = parts.sparkSession

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, lang, words, hashes, counts in zip(*(batch.column(c) for c in ("shard", "lang", "words", "hashes", "counts"))):
                numbers = np.asarray(hashes.values) >> 32 - ranges
                begin = np.flatnonzero(np.diff(numbers, prepend=-1))
                offsets = pa.array(np.append(begin, len(numbers)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers[begin], pa.int32()), pa.array([shard.as_py()] * len(begin), pa.int64()), pa.array(begin, pa.int64()),
                     pa.array([lang.as_py()] * len(begin), pa.string()), *(pa.ListArray.from_arrays(offsets, x.values) for x in (words, counts))],
                    names=["range", "shard", "begin", "lang", "words", "counts"])

    def merge(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        lengths = pc.list_value_length(table.column("words")).to_numpy()
        of = np.repeat(np.arange(table.num_rows), lengths)
        # A word holds no line feed, so language and word can be told apart.
        keys = pc.binary_join_element_wise(table.column("lang").take(pa.array(of)), pc.list_flatten(table.column("words")), "\n")
        encoded = keys.combine_chunks().dictionary_encode() if isinstance(keys, pa.ChunkedArray) else keys.dictionary_encode()
        encoded = encoded.combine_chunks() if isinstance(encoded, pa.ChunkedArray) else encoded
        entry, total = encoded.indices.to_numpy(), np.zeros(len(encoded.dictionary), np.int64)
        np.add.at(total, entry, pc.list_flatten(table.column("counts")).to_numpy())
        numbers = numbered(total >= min_count, table.column("range")[0].as_py(), ranges)
        listed = encoded.dictionary.filter(pa.array(numbers > 0)).to_pylist()
        found = [{"lang": k.rpartition("\n")[0], "word": k.rpartition("\n")[2], "id": i, "n": n}
                 for k, i, n in zip(listed, numbers[numbers > 0].tolist(), total[numbers > 0].tolist())]
        return answers(table, np.split(numbers[entry], np.cumsum(lengths)[:-1]), found, WORD)

    def renumber(text: pa.Table, numbers: pa.Table) -> pa.Table:
        if not (text.num_rows and numbers.num_rows):
            return sequence_of(text, np.zeros(0, np.uint64))
        own = inflate(text.column("sequence")[0].as_py(), text.column("size")[0].as_py()).astype(np.int64)
        return sequence_of(text, np.concatenate([[np.uint64(0)], returned(numbers, int(own.max(initial=0)))])[own])

    pieces = parts.select("shard", "lang", "words", "hashes", "counts").mapInArrow(
        cut, "range int, shard long, begin long, lang string, words array<string>, counts array<long>")
    merged = write_snapshot(pieces.groupBy("range").applyInArrow(merge, ANSWER + "found array<struct<lang:string,word:string,id:long,n:long>>"),
                            new_run_dir(spark, "words"))
    return give_back(merged, parts.select("shard", "size", "sequence"), renumber)


def longer(texts: DataFrame, highest: int, ranges: int, min_count: int) -> tuple[DataFrame, DataFrame]:
    """Frequent pairs of neighbouring phrases (left, right, id, n), and every shard's text in their numbers."""
    spark, bits = texts.sparkSession, max(QUOTIENT, int(highest).bit_length())
    filter_ = QuotientFilter(bits, ranges)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, size, sequence in zip(*(batch.column(c).to_pylist() for c in ("shard", "size", "sequence"))):
                pairs = Neighbours(sequence, size, bits)
                numbers, cuts = pairs.ranges(bits, ranges)
                packed = [filter_.pack(pairs.left[a:b], pairs.right[a:b], pairs.counts[a:b]) for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers, pa.int32()), pa.array([shard] * len(numbers), pa.int64()), pa.array(cuts[:-1], pa.int64()),
                     *(pa.array([p[i] for p in packed], pa.binary()) for i in range(4))], names=["range", "shard", "begin", *QuotientFilter.FIELDS])

    def merge(table: pa.Table) -> pa.Table:
        number = table.column("range")[0].as_py()
        filters = [filter_.unpack(number, *row) for row in zip(*(table.column(f).to_pylist() for f in QuotientFilter.FIELDS))]
        left, right, counts = (np.concatenate([f[i] for f in filters]) for i in range(3))
        order = np.lexsort((right, left))
        new = np.concatenate([[True], (np.diff(left[order]) != 0) | (np.diff(right[order]) != 0)])
        entry, first = np.cumsum(new) - 1, np.flatnonzero(new)
        total = np.add.reduceat(counts[order], first)
        frequent = total >= min_count
        numbers = numbered(frequent, number, ranges)
        of_row = np.empty(len(order), np.uint64)
        of_row[order] = numbers[entry]
        ids = restore(left[order][first][frequent], right[order][first][frequent], bits)
        found = [{"left": a, "right": b, "id": i, "n": n} for a, b, i, n in zip(*(x.tolist() for x in (*ids, numbers[frequent], total[frequent])))]
        return answers(table, np.split(of_row, np.cumsum([len(f[0]) for f in filters])[:-1]), found, PAIR)

    def renumber(text: pa.Table, numbers: pa.Table) -> pa.Table:
        if not (text.num_rows and numbers.num_rows):
            return sequence_of(text, np.zeros(0, np.uint64))
        pairs = Neighbours(text.column("sequence")[0].as_py(), text.column("size")[0].as_py(), bits)
        return sequence_of(text, pairs.renumbered(returned(numbers, len(pairs.left))))

    filters = texts.mapInArrow(count, "range int, shard long, begin long, " + ", ".join(f"{f} binary" for f in QuotientFilter.FIELDS))
    merged = filters.groupBy("range").applyInArrow(merge, ANSWER + "found array<struct<left:long,right:long,id:long,n:long>>")
    return give_back(write_snapshot(merged, new_run_dir(spark, "filters")), texts, renumber)


def weakest_cut() -> Column:
    """The cut of a phrase whose parts attract each other least: score, k, and the counts of both parts.

    The score compares the phrase's count with what chance would give: 1000 * a * n / (l * r), rounded down.
    """
    whole = lambda c: c.cast("decimal(19,0)")
    thousandfold = (whole(F.col("a")) * whole(F.col("n"))).cast("decimal(35,0)") * F.lit(1000).cast("decimal(4,0)")

    def cut(k: Column) -> Column:
        l, r = F.element_at("prefixes", k), F.element_at("suffixes", F.size("prefixes") - k)
        score = F.call_function("div", thousandfold.cast("decimal(38,0)"), (whole(l) * whole(r)).cast("decimal(38,0)"))
        return F.struct(score.cast("long").alias("score"), k.alias("k"), l.alias("l"), r.alias("r"))

    return F.array_min(F.transform(F.sequence(F.lit(1), F.size("prefixes") - 1), cut))


def collocations(docs: DataFrame, min_count: int = 100, longest: int = 5, contained: int = 100,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """(lang, phrase, a, l, r, n, score) for every phrase of 2 to ``longest`` words with at least ``min_count`` occurrences.

    ``a`` counts the phrase, ``n`` all words of its language, ``l`` and ``r`` the two parts of the weakest cut.  Words
    are compared without regard to the case of A-Z, and phrases end at punctuation and line ends.  A phrase is left
    out if a longer one contains it and has at least ``contained`` percent of its occurrences.  Rows without a
    language count as ``und``; null and empty texts add nothing, and repeated rows count each.
    """
    spark = docs.sparkSession
    store = lambda df: write_snapshot(df, new_run_dir(spark, "phrases"))
    parts = write_snapshot(shards(docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                                              F.col(text_col).alias("text"))), new_run_dir(spark, "shards"))
    sizes = store(parts.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda x, y: x + y)).alias("n")))
    total = sizes.agg(F.sum("n")).first()[0] or 0
    ranges = min(max((total // RANGE).bit_length(), 4), QUOTIENT)

    known, texts = number_words(parts, ranges, min_count)
    level = store(known.select("id", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), F.col("n").alias("a"),
                               F.array("n").alias("prefixes"), F.array("n").alias("suffixes")))
    levels = [level]
    while len(levels) < longest and (highest := level.agg(F.max("id")).first()[0]):
        pairs, texts = longer(texts, highest, ranges, min_count)
        first = level.select(F.col("id").alias("left"), "lang", "phrase", "prefixes")
        second = level.select(F.col("id").alias("right"), "last", "suffixes")
        level = store(pairs.join(first, "left").join(second, "right").select(
            "id", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", F.col("n").alias("a"),
            F.concat("prefixes", F.array("n")).alias("prefixes"), F.concat("suffixes", F.array("n")).alias("suffixes"), "left", "right"))
        levels.append(level)

    # A phrase inside a longer one is also inside one with just one more word that is as frequent or more.
    found = []
    for level, above in zip(levels[1:], [*levels[2:], None]):
        if above is not None:
            around = above.select(F.explode(F.array("left", "right")).alias("id"), "a").groupBy("id").agg(F.max("a").alias("around"))
            level = level.join(around, "id", "left").where(F.coalesce(100 * F.col("around") < contained * F.col("a"), F.lit(True)))
        found.append(level.select("lang", "phrase", "a", "prefixes", "suffixes"))
    every = found[0] if found else levels[0].select("lang", "phrase", "a", "prefixes", "suffixes").limit(0)
    for more in found[1:]:
        every = every.unionByName(more)
    return (every.join(sizes, "lang").withColumn("cut", weakest_cut())
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def strongest(phrases: DataFrame, most: int, parts: int = 64) -> DataFrame:
    """The first ``most`` phrases of every language, with their rank: by score, then count, then phrase.

    Each of ``parts`` parts of a language first keeps its own best, so the last task of a language sees few rows.
    """
    best = lambda *by: F.row_number().over(Window.partitionBy("lang", *by).orderBy(F.desc("score"), F.desc("a"), "phrase"))
    some = phrases.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(parts))).withColumn("rank", best("part")).where(F.col("rank") <= most)
    return some.withColumn("rank", best()).where(F.col("rank") <= most).drop("part")
