"""Near-duplicate documents by SuperMinHash signatures.

1. Every text becomes its set of word shingles, and the set a SuperMinHash signature: each shingle draws one
   random permutation of the signature's places and puts rank + fraction there.  A set of many shingles fills
   all places with low ranks, so the later ranks needn't be computed.
2. Equal sets form one class with its smallest id as representative; only representatives go on.
3. Signatures are cut into bands; representatives with an equal band are candidates.
4. Candidates are linked if their full sets are similar enough.  A bucket is not expanded into all pairs: its
   members are first compared with one of them and grouped.  Where a bucket then still holds several groups, the
   members outside its largest one are compared with all others, block by block, and one link per group is kept.
   Pairs inside one group can't change it.
5. Links are grouped by union-find.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.llm.bpe import chunks
from sentinela.llm.components import connected
from sentinela.llm.shingles import mix, shingle_sets
from sentinela.sources.tables import new_run_dir, write_snapshot

#: 32 bands of 4 places miss a pair of similarity 0.8 once in 20 million times.
BANDS, ROWS = 32, 4
#: Members of a bucket that are compared in one go.
BLOCK = 256


def signatures(sets: list[np.ndarray], places: int) -> np.ndarray:
    """SuperMinHash signatures, one row of ``places`` values per non-empty set."""
    x = np.concatenate(sets)
    of = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.full(len(sets) * places, np.iinfo(np.uint64).max, np.uint64)
    order = first = None
    for rank in range(places):
        draw = mix(x + np.uint64((rank + 1) * 0x9E3779B97F4A7C15 % 2**64))
        swap = rank + ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(places - rank) >> np.uint64(32)).astype(np.int64)
        if rank == 0:
            place = first = swap
        else:
            if order is None:  # the permutations so far: one exchange of place 0
                order = np.broadcast_to(np.arange(places, dtype=np.uint8), (len(x), places)).copy()
                at = np.arange(len(x))
                order[at, first], order[at, 0] = 0, first
            at = np.arange(len(x))
            place = order[at, swap].astype(np.int64)
            order[at, swap] = order[at, rank]
        np.minimum.at(values, of * places + place, np.uint64(rank << 56) | (draw >> np.uint64(8)))
        full = (values.reshape(-1, places) < np.uint64((rank + 1) << 56)).all(axis=1)
        open_ = ~full[of]
        if not open_.any():
            break
        if not open_.all():
            x, of, first = x[open_], of[open_], first[open_]
            order = None if order is None else order[open_]
    return values.reshape(-1, places)


def band_keys(values: np.ndarray) -> np.ndarray:
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(values), BANDS))
    for row in np.moveaxis(values.reshape(-1, BANDS, ROWS), 2, 0):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + row)
    return keys.astype(np.int64)


def sign(docs: DataFrame, size: int) -> DataFrame:
    """(id, text) to (id, n_shingles, content, bands); content is a digest of the full set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in chunks(batch, "text"):
                sets = shingle_sets(texts, size)
                some = [i for i, s in enumerate(sets) if len(s)]
                bands = [[]] * len(sets)
                if some:
                    for i, keys in zip(some, band_keys(signatures([sets[i] for i in some], BANDS * ROWS))):
                        bands[i] = keys
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                     pa.array(bands, pa.list_(pa.int64()))], names=["id", "n_shingles", "content", "bands"])

    return docs.mapInArrow(run, "id long, n_shingles long, content binary, bands array<long>")


def confirm(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets have a similarity of at least ``percent`` / 100."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, mine = None, np.array([], np.uint64)
        for batch in batches:
            good = []
            for a, one, other in zip(*(batch.column(c) for c in ("a", "text_a", "text_b"))):
                if a.as_py() != last:
                    last, mine = a.as_py(), shingle_sets([one.as_py()], size)[0]
                theirs = shingle_sets([other.as_py()], size)[0]
                common = len(np.intersect1d(mine, theirs, assume_unique=True))
                good.append(100 * common >= percent * (len(mine) + len(theirs) - common))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    both = (pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a"))
    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def compare_blocks(members: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between groups that share a bucket; members: (band, id, component).

    Each member outside the bucket's largest group meets every other one in some block; buckets with the same
    members count once.
    """
    parts = members.groupBy("band", "component").agg(F.count("*").alias("n"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("mark"))
    buckets = parts.groupBy("band").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n"), F.sum("mark").alias("mark"),
                                        F.count("*").alias("parts")).where("parts > 1")
    once = buckets.groupBy("n", "mark").agg(F.min(F.struct("band", "main")).alias("b")).select(
        F.col("b.band").alias("band"), F.col("b.main").alias("main"), "n")
    count = lambda n: F.ceil(n / BLOCK).cast("int")
    open_ = (members.join(once, "band").withColumn("outside", F.col("component") != F.col("main.component"))
             .withColumn("rows", count(F.col("n"))).withColumn("columns", count(F.col("n") - F.col("main.n"))))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = open_.select("band", "id", "component", F.lit(False).alias("asks"), dealt("rows").alias("x"), every("columns").alias("y"))
    right = open_.where("outside").select("band", "id", "component", F.lit(True).alias("asks"), every("rows").alias("x"), dealt("columns").alias("y"))

    def compare(table: pa.Table) -> pa.Table:
        ids, groups, asks = (table.column(c).to_numpy() for c in ("id", "component", "asks"))
        sets = shingle_sets(table.column("text").to_pylist(), size)
        sizes = np.array([len(s) for s in sets])
        there = np.flatnonzero(~asks)
        found = []
        if len(there):
            shingles, of = np.concatenate([sets[i] for i in there]), np.repeat(there, sizes[there])
            order = np.argsort(shingles)
            shingles, of = shingles[order], of[order]
            for i in np.flatnonzero(asks):
                begin, n = np.searchsorted(shingles, sets[i]), np.searchsorted(shingles, sets[i], side="right")
                n -= begin
                at = np.arange(n.sum()) + np.repeat(begin - np.cumsum(n) + n, n)
                common = np.bincount(of[at], minlength=len(ids))
                alike = np.flatnonzero((100 * common >= percent * (sizes + sizes[i] - common)) & ~asks & (groups != groups[i]))
                found += [(int(ids[i]), int(ids[j])) for j in alike[np.unique(groups[alike], return_index=True)[1]]]
        return pa.table({"a": pa.array([f[0] for f in found], pa.int64()), "b": pa.array([f[1] for f in found], pa.int64())})

    # Rows are few but work per block is much, so the blocks are dealt out to a set number of tasks.
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = left.union(right).join(texts, "id").repartition(tasks, "band", "x", "y")
    return blocks.groupBy("band", "x", "y").applyInArrow(compare, "a long, b long")


def group(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept) for every document.

    Documents are linked if their sets of distinct ``size``-word shingles have a similarity (Jaccard) of at least
    ``percent`` / 100; ``component_id`` is the smallest id reachable over links, and ``kept`` marks the document
    with that id.  Null and empty texts are linked with nothing.  Ids are whole numbers and should be unique:
    rows that share one are judged by their own texts; rows without one stay alone, with a null component, and are kept.
    """
    spark = docs.sparkSession
    store = lambda df, name: write_snapshot(df, new_run_dir(spark, name))
    plain = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = store(sign(plain, size), "signatures")
    usable = signed.where("n_shingles > 0 and id is not null")
    classes = usable.groupBy("content").agg(F.min("id").alias("first"))
    bands = (usable.join(classes.select("content", F.col("first").alias("id")), ["content", "id"], "left_semi")
             .select("id", F.explode("bands").alias("band")))
    shared = bands.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    members = store(bands.join(shared, "band").select("band", "id", "low").distinct(), "buckets")
    texts = store(plain.join(members.select("id").distinct(), "id", "left_semi"), "candidates")

    pairs = members.where("id > low").select(F.col("low").alias("a"), F.col("id").alias("b")).distinct()
    links = store(confirm(pairs, texts, size, percent), "links")
    groups = connected(links)
    placed = store(members.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "band", "id", F.coalesce("component", "id").alias("component")), "buckets")
    more = store(compare_blocks(placed, texts, size, percent), "links")
    if not more.isEmpty():
        groups = connected(links.union(more))

    return (signed.join(classes, "content", "left").join(groups.withColumnRenamed("node", "first"), "first", "left")
            .select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "first")).otherwise(F.col("id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))))


def keep_one(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of near-duplicates, with the group's smallest id; columns stay as they are.

    Rows that share an id are judged each by its own text; rows without one all stay.
    """
    def without(rows: DataFrame, key: str, text: str) -> DataFrame:
        gone = group(rows, size, percent, key, text).where("not kept").select(F.col("id").alias("_gone")).distinct()
        return rows.join(gone, F.col(key) == F.col("_gone"), "left_anti")

    own = F.col(id_col)
    if docs.where(own.isNotNull()).groupBy(own).agg(F.count("*").alias("_n")).where("_n > 1").isEmpty():
        return without(docs, id_col, text_col)
    # Numbers in the order of the ids stand for them; they are stored, as another run could number the rows otherwise.
    numbered = docs.orderBy(own).select(F.when(own.isNotNull(), F.monotonically_increasing_id()).alias("row"),
                                        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    return without(write_snapshot(numbered, new_run_dir(docs.sparkSession, "numbered")), "row", f"doc.{text_col}").select("doc.*")
