"""Exact search for the vectors with the highest inner product, by M-trees.

Inner products become distances by giving each vector one more component that brings all of them to the same
length.  The vectors are dealt into parts of bounded size, each stored as an M-tree: pages of vectors around a
pivot, with the radius that covers them and the distance to the pivot above.  A search opens the nearest pages
first and stops where no page can hold a better vector; the stored distances rule out most pages and vectors
before their own distance is computed.  Queries go to the parts in blocks that are searched together, one matrix
product for each page, and the parts' best are merged.  A task reads one tree and then its blocks one after the
other, so that neither vectors nor queries are ever held together in one place.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sentinela.sources.tables import new_run_dir, write_snapshot

PART, BLOCK = 8_192, 1_024  # vectors that are worth a tree of their own, queries per block
TREE_VALUES = 1 << 22  # components in a tree at most, about
TASK_BLOCKS = 64  # blocks that one task searches for at most, about
LEAF, BRANCHES = 256, 12


@dataclass
class MTree:
    """Pages in one table; the children of a page and the vectors of a leaf each lie side by side."""

    ids: np.ndarray
    vectors: np.ndarray
    to_pivot: np.ndarray  # of each vector in its leaf
    pages: np.ndarray  # begin, end, is leaf
    pivots: np.ndarray  # vector in the middle of each page
    radius: np.ndarray
    to_parent: np.ndarray
    length: float  # common length of the extended vectors

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, length: float) -> MTree:
        extended = np.column_stack([vectors, np.sqrt(np.maximum(length**2 - (vectors**2).sum(axis=1), 0))])
        distance = lambda rows, pivot: np.sqrt(np.maximum(2 * length**2 - 2 * extended[rows] @ extended[pivot], 0))
        same = 1e-6 * length  # closer vectors can't be told apart
        order: list[np.ndarray] = []
        apart: list[np.ndarray] = []
        pages, pivots, radius, to_parent = [(0, 0, False)], [0], [float(distance(np.arange(len(ids)), 0).max())], [0.0]
        open_, filled = [(0, np.arange(len(ids)))], 0
        while open_:
            page, rows = open_.pop()
            far = distance(rows, pivots[page])
            if len(rows) <= LEAF or far.max() <= same:
                pages[page] = (filled, filled + len(rows), True)
                order.append(rows)
                apart.append(far)
                filled += len(rows)
                continue
            # Each next pivot is the vector furthest from those chosen before.
            chosen, near = [pivots[page]], far
            table = [far]
            while len(chosen) < BRANCHES and near.max() > same:
                chosen.append(int(rows[near.argmax()]))
                table.append(distance(rows, chosen[-1]))
                near = np.minimum(near, table[-1])
            of = np.argmin(table, axis=0)
            begin = len(pages)
            for k, pivot in enumerate(chosen):
                mine = of == k
                if mine.any():
                    open_.append((len(pages), rows[mine]))
                    pages.append((0, 0, False))
                    pivots.append(pivot)
                    radius.append(float(table[k][mine].max()))
                    to_parent.append(float(distance(np.array([pivot]), pivots[page])[0]))
            pages[page] = (begin, len(pages), False)
        order_ = np.concatenate(order)
        return cls(ids[order_], vectors[order_], np.concatenate(apart), np.array(pages), vectors[pivots],
                   np.array(radius), np.array(to_parent), length)

    def best(self, own: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the k best vectors for each query but those with its own id; equal scores by id.

        The queries go through the tree together: a page is opened once, for those of them that it may still hold a
        better vector for.  Where fewer than k are found, the remaining scores are minus infinity.
        """
        size = (queries**2).sum(axis=1) + self.length**2
        slack = 1e-6 * np.sqrt(size)  # rounding must never rule out a vector
        distance = lambda who, vectors: np.sqrt(np.maximum(size[who, None] - 2 * (queries[who] @ vectors.T), 0))
        scores, ids = np.full((len(queries), k), -np.inf), np.full((len(queries), k), np.iinfo(np.int64).max)
        reach = np.full(len(queries), np.inf)  # how far away a vector may be that is no worse than the k-th found
        everyone = np.arange(len(queries))
        queue = [(0.0, 0, everyone, distance(everyone, self.pivots[:1])[:, 0])]
        while queue:
            _, page, who, away = heapq.heappop(queue)
            open_ = away - self.radius[page] <= reach[who]
            who, away = who[open_], away[open_]
            if not len(who):
                continue
            begin, end, leaf = self.pages[page]
            if leaf:
                apart = self.to_pivot[begin:end]
                rows = begin + np.flatnonzero((apart >= (away - reach[who]).min()) & (apart <= (away + reach[who]).max()))
                found = queries[who] @ self.vectors[rows].T
                found[self.ids[rows] == own[who, None]] = -np.inf
                better = found.max(axis=1, initial=-np.inf) >= scores[who, -1]
                who, found = who[better], found[better]
                all_scores = np.hstack([scores[who], found])
                all_ids = np.hstack([ids[who], np.broadcast_to(self.ids[rows], found.shape)])
                first = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
                scores[who], ids[who] = np.take_along_axis(all_scores, first, 1), np.take_along_axis(all_ids, first, 1)
                full = scores[who, -1] > -np.inf
                who = who[full]
                reach[who] = np.sqrt(np.maximum(size[who] - 2 * scores[who, -1], 0)) + slack[who]
                continue
            near = np.abs(away[:, None] - self.to_parent[begin:end]) - self.radius[begin:end] <= reach[who, None]
            pages = begin + np.flatnonzero(near.any(axis=0))
            for page, far, mine in zip(pages.tolist(), distance(who, self.pivots[pages]).T, near[:, pages - begin].T):
                mine &= far - self.radius[page] <= reach[who]
                if mine.any():
                    heapq.heappush(queue, (float((far[mine] - self.radius[page]).min()), page, who[mine], far[mine]))
        return scores, ids


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down; null if the vector or a component is null or not finite."""
    exact = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad & (F.size(vector) > 0), exact)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy().reshape(len(values), -1)


def _short(whole: np.ndarray) -> np.ndarray:
    """Whole numbers in the shortest type that holds them all, for the way between tasks."""
    most = np.abs(whole).max(initial=0)
    return whole.astype(np.min_scalar_type(-1 - int(most))) if most < 2**53 else whole


def search(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """(query_id, rank, id, score): the ``k`` vectors with the highest inner product for each query.

    Both tables hold whole-number ids and vectors of whole numbers; null vectors take no part, and only vectors
    of equal length are compared.  A query never finds rows with its own id; ties go to the smaller id.
    """
    spark = vectors.sparkSession
    plain = lambda df: df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
                                 F.size(vector_col).alias("width")).where("vector is not null and id is not null")
    data = write_snapshot(plain(vectors), new_run_dir(spark, "vectors"))
    asked = write_snapshot(plain(queries), new_run_dir(spark, "queries"))
    longest = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    rows, values, length = data.agg(F.count("*"), F.sum("width"), F.max(longest)).first()
    # As many trees as tasks run at once, unless the vectors are too few for that or need more.
    parts = max(-(-(values or 0) // TREE_VALUES), min(-(-rows // PART), spark.sparkContext.defaultParallelism), 1)
    blocks = -(-asked.count() // BLOCK) or 1
    shares = -(-blocks // TASK_BLOCKS)

    def build(table: pa.Table) -> pa.Table:
        tree = MTree.build(table.column("id").to_numpy(), _matrix(table.column("vector")), length or 0.0)
        tree.vectors, tree.pivots = _short(tree.vectors), _short(tree.pivots)
        return pa.table({"part": table.column("part")[:1], "width": table.column("width")[:1], "tree": [pickle.dumps(tree)]})

    def pack(table: pa.Table) -> pa.Table:
        block = (table.column("id").to_numpy(), _short(_matrix(table.column("vector"))))
        return pa.table({"block": table.column("block")[:1], "width": table.column("width")[:1], "queries": [pickle.dumps(block)]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, of = None, None
        for batch in batches:
            for width, stored, block in zip(*(batch.column(c) for c in ("width", "tree", "queries"))):
                if stored.is_valid:
                    tree, of = pickle.loads(stored.as_py()), width
                    tree.vectors, tree.pivots = tree.vectors.astype(float), tree.pivots.astype(float)
                elif width == of:
                    own, queries = pickle.loads(block.as_py())
                    scores, ids = tree.best(own, queries.astype(float), k)
                    found = scores > -np.inf
                    columns = np.broadcast_to(own[:, None], ids.shape)[found], ids[found], scores[found].astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "id", "score"])

    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    trees = write_snapshot(data.withColumn("part", dealt(parts)).groupBy("part", "width").applyInArrow(
        build, "part int, width int, tree binary"), new_run_dir(spark, "vector-trees"))
    packed = asked.withColumn("block", dealt(blocks)).groupBy("block", "width").applyInArrow(pack, "block int, width int, queries binary")
    # Every tree meets every block: a task gets one tree, followed by its share of the blocks.
    sent = (trees.withColumn("share", each(shares))
            .unionByName(packed.withColumn("share", F.col("block") % shares).withColumn("part", each(parts)).drop("block"), allowMissingColumns=True)
            .repartitionById(parts * shares, F.col("part") * shares + F.col("share"))
            .sortWithinPartitions("width", F.col("tree").isNull()))
    best = sent.select("width", "tree", "queries").mapInArrow(run, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
