"""Connected components of a table of links, by union-find within tasks and star contraction between them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.sources.tables import new_run_dir, write_snapshot


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of a batch by one link from each node to the smallest node it is joined with."""
    for batch in batches:
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            top = x
            while (up := parent.setdefault(top, top)) != top:
                top = up
            while parent[x] != top:
                parent[x], x = top, parent[x]
            return top

        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
        found = [(x, r) for x in list(parent) if (r := root(x)) != x]
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["high", "low"])


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them and the node itself.

    ``both_ways``: only larger neighbours move, and all neighbours count; otherwise only smaller ones do both.
    """
    near = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    if both_ways:
        near = near.union(links.select("low", "high"))
    least = near.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    moved = near.join(least, "node")
    if both_ways:
        moved = moved.where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))
    else:
        moved = moved.select(F.explode(F.array(F.struct(F.col("other").alias("high"), F.col("least").alias("low")),
                                               F.struct(F.col("node").alias("high"), F.col("least").alias("low")))).alias("l")).select("l.*")
    return moved.where("high <> low").distinct()


def connected(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: (node, component).

    ``links`` has two columns of whole numbers.  Every round is written to the shared folder, so a lost executor
    costs one round; the number of rounds grows with the logarithm of the longest chain.
    """
    spark = links.sparkSession
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).cast("long").alias("high"), F.least(a, b).cast("long").alias("low"))
    before = None
    while True:
        links = links.mapInArrow(_union_find, "high long, low long")
        links = write_snapshot(_to_smallest(_to_smallest(links, True), False), new_run_dir(spark, "components"))
        # Done once every node has one link, to a node that has none to a smaller one.
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
        if state == before or state[0] == 0:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = state
