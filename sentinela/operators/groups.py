"""Groups of rows that are connected by links, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.operators.skew import ROWS_PER_TASK, salted_join
from sentinela.sources.tables import new_run_dir, write_snapshot


def _link_larger(links: DataFrame, rows_per_task: int) -> DataFrame:
    """Link every node's larger neighbours to the smallest of its neighbours and itself."""
    near = links.select(F.col("maior").alias("no"), F.col("menor").alias("outro")).union(links.select("menor", "maior"))
    least = near.groupBy("no").agg(F.least(F.min("outro"), F.col("no")).alias("menor"))
    return (salted_join(near.where("outro > no"), least, ["no"], rows_per_task=rows_per_task)
            .select(F.col("outro").alias("maior"), "menor").distinct())


def _link_smaller(links: DataFrame, rows_per_task: int) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("maior").agg(F.min("menor").alias("_menor"))
    others = (salted_join(links, least, ["maior"], rows_per_task=rows_per_task)
              .select(F.col("menor").alias("maior"), F.col("_menor").alias("menor")).where("maior <> menor"))
    return others.union(least).distinct()


def connected(links: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Each linked node with the smallest node of its group: (no, grupo).

    ``links`` has two columns of one type; links of a node to itself and NULLs are left out.  Every round is
    stored, so a lost executor costs one round at most, and the number of rounds grows with the logarithm of the
    longest chain.
    """
    spark = links.sparkSession
    a, b = (F.col(c) for c in links.columns)
    links = links.where(a != b).select(F.greatest(a, b).alias("maior"), F.least(a, b).alias("menor")).distinct()
    links = write_snapshot(links, new_run_dir(spark, "groups"))
    before = None
    while True:
        # Nothing changes any more once every node has one link, to the smallest node of its group.
        state = links.agg(F.count("*"), F.sum(F.xxhash64("maior", "menor").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        links = write_snapshot(_link_smaller(_link_larger(links, rows_per_task), rows_per_task), new_run_dir(spark, "groups"))
    roots = links.select(F.col("menor").alias("no")).distinct()
    return links.select(F.col("maior").alias("no"), F.col("menor").alias("grupo")).union(roots.select("no", F.col("no").alias("grupo")))
