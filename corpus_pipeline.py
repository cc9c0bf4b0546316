"""Corpus cleaning: toxic texts out, near-duplicates down to one, benchmark leaks out, secrets masked, tokens added.

Each stage takes (session, documents, folder of the tables) and returns the documents it leaves, all with the
columns they came with; the last one adds their tokens.  ``run`` writes every stage's result to the shared
folder and reads it back, so a lost executor costs one stage at most.

    corpus_pipeline.run(spark, "/data/corpus").write.parquet("/data/clean")
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.llm import bpe, leaks, neardup, secret_scan, toxicity
from sentinela.sources.tables import new_run_dir, table_path, write_snapshot


def _beside(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a step to id and text, with all other columns packed away so that no name can clash."""
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    done = step(docs.select("doc_id", "text", F.struct(F.lit(True).alias("_"), *(F.col(f"`{c}`") for c in rest)).alias("_rest")))
    return done.select(*(F.col("_rest").getField(c).alias(c) if c in rest else F.col(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.5; the model learns from the labelled ones.  Null texts stay."""
    model = toxicity.train(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return _beside(docs, lambda d: toxicity.score(d, model, score_col="_score").where("_score < 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group linked by 80 % common five-word shingles; documents without words all stay."""
    return neardup.keep_one(docs, size=5, percent=80)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of ten benchmark words (or a whole shorter item)."""
    items = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return _beside(docs, lambda d: leaks.find_leaks(d, items, near=0).where(F.size("phrases") == 0))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with ``[secret]`` in place of each secret and ``n_chars`` brought in line with the text."""
    masked = _beside(docs, lambda d: secret_scan.redact(secret_scan.find_secrets(d)))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.coalesce(F.char_length("text"), F.col("n_chars")).cast(docs.schema["n_chars"].dataType))


def add_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with ``token_ids``, their number, and whether they decode to the very text."""
    tokens = bpe.encode(docs, decoded_col="_decoded")
    return tokens.withColumn("n_tokens", F.size("token_ids").cast("long")).withColumn(
        "decodes", F.col("_decoded") == F.coalesce("text", F.lit(""))).drop("_decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_leaks),
    ("secrets", mask_secrets),
    ("tokens", add_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = write_snapshot(stage(spark, docs, tables_dir), new_run_dir(spark, f"corpus-{name}"))
    return docs
