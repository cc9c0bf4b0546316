"""Named queries over the corpus tables, each a function of a session and the folder that holds the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.llm import bpe, language_model, leaks, main_text, neardup, phrases, secret_scan, simhash, token_counts, top_vectors, toxicity, urls, whitening
from sentinela.llm.columns import fold_of, sha256_of
from sentinela.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name)).select(*columns)


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's BPE tokens, and the digest of the text decoded from them."""
    docs = _table(spark, tables_dir, "documents", "doc_id", "text")
    tokens = bpe.encode(docs, decoded_col="decoded", keep=["doc_id"])
    return tokens.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        sha256_of(F.concat_ws(",", F.col("token_ids").cast("array<string>"))).alias("ids_sha256"),
        sha256_of(F.col("decoded")).alias("decoded_sha256"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets: counts of the three base kinds, a digest of their places, and all spans."""
    found = secret_scan.find_secrets(_table(spark, tables_dir, "documents", "doc_id", "text")).select("doc_id", "secrets")
    base = ("assign", "access", "hex")
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in base),
        sha256_of(listed(F.filter("secrets", lambda s: s["kind"].isin(*base)))).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    judged = urls.judge_urls(_table(spark, tables_dir, "pages", "page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in a passage of ten benchmark words, and the items they come from."""
    found = leaks.find_leaks(_table(spark, tables_dir, "documents", "doc_id", "text"),
                             _table(spark, tables_dir, "benchmark", "item_id", "text"))
    items = F.array_sort(F.array_distinct(F.transform("phrases", lambda p: p["item"].cast("string"))))
    near = F.array_distinct(F.transform("near_phrases", lambda p: p["item"]))
    return found.select(
        "doc_id", "n_words", leaks.words_hit(F.col("phrases")).alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        sha256_of(F.array_join(items, ",")).alias("items_sha256"), (F.size("phrases") > 0).alias("contaminated"),
        F.size(near).cast("long").alias("n_near_items"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.8 or more of their two-word shingles, and which one to keep."""
    return neardup.group(_table(spark, tables_dir, "documents", "doc_id", "text"), size=2).withColumnRenamed("id", "doc_id")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four folds in five; the fifth is held out."""
    docs = _table(spark, tables_dir, "documents", "doc_id", "text")
    labels = _table(spark, tables_dir, "labels", "doc_id", "toxic")
    model = toxicity.train(docs, labels.where(fold_of(F.col("doc_id"), 5) != 0))
    scored = toxicity.score(docs, model, score_col="score", keep=["doc_id"])
    return scored.select("doc_id", (fold_of(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document, learned from six folds in seven; the seventh is held out."""
    docs = _table(spark, tables_dir, "documents", "doc_id", "text")
    model = language_model.train(docs.where(fold_of(F.col("doc_id"), 7) != 2))
    scored = language_model.score(docs, model)
    return scored.select(F.col("id").alias("doc_id"), (fold_of(F.col("id"), 7) == 2).alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, without menus, adverts, footers and other matter around it."""
    pages = _table(spark, tables_dir, "pages", "page_id", "url", "html")
    texts = main_text.extract(pages, main_text.learn(pages), keep=["page_id", "url"])
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth vector, the five others with the highest inner product."""
    vectors = _table(spark, tables_dir, "embeddings", "vec_id", "embedding").select(
        "vec_id", top_vectors.whole_numbers(F.col("embedding")).alias("vector"))
    found = top_vectors.search(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)
    return found.withColumnRenamed("id", "vec_id")


def tokens_per_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BPE tokens of every line of every document; a document's lines add up to its tokens."""
    return token_counts.count(_table(spark, tables_dir, "documents", "doc_id", "text"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector along the 16 directions of largest variance, scaled so that each varies by one."""
    vectors = _table(spark, tables_dir, "embeddings", "vec_id", "embedding").select(
        "vec_id", whitening.whole_numbers(F.col("embedding")).alias("vector"))
    model = whitening.fit(vectors, components=16)
    explained = F.array(*(F.lit(float(x)) for x in model.explained)) if len(model.explained) else F.array().cast("array<double>")
    return (whitening.whiten(vectors, model).select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select(F.col("id").alias("vec_id"), (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                    "deviation", "whitened", explained[F.col("at")].alias("explained"), F.lit(model.identity_error).alias("identity_error")))


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by SimHash fingerprints of three-word shingles that differ in at most 3 bits."""
    groups = simhash.group(_table(spark, tables_dir, "documents", "doc_id", "text"))
    return groups.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of every language, among phrases of two to five words."""
    found = phrases.strongest(phrases.collocations(_table(spark, tables_dir, "documents", "lang", "text")), 2000)
    return found.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
