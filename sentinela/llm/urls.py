"""URL filter: nested host and path rules applied by a sorted range join.

A host is written with its labels reversed ("com.example.www."), so a rule's host and all its subdomains are one
interval of keys, and the intervals of nested rules lie inside each other.  Hosts and interval borders are
sorted together; while passing over them, the stack of rules around the current place is known from the last
border.  Each URL then takes the longest rule of its host's stack whose path its own path starts with.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sentinela.llm.columns import beside, lower_ascii
from sentinela.operators.skew import salted_join
from sentinela.sources.tables import new_run_dir, write_snapshot

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host, its subdomains, and the paths under one path prefix."""

    host: str
    path: str
    verdict: str


RULES = (
    UrlRule("com", "/", "allow"),
    UrlRule("example.com", "/en/", "block"),
    UrlRule("www.example.com", "/en/", "allow"),
    UrlRule("net", "/es/", "block"),
    UrlRule("net", "/fr/", "block"),
)


def url_host(url: Column) -> Column:
    """Host in lower case; empty without one."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")))


def url_path(url: Column) -> Column:
    """Path without query and fragment; empty without one."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def rule_table(spark, rules: tuple[UrlRule, ...]) -> DataFrame:
    return spark.createDataFrame([(r.host, r.path, r.verdict) for r in rules], "host string, path string, verdict string")


def borders(rules: DataFrame) -> DataFrame:
    """The ends of every rule host's interval, each with the stack of rules that hold from there on."""
    rule = F.struct((F.length("host") + F.length("path")).alias("length"), F.length("host").alias("host_length"),
                    "path", F.concat("host", "path").alias("rule"), "verdict")
    own = rules.groupBy(host_key(lower_ascii(F.col("host"))).alias("key")).agg(F.collect_set(rule).alias("rules"))
    labels = F.split(F.expr("left(key, length(key) - 1)"), r"\.")
    above = own.select("key", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda n: F.concat(F.array_join(F.slice(labels, F.lit(1), n), "."), F.lit(".")))).alias("outer"))
    stacks = above.join(own.select(F.col("key").alias("outer"), "rules"), "outer").groupBy("key").agg(
        F.flatten(F.collect_list("rules")).alias("inside"),
        F.flatten(F.collect_list(F.when(F.col("outer") != F.col("key"), F.col("rules")))).alias("outside"))
    # "/" is the character after ".", and no host contains it: it closes the interval.
    end = F.concat(F.expr("left(key, length(key) - 1)"), F.lit("/"))
    return stacks.select(F.explode(F.array(
        F.struct("key", F.col("inside").alias("stack")), F.struct(end.alias("key"), F.col("outside").alias("stack")))).alias("b")).select("b.*")


def rules_around(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """For each distinct host, the stack of rules whose interval holds it: (host, stack)."""
    spark = hosts.sparkSession
    points = hosts.select("host", host_key(F.col("host")).alias("key"), F.lit(True).alias("point"))
    events = points.unionByName(borders(rules).withColumn("point", F.lit(False)), allowMissingColumns=True)
    # Range partitions in key order; written, so that a block keeps its number if a task is run again.
    blocks = write_snapshot(events.repartitionByRange("key", "point").withColumn("block", F.spark_partition_id()),
                            new_run_dir(spark, "url-blocks"))
    # What holds at the start of a block is what held at the last border before it: one row per block.
    last = blocks.groupBy("block").agg(F.max_by("stack", F.when(~F.col("point"), F.col("key"))).alias("stack"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("block", F.last("stack", ignorenulls=True).over(before).alias("carried"))
    here = Window.partitionBy("block").orderBy("key", "point").rowsBetween(Window.unboundedPreceding, 0)
    swept = blocks.withColumn("stack", F.last("stack", ignorenulls=True).over(here)).where("point")
    return swept.join(carried, "block").select("host", F.coalesce("stack", "carried").alias("stack"))


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES, default: str = "allow", url_col: str = "url") -> DataFrame:
    """Add host, path, the rule that decides and its verdict (``default`` where no rule fits).

    The longest fitting rule wins, then the one with the longer host.  Null URLs and those without ``://`` have
    an empty host and path and get the default.  Repeated rows are judged alike; columns named like a new one
    are replaced.
    """
    return beside(pages, [url_col], ["host", "path", "rule", "verdict"], lambda p: _judge(p, rules, default, url_col))


def _judge(pages: DataFrame, rules: tuple[UrlRule, ...], default: str, url_col: str) -> DataFrame:
    pages = pages.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))})
    stacks = rules_around(pages.select("host").distinct(), rule_table(pages.sparkSession, rules)).withColumnRenamed("stack", "_stack")
    best = F.array_max(F.filter("_stack", lambda r: F.startswith(F.col("path"), r["path"])))
    return (salted_join(pages, stacks, ["host"], "left").withColumn("_best", best)
            .select(*pages.columns, F.col("_best.rule").alias("rule"), F.coalesce("_best.verdict", F.lit(default)).alias("verdict")))
