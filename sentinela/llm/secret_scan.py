"""Secret scan with a trigram inverted index.

A regular expression that needs certain texts can only match where their trigrams occur.  Each rule's regex is
turned into a Boolean query over trigrams (an OR of ANDs), the index lists the documents of every trigram, and
intersecting those lists leaves few candidates, whose whole texts the regex then checks.  A rule without
mandatory trigrams scans every text.  The index is built for the trigrams that some rule asks for; lists that
no query reads are left out.
"""

from __future__ import annotations

import re._constants as code
import re._parser as parser
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentinela.llm.columns import beside, lower_ascii


@dataclass(frozen=True)
class Rule:
    """What counts as a secret of one kind.

    ``pattern`` works alike in Java and Python; its leftmost, non-overlapping matches are taken.  A match shorter
    than ``min_chars``, or whose capture group ``group`` is shorter, is dropped.
    """

    kind: str
    pattern: str
    min_chars: int = 1
    group: int = 0


#: Assigned passwords and tokens, cloud access keys, long hexadecimal strings; then formats of known issuers.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}", 16),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
#: Alternatives followed in one regex; beyond that, the part in question no longer restricts the query.
MOST_ALTERNATIVES = 64
GAP = "\0"


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """The trigrams that a match must contain, in lower case: one of the sets, with all its members.

    An empty list means that the pattern can match without any mandatory trigram.
    """
    def texts(node) -> list[str]:
        """Every text a part can match, with GAP for what isn't fixed."""
        kind, value = node
        if kind is code.LITERAL and chr(value) != GAP:
            return [chr(value).lower()] if ord(chr(value).lower()[0]) < 128 else [GAP]
        if kind is code.SUBPATTERN:
            return sequence(value[3])
        if kind is code.BRANCH:
            return [x for branch in value[1] for x in sequence(branch)]
        if kind in (code.MAX_REPEAT, code.MIN_REPEAT):
            least, most, part = value
            if most == 1:
                return ["", *sequence(part)] if least == 0 else sequence(part)
            return [x + GAP for x in sequence(part)] if least else [GAP]
        if kind is code.IN and len(value) <= 8 and all(k is code.LITERAL for k, _ in value):
            return [x for part in value for x in texts(part)]
        return [""] if kind is code.AT else [GAP]

    def sequence(parts) -> list[str]:
        out = [""]
        for part in parts:
            more = texts(part)
            out = [a + b for a in out for b in (more if len(out) * len(more) <= MOST_ALTERNATIVES else [GAP])]
        return out

    found = {frozenset(run[i:i + 3] for run in x.split(GAP) for i in range(len(run) - 2))
             for x in sequence(parser.parse(pattern))}
    return [] if frozenset() in found else sorted((s for s in found if not any(o < s for o in found)), key=sorted)


def build_index(docs: DataFrame, id_col: str, text_col: str, trigrams: set[str]) -> DataFrame:
    """Postings (trigram, id) of the given trigrams over whole texts, letters taken in lower case."""
    either = "|".join(re_escape(t) for t in sorted(trigrams))
    found = F.regexp_extract_all(lower_ascii(F.col(text_col)), F.lit(f"(?=({either}))"), 1)
    return docs.select(F.col(id_col).alias("id"), F.explode(F.array_distinct(found)).alias("trigram"))


def re_escape(text: str) -> str:
    return "".join(c if c.isalnum() else f"\\x{ord(c):02x}" for c in text)


def candidates(index: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """Ids whose posting lists satisfy a rule's query: (id, kinds)."""
    spark = index.sparkSession
    rows = [(t, kind, n, len(group)) for kind, groups in queries.items() for n, group in enumerate(groups) for t in group]
    asked = spark.createDataFrame(rows, "trigram string, kind string, part int, needed int")
    every = (index.join(F.broadcast(asked), "trigram")  # as small as the rules' patterns
             .groupBy("id", "kind", "part").agg(F.count("*").alias("n"), F.first("needed").alias("needed")))
    return every.where("n >= needed").groupBy("id").agg(F.collect_set("kind").alias("kinds"))


def spans_of(text: Column, rule: Rule) -> Column:
    """The rule's matches in a text as structs (start, end, kind), counted in code points, end exclusive."""
    pattern = F.lit(rule.pattern)
    between = F.transform(F.split(text, rule.pattern, -1), F.char_length)
    whole = F.regexp_extract_all(text, pattern, 0)
    kept = F.transform(whole, F.char_length) if rule.group == 0 else F.transform(
        F.regexp_extract_all(text, pattern, rule.group), F.char_length)
    matches = F.arrays_zip(F.slice(between, F.lit(1), F.size(whole)).alias("before"),
                           F.transform(whole, F.char_length).alias("length"), kept.alias("kept"))
    empty = F.array().cast("array<struct<start:int,end:int,kept:int>>")
    placed = F.aggregate(
        matches, F.struct(F.lit(0).alias("at"), empty.alias("out")),
        lambda acc, m: F.struct(
            (acc["at"] + m["before"] + m["length"]).alias("at"),
            F.when(m["kept"] < rule.min_chars, acc["out"]).otherwise(F.concat(acc["out"], F.array(F.struct(
                (acc["at"] + m["before"]).alias("start"), (acc["at"] + m["before"] + m["length"]).alias("end"),
                m["kept"].alias("kept"))))).alias("out")),
        lambda acc: acc["out"])
    found = F.transform(placed, lambda m: F.struct(m["start"], m["end"], F.lit(rule.kind).alias("kind")))
    return F.when(text.rlike(rule.pattern), found)


SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
                                  T.StructField("kind", T.StringType())]))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text",
                 spans_col: str = "secrets") -> DataFrame:
    """Add each document's secrets as an array of (start, end, kind), by start and then in the order of the rules.

    Null and empty texts have none.  Rows may share an id or have none: every row's own text is checked.  A
    column named like the new one is replaced.
    """
    return beside(docs, [id_col, text_col], [spans_col], lambda d: _scan(d, rules, id_col, text_col, spans_col))


def _scan(docs: DataFrame, rules: tuple[Rule, ...], id_col: str, text_col: str, spans_col: str) -> DataFrame:
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    asked = {k: q for k, q in queries.items() if q}
    text = F.coalesce(F.col(text_col), F.lit(""))
    kinds = F.array(*(F.lit(r.kind) for r in rules))
    out = docs
    if asked:
        index = build_index(docs, id_col, text_col, {t for q in asked.values() for g in q for t in g})
        found = candidates(index, asked).withColumnRenamed("id", "_candidate").withColumnRenamed("kinds", "_kinds")
        out = docs.join(found, F.col(id_col).eqNullSafe(F.col("_candidate")), "left")
    else:
        out = docs.withColumn("_kinds", F.lit(None).cast("array<string>")).withColumn("_candidate", F.lit(None))
    parts = []
    for rule in rules:
        found = spans_of(text, rule)
        parts.append(F.when(F.array_contains("_kinds", rule.kind), found) if rule.kind in asked else found)
    every = F.flatten(F.array_compact(F.array(*(p.cast(SPANS) for p in parts))))
    ordered = F.array_sort(F.transform(every, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias("place"), s["end"].alias("end"), s["kind"].alias("kind"))))
    spans = F.transform(ordered, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return out.withColumn(spans_col, spans).drop("_kinds", "_candidate")


def redact(docs: DataFrame, text_col: str = "text", spans_col: str = "secrets", mark: str = "[secret]") -> DataFrame:
    """Replace every found span by ``mark``; overlapping spans become one.  Null texts stay null."""
    text = F.col(text_col)
    done = F.aggregate(
        F.col(spans_col), F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda acc, s: F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(s["start"] < acc["at"], acc["out"]).otherwise(F.concat(
                acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mark))).alias("out")),
        lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.char_length(text))))
    return docs.withColumn(text_col, F.when(F.size(spans_col) > 0, done).otherwise(text))
