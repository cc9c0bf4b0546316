"""Benchmark decontamination with a positional inverted index.

The index stores where every benchmark term stands in the documents: (term, document, position).  A window of
consecutive benchmark words is searched from its rarest terms: their posting lists, shifted by the terms'
offsets in the window, are intersected, which leaves few places; there the whole window is compared with the text.

Near phrases have a few words replaced, added or missing.  A window is cut into one part more than words may
change, so one part at least stands whole in the text, wherever the changes are and however rare the changed
words.  Places of the parts are looked up, and from there the words on both sides are compared by edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sentinela.llm.columns import beside, broadcast_if_small, lower_ascii
from sentinela.sources.tables import new_run_dir, write_snapshot

#: Runs of digits, letters a-z and characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    return F.coalesce(F.regexp_extract_all(lower_ascii(text), F.lit(WORD), 0), F.array().cast("array<string>"))


def windows(items: DataFrame, length: int, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Every run of ``length`` words of an item, or all its words if it has fewer: (item, start, window)."""
    split = items.select(F.col(item_col).alias("item"), words(F.col(text_col)).alias("words")).where(F.size("words") > 0)
    starts = F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - length, F.lit(0)))).alias("start")
    return split.select("item", "words", starts).select(
        "item", "start", F.slice("words", F.col("start") + 1, F.lit(length)).alias("window")).distinct()


def build_index(docs: DataFrame, terms: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Postings (term, id, position) over whole texts for the given terms, stored in the shared folder.

    Terms are kept as 64-bit hashes; a collision can only add a candidate, which the comparison then drops.
    """
    places = docs.select(F.col(id_col).alias("id"), F.posexplode(words(F.col(text_col))).alias("position", "word"))
    postings = places.join(broadcast_if_small(terms), "word").select("term", "id", "position")
    return write_snapshot(postings, new_run_dir(docs.sparkSession, "positional-index"))


def rarest_pairs(searched: DataFrame, index: DataFrame) -> DataFrame:
    """For each window the places and terms of its two rarest words; windows with an absent word go.

    Windows of an item that share the pair become one row: (item, at_1, term_1, at_2, term_2, starts).
    """
    counts = broadcast_if_small(index.groupBy("term").count())
    each = searched.select("item", "start", F.size("window").alias("length"), F.posexplode("window").alias("offset", "word"))
    each = each.select("item", "start", "length", F.xxhash64("word").alias("term"), (F.col("start") + F.col("offset")).alias("at"))
    ranked = each.join(counts, "term").groupBy("item", "start").agg(
        F.count("*").alias("found"), F.first("length").alias("length"),
        F.sort_array(F.collect_list(F.struct("count", "at", "term"))).alias("by_count"))
    first, second = F.col("by_count")[0], F.element_at("by_count", F.least(F.size("by_count"), F.lit(2)))
    return ranked.where("found = length").select(
        "item", "start", first["at"].alias("at_1"), first["term"].alias("term_1"),
        second["at"].alias("at_2"), second["term"].alias("term_2"),
    ).groupBy("item", "at_1", "term_1", "at_2", "term_2").agg(F.collect_list("start").alias("starts"))


def places(index: DataFrame, pairs: DataFrame) -> DataFrame:
    """Where both rarest words of a window stand as far apart as in the item: (id, item, start, at)."""
    pairs = write_snapshot(pairs, new_run_dir(index.sparkSession, "rarest-pairs"))
    first = index.withColumnRenamed("term", "term_1").join(broadcast_if_small(pairs), "term_1").select(
        "id", "item", "starts", "term_2", (F.col("position") - F.col("at_1")).alias("shift"),
        (F.col("position") - F.col("at_1") + F.col("at_2")).alias("position"))
    second = index.withColumnRenamed("term", "term_2").join(
        broadcast_if_small(pairs.select("term_2").distinct()), "term_2", "left_semi").withColumnRenamed("id", "other")
    both = first.alias("f").join(
        second.alias("s"), F.col("f.id").eqNullSafe(F.col("s.other")) & (F.col("f.term_2") == F.col("s.term_2"))
        & (F.col("f.position") == F.col("s.position")), "left_semi")
    return both.select("id", "item", "shift", F.explode("starts").alias("start")).select(
        "id", "item", "start", (F.col("shift") + F.col("start")).alias("at")).where("at >= 0").distinct()


def _run(words: Column, at: Column, length: int) -> Column:
    """Hash of ``length`` words from a place on."""
    return F.xxhash64(*(F.get(words, at + i) for i in range(length)))


def part_places(docs: DataFrame, searched: DataFrame, near: int, id_col: str = "doc_id", text_col: str = "text") -> list[DataFrame]:
    """Where a part of a window stands in a text: (id, item, at, window, offset, part), one table for each length of parts.

    ``at`` is the place of the part, ``offset`` its place in the window and ``part`` its length.  Windows of at most
    ``near`` words have no parts: all of their words could change.
    """
    sized = searched.withColumn("part", F.floor(F.size("window") / (near + 1)).cast("int"))
    split = docs.select(F.col(id_col).alias("id"), words(F.col(text_col)).alias("words"))
    out = []
    for (part,) in sized.where("part > 0").select("part").distinct().collect():  # at most the window's length / (near + 1)
        parts = sized.where(F.col("part") == part).withColumn("offset", F.explode(F.array(*(F.lit(i * part) for i in range(near + 1)))))
        parts = parts.select("item", "window", "offset", "part", _run(F.col("window"), F.col("offset"), part).alias("run")).distinct()
        runs = split.select("id", F.posexplode(F.transform("words", lambda _, i: _run(F.col("words"), i, part))).alias("at", "run"))
        out.append(runs.join(broadcast_if_small(parts, 200_000), "run").select("id", "item", "at", "window", "offset", "part"))
    return out


def _near_phrases(found: Column, words_: Column, length: int, near: int) -> Column:
    """The places of parts around which 1 to ``near`` words of the window are replaced, added or missing: (item, at, length)."""
    # One character for each word of the window and one for all others, so that texts of them have the words' edit distance.
    letters = F.lit("".join(chr(0x4E00 + i) for i in range(length + 1)))
    spell = lambda ws, window: F.array_join(F.transform(ws, lambda w: F.substring(letters, F.array_position(window, w).cast("int") + 1, F.lit(1))), "")
    begin = lambda c: F.greatest(c["at"] - c["offset"] - near, F.lit(0))
    around = lambda c: F.slice(words_, begin(c) + 1, F.size(c["window"]) + 2 * near)
    likely = F.filter(found, lambda c: F.size(F.array_except(c["window"], around(c))) <= near)
    spelt = F.transform(likely, lambda c: F.struct(
        c["item"].alias("item"), c["at"].alias("at"), c["offset"].alias("offset"), c["part"].alias("part"),
        (c["at"] - begin(c)).alias("before"), spell(c["window"], c["window"]).alias("window"), spell(around(c), c["window"]).alias("text")))

    def best(side: Column, text) -> Column:
        """Fewest changes between one side of the window and as many words of the text, or up to ``near`` more or fewer."""
        tries = ((abs(more), text(F.greatest(F.char_length(side) + more, F.lit(0)))) for more in range(-near, near + 1))
        return F.array_min(F.array(*(F.struct(F.levenshtein(side, t).alias("changes"), F.lit(more).alias("more"), F.char_length(t).alias("length")) for more, t in tries)))

    def compare(c: Column) -> Column:
        end = c["before"] + c["part"]
        left = best(F.substring(c["window"], F.lit(1), c["offset"]),
                    lambda n: F.substring(c["text"], c["before"] - F.least(n, c["before"]) + 1, F.least(n, c["before"])))
        right = best(F.substring(c["window"], c["offset"] + c["part"] + 1, F.char_length(c["window"])), lambda n: F.substring(c["text"], end + 1, n))
        same = F.substring(c["window"], c["offset"] + 1, c["part"]) == F.substring(c["text"], c["before"] + 1, c["part"])
        return F.struct(c["item"].alias("item"), c["at"].alias("at"), c["part"].alias("part"), same.alias("same"), left.alias("left"), right.alias("right"))

    compared = F.filter(F.transform(spelt, compare), lambda c: c["same"] & (c["left"]["changes"] + c["right"]["changes"]).between(1, near))
    return F.array_distinct(F.transform(compared, lambda c: F.struct(
        c["item"].alias("item"), (c["at"] - c["left"]["length"]).alias("at"), (c["left"]["length"] + c["part"] + c["right"]["length"]).alias("length"))))


def find_leaks(docs: DataFrame, items: DataFrame, length: int = 10, near: int = 2, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Add to each document: ``n_words``; ``phrases``, the exact windows in it as (item, at, length); and
    ``near_phrases``, the passages that 1 to ``near`` replaced, added or missing words tell from a window.

    Null and empty texts have no words and no phrases, and an item without words isn't searched.  Rows that
    share an id or have none are each judged by their own text, and so are items.  Columns named like a new one are replaced.
    With ``near`` 0 only exact windows are searched.
    """
    return beside(docs, [id_col, text_col], ["n_words", "phrases", "near_phrases"],
                  lambda d: _find(d, items, length, near, id_col, text_col, item_col, item_text_col))


def _find(docs: DataFrame, items: DataFrame, length: int, near: int, id_col: str, text_col: str, item_col: str, item_text_col: str) -> DataFrame:
    spark = docs.sparkSession
    # Ids may repeat or be missing, so every item is known by a number until the end.
    numbered = items.select(F.col(item_col).alias("_id"), F.col(item_text_col).alias("text"), F.monotonically_increasing_id().alias("item"))
    numbered = write_snapshot(numbered, new_run_dir(spark, "benchmark-items"))
    searched = write_snapshot(windows(numbered, length, "item", "text"), new_run_dir(spark, "benchmark-windows"))
    terms = searched.select(F.explode("window").alias("word")).distinct().withColumn("term", F.xxhash64("word"))
    index = build_index(docs, terms, id_col, text_col)
    found = places(index, rarest_pairs(searched, index)).join(broadcast_if_small(searched, 200_000), ["item", "start"])
    found = found.select("id", "item", "at", "window", F.lit(0).alias("offset"), F.lit(0).alias("part"))  # no part: the whole window
    for more in part_places(docs, searched, near, id_col, text_col) if near else ():
        found = found.union(more)
    found = found.join(broadcast_if_small(numbered.select("item", "_id")), "item").drop("item").withColumnRenamed("_id", "item")
    by_doc = found.groupBy(F.col("id").alias("_id")).agg(F.collect_set(F.struct("item", "at", "window", "offset", "part")).alias("_found"))
    joined = docs.join(by_doc, F.col(id_col).eqNullSafe(F.col("_id")), "left").withColumn("_words", words(F.col(text_col)))
    joined = joined.withColumn("_found", F.coalesce("_found", F.array().cast(by_doc.schema["_found"].dataType)))
    exact = F.filter("_found", lambda c: (c["part"] == 0) & (F.slice("_words", c["at"] + 1, F.size(c["window"])) == c["window"]))
    return (joined.withColumn("n_words", F.size("_words").cast("long"))
            .withColumn("phrases", F.transform(exact, lambda c: F.struct(c["item"].alias("item"), c["at"].alias("at"), F.size(c["window"]).alias("length"))))
            .withColumn("near_phrases", _near_phrases(F.filter("_found", lambda c: c["part"] > 0), F.col("_words"), length, near))
            .drop("_id", "_found", "_words"))


def words_hit(phrases: Column) -> Column:
    """Number of words inside any of the phrases."""
    return F.size(F.array_distinct(F.flatten(F.transform(
        phrases, lambda p: F.sequence(p["at"], p["at"] + p["length"] - 1))))).cast("long")
