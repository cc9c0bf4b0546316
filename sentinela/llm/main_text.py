"""Main text of web pages by the maximum-scoring run of words and tags.

A page is read as one row of words and tags.  Words score by where they stand (their block element, whether in
a link, how long the block is), tags cost a little, and one pass over the row finds the run with the highest
sum: the article.  Menus, adverts, notices and the like are left out before, so they cost nothing where they stand
between the parts of an article.  The scores are learned from pages that mark their article themselves with ``<article>`` or
``<main>``; the marks are not looked at when a page is read, so unmarked pages are read alike.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentinela.llm.bpe import chunks

#: Comments, elements whose content is no text, and tags; ``<`` before anything else is text.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b[^>]*/>|<(script|style|noscript|template|textarea|title|svg|iframe|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^"'>]|"[^"]*"|'[^']*')*+)>|<[!?/a-z][^>]*>""", re.I | re.S)
#: Elements inside a line; every other one ends a block of text.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold article text, and names in a class, id or role that say the same.  A name counts as a
#: whole: ``comments-list`` is one, but ``comments-open`` and ``has-sidebar`` tell something of an article's container.
OUTSIDE = frozenset("nav footer aside form button menu dialog head".split())
_SAYS = (r"ads?|advert[a-z]*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|nav[a-z]*|newsletter|notice|popup"
         r"|promo[a-z]*|related|replies|share|sharing|sidebar|social|sponsor[a-z]*|subscribe|widget")
_BESIDE = (r"site|page|post|entry|main|top|bottom|primary|secondary|global|mobile|sticky|box|bar|area|lists?|items?|section|block|wrap|wrapper"
           r"|container|inner|links?|text|message|form|slot|unit|icons?|buttons?|title|header|thread|modal|overlay|policy|\d[\dx]*")
NOTICE = re.compile(rf"(?:(?:{_SAYS}|{_BESIDE})[-_]+)*(?:{_SAYS})(?:[-_]+(?:{_SAYS}|{_BESIDE}))*", re.I)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.I)
MARKED = frozenset(("article", "main"))
#: Elements that are not outside whatever their names say.
EXEMPT = MARKED | {"html", "body"}
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: What comes first after the start of a form: its end, or a part of a page that some servers wrap in one form.
AFTER_FORM = re.compile(r"</?form\b|<(main|article|nav|footer|h1)\b", re.I)

#: Words seen inside and outside of articles before any page is read: what is known of HTML in general.
KNOWN = {"p": (60, 20), "heading": (400, 5), "li": (10, 15), "td": (10, 10), "div": (10, 15), "other": (10, 10),
         "link": (10, 60), "text": (60, 40), "short": (20, 30), "long": (60, 15)}
TAG_COST = 0.3


def blocks(page: str) -> Iterator[tuple[str, int, tuple[str, ...], bool, int]]:
    """Blocks of text in page order: (text, words in it, features, whether in a marked article, tags since the last inside)."""
    # Open elements: name, whether outside, kind of place, whether in a marked article, whether in a header.
    stack: list[tuple[str, bool, str, bool, bool]] = [("", False, "other", False, False)]
    opened: Counter[str] = Counter()
    text: list[str] = []
    linked = tags = at = 0
    in_link = False

    def block() -> Iterator[tuple[str, int, tuple[str, ...], bool, int]]:
        nonlocal linked, tags
        words = html.unescape("".join(text)).split()
        if words:
            _, outside, place, marked, header = stack[-1]
            if outside or header and place != "heading":
                place = "outside"
            yield (" ".join(words), len(words), (place, "link" if 2 * linked > len(words) else "text", "long" if len(words) > 10 else "short"),
                   marked and place != "outside", tags)
            if place != "outside":
                tags = 0
        text.clear()
        linked = 0

    for m in TOKEN.finditer(page):
        piece = page[at:m.start()]
        at = m.end()
        text.append(piece)
        if in_link:
            linked += len(piece.split())
        name = (m[3] or "").lower()
        if not name:
            continue  # a comment, a declaration or an element without text
        tags += not stack[-1][1]
        if name == "a":
            in_link = not m[2]
        if name in INLINE:
            continue
        if name == "br":
            text.append(" ")
            continue
        yield from block()
        if m[2]:
            closed = "" if opened[name] else name
            while closed != name:
                closed = stack.pop()[0]
                opened[closed] -= 1
        elif name not in VOID:
            if stack[-1][0] == "p" or stack[-1][0] == name == "li":
                opened[stack.pop()[0]] -= 1  # left open
            said = " ".join(x.strip("\"'") for x in ATTRIBUTE.findall(m[4])).split() if "=" in m[4] and name not in EXEMPT else ()
            _, outside, place, marked, header = stack[-1]
            own = name in OUTSIDE or any(NOTICE.fullmatch(x) for x in said)
            if name == "form" and (after := AFTER_FORM.search(page, at)) and after[1]:
                own = False  # it holds the whole page
            tags -= own and not outside
            # The page's body and <main> are no part of a menu or notice, whatever is open around them.
            outside = own or outside and name not in ("body", "main")
            if name not in MARKED:
                place = "heading" if name in HEADINGS else name if name in KNOWN else "other"
            stack.append((name, outside, place, marked or name in MARKED, header or name == "header"))
            opened[name] += 1
    text.append(page[at:])
    yield from block()


def best_run(page: str, weights: dict[str, float]) -> str:
    """The text of the run with the highest sum of scores, without the parts that never belong to an article."""
    found = [block for block in blocks(page) if block[2][0] != "outside"]
    best = total = 0.0
    begin, run = 0, (0, 0)
    for i, (_, words, features, _, tags) in enumerate(found):
        total -= TAG_COST * tags
        if total <= 0:
            total, begin = 0.0, i
        total += words * max(-3.0, sum(weights[f] for f in features))
        if total > best:
            best, run = total, (begin, i + 1)
    return " ".join(text for text, *_ in found[slice(*run)])


def learn(pages: DataFrame, rows: int = 2_000, html_col: str = "html") -> dict[str, float]:
    """Log odds of the features of words, from ``rows`` pages that mark their article, picked by hash.

    Further copies of the last page picked count too.
    Without such pages the general knowledge of HTML in ``KNOWN`` decides.
    """
    marked = pages.select(F.col(html_col).alias("text")).where(F.col("text").rlike(r"(?i)<(article|main)\b"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[tuple[str, bool]] = Counter()
        for batch in batches:
            for page in batch.column("text").to_pylist():
                for _, words, features, inside, _ in blocks(page):
                    seen.update({(f, inside): words for f in features})
        yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in seen], pa.string()), pa.array([k[1] for k in seen], pa.bool_()),
                                          pa.array(list(seen.values()), pa.int64())], names=["feature", "inside", "n"])

    # Only hashes are sorted; the pages themselves stay where they are read.
    picked = F.xxhash64("text")
    last = marked.select(picked.alias("hash")).orderBy("hash").limit(rows).agg(F.max("hash")).first()[0]
    chosen = marked.where(picked <= F.lit(last).cast("long"))
    totals = chosen.mapInArrow(count, "feature string, inside boolean, n long").groupBy("feature").agg(
        F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"), F.sum("n").alias("n")).collect()  # one row per feature
    seen = {r["feature"]: (r["inside"], r["n"] - r["inside"]) for r in totals}
    return {f: math.log((seen.get(f, (0, 0))[0] + a + 1) / (seen.get(f, (0, 0))[1] + b + 1)) / 3 for f, (a, b) in KNOWN.items()}


def extract(pages: DataFrame, weights: dict[str, float], html_col: str = "html", text_col: str = "text",
            keep: list[str] | None = None) -> DataFrame:
    """Add the main text of every whole page: white space in one blank, blocks joined by one blank.

    Null, empty and textless pages give an empty text.  A column named like the new one is replaced.
    """
    keep = [c for c in (pages.columns if keep is None else keep) if c != text_col]
    schema = T.StructType([*(pages.schema[c] for c in keep), T.StructField(text_col, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in chunks(batch, html_col):
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in keep), pa.array([best_run(t, weights) for t in texts], pa.string())],
                                                 names=[*keep, text_col])

    return pages.select(*dict.fromkeys([*keep, html_col])).mapInArrow(run, schema)
