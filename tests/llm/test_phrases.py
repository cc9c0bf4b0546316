"""Collocations against plain counts of all phrases, on made-up texts; filters against the pairs they hold."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from sentinela.llm import phrases


def plain_collocations(docs, min_count, contained=100):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, 6):
                counts[lang].update(tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    out = set()
    for lang, c in counts.items():
        frequent = {p: a for p, a in c.items() if a >= min_count}
        inner = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1)
                 if j - i < len(p) and 100 * a >= contained * c[p[i:j]]}
        for p, a in frequent.items():
            if len(p) > 1 and p not in inner:
                score, k = min((1000 * a * words[lang] // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
                out.add((lang, " ".join(p), a, c[p[:k]], c[p[k:]], words[lang], score))
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["the", "of", "New", "York", "new", "é", "日本", "it's", "a\x01b", "\x00", "red-hot", " x"]
    docs = [(rng.choice(["en", "fr", None, "und"]),
             "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", ",", "\n", "\x0b"]) for _ in range(rng.randint(0, 60)))) for _ in range(300)]
    docs += [("en", None), ("en", ""), ("xx", " . ! "), ("de", "one phrase repeated here. " * 5000)] + [("en", "copied text of the whole line")] * 200
    return docs


@pytest.mark.parametrize("min_count,contained", [(3, 100), (40, 100), (5, 60)])
def test_collocations_equal_plain_counts(spark, texts, min_count, contained):
    rows = [(lang, text, 1) for lang, text in texts]
    docs = spark.createDataFrame(rows, "lang string, text string, a int").repartition(6)
    got = [tuple(r) for r in phrases.collocations(docs, min_count, contained=contained).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_collocations(texts, min_count, contained)


def test_ranks_follow_score_count_and_bytes(spark):
    rows = [("a", "x z", 5, 9), ("a", "x é", 5, 9), ("a", "x a", 4, 9), ("a", "y", 1, 10), ("b", "q", 1, 1)]
    df = spark.createDataFrame(rows, "lang string, phrase string, a long, score long")
    got = sorted((r.lang, r["rank"], r.phrase) for r in phrases.strongest(df, 3).collect())
    assert got == [("a", 1, "y"), ("a", 2, "x z"), ("a", 3, "x é"), ("b", 1, "q")]


def test_scores_beyond_64_bits_are_exact(spark):
    big = 10**12 + 39
    df = spark.createDataFrame([(big, 9 * 10**12 + 1, [2 * big, 3 * big, big], [4 * big, 5 * big, big])],
                               "a long, n long, prefixes array<long>, suffixes array<long>")
    cut = df.select(phrases.weakest_cut().alias("c")).first().c
    assert tuple(cut) == min((1000 * big * (9 * 10**12 + 1) // (l * r), k, l, r) for k, l, r in [(1, 2 * big, 5 * big), (2, 3 * big, 4 * big)])


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


@pytest.mark.parametrize("bits", [20, 23, 32, 41])
def test_filters_hold_every_pair_and_count(bits):
    rng = np.random.default_rng(bits)
    ids = rng.integers(1, 1 << bits, (2, 5000), dtype=np.uint64)
    left, right = phrases.permute(*ids, bits)
    assert np.array_equal(phrases.restore(left, right, bits), ids) and max(left.max(), right.max()) < 1 << bits
    order = np.lexsort((right, left))
    left, right, counts = left[order], right[order], rng.choice([1, 2, 254, 255, 256, 10**12], 5000)
    filter_ = phrases.QuotientFilter(bits, ranges=4)
    cuts = np.searchsorted(left >> np.uint64(bits - 4), np.arange(17))
    for number, (a, b) in enumerate(zip(cuts, cuts[1:])):
        back = filter_.unpack(number, *filter_.pack(left[a:b], right[a:b], counts[a:b]))
        assert all(np.array_equal(x, y[a:b]) for x, y in zip(back, (left, right, counts)))
