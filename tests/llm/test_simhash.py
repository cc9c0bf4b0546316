"""SimHash fingerprints and their groups against plain counts and all pairs, on made-up texts and fingerprints."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from sentinela.llm import simhash

ODD_TEXTS = [None, "", " \t\n", "a", "one two", "ONE  two", "one two three", "one two three four", "x y " * 40_000, "é 日本 \x1c b"]


def plain_fingerprint(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, bits=3):
    component = list(range(len(prints)))
    changed = True
    while changed:
        near = [min(component[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= bits) for p in prints]
        changed, component = near != component, near
    return component


def test_golay_code_corrects_three_errors():
    assert len(set(simhash.ERRORS.tolist())) == 2048
    rng = np.random.default_rng(0)
    words = rng.integers(0, 1 << 23, 5000)
    number = simhash.codeword(words)
    near = words ^ simhash.ERRORS[[_remainder(w) for w in words.tolist()]]
    assert all(_remainder(w) == 0 for w in near.tolist()) and np.array_equal(near >> 11, number)
    assert np.bitwise_count(near ^ words).max() <= 3
    for flips in ((1,), (3, 9), (0, 11, 22)):
        changed = near ^ sum(1 << f for f in flips)
        assert np.array_equal(simhash.codeword(changed), number)


def _remainder(word):
    for place in range(22, 10, -1):
        if word >> place & 1:
            word ^= simhash.GENERATOR << place - 11
    return word


def test_fingerprints_that_differ_in_three_bits_share_a_bucket():
    rng = random.Random(5)
    prints = [rng.getrandbits(64) for _ in range(3000)]
    others = [p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for p in prints]
    buckets = []
    for some in (prints, others):
        row, bucket = simhash.bucket_keys(np.array(some, np.uint64))
        buckets.append([set(b.tolist()) for b in np.split(bucket, np.searchsorted(row, np.arange(1, len(some))))])
    assert all(a & b for a, b in zip(*buckets))


def test_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)  # cut large buckets here too; workers get the fingerprints in parts
    rng = random.Random(7)
    line = [rng.choice("abcdefghij") * 3 for _ in range(400)]
    texts = [*ODD_TEXTS]
    for _ in range(60):
        text = line[:]
        for _ in range(rng.randint(0, 3)):
            text[rng.randrange(400)] = "changed"
        texts.append(" ".join(text))
    texts += [" ".join(rng.choices(line, k=30)) for _ in range(30)] + [texts[-1].upper()] * 50
    rows = [(i, t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint long").repartition(4)
    got = {r.id: r for r in simhash.group(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [got[i].fingerprint % 2**64 for i in range(len(texts))] == prints
    assert [got[i].component_id for i in range(len(texts))] == plain_components(prints)
    assert len({got[i].component_id for i in range(10, 70)}) < 60


def test_large_bucket_of_a_dense_group():
    rng = random.Random(9)
    base = rng.getrandbits(64)
    prints = np.unique(np.array([base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(900)], np.uint64))
    links = simhash.close_links(np.zeros(len(prints), np.int64), prints, 3)
    at = {p: i for i, p in enumerate(prints.tolist())}
    root = list(range(len(prints)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        assert (a ^ b).bit_count() <= 3
        root[max(find(at[a]), find(at[b]))] = min(find(at[a]), find(at[b]))
    assert [find(i) for i in range(len(prints))] == plain_components(prints.tolist())
    assert len(links) < len(prints)


def test_no_documents(spark):
    assert simhash.group(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_rows_without_or_with_the_same_id(spark):
    docs = spark.createDataFrame([(None, "a b"), (4, "a b"), (4, "c d"), (None, "alone here")], "doc_id long, text string")
    got = sorted(((r.id, r.component_id) for r in simhash.group(docs).collect()), key=repr)
    assert got == [(4, 4), (4, 4), (None, 4), (None, None)]
