"""Toxic language by a subsequence string kernel and a support vector machine.

Two strings are alike if they share many subsequences of four characters; a subsequence may skip characters,
and counts less the further it is spread.  So an insult is still found with characters put in ("id-i.ot"),
digits for letters ("1d1ot") or an unknown ending.  Landmarks are beginnings of words that are typical of
documents labelled toxic.  A document is described by how much of each landmark its words hold together; the
Nystroem map turns that into coordinates in which a linear support vector machine separates the labels, and a
logistic curve turns its margin into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentinela.llm.bpe import chunks
from sentinela.llm.columns import lower_ascii
from sentinela.llm.shingles import hashes_of, split_words
from sentinela.sources.tables import new_run_dir, write_snapshot

#: Characters in a subsequence, the furthest it may spread, and its weight per character skipped.
LENGTH, SPREAD, DECAY = 4, 7, 0.6
#: Where the characters of a subsequence stand, counted from its first one.
SHAPES = [(0, *rest) for rest in combinations(range(1, SPREAD), LENGTH - 1)]
#: Parts of a landmark found below this share count as chance.
LEAST = 0.35

#: 5-bit codes: letters, digits and signs that are read as letters, other characters by their bytes; 0 is left out.
CODE = np.zeros(256, np.int64)
CODE[ord("a"):ord("z") + 1] = np.arange(1, 27)
for sign, letter in {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}.items():
    CODE[ord(sign)] = CODE[ord(letter)]
CODE[0x80:] = 27 + np.arange(128) % 5


def subsequences(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Subsequences of words in a row of bytes, one shape at a time: (number of the word, code, weight)."""
    sizes = ends - starts
    of = np.repeat(np.arange(len(starts)), sizes)
    codes = CODE[data[np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[of]]]
    of, codes = of[codes > 0], codes[codes > 0]  # other signs only stand between the letters
    room = np.cumsum(np.bincount(of, minlength=len(starts)))[of] - np.arange(len(of))
    codes = np.concatenate([codes, np.zeros(SPREAD, np.int64)])
    signs = [codes[k:k + len(of)] * (room > k) for k in range(SPREAD)]
    for shape in SHAPES:
        code = np.zeros(len(of), np.int64)
        for k in shape:
            code = code << 5 | signs[k]
        there = signs[shape[-1]] > 0
        yield of[there], code[there], DECAY ** (shape[-1] - LENGTH + 1)


@dataclass
class Kernel:
    """Landmark strings with the subsequences that they hold."""

    landmarks: list[str]

    def __post_init__(self):
        if not self.landmarks:
            return
        data, starts, _ = split_words(self.landmarks)
        ends = np.array([s + len(t.encode()) for s, t in zip(starts, self.landmarks)])
        weights: dict[int, np.ndarray] = {}
        for of, codes, weight in subsequences(data, starts, ends):
            for i, c in zip(of.tolist(), codes.tolist()):
                weights.setdefault(c, np.zeros(len(self.landmarks)))[i] += weight
        self.row_of = np.zeros(1 << 5 * LENGTH, np.int32)
        self.row_of[list(weights)] = np.arange(1, len(weights) + 1)
        held = np.array([np.zeros(len(self.landmarks)), *weights.values()])
        self.held = held / np.maximum((held ** 2).sum(axis=0), 1e-9)  # a landmark holds all of itself
        self.most = self.held.max(axis=1)

    def of_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words that hold a fair share of some landmark, and their shares of every landmark."""
        found = []
        for of, codes, weight in subsequences(data, starts, ends):
            rows = self.row_of[codes]
            some = rows > 0
            found.append((of[some], rows[some], np.full(some.sum(), weight)))
        of, rows, weights = (np.concatenate(x) for x in zip(*found))
        at_most = np.bincount(of, weights * self.most[rows], minlength=len(starts))
        some = at_most[of] >= LEAST
        of, rows, weights = of[some], rows[some], weights[some]
        order = np.argsort(of, kind="stable")
        of, rows, weights = of[order], rows[order], weights[order]
        words, first = np.unique(of, return_index=True)
        if not len(words):
            return words, np.zeros((0, len(self.landmarks)))
        shares = np.add.reduceat(self.held[rows] * weights[:, None], first)
        return words, np.where(shares < LEAST, 0, np.minimum(shares, 1))

    def of_texts(self, texts: list[str]) -> np.ndarray:
        """For every text what its words hold of each landmark: the logarithm of the sum, and the sum by length."""
        if not self.landmarks:
            return np.zeros((len(texts), 0))
        out = np.zeros((len(texts), len(self.landmarks)))
        length = np.ones((len(texts), 1))
        data, starts, of = split_words([join_spelled(t) for t in texts])
        if len(starts):
            _, first, same = np.unique(hashes_of(data, starts), return_index=True, return_inverse=True)
            spaces = np.flatnonzero(np.isin(data, (0x20, 9, 10, 11, 12, 13)))
            begin = starts[first]
            words, shares = self.of_words(data, begin, spaces[np.searchsorted(spaces, begin)])
            place = np.full(len(first), -1)
            place[words] = np.arange(len(words))
            hit = np.flatnonzero(place[same] >= 0)
            np.add.at(out, of[hit], shares[place[same[hit]]])
            length += np.bincount(of, minlength=len(texts))[:, None]
        return np.hstack([np.log1p(out), out / np.sqrt(length)])


def join_spelled(text: str) -> str:
    """Add words spelled with blanks between four or more single characters ("i d i o t") in one piece."""
    words, run, extra = text.split(), [], []
    if sum(map(len, words)) < 4 * len(words) or " " in text:
        for w in [*words, "  "]:
            if len(w) == 1:
                run.append(w)
                continue
            if len(run) >= 4:
                extra.append("".join(run))
            run = []
    return " ".join([text, *extra]) if extra else text


@dataclass
class Model:
    """Kernel, Nystroem map with the machine's weights folded in, and the logistic curve over the margin."""

    kernel: Kernel
    weights: np.ndarray
    bias: float
    curve: tuple[float, float]

    def scores(self, texts: list[str]) -> np.ndarray:
        margin = self.kernel.of_texts(texts) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(self.curve[0] * margin + self.curve[1], -30, 30)))


def choose_landmarks(rows: DataFrame, most: int) -> list[str]:
    """Beginnings of words (4 to 10 characters) that more words start with in documents labelled 1.

    A word counts once per document.
    """
    words = F.filter(F.array_distinct(F.split(lower_ascii(F.col("text")), r"[\x20\x09-\x0D]+")), lambda w: F.char_length(w) >= 4)
    starts = F.flatten(F.transform(words, lambda w: F.transform(
        F.sequence(F.lit(4), F.least(F.char_length(w), F.lit(10))), lambda n: F.substring(w, F.lit(1), n))))
    counts = write_snapshot(
        rows.select("toxic", F.explode(starts).alias("start")).groupBy("start")
        .agg(F.sum("toxic").alias("yes"), F.sum(1 - F.col("toxic")).alias("no")), new_run_dir(rows.sparkSession, "toxicity"))
    yes, no = counts.agg(F.sum("yes"), F.sum("no")).first()
    if not yes or not no:
        return []
    found = (counts.where("yes >= 3")
             .withColumn("weight", F.col("yes") * F.log((F.col("yes") + 0.5) / yes / ((F.col("no") + 0.5) / no)))
             .orderBy(F.desc("weight"), F.desc(F.length("start")), "start").limit(40 * most))
    out: list[str] = []
    for text in (r["start"] for r in found.collect()):  # at most 40 short strings per landmark
        if len(out) < most and not any(text.startswith(o) or o.startswith(text) for o in out):
            out.append(text)
    return out


def fit_machine(x: np.ndarray, y: np.ndarray, cost: float = 1.0) -> tuple[np.ndarray, float]:
    """Linear support vector machine (squared hinge loss, both labels weighing the same) by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    sign = np.where(y == 1, 1.0, -1.0)
    weight = cost * len(y) / 2 / np.where(y == 1, max((y == 1).sum(), 1), max((y == 0).sum(), 1))
    keep = np.eye(x.shape[1])
    keep[-1, -1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(50):
        inside = sign * (x @ w) < 1
        near, by = x[inside], weight[inside]
        new = np.linalg.solve(keep + (near.T * by) @ near, (near.T * by) @ sign[inside])
        if np.allclose(new, w, atol=1e-9):
            break
        w = new
    return w[:-1], float(w[-1])


def fit_curve(margin: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve over the margin."""
    x, target = np.column_stack([margin, np.ones(len(margin))]), (y * (y.sum() + 1) + (1 - y) * (1 / ((1 - y).sum() + 2)) * (y.sum() + 2)) / (y.sum() + 2)
    w = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w - np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * (w - [1, 0]))
    return float(max(w[0], 1e-3)), float(w[1])


def train(docs: DataFrame, labels: DataFrame, rows: int = 10_000, landmarks: int = 64, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "toxic") -> Model:
    """Fit a model on at most ``rows`` labelled documents, picked by a hash of their ids.

    Rows with a null id or label are left out.  Without both labels every text gets the same score, the share of
    toxic rows seen.
    """
    chosen = (labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("toxic")).dropna().dropDuplicates(["_id"])
              .orderBy(F.xxhash64("_id"), "_id").limit(rows))
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    seen = write_snapshot(texts.join(F.broadcast(chosen), "_id").select("text", "toxic"), new_run_dir(docs.sparkSession, "toxicity"))
    kernel = Kernel(choose_landmarks(seen, landmarks))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in chunks(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("toxic"), pa.array(list(kernel.of_texts(texts)), pa.list_(pa.float64()))],
                                                 names=["toxic", "shares"])

    table = seen.mapInArrow(features, "toxic int, shares array<double>").toArrow()  # rows x landmarks numbers
    y = table.column("toxic").to_numpy().astype(float)
    if not kernel.landmarks:
        share = float(y.mean()) if len(y) else 0.0
        return Model(kernel, np.zeros(2 * len(kernel.landmarks)), 0.0, (1.0, float(np.log((share + 1e-3) / (1 - share + 1e-3)))))
    x = np.array(table.column("shares").to_pylist())
    among = np.expm1(kernel.of_texts(kernel.landmarks)[:, :len(kernel.landmarks)])
    values, vectors = np.linalg.eigh((among + among.T) / 2)
    nystroem = np.kron(np.eye(2), (vectors / np.sqrt(np.maximum(values, 0.05))) @ vectors.T)
    w, bias = fit_machine(x @ nystroem, y)
    return Model(kernel, nystroem @ w, bias, fit_curve(x @ (nystroem @ w) + bias, y))


def score(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "toxicity", keep: list[str] | None = None) -> DataFrame:
    """Add the score (0 to 1) of every whole text; null counts as empty.  A column of that name is replaced."""
    keep = [c for c in (docs.columns if keep is None else keep) if c != score_col]
    schema = T.StructType([*(docs.schema[c] for c in keep), T.StructField(score_col, T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in chunks(batch, text_col):
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), pa.array(model.scores(texts), pa.float64())],
                                                 names=[*keep, score_col])

    return docs.select(*dict.fromkeys([*keep, text_col])).mapInArrow(run, schema)
