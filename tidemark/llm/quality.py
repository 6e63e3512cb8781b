"""A quality classifier that adds up lookup tables: a generalised additive model with pairs.

Each feature of a text is put in a bin, and a score is the sum of one table entry for each
feature and one for each chosen pair of features. Boosting learns the tables: features take
turns, and each turn adds a small step of a shallow tree over the bins of that one feature.
Pairs then take turns on what single features leave unexplained.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import identified, texts

FEATURES = (
    "log_bytes", "log_words", "word_bytes", "upper", "lower", "digits", "marks", "other_bytes",
    "lines", "distinct_words", "top_mark",
)
DIGITS, UPPER, LOWER = slice(48, 58), slice(65, 91), slice(97, 123)
MARKS = np.array([b for b in range(33, 127) if not chr(b).isalnum()])


def features(text: str) -> list[float]:
    """The model's inputs, from the text alone; all zero for an empty text."""
    data = text.encode()
    words = data.split()
    if not words:
        return [0.0] * len(FEATURES)
    seen = np.bincount(np.frombuffer(data, "uint8"), minlength=256)
    visible = seen[33:].sum()
    marks = seen[MARKS]
    return [
        np.log1p(len(data)), np.log1p(len(words)), visible / len(words), seen[UPPER].sum() / visible,
        seen[LOWER].sum() / visible, seen[DIGITS].sum() / visible, marks.sum() / visible, seen[128:].sum() / visible,
        (seen[10] + 1) / len(words), len(set(words)) / len(words), marks.max() / visible,
    ]


def tree_step(gradient: np.ndarray, weight: np.ndarray, leaves: int = 4, smooth: float = 1.0) -> np.ndarray:
    """Values of a shallow tree over ordered bins: split where the fit gains most, up to ``leaves`` parts."""
    g, h = np.concatenate([[0], gradient.cumsum()]), np.concatenate([[0], weight.cumsum()])
    fit = lambda a, b: (g[b] - g[a]) ** 2 / (h[b] - h[a] + smooth)
    cuts = [0, len(gradient)]
    for _ in range(leaves - 1):
        gains = [
            (fit(a, m) + fit(m, b) - fit(a, b), m) for a, b in zip(cuts, cuts[1:]) for m in range(a + 1, b)
        ]
        if not gains or max(gains)[0] <= 1e-9:
            break
        cuts = sorted([*cuts, max(gains)[1]])
    step = np.zeros(len(gradient))
    for a, b in zip(cuts, cuts[1:]):
        step[a:b] = (g[b] - g[a]) / (h[b] - h[a] + smooth)
    return step


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AdditiveModel:
    """Bin edges of each feature, its table, and tables over the coarse bins of feature pairs."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]
    coarse: int = 8

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, i], side="right") for i, e in enumerate(self.edges)], axis=1)

    def wide(self, bins: np.ndarray, i: int) -> np.ndarray:
        """Coarse bins of feature ``i``."""
        return bins[:, i] * self.coarse // len(self.tables[i])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Likelihood of label 1 for each row of features."""
        bins = self.bins(x)
        total = np.full(len(x), self.base)
        for i, table in enumerate(self.tables):
            total += table[bins[:, i]]
        for (i, j), table in self.pairs.items():
            total += table[self.wide(bins, i), self.wide(bins, j)]
        return sigmoid(total)


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, pair_rounds: int = 40, rate: float = 0.1, n_bins: int = 32, n_pairs: int = 4) -> AdditiveModel:
    """Boost the tables on labelled rows; with no rows at all every text scores near 1."""
    rate_of_ones = min((y.sum() + 1) / (len(y) + 1), 0.999)
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, n_bins + 1)[1:-1])) if len(c) else np.zeros(0) for c in x.T]
    model = AdditiveModel(float(np.log(rate_of_ones / (1 - rate_of_ones))), edges, [np.zeros(len(e) + 1) for e in edges], {})
    if not len(y):
        return model
    bins, total = model.bins(x), np.full(len(y), model.base)
    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            p = sigmoid(total)
            step = rate * tree_step(
                np.bincount(bins[:, i], y - p, len(table)), np.bincount(bins[:, i], p * (1 - p), len(table))
            )
            table += step
            total += step[bins[:, i]]
    size = model.coarse
    cells = {(i, j): model.wide(bins, i) * size + model.wide(bins, j) for i, j in combinations(range(x.shape[1]), 2)}

    def step_of(cell: np.ndarray) -> tuple[float, np.ndarray]:
        """Best tree with one cut on each feature of a pair: its gain and its four values."""
        p = sigmoid(total)
        g, h = (np.bincount(cell, v, size * size).reshape(size, size) for v in (y - p, p * (1 - p)))
        best = (0.0, np.zeros((size, size)))
        for a in range(1, size):
            for b in range(1, size):
                step, gain = np.zeros((size, size)), 0.0
                for part in np.s_[:a, :b], np.s_[:a, b:], np.s_[a:, :b], np.s_[a:, b:]:
                    step[part] = g[part].sum() / (h[part].sum() + 1)
                    gain += g[part].sum() ** 2 / (h[part].sum() + 1)
                if gain > best[0]:
                    best = (gain, step)
        return best

    chosen = sorted(cells, key=lambda pair: -step_of(cells[pair])[0])[:n_pairs]
    model.pairs = {pair: np.zeros((size, size)) for pair in chosen}
    for _ in range(pair_rounds):
        for pair, table in model.pairs.items():
            step = rate * step_of(cells[pair])[1]
            table += step
            total += step.ravel()[cells[pair]]
    return model


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Rows whose labels are never learned from: those with crc32 of the id modulo 4 equal to 2."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def train(documents: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> AdditiveModel:
    """Fit on at most ``max_rows`` labelled documents, picked by a hash of their ids.

    The bound keeps the training rows small enough to fit on one machine; a model of this
    size gains nothing from more. Labels that are null or have no document are passed over.
    """
    learned = labels.where(F.col("quality").isNotNull() & ~held_out()).select(F.col("doc_id").cast("long").alias("doc_id"), "quality")
    learned = learned.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    learned = learned.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"quality": batch["quality"], "x": [features(t) for t in batch["text"]]})

    # At most max_rows short rows are broadcast.
    rows = texts(documents).join(F.broadcast(learned), "doc_id").mapInPandas(measure, "quality int, x array<double>").toPandas()
    x = np.stack(rows["x"]) if len(rows) else np.zeros((0, len(FEATURES)))
    return fit(x, rows["quality"].to_numpy("float64"))


def score_column(model: AdditiveModel, text: str = "text") -> F.Column:
    """The model's score of a text column, null texts as empty."""

    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([features(t or "") for t in column])) if len(column) else [], dtype="float64")

    return score(F.col(text))


def score_quality(documents: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Score every whole text from 0 to 1; ``predicted`` is 1 from ``threshold`` on.

    Language, source and ids are no inputs. Null and empty texts score alike; repeated rows
    are scored each; an empty table gives an empty result; other columns are not read.
    """
    scored = identified(texts(documents)).withColumn("score", score_column(train(documents, labels)))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def keep_good(documents: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents that score ``threshold`` or more, with all their columns."""
    return documents.where(score_column(train(documents, labels)) >= threshold)
