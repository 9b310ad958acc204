"""Judging the quality of texts with an additive model that can be read as tables.

A text becomes some twenty numbers on its form: lengths, kinds of characters, repetition. The model has one lookup
table for each number and one for each of the pairs that matter together. Boosting visits the tables in turn,
again and again; every visit fits a shallow tree to what is still unexplained and adds a small part of it to
the table. A score is the sum of the looked-up entries, so judging texts costs no more than counting their
characters and words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GROUP_CHARS = 1 << 20
_LETTER, _CAPITAL, _DIGIT, _BLANK, _BREAK, _STOP, _COMMA, _OTHER = range(8)

FEATURES = ("characters", "words", "lines", "word_length", "line_length", "sentence_length", "letters", "capitals",
            "digits", "blanks", "commas", "symbols", "bare_words", "closed_lines", "distinct_words",
            "distinct_pairs", "distinct_lines", "most_frequent_word")


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The kind of every code point."""
    def kind(char: str) -> int:
        if char.isalpha():
            return _CAPITAL if char.isupper() else _LETTER
        if char.isspace():
            return _BREAK if char == "\n" else _BLANK
        return (_DIGIT if char.isdigit() else _STOP if char in ".!?。！？" else _COMMA if char in ",;:'\"()-、，" else _OTHER)

    return np.fromiter((kind(chr(c)) for c in range(0x110000)), dtype=np.uint8, count=0x110000)


def _counts(text: str) -> np.ndarray:
    """Characters of each kind. A long text is counted in parts."""
    total = np.zeros(8, dtype=np.int64)
    for at in range(0, len(text), _GROUP_CHARS):
        codes = np.frombuffer(text[at:at + _GROUP_CHARS].encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        total += np.bincount(_kinds()[codes], minlength=8)
    return total


def features(text: str | None) -> list[float]:
    """The numbers of FEATURES for one text; a null text counts as empty."""
    text = text or ""
    kinds = _counts(text).astype(float)
    words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
    n, m, letters = max(len(text), 1), max(len(words), 1), max(kinds[_LETTER] + kinds[_CAPITAL], 1)
    number: dict[str, int] = {}
    places = np.array([number.setdefault(word, len(number)) for word in words], dtype=np.int64)
    pairs = len(np.unique(places[1:] * len(number) + places[:-1])) if m > 1 else 1
    return [np.log1p(len(text)), np.log1p(len(words)), np.log1p(len(lines)), n / m, len(words) / max(len(lines), 1),
            len(words) / (kinds[_STOP] + 1), letters / n, kinds[_CAPITAL] / letters, kinds[_DIGIT] / n,
            (kinds[_BLANK] + kinds[_BREAK]) / n, kinds[_COMMA] / m, kinds[_OTHER] / m,
            sum(not word[0].isalpha() and not word[-1].isalpha() for word in number) / max(len(number), 1),
            sum(line.rstrip()[-1] in ".!?" for line in lines) / max(len(lines), 1),
            np.log1p(len(number)) / np.log1p(m), pairs / max(m - 1, 1), len(set(lines)) / max(len(lines), 1),
            np.bincount(places).max() / m if len(words) else 1.0]


def _leaves(gain: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """The value of each bin in a tree that cuts the bins up to ``depth`` times over: the best cut separates
    the sums of ``gain`` most."""
    def value(g: np.ndarray, w: np.ndarray) -> np.ndarray:
        return g / (w + 1.0)

    total = value(gain.sum(), weight.sum())
    if depth and len(gain) > 1:
        left, lw = np.cumsum(gain)[:-1], np.cumsum(weight)[:-1]
        right, rw = gain.sum() - left, weight.sum() - lw
        better = left * value(left, lw) + right * value(right, rw)
        cut = int(better.argmax()) + 1
        if better[cut - 1] > gain.sum() * total + 1e-9:
            return np.concatenate([_leaves(gain[:cut], weight[:cut], depth - 1),
                                   _leaves(gain[cut:], weight[cut:], depth - 1)])
    return np.full(len(gain), total)


def _corners(gain: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The same for a pair of numbers: one cut along either axis, then one across each side. Gives the
    worth of the tree as well."""
    best: tuple[float, np.ndarray] = (-1.0, np.zeros_like(gain))
    for turned in (False, True):
        g, w = (gain.T, weight.T) if turned else (gain, weight)
        for cut in range(1, len(g)):
            sides = [np.tile(_leaves(g[part].sum(axis=0), w[part].sum(axis=0), 1), (part.stop - part.start, 1))
                     for part in (slice(0, cut), slice(cut, len(g)))]
            values = np.concatenate(sides)
            worth = float((values * g).sum())
            if worth > best[0]:
                best = worth, values.T if turned else values
    return best


@dataclass
class QualityModel:
    """``edges[k]`` part the values of the k-th number into bins, ``tables[k]`` has an entry for each bin.
    Pairs use coarser bins in the same way."""
    base: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    coarse: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def scores(self, values: np.ndarray) -> np.ndarray:
        """The probability of good quality for each row of features."""
        total = np.full(len(values), self.base)
        for k, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, values[:, k], side="right")]
        for (a, b), table in self.pairs.items():
            total += table[tuple(np.searchsorted(self.coarse[k], values[:, k], side="right") for k in (a, b))]
        return 1 / (1 + np.exp(-total))


def fit(values: np.ndarray, good: np.ndarray, *, bins: int = 32, coarse_bins: int = 8, pairs: int = 6,
        rounds: int = 60, rate: float = 0.15) -> QualityModel:
    """Boosts the tables on rows of features and whether each is ``good``. The pairs are those that explain
    most of what the single tables leave."""
    good = np.asarray(good, dtype=np.float64)
    share = (good.sum() + 1) / (len(good) + 2)
    model = QualityModel(float(np.log(share / (1 - share))))
    if not len(good) or good.min() == good.max():
        return model
    width = values.shape[1]

    def parted(number: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
        edges = [np.unique(np.quantile(values[:, k], np.arange(1, number) / number)) for k in range(width)]
        return edges, [np.searchsorted(e, values[:, k], side="right") for k, e in enumerate(edges)]

    model.edges, fine = parted(bins)
    model.coarse, coarse = parted(coarse_bins)
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    total = np.full(len(good), model.base)

    def sums(place: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(place, good - p, size), np.bincount(place, p * (1 - p), size)

    for _ in range(rounds):
        for k, table in enumerate(model.tables):
            step = rate * _leaves(*sums(fine[k], len(table)), 2)
            table += step
            total += step[fine[k]]
    shapes = {(a, b): (len(model.coarse[a]) + 1, len(model.coarse[b]) + 1) for a, b in combinations(range(width), 2)}
    cells = {(a, b): coarse[a] * shapes[a, b][1] + coarse[b] for a, b in shapes}

    def corners(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        rows, columns = shapes[pair]
        gain, weight = sums(cells[pair], rows * columns)
        return _corners(gain.reshape(rows, columns), weight.reshape(rows, columns))

    worth = {pair: corners(pair)[0] for pair in shapes}
    model.pairs = {pair: np.zeros(shapes[pair]) for pair in sorted(worth, key=lambda p: -worth[p])[:pairs]}
    for _ in range(rounds // 2):
        for pair, table in model.pairs.items():
            step = rate * corners(pair)[1]
            table += step
            total += step.ravel()[cells[pair]]
    return model


def train(docs: DataFrame, labels: DataFrame, text: str = "text", id: str = "doc_id", label: str = "quality", *,
          most_rows: int = 50_000) -> QualityModel:
    """Learns from the texts that ``labels`` marks as good (1) or not (0); a null label counts for nothing.

    At most about ``most_rows`` labels are used, picked by a hash of their id, so the same ones every time. All
    texts are read, but only the numbers of those rows leave the tasks. Without labels, or with labels of one
    kind, every text gets the same score.
    """
    labels = labels.where(F.col(label).isNotNull()).select(F.col(id).alias("id"), (F.col(label) == 1).alias("good"))
    share = min(1.0, most_rows / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("id"), F.lit(1 << 40)) < int(share * (1 << 40)))

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"good": batch["good"], "values": list(map(features, batch["text"]))})

    rows = (docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
            .select("good", "text").mapInPandas(measured, "good boolean, values array<double>").toPandas())
    values = np.stack(rows["values"].to_list()) if len(rows) else np.empty((0, len(FEATURES)))
    # In a fixed order, sums come out the same however Spark dealt the rows.
    order = np.lexsort(values.T)
    return fit(values[order], rows["good"].to_numpy(dtype=np.float64)[order])


def score(text: Column | str, model: QualityModel) -> Column:
    """How likely a text is good, from 0 to 1. Null and empty texts are judged by their length of zero."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        values = np.array(list(map(features, texts))).reshape(len(texts), len(FEATURES))
        return pd.Series(model.scores(values))

    return scored(text)
