"""Language identification with one character language model per language.

Each language gets an interpolated Kneser-Ney model over character 4-grams. The n-grams of all
languages lie together in sorted arrays of packed 64-bit keys, each with one log probability
per language, so a text is scored against every language with one binary search per character.
The language with the lowest cross-entropy per character wins.

Two things are calibrated on labelled texts that the models have not seen: the sharpness of the
confidence, and the cross-entropy above which a text counts as none of the known languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 4
UNKNOWN = "und"
#: Characters that are looked up at once. Each takes about a hundred bytes meanwhile.
_CHUNK = 1 << 17
_BITS = np.uint64(16)
_RESULT = "lang string, score double, cross_entropy double, n_chars long, accepted boolean"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def _pieces(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Lower-cased texts in groups of about ``_CHUNK`` characters. A longer text is cut; its
    pieces repeat the characters that the next n-gram needs."""
    rows: list[int] = []
    parts: list[str] = []
    held = 0
    for row, text in enumerate(texts):
        padded = "\n" * (ORDER - 1) + (text or "").lower()
        for start in range(0, len(padded) - ORDER + 1, _CHUNK):
            part = padded[start:start + _CHUNK + ORDER - 1]
            rows.append(row)
            parts.append(part)
            held += len(part)
            if held >= _CHUNK:
                yield rows, parts
                rows, parts, held = [], [], 0
    if rows:
        yield rows, parts


def _grams(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The packed 4-gram ending at every character that counts (letters, and the one break
    after a word), and the number of the part it lies in. Breaks of all kinds look alike."""
    codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _letters()[codes]
    symbols = np.where(letter, np.minimum(codes, 0xFFFF), 32).astype(np.uint64)
    lengths = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
    counts = letter.copy()
    counts[1:] |= letter[:-1]
    first = np.cumsum(lengths) - lengths
    for k in range(ORDER - 1):
        counts[(first + k)[lengths > k]] = False
    at = np.flatnonzero(counts)
    keys = symbols[at]
    for back in range(1, ORDER):
        keys |= symbols[at - back] << (_BITS * np.uint64(back))
    return keys, np.searchsorted(first, at, side="right") - 1


def _find(keys: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


@dataclass
class LanguageModels:
    """Models of all languages; ``grams[k]`` and ``contexts[k]`` are sorted keys of order k + 1,
    ``log_p`` and ``log_backoff`` hold one column per language."""
    languages: list[str]
    floor: float
    grams: list[np.ndarray]
    log_p: list[np.ndarray]
    contexts: list[np.ndarray]
    log_backoff: list[np.ndarray]
    sharpness: float = 1.0
    usual: float = 0.0
    spread: float = 0.0

    @classmethod
    def fit(cls, counts: pd.DataFrame) -> LanguageModels:
        """From columns lang, gram (packed 4-gram) and n."""
        languages = sorted(counts["lang"].unique())
        top = {}
        for lang, rows in counts.groupby("lang"):
            keys = rows["gram"].to_numpy(np.int64).view(np.uint64)
            order = np.argsort(keys)
            top[lang] = (keys[order], rows["n"].to_numpy(np.float64)[order])
        symbols = np.unique(np.concatenate([k & np.uint64(0xFFFF) for k, _ in top.values()]))
        models = cls(languages, -float(np.log(len(symbols) + 1)), [], [], [], [])
        for order in range(1, ORDER + 1):
            models._add_order(order, [cls._counts(*top[lang], order) for lang in languages])
        return models

    @staticmethod
    def _counts(keys: np.ndarray, n: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Counts of the highest order; below it, in how many longer n-grams one ends."""
        for shorter in range(ORDER - 1, order - 1, -1):
            keys, n = np.unique(keys & np.uint64((1 << 16 * shorter) - 1), return_counts=True)
        return keys, n.astype(np.float64)

    def _add_order(self, order: int, counts: list[tuple[np.ndarray, np.ndarray]]) -> None:
        grams = np.unique(np.concatenate([keys for keys, _ in counts]))
        contexts = np.unique(grams >> _BITS)
        shorter = np.exp(self._log_p(grams & np.uint64((1 << 16 * (order - 1)) - 1), order - 1))
        p = np.zeros((len(grams), len(counts)))
        backoff = np.ones((len(contexts), len(counts)))
        for lang, (keys, n) in enumerate(counts):
            once, twice = (n == 1).sum(), (n == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            context = np.searchsorted(contexts, keys >> _BITS)
            total = np.bincount(context, n, len(contexts))
            kinds = np.bincount(context, minlength=len(contexts))
            seen = total > 0
            backoff[seen, lang] = discount * kinds[seen] / total[seen]
            p[np.searchsorted(grams, keys), lang] = (n - discount) / total[context]
        p += backoff[np.searchsorted(contexts, grams >> _BITS)] * shorter
        self.grams.append(grams)
        self.log_p.append(np.log(p).astype(np.float32))
        self.contexts.append(contexts)
        self.log_backoff.append(np.log(backoff).astype(np.float32))

    def _log_p(self, keys: np.ndarray, order: int) -> np.ndarray:
        """Log probability of each n-gram's last character after the others, per language."""
        if order == 0:
            return np.full((len(keys), len(self.languages)), self.floor, dtype=np.float32)
        at, found = _find(keys, self.grams[order - 1])
        out = self.log_p[order - 1][at]
        if not found.all():
            rest = keys[~found]
            ctx, known = _find(rest >> _BITS, self.contexts[order - 1])
            backoff = np.where(known[:, None], self.log_backoff[order - 1][ctx], 0)
            out[~found] = backoff + self._log_p(rest & np.uint64((1 << 16 * (order - 1)) - 1),
                                                order - 1)
        return out

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Per text and language the mean negative log probability of a character, and the
        number of characters that count."""
        total = np.zeros((len(texts), len(self.languages)))
        n = np.zeros(len(texts), dtype=np.int64)
        for rows, parts in _pieces(texts):
            keys, part = _grams(parts)
            if not len(keys):
                continue
            log_p = self._log_p(keys, ORDER) if self.languages else np.zeros((len(keys), 0))
            edges = np.flatnonzero(np.diff(part, prepend=-1))
            row = np.asarray(rows)[part[edges]]
            np.subtract.at(total, row, np.add.reduceat(log_p, edges, axis=0, dtype=np.float64))
            np.add.at(n, row, np.diff(edges, append=len(part)))
        return total / np.maximum(n, 1)[:, None], n

    def judge(self, texts: list[str | None]) -> pd.DataFrame:
        """Language, confidence, cross-entropy and acceptance of each text."""
        entropy, n = self.entropies(texts)
        if not self.languages:
            return pd.DataFrame({"lang": UNKNOWN, "score": 0.0, "cross_entropy": np.nan, "n_chars": n,
                                 "accepted": n > 0})
        best = entropy.argmin(axis=1)
        lowest = entropy[np.arange(len(best)), best]
        odds = np.exp(-self.sharpness * np.sqrt(n)[:, None] * (entropy - lowest[:, None]))
        known = n > 0
        return pd.DataFrame({
            "lang": np.where(known, np.asarray(self.languages, dtype=object)[best], UNKNOWN),
            "score": np.where(known, 1 / odds.sum(axis=1), 0.0),
            "cross_entropy": np.where(known, lowest, np.nan), "n_chars": n,
            "accepted": known & (lowest <= self.usual + self.spread / np.sqrt(np.maximum(n, 1)))})


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            for _, parts in _pieces(texts.tolist()):
                keys, n = np.unique(_grams(parts)[0], return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": keys.view(np.int64), "n": n})


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", *,
          texts_per_language: int = 1500, keep: float = 0.999) -> LanguageModels:
    """Fits the models on about ``texts_per_language`` labelled texts of each language.

    The sample is picked by a hash of the text, so it is the same on every run and its size
    does not grow with the input. A fifth of it calibrates the confidence and the acceptance
    limit, which all but ``1 - keep`` of those texts meet. Rows with a null text or language
    teach nothing. Models of no language at all call every text ``und`` and accept those with
    letters.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    ticket = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    share = F.lit(0.0)
    for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect():
        share = F.when(F.col("lang") == r["lang"],
                       F.lit(1e6 * texts_per_language / r["n"])).otherwise(share)
    sample = rows.where(ticket < share)
    aside = F.pmod(F.xxhash64("text", F.lit("calibration")), F.lit(5)) == 0

    def counted(texts: DataFrame) -> pd.DataFrame:
        return (texts.mapInPandas(_count_grams, "lang string, gram long, n long")
                .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())

    counts = counted(sample.where(~aside))
    if counts.empty:  # a handful of texts, all of them set aside
        counts = counted(sample)
    if counts.empty:
        return LanguageModels([], 0.0, [], [], [], [])
    models = LanguageModels.fit(counts)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            entropy, n = models.entropies(batch["text"].tolist())
            yield pd.DataFrame({"lang": batch["lang"], "entropy": list(entropy), "n": n})

    seen = (sample.where(aside).mapInPandas(measure, "lang string, entropy array<double>, n long")
            .where("n > 0").toPandas())
    _calibrate(models, seen[seen["lang"].isin(models.languages)], keep)
    return models


def _calibrate(models: LanguageModels, seen: pd.DataFrame, keep: float) -> None:
    """Sharpness becomes the value under which the true languages are likeliest. The limit is
    the cross-entropy that a share ``keep`` of the texts stay within, each under its own
    language; short texts get more room, six standard deviations of their mean."""
    if seen.empty:
        models.usual = -models.floor
        return
    entropy, n = np.stack(seen["entropy"]), seen["n"].to_numpy()
    each = np.arange(len(n))
    true = np.searchsorted(models.languages, seen["lang"].to_numpy())
    own = entropy[each, true]

    def loss(sharpness: float) -> float:
        odds = sharpness * np.sqrt(n)[:, None] * (entropy - entropy.min(axis=1, keepdims=True))
        return float(np.mean(np.log(np.exp(-odds).sum(axis=1)) + odds[each, true]))

    models.sharpness = min((2.0 ** k for k in range(-4, 6)), key=loss)
    models.usual = float(np.quantile(own, keep))
    models.spread = 6 * float(np.quantile(np.sqrt(n) * np.abs(own - np.median(own)), 0.68))


def identify(docs: DataFrame, models: LanguageModels, text: str = "text") -> Column:
    """A struct column for ``docs``: lang, score (0 to 1), cross_entropy, n_chars, accepted.

    A null text, or one without a letter, is ``und`` with score 0 and is not accepted. Every
    other text gets the closest language, also when it is not accepted."""
    @F.pandas_udf(_RESULT)
    def judged(texts: pd.Series) -> pd.DataFrame:
        return models.judge(texts.tolist())

    return judged(docs[text])
