"""Packing token sequences of fixed length from documents of any length.

How many documents have each length is a small table, and it is all that the plan needs. Lengths
are first taken in coarse steps: for all patterns of two to four steps that fill a sequence,
non-negative least squares finds how often each should be used to match the table. Those numbers
are rounded down and the documents that remain go where they fit best. The plan says where the
n-th piece of each length goes, so placing the pieces is one lookup each.
"""

from __future__ import annotations

import os
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.llm.joins import counted
from tradeledger.sources import stage

_CACHED_CHARS = 3_000_000
_WORDS_PER_TEXT = 200
_IDS_PER_GROUP = 2_000_000


class _Words(dict):
    """Token ids by word. Words repeat so often that encoding each once saves most of the work. When there are too
    many, those that were looked up again stay, and the others, which are mostly unique, go."""

    def __init__(self, tokenizer) -> None:
        self.tokenizer, self.chars = tokenizer, 0
        self.ids, self.first, self.size, self.again = array("I"), array("q"), array("q"), bytearray()
        self.new: list[str] = []
        self.new_places = array("q")
        self.joined = array("q")
        # New words are encoded many at a time, with a token between them that no text is merged with.
        added = tokenizer.get_added_tokens_decoder()
        self.added = [token.content for token in added.values()]
        self.mark, self.break_id = next(((token.content, id) for id, token in added.items() if token.special and not (
            token.normalized or token.lstrip or token.rstrip or token.single_word)), (None, None))
        # Signs that the tokenizer always takes off a word's end.
        split = tokenizer.pre_tokenizer.pre_tokenize_str if tokenizer.pre_tokenizer else lambda text: [text]
        self.signs = {sign for sign in ".,;:!?" if len(split("ab" + sign)) == 2 and len(split("Z" + sign)) == 2}

    def __missing__(self, word: str) -> int:
        if word[-1:] in self.signs and "a" <= word[-2:-1].lower() <= "z":
            parts = self[word[:-1]], self[word[-1]]
            self[word] = place = len(self)
            self.joined.extend((place, *parts))
        else:
            self[word] = place = len(self)
            self.new.append(word)
            self.new_places.append(place)
        self.chars += len(word)
        return place

    def forget(self, most_chars: int) -> None:
        """Drops the words that came only once, and all if the others have more than ``most_chars``."""
        words = [word for word, again in zip(self, self.again) if again]
        chars = sum(map(len, words))
        if chars > most_chars:
            words, chars = [], 0
        ids, size = self._ids(np.array([self[word] for word in words], dtype=np.int64))
        self.clear()
        self.update(zip(words, range(len(words))))
        self.chars, self.again = chars, bytearray(len(words))
        self.ids = array("I", ids.tobytes())
        self.first, self.size = array("q", (np.cumsum(size) - size).tobytes()), array("q", size.tobytes())

    def _ids(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of these words one after another, and how many each has."""
        if not len(places):
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        first, size = np.frombuffer(self.first, dtype=np.int64)[places], np.frombuffer(self.size, dtype=np.int64)[places]
        within = np.arange(size.sum()) + np.repeat(first - (np.cumsum(size) - size), size)
        return (np.frombuffer(self.ids, dtype=np.uint32)[within] if self.ids else np.empty(0, np.uint32)), size

    def _store(self, places: np.ndarray, ids: np.ndarray, size: np.ndarray) -> None:
        np.frombuffer(self.first, dtype=np.int64)[places] = len(self.ids) + np.cumsum(size) - size
        np.frombuffer(self.size, dtype=np.int64)[places] = size
        self.ids.frombytes(np.ascontiguousarray(ids, dtype=np.uint32).tobytes())

    def _encode_new(self) -> None:
        missing = bytes(8 * (len(self) - len(self.first)))
        self.first.frombytes(missing)
        self.size.frombytes(missing)
        groups = [self.new[at:at + _WORDS_PER_TEXT] for at in range(0, len(self.new), _WORDS_PER_TEXT)]
        places, done = np.array(self.new_places, dtype=np.int64), 0
        for at in range(0, len(groups), 50):  # what the tokenizer returns takes far more room than the ids
            part = groups[at:at + 50]
            if self.mark is None or any(token in " ".join(words) for words in part for token in self.added):
                part = [[word] for words in part for word in words]
            texts = [words[0] if len(words) == 1 else self.mark.join(words) for words in part]
            for words, found in zip(part, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
                ids = np.array(found.ids, dtype=np.uint32)
                breaks = np.flatnonzero(ids == self.break_id) if len(words) > 1 else np.empty(0, np.int64)
                size = np.diff(np.concatenate([[-1], breaks, [len(ids)]])) - 1
                self._store(places[done:done + len(words)], np.delete(ids, breaks), size)
                done += len(words)
        joined = np.array(self.joined, dtype=np.int64).reshape(-1, 3)
        if len(joined):
            ids, size = self._ids(joined[:, 1:].ravel())
            self._store(joined[:, 0], ids, size.reshape(-1, 2).sum(axis=1))
        self.new, self.new_places, self.joined = [], array("q"), array("q")

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        # The tokenizer never joins text across white space, so words can be encoded by themselves.
        if self.chars > _CACHED_CHARS:
            self.forget(_CACHED_CHARS // 2)
        known = len(self)
        words = [(t or "").replace("\n", " ").split(" ") for t in texts]
        places = [np.fromiter(map(self.__getitem__, w), dtype=np.int64, count=len(w)) for w in words]
        self._encode_new()
        self.again.extend(bytes(len(self) - known))
        again = np.frombuffer(self.again, dtype=np.uint8)
        for p in places:
            again[p[p < known]] = 1
        return [self._ids(p)[0] for p in places]


@lru_cache(maxsize=1)
def _words(tokenizer: str) -> _Words:
    """One per worker process, which serves many tasks."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps every core busy
    return _Words(Tokenizer.from_str(tokenizer))


def tokenized(docs: DataFrame, tokenizer: str, text: str = "text", id: str = "doc_id", *,
              length: int = 4096, end: int = 1) -> DataFrame:
    """Every document's token ids in pieces of at most ``length``: id, piece (int, from 0), start,
    length and ids (binary, unsigned 32-bit little-endian).

    ``tokenizer`` is the path of a tokenizer file that drops white space. The id ``end`` closes a
    document, so a null or empty text is one piece of one id. Only longer documents are cut.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    kind = docs.schema[id].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = _words(definition)
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch[at:at + 200]
                rows = []
                for key, ids in zip(part["id"], words.encode(part["text"].tolist())):
                    ids = np.append(ids, np.uint32(end)).astype("<u4")
                    rows += [(key, k, start, min(length, len(ids) - start), ids[start:start + length].tobytes())
                             for k, start in enumerate(range(0, len(ids), length))]
                yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids"])
        words.forget(_CACHED_CHARS // 4)  # the process lives on and serves other stages

    return docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInPandas(
        cut, f"id {kind}, piece int, start long, length long, ids binary")


def non_negative_fit(patterns: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The x >= 0 that minimises |patterns @ x - wanted|, by active sets: the column that helps most
    joins the free ones, and a free one that would turn negative leaves."""
    x = np.zeros(patterns.shape[1])
    free = np.zeros(len(x), dtype=bool)
    for _ in range(3 * len(wanted)):
        gain = patterns.T @ (wanted - patterns @ x)
        gain[free] = -np.inf
        if gain.max(initial=-np.inf) <= 1e-6 * max(1.0, wanted.max(initial=0)):
            break
        free[gain.argmax()] = True
        while True:
            best = np.zeros(len(x))
            best[free] = np.linalg.lstsq(patterns[:, free], wanted, rcond=None)[0]
            low = free & (best <= 0)
            if not low.any():
                break
            step = min(1.0, float(np.min(x[low] / np.maximum(x[low] - best[low], 1e-300))))
            x += step * (best - x)
            free &= x > 1e-9
            x[~free] = 0
        x = best
    return x


@lru_cache(maxsize=4)
def _patterns(steps: int, most: int = 4) -> tuple[tuple[int, ...], ...]:
    """All ways to fill ``steps`` with two to ``most`` numbers, largest first."""
    def ways(rest: int, top: int, parts: int) -> Iterator[tuple[int, ...]]:
        if parts == 1:
            if 0 < rest <= top:
                yield (rest,)
            return
        for first in range(min(top, rest - parts + 1), 0, -1):
            for others in ways(rest - first, first, parts - 1):
                yield (first, *others)

    return tuple(p for parts in range(2, most + 1) for p in ways(steps, steps, parts))


class _Plan:
    """Sequences with free space, in runs of equal ones, and where the pieces of a length went."""

    def __init__(self, counts: np.ndarray, capacity: int) -> None:
        self.left, self.placed = counts.copy(), np.zeros_like(counts)
        self.capacity, self.sequences = capacity, 0
        self.free: dict[int, list[tuple[int, int]]] = {}
        self.runs: list[tuple[int, int, int, int]] = []

    def open(self, number: int) -> int:
        self.sequences += number
        return self.sequences - number

    def put(self, size: int, first: int, number: int, space: int, times: int = 1) -> int:
        """``times`` pieces of this size into each of the sequences with this free space; returns
        the space that stays."""
        for k in range(times):
            self.runs.append((size, int(self.placed[size]), first, self.capacity - space + k * size))
            self.placed[size] += number
            self.left[size] -= number
        return space - times * size

    def use_pattern(self, steps: tuple[int, ...], width: int, number: int) -> None:
        """Up to ``number`` sequences with one piece for each step, of the largest length left."""
        while number > 0:
            taken: Counter[int] = Counter()
            for k, step in enumerate(steps, 1):
                # The last piece may be longer than its step, to use what the others leave.
                top = step * width if k < len(steps) else self.capacity
                sizes = range(min(top, self.capacity - sum(taken.elements())), (step - 1) * width, -1)
                size = next((s for s in sizes if self.left[s] > taken[s]), None)
                if size is None:
                    return
                taken[size] += 1
            run = int(min([number, *(self.left[size] // n for size, n in taken.items())]))
            first, space = self.open(run), self.capacity
            for size, times in taken.items():
                space = self.put(size, first, run, space, times)
            self.free.setdefault(space, []).append((first, run))
            number -= run

    def fit_rest(self) -> None:
        """Largest first, each where the least space stays free, or else into new sequences."""
        for size in range(self.capacity, 0, -1):
            while self.left[size] > 0:
                space = min((s for s, runs in self.free.items() if s >= size and runs), default=self.capacity)
                each = min(space // size, int(self.left[size]))
                wanted = int(self.left[size]) // each
                first, number = self.free[space].pop() if self.free.get(space) else (self.open(wanted), wanted)
                if number > wanted:
                    self.free[space].append((first + wanted, number - wanted))
                number = min(number, wanted)
                left = self.put(size, first, number, space, each)
                self.free.setdefault(left, []).append((first, number))


def packing_plan(counts: np.ndarray, steps: int = 64) -> np.ndarray:
    """Where pieces go, from the number of pieces of each length (``counts[length]``): rows (length,
    number of the first piece, its sequence, place in it), sorted. The pieces after it, up to the
    next row of that length, go to the sequences after it."""
    capacity = len(counts) - 1
    width = -(-capacity // steps)
    plan = _Plan(counts, capacity)
    steps = capacity // width
    coarse = np.zeros(steps + 1)
    np.add.at(coarse, np.minimum(-(-np.arange(1, capacity + 1) // width), steps), counts[1:])
    patterns = _patterns(steps) if steps > 1 else ()
    if patterns:
        columns = np.zeros((steps, len(patterns)))
        for k, pattern in enumerate(patterns):
            for step in pattern:
                columns[step - 1, k] += 1
        repeats = np.floor(non_negative_fit(columns, coarse[1:])).astype(int)
        for k in np.argsort(-repeats)[:np.count_nonzero(repeats)]:
            plan.use_pattern(patterns[k], width, int(repeats[k]))
    plan.fit_rest()
    return np.array(sorted(plan.runs), dtype=np.int64).reshape(-1, 4)


def packed(pieces: DataFrame, *, length: int = 4096) -> DataFrame:
    """``pieces`` (a stored table with a column ``length``) with sequence_id and offset: the
    sequence each piece goes to, and its place there. Sequences have no gaps before their end."""
    sizes = pieces.groupBy("length").count().toPandas()
    counts = np.zeros(length + 1, dtype=np.int64)
    counts[sizes["length"].to_numpy()] = sizes["count"].to_numpy()
    runs = packing_plan(counts)
    keys = runs[:, 0] << 48 | runs[:, 1]
    # Full pieces hold most of all ids, so a length is numbered in parts of about equal weight.
    parts = pieces.sparkSession.createDataFrame(pd.DataFrame(
        {"length": np.arange(length + 1), "_parts": counts * np.arange(length + 1) // _IDS_PER_GROUP + 1}))
    split = pieces.join(F.broadcast(parts), "length").withColumn(
        "_part", F.pmod(F.xxhash64("id", "piece"), F.col("_parts"))).drop("_parts")
    per_part = split.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stage(per_part.select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")),
                   "piece-numbers")
    number = F.row_number().over(Window.partitionBy("length", "_part").orderBy("id", "piece")) - 1

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, number: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(keys, size.to_numpy() << 48 | number.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": runs[run, 2] + number.to_numpy() - runs[run, 1],
                             "offset": runs[run, 3]})

    numbered = split.withColumn("_number", number).join(counted(starts), ["length", "_part"])
    found = numbered.withColumn("_at", place("length", (F.col("_number") + F.col("_before")).cast("long")))
    return found.select(*pieces.columns, "_at.sequence_id", "_at.offset")
