"""Removing lines that a collection of texts already holds, also with a few words changed.

How many words may differ grows with the line. The unchanged words of two such lines form so few runs
that one of them has at least a known length. Both lines are filed under the smallest hash of every
window of that length, so they meet in an equality join. Short lines are also filed under segments of
their characters, one of which an edit leaves unchanged. The pairs that meet are checked by a banded,
bit-parallel edit distance.

Every line first meets only the earliest line under each of its keys, which settles most copies of one
line without pairing them with each other. Only the rest meets all earlier lines.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.llm.joins import counted
from tradeledger.sources import stage

_KEYS = "key long, line long, role int"
#: A key is one under which a line is filed, one by which it finds others, or both.
_FILED, _SOUGHT = 1, 2
#: Hashed together, in words.
_GRAM = 3
#: Where a line has words, as Python's ``split`` sees it.
_WORD_BREAK = r"(?U)[\s\x1c-\x1f]+"
#: So many lines, eight bytes each, are still sent to every task.
_BROADCAST_LINES = 2_000_000
#: Lines of up to so many words are filed by shorter windows, longer ones by longer windows; where a
#: pair may lie on both sides, both lines have both.
_FEW, _SHORT_RUN, _LONG_RUN = 15, 4, 7


def changed_words(words: int) -> int:
    """How many words of a line may be replaced, added or removed: 1 from 9 words on, 2 from 23, and
    one more for every 8 words."""
    return max(int(words > 2 * _SHORT_RUN), (words - _LONG_RUN) // (_LONG_RUN + 1))


def within(a: Sequence[str], b: Sequence[str], edits: int) -> bool:
    """Whether at most ``edits`` insertions, deletions and replacements turn ``a`` into ``b``: of
    characters in strings, of words in lists of words.

    Bit d of ``reached[e]`` says that e edits turn the first j characters of ``b`` into the
    first j + d - edits of ``a``; other diagonals cannot lead to an answer and are not kept.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    start = _common(a, b)
    a, b = a[start:], b[start:]
    end = _common(a[::-1], b[::-1])
    a, b = a[:len(a) - end], b[:len(b) - end]
    places: dict[str, int] = {}
    for i, char in enumerate(a):
        places[char] = places.get(char, 0) | 1 << (i + edits)
    band = (1 << 2 * edits + 1) - 1
    reached = [((1 << e + 1) - 1) << edits & band for e in range(edits + 1)]
    for j, char in enumerate(b):
        same = places.get(char, 0) >> j & band
        step: list[int] = []
        for e, now in enumerate(reached):
            bits = now & same
            if e:
                fewer = reached[e - 1]
                bits |= fewer | fewer >> 1 | step[e - 1] << 1
            step.append(bits & band)
        if not step[edits]:
            return False
        reached = step
    return bool(reached[edits] >> (len(a) - len(b) + edits) & 1)


def _common(a: Sequence[str], b: Sequence[str]) -> int:
    """Length of the longest common beginning."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _segments(length: int, edits: int) -> list[tuple[int, int]]:
    """Start and length of the segments of a line of this length."""
    cuts = [length * k // (edits + 1) for k in range(edits + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=1 << 14)
def _places(length: int, edits: int) -> tuple[list[tuple[int, int, int]], int]:
    """What to hash of a line of this length, as (start, end, seed): first its own segments, whose
    number comes second, then every substring that may be a segment of a line that is as long
    or up to ``edits`` shorter.

    With k segments before it, a segment may have moved by at most k places; seen from the
    line's end, by the edits that remain. Both hold at once for one of the segments.
    """
    own = [(at, at + size, (length << 8) + k) for k, (at, size) in enumerate(_segments(length, edits))]
    sought = []
    for shorter in range(min(edits, length) + 1):
        for k, (at, size) in enumerate(_segments(length - shorter, edits)):
            rest = edits - k
            for start in range(max(at - k, at + shorter - rest, 0),
                               min(at + k, at + shorter + rest, length - size) + 1):
                sought.append((start, start + size, (length - shorter << 8) + k))
    return own + sought, len(own)


def segment_keys(line: str, edits: int) -> tuple[list[int], list[int]]:
    """Hashes under which a line is filed, and those by which it finds other lines."""
    places, own = _places(len(line), edits)
    keys = [xxhash.xxh3_64_intdigest(line[a:b], seed) for a, b, seed in places]
    return keys[:own], keys[own:]


class _Hashes(dict[str, int]):
    def __missing__(self, word: str) -> int:
        if len(self) > 200_000:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return found


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ values >> np.uint64(29)


def word_keys(hashes: np.ndarray, counts: np.ndarray, run: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of lines, and the number of the line of each. Lines that share ``run`` words in a row
    share a key. ``hashes``: of the words of all lines; ``counts``: words by line."""
    line = np.repeat(np.arange(len(counts)), counts)
    if len(line) < run:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    grams = hashes[:len(hashes) - _GRAM + 1]
    for k in range(1, _GRAM):
        grams = _mixed(grams) + hashes[k:len(hashes) - _GRAM + 1 + k]
    grams = _mixed(grams)
    least = np.lib.stride_tricks.sliding_window_view(grams, run - _GRAM + 1).min(axis=1)
    whole = line[:len(least)] == line[run - 1:]
    least, line = least[whole], line[:len(whole)][whole]
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (line[1:] != line[:-1])
    return least[new], line[new]


def _keyed(batches: Iterator[pd.DataFrame], edits: int) -> Iterator[pd.DataFrame]:
    known = _Hashes()
    for batch in batches:
        batch = batch.drop_duplicates("line")
        split = [text.split() for text in batch["text"]]
        counts = np.array([len(words) for words in split], dtype=np.int64)
        hashes = np.array([known[word] for words in split for word in words], dtype=np.uint64)
        owner = np.repeat(np.arange(len(counts)), counts)
        keys, lines, roles = [], [], []
        for run, chosen in ((_SHORT_RUN, (counts > 2 * _SHORT_RUN) & (counts <= _FEW)),
                            (_LONG_RUN, counts >= _FEW)):
            found, line = word_keys(hashes[chosen[owner]], counts[chosen], run)
            keys.append(found)
            lines.append(np.flatnonzero(chosen)[line])
            roles.append(np.full(len(found), _FILED | _SOUGHT))
        for at, text in enumerate(batch["text"]):
            # In longer lines, an edit of any character changes no more words than allowed.
            if edits > 1 or changed_words(int(counts[at]) - 1) < 2:
                own, others = map(set, segment_keys(text, edits))
                parts = own & others, own - others, others - own
                keys.append(np.array([key for part in parts for key in part], dtype=np.uint64))
                lines.append(np.full(len(own | others), at))
                roles.append(np.repeat([_FILED | _SOUGHT, _FILED, _SOUGHT], list(map(len, parts))))
        line = np.concatenate(lines)
        yield pd.DataFrame({"key": np.concatenate(keys).view(np.int64), "line": batch["line"].to_numpy()[line],
                            "role": np.concatenate(roles).astype(np.int32)})


def _shape(text: str) -> list[Column]:
    """The number of words of a line, and their parity: each word flips one of 64 bits."""
    words = F.filter(F.split(text, _WORD_BREAK), lambda word: word != "")
    bits = F.aggregate(words, F.lit(0).cast("long"), lambda bits, word: bits.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(word), F.lit(64)).cast("int"))))
    return [F.size(words).alias("words"), bits.alias("parity")]


def _alike(edits: int) -> Column:
    """Whether lines a and b can be near each other, by the number and the parity of their words."""
    words = F.least("a.words", "b.words")
    most = F.greatest(F.when(words > 2 * _SHORT_RUN, 1).otherwise(0),
                      F.floor((words - _LONG_RUN) / (_LONG_RUN + 1)))
    # A changed word changes at most two bits of the parity; an edited blank changes three words.
    return ((F.bit_count(F.col("a.parity").bitwiseXOR(F.col("b.parity"))) <= F.greatest(F.lit(3 * edits), 2 * most))
            & (F.abs(F.col("a.words") - F.col("b.words")) <= F.greatest(F.lit(edits), most)))


def _profile(texts: pd.Series) -> pd.DataFrame:
    """Number of words, and their parity in 512 bits, which tells long lines apart as well."""
    known, rows = _Hashes(), []
    for text in texts:
        hashes = np.array([known[word] for word in text.split()], dtype=np.uint64)
        parity = np.bincount((hashes >> np.uint64(55)).astype(np.int64), minlength=512) & 1
        rows.append((len(hashes), np.packbits(parity.astype(np.uint8)).tobytes()))
    return pd.DataFrame(rows, columns=["words", "parities"])


def _still_alike(edits: int) -> Callable[..., Column]:
    """As ``_alike``, for two profiles."""
    @F.pandas_udf("boolean")
    def alike(a: pd.DataFrame, b: pd.DataFrame) -> pd.Series:
        flipped = (np.frombuffer(b"".join(a["parities"]), np.uint64) ^ np.frombuffer(b"".join(b["parities"]), np.uint64))
        words = np.minimum(a["words"], b["words"])
        most = np.maximum(words > 2 * _SHORT_RUN, (words - _LONG_RUN) // (_LONG_RUN + 1))
        return pd.Series(np.bitwise_count(flipped).reshape(-1, 8).sum(axis=1) <= np.maximum(3 * edits, 2 * most))

    return alike


def near(a: str, b: str, edits: int = 1) -> bool:
    """Whether two lines differ by at most ``edits`` characters, or by few words for their length."""
    if within(a, b, edits):
        return True
    one, other = a.split(), b.split()
    most = changed_words(min(len(one), len(other)))
    # So many words at least have to change, whatever their order. Few are tried first, as that is fast.
    counts, others = Counter(one), Counter(other)
    tried = max((counts - others).total(), (others - counts).total())
    if tried > most:
        return False
    while tried < most and not within(one, other, tried):
        tried = min(2 * tried + 1, most)
    return tried < most or within(one, other, most)


def _later_lines(lines: DataFrame, order: DataFrame, edits: int) -> DataFrame:
    """Column line: the lines that are near an earlier one. ``lines``: line (a hash), text, also repeated;
    ``order`` (a stored table): line, place (grows from earlier to later lines), words, parity."""
    key = Window.partitionBy("key")
    # Most keys belong to one line alone. They go before anything is joined or stored.
    shared = stage(lines.mapInPandas(lambda batches: _keyed(batches, edits), _KEYS)
                   .withColumns({"least": F.min("line").over(key), "most": F.max("line").over(key)})
                   .where("least != most").select("key", "line", "role").distinct(), "shared-keys")
    keys = stage(shared.join(order, "line").select("key", "role", F.struct("place", "line", "words", "parity").alias("b"))
                 .withColumns({"a": F.min("b").over(key), "lines": F.count(F.lit(1)).over(key)}), "line-keys")

    @F.pandas_udf("boolean")
    def are_near(one: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([near(x, y, edits) for x, y in zip(one, other)], dtype=bool)

    def checked(pairs: DataFrame, name: str) -> DataFrame:
        pairs = stage(pairs.where((F.col("a.place") < F.col("b.place")) & _alike(edits))
                      .select(F.col("a.line").alias("a"), F.col("b.line").alias("b")).distinct(), f"{name}-pairs")
        sides = stage(pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct(), f"{name}-sides")
        texts = stage(lines.join(counted(sides, _BROADCAST_LINES), "line", "left_semi").dropDuplicates(["line"]),
                      f"{name}-texts")
        profile = F.pandas_udf(_profile, "words int, parities binary")
        profiles = stage(texts.select("line", profile("text").alias("profile")), f"{name}-profiles")
        one, other = (counted(profiles.select(F.col("line").alias(c), F.col("profile").alias(f"profile_{c}")))
                      for c in "ab")
        pairs = stage(pairs.join(one, "a").join(other, "b").where(_still_alike(edits)("profile_a", "profile_b"))
                      .select("a", "b"), f"{name}-alike")
        a = texts.select(F.col("line").alias("a"), F.col("text").alias("text_a"))
        b = texts.select(F.col("line").alias("b"), F.col("text").alias("text_b"))
        # Few bytes can be many pairs, so they are dealt out again.
        dealt = pairs.repartition(4 * lines.sparkSession.sparkContext.defaultParallelism)
        return stage(dealt.join(a, "a").join(b, "b").where(are_near("text_a", "text_b"))
                     .select(F.col("b").alias("line")).distinct(), name)

    settled = checked(keys, "copies-of-first-lines")
    # Two lines of a key are one pair, which is settled.
    rest = keys.where("lines > 2").select("key", "role", "b")
    open_lines = rest.join(counted(settled, _BROADCAST_LINES).withColumnRenamed("line", "_line"),
                           F.col("b.line") == F.col("_line"), "left_anti")
    x, y = rest.withColumnRenamed("b", "a").alias("x"), open_lines.alias("y")
    meet = (F.col("x.role") == F.lit(_FILED | _SOUGHT)) | (F.col("x.role") != F.col("y.role"))
    pairs = x.join(y, (F.col("x.key") == F.col("y.key")) & meet & (F.col("a.place") < F.col("b.place")) & _alike(edits))
    return settled.unionByName(checked(pairs.select("a", "b"), "copies-of-other-lines"))


def short_runs(lines: list[str], min_chars: int) -> Iterator[tuple[int, int, int, str]]:
    """For every short line, the run of lines by which its repetition is recognised: it and as many
    after it as have ``min_chars`` characters together, at the end of the text also lines before it.
    Gives the line's number, the run's first and last line, and its text. A run that overlaps an
    equal one is left out, and so are blank lines."""
    seen: dict[str, int] = {}
    for number, line in enumerate(lines):
        if len(line) >= min_chars or not line.strip():
            continue
        first = last = number
        chars = len(line)
        while chars < min_chars and last + 1 < len(lines):
            last += 1
            chars += len(lines[last])
        at_end = chars < min_chars
        while chars < min_chars and first:
            first -= 1
            chars += len(lines[first])
        if chars < min_chars:
            return
        run = "\n".join(lines[first:last + 1])
        if seen.get(run, -1) < first:
            seen[run] = last
            yield number, first, last, run
        if at_end:
            return


def _first_runs(own: DataFrame, min_chars: int) -> DataFrame:
    """Column at: where each run of ``short_runs`` comes first."""
    @F.pandas_udf("array<struct<number:int,run:long,run2:long>>")
    def runs(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            found = []
            for number, _, _, run in short_runs(text.split("\n"), min_chars):
                digest = xxhash.xxh3_128_digest(run.encode("utf-8", "surrogatepass"))
                found.append((number, int.from_bytes(digest[:8], "big", signed=True),
                              int.from_bytes(digest[8:], "big", signed=True)))
            out.append(found)
        return pd.Series(out, dtype=object)

    short = F.exists(F.split("text", "\n", -1), lambda line: F.length(line) < min_chars)
    return (own.where(short).select("id", "version", F.inline(runs("text")))
            .groupBy("run", "run2").agg(F.min(F.struct("id", "version", "number")).alias("at")).select("at"))


def drop_repeated_lines(docs: DataFrame, text: str = "text", id: str = "doc_id", *,
                        edits: int = 1, min_chars: int = 20) -> DataFrame:
    """``docs`` with every line taken out of the text that repeats an earlier one, exactly,
    within ``edits`` edits or with few words changed for its length (``changed_words``), and two new
    columns: n_lines and n_removed (int).

    Earlier means in a row with a smaller id (null first), or further up in the same text. Lines
    under ``min_chars`` characters go where a run of lines with so many characters repeats, and where
    all longer lines of the text go. Rows that are equal in id and text count as one row and
    keep the same lines. A null text stays null and has no lines; an empty one has one.
    """
    own = docs.select(F.struct(*docs.columns).alias("row"), F.col(id).alias("id"), F.xxhash64(text).alias("version"))
    texts = own.withColumn("text", F.col("row").getField(text))
    lines = texts.select("id", "version", F.posexplode(F.split("text", "\n", -1)).alias("number", "text")) \
        .where(F.length("text") >= min_chars).withColumn("line", F.xxhash64("text"))
    # A second hash keeps different lines apart; the first alone names a line in the near join.
    firsts = stage(lines.groupBy("line", F.xxhash64(F.lit(1), "text").alias("line2"))
                   .agg(F.min(F.struct("id", "version", "number", *_shape("text"))).alias("at"))
                   .select("line", "at"), "first-lines")
    order = stage(firsts.groupBy("line").agg(F.min("at").alias("at")).orderBy("at")
                  .select("line", F.monotonically_increasing_id().alias("place"), "at.words", "at.parity"), "line-order")
    later = _later_lines(lines.select("line", "text"), order, edits)
    kept = (firsts.join(counted(later, _BROADCAST_LINES), "line", "left_anti").select("at.id", "at.version", "at.number")
            .unionByName(_first_runs(texts, min_chars).select("at.*"))
            .groupBy("id", "version").agg(F.collect_list("number").alias("numbers")))

    @F.pandas_udf("text string, n_lines int, n_removed int")
    def rebuilt(texts: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        out = []
        for whole, keep in zip(texts, numbers):
            if whole is None:
                out.append((None, 0, 0))
                continue
            keep = set() if keep is None else set(keep)
            all_lines = whole.split("\n")
            long = {i for i, x in enumerate(all_lines) if len(x) >= min_chars}
            gone = long - keep
            for number, first, last, _ in short_runs(all_lines, min_chars):
                if number not in keep:
                    gone.update(range(first, last + 1))
            left = [] if long and long <= gone else [x for i, x in enumerate(all_lines) if i not in gone]
            out.append(("\n".join(left), len(all_lines), len(all_lines) - len(left)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_removed"])

    o, k = own.alias("o"), kept.alias("k")
    same = F.col("o.id").eqNullSafe(F.col("k.id")) & (F.col("o.version") == F.col("k.version"))
    found = o.join(k, same, "left").select("row", rebuilt(F.col("o.row").getField(text), "k.numbers").alias("new"))
    rest = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c not in ("n_lines", "n_removed", text)]
    return found.select(*rest, F.col("new.text").alias(text), "new.n_lines", "new.n_removed")
