"""Personal data in texts, and the terms that give it away.

Addresses and numbers have a form and are found by it. A name or a nickname has none, but if it
stands next to one e-mail address and hardly anywhere else, it reveals whose address was removed. How much a term reveals is measured on the whole corpus: the mutual information between
term and entity, as a share of all the information that the entity carries. Terms above a threshold
are sanitised as well, wherever they stand near that entity.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.llm.joins import counted
from tradeledger.sources import stage

#: In the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone", "term")
_PLACES = "array<struct<start:int,kind:int,end:int>>"
_NEAR = "array<struct<entity:long,window:long,term:string,start:int,end:int>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only start at the first digit of a run; saying so keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")
_WORD = re.compile(r"[^\W_]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Looks left and right of every @, since a search from every letter would take quadratic time."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def _is_card(text: str) -> bool:
    digits = [int(d) for d in _NO_DIGIT.sub("", text)] if len(text) < 40 else []
    if not 14 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * d, 10)) for d in digits[-2::-2])
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def personal_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of everything that has the form of personal data, sorted.
    Spans of one kind do not overlap, spans of different kinds may."""
    found = [(a, 0, b) for a, b in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if _is_ip(m[0])]
    found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if _is_card(m[0])]
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text)
              if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found)


def _nearby(text: str, spans: list[tuple[int, int, int]], words: int) -> list[tuple]:
    """The words around each span: (entity, window, term, start, end)."""
    near = []
    for start, kind, end in spans:
        first, last = max(0, start - 40 * words), min(len(text), end + 40 * words)
        before = [m for m in _WORD.finditer(text, first, start) if m.start() > first or not first]
        after = [m for m in _WORD.finditer(text, end, last) if m.end() < last or last == len(text)]
        around = [m for m in before[-words:] + after[:words]
                  if len(m[0]) > 2 and not any(a < m.end() and m.start() < b for a, _, b in spans)]
        entity = _signed(f"{kind}:{text[start:end].lower()}")
        window = _signed(" ".join(m[0].lower() for m in around))
        near += [(entity, window, m[0].lower(), m.start(), m.end()) for m in around]
    return near


def _signed(text: str) -> int:
    return int.from_bytes(xxhash.xxh3_64_digest(text.encode("utf-8", "surrogatepass")), "big", signed=True)


def personal_data(docs: DataFrame, text: str = "text", id: str = "doc_id", *, words: int = 6,
                  threshold: float = 0.8) -> DataFrame:
    """Per row of ``docs``: id and spans, an array of (start, kind, end) sorted by start and kind.

    ``kind`` is a number in ``KINDS``; places count characters, the end is excluded. A term is
    listed if it stands within ``words`` words of an entity and reveals at least the share
    ``threshold`` of it. Copies of one surrounding count once. A null text has no spans.
    """
    kind = docs.schema[id].dataType.simpleString()
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, whole in zip(batch["id"], batch["text"]):
                whole = whole or ""
                spans = personal_spans(whole)
                rows.append((key, whole.count(" ") + 1, spans, _nearby(whole, spans, words)))
            yield pd.DataFrame(rows, columns=["id", "n_words", "spans", "near"])

    found = stage(texts.mapInPandas(search, f"id {kind}, n_words long, spans {_PLACES}, near {_NEAR}")
                  .withColumn("row", F.monotonically_increasing_id()), "personal-data")
    total = found.agg(F.sum("n_words")).first()[0] or 1
    near = found.select(F.inline("near"))
    together = stage(near.groupBy("entity", "term").agg(
        F.count(F.lit(1)).alias("all"), F.count_distinct("window").alias("both")), "terms-near-entities")
    # Counted before the join, so that no occurrence of a frequent word goes through it.
    often = (texts.select(F.explode(F.split(F.lower("text"), r"[^\p{L}\p{N}]+")).alias("term"))
             .groupBy("term").agg(F.count(F.lit(1)).alias("n")))
    around = together.groupBy("entity").agg((F.sum("both") / total).alias("p"))
    # P(entity | term) / P(entity) in bits, as a share of the entity's own information. One more
    # occurrence of the term, with P(entity), keeps a few occurrences from proving too much.
    n = F.greatest("n", "all") - F.col("all") + F.col("both")
    given = (F.col("both") + F.col("p")) / (n + 1)
    revealed = 1 - F.log(given) / F.log("p")
    telling = stage(together.join(often, "term").join(around, "entity")
                    .where((F.col("p") < 1) & (revealed >= threshold)).select("entity", "term"), "telling-terms")
    hits = (found.where(F.size("near") > 0).select("row", F.inline("near"))
            .join(counted(telling), ["entity", "term"], "left_semi")
            .select("row", F.struct("start", F.lit(len(KINDS) - 1).alias("kind"), "end").alias("span"))
            .groupBy("row").agg(F.collect_set("span").alias("terms")))
    return found.join(hits, "row", "left").select(
        "id", F.when(F.col("terms").isNull(), F.col("spans"))
        .otherwise(F.array_sort(F.concat("spans", "terms"))).alias("spans"))


def sanitised(text: str | None, spans: list[tuple[int, int, int]]) -> str | None:
    """The text with each span generalised to its kind; spans that overlap become the first's."""
    if text is None:
        return None
    parts, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            parts += [text[done:start], f"<{KINDS[kind]}>"]
        done = max(done, end)
    return "".join(parts) + text[done:]
