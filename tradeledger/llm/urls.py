"""Allowing and blocking URLs: fixed rules first, and for the rest a classifier that has learned from
the URLs that the rules settle.

Everything runs on Spark's own functions. The classifier is gradient-boosted trees on lexical
features; a few thousand URLs teach it all that such features can tell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (verdict, host and beginning of the path)
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

_FEATURES = ("length", "host_length", "path_length", "depth", "labels", "digit_share", "hyphens",
             "parameters", "entropy", "secure", "suffix_blocked", "suffix_known", "directory_blocked")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, with A to Z in lower
    case, and what follows it up to ``?`` or ``#``. Both are empty for null or without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, url.substr(start + 3, F.length(url))).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; both null if none does. A rule fits its host and
    all subdomains if the path starts with the rule's."""
    found, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
        verdict = F.when(fits, F.lit(says)).otherwise(verdict)
    return found, verdict


def _lexical(urls: DataFrame) -> DataFrame:
    """Adds the features that a URL (columns _url, _host, _path) shows by itself."""
    url, host, path = F.col("_url"), F.col("_host"), F.col("_path")
    length = F.length(url)
    letters = F.filter(F.split(url, ""), lambda c: c != "")
    # Shannon entropy of the characters, from how often each distinct one occurs.
    shares = F.transform(F.array_distinct(letters), lambda c: (
        length - F.length(F.replace(url, c, F.lit("")))) / length)
    return urls.withColumns({
        "length": length.cast("double"),
        "host_length": F.length(host).cast("double"),
        "path_length": F.length(path).cast("double"),
        "depth": F.regexp_count(path, F.lit("/[^/]")).cast("double"),
        "labels": F.size(F.split(host, r"\.")).cast("double"),
        "digit_share": F.when(length > 0, F.regexp_count(url, F.lit("[0-9]")) / length).otherwise(0.0),
        "hyphens": F.regexp_count(url, F.lit("-")).cast("double"),
        "parameters": F.regexp_count(F.regexp_extract(url, r"\?([^#]*)", 1), F.lit("[^&]+")).cast("double"),
        "entropy": F.aggregate(shares, F.lit(0.0), lambda total, p: total - p * F.log2(p)),
        "secure": F.when(url.startswith("https:"), 1.0).otherwise(0.0),
        "_suffix": F.element_at(F.split(host, r"\."), -1),
        "_directory": F.regexp_extract(path, r"^/([^/]*)/", 1)})


def judged(pages: DataFrame, url: str = "url", rules: Sequence[tuple[str, str]] = RULES, *,
           sample: int = 20_000, trees: int = 10) -> DataFrame:
    """``pages`` with host, path, rule and verdict (allow or block), and blocked (0 to 1): how
    strongly the classifier is for blocking.

    The classifier learns from about ``sample`` different URLs that a rule fits, picked by a hash.
    ``suffix_blocked`` and ``directory_blocked`` are the shares of blocked ones among those of the
    sample with the same last part of the host and the same first directory. If the rules give one
    verdict only, or none, there is nothing to learn: the rest gets that verdict, or ``allow``.
    A null url has an empty host and path and is judged like an empty one.
    """
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "blocked")]
    host, path = host_and_path(F.col(url))
    rows = pages.select(F.struct(*own).alias("_row"), F.coalesce(url, F.lit("")).alias("_url"),
                        host.alias("_host"), path.alias("_path"))
    rule, says = longest_rule(F.col("_host"), F.col("_path"), rules)
    rows = _lexical(rows.withColumns({"_rule": rule, "_says": says}))

    settled = rows.where(F.col("_says").isNotNull()).withColumn(
        "label", F.when(F.col("_says") == "block", 1.0).otherwise(0.0))
    number = settled.count()
    taught = settled.where(F.pmod(F.xxhash64("_url"), F.lit(1 << 30))
                           < F.lit(float(1 << 30) * sample / max(1, number))).drop("_row").distinct()
    # Only groups of some size say anything, which also bounds how many there can be.
    blocked = {}
    for part in ("_suffix", "_directory"):
        groups = taught.groupBy(part).agg(F.sum("label").alias("blocked"), F.count(F.lit(1)).alias("n")) \
            .where(F.col("n") >= max(2, sample // 1000)).collect()
        blocked[part] = {r[part]: (r["blocked"] + 0.5) / (r["n"] + 1) for r in groups}

    def share(part: str) -> Column:
        if not blocked[part]:
            return F.lit(0.5)
        table = F.create_map(*[F.lit(x) for pair in blocked[part].items() for x in pair])
        return F.coalesce(F.try_element_at(table, F.col(part)), F.lit(0.5))

    shares = {"suffix_blocked": share("_suffix"), "directory_blocked": share("_directory"),
              "suffix_known": F.when(F.col("_suffix").isin(*blocked["_suffix"]), 1.0).otherwise(0.0)}
    kinds = {r["label"] for r in taught.select("label").distinct().collect()}
    if len(kinds) == 2:
        to_vector = VectorAssembler(inputCols=list(_FEATURES), outputCol="_features")
        learner = GBTClassifier(featuresCol="_features", labelCol="label", maxIter=trees, maxDepth=4,
                                seed=7).setProbabilityCol("_chances")
        model = learner.fit(to_vector.transform(taught.withColumns(shares)).select("_features", "label"))
        scored = model.transform(to_vector.transform(rows.withColumns(shares)))
        chance = vector_to_array("_chances")[1]
    else:
        scored, chance = rows, F.lit(max(kinds, default=0.0))
    verdict = F.coalesce("_says", F.when(chance >= 0.5, F.lit("block")).otherwise(F.lit("allow")))
    return scored.select("_row.*", F.col("_host").alias("host"), F.col("_path").alias("path"),
                         F.col("_rule").alias("rule"), verdict.alias("verdict"), chance.alias("blocked"))
