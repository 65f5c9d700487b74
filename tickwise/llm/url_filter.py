"""Allow or block URLs by rules, and by a model where no rule fits.

The URLs that rules decide are the labelled ones. Boosted trees learn from
their lexical features what blocked URLs look like: length, depth, shares of
digits, entropy, parameters, and how often URLs of the same host suffix were
blocked. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.workspace import work_root

FIT_ROWS = 20_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: str) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, ASCII letters in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: str) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def apply_rules(urls: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``urls`` (with ``host`` and ``path``) with ``rule`` and its ``verdict``, null where no rule fits.

    ``rules``: verdicts by host and beginning of the path, such as
    ``example.com/private/``. A rule fits its host and all subdomains; the
    longest one wins.
    """
    rule = F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), r)):
        host, slash, path = text.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(slash + path))
        rule = F.when(fits, F.lit(text)).otherwise(rule)
    verdicts = F.lit(None).cast("string")
    for text, verdict in rules.items():
        verdicts = F.when(F.col("rule") == text, F.lit(verdict)).otherwise(verdicts)
    return urls.withColumn("rule", rule).withColumn("verdict", verdicts)


def lexical(url: Column) -> Column:
    """Length, path depth, share of digits, entropy, parameters, host labels and hyphens, as an array."""
    host, path = F.col("host"), F.col("path")
    text = F.coalesce(F.substring_index(url, "#", 1), F.lit(""))
    n = F.greatest(F.length(text), F.lit(1))
    counts = F.transform(F.array_distinct(F.split(text, "")), lambda c: F.length(text) - F.length(F.replace(text, c, F.lit(""))))
    spread = F.aggregate(counts, F.lit(0.0), lambda s, k: s + F.when(k > 0, k * F.log2(k.cast("double"))).otherwise(0.0))
    query = F.coalesce(F.regexp_extract(url, r"(?s)\?([^#]*)", 1), F.lit(""))
    features = [
        F.length(text),
        F.regexp_count(path, F.lit("/[^/]")),
        F.length(F.regexp_replace(text, "[^0-9]", "")) / n,
        F.log2(n.cast("double")) - spread / n,
        F.regexp_count(query, F.lit("[^&]+")),
        F.regexp_count(host, F.lit("[^.]+")),
        F.length(F.regexp_replace(F.concat(host, path), "[^_-]", "")),
    ]
    return F.array(*(f.cast("double") for f in features))


def judge(urls: DataFrame, rules: dict[str, str], url: str = "url", fit_rows: int = FIT_ROWS) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    Columns of those names are replaced. The model learns from at most
    ``fit_rows`` URLs that rules decide; its statistics of host suffixes
    count them all. If the rules decide all URLs alike, or none, the rest are
    allowed. A null URL, or one without ``://``, has an empty host and path.
    """
    work_root(urls.sparkSession)
    judged = urls.withColumns({"host": host_of(url), "path": path_of(url)})
    judged = apply_rules(judged, rules).withColumn("_suffix", F.substring_index("host", ".", -1))
    known = judged.filter("verdict is not null").select(
        F.col(url).alias("url"), "host", "path", "_suffix", (F.col("verdict") == "block").cast("double").alias("label")
    )
    suffixes = known.groupBy("_suffix").agg(F.sum("label").alias("_blocked"), F.count("*").alias("_seen")).checkpoint()
    # a labelled URL doesn't count in the statistics it is described by
    blocked, seen = F.coalesce("_blocked", F.lit(0.0)), F.coalesce("_seen", F.lit(0))
    others = F.array((blocked - F.col("label") + 0.5) / seen, F.log1p((seen - 1).cast("double")))
    sample = known.orderBy(F.xxhash64("url"), "url").limit(fit_rows).join(suffixes, "_suffix")
    sample = sample.select("label", array_to_vector(F.concat(lexical(F.col("url")), others)).alias("_vector"))
    sample = sample.coalesce(4).checkpoint()
    if sample.select("label").distinct().count() < 2:
        return judged.withColumn("verdict", F.coalesce("verdict", F.lit("allow"))).drop("_suffix")
    trees = GBTClassifier(featuresCol="_vector", maxIter=15, maxDepth=4, stepSize=0.3, seed=42, maxMemoryInMB=64).fit(sample)
    trees = trees.setPredictionCol("_class").setRawPredictionCol("").setProbabilityCol("")
    every = F.array((blocked + 0.5) / (seen + 1), F.log1p(seen.cast("double")))
    rows = judged.join(suffixes, "_suffix", "left").withColumn("_vector", array_to_vector(F.concat(lexical(F.col(url)), every)))
    by_model = F.when(F.col("_class") == 1, "block").otherwise("allow")
    rows = trees.transform(rows).withColumn("verdict", F.coalesce("verdict", by_model))
    return rows.drop("_suffix", "_blocked", "_seen", "_vector", "_class")
