"""Which web addresses to crawl: rules first, then boosted trees on the form of the address."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martworks.llm.scratch import written

#: A rule names a host and the start of a path; it holds for the host's subdomains too.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Words in host names that mark unwanted sites. They label addresses to learn from, and nothing else.
UNWANTED = ("ads", "adult", "bet", "bets", "bonus", "casino", "cheap", "pills", "poker", "porn", "spam", "tracker", "viagra", "xxx")
#: At most about so many labelled addresses are used to fit the trees.
FIT_ROWS = 20_000
TREES, DEPTH = 12, 3
#: Up to so many host suffixes their rates are broadcast; more are joined by a shuffle.
BROADCAST_SUFFIXES = 100_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """Host in lower case and path of an address; both empty without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, _ADDRESS, i), F.lit("")) for i in (1, 2))
    return F.translate(host, _UPPER, _LOWER), path


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest of ``rules`` that fits, or null."""
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """What the form of an address says: length, depth, digits, disorder, parameters."""
    text = F.coalesce(url, F.lit(""))
    n = F.greatest(F.length(text), F.lit(1))
    times = lambda x, sign: F.length(x) - F.length(F.replace(x, F.lit(sign)))
    share = lambda c: (F.length(text) - F.length(F.replace(text, c))) / n
    return {
        "length": F.length(text),
        "host_length": F.length(host),
        "host_depth": times(host, "."),
        "host_hyphens": times(host, "-"),
        "path_depth": times(path, "/"),
        "digits": F.length(F.regexp_replace(text, "[^0-9]", "")) / n,
        "entropy": F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), lambda s, c: s - F.when(c == "", 0.0).otherwise(share(c) * F.log2(share(c)))),
        "parameters": times(text, "=") + times(text, "&"),
    }


def label_by_host_words(host: Column, words: Sequence[str] = UNWANTED) -> Column:
    """1.0 where a part of the host name is one of ``words``, else 0.0."""
    return F.arrays_overlap(F.split(host, "[.-]"), F.array(*map(F.lit, words))).cast("double")


def filter_urls(pages: DataFrame, labelled: DataFrame, rules: Mapping[str, str] = RULES, fit_rows: int = FIT_ROWS) -> DataFrame:
    """A verdict on every row of ``pages`` (``page_id``, ``url``).

    ``labelled`` (``url``, ``label``: 1 unwanted, 0 wanted) trains the trees
    on about ``fit_rows`` addresses, drawn by hash. Besides the form of the
    address they see how often labelled addresses with the same last two
    parts of the host are unwanted, counted over all of ``labelled``.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the longest that fits,
    or null) and ``verdict`` (``allow`` or ``block``), one row per input row.
    A null address, or one without ``://``, has an empty host and path and is
    judged by the trees. Without examples of both kinds to learn from,
    addresses outside the rules get the verdict of the kind there is, or are
    allowed. Equal addresses get equal verdicts.
    """
    parts = lambda rows: rows.withColumns(dict(zip(("host", "path"), host_and_path("url"), strict=True)))
    suffix = F.substring_index("host", ".", -2).alias("suffix")
    known = labelled.where("url is not null and label is not null").select("url", F.col("label").cast("double"))
    per_suffix = written(parts(known).groupBy(suffix).agg(F.sum("label").alias("bad"), F.count("*").alias("n")))
    suffixes, bad, n = per_suffix.agg(F.count("*"), F.coalesce(F.sum("bad"), F.lit(0.0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    usual = (bad + 1) / (n + 2)
    rates = per_suffix.select("suffix", ((F.col("bad") + 5 * usual) / (F.col("n") + 5)).alias("rate"))
    if suffixes <= BROADCAST_SUFFIXES:
        rates = F.broadcast(rates)
    drawn = F.pmod(F.xxhash64("url"), F.lit(1 << 30)) / F.lit(float(1 << 30)) < F.lit(float(fit_rows)) / max(1, n)
    sample = parts(written(known.where(drawn)))
    kinds = {r["label"] > 0 for r in sample.select("label").distinct().collect()}

    def featured(rows: DataFrame) -> DataFrame:
        found = lexical_features(F.col("url"), F.col("host"), F.col("path"))
        found["suffix_rate"] = F.coalesce("rate", F.lit(usual))
        rows = rows.withColumn("suffix", suffix).join(rates, "suffix", "left")
        rows = rows.withColumns({f"f_{k}": c.cast("double") for k, c in found.items()})
        return VectorAssembler(inputCols=[f"f_{k}" for k in found], outputCol="features").transform(rows)

    judged = parts(pages.select("page_id", "url"))
    if len(kinds) == 2:
        trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=0).fit(featured(sample).select("features", "label"))
        judged = trees.transform(featured(judged))
    else:
        judged = judged.withColumn("prediction", F.lit(float(True in kinds)))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_rule = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])[F.col("rule")] if rules else F.lit(None)
    return judged.withColumn("rule", rule).select(
        "page_id", "host", "path", "rule", F.coalesce(by_rule, F.when(F.col("prediction") > 0, "block").otherwise("allow")).alias("verdict")
    )
