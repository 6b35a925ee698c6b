"""Allow and block rules for URLs, matched by hashed host and path expressions.

A rule names a host and a path prefix. Each URL is expanded into every pair of host suffix
and path prefix that a rule could name. Pairs are joined with the rules on a short prefix
of their digest, and the full digests are then compared; the longest rule that fits decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX_DIGITS = 8


def _digest(host: object, path: object) -> object:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def url_parts(url: object) -> tuple[object, object]:
    """Host (after the first ``://``, A-Z in lower case) and path of a URL, both empty if it has no ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def filter_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = "allow") -> DataFrame:
    """Judge every URL: adds ``host``, ``path``, ``rule`` and ``verdict`` to the rows of ``pages``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule fits its host and
    all subdomains when the URL's path starts with the rule's. Of the rules that fit, the one
    with the most characters decides (then the longer host; then ``block``). Without one,
    ``rule`` is NULL and ``verdict`` is ``default``; that holds for NULL URLs too. Columns of
    ``pages`` that have the names of added ones are replaced. Each distinct URL is judged once.
    """
    kept = [name for name in pages.columns if name.lower() not in {"host", "path", "rule", "verdict"}]
    rules = (rules.where("host is not null and path is not null and verdict is not null")
             .select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("ruling")).distinct()
             .withColumn("digest", _digest(F.col("rule_host"), F.col("rule_path")))
             .withColumn("short", F.substring("digest", 1, PREFIX_DIGITS)))
    # Only hosts of as many labels, and paths of as many characters, as rules have are worth looking up.
    depths, lengths = rules.agg(F.sort_array(F.collect_set(F.size(F.split("rule_host", r"\.")))),
                                F.sort_array(F.collect_set(F.length("rule_path")))).first()

    host, path = url_parts(F.col("judged"))
    urls = pages.select(F.col(url_column).alias("judged")).where(F.col(url_column).isNotNull()).distinct().select(
        "judged", host.alias("host"), path.alias("path"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.filter(F.array(*map(F.lit, depths)), lambda n: n <= F.size(labels)),
                           lambda n: F.array_join(F.slice(labels, -n, n), "."))
    prefixes = F.filter(F.array(*[F.struct(F.lit(n).alias("size"), F.substring("path", 1, n).alias("path")) for n in lengths])
                        if lengths else F.array(), lambda p: F.length(p["path"]) == p["size"])
    if lengths:
        pairs = (urls.select("judged", "path", F.explode(suffixes).alias("suffix"))
                 .select("judged", "suffix", F.explode(F.array_distinct(prefixes)).alias("prefix"))
                 .withColumn("full", _digest(F.col("suffix"), F.col("prefix.path")))
                 .withColumn("short", F.substring("full", 1, PREFIX_DIGITS)))
        order = F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host"), F.col("ruling") == "block",
                         "rule_host", "rule_path")
        best = (pairs.join(rules, "short").where("full = digest").groupBy("judged")
                .agg(F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"), "ruling"), order).alias("best")))
        urls = urls.join(best, "judged", "left")
    else:
        urls = urls.withColumn("best", F.lit(None).cast("struct<rule:string,ruling:string>"))
    host, path = url_parts(F.col(url_column))
    return (pages.select(*kept).join(urls.where("best is not null").select("judged", "best"),
                                     F.col(url_column) == F.col("judged"), "left")
            .select(*kept, host.alias("host"), path.alias("path"), F.col("best.rule").alias("rule"),
                    F.coalesce("best.ruling", F.lit(default)).alias("verdict")))
