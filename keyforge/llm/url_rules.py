"""Judge URLs by rules on hosts and paths.

A URL is expanded into the host suffixes and path prefixes that a rule could
name. The expressions meet the rules in an equi-join on a short hash prefix; the
full digests are compared next, and the most specific rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from keyforge.llm.common import read_table

PREFIX_CHARS = 8  # hex digits of the digest that the join uses

# Rules for crawled pages: host with its subdomains, path prefix, verdict.
PAGE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty for null or without ``://``."""
    scheme = F.instr(url, "://")
    rest = F.when(scheme > 0, F.substr(url, scheme + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _digest(host: Column | str, path: Column | str) -> Column:
    return F.sha2(F.concat(host, path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and
    all subdomains if the URL's path starts with the rule's. Of several, the one
    with the longest text wins, then the one with the longer host, then
    ``block``. Without a rule, ``rule`` is null and the verdict is ``default``.
    Each distinct host and path is judged once; repeated rows stay. Columns of
    ``pages`` with the new names are replaced.
    """
    rules = rules.select("host", "path", "verdict").na.drop()
    # Only as many labels and characters as some rule has can match: a few small numbers.
    sizes = rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))).alias("labels"), F.collect_set(F.length("path")).alias("chars")
    ).first()
    host, path = url_parts(F.col(url_col))
    parted = pages.withColumns({"host": host, "path": path})
    suffixes = F.array_compact(
        F.array(*[F.when(F.size(F.split("host", r"\.")) >= n, F.substring_index("host", ".", -n)) for n in sizes.labels])
    )
    prefixes = F.array_compact(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in sizes.chars]))
    expressions = (
        parted.select("host", "path")
        .distinct()
        .withColumn("suffix", F.explode(suffixes))
        .withColumn("digest", F.explode(F.transform(prefixes, lambda p: _digest(F.col("suffix"), p))))
        .select("host", "path", "digest", F.left("digest", F.lit(PREFIX_CHARS)).alias("short"))
    )
    length = F.length("host") + F.length("path")
    known = rules.select(
        _digest("host", "path").alias("rule_digest"),
        F.struct(
            length.alias("length"),
            F.length("host").alias("host_length"),
            (F.col("verdict") == "block").alias("blocks"),
            F.concat("host", "path").alias("rule"),
            "verdict",
        ).alias("judged"),
    ).withColumn("short", F.left("rule_digest", F.lit(PREFIX_CHARS)))
    decided = (
        expressions.join(known, "short")
        .where("digest = rule_digest")
        .groupBy("host", "path")
        .agg(F.max("judged").alias("_judged"))
    )
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return parted.join(decided, ["host", "path"], "left").select(
        *kept,
        "host",
        "path",
        F.col("_judged.rule").alias("rule"),
        F.coalesce("_judged.verdict", F.lit(default)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of ``pages`` judged by ``PAGE_RULES``; a URL no rule fits is allowed."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
