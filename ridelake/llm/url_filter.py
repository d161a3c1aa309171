"""Allow and block rules for URLs, matched by hashed host-suffix and path-prefix expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.session import fixed, join_checked

#: Hexadecimal digits of a digest that the join compares; whole digests are compared after it.
PREFIX = 8
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*+)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*+([^?#]*+)", 1), F.lit(""))


def host_suffixes(host: Column) -> Column:
    """The host and every domain above it."""
    return F.transform(F.sequence(F.lit(1), F.size(F.split(host, r"\."))), lambda n: F.call_function("substring_index", host, F.lit("."), -n))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains when the
    URL's path starts with the rule's path. The longest fitting rule wins, of equally long ones the one with the longer
    host, then the one that blocks; rules without a host or verdict are ignored. URLs that no rule fits, null ones
    included, have a null ``rule`` and the verdict ``otherwise``. Every distinct URL is judged
    once, however many pages have it. Existing columns of these names are replaced.
    """
    text = F.concat("host", F.coalesce("path", F.lit("")))
    rules = rules.where("host is not null and verdict is not null").select(text.alias("rule"), F.length("host").alias("host_length"), F.col("verdict"), F.coalesce("path", F.lit("")).alias("rule_path"))
    rules = fixed(rules.withColumn("digest", F.sha2("rule", 256)).withColumn("prefix", F.substring("digest", 1, PREFIX)))
    lengths = [r[0] for r in rules.select(F.length("rule_path")).distinct().collect()]
    urls = pages.select(F.col(url).alias("_url")).where("_url is not null").distinct().withColumns({"_host": host_of(F.col("_url")), "_path": path_of(F.col("_url"))})
    starts = F.array_distinct(F.transform(F.array(*[F.lit(n) for n in lengths]) if lengths else F.expr("array(0)"), lambda n: F.when(F.length("_path") >= n, F.substring(F.col("_path"), F.lit(1), n))))
    expressions = F.flatten(F.transform(host_suffixes(F.col("_host")), lambda h: F.transform(F.array_compact(starts), lambda p: F.struct(F.length(h).alias("host_length"), F.sha2(F.concat(h, p), 256).alias("full")))))
    asked = urls.where("_host <> ''").select("_url", F.explode(expressions).alias("e")).select("_url", "e.*").withColumn("prefix", F.substring("full", 1, PREFIX)).withColumnRenamed("host_length", "asked_length")
    met = join_checked(asked, rules, "prefix").where("full = digest and host_length = asked_length")
    best = F.max(F.struct(F.length("rule"), "host_length", F.col("verdict") == "block", "rule", "verdict")).alias("best")
    judged = met.groupBy("_url").agg(best).select(F.col("_url").alias("_judged"), F.col("best.rule").alias("_rule"), F.col("best.verdict").alias("_verdict"))
    joined = pages.join(judged, F.col(url) == F.col("_judged"), "left")
    return joined.withColumns(
        {"host": host_of(F.col(url)), "path": path_of(F.col(url)), "rule": F.col("_rule"), "verdict": F.coalesce("_verdict", F.lit(otherwise))}
    ).drop("_judged", "_rule", "_verdict")
