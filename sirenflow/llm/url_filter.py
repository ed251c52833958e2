"""Which pages may be used, judged by their URL alone.

A list of site rules comes first: a rule names a host, with all its subdomains, and the
beginning of a path, and the longest rule that fits decides. Other URLs are judged by
association rules. Frequent-pattern growth finds combinations of URL tokens that
labelled URLs share; those that nearly always come with a bad label block a URL that
has them all. Each combination is listed under its rarest token, so a URL meets only
the combinations of its own tokens.

A null URL, or one without ``://``, has an empty host and path, fits no rule and is
allowed. Repeated rows get equal verdicts. Without labels, site rules alone decide. An
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenflow.llm.tables import read_table, stored

ALLOW, BLOCK = "allow", "block"
# Verdict, host and beginning of the path.
SITE_RULES = ((ALLOW, "org", "/"), (BLOCK, "example.org", "/es/"), (BLOCK, "example.org", "/en/1"),
              (ALLOW, "com", "/fr/"), (BLOCK, "com", "/de/"))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Stands for a bad label among the tokens of a URL, which have a kind before them.
BAD = "bad"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-case host after the first ``://``, and the path up to a query or fragment."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, parts, 1), UPPER, LOWER), F.regexp_extract(text, parts, 2)


def url_tokens(url: Column) -> Column:
    """The distinct words of the host and of the path, told apart by a letter before them."""
    def words(kind: str, part: Column) -> Column:
        return F.transform(F.split(F.lower(part), r"[^\p{L}\p{N}]+"), lambda w: F.concat(F.lit(kind), w))

    host, path = host_and_path(url)
    return F.array_distinct(F.filter(F.concat(words("h ", host), words("p ", path)), lambda w: F.length(w) > 2))


def site_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, as host and path in one text, and its verdict; null where none fits."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for what, site, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(start)
        name, verdict = F.when(fits, site + start).otherwise(name), F.when(fits, what).otherwise(verdict)
    return name, verdict


def learned_rules(labelled: DataFrame, min_support: float = 0.002, min_confidence: float = 0.7) -> DataFrame:
    """Columns tokens, rarest, confidence and support of token combinations that mark bad URLs.

    ``labelled`` has url and bad (boolean). ``min_support`` is the least share of all labelled URLs that have
    the combination and are bad, ``min_confidence`` the least share of bad ones among URLs with the combination.
    """
    marked = F.when(F.col("bad"), F.array(F.lit(BAD))).otherwise(F.array().cast("array<string>"))
    baskets = stored(labelled.filter("url is not null and bad is not null").select(
        F.concat(url_tokens(F.col("url")), marked).alias("items")), "url-tokens")
    model = FPGrowth(minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.filter(F.col("consequent") == F.array(F.lit(BAD))).select(
        F.array_sort("antecedent").alias("tokens"), "confidence", "support")
    frequency = model.freqItemsets.filter(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    rarest = rules.select("tokens", F.explode("tokens").alias("token")).join(frequency, "token").groupBy("tokens").agg(
        F.min(F.struct("freq", "token"))["token"].alias("rarest"))
    return stored(rules.join(rarest, "tokens"), "url-rules")


def bad_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct URLs that have all tokens of a learned rule."""
    has = url_tokens(F.col("url"))
    words = urls.select("url").distinct().select("url", has.alias("has")).select("url", "has", F.explode("has").alias("rarest"))
    return words.join(rules.select("rarest", "tokens"), "rarest").filter(
        F.size(F.array_except("tokens", "has")) == 0).select("url").distinct()


def judged(pages: DataFrame, rules: DataFrame, site_rules: Sequence[tuple[str, str, str]] = SITE_RULES) -> DataFrame:
    """Columns page_id, host, path, rule (null if none fits) and verdict of every page."""
    host, path = host_and_path(F.col("url"))
    told = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule, verdict = site_rule(F.col("host"), F.col("path"), site_rules)
    told = told.select("*", rule.alias("rule"), verdict.alias("told"))
    bad = bad_urls(told.filter("rule is null"), rules).withColumn("learned", F.lit(BLOCK))
    return told.join(bad, "url", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("told", "learned", F.lit(ALLOW)).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on all pages of the folder, with rules learned from the labels of documents.

    A page shows the document whose number its path holds. Documents of low quality and toxic ones are bad.
    """
    pages, labels = read_table(spark, folder, "pages").select("page_id", "url"), read_table(spark, folder, "labels")
    number = F.regexp_extract(host_and_path(F.col("url"))[1], r"/([0-9]+)(?:\.[a-z]+)?/?$", 1).try_cast("long")
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    return judged(pages, learned_rules(pages.withColumn("doc_id", number).join(labels, "doc_id").select("url", bad.alias("bad"))))
