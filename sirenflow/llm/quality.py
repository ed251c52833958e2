"""Quality rules for documents, with verdicts on the hosts they come from.

Every document is measured by fixed rules. Rule failures are then counted per
host. A host's failure rate is shrunk towards the corpus with a beta prior
fitted to all hosts, so a host with three pages is not judged by three pages.
A host whose shrunk rate passes the limit is rejected with all its documents.
Short and repetitive documents are rejected anywhere. So are those with too many
symbols or copied lines, but the host's rate counts there as one more character
or line: one copied line in three is too little to reject a page of a clean
host, and enough on a host that often fails. Everything is a DataFrame expression.

Null text has no words. A document without a host has no failures held against
it. Repeated rows are measured like any other row. An empty table gives an
empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenflow.llm.tables import SPACE, read_table, stored, whole_text

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Limits of the document rules, and the shrunk failure rate at which a host is rejected."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 30
    host_limit: float = 0.9
    max_prior_weight: float = 1000.0


def host_of(source: Column) -> Column:
    """The lower-case host of a URL, or the source's name where it is no URL."""
    host = F.lower(F.regexp_extract(source, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?#\s]+)", 1))
    return F.when(host != "", host)


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words covered by three-word windows (``grams``) that occur more than once.

    Windows are sorted by hash, so equal ones are neighbours. A repeated window
    covers three words, less those that the next repeated window covers too.
    Each step is a column of its own, so that no array is built twice.
    """
    grams, placed, places = F.col("grams"), F.col("placed"), F.col("places")
    twins = F.filter(F.arrays_zip(placed.alias("a"), F.slice(placed, 2, F.size(placed)).alias("b")),
                     lambda x: x["a"]["h"] == x["b"]["h"])
    steps = F.arrays_zip(places.alias("a"), F.slice(places, 2, F.size(places)).alias("b"))
    return (
        df.withColumn("placed", F.when(F.size(F.array_distinct(grams)) < F.size(grams), F.sort_array(
            F.transform(grams, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
        .withColumn("places", F.sort_array(F.array_distinct(F.flatten(
            F.transform(twins, lambda x: F.array(x["a"]["i"], x["b"]["i"]))))))
        .withColumn("n_repeat_words", F.coalesce(F.aggregate(
            steps, F.lit(0).cast("long"),
            lambda n, x: n + F.least(F.lit(3), F.coalesce(x["b"] - x["a"], F.lit(3)))), F.lit(0).cast("long")))
    )


def measure(docs: DataFrame) -> DataFrame:
    """Each row as struct ``row``, with its host and the measures of its whole text.

    Windows are compared by 64-bit hash; within one document two different
    windows practically never share one.
    """
    text = whole_text("row.text")
    with_word = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words, lines = F.col("words"), F.col("lines")
    split = (
        docs.select(F.struct("*").alias("row"))
        .withColumns({"words": F.array_remove(F.split(text, SPACE + "+"), ""), "lines": with_word,
                      "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long")})
        .withColumn("grams", F.when(F.size(words) >= 3, F.transform(
            F.arrays_zip(F.slice(words, 1, F.size(words) - 2), F.slice(words, 2, F.size(words) - 2),
                         F.slice(words, 3, F.size(words) - 2)),
            lambda w: F.xxhash64(w["0"], w["1"], w["2"]))))
    )
    return _with_repeated_words(split).select(
            "row", host_of(F.col("row.source")).alias("host"), F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"), "n_symbols",
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            F.size(lines).cast("long").alias("n_lines"),
            "n_repeat_words")


def failures(rules: QualityRules) -> dict[str, Column]:
    """Each rule's name and whether a measured document fails it."""
    return {
        "short": F.col("n_words") < rules.min_words,
        "repetitive": 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words"),
        "symbols": 100 * F.col("n_symbols") > rules.max_symbol_percent * F.col("word_chars"),
        "copied_lines": 100 * F.col("n_dup_lines") > rules.max_dup_line_percent * F.col("n_lines"),
    }


def host_rates(measured: DataFrame, rules: QualityRules) -> DataFrame:
    """Each host's shrunk failure rates for symbols and copied lines, and its worst rate and rule if above the limit.

    The beta prior of each rule has the mean and variance of the hosts' rates.
    """
    fails = failures(rules)
    counted = measured.filter("host is not null").groupBy("host").agg(
        F.count(F.lit(1)).alias("docs"), *[F.sum(c.cast("long")).alias(k) for k, c in fails.items()])
    priors = []
    for k in fails:
        rate = F.col(k) / F.col("docs")
        priors += [F.avg(rate).alias(f"{k}_mean"), F.greatest(F.var_pop(rate), F.lit(1e-9)).alias(f"{k}_spread")]

    def shrunk(k: str) -> Column:
        mean = F.col(f"{k}_mean")
        weight = F.least(F.lit(rules.max_prior_weight), F.greatest(F.lit(1.0), mean * (1 - mean) / F.col(f"{k}_spread") - 1))
        return (F.col(k) + mean * weight) / (F.col("docs") + weight)

    rates = counted.crossJoin(F.broadcast(counted.agg(*priors))).select("host", *[shrunk(k).alias(f"{k}_rate") for k in fails])
    worst = F.greatest(*[F.struct(F.col(f"{k}_rate").alias("rate"), F.lit(k).alias("rule")) for k in fails])
    return rates.withColumn("worst", F.when(worst["rate"] > rules.host_limit, worst)).select(
        "host", F.col("worst.rate").alias("host_rate"), F.col("worst.rule").alias("host_rule"),
        "symbols_rate", "copied_lines_rate")


def _fails_on_host(part: str, whole: str, percent: int, rate: str) -> Column:
    """Whether the share of ``part`` is too high, also with one more unit that fails at the host's rate."""
    share = (F.col(part) + F.coalesce(F.col(rate), F.lit(0.0))) / (F.col(whole) + 1)
    return (100 * F.col(part) > percent * F.col(whole)) & (100 * share > percent)


def judge(measured: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Measured rows with ``base_failed`` (short or repetitive), the verdict on their host, and ``kept``."""
    measured = stored(measured, "quality-measures")
    fails = failures(rules)
    # As a written table the rates have a known size: Spark broadcasts them, or splits busy hosts in the join.
    hosts = stored(host_rates(measured, rules), "host-rates")
    junk = (_fails_on_host("n_symbols", "word_chars", rules.max_symbol_percent, "symbols_rate")
            | _fails_on_host("n_dup_lines", "n_lines", rules.max_dup_line_percent, "copied_lines_rate"))
    return (measured.withColumn("base_failed", fails["short"] | fails["repetitive"]).join(hosts, "host", "left")
            .withColumn("kept", ~F.col("base_failed") & ~junk & F.col("host_rate").isNull()))


def keep_good(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns as they were."""
    return judge(measure(docs), rules).filter("kept").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document, for reports on what a filter would drop."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    measured = measure(docs).withColumn("doc_id", F.col("row.doc_id")).drop("row")
    return judge(measured).select("doc_id", *MEASURES, "base_failed", "kept", "host", "host_rate", "host_rule")
