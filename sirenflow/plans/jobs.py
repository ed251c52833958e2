"""End-to-end jobs with stages: CSV ingest, export, the demand job, resume
and incremental upsert.

Each job takes input locations and a stage (or output) folder. The
``(spark, folder)`` functions at the bottom run a job over a table folder,
with a fresh work folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sirenflow.operators import baselines, cleaning, demand, features, matching, upsert
from sirenflow.operators.regressor import DemandNetwork, NetworkSpec, fit_network
from sirenflow.session import work_folder
from sirenflow.sources import feed_csv, stages, tables, typed_csv

MATCHES_SCHEMA = T.StructType([
    T.StructField("IncidentNumber", T.StringType()),
    T.StructField("Station_Name", T.StringType()),
    T.StructField("Type", T.StringType()),
    T.StructField("Month", T.IntegerType()),
    T.StructField("Year", T.IntegerType()),
])

COUNTS_SCHEMA = T.StructType([
    T.StructField("Year", T.IntegerType()),
    T.StructField("Month", T.IntegerType()),
    T.StructField("Type", T.StringType()),
    T.StructField("Station_Name", T.StringType()),
    T.StructField("Ocurrences", T.LongType()),
])

CSV_ROWS_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    *[T.StructField(n, T.DoubleType() if n in ("Latitude", "Longitude") else T.StringType())
      for n in feed_csv.FIELDS],
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])

# The demand network of the whole job.
JOB_SPEC = NetworkSpec(target="Ocurrences", numeric=("Month",), categorical=("Type", "Station_Name"), periods={"Month": 12})
COUNT_KEY = ("Year", "Month", "Type", "Station_Name")


def _path(folder: str, name: str) -> str:
    return folder.rstrip("/") + "/" + name


# ---------------------------------------------------------------- CSV ingest

def ingest_feed_lines(spark: SparkSession, lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse raw CSV lines, write the call rows and the quarantine, read both back."""
    classified = feed_csv.classify_lines(lines)
    rows_path, bad_path = _path(out_dir, "calls"), _path(out_dir, "quarantine")
    feed_csv.parsed_rows(classified).write.mode("overwrite").parquet(rows_path)
    feed_csv.quarantine(classified).write.mode("overwrite").parquet(bad_path)
    return (spark.read.schema(CSV_ROWS_SCHEMA).parquet(rows_path),
            spark.read.schema(QUARANTINE_SCHEMA).parquet(bad_path))


def clean_csv_rows(rows: DataFrame) -> DataFrame:
    """Parsed CSV rows cleaned by the clean-call rules."""
    return cleaning.clean_calls(rows, type_col="Type", lat_col="Latitude", lon_col="Longitude",
                                key_col="IncidentNumber", text_col="Datetime")


def counts_from_csv(spark: SparkSession, lines: DataFrame, city_features: DataFrame,
                    stage_dir: str, force: bool = False) -> DataFrame:
    """Raw CSV lines to monthly counts, with ingest, matches and counts stages."""
    rows, _ = ingest_feed_lines(spark, lines, _path(stage_dir, "ingest"))
    stations = cleaning.load_fire_stations(city_features)
    matches = stages.reuse_or_compute(
        spark, _path(stage_dir, "matches"),
        lambda: matching.matches(matching.matched_pairs(clean_csv_rows(rows), stations)),
        MATCHES_SCHEMA, force=force, origin=stages.made_from(spark, rows, city_features))
    return stages.reuse_or_compute(
        spark, _path(stage_dir, "counts"), lambda: demand.monthly_counts(matches),
        COUNTS_SCHEMA, fmt="csv", force=force, origin=stages.made_from(spark, matches))


# ---------------------------------------------------------------- the demand job

def read_call_csv(spark: SparkSession, path: str) -> DataFrame:
    """A call file or folder of files with the header of ``feed_csv.FIELDS``; quoted fields may hold line breaks."""
    schema = T.StructType([T.StructField(n, T.DoubleType() if n in ("Latitude", "Longitude") else T.StringType())
                           for n in feed_csv.FIELDS])
    return spark.read.schema(schema).csv(path, header=True, multiLine=True, escape='"')


def read_facility_csv(spark: SparkSession, path: str) -> DataFrame:
    """A facility file with headers such as ``Common Name``, under the column names of the facility table.

    Further columns stay, in the file's order, with the types of their values.
    """
    fields = cleaning.normalize_names(typed_csv.read_fields(spark, path))
    declared = {f.name: f.dataType.simpleString() for f in tables.CITY_FEATURES_SCHEMA}
    fields = fields.toDF(*[c.lower() if c.lower() in declared else c for c in fields.columns])
    further = [c for c in fields.columns if c not in declared]
    found = typed_csv.column_types(fields.select(*[f"`{c}`" for c in further])).collect() if further else []
    return typed_csv.cast_fields(fields, declared | {c.name: c.type for c in found})


def demand_from_csv(spark: SparkSession, calls_path: str, facilities_path: str, stage_dir: str, force: bool = False,
                    seed: int = 42, ratio: float = 0.8) -> DataFrame:
    """From two CSV paths to monthly counts with their split and the trained network's prediction."""
    calls = clean_csv_rows(read_call_csv(spark, calls_path))
    facilities = read_facility_csv(spark, facilities_path)
    matches = stages.reuse_or_compute(
        spark, _path(stage_dir, "matches"),
        lambda: matching.matches(matching.matched_pairs(calls, cleaning.load_fire_stations(facilities))),
        MATCHES_SCHEMA, force=force, origin=stages.made_from(spark, calls, facilities))
    counts = stages.reuse_or_compute(spark, _path(stage_dir, "counts"), lambda: demand.monthly_counts(matches),
                                     COUNTS_SCHEMA, fmt="csv", force=force, origin=stages.made_from(spark, matches))
    split, model = _split_and_model(spark, counts, stage_dir, force, seed, ratio, JOB_SPEC)
    return model.transform(split, keep=(*COUNT_KEY, "Ocurrences", "split"))


def _split_and_model(spark: SparkSession, counts: DataFrame, stage_dir: str, force: bool, seed: int, ratio: float,
                     spec: NetworkSpec) -> tuple[DataFrame, DemandNetwork]:
    """The counts with their split, and the network trained on them or reused from ``stage_dir``."""
    split = features.train_valid_split(counts, COUNT_KEY, seed, ratio)
    path, origin = _path(stage_dir, "model"), stages.made_from(spark, counts, settings=(seed, ratio, spec))
    if not force and stages.is_current(spark, path, origin):
        return split, DemandNetwork.load(spark, path)
    model = fit_network(split.filter("split = 'train'"), split.filter("split = 'valid'"),
                        NetworkSpec(**{**spec.__dict__, "seed": seed}), key=COUNT_KEY)
    model.save(spark, path)
    stages.mark_made(spark, path, origin)
    return split, model


@dataclass
class DemandJobResult:
    matches: DataFrame
    counts: DataFrame
    training: DataFrame
    model: DemandNetwork
    metrics: DataFrame


def staged_counts(spark: SparkSession, calls: DataFrame, city_features: DataFrame,
                  stage_dir: str, force: bool = False) -> tuple[DataFrame, DataFrame]:
    """Matches and monthly counts, each reused from ``stage_dir`` when complete."""
    matches = stages.reuse_or_compute(
        spark, _path(stage_dir, "matches"),
        lambda: matching.matches(matching.matched_pairs(
            cleaning.clean_calls(calls), cleaning.load_fire_stations(city_features))),
        MATCHES_SCHEMA, force=force, origin=stages.made_from(spark, calls, city_features))
    counts = stages.reuse_or_compute(
        spark, _path(stage_dir, "counts"), lambda: demand.monthly_counts(matches),
        COUNTS_SCHEMA, fmt="csv", force=force, origin=stages.made_from(spark, matches))
    return matches, counts


def run_demand_job(spark: SparkSession, calls_path: str, facilities_path: str, stage_dir: str,
                   force: bool = False, seed: int = 42, ratio: float = 0.8,
                   spec: NetworkSpec = JOB_SPEC) -> DemandJobResult:
    """Raw calls and facilities to matches, counts, a trained network and its scores.

    Stages (matches, counts, model) live in ``stage_dir`` and are reused when
    complete unless ``force`` is set.
    """
    calls = spark.read.schema(tables.FIRE_CALLS_SCHEMA).parquet(calls_path)
    facilities = spark.read.schema(tables.CITY_FEATURES_SCHEMA).parquet(facilities_path)
    matches, counts = staged_counts(spark, calls, facilities, stage_dir, force)
    split, model = _split_and_model(spark, counts, stage_dir, force, seed, ratio, spec)
    scored = model.transform(split.filter("split = 'valid'"), keep=("Ocurrences",))
    n_train = split.filter("split = 'train'").count()
    metrics = baselines.regression_metrics(scored, "Ocurrences", extra={"n_train": n_train})
    return DemandJobResult(matches, counts, demand.training_table(counts), model, metrics)


# ---------------------------------------------------------------- jobs over a table folder

def calls_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Raw CSV call lines parsed into typed rows; malformed lines quarantined."""
    rows, _ = ingest_feed_lines(spark, tables.read_feed_lines(spark, folder), work_folder(spark, "ingest"))
    return rows


def feed_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, header check, parsed, skipped and quarantined lines per raw CSV file."""
    return feed_csv.file_summary(feed_csv.classify_lines(tables.read_feed_lines(spark, folder)))


def csv_to_monthly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw CSV call files to monthly counts per year, month, type and station."""
    return counts_from_csv(spark, tables.read_feed_lines(spark, folder),
                           tables.read_city_features(spark, folder), work_folder(spark, "csv-counts"))


def export_matches_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Matches written as a CSV folder with a header and read back with their schema."""
    calls, facilities = tables.read_fire_calls(spark, folder), tables.read_city_features(spark, folder)
    matches = matching.matches(matching.matched_pairs(
        cleaning.clean_calls(calls), cleaning.load_fire_stations(facilities)))
    out = work_folder(spark, "matches-csv")
    stages.write_csv(matches, out)
    return stages.read_csv(spark, out, MATCHES_SCHEMA)


def demand_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job on a table folder; returns the validation metrics."""
    result = run_demand_job(spark, tables.table_path(folder, "fire_calls"),
                            tables.table_path(folder, "city_features"), work_folder(spark, "demand-job"))
    return result.metrics


def resume_after_stop(spark: SparkSession, folder: str, stage_dir: str | None = None,
                      force: bool = False) -> DataFrame:
    """The training table through the matches and counts stages of ``stage_dir``."""
    stage_dir = stage_dir or work_folder(spark, "resume")
    _, counts = staged_counts(spark, tables.read_fire_calls(spark, folder),
                              tables.read_city_features(spark, folder), stage_dir, force)
    return demand.training_table(counts)


def incremental_match_upsert(spark: SparkSession, folder: str, cutoff=None) -> DataFrame:
    """Matches built from deliveries before a cutoff, then merged with the later ones.

    Without a cutoff, the midpoint of the delivery times is used. An empty call log gives no matches.
    """
    raw = tables.read_fire_calls(spark, folder)
    clean = cleaning.clean_calls(raw, extra_columns=("feed_time",))
    stations = cleaning.load_fire_stations(tables.read_city_features(spark, folder))
    if cutoff is None:
        span = raw.agg(F.min("feed_time").alias("lo"), F.max("feed_time").alias("hi")).first()
        cutoff = "1970-01-01" if span["lo"] is None else span["lo"] + (span["hi"] - span["lo"]) / 2
    table_dir = work_folder(spark, "upsert")
    upsert.apply_batch(spark, table_dir, clean.filter(F.col("feed_time") < F.lit(cutoff)), stations)
    final = upsert.apply_batch(spark, table_dir, clean.filter(F.col("feed_time") >= F.lit(cutoff)), stations)
    return final.drop("km")
