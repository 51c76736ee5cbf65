"""Per-period report runs: single-period reruns and resumable backfills.

A backfill first stages the complete report once (the report is small next
to the event log), then writes its periods in batches, recording each
finished batch. A restart reads the record and writes only the periods
left; a batch that died half-way is rewritten whole, because partition
overwrite replaces its periods.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.plans.monthly import usage_union
from souk.sources.sinks import (COUNTRY_REPORT_SCHEMA, ZONE_REPORT_SCHEMA, append_parquet, path_exists,
                                read_daily_report_csv, read_period_parquet, write_daily_report_csv,
                                write_period_parquet)

FINISHED_SCHEMA = T.StructType([T.StructField("period", T.StringType())])


def _stage(spark: SparkSession, build: Callable[[], DataFrame], path: str) -> DataFrame:
    if not path_exists(spark, f"{path}/_SUCCESS"):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _finished(spark: SparkSession, path: str) -> set[str]:
    if not path_exists(spark, path):
        return set()
    return {r.period for r in spark.read.schema(FINISHED_SCHEMA).parquet(path).distinct().collect()}


def _batches(periods: list[str], size: int) -> list[list[str]]:
    return [periods[i:i + size] for i in range(0, len(periods), size)]


def run_in_period_batches(spark: SparkSession, staged: DataFrame, period: str, out_dir: str,
                          write: Callable[[DataFrame], None], batch_periods: int,
                          stop_after_batches: int | None = None) -> int:
    """Write the staged rows period batch by period batch, skipping finished periods.

    Returns the number of batches written in this run. ``stop_after_batches``
    ends the run early, as a stop would.
    """
    finished_path = f"{out_dir}/_finished"
    done = _finished(spark, finished_path)
    # The list of periods is one row per period, small enough for the driver.
    periods = sorted(r[0] for r in staged.select(period).distinct().collect() if r[0] not in done)
    written = 0
    for batch in _batches(periods, batch_periods):
        if stop_after_batches is not None and written >= stop_after_batches:
            break
        write(staged.where(F.col(period).isin(batch)))
        append_parquet(spark.createDataFrame([(p,) for p in batch], FINISHED_SCHEMA), finished_path)
        written += 1
    return written


def backfill_daily_reports(spark: SparkSession, build_report: Callable[[], DataFrame], out_dir: str,
                           batch_days: int = 31, stop_after_batches: int | None = None) -> DataFrame:
    """Every day's best-seller CSV under ``out_dir/reports``, resumable; returns the written rows."""
    staged = _stage(spark, build_report, f"{out_dir}/_staged")
    reports = f"{out_dir}/reports"
    run_in_period_batches(spark, staged, "date", out_dir, lambda df: write_daily_report_csv(df, reports),
                          batch_days, stop_after_batches)
    return read_daily_report_csv(spark, reports)


def usage_report_period_loop(spark: SparkSession, build_reports: Callable[[], DataFrame], out_dir: str,
                             batch_months: int = 12, stop_after_batches: int | None = None) -> DataFrame:
    """Both monthly usage reports per month under ``out_dir/{country,timezone}``, resumable.

    ``build_reports`` gives both as one frame. Returns them read back (dimension, value, ...).
    """
    staged = _stage(spark, build_reports, f"{out_dir}/_staged")
    run_in_period_batches(spark, staged, "month", out_dir, lambda batch: write_usage_reports(batch, out_dir),
                          batch_months, stop_after_batches)
    return read_usage_reports(spark, out_dir)


def write_usage_reports(both: DataFrame, out_dir: str, months: Sequence[str] = ()) -> None:
    """Write the rows of each dimension to its own report, replacing the months in it and ``months``."""
    for dimension, schema in (("country", COUNTRY_REPORT_SCHEMA), ("timezone", ZONE_REPORT_SCHEMA)):
        _, _, value, _, relative, _ = schema.fieldNames()
        report = (both.where(F.col("dimension") == dimension)
                      .withColumnsRenamed({"value": value, "usagePercentRelative": relative}).select(*schema.fieldNames()))
        write_period_parquet(report, f"{out_dir}/{dimension}", periods=months)


def read_usage_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """Union of the country and zone Parquet reports written under ``out_dir``."""
    country = read_period_parquet(spark, f"{out_dir}/country", COUNTRY_REPORT_SCHEMA)
    zone = read_period_parquet(spark, f"{out_dir}/timezone", ZONE_REPORT_SCHEMA)
    return usage_union(country, zone)
