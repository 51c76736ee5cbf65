"""The best-seller report kept current from the event request stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from souk.operators.dimensions import attach_category_names, attach_resources
from souk.operators.ranking import top_n_per_group
from souk.plans.daily import REPORT_COLUMNS, TOP_N
from souk.sources.sinks import read_daily_report_csv, write_daily_report_csv
from souk.streaming.changelog import daily_counts_from_changes, read_changes, start_event_changelog


def rank_counts(counts: DataFrame, resource_catalog: DataFrame, category_feed: DataFrame,
                n: int = TOP_N) -> DataFrame:
    """Best-seller report rows from daily counts (date, resourceId, count)."""
    with_res = attach_resources(counts, resource_catalog, [F.col("name").alias("resourceName"), F.col("categoryId")])
    enriched = attach_category_names(with_res, category_feed)
    return top_n_per_group(enriched, ["date", "categoryId"], "count", n).select(*REPORT_COLUMNS)


def start_top_resources_stream(spark: SparkSession, source: str, resource_catalog: DataFrame,
                               category_feed: DataFrame, store_dir: str, report_dir: str, checkpoint_dir: str,
                               available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Maintain the event changelog and rewrite the CSV report of every day a batch touches.

    Only the touched days' changelog folders are read back to recount them,
    so a batch costs in proportion to the days it touches, not the history.
    """

    def rewrite_days(batch_changes: DataFrame, batch_id: int) -> None:
        # The touched days are one row per day, a short list for the driver.
        days = [r[0] for r in batch_changes.select("date").where(F.col("date").isNotNull()).distinct().collect()]
        if not days:
            return
        counts = daily_counts_from_changes(read_changes(spark, store_dir, days))
        write_daily_report_csv(rank_counts(counts, resource_catalog, category_feed), report_dir, days)

    return start_event_changelog(spark, source, store_dir, checkpoint_dir, on_batch=rewrite_days,
                                 available_now=available_now, max_files_per_trigger=max_files_per_trigger)


def read_top_resources(spark: SparkSession, report_dir: str, store_dir: str) -> DataFrame:
    """The report files of the days that still have current events.

    A day whose every event was corrected away keeps its last file; the
    changelog says it has no events, so it is left out here.
    """
    changes = read_changes(spark, store_dir)
    reports = read_daily_report_csv(spark, report_dir)
    if changes is None:
        return spark.createDataFrame([], reports.schema)
    live_days = daily_counts_from_changes(changes).select("date").distinct()
    return reports.join(live_days, "date", "left_semi").select(*REPORT_COLUMNS)
