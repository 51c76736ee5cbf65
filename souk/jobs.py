"""Runnable jobs: one function per report or maintenance job, each taking
(spark, tables_dir) where ``tables_dir`` holds the marketplace tables as
Parquet (usage_events, event_requests, resource_catalog, resource_requests,
user_registry, user_requests, category_feed).

Jobs that store something (report files, snapshots, quarantines) write into
a new run folder below the session's checkpoint folder and return what they
wrote, read back; the others return the report as a DataFrame.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk import sql
from souk.functions.periods import day_of, month_of
from souk.operators import dimensions as dims
from souk.operators.membership import perhaps_wanted
from souk.operators.validation import (EVENT_REQUEST, RESOURCE_REQUEST, USER_REQUEST, acknowledgements,
                                       classify_requests, rejected_requests)
from souk.operators.versions import CompactedEvents, latest_per_key
from souk.plans import (approximate, audits, baskets, catalog_history, concurrency, customers, daily, events, forecast, ingest,
                        monthly, periodic)
from souk.session import checkpoint_root, new_run_folder
from souk.sources import sinks
from souk.sources import tables as T


def _ue(spark, d):
    return T.usage_events(spark, d)


def _cat(spark, d):
    return T.resource_catalog(spark, d)


def _feed(spark, d):
    return T.category_feed(spark, d)


# ---- event log ---------------------------------------------------------------------------

def compact_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> str:
    """Write the current versions of the stored log as a new snapshot partitioned by local
    month and processing day; returns its folder (open it with ``read_current_snapshot``)."""
    out = out_dir or new_run_folder(spark, "current_events")
    compacted = events.compact_event_log(_ue(spark, tables_dir))
    sinks.write_snapshot(compacted.withColumn("month", month_of()).withColumn("date", day_of()),
                         out, partition_by=["month", "date"])
    return out


def current_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the stored log into a new snapshot and return the snapshot's rows."""
    snapshot = T.read_current_snapshot(spark, compact_events(spark, tables_dir))
    return snapshot.df.select(*events.CURRENT_EVENT_COLUMNS)


def top_resources_for_day_from_snapshot(spark: SparkSession, tables_dir: str, day: str | None = None,
                                        snapshot_dir: str | None = None) -> DataFrame:
    """Rerun one day's best sellers (default: the latest day) from a snapshot of the log, reading
    only that day's partitions. The log is compacted only if ``snapshot_dir`` holds no snapshot yet."""
    folder = snapshot_dir or new_run_folder(spark, "current_events")
    if not sinks.path_exists(spark, f"{folder}/_SUCCESS"):
        compact_events(spark, tables_dir, folder)
    snapshot = T.read_current_snapshot(spark, folder)
    day = day or latest_day(_ue(spark, tables_dir))
    return daily.top_resources_for_day(snapshot, _cat(spark, tables_dir), _feed(spark, tables_dir), day)


def event_time_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.event_time_parts(_ue(spark, tables_dir))


def report_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.report_periods(_ue(spark, tables_dir))


def event_log_json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write current events as JSON lines (many per file) and return them as (eventId, json)."""
    out = new_run_folder(spark, "event_log_json_export")
    sinks.write_text_lines(events.event_log_json_export(_ue(spark, tables_dir)), "json", out)
    text = spark.read.text(out)
    return text.select(F.get_json_object("value", "$.eventId").alias("eventId"), F.col("value").alias("json"))


def event_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.event_versions(_ue(spark, tables_dir))


def event_time_format_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.event_time_format_audit(_ue(spark, tables_dir))


def late_events(spark: SparkSession, tables_dir: str, min_delay_seconds: int = 86_400) -> DataFrame:
    return audits.late_events(_ue(spark, tables_dir), min_delay_seconds)


def event_field_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.event_field_completeness(_ue(spark, tables_dir))


# ---- dimensions --------------------------------------------------------------------------

def category_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dims.category_lookup(_feed(spark, tables_dir))


def resource_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dims.resource_lookup(_cat(spark, tables_dir))


def unknown_category_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.unknown_category_resources(_cat(spark, tables_dir), _feed(spark, tables_dir))


def category_feed_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.category_feed_changes(_feed(spark, tables_dir))


def user_age_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.user_age_bands(T.user_registry(spark, tables_dir))


def user_email_case_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.user_email_case_conflicts(T.user_registry(spark, tables_dir))


def unsold_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.unsold_resources(_cat(spark, tables_dir), _ue(spark, tables_dir))


def orphan_resource_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.orphan_resource_events(_ue(spark, tables_dir), _cat(spark, tables_dir))


# ---- daily reports -----------------------------------------------------------------------

def daily_purchase_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.daily_purchase_counts(_ue(spark, tables_dir))


def enriched_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.enriched_daily_counts(_ue(spark, tables_dir), _cat(spark, tables_dir), _feed(spark, tables_dir))


def daily_top_resources(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily best sellers, written as one pipe-separated CSV per date; returns the files' rows.
    With ``out_dir`` a rerun replaces the earlier report there."""
    out = out_dir or new_run_folder(spark, "daily_top_resources")
    report = daily.daily_top_resources(_ue(spark, tables_dir), _cat(spark, tables_dir), _feed(spark, tables_dir))
    sinks.write_daily_report_csv(report, out, None)
    return sinks.read_daily_report_csv(spark, out)


def latest_day(usage_events: DataFrame) -> str | None:
    """The most recent well-formed processing day stored in the log (one value)."""
    day = day_of()
    return usage_events.where(day.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")).agg(F.max(day)).first()[0]


def latest_month(usage_events: DataFrame) -> str | None:
    """The most recent well-formed local month stored in the log (one value)."""
    month = month_of()
    return usage_events.where(month.rlike(r"^[0-9]{4}-[0-9]{2}$")).agg(F.max(month)).first()[0]


def top_resources_for_day(spark: SparkSession, tables_dir: str, day: str | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Rerun the best-seller report of one day (default: the latest day stored) and
    replace only that day's CSV file."""
    ue = _ue(spark, tables_dir)
    day = day or latest_day(ue)
    out = out_dir or new_run_folder(spark, "daily_top_resources")
    report = daily.top_resources_for_day(ue, _cat(spark, tables_dir), _feed(spark, tables_dir), day)
    sinks.write_daily_report_csv(report, out, [day])
    return sinks.read_daily_report_csv(spark, out).where(F.col("date") == F.lit(day))


def top_resources_for_day_sql(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """The best sellers of one day (default: the latest) through Spark SQL over temp views."""
    ue = _ue(spark, tables_dir)
    day = day or latest_day(ue)
    sql.register_functions(spark)
    sql.register_views(spark, ue, _cat(spark, tables_dir), _feed(spark, tables_dir), day=day)
    return sql.top_resources_for_day(spark, day)


def backfill_daily_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           batch_days: int = 31, stop_after_batches: int | None = None) -> DataFrame:
    """Write every day's best-seller CSV, resumable: finished days are recorded and skipped."""
    out = out_dir or new_run_folder(spark, "backfill_daily_reports")
    return periodic.backfill_daily_reports(
        spark, lambda: daily.daily_top_resources(_ue(spark, tables_dir), _cat(spark, tables_dir),
                                                 _feed(spark, tables_dir)),
        out, batch_days, stop_after_batches)


def resource_rank_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = daily.daily_top_resources(_ue(spark, tables_dir), _cat(spark, tables_dir), _feed(spark, tables_dir))
    return daily.resource_rank_movers(report)


def rolling_7day_resource_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.rolling_7day_resource_counts(_ue(spark, tables_dir))


def daily_revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.daily_revenue_by_category(_ue(spark, tables_dir), _cat(spark, tables_dir),
                                           _feed(spark, tables_dir))


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.daily_active_users(_ue(spark, tables_dir))


def daily_category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.daily_category_share(_ue(spark, tables_dir), _cat(spark, tables_dir))


def provider_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.provider_daily_sales(_ue(spark, tables_dir), _cat(spark, tables_dir))


def daily_sales_by_promotion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.daily_sales_by_promotion(_ue(spark, tables_dir), _cat(spark, tables_dir))


def country_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.country_daily_sales(_ue(spark, tables_dir))


def resource_first_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.resource_first_sale(_ue(spark, tables_dir))


# ---- monthly reports ---------------------------------------------------------------------

def monthly_resource_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.monthly_resource_usage(_ue(spark, tables_dir))


def monthly_platform_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.monthly_platform_usage(_ue(spark, tables_dir))


def monthly_country_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.monthly_country_totals(_ue(spark, tables_dir))


def monthly_timezone_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.monthly_timezone_totals(_ue(spark, tables_dir))


def monthly_usage_by_country(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Country usage-share report, written as Parquet partitioned by month; returns the files' rows.
    With ``out_dir`` a rerun replaces the earlier report there."""
    out = out_dir or new_run_folder(spark, "monthly_usage_by_country")
    sinks.write_period_parquet(monthly.monthly_usage_by_country(_ue(spark, tables_dir)), out, periods=None)
    return sinks.read_period_parquet(spark, out, sinks.COUNTRY_REPORT_SCHEMA)


def monthly_usage_by_timezone(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Zone usage-share report, written as Parquet partitioned by month; returns the files' rows.
    With ``out_dir`` a rerun replaces the earlier report there."""
    out = out_dir or new_run_folder(spark, "monthly_usage_by_timezone")
    sinks.write_period_parquet(monthly.monthly_usage_by_timezone(_ue(spark, tables_dir)), out, periods=None)
    return sinks.read_period_parquet(spark, out, sinks.ZONE_REPORT_SCHEMA)


def usage_for_month(spark: SparkSession, tables_dir: str, month: str | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Rerun both usage reports for one month (default: the latest month stored), replacing
    only that month's country and zone Parquet outputs."""
    ue = _ue(spark, tables_dir)
    month = month or latest_month(ue)
    out = out_dir or new_run_folder(spark, "usage_reports")
    staged = f"{out}/_month_{month}"
    monthly.usage_for_month(ue, month).write.mode("overwrite").parquet(staged)
    periodic.write_usage_reports(spark.read.parquet(staged), out, [month])
    return periodic.read_usage_reports(spark, out).where(F.col("month") == F.lit(month))


def usage_for_month_sql(spark: SparkSession, tables_dir: str, month: str | None = None) -> DataFrame:
    """Both usage reports of one month (default: the latest) through Spark SQL over temp views."""
    ue = _ue(spark, tables_dir)
    month = month or latest_month(ue)
    sql.register_functions(spark)
    sql.register_views(spark, ue, _cat(spark, tables_dir), _feed(spark, tables_dir), month=month)
    return sql.usage_for_month(spark, month)


def usage_report_period_loop(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             batch_months: int = 12, stop_after_batches: int | None = None) -> DataFrame:
    """Write both usage reports month by month, resumable: finished months are recorded and skipped."""
    out = out_dir or new_run_folder(spark, "usage_report_period_loop")
    return periodic.usage_report_period_loop(
        spark, lambda: monthly.usage_for_month(_ue(spark, tables_dir)), out, batch_months, stop_after_batches)


def monthly_usage_by_country_and_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.monthly_usage_by_country_and_zone(_ue(spark, tables_dir))


def monthly_top_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.monthly_top_resources(_ue(spark, tables_dir), _cat(spark, tables_dir), _feed(spark, tables_dir))


def monthly_revenue_by_provider(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.monthly_revenue_by_provider(_ue(spark, tables_dir), _cat(spark, tables_dir))


def user_monthly_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.user_monthly_usage(_ue(spark, tables_dir))


def resource_top_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.resource_top_users(_ue(spark, tables_dir))


def resource_duration_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.resource_duration_percentiles(_ue(spark, tables_dir))


def category_provider_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.category_provider_concentration(_ue(spark, tables_dir), _cat(spark, tables_dir))


def resource_usage_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.resource_usage_growth(_ue(spark, tables_dir))


def local_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.local_hour_profile(_ue(spark, tables_dir))


def monthly_royalties(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Royalties per provider and resource: for the month before ``run_date`` ('yyyy-MM-dd'),
    as the monthly run on the first of the month computes them, or for every month."""
    month = forecast.previous_month(run_date) if run_date else None
    return forecast.monthly_royalties(_ue(spark, tables_dir), _cat(spark, tables_dir), month=month)


def resource_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.resource_demand_forecast(_ue(spark, tables_dir), _cat(spark, tables_dir))


def royalty_adjustments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.royalty_adjustments(_ue(spark, tables_dir), _cat(spark, tables_dir))


# ---- users and usage at the same time ----------------------------------------------------

def peak_concurrent_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return concurrency.peak_concurrent_usage(_ue(spark, tables_dir))


def shared_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return concurrency.shared_accounts(_ue(spark, tables_dir))


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return baskets.bought_together(_ue(spark, tables_dir))


def sales_per_catalog_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return catalog_history.sales_per_catalog_version(_ue(spark, tables_dir), _cat(spark, tables_dir), T.resource_requests(spark, tables_dir))


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.user_retention(_ue(spark, tables_dir))


def customer_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return customers.customer_profiles(_ue(spark, tables_dir), T.user_registry(spark, tables_dir), T.user_requests(spark, tables_dir))


def forget_inactive_users(spark: SparkSession, tables_dir: str, since: str = "2024-03-25", out_dir: str | None = None) -> DataFrame:
    """Write the log without inactive users' ids as a new snapshot, which must not exist yet, and return its rows.
    Readers may turn to it once this returns; the log itself stays as it is."""
    out = out_dir or new_run_folder(spark, "forget_inactive_users")
    sinks.write_snapshot(customers.forget_inactive_users(_ue(spark, tables_dir), since), out)
    return spark.read.schema(T.USAGE_EVENTS).parquet(out)


# ---- approximate -------------------------------------------------------------------------

def daily_active_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.daily_active_users_approx(_ue(spark, tables_dir))


def distinct_users_per_resource_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.distinct_users_per_resource_approx(_ue(spark, tables_dir))


def duration_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.duration_quantiles_approx(_ue(spark, tables_dir))


def heavy_hitter_resources_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.heavy_hitter_resources(_ue(spark, tables_dir))


# ---- ingest ------------------------------------------------------------------------------

def ingest_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate event requests once, then quarantine the rejects, acknowledge the accepted
    requests and store the winning version of each event as JSON (all eight keys, nulls
    included). Returns the stored winners with the request that carried them.

    With ``out_dir`` the store grows: each run adds its requests, events of earlier runs stay
    unless a later request replaces them, and a replayed request changes nothing."""
    out = out_dir or new_run_folder(spark, "ingest_events")
    classified = classify_requests(T.event_requests(spark, tables_dir), EVENT_REQUEST).checkpoint()
    winners = ingest.winning_events(classified)
    for part, rows in (("quarantine", rejected_requests(classified)),
                       ("acknowledgements", acknowledgements(classified, EVENT_REQUEST)), ("winners", winners)):
        path = f"{out}/{part}"
        if sinks.path_exists(spark, path):
            rows = rows.join(spark.read.schema(rows.schema).parquet(path).select("request_id"), "request_id", "left_anti")
        sinks.append_parquet(rows.select(*rows.columns), path)
    versions = spark.read.schema(winners.schema).parquet(f"{out}/winners")
    stored = latest_per_key(versions, "eventId", ["received_at", "request_id"]).select(*ingest.INGESTED_EVENT_COLUMNS)
    sinks.write_text_lines(events.event_json(stored), "json", f"{out}/events")
    return stored


def event_request_rejects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the rejected event requests, with their reasons, to a quarantine folder of their
    own (apart from any event store) and return them."""
    out = out_dir or new_run_folder(spark, "event_request_rejects")
    ingest.event_request_rejects(T.event_requests(spark, tables_dir)).write.mode("overwrite") \
        .parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def event_acknowledgements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.event_acknowledgements(T.event_requests(spark, tables_dir))


def request_resend_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.request_resend_summary(T.event_requests(spark, tables_dir))


def _upsert_job(spark: SparkSession, current: DataFrame, requests: DataFrame, spec, columns: list[str],
                out: str) -> DataFrame:
    classified = classify_requests(requests, spec).checkpoint()
    rejected_requests(classified).write.mode("overwrite").parquet(f"{out}/quarantine")
    acknowledgements(classified, spec).write.mode("overwrite").parquet(f"{out}/acknowledgements")
    snapshot = f"{out}/snapshot"
    sinks.write_snapshot(ingest.apply_documents(current, classified, spec, columns), snapshot)
    return spark.read.parquet(snapshot)


def upsert_resources(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply resource requests to the catalog; the result is a new snapshot next to the
    quarantine and acknowledgements of this run."""
    out = out_dir or new_run_folder(spark, "upsert_resources")
    return _upsert_job(spark, _cat(spark, tables_dir), T.resource_requests(spark, tables_dir), RESOURCE_REQUEST,
                       ingest.RESOURCE_COLUMNS, out)


def upsert_users(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply user requests to the registry; the result is a new snapshot."""
    out = out_dir or new_run_folder(spark, "upsert_users")
    return _upsert_job(spark, T.user_registry(spark, tables_dir), T.user_requests(spark, tables_dir),
                       USER_REQUEST, ingest.USER_COLUMNS, out)


def resource_acknowledgements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One acknowledgement (request_id, external_id = the resource id) per accepted resource request."""
    return ingest.resource_acknowledgements(T.resource_requests(spark, tables_dir))


def user_acknowledgements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One acknowledgement (request_id, external_id = the email) per accepted user request."""
    return ingest.user_acknowledgements(T.user_requests(spark, tables_dir))


def resource_request_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.resource_request_rejects(T.resource_requests(spark, tables_dir))


def user_request_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.user_request_rejects(T.user_requests(spark, tables_dir))


def catalog_upsert_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.catalog_upsert_diff(_cat(spark, tables_dir), T.resource_requests(spark, tables_dir))


def merge_events_into_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the ingested versions to the log (partitioned by local month and processing day,
    stored files untouched) and return the current events of the stored log plus the additions."""
    out = out_dir or new_run_folder(spark, "merge_events_into_log")
    additions = ingest.new_event_versions(T.event_requests(spark, tables_dir))
    (additions.withColumn("month", month_of()).withColumn("date", day_of())
              .hint("rebalance", "month", "date")
              .write.mode("append").partitionBy("month", "date").parquet(f"{out}/additions"))
    added = spark.read.schema(T.USAGE_EVENTS).parquet(f"{out}/additions")
    stored = _ue(spark, tables_dir).select(*ingest.STORED_EVENT_COLUMNS, F.lit(0).alias("_new"))
    both = stored.unionByName(added.select(*ingest.STORED_EVENT_COLUMNS, F.lit(1).alias("_new")))
    return latest_per_key(both, "eventId", ["generation", "_new"], columns=ingest.STORED_EVENT_COLUMNS[1:])


def periods_to_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.periods_to_refresh(_ue(spark, tables_dir), T.event_requests(spark, tables_dir))


# ---- incremental refresh -----------------------------------------------------------------

def refresh_changed_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge new event requests into the log and rewrite only the reports they change.

    The ingested versions are appended to the log (partitioned by local
    month and processing day). Only events with some version in a changed
    day or month are resolved to their current version (the stored log
    plus the new versions, a new version winning a generation tie), so the
    work grows with the changed periods, not with the whole history. The
    best-seller CSVs of the changed days and both usage reports of the
    changed months replace just those periods. Returns (report, period,
    rows) for every period rewritten.
    """
    out = out_dir or new_run_folder(spark, "refresh_changed_reports")
    ue, reqs = _ue(spark, tables_dir), T.event_requests(spark, tables_dir)
    cat, feed = _cat(spark, tables_dir), _feed(spark, tables_dir)
    log = ue
    if sinks.path_exists(spark, f"{out}/additions"):
        log = log.unionByName(spark.read.schema(T.USAGE_EVENTS).parquet(f"{out}/additions").select(*ue.columns))
    # Changed periods are noted before the log grows: a run that stops half-way leaves them to the next.
    run = uuid.uuid4().hex
    checkpoint_root(spark)
    new = ingest.new_event_versions(reqs).checkpoint()  # read to find the changed periods, and to be stored
    sinks.append_parquet(ingest.changed_periods(log, new).withColumn("run", F.lit(run)), f"{out}/changed")
    noted = spark.read.schema("report string, period string, run string").parquet(f"{out}/changed")
    if sinks.path_exists(spark, f"{out}/finished"):
        noted = noted.join(spark.read.schema("run string").parquet(f"{out}/finished"), "run", "left_anti")
    (new.withColumn("month", month_of()).withColumn("date", day_of())
           .hint("rebalance", "month", "date")
           .write.mode("append").partitionBy("month", "date").parquet(f"{out}/additions"))
    added = spark.read.schema(T.USAGE_EVENTS).parquet(f"{out}/additions")
    versions = ue.select(*ingest.STORED_EVENT_COLUMNS, F.lit(0).alias("_new")).unionByName(
        added.select(*ingest.STORED_EVENT_COLUMNS, F.lit(1).alias("_new")))
    # The changed periods are one row per day or month, a short list for the driver.
    changed = noted.collect()
    days = sorted({r.period for r in changed if r.report == "daily"})
    months = sorted({r.period for r in changed if r.report == "monthly"})

    # All versions of each event that has one in a changed period, and of a few others, which the reports' periods leave out.
    in_periods = day_of().isin(days) | month_of().isin(months)
    touched = perhaps_wanted(versions, "eventId", versions.where(in_periods).select("eventId"))
    latest = latest_per_key(touched, "eventId", ["generation", "_new"], columns=ingest.STORED_EVENT_COLUMNS[1:])
    if changed:  # resolved once for all three reports
        current = CompactedEvents(latest.select(*[F.coalesce("userId", "useId").alias("userId") if c == "userId"
                                                  else F.col(c) for c in events.CURRENT_EVENT_COLUMNS]).checkpoint())
    if days:
        report = daily.daily_top_resources(current, cat, feed)
        sinks.write_daily_report_csv(report.where(F.col("date").isin(days)), f"{out}/daily", days)
    if months:
        sinks.write_period_parquet(monthly.monthly_usage_by_country(current)
                                   .where(F.col("month").isin(months)), f"{out}/country", periods=months)
        sinks.write_period_parquet(monthly.monthly_usage_by_timezone(current)
                                   .where(F.col("month").isin(months)), f"{out}/timezone", periods=months)
    runs = sorted({r.run for r in changed} | {run})
    sinks.append_parquet(spark.createDataFrame([(r,) for r in runs], "run string"), f"{out}/finished")
    parts = []
    if days:
        parts.append(sinks.read_daily_report_csv(spark, f"{out}/daily").where(F.col("date").isin(days)).groupBy(
            F.lit("daily").alias("report"), F.col("date").alias("period")).agg(F.count(F.lit(1)).alias("rows")))
    if months:
        for name, schema in (("country", sinks.COUNTRY_REPORT_SCHEMA), ("timezone", sinks.ZONE_REPORT_SCHEMA)):
            parts.append(sinks.read_period_parquet(spark, f"{out}/{name}", schema).where(F.col("month").isin(months)).groupBy(
                F.lit(f"monthly_{name}").alias("report"), F.col("month").alias("period"))
                .agg(F.count(F.lit(1)).alias("rows")))
    if not parts:
        return spark.createDataFrame([], "report string, period string, rows bigint")
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
