"""Report files: round trips, partition replacement and resumable backfills."""

from pyspark.sql import functions as F

from souk import jobs
from souk.plans import daily
from souk.sources import sinks
from souk.sources import tables as T


def report_rows(spark, rows):
    return spark.createDataFrame(rows, "position int, date string, categoryId string, categoryName string, "
                                       "resourceId string, resourceName string")


def test_daily_csv_round_trip_keeps_awkward_names(spark, scratch):
    # Made-up report rows for the test, with separators, quotes and line breaks in names.
    rows = [(1, "2024-01-01", "CAT.001", "Pipes | and \"quotes\"", "RES.1", "  padded  "),
            (2, "2024-01-01", "CAT.001", None, "RES.2", ""),
            (1, "2024-01-01", None, "", None, "line\nbreak"),
            (1, "2024-01-02", "CAT.002", "Ünïcode", "RES.3", "x" * 1500)]
    sinks.write_daily_report_csv(report_rows(spark, rows), scratch)
    back = sorted((tuple(r) for r in sinks.read_daily_report_csv(spark, scratch).collect()), key=repr)
    assert back == sorted(rows, key=repr)
    header = spark.read.text(f"{scratch}/date=2024-01-02").first().value
    assert header == "position|categoryId|categoryName|resourceId|resourceName"


def test_rerun_replaces_only_its_dates(spark, scratch):
    sinks.write_daily_report_csv(report_rows(spark, [(1, "2024-01-01", "C", "n", "R1", "a"),
                                                     (1, "2024-01-02", "C", "n", "R2", "b")]), scratch)
    sinks.write_daily_report_csv(report_rows(spark, [(1, "2024-01-02", "C", "n", "R9", "z")]), scratch)
    back = sorted((r.date, r.resourceId) for r in sinks.read_daily_report_csv(spark, scratch).collect())
    assert back == [("2024-01-01", "R1"), ("2024-01-02", "R9")]


def test_monthly_parquet_reads_months_as_text(spark, scratch):
    df = spark.createDataFrame([("2024-01", "R", "GB", 50.0, 100.0, 10), ("31/01/2", "R", None, None, None, None)],
                               sinks.COUNTRY_REPORT_SCHEMA)
    sinks.write_period_parquet(df, scratch)
    back = sorted((r.month, r.countryCode) for r in sinks.read_period_parquet(spark, scratch,
                                                                               sinks.COUNTRY_REPORT_SCHEMA).collect())
    assert back == [("2024-01", "GB"), ("31/01/2", None)]


def test_backfill_stop_and_restart_equals_one_run(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    first = jobs.backfill_daily_reports(spark, tables, out_dir=f"{scratch}/a", batch_days=10, stop_after_batches=2)
    partial_days = first.select("date").distinct().count()
    resumed = jobs.backfill_daily_reports(spark, tables, out_dir=f"{scratch}/a", batch_days=10)
    whole = jobs.backfill_daily_reports(spark, tables, out_dir=f"{scratch}/b", batch_days=1000)
    expected = daily.daily_top_resources(T.usage_events(spark, tables), T.resource_catalog(spark, tables),
                                         T.category_feed(spark, tables))
    assert 0 < partial_days < resumed.select("date").distinct().count()
    assert sorted(map(tuple, resumed.collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)
    assert sorted(map(tuple, resumed.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    finished = spark.read.parquet(f"{scratch}/a/_finished")
    assert finished.count() == finished.distinct().count()


def test_usage_loop_stop_and_restart_equals_one_run(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    jobs.usage_report_period_loop(spark, tables, out_dir=f"{scratch}/a", batch_months=1, stop_after_batches=1)
    resumed = jobs.usage_report_period_loop(spark, tables, out_dir=f"{scratch}/a", batch_months=1)
    whole = jobs.usage_report_period_loop(spark, tables, out_dir=f"{scratch}/b", batch_months=100)
    assert sorted(map(tuple, resumed.collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)


def test_single_day_rerun_leaves_other_days(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    jobs.daily_top_resources(spark, tables)
    out = f"{scratch}/daily"
    sinks.write_daily_report_csv(report_rows(spark, [(1, "2000-01-01", "C", "n", "R", "r")]), out)
    day = jobs.latest_day(T.usage_events(spark, tables))
    rerun = jobs.top_resources_for_day(spark, tables, day=day, out_dir=out)
    dates = {r.date for r in sinks.read_daily_report_csv(spark, out).collect()}
    assert dates == {"2000-01-01", day} and rerun.count() > 0


def test_snapshot_never_overwrites(spark, scratch):
    df = spark.range(3)
    sinks.write_snapshot(df, f"{scratch}/s1")
    try:
        sinks.write_snapshot(df, f"{scratch}/s1")
        raised = False
    except Exception:
        raised = True
    assert raised


def test_event_json_keeps_nulls_and_round_trips(spark, scratch):
    from souk.plans.events import event_json
    rows = [("e1", None, "2024-01-01T00:00:00+00:00", None, "USR.1", "GB", None, None),
            ("e2", "2024-01-01T00:00:00Z", None, "RES.1", None, None, 5, 2.5)]
    df = spark.createDataFrame(rows, "eventId string, eventTime string, processTime string, resourceId string, "
                                     "userId string, countryCode string, duration int, itemPrice double")
    out = event_json(df)
    sinks.write_text_lines(out, "json", scratch)
    back = T.read_event_store_json(spark, scratch)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
    first = out.where(F.col("eventId") == "e1").first().json
    assert '"eventTime":null' in first and '"itemPrice":null' in first
