"""Physical plan checks: no Python in batch reports, pruned scans, aggregation before joins."""

import re

import pytest

from souk.plans import daily, monthly
from souk.sources import tables as T

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture()
def inputs(spark, data_root):
    d = f"{data_root}/sf0.01"
    return T.usage_events(spark, d), T.resource_catalog(spark, d), T.category_feed(spark, d)


def test_best_seller_plan(inputs, capsys):
    events, catalog, feed = inputs
    report = daily.daily_top_resources(events, catalog, feed)
    report.collect()
    text = plan_text(report, capsys)
    assert not any(node in text for node in PYTHON_NODES)
    assert final_plan_scans(text).count("usage_events") == 1
    scans = [line for line in text.splitlines() if "ReadSchema" in line and "eventId" in line]
    assert scans and not any(column in scan for scan in scans for column in ("itemPrice", "countryCode", "duration"))
    assert "WindowGroupLimit" in text


def test_usage_share_plan(inputs, capsys):
    events, _, _ = inputs
    text = plan_text(monthly.monthly_usage_by_country(events), capsys)
    assert not any(node in text for node in PYTHON_NODES)
    scans = [line for line in text.splitlines() if "ReadSchema" in line and "eventId" in line]
    assert scans and all("itemPrice" not in s and "processTime" not in s for s in scans)


def final_plan_scans(text: str) -> list[str]:
    """Table folders scanned by the executed (final) plan, one entry per scan node."""
    if "== Final Plan ==" in text:
        tree = text.split("== Final Plan ==")[1].split("== Initial Plan ==")[0]
    else:
        tree = text.split("\n\n")[0]
    ids = re.findall(r"Scan parquet\s+\((\d+)\)", tree)
    found = []
    for node_id in ids:
        detail = re.search(r"^\(" + node_id + r"\) Scan parquet.*?^Location: (.*?)$", text, re.S | re.M)
        found.append(detail.group(1).rstrip("]").rsplit("/", 1)[-1].replace(".parquet", "") if detail else "?")
    return found


def test_usage_share_reads_the_log_once(inputs, capsys):
    events, _, _ = inputs
    df = monthly.monthly_usage_by_country(events)
    df.collect()
    text = plan_text(df, capsys)
    assert final_plan_scans(text) == ["usage_events"]
    assert "ReusedExchange" in text.split("== Initial Plan ==")[0]


BATCH_JOBS = ["event_time_parts", "report_periods", "daily_purchase_counts", "enriched_daily_counts",
              "resource_rank_movers", "rolling_7day_resource_counts", "daily_revenue_by_category",
              "daily_active_users", "daily_category_share", "provider_daily_sales", "daily_sales_by_promotion",
              "country_daily_sales", "resource_first_sale", "event_field_completeness", "monthly_resource_usage",
              "monthly_platform_usage", "monthly_country_totals", "monthly_timezone_totals",
              "monthly_usage_by_country_and_zone", "monthly_top_resources", "monthly_revenue_by_provider",
              "user_monthly_usage", "resource_top_users", "resource_duration_percentiles",
              "category_provider_concentration", "resource_usage_growth", "local_hour_profile",
              "monthly_royalties", "daily_active_users_approx", "distinct_users_per_resource_approx",
              "duration_quantiles_approx", "heavy_hitter_resources_approx", "event_versions",
              "orphan_resource_events", "event_time_format_audit", "late_events", "unsold_resources",
              "event_request_rejects", "event_acknowledgements", "request_resend_summary", "catalog_upsert_diff",
              "periods_to_refresh"]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_job_plan_is_jvm_only_and_reads_the_log_once(spark, data_root, capsys, name):
    from souk import jobs

    df = getattr(jobs, name)(spark, f"{data_root}/sf0.001")
    df.collect()
    text = plan_text(df, capsys)
    assert not any(node in text for node in PYTHON_NODES)
    tables = final_plan_scans(text)
    assert tables, "no scan found in the final plan"
    # The resend summary reads the request table twice (narrow scans); see its docstring.
    allowed_request_scans = 2 if name == "request_resend_summary" else 1
    assert tables.count("usage_events") <= 1 and tables.count("event_requests") <= allowed_request_scans, tables


def test_one_day_rerun_on_the_raw_log_pushes_its_prefix_filter(inputs, capsys):
    events, catalog, feed = inputs
    text = plan_text(daily.top_resources_for_day(events, catalog, feed, "2024-02-15"), capsys)
    assert "StringStartsWith(processTime,2024-02-15)" in text
    assert not any(node in text for node in PYTHON_NODES)
