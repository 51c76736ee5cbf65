"""The command-line runner runs a job with parameters and writes its result."""

from souk.__main__ import main, runnable_jobs


def test_cli_runs_a_job_with_a_parameter(spark, data_root, scratch):
    assert {"daily_top_resources", "usage_for_month", "late_events"} <= set(runnable_jobs())
    out = f"{scratch}/late"
    assert main(["late_events", f"{data_root}/sf0.001", "--output", out, "--param", "min_delay_seconds=3600"]) == 0
    rows = spark.read.parquet(out).collect()
    assert rows and all(r.delay_seconds >= 3600 for r in rows)


def test_cli_prints_the_folder_of_a_compaction(spark, data_root, scratch, capsys):
    assert main(["compact_events", f"{data_root}/sf0.001", "--param", f"out_dir={scratch}/snap"]) == 0
    assert capsys.readouterr().out.strip().endswith("/snap")
