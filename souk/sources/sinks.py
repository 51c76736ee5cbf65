"""Writers for the reports and stores.

Period reports are written partitioned by their period with dynamic
partition overwrite: a rerun replaces exactly the periods it computes and
leaves the others alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.session import checkpoint_root

DAILY_CSV_COLUMNS = ["position", "categoryId", "categoryName", "resourceId", "resourceName"]
DAILY_CSV_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("categoryId", T.StringType()),
    T.StructField("categoryName", T.StringType()),
    T.StructField("resourceId", T.StringType()),
    T.StructField("resourceName", T.StringType()),
    T.StructField("date", T.StringType()),
])

def _usage_schema(dimension: str, relative: str) -> T.StructType:
    return T.StructType([
        T.StructField("month", T.StringType()),
        T.StructField("resourceId", T.StringType()),
        T.StructField(dimension, T.StringType()),
        T.StructField("usagePercentTotal", T.DoubleType()),
        T.StructField(relative, T.DoubleType()),
        T.StructField("totalDurationInSec", T.LongType()),
    ])


COUNTRY_REPORT_SCHEMA = _usage_schema("countryCode", "usagePercentRelativeCountry")
ZONE_REPORT_SCHEMA = _usage_schema("timeZone", "usagePercentRelativeTz")

CSV_OPTIONS = {
    "header": "true",
    "sep": "|",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "multiLine": "true",
}
# The writer puts NULL as an empty field and an empty text as "". On read, an
# unused sentinel as nullValue keeps "" apart from NULL (an unquoted empty
# field still reads as NULL).
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0001"}

# Partition folders keep an empty text under this name, and it is read back as NULL.
# Reports have no rows without a period, so there NULL can only mean the empty text.
EMPTY_PERIOD = "__HIVE_DEFAULT_PARTITION__"


def _period(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit("")).alias(column)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop-supported store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def _computed_once(report: DataFrame, path: str, periods: Sequence[str] | None) -> DataFrame:
    """``report`` checkpointed if it is needed twice: for the periods that became empty, and to be written."""
    if periods == () or not path_exists(report.sparkSession, path):
        return report
    checkpoint_root(report.sparkSession)
    return report.checkpoint()


def _clear_periods(written: DataFrame, path: str, column: str, periods: Sequence[str] | None, kind: str, options: dict) -> None:
    """Replace the files of each stored period that ``written`` no longer has by an empty file.

    Only ``periods`` are looked at (None: all). A partition overwrite leaves such a period alone.
    """
    spark = written.sparkSession
    if periods == () or not path_exists(spark, path):
        return
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    unescape = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
    names = [s.getPath().getName() for s in root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(root)]
    values = {n: n.split("=", 1)[1] for n in names if n.startswith(f"{column}=")}
    stored = {"" if value == EMPTY_PERIOD else unescape(value): n for n, value in values.items()}
    looked_at = stored.keys() & set(periods) if periods is not None else stored.keys()
    if not looked_at:
        return
    present = {r[0] for r in written.select(column).distinct().collect()}  # one value a day or month
    for period in sorted(looked_at - present):
        (written.limit(0).drop(column).coalesce(1).write.mode("overwrite").options(**options)
                .format(kind).save(f"{path}/{stored[period]}"))


def write_daily_report_csv(report: DataFrame, path: str, days: Sequence[str] | None = ()) -> None:
    """One pipe-separated CSV with header per date, ordered by categoryId then position.

    A day's report is small (ten positions per category, plus ties), so all
    of it goes to one task and one file. The partition count is given
    explicitly so that AQE does not merge all days into a few tasks that
    write their files one after another.

    Days in the report are replaced. So are ``days`` (None: all days stored), even
    if the report has no rows for them any more.
    """
    report = _computed_once(report, path, days)
    partitions = int(report.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (report.repartition(partitions, "date")
                     .sortWithinPartitions("date", "categoryId", "position", "resourceId")
                     .select(*DAILY_CSV_COLUMNS, "date"))
    _clear_periods(ordered, path, "date", days, "csv", CSV_OPTIONS)
    (ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .options(**CSV_OPTIONS).partitionBy("date").csv(path))


def read_daily_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the daily CSV reports back, the date taken from the partition folder."""
    return (spark.read.schema(DAILY_CSV_SCHEMA).options(**CSV_READ_OPTIONS).option("basePath", path).csv(path)
            .select("position", _period("date"), "categoryId", "categoryName", "resourceId", "resourceName"))


def write_period_parquet(report: DataFrame, path: str, period: str = "month", periods: Sequence[str] | None = ()) -> None:
    """Parquet partitioned by ``period``; reruns replace only the periods present and ``periods``
    (None: all periods stored), even if the report has no rows for them any more.

    The rebalance hint lets AQE split a large period over several files and
    merge small ones, instead of one task per period.
    """
    report = _computed_once(report, path, periods)
    _clear_periods(report, path, period, periods, "parquet", {})
    (report.hint("rebalance", period).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy(period).parquet(path))


def read_period_parquet(spark: SparkSession, path: str, schema: T.StructType, period: str = "month") -> DataFrame:
    """Read a period-partitioned Parquet output with a declared schema.

    Declaring the partition column as text keeps '2024-01' from being read
    back as a date.
    """
    return spark.read.schema(schema).option("basePath", path).parquet(path).select(
        *[_period(c) if c == period else c for c in schema.fieldNames()])


def write_text_lines(df: DataFrame, column: str, path: str) -> None:
    """One text line per row (e.g. already-encoded JSON objects)."""
    df.select(F.col(column).alias("value")).write.mode("overwrite").text(path)


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a new snapshot; fails rather than overwrite an existing one (which may be in use)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("errorifexists").partitionBy(*partition_by)
    writer.parquet(path)


def append_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)
