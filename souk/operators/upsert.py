"""Keyed create-or-replace of whole documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.operators.versions import latest_per_key


def latest_accepted(classified: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per key, the accepted request received last, straight from classified requests.

    Rejected requests take part in the aggregation but rank below every
    accepted one, and keys whose best request is rejected are dropped
    afterwards. Filtering on the aggregate's result, not before it, keeps
    Spark from pushing the acceptance test down into the JSON decoding,
    where it would parse every body a second time.
    """
    ranked = classified.select(key, *columns, "received_at", "request_id",
                               F.col("reason").isNull().alias("_accepted"))
    latest = latest_per_key(ranked, key, ["_accepted", "received_at", "request_id"],
                            columns=columns + ["received_at", "request_id", "_accepted"])
    return latest.where(F.col("_accepted")).drop("_accepted")


def replace_documents(current: DataFrame, replacements: DataFrame, key: str) -> DataFrame:
    """Documents of ``current`` whose key has no replacement, plus every replacement.

    Keys compare exactly. Both inputs must carry the same columns; the
    replacement wins the whole document, never single fields.
    """
    kept = current.join(replacements.select(key), on=key, how="left_anti")
    return kept.unionByName(replacements.select(*current.columns))
