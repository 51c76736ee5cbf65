"""Judges page captures by the URL lists that were in force when each page was fetched.

List entries are dated: a domain joins a category on one day and may leave it, or change
its category, on another. Each entry therefore holds from its own date to the next entry
for the same domain, and an as-of join finds the entry that held at a capture's fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.llm.stores import SALTS, free_name


def host_of(url: Column) -> Column:
    """The host of an absolute URL in lower case, without user, port and final dot; null if there is none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def validity(entries: DataFrame) -> DataFrame:
    """Entries (domain, category, listed_at) with ``until``, the date of the domain's next entry (null: still in force).

    A null category takes the domain off the lists. Of several entries for a domain at one
    time the one with the greatest category counts, and none of them if it is null alone.
    """
    dated = (entries.where("domain IS NOT NULL AND listed_at IS NOT NULL")
                    .groupBy(F.lower("domain").alias("domain"), "listed_at").agg(F.max("category").alias("category")))
    following = F.lead("listed_at").over(Window.partitionBy("domain").orderBy("listed_at"))
    return dated.withColumn("until", following)


def listed_captures(captures: DataFrame, entries: DataFrame, url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """Every row of ``captures`` with the list entry that applied to it when it was fetched.

    An entry covers its domain and all domains below it; of several the longest domain decides, and a
    domain that was taken off the lists leaves the decision to its parents. Added columns: ``host``,
    ``listed_domain``, ``category`` and ``listed_at`` (all null if no entry applied) and ``blocked``.
    An entry holds from its own time up to, not including, the next one's. Captures without a host or
    time are not blocked. Existing columns with the names of the added ones are replaced.
    """
    row = free_name(captures, "row")
    captures = (captures.drop("host", "listed_domain", "category", "listed_at", "blocked")
                        .withColumn("host", host_of(F.col(url_col))))
    # Captures of one host at one time share their fate: each such pair is judged once.
    asked = captures.select("host", F.col(time_col).alias("at")).where("host IS NOT NULL AND at IS NOT NULL").distinct()
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = (asked.withColumn("domain", F.explode(above))
                  .withColumn("salt", F.pmod(F.xxhash64("at"), F.lit(SALTS)).cast("int")))
    periods = (validity(entries).where("category IS NOT NULL")
               .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    active = ((asked["domain"] == periods["domain"]) & (asked["salt"] == periods["salt"]) & (asked["at"] >= periods["listed_at"])
              & (periods["until"].isNull() | (asked["at"] < periods["until"])))
    best = (asked.join(periods, active).select("host", "at", periods["domain"], "category", "listed_at")
                 .groupBy("host", "at").agg(F.max(F.struct(F.length("domain").alias("length"), "domain", "category", "listed_at")).alias(row)))
    best = best.withColumnsRenamed({"host": f"{row}_host", "at": f"{row}_at"})
    return (captures.join(best, (F.col("host") == F.col(f"{row}_host")) & (captures[time_col] == F.col(f"{row}_at")), "left")
                    .withColumns({"listed_domain": F.col(f"{row}.domain"), "category": F.col(f"{row}.category"),
                                  "listed_at": F.col(f"{row}.listed_at"), "blocked": F.col(row).isNotNull()})
                    .drop(row, f"{row}_host", f"{row}_at"))
