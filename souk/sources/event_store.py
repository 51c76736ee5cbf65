"""A growing store of JSON event objects to which a batch only adds.

Every event is one JSON object with all eight keys. A batch writes the objects of new and changed
events into a folder of its own, together with an index: each event's generation, a digest of its
object, and the batch that an object it replaces was stored by. Nothing stored earlier is touched.
A batch counts once its marker is there, which is written last: readers list the markers, so a batch
that stopped half-way leaves the store as it was.

Layout below the store's folder: ``events/batch=N`` (JSON lines, gzip), ``index/batch=N`` and
``quarantine/batch=N`` (Parquet), ``batches/N.more`` or ``N.whole`` (markers; ``whole`` ones make all
earlier batches obsolete).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.functions.periods import day_of, month_of
from souk.operators.membership import mark_wanted, perhaps_wanted
from souk.operators.validation import EVENT_REQUEST, classify_requests, rejected_requests
from souk.operators.versions import CompactedEvents, latest_per_key
from souk.plans.events import event_json
from souk.plans.ingest import winning_events
from souk.sources.tables import EVENT_FIELDS, STORED_EVENT_JSON

INDEX = "eventId string, generation long, digest string, stored_in long, outcome string, replaced_in long, batch long"
OUTCOMES = ["added", "rewritten", "unchanged"]


class EventStore:
    """The store below ``path``, on any file system that Spark reads."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _file(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def batches(self) -> list[int]:
        """Numbers of the finished batches that make up the store, in their order."""
        files, folder = self._file("batches")
        names = [s.getPath().getName().split(".") for s in files.listStatus(folder)] if files.exists(folder) else []
        found = sorted((int(number), kind) for number, kind in names if number.isdigit())
        first = max((number for number, kind in found if kind == "whole"), default=0)
        return [number for number, _ in found if number >= first]

    def _finish(self, number: int, kind: str) -> None:
        files, marker = self._file(f"batches/{number:09d}.{kind}")
        files.create(marker, False).close()  # fails if another writer has finished a batch of this number

    def _read(self, part: str, schema, kind: str = "parquet") -> DataFrame:
        folders = [f"{self.path}/{part}/batch={number}" for number in self.batches()]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.path}/{part}").format(kind).load(folders)

    def index(self) -> DataFrame:
        return self._read("index", INDEX)

    def events(self) -> DataFrame:
        """The current object of every event, read with the declared schema."""
        stored = self._read("events", T.StructType([*STORED_EVENT_JSON, T.StructField("batch", T.LongType())]), "json")
        replaced = self.index().where(F.col("outcome") == "rewritten").select("eventId", F.col("replaced_in").alias("batch"))
        if len(self.batches()) < 2:  # nothing can have been replaced
            return stored.select(*EVENT_FIELDS)
        # Most events were never replaced: only those that may have been are shuffled to find out.
        marked = mark_wanted(stored, "eventId", replaced, "_doubtful")
        kept = marked.where("_doubtful").join(replaced, ["eventId", "batch"], "left_anti")
        return marked.where("NOT _doubtful").select(*EVENT_FIELDS).unionByName(kept.select(*EVENT_FIELDS))

    def size(self) -> int:
        """The number of events in the store."""
        return self.index().where(F.col("outcome") == "added").count()

    def for_reports(self) -> CompactedEvents:
        """The stored events as the reports take them."""
        return CompactedEvents(self.events().withColumn("month", month_of()).withColumn("date", day_of()))

    def _write(self, decided: DataFrame, number: int, kind: str) -> None:
        """``decided``: events with generation, digest, stored_in, outcome and replaced_in."""
        fresh = decided.where(F.col("stored_in") == number)
        event_json(fresh).select(F.col("json").alias("value")).write.mode("overwrite").text(
            f"{self.path}/events/batch={number}", compression="gzip")
        columns = [c.split()[0] for c in INDEX.split(", ")][:-1]
        decided.select(*columns).write.mode("overwrite").parquet(f"{self.path}/index/batch={number}", compression="zstd")
        self._finish(number, kind)

    def create(self, events: DataFrame) -> None:
        """Fill the store with ``events`` (the eight fields and ``generation``, one row an event), instead of all it holds."""
        number = (self.batches() or [0])[-1] + 1
        self._write(events.select(*EVENT_FIELDS, "generation", _digest().alias("digest"), F.lit(number).cast("long").alias("stored_in"),
                                  F.lit("added").alias("outcome"), F.lit(None).cast("long").alias("replaced_in")), number, "whole")

    def compact(self) -> None:
        """Write the current events anew, without replaced objects; readers use the old batches until it is done."""
        generations = latest_per_key(self.index(), "eventId", ["generation", "batch"], columns=["generation"])
        self.create(self.events().join(generations, "eventId"))

    def add(self, requests: DataFrame) -> DataFrame:
        """Merge a batch of event requests; returns one row: how many events it added, rewrote and left unchanged.

        Of the accepted requests for an event the one received last counts, and it replaces a stored event unless
        that has a greater generation. Rejected requests go to the quarantine with their reason. An event whose
        fields stay the same is not written again, so repeating a batch adds and rewrites nothing.
        """
        number = (self.batches() or [0])[-1] + 1
        rejected = F.col("reason").isNotNull()
        classified = classify_requests(requests, EVENT_REQUEST).withColumn("body", F.when(rejected, F.col("body"))).checkpoint()
        rejected_requests(classified).write.mode("overwrite").parquet(f"{self.path}/quarantine/batch={number}")
        new = winning_events(classified).select(*EVENT_FIELDS, F.unix_micros("received_at").alias("generation"), _digest().alias("digest"))
        known = perhaps_wanted(self.index(), "eventId", classified.where(~rejected).select("eventId"))
        old = latest_per_key(known, "eventId", ["generation", "batch"], columns=["generation", "digest", "stored_in"]).select(
            "eventId", F.struct("generation", "digest", "stored_in").alias("old"))
        older = F.col("old.generation") > F.col("generation")
        outcome = (F.when(F.col("old").isNull(), "added").when(older | (F.col("old.digest") == F.col("digest")), "unchanged")
                    .otherwise("rewritten"))
        same = F.col("outcome") == "unchanged"
        decided = (new.join(old, "eventId", "left").withColumn("outcome", outcome)
                      .withColumn("stored_in", F.when(same, F.col("old.stored_in")).otherwise(F.lit(number).cast("long")))
                      .withColumn("replaced_in", F.when(F.col("outcome") == "rewritten", F.col("old.stored_in")))
                      .withColumn("digest", F.when(same, F.col("old.digest")).otherwise(F.col("digest")))
                      .withColumn("generation", F.greatest("generation", F.coalesce("old.generation", "generation"))).drop("old")).checkpoint()
        self._write(decided, number, "more")
        return decided.agg(*[F.count_if(F.col("outcome") == name).alias(name) for name in OUTCOMES])


def _digest():
    fields = F.to_json(F.struct(*EVENT_FIELDS), {"ignoreNullFields": "false"})
    return F.sha2(fields, 256)
