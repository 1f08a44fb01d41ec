"""Keep the merchant table current from the event log read as a stream.

Each micro-batch reduces its step events to min/max partials per (merchant bucket, merchant, UTC event day), appended
to a partials table partitioned by bucket and batch id.  Rebuilding a bucket
also compacts its partials (one row per merchant and day, tagged with the
last batch it covers), so later rebuilds read the compacted rows plus only
the raw batches that arrived since; no file is ever deleted.  Only the merchant buckets the
batch touched are then rebuilt from their partials (Parquet dynamic partition
overwrite), which is an upsert by ``user_id``: untouched merchants keep their
rows.  The same buckets of two small aggregates (merchant counts by segment
and progress, and merchants per days-to-launch value) are rewritten, and the
cohort insights are refreshed from those aggregates, so a micro-batch never
re-reads the whole merchant table.

Why this is exactly-once without a transactional sink: every partial is a min
or a max, so a replayed micro-batch (after a crash between the write and the
checkpoint commit) or an event delivered twice changes nothing, and a late
event simply lands in its day's partial.  Partials are kept per UTC day and
the lookback starts at a UTC midnight, so moving ``as_of`` forward drops
whole days, and moving it back brings them in again; a run whose ``as_of``
differs from that of the last finished run rebuilds every bucket.  The streaming checkpoint records which input files were
consumed, so a stopped query resumes where it stopped.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.config import LOOKBACK_WEEKS, Funnel, Thresholds
from funnelscope.functions import utc_date
from funnelscope.operators.common import COUNT_DIMENSIONS, WEIGHT, materialize
from funnelscope.operators.rollup import (
    ATTRIBUTES,
    MERCHANT_ROLLUP_COLUMNS,
    lookback_start,
    merchants_from_partials,
    merge_partials,
    progress_partials,
    step_events,
)
from funnelscope.plans.insights import cohort_insights
from funnelscope.sources import EVENT_SCHEMA, canonical_merchants


# The merchant table's columns and types, as the rollup produces them.
MERCHANT_ROLLUP_SCHEMA = (
    "user_id string, channel string, business_type string, seller_type string, device string, "
    "cohort_week date, steps_completed int, dropped_at_step string, activated boolean, days_to_activate double"
)

# The per-bucket aggregates; fixed, as a table without rows has no files to infer them from.
COUNTS_SCHEMA = (
    "channel string, cohort_week string, device string, business_type string, seller_type string, "
    f"steps_completed int, activated boolean, {WEIGHT} long, bucket int"
)
DAYS_SCHEMA = "channel string, days_to_activate double, c long, bucket int"

# Columns of a per (bucket, merchant, day) partial.
PARTIAL_COLUMNS = (
    "bucket", "user_id", "event_date", *ATTRIBUTES, "first_ts", "max_step", "signup_ts", "launch_ts",
)


@dataclass
class MerchantRefresh:
    """A restartable refresh of the merchant table under ``state_dir``.

    ``state_dir`` (a shared folder) holds ``checkpoint`` (stream progress),
    ``partials``, ``compacted``, ``merchants``, ``bucket_counts`` and
    ``bucket_days`` (all partitioned by ``bucket``), ``insights`` and ``meta``
    (the ``as_of`` the merchant table is valid for, and the number of buckets).  Touched buckets are
    compacted on every ``compact_every``-th micro-batch.  ``buckets``
    sets the upsert granularity: more buckets rewrite less per batch.
    """

    spark: SparkSession
    events_dir: str
    state_dir: str
    funnel: Funnel
    buckets: int = 64
    weeks: int = LOOKBACK_WEEKS
    file_glob: str | None = None
    max_files_per_trigger: int | None = None
    thresholds: Thresholds = Thresholds()
    # Compact the touched buckets' partials on every n-th micro-batch.
    compact_every: int = 8

    @property
    def merchants_path(self) -> str:
        return f"{self.state_dir}/merchants"

    @property
    def insights_path(self) -> str:
        return f"{self.state_dir}/insights"

    def _bucket(self):
        return F.pmod(F.xxhash64("user_id"), F.lit(self.buckets)).cast("int")

    def _stream(self) -> DataFrame:
        reader = self.spark.readStream.format("parquet").schema(EVENT_SCHEMA)
        if self.file_glob:
            reader = reader.option("pathGlobFilter", self.file_glob)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        return reader.load(self.events_dir)

    def _write_buckets(self, df: DataFrame, path: str, touched: list[int] | None) -> None:
        """Replace the given buckets of a bucket-partitioned table (all buckets when ``touched`` is None)."""
        mode = "dynamic" if touched is not None else "static"
        df.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy("bucket").parquet(path)

    def _only(self, df: DataFrame, touched: list[int] | None) -> DataFrame:
        """Rows of the touched buckets only (all rows when ``touched`` is None).

        The at most ``buckets`` ids are literals, so other partitions are not listed or read.
        """
        return df if touched is None else df.filter(F.col("bucket").isin(touched))

    def _read(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.state_dir}/{name}")
        except AnalysisException:
            return None

    def _daily_partials(self, touched: list[int] | None) -> DataFrame | None:
        """Per (bucket, merchant, day) partials of the buckets: compacted ones plus newer raw batches.

        ``upto_batch`` in the compacted table says which raw batches a bucket
        already holds; a bucket without compacted rows (never compacted, or
        lost while being rewritten) reads all of its raw batches.  Overlap
        between the two is harmless because every partial is a min or a max.
        """
        raw = self._read("partials")
        if raw is None:
            return None
        raw = self._only(raw, touched)
        compacted = self._read("compacted")
        if compacted is None:
            return raw.select(*PARTIAL_COLUMNS)
        compacted = self._only(compacted, touched)
        # One row per bucket: a fixed bound, so broadcast.
        marks = compacted.groupBy("bucket").agg(F.max("upto_batch").alias("_mark"))
        known = {r["bucket"]: r["_mark"] for r in marks.collect()}
        if touched is not None and all(b in known for b in touched):
            # A literal on the partition column: batches that every bucket has compacted are not read.
            raw = raw.filter(F.col("batch") > min(known.values()))
        newer = raw.join(F.broadcast(marks), "bucket", "left").filter(
            F.col("batch") > F.coalesce(F.col("_mark"), F.lit(-1))
        )
        return newer.select(*PARTIAL_COLUMNS).unionByName(compacted.select(*PARTIAL_COLUMNS))

    def _rebuild(self, as_of: date, touched: list[int] | None, batch_id: int | None = None) -> None:
        """Rebuild merchant buckets (all, or those in ``touched``) and their aggregates.

        With ``batch_id`` the touched buckets' partials are also compacted to
        one row per merchant and day, so later rebuilds read only the raw
        batches that arrived since.
        """
        partials = self._daily_partials(touched)
        if partials is None:
            return
        # Partition by bucket: every later step groups by keys that include
        # the bucket, so this one exchange serves them all, and each task
        # writes whole buckets (one file per bucket, not one per task).
        partials = partials.repartition(self.buckets, "bucket")
        start = lookback_start(as_of, self.weeks).date()
        if batch_id is not None:
            daily = merge_partials(partials, keys=("bucket", "user_id", "event_date"))
            daily = materialize(daily.withColumn("upto_batch", F.lit(batch_id)), "compaction")
            self._write_buckets(daily, f"{self.state_dir}/compacted", touched)
            partials = daily.repartition(self.buckets, "bucket")
        live = partials.filter(F.col("event_date") >= F.lit(start))
        merged = merge_partials(live, keys=("bucket", "user_id"))
        rows = merchants_from_partials(merged, self.funnel).select("bucket", *MERCHANT_ROLLUP_COLUMNS).persist()
        try:
            self._write_buckets(rows, self.merchants_path, touched)
            # Per-bucket count tables: the insights refresh reads these small
            # tables instead of scanning every merchant after each micro-batch.
            rebuilt = canonical_merchants(rows, keep=("bucket",))
            counts = rebuilt.groupBy("bucket", *COUNT_DIMENSIONS, "steps_completed", "activated").agg(
                F.count(F.lit(1)).alias(WEIGHT)
            )
            self._write_buckets(counts, f"{self.state_dir}/bucket_counts", touched)
            days = rebuilt.groupBy("bucket", "channel", "days_to_activate").agg(F.count(F.lit(1)).alias("c"))
            self._write_buckets(days, f"{self.state_dir}/bucket_days", touched)
        finally:
            rows.unpersist()

    def _refresh_insights(self) -> None:
        """Cohort insights from the per-bucket aggregates (size bounded by buckets x segments)."""
        per_bucket = self.spark.read.schema(COUNTS_SCHEMA).parquet(f"{self.state_dir}/bucket_counts")
        counts = per_bucket.groupBy(*COUNT_DIMENSIONS, "steps_completed", "activated").agg(
            F.sum(WEIGHT).alias(WEIGHT)
        )
        days = self.spark.read.schema(DAYS_SCHEMA).parquet(f"{self.state_dir}/bucket_days").groupBy("channel", "days_to_activate").agg(
            F.sum("c").alias("c")
        )
        insights = cohort_insights(None, counts, self.funnel, self.thresholds, day_counts=days)
        insights.write.mode("overwrite").parquet(self.insights_path)

    def _batch(self, as_of: date, rebuild: bool = True):
        """Add a micro-batch to the partials; ``rebuild`` also renews the merchants it touches."""
        def process(batch: DataFrame, batch_id: int) -> None:
            # All times are kept: the lookback is applied on rebuilding, and ``as_of`` may move back.
            kept = step_events(batch, self.funnel).withColumn(
                "event_date", utc_date(F.col("event_ts"))
            )
            # Partials are aggregated before the shuffle; repartitioning them by
            # bucket then writes one file per bucket instead of one per task.
            partials = (
                progress_partials(kept, self.funnel, keys=("user_id", "event_date"))
                .withColumn("bucket", self._bucket())
                .withColumn("batch", F.lit(batch_id))
                .repartition(self.buckets, "bucket")
                .persist()
            )
            try:
                partials.write.mode("append").partitionBy("bucket", "batch").parquet(f"{self.state_dir}/partials")
                touched = [r["bucket"] for r in partials.select("bucket").distinct().collect()]
                if touched and rebuild:
                    compact = (batch_id + 1) % self.compact_every == 0
                    self._rebuild(as_of, touched, batch_id if compact else None)
                    self._refresh_insights()
            finally:
                partials.unpersist()
        return process

    def _finished(self) -> date | None:
        """The ``as_of`` of the last run if it finished, else None."""
        meta = self._read("meta")
        last = meta.first() if meta is not None else None
        if last is not None and last["buckets"] != self.buckets:
            raise ValueError(f"{self.state_dir} was built with {last['buckets']} buckets, not {self.buckets}")
        return last["as_of"] if last is not None else None

    def _mark(self, as_of: date | None) -> None:
        self.spark.createDataFrame([(as_of, self.buckets)], "as_of date, buckets int").coalesce(1).write.mode(
            "overwrite").parquet(f"{self.state_dir}/meta")

    def run(self, as_of: date) -> None:
        """Consume every event file available now, then make the table valid for ``as_of``.

        A first run, one for another date and one after a stopped run rebuild
        every bucket once at the end; a stop before that leaves them marked as
        unfinished.  The number of buckets must stay that of the state folder.
        """
        current = self._finished() == as_of
        if not current:
            self._mark(None)
        query = (
            self._stream().writeStream.foreachBatch(self._batch(as_of, rebuild=current))
            .option("checkpointLocation", f"{self.state_dir}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        if not current:
            if self._read("partials") is not None:
                self._rebuild(as_of, None)
                self._refresh_insights()
            self._mark(as_of)

    def merchant_table(self, canonical: bool = False) -> DataFrame:
        """The current merchant table (``cohort_week`` as a date unless ``canonical``).

        Empty, with the same columns, before any step event has arrived.
        """
        try:
            rows = self.spark.read.schema(f"{MERCHANT_ROLLUP_SCHEMA}, bucket int").parquet(self.merchants_path).drop("bucket")
        except AnalysisException:
            rows = self.spark.createDataFrame([], MERCHANT_ROLLUP_SCHEMA)
        return canonical_merchants(rows) if canonical else rows
