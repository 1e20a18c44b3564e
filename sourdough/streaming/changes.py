"""Structured Streaming over the change feed.

``ChangeStream`` reads submitted changes as they land in the feed location and
applies each micro-batch to the shop tables:

* redelivered changes (a ``change_id`` of an earlier committed batch) are skipped;
* each batch is validated and applied whole, in effective order by kind, and
  the rejected changes are written to a quarantine folder;
* where the newest change to an order, purchase or vendor wins, an older one
  that arrives later is logged but changes nothing;
* the resulting tables are written as a new version, which counts only once its
  commit is written last.  Orders and purchases are kept by month, and a version
  writes only the months that its changes touch.  A batch that stopped before its commit is applied
  again from the version before it.

With ``refresh_costs`` the stream also keeps both cost ledgers current: every
batch computes the earliest business date its changes make stale and replays
the material ledger from there (back-dated changes are replayed, never
dropped, so no watermark is used), then costs products.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import params, quality
from ..plans.nightly import Recost, Version, apply_changes, open_version, stale_from, write_version
from ..session import fresh_folder, work_folder
from ..sources.schema import SCHEMAS
from ..sources.tables import ShopTables, table_path, tables_from

LOG_SCHEMA = (
    "batch_id bigint, change_id bigint, kind string, accepted boolean, entity bigint, made_at timestamp_ntz, change_seq bigint"
)
COMMIT_SCHEMA = "batch_id bigint, location string"

# Kinds where the newest change to one entity wins, with the column naming that entity.
LATEST_WINS = {
    "order_edit": "order_id",
    "order_status": "order_id",
    "order_paid": "order_id",
    "purchase_edit": "purchase_id",
    "vendor_upsert": "vendor_id",
}


def _entity():
    """The entity a latest-wins change is about; NULL for all other changes."""
    return F.coalesce(*[F.when(F.col("kind") == kind, F.col(key)) for kind, key in LATEST_WINS.items()])


def feed_glob(location: str) -> str:
    """Stream path of the change feed: a single file or a folder of files."""
    return table_path(location, "change_feed") + "*"


@dataclass
class ChangeStream:
    """A restartable stream applying the change feed to a versioned table folder."""

    spark: SparkSession
    source: str
    out: str
    refresh_costs: bool = False
    today: date = params.TODAY
    recorded_at: datetime = params.AS_OF

    @property
    def checkpoint(self) -> str:
        return f"{self.out}/_checkpoint"

    def version(self, batch_id: int) -> str:
        return f"{self.out}/versions/batch-{batch_id:012d}"

    def __post_init__(self) -> None:
        # Both logs exist from the start, so a read that fails is an error and never means "nothing applied yet".
        for name, schema in (("commits", COMMIT_SCHEMA), ("log", LOG_SCHEMA)):
            self.spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{self.out}/{name}/batch=-1")

    def committed(self) -> DataFrame:
        """(batch_id, location) of every committed table version."""
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.out}/commits").select("batch_id", "location")

    def current(self) -> Version:
        """The latest committed version, or the source tables before the first batch."""
        latest = self.committed().orderBy(F.col("batch_id").desc()).limit(1).collect()
        if not latest:
            return Version(tables_from(self.spark, self.source))
        return open_version(self.spark, latest[0].location)

    def log(self) -> DataFrame:
        """Every change of the committed batches, once, with whether it passed its rules."""
        log = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.out}/log").drop("batch")
        return log.join(self.committed().select("batch_id"), "batch_id", "left_semi")

    def overtaken(self, batch: DataFrame) -> DataFrame:
        """Changes of ``batch`` older than one already applied to the same entity."""
        # Of purchase edits the newest counts even when rejected; elsewhere a rejected change has no effect.
        counts = F.col("accepted") | (F.col("kind") == "purchase_edit")
        newest = self.log().filter(counts & F.col("entity").isNotNull()).groupBy("kind", "entity").agg(
            F.max(F.struct("made_at", "change_seq", "change_id")).alias("_newest")
        )
        order = F.struct("made_at", "change_seq", "change_id")
        return batch.withColumn("entity", _entity()).join(newest, ["kind", "entity"]).filter(order < F.col("_newest")).select(
            *batch.columns
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        if not self.committed().filter(F.col("batch_id") == batch_id).isEmpty():
            return  # a retried batch that already committed
        work_folder(self.spark)
        batch = batch.dropDuplicates(["change_id"]).join(self.log().select("change_id"), "change_id", "left_anti").checkpoint()
        late = self.overtaken(batch).checkpoint()
        version = self.current()
        before = version.tables
        current = batch.join(late.select("change_id"), "change_id", "left_anti").checkpoint()
        done = apply_changes(before, current)
        tables, refused = done.tables, done.rejects
        if not late.isEmpty():
            refused = refused.unionByName(quality.change_failures(before.with_tables(change_feed=late)))
        quarantine = f"{self.out}/quarantine/batch={batch_id}"
        refused.write.mode("overwrite").parquet(quarantine)
        refused = self.spark.read.parquet(quarantine)
        recost = None
        if self.refresh_costs:
            accepted = current.join(refused, "change_id", "left_anti")
            recost = Recost(stale_from(before, tables, accepted, self.today), self.today, self.recorded_at)
        run = write_version(version, tables, done.edits, self.version(batch_id), recost)
        self.write_log(batch, refused, batch_id)
        commit = self.spark.createDataFrame([(batch_id, run)], COMMIT_SCHEMA)
        commit.write.mode("overwrite").parquet(f"{self.out}/commits/batch={batch_id}")

    def write_log(self, batch: DataFrame, refused: DataFrame, batch_id: int) -> None:
        rejected = refused.select("change_id").distinct().withColumn("_r", F.lit(True))
        log = batch.join(rejected, "change_id", "left").select(
            F.lit(batch_id).cast("bigint").alias("batch_id"),
            "change_id",
            "kind",
            F.col("_r").isNull().alias("accepted"),
            _entity().alias("entity"),
            "made_at",
            "change_seq",
        )
        log.write.mode("overwrite").parquet(f"{self.out}/log/batch={batch_id}")

    def run(self, max_files_per_trigger: int | None = None) -> None:
        """Process everything available now, then stop (restartable)."""
        reader = self.spark.readStream.schema(SCHEMAS["change_feed"])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.parquet(feed_glob(self.source))
        query = (
            stream.writeStream.foreachBatch(self.apply_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def latest(self) -> ShopTables:
        return self.current().tables


def apply_change_stream(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Apply the change feed as a stream; returns each change with its batch and whether it was accepted."""
    stream = ChangeStream(spark, source, out or fresh_folder(spark, "change-stream"))
    stream.run()
    return stream.log().select("batch_id", "change_id", "kind", "accepted")


def refresh_costs_stream(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Apply the change feed as a stream and keep both cost ledgers current; returns the
    material ledger of the latest committed version."""
    stream = ChangeStream(spark, source, out or fresh_folder(spark, "cost-stream"), refresh_costs=True)
    stream.run()
    return stream.latest()["material_costs"]
