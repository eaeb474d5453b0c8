"""Streaming consumption of the observation feed with an idempotent keyed upsert.

Each micro-batch is handled in ``foreachBatch``: its rows are validated, collapsed
to one current row per key, and written to a change log partitioned by batch id
with dynamic partition overwrite. A batch replayed after a restart rewrites only its
own partition, and the keyed table is the merge of the log by ``max(released_at,
value)``, which does not depend on batch order; so restarts never lose or double
rows and late rows are never dropped. ``compact`` folds the log into a base table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.calendar import quarter_start
from panelcast.operators.clean import prepare_catalog
from panelcast.plans.ingest import classify_observations
from panelcast.sources.tables import OBSERVATIONS_SCHEMA, read_table, table_path

KEY = ["entity_id", "series_id", "date"]


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path of any file system that Spark can read is a folder."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def read_feed_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The observation feed as a stream of files, read with the declared schema.

    ``path`` is a folder of feed files, or a single ``.parquet`` file, which is
    streamed as its folder filtered to that file name.
    """
    r = spark.readStream.schema(OBSERVATIONS_SCHEMA)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    if path.endswith(".parquet") and "/" in path:
        folder, name = path.rstrip("/").rsplit("/", 1)
        if not is_folder(spark, path):
            return r.option("pathGlobFilter", name).parquet(folder)
    return r.parquet(path)


def write_batch_partition(df: DataFrame, path: str, batch_id: int, extra_partitions: tuple[str, ...] = ()) -> None:
    """Write one batch's rows as partition ``batch_id`` (replacing it if replayed).

    ``extra_partitions`` split the batch further (for example by quarter) so that
    later readers can prune to the part they need.
    """
    (
        df.withColumn("batch_id", F.lit(int(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id", *extra_partitions)
        .parquet(path)
    )


def batch_current(valid: DataFrame) -> DataFrame:
    """One row per key within a batch: the latest release, ties to the larger value."""
    g = valid.groupBy(*KEY).agg(F.max(F.struct("released_at", "value")).alias("cur"))
    return g.select(*KEY, F.col("cur.value").alias("value"), F.col("cur.released_at").alias("released_at"))


def merged_current(log: DataFrame) -> DataFrame:
    """The keyed table: for each key the latest release over all logged batches."""
    g = log.groupBy(*KEY).agg(F.max(F.struct("released_at", "value")).alias("cur"))
    return g.select(*KEY, F.col("cur.value").alias("value"), F.col("cur.released_at").alias("released_at"))


def run_stream(
    spark: SparkSession,
    source: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    max_batches: int | None = None,
) -> None:
    """Run ``handler`` on every available micro-batch, checkpointing progress.

    With ``max_batches`` the query stops after that many batches (a deliberate stop;
    the next run resumes from the checkpoint).
    """
    q = (
        source.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    if max_batches is None:
        q.awaitTermination()
        return
    while q.isActive and (q.lastProgress is None or q.lastProgress.get("batchId", -1) + 1 < max_batches):
        q.awaitTermination(0.2)
    q.stop()


def current_values_handler(
    catalog: DataFrame, out: str, by_quarter: bool = False, logged: DataFrame | None = None
) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler: quarantine invalid rows, log the batch's current rows.

    With ``by_quarter`` the log is also partitioned by the quarter of each row's
    date, so a reader that needs a few quarters reads only their files. Valid rows of
    series outside ``logged`` (part of the catalog; all of it by default) are passed over.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        c = classify_observations(batch, catalog)
        bad = c.filter(F.col("outcome") != "ok").withColumnRenamed("outcome", "reason").drop("code")
        write_batch_partition(bad, f"{out}/quarantine", batch_id)
        ok = c.filter(F.col("outcome") == "ok").withColumn("series_id", F.col("code")).drop("code", "outcome")
        if logged is not None:
            ok = ok.join(logged.select("series_id"), "series_id", "left_semi")
        cur = batch_current(ok)
        if by_quarter:
            write_batch_partition(cur.withColumn("quarter", quarter_start(F.col("date"))), f"{out}/log", batch_id, ("quarter",))
        else:
            write_batch_partition(cur, f"{out}/log", batch_id)

    return handle


def compact(spark: SparkSession, out: str) -> DataFrame:
    """Fold the change log into ``{out}/table`` and return that table."""
    merged = merged_current(spark.read.parquet(f"{out}/log"))
    merged.write.mode("overwrite").parquet(f"{out}/table")
    return spark.read.parquet(f"{out}/table")


def stream_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The catalog, read once as a static table (the stream joins it per batch)."""
    return prepare_catalog(read_table(spark, root, "series_catalog"))


def feed_path(root: str) -> str:
    return table_path(root, "observations")
