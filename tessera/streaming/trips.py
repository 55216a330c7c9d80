"""Streaming trip jobs: exactly-once ingest, running cell counts, closed zone-day counts.

All three read trip files as they land in a folder, keep their progress in
a checkpoint folder, and write each micro-batch to a folder named by its
batch id with overwrite, so a batch replayed after a failure replaces its
own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.hotcells import MONTH_GRID, assign_cells
from tessera.operators.spatial import range_join
from tessera.plans.hotspots import CELL_COUNTS_SQL as _CELL_COUNTS_SQL
from tessera.plans.spatial import _VALID_ZONES_SQL
from tessera.plans.trips import _REASON_SQL, TRIP_INGEST_VALIDATED_SQL, TRIP_OUTPUT
from tessera.session import workspace
from tessera.sources.geo import valid_zones
from tessera.sources.sinks import write_table
from tessera.sources.trips import parse_trips, valid_trips

#: Files of the trip table inside the watched folder.
TRIP_FILES = "trips*.parquet"

#: Volume of the files in one micro-batch.  Every batch has fixed costs (jobs, state files, a look at what is stored), so
#: their number follows the volume of the trips and not the number of files that it is split into.
BATCH_BYTES = 2**30


def trip_stream(spark: SparkSession, source: str, files: str = TRIP_FILES) -> DataFrame:
    """Trip rows from the Parquet files in ``source`` matching ``files``, oldest file first.

    ``source`` is a watched folder, or the folder of a table (see ``table_files``).
    """
    schema = spark.read.option("pathGlobFilter", files).parquet(source).schema
    return (spark.readStream.schema(schema).option("pathGlobFilter", files)
            .option("maxBytesPerTrigger", BATCH_BYTES).parquet(source))


def table_files(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Folder and file pattern to stream the stored table ``name`` from, be it one file or a folder of parts."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{data_dir}/{name}.parquet")
    folder = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory()
    return (f"{data_dir}/{name}.parquet", "*.parquet") if folder else (data_dir, f"{name}.parquet")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _stored(spark: SparkSession, folder: str, batch_id: int) -> DataFrame | None:
    """What the batches before ``batch_id`` wrote to ``folder``."""
    earlier = [n for n in _batch_ids(spark, folder) if n < batch_id]
    return spark.read.parquet(folder).where(F.col("batch") < batch_id) if earlier else None


def ingest_trip_stream(spark: SparkSession, source_dir: str, output: str, files: str = TRIP_FILES) -> DataFrame:
    """Validate arriving trips, drop rows equal to an earlier row, append valid rows exactly once.

    Repeats are dropped within a batch and against all rows stored before,
    however late they arrive and in whatever order.  Equal rows have equal
    received_at, so only stored files of that time span are read.  Valid rows
    go to ``output/trips``, invalid rows with their reason to
    ``output/quarantine``.  Processes all available files and returns the
    ingested table; a later call resumes from the checkpoint.
    """
    stream = trip_stream(spark, source_dir, files)
    raw_cols = stream.columns
    row_hash = [F.xxhash64(F.lit(k), *raw_cols).alias(f"row_hash_{k}") for k in (1, 2)]
    hashes = ["row_hash_1", "row_hash_2"]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new = parse_trips(batch).select("*", *row_hash).dropDuplicates(hashes)
        span = batch.agg(F.min("received_at").alias("first"), F.max("received_at").alias("last")).first()
        for table in ("trips", "quarantine"):
            stored = _stored(spark, f"{output}/{table}", batch_id)
            if stored is not None:
                same_time = F.col("received_at").between(F.lit(span["first"]), F.lit(span["last"])) | F.col("received_at").isNull()
                new = new.join(stored.where(same_time).select(*hashes), hashes, "left_anti")
        new.persist()
        write_table(new.where(F.col("reason") == "valid").drop("reason"), f"{output}/trips/batch={batch_id}")
        write_table(new.where(F.col("reason") != "valid").select(*raw_cols, *hashes, "reason"),
                    f"{output}/quarantine/batch={batch_id}")
        new.unpersist()

    _run(stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{output}/_progress")
         .trigger(availableNow=True).start())
    return spark.read.parquet(f"{output}/trips").select(*TRIP_OUTPUT)


def trip_stream_ingest_restartable(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Stream-ingest the trip table of ``data_dir`` with validation, de-duplication and restartable progress."""
    source, files = table_files(spark, data_dir, "trips")
    return ingest_trip_stream(spark, source, output or workspace(spark, "trip_stream_ingest"), files)


def stream_cell_counts_from(spark: SparkSession, source_dir: str, output: str, files: str = TRIP_FILES) -> DataFrame:
    """Running pickups per space-time cell, stored after every micro-batch.

    The count is a stateful streaming aggregation; the stored table (bounded
    by the grid) is rewritten per batch into ``output/counts/batch=<id>`` and
    the latest batch folder is the current table.
    """
    cells = assign_cells(valid_trips(trip_stream(spark, source_dir, files)), MONTH_GRID)
    counts = cells.groupBy("x", "y", "z").agg(F.count(F.lit(1)).alias("n"))
    batches: list[int] = []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, f"{output}/counts/batch={batch_id}")
        batches.append(batch_id)

    _run(counts.writeStream.outputMode("complete").foreachBatch(write_batch)
         .option("checkpointLocation", f"{output}/_progress").trigger(availableNow=True).start())
    done = _batch_ids(spark, f"{output}/counts")
    if not done:
        return spark.createDataFrame([], "x int, y int, z int, n bigint")
    return spark.read.parquet(f"{output}/counts/batch={done[-1]}").select("x", "y", "z", "n")


def _batch_ids(spark: SparkSession, folder: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(path)]
    return sorted(int(n[6:]) for n in names if n.startswith("batch=") and n[6:].isdigit())


def stream_cell_counts(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Running cell counts over the trip table of ``data_dir`` read as a stream."""
    source, files = table_files(spark, data_dir, "trips")
    return stream_cell_counts_from(spark, source, output or workspace(spark, "stream_cell_counts"), files)


def zone_day_counts_from(spark: SparkSession, source_dir: str, zones: DataFrame, output: str,
                         files: str = TRIP_FILES, close_after_days: int = 3) -> DataFrame:
    """Pickups per zone and pickup day, each day emitted when it closes.

    A row counts when it is valid and received before its pickup date plus
    ``close_after_days`` (midnight); no other row changes that.  Every batch
    stores its own counts.  A day closes when the latest received_at so far
    passes its end; ``output/closed`` then gets its totals, and once more if
    files that arrive out of order add to it.  Returns the totals of all days,
    those still open at the end of the input included.
    """
    totals = lambda counts: counts.groupBy("zone_id", "pickup_date").agg(F.sum("n").cast("bigint").alias("n"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        day = F.to_date("pickup_ts")
        in_time = F.col("received_at") < F.date_add(day, close_after_days).cast("timestamp_ntz")
        counted = valid_trips(batch).where(in_time).select(
            day.alias("pickup_date"), F.col("pickup_x").alias("x"), F.col("pickup_y").alias("y"))
        pairs = range_join(zones.select("zone_id", "min_x", "min_y", "max_x", "max_y"), counted)
        write_table(pairs.groupBy("zone_id", "pickup_date").agg(F.count(F.lit(1)).alias("n")), f"{output}/counts/batch={batch_id}")
        write_table(batch.agg(F.max("received_at").alias("seen")), f"{output}/clock/batch={batch_id}")
        before = _stored(spark, f"{output}/clock", batch_id)
        last = before.agg(F.max("seen")).first()[0] if before is not None else None
        now = spark.read.parquet(f"{output}/clock").where(F.col("batch") <= batch_id).agg(F.max("seen")).first()[0]
        counts = spark.read.parquet(f"{output}/counts").where(F.col("batch") <= batch_id)
        end = F.date_add("pickup_date", close_after_days).cast("timestamp_ntz")
        added = counts.where(F.col("batch") == batch_id).select("zone_id", "pickup_date", F.lit(True).alias("added")).distinct()
        newly = F.lit(True) if last is None else end > F.lit(last)
        closed = totals(counts).join(added, ["zone_id", "pickup_date"], "left").where((end <= F.lit(now)) & (newly | F.col("added")))
        write_table(closed.drop("added"), f"{output}/closed/batch={batch_id}")

    _run(trip_stream(spark, source_dir, files).writeStream.foreachBatch(write_batch)
         .option("checkpointLocation", f"{output}/_progress").trigger(availableNow=True).start())
    return totals(spark.read.parquet(f"{output}/counts"))


def stream_zone_day_counts(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Closed zone-day pickup counts over the trip table of ``data_dir`` read as a stream."""
    zones = valid_zones(spark.read.parquet(f"{data_dir}/zones.parquet"))
    source, files = table_files(spark, data_dir, "trips")
    return zone_day_counts_from(spark, source, zones, output or workspace(spark, "stream_zone_day_counts"), files)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the final state after all rows are processed.

TRIP_STREAM_INGEST_RESTARTABLE_SQL = TRIP_INGEST_VALIDATED_SQL

STREAM_CELL_COUNTS_SQL = _CELL_COUNTS_SQL

STREAM_ZONE_DAY_COUNTS_SQL = f"""WITH {_REASON_SQL}, {_VALID_ZONES_SQL}
SELECT vz.zone_id, CAST(v.pickup_ts AS DATE) AS pickup_date, count(*) AS n
FROM v JOIN vz ON v.pickup_x BETWEEN vz.min_x AND vz.max_x AND v.pickup_y BETWEEN vz.min_y AND vz.max_y
WHERE v.reason = 'valid' AND v.received_at < CAST(CAST(v.pickup_ts AS DATE) + 3 AS TIMESTAMP)
GROUP BY 1, 2"""
