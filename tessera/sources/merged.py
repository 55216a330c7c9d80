"""Tables that keep the latest row of each key and are updated by merging batches.

Rows lie in buckets by the hash of their key.  A merge writes new files for the
buckets that its batch touches and then a manifest, which names for every
bucket the merge that wrote its current files::

    table/rows/v=N/bucket=K/...   rows that merge N wrote
    table/manifest/v=N            bucket, version of its rows (null: no rows yet)

Readers follow the newest complete manifest, so a merge that breaks off changes
nothing.  Files of earlier merges stay; one merge runs at a time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import materialize
from tessera.sources.sinks import write_table

#: Buckets of a new table.  Choose as many as keep one bucket near a gigabyte.
BUCKETS = 32


def _numbers(spark: SparkSession, folder: str, name: str, complete: bool = False) -> list[int]:
    """The numbers N of the folders ``name=N``; the complete ones have Spark's completion marker."""
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    path = path_of(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = [s.getPath() for s in fs.listStatus(path)]
    numbers = [p.getName().removeprefix(f"{name}=") for p in found if not complete or fs.exists(path_of(p, "_SUCCESS"))]
    return sorted(int(n) for n in numbers if n.isdigit())


def manifest(spark: SparkSession, table: str) -> dict[int, int | None]:
    """For every bucket the merge that wrote its current rows; empty for a new table."""
    versions = _numbers(spark, f"{table}/manifest", "v", complete=True)
    if not versions:
        return {}
    rows = spark.read.schema("bucket int, version int").parquet(f"{table}/manifest/v={versions[-1]}").collect()
    return {r.bucket: r.version for r in rows}


def _read(spark: SparkSession, table: str, files: dict[int, int | None], like: DataFrame) -> DataFrame:
    paths = [f"{table}/rows/v={version}/bucket={bucket}" for bucket, version in files.items() if version is not None]
    return spark.read.schema(like.schema).parquet(*paths) if paths else like.limit(0)


def merge_batch(
    spark: SparkSession, table: str, batch: DataFrame, key: str, latest: Callable[[DataFrame], DataFrame], buckets: int = BUCKETS
) -> DataFrame:
    """Merge a batch into the table and return all its current rows.

    ``latest`` reduces rows to one per key and keeps their columns.  If it
    does not depend on the order of rows, neither does the table on the order
    of batches, and repeated batches change nothing.  ``buckets`` counts for
    new tables only.
    """
    current = manifest(spark, table)
    rows = batch
    if current:
        buckets = len(current)
        rows = materialize(latest(batch))  # small beside the table, and read twice
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    if current:
        touched = {r.bucket for r in rows.select(bucket.alias("bucket")).distinct().collect()}
        rows = _read(spark, table, {b: v for b, v in current.items() if b in touched}, batch).unionByName(rows)
    taken = [n for part in ("rows", "manifest") for n in _numbers(spark, f"{table}/{part}", "v")]
    version = max(taken, default=-1) + 1
    written = f"{table}/rows/v={version}"
    write_table(latest(rows).withColumn("bucket", bucket).hint("rebalance", "bucket"), written, partition_by=["bucket"])
    current = {b: current.get(b) for b in range(buckets)} | dict.fromkeys(_numbers(spark, written, "bucket"), version)
    write_table(spark.createDataFrame(list(current.items()), "bucket int, version int").coalesce(1), f"{table}/manifest/v={version}")
    return _read(spark, table, current, batch)
