"""Trip ingestion: validation audit, lateness profile, validated table, latest-version merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import read_table, workspace
from tessera.sources.merged import merge_batch
from tessera.sources.sinks import write_table
from tessera.sources.trips import parse_trips, rejected_trips, valid_trips

#: Columns of an ingested trip, in output order.
TRIP_OUTPUT = ["trip_id", "medallion", "pickup_ts", "pickup_x", "pickup_y", "payment_type", "total_amount",
               "received_at"]


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trips")


def trip_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip rows counted by the first validation rule they fail (``valid`` when none)."""
    return parse_trips(_trips(spark, data_dir)).groupBy("reason").agg(F.count(F.lit(1)).alias("n"))


def late_trip_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup date: rows, rows received by the next midnight, within three days, and the largest delay."""
    valid = valid_trips(_trips(spark, data_dir).select("pickup_time", "pickup_point", "received_at"))
    day = F.to_date(F.col("pickup_ts"))

    def midnight(days: int):
        return F.date_add(day, days).cast("timestamp_ntz")

    delay_h = F.timestamp_diff("MICROSECOND", F.col("pickup_ts"), F.col("received_at")) / F.lit(3.6e9)
    return valid.groupBy(day.alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("received_at") < midnight(1)).alias("on_time"),
        F.count_if(F.col("received_at") < midnight(3)).alias("within_3_days"),
        F.max(delay_h).alias("max_delay_hours"),
    )


def trip_ingest_validated(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Typed trip table partitioned by pickup date, exact repeats kept once; invalid rows quarantined.

    The written table keeps every raw column plus the parsed pickup columns.
    """
    out = output or workspace(spark, "trip_ingest_validated")
    raw = _trips(spark, data_dir)
    write_table(rejected_trips(raw).select(*raw.columns, "reason"), f"{out}/quarantine")
    good = valid_trips(raw).dropDuplicates(raw.columns).withColumn("pickup_date", F.to_date("pickup_ts"))
    # Few files per date, and as many tasks for a busy date as its size asks for.
    write_table(good.hint("rebalance", "pickup_date"), f"{out}/trips", partition_by=["pickup_date"])
    return spark.read.parquet(f"{out}/trips").select(*TRIP_OUTPUT)


# ---------------------------------------------------------------------------
# Latest version per trip, as a table that batches are merged into.

UPSERT_COLUMNS = ["trip_id", "medallion", "pickup_ts", "pickup_x", "pickup_y", "payment_type", "tip_amount",
                  "total_amount", "received_at"]


def latest_per_trip(rows: DataFrame) -> DataFrame:
    """The row with the latest received_at of each trip_id (partial aggregation, no sort)."""
    latest = F.max_by(F.struct(*[c for c in UPSERT_COLUMNS if c != "trip_id"]), F.col("received_at"))
    return rows.groupBy("trip_id").agg(latest.alias("_r")).select("trip_id", "_r.*")


def upsert_latest(spark: SparkSession, table: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of valid trip rows into the table keyed by trip_id; a later received_at wins.

    Only the buckets of the table that the batch touches are written anew.
    The result depends neither on the order of batches nor on repeated ones.
    """
    return merge_batch(spark, table, batch.select(*UPSERT_COLUMNS), "trip_id", latest_per_trip)


def trip_upsert_latest(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Current state of every trip after merging all valid trip rows into the bucketed table."""
    table = output or workspace(spark, "trip_upsert_latest")
    return upsert_latest(spark, table, valid_trips(_trips(spark, data_dir))).select(*UPSERT_COLUMNS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_NUM = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+|NaN|Infinity)"
_PAREN = rf"^\s*\(\s*({_NUM})\s*,\s*({_NUM})\s*\)\s*$"
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

_REASON_SQL = rf"""
r AS (
  SELECT *,
    TRY_CAST(regexp_extract(pickup_point, '{_PAREN}', 1) AS DOUBLE) AS pickup_x,
    TRY_CAST(regexp_extract(pickup_point, '{_PAREN}', 2) AS DOUBLE) AS pickup_y,
    CASE WHEN regexp_matches(pickup_time, '{_TIME}') THEN try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') END AS pickup_ts
  FROM trips),
v AS (
  SELECT *, CASE
    WHEN pickup_point IS NULL OR regexp_matches(pickup_point, '^\s*$') THEN 'point_missing'
    WHEN NOT regexp_matches(pickup_point, '{_PAREN}') THEN 'point_malformed'
    WHEN NOT (isfinite(pickup_x) AND isfinite(pickup_y)) THEN 'point_not_finite'
    WHEN pickup_time IS NULL OR regexp_matches(pickup_time, '^\s*$') THEN 'time_missing'
    WHEN pickup_ts IS NULL THEN 'time_malformed'
    ELSE 'valid' END AS reason
  FROM r)"""

TRIP_VALIDATION_REPORT_SQL = f"WITH {_REASON_SQL} SELECT reason, count(*) AS n FROM v GROUP BY reason"

LATE_TRIP_ARRIVALS_SQL = f"""WITH {_REASON_SQL}
SELECT CAST(pickup_ts AS DATE) AS pickup_date, count(*) AS n,
       count(*) FILTER (WHERE received_at < CAST(CAST(pickup_ts AS DATE) + 1 AS TIMESTAMP)) AS on_time,
       count(*) FILTER (WHERE received_at < CAST(CAST(pickup_ts AS DATE) + 3 AS TIMESTAMP)) AS within_3_days,
       max(epoch_us(received_at) - epoch_us(pickup_ts)) / 3.6e9 AS max_delay_hours
FROM v WHERE reason = 'valid' GROUP BY 1"""

TRIP_INGEST_VALIDATED_SQL = f"""WITH {_REASON_SQL}
SELECT DISTINCT trip_id, medallion, pickup_ts, pickup_x, pickup_y, payment_type, total_amount, received_at FROM (
  SELECT DISTINCT * EXCLUDE (pickup_x, pickup_y, pickup_ts, reason), pickup_x, pickup_y, pickup_ts FROM v WHERE reason = 'valid')"""

TRIP_UPSERT_LATEST_SQL = f"""WITH {_REASON_SQL}
SELECT DISTINCT trip_id, medallion, pickup_ts, pickup_x, pickup_y, payment_type, tip_amount, total_amount, received_at
FROM v WHERE reason = 'valid'
QUALIFY received_at = max(received_at) OVER (PARTITION BY trip_id)"""
