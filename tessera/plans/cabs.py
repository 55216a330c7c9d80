"""Cabs between two trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.parsing import PAREN_POINT, doubles, is_finite, parse_time, with_parsed
from tessera.operators.hotcells import MONTH_GRID
from tessera.plans.trips import TRIP_UPSERT_LATEST_SQL
from tessera.session import materialize, read_table
from tessera.sources.trips import valid_trips


def next_pickups(trips: DataFrame) -> DataFrame:
    """``trip_id`` and ``next_pickup``: when the same cab next picks up passengers of another trip.

    ``trips`` has distinct trip_id, medallion, pickup_ts and dropoff_ts; rows
    without dropoff_ts are left out.  A cab with very many trips is dealt out
    by day: each day is ordered by itself, and a small table holds what comes
    after it.  Two pickups are looked up each time, as the first may be the
    trip's own.
    """
    day = ["medallion", "day"]
    pickup = F.struct(F.col("pickup_ts").alias("at"), F.col("trip_id").alias("id")).alias("pickup")
    pickups = trips.select("medallion", F.to_date("pickup_ts").alias("day"), F.col("pickup_ts").alias("time"), pickup)
    dropoffs = trips.where("dropoff_ts is not null").select("medallion", F.to_date("dropoff_ts").alias("day"), F.col("dropoff_ts").alias("time"), "trip_id")
    later_days = Window.partitionBy("medallion").orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    after = lambda column: F.last(column, ignorenulls=True).over(later_days).alias("after")
    days = pickups.unionByName(dropoffs, allowMissingColumns=True).groupBy(*day).agg(F.min("pickup").alias("first"))
    second = F.coalesce(F.lead("pickup").over(Window.partitionBy(*day).orderBy("pickup")), "after")
    pairs = pickups.join(days.select(*day, after("first")), day).select(*day, "time", F.struct("pickup", second.alias("second")).alias("pair"))
    firsts = pairs.groupBy(*day).agg(F.min("pair").alias("first_pair"))
    following = days.join(firsts, day, "left").select(*day, after("first_pair"))
    # A pickup at the very time of a dropoff counts: rows of equal times see each other.
    since = Window.partitionBy(*day).orderBy(F.col("time").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    events = pairs.unionByName(dropoffs, allowMissingColumns=True).withColumn("pair", F.min("pair").over(since))
    found = events.where("trip_id is not null").join(following, day).withColumn("pair", F.coalesce("pair", "after"))
    own = F.col("pair.pickup.id") == F.col("trip_id")
    return found.select("trip_id", F.when(own, F.col("pair.second.at")).otherwise(F.col("pair.pickup.at")).alias("next_pickup"))


def cab_waiting_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long cabs wait for their next passenger, per dropoff cell: x, y, dropoffs, followed, median_wait in minutes."""
    rows = valid_trips(read_table(spark, data_dir, "trips"))
    columns = ["medallion", "pickup_ts", "dropoff_time", "dropoff_point"]
    latest = rows.groupBy("trip_id").agg(F.max_by(F.struct(*columns), "received_at").alias("_r")).select("trip_id", "_r.*")
    point = F.col("dropoff_point")
    parsed = with_parsed(latest, _xy=F.when(point.rlike(PAREN_POINT), doubles(point)), _time=parse_time(F.col("dropoff_time")))
    grid = MONTH_GRID
    x, y = F.get("_xy", 0), F.get("_xy", 1)
    cells = parsed.withColumns({"x": F.when(is_finite(x), F.floor(x / grid.step)).cast("int"), "y": F.when(is_finite(y), F.floor(y / grid.step)).cast("int")})
    inside = F.col("x").between(grid.x_lo, grid.x_hi) & F.col("y").between(grid.y_lo, grid.y_hi)
    trips = materialize(cells.select("trip_id", "medallion", "pickup_ts", "x", "y", F.when(inside, F.col("_time")).alias("dropoff_ts")))
    minutes = (F.unix_micros(F.col("next_pickup").cast("timestamp")) - F.unix_micros(F.col("dropoff_ts").cast("timestamp"))) / 6e7
    return trips.join(next_pickups(trips), "trip_id").withColumn("wait", minutes).groupBy("x", "y").agg(
        F.count("*").alias("dropoffs"), F.count("wait").alias("followed"), F.median("wait").alias("median_wait"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): every dropoff against all pickups of its cab.

_POINT = r"^\s*\(\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*,\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*\)\s*$"

CAB_WAITING_TIMES_SQL = rf"""
WITH latest AS ({TRIP_UPSERT_LATEST_SQL}),
ends AS (
  SELECT DISTINCT l.trip_id, l.medallion, CASE WHEN regexp_matches(t.dropoff_time, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
           THEN try_strptime(t.dropoff_time, '%Y-%m-%d %H:%M:%S') END AS dropoff_ts,
         CAST(floor(TRY_CAST(regexp_extract(t.dropoff_point, '{_POINT}', 1) AS DOUBLE) / 1e-2) AS INT) AS x,
         CAST(floor(TRY_CAST(regexp_extract(t.dropoff_point, '{_POINT}', 2) AS DOUBLE) / 1e-2) AS INT) AS y
  FROM latest l JOIN trips t ON l.trip_id = t.trip_id AND l.received_at = t.received_at),
waits AS (
  SELECT e.trip_id, e.x, e.y, min(epoch_us(p.pickup_ts) - epoch_us(e.dropoff_ts)) / 6e7 AS wait
  FROM ends e LEFT JOIN latest p ON p.medallion = e.medallion AND p.trip_id != e.trip_id AND p.pickup_ts >= e.dropoff_ts
  WHERE e.dropoff_ts IS NOT NULL AND e.x BETWEEN -7450 AND -7370 AND e.y BETWEEN 4050 AND 4090 GROUP BY ALL)
SELECT x, y, count(*) AS dropoffs, count(wait) AS followed, median(wait) AS median_wait FROM waits GROUP BY x, y"""
