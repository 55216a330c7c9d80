"""Taxi demand over time: hot cells and trends of each month, and flows between zones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.parsing import PAREN_POINT, is_finite, nth_number, numbers
from tessera.operators.hotcells import (
    MONTH_GRID,
    CellGrid,
    assign_cells,
    gi_score,
    grid_moments,
    hot_order,
    neighbour_sums,
    neighbourhood_size,
)
from tessera.operators.spatial import range_join
from tessera.session import materialize, read_table
from tessera.sources.geo import valid_zones
from tessera.sources.trips import valid_trips

#: Scores closer than this count as equal in a trend.
SAME_SCORE = 1e-9
#: A trend is reported beyond this many standard deviations (5 % two-sided).
TREND_Z = 1.96


def monthly_counts(trips: DataFrame, grid: CellGrid = MONTH_GRID) -> DataFrame:
    """Pickups per month (``yyyy-MM``) and cell: month, x, y, z, n."""
    dated = valid_trips(trips).withColumn("month", F.substring("pickup_time", 1, 7))
    return assign_cells(dated, grid, keep=("month",)).groupBy("month", "x", "y", "z").agg(F.count(F.lit(1)).alias("n"))


def _monthly_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    # At most one row per month and grid cell, whatever the number of trips.
    return materialize(monthly_counts(read_table(spark, data_dir, "trips").select("pickup_time", "pickup_point")))


def hot_cells_per_month(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The k strongest Gi* cells of every calendar month, each month scored by itself."""
    counts = _monthly_cells(spark, data_dir)
    moments = grid_moments(counts, by=("month",)).select("month", "mean", "sd")
    scores = neighbour_sums(counts, by=("month",)).join(moments, "month").withColumn(
        "score", gi_score(F.col("total"), F.col("w"), F.col("mean"), F.col("sd")))
    rank = F.row_number().over(Window.partitionBy("month").orderBy(*hot_order()))
    return scores.withColumn("rank", rank).where(F.col("rank") <= k).select("month", "rank", "x", "y", "z", "score")


def _sign(change: Column) -> Column:
    return F.when(change >= SAME_SCORE, 1).when(change <= -SAME_SCORE, -1).otherwise(0)


def trend_sum(series: Column) -> Column:
    """Mann-Kendall S of an array: rises minus falls over all pairs in order."""
    return F.aggregate(
        F.sequence(F.lit(1), F.size(series)), F.lit(0),
        lambda s, i: s + F.aggregate(F.slice(series, i + 1, F.size(series)), F.lit(0),
                                     lambda t, later: t + _sign(later - F.element_at(series, i))))


def _tie_term(g: Column) -> Column:
    return g * (g - 1) * (2 * g + 5)


def trend_variance(series: Column) -> Column:
    """Variance of S without a trend, corrected for groups of equal values."""
    start = F.struct(F.lit(None).cast("double").alias("last"), F.lit(0).alias("g"), F.lit(0).alias("ties"))

    def step(state: Column, value: Column) -> Column:
        g = F.when(value - state["last"] < SAME_SCORE, state["g"] + 1).otherwise(1)
        return F.struct(value.alias("last"), g.alias("g"), (state["ties"] + _tie_term(g) - _tie_term(g - 1)).alias("ties"))

    ties = F.aggregate(F.array_sort(series), start, step, lambda state: state["ties"])
    return (_tie_term(F.size(series)) - ties) / F.lit(18.0)


def hot_cell_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mann-Kendall trend of the daily Gi* score at every location with pickups in a month.

    Days without pickups take part with the score of their empty cell, so a
    series always has one value for each day of its month.
    """
    counts = _monthly_cells(spark, data_dir)
    moments = grid_moments(counts, by=("month",)).select("month", "mean", "sd")
    totals = neighbour_sums(counts, by=("month",), empty_cells=True).select("month", "x", "y", "z", "total")
    last_day = F.dayofmonth(F.last_day(F.to_date(F.concat("month", F.lit("-01")))))
    days = counts.groupBy("month", "x", "y").agg(F.sum("n").alias("pickups")).withColumn(
        "z", F.explode(F.sequence(F.lit(1), last_day)))
    score = gi_score(F.coalesce("total", F.lit(0)), neighbourhood_size(), F.col("mean"), F.col("sd"))
    daily = days.join(totals, ["month", "x", "y", "z"], "left").join(moments, "month").withColumn("score", score)
    series = F.transform(F.array_sort(F.collect_list(F.struct("z", "score"))), lambda day: day["score"])  # 31 days at most
    located = daily.groupBy("month", "x", "y").agg(F.first("pickups").alias("pickups"), series.alias("series"))
    s, v = F.col("s"), F.col("v")
    tested = located.withColumns({"s": trend_sum(F.col("series")), "v": trend_variance(F.col("series"))}).withColumn(
        "z_value", F.when(s > 0, (s - 1) / F.sqrt(v)).when(s < 0, (s + 1) / F.sqrt(v)).otherwise(0.0))
    trend = F.when(F.col("z_value") > TREND_Z, "up").when(F.col("z_value") < -TREND_Z, "down").otherwise("none")
    return tested.select("month", "x", "y", "pickups", "s", "z_value", trend.alias("trend"))


def zone_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per pickup date from each zone holding the pickup to each zone holding the dropoff.

    Zones overlap, so a trip counts once for each pair of such zones.  Both
    joins send the zones to the trips; only partial counts are shuffled.
    """
    ends = numbers(F.col("dropoff_point"))
    starts = valid_trips(trips.where(F.col("dropoff_point").rlike(PAREN_POINT))).select(
        F.to_date("pickup_ts").alias("pickup_date"), F.col("pickup_x").alias("x"), F.col("pickup_y").alias("y"),
        nth_number(ends, 0).alias("to_x"), nth_number(ends, 1).alias("to_y"),
    ).where(is_finite(F.col("to_x")) & is_finite(F.col("to_y")))
    boxes = zones.select("zone_id", "min_x", "min_y", "max_x", "max_y")
    left = range_join(boxes, starts).select(
        "pickup_date", F.col("zone_id").alias("from_zone"), F.col("to_x").alias("x"), F.col("to_y").alias("y"))
    return range_join(boxes, left).groupBy("pickup_date", "from_zone", F.col("zone_id").alias("to_zone")).agg(
        F.count(F.lit(1)).alias("n"))


def trip_zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per day from each pickup zone to each dropoff zone."""
    trips = read_table(spark, data_dir, "trips").select("pickup_time", "pickup_point", "dropoff_point")
    return zone_flows(trips, valid_zones(read_table(spark, data_dir, "zones")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): plain definitions with all-pairs joins.

_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+|NaN|Infinity)"
_PAREN = rf"^\s*\(\s*({_NUMBER})\s*,\s*({_NUMBER})\s*\)\s*$"
_BOX = rf"^\s*({_NUMBER})\s*,\s*({_NUMBER})\s*,\s*({_NUMBER})\s*,\s*({_NUMBER})\s*$"


def _number_sql(text: str, pattern: str, group: int) -> str:
    return f"TRY_CAST(regexp_extract({text}, '{pattern}', {group}) AS DOUBLE)"


_TRIPS_SQL = f"""
parsed AS (
  SELECT {_number_sql('pickup_point', _PAREN, 1)} AS px, {_number_sql('pickup_point', _PAREN, 2)} AS py,
         {_number_sql('dropoff_point', _PAREN, 1)} AS qx, {_number_sql('dropoff_point', _PAREN, 2)} AS qy,
         CASE WHEN regexp_matches(pickup_time, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
              THEN try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') END AS pts
  FROM trips),
usable AS (SELECT * FROM parsed WHERE isfinite(px) AND isfinite(py) AND pts IS NOT NULL)"""

_MONTHS_SQL = f"""{_TRIPS_SQL},
cc AS (
  SELECT strftime(pts, '%Y-%m') AS month, CAST(floor(px / 1e-2) AS INT) AS x, CAST(floor(py / 1e-2) AS INT) AS y,
         CAST(day(pts) AS INT) AS z, count(*) AS n
  FROM usable WHERE floor(px / 1e-2) BETWEEN -7450 AND -7370 AND floor(py / 1e-2) BETWEEN 4050 AND 4090 GROUP BY ALL),
gm AS (
  SELECT month, sum(n) / 102951.0 AS mean, sqrt(sum(n * n) / 102951.0 - pow(sum(n) / 102951.0, 2)) AS sd
  FROM cc GROUP BY month)"""

_SCORED_SQL = """(
  SELECT c.month, c.x, c.y, c.z, coalesce(sum(b.n), 0) AS t,
         (least(c.x + 1, -7370) - greatest(c.x - 1, -7450) + 1) * (least(c.y + 1, 4090) - greatest(c.y - 1, 4050) + 1)
           * (least(c.z + 1, 31) - greatest(c.z - 1, 1) + 1) AS w
  FROM {cells} c LEFT JOIN cc b
    ON b.month = c.month AND abs(b.x - c.x) <= 1 AND abs(b.y - c.y) <= 1 AND abs(b.z - c.z) <= 1
  GROUP BY c.month, c.x, c.y, c.z)"""

_SCORE = "(t - mean * w) / (sd * sqrt((102951.0 * w - w * w) / 102950.0))"

HOT_CELLS_PER_MONTH_SQL = f"""WITH {_MONTHS_SQL},
gs AS (SELECT month, x, y, z, {_SCORE} AS score FROM {_SCORED_SQL.format(cells='cc')} JOIN gm USING (month))
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY score DESC, x DESC, y, z DESC) AS INT) AS rank, x, y, z, score
FROM gs QUALIFY rank <= 50"""

HOT_CELL_TRENDS_SQL = f"""WITH {_MONTHS_SQL},
places AS (SELECT month, x, y, CAST(sum(n) AS BIGINT) AS pickups FROM cc GROUP BY month, x, y),
days AS (SELECT month, x, y, CAST(unnest(range(1, day(last_day(CAST(month || '-01' AS DATE))) + 1)) AS INT) AS z FROM places),
gs AS (SELECT month, x, y, z, {_SCORE} AS score FROM {_SCORED_SQL.format(cells='days')} JOIN gm USING (month)),
pairs AS (
  SELECT a.month, a.x, a.y, CAST(sum(CASE WHEN abs(b.score - a.score) < 1e-9 THEN 0 ELSE sign(b.score - a.score) END) AS INT) AS s
  FROM gs a JOIN gs b ON a.month = b.month AND a.x = b.x AND a.y = b.y AND a.z < b.z GROUP BY ALL),
ties AS (
  SELECT month, x, y, sum(g) AS m, sum(g * (g - 1) * (2 * g + 5)) AS tied
  FROM (SELECT month, x, y, round(score, 8) AS v, count(*) AS g FROM gs GROUP BY ALL) GROUP BY ALL),
tested AS (
  SELECT month, x, y, pickups, s, CASE WHEN s = 0 THEN 0 ELSE (s - sign(s)) / sqrt((m * (m - 1) * (2 * m + 5) - tied) / 18.0) END AS z_value
  FROM places JOIN pairs USING (month, x, y) JOIN ties USING (month, x, y))
SELECT *, CASE WHEN z_value > 196e-2 THEN 'up' WHEN z_value < -196e-2 THEN 'down' ELSE 'none' END AS trend FROM tested"""

TRIP_ZONE_FLOWS_SQL = f"""WITH {_TRIPS_SQL},
corners AS (SELECT zone_id, {', '.join(f"{_number_sql('rectangle', _BOX, i + 1)} AS {c}" for i, c in enumerate('abcd'))} FROM zones),
boxes AS (SELECT zone_id, least(a, c) AS x1, greatest(a, c) AS x2, least(b, d) AS y1, greatest(b, d) AS y2 FROM corners
          WHERE isfinite(a) AND isfinite(b) AND isfinite(c) AND isfinite(d))
SELECT CAST(pts AS DATE) AS pickup_date, f.zone_id AS from_zone, t.zone_id AS to_zone, count(*) AS n
FROM usable u JOIN boxes f ON px BETWEEN f.x1 AND f.x2 AND py BETWEEN f.y1 AND f.y2
JOIN boxes t ON qx BETWEEN t.x1 AND t.x2 AND qy BETWEEN t.y1 AND t.y2
WHERE isfinite(qx) AND isfinite(qy) GROUP BY ALL"""
