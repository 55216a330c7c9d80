"""Hot-cell jobs over taxi pickups: cells, counts, moments, Gi* and the top 50."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.hotcells import (
    MONTH_GRID,
    YEAR_GRID,
    CellGrid,
    assign_cells,
    cell_counts as count_cells,
    gi_scores,
    grid_moments as moments_of,
    hot_order,
    neighbour_sums,
    top_cells,
)
from tessera.operators.regions import connected_groups, touching_cells
from tessera.plans.spatial import hot_zones, split_tasks
from tessera.session import materialize, read_table, workspace
from tessera.sources.geo import valid_zones
from tessera.sources.sinks import write_csv
from tessera.sources.trips import pickup_points, valid_trips

_TRIP_COLUMNS = ["trip_id", "pickup_time", "pickup_point"]


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trips").select(*_TRIP_COLUMNS)


def trip_cells(spark: SparkSession, data_dir: str, grid: CellGrid = MONTH_GRID) -> DataFrame:
    """Space-time cell of every usable trip inside the grid: trip_id, x, y, z."""
    return assign_cells(valid_trips(_trips(spark, data_dir)), grid, keep=("trip_id",))


def cell_counts(spark: SparkSession, data_dir: str, grid: CellGrid = MONTH_GRID) -> DataFrame:
    """Pickups per occupied cell of the study grid: x, y, z, n."""
    return count_cells(trip_cells(spark, data_dir, grid).select("x", "y", "z"))


def grid_moments(spark: SparkSession, data_dir: str, grid: CellGrid = MONTH_GRID) -> DataFrame:
    """occupied, total, sum_sq, mean and sd of cell counts over the dense grid."""
    return moments_of(cell_counts(spark, data_dir, grid), grid)


def cell_neighbour_sums(spark: SparkSession, data_dir: str, grid: CellGrid = MONTH_GRID) -> DataFrame:
    """Per occupied cell: in-grid neighbourhood size w, occupied neighbours and their total."""
    return neighbour_sums(cell_counts(spark, data_dir, grid), grid).drop("n")


def cell_gi_scores(spark: SparkSession, data_dir: str, grid: CellGrid = MONTH_GRID) -> DataFrame:
    """Gi* score of every occupied cell: x, y, z, n, w, t, score."""
    return gi_scores(cell_counts(spark, data_dir, grid), grid)


def hot_cells_with_scores(spark: SparkSession, data_dir: str, k: int = 50, output: str | None = None,
                          grid: CellGrid = MONTH_GRID) -> DataFrame:
    """The k hottest cells with rank and score; also written as CSV x,y,z,score."""
    top = materialize(top_cells(cell_gi_scores(spark, data_dir, grid), k))
    write_csv(top.select("x", "y", "z", "score"), output or workspace(spark, "hot_cells_with_scores"),
              order_by=[F.col("rank")], single_file=True)
    return top


def hot_cell_analysis(spark: SparkSession, data_dir: str, k: int = 50, output: str | None = None) -> DataFrame:
    """Flagship job: the k hottest space-time cells, ranked; written as CSV x,y,z.

    Trip text is parsed once into typed columns, cells are counted with
    partial aggregation, and the ranking is a top-k over the bounded cell
    table.  The result (k rows) is checkpointed so the CSV and the returned
    DataFrame share one computation.
    """
    top = materialize(top_cells(cell_gi_scores(spark, data_dir, MONTH_GRID), k).drop("score"))
    write_csv(top.select("x", "y", "z"), output or workspace(spark, "hot_cell_analysis"),
              order_by=[F.col("rank")], single_file=True)
    return top


def hot_cells_day_of_year(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Top k Gi* cells when the time axis is day of year (months kept apart)."""
    return top_cells(cell_gi_scores(spark, data_dir, YEAR_GRID), k)


def hot_cells_on_sample(spark: SparkSession, data_dir: str, fraction: float = 0.25, seed: int = 7,
                        k: int = 50) -> DataFrame:
    """Top k Gi* cells computed on a seeded Bernoulli sample of the usable trips.

    Sampling is the point of this job: it trades exactness for a scan of
    fewer rows downstream.  The scores are those of the sampled counts.
    """
    cells = assign_cells(valid_trips(_trips(spark, data_dir)).sample(fraction=fraction, seed=seed), MONTH_GRID)
    return top_cells(gi_scores(count_cells(cells), MONTH_GRID), k)


#: A cell is hot from this score on (5 % two-sided).
HOT_SCORE = 1.96


def hot_regions(spark: SparkSession, data_dir: str, least_score: float = HOT_SCORE, grid: CellGrid = MONTH_GRID) -> DataFrame:
    """Hot cells that touch in space and time, joined into regions of any shape, the one with the highest peak first.

    Columns: region, cells, pickups, the smallest and largest x, y and z, and
    place and score of the peak.
    """
    hot = cell_gi_scores(spark, data_dir, grid).where(F.col("score") >= least_score)
    # There are no more cells than the grid has, so one task can rank them; a group is named after its peak.
    ranked = materialize(hot.withColumn("rank", F.row_number().over(Window.orderBy(*hot_order()))))
    groups = connected_groups(ranked, touching_cells(ranked, "rank"), "rank")
    spans = [f(c).alias(f"{name}_{c}") for c in ("x", "y", "z") for name, f in (("min", F.min), ("max", F.max))]
    peak = F.min_by(F.struct("x", "y", "z", "score"), "rank").alias("peak")
    regions = ranked.join(groups, "rank").groupBy("group").agg(F.count("*").alias("cells"), F.sum("n").alias("pickups"), *spans, peak)
    return regions.select(
        F.row_number().over(Window.orderBy("group")).alias("region"), "cells", "pickups", "min_x", "max_x", "min_y", "max_y", "min_z", "max_z",
        *[F.col(f"peak.{c}").alias(f"peak_{c}") for c in ("x", "y", "z", "score")])


#: Hot-spot tasks of a run and their parameter counts.
HOTSPOT_TASKS = {"hotzoneanalysis": 2, "hotcellanalysis": 1}


def run_hotspot_tasks(spark: SparkSession, args: list[str]) -> DataFrame:
    """Run hot-spot tasks given as an argument list; task i writes to prefix + i.

    args = [output_prefix, task, params..., task, params...] with
    ``hotzoneanalysis TRIPS ZONES`` and ``hotcellanalysis TRIPS`` (Parquet
    paths).  All tasks are validated before any runs.  Returns one row per
    task: task_index, task, output_path and the number of rows written.
    """
    if not args:
        raise ValueError("missing output prefix")
    prefix, tasks = args[0], split_tasks(args[1:], HOTSPOT_TASKS)
    rows = []
    for i, (name, params) in enumerate(tasks):
        path = f"{prefix}{i}"
        trips = spark.read.parquet(params[0]).select(*_TRIP_COLUMNS)
        if name == "hotzoneanalysis":
            result = hot_zones(valid_zones(spark.read.parquet(params[1])), pickup_points(trips))
            write_csv(result, path, order_by=["rectangle"], single_file=True)
        else:
            top = materialize(top_cells(gi_scores(count_cells(assign_cells(valid_trips(trips), MONTH_GRID)),
                                                  MONTH_GRID), 50))
            write_csv(top.select("x", "y", "z"), path, order_by=[F.col("rank")], single_file=True)
        written = spark.read.csv(path).count()
        rows.append((i, name, path, written))
    return spark.createDataFrame(rows, "task_index int, task string, output_path string, rows bigint")


def hotspot_entry_run(spark: SparkSession, data_dir: str, output_prefix: str | None = None) -> DataFrame:
    """Hot zones then hot cells in one session, each written to its numbered folder."""
    trips, zones = f"{data_dir}/trips.parquet", f"{data_dir}/zones.parquet"
    prefix = output_prefix or workspace(spark, "hotspot_entry_run") + "/output"
    return run_hotspot_tasks(spark, [prefix, "hotzoneanalysis", trips, zones, "hotcellanalysis", trips])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).  It is
# written as the plain definition -- an all-pairs neighbourhood join -- so it
# shares none of the shortcuts above.

_USABLE_TRIPS_SQL = r"""
WITH parsed AS (
  SELECT trip_id,
         TRY_CAST(regexp_extract(pickup_point, '^\s*\(\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+|NaN|Infinity))\s*,\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+|NaN|Infinity))\s*\)\s*$', 1) AS DOUBLE) AS px,
         TRY_CAST(regexp_extract(pickup_point, '^\s*\(\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+|NaN|Infinity))\s*,\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+|NaN|Infinity))\s*\)\s*$', 2) AS DOUBLE) AS py,
         CASE WHEN regexp_matches(pickup_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') END AS pts
  FROM trips
  WHERE regexp_matches(pickup_point, '^\s*\(\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+|NaN|Infinity))\s*,\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+|NaN|Infinity))\s*\)\s*$')
),
usable AS (SELECT * FROM parsed WHERE isfinite(px) AND isfinite(py) AND pts IS NOT NULL)
"""

TRIP_CELLS_SQL = _USABLE_TRIPS_SQL + r"""
, cells AS (
  SELECT trip_id, CAST(floor(px / 1e-2) AS BIGINT) AS x, CAST(floor(py / 1e-2) AS BIGINT) AS y,
         CAST(day(pts) AS BIGINT) AS z FROM usable)
SELECT CAST(trip_id AS BIGINT) AS trip_id, CAST(x AS INT) AS x, CAST(y AS INT) AS y, CAST(z AS INT) AS z
FROM cells WHERE x BETWEEN -7450 AND -7370 AND y BETWEEN 4050 AND 4090 AND z BETWEEN 1 AND 31
"""

CELL_COUNTS_SQL = "WITH tc AS (" + TRIP_CELLS_SQL + ") SELECT x, y, z, count(*) AS n FROM tc GROUP BY x, y, z"

GRID_MOMENTS_SQL = "WITH cc AS (" + CELL_COUNTS_SQL + r""")
SELECT count(*) AS occupied, CAST(coalesce(sum(n), 0) AS BIGINT) AS total,
       CAST(coalesce(sum(CAST(n AS HUGEINT) * n), 0) AS BIGINT) AS sum_sq,
       coalesce(sum(n), 0) / 102951.0 AS mean,
       sqrt(greatest(coalesce(sum(CAST(n AS HUGEINT) * n), 0) / 102951.0 - pow(coalesce(sum(n), 0) / 102951.0, 2), 0)) AS sd
FROM cc
"""

CELL_NEIGHBOUR_SUMS_SQL = "WITH cc AS (" + CELL_COUNTS_SQL + r""")
SELECT a.x, a.y, a.z,
       CAST((least(a.x + 1, -7370) - greatest(a.x - 1, -7450) + 1) * (least(a.y + 1, 4090) - greatest(a.y - 1, 4050) + 1)
            * (least(a.z + 1, 31) - greatest(a.z - 1, 1) + 1) AS INT) AS w,
       CAST(count(*) AS INT) AS occupied, CAST(sum(b.n) AS BIGINT) AS total
FROM cc a JOIN cc b ON abs(a.x - b.x) <= 1 AND abs(a.y - b.y) <= 1 AND abs(a.z - b.z) <= 1
GROUP BY a.x, a.y, a.z
"""

CELL_GI_SCORES_SQL = "WITH ns AS (" + CELL_NEIGHBOUR_SUMS_SQL + "), gm AS (" + GRID_MOMENTS_SQL + "), cc AS (" + CELL_COUNTS_SQL + r""")
SELECT ns.x, ns.y, ns.z, cc.n, ns.w, ns.total AS t,
       CASE WHEN gm.sd * sqrt((102951.0 * ns.w - ns.w * ns.w) / 102950.0) > 0
            THEN (ns.total - gm.mean * ns.w) / (gm.sd * sqrt((102951.0 * ns.w - ns.w * ns.w) / 102950.0)) END AS score
FROM ns JOIN cc USING (x, y, z), gm
"""

HOT_CELLS_WITH_SCORES_SQL = "WITH gs AS (" + CELL_GI_SCORES_SQL + r""")
SELECT CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, x DESC, y ASC, z DESC) AS INT) AS rank, x, y, z, score
FROM gs ORDER BY score DESC NULLS LAST, x DESC, y ASC, z DESC LIMIT 50
"""

HOT_REGIONS_SQL = "WITH RECURSIVE gs AS MATERIALIZED (" + CELL_GI_SCORES_SQL + r"""),
hot AS MATERIALIZED (SELECT *, row_number() OVER (ORDER BY score DESC, x DESC, y ASC, z DESC) AS id FROM gs WHERE score >= 1.96),
reach AS (
  SELECT id, id AS peak FROM hot
  UNION
  SELECT b.id, r.peak FROM reach r JOIN hot a ON a.id = r.id JOIN hot b
    ON abs(a.x - b.x) <= 1 AND abs(a.y - b.y) <= 1 AND abs(a.z - b.z) <= 1 AND b.id > r.peak),
regions AS (SELECT id, min(peak) AS peak FROM reach GROUP BY id),
sums AS (SELECT r.peak, count(*) AS cells, CAST(sum(n) AS BIGINT) AS pickups, min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y,
         min(z) AS min_z, max(z) AS max_z FROM regions r JOIN hot USING (id) GROUP BY r.peak)
SELECT CAST(row_number() OVER (ORDER BY s.peak) AS INT) AS region, s.* EXCLUDE peak, h.x AS peak_x, h.y AS peak_y, h.z AS peak_z, h.score AS peak_score
FROM sums s JOIN hot h ON h.id = s.peak
"""

HOT_CELL_ANALYSIS_SQL = "SELECT rank, x, y, z FROM (" + HOT_CELLS_WITH_SCORES_SQL + ")"

HOT_CELLS_DAY_OF_YEAR_SQL = _USABLE_TRIPS_SQL + r"""
, cells AS (
  SELECT CAST(floor(px / 1e-2) AS BIGINT) AS x, CAST(floor(py / 1e-2) AS BIGINT) AS y,
         CAST(dayofyear(pts) AS BIGINT) AS z FROM usable),
cc AS (SELECT CAST(x AS INT) AS x, CAST(y AS INT) AS y, CAST(z AS INT) AS z, count(*) AS n FROM cells
       WHERE x BETWEEN -7450 AND -7370 AND y BETWEEN 4050 AND 4090 AND z BETWEEN 1 AND 366 GROUP BY 1, 2, 3),
gm AS (SELECT sum(n) / 1215486.0 AS mean,
              sqrt(greatest(sum(CAST(n AS HUGEINT) * n) / 1215486.0 - pow(sum(n) / 1215486.0, 2), 0)) AS sd FROM cc),
ns AS (
  SELECT a.x, a.y, a.z,
         (least(a.x + 1, -7370) - greatest(a.x - 1, -7450) + 1) * (least(a.y + 1, 4090) - greatest(a.y - 1, 4050) + 1)
           * (least(a.z + 1, 366) - greatest(a.z - 1, 1) + 1) AS w,
         sum(b.n) AS t
  FROM cc a JOIN cc b ON abs(a.x - b.x) <= 1 AND abs(a.y - b.y) <= 1 AND abs(a.z - b.z) <= 1
  GROUP BY a.x, a.y, a.z),
gs AS (
  SELECT ns.x, ns.y, ns.z,
         CASE WHEN gm.sd * sqrt((1215486.0 * w - w * w) / 1215485.0) > 0
              THEN (t - gm.mean * w) / (gm.sd * sqrt((1215486.0 * w - w * w) / 1215485.0)) END AS score
  FROM ns, gm)
SELECT CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, x DESC, y ASC, z DESC) AS INT) AS rank, x, y, z, score
FROM gs ORDER BY score DESC NULLS LAST, x DESC, y ASC, z DESC LIMIT 50
"""
