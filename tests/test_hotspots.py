import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tessera.operators.hotcells import CellGrid, assign_cells, gi_scores
from tessera.plans import hotspots as hs


def test_trip_cells_match_reference_sql(spark, sf001):
    assert_same(hs.trip_cells(spark, sf001), hs.TRIP_CELLS_SQL, sf001)


def test_cell_counts_match_reference_sql(spark, sf001):
    assert_same(hs.cell_counts(spark, sf001), hs.CELL_COUNTS_SQL, sf001)


def test_grid_moments_match_reference_sql(spark, sf001):
    assert_same(hs.grid_moments(spark, sf001), hs.GRID_MOMENTS_SQL, sf001)


def test_neighbour_sums_match_all_pairs_sql(spark, sf001):
    assert_same(hs.cell_neighbour_sums(spark, sf001), hs.CELL_NEIGHBOUR_SUMS_SQL, sf001)


def test_gi_scores_match_reference_sql(spark, sf001):
    assert_same(hs.cell_gi_scores(spark, sf001), hs.CELL_GI_SCORES_SQL, sf001)


def test_hot_cells_with_scores_match_reference_sql(spark, sf001):
    assert_same(hs.hot_cells_with_scores(spark, sf001), hs.HOT_CELLS_WITH_SCORES_SQL, sf001)


def test_flagship_on_odd_rows(spark, odd):
    assert_same(hs.hot_cell_analysis(spark, odd), hs.HOT_CELL_ANALYSIS_SQL, odd)


def test_gi_scores_of_three_cells_by_hand(spark):
    # Counts 3, 0, 3 in a row: mean 2, deviation sqrt(2).  An end cell sees two cells with total 3:
    # (3 - 2 * 2) / (sqrt(2) * sqrt((3 * 2 - 4) / 2)) = -1 / sqrt(2).
    grid = CellGrid(x_lo=0, x_hi=2, y_lo=0, y_hi=0, z_lo=1, z_hi=1)
    counts = spark.createDataFrame([(0, 0, 1, 3), (2, 0, 1, 3)], "x int, y int, z int, n long")
    got = {r.x: r.score for r in gi_scores(counts, grid).collect()}
    assert got == {0: pytest.approx(-(0.5**0.5)), 2: pytest.approx(-(0.5**0.5))}


def test_cells_follow_double_division(spark):
    # 40.51 / 0.01 is just below 4051 in double precision.
    points = spark.createDataFrame([(-74.5, 40.51), (-73.695, 40.5), (-74.505, 40.6), (-73.6, 40.6), (1e300, 40.6)],
                                   "pickup_x double, pickup_y double")
    cells = assign_cells(points.withColumn("pickup_ts", F.lit("2031-01-05 23:59:59").cast("timestamp_ntz")))
    assert sorted(map(tuple, cells.collect())) == [(-7450, 4050, 5), (-7370, 4050, 5)]


def test_trip_text_is_parsed_once(spark, sf001):
    plan = hs.trip_cells(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_replace") == 1 and plan.count("TimestampNTZType") == 1
