import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tessera.plans import census, demand


@pytest.mark.parametrize("name", ["hot_cells_per_month", "hot_cell_trends"])
def test_monthly_jobs_match_reference_sql(spark, odd, name):
    assert_same(getattr(demand, name)(spark, odd), getattr(demand, name.upper() + "_SQL"), odd)


def test_marketing_profiles_match_reference_sql(spark, odd):
    assert_same(census.marketing_profiles(spark, odd), census.MARKETING_PROFILES_SQL, odd)


def test_trend_of_small_series(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0, 3.0, 4.0]), (2, [4.0, 3.0, 3.0, 1.0]), (3, [5.0, 5.0, 5.0])], "id int, v array<double>")
    found = {r.id: (r.s, r.var) for r in rows.select(
        "id", demand.trend_sum(F.col("v")).alias("s"), demand.trend_variance(F.col("v")).alias("var")).collect()}
    assert found[1] == (6, pytest.approx(4 * 3 * 13 / 18))
    assert found[2] == (-5, pytest.approx((4 * 3 * 13 - 2 * 1 * 9) / 18))
    assert found[3] == (0, 0.0)


def test_flows_count_every_pair_of_overlapping_zones(spark):
    trips = spark.createDataFrame(
        [("2031-01-05 10:00:00", "(1,1)", "( 5 , 5 )"), ("2031-01-05 23:59:59", "(1,1)", "(5,5)"),
         ("2031-01-06 00:00:00", "(1,1)", "(1,1)"), ("2031-01-05 10:00:00", "(1,1)", "n/a"),
         ("2031/01/05 10:00:00", "(1,1)", "(5,5)"), (None, None, None)],
        "pickup_time string, pickup_point string, dropoff_point string")
    zones = spark.createDataFrame([(1, 0.0, 0.0, 2.0, 2.0), (2, 1.0, 1.0, 3.0, 3.0), (3, 5.0, 5.0, 5.0, 5.0)],
                                  "zone_id long, min_x double, min_y double, max_x double, max_y double")
    flows = {(r.pickup_date.day, r.from_zone, r.to_zone): r.n for r in demand.zone_flows(trips, zones).collect()}
    assert flows == {(5, 1, 3): 2, (5, 2, 3): 2, (6, 1, 1): 1, (6, 1, 2): 1, (6, 2, 1): 1, (6, 2, 2): 1}
