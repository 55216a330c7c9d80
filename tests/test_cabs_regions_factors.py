"""Waiting times of cabs, connected hot regions and combinations of income factors."""

import datetime

import pytest

from tessera.operators.regions import connected_groups
from tessera.plans import cabs, census, hotspots
from tests.oracle import assert_same


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (cabs.cab_waiting_times, cabs.CAB_WAITING_TIMES_SQL),
    (hotspots.hot_regions, hotspots.HOT_REGIONS_SQL),
    (census.income_factors, census.INCOME_FACTORS_SQL),
])
def test_jobs_match_reference_sql(spark, request, tables, job, sql):
    data = request.getfixturevalue(tables)
    assert_same(job(spark, data), sql, data)


def test_next_pickup_is_of_another_trip_on_any_later_day(spark):
    at = lambda day, hour: datetime.datetime(2031, 1, day, hour)
    trips = [  # trip, cab, pickup, dropoff
        (1, "a", at(1, 5), at(1, 6)), (2, "a", at(1, 6), at(1, 6)), (3, "a", at(9, 1), at(8, 1)), (4, "a", at(20, 1), None),
        (5, "b", at(1, 1), at(1, 2)), (6, "c", at(3, 3), at(3, 3)), (7, "c", at(3, 3), at(2, 1)),
    ]
    rows = spark.createDataFrame(trips, "trip_id long, medallion string, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz")
    found = {r.trip_id: r.next_pickup for r in cabs.next_pickups(rows).collect()}
    assert found == {1: at(1, 6), 2: at(9, 1), 3: at(20, 1), 5: None, 6: at(3, 3), 7: at(3, 3)}


def test_long_chains_are_one_group(spark):
    order = [7 * i % 101 for i in range(101)]
    pairs = [*zip(order[:60], order[1:60]), *zip(order[60:], order[61:])]
    links = spark.createDataFrame(pairs + [(b, a) for a, b in pairs], "a int, b int")
    found = connected_groups(spark.range(101).selectExpr("cast(id as int) id"), links, "id").collect()
    assert {r.id: r.group for r in found} == {n: min(part) for part in (order[:60], order[60:]) for n in part}
