import math

import pytest
from tessera.operators import nearby
from tessera.plans import hotspots as hs


def test_counts_within_a_distance_equal_all_pairs(spark, monkeypatch):
    import random

    monkeypatch.setattr(nearby, "SITES_PER_GROUP", 20)
    monkeypatch.setattr(nearby, "POINTS_PER_GROUP", 50)
    rnd = random.Random(8)
    somewhere = lambda: (round(rnd.gauss(0, 0.02), 3), round(rnd.gauss(0, 0.02), 3))  # many at the very edge, some equal
    sites, points = [(i, *somewhere()) for i in range(200)] + [(200, 1e300, 0.0)], [somewhere() for _ in range(800)] + [(1e300, 0.0)]
    tables = spark.createDataFrame(sites, "id int, x double, y double"), spark.createDataFrame(points, "x double, y double")
    for d in (0.0, 0.005, 0.03):
        got = {r.id: r.n for r in nearby.count_within(*tables, d, "id").collect()}
        assert {i: got.get(i, 0) for i, *_ in sites} == {i: sum(math.sqrt((x - a) * (x - a) + (y - b) * (y - b)) <= d for a, b in points) for i, x, y in sites}
    assert nearby.count_within(*tables, -1.0, "id").isEmpty()


def test_hotspot_entry_run_writes_numbered_outputs(spark, sf001):
    res = {r.task: r for r in hs.hotspot_entry_run(spark, sf001).collect()}
    assert res["hotcellanalysis"].rows == 50
    assert res["hotzoneanalysis"].output_path.endswith("0")
    with pytest.raises(ValueError):
        hs.run_hotspot_tasks(spark, ["/nowhere/out", "hotcellanalysis", "a", "b"])
    with pytest.raises(ValueError):
        hs.run_hotspot_tasks(spark, ["/nowhere/out", "nosuchtask", "a"])
