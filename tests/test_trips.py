import os
import tempfile

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tessera.plans import trips as tp
from tessera.sources.merged import manifest, merge_batch
from tessera.sources.trips import valid_trips
from tessera.streaming import trips as st

BATCH_BYTES = st.BATCH_BYTES


@pytest.fixture(autouse=True)
def one_file_per_batch(monkeypatch):
    """The test tables are small: without this they would never need a second batch."""
    monkeypatch.setattr(st, "BATCH_BYTES", 1)


SQL_JOBS = ["trip_validation_report", "late_trip_arrivals", "trip_ingest_validated", "trip_upsert_latest"]


@pytest.mark.parametrize("name", SQL_JOBS)
def test_trip_jobs_match_reference_sql(spark, sf001, name):
    assert_same(getattr(tp, name)(spark, sf001), getattr(tp, name.upper() + "_SQL"), sf001)


@pytest.mark.parametrize("name", ["trip_validation_report", "trip_upsert_latest"])
def test_trip_jobs_on_odd_rows(spark, odd, name):
    assert_same(getattr(tp, name)(spark, odd), getattr(tp, name.upper() + "_SQL"), odd)


def test_upsert_is_order_free_and_idempotent(spark, sf001):
    rows = valid_trips(spark.read.parquet(f"{sf001}/trips.parquet"))
    a, b = rows.randomSplit([0.5, 0.5], seed=3)
    table = tempfile.mkdtemp(prefix="upsert-", dir="/tmp") + "/t"
    tp.upsert_latest(spark, table, b)
    tp.upsert_latest(spark, table, a)
    final = tp.upsert_latest(spark, table, b)
    assert_same(final.select(*tp.UPSERT_COLUMNS), tp.TRIP_UPSERT_LATEST_SQL, sf001)


def _arrival_files(data_dir: str, folder: str, parts: int = 4) -> list[str]:
    """Write the trip rows as several files in received_at order (copies of one table)."""
    con = duckdb.connect()
    con.execute(f"CREATE VIEW t AS SELECT *, ntile({parts}) OVER (ORDER BY received_at, trip_id) AS part "
                f"FROM read_parquet('{data_dir}/trips.parquet')")
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"trips-{i:03d}.parquet")
        con.execute(f"COPY (SELECT * EXCLUDE (part) FROM t WHERE part = {i}) TO '{path}' (FORMAT parquet)")
        paths.append(path)
    return paths


def _staged_run(spark, data_dir, job, *args):
    """Feed files in two rounds; the second run restarts from the first run's checkpoint."""
    src = tempfile.mkdtemp(prefix="stream-src-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="stream-out-", dir="/tmp")
    stage = tempfile.mkdtemp(prefix="stream-stage-", dir="/tmp")
    files = _arrival_files(data_dir, stage)
    for f in files[:2]:
        os.link(f, os.path.join(src, os.path.basename(f)))
    job(spark, src, *args, out)
    for f in files[2:]:
        os.link(f, os.path.join(src, os.path.basename(f)))
    return job(spark, src, *args, out)


def test_stream_ingest_survives_restart(spark, sf001):
    got = _staged_run(spark, sf001, st.ingest_trip_stream)
    assert_same(got, st.TRIP_STREAM_INGEST_RESTARTABLE_SQL, sf001)


def _batches_of_many_files(spark, monkeypatch, data_dir, job, sql, table):
    """Run ``job`` over twelve small files, compare its result, and return the batches that ``table`` has."""
    monkeypatch.setattr(st, "BATCH_BYTES", BATCH_BYTES)
    src, out = tempfile.mkdtemp(prefix="stream-src-", dir="/tmp"), tempfile.mkdtemp(prefix="stream-out-", dir="/tmp")
    _arrival_files(data_dir, src, parts=12)
    assert_same(job(spark, src, out), sql, data_dir)
    return [n for n in os.listdir(f"{out}/{table}") if n.startswith("batch=")]


def test_stream_ingest_takes_many_small_files_at_once(spark, monkeypatch, sf0001):
    sql = st.TRIP_STREAM_INGEST_RESTARTABLE_SQL
    assert _batches_of_many_files(spark, monkeypatch, sf0001, st.ingest_trip_stream, sql, "trips") == ["batch=0"]


def test_stream_cell_counts_survive_restart(spark, sf001):
    got = _staged_run(spark, sf001, st.stream_cell_counts_from)
    assert_same(got, st.STREAM_CELL_COUNTS_SQL, sf001)


def test_stream_cell_counts_take_many_small_files_at_once(spark, monkeypatch, sf0001):
    job, sql = st.stream_cell_counts_from, st.STREAM_CELL_COUNTS_SQL
    assert _batches_of_many_files(spark, monkeypatch, sf0001, job, sql, "counts") == ["batch=0"]


def test_stream_zone_day_counts_take_many_small_files_at_once(spark, monkeypatch, sf0001):
    zones = st.valid_zones(spark.read.parquet(f"{sf0001}/zones.parquet"))
    job = lambda spark_, src, out: st.zone_day_counts_from(spark_, src, zones, out)
    assert _batches_of_many_files(spark, monkeypatch, sf0001, job, st.STREAM_ZONE_DAY_COUNTS_SQL, "counts") == ["batch=0"]


def test_stream_zone_day_counts_survive_restart(spark, sf001):
    zones = st.valid_zones(spark.read.parquet(f"{sf001}/zones.parquet"))

    def job(spark_, src, out):
        return st.zone_day_counts_from(spark_, src, zones, out)

    got = _staged_run(spark, sf001, job)
    assert_same(got, st.STREAM_ZONE_DAY_COUNTS_SQL, sf001)


@pytest.mark.parametrize("name", ["trip_stream_ingest_restartable", "stream_cell_counts", "stream_zone_day_counts"])
def test_stream_jobs_on_table_folder(spark, sf001, name):
    assert_same(getattr(st, name)(spark, sf001), getattr(st, name.upper() + "_SQL"), sf001)


def test_validated_ingest_accounts_for_every_row(spark, odd):
    out = tempfile.mkdtemp(prefix="ingest-", dir="/tmp") + "/out"
    returned = tp.trip_ingest_validated(spark, odd, output=out)
    raw = spark.read.parquet(f"{odd}/trips.parquet")
    table = spark.read.parquet(f"{out}/trips")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert set(raw.columns) <= set(table.columns) and "pickup_date" in table.columns
    folders = [n for n in os.listdir(out + "/trips") if not n.startswith((".", "_"))]
    assert folders and all(n.startswith("pickup_date=") for n in folders)
    valid_rows = valid_trips(raw)
    assert table.count() == valid_rows.dropDuplicates(raw.columns).count() == returned.count()
    assert quarantine.count() + valid_rows.count() == raw.count()


def _reversed_and_future(spark, data_dir):
    """The trip table in files that arrive newest first, as a folder, with one made-up trip of 2099."""
    source = tempfile.mkdtemp(prefix="reversed-", dir="/tmp")
    trips = spark.read.parquet(f"{data_dir}/trips.parquet")
    future = trips.where("pickup_time like '2031-%'").limit(1).withColumn("pickup_time", F.lit("2099-01-01 00:00:00"))
    trips = trips.union(future)
    parts = trips.withColumn("part", F.ntile(3).over(Window.orderBy("received_at"))).persist()
    spark.read.parquet(f"{data_dir}/zones.parquet").write.parquet(os.path.join(source, "zones.parquet"))
    table = os.path.join(source, "trips.parquet")
    for part in (3, 2, 1):
        parts.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(table)
    return source


def test_streams_keep_rows_that_arrive_in_any_order(spark, sf0001):
    source = _reversed_and_future(spark, sf0001)
    expected = tp.trip_ingest_validated(spark, source)
    got = st.trip_stream_ingest_restartable(spark, source)
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
    output = tempfile.mkdtemp(prefix="zone-days-", dir="/tmp")
    counts = {(r.zone_id, r.pickup_date): r.n for r in st.stream_zone_day_counts(spark, source, output).collect()}
    whole = st.stream_zone_day_counts(spark, sf0001)
    assert {k: n for k, n in counts.items() if k[1].year < 2099} == {(r.zone_id, r.pickup_date): r.n for r in whole.collect()}
    closed = spark.read.parquet(f"{output}/closed").groupBy("zone_id", "pickup_date").agg(F.max_by("n", "batch").alias("n")).collect()
    assert closed and all(counts[r.zone_id, r.pickup_date] == r.n for r in closed)


def test_merge_after_a_failed_merge(spark, sf0001):
    table = tempfile.mkdtemp(prefix="failed-", dir="/tmp") + "/t"
    rows = valid_trips(spark.read.parquet(f"{sf0001}/trips.parquet"))
    first = tp.upsert_latest(spark, table, rows).count()
    os.makedirs(f"{table}/rows/v=1/bucket=0")  # what merges that broke off leave
    os.makedirs(f"{table}/manifest/v=2")
    assert tp.upsert_latest(spark, table, rows).count() == first
    assert set(manifest(spark, table).values()) == {3}


def test_merge_rewrites_touched_buckets_only(spark):
    table = tempfile.mkdtemp(prefix="buckets-", dir="/tmp") + "/t"
    latest = lambda rows: rows.groupBy("id").agg(F.max_by("name", "at").alias("name"), F.max("at").alias("at"))
    batch = lambda rows: spark.createDataFrame(rows, "id long, name string, at int")
    merge = lambda rows: {r.id: r.name for r in merge_batch(spark, table, batch(rows), "id", latest, buckets=8).collect()}
    assert merge([]) == {} and set(manifest(spark, table).values()) == {None}
    first = [(i, "old", 1) for i in range(200)] + [(None, "no key", 1)]
    assert len(merge(first)) == 201 and set(manifest(spark, table).values()) == {1}
    assert merge([(7, "new", 2), (7, "older", 0), (500, "added", 1)]) == {i: n for i, n, _ in first} | {7: "new", 500: "added"}
    after = manifest(spark, table)
    assert 1 <= sum(v == 2 for v in after.values()) <= 2 and set(after.values()) == {1, 2}
    written = {int(n.removeprefix("bucket=")) for n in os.listdir(f"{table}/rows/v=2") if n.startswith("bucket=")}
    assert written == {b for b, v in after.items() if v == 2}
    assert merge([]) == {i: n for i, n, _ in first} | {7: "new", 500: "added"} and manifest(spark, table) == after
