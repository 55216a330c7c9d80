"""The original text formats, with small files made up for the tests."""

from pyspark.sql import functions as F

from tessera.plans import activity, hotspots
from tessera.sources import text
from tessera.sources.census import clean_census
from tessera.sources.geo import valid_zones
from tessera.sources.trips import pickup_points, valid_trips


def _store(df, folder, name):
    df.write.parquet(f"{folder}/{name}.parquet")


def test_trips_have_the_columns_of_the_table(spark, sf0001, tmp_path):
    line = "VTS;{};2009-01-04 03:02:00;1;2.63;{};(-73.993803,40.695922);;;CASH;8.9;0.5;;0;0;9.4\n"
    (tmp_path / "trips.csv").write_text(
        line.format("2009-01-04 02:52:00", "(-73.991957,40.721567)") + line.format("soon", "(-73.98,40.73)")
        + line.format("2009-01-04 03:31:00", "(,)") + "VTS\n")
    trips = text.read_trips(spark, str(tmp_path / "trips.csv"))
    table = spark.read.parquet(f"{sf0001}/trips.parquet")
    assert [(f.name, f.dataType) for f in trips.schema] == [(f.name, f.dataType) for f in table.schema]
    good = valid_trips(trips).collect()
    assert [(r.pickup_x, r.pickup_y, str(r.pickup_ts), r.total_amount) for r in good] == [
        (-73.991957, 40.721567, "2009-01-04 02:52:00", 9.4)]
    assert pickup_points(trips).count() == 2
    _store(trips, tmp_path, "trips")
    assert [(r.x, r.y, r.z) for r in hotspots.trip_cells(spark, str(tmp_path)).collect()] == [(-7400, 4072, 4)]


def test_census_file(spark, sf0001, tmp_path):
    (tmp_path / "census.csv").write_text(
        "39, State-gov, 77516, Bachelors, 13, Never-married, Adm-clerical, Not-in-family, White, Male, 2174, 0, 40, United-States, <=50K\n"
        "50, ?, 83311, Bachelors, 13, Never-married, ?, Husband, White, Male, 0, 0, 13, United-States, >50K.\n")
    people = text.read_census(spark, str(tmp_path / "census.csv"))
    table = spark.read.parquet(f"{sf0001}/census.parquet")
    assert [(f.name, f.dataType) for f in people.schema] == [(f.name, f.dataType) for f in table.schema]
    kept = clean_census(people).collect()
    assert [(r.age, r.workclass, r.fnlwgt, r.income) for r in kept] == [(39, "State-gov", 77516, "<=50K")]


def test_quoted_fields_come_back_as_written(spark, tmp_path):
    # Odd texts made up for the test, some with line breaks inside quotes.
    texts = [" a;b ", 'say "no"', "two\nlines", "x\r\ny", "\ttab", "back\\slash", '"', "plain"]
    quoted = ['"' + t.replace('"', '""') + '"' if set(t) & set(';"\r\n') else t for t in texts]
    row = "{};2009-01-04 02:52:00;;;1.5;(1,2);;;;{};;;;;;-3.25\n"
    for name, some in (("broken", quoted[:4]), ("whole", quoted[4:])):
        (tmp_path / name).write_bytes("".join(row.format(q, q) for q in some).encode())
    found = text.read_trips(spark, str(tmp_path)).collect()
    assert sorted(r.vendor_id for r in found) == sorted(r.payment_type for r in found) == sorted(texts)
    assert {(r.total_amount, r.trip_distance, r.pickup_point, r.dropoff_point) for r in found} == {(-3.25, 1.5, "(1,2)", None)}


def test_emg_folders(spark, sf0001, tmp_path):
    recording = tmp_path / "sensor" / "user09" / "fork"
    labels = tmp_path / "truth" / "user09" / "fork"
    recording.mkdir(parents=True)
    labels.mkdir(parents=True)
    (recording / "1503_EMG.txt").write_text("".join(f"{1000 + i},{i},0,0,0,0,0,0,-1\n" for i in range(500)))
    (recording / "1503_IMU.txt").write_text("not an EMG file\n")
    (labels / "1503.txt").write_text("3,6,1\n")
    parts = {"spark.sql.files.maxPartitionBytes": "2000", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in parts}
    try:
        for k, v in parts.items():  # many blocks per file
            spark.conf.set(k, v)
        samples = text.read_recordings(spark, str(tmp_path / "sensor"))
        blocks = spark.read.text(str(recording)).select("_metadata.file_path", "_metadata.file_block_start").distinct()
        assert blocks.count() > 2
        rows = samples.orderBy("line_no").collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert [(r.line_no, r.ts, r.emg1, r.emg8) for r in rows] == [(i, 1000 + i, i, -1) for i in range(500)]
    assert {r.recording_file for r in rows} == {"sensor/user09/fork/1503_EMG.txt"}
    intervals = text.read_gesture_intervals(spark, str(tmp_path / "truth"))
    for name, df in (("emg_samples", samples), ("gesture_intervals", intervals)):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        assert [(f.name, f.dataType) for f in df.select(table.columns).schema] == [(f.name, f.dataType) for f in table.schema]
        _store(df, tmp_path, name)
    eating = activity.labelled_samples(spark, str(tmp_path)).where(F.col("label") == 1)
    assert sorted(r.sample_idx for r in eating.collect()) == list(range(10, 21))
