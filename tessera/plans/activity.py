"""Eating-activity recognition from wristband EMG: labelling, blocks, PCA, evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.bayes import nb_fit, nb_predict
from tessera.operators.blocks import POSITION_BUCKET, block_features, feature_names
from tessera.operators.evaluation import weighted_summary
from tessera.operators.intervals import interval_join
from tessera.operators.ordering import global_positions, seeded_hash, seeded_positions
from tessera.operators.pca import fit_pca
from tessera.operators.profiling import melt
from tessera.session import materialize, read_table, workspace
from tessera.sources.emg import (
    CHANNELS,
    first_file_intervals,
    first_recordings,
    label_intervals,
    recording_samples,
    with_label_keys,
    with_recording_keys,
)
from tessera.sources.sinks import write_table

KEYS = ["subject", "utensil"]
SAMPLE_COLUMNS = ["subject", "utensil", "sample_idx", "ts", *CHANNELS]
#: Seed of the negative-class draw and of the evaluation splits.
SEED = 17
N_COMPONENTS = 5
#: Smallest variance of a block feature within a class in the evaluation.
VARIANCE_FLOOR = 1e-9


def _emg(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "emg_samples")


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gesture_intervals")


def emg_recordings_ingest(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Recording lines of the first file per subject and utensil, written partitioned by subject."""
    out = output or workspace(spark, "emg_recordings_ingest")
    write_table(recording_samples(_emg(spark, data_dir)), out, partition_by=["subject"])
    return spark.read.parquet(out).select("subject", "utensil", "recording", "sample_idx", "ts", *CHANNELS)


def gesture_intervals_ingest(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Label lines of the first file per subject and utensil; left-out lines are reported."""
    out = output or workspace(spark, "gesture_intervals_ingest")
    labels = _labels(spark, data_dir)
    kept = first_file_intervals(labels).select("subject", "utensil", "recording", "start_frame", "stop_frame")
    keyed = with_label_keys(labels)
    firsts = keyed.where(F.col("subject").isNotNull()).groupBy(*KEYS).agg(F.min("label_file").alias("_first"))
    reason = (F.when(F.col("subject").isNull(), "unparsed_path")
              .when(F.col("label_file") != F.col("_first"), "not_first_file")
              .when(F.col("start_frame").isNull() | F.col("stop_frame").isNull(), "null_frame"))
    left_out = keyed.join(firsts, KEYS, "left").withColumn("reason", reason).where(F.col("reason").isNotNull())
    write_table(left_out.select("label_file", "start_frame", "stop_frame", "tag", "reason"), f"{out}/left_out")
    write_table(kept, f"{out}/intervals")
    return spark.read.parquet(f"{out}/intervals")


def frames_to_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every label line with both frames, with sample positions at 100 per second."""
    return label_intervals(_labels(spark, data_dir))


#: Tables of recordings and of gesture labels that a job reads.
TABLES = ("emg_samples", "gesture_intervals")


def used_inputs(spark: SparkSession, data_dir: str, tables: tuple[str, str] = TABLES) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(samples, intervals, line bounds) of the first files, restricted to pairs that have both.

    The intervals and the list of files are small and stored first, so the
    samples are read once for the list and once for their rows.
    """
    emg, labels = (read_table(spark, data_dir, table) for table in tables)
    intervals = materialize(first_file_intervals(labels).select(*KEYS, "start_sample", "stop_sample"))
    recordings = materialize(first_recordings(emg).join(intervals, KEYS, "left_semi"))
    bounds = recordings.select(*KEYS, F.col("first_line").alias("_lo"), F.col("last_line").alias("_hi"))
    return recording_samples(emg, recordings).select(*SAMPLE_COLUMNS), intervals, bounds


def labelled_rows(spark: SparkSession, data_dir: str, tables: tuple[str, str] = TABLES) -> DataFrame:
    """Label 1 once per (sample, matching interval); label 0 for samples in no interval.

    One left outer interval join yields both classes in a single pass.
    """
    samples, intervals, bounds = used_inputs(spark, data_dir, tables)
    joined = interval_join(samples, intervals, KEYS, how="left", bounds=bounds)
    return joined.withColumn("label", F.col("matched").cast("int")).drop("matched")


def stored_labelled_rows(spark: SparkSession, data_dir: str, tables: tuple[str, str] = TABLES) -> DataFrame:
    """``labelled_rows`` stored once, for jobs that number, count or draw them and so read them repeatedly."""
    return materialize(labelled_rows(spark, data_dir, tables))


def labelled_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every used sample labelled eating (1, once per matching interval) or not (0)."""
    return labelled_rows(spark, data_dir)


def unlabelled_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples in no eating interval of their subject and utensil: the negative class."""
    samples, intervals, bounds = used_inputs(spark, data_dir)
    return interval_join(samples, intervals, KEYS, how="left_anti", bounds=bounds)


def subjects_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects with both recordings and labels: distinct sample lines and label rows of each."""
    lines = with_recording_keys(_emg(spark, data_dir)).where(F.col("subject").isNotNull()).groupBy("subject").agg(
        F.count_distinct("recording_file", "line_no").alias("n_samples"))
    labels = with_label_keys(_labels(spark, data_dir)).where(F.col("subject").isNotNull()).groupBy("subject").agg(
        F.count(F.lit(1)).alias("n_intervals"))
    return lines.join(labels, "subject")


def samples_seen_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recording rows left after appending the eating rows and dropping every repeated row.

    Rows compare on ts and the eight channels (nulls equal) within each
    subject and utensil; sample_idx is not compared.
    """
    samples, intervals, bounds = used_inputs(spark, data_dir)
    copies = interval_join(samples, intervals, KEYS, bounds=bounds)
    both = samples.unionByName(copies)
    groups = both.groupBy(*KEYS, "ts", *CHANNELS).agg(F.count(F.lit(1)).alias("_n"), F.min("sample_idx").alias("sample_idx"))
    return groups.where(F.col("_n") == 1).select(*SAMPLE_COLUMNS)


def emg_class_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows per subject and class, and per class over all subjects (subject null)."""
    per = materialize(labelled_rows(spark, data_dir).groupBy("subject", "label").agg(F.count(F.lit(1)).alias("n")))
    total = per.groupBy("label").agg(F.sum("n").alias("n")).select(F.lit(None).cast("int").alias("subject"), "label", "n")
    return per.unionByName(total)


def balance(labelled: DataFrame, seed: int = SEED) -> DataFrame:
    """Every positive row plus min(P, M) negatives drawn without replacement by a seeded order."""
    k = labelled.agg(F.least(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0))).scalar()
    neg = seeded_positions(labelled.where(F.col("label") == 0), ["subject", "utensil", "sample_idx"], seed, name="_pos")
    return labelled.where(F.col("label") == 1).unionByName(neg.where(F.col("_pos") < k).drop("_pos"))


def balanced_samples(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """All eating rows plus as many randomly drawn non-eating rows: subject, utensil, sample_idx, label."""
    return balance(stored_labelled_rows(spark, data_dir), seed).select("subject", "utensil", "sample_idx", "label")


def blocks_of(rows: DataFrame) -> DataFrame:
    """200-row block features per subject, utensil and class; rows with a null channel left out."""
    complete = rows.dropna(subset=CHANNELS)
    feats = block_features(complete, ["subject", "utensil", "label"], CHANNELS, "sample_idx", "ts")
    return feats.select("subject", "utensil", "label", "block", *feature_names(), "timestamp")


def emg_block_features(spark: SparkSession, data_dir: str, tables: tuple[str, str] = TABLES) -> DataFrame:
    """Five statistics of eight channels over blocks of 200 labelled samples."""
    return blocks_of(stored_labelled_rows(spark, data_dir, tables))


def _complete_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks without null features, checkpointed: the fits and the scoring read them
    several times, and the block table is 200 times smaller than the samples."""
    return materialize(emg_block_features(spark, data_dir).dropna(subset=feature_names()))


def emg_pca_variance(spark: SparkSession, data_dir: str, k: int = N_COMPONENTS) -> DataFrame:
    """Share of variance of the first k components of the standardised block features."""
    model = fit_pca(_complete_blocks(spark, data_dir), feature_names(), k)
    rows, run = [], 0.0
    for i, r in enumerate(model.ratios, start=1):
        run += r
        rows.append((i, r, run))
    return spark.createDataFrame(rows, "component int, ratio double, cumulative double")


def emg_pca_loadings(spark: SparkSession, data_dir: str, k: int = N_COMPONENTS) -> DataFrame:
    """Loading of every block feature in each of the first k components."""
    model = fit_pca(_complete_blocks(spark, data_dir), feature_names(), k)
    rows = [(j + 1, f, model.loadings[j][i]) for j in range(k) for i, f in enumerate(model.features)]
    return spark.createDataFrame(rows, "component int, feature string, loading double")


def pca_scores(blocks: DataFrame, k: int = N_COMPONENTS) -> DataFrame:
    model = fit_pca(blocks, feature_names(), k)
    return blocks.select("subject", "utensil", "label", "block",
                         *[model.score(j).alias(f"pc_{j + 1}") for j in range(k)])


def emg_pca_scores(spark: SparkSession, data_dir: str, k: int = N_COMPONENTS) -> DataFrame:
    """Every complete block projected on the first k components, with its class."""
    return pca_scores(_complete_blocks(spark, data_dir), k)


def emg_feature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each block feature per class, indexed by block order (subject, utensil, block)."""
    blocks = materialize(emg_block_features(spark, data_dir))
    indexed = global_positions(blocks, [F.col("subject"), F.col("utensil"), F.col("block")],
                               [(F.col("subject"), True), (F.col("utensil"), True)], partition_by=["label"], name="idx")
    return melt(indexed, feature_names(), keep=["label", "idx"], value_type="double").select(
        F.col("column").alias("feature"), "label", "idx", "value")


def sample_global_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive 0-based numbering of all labelled rows by label desc, subject, utensil, sample_idx."""
    rows = stored_labelled_rows(spark, data_dir)
    order = [F.col("label").desc(), F.col("subject"), F.col("utensil"), F.col("sample_idx")]
    buckets = [(F.col("label"), False), (F.col("subject"), True), (F.col("utensil"), True),
               (F.floor(F.col("sample_idx") / POSITION_BUCKET), True)]
    return global_positions(rows, order, buckets, name="idx").select("idx", "subject", "utensil", "sample_idx", "label")


def emg_recording_checks(spark: SparkSession, data_dir: str, bucket: int = POSITION_BUCKET) -> DataFrame:
    """Per recording file: rows, distinct lines, repeats, missing lines, null lines,
    clock steps backwards between consecutive lines, and whether labels exist."""
    from pyspark.sql import Window

    emg = _emg(spark, data_dir)
    any_null = F.lit(False)
    for c in CHANNELS:
        any_null = any_null | F.col(c).isNull()
    counts = emg.groupBy("recording_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("line_no").alias("lines"),
        F.max("line_no").alias("_max"),
        F.count_distinct(F.when(any_null, F.col("line_no"))).alias("null_rows"),
    )
    lines = emg.dropDuplicates(["recording_file", "line_no"]).select(
        "recording_file", "line_no", "ts", F.floor(F.col("line_no") / bucket).alias("_b"))
    within = Window.partitionBy("recording_file", "_b").orderBy("line_no")
    inner = lines.withColumn("_prev", F.lag("ts").over(within)).groupBy("recording_file", "_b").agg(
        F.count_if(F.col("ts") < F.col("_prev")).alias("_back"),
        F.min_by("ts", "line_no").alias("_first"),
        F.max_by("ts", "line_no").alias("_last"),
    )
    across = Window.partitionBy("recording_file").orderBy("_b")
    back = inner.withColumn("_cross", (F.col("_first") < F.lag("_last").over(across)).cast("int")).groupBy(
        "recording_file").agg((F.sum("_back") + F.coalesce(F.sum("_cross"), F.lit(0))).alias("clock_back"))
    labelled = with_label_keys(_labels(spark, data_dir)).where(F.col("subject").isNotNull()).select(
        "subject", "utensil", "recording").distinct().withColumn("has_labels", F.lit(True))
    keyed = with_recording_keys(counts.join(back, "recording_file"))
    checked = keyed.join(labelled, ["subject", "utensil", "recording"], "left")
    return checked.select(
        "recording_file", "rows", "lines", (F.col("rows") - F.col("lines")).alias("repeated"),
        (F.col("_max") + 1 - F.col("lines")).alias("missing_lines"), "null_rows", "clock_back",
        F.coalesce("has_labels", F.lit(False)).alias("has_labels"))


def _split_within(blocks: DataFrame, by: list[str], seed: int) -> DataFrame:
    """Tag each block test or train: exactly ceil(0.3 n) test blocks within each ``by`` group.

    Group sizes come from a grouped count joined back (or one scalar count
    when there is no group), never from an unpartitioned window.
    """
    hashed = blocks.withColumn("_h", seeded_hash(seed, "subject", "utensil", "label", "block"))
    order = [F.col("_h"), F.col("subject"), F.col("utensil"), F.col("label"), F.col("block")]
    ranked = global_positions(hashed, order, [(F.shiftright(F.col("_h"), 48), True)], partition_by=by, name="_pos")
    if by:
        sized = ranked.join(blocks.groupBy(*by).agg(F.count(F.lit(1)).alias("_size")), by)
    else:
        sized = ranked.withColumn("_size", blocks.agg(F.count(F.lit(1))).scalar())
    n_test = F.floor((F.col("_size") * 3 + 9) / 10)
    return sized.withColumn("split", F.when(F.col("_pos") < n_test, "test").otherwise("train")).drop(
        "_h", "_pos", "_size")


def emg_subject_evaluation(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Naive Bayes quality on block features: a split inside each subject against one pooled split.

    ``per_subject`` fits one model per subject on that subject's training
    blocks (all subjects in one grouped pass) and tests on its own test
    blocks; ``pooled`` fits one model on the pooled training blocks.  Rows:
    mode, subject (null for the mode overall), n_test, accuracy, precision,
    recall, f1_score (support-weighted).  A test block whose subject has no
    model counts as wrong.
    """
    blocks = _complete_blocks(spark, data_dir)
    feats = feature_names()
    out = []
    for mode, group in (("per_subject", ["subject"]), ("pooled", [])):
        tagged = _split_within(blocks, group, seed)
        train, test = tagged.where(F.col("split") == "train"), tagged.where(F.col("split") == "test")
        model = nb_fit(train, feats, group_by=group, variance_floor=VARIANCE_FLOOR)
        scored = nb_predict(test, model, feats, group_by=group).select("subject", "label", "prediction")
        out.append(weighted_summary(scored).select(
            F.lit(mode).alias("mode"), F.lit(None).cast("int").alias("subject"), "accuracy", "precision", "recall",
            "f1_score", F.col("n").alias("n_test")))
        if group:
            for_subject = scored.groupBy("subject").agg(
                F.count(F.lit(1)).alias("n_test"),
                F.avg(F.col("label").eqNullSafe(F.col("prediction")).cast("double")).alias("accuracy"))
            out.append(for_subject.select(F.lit(mode).alias("mode"), "subject", "accuracy",
                                          F.lit(None).cast("double").alias("precision"),
                                          F.lit(None).cast("double").alias("recall"),
                                          F.lit(None).cast("double").alias("f1_score"), "n_test"))
    res = out[0]
    for o in out[1:]:
        res = res.unionByName(o)
    return res.select("mode", "subject", "n_test", "accuracy", "precision", "recall", "f1_score")


def eating_activity_features(spark: SparkSession, data_dir: str, seed: int = SEED, k: int = N_COMPONENTS) -> DataFrame:
    """Whole activity job: label, balance, 200-sample block features, standardise, project on k components."""
    balanced = balance(stored_labelled_rows(spark, data_dir), seed)
    blocks = materialize(blocks_of(balanced).dropna(subset=feature_names()))
    return pca_scores(blocks, k)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): plain range joins and window numbering.

_CH = ", ".join(CHANNELS)
_INPUTS_SQL = rf"""
rec AS (
  SELECT DISTINCT recording_file, line_no, ts, {_CH},
         CAST(regexp_extract(recording_file, '^sensor/user([0-9]+)/(fork|spoon)/([^/]+)_EMG\.txt$', 1) AS INT) AS subject,
         regexp_extract(recording_file, '^sensor/user([0-9]+)/(fork|spoon)/([^/]+)_EMG\.txt$', 2) AS utensil
  FROM emg_samples WHERE regexp_matches(recording_file, '^sensor/user([0-9]+)/(fork|spoon)/([^/]+)_EMG\.txt$')),
samples AS (
  SELECT subject, utensil, line_no AS sample_idx, ts, {_CH} FROM rec
  WHERE recording_file = (SELECT min(r2.recording_file) FROM rec r2 WHERE r2.subject = rec.subject AND r2.utensil = rec.utensil)),
lab AS (
  SELECT label_file, start_frame, stop_frame,
         CAST(regexp_extract(label_file, '^truth/user([0-9]+)/(fork|spoon)/([^/]+)\.txt$', 1) AS INT) AS subject,
         regexp_extract(label_file, '^truth/user([0-9]+)/(fork|spoon)/([^/]+)\.txt$', 2) AS utensil,
         regexp_extract(label_file, '^truth/user([0-9]+)/(fork|spoon)/([^/]+)\.txt$', 3) AS recording
  FROM gesture_intervals WHERE regexp_matches(label_file, '^truth/user([0-9]+)/(fork|spoon)/([^/]+)\.txt$')),
ivs AS (
  SELECT subject, utensil, CAST(round_even(start_frame * 100 / 30.0, 0) AS BIGINT) AS start_sample,
         CAST(round_even(stop_frame * 100 / 30.0, 0) AS BIGINT) AS stop_sample FROM lab
  WHERE label_file = (SELECT min(l2.label_file) FROM lab l2 WHERE l2.subject = lab.subject AND l2.utensil = lab.utensil)
    AND start_frame IS NOT NULL AND stop_frame IS NOT NULL),
used_s AS (SELECT * FROM samples s WHERE EXISTS (SELECT 1 FROM ivs i WHERE i.subject = s.subject AND i.utensil = s.utensil)),
used_i AS (SELECT * FROM ivs i WHERE EXISTS (SELECT 1 FROM samples s WHERE i.subject = s.subject AND i.utensil = s.utensil)),
labelled AS (
  SELECT s.*, 1 AS label FROM used_s s JOIN used_i i
    ON s.subject = i.subject AND s.utensil = i.utensil AND s.sample_idx BETWEEN i.start_sample AND i.stop_sample
  UNION ALL
  SELECT s.*, 0 AS label FROM used_s s WHERE NOT EXISTS (SELECT 1 FROM used_i i
    WHERE s.subject = i.subject AND s.utensil = i.utensil AND s.sample_idx BETWEEN i.start_sample AND i.stop_sample))
"""

FRAMES_TO_SAMPLES_SQL = r"""
SELECT CAST(regexp_extract(label_file, '^truth/user([0-9]+)/(fork|spoon)/([^/]+)\.txt$', 1) AS INT) AS subject,
       regexp_extract(label_file, '^truth/user([0-9]+)/(fork|spoon)/([^/]+)\.txt$', 2) AS utensil,
       regexp_extract(label_file, '^truth/user([0-9]+)/(fork|spoon)/([^/]+)\.txt$', 3) AS recording,
       start_frame, stop_frame,
       CAST(round_even(start_frame * 100 / 30.0, 0) AS BIGINT) AS start_sample,
       CAST(round_even(stop_frame * 100 / 30.0, 0) AS BIGINT) AS stop_sample
FROM gesture_intervals
WHERE regexp_matches(label_file, '^truth/user([0-9]+)/(fork|spoon)/([^/]+)\.txt$')
  AND start_frame IS NOT NULL AND stop_frame IS NOT NULL"""

LABELLED_SAMPLES_SQL = f"WITH {_INPUTS_SQL} SELECT subject, utensil, sample_idx, ts, {_CH}, CAST(label AS INT) AS label FROM labelled"

UNLABELLED_SAMPLES_SQL = f"WITH {_INPUTS_SQL} SELECT subject, utensil, sample_idx, ts, {_CH} FROM labelled WHERE label = 0"

SUBJECTS_WITH_LABELS_SQL = r"""
WITH s AS (SELECT CAST(regexp_extract(recording_file, '^sensor/user([0-9]+)/(fork|spoon)/([^/]+)_EMG\.txt$', 1) AS INT) AS subject,
                  count(DISTINCT (recording_file, line_no)) AS n_samples
           FROM emg_samples WHERE regexp_matches(recording_file, '^sensor/user([0-9]+)/(fork|spoon)/([^/]+)_EMG\.txt$') GROUP BY 1),
     l AS (SELECT CAST(regexp_extract(label_file, '^truth/user([0-9]+)/(fork|spoon)/([^/]+)\.txt$', 1) AS INT) AS subject,
                  count(*) AS n_intervals
           FROM gesture_intervals WHERE regexp_matches(label_file, '^truth/user([0-9]+)/(fork|spoon)/([^/]+)\.txt$') GROUP BY 1)
SELECT subject, n_samples, n_intervals FROM s JOIN l USING (subject)"""

SAMPLES_SEEN_ONCE_SQL = f"""WITH {_INPUTS_SQL},
allrows AS (SELECT subject, utensil, sample_idx, ts, {_CH} FROM used_s
            UNION ALL SELECT subject, utensil, sample_idx, ts, {_CH} FROM labelled WHERE label = 1)
SELECT subject, utensil, min(sample_idx) AS sample_idx, ts, {_CH} FROM allrows
GROUP BY subject, utensil, ts, {_CH} HAVING count(*) = 1"""

EMG_CLASS_SIZES_SQL = f"""WITH {_INPUTS_SQL}
SELECT subject, CAST(label AS INT) AS label, count(*) AS n FROM labelled GROUP BY subject, label
UNION ALL SELECT NULL, CAST(label AS INT), count(*) FROM labelled GROUP BY label"""

_STATS_SQL = ", ".join(
    [f"CAST(max(emg{i}) AS DOUBLE) AS max_{i}" for i in range(1, 9)]
    + [f"avg(emg{i}) AS mean_{i}" for i in range(1, 9)]
    + [f"stddev_samp(emg{i}) AS std_{i}" for i in range(1, 9)]
    + [f"sqrt(avg(CAST(emg{i} AS DOUBLE) * emg{i})) AS rms_{i}" for i in range(1, 9)]
    + [f"CAST(sum(CAST(emg{i} AS DOUBLE) * emg{i}) - pow(arg_min(emg{i}, rn), 2) AS DOUBLE) AS fft_{i}" for i in range(1, 9)])

EMG_BLOCK_FEATURES_SQL = f"""WITH {_INPUTS_SQL},
numbered AS (SELECT *, row_number() OVER (PARTITION BY subject, utensil, label ORDER BY sample_idx) - 1 AS rn
             FROM labelled WHERE {' AND '.join(f'emg{i} IS NOT NULL' for i in range(1, 9))})
SELECT subject, utensil, CAST(label AS INT) AS label, CAST(rn // 200 AS BIGINT) AS block, {_STATS_SQL},
       CAST(round_even(avg(ts), 0) AS BIGINT) AS timestamp
FROM numbered GROUP BY subject, utensil, label, rn // 200"""

SAMPLE_GLOBAL_INDEX_SQL = f"""WITH {_INPUTS_SQL}
SELECT CAST(row_number() OVER (ORDER BY label DESC, subject, utensil, sample_idx) - 1 AS BIGINT) AS idx,
       subject, utensil, sample_idx, CAST(label AS INT) AS label FROM labelled"""

EMG_RECORDING_CHECKS_SQL = rf"""
WITH d AS (SELECT DISTINCT * FROM emg_samples),
c AS (SELECT recording_file, count(*) AS rows, count(DISTINCT line_no) AS lines, max(line_no) AS mx,
             count(DISTINCT CASE WHEN {' OR '.join(f'emg{i} IS NULL' for i in range(1, 9))} THEN line_no END) AS null_rows
      FROM emg_samples GROUP BY recording_file),
b AS (SELECT recording_file, count(*) FILTER (WHERE ts < prev) AS clock_back FROM (
        SELECT recording_file, ts, lag(ts) OVER (PARTITION BY recording_file ORDER BY line_no) AS prev FROM d)
      GROUP BY recording_file),
lk AS (SELECT DISTINCT regexp_extract(label_file, '^truth/user([0-9]+)/(fork|spoon)/([^/]+)\.txt$', 1) AS u,
                       regexp_extract(label_file, '^truth/user([0-9]+)/(fork|spoon)/([^/]+)\.txt$', 2) AS t,
                       regexp_extract(label_file, '^truth/user([0-9]+)/(fork|spoon)/([^/]+)\.txt$', 3) AS s
       FROM gesture_intervals WHERE regexp_matches(label_file, '^truth/user([0-9]+)/(fork|spoon)/([^/]+)\.txt$'))
SELECT c.recording_file, rows, lines, rows - lines AS repeated, mx + 1 - lines AS missing_lines, null_rows,
       b.clock_back,
       EXISTS (SELECT 1 FROM lk WHERE CAST(lk.u AS INT) = CAST(regexp_extract(c.recording_file, '^sensor/user([0-9]+)/(fork|spoon)/([^/]+)_EMG\.txt$', 1) AS INT)
               AND lk.t = regexp_extract(c.recording_file, '^sensor/user([0-9]+)/(fork|spoon)/([^/]+)_EMG\.txt$', 2)
               AND lk.s = regexp_extract(c.recording_file, '^sensor/user([0-9]+)/(fork|spoon)/([^/]+)_EMG\.txt$', 3)) AS has_labels
FROM c JOIN b USING (recording_file)"""

EMG_RECORDINGS_INGEST_SQL = rf"""
WITH rec AS (
  SELECT DISTINCT recording_file, line_no, ts, {_CH},
         CAST(regexp_extract(recording_file, '^sensor/user([0-9]+)/(fork|spoon)/([^/]+)_EMG\.txt$', 1) AS INT) AS subject,
         regexp_extract(recording_file, '^sensor/user([0-9]+)/(fork|spoon)/([^/]+)_EMG\.txt$', 2) AS utensil,
         regexp_extract(recording_file, '^sensor/user([0-9]+)/(fork|spoon)/([^/]+)_EMG\.txt$', 3) AS recording
  FROM emg_samples WHERE regexp_matches(recording_file, '^sensor/user([0-9]+)/(fork|spoon)/([^/]+)_EMG\.txt$'))
SELECT subject, utensil, recording, line_no AS sample_idx, ts, {_CH} FROM rec
WHERE recording_file = (SELECT min(r2.recording_file) FROM rec r2 WHERE r2.subject = rec.subject AND r2.utensil = rec.utensil)"""

GESTURE_INTERVALS_INGEST_SQL = rf"""
WITH lab AS (
  SELECT label_file, start_frame, stop_frame,
         CAST(regexp_extract(label_file, '^truth/user([0-9]+)/(fork|spoon)/([^/]+)\.txt$', 1) AS INT) AS subject,
         regexp_extract(label_file, '^truth/user([0-9]+)/(fork|spoon)/([^/]+)\.txt$', 2) AS utensil,
         regexp_extract(label_file, '^truth/user([0-9]+)/(fork|spoon)/([^/]+)\.txt$', 3) AS recording
  FROM gesture_intervals WHERE regexp_matches(label_file, '^truth/user([0-9]+)/(fork|spoon)/([^/]+)\.txt$'))
SELECT subject, utensil, recording, start_frame, stop_frame FROM lab
WHERE label_file = (SELECT min(l2.label_file) FROM lab l2 WHERE l2.subject = lab.subject AND l2.utensil = lab.utensil)
  AND start_frame IS NOT NULL AND stop_frame IS NOT NULL"""

EMG_FEATURE_SERIES_SQL = f"""WITH blocks AS ({EMG_BLOCK_FEATURES_SQL}),
indexed AS (SELECT *, CAST(row_number() OVER (PARTITION BY label ORDER BY subject, utensil, block) - 1 AS BIGINT) AS idx
            FROM blocks),
wide AS (SELECT label, idx, {', '.join(feature_names())} FROM indexed)
SELECT feature, label, idx, value
FROM wide UNPIVOT INCLUDE NULLS (value FOR feature IN ({', '.join(feature_names())}))"""
