"""Jobs of the machine-failure model: prepare, train, score, evaluate, explain, cross-validate.

The whole run:

1. Staged readings (full cleaning) become ``(record_id, features, label)``.
2. A seeded stratified split sends 20% of each class to test.
3. The training rows are oversampled (SMOTE, exact 5 nearest minority
   neighbours) and a z-score scaler is fitted on them.
4. 10% of each class of the original training rows is held out for early
   stopping; synthetic rows made from them take no part in the fit.
5. Boosted trees are fitted; the scaler and the model are saved, and the
   reloaded model must reproduce the in-memory scores on the test rows.

What the sets are made of and the model are stored below the shared folder named by
``spark.checkpoint.dir`` once for each state of the readings, and every job
here reads them, so the model is trained once.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.operators import boosting, drift
from plantline.operators import explain as X
from plantline.operators import metrics as K
from plantline.operators import model as M
from plantline.operators import neighbours
from plantline.plans.failure_warehouse import readings_state, staged
from plantline.session import code_mark, fresh_dir, stored_once
from plantline.sources.tables import read_readings
from plantline.streaming.scoring import scorable_features

log = logging.getLogger(__name__)

SEED = 42
TEST_FRACTION = 0.2
VALIDATION_FRACTION = 0.1
NEIGHBOURS = 5
FOLDS = 5
# Rounds are a ceiling: early stopping on the held-out rows ends the fit.
JOB_PARAMS = M.BoostingParams()
# Cross-validation fits the same fixed number of rounds in every fold.
CV_ROUNDS = 60


def _materialise(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


@dataclass
class PreparedSets:
    """The sets of one content of the readings, and the folder of what is stored for them."""

    folder: str
    split: DataFrame
    oversampled: DataFrame
    standardized: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.split.filter(F.col("set") == "train").drop("set")

    @property
    def test(self) -> DataFrame:
        return self.split.filter(F.col("set") == "test").drop("set")


@dataclass
class ModelRun:
    folder: str
    sets: PreparedSets
    model: GBTClassificationModel

    @property
    def test_scaled(self) -> DataFrame:
        return self.sets.standardized.filter(F.col("set") == "test").select("record_id", "features", "label")


def feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """Model inputs of the fully cleaned readings."""
    return M.assemble_features(staged(spark, root))


def split_rows(spark: SparkSession, root: str) -> DataFrame:
    """The model inputs with their set.

    Where each class is cut is stored once for each content of the readings, and
    rows are put on their side when they are read.  Rows are stored only if some
    with the same key are needed on both sides, as their order is then arbitrary.
    """
    rows = feature_rows(spark, root)

    def build(folder: str) -> None:
        M.split_ends(rows, TEST_FRACTION, SEED).write.parquet(f"{folder}/ends")
        ends = spark.read.parquet(f"{folder}/ends")
        divided = ends.filter(F.col("_last") == F.col("_next"))
        stored = rows.limit(0).withColumn("set", F.lit("")) if divided.isEmpty() else M.stratified_split(rows, TEST_FRACTION, SEED, ends=ends)
        stored.write.parquet(f"{folder}/rows")

    folder = stored_once(spark, "model-split", [*readings_state(spark, root), code_mark(M), f"{SEED} {TEST_FRACTION}"], build)
    ends, stored = spark.read.parquet(f"{folder}/ends"), spark.read.parquet(f"{folder}/rows")
    return M.stratified_split(rows, TEST_FRACTION, SEED, ends=ends) if stored.isEmpty() else stored


def prepared_sets(spark: SparkSession, root: str) -> PreparedSets:
    """Split, oversampled and standardised rows of one content of the readings.

    The cuts of the split, the synthetic rows and the scaler are stored once; the sets are put together from them when read.
    """
    split = split_rows(spark, root)
    train = split.filter(F.col("set") == "train").drop("set")

    def oversampled(folder: str) -> DataFrame:
        originals = train.withColumns({"synthetic": F.lit(False), "made_from": F.lit(None).cast("array<long>")})
        return originals.unionByName(spark.read.parquet(f"{folder}/synthetic"))

    def build(folder: str) -> None:
        M.smote(train, NEIGHBOURS, SEED, sources=True).filter("synthetic").write.parquet(f"{folder}/synthetic")
        M.fit_scaler(oversampled(folder)).write().overwrite().save(f"{folder}/scaler")

    identity = [*readings_state(spark, root), code_mark(M, neighbours), f"{SEED} {TEST_FRACTION} {NEIGHBOURS}"]
    folder = stored_once(spark, "model-sets", identity, build)
    rows, scaler = oversampled(folder), SQLTransformer.load(f"{folder}/scaler")
    test_rows = split.filter(F.col("set") == "test").withColumn("made_from", F.lit(None).cast("array<long>"))
    both = rows.drop("synthetic").withColumn("set", F.lit("train")).unionByName(test_rows)
    return PreparedSets(folder, split, rows, M.standardize(scaler, both).select("record_id", "set", "features", "label", "made_from"))


def fitting_rows(sets: PreparedSets) -> DataFrame:
    """Standardised training rows with ``is_validation``, without synthetic rows made from validation rows.

    Each key is compared with the last validation row of its class, so no row is shuffled or joined to others.
    """
    train = sets.standardized.filter(F.col("set") == "train")
    rows = train.select("record_id", "features", "label", *[F.col("made_from")[i].alias(f"source_{i}") for i in (0, 1)])
    ends = M.split_ends(sets.train, VALIDATION_FRACTION, SEED + 1)
    # Rows with the key of a class's last validation row are all held out; without a next row no class is divided within a key.
    ends = rows.sparkSession.createDataFrame([(r["label"], r["_last"], None) for r in ends.collect()], ends.schema)
    for key in ("record_id", "source_0", "source_1"):
        held = (F.col("set") == "test") & F.col(key).isNotNull()
        rows = M.stratified_split(rows, VALIDATION_FRACTION, SEED + 1, key=key, ends=ends).withColumn(f"{key}_held", held).drop("set")
    return rows.filter(~F.col("source_0_held") & ~F.col("source_1_held")).select("features", "label", F.col("record_id_held").alias("is_validation"))


def run_failure_model(spark: SparkSession, root: str, params: M.BoostingParams = JOB_PARAMS) -> ModelRun:
    """The saved model of the readings and settings; trained, saved and checked if there is none yet."""
    sets = prepared_sets(spark, root)

    def build(folder: str) -> None:
        model = M.train_failure_model(_materialise(fitting_rows(sets), f"{folder}/fitting_rows"), params)
        model.write().overwrite().save(f"{folder}/model")
        test = ModelRun(folder, sets, model).test_scaled
        again = M.score(GBTClassificationModel.load(f"{folder}/model"), test).select("record_id", F.col("probability").alias("_p"))
        differing = M.score(model, test).join(again, "record_id").filter(F.col("probability") != F.col("_p")).count()
        if differing:
            raise RuntimeError(f"reloaded model scores {differing} test rows differently")

    folder = stored_once(spark, "failure-model", [sets.folder, code_mark(boosting), repr(params)], build)
    return ModelRun(folder, sets, GBTClassificationModel.load(f"{folder}/model"))


# ---------------------------------------------------------------- jobs


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """The eight model inputs and the label per cleaned reading."""
    return feature_rows(spark, root)


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 80/20 split per class: ``(record_id, label, set)``."""
    return split_rows(spark, root).select("record_id", "label", "set")


def smote(spark: SparkSession, root: str) -> DataFrame:
    """The training rows of the split with synthetic minority rows added until classes are equal."""
    return prepared_sets(spark, root).oversampled.drop("made_from")


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Class counts and shares of all rows, the train and test sets and the oversampled training rows."""
    sets = prepared_sets(spark, root)
    return M.class_balance({"all": sets.split, "train": sets.train, "test": sets.test, "train_oversampled": sets.oversampled})


def standardize(spark: SparkSession, root: str) -> DataFrame:
    """Oversampled training rows and test rows, z-scored with statistics of the former."""
    return prepared_sets(spark, root).standardized.drop("made_from")


def failure_model_training(spark: SparkSession, root: str) -> DataFrame:
    """The whole training run; returns the scored test rows."""
    run = run_failure_model(spark, root)
    return M.score(run.model, run.test_scaled)


def train_failure_model(spark: SparkSession, root: str) -> DataFrame:
    """Train the model; returns one row describing the fitted ensemble and where it was saved."""
    run = run_failure_model(spark, root)
    rows = spark.read.parquet(f"{run.folder}/fitting_rows").groupBy().agg(F.count_if(~F.col("is_validation")), F.count_if("is_validation")).first()
    return spark.createDataFrame(
        [(run.folder + "/model", run.model.getNumTrees, JOB_PARAMS.max_depth, JOB_PARAMS.step_size, *rows)],
        "model_path string, trees int, max_depth int, step_size double, training_rows bigint, validation_rows bigint",
    )


def score(spark: SparkSession, root: str) -> DataFrame:
    """Score every standardised row, training and test, with the saved model."""
    run = run_failure_model(spark, root)
    return M.score(run.model, run.sets.standardized)


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class report of all scored rows."""
    return K.classification_report(score(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Confusion cells of all scored rows."""
    return K.confusion_matrix(score(spark, root))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """ROC area of all scored rows."""
    return K.roc_auc(score(spark, root))


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """ROC points of all scored rows."""
    return K.roc_curve(score(spark, root))


def failure_model_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Metrics of the test rows in long form; the ROC points are written to a folder of their own."""
    scored = failure_model_training(spark, root)
    K.roc_curve(scored).write.parquet(f"{fresh_dir(spark, 'evaluation')}/roc_points")
    return K.evaluation_table(scored)


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Normalised gain importance per feature, largest first."""
    return M.feature_importance(run_failure_model(spark, root).model)


def shapley_values(spark: SparkSession, root: str) -> DataFrame:
    """Per test row and feature, its contribution to the margin, with the features' rank by mean absolute contribution."""
    run = run_failure_model(spark, root)
    per_row = _materialise(X.shapley_contributions(run.model, run.test_scaled, len(M.FEATURES)), f"{fresh_dir(spark, 'shapley')}/rows")
    ranking = X.mean_abs_contributions(per_row, M.FEATURES)
    from pyspark.sql.window import Window

    ranked = ranking.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("mean_abs_contribution"), "feature")).cast("int"))
    return X.contributions_long(per_row, M.FEATURES).join(F.broadcast(ranked.select("feature", "rank")), "feature").select(
        "record_id", "feature", "contribution", "base_value", "rank"
    )


def failure_model_explain(spark: SparkSession, root: str) -> DataFrame:
    """Per feature: normalised gain importance and mean absolute contribution, ranked by the latter."""
    run = run_failure_model(spark, root)
    per_row = _materialise(X.shapley_contributions(run.model, run.test_scaled, len(M.FEATURES)), f"{fresh_dir(spark, 'shapley')}/rows")
    from pyspark.sql.window import Window

    summary = M.feature_importance(run.model).select("feature", "importance").join(
        X.mean_abs_contributions(per_row, M.FEATURES), "feature"
    )
    return summary.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("mean_abs_contribution"), "feature")).cast("int")).orderBy("rank")


def failure_model_cross_validation(spark: SparkSession, root: str) -> DataFrame:
    """Stratified 5-fold ROC AUC on the training rows without oversampling; fold 0 holds mean and population std."""
    folder = fresh_dir(spark, "cross-validation")
    train = prepared_sets(spark, root).train
    folds = _materialise(M.stratified_folds(train, FOLDS, SEED), f"{folder}/folds")
    params = M.BoostingParams(max_iter=CV_ROUNDS)

    def evaluate(fold: int) -> tuple[int, int, float | None]:
        model = M.train_failure_model(folds.filter(F.col("fold") != fold), params, validation=None)
        auc = K.roc_auc(M.score(model, folds.filter(F.col("fold") == fold))).first()
        return fold, int(auc["positives"] + auc["negatives"]), auc["auc"]

    # The folds are independent; side by side they fill the cluster between boosting rounds.
    with ThreadPool(FOLDS) as pool:
        results = pool.map(inheritable_thread_target(spark)(evaluate), range(1, FOLDS + 1))
    aucs = [r[2] for r in results if r[2] is not None]
    mean = sum(aucs) / len(aucs) if aucs else None
    std = (sum((a - mean) ** 2 for a in aucs) / len(aucs)) ** 0.5 if aucs else None
    rows = [(0, sum(r[1] for r in results), mean, std)] + [(f, n, a, None) for f, n, a in results]
    return spark.createDataFrame(rows, "fold int, rows bigint, auc double, auc_std double")


def readings_drift_report(spark: SparkSession, root: str, boundary: int | None = None) -> DataFrame:
    """Shift of each model input between readings up to ``boundary`` (by default the median record) and later ones."""
    return drift.feature_drift(scorable_features(read_readings(spark, root)), M.FEATURES, boundary)


# ---------------------------------------------------------------- reference SQL

INPUTS_BEFORE_AND_AFTER_THE_MEDIAN_SQL = """
WITH valid AS (
    SELECT DISTINCT * FROM machine_readings
    WHERE air_temp_k > 0 AND process_temp_k > 0 AND rotational_speed_rpm > 0 AND torque_nm >= 0 AND tool_wear_min >= 0
      AND quality_type IN ('L', 'M', 'H')
), sides AS (
    SELECT *, record_id <= (SELECT quantile_disc(record_id, 0.5) FROM valid) AS earlier FROM valid
), inputs AS (
    SELECT earlier, unnest([
        {'feature': 'air_temp_k', 'x': air_temp_k},
        {'feature': 'process_temp_k', 'x': process_temp_k},
        {'feature': 'rotational_speed_rpm', 'x': CAST(rotational_speed_rpm AS DOUBLE)},
        {'feature': 'torque_nm', 'x': torque_nm},
        {'feature': 'tool_wear_min', 'x': CAST(tool_wear_min AS DOUBLE)},
        {'feature': 'temp_differential_c', 'x': (process_temp_k - 273.15) - (air_temp_k - 273.15)},
        {'feature': 'power_w', 'x': torque_nm * (2 * pi() * rotational_speed_rpm / 60)},
        {'feature': 'type_encoded', 'x': CASE quality_type WHEN 'L' THEN 0.0 WHEN 'M' THEN 1.0 ELSE 2.0 END}
    ], recursive := true) FROM sides
), counted AS (
    SELECT feature, round(x, 6) AS x, count(*) FILTER (WHERE earlier) AS a, count(*) FILTER (WHERE NOT earlier) AS b FROM inputs GROUP BY ALL
), shares AS (
    SELECT feature, x, a, b, sum(a) OVER up_to / sum(a) OVER whole AS share_a, sum(b) OVER up_to / sum(b) OVER whole AS share_b
    FROM counted WINDOW up_to AS (PARTITION BY feature ORDER BY x), whole AS (PARTITION BY feature)
)
SELECT feature, sum(x * a) / sum(a) AS earlier_mean, sum(x * b) / sum(b) AS later_mean, max(abs(share_a - share_b)) AS distance
FROM shares GROUP BY feature
"""
