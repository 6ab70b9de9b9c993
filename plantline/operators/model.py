"""Failure-prediction model: features, stratified splits, oversampling, scaling and boosted trees.

Every step is a DataFrame transform or an MLlib fit:

* ``assemble_features`` - the eight model inputs as one ``array<double>``.
* ``class_ranks`` / ``stratified_split`` / ``stratified_folds`` - a seeded
  hash order numbered per class by a distributed numbering, so the split is
  exact per class, independent of partitioning, and never needs a window
  that holds a whole class in one task.
* ``smote`` - minority oversampling toward exact nearest minority
  neighbours (``operators.neighbours``), drawn by seeded hashes.
* ``fit_scaler`` - z-scores with population deviations, kept as an MLlib
  ``SQLTransformer`` so that it saves and loads with the model.
* ``train_failure_model`` / ``score`` - boosted trees (``operators.boosting``)
  with early stopping on flagged validation rows; probabilities read from the probability vector.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plantline.functions.hashing import seeded_choice, seeded_hash, seeded_uniform
from plantline.operators.boosting import BoostingParams, boosted_trees
from plantline.operators.neighbours import nearest_neighbours
from plantline.operators.warehouse import surrogate_keys

# The eight model inputs, in feature-vector order.
FEATURES = [
    "air_temp_k",
    "process_temp_k",
    "rotational_speed_rpm",
    "torque_nm",
    "tool_wear_min",
    "temp_differential_c",
    "power_w",
    "type_encoded",
]


def assemble_features(staging: DataFrame, label: str = "machine_failure", key: str = "record_id") -> DataFrame:
    """``(record_id, features, label)``; rows with any missing input are left out."""
    complete = staging.dropna(subset=FEATURES)
    return complete.select(
        F.col(key).cast("long").alias("record_id"),
        F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features"),
        F.col(label).cast("int").alias("label"),
    )


def class_ranks(df: DataFrame, seed: int, label: str = "label", key: str = "record_id") -> DataFrame:
    """Add ``_r`` (1..n within the row's class, in a seeded hash order) and ``_n`` (class size).

    The order is a hash of the seed and the key, so it does not depend on
    partitioning.  Rows are numbered by a range-partitioned global numbering;
    each class's offset comes from a table with one row per class.
    """
    hashed = df.withColumn("_h", seeded_hash(seed, key))
    numbered = surrogate_keys(hashed, [label, "_h", key], "_g")
    sizes = numbered.groupBy(label).agg(F.count(F.lit(1)).alias("_n"), F.min("_g").alias("_first"))
    return numbered.join(F.broadcast(sizes), label).select(
        *df.columns, (F.col("_g") - F.col("_first") + 1).alias("_r"), "_n"
    )


def _place(seed: int, key: str) -> Column:
    return F.struct(seeded_hash(seed, key).alias("h"), F.col(key).alias("k"))


def _in_test(test_fraction: float) -> Column:
    return F.col("_r") <= F.round(F.col("_n").cast("double") * F.lit(float(test_fraction)))


def split_ends(df: DataFrame, test_fraction: float = 0.2, seed: int = 42, label: str = "label", key: str = "record_id") -> DataFrame:
    """Per class, the places of its ``_last`` test row and of the ``_next`` row after it; only labels and keys are put in order."""
    in_test, place = _in_test(test_fraction), _place(seed, key)
    ranked = class_ranks(df.select(label, key), seed, label, key)
    return ranked.groupBy(label).agg(F.max(F.when(in_test, place)).alias("_last"), F.min(F.when(~in_test, place)).alias("_next"))


def stratified_split(
    df: DataFrame, test_fraction: float = 0.2, seed: int = 42, label: str = "label", key: str = "record_id", ends: DataFrame | None = None
) -> DataFrame:
    """Add ``set``: round(test_fraction * n) rows of each class are 'test', the rest 'train'.

    Whole rows are compared with the last test row of their class and stay where
    they are, unless rows with that key are needed on both sides.  ``ends`` are
    those of :func:`split_ends` for the same rows and settings, if kept from before.
    """
    ends = split_ends(df, test_fraction, seed, label, key) if ends is None else ends
    if ends.filter(F.col("_last") == F.col("_next")).isEmpty():
        rows, in_test = df.join(F.broadcast(ends), label), F.coalesce(_place(seed, key) <= F.col("_last"), F.lit(False))
    else:
        rows, in_test = class_ranks(df, seed, label, key), _in_test(test_fraction)
    return rows.select(*df.columns, F.when(in_test, F.lit("test")).otherwise(F.lit("train")).alias("set"))


def stratified_folds(df: DataFrame, folds: int = 5, seed: int = 42, label: str = "label", key: str = "record_id") -> DataFrame:
    """Add ``fold`` 1..folds: each class dealt round-robin in a seeded order, so folds differ by at most one row per class."""
    ranked = class_ranks(df, seed, label, key)
    return ranked.withColumn("fold", (F.pmod(F.col("_r") - 1, F.lit(folds)) + 1).cast("int")).drop("_r", "_n")


def class_balance(sets: dict[str, DataFrame], label: str = "label") -> DataFrame:
    """Rows and share per (stage, label) for named labelled sets; absent labels count 0."""
    frames = []
    for stage, frame in sets.items():
        counts = frame.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
        grid = frame.sparkSession.createDataFrame([(stage, 0), (stage, 1)], "stage string, label int")
        frames.append(grid.join(counts.withColumnRenamed(label, "label"), "label", "left"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    out = out.withColumn("rows", F.coalesce(F.col("rows"), F.lit(0)).cast("long"))
    total = F.sum("rows").over(Window.partitionBy("stage"))
    from plantline.functions.rounding import ratio_of_counts

    return out.select("stage", F.col("label").cast("int"), "rows", ratio_of_counts(F.col("rows"), total, 4).alias("share"))


def smote(train: DataFrame, k: int = 5, seed: int = 42, label: str = "label", key: str = "record_id", features: str = "features", sources: bool = False) -> DataFrame:
    """Oversample the minority class with interpolated rows until both classes are equal.

    Each new row is ``x + u * (y - x)`` for a minority row ``x``, one of its
    ``k`` exact nearest minority neighbours ``y`` (unscaled Euclidean
    distance) and ``u`` in [0, 1), all drawn from seeded hashes.  The
    shortfall is spread evenly: every minority row seeds ``shortfall div m``
    new rows and the first ``shortfall mod m`` rows in a seeded order one more.
    Original rows are kept with ``synthetic`` false; new rows have a NULL key.
    With ``sources`` the keys of ``x`` and ``y`` are added as ``made_from``.
    """
    originals = train.select(F.col(key), F.col(features), F.col(label).cast("int").alias(label), F.lit(False).alias("synthetic"))
    made_from = [F.lit(None).cast("array<long>").alias("made_from")] if sources else []
    originals = originals.select("*", *made_from)
    counts = {r[0]: r[1] for r in train.groupBy(label).count().collect()}
    if len(counts) < 2:
        return originals
    minority_label = min(counts, key=lambda c: (counts[c], c))
    majority_count = max(counts.values())
    m = counts[minority_label]
    shortfall = majority_count - m
    if shortfall <= 0 or m < 2:
        return originals
    minority = train.filter(F.col(label) == F.lit(minority_label)).select(key, features)
    neighbours = nearest_neighbours(minority, k, key, features)
    n_nb = min(k, m - 1)
    base, extra = divmod(shortfall, m)
    order = surrogate_keys(minority.withColumn("_h", seeded_hash(seed, key)), ["_h", key], "_xr")
    partners = (
        neighbours.select(F.col("id").alias(key), "nb_rank", "nb_id")
        .join(minority.select(F.col(key).alias("nb_id"), F.col(features).alias("_y")), "nb_id")
        .groupBy(key)
        .agg(F.collect_list(F.struct("nb_rank", "nb_id", "_y")).alias("_partners"))
    )
    # Minority rows meet their neighbours before they are multiplied, so no new row is shuffled.
    draws = (
        order.withColumn("_g", F.lit(base) + F.when(F.col("_xr") <= F.lit(extra), 1).otherwise(0))
        .filter(F.col("_g") > 0)
        .join(partners, key)
        .select(key, features, "_partners", F.explode(F.sequence(F.lit(1), F.col("_g"))).alias("_j"))
        .withColumn("_rank", (seeded_choice(seed, n_nb, key, "_j") + 1).cast("int"))
        .withColumn("_u", seeded_uniform(seed + 1, key, "_j"))
        .select(key, features, "_u", F.inline(F.filter("_partners", lambda p: p["nb_rank"] == F.col("_rank"))))
    )
    made = draws.select(
        F.lit(None).cast("long").alias(key),
        F.zip_with(F.col(features), F.col("_y"), lambda a, b: a + F.col("_u") * (b - a)).alias(features),
        F.lit(minority_label).cast("int").alias(label),
        F.lit(True).alias("synthetic"),
        *([F.array(key, "nb_id").alias("made_from")] if sources else []),
    )
    return originals.unionByName(made)


def fit_scaler(train: DataFrame, features: str = "features", output: str = "scaled") -> SQLTransformer:
    """Z-score transformer fitted on ``train``: population mean and std per feature; a zero std divides by 1."""
    width = len(FEATURES)
    row = train.agg(
        *[F.avg(F.col(features)[i]).alias(f"m{i}") for i in range(width)],
        *[F.stddev_pop(F.col(features)[i]).alias(f"s{i}") for i in range(width)],
    ).first()
    terms = []
    for i in range(width):
        mean = float(row[f"m{i}"] or 0.0)
        std = float(row[f"s{i}"] or 0.0) or 1.0
        terms.append(f"({features}[{i}] - ({mean!r})) / ({std!r})")
    return SQLTransformer(statement=f"SELECT *, array({', '.join(terms)}) AS {output} FROM __THIS__")


def standardize(scaler: SQLTransformer, df: DataFrame, features: str = "features") -> DataFrame:
    """Replace ``features`` by its z-scores under ``scaler``."""
    return scaler.transform(df).drop(features).withColumnRenamed("scaled", features)


def train_failure_model(rows: DataFrame, params: BoostingParams = BoostingParams(), validation: str | None = "is_validation") -> GBTClassificationModel:
    """Fit boosted trees with log loss; early stopping watches the rows flagged in ``validation``."""
    model = boosted_trees(rows, params, validation)
    return model.setFeaturesCol("vec")


def score(model: GBTClassificationModel, rows: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``(record_id, label, probability, prediction)``: probability of class 1 and ``probability >= threshold``."""
    vec = rows.withColumn("vec", array_to_vector("features"))
    scored = model.transform(vec)
    p = vector_to_array("probability")[1]
    return scored.select(
        "record_id",
        F.col("label").cast("int").alias("label"),
        p.alias("probability"),
        (p >= F.lit(float(threshold))).cast("int").alias("prediction"),
    )


def margins(model: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    """Rows with ``margin``, the model's raw score for class 1 (sum of weighted tree outputs)."""
    scored = model.transform(rows.withColumn("vec", array_to_vector("features")))
    return scored.withColumn("margin", vector_to_array("rawPrediction")[1]).drop("vec", "rawPrediction", "probability", "prediction")


def feature_importance(model: GBTClassificationModel) -> DataFrame:
    """``(feature, importance, rank)``: MLlib's normalised gain importance, largest first."""
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    values = model.featureImportances.toArray().tolist()
    rows = [(name, float(v)) for name, v in zip(FEATURES, values)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    return df.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("importance"), "feature")).cast("int"))
