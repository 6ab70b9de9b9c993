"""How far the inputs of a model have moved between an earlier and a later stretch of production."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.operators.stats import running_totals
from plantline.operators.warehouse import surrogate_keys
from plantline.session import shared_dir

#: Decimals to which values are rounded before they are compared.
DIGITS = 6


def middle_record(rows: DataFrame, key: str = "record_id") -> int | None:
    """The median ``key``, the lower middle one of an even number; None without rows."""
    numbered = surrogate_keys(rows.select(key), [key], "_n")
    found = numbered.where(F.col("_n") == F.lit((rows.count() + 1) // 2)).first()
    return None if found is None else found[key]


def feature_drift(rows: DataFrame, names: list[str], boundary: int | None = None) -> DataFrame:
    """Per feature: its mean up to and after the boundary, and the distance of the two distributions.

    ``rows`` has a unique ``record_id``, which stands for the order of production,
    and ``features``, one value per name.  Rows up to ``boundary`` (by default
    the median id) are the earlier ones.  ``distance`` is the largest difference
    between the shares of earlier and of later rows with at most some value (the
    two-sample Kolmogorov-Smirnov statistic), from 0 for equal distributions to 1.
    Without rows on one side, its mean and the distance are NULL.

    Values are counted before they are ordered, so a value that many rows share
    is one row.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    rows = rows.select("record_id", "features").checkpoint()
    boundary = middle_record(rows) if boundary is None else boundary
    earlier = F.coalesce(F.col("record_id") <= F.lit(boundary).cast("long"), F.lit(False))
    before, total = rows.agg(F.count_if(earlier), F.count("*")).first()
    after = total - before

    values = rows.select(earlier.alias("earlier"), F.posexplode("features").alias("feature", "value"))
    counts = values.groupBy("feature", F.round("value", DIGITS).alias("value")).agg(
        F.count_if("earlier").alias("earlier"), F.count_if(~F.col("earlier")).alias("later")
    )
    # Every row has a value of every feature, so the features before this one add all rows each.
    placed = running_totals(counts, [F.col("feature"), F.col("value")], ["earlier", "later"])
    shares = [F.try_divide(F.col(f"cum_{side}") - F.col("feature") * n, F.lit(n)) for side, n in (("earlier", before), ("later", after))]
    means = [F.try_divide(F.sum(F.col("value") * F.col(side)), F.lit(n)).alias(f"{side}_mean") for side, n in (("earlier", before), ("later", after))]
    found = placed.groupBy("feature").agg(*means, F.max(F.abs(shares[0] - shares[1])).alias("distance"))
    inputs = spark.createDataFrame(list(enumerate(names)), "position int, name string")
    return F.broadcast(inputs).join(found, F.col("position") == F.col("feature"), "left").select(
        F.col("name").alias("feature"), "earlier_mean", "later_mean", "distance"
    )
