"""Constraint checks for staging and the star schema.

Parquet tables do not enforce keys, lengths or references, so they are
checked as queries.  Each table is read once: all row-level rules of a table
are ``count_if`` terms of one aggregate, a uniqueness rule is one grouped
count, and a reference rule is one ``left_anti`` join against the (distinct)
dimension keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.functions.readings import QUALITY_GRADES

def _row_rules(df: DataFrame, table: str, rules: dict[str, F.Column]) -> DataFrame:
    """One row per rule with the count of rows for which the rule's test is true."""
    one = df.agg(*[F.count_if(F.coalesce(test, F.lit(False))).alias(f"r{i}") for i, test in enumerate(rules.values())])
    structs = [
        F.struct(F.lit(table).alias("table"), F.lit(name).alias("rule"), F.col(f"r{i}").cast("long").alias("violations"))
        for i, name in enumerate(rules)
    ]
    return one.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def _unique(df: DataFrame, table: str, cols: list[str], rule: str) -> DataFrame:
    """Rows whose key appears more than once (a key seen k > 1 times counts k rows)."""
    per_key = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_k"))
    return per_key.agg(
        F.lit(table).alias("table"),
        F.lit(rule).alias("rule"),
        F.coalesce(F.sum(F.when(F.col("_k") > 1, F.col("_k"))), F.lit(0)).cast("long").alias("violations"),
    )


def _references(child: DataFrame, fk: str, parent: DataFrame, pk: str, table: str) -> DataFrame:
    """Child rows whose non-NULL foreign key has no parent row; they are counted per key before the join."""
    keys = parent.select(F.col(pk).alias(fk)).distinct()
    used = child.filter(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("_k"))
    violations = F.coalesce(F.sum("_k"), F.lit(0)).cast("long").alias("violations")
    return used.join(keys, fk, "left_anti").agg(F.lit(table).alias("table"), F.lit(f"foreign_key:{fk}").alias("rule"), violations)


def _not_null_rules(df: DataFrame, skip: tuple[str, ...] = ()) -> dict[str, F.Column]:
    return {f"not_null:{c}": F.col(c).isNull() for c in df.columns if c not in skip}


def check_staging(staging: DataFrame, table: str = "staging.machine_data") -> list[DataFrame]:
    """Key, length, grade and code rules of the staging table."""
    rules = {
        "length:product_id<=20": F.length("product_id") > 20,
        "domain:quality_type in L,M,H": ~F.coalesce(F.col("quality_type").isin(*QUALITY_GRADES), F.lit(False)),
        "not_null:type_encoded": F.col("type_encoded").isNull(),
        "length:failure_type<=50": F.length("failure_type") > 50,
    }
    return [_unique(staging, table, ["record_id"], "unique:record_id"), _row_rules(staging, table, rules)]


def check_star(fact: DataFrame, products: DataFrame, failure_types: DataFrame, conditions: DataFrame, calendar: DataFrame) -> list[DataFrame]:
    """Not-null, uniqueness and reference rules of the five star tables."""
    checks: list[DataFrame] = []
    tables = {
        "dw.dim_date": (calendar, ["full_date"]),
        "dw.dim_product": (products, []),
        "dw.dim_failure_type": (failure_types, ["failure_code"]),
        "dw.dim_machine_condition": (conditions, ["condition_code"]),
        "dw.fact_machine_operations": (fact, []),
    }
    for name, (df, unique_cols) in tables.items():
        rules = _not_null_rules(df, skip=("description",))
        checks.append(_row_rules(df, name, rules))
        for col in unique_cols:
            checks.append(_unique(df, name, [col], f"unique:{col}"))
    fact_name = "dw.fact_machine_operations"
    checks.append(_references(fact, "product_fk", products, "product_sk", fact_name))
    checks.append(_references(fact, "failure_type_fk", failure_types, "failure_type_sk", fact_name))
    checks.append(_references(fact, "condition_fk", conditions, "condition_sk", fact_name))
    checks.append(_references(fact, "date_fk", calendar, "date_sk", fact_name))
    return checks


def check_constraints(staging: DataFrame, fact: DataFrame, products: DataFrame, failure_types: DataFrame, conditions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Violations per (table, rule), zero counts included."""
    parts = check_staging(staging) + check_star(fact, products, failure_types, conditions, calendar)
    return reduce(DataFrame.unionByName, parts)
