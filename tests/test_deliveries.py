"""Incremental loads: stored rows and keys stay, and a repeated delivery adds nothing."""

from __future__ import annotations

from plantline.plans.deliveries import FACT, load_delivery
from plantline.sources.tables import RAW_READINGS_SCHEMA, read_stored_table


def reading(rid, product, quality, rpm=1500, wear=10, twf=0):
    return (rid, product, quality, 300.0, 310.0, rpm, 40.0, wear, twf, twf, 0, 0, 0, 0)


def test_deliveries_add_to_the_warehouse(spark, tmp_path):
    def deliver(*rows):
        return load_delivery(spark, spark.createDataFrame(rows, RAW_READINGS_SCHEMA), "plant_loads", str(tmp_path))

    def table(name, *columns):
        return sorted(tuple(r) for r in read_stored_table(spark, "plant_loads", name, columns or None).collect())

    first = [reading(4, "M2", "M", wear=150), reading(2, "é1", "L"), reading(2, "é1", "L"), reading(6, "X1", "X"), reading(8, "L3", "L", rpm=0)]
    report = deliver(*first)
    assert (report["load_no"], report["new_readings"], report["loaded"], report["dropped"]) == (1, 3, 2, 1)
    assert table("dim_product", "product_sk", "product_id") == [(1, "M2"), (2, "é1")]
    columns = ["operation_sk", "source_record_id", "load_no", "product_fk", "failure_type_fk", "condition_fk"]
    stored = table(FACT, *columns)
    assert stored == [(1, 2, 1, 2, 1, 1), (2, 4, 1, 1, 1, 2)]
    everything = table(FACT)

    # The export has grown: old rows, a new reading between them, and a product that sorts before the stored ones.
    second = [*first, reading(3, "A9", "H", twf=1), reading(1, "M2", "M", wear=300), reading(9, "M2", "L")]
    report = deliver(*second)
    assert (report["load_no"], report["new_readings"], report["loaded"], report["dropped"]) == (2, 4, 3, 1)
    assert table("dim_product", "product_sk", "product_id", "quality_type") == [(1, "M2", "M"), (2, "é1", "L"), (3, "A9", "H"), (4, "M2", "L")]
    assert table(FACT, *columns) == [*stored, (3, 1, 2, 1, 1, 4), (4, 3, 2, 3, 2, 1), (5, 9, 2, 4, 1, 1)]
    assert set(everything) <= set(table(FACT))

    before = table(FACT)
    assert deliver(*second)["loaded"] == 0 and deliver()["loaded"] == 0
    assert table(FACT) == before and [r[0] for r in table("deliveries", "load_no")] == [1, 2, 3, 4]
