"""CSV deliveries of readings: columns by header, values verbatim, all or nothing."""

from __future__ import annotations

import pytest

from plantline.sources.tables import READING_HEADER_NAMES, import_readings_csv, read_csv

HEADERS = list(READING_HEADER_NAMES)
ROW = ["7", ' L "7", ', "L", "300.5", "", "1500", "40", "10", "0", "0", "0", "0", "0", "0"]
VALUES = (7, ' L "7", ', "L", 300.5, None, 1500, 40.0, 10, 0, 0, 0, 0, 0, 0)


def deliver(path, headers, *rows):
    lines = [",".join('"' + v.replace('"', '""') + '"' if " " in v else v for v in row) for row in [headers, *rows]]
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(path)


def test_columns_are_matched_by_header(spark, tmp_path):
    first = deliver(tmp_path / "a.csv", HEADERS, ROW, ROW)
    turned = [["note", *[h.lower() for h in reversed(HEADERS)]], ["x", *reversed(["8", '""', *ROW[2:]])]]
    second = deliver(tmp_path / "b.csv", *turned)
    rows = import_readings_csv(spark, [first, second], str(tmp_path / "stored")).collect()
    assert sorted(map(tuple, rows)) == [VALUES, VALUES, (8, "", *VALUES[2:])]
    assert read_csv(spark, first).dtypes[3] == ("Air temperature [K]", "double")


def test_a_bad_delivery_stores_nothing(spark, tmp_path):
    good = deliver(tmp_path / "good.csv", HEADERS, ROW)
    short = deliver(tmp_path / "short.csv", HEADERS[:-1], ROW[:-1])
    with pytest.raises(ValueError, match="failure_rnf"):
        import_readings_csv(spark, [good, short], str(tmp_path / "one"))
    wrong = deliver(tmp_path / "wrong.csv", HEADERS, [*ROW[:5], "fast", *ROW[6:]])
    with pytest.raises(Exception, match="rotational_speed_rpm can't hold the value fast"):
        import_readings_csv(spark, [good, wrong], str(tmp_path / "two"))
    assert not (tmp_path / "one").exists() and not list((tmp_path / "two").glob("part-*"))
