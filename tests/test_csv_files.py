import csv
import io
import logging

import pytest

from tabreg.sources.csv_files import load_csv, read_records

TYPES = {"id": "bigint", "text": "string", "x": "double"}

# Made-up rows for the test: line ends, blank lines, quotes and commas inside fields.
TEXTS = ["plain", "a,b", 'say "hi"', "two\nlines", "\n\nblank\n\n", '"', '""', "cr\r\nlf", "ends\n", ",", '\n"\n"\n', " spaced ", "é ü", "x" * 500, "y\n" * 300]


def _written(path, rows, header=("x", "id", "text"), end="\n"):
    out = io.StringIO(newline="")
    csv.writer(out, lineterminator=end).writerows([header, *rows])
    path.write_bytes(out.getvalue().encode())
    return str(path)


@pytest.fixture
def block_size(spark):
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    yield lambda size: spark.conf.set(key, size)
    spark.conf.set(key, before)


@pytest.mark.parametrize("size", ["64b", "1000b", "128m"])
@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_equals_a_plain_reader_for_any_division(spark, tmp_path, block_size, size, end):
    rows = [(i / 4, i, TEXTS[i % len(TEXTS)]) for i in range(45)]
    path = _written(tmp_path / "rows.csv", rows, end=end)
    block_size(size)
    got = sorted(load_csv(spark, path, TYPES).collect())
    assert [tuple(r)[1:] for r in got] == [(i, t, x) for x, i, t in rows]
    line, wanted = 2, []
    for row in rows:
        wanted.append(line)
        line += row[2].count("\n") + 1
    assert [r["line_number"] for r in got] == wanted


def test_missing_values_blank_lines_and_long_records(spark, tmp_path, caplog):
    # Deliberately malformed for the test: line 6 has a field too many, and the last quote is never closed.
    path = tmp_path / "odd.csv"
    path.write_text('﻿id,text,x,empty\n\n1,NA,"",\n2,short\n\n3,a,b,c,d\n4,"open,1\n5,e,2,\n')
    with caplog.at_level(logging.INFO):
        got = sorted(load_csv(spark, str(path), TYPES | {"empty": "string"}).collect())
    assert [tuple(r) for r in got] == [(3, 1, None, None, None), (4, 2, "short", None, None)]
    assert "'empty' has no present value" in caplog.text and "set aside 2 record(s)" in caplog.text


def test_absent_columns_are_named(spark, tmp_path):
    path = _written(tmp_path / "few.csv", [(1, 2)], ("id", "other"))
    with pytest.raises(ValueError, match=r"\['text', 'x'\]"):
        load_csv(spark, path, TYPES)
    (tmp_path / "none.csv").write_text("")
    with pytest.raises(ValueError, match="missing"):
        load_csv(spark, str(tmp_path / "none.csv"), TYPES)


def test_header_alone(spark, tmp_path):
    path = _written(tmp_path / "head.csv", [])
    assert load_csv(spark, path, TYPES).collect() == []
    assert [tuple(r) for r in read_records(spark, path).collect()] == [(1, "x,id,text")]
