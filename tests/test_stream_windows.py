import datetime as dt
import os

import pytest

from tabreg.operators.linear import fit_linear
from tabreg.operators.preprocess import FeaturePreprocessor
from tabreg.plans.bundle import Bundle, save_bundle
from tabreg.sources.tables import stream_location

SCHEMA = "request_id long, id long, x double, c string, sent_at timestamp, received_at timestamp"
START = dt.datetime(2026, 9, 1)


@pytest.fixture(scope="module")
def bundle(spark, tmp_path_factory):
    train = spark.createDataFrame([(1.0, "a", 2.0), (2.0, "b", 5.0), (3.0, "a", 6.0), (4.0, "b", 9.0)], "x double, c string, y double")
    state = FeaturePreprocessor(["x"], ["c"]).fit(train)
    path = str(tmp_path_factory.mktemp("bundle") / "b")
    save_bundle(spark, Bundle(state, fit_linear(state, train, "y"), {}), path)
    return path


def _requests():
    """Requests over five days; some are late, one is late by exactly the allowed time."""
    rows = []
    for i in range(60):
        sent = START + dt.timedelta(hours=2 * i)
        delay = dt.timedelta(hours=40) if i % 11 == 5 else dt.timedelta(hours=24) if i == 7 else dt.timedelta(seconds=5)
        rows.append((i, None if i % 13 == 0 else i % 3, float(i % 5), "ab"[i % 2], sent, sent + delay))
    rows.append((9, 0, 4.0, "b", START + dt.timedelta(hours=18), START + dt.timedelta(hours=19)))
    return sorted(rows, key=lambda r: r[5])


def _plain(requests):
    """Windows by id and day over the first delivery of each request."""
    first = {}
    for r in requests:
        first.setdefault(r[0], r)
    out = {}
    for request, student, _, _, sent, received in first.values():
        row = out.setdefault((student, sent.date()), [0, 0])
        row[received - sent > dt.timedelta(hours=24)] += 1
    return {k: tuple(v) for k, v in out.items()}


def test_a_table_of_one_file_and_a_folder_can_both_be_streamed(spark, tmp_path):
    rows = spark.createDataFrame([(1,), (2,)], "a long")
    rows.write.parquet(str(tmp_path / "many.parquet"))
    part = next(f for f in os.listdir(tmp_path / "many.parquet") if f.endswith(".parquet"))
    os.link(tmp_path / "many.parquet" / part, tmp_path / "one.parquet")
    assert stream_location(spark, str(tmp_path), "many") == (f"{tmp_path}/many.parquet", None)
    source, pattern = stream_location(spark, f"{tmp_path}/", "one")
    assert (source, pattern) == (str(tmp_path), "one.parquet")
    stream = spark.readStream.schema("a long").option("pathGlobFilter", pattern).parquet(source)
    query = stream.writeStream.format("memory").queryName("one_file").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("one_file").count() == spark.read.parquet(str(tmp_path / "one.parquet")).count()
