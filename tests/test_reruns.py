"""Writing jobs run twice in one session, and inputs that used to give wrong results."""

from __future__ import annotations

import os

import pytest

from helixline.operators.keyed import is_json_object
from helixline.plans import cells, keyed, logs, reports
from helixline.sinks.versioned import read_batches


@pytest.fixture()
def tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("job, moving", [
    (keyed.score_union_store, []), (logs.report_log_backfill, ["date"]), (cells.before_after_bulk_load, ["version"]), (cells.incremental_report_load, []),
])
def test_a_second_run_gives_the_same_and_leaves_the_first_readable(spark, tables, job, moving):
    first = job(spark, tables).drop(*moving)
    second = job(spark, tables).drop(*moving)
    assert sorted(map(str, second.collect())) == sorted(map(str, first.collect()))


@pytest.mark.parametrize("text, valid", [
    ('{"id":"1"}', True), (' {"id":"1"} ', True), ("{}", True), ('{"id":"1"} trailing', False), ('{"id":"1"}{"id":"2"}', False),
    ('{"id":"1"},{"id":"2"}', False), ("{'id':'1'}", False), ("[1]", False), ("1", False), ("", False), (None, False),
])
def test_only_one_strict_json_object_is_valid(spark, text, valid):
    df = spark.createDataFrame([(text,)], "value string")
    assert df.select(is_json_object("value")).first()[0] is valid


def test_estimates_count_an_empty_barcode(spark, tmp_path):
    item = {"_id": "i", "name": "n", "result": "r"}
    rows = [{"_id": str(k), "barCode": b, "resultDetail": {"drugResult": {"drugResultDetails": [item]}}} for k, b in enumerate(["", "a", "b", None])]
    schema = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "reports.parquet")).schema
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/reports.parquet")
    assert [r.barcodes for r in reports.approx_item_barcodes(spark, str(tmp_path)).collect()] == [3]


def test_turnaround_does_not_depend_on_the_session_time_zone(spark, tables):
    expected = sorted(map(str, logs.kit_turnaround(spark, tables).collect()))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        assert sorted(map(str, logs.kit_turnaround(spark, tables).collect())) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_only_an_absent_table_reads_as_empty(spark, tmp_path):
    assert read_batches(spark, f"{tmp_path}/none", "a int").count() == 0
    with pytest.raises(Exception):
        read_batches(spark, "nosuchscheme://x/y", "a int").count()
