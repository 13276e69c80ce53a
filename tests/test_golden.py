"""Small hand-worked cases: reports as JSON documents, the cell table, before/after lines,
log lines, person lines, words and a partitioned table. All rows are made up for the tests."""

import datetime as dt
from pathlib import Path
import json

import pytest
from pyspark.sql import functions as F

from helixline.operators import cells as C
from helixline.operators import distribution as dist
from helixline.operators import logs as L
from helixline.operators.items import distribution_items, flatten_items
from helixline.plans.cells import load_reports, loaded_cells
from helixline.sinks.partitions import overwrite_partitions
from helixline.sources.delimited import read_delimited
from helixline.sources.tables import read_reports
from helixline.streaming import jobs as J
from helixline.streaming.sources import decoded_events, event_stream

# Three invented reports: numbers where strings are expected, a blank result, a fitness
# category without result whose detail has one, two items sharing a name.
REPORTS = [
    {"_id": "r1", "barCode": "B1", "productId": "P1", "creationTime": "2024-01-01T00:00:00Z", "resultDetail": {
        "diseaseResult": {
            "highDiseaseResultDetails": [{"_id": "d1", "name": "Gout", "multiple": 1.5, "lrNum": 2, "mutationAdvice": "carrier",
                                          "resultAdvice": "high", "myGnePoint": [{"point": "rs2", "genotype": "AG"}, {"point": "rs10", "genotype": "CC"}]}],
            "lowDiseaseResultDetails": [{"_id": "d2", "name": "Asthma"}]},
        "drugResult": {"drugResultDetails": [{"_id": "m1", "name": "Aspirin", "result": "normal", "changeBriefResult": "ok"}]},
        "traitResult": {"traitResultDetails": [{"_id": "t1", "name": "Earwax", "result": " ", "myGnePoint": [{"point": "rs7", "genotype": "TT"}]}]},
        "fitnessResult": {"fitnessCategoryResults": [{"_id": "f1", "name": "Power", "fitnessResultDetails": [{"_id": "f2", "name": "Sprint", "result": "strong"}]}]}}},
    {"_id": "r2", "barCode": "B2", "productId": "P1", "creationTime": "2024-01-02T00:00:00Z", "resultDetail": {
        "diseaseResult": {"avgDiseaseResultDetails": [{"_id": "d1", "name": "Gout", "resultAdvice": "average"}]},
        "drugResult": {"drugResultDetails": [{"_id": "m1", "name": "Aspirin", "result": "normal"}]},
        "inheritedResult": {"inheritedResultDetails": [{"_id": "i1", "name": "Iron", "result": "negative"}]},
        "nutritionResult": {"nutritionResultDetails": [{"_id": "n1", "name": "Iron", "result": "low"}]}}},
    {"_id": "r3", "barCode": "B3", "productId": "P2", "creationTime": "2024-01-03T00:00:00Z", "resultDetail": {
        "drugResult": {"drugResultDetails": [{"_id": "m1", "name": "Aspirin", "result": "caution"}]},
        "fitnessResult": {"fitnessCategoryResults": [{"_id": "f1", "name": "Power", "result": "high"}]}}},
]


def _reports(spark, tmp_path, docs=REPORTS, name="reports.json"):
    path = tmp_path / name
    path.write_text("\n".join(json.dumps(d, ensure_ascii=False) for d in docs))
    return read_reports(spark, str(path), "json")


def test_distribution_of_three_reports(spark, tmp_path):
    reports = _reports(spark, tmp_path)
    assert flatten_items(reports).count() == 12
    rows = dist.result_distribution(distribution_items(reports)).collect()
    got = sorted((r["item_id"], r["name"], r["result"], r["count"], r["total"], round(r["ratio"], 2)) for r in rows)
    assert got == [
        ("d1", "Gout", ",average", 1, 2, 50.0),
        ("d1", "Gout", "carrier,high", 1, 2, 50.0),
        ("f1", "Power", "high", 1, 1, 100.0),
        ("f2", "Sprint", "strong", 1, 1, 100.0),
        ("i1", "Iron", "negative", 1, 1, 100.0),
        ("m1", "Aspirin", "caution", 1, 3, 33.33),
        ("m1", "Aspirin", "normal", 2, 3, 66.67),
        ("n1", "Iron", "low", 1, 1, 100.0),
    ]


def test_shared_names_publish_once(spark, tmp_path):
    nested = dist.nest_distribution(dist.result_counts(distribution_items(_reports(spark, tmp_path))))
    records = {r["key"]: json.loads(r["value"]) for r in dist.distribution_records(nested).collect()}
    assert sorted(records) == ["Aspirin", "Gout", "Iron", "Power", "Sprint"]
    assert records["Iron"]["id"] == "n1"
    assert records["Aspirin"]["retioCount"] == 3
    assert [x["result"] for x in records["Aspirin"]["resultRetios"]] == ["caution", "normal"]


def test_cells_and_export_lines(spark, tmp_path):
    cells = loaded_cells(_reports(spark, tmp_path))
    assert cells.count() == 48
    assert cells.select("rowkey").distinct().count() == 10
    lines = {r["rowkey"]: r["line"] for r in C.export_lines(cells).collect()}
    assert lines["d1:B1"] == "d1:B1\t2\t1.5\tcarrier\tGout\tP1\thigh\tCC\tAG\t"
    assert lines["d2:B1"] == "d2:B1\t\t\t\tAsthma\tP1\t\t"
    assert lines["m1:B2"] == "m1:B2\t\tAspirin\tP1\tnormal\t"
    assert "t1:B1" not in lines and "f1:B1" not in lines and "f2:B1" in lines


def test_upsert_keeps_unwritten_qualifiers(spark, tmp_path):
    table = str(tmp_path / "cells")
    load_reports(_reports(spark, tmp_path), table, version=1)
    later = [{"_id": "r9", "barCode": "B1", "productId": "P1", "resultDetail": {"diseaseResult": {"highDiseaseResultDetails": [
        {"_id": "d1", "name": "Gout", "myGnePoint": [{"point": "rs2", "genotype": "GG"}]}]}}}]
    load_reports(_reports(spark, tmp_path, later, "later.json"), table, version=2)
    current = C.newest_cells(spark.read.parquet(table).drop("batch_id"))
    row = {r["qualifier"]: (r["value"], r["version"]) for r in current.where(F.col("rowkey") == "d1:B1").collect()}
    assert row["rs2"] == ("GG", 2) and row["rs10"] == ("CC", 1)


def test_before_after_lines(spark):
    # "|" in the comments below stands for a tab.
    lines = spark.createDataFrame(
        [(1, "k1\told\tnew"), (2, "k2\t\tnew\textra"), (3, "k3\told\t"), (4, ""), (5, "\tx\ty"), (6, "k1\tolder\tnewer")],
        "line_id bigint, value string",
    )
    parsed = C.before_after_lines(lines)
    rejects = {r["line_id"]: (r["field_count"], r["reason"]) for r in parsed.where(F.col("reason").isNotNull()).collect()}
    assert rejects == {3: (2, "too_few_fields"), 4: (0, "too_few_fields"), 5: (3, "empty_rowkey")}
    cells = {(r["rowkey"], r["qualifier"]): r["value"] for r in C.before_after_cells(parsed, 5).collect()}
    # k1 repeats: the greatest value wins per cell.
    assert cells == {("k1", "before"): "older", ("k1", "after"): "newer", ("k2", "before"): "", ("k2", "after"): "new"}
    export = {r["rowkey"]: r["line"] for r in C.export_lines(C.before_after_cells(parsed, 5)).collect()}
    assert export["k1"] == "k1\tnewer\tolder\t"


LOG_LINES = [
    "B1\t1\t2\t3\t4\t5\t6\t7\t8\t9\t10\t11\t12",
    "t\tB1\tx\tx\tm1\tAspirin\tx\tx",
    "t\tB1\tx\tx\tm1\tAspirin\tx\ty",
    "t\tB1\tx\tx\tt1\tEarwax\tx\tx",
    "t\tB2\tx\ti1\tx\tIron\tx\tx\tx",
    "t\tB3\tx\tx\tm1\tAspirin\tx\t",
    "t\t\tx\tx\tm1\tAspirin\tx\tx",
    "t\tA&B\tx\tx\tm1\tAspirin\tx\tx",
    "junk",
]


def test_log_documents_and_removal_summary(spark):
    lines = spark.createDataFrame(list(enumerate(LOG_LINES, 1)), "line_id bigint, value string")
    docs = L.documents(L.classify(lines))
    assert docs.count() == 7
    latest = {r["uniq_id"]: r for r in L.latest_documents(docs, "line_id").collect()}
    assert sorted(latest) == sorted(["B1item_count", "B1removem1", "B1removet1", "B2inheriti1", "removem1", "A&Bremovem1"])
    assert json.loads(latest["B1removem1"]["content"]) == ["t", "B1", "x", "x", "m1", "Aspirin", "x", "y"]
    assert latest["B1item_count"]["item_id"] is None
    assert L.distinct_removals(L.removal_pairs(lines)).count() == 7
    summary = {r["barcode"]: (r["count"], r["items"]) for r in L.removal_summaries(L.removal_pairs(lines)).collect()}
    assert summary == {
        "1": (1, ["5"]), "B1": (2, ["Aspirin", "Earwax"]), "B2": (1, ["Iron"]), "B3": (1, ["Aspirin"]),
        "": (1, ["Aspirin"]), "A&B": (1, ["Aspirin"]),
    }


def test_removal_stream_forgets_earlier_intervals(spark, tmp_path):
    start = dt.datetime(2024, 1, 1, 0, 0, 10)
    first = [(i, start, None, "agent-1", line.encode()) for i, line in enumerate(LOG_LINES, 1)]
    second = [(100, start + dt.timedelta(minutes=3), None, "agent-1", LOG_LINES[1].encode())]
    schema = "seq bigint, received_at timestamp, event_time timestamp, host string, body binary"
    landing = tmp_path / "landing"
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(str(landing / "a"))
    spark.createDataFrame(second, schema).coalesce(1).write.parquet(str(landing / "b"))
    lines = decoded_events(event_stream(spark, str(landing / "*")))
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    J.stream_removals(lines, table, ckpt, {"availableNow": True}).awaitTermination()
    summary = {r["barcode"]: (r["count"], r["items"]) for r in J.removal_summaries_table(spark, table).collect()}
    assert summary["B1"] == (1, ["Aspirin"])
    assert summary["B2"] == (1, ["Iron"]) and summary["A&B"] == (1, ["Aspirin"]) and len(summary) == 6


def test_person_lines(spark):
    rows = [(1, "1,Ann,20"), (2, "2,Bo,21"), (3, "3,Cy, 4"), (4, "4,Di"), (5, "5,,30,,"), (6, "+6,Ed,99999999999"),
            (7, "id,name,age"), (8, ""), (9, '8,"Lee, Jo",40')]
    typed, rejects = read_delimited(spark.createDataFrame(rows, "line_id bigint, value string"), [("id", "int"), ("name", "string"), ("age", "int")])
    assert sorted(tuple(r) for r in typed.collect()) == [(1, "Ann", 20), (2, "Bo", 21), (5, "", 30)]
    assert {r["line_id"]: r["reason"] for r in rejects.collect()} == {
        3: "bad_age", 4: "too_few_fields", 6: "bad_age", 7: "bad_id", 8: "too_few_fields", 9: "bad_age",
    }


def test_dynamic_partition_overwrite(spark, tmp_path):
    name = f"golden_target_{abs(hash(str(tmp_path)))}"
    spark.sql(f"CREATE TABLE {name} (v INT, dt STRING) USING parquet PARTITIONED BY (dt) LOCATION '{tmp_path / 't'}'")
    spark.createDataFrame([(1, "a"), (2, "b")], "v int, dt string").write.insertInto(name)
    overwrite_partitions(spark.createDataFrame([(9, "b")], "v int, dt string"), name)
    assert sorted(tuple(r) for r in spark.table(name).collect()) == [(1, "a"), (9, "b")]
    # The session setting is restored after the write.
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").upper() == "STATIC"
    spark.sql(f"DROP TABLE {name}")


@pytest.mark.parametrize("word,length", [("abc", 3), ("", 0), ("a😀中", 4)])
def test_sql_length_function(spark, word, length):
    from helixline.plans.relational import WORD_LENGTH_FUNCTION

    spark.sql(WORD_LENGTH_FUNCTION)
    assert spark.sql(f"SELECT utf16_length('{word}') AS n").first()["n"] == length


def test_extended_json_ids_are_unwrapped(spark, tmp_path):
    docs = [{"_id": {"$oid": "5a00000000000000000000ab"}, "barCode": "B1"}, {"_id": "plain", "barCode": "B2"}]
    got = sorted(r["_id"] for r in _reports(spark, tmp_path, docs, "oid.json").collect())
    assert got == ["5a00000000000000000000ab", "plain"]


def test_delete_members_of_sorted_sets(spark):
    from helixline.operators.keyed import delete_keys

    members = spark.createDataFrame(
        [("s1", "a", 1.0), ("s1", "b", 2.0), ("s2", "a", 3.0), ("s3", "c", 4.0)], "key string, member string, score double"
    )
    deletes = spark.createDataFrame([("s1", "a"), ("s3", None), ("s9", "x")], "key string, member string")
    left = sorted(tuple(r) for r in delete_keys(members, deletes, member="member").collect())
    assert left == [("s1", "b", 2.0), ("s2", "a", 3.0)]


def test_list_tables_names_temporary_views(spark):
    from helixline.sources.catalog import list_tables

    session = spark.newSession()
    session.range(1).createOrReplaceTempView("golden_view")
    assert "golden_view" in {r["tableName"] for r in list_tables(session).collect()}


def test_strict_distribution_fails_on_a_rejected_item(spark, tmp_path):
    reports = _reports(spark, tmp_path)
    with pytest.raises(Exception, match="rejected item: (t1|d2)"):
        dist.result_counts(distribution_items(reports, strict=True)).collect()
    clean = [d for d in REPORTS if d["_id"] == "r3"]
    assert dist.result_counts(distribution_items(_reports(spark, tmp_path, clean, "clean.json"), strict=True)).count() == 2


def test_command_line_runs_a_job_and_a_stream(spark, sf001, tmp_path):
    from helixline.cli import batch_jobs, main
    from helixline.plans import keyed
    from tests.compare import assert_same

    assert {"item_result_distribution", "report_cell_load", "cache_lookup", "word_length_udf"} <= set(batch_jobs())
    out = str(tmp_path / "sizes")
    assert main(["run", "collection_sizes", "--tables", sf001, "--out", out], spark=spark) == 0
    assert_same(spark.read.parquet(out), sf001, keyed.COLLECTION_SIZES_SQL)
    with pytest.raises(Exception, match="already exists"):
        main(["run", "collection_sizes", "--tables", sf001, "--out", out], spark=spark)
    table = str(tmp_path / "docs")
    args = ["stream", "report_log_stream", "--events", f"{sf001}/flume_events.parquet", "--table", table,
            "--checkpoint", str(tmp_path / "ckpt"), "--once"]
    assert main(args, spark=spark) == 0
    assert J.log_documents(spark, table).count() > 0


def test_text_log_files_stream_into_documents(spark, tmp_path):
    from helixline.streaming.sources import text_stream

    landing = tmp_path / "logs"
    landing.mkdir()
    (landing / "report-00.log").write_text("\n".join(LOG_LINES[:5]) + "\n")
    (landing / "report-01.log").write_text("\n".join(LOG_LINES[5:]) + "\n")
    table, ckpt = str(tmp_path / "docs"), str(tmp_path / "ckpt")
    J.stream_logs(text_stream(spark, str(landing)), table, ckpt, {"availableNow": True}, order=None).awaitTermination()
    docs = {r["uniq_id"]: json.loads(r["content"]) for r in J.log_documents(spark, table).collect()}
    assert sorted(docs) == sorted(["B1item_count", "B1removem1", "B1removet1", "B2inheriti1", "removem1", "A&Bremovem1"])
    # Both B1/m1 lines arrive in one batch: the greater document wins.
    assert docs["B1removem1"][-1] == "y"


def test_export_writes_eight_sorted_files(spark, sf001, tmp_path):
    from helixline.sinks.files import export_text

    lines = C.export_lines(C.newest_cells(spark.read.parquet(f"{sf001}/result_cells.parquet")))
    out = tmp_path / "export"
    export_text(lines, str(out), 8)
    export_text(lines, str(out), 8)  # replacing the folder leaves one copy
    files = sorted(out.glob("part-*"))
    assert len(files) == 8
    seen = []
    for f in files:
        keys = [line.split("\t", 1)[0] for line in f.read_text(encoding="utf-8").split("\n") if line]
        assert keys == sorted(keys)
        seen += keys
    assert len(seen) == len(set(seen)) == lines.count()


def test_bulk_load_files_hold_disjoint_sorted_ranges(spark, sf001, tmp_path):
    from helixline.sinks.files import bulk_load

    parsed = C.before_after_lines(spark.read.parquet(f"{sf001}/bulk_lines.parquet"))
    target = bulk_load(C.before_after_cells(parsed, 1), str(tmp_path / "cells"), "1", 4)
    ranges = []
    for f in sorted(Path(target).glob("part-*.parquet")):
        rows = [(r["rowkey"], r["family"], r["qualifier"]) for r in spark.read.parquet(str(f)).collect()]
        assert rows == sorted(rows)
        ranges.append((rows[0], rows[-1]))
    ranges.sort()
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_cell_load_spreads_over_its_writers(spark, sf001, tmp_path):
    table = tmp_path / "cells"
    load_reports(spark.read.parquet(f"{sf001}/reports.parquet"), str(table), version=1, writers=16)
    assert len(list((table / "batch_id=1").glob("part-*.parquet"))) == 16


def test_failed_bulk_load_adds_no_files(spark, tmp_path):
    from helixline.sinks.files import bulk_load

    # A made-up batch in which one cell fails mid-job.
    cells = spark.range(1000).select(
        F.format_string("k%04d", "id").alias("rowkey"),
        F.lit("info").alias("family"),
        F.lit("before").alias("qualifier"),
        F.when(F.col("id") == 777, F.raise_error(F.lit("bad cell"))).otherwise(F.lit("v")).cast("string").alias("value"),
        F.lit(1).cast("bigint").alias("version"),
    )
    with pytest.raises(Exception, match="bad cell"):
        bulk_load(cells, str(tmp_path / "cells"), "1", 4)
    assert not list((tmp_path / "cells").glob("batch_id=1/part-*"))


def test_expire_then_drop(spark):
    from helixline.operators.keyed import drop_expired, expire

    entries = spark.createDataFrame(
        [("a", None, "1", None), ("h", "f1", "x", None), ("h", "f2", "y", None), ("b", None, "2", dt.datetime(2030, 1, 1))],
        "key string, field string, value string, expires_at timestamp",
    )
    keys = spark.createDataFrame([("h",), ("h",), ("zz",)], "key string")
    now = dt.datetime(2024, 1, 1)
    after = expire(entries, keys, 60, now)
    got = {(r["key"], r["field"]): r["expires_at"] for r in after.collect()}
    assert got[("h", "f1")] == got[("h", "f2")] == dt.datetime(2024, 1, 1, 0, 1)
    assert got[("a", None)] is None and got[("b", None)] == dt.datetime(2030, 1, 1)
    left = {r["key"] for r in drop_expired(after, F.lit(now + dt.timedelta(minutes=2))).collect()}
    assert left == {"a", "b"}
    cleared = {(r["key"], r["field"]): r["expires_at"] for r in expire(after, keys, None, now).collect()}
    assert cleared[("h", "f1")] is None


def test_upsert_with_a_composite_key(spark, tmp_path):
    from helixline.sinks.versioned import read_current, upsert

    path = str(tmp_path / "hashes")
    schema = "key string, field string, value string"
    upsert(spark.createDataFrame([("h", "f1", "a"), ("h", "f2", "b"), ("g", "f1", "c")], schema), path, batch_id=1)
    upsert(spark.createDataFrame([("h", "f2", "B"), ("g", "f9", "z")], schema), path, batch_id=2)
    got = {(r["key"], r["field"]): r["value"] for r in read_current(spark, path, ["key", "field"]).collect()}
    assert got == {("h", "f1"): "a", ("h", "f2"): "B", ("g", "f1"): "c", ("g", "f9"): "z"}


def test_text_log_files_stream_into_removal_summaries(spark, tmp_path):
    from helixline.streaming.sources import text_stream

    landing = tmp_path / "logs"
    landing.mkdir()
    (landing / "report-00.log").write_text("\n".join(LOG_LINES) + "\n")
    table, ckpt = str(tmp_path / "summaries"), str(tmp_path / "ckpt")
    J.stream_removals(text_stream(spark, str(landing)), table, ckpt, {"availableNow": True}, arrival=None).awaitTermination()
    summary = {r["barcode"]: (r["count"], r["items"]) for r in J.removal_summaries_table(spark, table).collect()}
    assert summary["B1"] == (2, ["Aspirin", "Earwax"]) and len(summary) == 6


def test_locus_named_like_a_field_collides_by_greatest_value(spark, tmp_path):
    # A made-up report whose drug item has a locus called "name" and one called "result".
    docs = [{"_id": "r1", "barCode": "B1", "productId": "P1", "resultDetail": {"drugResult": {"drugResultDetails": [
        {"_id": "m1", "name": "Aspirin", "result": "normal",
         "myGnePoint": [{"point": "name", "genotype": "Zz"}, {"point": "result", "genotype": "AA"}]}]}}}]
    cells = {r["qualifier"]: r["value"] for r in loaded_cells(_reports(spark, tmp_path, docs, "collide.json")).collect()}
    assert cells["name"] == "Zz" and cells["result"] == "normal"
    assert sorted(cells) == ["briefResult", "name", "product", "result"]


def test_disease_labels_keep_commas_and_spaces(spark, tmp_path):
    # Made-up disease items covering each combination of missing and present advice.
    items = [
        {"_id": "d1", "name": "A", "mutationAdvice": "carrier", "resultAdvice": "high"},
        {"_id": "d2", "name": "B", "resultAdvice": "avg"},
        {"_id": "d3", "name": "C", "mutationAdvice": "x"},
        {"_id": "d4", "name": "D"},
        {"_id": "d5", "name": "E", "mutationAdvice": " m ", "resultAdvice": ""},
    ]
    docs = [{"_id": "r1", "barCode": "B1", "resultDetail": {"diseaseResult": {"lowDiseaseResultDetails": items}}}]
    reports = _reports(spark, tmp_path, docs, "labels.json")
    from helixline.operators.items import labelled_items

    labels = {r["item_id"]: r["result"] for r in labelled_items(reports).collect()}
    assert labels == {"d1": "carrier,high", "d2": ",avg", "d3": "x", "d4": "", "d5": " m ,"}
    accepted = {r["item_id"] for r in distribution_items(reports).collect()}
    assert accepted == {"d1", "d2", "d3", "d5"}


def test_cache_lookup_edges(spark):
    from helixline.operators.keyed import lookup

    # Made-up cache rows and client requests.
    entries = spark.createDataFrame(
        [
            ("report:json:K1", None, '{"id":"1"}', None),
            ("report:hash:K2", "i1", "normal", None),
            ("report:json:K3", None, "old", dt.datetime(2020, 1, 1)),
            ("report:json:K4", None, None, None),
        ],
        "key string, field string, value string, expires_at timestamp",
    )
    requests = spark.createDataFrame(
        [(1, "report:json:K1", None), (2, "report:hash:K2", None), (3, "report:hash:K2", "i1"), (4, "report:json:K3", None),
         (5, "report:json:K4", None), (6, "Report:json:K1", None), (7, " report:json:K1", None), (8, "report:hash:K2", "i9")],
        "request_id bigint, key string, field string",
    )
    got = {r["request_id"]: r["value"] for r in lookup(requests, entries, F.lit(dt.datetime(2024, 12, 1))).collect()}
    assert got == {1: '{"id":"1"}', 2: None, 3: "normal", 4: None, 5: None, 6: None, 7: None, 8: None}


def test_score_page_in_both_directions(spark):
    from helixline.operators.keyed import score_page

    # Made-up sorted set with tied scores and one member outside the range.
    members = spark.createDataFrame(
        [("s", "a", 1.0), ("s", "b", 2.0), ("s", "c", 2.0), ("s", "d", 3.0), ("s", "e", 9.0), ("t", "z", 2.0)],
        "key string, member string, score double",
    )
    up = [(r["key"], r["member"], r["position"]) for r in score_page(members, 1, 3, 1, 2, descending=False).collect()]
    down = [(r["key"], r["member"], r["position"]) for r in score_page(members, 1, 3, 1, 2, descending=True).collect()]
    assert sorted(up) == [("s", "b", 1), ("s", "c", 2)]
    assert sorted(down) == [("s", "b", 2), ("s", "c", 1)]
