"""Tables that outlast a run: day folders loaded once, snapshots, merged sources, cache refreshes and hourly removals."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import shutil

import pytest
from pyspark.sql import functions as F

from helixline.functions.columns import split_fields
from helixline.operators.keyed import alive
from helixline.plans import lasting, reports
from helixline.plans.checks import removal_associations
from helixline.sinks.keyed_store import read_entries, replace_keys
from helixline.sinks.versioned import latest_snapshot, read_batches, read_current, take_snapshot, upsert
from helixline.streaming import jobs
from helixline.streaming.sources import EVENT_DDL, decoded_events, event_stream

UTC = dt.timezone.utc


def _removal(barcode: str, item: str, at: str, status: str) -> str:
    return "\t".join([at, barcode, "op", "p1", item, "name", "reason", status])


def _land(root, days: dict[str, list[str]]) -> str:
    for day, lines in days.items():
        folder = root / day
        folder.mkdir(parents=True, exist_ok=True)
        (folder / "report-00.log").write_text("".join(line + "\n" for line in lines), encoding="utf-8", newline="")
    return str(root)


# Made-up log lines: a repeated document, trailing tabs, a carriage return and a line of no layout.
DAYS = {
    "2024-01-01": [_removal("K1", "i1", "a", "old"), _removal("K2", "i1", "a", "x") + "\t\t", "junk"],
    "2024-01-02": [_removal("K1", "i1", "a", "new"), _removal("K1", "i1", "a", "newer\r"), ""],
    "2024-02-01": [_removal("K3", "i2", "b", "x")],
}


def _rows(df):
    return sorted((r.uniq_id, r.day, json.loads(r.content)[-1]) for r in df.collect())


@pytest.mark.parametrize("splits", [[None], ["2024-01-02", None], ["2024-01-02", "2024-02-01", None, None]])
def test_any_split_of_day_folders_gives_the_same_table(spark, tmp_path, splits):
    source, table, loaded = _land(tmp_path / "logs", DAYS), str(tmp_path / "table"), []
    for before in splits:
        loaded += lasting.load_day_folders(spark.newSession(), source, table, before, snapshot_every=2)
    assert loaded == sorted(DAYS)
    assert _rows(lasting.nightly_documents(spark, table)) == [
        ("K1removei1", "2024-01-02", "newer\r"), ("K2removei1", "2024-01-01", "x"), ("K3removei2", "2024-02-01", "x")]


def test_an_older_day_that_comes_late_does_not_win(spark, tmp_path):
    table = str(tmp_path / "table")
    source = _land(tmp_path / "logs", {"2024-01-02": DAYS["2024-01-02"]})
    lasting.load_day_folders(spark, source, table)
    _land(tmp_path / "logs", {"2024-01-01": DAYS["2024-01-01"]})
    assert lasting.load_day_folders(spark, source, table) == ["2024-01-01"]
    assert ("K1removei1", "2024-01-02", "newer\r") in _rows(lasting.nightly_documents(spark, table))


def test_reads_open_no_batch_that_a_snapshot_covers(spark, tmp_path):
    table = str(tmp_path / "table")
    for batch in range(1, 5):
        upsert(spark.createDataFrame([(k, f"v{batch}") for k in range(batch)], "k int, v string"), table, batch)
    assert take_snapshot(spark, table, ["k"]) == 4 == latest_snapshot(spark, table)
    for batch in range(1, 5):
        shutil.rmtree(tmp_path / "table" / f"batch_id={batch}")  # a read that opened one would fail or lose rows
    upsert(spark.createDataFrame([(0, "v9"), (7, "v9")], "k int, v string"), table, 9)
    expected = {0: "v9", 1: "v4", 2: "v4", 3: "v4", 7: "v9"}
    assert {r.k: r.v for r in read_current(spark, table, ["k"]).collect()} == expected
    assert take_snapshot(spark, table, ["k"]) == 9
    assert {r.k: r.v for r in read_batches(spark, table).collect()} == expected


def test_a_snapshot_without_a_mark_is_not_read(spark, tmp_path):
    table = str(tmp_path / "table")
    upsert(spark.createDataFrame([(1, "right")], "k int, v string"), table, 1)
    os.makedirs(f"{table}-snapshots/upto=1")  # left by a run that failed
    assert latest_snapshot(spark, table) is None
    assert [r.v for r in read_current(spark, table, ["k"]).collect()] == ["right"]


def test_merged_sources_match_plain_python(spark, odd):
    fields = lambda table, value: spark.read.parquet(f"{odd}/{table}.parquet").select(value.alias("value")).withColumn("f", split_fields("value"))
    found: dict[str, tuple] = {}
    sources: dict[str, set] = {}
    layouts = {13: ("item_count", 0, None, 12), 8: ("remove", 1, 4, 0), 9: ("inherit", 1, 3, 0)}
    for source, rows in (("files", fields("log_lines", F.col("value"))), ("events", fields("flume_events", F.make_valid_utf8(F.col("body").cast("string"))))):
        for row in rows.collect():
            if len(row.f) in layouts:
                name, barcode, item, at = layouts[len(row.f)]
                key = row.f[barcode] + name + (row.f[item] if item else "")
                found[key] = max(found.get(key, ("", "", [])), (row.f[at], row.value, row.f))
                sources.setdefault(key, set()).add(source)
    merged = {r.uniq_id: (r.log_time, json.loads(r.content), r.found_in) for r in lasting.log_store_merge(spark, odd).collect()}
    assert merged == {k: (t, f, "both" if len(sources[k]) == 2 else next(iter(sources[k]))) for k, (t, _, f) in found.items()}


@pytest.mark.parametrize("lifetime", [dt.timedelta(days=30), None])
def test_cache_refresh_replaces_keys_and_drops_ended_entries(spark, odd, lifetime):
    as_of = dt.datetime(2024, 6, 1, tzinfo=UTC)
    published = {r.key: json.loads(r.value) for r in reports.distribution_json(spark, odd).collect()}
    entries = alive(spark.read.parquet(f"{odd}/cache_entries.parquet"), as_of).collect()
    expected = {(e.key, e.field): (e.value, e.expires_at) for e in entries if e.key not in published}
    got = lasting.distribution_cache_refresh(spark, odd, as_of, lifetime).withColumn("micros", F.unix_micros("expires_at")).collect()
    assert {(r.key, r.field): (r.value, r.expires_at) for r in got if r.key not in published} == expected
    ends = int((as_of + lifetime).timestamp() * 1_000_000) if lifetime else None
    assert {r.key: (r.field, json.loads(r.value), r.micros) for r in got if r.key in published} == {k: (None, v, ends) for k, v in published.items()}
    assert len(got) == len(expected) + len(published)


def test_a_second_refresh_changes_nothing_and_hash_fields_go(spark, odd, tmp_path):
    cache, as_of = str(tmp_path / "cache"), dt.datetime(2024, 6, 1, tzinfo=UTC)
    name = reports.distribution_json(spark, odd).first().key
    early, late = as_of - dt.timedelta(days=1), as_of + dt.timedelta(days=1)
    entries = [(name, "a", "old", None), (name, "b", "old", None), ("hash", "a", "ended", early), ("hash", "b", "kept", late), ("gone", None, "ended", as_of), (" hash", None, None, None)]
    replace_keys(spark.createDataFrame(entries, "key string, field string, value string, expires_at timestamp"), None, cache, 0)
    table = spark.read.parquet(f"{odd}/reports.parquet")
    seen = []
    for _ in range(2):
        lasting.refresh_distribution_cache(spark, table, cache, as_of, dt.timedelta(days=1))
        seen.append(sorted(map(str, read_entries(spark, cache).collect())))
    assert seen[0] == seen[1]
    rest = {(r.key, r.field): r.value for r in read_entries(spark, cache).where(F.col("key").isin(name, "hash", "gone", " hash")).collect()}
    assert set(rest) == {(name, None), ("hash", "b"), (" hash", None)} and rest["hash", "b"] == "kept"


def test_hourly_removals_do_not_depend_on_delivery_or_restarts(spark, tmp_path):
    start, rng, rows = dt.datetime(2024, 3, 1, tzinfo=UTC), random.Random(4), []
    for n in range(120):
        at = start + dt.timedelta(minutes=37 * n)
        body = _removal(f"K{n % 9}", f"i{n}", "t", "x").replace("p1", f"p{n % 2}").encode() + (b"\xff" if n % 10 == 0 else b"")
        for delay in rng.choice([[0], [0, 50], [80], [10, 10, 71.9], [72.1]]):  # hours; from 72 on overdue
            rows.append((len(rows), at + dt.timedelta(hours=delay), at, "h", bytearray(body)))
        rows.append((len(rows), at, None, "h", bytearray(body)))
    counted = {(bytes(b), at) for _, received, at, _, b in rows if at and received - at <= dt.timedelta(days=3)}
    expected: dict[tuple, int] = {}
    for body, at in counted:
        key = (int(at.timestamp()) // 3600, body.decode("utf-8", "replace").split("\t")[3])
        expected[key] = expected.get(key, 0) + 1
    rng.shuffle(rows)
    landed = str(tmp_path / "landed")
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    for half in (rows[: len(rows) // 2], rows[len(rows) // 2 :]):  # the second run starts from the first one's checkpoint
        spark.createDataFrame(half, EVENT_DDL).repartition(2).write.mode("append").parquet(landed)
        events = decoded_events(event_stream(spark, landed, max_files_per_trigger=1))
        jobs.stream_hourly_removals(events, table, checkpoint, {"availableNow": True}).awaitTermination()
    got = jobs.hourly_removals(spark, table).select((F.unix_seconds("hour") / 3600).cast("long").alias("h"), "product", "removals").collect()
    assert {(r.h, r.product): r.removals for r in got} == expected
    aside = spark.read.parquet(f"{table}/set_aside").groupBy("reason").count().collect()
    assert {r.reason: r["count"] for r in aside} == {"no_event_time": 120, "overdue": sum(1 for _, r, at, _, _ in rows if at and r - at > dt.timedelta(days=3))}


def test_a_kit_with_very_many_removed_items(spark, tmp_path):
    lines = [(n, "/data/2024-01-01/a.log", _removal("K1", f"i{n:04d}", "t", "x")) for n in range(450)] + [(900, "/data/2024-01-01/a.log", _removal("K2", "i0003", "t", "x"))]
    spark.createDataFrame(lines, "line_id long, file_path string, value string").write.parquet(str(tmp_path / "log_lines.parquet"))
    found = removal_associations(spark, str(tmp_path))
    totals = found.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("item_a", "item_b").alias("d"), F.sum("kits_both").alias("s"), F.max("kits_b").alias("k")).first()
    assert tuple(totals) == (450 * 449 // 2, 450 * 449 // 2, 450 * 449 // 2, 2)
    assert found.where("item_a >= item_b").count() == 0
