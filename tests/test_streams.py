"""Streaming jobs against a brute-force Python reading of the same delivered events."""

import json
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from helixline.plans import streams
from helixline.streaming import jobs as J
from helixline.streaming.sources import decoded_events, event_stream

LAYOUTS = {13: ("item_count", 0, None), 8: ("remove", 1, 4), 9: ("inherit", 1, 3)}


def _fields(line):
    stripped = re.sub("\t+\\Z", "", line)
    return [] if stripped == "" else stripped.split("\t")


def _events(folder):
    rows = pq.read_table(f"{folder}/flume_events.parquet").to_pylist()
    for r in rows:
        r["line"] = bytes(r["body"]).decode("utf-8", errors="replace")
    return rows


def _documents(events):
    docs = {}
    for e in sorted(events, key=lambda r: r["seq"]):
        f = _fields(e["line"])
        if len(f) not in LAYOUTS:
            continue
        kind, b, i = LAYOUTS[len(f)]
        item = f[i] if i is not None else None
        docs[f[b] + kind + (item or "")] = (kind, f[b], item, f, e["seq"])
    return docs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_log_stream_equals_backfill_of_bodies(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    want = _documents(_events(tables))
    got = {r["uniq_id"]: r for r in streams.report_log_stream(spark, tables).collect()}
    assert set(got) == set(want)
    for key, (kind, barcode, item, fields, _) in want.items():
        row = got[key]
        assert (row["type"], row["barcode"], row["item_id"]) == (kind, barcode, item)
        assert json.loads(row["content"]) == fields
        assert row["date"] is not None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_removal_stream_keeps_latest_interval(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    latest = {}
    for e in _events(tables):
        f = _fields(e["line"])
        if len(f) < 7:
            continue
        interval = int(e["received_at"].timestamp()) // J.REMOVAL_INTERVAL_SECONDS
        barcode, item = f[1], f[5]
        seen = latest.get(barcode)
        if seen is None or interval > seen[0]:
            latest[barcode] = (interval, {item})
        elif interval == seen[0]:
            seen[1].add(item)
    got = {r["barcode"]: r for r in streams.removal_summary_stream(spark, tables).collect()}
    assert set(got) == set(latest)
    for barcode, (_, items) in latest.items():
        assert got[barcode]["items"] == sorted(items)
        assert got[barcode]["count"] == len(items)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cumulative_removals(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    everything = {}
    for e in _events(tables):
        f = _fields(e["line"])
        if len(f) >= 7:
            everything.setdefault(f[1], set()).add(f[5])
    got = {r["barcode"]: r for r in streams.removal_stream_cumulative(spark, tables).collect()}
    assert {b: (r["count"], r["items"]) for b, r in got.items()} == {
        b: (len(s), sorted(s)) for b, s in everything.items()
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_type_counts(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    events, ids = {}, {}
    for e in _events(tables):
        f = _fields(e["line"])
        if len(f) not in LAYOUTS:
            continue
        kind, b, i = LAYOUTS[len(f)]
        events[kind] = events.get(kind, 0) + 1
        ids.setdefault(kind, set()).add(f[b] + kind + (f[i] if i is not None else ""))
    got = {r["type"]: (r["events"], r["documents"]) for r in streams.log_stream_type_counts(spark, tables).collect()}
    assert got == {k: (events[k], len(ids[k])) for k in events}


def _day_lines(events):
    """(day, line) -> copies, from the distinct events."""
    seen = {(bytes(e["body"]), e["event_time"], e["host"], (e["event_time"] or e["received_at"]).strftime("%Y-%m-%d")) for e in events}
    lines = Counter()
    for body, _, _, day in seen:
        lines.update((day, line) for line in body.decode("utf-8", errors="replace").removesuffix("\n").split("\n"))
    return lines


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_day_files_hold_every_event_once(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = {(r["day"], r["line"]): r["copies"] for r in streams.event_day_files(spark, tables).collect()}
    assert got == _day_lines(_events(tables))


def test_day_files_go_on_after_a_restart(spark, odd, tmp_path):
    """Events delivered again after a stop, beside late ones, add only what is new."""
    table = pq.read_table(f"{odd}/flume_events.parquet").slice(0, 60)
    landed = tmp_path / "landed"
    landed.mkdir()
    for name, part in (("first", table.slice(0, 40)), ("second", table.slice(20, 40))):
        pq.write_table(part, landed / f"{name}.parquet")
        events = decoded_events(event_stream(spark, str(landed)))
        J.stream_day_files(events, str(tmp_path / "days"), str(tmp_path / "checkpoint"), {"availableNow": True}).awaitTermination()
    got = {(r["day"], r["line"]): r["copies"] for r in J.day_file_lines(spark, str(tmp_path / "days")).collect()}
    rows = table.to_pylist()
    assert got == _day_lines(rows)
