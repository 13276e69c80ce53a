"""Streaming jobs. Every micro-batch is written through ``foreachBatch`` as its own
``batch_id`` folder with overwrite, so a batch replayed after a restart replaces itself and
never adds duplicates; progress and operator state live in the checkpoint folder."""

from __future__ import annotations

import time
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from helixline.operators import logs as L
from helixline.schemas import LOG_DOCUMENT_DDL, REMOVAL_SUMMARY_DDL
from helixline.sinks.versioned import VERSION, newest, read_batches, upsert

LOG_TRIGGER = {"processingTime": "20 seconds"}
REMOVAL_TRIGGER = {"processingTime": "3 minutes"}
# Removal batches are the epoch-aligned intervals of arrival time of this length.
REMOVAL_INTERVAL_SECONDS = 180


def stop_gracefully(query: StreamingQuery, poll_seconds: float = 0.05, timeout_seconds: float = 600) -> None:
    """Stop a query between micro-batches: wait until no trigger is running, then stop.

    A batch cut short anyway (a crash, a timeout) is replayed from the checkpoint on the next
    start, and the per-batch overwrite makes the replay harmless.
    """
    deadline = time.time() + timeout_seconds
    while query.isActive and query.status.get("isTriggerActive") and time.time() < deadline:
        time.sleep(poll_seconds)
    query.stop()


def _start(stream: DataFrame, write, checkpoint: str, trigger: dict, mode: str = "append", name: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).outputMode(mode)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**trigger).start()


# ---- report-log documents ----------------------------------------------------------------

def stream_logs(lines: DataFrame, table: str, checkpoint: str, trigger: dict = LOG_TRIGGER,
                order: str | None = "seq") -> StreamingQuery:
    """Classify each micro-batch of log lines (``value``) and upsert its documents by id.

    Within and across batches the document of the greatest ``order`` (the delivery sequence)
    wins, so redelivered events add nothing. Lines without a sequence, such as raw text files
    (``order=None``), count as newer in a later micro-batch; inside one batch the greatest
    document wins.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        key = order or "_arrival"
        if order is None:
            batch = batch.withColumn(key, F.lit(batch_id).cast("bigint"))
        docs = L.latest_documents(L.documents(L.classify(batch)), key)
        out = docs.select(
            "uniq_id", *L.DOCUMENT_FIELDS, F.current_timestamp().alias("date"), key
        )
        upsert(out, table, batch_id=batch_id, version=key)

    return _start(lines, write, checkpoint, trigger)


def log_documents(spark: SparkSession, table: str) -> DataFrame:
    """The log document table as it stands: one document per id."""
    return newest(read_batches(spark, table, LOG_DOCUMENT_DDL), ["uniq_id"]).select(
        "uniq_id", "type", "barcode", "item_id", "content", "date"
    )


# ---- removal summaries, each interval on its own -------------------------------------------

def stream_removals(lines: DataFrame, table: str, checkpoint: str, trigger: dict = REMOVAL_TRIGGER,
                    interval_seconds: int = REMOVAL_INTERVAL_SECONDS,
                    arrival: str | None = "received_at") -> StreamingQuery:
    """Summarise removed items per barcode for each arrival interval on its own.

    A barcode's summary from a later interval replaces its earlier one. The interval comes
    from the ``arrival`` column, so the result does not depend on how events group into
    micro-batches; lines without one (raw text files, ``arrival=None``) fall into the interval
    of the time their micro-batch is processed.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        moment = F.col(arrival) if arrival else F.current_timestamp()
        interval = F.floor(F.unix_seconds(moment) / interval_seconds)
        pairs = L.removal_pairs(batch.withColumn("_interval", interval))
        summaries = L.removal_summaries(pairs, ("_interval", "barcode"))
        latest = summaries.groupBy("barcode").agg(F.max(F.struct("_interval", "items")).alias("w"))
        out = latest.select(
            "barcode", F.col("w.items").alias("items"), F.current_timestamp().alias("date"),
            F.col("w._interval").alias("_interval"),
        )
        upsert(out, table, batch_id=batch_id, version="_interval")

    return _start(lines, write, checkpoint, trigger)


def removal_summaries_table(spark: SparkSession, table: str) -> DataFrame:
    """Each barcode's summary from the latest interval holding a pair for it.

    An interval cut across two micro-batches is merged back into one summary.
    """
    rows = read_batches(spark, table, "barcode string, items array<string>, date timestamp")
    per_interval = rows.groupBy("barcode", VERSION).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.max("date").alias("date"),
    )
    latest = per_interval.groupBy("barcode").agg(F.max(F.struct(VERSION, "items", "date")).alias("w"))
    return latest.select(
        "barcode", F.size("w.items").cast("int").alias("count"), F.col("w.items").alias("items"), F.col("w.date").alias("date")
    )


# ---- cumulative removals ------------------------------------------------------------------

def stream_cumulative_removals(lines: DataFrame, table: str, checkpoint: str, trigger: dict = REMOVAL_TRIGGER) -> StreamingQuery:
    """Per barcode, every item ever removed, kept as checkpointed operator state; each
    micro-batch upserts the summaries of the barcodes it touched."""
    pairs = L.removal_pairs(lines).select("barcode", "item")

    items = F.sort_array(F.collect_set("item"))
    summaries = pairs.groupBy("barcode").agg(items.alias("items"))
    summaries = summaries.select("barcode", F.size("items").alias("count"), "items")

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert(batch.withColumn("date", F.current_timestamp()), table, batch_id=batch_id)

    return _start(summaries, write, checkpoint, trigger, mode="update")


def cumulative_removals(spark: SparkSession, table: str) -> DataFrame:
    return newest(read_batches(spark, table, REMOVAL_SUMMARY_DDL), ["barcode"]).select("barcode", "count", "items")


# ---- removals per hour and product -----------------------------------------------------------

REMOVAL_KEY = ["body", "event_time", "host"]  # deliveries equal in these are one removal
ALLOWED_DELAY = timedelta(days=3)


def stream_hourly_removals(events: DataFrame, table: str, checkpoint: str, trigger: dict = REMOVAL_TRIGGER,
                           allowed_delay: timedelta = ALLOWED_DELAY) -> StreamingQuery:
    """Count removals per hour of the event and product; late ones correct the hour they belong to.

    Deliveries without event time, or that came more than ``allowed_delay`` after it, are set aside with
    a reason. The others are kept by their day, and each batch counts again the days that it touches, in
    which redeliveries fall together. A watermark on stream state would forget hours once later events
    were seen, and a backlog read in another order would then lose removals.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        delay = F.unix_micros("received_at") - F.unix_micros("event_time")
        reason = F.when(F.col("event_time").isNull(), "no_event_time").when(delay > allowed_delay // timedelta(microseconds=1), "overdue")
        removals = L.classify(batch).where("type = 'remove'").withColumn("reason", reason)
        removals.where(F.col("reason").isNotNull()).select("seq", "received_at", "event_time", "host", "value", "reason").write.mode("overwrite").parquet(f"{table}/set_aside/batch_id={batch_id}")
        hour = F.floor(F.unix_seconds("event_time") / 3600)
        timely = removals.where(F.col("reason").isNull()).select(*REMOVAL_KEY, F.get("_f", 3).alias("product"), hour.alias("hour"), F.floor(hour / 24).alias("day"))
        timely.dropDuplicates(REMOVAL_KEY).write.mode("overwrite").partitionBy("day").parquet(f"{table}/removals/batch_id={batch_id}")
        kept = read_batches(spark, f"{table}/removals", "body binary, event_time timestamp, host string, product string, hour bigint, day bigint")
        days = [row.day for row in kept.where(F.col("batch_id") == batch_id).select("day").distinct().collect()]  # at most one a day of the log
        touched = kept.where(F.col("day").isin(days) & (F.col("batch_id") <= batch_id)).dropDuplicates(REMOVAL_KEY)
        counts = touched.groupBy(F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), "product").agg(F.count(F.lit(1)).alias("removals"))
        upsert(counts, f"{table}/counts", batch_id=batch_id)

    return _start(events, write, checkpoint, trigger)


def hourly_removals(spark: SparkSession, table: str) -> DataFrame:
    """Removals per hour and product as the latest batches corrected them."""
    return newest(read_batches(spark, f"{table}/counts", "hour timestamp, product string, removals bigint"), ["hour", "product"])


# ---- day folders of text files ------------------------------------------------------------------

DAY_FILES_TRIGGER = {"processingTime": "10 minutes"}  # each batch adds files to every day it touches


def stream_day_files(events: DataFrame, folder: str, checkpoint: str, trigger: dict = DAY_FILES_TRIGGER, files_per_day: int = 1) -> StreamingQuery:
    """Write every event's line once to the text files of its day's folder, however late it arrives.

    The day is that of the event time, or of the arrival where there is none, in UTC. Deliveries equal in body, event
    time, host and day are one event. They are recognised by a digest kept as operator state without a
    watermark, since a redelivery may come at any time. The file sink's own log makes each batch's files appear once,
    also after a restart. ``files_per_day`` spreads a busy day's lines of one batch over several tasks.
    """
    moment = F.unix_seconds(F.coalesce("event_time", "received_at"))
    day = F.date_from_unix_date(F.floor(moment / 86400).cast("int")).cast("string")
    once = events.withColumns({"day": day, "_digest": F.sha2("body", 256)}).dropDuplicates(["_digest", "event_time", "host", "day"])
    spread = once.repartition("day", F.pmod(F.xxhash64("_digest"), F.lit(files_per_day)))
    lines = spread.select("day", F.regexp_replace("value", r"\n\z", "").alias("value"))
    writer = lines.writeStream.format("text").partitionBy("day").option("lineSep", "\n").option("path", folder)
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def day_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each different line of the day folders, and how many ``copies`` of it the day has."""
    lines = spark.read.schema("value string, day string").option("lineSep", "\n").text(folder)
    return lines.groupBy("day", F.col("value").alias("line")).agg(F.count(F.lit(1)).alias("copies"))


# ---- running counts per log type ---------------------------------------------------------

def stream_type_counts(lines: DataFrame, table: str, checkpoint: str, trigger: dict = LOG_TRIGGER) -> StreamingQuery:
    """Running counts of log events and distinct documents per type.

    Each document's number of events is checkpointed operator state, spread over its partitions, never one
    set per type. A micro-batch upserts the documents it touched, so its cost doesn't grow with the table.
    """
    docs = L.documents(L.classify(lines)).groupBy("type", "uniq_id").agg(F.count(F.lit(1)).alias("events"))
    return _start(docs, lambda batch, batch_id: upsert(batch, table, batch_id=batch_id), checkpoint, trigger, mode="update")


def type_counts(spark: SparkSession, table: str) -> DataFrame:
    """Events and documents per type so far."""
    documents = newest(read_batches(spark, table, "type string, uniq_id string, events bigint"), ["type", "uniq_id"])
    return documents.groupBy("type").agg(F.sum("events").alias("events"), F.count(F.lit(1)).alias("documents"))
