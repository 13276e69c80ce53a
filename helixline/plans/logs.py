"""Jobs over report-log text lines: layouts, keyed log documents, removal summaries."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helixline.operators import logs as L
from helixline.operators.items import ALL_SECTIONS, item_array
from helixline.session import input_tag, work_path
from helixline.sinks.versioned import read_current, upsert
from helixline.sources.tables import read_table, table_path
from helixline.plans.reports import REPORT_ITEMS_SQL

SKETCH_LG_K = 14


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_lines")


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type and barcode of every log document; their lines stay where they are."""
    return L.latest_documents(L.documents(L.classify(_lines(spark, tables_dir))), "line_id", ("type", "barcode"))


def classify_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's field count and layout type (null when the count matches no layout)."""
    typed = L.classify(_lines(spark, tables_dir))
    return typed.select("line_id", F.col("field_count").cast("int"), "type")


def report_log_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse log lines of three layouts into keyed documents and upsert them by ``uniq_id``.

    The latest line per id wins. Each run adds a batch of its own and leaves earlier ones as
    they are; reading keeps one record per id, so a rerun adds no duplicates.
    """
    path = table_path(tables_dir, "log_lines")
    table = work_path(spark, "log_documents", input_tag(path))
    docs = L.latest_documents(L.documents(L.classify(spark.read.parquet(path))), "line_id")
    batch = docs.select(
        "uniq_id", *L.DOCUMENT_FIELDS, F.current_timestamp().alias("date"), "line_id"
    )
    upsert(batch, table, batch_id=time.time_ns() // 1_000_000, version="line_id")
    return read_current(spark, table, ["uniq_id"])


def duplicate_log_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document ids produced by several lines, and how many distinct field lists they carry."""
    docs = L.documents(L.classify(_lines(spark, tables_dir)))
    grouped = docs.groupBy("uniq_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("content").alias("contents"),
        F.max("line_id").alias("last_line_id"),
    )
    return grouped.where(F.col("lines") >= 2)


def log_document_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and distinct barcodes per log type after the backfill."""
    docs = _documents(spark, tables_dir)
    return docs.groupBy("type").agg(
        F.count(F.lit(1)).alias("documents"), F.countDistinct("barcode").alias("barcodes")
    )


def barcode_log_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per barcode, its documents of each log type."""
    docs = _documents(spark, tables_dir)
    counts = [
        F.count(F.when(F.col("type") == name, True)).alias(f"{name}_docs") for name, *_ in L.LAYOUTS
    ]
    return docs.groupBy("barcode").agg(*counts).select(
        "barcode", "item_count_docs", "remove_docs", "inherit_docs"
    )


def removal_summary_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Removed items per barcode over whole log files as one batch, upserted by barcode."""
    path = table_path(tables_dir, "log_lines")
    table = work_path(spark, "removal_summaries", input_tag(path))
    summaries = L.removal_summaries(L.removal_pairs(spark.read.parquet(path)))
    stamp = int(time.time() * 1000)
    upsert(summaries.withColumn("date", F.current_timestamp()), table, batch_id=stamp)
    return read_current(spark, table, ["barcode"])


def dense_rank_desc(df: DataFrame, col: str, rank: str = "rank") -> DataFrame:
    """Dense rank by ``col`` descending (1 = greatest).

    Only the distinct values of ``col`` are ranked, in one small window, and the ranks are
    joined back, so the table itself is never gathered into a single task. For a column of
    counts the distinct values are few by construction: k distinct counts add up to at
    least 0 + 1 + ... + (k - 1) = k(k-1)/2 counted rows, so a trillion rows give at most
    about 1.4 million values, which bounds the broadcast table.
    """
    values = df.select(col).distinct()
    ranked = values.select(col, F.dense_rank().over(Window.orderBy(F.col(col).desc())).cast("int").alias(rank))
    return df.join(F.broadcast(ranked), col)


def removed_item_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items ranked by how many distinct kits removed them."""
    pairs = L.removal_pairs(_lines(spark, tables_dir))
    counted = pairs.groupBy("item").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct(F.when(F.col("barcode") != "", F.col("barcode"))).alias("barcodes"),
    )
    # One row per item: checkpointed so ranking and joining back do not read the logs twice.
    return dense_rank_desc(counted.checkpoint(), "barcodes").select("item", "lines", "barcodes", "rank")


def approx_removed_item_barcodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct kits (non-empty barcodes) per removed item, from HLL sketches."""
    pairs = L.removal_pairs(_lines(spark, tables_dir))
    barcode = F.when(F.col("barcode") != "", F.col("barcode"))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(barcode, SKETCH_LG_K))
    return pairs.groupBy("item").agg(F.coalesce(estimate, F.lit(0)).cast("bigint").alias("barcodes"))


def removed_items_in_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Does any report of the kit list the item a removal line names?

    Removal pairs, the item ids of every report (read through their id leaves only) and one
    marker row per report are unioned and aggregated once per (kit, item); the kit's report
    count then comes from its marker row through a window over the already aggregated rows,
    which hold at most one row per catalog item for even the busiest kit. No join is needed.
    """
    typed = L.classify(_lines(spark, tables_dir))
    removals = typed.where(F.col("type") == "remove").select(
        F.get("_f", 1).alias("barcode"),
        F.get("_f", 4).alias("item_id"),
        F.lit(1).alias("_removed"),
        F.lit(0).alias("_listed"),
        F.lit(0).alias("_reports"),
    )
    reports = read_table(spark, tables_dir, "reports").where(F.col("barCode").isNotNull())
    items = F.filter(item_array(ALL_SECTIONS, ("item_id",), prune=True), lambda x: x["item_id"].isNotNull())
    marker = F.struct(
        F.lit(None).cast("string").alias("item_id"), F.lit(0).alias("_removed"), F.lit(0).alias("_listed"),
        F.lit(1).alias("_reports"),
    )
    listed = F.transform(
        items,
        lambda x: F.struct(x["item_id"].alias("item_id"), F.lit(0).alias("_removed"), F.lit(1).alias("_listed"),
                           F.lit(0).alias("_reports")),
    )
    report_rows = reports.select(F.col("barCode").alias("barcode"), F.inline(F.concat(F.array(marker), listed)))
    per_pair = removals.unionByName(report_rows).groupBy("barcode", "item_id").agg(
        F.max("_removed").alias("_removed"), F.max("_listed").alias("_listed"), F.sum("_reports").alias("_reports")
    )
    kit_reports = F.max(F.when(F.col("item_id").isNull(), F.col("_reports"))).over(Window.partitionBy("barcode"))
    return per_pair.withColumn("reports", F.coalesce(kit_reports, F.lit(0)).cast("bigint")).where(
        F.col("_removed") == 1
    ).select("barcode", "item_id", "reports", (F.col("_listed") == 1).alias("listed"))


def decoded_event_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log event bodies decoded as text, malformed bytes replaced rather than failing the job."""
    events = read_table(spark, tables_dir, "flume_events")
    return L.decoded_bodies(events).select("seq", F.col("value").alias("line"), "malformed")



# Own-time field of each layout, and its text format.
LINE_TIME_POSITIONS = (("item_count", 12), ("remove", 0), ("inherit", 0))
LINE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Log files sit in a folder named after their day.
FILE_DAY_PATTERN = r"/(\d{4}-\d{2}-\d{2})/"


def late_log_lines(spark: SparkSession, tables_dir: str, max_days: int = 1) -> DataFrame:
    """Typed log lines filed in a day folder more than ``max_days`` after their own time.

    Late lines show how far behind the log collection runs; they still belong to the batch
    that reads them. White space at the end of the time field is ignored; lines whose own
    time or folder day does not parse are not listed.
    """
    typed = _typed_line_times(_lines(spark, tables_dir))
    file_day = F.to_date(F.try_to_timestamp(F.regexp_extract("file_path", FILE_DAY_PATTERN, 1), F.lit("yyyy-MM-dd")))
    # Log times carry no zone, so they are reported as wall-clock times (timestamp_ntz).
    dated = typed.select(
        "line_id", "type", "barcode", F.col("line_time").cast("timestamp_ntz").alias("line_time"),
        file_day.alias("file_date"),
    ).withColumn("days_late", F.datediff("file_date", F.to_date("line_time")))
    return dated.where(F.col("days_late") > max_days)


# Delivery later than this after the agent's stamp counts as late.
LATE_DELIVERY_SECONDS = 60


def event_delivery_quality(spark: SparkSession, tables_dir: str, late_seconds: int = LATE_DELIVERY_SECONDS) -> DataFrame:
    """Per sending agent: events, redeliveries, late deliveries and the longest delay.

    A redelivery repeats an earlier event's body and agent time from the same agent. The
    repeats are counted after a partial aggregation per (agent, body, time), so a storm of
    redeliveries never gathers in one task.
    """
    events = read_table(spark, tables_dir, "flume_events")
    delay = (F.unix_micros("received_at") - F.unix_micros("event_time")) / 1e6
    per_event = events.groupBy("host", "body", "event_time").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count(F.when(delay > late_seconds, True)).alias("late"),
        F.max(delay).alias("max_delay"),
    )
    return per_event.groupBy("host").agg(
        F.sum("copies").alias("events"),
        F.sum(F.col("copies") - 1).alias("redelivered"),
        F.sum("late").alias("late"),
        F.max("max_delay").alias("max_delay_seconds"),
    )



def _typed_line_times(lines: DataFrame) -> DataFrame:
    """Typed lines with their barcode and own time (wall clock; trailing white space ignored)."""
    typed = L.classify(lines).where(F.col("type").isNotNull())
    pos = None
    for name, index in LINE_TIME_POSITIONS:
        cond = F.col("type") == name
        pos = F.when(cond, F.get("_f", index)) if pos is None else pos.when(cond, F.get("_f", index))
    barcode = F.when(F.col("type") == "item_count", F.get("_f", 0)).otherwise(F.get("_f", 1))
    parsed = F.try_to_timestamp(F.regexp_replace(pos, r"\s+\z", ""), F.lit(LINE_TIME_FORMAT))
    return typed.select("line_id", "type", "file_path", barcode.alias("barcode"), parsed.alias("line_time"))


# Percentiles are approximate: rank error at most 1/accuracy of the kits in a product.
TURNAROUND_ACCURACY = 10000


def kit_turnaround(spark: SparkSession, tables_dir: str, log_zone: str = "UTC") -> DataFrame:
    """Per product of a kit's first report: hours from the kit's first report-log line to that
    report, as approximate median and 90th percentile, with the number of kits and of kits
    whose first report came before any log line. Log times are wall-clock times of ``log_zone``.

    Kits need a parsable log time and a report with a creation time. Both sides are reduced
    to one row per kit before the join, so a kit with very many lines or re-issues is one row.
    """
    first_line = _typed_line_times(_lines(spark, tables_dir)).where(F.col("line_time").isNotNull()).groupBy(
        "barcode"
    ).agg(F.min("line_time").alias("first_line"))
    reports = read_table(spark, tables_dir, "reports").where(
        F.col("barCode").isNotNull() & F.col("creationTime").isNotNull()
    )
    first_report = reports.groupBy(F.col("barCode").alias("barcode")).agg(
        F.min(F.struct("creationTime", "_id", "productId")).alias("first")
    )
    # Undo the session's time zone, in which the text was read, and apply the logs' own.
    wall_clock = F.from_utc_timestamp("first_line", F.current_timezone())
    first_line = first_line.withColumn("first_line", F.to_utc_timestamp(wall_clock, log_zone))
    kits = first_line.join(first_report, "barcode").select(
        F.col("first.productId").alias("product_id"),
        ((F.unix_micros("first.creationTime") - F.unix_micros("first_line")) / 3.6e9).alias("hours"),
    )
    pct = F.percentile_approx("hours", [0.5, 0.9], TURNAROUND_ACCURACY)
    return kits.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("kits"),
        F.count(F.when(F.col("hours") < 0, True)).alias("reported_before_logs"),
        pct.alias("_p"),
    ).select(
        "product_id", "kits", "reported_before_logs",
        F.col("_p")[0].alias("median_hours"), F.col("_p")[1].alias("p90_hours"),
    )



# Positions of the removal layout's item id, item name, reason and status fields.
REMOVAL_FIELDS = (("item_id", 4), ("item_name", 5), ("reason", 6), ("status", 7))
# Positions of the inherited-variant layout's locus, change and level fields.
INHERIT_FIELDS = (("locus", 6), ("change", 7), ("level", 8))


def _kits(barcode) -> F.Column:
    return F.countDistinct(F.when(barcode != "", barcode)).alias("kits")


def removal_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per removed item, how often each removal reason and status is logged, and for how
    many distinct kits (non-empty barcodes). Only lines of the removal layout count."""
    typed = L.classify(_lines(spark, tables_dir)).where(F.col("type") == "remove")
    fields = [F.get("_f", pos).alias(name) for name, pos in REMOVAL_FIELDS]
    rows = typed.select(F.get("_f", 1).alias("barcode"), *fields)
    return rows.groupBy(*[name for name, _ in REMOVAL_FIELDS]).agg(
        F.count(F.lit(1)).alias("lines"), _kits(F.col("barcode"))
    )


def inherited_variant_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per locus, how often each variant change and level is logged in the inherited-variant
    lines, and for how many distinct kits (non-empty barcodes)."""
    typed = L.classify(_lines(spark, tables_dir)).where(F.col("type") == "inherit")
    fields = [F.get("_f", pos).alias(name) for name, pos in INHERIT_FIELDS]
    rows = typed.select(F.get("_f", 1).alias("barcode"), *fields)
    return rows.groupBy(*[name for name, _ in INHERIT_FIELDS]).agg(
        F.count(F.lit(1)).alias("lines"), _kits(F.col("barcode"))
    )


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the jobs above.
# ---------------------------------------------------------------------------------------


# Fields of a line: split at tabs after all tabs at its end are removed (none when empty).
LOG_FIELDS_SQL = (
    "CASE WHEN regexp_replace(value, '\\t+$', '') = '' THEN []::VARCHAR[] "
    "ELSE string_split(regexp_replace(value, '\\t+$', ''), chr(9)) END"
)

# Typed lines and their document keys.
LOG_DOCUMENTS_SQL = f"""
parsed AS (SELECT line_id, {LOG_FIELDS_SQL} AS f FROM log_lines),
typed AS (
  SELECT line_id, f, len(f) AS field_count,
         CASE len(f) WHEN 13 THEN 'item_count' WHEN 8 THEN 'remove' WHEN 9 THEN 'inherit' END AS type
  FROM parsed),
docs AS (
  SELECT line_id, type, f, to_json(f) AS content,
         CASE type WHEN 'item_count' THEN f[1] ELSE f[2] END AS barcode,
         CASE type WHEN 'remove' THEN f[5] WHEN 'inherit' THEN f[4] END AS item_id
  FROM typed WHERE type IS NOT NULL),
keyed AS (SELECT *, barcode || type || coalesce(item_id, '') AS uniq_id FROM docs),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uniq_id ORDER BY line_id DESC) AS rn FROM keyed) WHERE rn = 1),
pairs AS (SELECT line_id, f[2] AS barcode, f[6] AS item FROM parsed WHERE len(f) >= 7)"""

CLASSIFY_LOG_LINES_SQL = "WITH " + LOG_DOCUMENTS_SQL + "\nSELECT line_id, field_count::INT AS field_count, type FROM typed"

REPORT_LOG_BACKFILL_SQL = (
    "WITH " + LOG_DOCUMENTS_SQL + "\nSELECT uniq_id, type, barcode, item_id, content FROM latest"
)

DUPLICATE_LOG_IDS_SQL = (
    "WITH " + LOG_DOCUMENTS_SQL + """
SELECT uniq_id, count(*) AS lines, count(DISTINCT f) AS contents, max(line_id) AS last_line_id
FROM keyed GROUP BY uniq_id HAVING count(*) >= 2"""
)

LOG_DOCUMENT_COUNTS_SQL = (
    "WITH " + LOG_DOCUMENTS_SQL + """
SELECT type, count(*) AS documents, count(DISTINCT barcode) AS barcodes FROM latest GROUP BY type"""
)

BARCODE_LOG_ACTIVITY_SQL = (
    "WITH " + LOG_DOCUMENTS_SQL + """
SELECT barcode, count(*) FILTER (WHERE type = 'item_count') AS item_count_docs,
       count(*) FILTER (WHERE type = 'remove') AS remove_docs, count(*) FILTER (WHERE type = 'inherit') AS inherit_docs
FROM latest GROUP BY barcode"""
)

REMOVAL_SUMMARY_BACKFILL_SQL = (
    "WITH " + LOG_DOCUMENTS_SQL + """
SELECT barcode, len(list_sort(list(DISTINCT item)))::INT AS count, list_sort(list(DISTINCT item)) AS items
FROM pairs GROUP BY barcode"""
)

REMOVED_ITEM_POPULARITY_SQL = (
    "WITH " + LOG_DOCUMENTS_SQL + """,
counted AS (SELECT item, count(*) AS lines, count(DISTINCT barcode) FILTER (WHERE barcode <> '') AS barcodes
            FROM pairs GROUP BY item)
SELECT item, lines, barcodes, dense_rank() OVER (ORDER BY barcodes DESC)::INT AS rank FROM counted"""
)

# Exact distinct kits per removed item: what the sketch-based job estimates.
EXACT_REMOVED_ITEM_BARCODES_SQL = (
    "WITH " + LOG_DOCUMENTS_SQL + """
SELECT item, count(DISTINCT barcode) FILTER (WHERE barcode <> '') AS barcodes FROM pairs GROUP BY item"""
)

REMOVED_ITEMS_IN_REPORTS_SQL = (
    "WITH " + LOG_DOCUMENTS_SQL + ",\n" + REPORT_ITEMS_SQL + """,
removals AS (SELECT DISTINCT f[2] AS barcode, f[5] AS item_id FROM typed WHERE type = 'remove'),
per_kit AS (SELECT barCode AS barcode, count(*) AS reports FROM reports WHERE barCode IS NOT NULL GROUP BY ALL),
listed AS (SELECT DISTINCT barcode, item_id FROM report_items WHERE barcode IS NOT NULL AND item_id IS NOT NULL)
SELECT r.barcode, r.item_id, coalesce(k.reports, 0) AS reports, l.item_id IS NOT NULL AS listed
FROM removals r LEFT JOIN per_kit k ON k.barcode = r.barcode
LEFT JOIN listed l ON l.barcode = r.barcode AND l.item_id = r.item_id"""
)

LATE_LOG_LINES_SQL = (
    "WITH " + LOG_DOCUMENTS_SQL + """,
dated AS (
  SELECT t.line_id, t.type, CASE t.type WHEN 'item_count' THEN t.f[1] ELSE t.f[2] END AS barcode,
         try_strptime(regexp_replace(CASE t.type WHEN 'item_count' THEN t.f[13] ELSE t.f[1] END, '\\s+$', ''),
                      '%Y-%m-%d %H:%M:%S') AS line_time,
         TRY_CAST(regexp_extract(l.file_path, '/(\\d{4}-\\d{2}-\\d{2})/', 1) AS DATE) AS file_date
  FROM typed t JOIN log_lines l USING (line_id) WHERE t.type IS NOT NULL)
SELECT line_id, type, barcode, line_time, file_date, CAST(date_diff('day', CAST(line_time AS DATE), file_date) AS INT) AS days_late
FROM dated WHERE date_diff('day', CAST(line_time AS DATE), file_date) > 1"""
)

EVENT_DELIVERY_QUALITY_SQL = """
WITH per_event AS (
  SELECT host, body, event_time, count(*) AS copies,
         count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(event_time)) / 1e6 > 60) AS late,
         max((epoch_us(received_at) - epoch_us(event_time)) / 1e6) AS max_delay
  FROM flume_events GROUP BY host, body, event_time)
SELECT host, CAST(sum(copies) AS BIGINT) AS events, CAST(sum(copies - 1) AS BIGINT) AS redelivered,
       CAST(sum(late) AS BIGINT) AS late, max(max_delay) AS max_delay_seconds
FROM per_event GROUP BY host"""

# Hours from each kit's first log line to its first report, with the report's product: what
# the turnaround job summarises per product.
KIT_TURNAROUND_HOURS_SQL = (
    "WITH " + LOG_DOCUMENTS_SQL + """,
line_times AS (
  SELECT CASE t.type WHEN 'item_count' THEN t.f[1] ELSE t.f[2] END AS barcode,
         try_strptime(regexp_replace(CASE t.type WHEN 'item_count' THEN t.f[13] ELSE t.f[1] END, '\\\\s+$', ''),
                      '%Y-%m-%d %H:%M:%S') AS line_time
  FROM typed t WHERE t.type IS NOT NULL),
first_line AS (SELECT barcode, min(line_time) AS first_line FROM line_times WHERE line_time IS NOT NULL GROUP BY ALL),
first_report AS (
  SELECT barCode AS barcode, arg_min(productId, (creationTime, _id)) AS product_id, min(creationTime) AS created
  FROM reports WHERE barCode IS NOT NULL AND creationTime IS NOT NULL GROUP BY ALL)
SELECT r.product_id, (epoch_us(r.created) - epoch_us(timezone('UTC', l.first_line))) / 3.6e9 AS hours
FROM first_line l JOIN first_report r USING (barcode)"""
)

REMOVAL_REASONS_SQL = (
    "WITH " + LOG_DOCUMENTS_SQL + """
SELECT f[5] AS item_id, f[6] AS item_name, f[7] AS reason, f[8] AS status, count(*) AS lines,
       count(DISTINCT f[2]) FILTER (WHERE f[2] <> '') AS kits
FROM typed WHERE type = 'remove' GROUP BY ALL"""
)

INHERITED_VARIANT_CHANGES_SQL = (
    "WITH " + LOG_DOCUMENTS_SQL + """
SELECT f[7] AS locus, f[8] AS change, f[9] AS level, count(*) AS lines,
       count(DISTINCT f[2]) FILTER (WHERE f[2] <> '') AS kits
FROM typed WHERE type = 'inherit' GROUP BY ALL"""
)
