"""Follow-up of the report log: variants whose level changed, and operators' removal sessions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixline.operators import logs as L
from helixline.operators.ordered import CHUNK, chunked_previous, chunked_running_sum, ordered_chunks
from helixline.plans.logs import LOG_FIELDS_SQL
from helixline.sources.tables import read_table

LOG_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
SESSION_GAP = timedelta(minutes=30)


def variant_recontact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kits whose inherited variant was last logged at another level than the variant has now.

    A variant is a locus and a change; its level now is that of its latest line for any kit. Each kit is
    reduced to its own latest line first, so a common variant costs one row a kit.
    """
    lines = read_table(spark, tables_dir, "log_lines").select(F.regexp_replace("value", r"\r\z", "").alias("value"))
    fields = L.classify(lines).where("type = 'inherit'").select(*[
        F.get("_f", at).alias(name) for at, name in ((0, "time"), (1, "barcode"), (6, "locus"), (7, "change"), (8, "level"))])
    sound = fields.where((F.col("barcode") != "") & F.col("time").rlike(LOG_TIME))
    kits = sound.groupBy("barcode", "locus", "change").agg(F.max(F.struct("time", "level")).alias("last"))
    current = kits.groupBy("locus", "change").agg(F.max("last").alias("current"))
    return kits.join(current, ["locus", "change"]).where("last.level != current.level").select(
        "barcode", "locus", "change", F.col("last.level").alias("last_level"), F.col("last.time").alias("last_time"),
        F.col("current.level").alias("current_level"), F.col("current.time").alias("current_time"))


def removal_sessions(spark: SparkSession, tables_dir: str, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Each operator's runs of removals that follow one another by at most ``gap``.

    Equal lines of several files are one removal. The rows are cut into chunks along operator and time, so one
    operator with most of the removals is still spread over many tasks.
    """
    lines = L.classify(read_table(spark, tables_dir, "log_lines").select("value").distinct()).where("type = 'remove'")
    written = F.get("_f", 0)
    moment = F.when(written.rlike(LOG_TIME), F.concat(written, F.lit("Z")).try_cast("timestamp"))
    removals = lines.select(F.get("_f", 2).alias("operator"), moment.alias("time"), F.get("_f", 1).alias("barcode")).where("time is not null")
    counts = removals.groupBy("operator", "time", "barcode").agg(F.count(F.lit(1)).alias("n"))
    cut = ordered_chunks(counts, ["operator", "time", "barcode"])
    paced = chunked_previous(cut, ["operator"], F.struct("time", "barcode"), "time", F.col(CHUNK), "before")
    pause = F.unix_seconds("time") - F.unix_seconds("before")
    opens = F.coalesce((pause > gap.total_seconds()).cast("int"), F.lit(1))
    numbered = chunked_running_sum(paced, ["operator"], [F.col("time"), F.col("barcode")], opens, F.col(CHUNK), "session")
    kits = numbered.groupBy("operator", "session", "barcode").agg(F.min("time").alias("started"), F.max("time").alias("ended"), F.sum("n").alias("n"))
    return kits.groupBy("operator", "session").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("n").alias("removals"), F.count(F.lit(1)).alias("kits")).drop("session")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the jobs above.
# ---------------------------------------------------------------------------------------

_LOG_TIME_SQL = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"

VARIANT_RECONTACT_SQL = f"""
WITH lines AS (SELECT {LOG_FIELDS_SQL} AS f FROM (SELECT regexp_replace(value, '\\r$', '') AS value FROM log_lines)),
variants AS (SELECT f[1] AS time, f[2] AS barcode, f[7] AS locus, f[8] AS change, f[9] AS level FROM lines
             WHERE len(f) = 9 AND f[2] <> '' AND regexp_full_match(f[1], {_LOG_TIME_SQL})),
kits AS (SELECT * FROM variants QUALIFY row_number() OVER (PARTITION BY barcode, locus, change ORDER BY time DESC, level DESC) = 1),
current AS (SELECT * FROM variants QUALIFY row_number() OVER (PARTITION BY locus, change ORDER BY time DESC, level DESC) = 1)
SELECT k.barcode, k.locus, k.change, k.level AS last_level, k.time AS last_time, c.level AS current_level, c.time AS current_time
FROM kits k JOIN current c USING (locus, change) WHERE k.level <> c.level"""

REMOVAL_SESSIONS_SQL = f"""
WITH lines AS (SELECT {LOG_FIELDS_SQL} AS f FROM (SELECT DISTINCT value FROM log_lines)),
removals AS (SELECT f[3] AS operator, f[2] AS barcode, try_cast(f[1] AS TIMESTAMP) AS time FROM lines
             WHERE len(f) = 8 AND regexp_full_match(f[1], {_LOG_TIME_SQL}) AND try_cast(f[1] AS TIMESTAMP) IS NOT NULL),
paced AS (SELECT *, coalesce(time - lag(time) OVER (PARTITION BY operator ORDER BY time) > INTERVAL 30 MINUTE, true) AS opens FROM removals),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY operator ORDER BY time RANGE UNBOUNDED PRECEDING) AS session FROM paced)
SELECT operator, min(time) AS started, max(time) AS ended, count(*) AS removals, count(DISTINCT barcode) AS kits
FROM numbered GROUP BY operator, session"""
