"""The SQL jobs: delimited person files, relational loads, the catalog and a SQL function."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixline.functions.columns import utf16_length_sql
from helixline.operators.history import value_periods
from helixline.session import input_tag, work_path
from helixline.sources.catalog import list_tables
from helixline.sources.delimited import read_delimited
from helixline.sources.jdbc import read_ranges
from helixline.sources.tables import read_table, table_path

PERSON_COLUMNS = (("id", "int"), ("name", "string"), ("age", "int"))
PERSONS_OLDER_THAN_20 = "SELECT id, name, age FROM persons WHERE age > 20"

# The tables whose names the catalog listing registers.
INPUT_TABLES = (
    "reports", "log_lines", "flume_events", "result_cells", "bulk_lines", "person_lines",
    "jdbc_rows", "warehouse_rows", "cache_entries", "counter_deltas", "score_members", "key_requests",
)
# Parallel range reads of the relational source.
JDBC_READERS = 8


def _persons(spark: SparkSession, tables_dir: str):
    return read_delimited(read_table(spark, tables_dir, "person_lines"), PERSON_COLUMNS, ",")


def person_file_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type a comma-separated person file, register it as ``persons`` and select age > 20 in SQL.

    Rejected lines are set aside next to the job's other output.
    """
    typed, rejects = _persons(spark, tables_dir)
    stamp = int(time.time() * 1000)
    rejects.write.mode("overwrite").parquet(
        work_path(spark, "person_rejects", input_tag(table_path(tables_dir, "person_lines")), f"batch_id={stamp}")
    )
    typed.createOrReplaceTempView("persons")
    return spark.sql(PERSONS_OLDER_THAN_20)


def person_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person lines that cannot be typed, with the first reason that applies."""
    _, rejects = _persons(spark, tables_dir)
    return rejects.select("line_id", "value", "reason")


def catalog_table_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register each input table as a view in a fresh session and list the catalog's tables.

    The fresh session keeps other jobs' temporary views out of the listing.
    """
    session = spark.newSession()
    for name in INPUT_TABLES:
        read_table(session, tables_dir, name).createOrReplaceTempView(name)
    return list_tables(session)


def jdbc_table_load(spark: SparkSession, tables_dir: str, readers: int = JDBC_READERS) -> DataFrame:
    """Load the relational member table in parallel ranges of ``id`` and register it as a view.

    ``jdbc_rows`` is the source as its JDBC driver delivers it (charset decoded, zero dates
    null), mirrored as Parquet; against a live database ``sources.jdbc.read_jdbc`` reads
    such ranges in parallel.
    """
    source = read_table(spark, tables_dir, "jdbc_rows")
    loaded = read_ranges(source, "id", readers).selectExpr(
        "CAST(id AS BIGINT) AS id", "CAST(name AS STRING) AS name", "CAST(age AS INT) AS age",
        "CAST(created_at AS TIMESTAMP) AS created_at", "CAST(dt AS STRING) AS dt",
    )
    loaded.createOrReplaceTempView("jdbc_rows")
    return spark.table("jdbc_rows")


def member_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which values every member had from when to when, over the warehouse's days and the relational source.

    As in a partition overwrite, days that the source holds come from there alone.
    """
    source, warehouse = [read_table(spark, tables_dir, t).select("id", "name", "age", "created_at", "dt") for t in ("jdbc_rows", "warehouse_rows")]
    kept = warehouse.join(source.select("dt").distinct(), "dt", "left_anti")
    return value_periods(source.unionByName(kept).where("id is not null and dt is not null"), ["id"], "dt", ["name", "age", "created_at"])


# Registers the UTF-16 length function for SQL use.
WORD_LENGTH_FUNCTION = (
    "CREATE OR REPLACE TEMPORARY FUNCTION utf16_length(s STRING) RETURNS INT RETURN "
    + utf16_length_sql.format(arg="s")
)
WORD_LENGTHS = "SELECT word, utf16_length(word) AS length FROM words"


def word_length_udf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct word of the documents with its length in UTF-16 code units, via SQL."""
    docs = read_table(spark, tables_dir, "documents")
    words = docs.select(F.explode(F.split("text", " ")).alias("word")).where(F.col("word") != "").distinct()
    words.createOrReplaceTempView("words")
    spark.sql(WORD_LENGTH_FUNCTION)
    return spark.sql(WORD_LENGTHS)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the jobs above.
# ---------------------------------------------------------------------------------------

# Person lines split at commas after trailing commas are removed, with strict integer typing.
_PERSON_FIELDS_SQL = """
parsed AS (
  SELECT line_id, value, CASE WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
                              ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f
  FROM person_lines),
typed AS (
  SELECT line_id, value, f,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS id,
         f[2] AS name,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS age
  FROM parsed)"""

PERSON_FILE_QUERY_SQL = (
    "WITH " + _PERSON_FIELDS_SQL + """
SELECT id, name, age FROM typed WHERE len(f) >= 3 AND id IS NOT NULL AND age IS NOT NULL AND age > 20"""
)

PERSON_LINE_REJECTS_SQL = (
    "WITH " + _PERSON_FIELDS_SQL + """
SELECT line_id, value, CASE WHEN len(f) < 3 THEN 'too_few_fields' WHEN id IS NULL THEN 'bad_id' ELSE 'bad_age' END AS reason
FROM typed WHERE len(f) < 3 OR id IS NULL OR age IS NULL"""
)

JDBC_TABLE_LOAD_SQL = "SELECT id, name, age, created_at, dt FROM jdbc_rows"

CATALOG_TABLE_LIST_SQL = "SELECT * FROM (VALUES " + ", ".join(f"('{t}')" for t in INPUT_TABLES) + ") AS t(tableName)"

# Distinct space-separated words with their UTF-16 length: code points, plus one more for
# each character outside the Basic Multilingual Plane.
WORD_LENGTH_UDF_SQL = r"""
WITH words AS (
  SELECT DISTINCT w AS word FROM (SELECT unnest(string_split(text, ' ')) AS w FROM documents WHERE text IS NOT NULL)
  WHERE w <> '')
SELECT word, CAST(length(word) + length(regexp_replace(word, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS INTEGER) AS length
FROM words"""

MEMBER_HISTORY_SQL = """
WITH members AS (
  SELECT id, name, age, created_at, dt FROM jdbc_rows
  UNION ALL SELECT id, name, age, created_at, dt FROM warehouse_rows WHERE dt NOT IN (SELECT dt FROM jdbc_rows WHERE dt IS NOT NULL)),
days AS (SELECT * FROM members WHERE id IS NOT NULL AND dt IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY id, dt ORDER BY name DESC NULLS LAST, age DESC NULLS LAST, created_at DESC NULLS LAST) = 1),
opening AS (SELECT * FROM days WINDOW w AS (PARTITION BY id ORDER BY dt) QUALIFY lag(dt) OVER w IS NULL OR lag(name) OVER w IS DISTINCT FROM name
              OR lag(age) OVER w IS DISTINCT FROM age OR lag(created_at) OVER w IS DISTINCT FROM created_at)
SELECT id, name, age, created_at, dt AS valid_from, lead(dt) OVER (PARTITION BY id ORDER BY dt) AS valid_to FROM opening"""
