"""Jobs over the wide-column result table: loading reports into it, reading it as it stands,
exporting it as text, bulk-loading status files and comparing loads with the table."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixline.operators import cells as C
from helixline.operators.items import DISEASE_NAMES, STANDARD_NAMES
from helixline.operators.rejects import report_rejects as reject_rows
from helixline.session import checkpoint_root, input_tag, work_path
from helixline.sinks import write_concurrently
from helixline.sinks.files import bulk_load, export_text
from helixline.sinks.versioned import balance_for_write
from helixline.sources.cells import scan_cells
from helixline.sources.tables import read_table, reports_since, table_path
from helixline.plans.reports import REPORT_ITEMS_SQL, non_blank_sql

# Files written by the table export.
EXPORT_FILES = 8

CELL_COLUMNS = ("report_id", "rowkey", "family", "qualifier", "value")


def _candidates(spark: SparkSession, tables_dir: str, sections=None, fields=True, genes=True) -> DataFrame:
    reports = read_table(spark, tables_dir, "reports")
    return C.item_cells(C.load_items(reports, sections), fields=fields, genes=genes)


def standard_item_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four result cells of every accepted item other than a disease risk (repeats kept)."""
    sections = STANDARD_NAMES + ("fitness_category", "fitness_detail")
    return _candidates(spark, tables_dir, sections, genes=False).select(*CELL_COLUMNS)


def disease_item_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six cells of every accepted disease-risk item (repeats kept)."""
    return _candidates(spark, tables_dir, DISEASE_NAMES, genes=False).select(*CELL_COLUMNS)


def genotype_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One cell per genetic locus of an accepted item, named after the locus (repeats kept)."""
    return _candidates(spark, tables_dir, fields=False).select(*CELL_COLUMNS)


def loaded_cells(reports: DataFrame) -> DataFrame:
    """What loading the reports writes: one value per cell, the greatest on collision."""
    return C.resolve_collisions(C.item_cells(C.load_items(reports)))


def load_reports(reports: DataFrame, table: str, version: int, writers: int | None = None,
                 rejects: str | None = None) -> DataFrame:
    """Upsert the reports' cells into the cell table at ``table`` with ``version``.

    Only the cells the load produces are written, so qualifiers it does not write keep their
    older values. The batch is spread evenly over ``writers`` tasks however skewed the keys.
    With ``rejects``, the reports, items and genotype entries the load leaves out are written
    there with their reasons, as a batch of the same version.
    """
    cells = loaded_cells(reports).withColumn("version", F.lit(version).cast("bigint"))

    def write_cells() -> None:
        balance_for_write(cells, writers).write.mode("overwrite").parquet(f"{table}/batch_id={version}")

    def write_rejects() -> None:
        reject_rows(reports, ("load",)).write.mode("overwrite").parquet(f"{rejects}/batch_id={version}")

    write_concurrently(write_cells, *([write_rejects] if rejects else []))
    return cells


def report_cell_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all reports into the cell table (a fresh table per input) and return the loaded cells."""
    path = table_path(tables_dir, "reports")
    root = work_path(spark, "report_cells", input_tag(path))
    table = f"{root}/cells"
    version = int(time.time() * 1000)
    load_reports(spark.read.parquet(path), table, version, rejects=f"{root}/rejects")
    written = spark.read.parquet(f"{table}/batch_id={version}")
    return written.select("rowkey", "family", "qualifier", "value")


def newest_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table as it stands: the newest version of every cell."""
    return scan_cells(spark, table_path(tables_dir, "result_cells"))


def row_cell_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row as a map from ``family:qualifier`` to its current value."""
    return C.row_maps(scan_cells(spark, table_path(tables_dir, "result_cells")))


def cell_table_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the table's current values as ``key<TAB>values`` lines into eight sorted files."""
    path = table_path(tables_dir, "result_cells")
    checkpoint_root(spark)
    lines = C.export_lines(scan_cells(spark, path)).checkpoint()  # written and returned, built once
    export_text(lines, work_path(spark, "cell_export", input_tag(path)), EXPORT_FILES)
    return lines


def cell_table_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells where loading all reports would change the current table."""
    candidates = C.item_cells(C.load_items(read_table(spark, tables_dir, "reports")))
    stored = read_table(spark, tables_dir, "result_cells")
    return C.cell_drift(candidates, stored)


# Default start of the incremental load.
INCREMENTAL_SINCE = "2024-07-01T00:00:00Z"


def incremental_report_load(spark: SparkSession, tables_dir: str, since: str = INCREMENTAL_SINCE, load_version: int | None = None) -> DataFrame:
    """Load reports created since ``since`` into the existing table, cell by cell.

    The new cells are appended as their own batch with ``load_version`` (one more than the
    table's greatest version by default); the table afterwards is the existing cells plus
    that batch, resolved to the newest cell.
    """
    base_path = table_path(tables_dir, "result_cells")
    base = spark.read.parquet(base_path).select("rowkey", "family", "qualifier", "value", "version")
    if load_version is None:
        load_version = (base.agg(F.max("version")).first()[0] or 0) + 1
    reports = reports_since(read_table(spark, tables_dir, "reports"), F.to_timestamp(F.lit(since)))
    table = work_path(spark, "incremental_cells", input_tag(base_path, since), f"run-{time.time_ns()}")
    load_reports(reports, table, load_version)
    return scan_cells(spark, base_path, f"{table}/batch_id={load_version}")


def bulk_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Before/after lines the bulk load cannot use, with the reason."""
    parsed = C.before_after_lines(read_table(spark, tables_dir, "bulk_lines"))
    return parsed.where(F.col("reason").isNotNull()).select(
        "line_id", "file_path", "value", F.col("field_count").cast("int"), "reason"
    )


def before_after_bulk_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk-load before/after status files as sorted cells sharing the run's version.

    Rejected lines are set aside next to the table first; only then are the cells, sorted into
    disjoint key ranges, committed as one batch, so a failed run adds none.
    """
    path = table_path(tables_dir, "bulk_lines")
    version = int(time.time() * 1000)
    root = work_path(spark, "bulk_load", input_tag(path))
    parsed = C.before_after_lines(spark.read.parquet(path))
    target = f"{root}/cells"

    rejects = parsed.where(F.col("reason").isNotNull()).drop("_f")
    rejects.write.parquet(f"{root}/rejects/batch_id={version}")
    bulk_load(C.before_after_cells(parsed, version), target, str(version))
    return spark.read.parquet(f"{target}/batch_id={version}").select("rowkey", "family", "qualifier", "value", "version")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the jobs above.
# ---------------------------------------------------------------------------------------


_DISEASE_IN = "('disease_high', 'disease_avg', 'disease_low')"

# Accepted items of the cell load, with their candidate cells.
LOAD_CELLS_SQL = (
    REPORT_ITEMS_SQL
    + """,
load_items AS (
  SELECT * FROM report_items
  WHERE barcode IS NOT NULL AND """ + non_blank_sql("item_id") + " AND " + non_blank_sql("name")
    + f" AND (section IN {_DISEASE_IN} OR " + non_blank_sql("result") + """)
),
field_cells AS (
  SELECT report_id, item_id || ':' || barcode AS rowkey, 'info' AS family, q.qualifier, q.value, section
  FROM load_items, unnest(CASE WHEN section IN """ + _DISEASE_IN + """ THEN [
      {'qualifier': 'product', 'value': coalesce(product_id, '')}, {'qualifier': 'name', 'value': coalesce(name, '')},
      {'qualifier': 'multiple', 'value': coalesce(multiple, '')}, {'qualifier': 'lr', 'value': coalesce(lr_num, '')},
      {'qualifier': 'mutation', 'value': coalesce(mutation_advice, '')}, {'qualifier': 'result', 'value': coalesce(result_advice, '')}]
    ELSE [
      {'qualifier': 'product', 'value': coalesce(product_id, '')}, {'qualifier': 'name', 'value': coalesce(name, '')},
      {'qualifier': 'result', 'value': coalesce(result, '')}, {'qualifier': 'briefResult', 'value': coalesce(brief_result, '')}]
    END) AS t(q)
),
gene_cells AS (
  SELECT report_id, item_id || ':' || barcode AS rowkey, 'info' AS family, g.point AS qualifier, g.genotype AS value, section
  FROM load_items, unnest(genes) AS t(g) WHERE g.point IS NOT NULL AND g.genotype IS NOT NULL
)"""
)

STANDARD_ITEM_CELLS_SQL = (
    "WITH " + LOAD_CELLS_SQL + f"""
SELECT report_id, rowkey, family, qualifier, value FROM field_cells WHERE section NOT IN {_DISEASE_IN}"""
)
DISEASE_ITEM_CELLS_SQL = (
    "WITH " + LOAD_CELLS_SQL + f"""
SELECT report_id, rowkey, family, qualifier, value FROM field_cells WHERE section IN {_DISEASE_IN}"""
)
GENOTYPE_CELLS_SQL = "WITH " + LOAD_CELLS_SQL + "\nSELECT report_id, rowkey, family, qualifier, value FROM gene_cells"

REPORT_CELL_LOAD_SQL = (
    "WITH " + LOAD_CELLS_SQL + """
SELECT rowkey, family, qualifier, max(value) AS value
FROM (SELECT rowkey, family, qualifier, value FROM field_cells UNION ALL SELECT rowkey, family, qualifier, value FROM gene_cells)
GROUP BY ALL"""
)

NEWEST_CELLS_SQL = """
SELECT rowkey, family, qualifier, value, version FROM (
  SELECT *, row_number() OVER (PARTITION BY rowkey, family, qualifier ORDER BY version DESC, value DESC) AS rn
  FROM result_cells) WHERE rn = 1"""

ROW_CELL_MAPS_SQL = (
    "WITH newest AS (" + NEWEST_CELLS_SQL + """)
SELECT rowkey, map_from_entries(list({'k': family || ':' || qualifier, 'v': value})) AS cells, count(*)::INT AS cell_count
FROM newest GROUP BY rowkey"""
)

CELL_TABLE_EXPORT_SQL = (
    "WITH newest AS (" + NEWEST_CELLS_SQL + """)
SELECT rowkey, rowkey || chr(9) || string_agg(value || chr(9), '' ORDER BY family, qualifier) AS line
FROM newest GROUP BY rowkey"""
)

CELL_TABLE_DRIFT_SQL = (
    "WITH " + LOAD_CELLS_SQL + """,
loaded AS (
  SELECT rowkey, family, qualifier, max(value) AS value
  FROM (SELECT rowkey, family, qualifier, value FROM field_cells UNION ALL SELECT rowkey, family, qualifier, value FROM gene_cells)
  GROUP BY ALL),
current AS (""" + NEWEST_CELLS_SQL + """)
SELECT coalesce(l.rowkey, c.rowkey) AS rowkey, coalesce(l.family, c.family) AS family,
       coalesce(l.qualifier, c.qualifier) AS qualifier,
       CASE WHEN c.rowkey IS NULL THEN 'only_loaded' WHEN l.rowkey IS NULL THEN 'only_table' ELSE 'changed' END AS status,
       l.value AS loaded_value, c.value AS table_value
FROM loaded l FULL OUTER JOIN current c USING (rowkey, family, qualifier)
WHERE l.rowkey IS NULL OR c.rowkey IS NULL OR l.value <> c.value"""
)

INCREMENTAL_REPORT_LOAD_SQL = (
    "WITH " + LOAD_CELLS_SQL.replace(
        "FROM reports r,", "FROM (SELECT * FROM reports WHERE creationTime >= TIMESTAMPTZ '2024-07-01 00:00:00+00') r,"
    ) + """,
loaded AS (
  SELECT rowkey, family, qualifier, max(value) AS value, (SELECT max(version) + 1 FROM result_cells) AS version
  FROM (SELECT rowkey, family, qualifier, value FROM field_cells UNION ALL SELECT rowkey, family, qualifier, value FROM gene_cells)
  GROUP BY ALL),
all_cells AS (SELECT rowkey, family, qualifier, value, version FROM result_cells UNION ALL SELECT * FROM loaded)
SELECT rowkey, family, qualifier, value, version FROM (
  SELECT *, row_number() OVER (PARTITION BY rowkey, family, qualifier ORDER BY version DESC, value DESC) AS rn
  FROM all_cells) WHERE rn = 1"""
)

# Fields of a line: split at tabs after all tabs at its end are removed (none when empty).
_BULK_FIELDS = "CASE WHEN regexp_replace(value, '\\t+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, '\\t+$', ''), chr(9)) END"

BULK_LINE_REJECTS_SQL = f"""
WITH parsed AS (SELECT line_id, file_path, value, {_BULK_FIELDS} AS f FROM bulk_lines)
SELECT line_id, file_path, value, len(f)::INT AS field_count,
       CASE WHEN len(f) < 3 THEN 'too_few_fields' ELSE 'empty_rowkey' END AS reason
FROM parsed WHERE len(f) < 3 OR f[1] = ''"""

# The bulk-loaded cells without their run-time version.
BEFORE_AFTER_BULK_LOAD_SQL = f"""
WITH parsed AS (SELECT {_BULK_FIELDS} AS f FROM bulk_lines),
good AS (SELECT f FROM parsed WHERE len(f) >= 3 AND f[1] <> '')
SELECT rowkey, 'info' AS family, qualifier, max(value) AS value FROM (
  SELECT f[1] AS rowkey, 'before' AS qualifier, f[2] AS value FROM good
  UNION ALL SELECT f[1], 'after', f[3] FROM good)
GROUP BY ALL"""
