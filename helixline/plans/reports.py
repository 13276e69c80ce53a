"""Jobs over the report documents: flat item tables, distributions and quality checks."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helixline.functions.columns import non_blank
from helixline.operators import distribution as dist
from helixline.operators.items import (
    ALL_SECTIONS,
    DISEASE_NAMES,
    DISEASE_SECTIONS,
    FITNESS_CATEGORIES,
    LABEL_FIELDS,
    STANDARD_NAMES,
    STANDARD_SECTIONS,
    disease_label,
    distribution_items,
    flatten_items,
    item_array,
)
from helixline.operators.ordered import CHUNK, chunked_previous, ordered_chunks
from helixline.operators.rejects import report_rejects as reject_rows
from helixline.session import checkpoint_root, input_tag, work_path
from helixline.sinks import write_concurrently
from helixline.sinks.versioned import read_current, upsert
from helixline.sources.tables import read_table, table_path

# Precision of the distinct-kit sketches: 2^14 registers, about 0.8% standard error, and
# exact counting while a sketch holds few values.
SKETCH_LG_K = 14


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reports")


def flatten_report_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All nine item lists as one flat table, tagged with the section, duplicates kept."""
    items = flatten_items(_reports(spark, tables_dir))
    return items.select(
        "report_id", "barcode", "product_id", "section", "item_id", "name", "result", "brief_result",
        "multiple", "lr_num", "mutation_advice", "result_advice", "genes",
    )


def flatten_disease_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three disease-risk tiers, keeping the tier as ``section``."""
    fields = ("section", "item_id", "name", "multiple", "lr_num", "mutation_advice", "result_advice", "genes")
    items = flatten_items(_reports(spark, tables_dir), DISEASE_NAMES, fields, {"report_id": "_id", "barcode": "barCode"})
    return items.select("report_id", "barcode", *fields)


def flatten_standard_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The drug, trait, inherited and nutrition lists."""
    fields = ("section", "item_id", "name", "result", "brief_result", "genes")
    items = flatten_items(_reports(spark, tables_dir), STANDARD_NAMES, fields, {"report_id": "_id", "barcode": "barCode"})
    return items.select("report_id", "barcode", *fields)


def flatten_fitness_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitness categories and their details; a detail survives whatever its category holds."""
    fields = ("section", "category_id", "item_id", "name", "result", "brief_result", "genes")
    items = flatten_items(
        _reports(spark, tables_dir), ("fitness_category", "fitness_detail"), fields,
        {"report_id": "_id", "barcode": "barCode"},
    )
    return items.select("report_id", "barcode", *fields)


def disease_result_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The label each disease item is counted under, before any validity filter."""
    fields = ("section", "item_id", "name", "mutation_advice", "result_advice")
    items = flatten_items(_reports(spark, tables_dir), DISEASE_NAMES, fields, {"report_id": "_id"})
    return items.select(
        "report_id", "section", "item_id", "name",
        disease_label(F.col("mutation_advice"), F.col("result_advice")).alias("result"),
    )


def _counts(spark: SparkSession, tables_dir: str, group=(), report_cols=None) -> DataFrame:
    return dist.result_counts(distribution_items(_reports(spark, tables_dir), report_cols), group)


def run_distribution_job(spark: SparkSession, reports_path: str, out_root: str, version: int | None = None) -> dict:
    """The full distribution job: shares per item and result, published JSON records keyed
    by item name, the processed item names, and the rejects with reasons.

    The per-(item, result) counts are computed once and checkpointed, so the publications
    reuse them instead of rescanning the reports. The three writes are independent Spark
    jobs and are submitted together from driver threads, so they share the executors.
    """
    checkpoint_root(spark)
    version = version if version is not None else int(time.time() * 1000)
    reports = spark.read.parquet(reports_path)

    def write_rejects() -> None:
        rejects = reject_rows(reports, ("distribution",))
        rejects.write.mode("overwrite").parquet(f"{out_root}/rejects/batch_id={version}")

    with ThreadPoolExecutor(max_workers=1) as pool:
        # The rejects need no counts: their scan runs while the counts are computed.
        pending = pool.submit(write_rejects)
        counts = dist.result_counts(distribution_items(reports)).checkpoint()
        records = dist.distribution_records(dist.nest_distribution(counts))
        write_concurrently(
            lambda: upsert(records, f"{out_root}/distribution_json", version),
            lambda: upsert(dist.processed_names(counts), f"{out_root}/processed_names", version),
        )
        pending.result()
    return {"shares": dist.result_shares(counts), "records": records, "counts": counts}


def item_result_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each result per item across all reports and its share; publish the results."""
    path = table_path(tables_dir, "reports")
    out_root = work_path(spark, "distribution", input_tag(path))
    return run_distribution_job(spark, path, out_root)["shares"]


def nested_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per item: its total and its sorted results with counts and percentages."""
    return dist.nest_distribution(_counts(spark, tables_dir))


def distribution_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish each item's distribution as JSON keyed by item name into the cache table."""
    path = table_path(tables_dir, "reports")
    table = work_path(spark, "distribution_json", input_tag(path))
    records = dist.distribution_records(dist.nest_distribution(_counts(spark, tables_dir)))
    upsert(records, table, batch_id=int(time.time() * 1000))
    return read_current(spark, table, ["key"])


def processed_item_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record the (greatest) name of every processed item in the processed-names table."""
    path = table_path(tables_dir, "reports")
    table = work_path(spark, "processed_names", input_tag(path))
    upsert(dist.processed_names(_counts(spark, tables_dir)), table, batch_id=int(time.time() * 1000))
    return read_current(spark, table, ["name"])


def distribution_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result distribution computed separately for each product (null product its own group)."""
    cols = {"product_id": "productId"}
    return dist.result_distribution(distribution_items(_reports(spark, tables_dir), cols), ("product_id",))


def utc_month(ts) -> F.Column:
    """``yyyy-MM`` of a timestamp's UTC wall clock, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM")


def monthly_item_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result distribution per calendar month of report creation."""
    reports = _reports(spark, tables_dir).where(F.col("creationTime").isNotNull())
    items = distribution_items(reports, {"month": "creationTime"}).withColumn("month", utc_month(F.col("month")))
    return dist.result_distribution(items, ("month",))


def approx_item_barcodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct kits per item with an accepted result, from mergeable HLL sketches."""
    items = distribution_items(_reports(spark, tables_dir), {"barcode": "barCode"})
    # Sketches skip empty strings; the prefix makes an empty barcode count like any other.
    sketch = F.hll_sketch_agg(F.concat(F.lit("="), F.col("barcode")), SKETCH_LG_K)
    return items.groupBy("item_id").agg(F.hll_sketch_estimate(sketch).cast("bigint").alias("barcodes"))


def genotype_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per locus, each genotype's count and share, over every item whatever its validity."""
    items = flatten_items(_reports(spark, tables_dir), ALL_SECTIONS, ("genes",), {}, prune=True)
    genes = items.select(F.inline(F.filter("genes", lambda g: g.isNotNull())))
    genes = genes.where(non_blank("point") & non_blank("genotype"))
    counts = genes.groupBy("point", "genotype").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy("point"))
    return counts.select(
        "point", "genotype", "count", total.alias("total"), (F.col("count") * 100 / total).cast("double").alias("ratio")
    )


def latest_report_per_barcode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kit's current report (latest creation time, then greatest id) and its report count."""
    reports = _reports(spark, tables_dir).where(F.col("barCode").isNotNull())
    latest = F.max(F.struct("creationTime", "_id", "productId")).alias("w")
    return reports.groupBy("barCode").agg(latest, F.count(F.lit(1)).alias("report_count")).select(
        F.col("barCode").alias("barcode"),
        F.col("w._id").alias("report_id"),
        F.col("w.productId").alias("product_id"),
        F.col("w.creationTime").alias("creation_time"),
        "report_count",
    )


def reissue_result_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items whose result differs between a kit's latest report and the one before it.

    The latest and previous reports come from two partial aggregations (no per-kit sort),
    so a kit with very many re-issues never gathers them in one task. The two reports of
    each kit are tagged with their role once; the accepted items of just those reports are
    pivoted into previous and latest results by conditional aggregation.
    """
    reports = _reports(spark, tables_dir).where(F.col("barCode").isNotNull())
    keyed = reports.select(F.col("barCode").alias("barcode"), F.struct("creationTime", "_id").alias("o"))
    latest = keyed.groupBy("barcode").agg(F.max("o").alias("latest"))
    pairs = (
        keyed.join(latest, "barcode")
        .where(F.col("o") < F.col("latest"))
        .groupBy("barcode")
        .agg(F.max("o").alias("previous"), F.max("latest").alias("latest"))
        .select("barcode", F.col("previous._id").alias("previous_report_id"), F.col("latest._id").alias("latest_report_id"))
    )
    roles = pairs.select(
        "barcode", "previous_report_id", "latest_report_id",
        F.inline(F.array(
            F.struct(F.col("previous_report_id").alias("report_id"), F.lit(False).alias("is_latest")),
            F.struct(F.col("latest_report_id").alias("report_id"), F.lit(True).alias("is_latest")),
        )),
    )
    items = distribution_items(reports, {"report_id": "_id"}).select("report_id", "item_id", "result")
    tagged = items.join(roles, "report_id")
    per_item = tagged.groupBy("barcode", "previous_report_id", "latest_report_id", "item_id").agg(
        F.max(F.when(~F.col("is_latest"), F.col("result"))).alias("previous_result"),
        F.max(F.when(F.col("is_latest"), F.col("result"))).alias("latest_result"),
    )
    return per_item.where(~F.col("previous_result").eqNullSafe(F.col("latest_result"))).select(
        "barcode", "item_id", "previous_report_id", "latest_report_id", "previous_result", "latest_result"
    )


def report_section_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report: its items, the items the distribution accepts, and its genotype entries.

    Computed row by row over the nested lists, with no shuffle at all.
    """

    def accepted(x):
        label = F.when(x["section"].isin(*DISEASE_NAMES), disease_label(x["mutation_advice"], x["result_advice"])).otherwise(
            x["result"]
        )
        return non_blank(x["item_id"]) & non_blank(x["name"]) & non_blank(label)

    def genes(acc, x):
        # size() of a null list is null or -1 depending on the session's ANSI setting.
        return acc + F.when(x["genes"].isNull(), F.lit(0)).otherwise(F.size(x["genes"])).cast("bigint")

    reports = _reports(spark, tables_dir)
    items = item_array(ALL_SECTIONS, LABEL_FIELDS + ("genes",))
    with_items = reports.select(F.col("_id").alias("report_id"), F.col("barCode").alias("barcode"), items.alias("_items"))
    return with_items.select(
        "report_id",
        "barcode",
        F.size("_items").cast("bigint").alias("items"),
        F.size(F.filter("_items", accepted)).cast("bigint").alias("accepted"),
        F.aggregate("_items", F.lit(0).cast("bigint"), genes).alias("genes"),
    )


def report_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports, items and genotype entries the distribution and the cell load reject."""
    return reject_rows(_reports(spark, tables_dir))




def genotype_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kits whose reports record more than one genotype at the same locus.

    A kit's DNA does not change between re-issues, so differing genotypes point at a
    sample mix-up or a pipeline error. Genotypes compare exactly (``AG`` and ``GA`` differ);
    blank loci and genotypes are left out. The per-(kit, locus) sets are built with partial
    aggregation and hold at most a handful of genotypes each.
    """
    reports = _reports(spark, tables_dir).where(F.col("barCode").isNotNull())
    items = flatten_items(reports, ALL_SECTIONS, ("genes",), {"report_id": "_id", "barcode": "barCode"}, prune=True)
    genes = items.select("report_id", "barcode", F.inline(F.filter("genes", lambda g: g.isNotNull())))
    genes = genes.where(non_blank("point") & non_blank("genotype"))
    grouped = genes.groupBy("barcode", "point").agg(
        F.sort_array(F.collect_set("genotype")).alias("genotypes"),
        F.count(F.lit(1)).alias("entries"),
        F.countDistinct("report_id").alias("reports"),
    )
    return grouped.where(F.size("genotypes") >= 2)


def shared_item_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names under which several items would be published, and the item that wins.

    Distributions are published keyed by item name, so items sharing a name overwrite each
    other; the greatest item id is the one kept.
    """
    counts = dist.result_counts(distribution_items(_reports(spark, tables_dir)))
    per_item = counts.groupBy("item_id").agg(F.max("name").alias("name"))
    shared = per_item.groupBy("name").agg(F.sort_array(F.collect_list("item_id")).alias("item_ids"))
    return shared.where(F.size("item_ids") >= 2).select("name", "item_ids", F.array_max("item_ids").alias("published_item_id"))



def item_result_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every result an item had for a kit, report by report in issue order, with the result
    of the kit's previous report holding that item and whether it changed.

    Reports are ordered by creation time (null first), then report id. An item listed
    several times in one report counts with its greatest result. A kit that is re-run
    constantly is not ordered in one task: its timeline is cut into chunks of equal size and
    only a per-chunk table carries the last result across chunk boundaries.
    """
    reports = _reports(spark, tables_dir).where(F.col("barCode").isNotNull())
    cols = {"barcode": "barCode", "report_id": "_id", "creation_time": "creationTime"}
    items = distribution_items(reports, cols)
    per_report = items.groupBy("barcode", "item_id", "report_id", "creation_time").agg(F.max("result").alias("result"))
    cut = ordered_chunks(per_report, ["barcode", "item_id", "creation_time", "report_id"])
    ordered = chunked_previous(
        cut, ["barcode", "item_id"], F.struct("creation_time", "report_id"), "result", F.col(CHUNK), "previous_result"
    )
    changed = F.col("previous_result").isNotNull() & (F.col("previous_result") != F.col("result"))
    return ordered.select(
        "barcode", "item_id", "report_id", "creation_time", "result", "previous_result", changed.alias("changed")
    )


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs above return, over views named after
# the input tables. The test suite runs each statement against the same Parquet files.
# ---------------------------------------------------------------------------------------

# Java's white-space characters as an RE2 class: a value is non-blank when it holds a
# character outside this set.
NON_WHITESPACE_CLASS = (
    r"[^\x{09}-\x{0D}\x{1C}-\x{20}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]"
)


def non_blank_sql(expr: str) -> str:
    return f"coalesce(regexp_matches({expr}, '{NON_WHITESPACE_CLASS}'), false)"


def _list_items_sql(section: str, path: str, disease: bool) -> str:
    if disease:
        leaves = "NULL::VARCHAR, NULL::VARCHAR, x.multiple, x.lrNum, x.mutationAdvice, x.resultAdvice"
    else:
        leaves = "x.result, x.changeBriefResult, NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR"
    return (
        f"SELECT r._id, r.barCode, r.productId, r.creationTime, '{section}', NULL::VARCHAR, x._id, x.name, "
        f"{leaves}, x.myGnePoint FROM reports r, unnest(r.{path}) AS t(x) WHERE x IS NOT NULL"
    )


_STANDARD_LEAVES = "x.result, x.changeBriefResult, NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR"

# Every non-null element of the nine item lists, one row each, duplicates kept.
REPORT_ITEMS_SQL = (
    "report_items(report_id, barcode, product_id, creation_time, section, category_id, item_id, name, "
    "result, brief_result, multiple, lr_num, mutation_advice, result_advice, genes) AS (\n"
    + "\nUNION ALL ".join(
        [_list_items_sql(s, p, True) for s, p in DISEASE_SECTIONS]
        + [_list_items_sql(s, p, False) for s, p in STANDARD_SECTIONS]
        + [
            "SELECT r._id, r.barCode, r.productId, r.creationTime, 'fitness_category', NULL::VARCHAR, x._id, x.name, "
            f"{_STANDARD_LEAVES}, x.myGnePoint FROM reports r, unnest(r.{FITNESS_CATEGORIES}) AS t(x) "
            "WHERE x IS NOT NULL",
            "SELECT r._id, r.barCode, r.productId, r.creationTime, 'fitness_detail', c._id, x._id, x.name, "
            f"{_STANDARD_LEAVES}, x.myGnePoint FROM reports r, unnest(r.{FITNESS_CATEGORIES}) AS u(c), "
            "unnest(c.fitnessResultDetails) AS t(x) WHERE c IS NOT NULL AND x IS NOT NULL",
        ]
    )
    + "\n)"
)

# Items with the distribution's result label, kept when id, name and label are non-blank.
LABELLED_ITEMS_SQL = (
    REPORT_ITEMS_SQL
    + """,
labelled AS (
  SELECT report_id, barcode, product_id, creation_time, section, item_id, name,
         CASE WHEN section LIKE 'disease%' THEN coalesce(mutation_advice, '') || coalesce(',' || result_advice, '')
              ELSE result END AS result
  FROM report_items
),
accepted AS (
  SELECT * FROM labelled
  WHERE """
    + non_blank_sql("item_id") + " AND " + non_blank_sql("name") + " AND " + non_blank_sql("result")
    + "\n)"
)

ITEM_RESULT_DISTRIBUTION_SQL = (
    "WITH " + LABELLED_ITEMS_SQL + """,
counts AS (SELECT item_id, result, max(name) AS name, count(*) AS n FROM accepted GROUP BY item_id, result)
SELECT item_id, max(name) OVER w AS name, result, n AS "count", CAST(sum(n) OVER w AS BIGINT) AS total,
       CAST(n AS DOUBLE) * 100 / CAST(sum(n) OVER w AS DOUBLE) AS ratio
FROM counts WINDOW w AS (PARTITION BY item_id)"""
)

_DISEASE_IN = "('disease_high', 'disease_avg', 'disease_low')"

FLATTEN_REPORT_ITEMS_SQL = (
    "WITH " + REPORT_ITEMS_SQL + """
SELECT report_id, barcode, product_id, section, item_id, name, result, brief_result, multiple, lr_num,
       mutation_advice, result_advice, genes
FROM report_items"""
)

FLATTEN_DISEASE_ITEMS_SQL = (
    "WITH " + REPORT_ITEMS_SQL + f"""
SELECT report_id, barcode, section, item_id, name, multiple, lr_num, mutation_advice, result_advice, genes
FROM report_items WHERE section IN {_DISEASE_IN}"""
)

FLATTEN_STANDARD_ITEMS_SQL = (
    "WITH " + REPORT_ITEMS_SQL + """
SELECT report_id, barcode, section, item_id, name, result, brief_result, genes
FROM report_items WHERE section IN ('drug', 'trait', 'inherited', 'nutrition')"""
)

FLATTEN_FITNESS_ITEMS_SQL = (
    "WITH " + REPORT_ITEMS_SQL + """
SELECT report_id, barcode, section, category_id, item_id, name, result, brief_result, genes
FROM report_items WHERE section IN ('fitness_category', 'fitness_detail')"""
)

DISEASE_RESULT_LABELS_SQL = (
    "WITH " + REPORT_ITEMS_SQL + f"""
SELECT report_id, section, item_id, name, coalesce(mutation_advice, '') || coalesce(',' || result_advice, '') AS result
FROM report_items WHERE section IN {_DISEASE_IN}"""
)

NESTED_DISTRIBUTION_SQL = (
    "WITH " + LABELLED_ITEMS_SQL + """,
counts AS (SELECT item_id, result, max(name) AS name, count(*) AS n FROM accepted GROUP BY item_id, result),
totals AS (SELECT item_id, max(name) AS name, sum(n) AS total FROM counts GROUP BY item_id)
SELECT t.item_id, t.name, CAST(t.total AS BIGINT) AS total,
       list({'result': c.result, 'count': c.n, 'ratio': CAST(c.n AS DOUBLE) * 100 / CAST(t.total AS DOUBLE)} ORDER BY c.result) AS results
FROM totals t JOIN counts c USING (item_id)
GROUP BY t.item_id, t.name, t.total"""
)

PROCESSED_ITEM_NAMES_SQL = (
    "WITH " + LABELLED_ITEMS_SQL + """
SELECT DISTINCT name FROM (SELECT item_id, max(name) AS name FROM accepted GROUP BY item_id)"""
)

DISTRIBUTION_BY_PRODUCT_SQL = (
    "WITH " + LABELLED_ITEMS_SQL + """,
counts AS (SELECT product_id, item_id, result, max(name) AS name, count(*) AS n FROM accepted GROUP BY ALL)
SELECT product_id, item_id, max(name) OVER w AS name, result, n AS "count", CAST(sum(n) OVER w AS BIGINT) AS total,
       CAST(n AS DOUBLE) * 100 / CAST(sum(n) OVER w AS DOUBLE) AS ratio
FROM counts WINDOW w AS (PARTITION BY product_id, item_id)"""
)

MONTHLY_ITEM_DISTRIBUTION_SQL = (
    "WITH " + LABELLED_ITEMS_SQL + """,
counts AS (
  SELECT strftime(timezone('UTC', creation_time), '%Y-%m') AS month, item_id, result, max(name) AS name, count(*) AS n
  FROM accepted WHERE creation_time IS NOT NULL GROUP BY ALL)
SELECT month, item_id, max(name) OVER w AS name, result, n AS "count", CAST(sum(n) OVER w AS BIGINT) AS total,
       CAST(n AS DOUBLE) * 100 / CAST(sum(n) OVER w AS DOUBLE) AS ratio
FROM counts WINDOW w AS (PARTITION BY month, item_id)"""
)

# Exact distinct kits per item: what the sketch-based job estimates.
EXACT_ITEM_BARCODES_SQL = (
    "WITH " + LABELLED_ITEMS_SQL + """
SELECT item_id, count(DISTINCT barcode) AS barcodes FROM accepted GROUP BY item_id"""
)

GENOTYPE_DISTRIBUTION_SQL = (
    "WITH " + REPORT_ITEMS_SQL + """,
genes AS (
  SELECT g.point, g.genotype FROM report_items, unnest(genes) AS t(g)
  WHERE """ + non_blank_sql("g.point") + " AND " + non_blank_sql("g.genotype") + """
),
counts AS (SELECT point, genotype, count(*) AS n FROM genes GROUP BY ALL)
SELECT point, genotype, n AS "count", CAST(sum(n) OVER w AS BIGINT) AS total,
       CAST(n AS DOUBLE) * 100 / CAST(sum(n) OVER w AS DOUBLE) AS ratio
FROM counts WINDOW w AS (PARTITION BY point)"""
)

LATEST_REPORT_PER_BARCODE_SQL = """
SELECT barCode AS barcode, _id AS report_id, productId AS product_id, creationTime AS creation_time, report_count
FROM (
  SELECT *, row_number() OVER (PARTITION BY barCode ORDER BY creationTime DESC NULLS LAST, _id DESC) AS rn,
         count(*) OVER (PARTITION BY barCode) AS report_count
  FROM reports WHERE barCode IS NOT NULL
) WHERE rn = 1"""

REISSUE_RESULT_CHANGES_SQL = (
    "WITH " + LABELLED_ITEMS_SQL + """,
ordered AS (
  SELECT barCode AS barcode, _id,
         row_number() OVER (PARTITION BY barCode ORDER BY creationTime DESC NULLS LAST, _id DESC) AS rn
  FROM reports WHERE barCode IS NOT NULL
),
pairs AS (
  SELECT l.barcode, p._id AS previous_report_id, l._id AS latest_report_id
  FROM ordered l JOIN ordered p ON l.barcode = p.barcode AND l.rn = 1 AND p.rn = 2
),
per_report AS (SELECT report_id, item_id, max(result) AS result FROM accepted GROUP BY ALL),
prev AS (SELECT pairs.*, item_id, result FROM pairs JOIN per_report ON report_id = previous_report_id),
last AS (SELECT pairs.*, item_id, result FROM pairs JOIN per_report ON report_id = latest_report_id)
SELECT coalesce(prev.barcode, last.barcode) AS barcode, coalesce(prev.item_id, last.item_id) AS item_id,
       coalesce(prev.previous_report_id, last.previous_report_id) AS previous_report_id,
       coalesce(prev.latest_report_id, last.latest_report_id) AS latest_report_id,
       prev.result AS previous_result, last.result AS latest_result
FROM prev FULL OUTER JOIN last ON prev.barcode = last.barcode AND prev.item_id = last.item_id
WHERE prev.result IS DISTINCT FROM last.result"""
)

REPORT_SECTION_COUNTS_SQL = (
    "WITH " + LABELLED_ITEMS_SQL + """,
item_counts AS (SELECT report_id, count(*) AS items, sum(coalesce(len(genes), 0)) AS genes FROM report_items GROUP BY ALL),
accepted_counts AS (SELECT report_id, count(*) AS accepted FROM accepted GROUP BY ALL)
SELECT r._id AS report_id, r.barCode AS barcode, coalesce(i.items, 0)::BIGINT AS items,
       coalesce(a.accepted, 0)::BIGINT AS accepted, coalesce(i.genes, 0)::BIGINT AS genes
FROM reports r LEFT JOIN item_counts i ON i.report_id = r._id LEFT JOIN accepted_counts a ON a.report_id = r._id"""
)

REPORT_REJECTS_SQL = (
    "WITH " + REPORT_ITEMS_SQL + """,
checked AS (
  SELECT *,
    CASE WHEN NOT """ + non_blank_sql("item_id") + """ THEN 'blank_id'
         WHEN NOT """ + non_blank_sql("name") + """ THEN 'blank_name'
         WHEN NOT """ + non_blank_sql(
        f"CASE WHEN section IN {_DISEASE_IN} THEN coalesce(mutation_advice, '') || coalesce(',' || result_advice, '') ELSE result END"
    ) + """ THEN 'blank_result' END AS dist_reason,
    CASE WHEN NOT """ + non_blank_sql("item_id") + """ THEN 'blank_id'
         WHEN NOT """ + non_blank_sql("name") + f""" THEN 'blank_name'
         WHEN section NOT IN {_DISEASE_IN} AND NOT """ + non_blank_sql("result") + """ THEN 'blank_result' END AS load_reason
  FROM report_items
)
SELECT 'distribution' AS purpose, _id AS report_id, NULL AS section, NULL AS item_id, NULL AS point, 'no_result_detail' AS reason
FROM reports WHERE resultDetail IS NULL
UNION ALL SELECT 'load', _id, NULL, NULL, NULL, 'no_result_detail' FROM reports WHERE resultDetail IS NULL
UNION ALL SELECT 'load', _id, NULL, NULL, NULL, 'no_barcode' FROM reports WHERE barCode IS NULL
UNION ALL SELECT 'distribution', report_id, section, item_id, NULL, dist_reason FROM checked WHERE dist_reason IS NOT NULL
UNION ALL SELECT 'load', report_id, section, item_id, NULL, load_reason FROM checked
  WHERE barcode IS NOT NULL AND load_reason IS NOT NULL
UNION ALL SELECT 'load', report_id, section, item_id, g.point, 'bad_genotype'
  FROM checked, unnest(genes) AS t(g)
  WHERE barcode IS NOT NULL AND load_reason IS NULL AND (g IS NULL OR g.point IS NULL OR g.genotype IS NULL)"""
)

GENOTYPE_CONFLICTS_SQL = (
    "WITH " + REPORT_ITEMS_SQL + """,
genes AS (
  SELECT report_id, barcode, g.point, g.genotype FROM report_items, unnest(genes) AS t(g)
  WHERE barcode IS NOT NULL AND """ + non_blank_sql("g.point") + " AND " + non_blank_sql("g.genotype") + """
)
SELECT barcode, point, list_sort(list(DISTINCT genotype)) AS genotypes, count(*) AS entries, count(DISTINCT report_id) AS reports
FROM genes GROUP BY barcode, point HAVING count(DISTINCT genotype) >= 2"""
)

SHARED_ITEM_NAMES_SQL = (
    "WITH " + LABELLED_ITEMS_SQL + """,
per_item AS (SELECT item_id, max(name) AS name FROM accepted GROUP BY item_id)
SELECT name, list_sort(list(item_id)) AS item_ids, max(item_id) AS published_item_id
FROM per_item GROUP BY name HAVING count(*) >= 2"""
)

ITEM_RESULT_HISTORY_SQL = (
    "WITH " + LABELLED_ITEMS_SQL + """,
per_report AS (
  SELECT barcode, item_id, report_id, creation_time, max(result) AS result
  FROM accepted WHERE barcode IS NOT NULL GROUP BY ALL)
SELECT barcode, item_id, report_id, creation_time, result,
       lag(result) OVER w AS previous_result,
       coalesce(lag(result) OVER w <> result, false) AS changed
FROM per_report
WINDOW w AS (PARTITION BY barcode, item_id ORDER BY creation_time ASC NULLS FIRST, report_id)"""
)
