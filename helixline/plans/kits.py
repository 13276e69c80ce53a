"""Kits compared with each other: the genotype matrix and risk percentiles."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helixline.functions.columns import non_blank
from helixline.operators.genotypes import kit_genotypes
from helixline.operators.items import DISEASE_NAMES, current_reports, flatten_items
from helixline.operators.ordered import CHUNK, chunked_positions, chunked_running_sum, ordered_chunks
from helixline.plans.reports import REPORT_ITEMS_SQL, non_blank_sql
from helixline.session import checkpoint_root, work_path
from helixline.sources.tables import read_table

MISSING = "-"  # a kit without a call at a locus


def export_genotype_matrix(reports: DataFrame, folder: str) -> None:
    """Write all kits' genotypes as a matrix: ``folder/points`` names its columns, ``folder/kits`` holds its rows.

    A point's reference letter is the most frequent one in its calls, ties going to the first of the alphabet.
    A kit's row has one character a point, in the order of ``position``: how many of the two letters
    differ from the reference, or ``-`` where the kit has no genotype or contradicting ones.
    """
    spark = reports.sparkSession
    checkpoint_root(spark)
    calls = kit_genotypes(reports).where("low = high").select("barcode", "point", F.col("low").alias("genotype")).checkpoint()
    letters = calls.select("point", F.explode(F.array(F.substring("genotype", 1, 1), F.substring("genotype", 2, 1))).alias("letter"))
    counts = letters.groupBy("point", "letter").agg(F.count(F.lit(1)).alias("n"))
    points = counts.groupBy("point").agg(F.min(F.struct(-F.col("n"), "letter"))["letter"].alias("reference"))
    placed = chunked_positions(ordered_chunks(points, ["point"]), [], [F.col("point")], F.col(CHUNK), "position", "points")
    placed.select("position", "point", "reference", "points").orderBy("position").write.parquet(f"{folder}/points")

    differing = F.length(F.replace("genotype", "reference", F.lit(""))).cast("string")
    marks = calls.join(spark.read.parquet(f"{folder}/points"), "point").select("barcode", "points", F.struct("position", differing.alias("mark")).alias("call"))
    kits = marks.groupBy("barcode").agg(F.sort_array(F.collect_list("call")).alias("found"), F.max("points").cast("int").alias("points"))

    def written(call: Column, i: Column) -> Column:
        """The call's mark behind one dash for each point skipped since the call before."""
        before = F.coalesce(F.get("found", i - 1)["position"], F.lit(-1))
        return F.concat(F.repeat(F.lit(MISSING), (call["position"] - before - 1).cast("int")), call["mark"])

    line = F.rpad(F.array_join(F.transform("found", written), ""), F.col("points"), MISSING)
    kits.select("barcode", line.alias("calls"), F.size("found").cast("bigint").alias("called")).write.parquet(f"{folder}/kits")


def genotype_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of the genotype matrix over all reports, read back from the export."""
    folder = work_path(spark, "genotype_matrix", f"run-{time.time_ns()}")
    export_genotype_matrix(read_table(spark, tables_dir, "reports"), folder)
    return spark.read.parquet(f"{folder}/kits")


def risk_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per kit and disease item of its current report, the share of the other kits with a lower risk.

    Kits are first counted per item and risk. Only these counts are put in order, so an item that every kit has
    is not sorted in one task, and kits with equal risks get equal percentiles.
    """
    reports = current_reports(read_table(spark, tables_dir, "reports"))
    items = flatten_items(reports, DISEASE_NAMES, ("item_id", "multiple"), {"barcode": "barCode"}, prune=True)
    number = F.when(F.col("multiple").rlike(r"^[0-9]+(\.[0-9]+)?\z"), F.col("multiple").try_cast("double"))
    checkpoint_root(spark)
    risks = items.where(non_blank("item_id")).groupBy("barcode", "item_id").agg(F.max(number).alias("multiple")).where("multiple is not null").checkpoint()
    levels = ordered_chunks(risks.groupBy("item_id", "multiple").agg(F.count(F.lit(1)).alias("n")), ["item_id", "multiple"])
    ranked = chunked_running_sum(levels, ["item_id"], [F.col("multiple")], F.col("n"), F.col(CHUNK), "up_to", "kits")
    lower = ranked.select("item_id", "multiple", "kits", (F.col("up_to") - F.col("n")).alias("lower"))
    return risks.join(lower, ["item_id", "multiple"]).select(
        "barcode", "item_id", "multiple", "kits", "lower", F.try_divide(F.col("lower") * 100, F.col("kits") - 1).alias("percentile"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the jobs above.
# ---------------------------------------------------------------------------------------

GENOTYPE_MATRIX_SQL = (
    "WITH " + REPORT_ITEMS_SQL + """,
entries AS (SELECT i.barcode, g.point, array_to_string(list_sort(string_split(g.genotype, '')), '') AS genotype
            FROM report_items i, unnest(i.genes) AS t(g)
            WHERE i.barcode IS NOT NULL AND regexp_full_match(g.genotype, '[ACGT]{2}') AND """ + non_blank_sql("g.point") + """),
calls AS (SELECT barcode, point, max(genotype) AS genotype FROM entries GROUP BY ALL HAVING count(DISTINCT genotype) = 1),
letters AS (SELECT point, letter, count(*) AS n FROM (SELECT point, unnest(string_split(genotype, '')) AS letter FROM calls) GROUP BY ALL),
points AS (SELECT point, letter AS reference FROM letters QUALIFY row_number() OVER (PARTITION BY point ORDER BY n DESC, letter) = 1),
kits AS (SELECT DISTINCT barcode FROM calls)
SELECT k.barcode, string_agg(coalesce(CAST(length(replace(c.genotype, p.reference, '')) AS VARCHAR), '-'), '' ORDER BY p.point) AS calls, count(c.genotype) AS called
FROM kits k CROSS JOIN points p LEFT JOIN calls c ON c.barcode = k.barcode AND c.point = p.point GROUP BY k.barcode"""
)

RISK_PERCENTILES_SQL = (
    "WITH " + REPORT_ITEMS_SQL + """,
current AS (SELECT _id FROM reports WHERE barCode IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY barCode ORDER BY creationTime DESC NULLS LAST, _id DESC) = 1),
risks AS (SELECT barcode, item_id, max(CAST(multiple AS DOUBLE)) AS multiple FROM report_items
          WHERE report_id IN (SELECT _id FROM current) AND section LIKE 'disease%' AND regexp_full_match(multiple, '[0-9]+([.][0-9]+)?')
            AND """ + non_blank_sql("item_id") + """ GROUP BY ALL),
ranked AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS kits, rank() OVER (PARTITION BY item_id ORDER BY multiple) - 1 AS lower FROM risks)
SELECT barcode, item_id, multiple, kits, lower, lower * 100 / nullif(kits - 1, 0) AS percentile FROM ranked"""
)
