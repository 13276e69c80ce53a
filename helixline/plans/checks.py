"""Quality checks over reports and logs: what changed, what disagrees and what goes together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helixline.functions.columns import non_blank
from helixline.operators import distribution as dist
from helixline.operators import logs as L
from helixline.operators.genotypes import kit_genotypes
from helixline.operators.items import (
    ALL_SECTIONS, DISEASE_NAMES, accepted_for_distribution, current_reports, disease_label, distribution_items, flatten_items,
)
from helixline.plans.logs import LOG_DOCUMENTS_SQL
from helixline.plans.reports import LABELLED_ITEMS_SQL, REPORT_ITEMS_SQL, non_blank_sql, utc_month
from helixline.session import checkpoint_root
from helixline.sources.tables import read_table

COUNTERS = range(2, 12)  # fields of an item-count line that hold counters
ITEMS_PER_SHARE = 100  # items of a kit that are paired with the kit's other items in one task
# The letters of readable genotypes.
LETTERS = ("A", "C", "G", "T")


def item_count_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, month and counter field of the item-count log, the counter's sum.

    Equal lines of several files are one entry. An entry with a counter that isn't one to nine digits, or
    without a month, is left out whole.
    """
    lines = L.classify(read_table(spark, tables_dir, "log_lines").select("value")).where("type = 'item_count'")
    counters = F.slice("_f", COUNTERS.start + 1, len(COUNTERS))
    sound = F.forall(counters, lambda c: c.rlike(r"^[0-9]{1,9}\z")) & F.get("_f", 12).rlike(r"^[0-9]{4}-[0-9]{2}")
    entries = lines.select("value").distinct().select(F.split(F.rtrim("value", F.lit("\t")), "\t").alias("_f")).where(sound)
    rows = entries.select(F.get("_f", 1).alias("product"), F.substring(F.get("_f", 12), 1, 7).alias("month"), F.posexplode(counters))
    return rows.groupBy("product", "month", (F.col("pos") + COUNTERS.start).alias("position")).agg(
        F.sum(F.col("col").cast("bigint")).alias("total"), F.count(F.lit(1)).alias("entries"))


def kit_result_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per kit, the accepted items of its current report that no removal line names.

    The current report is the latest created, then that with the greatest id.
    """
    items = distribution_items(current_reports(read_table(spark, tables_dir, "reports")))
    sheet = items.groupBy("barcode", "item_id", "report_id", "product_id").agg(F.max("name").alias("name"), F.max("result").alias("result"))
    removals = L.classify(read_table(spark, tables_dir, "log_lines")).where("type = 'remove'")
    removed = removals.select(F.get("_f", 1).alias("barcode"), F.get("_f", 4).alias("item_id")).distinct()
    return sheet.join(removed, ["barcode", "item_id"], "left_anti").select("barcode", "item_id", "report_id", "product_id", "name", "result")


def genotype_result_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items reported with different results for one profile: the same set of genotypes.

    A profile is written as the sorted, distinct ``point=genotype`` of an item. Occurrences are counted per
    result first, so a common item costs one row per result; ties for the usual result go to the greatest.
    """
    fields = ("section", "item_id", "name", "result", "mutation_advice", "result_advice", "genes")
    items = flatten_items(read_table(spark, tables_dir, "reports"), ALL_SECTIONS, fields)
    label = F.when(F.col("section").isin(*DISEASE_NAMES), disease_label(F.col("mutation_advice"), F.col("result_advice"))).otherwise(F.col("result"))
    typed = F.filter("genes", lambda g: non_blank(g["point"]) & non_blank(g["genotype"]))
    texts = F.array_sort(F.array_distinct(F.transform(typed, lambda g: F.concat(g["point"], F.lit("="), g["genotype"]))))
    known = items.withColumn("result", label).where(accepted_for_distribution() & (F.size(typed) > 0))
    counts = known.select("item_id", F.array_join(texts, ",").alias("profile"), "result").groupBy("item_id", "profile", "result").agg(F.count(F.lit(1)).alias("n"))
    found = counts.groupBy("item_id", "profile").agg(
        F.count(F.lit(1)).alias("results"), F.sum("n").alias("occurrences"), F.max(F.struct("n", "result")).alias("_u"))
    return found.where("results >= 2").select(
        "item_id", "profile", "results", "occurrences", F.col("_u.result").alias("usual_result"), F.col("_u.n").alias("usual_count"))


def locus_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per locus: kits typed, kits with conflicting genotypes, and observed against expected heterozygosity.

    Genotypes are compared without regard to the order of their two letters. Each kit is reduced to one row
    per locus first, so re-run kits count once. Far more or fewer mixed genotypes than the letters'
    frequencies let expect are a sign of bad typing.
    """
    kits = kit_genotypes(read_table(spark, tables_dir, "reports"))
    typed = F.col("low") == F.col("high")
    counts = kits.groupBy("point").agg(
        F.count(F.lit(1)).alias("kits"), F.count_if(typed).alias("typed"), F.count_if(F.col("low") != F.col("high")).alias("conflicting"),
        F.count_if(typed & (F.substring("low", 1, 1) != F.substring("low", 2, 1))).alias("heterozygous"),
        *[F.coalesce(F.sum(F.when(typed, 2 - F.length(F.replace("low", F.lit(x), F.lit(""))))), F.lit(0)).alias(x) for x in LETTERS])
    share = [F.try_divide(F.col(x), 2 * F.col("typed")) for x in LETTERS]
    rated = counts.withColumn("observed", F.try_divide("heterozygous", "typed")).withColumn("expected", 1 - sum((s * s for s in share[1:]), share[0] * share[0]))
    # With one letter only, nothing mixed is expected; the sum of squares is then exactly one.
    return rated.select("point", "kits", "typed", "conflicting", "heterozygous", "observed", "expected", F.try_divide("observed", "expected").alias("ratio"))


def result_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each item's result shares moved since the last earlier month in which it occurred.

    The shift is half the sum of the absolute differences of all shares: 0 for equal shares, 1 for no result
    in common. Every month's counts are sent to the next month of the item, where present and previous
    counts of a result meet in one aggregation.
    """
    items = distribution_items(read_table(spark, tables_dir, "reports").where(F.col("creationTime").isNotNull()), {"month": "creationTime"})
    months = items.select("item_id", utc_month(F.col("month")).alias("month"), "name", "result")
    counts = dist.result_counts(months, ("month",)).select("item_id", "month", "result", "count")
    checkpoint_root(spark)
    counts = counts.checkpoint()
    by_item = Window.partitionBy("item_id").orderBy("month")  # one row per month
    totals = counts.groupBy("item_id", "month").agg(F.sum("count").alias("occurrences")).select(
        "*", F.lag("month").over(by_item).alias("previous_month"), F.lag("occurrences").over(by_item).alias("previous_occurrences"), F.lead("month").over(by_item).alias("next_month"))
    totals = totals.checkpoint()
    shares = counts.join(totals, ["item_id", "month"]).withColumn("share", F.col("count") / F.col("occurrences"))
    now = shares.where("previous_month is not null").select("item_id", "month", "result", "share")
    before = shares.where("next_month is not null").select("item_id", F.col("next_month").alias("month"), "result", (-F.col("share")).alias("share"))
    moved = now.unionByName(before).groupBy("item_id", "month", "result").agg(F.sum("share").alias("change"))
    shifts = moved.groupBy("item_id", "month").agg((F.sum(F.abs("change")) / 2).alias("shift"))
    return totals.where("previous_month is not null").join(shifts, ["item_id", "month"]).select(
        "item_id", "month", "previous_month", "occurrences", "previous_occurrences", "shift")


def removal_associations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of items removed for the same kits, and how much more often than chance (``lift``).

    Kits are grouped by their set of removed items first, so a set that many kits share is paired once. A set's
    rows join with themselves on set and a share of its items: the pairs of a set with very many
    items arise in as many tasks as it has shares, and no list of pairs is ever built.
    """
    removals = L.classify(read_table(spark, tables_dir, "log_lines")).where("type = 'remove'")
    pairs = removals.select(F.get("_f", 1).alias("barcode"), F.get("_f", 4).alias("item")).where("barcode != '' and item != ''")
    sets = pairs.groupBy("barcode").agg(F.array_sort(F.collect_set("item")).alias("items")).groupBy("items").agg(F.count(F.lit(1)).alias("kits"))
    checkpoint_root(spark)
    sets = sets.withColumn("set", F.monotonically_increasing_id()).checkpoint()
    members = sets.select("set", "kits", F.posexplode("items").alias("at", "item"))
    kits = members.groupBy("item").agg(F.sum("kits").alias("n")).checkpoint()
    # Of each set, item number k meets the items after it; every item is sent to the shares of those before it.
    shares = F.ceil(F.size("items") / ITEMS_PER_SHARE).cast("int")
    right = sets.select("set", F.explode(F.sequence(F.lit(0), shares - 1)).alias("share"), "items").select("set", "share", F.posexplode("items").alias("right_at", "item_b"))
    left = members.select("set", F.floor(F.col("at") / ITEMS_PER_SHARE).cast("int").alias("share"), "at", F.col("item").alias("item_a"), "kits")
    both = left.join(right, ["set", "share"]).where("right_at > at").groupBy("item_a", "item_b").agg(F.sum("kits").alias("kits_both"))
    total = sets.agg(F.sum("kits")).first()[0]
    found = both.join(kits.select(F.col("item").alias("item_a"), F.col("n").alias("kits_a")), "item_a").join(kits.select(F.col("item").alias("item_b"), F.col("n").alias("kits_b")), "item_b")
    lift = F.col("kits_both") * F.lit(total).cast("double") / (F.col("kits_a").cast("double") * F.col("kits_b"))
    return found.select("item_a", "item_b", "kits_a", "kits_b", "kits_both", lift.alias("lift"))

# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the jobs above.
# ---------------------------------------------------------------------------------------

ITEM_COUNT_TRENDS_SQL = (
    "WITH " + LOG_DOCUMENTS_SQL + """,
entries AS (SELECT DISTINCT l.value, t.f FROM typed t JOIN log_lines l USING (line_id) WHERE t.type = 'item_count'),
sound AS (SELECT f FROM entries WHERE len(list_filter(f[3:12], lambda c: regexp_full_match(c, '[0-9]{1,9}'))) = 10 AND regexp_matches(f[13], '^[0-9]{4}-[0-9]{2}'))
SELECT f[2] AS product, left(f[13], 7) AS month, p.position::INT AS position, CAST(sum(CAST(f[p.position + 1] AS BIGINT)) AS BIGINT) AS total, count(*) AS entries
FROM sound, range(2, 12) AS p(position) GROUP BY ALL"""
)

KIT_RESULT_SHEET_SQL = (
    "WITH " + LOG_DOCUMENTS_SQL + ",\n" + LABELLED_ITEMS_SQL + """,
current AS (SELECT barCode, _id FROM reports WHERE barCode IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY barCode ORDER BY creationTime DESC NULLS LAST, _id DESC) = 1)
SELECT a.barcode, a.item_id, a.report_id, a.product_id, max(a.name) AS name, max(a.result) AS result
FROM (SELECT a.*, r.productId AS product_id FROM accepted a JOIN reports r ON r._id = a.report_id) a JOIN current c ON c._id = a.report_id
WHERE NOT EXISTS (SELECT 1 FROM typed t WHERE t.type = 'remove' AND t.f[2] = a.barcode AND t.f[5] = a.item_id)
GROUP BY ALL"""
)

GENOTYPE_RESULT_CONFLICTS_SQL = (
    "WITH " + REPORT_ITEMS_SQL + """,
labelled AS (
  SELECT item_id, name, CASE WHEN section LIKE 'disease%' THEN coalesce(mutation_advice, '') || coalesce(',' || result_advice, '') ELSE result END AS result,
         list_filter(genes, lambda g: """ + non_blank_sql("g.point") + " AND " + non_blank_sql("g.genotype") + """) AS genes
  FROM report_items),
counts AS (
  SELECT item_id, array_to_string(list_sort(list_distinct(list_transform(genes, lambda g: g.point || '=' || g.genotype))), ',') AS profile, result, count(*) AS n
  FROM labelled WHERE len(genes) > 0 AND """ + non_blank_sql("item_id") + " AND " + non_blank_sql("name") + " AND " + non_blank_sql("result") + """
  GROUP BY ALL)
SELECT item_id, profile, count(*) AS results, CAST(sum(n) AS BIGINT) AS occurrences, arg_max(result, (n, result)) AS usual_result, max(n) AS usual_count
FROM counts GROUP BY item_id, profile HAVING count(*) >= 2"""
)

LOCUS_QUALITY_SQL = (
    "WITH " + REPORT_ITEMS_SQL + """,
entries AS (SELECT i.barcode, g.point, CASE WHEN regexp_full_match(g.genotype, '[ACGT]{2}')
              THEN least(left(g.genotype, 1), right(g.genotype, 1)) || greatest(left(g.genotype, 1), right(g.genotype, 1)) END AS genotype
            FROM report_items i, unnest(i.genes) AS t(g) WHERE i.barcode IS NOT NULL AND """ + non_blank_sql("g.point") + """),
kits AS (SELECT point, barcode, count(DISTINCT genotype) AS n, max(genotype) AS genotype FROM entries GROUP BY ALL),
letters AS (SELECT point, letter, count(*) AS n FROM (SELECT point, unnest(string_split(genotype, '')) AS letter FROM kits WHERE n = 1) GROUP BY ALL),
frequencies AS (SELECT point, 1 - sum(n * n) / CAST(sum(n) * sum(n) AS DOUBLE) AS expected FROM letters GROUP BY point),
counted AS (SELECT point, count(*) AS kits, count(*) FILTER (WHERE n = 1) AS typed, count(*) FILTER (WHERE n > 1) AS conflicting,
              count(*) FILTER (WHERE n = 1 AND left(genotype, 1) <> right(genotype, 1)) AS heterozygous FROM kits GROUP BY point)
SELECT point, kits, typed, conflicting, heterozygous, heterozygous / nullif(typed, 0) AS observed, expected,
       heterozygous / nullif(typed, 0) / nullif(expected, 0) AS ratio
FROM counted LEFT JOIN frequencies USING (point)"""
)

RESULT_SHIFT_SQL = (
    "WITH " + LABELLED_ITEMS_SQL + """,
counts AS (SELECT item_id, strftime(creation_time, '%Y-%m') AS month, result, count(*) AS n FROM accepted WHERE creation_time IS NOT NULL GROUP BY ALL),
totals AS (SELECT item_id, month, CAST(sum(n) AS BIGINT) AS occurrences FROM counts GROUP BY ALL),
steps AS (SELECT *, lag(month) OVER w AS previous_month, lag(occurrences) OVER w AS previous_occurrences FROM totals WINDOW w AS (PARTITION BY item_id ORDER BY month)),
results AS (SELECT DISTINCT s.item_id, s.month, c.result FROM steps s JOIN counts c ON c.item_id = s.item_id AND c.month IN (s.month, s.previous_month))
SELECT s.item_id, s.month, s.previous_month, s.occurrences, s.previous_occurrences,
       sum(abs(coalesce(a.n, 0) / s.occurrences - coalesce(b.n, 0) / s.previous_occurrences)) / 2 AS shift
FROM steps s JOIN results r USING (item_id, month) LEFT JOIN counts a USING (item_id, month, result)
LEFT JOIN counts b ON b.item_id = s.item_id AND b.month = s.previous_month AND b.result = r.result
WHERE s.previous_month IS NOT NULL GROUP BY ALL"""
)

REMOVAL_ASSOCIATIONS_SQL = (
    "WITH " + LOG_DOCUMENTS_SQL + """,
removed AS (SELECT DISTINCT f[2] AS barcode, f[5] AS item FROM typed WHERE type = 'remove' AND f[2] <> '' AND f[5] <> ''),
kits AS (SELECT item, count(*) AS n FROM removed GROUP BY item),
total AS (SELECT count(DISTINCT barcode) AS n FROM removed)
SELECT a.item AS item_a, b.item AS item_b, ka.n AS kits_a, kb.n AS kits_b, count(*) AS kits_both,
       count(*) * max(total.n) / CAST(ka.n * kb.n AS DOUBLE) AS lift
FROM total, removed a JOIN removed b ON a.barcode = b.barcode AND a.item < b.item JOIN kits ka ON ka.item = a.item JOIN kits kb ON kb.item = b.item
GROUP BY a.item, b.item, ka.n, kb.n"""
)
