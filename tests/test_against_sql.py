"""Every job with reference SQL returns exactly what the SQL states, at sf0.01 and on the
small tables full of nulls, repeats and odd keys."""

import pytest

from helixline.plans import audits, cells, checks, erasure, keyed, kits, lasting, logs, relational, reports, streams
from tests.compare import assert_same

# (job, reference SQL, options): "maps" compares map columns by entries; other options name
# columns left out because they hold a processing time, a run-time version or an estimate.
CASES = [
    (reports.item_result_distribution, reports.ITEM_RESULT_DISTRIBUTION_SQL, ()),
    (reports.nested_distribution, reports.NESTED_DISTRIBUTION_SQL, ()),
    (reports.processed_item_names, reports.PROCESSED_ITEM_NAMES_SQL, ()),
    (reports.distribution_by_product, reports.DISTRIBUTION_BY_PRODUCT_SQL, ()),
    (reports.monthly_item_distribution, reports.MONTHLY_ITEM_DISTRIBUTION_SQL, ()),
    (reports.genotype_distribution, reports.GENOTYPE_DISTRIBUTION_SQL, ()),
    (reports.latest_report_per_barcode, reports.LATEST_REPORT_PER_BARCODE_SQL, ()),
    (reports.reissue_result_changes, reports.REISSUE_RESULT_CHANGES_SQL, ()),
    (reports.report_section_counts, reports.REPORT_SECTION_COUNTS_SQL, ()),
    (reports.report_rejects, reports.REPORT_REJECTS_SQL, ()),
    (reports.flatten_report_items, reports.FLATTEN_REPORT_ITEMS_SQL, ()),
    (reports.flatten_disease_items, reports.FLATTEN_DISEASE_ITEMS_SQL, ()),
    (reports.flatten_standard_items, reports.FLATTEN_STANDARD_ITEMS_SQL, ()),
    (reports.flatten_fitness_items, reports.FLATTEN_FITNESS_ITEMS_SQL, ()),
    (reports.disease_result_labels, reports.DISEASE_RESULT_LABELS_SQL, ()),
    (reports.genotype_conflicts, reports.GENOTYPE_CONFLICTS_SQL, ()),
    (reports.shared_item_names, reports.SHARED_ITEM_NAMES_SQL, ()),
    (reports.item_result_history, reports.ITEM_RESULT_HISTORY_SQL, ()),
    (cells.standard_item_cells, cells.STANDARD_ITEM_CELLS_SQL, ()),
    (cells.disease_item_cells, cells.DISEASE_ITEM_CELLS_SQL, ()),
    (cells.genotype_cells, cells.GENOTYPE_CELLS_SQL, ()),
    (cells.report_cell_load, cells.REPORT_CELL_LOAD_SQL, ()),
    (cells.newest_cells, cells.NEWEST_CELLS_SQL, ()),
    (cells.row_cell_maps, cells.ROW_CELL_MAPS_SQL, ("maps",)),
    (cells.cell_table_export, cells.CELL_TABLE_EXPORT_SQL, ()),
    (cells.cell_table_drift, cells.CELL_TABLE_DRIFT_SQL, ()),
    (cells.incremental_report_load, cells.INCREMENTAL_REPORT_LOAD_SQL, ()),
    (cells.bulk_line_rejects, cells.BULK_LINE_REJECTS_SQL, ()),
    (cells.before_after_bulk_load, cells.BEFORE_AFTER_BULK_LOAD_SQL, ("version",)),
    (logs.classify_log_lines, logs.CLASSIFY_LOG_LINES_SQL, ()),
    (logs.report_log_backfill, logs.REPORT_LOG_BACKFILL_SQL, ("date",)),
    (logs.duplicate_log_ids, logs.DUPLICATE_LOG_IDS_SQL, ()),
    (logs.log_document_counts, logs.LOG_DOCUMENT_COUNTS_SQL, ()),
    (logs.barcode_log_activity, logs.BARCODE_LOG_ACTIVITY_SQL, ()),
    (logs.removal_summary_backfill, logs.REMOVAL_SUMMARY_BACKFILL_SQL, ("date",)),
    (logs.removed_item_popularity, logs.REMOVED_ITEM_POPULARITY_SQL, ()),
    (logs.removed_items_in_reports, logs.REMOVED_ITEMS_IN_REPORTS_SQL, ()),
    (logs.late_log_lines, logs.LATE_LOG_LINES_SQL, ()),
    (logs.event_delivery_quality, logs.EVENT_DELIVERY_QUALITY_SQL, ()),
    (logs.removal_reasons, logs.REMOVAL_REASONS_SQL, ()),
    (logs.inherited_variant_changes, logs.INHERITED_VARIANT_CHANGES_SQL, ()),
    (lasting.log_table_snapshots, lasting.LOG_TABLE_SNAPSHOTS_SQL, ()),
    (checks.item_count_trends, checks.ITEM_COUNT_TRENDS_SQL, ()),
    (checks.kit_result_sheet, checks.KIT_RESULT_SHEET_SQL, ()),
    (checks.genotype_result_conflicts, checks.GENOTYPE_RESULT_CONFLICTS_SQL, ()),
    (checks.locus_quality, checks.LOCUS_QUALITY_SQL, ()),
    (checks.result_shift, checks.RESULT_SHIFT_SQL, ()),
    (checks.removal_associations, checks.REMOVAL_ASSOCIATIONS_SQL, ()),
    (kits.genotype_matrix, kits.GENOTYPE_MATRIX_SQL, ()),
    (kits.risk_percentiles, kits.RISK_PERCENTILES_SQL, ()),
    (audits.variant_recontact, audits.VARIANT_RECONTACT_SQL, ()),
    (audits.removal_sessions, audits.REMOVAL_SESSIONS_SQL, ()),
    (erasure.consent_erasure, erasure.CONSENT_ERASURE_SQL, ()),
    (relational.member_history, relational.MEMBER_HISTORY_SQL, ()),
    (streams.removals_by_hour, streams.REMOVALS_BY_HOUR_SQL, ()),
    (relational.jdbc_table_load, relational.JDBC_TABLE_LOAD_SQL, ()),
    (relational.person_file_query, relational.PERSON_FILE_QUERY_SQL, ()),
    (relational.person_line_rejects, relational.PERSON_LINE_REJECTS_SQL, ()),
    (relational.catalog_table_list, relational.CATALOG_TABLE_LIST_SQL, ()),
    (relational.word_length_udf, relational.WORD_LENGTH_UDF_SQL, ()),
    (keyed.counter_running_totals, keyed.COUNTER_RUNNING_TOTALS_SQL, ()),
    (keyed.counter_final_values, keyed.COUNTER_FINAL_VALUES_SQL, ()),
    (keyed.collection_sizes, keyed.COLLECTION_SIZES_SQL, ()),
    (keyed.sorted_set_rank_slice, keyed.SORTED_SET_RANK_SLICE_SQL, ()),
    (keyed.score_range_page, keyed.SCORE_RANGE_PAGE_SQL, ()),
    (keyed.score_range_drop, keyed.SCORE_RANGE_DROP_SQL, ()),
    (keyed.score_union_store, keyed.SCORE_UNION_STORE_SQL, ()),
    (keyed.cache_lookup, keyed.CACHE_LOOKUP_SQL, ()),
    (keyed.cache_key_exists, keyed.CACHE_KEY_EXISTS_SQL, ()),
    (keyed.cache_delete_keys, keyed.CACHE_DELETE_KEYS_SQL, ()),
    (keyed.cache_key_match, keyed.CACHE_KEY_MATCH_SQL, ()),
    (keyed.cache_expiry, keyed.CACHE_EXPIRY_SQL, ()),
    (keyed.cache_json_decode, keyed.CACHE_JSON_DECODE_SQL, ()),
    (keyed.published_distribution_drift, keyed.PUBLISHED_DISTRIBUTION_DRIFT_SQL, ()),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,options", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql, options):
    tables = f"{data_root}/{folder}"
    drop = tuple(o for o in options if o != "maps")
    assert_same(job(spark, tables), tables, sql, maps="maps" in options, drop=drop)


def test_distribution_job_publishes_rejects_and_names(spark, sf001, tmp_path):
    """The full job writes the distribution's rejects and processed names beside its result."""
    out = str(tmp_path / "job")
    result = reports.run_distribution_job(spark, f"{sf001}/reports.parquet", out, version=7)
    assert_same(result["shares"], sf001, reports.ITEM_RESULT_DISTRIBUTION_SQL)
    rejects = spark.read.parquet(f"{out}/rejects").drop("batch_id")
    sql = f"SELECT * FROM ({reports.REPORT_REJECTS_SQL}) WHERE purpose = 'distribution'"
    assert_same(rejects.select("purpose", "report_id", "section", "item_id", "point", "reason"), sf001, sql)
    names = spark.read.parquet(f"{out}/processed_names").select("name")
    assert_same(names, sf001, reports.PROCESSED_ITEM_NAMES_SQL)


def test_cell_load_sets_aside_its_rejects(spark, sf001, tmp_path):
    from helixline.plans.cells import load_reports

    table, rejects = str(tmp_path / "cells"), str(tmp_path / "rejects")
    load_reports(spark.read.parquet(f"{sf001}/reports.parquet"), table, version=3, rejects=rejects)
    written = spark.read.parquet(rejects).drop("batch_id")
    sql = f"SELECT * FROM ({reports.REPORT_REJECTS_SQL}) WHERE purpose = 'load'"
    assert_same(written.select("purpose", "report_id", "section", "item_id", "point", "reason"), sf001, sql)
    assert_same(spark.read.parquet(table).select("rowkey", "family", "qualifier", "value"), sf001, cells.REPORT_CELL_LOAD_SQL)


@pytest.mark.parametrize("parts", [1, 7])
def test_distribution_does_not_depend_on_partitioning(spark, sf001, parts):
    from helixline.operators import distribution as dist
    from helixline.operators.items import distribution_items

    spread = spark.read.parquet(f"{sf001}/reports.parquet").repartition(parts)
    assert_same(dist.result_distribution(distribution_items(spread)), sf001, reports.ITEM_RESULT_DISTRIBUTION_SQL)
