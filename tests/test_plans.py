"""Physical plan checks: nested pruning, one scan per job, no Python evaluation."""

import re

from helixline.plans import logs, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(spark, df) -> list:
    """The full ReadSchema of every scan (plan strings shorten long metadata by default)."""
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000000")
    try:
        return re.findall(r"ReadSchema: (\S+)", _plan(df))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def test_distribution_scan_skips_genotypes(spark, sf001):
    schemas = _read_schemas(spark, reports.nested_distribution(spark, sf001))
    assert len(schemas) == 1, "the nine lists are unnested from one scan"
    schema = schemas[0]
    # Only the details inside fitness categories are read whole (a list in a list).
    assert schema.count("myGnePoint") == 1 and "fitnessResultDetails:array<struct<_id:string,name:string,result:string,changeBriefResult:string,myGnePoint" in schema
    assert "lrNum" not in schema and "multiple" not in schema
    assert "highDiseaseResultDetails:array<struct<_id:string,name:string,mutationAdvice:string,resultAdvice:string>>" in schema


def test_genotype_jobs_read_only_genotype_leaves(spark, sf001):
    schema = _read_schemas(spark, reports.genotype_distribution(spark, sf001))[0]
    assert "drugResultDetails:array<struct<myGnePoint:array<struct<point:string,genotype:string>>>>" in schema
    assert "mutationAdvice" not in schema and "lrNum" not in schema


def test_distribution_counts_with_hash_aggregate(spark, sf001):
    plan = _plan(reports.distribution_by_product(spark, sf001))
    assert re.search(r"\bHashAggregate\(keys=\[product_id#\d+, item_id#\d+, result#\d+, name#\d+\], functions=\[partial_count", plan)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_log_jobs_stay_in_the_jvm(spark, sf001):
    for df in (logs.log_document_counts(spark, sf001), logs.removed_item_popularity(spark, sf001)):
        plan = _plan(df)
        assert "EvalPython" not in plan


def test_item_lookup_reads_only_item_ids(spark, sf001):
    schemas = [s for s in _read_schemas(spark, logs.removed_items_in_reports(spark, sf001)) if "resultDetail" in s]
    assert len(schemas) == 1
    schema = schemas[0]
    assert "drugResultDetails:array<struct<_id:string>>" in schema
    assert "highDiseaseResultDetails:array<struct<_id:string>>" in schema
    assert "name:string" not in schema.split("fitnessResultDetails")[0]


def test_no_batch_job_evaluates_python(spark, sf0001):
    from helixline.cli import batch_jobs

    for name, job in sorted(batch_jobs().items()):
        plan = _plan(job(spark, sf0001))
        assert not re.search(r"EvalPython|InPandas|PythonUDF", plan), name
