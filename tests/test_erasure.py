"""What an erasure leaves of reports and keyed rows."""

from pyspark.sql import functions as F

from helixline.operators.items import FITNESS_CATEGORIES
from helixline.plans import erasure


def _report(spark, sf0001, barcode, categories):
    """A made-up report whose fitness categories are (id, detail ids); all other fields are null."""
    like = spark.read.parquet(f"{sf0001}/reports.parquet")
    fields = {f.name: None for f in like.schema}
    written = [{"_id": c, "name": f"category {c}", "fitnessResultDetails": details and [{"_id": d} for d in details]} for c, details in categories]
    drugs = [{"_id": "x"}, None, {"_id": "a"}, {"_id": None}]
    detail = {"fitnessResult": {"fitnessCategoryResults": written}, "drugResult": {"drugResultDetails": drugs}}
    return spark.createDataFrame([{**fields, "_id": f"report of {barcode}", "barCode": barcode, "resultDetail": detail}], like.schema)


def test_details_of_an_erased_category_stay(spark, sf0001):
    categories = [("a", ["b", "c"]), ("d", ["a", "e"]), ("x", ["a"]), ("a", None)]
    reports = _report(spark, sf0001, "K1", categories).union(_report(spark, sf0001, "K2", categories)).union(_report(spark, sf0001, None, categories))
    withdrawn = spark.createDataFrame([("K1", "a"), ("K1", "b"), ("K3", "x")], "barcode string, item_id string")
    rows = {r["barCode"]: r for r in erasure.erase_items(reports, withdrawn).collect()}
    before = {r["barCode"]: r for r in reports.collect()}
    assert rows["K2"] == before["K2"] and rows[None] == before[None]

    left = rows["K1"]["resultDetail"]
    found = [(c["_id"], c["name"], [d["_id"] for d in c["fitnessResultDetails"]]) for c in left["fitnessResult"]["fitnessCategoryResults"]]
    assert found == [(None, None, ["c"]), ("d", "category d", ["e"]), ("x", "category x", [])]
    assert [d and d["_id"] for d in left["drugResult"]["drugResultDetails"]] == ["x", None, None]
    assert left["diseaseResult"] is None


def test_stores_keep_all_other_entries(spark, odd, tmp_path):
    stores = {store: spark.read.parquet(f"{odd}/{table}.parquet") for store, table in erasure.STORES.items()}
    withdrawn = erasure.withdrawals(spark.read.parquet(f"{odd}/log_lines.parquet"))
    listed = erasure.erase_withdrawn(stores, withdrawn, str(tmp_path))
    erased = {r["store"]: r["n"] for r in listed.groupBy("store").agg(F.sum("entries").alias("n")).collect()}
    for store, rows in stores.items():
        left = spark.read.parquet(f"{tmp_path}/{store}")
        if store == erasure.REPORTS:
            assert left.count() == rows.count()
            assert left.select(F.explode_outer(FITNESS_CATEGORIES)).count() <= rows.select(F.explode_outer(FITNESS_CATEGORIES)).count()
        else:
            assert left.columns == rows.columns
            assert left.count() == rows.count() - erased.get(store, 0)
            assert left.exceptAll(rows).isEmpty()
