"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage is called as ``stage(spark, docs, tables)``; its result is written as Parquet and read
again as the next stage's ``docs``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixline.llm.credentials import find_secrets
from helixline.llm.mixture import fit_rates, labelled_languages, repeated
from helixline.llm.pieces import encode_documents, model_path
from helixline.llm.similar import similar_documents
from helixline.llm.storage import stored
from helixline.llm.toxicity import score_toxicity

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    return score_toxicity(docs.select(*COLUMNS), labels, F.lit(True)).where("score < 0.5").select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id.

    Documents without an id or without words are no one's copies and stay. Repeated rows of the kept id become one.
    """
    groups = similar_documents(docs).where("component_id is not null").groupBy("doc_id").agg(F.min("component_id").alias("_kept"))
    copies = groups.where("doc_id != _kept").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").select(*COLUMNS)
    return kept.where("doc_id is null").union(kept.where("doc_id is not null").dropDuplicates(["doc_id", "text"]))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace each secret in the texts by ``[SECRET]``; all documents stay."""
    found = find_secrets(docs.select(*COLUMNS))
    # Overlapping secrets share one mask: the text goes on after the furthest end so far.
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def masked(state, s):
        new = s.start >= state["at"]
        gap = F.substring("text", state["at"] + 1, F.greatest(s.start - state["at"], F.lit(0)))
        return F.struct(F.when(new, F.concat(state["done"], gap, F.lit("[SECRET]"))).otherwise(state["done"]).alias("done"), F.greatest(state["at"], s.end).alias("at"))

    text = F.aggregate("secrets", start, masked, lambda state: F.concat(state["done"], F.substring("text", state["at"] + 1, F.length("text"))))
    text = F.when(F.size("secrets") > 0, text).otherwise(F.col("text"))
    return found.withColumn("text", text).withColumn("n_chars", F.when(F.size("secrets") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")).select(*COLUMNS)


def balance_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat documents of rarer languages, so that languages' shares of the words come nearer to each other; none is left out."""
    rated = fit_rates(docs.select(*COLUMNS), labelled_languages(spark, tables), evenness=0.3, lowest=1.0, highest=4.0)
    return repeated(rated).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Turn texts into SentencePiece ids."""
    return encode_documents(docs, model_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", balance_languages),
    ("pieces", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Take the table ``documents`` through all stages."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
