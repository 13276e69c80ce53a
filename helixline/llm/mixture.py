"""Rates at which documents enter a training mix, so that domains reach target shares of tokens.

A document need not belong to one domain: a classifier learned from documents of known domain
gives it a probability for each. Nonnegative rates are then fitted by projected-gradient least
squares, so that the expected tokens of each domain match the targets. The rows stay in Spark;
each step sends one short vector back and forth.
"""

from __future__ import annotations

from math import log

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helixline.llm.storage import stored

TRAINING_ROWS = 4_000  # documents of known domain to learn from at most
BUCKETS = 2048  # for hashed words
EVIDENCE = 30  # words that count as independent evidence at most, which keeps memberships soft
STEPS = 25


def domain_model(labelled: DataFrame) -> dict[str, Column]:
    """Naive Bayes over hashed words of ``labelled(text, domain)``: per domain, an array of weights."""
    sample = labelled.where("domain is not null and text is not null").orderBy(F.xxhash64("text")).limit(TRAINING_ROWS)
    words = sample.select("domain", F.explode(_buckets("text")).alias("bucket"))
    counts: dict[str, list[int]] = {}
    for row in words.groupBy("domain", "bucket").count().collect():
        counts.setdefault(row.domain, [1] * BUCKETS)[row.bucket] += row["count"]
    logs = {d: [log(c / sum(own)) for c in own] for d, own in sorted(counts.items())}
    return {d: F.split(F.lit(",".join(f"{x:.4f}" for x in own)), ",").cast("array<double>") for d, own in logs.items()}


def _buckets(text: str) -> Column:
    return F.transform(F.filter(F.split(text, r"\s+"), lambda w: w != ""), lambda w: F.pmod(F.hash(w), F.lit(BUCKETS)))


def with_memberships(docs: DataFrame, model: dict[str, Column]) -> DataFrame:
    """Add ``tokens`` (words of the text) and ``memberships``, the probability of each domain in the model's order."""
    docs = docs.withColumn("_buckets", F.coalesce(_buckets("text"), F.array().cast("array<int>"))).withColumn("tokens", F.size("_buckets"))
    share = F.least(F.col("tokens"), F.lit(EVIDENCE)) / F.greatest(F.col("tokens"), F.lit(1))

    def fit(weights: Column) -> Column:
        return F.aggregate("_buckets", F.lit(0.0), lambda total, b: total + F.get(weights, b)) * share

    docs = docs.withColumn("_fits", F.array(*(fit(w) for w in model.values()))).withColumn("_best", F.array_max("_fits"))
    docs = docs.withColumn("_odds", F.transform("_fits", lambda x: F.exp(x - F.col("_best"))))
    total = F.aggregate("_odds", F.lit(0.0), lambda a, b: a + b)
    return docs.withColumn("_total", total).withColumn("memberships", F.transform("_odds", lambda x: x / F.col("_total"))).drop(
        "_buckets", "_fits", "_best", "_odds", "_total")


def fit_rates(docs: DataFrame, labelled: DataFrame, evenness: float = 0.5, lowest: float = 0.0, highest: float = 8.0,
              targets: dict[str, float] | None = None) -> DataFrame:
    """``docs`` with ``tokens``, ``memberships`` (a map by domain) and ``rate``.

    ``labelled`` has ``text`` and ``domain``. ``targets`` gives each domain's share of the tokens; without
    it, shares are the present ones to the power ``1 - evenness``, so 1 makes domains equal. Rates lie
    between ``lowest`` and ``highest``; with a ``lowest`` of 1 no document gets rarer and the mix grows
    instead. Texts without words get rate 1 within these limits, as do all texts if no domain is known.
    """
    model = domain_model(labelled)
    names, one = list(model), min(max(1.0, lowest), highest)
    if not names:
        return docs.withColumn("tokens", F.lit(0)).withColumn("memberships", F.expr("cast(map() as map<string,double>)")).withColumn("rate", F.lit(one))
    docs = stored(with_memberships(docs, model), "memberships")
    parts = [F.get("memberships", F.lit(i)) for i in range(len(names))]
    moments = docs.agg(*(F.coalesce(F.sum(F.col("tokens") * p), F.lit(0.0)) for p in parts), *(F.coalesce(F.sum(F.col("tokens") * p * q), F.lit(0.0)) for p in parts for q in parts)).first()
    present, spread = np.array(moments[: len(names)]), np.array(moments[len(names) :]).reshape(len(names), -1)
    shares = np.array([targets.get(n, 0.0) for n in names]) if targets else np.maximum(present, 1e-9) ** (1 - evenness)
    shares = shares / shares.sum()
    wanted = shares * (max(present / np.maximum(shares, 1e-9)) if lowest >= 1 else present.sum())
    # Steps in the metric of the memberships' second moments: without limits the first one arrives.
    metric = np.linalg.pinv(spread + np.eye(len(names)) * 1e-9 * max(spread.max(), 1.0))
    taken: list[list[float]] = []

    def moved(rate: Column, step: Column) -> Column:
        change = sum((p * F.get(step, F.lit(i)) for i, p in enumerate(parts)), F.lit(0.0))
        return F.greatest(F.lit(float(lowest)), F.least(F.lit(float(highest)), rate - change))

    # Each rate follows from the steps so far. These are data of one expression, so Spark compiles it once for all steps.
    rate = F.lit(float(one))
    for _ in range(STEPS):
        reached = np.array(docs.agg(*(F.coalesce(F.sum(F.col("tokens") * rate * p), F.lit(0.0)) for p in parts)).first())
        if np.abs(reached - wanted).sum() <= 1e-4 * max(wanted.sum(), 1.0):
            break
        taken.append((metric @ (reached - wanted)).tolist())
        rate = F.aggregate(F.lit(taken), F.lit(float(one)), moved)
    named = F.map_from_arrays(F.lit(names), F.col("memberships"))
    return docs.withColumn("rate", F.when(F.col("tokens") > 0, rate).otherwise(one)).withColumn("memberships", named)


def repeated(docs: DataFrame) -> DataFrame:
    """Each row as often as its ``rate`` says; a fraction decides by a hash of the text whether one more is due."""
    drawn = F.pmod(F.xxhash64("text", "doc_id"), F.lit(1 << 20)) / float(1 << 20)
    times = (F.floor("rate") + (drawn < F.col("rate") - F.floor("rate")).cast("long")).cast("int")
    return docs.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), times))).drop("_copy")


def labelled_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that people have labelled, with their language as the domain."""
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id").distinct()
    labels = labels.orderBy(F.xxhash64("doc_id")).limit(TRAINING_ROWS)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return docs.join(F.broadcast(labels), "doc_id").select("text", F.col("lang").alias("domain"))


def document_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Rates of all documents for a mix in which languages are nearer to equal than now."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return fit_rates(docs, labelled_languages(spark, tables)).select("doc_id", "tokens", "memberships", "rate")
