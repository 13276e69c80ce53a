"""Whitening of embeddings: rotated and scaled so that the components have no correlation and variance one.

Identical vectors are grouped first. The covariance is fitted on the distinct vectors, each
weighted by one or by its copies; each is whitened once and joins back to its rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixline.llm.joins import join_frequent
from helixline.llm.storage import stored

FREQUENT_VECTORS = 10_000  # vectors that are sent to every task at most
LARGEST = 2.0**40  # entries from here on have no place on the grid


def on_grid(embeddings: DataFrame, steps: int = 64, offset: int = 1_000_000) -> DataFrame:
    """``vec_id`` and ``x``, the vector as whole numbers: ``floor(steps * entry) + offset``.

    Rows whose vector is null, or holds a null, non-finite or immense (2^40) entry, are left out.
    """
    usable = F.forall("embedding", lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < LARGEST), F.lit(False)))
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * steps).cast("long") + offset)
    return embeddings.where(F.col("embedding").isNotNull() & usable).select("vec_id", x.alias("x"))


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _covariance(vectors: DataFrame, column: str, sums: np.ndarray, n: int) -> np.ndarray:
    """Covariance of a list column over rows counted by ``weight``, centred before multiplying; divisor ``n``."""
    mean = sums / n

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            centred = _matrix(batch.column(0)) - mean
            total += centred.T @ (centred * batch.column(1).to_numpy()[:, None])
        yield pa.RecordBatch.from_pydict({"i": np.arange(len(mean)), "products": pa.array(list(total))})

    parts = vectors.select(column, "weight").mapInArrow(products, "i long, products array<double>")
    out = np.zeros((len(mean), len(mean)))
    for i, j, value in parts.select("i", F.posexplode("products")).groupBy("i", "pos").agg(F.sum("col")).toPandas().to_numpy():
        out[int(i), int(j)] = value / n
    return (out + out.T) / 2


def _sums(vectors: DataFrame, column: str) -> dict[int, tuple[int, list]]:
    """Per length of the vectors: how many there are, weighted, and the sum of each entry."""
    entries = vectors.select(F.size(column).alias("length"), "weight", F.posexplode(column))
    found = entries.groupBy("length", "pos").agg(F.sum("weight").alias("n"), F.sum(F.col("col") * F.col("weight")).alias("total")).orderBy("length", "pos").collect()
    return {length: next((r.n, [s.total for s in found if s.length == length]) for r in found if r.length == length) for length in {r.length for r in found}}


def whiten(vectors: DataFrame, components: int = 16, by_copies: bool = False) -> DataFrame | None:
    """Whiten ``vectors(vec_id, x array<long>)`` by the covariance of its distinct vectors.

    Every row comes back with ``n``, the number of vectors fitted on (each distinct one once, or as
    often as it occurs with ``by_copies``); ``deviation``, the exact sum of squares of ``n * x - S``
    with ``S`` the sum of the fitted vectors (null if no long holds it); ``whitened``, up to
    ``components`` values by falling variance; ``explained``, each one's share of all variance; and
    ``identity_error``, how far the whitened covariance is from the identity.

    Directions without variance have no component. Only vectors of the most common length (the
    greater, if two are as common) take part. None is returned if there are no vectors.
    """
    distinct = vectors.where(F.size("x") > 0).groupBy("x").agg(F.count(F.lit(1)).alias("copies"))
    distinct = stored(distinct.withColumn("weight", F.col("copies") if by_copies else F.lit(1).cast("long")), "distinct-vectors")
    by_length = _sums(distinct, "x")
    if not by_length:
        return None
    length = max(by_length, key=lambda size: (by_length[size][0], size))
    n, sums = by_length[length][0], np.array(by_length[length][1], np.int64)
    distinct = distinct.where(F.size("x") == length)
    values, vectors_of = np.linalg.eigh(_covariance(distinct, "x", sums, n))
    order = np.argsort(-values)[:components]
    order = order[values[order] > values.max() * length * np.finfo(float).eps]
    explained, scaled = values[order] / values.sum(), vectors_of[:, order] / np.sqrt(values[order])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = _matrix(batch.column("x")) * n - sums
            size = (away.astype(float) ** 2).sum(1)
            deviation = [int(d) if s < 2.0**62 else None for d, s in zip((away * away).sum(1), size, strict=True)]
            for at in np.flatnonzero(size >= 2.0**62):
                exact = sum(int(v) ** 2 for v in away[at])
                deviation[at] = exact if exact < 2**63 else None
            white = away / n @ scaled
            yield pa.RecordBatch.from_pydict({
                "x": batch.column("x"), "copies": batch.column("copies"), "weight": batch.column("weight"),
                "deviation": pa.array(deviation, pa.int64()), "whitened": pa.array(list(white), pa.list_(pa.float64()))})

    white = stored(distinct.mapInArrow(project, "x array<long>, copies long, weight long, deviation long, whitened array<double>"), "whitened")
    error = 0.0
    if len(order):
        totals = np.array(_sums(white, "whitened")[len(order)][1])
        error = float(np.abs(_covariance(white, "whitened", totals, n) - np.eye(len(order))).max())
    rows = white.agg(F.sum("copies")).first()[0]
    found = join_frequent(vectors, white.drop("weight"), ["x"], "copies", rows, FREQUENT_VECTORS)
    return found.select("vec_id", "x", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                        F.array(*[F.lit(float(e)) for e in explained]).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Whiten all embeddings on a grid of 1/64: one row per embedding and component."""
    found = whiten(on_grid(spark.read.parquet(f"{tables}/embeddings.parquet")))
    if found is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    parts = found.select("vec_id", "n", "deviation", "explained", "identity_error", F.posexplode("whitened").alias("at", "value"))
    return parts.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"), F.get("explained", F.col("at")).alias("explained"), "identity_error")
