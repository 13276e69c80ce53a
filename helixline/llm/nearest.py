"""Exact search for the vectors with the highest inner products, through a pivot-distance index.

Every vector gets one more component that brings all vectors to the same length. The highest
inner product with a query then belongs to the nearest vector, and the triangle inequality
holds. The index keys each vector by its nearest pivot and its distance from it, sorted, so a
block of neighbouring index rows is a thin ring around a pivot. A query reads the rings in
the order of their best possible score and stops where that can't reach its result any more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helixline.llm.storage import stored

SAMPLE = 2048  # vectors that pivots and first bounds come from
PIVOTS = 32
RING_ROWS = 2048
QUERY_ROWS = 512
_EXACT = 2.0**53


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` best partners of each query: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` marks the rows that ask, and every
    row but the query's own can answer. Components become ``floor(scale * x)``; the score is the
    integer inner product, ties go to the smaller ``vec_id``. Vectors that are null or hold a null
    or non-finite component take no part, nor do rows without an id. A shorter vector counts as
    filled up with zeros. Rows that share an id are never partners of each other; each of them asks
    and the best answers to any of them are returned. Scores must fit 64 bits.
    """
    fine = "forall(embedding, x -> x is not null and x = x and abs(double(x)) < double('infinity'))"
    rows = vectors.where(f"vec_id is not null and embedding is not null and {fine}").select(
        "vec_id", is_query.alias("asks"), F.expr(f"transform(embedding, x -> floor({scale} * double(x)))").alias("v")
    )
    squares = "aggregate(v, 0D, (s, x) -> s + double(x) * double(x))"
    facts = rows.agg(F.max(F.size("v")).alias("dim"), F.max(F.expr(squares)).alias("longest")).first()
    empty = "query_id long, rank int, vec_id long, score long"
    if not facts["dim"]:
        return vectors.sparkSession.createDataFrame([], empty)
    # The sample only steers the search; any other gives the same result.
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).collect()
    space = _Space(facts["dim"], facts["longest"], [r.vec_id for r in sample], [r.v for r in sample])

    placed = rows.select("vec_id", "v", "asks").mapInPandas(
        lambda batches: _placed(batches, space), "vec_id long, asks boolean, pivot int, distance double, vector binary"
    )
    placed = stored(placed, "vectors")
    tasks = max(1, placed.count() // (4 * RING_ROWS))
    rings = stored(placed.repartitionByRange(tasks, "pivot", "distance", "vec_id").sortWithinPartitions("pivot", "distance", "vec_id").mapInPandas(
        lambda batches: _blocks(batches, space, RING_ROWS, True), "ring long, pivot int, near double, far double, ids binary, rows binary"), "rings")
    asking = placed.where("asks")
    tasks = max(1, asking.count() // (4 * QUERY_ROWS))
    queries = stored(asking.repartitionByRange(tasks, "pivot", "distance", "vec_id").sortWithinPartitions("pivot", "distance", "vec_id").mapInPandas(
        lambda batches: _blocks(batches, space, QUERY_ROWS, False, k), "asker long, reach array<struct<pivot:int,low:double,high:double,most:double>>, ids binary, rows binary"), "queries")

    # Which rings can matter to which block of queries, pivot by pivot; ring and query blocks
    # are matched by their spans alone, the vectors follow.
    reach = queries.select("asker", F.inline("reach"))
    gap = F.greatest(F.col("low") - F.col("far"), F.col("near") - F.col("high"), F.lit(0.0))
    pairs = rings.select("ring", "pivot", "near", "far").join(reach, "pivot").withColumn("gap", gap).where("gap <= most")
    met = pairs.select("ring", "asker", "gap").join(queries.select("asker", F.col("ids").alias("query_ids"), F.col("rows").alias("query_rows")), "asker")
    met = met.join(rings.select("ring", "pivot", "near", "far", "ids", "rows"), "ring").sortWithinPartitions("asker", "gap")
    found = met.mapInPandas(lambda batches: _searched(batches, space, k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(best)).where(f"rank <= {k}").select("query_id", "rank", "vec_id", "score")


class _Space:
    """The sample, the pivots and the distances between lifted vectors."""

    def __init__(self, dim: int, longest: float, ids: list[int], rows: list[list[int]]):
        self.dim, self.longest = dim, longest
        self.exact = longest < _EXACT
        self.ids, self.sample = np.array(ids), self.matrix(rows)
        picked = np.linspace(0, len(ids) - 1, min(PIVOTS, len(ids))).astype(int)
        self.pivots = self.sample[picked].astype(float)
        self.lifts = self.lift(self.pivots)

    def matrix(self, rows) -> np.ndarray:
        out = np.zeros((len(rows), self.dim), np.int64)
        for at, row in enumerate(rows):
            out[at, : len(row)] = row
        return out

    def lift(self, rows: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.longest - (rows.astype(float) ** 2).sum(1), 0))

    def distances(self, rows: np.ndarray, lifts: np.ndarray | float) -> np.ndarray:
        """From each row to each pivot."""
        flat = rows.astype(float)
        squares = (flat**2).sum(1)[:, None] + (self.pivots**2).sum(1) - 2 * flat @ self.pivots.T
        return np.sqrt(np.maximum(squares + (np.reshape(lifts, (-1, 1)) - self.lifts) ** 2, 0))

    def products(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Integer inner products; in floats where these hold them exactly, which is faster."""
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if self.exact else a @ b.T

    def reach(self, rows: np.ndarray, score: np.ndarray) -> np.ndarray:
        """The distance within which a vector's score with the row is at least ``score``, with room for rounding."""
        squares = (rows.astype(float) ** 2).sum(1) + self.longest - 2 * score.astype(float)
        return np.sqrt(np.maximum(squares, 0) + 1e-9 * self.longest) + 1e-6 * np.sqrt(self.longest) + 1e-6


def _placed(batches: Iterator[pd.DataFrame], space: _Space) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = space.matrix(batch["v"].tolist())
        away = space.distances(rows, space.lift(rows)) if len(rows) else np.zeros((0, 1))
        nearest = away.argmin(1)
        yield pd.DataFrame({"vec_id": batch["vec_id"], "asks": batch["asks"].fillna(False).astype(bool), "pivot": nearest.astype(np.int32),
                            "distance": away[np.arange(len(rows)), nearest], "vector": [r.tobytes() for r in rows]})


def _blocks(batches: Iterator[pd.DataFrame], space: _Space, size: int, rings: bool, k: int = 0) -> Iterator[pd.DataFrame]:
    """Pack rows that follow each other; a ring never spans two pivots."""
    for batch in batches:
        out = []
        for _, part in batch.groupby("pivot") if rings else [(0, batch)]:
            for start in range(0, len(part), size):
                block = part.iloc[start : start + size]
                ids, packed = block["vec_id"].to_numpy(np.int64), b"".join(block["vector"])
                name = int(np.random.default_rng().integers(2**63))
                if rings:
                    out.append((name, int(block["pivot"].iloc[0]), block["distance"].min(), block["distance"].max(), ids.tobytes(), packed))
                else:
                    rows = np.frombuffer(packed, np.int64).reshape(-1, space.dim)
                    away, most = space.distances(rows, 0.0), space.reach(rows, _floor(space, ids, rows, k)).max()
                    spans = [{"pivot": p, "low": away[:, p].min(), "high": away[:, p].max(), "most": most} for p in range(away.shape[1])]
                    out.append((name, spans, ids.tobytes(), packed))
        yield pd.DataFrame(out, columns=["ring", "pivot", "near", "far", "ids", "rows"] if rings else ["asker", "reach", "ids", "rows"])


def _floor(space: _Space, ids: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """A score that at least ``k`` partners of each query reach, as the sample shows; very low if it can't tell."""
    partners, first = np.unique(space.ids, return_index=True)
    scores = space.products(rows, space.sample[first]).astype(float)
    scores[ids[:, None] == partners] = -np.inf
    lowest = -2.0 * max(space.longest, 1.0)
    return np.maximum(np.sort(scores, 1)[:, -k], lowest) if scores.shape[1] >= k else np.full(len(ids), lowest)


def _searched(batches: Iterator[pd.DataFrame], space: _Space, k: int) -> Iterator[pd.DataFrame]:
    """The best partners per query among this task's rings, one block of queries at a time."""
    asker = best = None
    for batch in batches:
        for row in batch.itertuples():
            if row.asker != asker:
                if best is not None:
                    yield best.found()
                asker, best = row.asker, _Best(space, row, k)
            best.read(row)
    if best is not None:
        yield best.found()


class _Best:
    """The best partners so far of one block of queries."""

    def __init__(self, space: _Space, row, k: int):
        self.space, self.k = space, k
        self.ids = np.frombuffer(row.query_ids, np.int64)
        self.rows = np.frombuffer(row.query_rows, np.int64).reshape(-1, space.dim)
        self.away = space.distances(self.rows, 0.0)
        self.most = space.reach(self.rows, _floor(space, self.ids, self.rows, k))
        self.vecs, self.scores = np.full((len(self.ids), k), -1), np.full((len(self.ids), k), np.iinfo(np.int64).min)

    def read(self, ring) -> None:
        away = self.away[:, ring.pivot]
        open_ = np.flatnonzero(np.maximum(away - ring.far, ring.near - away) <= self.most)
        if not len(open_):
            return
        ids = np.frombuffer(ring.ids, np.int64)
        scores = self.space.products(self.rows[open_], np.frombuffer(ring.rows, np.int64).reshape(-1, self.space.dim))
        lowest = np.iinfo(np.int64).min
        scores[self.ids[open_][:, None] == ids] = lowest
        for at, own in zip(open_, scores, strict=True):
            able = np.flatnonzero((own >= self.scores[at, -1]) & (own > lowest))
            if not len(able):
                continue
            held = self.scores[at] > lowest
            vecs, values = np.concatenate([self.vecs[at][held], ids[able]]), np.concatenate([self.scores[at][held], own[able]])
            order = np.lexsort((vecs, -values.astype(float) if self.space.exact else ~values))
            vecs, values = vecs[order], values[order]
            first = np.sort(np.unique(vecs, return_index=True)[1])  # repeated ids take one place
            self.vecs[at], self.scores[at] = _filled(vecs[first], self.k, -1), _filled(values[first], self.k, lowest)
        full = self.scores[:, -1] > lowest
        self.most[full] = np.minimum(self.most[full], self.space.reach(self.rows[full], self.scores[full, -1]))

    def found(self) -> pd.DataFrame:
        real = self.scores > np.iinfo(np.int64).min
        return pd.DataFrame({"query_id": np.repeat(self.ids, real.sum(1)), "vec_id": self.vecs[real], "score": self.scores[real]})


def _filled(values: np.ndarray, k: int, rest: int) -> np.ndarray:
    return np.concatenate([values[:k], np.full(max(k - len(values), 0), rest)])


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five best partners of every fiftieth embedding, among all embeddings."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return top_products(vectors, F.col("vec_id") % 50 == 0)
