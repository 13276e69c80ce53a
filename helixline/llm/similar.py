"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Two texts whose shingle sets are similar enough must share shingles near the front of any
ordering of all shingles. The join tests candidates under several orderings in turn, each an
exact filter, and compares whole sets only for what passes them all:

1. common shingles last, the others by hash: most documents share too little here and leave;
2. by the number of documents that hold a shingle, rarest first: documents that share one of
   their rarest shingles are candidates;
3. by descending hash, tested on the two sets just before they are compared.

A large group of near copies doesn't become all its pairs: each member is first compared with
the member that has the fewest shingles of its own, and only members still in different
components are compared with each other, unless their own shingles rule a link out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helixline.llm.components import connected_components
from helixline.llm.shingles import shingle_sets
from helixline.llm.storage import TEXT_ROWS, stored

# Shingles counted as common at most: a table of a megabyte, whatever the corpus.
COMMON_SHINGLES = 1 << 17
# Shingles that a task holds together when it looks for common ones.
PART_SHINGLES = 1 << 20
# Rows of ids that are sent to every executor at most, some 100 MB; beyond it both sides are shuffled.
BROADCAST_IDS = 1_000_000
# Keys by which a pair's later occurrences are told from its first.
EARLIER_KEYS = 4


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: ``doc_id, n_shingles, component_id``.

    Two documents are linked when ``100 * shared >= percent * union`` of their sets of distinct
    ``width``-word shingles (see ``shingles``). ``component_id`` is the smallest id that links
    reach, the document's own included. Texts that are null or hold no word have no shingles
    and no links. Rows with equal ids count as one document with several texts; a row without
    an id returns a null component. Other columns are ignored.
    """
    common = common_shingles(docs, width)
    profiles = stored(docs.select("doc_id", "text").mapInPandas(
        lambda batches: _profiles(batches, width, percent, common),
        "doc_id long, n int, set_a long, set_b long, rare int, prefix array<long>",
    ), "profiles", TEXT_ROWS)
    # Documents with the same set are one node, named after the smallest id.
    nodes = profiles.where("n > 0 and doc_id is not null").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node"))
    nodes = stored(nodes, "nodes")
    keyed = stored(_rare_keys(profiles, nodes, percent), "keys")
    sets = stored(_shingle_table(docs, keyed.select(F.col("node").alias("doc_id")), width), "sets", TEXT_ROWS)

    links = stored(_verified(_hub_pairs(keyed, percent), sets, percent), "links")
    groups = connected_components(links)
    more = _verified(_pairs_between(keyed, groups, percent), sets, percent)
    groups = connected_components(links.union(more))
    named = nodes.join(groups, nodes.node == groups.id, "left").select(
        "set_a", "set_b", F.coalesce("component", "node").alias("component_id")
    )
    own = profiles.select("doc_id", "n", "set_a", "set_b")
    return own.join(named, ["set_a", "set_b"], "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    )


def common_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """The shingles found in most documents, sorted; at most ``COMMON_SHINGLES``.

    Which shingles count as common decides only how much work the join does, never its result,
    so shingles that are rare within every part of the rows may be missed.
    """
    counts = stored(docs.select("text").mapInPandas(lambda batches: _repeated(batches, width), "shingle long, held long")
                    .groupBy("shingle").agg(F.sum("held").alias("held")), "common", TEXT_ROWS)
    total, least = 0, None
    for level in counts.groupBy("held").count().orderBy(F.desc("held")).limit(COMMON_SHINGLES).collect():
        total += level["count"]
        if total > COMMON_SHINGLES:
            break
        least = level["held"]
    found = counts.where(F.col("held") >= least) if least else counts.limit(0)
    return np.sort(np.array([row.shingle for row in found.select("shingle").collect()], np.int64).view(np.uint64))


def _repeated(batches: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    """Shingles that several texts of a part of the rows hold, and how many do."""
    part, size = [], 0
    for batch in batches:
        for values in shingle_sets(batch["text"].tolist(), width):
            part.append(values)
            size += len(values)
            if size >= PART_SHINGLES:
                yield _held(part)
                part, size = [], 0
    if part:
        yield _held(part)


def _held(part: list[np.ndarray]) -> pd.DataFrame:
    values, counts = np.unique(np.concatenate(part), return_counts=True)
    return pd.DataFrame({"shingle": _clear(values[counts > 1]).view(np.int64), "held": counts[counts > 1]})


def _clear(shingles: np.ndarray) -> np.ndarray:
    """Free the lowest bit, which marks common shingles in prefixes."""
    return shingles & ~np.uint64(1)


def _needed(n, percent: int):
    """Shingles that two sets of at least ``n`` shingles must share within both prefixes."""
    return 1 + n * (100 - percent) // 300


def _profiles(batches: Iterator[pd.DataFrame], width: int, percent: int, common: np.ndarray) -> Iterator[pd.DataFrame]:
    """Per row: the set's size, a 128-bit digest, and its first shingles, common ones last.

    ``rare`` is the number of shingles that aren't common if the prefix holds them all, else null.
    """
    known = np.append(common, np.uint64(2**64 - 1))
    for batch in batches:
        rows = []
        for values in shingle_sets(batch["text"].tolist(), width):
            n = len(values)
            kept = min(n, n - (percent * n + 99) // 100 + _needed(n, percent))
            digests = [int(((values ^ np.uint64(s)) * np.uint64(2 * s + 1)).sum(dtype=np.uint64).view(np.int64)) for s in (0x5BD1E995, 0x27D4EB2F)]
            values = _clear(values)
            often = known[np.searchsorted(known, values)] == values
            rare = int(n - often.sum())
            prefix = np.concatenate([values[~often][:kept], values[often][: max(kept - rare, 0)] | np.uint64(1)])
            rows.append((n, *digests, rare if rare <= kept else None, prefix.view(np.int64)))
        out = pd.DataFrame(rows, columns=["n", "set_a", "set_b", "rare", "prefix"])
        out["rare"] = out["rare"].astype("Int32")
        out.insert(0, "doc_id", batch["doc_id"].to_numpy())
        yield out


def _rare_keys(profiles: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Nodes that may have a link, with the shingles under which they look for partners.

    A node stays if enough shingles of its prefix lie in another node's prefix. Of those it keeps
    the rarest, all but as many as two similar sets must share anyway, less one. ``own`` counts
    shingles that no other node has, where the prefix tells.
    """
    prefixes = profiles.join(_sized(nodes), ["set_a", "set_b"]).where("doc_id = node")
    postings = prefixes.select("node", F.explode("prefix").alias("shingle"))
    held = postings.groupBy("shingle").agg(F.count("*").alias("held")).where("held > 1")
    shared = postings.join(held, "shingle").groupBy("node").agg(
        F.array_sort(F.collect_set(F.struct("held", "shingle"))).alias("shared")
    )
    sizes = profiles.join(_sized(nodes), ["set_a", "set_b"]).where("doc_id = node").groupBy("node").agg(
        F.max("n").alias("n"), F.min("n").alias("least"), F.when(F.count("rare") == F.count("*"), F.min("rare")).alias("rare")
    )
    smallest = F.expr(f"least * {percent} div 100")  # of a similar set
    least = (1 + F.floor(smallest * (100 - percent) / 300)).cast("int")
    seen = F.size(F.filter("shared", lambda s: s.shingle % 2 == 0))
    return shared.join(sizes, "node").where(F.size("shared") >= least).select(
        "node", "n", F.when(F.col("least") == F.col("n"), F.greatest(F.col("rare") - seen, F.lit(0))).alias("own"),
        F.transform(F.slice("shared", F.lit(1), F.size("shared") - least + 1), lambda s: s.shingle).alias("keys"),
    )


def _sized(ids: DataFrame) -> DataFrame:
    """Broadcast a table of ids if it is small, so that the texts or shingles it selects stay where they are."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def _shingle_table(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``(node, shingles)`` of the wanted documents: whole sets, ascending."""
    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [s.view(np.int64) for s in shingle_sets(batch["text"].tolist(), width)]
            yield pd.DataFrame({"node": batch["doc_id"].to_numpy(), "shingles": pd.Series(found, dtype=object)})

    return docs.select("doc_id", "text").join(_sized(wanted), "doc_id").mapInPandas(sets, "node long, shingles array<long>")


def _fitting(a: Column, b: Column, percent: int) -> Column:
    """Whether sets of these sizes can be similar enough at all."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _hub_pairs(keyed: DataFrame, percent: int) -> DataFrame:
    """Each node with the plainest node under each of its keys: the one with fewest shingles of its own."""
    rows = keyed.select("node", "n", F.coalesce("own", "n").alias("own"), F.explode("keys").alias("key"))
    hubs = rows.groupBy("key").agg(F.min(F.struct("own", "node", "n")).alias("hub"))
    return rows.join(hubs, "key").where(_fitting(F.col("n"), F.col("hub.n"), percent)).select(
        F.greatest("node", "hub.node").alias("a"), F.least("node", "hub.node").alias("b")
    ).where("a != b").distinct()


def _pairs_between(keyed: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs under a common key that lie in different components and may still be linked.

    A pair appears under the first key that the two have in common, and under a later one only
    if they share none of the few keys before it.
    """
    rows = keyed.join(groups, keyed.node == groups.id, "left").select(
        "node", "n", "own", F.coalesce("component", "node").alias("part"), F.posexplode("keys").alias("at", "key")
    )
    mixed = rows.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low != high").select("key")
    # Only what is left after that takes the keys before it along.
    rows = rows.join(mixed, "key", "left_semi").join(keyed.select("node", "keys"), "node")
    rows = rows.select("key", "node", "n", "own", "part", F.slice("keys", F.greatest(F.col("at") - EARLIER_KEYS, F.lit(0)) + 1, F.least("at", F.lit(EARLIER_KEYS))).alias("earlier"))
    a, b = rows.alias("a"), rows.alias("b")
    own_a, own_b = (F.when(F.col("a.own").isNotNull() & F.col("b.own").isNotNull(), F.col(c)).otherwise(0) for c in ("a.own", "b.own"))
    shared = F.least(F.col("a.n") - own_a, F.col("b.n") - own_b)
    union = F.greatest(F.col("a.n") + own_b, F.col("b.n") + own_a)
    return a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.node") > F.col("b.node"))
                  & (F.col("a.part") != F.col("b.part")) & _fitting(F.col("a.n"), F.col("b.n"), percent)
                  & (shared * 100 >= union * percent) & ~F.arrays_overlap("a.earlier", "b.earlier")
                  ).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar enough.

    The ends of the two sets are tested first, so whole sets travel only for pairs that pass.
    """
    size = F.size("shingles")
    kept = size - F.ceil(size * percent / 100).cast("int") + 1
    ends = sets.select("node", F.slice("shingles", size - kept + 1, kept).alias("end"))
    one, two = (ends.select(F.col("node").alias(side), F.col("end").alias(f"end_{side}")) for side in ("a", "b"))
    likely = stored(pairs.join(one, "a").join(two, "b").where(F.arrays_overlap("end_a", "end_b")).select("a", "b").distinct(), "likely")

    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("one")).join(_sized(likely), "a")
    right = sets.join(_sized(likely.select(F.col("b").alias("node")).distinct()), "node").select(F.col("node").alias("b"), F.col("shingles").alias("two"))
    shared = F.size(F.array_intersect("one", "two"))
    return left.join(right, "b").where(shared * 100 >= (F.size("one") + F.size("two") - shared) * percent).select("a", "b")


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Components of documents that share at least 85 in 100 of their four-word shingles."""
    return similar_documents(spark.read.parquet(f"{tables}/documents.parquet"), width=4, percent=85)
