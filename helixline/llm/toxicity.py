"""Toxicity scores: boosted trees over dense text features, calibrated on rows the trees never saw.

The lexicon behind the density features is learned from the labelled texts: starts of words
that occur in toxic texts far more often than in others. It follows the corpus's languages and
catches inflected and compound forms.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log1p

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helixline.llm.storage import stored

TRAINING_ROWS = 20_000  # labelled rows to learn from at most
STEMS = (4, 5, 6, 7, 8)  # letters of a word's start that the lexicon may hold
LEXICON = 10_000  # stems at most
NEAR = 5  # words between an insult and a second-person pronoun at most

# Second-person pronouns.
YOU = "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti tus vosotros usted".split()
# Characters that stand in for letters.
LOOKALIKES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "*": "", ".": "", "-": "", "_": ""})
_WORD = re.compile(r"[^\W\d_]+")
_MIXED = re.compile(r"\b[^\W\d_]+(?:[\d@$!*._-]+[^\W\d_]+)+")


def text_features(text: str, lexicon: frozenset[str]) -> list[float]:
    """Densities per word: insults, insults near a pronoun, disguised insults and disguised words;
    per character: capitals, punctuation, exclamation marks; and the logarithms of the insults and words."""
    words = _WORD.findall(text.lower())
    hits = [at for at, word in enumerate(words) if _insults(word, lexicon)]
    near = sum(not YOU_SET.isdisjoint(words[max(at - NEAR, 0) : at + NEAR + 1]) for at in hits)
    mixed = _MIXED.findall(text)
    hidden = sum(_insults(word.lower().translate(LOOKALIKES), lexicon) for word in mixed)
    n, size = max(len(words), 1), max(len(text), 1)
    capitals = sum(map(text.count, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    marks = sum(map(text.count, ".,;:!?#$%&*|"))
    return [len(hits) / n, near / n, hidden / n, len(mixed) / n, capitals / size, marks / size, text.count("!") / size, log1p(len(hits) + hidden), log1p(len(words))]


def _insults(word: str, lexicon: frozenset[str]) -> bool:
    # The lexicon also holds the first letters of all its stems, after a colon; most words end here.
    return ":" + word[: STEMS[0]] in lexicon and any(word[:n] in lexicon for n in STEMS)


YOU_SET = frozenset(YOU)


def _features(text: str, lexicon: frozenset[str]) -> Column:
    """``text_features`` of a column, as a vector. Only the text travels to Python."""
    @F.pandas_udf("array<double>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_features(text or "", lexicon) for text in texts], dtype=object)

    # Spark repeats deterministic functions in every filter on their results.
    return array_to_vector(features.asNondeterministic()(text))


def learn_lexicon(labelled: DataFrame) -> frozenset[str]:
    """Word starts that mark toxic texts among ``labelled(text, toxic)``."""
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    starts = F.flatten(F.transform(words, lambda w: F.array(*(F.substring(w, 1, n) for n in STEMS))))
    stems = labelled.select("toxic", F.explode(F.array_distinct(starts)).alias("stem")).where(F.length("stem") >= STEMS[0])
    sizes = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    counts = stems.groupBy("stem").agg(F.sum("toxic").alias("bad"), F.count("*").alias("all"))
    odds = (F.col("bad") + 0.5) / (sizes.get(1, 0) + 1) / ((F.col("all") - F.col("bad") + 0.5) / (sizes.get(0, 0) + 1))
    found = counts.where("bad >= 5").where(odds >= 20).orderBy(F.desc("bad"), "stem").limit(LEXICON)
    stems = [r.stem for r in found.select("stem").collect()]
    return frozenset(stems + [":" + stem[: STEMS[0]] for stem in stems])


def score_toxicity(docs: DataFrame, labels: DataFrame, may_learn: Column) -> DataFrame:
    """``docs`` with ``score``: 0 to 1, higher for texts more likely labelled toxic. It replaces a column of that name.

    ``labels`` has ``doc_id`` and ``toxic``; only rows for which ``may_learn`` holds are learned
    from, at most ``TRAINING_ROWS`` of them. Only the text counts for a score. Null texts are
    scored as empty. Without labels of both kinds every score is the share of toxic ones, or 0.
    """
    chosen = labels.where(may_learn & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    labelled = stored(texts.join(F.broadcast(chosen), "doc_id"), "labelled")
    share = labelled.agg(F.avg("toxic")).first()[0] or 0.0
    if share in (0.0, 1.0):
        return docs.withColumn("score", F.lit(float(share)))
    lexicon = learn_lexicon(labelled)
    rows = stored(labelled.select("doc_id", F.col("toxic").cast("double").alias("label"), _features("text", lexicon).alias("features")), "features")
    fold = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4))
    trees = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, minInstancesPerNode=5, seed=7).fit(rows.where(fold > 0))
    raw = vector_to_array("probability")[1].alias("raw")
    seen = trees.transform(rows.where(fold == 0)).select("label", raw)
    # The columns of ``docs`` go along as one, so none of their names can meet one used here.
    own = F.struct(*(c for c in docs.columns if c != "score")).alias("row")
    scored = trees.transform(docs.select(own, _features("text", lexicon).alias("features"))).select("row", raw)
    score = F.col("raw")
    if seen.limit(1).count():
        scored = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="steps").fit(seen).transform(scored)
        score = F.greatest(F.lit(0.0), F.least(F.lit(1.0), "steps"))
    return scored.select("row.*", score.alias("score"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labelled ones.

    Returns ``doc_id, held_out`` (never learned from), ``score`` and ``predicted``.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    scored = score_toxicity(docs, spark.read.parquet(f"{tables}/labels.parquet"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
