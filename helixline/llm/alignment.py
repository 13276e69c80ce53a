"""How the tokens of two tokenizers lie on the same text.

Texts that occur more than once are tokenised and aligned once: documents are shuffled by their
full text, counts of linked ids are weighted by the copies, and the results join back to every copy.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helixline.llm.joins import join_frequent
from helixline.llm.storage import TEXT_ROWS, stored
from helixline.llm.words import Encode, WordIds, in_batches, kept_in_worker, library_encoder

FREQUENT_PAIRS = 1_000_000  # id pairs that are sent to every task at most
FREQUENT_TEXTS = 10_000  # texts whose results are sent to every task at most
# Spaces at which a text can't be cut: a tokenizer may join them with the white space that follows.
_RUNS = r"^ | $| [\x09-\x0d\x1c-\x20\x{85}\pZ]"
RUN = 200_000  # bytes of text that are aligned at once; larger arrays leave the processor's cache
_NO_TEXT = b"\xff"  # stands for tokens that spell no text; it is in no UTF-8 text

_LINKS = "array<struct<left:int,right:int,links:int>>"
_ALIGNED = f"digest string, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs {_LINKS}"


def _byte_level(definition: str) -> tuple[Encode, list[bytes]]:
    """Encoder and token bytes of a byte-level BPE of the ``tokenizers`` library; special tokens' strings are plain text."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    # Byte-level vocabularies write bytes without a visible Latin-1 character as those from U+0100 on.
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}
    spelled = [_NO_TEXT] * tokenizer.get_vocab_size()
    for token, i in tokenizer.get_vocab(with_added_tokens=False).items():
        spelled[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else _NO_TEXT
    for i in tokenizer.get_added_tokens_decoder():
        spelled[i] = _NO_TEXT
    return library_encoder(tokenizer, before=" "), spelled


def _sentence_pieces(model: bytes) -> tuple[Encode, list[bytes]]:
    """Encoder and piece bytes of a SentencePiece model, which puts a space before each text."""
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    if not proto.normalizer_spec.add_dummy_prefix or any(re.search("[^▁]▁", p.piece) for p in proto.pieces if p.type in (1, 4)):
        raise ValueError("the model must put a space before texts and have no piece that goes on after a word's end")
    processor = SentencePieceProcessor(model_proto=model)
    spelled = [bytes([int(p.piece[3:5], 16)]) if p.type == 6 else p.piece.replace("▁", " ").encode() if p.type in (1, 4) else _NO_TEXT for p in proto.pieces]

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        lists = processor.encode(words, num_threads=1)
        return np.fromiter(chain.from_iterable(lists), np.int64), np.array([len(ids) for ids in lists], np.int64)

    return encode, spelled


class Aligner:
    """Aligns the tokens of a byte-level BPE (A) and of a SentencePiece model (B) on a space and the text."""

    def __init__(self, definition: str, model: bytes):
        encode_a, spelled_a = _byte_level(definition)
        encode_b, spelled_b = _sentence_pieces(model)
        self.ids = WordIds(encode_a, encode_b, whole=_RUNS)
        self.spelled = [np.array(s, object) for s in (spelled_a, spelled_b)]
        self.sizes = [np.array([len(t) for t in s]) for s in (spelled_a, spelled_b)]
        width = len(str(max(len(spelled_a), len(spelled_b))))
        # The decimal digits of each id, padded with zero bytes.
        self.digits = np.array([str(i).encode() for i in range(max(len(spelled_a), len(spelled_b)))], f"S{width}").view(np.uint8).reshape(-1, width)
        self.widths = (self.digits != 0).sum(1) + 1

    def __call__(self, texts: pa.StringArray) -> Iterator[tuple[slice, dict[str, np.ndarray | list | pa.Array]]]:
        """Runs of the texts, each with per text its numbers of tokens, groups and links, the digest of its groups, and its pairs of linked ids."""
        found = self.ids(texts)
        upto = [np.concatenate([[0], np.cumsum(counts)]) for _, counts in found]
        for part in in_batches(texts, RUN):
            both = [(ids[ends[part.start] : ends[part.stop]], counts[part]) for (ids, counts), ends in zip(found, upto, strict=True)]
            yield part, self._align([b" " + text for text in texts[part].cast(pa.binary()).to_pylist()], both)

    def _align(self, plain: list[bytes], both: list[tuple[np.ndarray, np.ndarray]]) -> dict[str, np.ndarray | list | pa.Array]:
        sizes = np.array([len(p) for p in plain])
        whole, right = b"".join(plain), np.ones(len(plain), bool)
        for (ids, counts), spelled in zip(both, self.spelled, strict=True):
            parts = spelled[ids].tolist()
            if b"".join(parts) != whole:
                ends = np.cumsum(counts)
                right &= [b"".join(parts[e - n : e]) == p for e, n, p in zip(ends, counts, plain, strict=True)]
        (a, n_a), (b, n_b) = ((ids[np.repeat(right, counts)], np.where(right, counts, 0)) for ids, counts in both)
        text_ends = np.cumsum(np.where(right, sizes, 0))
        total = int(text_ends[-1])
        # Mark the last byte of every token. Between two marks lies exactly one token of each side: a link.
        at_a, at_b = np.zeros(total, bool), np.zeros(total, bool)
        at_a[np.cumsum(self.sizes[0][a]) - 1], at_b[np.cumsum(self.sizes[1][b]) - 1] = True, True
        links = np.flatnonzero(at_a | at_b)
        ends_a, ends_b = at_a[links], at_b[links]
        left, right_ids = a[np.cumsum(ends_a) - ends_a], b[np.cumsum(ends_b) - ends_b]
        owner = np.repeat(np.arange(len(plain)), np.diff(np.searchsorted(links, text_ends), prepend=0))
        n_groups = np.bincount(owner[ends_a & ends_b], minlength=len(plain))
        # One number per text and pair: sorting them finds each text's pairs and how often it links them.
        left_size, right_size = len(self.sizes[0]), len(self.sizes[1])
        codes, repeats = np.unique((owner * left_size + left) * right_size + right_ids, return_counts=True)
        pairs_of = np.bincount(codes // (left_size * right_size), minlength=len(plain))
        pairs = pa.StructArray.from_arrays(
            [pa.array((codes // right_size % left_size).astype(np.int32)), pa.array((codes % right_size).astype(np.int32)), pa.array(repeats.astype(np.int32))],
            ["left", "right", "links"])
        offsets = pa.array(np.concatenate([[0], np.cumsum(pairs_of)]).astype(np.int32))
        return {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": np.bincount(owner, minlength=len(plain)),
                "groups_sha256": self._digests(a, b, ends_a, ends_b, n_a + n_b), "pairs": pa.ListArray.from_arrays(offsets, pairs)}

    def _digests(self, a, b, ends_a, ends_b, tokens) -> list[str]:
        """The SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2``. ``ends_a`` and ``ends_b`` tell at which links tokens end."""
        shared = ends_a & ends_b
        group, groups = np.cumsum(shared) - shared, int(shared.sum())
        of_a, of_b = group[ends_a], group[ends_b]
        in_a, in_b = np.bincount(of_a, minlength=groups), np.bincount(of_b, minlength=groups)
        # A group's A ids come first: before them stand the B ids of earlier groups, before its B ids all A ids up to it.
        place_a, place_b = np.arange(len(a)) + (np.cumsum(in_b) - in_b)[of_a], np.arange(len(b)) + np.cumsum(in_a)[of_b]
        ids, after = np.empty(len(a) + len(b), np.int64), np.empty(len(a) + len(b), np.uint8)
        ids[place_a], ids[place_b] = a, b
        after[place_a], after[place_b] = np.where(shared[ends_a], ord("|"), ord(",")), np.where(shared[ends_b], ord(";"), ord(","))
        written = np.column_stack([self.digits[ids], after]).ravel()
        lengths = np.concatenate([[0], np.cumsum(self.widths[ids])])
        text, ends = written[written != 0].tobytes(), np.cumsum(tokens)
        return [hashlib.sha256(text[lengths[e - n] : lengths[e] - 1]).hexdigest() if n else "" for e, n in zip(ends.tolist(), tokens.tolist(), strict=True)]


def align_texts(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Each distinct text of ``docs(text)`` once, with its ``copies`` and its alignment; null and empty texts are left out."""
    known = kept_in_worker(docs.sparkSession, lambda: Aligner(definition, model))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = known()
        for batch in batches:
            for part in in_batches(batch.column("text")):
                for run, found in aligner(batch.column("text")[part]):
                    own = batch.slice(part.start + run.start, run.stop - run.start)
                    yield pa.RecordBatch.from_pydict({"digest": own.column("digest"), "copies": own.column("copies"), **found})

    distinct = docs.where("text != ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    return distinct.select("text", "copies", F.sha2("text", 256).alias("digest")).mapInArrow(aligned, _ALIGNED)


def align_tokenizers(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """``doc_id`` and how the tokens of two tokenizers align on its text, for every row of ``docs(doc_id, text)``.

    A is the byte-level BPE of ``definition``, B the SentencePiece ``model``; both encode a space and
    the text. Tokens whose byte ranges overlap are linked, and places where tokens of both end cut
    the text into groups. A pair of ids counts the documents that hold it linked. Columns:
    ``n_a, n_b, n_groups, n_links``; ``n_best``, the links whose count is the highest of their A id;
    ``count_sum``, the sum of the links' counts; ``groups_sha256``, the digest of the groups.

    Null and empty texts, and texts that either tokenizer does not spell back, have no tokens: zeros
    and an empty digest. Repeated rows and ids keep one result each; other columns are not used.
    """
    texts = stored(align_texts(docs.select("doc_id", "text"), definition, model).withColumn("text_id", F.monotonically_increasing_id()), "aligned", TEXT_ROWS)
    links = texts.select("text_id", "copies", F.inline("pairs"))
    counts = links.groupBy("left", "right").agg(F.sum("copies").alias("count"), F.count(F.lit(1)).alias("texts"))
    # An id has at most as many partners as the other vocabulary has ids.
    highest = F.max("count").over(Window.partitionBy("left"))
    counts = stored(counts.withColumn("best", F.col("count") == highest), "pair-counts")
    total = counts.agg(F.sum("texts")).first()[0] or 0
    scored = join_frequent(links.drop("copies"), counts, ["left", "right"], "texts", total, FREQUENT_PAIRS)
    scored = scored.groupBy("text_id").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"), F.sum(F.col("links") * F.col("count")).alias("count_sum"))
    measures = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    per_text = texts.drop("pairs").join(scored, "text_id", "left").select(
        "digest", "copies", *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in measures], "groups_sha256")
    per_text = stored(per_text, "alignments")
    rows = docs.where("text != ''").select("doc_id", F.sha2("text", 256).alias("digest"))
    documents = per_text.agg(F.sum("copies")).first()[0] or 0
    found = join_frequent(rows, per_text, ["digest"], "copies", documents, FREQUENT_TEXTS).drop("digest")
    empty = docs.where("text is null or text = ''").select("doc_id", *[F.lit(0).cast("long").alias(m) for m in measures], F.lit("").alias("groups_sha256"))
    return found.unionByName(empty)


def document_alignments(spark: SparkSession, tables: str) -> DataFrame:
    """Align a byte-level BPE with a SentencePiece model on all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return align_tokenizers(spark.read.parquet(f"{tables}/documents.parquet"), definition, model)
