"""Tokenizer alignment, whitening and packing on small made-up rows, against plain versions of the same."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from helixline.llm import alignment, packing, whitening

FOLDER = os.environ.get("TOKENIZER_DIR", "")
DOCS = "doc_id long, text string, n_a string, digest int, copies int"  # the last three clash with names used inside
# Made-up texts: white space of every kind, copies, special tokens' strings, a written-out word mark, other scripts.
TEXTS = ["the cat sat", "the cat sat", "The cat, the dog.", " two  spaces ", "a\n b\n\n c\t", "trailing ", "中文 字符没有空格", "naïve café", "<|endoftext|> </s>", "a▁b",
         "", None, "x" * 3000, "word " * 5000, "１２ ٣　 \u0085 end", "é ́", "\x00 nul", "the cat sat"]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in enumerate(texts)] + [(3, "repeated row", "x", 1, 2)] * 2 + [(None, "no id", "x", 1, 2)], DOCS)


@pytest.fixture(scope="module")
def tokenizers():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    left = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    left.encode_special_tokens = True
    return left, SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")


def _aligned(tokenizers, text):
    """Groups and links of one text by walking over both lists of tokens."""
    left, right = tokenizers
    if not text:
        return [], []
    whole = " " + text
    found = left.encode(whole, add_special_tokens=False)
    spelled = lambda i: bytes([int(right.id_to_piece(i)[3:5], 16)]) if right.is_byte(i) else right.id_to_piece(i).replace("▁", " ").encode()
    b = right.encode(text)
    if b"".join(map(spelled, b)) != whole.encode():
        return [], []
    # A token of several bytes of one character has that character's offsets; count bytes by the token's own letters.
    ends_a = list(accumulate(len(token) for token in found.tokens))
    ends_b = list(accumulate(len(spelled(i)) for i in b))
    spans_a, spans_b = list(zip([0, *ends_a], ends_a)), list(zip([0, *ends_b], ends_b))
    links, at = [], 0
    for i, (start, end) in enumerate(spans_a):
        while spans_b[at][1] <= start:
            at += 1
        k = at
        while k < len(spans_b) and spans_b[k][0] < end:
            links.append((found.ids[i], b[k]))
            k += 1
    groups, low = [], 0
    for cut in sorted(set(ends_a) & set(ends_b)):
        own = [",".join(str(i) for i, end in zip(ids, ends) if low < end <= cut) for ids, ends in ((found.ids, ends_a), (b, ends_b))]
        groups.append("|".join(own))
        low = cut
    return groups, links


def test_alignment_matches_a_walk_over_the_tokens(spark, tokenizers):
    docs = _docs(spark, TEXTS)
    with open(f"{FOLDER}/byte_bpe_50k.json", encoding="utf-8") as definition, open(f"{FOLDER}/piece_bpe_32k.model", "rb") as model:
        found = alignment.align_tokenizers(docs, definition.read(), model.read()).collect()
    rows = [(r.doc_id, *_aligned(tokenizers, r.text)) for r in docs.collect()]
    counts = Counter(pair for _, _, links in rows for pair in set(links))
    best = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    expected = [(i, len(groups), len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links),
                 hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for i, groups, links in rows]
    assert Counter((r.doc_id, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in found) == Counter(expected)
    by_id = {r.doc_id: r for r in found}
    assert by_id[9].n_a == 0 and by_id[0].n_a + by_id[0].n_b == by_id[0].n_links + by_id[0].n_groups


def test_tables_without_texts_or_vectors(spark):
    with open(f"{FOLDER}/byte_bpe_50k.json", encoding="utf-8") as definition, open(f"{FOLDER}/piece_bpe_32k.model", "rb") as model:
        assert alignment.align_tokenizers(_docs(spark, [])[["doc_id", "text"]].where("false"), definition.read(), model.read()).count() == 0
    assert packing.pack(_docs(spark, []).where("false"), f"{FOLDER}/word_bpe_49k.json", 1).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, None)], "vec_id long, x array<long>")) is None


@pytest.mark.parametrize("by_copies", [False, True])
def test_whitening_matches_one_decomposition(spark, by_copies):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(200, 9)) @ rng.normal(size=(9, 9))).astype(np.float32)
    vectors[:, 8] = 0.25  # no variance: one component less
    vectors[60:130] = vectors[5]  # a third of all rows are copies
    odd = [(901, None), (902, [None] + [0.0] * 8), (903, [float("nan")] * 9), (904, [float("inf")] * 9), (905, []), (906, [1.0]), (907, [1e30] * 9)]
    rows = [(i // 2, [float(c) for c in v]) for i, v in enumerate(vectors)]
    found = whitening.whiten(whitening.on_grid(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")), 16, by_copies).collect()
    x = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    fitted = x if by_copies else np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(0)
    centred = fitted - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
    assert len(found) == len(rows) and {(r.n, len(r.whitened)) for r in found} == {(n, 8)}
    by_vector = {tuple(r.x): r for r in found}
    got = np.array([by_vector[tuple(v)].whitened for v in x.tolist()])
    expected = (x - sums / n) @ axes / np.sqrt(values)
    assert np.allclose(got * np.sign((got * expected).sum(0)), expected, atol=1e-6)
    assert [by_vector[tuple(v)].deviation for v in x.tolist()] == ((n * x - sums) ** 2).sum(1).tolist()
    assert np.allclose(found[0].explained, values / values.sum()) and found[0].identity_error < 1e-9


def test_packing_keeps_every_id_once_without_padding(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{FOLDER}/word_bpe_49k.json")
    docs = _docs(spark, [*TEXTS, *["some words of text " * (n % 90) for n in range(700)]]).repartition(3)
    expected = Counter((r.doc_id, tuple([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 7])) for r in docs.collect())
    pieces = packing.pack(docs, f"{FOLDER}/word_bpe_49k.json", end=7, length=512).collect()
    sequences: dict[int, list] = {}
    for piece in pieces:
        sequences.setdefault(piece.sequence_id, []).append(piece)
    for window in sequences.values():
        window.sort(key=lambda p: p.offset)
        sizes = [len(p.ids) // 4 for p in window]
        assert [p.offset for p in window] == [0, *accumulate(sizes)][:-1] and min(sizes) > 0
        assert sum(sizes) == 512 or sum(sizes) < 512 and sum(sizes).bit_count() == 1
    assert sum(sum(len(p.ids) for p in w) != 2048 for w in sequences.values()) <= 3 * 9  # one unfilled window a task
    texts: dict = {}
    for piece in pieces:
        texts.setdefault((piece.doc_id, piece.doc_tokens), []).append((piece.start, np.frombuffer(piece.ids, "<u4").tolist()))
    total = sum(len(ids) * n for (_, ids), n in expected.items())
    assert sum(len(ids) for own in texts.values() for _, ids in own) == total
    once = {i: ids for (i, ids), n in expected.items() if n == 1 and sum(1 for j, _ in expected if j == i) == 1}
    for (i, _), own in texts.items():
        if i in once:
            assert tuple(x for _, ids in sorted(own) for x in ids) == once[i]


def test_documents_go_to_the_level_with_the_least_sum_of_squares():
    rng, packer = np.random.default_rng(1), packing.Packer(64, most_open=10**6)
    for size in rng.integers(1, 64, 2000):
        levels = packer.levels.copy()
        packer.add(0, np.zeros(size, np.int64))
        sums = []
        for level in [0, *np.flatnonzero(levels[: 65 - size])]:
            after = levels.copy()
            after[level] -= level > 0
            after[(level + size) % 64] += level + size < 64
            after[0] = 0
            sums.append((after**2).sum())
        assert (packer.levels**2).sum() == min(sums)


def test_few_windows_stay_open_when_no_document_fits_another():
    packer = packing.Packer(100, most_open=20)
    for n in range(500):
        packer.add(n, np.full(60, n))
        assert packer.levels.sum() <= 20
    packer.close()
    assert sum(len(ids) for window in packer.full for *_, ids in window) == 30_000
    assert {sum(len(ids) for *_, ids in window) for window in packer.full} == {100}


def test_registered_jobs_give_the_columns_that_readers_expect(spark, sf0001):
    from tokenizers import Tokenizer

    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    packed = packing.packed_documents(spark, sf0001)
    totals = packed.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("m"))
    assert totals.where("n = m").count() == docs.count()
    aligned = alignment.document_alignments(spark, sf0001)
    assert aligned.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"] and aligned.count() == docs.count()
    white = whitening.whitened_embeddings(spark, sf0001)
    assert white.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert white.count() == 16 * spark.read.parquet(f"{sf0001}/embeddings.parquet").count()
    whole, text = packed.where("length = doc_tokens").first(), {r.doc_id: r.text for r in docs.collect()}
    ids = Tokenizer.from_file(f"{FOLDER}/word_bpe_49k.json").encode(text[whole.doc_id] or "", add_special_tokens=False).ids
    assert whole.ids_crc32 == zlib.crc32(np.array([*ids, 1], "<u4").tobytes())
