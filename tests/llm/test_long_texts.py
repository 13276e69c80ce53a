"""Texts with very many secrets or without any space give whole results in little time."""

import os
import re
import time

import numpy as np

from helixline.llm.credentials import FORMS, find_secrets
from helixline.llm.pieces import Pieces


def test_thousands_of_secrets_in_one_text(spark):
    """The credentials here are made up for the test."""
    parts = [(f"token={n:09d}", f"x AKIA{n:016d} ", f"é {n:040x} ", "password: short ", "token=" + f"{n:032x}")[n % 5] for n in range(40_000)]
    text = "\n".join(parts)
    docs = spark.createDataFrame([(1, text), (2, "plain words"), (3, None), (4, "")], "doc_id long, text string")
    start = time.time()
    found = {r["doc_id"]: r["secrets"] for r in find_secrets(docs).collect()}
    taken = time.time() - start
    want = sorted((m.start(), rank, m.end(), kind) for rank, (kind, pattern, group, least, _) in enumerate(FORMS)
                  for m in re.finditer(pattern, text) if len(m.group(group)) >= least)
    assert [tuple(s) for s in found[1] if s["kind"] != "random"] == want
    assert len(want) > 35_000
    assert found[2] == found[3] == found[4] == []
    assert taken < 60


def test_random_strings_never_overlap_known_forms(spark):
    """Random strings, made up for the test, stand alone, beside and inside known forms."""
    drawn = np.random.default_rng(5)
    letters = list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789")
    runs = ["".join(drawn.choice(letters, 40)) for _ in range(600)]
    text = " ".join(("", "secret=", "note ")[n % 3] + run for n, run in enumerate(runs))
    spans = find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()["secrets"]
    known, free = [s for s in spans if s["kind"] != "random"], [s for s in spans if s["kind"] == "random"]
    assert len(known) == 200
    assert not any(k["start"] < s["end"] and s["start"] < k["end"] for s in free for k in known)
    assert len(free) >= 380  # of 400


def test_long_text_without_spaces():
    pieces = Pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    drawn = np.random.default_rng(3)
    for low, high in ((0x4E00, 0x9FA5), (ord("a"), ord("f"))):
        text = "".join(map(chr, drawn.integers(low, high, 32_000)))
        start = time.time()
        ids = pieces.encode([text])[0]
        assert time.time() - start < 10
        assert pieces.decode(ids) == text
