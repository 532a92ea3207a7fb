"""Context trees against a plain coder, and languages of held-out texts."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadpulse.llm.language_id import ORDER, Scorer, _grams, build_tree, predict_language

START = b"\n" * ORDER


def plain_bits(trained: bytes, text: bytes) -> float:
    """Code length by counting and excluding bytes one after another."""
    after = defaultdict(Counter)
    trained = START + trained
    for i in range(ORDER, len(trained)):
        for k in range(ORDER + 1):
            after[trained[i - k : i]][trained[i]] += 1
    bits, text = 0.0, START + text
    for i in range(ORDER, len(text)):
        ruled_out = set()
        for k in range(ORDER, -1, -1):
            offered = {b: n for b, n in after[text[i - k : i]].items() if b not in ruled_out}
            size = sum(offered.values()) + len(offered)
            if text[i] in offered:
                bits -= math.log2(offered[text[i]] / size)
                break
            if offered:
                bits -= math.log2(len(offered) / size)
            ruled_out |= set(offered)
        else:
            bits += math.log2(256 - len(ruled_out))
    return bits


def tree_of(text: bytes):
    return build_tree(*np.unique(_grams(START + text), return_counts=True))


def test_code_lengths_equal_a_plain_coder():
    draw = np.random.default_rng(2)
    trained = [bytes(draw.choice(list(b"abcde \xc3\xa9"), 3000)), b"the cat sat on the mat " * 20]
    texts = [b"", b"a", b"the cat sat", b"zebra \xff\x00", bytes(draw.choice(list(b"abcdexyz"), 500)), b"the mat"]
    scorer = Scorer([tree_of(t) for t in trained])
    for _ in range(2):  # the second time from the table of known costs
        got = scorer.lengths(texts)
        assert np.allclose(got, [[plain_bits(t, text) for t in trained] for text in texts], rtol=1e-5)


def test_long_texts_are_read_in_runs():
    scorer = Scorer([tree_of(b"abcab" * 50)])
    text = b"abcba" * 500_000
    per_byte = (scorer.lengths([text[:100_000]]) - scorer.lengths([text[:50_000]])) / 50_000
    assert np.allclose(scorer.lengths([b"x", text, b""])[1:], [per_byte[0] * len(text), [0]], rtol=1e-4)


def test_probabilities_sum_to_one():
    tree = tree_of(b"abracadabra, banana and cabana")
    for context in (b"\n\n\n\n", b"cada", b"zzan", b"zzzz", b"xbra"):
        bits = Scorer([tree])._bits(np.concatenate([_grams(context + bytes([b])) for b in range(256)]))
        assert np.isclose(np.exp2(-bits).sum(), 1, rtol=1e-4)


@pytest.fixture(scope="module")
def docs(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")


def test_held_out_accuracy(docs):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = predict_language(docs.where(held_out), docs.where(~held_out)).where("lang is not null and length(text) >= 20")
    right, n = found.agg(F.avg((F.col("lang") == F.col("language.lang")).cast("int")), F.count("*")).first()
    assert n > 100 and right >= 0.95


def test_odd_rows(spark):
    # Made-up rows.
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "fr"), (4, "", "en"), (5, "12 !?", "en"), (6, "où", None), (6, "où", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumns({c: F.lit(1) for c in ("size", "share", "language")})
    got = predict_language(table, table).collect()
    assert [r.language.lang for r in sorted(got, key=lambda r: r.doc_id)][:5] == ["en", "de", "und", "und", "und"]
    assert len(got) == 7 and got[5].language == got[6].language and all(0 <= r.language.score <= 1 and r.size == 1 for r in got)
    assert {r.language.lang for r in predict_language(table, table.limit(0)).collect()} == {"und"}
    assert predict_language(table.limit(0), table).collect() == []
