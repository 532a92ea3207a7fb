"""Ranked search against scores computed document by document."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadpulse.llm.lexical_search import rank_documents, share_terms, terms

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def split(text):
    return [t.translate(UPPER) for t in TERM.findall(text or "")]


def plain(docs, items, k=10):
    counts = [(i, Counter(split(t))) for i, t in docs]
    documents, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    rows = set()
    for item, text in items:
        scores = []
        for i, own in counts:
            m = 10 + 90 * own.total() * documents // length
            score = 0
            for t in set(split(text)) & set(own):
                w = math.floor(1000 * math.log((2 * documents + 2) / (2 * df[t] + 1)))
                score += w * (1000000000 * own[t] // (1000 * own[t] + 8 * m))
            if score > 0:
                scores.append((-score, i))
        rows |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return rows


@pytest.fixture(scope="module")
def tables():
    """Made-up texts of frequent and rare words, copies, blanks and odd characters."""
    draw = np.random.default_rng(3)
    words = [f"{'Wörter' if i % 9 == 0 else 'Word'}{i}" for i in range(300)]
    text = lambda n: " ".join(words[int(300 * x**3)] for x in draw.random(n))
    docs = [(i, text(int(draw.integers(1, 80)))) for i in range(200)]
    docs += [(200 + i, docs[i % 3][1]) for i in range(30)]
    docs += [(300, None), (301, ""), (302, " .,\n"), (303, "ÄÖ-É x_y z's"), (304, text(5000))]
    items = [(i, text(25)) for i in range(60)] + [(60, None), (61, "?!"), (62, "äö É x"), (63, "nowhere")]
    return docs, items


@pytest.mark.parametrize("block_items", [1000, 20])
def test_equals_plain_scores(spark, tables, block_items):
    docs, items = tables
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumns({c: F.lit(1) for c in ("id", "n", "tf", "item", "rank")})
    found = rank_documents(frame, spark.createDataFrame(items, "item_id long, text string"), block_items=block_items)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain(docs, items)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (2, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a"), (5, "a"), (5, "b")], "item_id long, text string")
    got = [tuple(r)[:3] for r in rank_documents(docs, items).orderBy("item_id", "rank").collect()]
    assert got == [(None, 1, None), (None, 2, 1), (None, 3, 1), (5, 1, None), (5, 2, 1), (5, 3, 1)]
    for some, none in ((docs.limit(0), items), (docs, items.limit(0))):
        assert rank_documents(some, none).collect() == []


def test_shared_sets_are_added_once():
    shared = {f"t{i}".encode() for i in range(64)}
    plan = share_terms({i: shared | {f"own{i}".encode()} for i in range(50)})
    values = list(np.random.default_rng(1).integers(0, 100, len(plan.terms)))
    for left, right in plan.levels:
        values += [values[a] + values[b] for a, b in zip(left, right)]
    number = {t: i for i, t in enumerate(plan.terms)}
    ends = [*plan.first[1:], len(plan.nodes)]
    for i, begin, end in zip(plan.items, plan.first, ends):
        assert sum(values[n] for n in plan.nodes[begin:end]) == sum(values[number[t]] for t in shared | {f"own{i}".encode()})
    assert len(plan.nodes) == 100 and sum(len(left) for left, _ in plan.levels) == 63


def test_terms_of_long_texts():
    text = ("ab " * 500_000 + "x" * 2_000_000 + " cd" * 1000).encode()
    assert Counter(w for words in terms(text) for w in words) == Counter(text.split())
