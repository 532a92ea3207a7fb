"""The sharded byte model against a plain Kneser-Ney model, and what it rejects."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from roadpulse.llm.quality import ORDER, PRIOR_BYTES, judge_quality

START = b"\n" * (ORDER - 1)


def plain_model(texts):
    """Probability of a byte after others by recursion over dictionaries of counts."""
    counts = {ORDER: Counter(t[i : i + ORDER] for t in (START + t for t in texts) for i in range(len(t) - ORDER + 1))}
    for k in range(ORDER - 1, 0, -1):
        counts[k] = Counter(g[1:] for g in counts[k + 1])
    cut, after = {}, {k: defaultdict(list) for k in counts}
    for k, own in counts.items():
        n = [max(1, sum(v == i for v in own.values())) for i in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1])
        cut[k] = [min(max(i - (i + 1) * y * n[i] / n[i - 1], 0.1), 0.95 * i) for i in (1, 2, 3)]
        for g, v in own.items():
            after[k][g[:-1]].append(v)

    def p(gram):
        k = len(gram)
        if not k:
            return 1 / 256
        seen, own = after[k].get(gram[:-1]), counts[k][gram]
        if not seen:
            return p(gram[1:])
        d = lambda v: cut[k][min(v, 3) - 1]
        return ((own - d(own) if own else 0) + sum(map(d, seen)) * p(gram[1:])) / sum(seen)

    return p


def test_perplexity_equals_a_plain_model(spark):
    draw = np.random.default_rng(8)
    words = ["the", "mill", "river", "é", "of", "stone", "old", "was", "bees"]
    texts = [" ".join(draw.choice(words, n)) for n in (40, 60, 3, 25, 80)] + ["zzz 123 %%", "", None, "the the the the"]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    trusted = {0, 1, 2}
    got = {r.doc_id: r.quality for r in judge_quality(docs, docs.select("doc_id").where("doc_id <= 2"), held_out=10**9).collect()}
    p = plain_model([texts[i].encode() for i in trusted])

    def bits(text):
        text = START + text.encode()
        return -sum(math.log2(p(text[i - ORDER + 1 : i + 1])) for i in range(ORDER - 1, len(text)))

    usual = sum(bits(texts[i]) for i in trusted) / sum(len(texts[i].encode()) for i in trusted)
    for i, text in enumerate(texts):
        text = text or ""
        assert got[i].perplexity == pytest.approx(2 ** ((bits(text) + usual * PRIOR_BYTES) / (len(text.encode()) + PRIOR_BYTES)), rel=1e-4)
    limit = 1.1 * max(got[i].perplexity for i in trusted)
    assert all(q.threshold == pytest.approx(limit) and q.kept == (q.perplexity <= limit) for q in got.values())
