"""The manifest of a table against a plain computation of its trees."""

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from roadpulse.llm.merkle import merkle_manifest, row_digest

H = lambda *parts: sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """Root of a list of digests, and for each of them the digests beside its path."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, a in enumerate(at):
            beside[i].append((a, nodes[a ^ 1] if a ^ 1 < len(nodes) else None))
            at[i] = a // 2
        nodes = [H(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], beside


def plain(rows):
    """Expected result for rows of (doc_id, lang, n_chars, text)."""
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, more=0: H(*map(value, (r[0], r[1], None if r[2] is None else r[2] + more, r[3])))
    langs = sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        own = sorted((r for r in rows if r[1] == lang), key=lambda r: r[0])
        trees[lang] = own, *tree([leaf(r) for r in own])
    root, above = tree([trees[lang][1] for lang in langs])
    expected = {}
    for lang, outer in zip(langs, above):
        own, subroot, paths = trees[lang]
        for r, path in zip(own, paths):
            node = leaf(r, zlib.crc32(str(r[0]).encode()) % 7 == 0)
            for at, other in path + outer:
                node = H(node) if other is None else H(node, other) if at % 2 == 0 else H(other, node)
            expected[r[0]] = (leaf(r), subroot, root, H(*(o for _, o in path + outer if o)), node, node == root)
    return expected


def manifest(spark, rows, bits=12):
    docs = spark.createDataFrame(rows, "doc_id long, lang string, n_chars long, text string").withColumns({c: F.lit("own") for c in ("id", "node", "tree", "rank")})
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    return merkle_manifest(docs, row_digest("doc_id", "lang", "n_chars", "text"), row_digest("doc_id", "lang", tampered, "text"), bits=bits)


@pytest.mark.parametrize("bits", [2, 12])
def test_equals_plain_trees(spark, bits):
    """Also with small superblocks, so that a few rows need several levels of them."""
    # Made-up rows: groups of 1, 9, 2 and 21 rows, nulls, an umlaut and an empty text.
    langs = [None] * 9 + ["é"] + ["de"] * 2 + ["en"] * 21
    rows = [(7 * i - 3, lang, None if i % 5 == 0 else i, [None, "", "ü x", "long " * 500][i % 4]) for i, lang in enumerate(langs)]
    got = {r.id: tuple(r)[1:] for r in manifest(spark, rows[::-1], bits).collect()}
    assert got == plain(rows)
    assert {v for *_, v in got.values()} == {True, False}


def test_one_row_no_row_and_repeated_rows(spark):
    assert manifest(spark, []).collect() == []
    only = manifest(spark, [(1, "en", 1, "a")]).first()
    assert only.leaf == only.subroot == only.root and only.proof_sha256 == H() and only.verified
    twice = manifest(spark, [(None, None, None, None)] * 2 + [(1, "en", 1, "a")] * 3).collect()
    assert len(twice) == 5 and all(r.verified for r in twice)
