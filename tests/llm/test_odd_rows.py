"""Every document operator and pipeline stage on odd rows: nulls in any column,
empty, blank and very long texts, repeated rows, and extra columns whose names
operators might use themselves."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roadpulse.llm.line_dedup import remove_repeated_lines
from roadpulse.llm.minhash import near_duplicates
from roadpulse.llm.mixing import mix_sources
from roadpulse.llm.packing import pack_sequences
from roadpulse.llm.quality import judge_quality
from roadpulse.llm.secrets import find_secrets
from roadpulse.llm.substring_dedup import remove_repeated_passages

# Names that operators use for their own columns.
CLASHING = "id name size node label component _id _text _gone _p _of _limit _judged _removed _mix _source _place _block _pass _passes _end _last _rest tokens block at line".split()
PROSE = "the old mill by the river was sold to a family from the north who kept bees and geese"


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up rows.
    rows = [
        (1, PROSE, "en", "web", 85),
        (1, PROSE, "en", "web", 85),
        (2, PROSE, "en", "books", None),
        (3, None, "en", "web", None),
        (4, "", None, None, 0),
        (5, " \n\t\n ", "en", "web", 5),
        (6, f"first line of this text\n{PROSE}\nlast line of this text", None, "web", 1),
        (None, "a row without an id has a text", "en", "web", 30),
        (None, None, None, None, None),
        (7, " ".join(f"w{i * i % 9973}" for i in range(60_000)), "de", "web", 1),
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return table.withColumns({c: F.lit(f"own {c}") for c in CLASHING})


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, 1, 0), (6, 1, None), (None, 1, 0), (2, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_operators_return_one_row_for_each(docs):
    n = docs.count()
    for operator in (remove_repeated_passages, near_duplicates, find_secrets):
        assert operator(docs).count() == n, operator.__name__


def test_extra_columns_come_back_unchanged(docs):
    trusted = docs.select("doc_id").where("doc_id = 1")
    for result in (remove_repeated_lines(docs), judge_quality(docs, trusted), mix_sources(docs)):
        own = result.select(*CLASHING).distinct().collect()
        assert [tuple(r) for r in own] == [tuple(f"own {c}" for c in CLASHING)]
        assert result.count() >= docs.count()


def test_packing_keeps_rows_without_id_or_text(docs):
    pieces = pack_sequences(docs, os.environ["TOKENIZER_DIR"])
    assert pieces.where("start = 0").count() == docs.count()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages(spark, docs, folder, name, stage):
    for table in (docs, docs.limit(0)):
        left = stage(spark, table, folder)
        rows = left.collect()
        if name != "packing":
            assert left.columns == table.columns
        if table is not docs:
            assert rows == []
            continue
        ids = {r.doc_id for r in rows}
        # White space and made-up words are unlike the trusted text; 2 is a copy of 1.
        gone = {"quality": {5, 7}, "line_dedup": {2}, "near_dedup": {2}}.get(name, set())
        assert ids == {1, 2, 3, 4, 5, 6, 7, None} - gone, name
