"""Document operators against direct computations on small made-up tables."""

import os
import re
import zlib

import numpy as np
import pytest

from roadpulse.llm.line_dedup import remove_repeated_lines
from roadpulse.llm.minhash import near_duplicates
from roadpulse.llm.mixing import mix_sources
from roadpulse.llm.packing import best_fill, pack_sequences
from roadpulse.llm.secrets import find_secrets
from roadpulse.llm.substring_dedup import remove_repeated_passages

SCHEMA = "doc_id long, text string, source string, id int, name string, component int"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: shared passages, near copies, blanks, nulls and a long text."""
    draw = np.random.default_rng(5)
    word = lambda n: " ".join(f"w{i}" for i in draw.integers(0, 5000, n))
    passage, base = word(30), word(120)
    near = base.replace(base.split()[60], "other", 1)
    return [None, "", " \n ", "one two", "one two", base, base, near, f"{word(9)} {passage} {word(40)}", f"{passage}\n{word(3)}", word(20_000), f"é {passage}"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, f"s{i % 2}" if i else None, 1, "x", 2) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_passages_of_earlier_documents_go(docs, texts):
    first, expected = {}, {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        keep = [True] * len(words)
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k : k + 13]), i) < i:
                keep[k : k + 13] = [False] * 13
        expected[i] = (len(words), keep.count(False), " ".join(w for w, k in zip(words, keep) if k))
    got = remove_repeated_passages(docs, block_chars=2000).collect()
    assert {r.id: (r.n_words, r.n_removed, r.text) for r in got} == expected


def test_near_copies_share_a_component(docs):
    got = {r.id: r.component_id for r in near_duplicates(docs).collect()}
    assert got == {0: 0, 1: 1, 2: 2, 3: 3, 4: 3, 5: 5, 6: 5, 7: 5, 8: 8, 9: 9, 10: 10, 11: 9}


def test_pairs_at_the_asked_similarity_are_found(spark):
    draw, rows = np.random.default_rng(8), []
    for pair in range(1500):
        words = [f"w{k}" for k in draw.integers(0, 10**9, 204)]
        # The last 22 of 204 words differ, so 178 of 222 shingles are shared: 80.2 %.
        rows += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join(words[:182] + [f"x{k}" for k in draw.integers(0, 10**9, 22)]))]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).toPandas().set_index("id")
    assert (got.n_shingles == 200).all()
    assert (got.component_id != got.index // 2 * 2).sum() <= 2


def test_later_copies_of_lines_go(spark):
    rows = [(1, "a b c d\nx\nend"), (2, "new\na b c d\nx"), (3, "x"), (4, None), (5, "p q\nr s"), (6, "p q\nr s\n\nlast")]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {1: rows[0][1], 2: "new", 3: "x", 4: None, 5: "p q\nr s", 6: "last"}


def test_white_space_around_lines_is_no_word(spark):
    rows = [(1, "home\r\n\r\nabout\r\n"), (2, "home\r\n\r\nabout\r\n"), (3, "\ta b c"), (4, "\ta b c"), (5, "a b\tc d \r\nx"), (6, "\fa b\tc d\ny"), (7, "a" + " " * 1_000_000 + "b")]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == dict(rows) | {6: "y"}


def test_lines_of_repeated_runs_of_any_length_go(spark):
    draw = np.random.default_rng(2)
    kinds = ["home", "about", "site map", "a line of text", "one more such line"]
    texts = [["home", "about", kinds[3], kinds[4]]] * 2 + [["x", "home", "site map", "y"], ["home", "site map", "about"], ["home", "site map", "about"]]
    texts += [[kinds[k] if k < 5 else f"own{i}" for k in draw.integers(0, 7, 6)] for i in range(30)]
    lines = [f"w{k}" if k % 3 else f"w{k} and more" for k in range(60)]
    texts += [lines] + [[f"top{n}", *lines[2 * n : 3 * n], f"end{n}"] for n in range(1, 21)]
    seen, expected = set(), {}
    for i, lines in enumerate(texts):
        gone = set()
        for at in range(len(lines)):
            for end in range(at + 1, len(lines) + 1):
                run = tuple(lines[at:end])
                if run in seen and len(" ".join(run).split()) >= 4:
                    gone.update(range(at, end))
                seen.add(run)
        expected[i] = "\n".join(line for k, line in enumerate(lines) if k not in gone)
    table = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_repeated_lines(table).collect()} == expected


def test_mixing_uses_every_document_and_respects_the_limit(docs):
    rows = mix_sources(docs, repeat_limit=1.5).select("doc_id", "mix.pass").collect()
    assert {r.doc_id for r in rows} == set(range(12)) and len(set(rows)) == len(rows)
    assert max(r["pass"] for r in rows) <= 1


def test_pieces_hold_every_token_once(docs, texts):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    encoder = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    rows = pack_sequences(docs, folder).collect()
    joined, ends = {}, {}
    for r in sorted(rows, key=lambda r: (r.id, r.start)):
        assert r.start == len(joined.get(r.id, b"")) // 4
        joined[r.id] = joined.get(r.id, b"") + r.tokens
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    for i, text in enumerate(texts):
        ids = encoder.encode(text or "", add_special_tokens=False).ids + [1]
        assert zlib.crc32(np.asarray(ids, "<u4").tobytes()) == zlib.crc32(joined[i])
    assert all(n <= 2048 and n & (n - 1) == 0 for n in ends.values())


def test_fill_comes_as_close_as_possible():
    assert sum(n * c for n, c in best_fill({7: 3, 5: 1}, 20).items()) == 19
    assert best_fill({4: 9}, 8) == {4: 2}


def test_credentials_and_linked_parts(spark):
    # Made-up credentials.
    key, user = "aB3" + "dE5fG" * 7 + "hI", "AKIA" + "A1" * 8
    texts = [f"é Token = 'abcdef1' {'0f' * 12}", f"id {user} then {key}", f"alone {key}", "token: abc", None]
    got = find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    spans = {r.id: [(s.kind, texts[r.id][s.start : s.end]) for s in r.spans] for r in got}
    assert spans == {0: [("assign", "Token = 'abcdef1"), ("hex", "0f" * 12)], 1: [("access", user), ("key", key)], 2: [], 3: [], 4: []}


def test_empty_tables(empty):
    folder = os.environ["TOKENIZER_DIR"]
    for result in (remove_repeated_passages(empty), near_duplicates(empty), remove_repeated_lines(empty), mix_sources(empty), pack_sequences(empty, folder), find_secrets(empty)):
        assert result.collect() == []


@pytest.mark.parametrize("run", [" ", "\n", "a", "é "])
def test_very_long_runs_are_packed(spark, run):
    """A text of two million equal characters, between two words."""
    from tokenizers import Tokenizer

    text = f"begin {run * (2_000_000 // len(run))} end"
    pieces = pack_sequences(spark.createDataFrame([(1, text)], "doc_id long, text string"), os.environ["TOKENIZER_DIR"])
    ids = b"".join(bytes(r.tokens) for r in sorted(pieces.collect(), key=lambda r: r.start))
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert np.frombuffer(ids, "<u4").tolist() == [*whole.encode(text, add_special_tokens=False).ids, 1]
