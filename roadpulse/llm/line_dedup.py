"""Removal of runs of lines that already occur earlier in the corpus.

Line ids are the letters of one long sequence, and its suffixes are named by prefix
doubling: the names of the runs of ``size`` lines at two places name the runs of up to
``2 * size`` lines that they cover together. Suffixes of equal name are an interval of
the suffix array with that common prefix, and the interval's first place is the copy
that stays. Only runs that repeat are made longer, and only while one of the two parts
is short of ``min_words`` words: if both have them, their lines are found already.
Every line counts a word at least, so doubling ends at ``min_words`` lines: a longer
common prefix consists of overlapping shorter ones that are all found, and their lines
together are the maximal repeated run.

All steps are DataFrame expressions. Groupings take minima, which combine before
the shuffle, and joins on a very frequent line are split by adaptive execution.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 4
SPACES = " \t\n\x0B\f\r"


def _name(*parts: str) -> Column:
    """A name of 128 bits, as 64 would make different lines equal in large corpora."""
    return F.struct(F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit(1), *parts).alias("b"))


def _sum(counts: str) -> Column:
    return F.aggregate(counts, F.lit(0), lambda total, n: total + n)


def _repeated(runs: DataFrame) -> DataFrame:
    """The runs whose name stands in several places, and whether each is ``later`` than the first."""
    place = F.struct("_id", "_text", "at")
    named = runs.groupBy("size", "name").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return runs.join(named, ["size", "name"]).withColumn("later", F.col("first") < place).drop("first")


def _longer(runs: DataFrame, size: int, most: int) -> DataFrame:
    """Runs of ``size + 1`` to ``2 * size`` lines, ``most`` at the utmost, each named by the
    run of ``size`` lines that it starts with and the one that it ends with."""
    made = []
    for step in range(1, min(size, most - size) + 1):
        ends = runs.select("_id", "_text", (F.col("at") - step).alias("at"), F.col("name").alias("end"), F.col("words").alias("more"))
        both = runs.join(ends, ["_id", "_text", "at"]).where(F.least(_sum("words"), _sum("more")) < most)
        words = F.concat("words", F.slice("more", -step, step))
        made.append(both.select("_id", "_text", "at", F.lit(size + step).alias("size"), _name("name", "end").alias("name"), words.alias("words")))
    return reduce(DataFrame.unionByName, made)


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS, removed_col: str = "n_removed") -> DataFrame:
    """Delete every line of a run of lines with ``min_words`` words or more that also
    starts earlier: in a document with a smaller id, or further up in the same document.

    Returns the rows of ``docs`` with the text replaced and the number of deleted
    lines in ``removed_col``. White space around a line, such as the carriage return of a
    Windows line end, makes no difference. Blank lines separate nothing and are never counted;
    documents that lose lines lose them too. Null and empty texts stay as they are.
    A null id counts as larger than all others; rows that repeat an id and its text
    are one document, which keeps its lines in each of them.
    """
    # The row as it came travels in one column, so its names never clash.
    row = F.col("row")
    text = row[text_col]
    keyed = docs.select(F.struct("*").alias("row"))
    keys = [F.coalesce(row[id_col].cast("long"), F.lit((1 << 63) - 1)).alias("_id"), F.xxhash64(text).alias("_text")]
    full = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(SPACES)) != "")
    lines = keyed.where(text.isNotNull()).select(*keys, F.posexplode(full).alias("at", "line")).withColumn("line", F.trim("line", F.lit(SPACES)))
    words = F.size(F.split("line", f"[{SPACES}]+"))
    runs = lines.select("_id", "_text", "at", F.lit(1).alias("size"), _name("line").alias("name"), F.array(words).alias("words")).distinct()

    found, size = None, 1
    while True:
        runs = _repeated(runs).checkpoint()
        later = runs.where(F.col("later") & (_sum("words") >= min_words))
        later = later.select("_id", "_text", F.explode(F.expr("sequence(at, at + size - 1)")).alias("at"))
        found = later if found is None else found.unionByName(later)
        if size >= min_words:
            break
        runs, size = _longer(runs.where(F.col("size") == size), size, min_words), min(2 * size, min_words)

    gone = found.groupBy("_id", "_text").agg(F.collect_set("at").alias("_gone"))
    left = F.array_join(F.filter(full, lambda _, i: ~F.array_contains("_gone", i)), "\n")
    out = keyed.select("row", *keys).join(gone, ["_id", "_text"], "left")
    columns = [(F.when(F.col("_gone").isNull(), text).otherwise(left) if c == text_col else row[c]).alias(c) for c in docs.columns if c != removed_col]
    return out.select(*columns, F.coalesce(F.size("_gone"), F.lit(0)).cast("long").alias(removed_col))
