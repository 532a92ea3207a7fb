"""Text quality by the perplexity of a byte model trained on trusted text.

The model is an interpolated modified Kneser-Ney n-gram model over UTF-8 bytes, counted
over every trusted document. ``ORDER`` bytes fit into one number, so no two n-grams are
mixed up, whatever the script. Its tables grow with the text and are never gathered:

* Documents are dealt into blocks of text, and the distinct n-grams of each block are
  taken, which are far fewer than its characters.
* Trained counts and wanted n-grams meet in shards. A shard holds all n-grams whose last
  byte follows the same two bytes, and so all shorter contexts that smoothing needs.
* Each block gets the costs of its n-grams back and sums them up for its documents.
* The ``COMMON`` most frequent n-grams are in nearly every block. Their costs are sent to
  all tasks once, and blocks ask for the others only.

Besides those, only totals reach the driver: the counts of pairs of bytes and how many
n-grams are rare.

A document is rejected if its perplexity lies above the threshold of its language: the
``quantile`` of trusted documents in that language, and some way further. One in
``HELD_OUT`` trusted documents sets the thresholds and doesn't teach, as a model finds
text that it has seen too easy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.llm.words import batches, utf8
from roadpulse.operators.joins import broadcast_if_small
from roadpulse.sources.storage import materialize, scratch_dir

ORDER = 5
# A text is scored as if this many bytes of average text belonged to it, as the
# perplexity of a few words says little.
PRIOR_BYTES = 50
HELD_OUT = 5
BLOCK_BYTES = 8_000_000
COMMON = 200_000
_START = b"\n" * (ORDER - 1)
_U64 = np.uint64
_SLOTS = 21


def _last(grams: np.ndarray, k: int) -> np.ndarray:
    return grams & _U64((1 << 8 * k) - 1)


def byte_grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each byte, as a number, and each text's length. Every
    text begins as if after line feeds."""
    data = np.frombuffer(b"".join(_START + t for t in texts), dtype=np.uint8).astype(_U64)
    grams = data.copy()
    for back in range(1, ORDER):
        grams[back:] |= data[:-back] << _U64(8 * back)
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    own = np.ones(len(data), dtype=bool)
    begins = np.cumsum(sizes + ORDER - 1) - sizes - ORDER + 1
    own[(begins[:, None] + np.arange(ORDER - 1)).ravel()] = False
    return grams[own], sizes


def _count(rows):
    """Counts of the n-grams in one task, a table for every megabyte or long text."""
    for batch in rows:
        texts = utf8(batch.column(0))
        for begin, end in batches(texts):
            grams, n = np.unique(byte_grams(texts[begin:end])[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(n)], names=["gram", "n"])


def order_counts(grams: np.ndarray, n: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Sorted n-grams of each order from 3 with their counts: below the highest order,
    the number of different bytes before them."""
    at = np.argsort(grams)
    tables = {ORDER: (grams[at], n[at])}
    for k in range(ORDER - 1, 2, -1):
        tables[k] = np.unique(_last(tables[k + 1][0], k), return_counts=True)
    return tables


def rare(n: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4."""
    return [int((n == k).sum()) for k in (1, 2, 3, 4)]


def discounts(rare_counts: list[int]) -> np.ndarray:
    """Discounts of the counts 0, 1, 2 and more by the modified Kneser-Ney rule."""
    n1, n2, n3, n4 = (max(1, x) for x in rare_counts)
    y = n1 / (n1 + 2 * n2)
    cuts = ((1, 1 - 2 * y * n2 / n1), (2, 2 - 3 * y * n3 / n2), (3, 3 - 4 * y * n4 / n3))
    return np.array([0.0] + [min(max(cut, 0.1), 0.95 * k) for k, cut in cuts])


def pair_model(pairs: np.ndarray) -> np.ndarray:
    """Probability of each byte after each other one, from how many different bytes came
    before each pair (256 x 256)."""
    p = np.full(256, 1 / 256)
    for n in ((pairs > 0).sum(axis=0), pairs):
        cut = discounts(rare(n))[np.minimum(n, 3)]
        total = n.sum(axis=-1, keepdims=True)
        p = np.where(total > 0, (n - cut + cut.sum(axis=-1, keepdims=True) * p) / np.maximum(total, 1), p)
    return p


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def probabilities(tables: dict[int, tuple[np.ndarray, np.ndarray]], cuts: dict[int, np.ndarray], pairs: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Probability of the last byte of each wanted n-gram after the bytes before it."""
    p = pairs.ravel()[_last(wanted, 2).astype(np.int64)]
    for k in range(3, ORDER + 1):
        grams, n = tables[k]
        if len(grams):
            cut = cuts[k][np.minimum(n, 3)]
            contexts, of = np.unique(grams >> _U64(8), return_inverse=True)
            total = np.bincount(of, weights=n)
            at, seen = _find(grams, _last(wanted, k))
            context, known = _find(contexts, _last(wanted, k) >> _U64(8))
            p = p * np.where(known, (np.bincount(of, weights=cut) / total)[context], 1) + np.where(seen, (n - cut)[at] / total[of[at]], 0)
    return p


def _numbers(column) -> np.ndarray:
    return column.to_numpy().astype(np.int64, copy=False).view(_U64)


def _shard() -> Column:
    return F.shiftright("gram", 8).bitwiseAND(0xFFFF)


def fit_totals(counts: DataFrame) -> tuple[dict[int, np.ndarray], np.ndarray, float]:
    """What all shards share: discounts of each order, the model of pairs, and the mean
    bits per byte of the counted text."""
    # At most 65,536 pairs of bytes.
    triples = counts.select(F.col("gram").bitwiseAND(0xFFFFFF).alias("gram")).distinct()
    pairs = np.zeros(1 << 16, dtype=np.int64)
    for pair, n in triples.groupBy(F.col("gram").bitwiseAND(0xFFFF).alias("pair")).count().collect():
        pairs[pair] = n
    model = pair_model(pairs.reshape(256, 256))

    def rare_counts(group: pa.Table) -> pa.Table:
        tables = order_counts(_numbers(group["gram"]), group["n"].to_numpy())
        return pa.table({"k": pa.array(list(tables), pa.int32()), "rare": pa.array([rare(n) for _, n in tables.values()], pa.list_(pa.int64()))})

    found = counts.groupBy(_shard()).applyInArrow(rare_counts, "k int, rare array<long>")
    totals = found.groupBy("k").agg(F.array(*[F.sum(F.col("rare")[i]) for i in range(4)]).alias("rare")).collect()
    cuts = {k: discounts(total) for k, total in totals}

    def total_bits(group: pa.Table) -> pa.Table:
        grams, n = _numbers(group["gram"]), group["n"].to_numpy()
        return pa.table({"bits": [float(-np.log2(probabilities(order_counts(grams, n), cuts, model, grams)) @ n)], "n": [int(n.sum())]})

    bits, n = counts.groupBy(_shard()).applyInArrow(total_bits, "bits double, n long").agg(F.sum("bits"), F.sum("n")).first()
    return cuts, model, bits / n if n else 8.0


def _costs(counts: DataFrame, wanted: DataFrame, cuts: dict[int, np.ndarray], model: np.ndarray) -> DataFrame:
    """``gram, cost``: bits of every wanted n-gram under the model of the counts."""

    def cost(known: pa.Table, asked: pa.Table) -> pa.Table:
        tables, grams = order_counts(_numbers(known["gram"]), known["n"].to_numpy()), _numbers(asked["gram"])
        return pa.table({"gram": asked["gram"], "cost": pa.array(-np.log2(probabilities(tables, cuts, model, grams)).astype(np.float32))})

    return counts.groupBy(_shard()).cogroup(wanted.groupBy(_shard())).applyInArrow(cost, "gram long, cost float")


def _sum_costs(texts: list[bytes], keys: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Bits of each text, from the sorted n-grams of its block and their costs."""
    # Most n-grams are found in a table of slots; those that share a slot are searched for.
    slot = lambda grams: (grams * _U64(0x9E3779B97F4A7C15)) >> _U64(64 - _SLOTS)
    table = np.zeros(1 << _SLOTS, dtype=np.int32)
    table[slot(keys)] = np.arange(len(keys))
    out = []
    for begin, end in batches(texts):
        grams, sizes = byte_grams(texts[begin:end])
        if not len(grams):
            out.append(np.zeros(len(sizes)))
            continue
        at = table[slot(grams)]
        missed = np.flatnonzero(keys[at] != grams)
        at[missed] = np.searchsorted(keys, grams[missed])
        total, ends = np.concatenate([[0], np.cumsum(costs[at], dtype=np.float64)]), np.cumsum(sizes)
        out.append(total[ends] - total[ends - sizes])
    return np.concatenate(out or [np.zeros(0)])


def score_texts(rows: DataFrame, counts: DataFrame, text_col: str) -> DataFrame:
    """``rows`` with the bits per byte of each text under the model of ``counts``.

    ``rows`` has the input row in a struct ``row`` and a ``block`` for each."""
    cuts, model, usual = fit_totals(counts)
    # A bounded table: 12 bytes for each of the most frequent n-grams.
    frequent = counts.orderBy(F.desc("n"), "gram").limit(COMMON).select("gram")
    frequent = _costs(counts, frequent, cuts, model).orderBy("gram").toArrow()
    common = rows.sparkSession.sparkContext.broadcast((_numbers(frequent["gram"]), frequent["cost"].to_numpy()))
    text_of = lambda table: utf8(pc.struct_field(table["row"].combine_chunks(), [text_col]))

    def distinct_grams(block: pa.Table) -> pa.Table:
        texts = text_of(block)
        found = [np.unique(byte_grams(texts[begin:end])[0]) for begin, end in batches(texts)]
        grams = np.unique(np.concatenate(found or [np.zeros(0, _U64)]))
        if len(common.value[0]):
            grams = grams[~_find(common.value[0], grams)[1]]
        grams = grams.view(np.int64)
        return pa.table({"block": pa.array(np.full(len(grams), block["block"][0].as_py())), "gram": pa.array(grams)})

    def score(block: pa.Table, priced: pa.Table) -> pa.Table:
        keys, texts = np.concatenate([common.value[0], _numbers(priced["gram"])]), text_of(block)
        at = np.argsort(keys)
        bits = _sum_costs(texts, keys[at], np.concatenate([common.value[1], priced["cost"].to_numpy()])[at])
        sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        return block.append_column("bits", pa.array((bits + usual * PRIOR_BYTES) / (sizes + PRIOR_BYTES)))

    # The rows are shuffled once: both steps read the same exchange.
    asked = rows.groupBy("block").applyInArrow(distinct_grams, "block long, gram long").repartition("gram")
    priced = asked.join(_costs(counts, asked.select("gram").distinct(), cuts, model), "gram")
    out = T.StructType([*rows.schema.fields, T.StructField("bits", T.DoubleType())])
    return rows.groupBy("block").cogroup(priced.groupBy("block")).applyInArrow(score, out)


def judge_quality(
    docs: DataFrame,
    trusted: DataFrame,
    quantile: float = 0.99,
    slack: float = 1.1,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    out: str = "quality",
    held_out: int = HELD_OUT,
) -> DataFrame:
    """``docs`` with a column ``out``: perplexity per byte, threshold and whether it is kept.

    The model is trained on the documents whose ids stand in the first column of
    ``trusted``, but for one in ``held_out``. The threshold of a language is the
    ``quantile`` of its held-out trusted documents (of all, if there are none) times
    ``slack``; a null language, or one without trusted text, takes
    that of all trusted documents. Without any trusted text everything is kept, and
    null and empty texts always are. A very long text is read a megabyte at a time.
    An empty table gives no rows. All other columns and all rows are returned
    as they came; a column named ``out`` is replaced.
    """
    row, text = F.col("row"), F.col(f"`{text_col}`")
    ids = trusted.select(F.col(f"`{trusted.columns[0]}`").alias("id")).where("id is not null").distinct()
    ids = broadcast_if_small(ids.withColumn("teaches", F.pmod(F.xxhash64(F.col("id")), F.lit(held_out)) != 0))
    known = docs.select(F.col(f"`{id_col}`").alias("id"), text.alias("text")).where("text != ''").join(ids.where("teaches"), "id", "left_semi")
    counts = known.select("text").mapInArrow(_count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    counts = materialize(counts, f"{scratch_dir(docs.sparkSession, 'quality')}/counts")

    blocks = max(1, -(-(docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // BLOCK_BYTES))
    # The row as it came travels in one column, so its names never clash.
    dealt = docs.select(F.struct("*").alias("row"), F.pmod(F.xxhash64(F.col(f"`{id_col}`"), text), F.lit(blocks)).alias("block"), F.col(f"`{id_col}`").alias("id"))
    dealt = dealt.join(ids, "id", "left").select("row", "block", "teaches")
    scored = score_texts(dealt, counts, text_col)
    judged = scored.select("row", "teaches", F.pow(F.lit(2.0), F.col("bits")).alias("p"))

    # One threshold for each language, and one for all, in a map with one entry each.
    usual_limit = lambda p: F.percentile_approx(p, quantile, 10000)
    limit = F.coalesce(usual_limit(F.when(~F.col("teaches"), F.col("p"))), usual_limit("p")) * slack
    good = judged.where(F.col("teaches").isNotNull() & row[text_col].isNotNull())
    limits = good.rollup(row[lang_col].alias("lang")).agg(limit.alias("limit"), F.grouping_id().alias("all"))
    limits = limits.where("all = 1 or lang is not null").agg(F.map_from_entries(F.collect_list(F.struct(F.concat("all", F.lit(":"), F.coalesce("lang", F.lit(""))), "limit")))).scalar()
    of_lang = F.try_element_at(limits, F.concat(F.lit("0:"), row[lang_col].cast("string")))
    threshold = F.coalesce(of_lang, F.try_element_at(limits, F.lit("1:")), F.lit(float("inf")))
    kept = F.coalesce(F.length(row[text_col]) == 0, F.lit(True)) | (F.col("p") <= threshold)
    verdict = F.struct(F.col("p").alias("perplexity"), threshold.alias("threshold"), kept.alias("kept"))
    return judged.select(*[row[c].alias(c) for c in docs.columns if c != out], verdict.alias(out))
