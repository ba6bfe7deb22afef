"""How five corpus filters interact, in every order in which they could run.

Each document gets a mask of the filters that it fails.  Four filters look at
one text; the fifth rejects a text that a document with a smaller id has too.
Copies are found in compressed tries: every task first reduces its own texts
to one row each, so a text that fills the corpus is sent on once per task;
the rest is dealt to ranges of texts, cut at prefixes as long as the texts
need, and sorted, so a task never holds more than a small trie.  What remains
are counts of masks, from which the report follows for all 120 orders.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import corpus
from pricelake.llm.text_tries import TextTrie, renewed
from pricelake.llm.words import TextBlock, mix, text_blocks

FILTERS = "ABCDE"
DUPLICATE = 1 << FILTERS.index("E")
TRIE_BYTES = 1 << 24
RANGE_BYTES = 1 << 24
MAX_RANGES = 1 << 14
SAMPLE_BYTES = 1 << 23
MIN_WORDS, DISTINCT_SHARE, UPPER_SHARE, SYMBOLS = 50, 65, 5, b"#$%&*|"

_upper = np.zeros(256, dtype=bool)
_upper[65:91] = True
_symbol = np.zeros(256, dtype=bool)
_symbol[list(SYMBOLS)] = True
_begins = np.ones(256, dtype=bool)  # every byte but the later ones of a code point
_begins[0x80:0xC0] = False


def failed_filters(block: TextBlock) -> np.ndarray:
    """Mask of the first four filters that each text fails.

    A: under 50 words.  B: distinct words under 65 % of the words.  C: letters
    A-Z over 5 % of the code points.  D: any of ``#$%&*|``.
    """
    words = np.diff(block.word_bounds)
    own = np.unique(mix(block.word_hashes + block.word_text.astype(np.uint64)), return_index=True)[1]
    distinct = np.bincount(block.word_text[own], minlength=block.n_texts)
    fails = (words < MIN_WORDS, 100 * distinct < DISTINCT_SHARE * words,
             100 * block.count_bytes(_upper) > UPPER_SHARE * block.count_bytes(_begins),
             block.count_bytes(_symbol) > 0)
    return sum(failed.astype(np.int32) << k for k, failed in enumerate(fails))


def range_bounds(docs: DataFrame, range_bytes: int = RANGE_BYTES) -> list[bytes]:
    """Sorted text prefixes that cut the texts into ranges of about ``range_bytes``.

    The cuts come from a sample of distinct texts.  Where many of them begin
    alike, longer prefixes of fewer texts are looked at, within the same memory.
    """
    total, n_texts = docs.agg(F.sum(F.octet_length("text")), F.count("text")).first()
    n_ranges = min(int((total or 0) // range_bytes) + 1, MAX_RANGES)
    length, bounds = 64, []
    while n_ranges > 1:
        chosen = F.pmod(F.xxhash64("text"), F.lit(n_texts * length // SAMPLE_BYTES + 1)) == 0
        sample = (docs.where(chosen).groupBy(F.left("text", F.lit(length)).alias("prefix"), F.xxhash64("text"))
                  .agg(F.max(F.octet_length("text")).alias("size")).select("prefix", "size").toPandas())
        if sample.empty:
            break
        sizes = sample.groupby(sample["prefix"].str.encode("utf-8"))["size"].sum().sort_index()
        at = np.searchsorted(np.cumsum(sizes), np.arange(1, n_ranges) * sizes.sum() / n_ranges)
        bounds = sorted({sizes.index[min(k, len(sizes) - 1)] for k in at})
        alike = sizes.max() * n_ranges > 2 * sizes.sum() and len(sizes.idxmax().decode()) == length
        if not alike or length >= 1 << 14:
            break
        length *= 16
    return bounds


def _reduced(docs: DataFrame, bounds: list[bytes], trie_bytes: int) -> DataFrame:
    """Every row's mask; its text only if this task knows no smaller id for it."""
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = TextTrie()
        for batch in batches:
            ids, texts = batch.column("doc_id").to_pylist(), pc.fill_null(batch.column("text"), "")
            masks = [failed_filters(block) for block in text_blocks(texts)]
            raw = texts.cast(pa.binary()).to_pylist()
            ends = [None if k is None else trie.insert(text, k) for k, text in zip(ids, raw, strict=True)]
            known = np.array([k is None or end.smallest < k for k, end in zip(ids, ends, strict=True)], dtype=bool)
            copies = known & np.array([k is not None for k in ids], dtype=bool)
            ranges = [k % (len(bounds) + 1) if known[k] else bisect_right(bounds, text)
                      for k, text in enumerate(raw)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), pa.array(
                    np.concatenate([np.empty(0, np.int32), *masks]) | np.where(copies, DUPLICATE, 0), pa.int32()),
                 pc.if_else(pa.array(known), pa.scalar(None, texts.type), texts), pa.array(ranges, pa.int32())],
                ["doc_id", "part", "mask", "text", "range"])
            trie = renewed(trie, trie_bytes)

    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text")
    return rows.mapInArrow(reduce, "doc_id long, part string, mask int, text string, range int")


def failure_masks(docs: DataFrame, range_bytes: int = RANGE_BYTES,
                  trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """``doc_id``, ``part`` (the source) and the ``mask`` of filters each row fails."""
    def flag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, last = TextTrie(), None
        for batch in batches:
            copies = np.zeros(len(batch), dtype=bool)
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            for k, (doc_id, text) in enumerate(zip(batch.column("doc_id").to_pylist(), texts, strict=True)):
                if text is None:
                    continue
                if text != last and trie.size >= trie_bytes:
                    trie = TextTrie()  # rows are sorted, so no later text equals an earlier one
                copies[k] = trie.insert(text, doc_id).smallest < doc_id
                last = text
            mask = batch.column("mask").to_numpy() | np.where(copies, DUPLICATE, 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), pa.array(mask, pa.int32())],
                ["doc_id", "part", "mask"])

    bounds = range_bounds(docs, range_bytes)
    return (_reduced(docs, bounds, trie_bytes)
            .repartitionById(len(bounds) + 1, "range").sortWithinPartitions("text", "doc_id")
            .select("doc_id", "part", "mask", "text")
            .mapInArrow(flag, "doc_id long, part string, mask int"))


def order_report(masks: pd.DataFrame) -> pd.DataFrame:
    """All orders and steps for one part, from its documents counted by mask."""
    mask, n, good, toxic = (masks[c].to_numpy(np.int64) for c in ("mask", "n", "good", "toxic"))
    rows = []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            fails, passed = (mask & bit) > 0, (mask & before) == 0
            here = fails & passed
            rows.append(("".join(order), step, name, n[passed & ~fails].sum(), n[here].sum(),
                         n[fails & ~passed].sum(), n[mask == bit].sum(), good[here].sum(), toxic[here].sum()))
            before |= bit
    out = pd.DataFrame(rows, columns=["filter_order", "step", "filter", "kept", "removed", "redundant",
                                      "unique_fails", "good_lost", "toxic_lost"])
    out["shapley"] = out.groupby("filter")["removed"].transform("sum")
    out.insert(0, "part", masks["part"].iloc[0])
    return out.drop(columns="filter")


def filter_interactions(docs: DataFrame, labels: DataFrame, **sizes: int) -> DataFrame:
    """What each filter removes at each step of each order, per source.

    ``docs`` has ``doc_id``, ``text`` and ``source``; ``labels`` has ``doc_id``,
    ``quality`` and ``toxic`` and may cover only some documents.  A null text is
    an empty one and a null source the empty string.  A row without ``doc_id``
    is neither a copy nor makes one, and rows that share an id aren't copies of
    each other.  Repeated labels count once.  No documents give no rows.
    ``shapley`` sums what a step's filter removes over all 120 orders, so
    divided by 120 it is the filter's fair share of all removals.
    """
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"),
        F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    counts = (failure_masks(docs, **sizes).join(known, "doc_id", "left").groupBy("part", "mask")
              .agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                   F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))
    return counts.groupBy("part").applyInPandas(
        order_report, "part string, filter_order string, step int, kept long, removed long, "
                      "redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long")


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The report over all documents and their labels."""
    return filter_interactions(corpus.read(spark, folder, "documents"), corpus.read(spark, folder, "labels"))
