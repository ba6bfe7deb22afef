"""Find benchmark texts inside documents by greedy string tiling.

Runs of five words of the documents and of the benchmark are joined on their
hash.  For each document and benchmark text that share some, the longest
common run of words not yet used is marked again and again, until none of five
words is left.  The share of the benchmark text under these tiles decides, so
a passage is found though its parts were moved around or filler put between.
Letter case and ASCII punctuation do not matter.
"""

from __future__ import annotations

import heapq
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.llm import corpus
from pricelake.llm.id_filter import IdFilter
from pricelake.llm.words import TextBlock, text_blocks

SEED_WORDS = 5
MIN_COVERAGE = 0.5
_plain = np.arange(256, dtype=np.uint8)
_plain[list(string.punctuation.encode())] = 32
TILES = T.ArrayType(T.StructType([T.StructField("doc_word", T.LongType()),
                                  T.StructField("item_word", T.LongType()),
                                  T.StructField("n_words", T.LongType())]))


def _blocks(texts: pa.Array) -> Iterator[TextBlock]:
    for block in text_blocks(texts, lower=True):
        yield TextBlock(_plain[block.data], block.bounds, block.first_row)


def tiles(matches: np.ndarray, seed: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Greedy tiling of the matching runs (document word, benchmark word).

    ``matches`` are the places where ``seed`` words agree.  Longer tiles come
    first, then earlier ones; a run that meets a tile is cut back to the words
    still free on both sides.
    """
    matches = matches[np.lexsort((matches[:, 0], matches[:, 0] - matches[:, 1]))]
    step = np.diff(matches, axis=0)
    start = np.flatnonzero(np.append(True, (step != 1).any(1)))
    size = np.diff(np.append(start, len(matches))) + seed - 1
    queue = [(-int(n), int(d), int(i)) for n, (d, i) in zip(size, matches[start], strict=True)]
    heapq.heapify(queue)
    used: tuple[set[int], set[int]] = (set(), set())
    found = []
    while queue:
        n, d, i = heapq.heappop(queue)
        free = [k for k in range(-n) if d + k not in used[0] and i + k not in used[1]]
        if len(free) == -n:
            found.append((d, i, -n))
            used[0].update(range(d, d - n))
            used[1].update(range(i, i - n))
            continue
        cuts = np.flatnonzero(np.diff(free) != 1) + 1 if free else []
        for run in np.split(np.array(free, dtype=np.int64), cuts):
            if len(run) >= seed:
                heapq.heappush(queue, (-len(run), d + int(run[0]), i + int(run[0])))
    return found


def _seeds(texts: DataFrame, key: str, place: str, only: IdFilter | None = None) -> DataFrame:
    """(``key``, ``seed``, ``place``) for each run of words, if ``only`` has it."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _blocks(batch.column("text")):
                first, hashes = block.shingles(SEED_WORDS)
                if only is not None:
                    kept = only.may_have(hashes)
                    first, hashes = first[kept], hashes[kept]
                text = block.word_text[first]
                yield pa.RecordBatch.from_arrays(
                    [pc.take(batch.column(key), pa.array(text + block.first_row)),
                     pa.array(hashes.astype(np.int64)), pa.array(first - block.word_bounds[text])],
                    [key, "seed", place])

    return texts.select(F.col(key).cast("long"), "text").mapInArrow(
        cut, f"{key} long, seed long, {place} long")


def _item_words(items: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = [np.diff(b.word_bounds) for b in _blocks(batch.column("text"))]
            if n:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("item_id"), pa.array(np.concatenate(n))], ["item_id", "item_words"])

    return items.select(F.col("item_id").cast("long"), "text").mapInArrow(
        count, "item_id long, item_words long").groupBy("item_id").agg(
            F.max("item_words").alias("item_words"))


def contaminated(docs: DataFrame, items: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Pairs of document and benchmark text of which enough is in the document.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``.  Returns ``doc_id``, ``item_id``, ``covered_words``,
    ``item_words``, ``coverage`` and the ``tiles``.  Null texts and those of
    fewer than five words match nothing; rows with the same ids count as one
    text; other columns are ignored.
    """
    own = _seeds(items.where("item_id is not null"), "item_id", "item_word")
    wanted = IdFilter.of(own.select(F.col("seed").alias("id")))
    matches = (_seeds(docs, "doc_id", "doc_word", wanted).join(own, "seed")
               .groupBy("doc_id", "item_id")
               .agg(F.collect_set(F.struct("doc_word", "item_word")).alias("matches"))
               .join(_item_words(items), "item_id"))

    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(f.name, pa.int64()) for f in TILES.elementType]))
        for batch in batches:
            lists = batch.column("matches")
            pairs = np.stack([pc.struct_field(lists.flatten(), k).to_numpy(zero_copy_only=False)
                              for k in (0, 1)], axis=1)
            ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
            found = [tiles(x) for x in np.split(pairs, ends[:-1])] if len(lists) else []
            rows = [[dict(zip(("doc_word", "item_word", "n_words"), t, strict=True)) for t in x]
                    for x in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("item_id"),
                 pa.array([sum(t[2] for t in x) for x in found], pa.int64()),
                 batch.column("item_words"), pa.array(rows, kind)],
                ["doc_id", "item_id", "covered_words", "item_words", "tiles"])

    schema = T.StructType([*(T.StructField(n, T.LongType()) for n in
                             ("doc_id", "item_id", "covered_words", "item_words")),
                           T.StructField("tiles", TILES)])
    coverage = F.col("covered_words") / F.col("item_words")
    return (matches.mapInArrow(tile, schema).withColumn("coverage", coverage)
            .where(F.col("coverage") >= min_coverage)
            .select("doc_id", "item_id", "covered_words", "item_words", "coverage", "tiles"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark text, with the text and its share."""
    return contaminated(corpus.read(spark, folder, "documents"),
                        corpus.read(spark, folder, "benchmark"))
