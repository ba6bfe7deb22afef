"""Stupid-backoff language model scores, with n-gram counts of a whole corpus.

A word after another is as likely as their pair is frequent among all places
of the first.  Where no other document has the pair, the word backs off to its
share of all words, times a fixed factor; so does a text's first word, without
the factor.  What a document adds to the counts itself is taken off before it
is scored: a text is judged by what the rest of the corpus says, and unique
words make it unlikely, not certain.

All words and pairs are counted, however rare.  A hash deals the documents to
chunks of bounded size.  A chunk sends each distinct word and pair once, with
its count there, to the part of the count table that the n-gram's hash names;
that part adds up the counts of all chunks and answers with the totals.  An
n-gram is one entry per chunk however frequent it is, so none floods a part.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import corpus
from pricelake.llm.packed import dealt
from pricelake.llm.words import mix, text_blocks

BACKOFF = 0.4
CHUNK_WORDS = 1 << 20
PART_WORDS = 1 << 20
# Set in the keys of words, not in those of pairs.
WORD = np.uint64(1 << 63)


def count_words(docs: DataFrame) -> tuple[int, int]:
    """How many words the counted texts have, and how many all texts have."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [np.diff(block.word_bounds) for block in text_blocks(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("counted"), pa.array(np.concatenate([np.empty(0, np.int64), *words]))],
                ["counted", "n"])

    row = (docs.select("counted", "text").mapInArrow(count, "counted boolean, n long")
           .agg(F.sum(F.when(F.col("counted"), F.col("n"))), F.sum("n")).first())
    return row[0] or 0, row[1] or 0


class _Chunk:
    """The n-grams of a chunk's texts: all words first, then all pairs."""

    def __init__(self, rows: pa.Table):
        self.counted = rows.column("counted").to_numpy()
        words, pairs, word_text, first = [], [], [], []
        n_words = 0
        for block in text_blocks(rows.column("text"), lower=True):
            at, hashes = block.shingles(2)
            words.append(block.word_hashes | WORD)
            pairs.append(hashes & ~WORD)
            word_text.append(block.word_text + block.first_row)
            first.append(at + n_words)
            n_words += len(block.word_hashes)
        self.word_text, self.first = (np.concatenate([np.empty(0, np.int64), *x])
                                      for x in (word_text, first))
        self.text = np.concatenate([self.word_text, self.word_text[self.first]])
        # Distinct n-grams in order of their hashes, and which one stands at each place.
        self.keys, self.code = np.unique(np.concatenate([np.empty(0, np.uint64), *words, *pairs]),
                                         return_inverse=True)

    def counts(self) -> np.ndarray:
        """How often the counted texts hold each distinct n-gram."""
        return np.bincount(self.code[self.counted[self.text]], minlength=len(self.keys))

    def elsewhere(self, totals: np.ndarray) -> np.ndarray:
        """For each place, how often all other texts hold its n-gram."""
        _, back, own = np.unique(self.text * len(self.keys) + self.code,
                                 return_inverse=True, return_counts=True)
        return totals[self.code] - own[back] * self.counted[self.text]

    def scores(self, totals: np.ndarray, all_words: int, backoff: float) -> tuple[np.ndarray, np.ndarray]:
        """Number of words and log score of every text."""
        n_texts, n_words = len(self.counted), len(self.word_text)
        sizes = np.bincount(self.word_text, minlength=n_texts)
        found = self.elsewhere(totals)
        words, pairs = found[:n_words], found[n_words:]
        others = all_words - sizes * self.counted
        score = np.log(np.maximum(words, backoff) / (others[self.word_text] + 1))
        seen = pairs > 0
        score[self.first[~seen] + 1] += log(backoff)
        score[self.first[seen] + 1] = np.log(pairs[seen] / words[self.first[seen]])
        return sizes, np.bincount(self.word_text, score, n_texts).astype(np.float64)


def _add_up(rows: pa.Table) -> pa.Table:
    """Answer every chunk's counts for one part of the table with the totals."""
    keys = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows.column("array0")]
    times = [np.frombuffer(x.as_buffer(), np.uint32) for x in rows.column("array1")]
    _, back = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(back, np.concatenate(times)).astype(np.int64)[back]
    answers = np.split(totals, np.cumsum([len(x) for x in keys])[:-1])
    # Each answer in the smallest type that holds it.
    packed = [x.astype(np.min_scalar_type(x.max())).tobytes() for x in answers]
    return pa.table({"chunk": rows.column("chunk"), "part": rows.column("part"),
                     "totals": pa.array(packed, pa.binary())})


def language_model_scores(docs: DataFrame, model_docs: DataFrame | None = None,
                          backoff: float = BACKOFF, chunk_words: int = CHUNK_WORDS,
                          part_words: int = PART_WORDS) -> DataFrame:
    """Log score of every row of ``docs`` (``doc_id``, ``text``).

    N-grams are counted in ``model_docs`` (``text``), or else in ``docs``
    without the row that is scored.  Returns ``doc_id``, ``n_words``,
    ``log_score`` (the sum over its words) and ``mean_log_score``.  A word that
    no other text has counts as seen ``backoff`` times.  Letters A-Z count as
    a-z.  A row without words, or with a null text, has sum 0 and a null mean.
    Repeated rows are rows of their own, and each finds the others' n-grams;
    rows without ``doc_id`` are scored as well; other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text", F.lit(model_docs is None).alias("counted"),
                       F.lit(True).alias("scored"))
    if model_docs is not None:
        rows = rows.union(model_docs.select(F.lit(None).cast(id_type), "text", F.lit(True), F.lit(False)))
    all_words, held_words = count_words(rows)
    n_chunks, n_parts = ceil(held_words / chunk_words) or 1, ceil(held_words / part_words) or 1
    chunks = rows.withColumn("chunk", F.expr(f"pmod(xxhash64(doc_id, text), {n_chunks}L)"))

    def count(rows: pa.Table) -> pa.Table:
        chunk = _Chunk(rows)
        sent = pa.Table.from_batches([dealt(mix(chunk.keys), n_parts, chunk.keys,
                                            chunk.counts().astype(np.uint32))])
        return sent.add_column(0, "chunk", pa.array([rows.column("chunk")[0].as_py()] * len(sent),
                                                    pa.int64()))

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = _Chunk(rows)
        part = (mix(chunk.keys) % np.uint64(n_parts)).astype(np.int64)
        sizes, totals = np.bincount(part, minlength=n_parts), np.empty(len(part), np.int64)
        answers = answers.sort_by("part")
        totals[np.argsort(part, kind="stable")] = np.concatenate([np.empty(0, np.int64), *(
            np.frombuffer(x.as_buffer(), f"u{len(x.as_buffer()) // sizes[p]}").astype(np.int64)
            for p, x in zip(answers["part"].to_pylist(), answers["totals"], strict=True))])
        n_words, sums = chunk.scores(totals, all_words, backoff)
        return pa.table({"doc_id": rows.column("doc_id"), "n_words": n_words, "log_score": sums}
                        ).filter(rows.column("scored"))

    totals = (chunks.groupBy("chunk")
              .applyInArrow(count, "chunk long, part int, array0 binary, array1 binary")
              .groupBy("part").applyInArrow(_add_up, "chunk long, part int, totals binary"))
    return (chunks.groupBy("chunk").cogroup(totals.groupBy("chunk"))
            .applyInArrow(score, f"doc_id {id_type}, n_words long, log_score double")
            .withColumn("mean_log_score", F.expr("log_score / nullif(n_words, 0)")))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document under a model of all others."""
    return language_model_scores(corpus.read(spark, folder, "documents"))
