"""Keep or reject documents by boosted trees over how they are written.

Two fixed rules reject fragments (under ten words) and texts that mostly
repeat themselves.  The others are judged by gradient-boosted trees trained on
labelled documents.  More symbols, shouting or repetition may only lower a
document's score, so junk never passes for having more of the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import boosted_trees, corpus
from pricelake.llm.text_stats import COUNTS, block_counts, text_stats
from pricelake.llm.words import text_blocks
from pricelake.llm.worker_memory import give_back

# Features and the direction in which each may move the score.
FEATURES = {
    "log_words": 0,
    "word_length": 0,
    "symbols": -1,
    "upper": -1,
    "digits": 0,
    "shouts": -1,
    "stops": 0,
    "breaks": 0,
    "dup_lines": -1,
    "repeat_words": -1,
}
SAMPLE_ROWS = 20_000


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """One row of ``FEATURES`` per document, most of them shares of its size."""
    c = {k: np.asarray(v, dtype=np.float64) for k, v in counts.items()}
    words, chars = np.maximum(c["n_words"], 1), np.maximum(c["n_chars"], 1)
    return np.stack([
        np.log1p(c["n_words"]), c["word_chars"] / words, c["n_symbols"] / chars,
        c["n_upper"] / chars, c["n_digits"] / chars, c["n_shouts"] / chars,
        c["n_stops"] / chars, c["n_breaks"] / words, c["n_dup_lines"] / (c["n_breaks"] + 1),
        c["n_repeat_words"] / words], axis=1)


def base_failed() -> F.Column:
    """The fixed rules on the counts of ``text_stats``."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def fit_quality(stats: DataFrame, labels: DataFrame,
                sample_rows: int = SAMPLE_ROWS) -> boosted_trees.BoostedTrees:
    """Train on at most ``sample_rows`` labelled documents, chosen by hashed id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad, null unlabelled).
    """
    labelled = labels.where("quality is not null").select("doc_id", "quality")
    rows = (stats.join(labelled, "doc_id").where(~base_failed())
            .orderBy(F.xxhash64("doc_id"), *COUNTS, "quality").limit(sample_rows).toPandas())
    return boosted_trees.fit(features({c: rows[c].to_numpy() for c in COUNTS}),
                             rows["quality"].to_numpy(dtype=np.float64), list(FEATURES.values()))


def judge(stats: DataFrame, model: boosted_trees.BoostedTrees, threshold: float = 0.5) -> DataFrame:
    """Add ``quality_score``, ``base_failed`` and ``kept`` to document counts."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = features({c: batch.column(c).to_numpy(zero_copy_only=False) for c in COUNTS})
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(model.probability(rows))],
                [*batch.schema.names, "quality_score"])

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", quality_score double"
    return (stats.select("doc_id", *COUNTS).mapInArrow(score, schema)
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality_score") >= threshold)))


def good_documents(docs: DataFrame, model: boosted_trees.BoostedTrees,
                   threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, as they are, that ``judge`` would keep."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for block in text_blocks(batch.column("text")):
                counts = block_counts(block)
                kept.append((counts["n_words"] >= 10)
                            & (100 * counts["n_repeat_words"] <= 20 * counts["n_words"])
                            & (model.probability(features(counts)) >= threshold))
            if kept:
                yield batch.filter(pa.array(np.concatenate(kept)))
        give_back()

    return docs.mapInArrow(keep, docs.schema)


def quality_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts, score and verdict for every row of ``docs`` (``doc_id``, ``text``).

    A null text is an empty one and fails; repeated rows are judged alike;
    other columns are ignored.  Without usable labels the fixed rules decide.
    """
    stats = corpus.stored(text_stats(docs), "text-stats")
    return judge(stats, fit_quality(stats, labels))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every document, with the counts behind it."""
    verdict = quality_rules(corpus.read(spark, folder, "documents"),
                            corpus.read(spark, folder, "labels"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
             "base_failed", "kept"]
    return verdict.select(*first, *(c for c in verdict.columns if c not in first))
