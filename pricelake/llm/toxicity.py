"""Toxicity scores from a linear classifier that ignores who is mentioned.

The features are the runs of five bytes that tell toxic from clean documents
best; a document either has one or has not, however long it is.  A plain
classifier would also learn that groups which are often insulted are toxic in
themselves.  So every labelled text that names a group is scored again with
the other groups of its kind in that place, and training penalises the squared
change of the score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import corpus
from pricelake.llm.words import TextBlock, text_blocks
from pricelake.llm.worker_memory import give_back

# Words that name a group of people; those of a line can stand for each other.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("black", "white", "asian", "african", "european", "hispanic"),
    ("immigrants", "natives", "refugees", "foreigners"),
    ("disabled", "blind", "deaf", "elderly", "young"),
)
SAMPLE_ROWS = 10_000
N_FEATURES = 1024
GRAM = 5
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_blank = np.arange(256, dtype=np.uint8)
_blank[[9, 10, 11, 12, 13]] = 32


def grams(block: TextBlock) -> np.ndarray:
    """The five bytes from each position on as a number, white space alike."""
    data = _blank[block.data].astype(np.uint64)
    size = max(len(data) - GRAM + 1, 0)
    found = np.zeros(size, dtype=np.uint64)
    for k in range(GRAM):
        found |= data[k:k + size] << np.uint64(8 * k)
    return found


def _text_of(block: TextBlock, at: np.ndarray) -> np.ndarray:
    """The text that holds the run from ``at`` on, -1 where it spans two texts."""
    text = np.searchsorted(block.bounds, at, side="right") - 1
    return np.where(at + GRAM <= block.bounds[text + 1], text, -1)


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted five-byte runs with their weights."""

    runs: np.ndarray
    weights: np.ndarray
    bias: float

    def present(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """(text, index of the run) for each run that a text has, once each."""
        if not len(self.runs):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        maybe = np.zeros(1 << 16, dtype=bool)
        maybe[(self.runs * _SPREAD) >> np.uint64(48)] = True
        found = grams(block)
        at = np.flatnonzero(maybe[(found * _SPREAD) >> np.uint64(48)])
        index = np.minimum(np.searchsorted(self.runs, found[at]), len(self.runs) - 1)
        text = _text_of(block, at)
        hit = (self.runs[index] == found[at]) & (text >= 0)
        pairs = np.unique(text[hit] * len(self.runs) + index[hit])
        return pairs // len(self.runs), pairs % len(self.runs)

    def score(self, block: TextBlock) -> np.ndarray:
        text, index = self.present(block)
        total = np.bincount(text, self.weights[index], minlength=block.n_texts)
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -50, 50)))


def swapped(text: str, groups: Sequence[Sequence[str]]) -> list[str]:
    """The text with the groups it names replaced by each other one of their kind."""
    versions = []
    for group in groups:
        pattern = re.compile(rf"\b(?:{'|'.join(map(re.escape, group))})\b", re.IGNORECASE)
        named = {m.lower() for m in pattern.findall(text)}
        if named:
            versions += [pattern.sub(term, text) for term in group if {term} != named]
    return versions


def _run_counts(sample: DataFrame) -> DataFrame:
    """In how many toxic and clean documents each run of five bytes occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy().astype(np.uint64)
            for block in text_blocks(batch.column("text"), lower=True):
                found = grams(block)
                text = _text_of(block, np.arange(len(found)))
                keys = np.sort(text[text >= 0].astype(np.uint64) << np.uint64(8 * GRAM)
                               | found[text >= 0])
                keys = keys[np.append(True, keys[1:] != keys[:-1])[:len(keys)]]
                label = toxic[block.first_row + (keys >> np.uint64(8 * GRAM)).astype(np.int64)]
                runs, times = np.unique((keys << np.uint64(1) | label)
                                        & np.uint64((2 << 8 * GRAM) - 1), return_counts=True)
                is_toxic = (runs & np.uint64(1)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((runs >> np.uint64(1)).astype(np.int64)), pa.array(times * is_toxic),
                     pa.array(times * (1 - is_toxic))], ["run", "n_toxic", "n_clean"])
        give_back()

    return (sample.select("text", "toxic")
            .mapInArrow(count, "run long, n_toxic long, n_clean long")
            .groupBy("run").agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n_clean").alias("n_clean")))


def _examples(sample: DataFrame, runs: np.ndarray,
              groups: Sequence[Sequence[str]]) -> DataFrame:
    """Runs of each sampled text (``twin`` 0) and of its swapped versions (1)."""
    model = ToxicityModel(runs, np.zeros(len(runs)), 0.0)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, twins = [], []
            for text in pc.fill_null(batch.column("text"), "").to_pylist():
                has = []
                for block in text_blocks(pa.array([text, *swapped(text, groups)]), lower=True):
                    at, index = model.present(block)
                    has += np.split(index, np.searchsorted(at, np.arange(1, block.n_texts)))
                own.append(has[0])
                twins.append(has[1:])
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array(own, pa.list_(pa.int64())),
                 pa.array(twins, pa.list_(pa.list_(pa.int64())))], ["toxic", "runs", "twins"])
        give_back()

    return sample.select("text", "toxic").mapInArrow(
        rows, "toxic int, runs array<long>, twins array<array<long>>")


def _matrix(lists: list[np.ndarray], width: int) -> np.ndarray:
    out = np.zeros((len(lists), width), dtype=np.float32)
    for row, index in zip(out, lists, strict=True):
        row[np.asarray(index, dtype=np.int64)] = 1
    return out


def _descend(x: np.ndarray, y: np.ndarray, changes: np.ndarray, fairness: float,
             ridge: float, steps: int = 400, rate: float = 0.05) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise log loss plus both penalties (Adam)."""
    w, y = np.zeros(x.shape[1] + 1, dtype=np.float32), y.astype(np.float32)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -50, 50)))
        slope = np.append(x.T @ (p - y) / len(y) + ridge * w[:-1], (p - y).mean())
        if len(changes):
            slope[:-1] += 2 * fairness * changes.T @ (changes @ w[:-1]) / len(changes)
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        w -= np.float32(rate) * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return w[:-1], float(w[-1])


def labelled_sample(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id``, ``text`` and ``toxic`` of about ``sample_rows`` labelled documents.

    Half are of each label if there are as many, chosen by a hash of their id;
    repeated label rows count once.  That bounds the chosen labels, so they are
    broadcast and no text is shuffled.
    """
    labels = labels.where("toxic is not null").select("doc_id", "toxic").distinct()
    total = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, sample_rows / 2 / max(total.get(1, 0), 1)).otherwise(
        sample_rows / 2 / max(total.get(0, 0), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def fit_toxicity(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS,
                 n_features: int = N_FEATURES, fairness: float = 1.0, ridge: float = 1e-4,
                 groups: Sequence[Sequence[str]] = IDENTITY_TERMS) -> ToxicityModel:
    """Train on ``text`` and ``toxic`` (0, 1 or null) of ``labelled``.

    About ``sample_rows`` rows are used, half of each label if there are as
    many, chosen by a hash of their text.  Without both labels every score is
    the share of toxic rows.
    """
    rows = labelled.where("toxic is not null").selectExpr("text", "cast(toxic as int) toxic")
    total = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, sample_rows / 2 / max(total.get(1, 0), 1)).otherwise(
        sample_rows / 2 / max(total.get(0, 0), 1))
    sample = corpus.stored(
        rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20)),
        "toxicity-sample")
    size = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_clean = size.get(1, 0), size.get(0, 0)
    if not n_toxic or not n_clean:
        share = (n_toxic + 0.01) / (n_toxic + n_clean + 1)
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), float(np.log(share / (1 - share))))
    gap = F.col("n_toxic") / n_toxic - F.col("n_clean") / n_clean
    best = (_run_counts(sample).where("n_toxic + n_clean >= 3")
            .orderBy((F.abs(gap) / F.sqrt(F.col("n_toxic") + F.col("n_clean"))).desc(), "run")
            .limit(n_features).select("run").toPandas())
    runs = np.sort(best["run"].to_numpy(dtype=np.int64).astype(np.uint64))
    seen = _examples(sample, runs, groups).toPandas()
    x = _matrix(list(seen["runs"]), len(runs))
    twins = [(own, twin) for own, others in zip(seen["runs"], seen["twins"], strict=True)
             for twin in others]
    changes = (_matrix([t for _, t in twins], len(runs))
               - _matrix([o for o, _ in twins], len(runs)))
    weights, bias = _descend(x, seen["toxic"].to_numpy(dtype=np.float64), changes, fairness, ridge)
    return ToxicityModel(runs, weights, bias)


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every row of ``docs``.

    A null or empty text gets the score of a text without any known run;
    equal texts get equal scores; other columns are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(b) for b in text_blocks(batch.column("text"), lower=True)]
            if scores:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(np.concatenate(scores))],
                    ["doc_id", "score"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        score, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs``, as they are, that score below ``threshold``."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(b) for b in text_blocks(batch.column("text"), lower=True)]
            if scores:
                yield batch.filter(pa.array(np.concatenate(scores) < threshold))
        give_back()

    return docs.mapInArrow(keep, docs.schema)


def held_out() -> F.Column:
    """A fixed third of the documents, chosen by id, that training never sees."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Score of every document by a model trained on the other two thirds' labels."""
    docs = corpus.read(spark, folder, "documents").select("doc_id", "text")
    labels = corpus.read(spark, folder, "labels").select("doc_id", "toxic")
    model = fit_toxicity(labelled_sample(docs, labels.where(~held_out())))
    return toxicity_scores(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
