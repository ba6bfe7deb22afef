"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept.  ``run`` writes every
stage's result to the cluster's shared folder and starts the next one from
those files, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import corpus, decontamination, near_duplicates, packing, quality, toxicity
from pricelake.llm.text_stats import text_stats
from pricelake.llm.tokens import tokenizer_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject.

    Null and empty texts stay; without labels of both kinds nothing is learnt
    and one score holds for all.  Repeated rows are judged alike.
    """
    model = toxicity.fit_toxicity(
        toxicity.labelled_sample(docs, corpus.read(spark, folder, "labels")))
    return toxicity.without_toxic(docs, model)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, trained on a sample of the labelled ones.

    The sample's ids are chosen by their hash, so their number is bounded and
    they are broadcast.  Null and empty texts fail.
    """
    labels = corpus.read(spark, folder, "labels").where("quality is not null").select("doc_id", "quality")
    share = quality.SAMPLE_ROWS / max(labels.count(), 1)
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    labelled = text_stats(docs.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi"))
    return quality.good_documents(docs, quality.fit_quality(labelled, chosen))


def _without(docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """Documents whose ``doc_id`` is not in ``ids``.

    The ids are written first: Spark then knows their size and sends a small
    table to the texts instead of shuffling the texts.
    """
    return docs.join(corpus.stored(ids.select("doc_id").distinct(), name), "doc_id", "left_anti"
                     ).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each class of near duplicates.

    Of rows that agree in id and text one is kept.  Documents without words and
    rows without an id stay.
    """
    stands = F.bool_or(F.col("component_id").eqNullSafe(F.col("doc_id")))
    classes = near_duplicates.near_duplicates(docs).where("doc_id is not null").groupBy("doc_id").agg(
        stands.alias("stands"), F.count("*").alias("times"))
    classes = corpus.stored(classes.where("times > 1 or not stands"), "duplicate-ids")
    kept = docs.join(classes.where("stands").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)
    return _without(docs, classes, "removed-ids").unionByName(kept.dropDuplicates(["doc_id", "text"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark text; null and short texts hold none."""
    return _without(docs, decontamination.contaminated(docs, corpus.read(spark, folder, "benchmark")),
                    "contaminated-ids")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A row for each piece of a document with its place in a training sequence."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs = corpus.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = corpus.stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
