"""Which sources of a language differ, and by which terms.

The terms in at least ten documents of a language are its vocabulary.  They
become one minimal transducer; all texts are streamed through it a second time,
and what comes out are ordinals to count instead of strings.  Ordinals keep the
terms' order, so they also settle ties.  Shares and divergences are whole
numbers throughout: sums don't depend on how the work was split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.llm import corpus
from pricelake.llm.spans import span_strings
from pricelake.llm.transducer import Transducer
from pricelake.llm.words import TextBlock, mix, text_blocks

MIN_DOCUMENTS = 10
TOP_TERMS = 10
# Bounds of the transducer that every task receives; terms beyond them are joined.
TRANSDUCER_TERMS = 1 << 18
TRANSDUCER_TERM_BYTES = 64
CHUNK_TERMS = 1024
_COUNTED = ["lang", "source", "term", "ordinal", "n"]

# Letters a-z and every byte outside ASCII belong to terms; anything else parts them.
_term_bytes = np.full(256, 32, dtype=np.uint8)
_term_bytes[97:123] = np.arange(97, 123)
_term_bytes[128:] = np.arange(128, 256)


def term_blocks(texts: pa.Array) -> Iterator[TextBlock]:
    """Blocks whose words are the terms of the texts, with A-Z turned into a-z."""
    for block in text_blocks(texts, lower=True):
        yield TextBlock(_term_bytes[block.data], block.bounds, block.first_row)


def _key(lang: F.Column, term: F.Column) -> F.Column:
    return F.concat(lang, F.lit("\0"), term)


def vocabulary(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``lang``, ``term``, ``docs`` and an ``ordinal`` that grows with language and term."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, lang_of = np.unique(batch.column("lang").to_numpy(zero_copy_only=False).astype(object),
                                       return_inverse=True)
            for block in term_blocks(batch.column("text")):
                lang = lang_of[block.first_row + block.word_text].astype(np.uint64)
                term = block.word_hashes + mix(lang)
                # One entry for each document and term, then one for each language and term.
                own = np.unique(mix(term) + block.word_text.astype(np.uint64), return_index=True)[1]
                _, first, times = np.unique(term[own], return_index=True, return_counts=True)
                first = own[first]
                start, end = block.words
                yield pa.RecordBatch.from_arrays(
                    [pa.array(langs[lang[first].astype(np.int64)], pa.string()),
                     span_strings(block, start[first], end[first]), pa.array(times)],
                    ["lang", "term", "docs"])

    kept = (docs.mapInArrow(found, "lang string, term string, docs long")
            .groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_documents))
    return corpus.stored(kept.orderBy(_key(F.col("lang"), F.col("term")))
                         .withColumn("ordinal", F.monotonically_increasing_id()), "vocabulary")


def term_counts(docs: DataFrame, kept: DataFrame, transducer_terms: int = TRANSDUCER_TERMS) -> DataFrame:
    """How often each ``source`` of a ``lang`` uses each kept term (``ordinal``, ``n``)."""
    short = F.octet_length("term") <= TRANSDUCER_TERM_BYTES
    chosen = (kept.where(short).orderBy(F.col("docs").desc(), "ordinal").limit(transducer_terms)
              .select("ordinal", _key(F.col("lang"), F.col("term")).alias("key")).toArrow().sort_by("ordinal"))
    transducer = Transducer([k.encode() for k in chosen["key"].to_pylist()])
    ordinals = chosen["ordinal"].to_numpy()
    complete = kept.count() == len(ordinals)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = pa.table(batch.select(["lang", "source"]).columns, names=["lang", "source"])
            groups = pairs.group_by(["lang", "source"]).aggregate([])
            place = {(a, b): k for k, (a, b) in enumerate(zip(*groups.to_pydict().values(), strict=True))}
            group_of = np.fromiter((place[p] for p in zip(*pairs.to_pydict().values(), strict=True)),
                                   np.int64, len(batch))
            begin = np.array([transducer.after(lang.encode() + b"\0") for lang in groups["lang"].to_pylist()],
                             dtype=np.int64).reshape(-1, 2)
            for block in term_blocks(batch.column("text")):
                start, end = block.words
                group = group_of[block.first_row + block.word_text]
                term = transducer.ordinals(block.data, start, end, begin[group, 0], begin[group, 1])
                known = np.flatnonzero(term >= 0)
                both, times = np.unique(group[known] * len(ordinals) + term[known], return_counts=True)
                group_at, term_at = np.divmod(both, max(len(ordinals), 1))
                names = groups.take(pa.array(group_at))
                yield pa.RecordBatch.from_arrays(
                    [names["lang"].combine_chunks(), names["source"].combine_chunks(),
                     pa.nulls(len(both), pa.string()), pa.array(ordinals[term_at]), pa.array(times)], _COUNTED)
                if not complete:
                    other = np.flatnonzero(term < 0)
                    _, first, times = np.unique(mix(block.word_hashes[other]) + group[other].astype(np.uint64),
                                                return_index=True, return_counts=True)
                    first = other[first]
                    names = groups.take(pa.array(group[first]))
                    yield pa.RecordBatch.from_arrays(
                        [names["lang"].combine_chunks(), names["source"].combine_chunks(),
                         span_strings(block, start[first], end[first]), pa.nulls(len(first), pa.int64()),
                         pa.array(times)], _COUNTED)

    sums = (docs.mapInArrow(count, "lang string, source string, term string, ordinal long, n long")
            .groupBy("lang", "source", "term", "ordinal").agg(F.sum("n").alias("n")))
    if not complete:
        late = kept.select("lang", "term", F.col("ordinal").alias("_late"))
        sums = (sums.join(late, ["lang", "term"], "left")
                .withColumn("ordinal", F.coalesce("ordinal", "_late")).where("ordinal is not null"))
    return corpus.stored(sums.select("lang", "source", "ordinal", "n"), "term-counts")


def compare_chunk(rows: pd.DataFrame, top: int = TOP_TERMS) -> pd.DataFrame:
    """Divergences over some terms of one language.

    ``rows`` holds the share ``p`` of each source and term that occur together,
    and with a null ``ordinal`` the share of a term that a source lacks.  Rows
    with ``whole`` set are those of the language.
    """
    lacks = rows[rows["ordinal"].isna()].sort_values(["whole", "source"], kind="stable")
    used = rows[rows["ordinal"].notna()]
    terms, at = np.unique(used["ordinal"].to_numpy(np.int64), return_inverse=True)
    names = pd.MultiIndex.from_frame(lacks[["whole", "source"]])
    row = names.get_indexer(pd.MultiIndex.from_frame(used[["whole", "source"]]))
    share = np.repeat(lacks["p"].to_numpy(np.int64)[:, None], len(terms), axis=1)
    share[row, at] = used["p"].to_numpy(np.int64)
    occurs = np.zeros(share.shape, dtype=bool)
    occurs[row, at] = True
    sources = names.get_level_values("source").to_numpy(object)[:-1]
    whole, lang = share[-1], rows["lang"].iloc[0]
    out = []
    for k, source in enumerate(sources):
        p = share[k]
        sums = ((share[:-1] - p) ** 2 // (share[:-1] + p)).sum(axis=1)
        out += [(lang, source, other, None, int(value)) for other, value in zip(sources, sums, strict=True)
                if other != source]
        more = np.flatnonzero(occurs[k] & (p > whole))
        value = (p[more] - whole[more]) ** 2 // (p[more] + whole[more])
        best = np.lexsort((terms[more], -value))[:top]
        out += [(lang, source, None, int(t), int(v)) for t, v in
                zip(terms[more][best], value[best], strict=True)]
    return pd.DataFrame(out, columns=["lang", "source", "other", "ordinal", "value"]).astype(
        {"ordinal": "Int64", "value": "int64"})


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS,
                      transducer_terms: int = TRANSDUCER_TERMS) -> DataFrame:
    """Compare every source of ``docs`` with the others of its language and with the language.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls are read as empty
    strings, repeated rows count as often as they occur, and other columns are
    ignored.  Part ``pair`` ranks the other sources by their divergence, part
    ``term`` the ``top`` terms that a source uses more than its language does.
    A language without common terms has pairs of value 0 and no terms; an
    empty table gives no rows.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    kept = vocabulary(docs, min_documents)
    counts = term_counts(docs, kept, transducer_terms).withColumn("whole", F.lit(0))
    groups = corpus.stored(docs.select("lang", "source").distinct(), "sources")

    by_lang = counts.groupBy("lang", "ordinal").agg(F.sum("n").alias("n")).select(
        "lang", F.lit("").alias("source"), "ordinal", "n", F.lit(1).alias("whole"))
    counts = counts.select(by_lang.columns).unionByName(by_lang)
    members = groups.withColumn("whole", F.lit(0)).unionByName(
        groups.select("lang", F.lit("").alias("source"), F.lit(1).alias("whole")).distinct())
    key = ["lang", "source", "whole"]
    totals = (members.join(kept.groupBy("lang").agg(F.count("*").alias("terms")), "lang")
              .join(counts.groupBy(*key).agg(F.sum("n").alias("uses")), key, "left")
              .withColumn("uses", F.coalesce("uses", F.lit(0))))

    def share(n: F.Column) -> F.Column:
        """1 + a thousand millionth parts of the uses, in decimals as the product outgrows a long."""
        return F.lit(1) + F.call_function(
            "div", (n + 2).cast("decimal(20,0)") * F.lit(1_000_000_000).cast("decimal(10,0)"),
            (F.col("uses") + 2 * F.col("terms")).cast("decimal(20,0)"))

    chunk = F.floor(F.col("ordinal") / CHUNK_TERMS)
    used = counts.join(totals, key).select(*key, chunk.alias("chunk"), "ordinal", share(F.col("n")).alias("p"))
    lacking = totals.join(kept.select("lang", chunk.alias("chunk")).distinct(), "lang").select(
        *key, "chunk", F.lit(None).cast("long").alias("ordinal"), share(F.lit(0)).alias("p"))
    compared = corpus.stored(used.unionByName(lacking).groupBy("lang", "chunk").applyInPandas(
        lambda rows: compare_chunk(rows, top),
        "lang string, source string, other string, ordinal long, value long"), "divergences")

    best = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    sums = compared.where("other is not null").groupBy("lang", "source", F.col("other").alias("item")).agg(
        F.sum("value").alias("value"))
    pairs = (groups.join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
             .join(sums, ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item",
                     F.coalesce("value", F.lit(0)).alias("value"))
             .withColumn("rank", F.row_number().over(best)))
    first = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "ordinal")
    terms = (compared.where("ordinal is not null").withColumn("rank", F.row_number().over(first))
             .where(F.col("rank") <= top).join(kept.select("ordinal", "term"), "ordinal")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank"))
    return pairs.unionByName(terms)


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """The comparison over all documents."""
    return source_divergence(corpus.read(spark, folder, "documents"))
