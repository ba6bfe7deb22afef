"""How many tokens each document has, without tokenising any document.

A tokenizer that drops white space gives a word the same tokens wherever it
stands, so each distinct word (pre-token) of the corpus is tokenised once and
a document's count is the sum over its words.  The word counts are joined to
the documents in two ways: the most frequent words, a table of bounded size,
go to every task, and only the words outside that table are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelake.llm import corpus
from pricelake.llm.spans import span_strings
from pricelake.llm.tokens import tokenizer_path
from pricelake.llm.words import text_blocks

FREQUENT_WORDS = 1 << 19
TOKEN_LIMIT = 2048
_REST = pa.list_(pa.struct([("word", pa.int64()), ("times", pa.int64())]))


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> Tokenizer:
    """The tokenizer of this Python worker, kept from task to task."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's words with their number of occurrences in the block."""
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            _, first, times = np.unique(block.word_hashes, return_index=True, return_counts=True)
            start, end = block.words
            yield pa.RecordBatch.from_arrays(
                [span_strings(block, start[first], end[first]), pa.array(times)], ["text", "times"])


def word_tokens(docs: DataFrame, path: str) -> DataFrame:
    """``word`` (its 64-bit hash), ``tokens`` and ``times`` of every distinct word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(path)
        for batch in batches:
            words = batch.column("text")
            hashes = [block.word_hashes for block in text_blocks(words)]
            # One by one: encoding in batches starts threads, whose memory stays with the worker.
            tokens = np.fromiter((len(tokenizer.encode(word, add_special_tokens=False))
                                  for word in words.to_pylist()), np.int64, len(words))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([np.empty(0, np.uint64), *hashes]).view(np.int64)),
                 pa.array(tokens), batch.column("times")], ["word", "tokens", "times"])

    words = (docs.select("text").mapInArrow(_distinct_words, "text string, times long")
             .groupBy("text").agg(F.sum("times").alias("times")))
    return words.mapInArrow(count, "word long, tokens long, times long")


def _known_part(docs: DataFrame, words: np.ndarray, tokens: np.ndarray) -> DataFrame:
    """Tokens of the known words of each document, and its other words with their frequency."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for block in text_blocks(batch.column("text")):
                hashes, back = np.unique(block.word_hashes.view(np.int64), return_inverse=True)
                at = np.minimum(np.searchsorted(words, hashes), max(len(words) - 1, 0))
                known = words[at] == hashes if len(words) else np.zeros(len(hashes), dtype=bool)
                size = np.zeros(len(hashes), dtype=np.int64)
                size[known] = tokens[at[known]]
                sums = np.append(0, np.cumsum(size[back]))[block.word_bounds]
                new = np.flatnonzero(~known[back])
                pairs, times = np.unique(block.word_text[new] * (len(hashes) + 1) + back[new],
                                         return_counts=True)
                text, word = np.divmod(pairs, len(hashes) + 1)
                rest = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(text, np.arange(block.n_texts + 1)), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(hashes[word]), pa.array(times)],
                                               fields=list(_REST.value_type)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, block.n_texts), pa.array(np.diff(block.bounds)),
                     pa.array(np.diff(sums)), rest], ["doc_id", "n_bytes", "known", "rest"])
                row += block.n_texts

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {doc_id}, n_bytes long, known long, "
               "rest array<struct<word: bigint, times: bigint>>")


def token_counts(docs: DataFrame, path: str, limit: int = TOKEN_LIMIT,
                 frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for every row of ``docs``.

    Counts equal those of encoding the whole text at ``path`` without added
    special tokens; a special token's string inside a text counts as the
    tokenizer reads it.  A null text has no bytes and no tokens, repeated rows
    come back as often as they are given, and other columns are ignored.
    Words are told apart by a 64-bit hash.  Holds for tokenizers that drop
    white space.
    """
    words = corpus.stored(word_tokens(docs, path), "word-tokens")
    top = (words.orderBy(F.col("times").desc(), "word").limit(frequent_words)
           .select("word", "tokens").toArrow().sort_by("word"))
    known = corpus.stored(
        _known_part(docs, top["word"].to_numpy(), top["tokens"].to_numpy())
        .withColumn("row", F.monotonically_increasing_id()), "known-tokens")
    rest = (known.select("row", F.inline("rest")).join(words.select("word", "tokens"), "word")
            .groupBy("row").agg(F.sum(F.col("times") * F.col("tokens")).alias("others")))
    n_tokens = F.col("known") + F.coalesce("others", F.lit(0))
    return known.join(rest, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The token count of every document."""
    return token_counts(corpus.read(spark, folder, "documents"), tokenizer_path())
