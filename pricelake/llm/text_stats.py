"""Counts over whole texts that describe how a document is written.

``TextBlock`` counts are vectorised; nothing here depends on other documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricelake.llm.words import TextBlock, mix, text_blocks

WINDOW = 5


def _marks(chars: bytes | range) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(chars)] = True
    return table


# Characters of junk markup; each is one byte in UTF-8.
SYMBOLS = _marks(b"#*$%&|<>")
CLASSES = {
    "n_symbols": SYMBOLS,
    "n_upper": _marks(range(65, 91)),
    "n_digits": _marks(range(48, 58)),
    "n_shouts": _marks(b"!?"),
    "n_stops": _marks(b".,;:"),
    "n_breaks": _marks(b"\n"),
}
_starts_char = np.ones(256, dtype=bool)
_starts_char[128:192] = False

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_chars", "n_upper", "n_digits", "n_shouts", "n_stops", "n_breaks"]


def _repeated(keys: np.ndarray) -> np.ndarray:
    """The sorted keys that occur more than once."""
    keys = np.sort(keys)
    return np.unique(keys[1:][keys[1:] == keys[:-1]])


def repeat_words(block: TextBlock) -> np.ndarray:
    """Per text, the words inside runs of five that the text holds twice or more."""
    first, hashes = block.shingles(WINDOW)
    text = block.word_text
    keys = hashes ^ mix(text[first].astype(np.uint64) + np.uint64(1))
    twice = _repeated(keys)
    if not len(twice):
        return np.zeros(block.n_texts, dtype=np.int64)
    place = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    first = first[twice[place] == keys]
    cover = np.zeros(len(text) + 1, dtype=np.int64)
    cover[first] += 1
    cover[first + WINDOW] -= 1
    return np.bincount(text[np.cumsum(cover[:-1]) > 0], minlength=block.n_texts)


def duplicate_lines(block: TextBlock) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line of the text."""
    if not len(block.data):
        return np.zeros(block.n_texts, dtype=np.int64)
    breaks = np.flatnonzero(block.data == 10)
    start = np.unique(np.concatenate([block.bounds[:-1], breaks + 1]))
    start = start[start < len(block.data)]
    stop = np.append(start[1:], len(block.data))
    stop = stop - (block.data[stop - 1] == 10)
    words = block.words[0]
    filled = np.searchsorted(words, stop) > np.searchsorted(words, start)
    start, stop = start[filled], stop[filled]
    text = np.searchsorted(block.bounds, start, side="right") - 1
    keys = block.span_hashes(start, stop) ^ mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    again = keys[order][1:] == keys[order][:-1]
    return np.bincount(text[order][1:][again], minlength=block.n_texts)


def block_counts(block: TextBlock) -> dict[str, np.ndarray]:
    start, end = block.words
    char = np.zeros(len(block.data) + 1, dtype=np.int64)
    np.cumsum(_starts_char[block.data], out=char[1:])
    length = np.zeros(len(start) + 1, dtype=np.int64)
    np.cumsum(char[end] - char[start], out=length[1:])
    counts = {name: block.count_bytes(marked) for name, marked in CLASSES.items()}
    counts["n_words"] = np.diff(block.word_bounds)
    counts["word_chars"] = np.diff(length[block.word_bounds])
    counts["n_chars"] = np.diff(char[block.bounds])
    counts["n_dup_lines"] = duplicate_lines(block)
    counts["n_repeat_words"] = repeat_words(block)
    return counts


def text_stats(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts of ``COUNTS`` for every row of ``docs``.

    Reads ``doc_id`` and ``text`` only; a null text counts as an empty one,
    and repeated rows give repeated results.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [block_counts(b) for b in text_blocks(batch.column("text"))]
            if blocks:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"),
                     *(pa.array(np.concatenate([b[c] for b in blocks]), pa.int64())
                       for c in COUNTS)], ["doc_id", *COUNTS])

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(count, schema)
