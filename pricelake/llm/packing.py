"""Pack tokenised documents into training sequences by best-fit decreasing.

A document longer than a sequence is first cut into full windows.  The pieces
then go, longest first, each into the tightest sequence that still has room.
Which piece of a length it is makes no difference, so the choice is made for
whole lengths at once: the plan needs only the number of pieces of each length
and runs through a segment tree indexed by remaining room, and Spark then
gives every piece its place by its number among those of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pricelake.llm import corpus
from pricelake.llm.numbering import numbered
from pricelake.llm.tokens import token_lists, tokenizer_path
from pricelake.llm.worker_memory import give_back

WINDOW = 2048
END_ID = 1


class RoomTree:
    """Which amounts of remaining room have an open sequence."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.any = np.zeros(2 * self.leaves, dtype=bool)

    def mark(self, room: int, is_open: bool) -> None:
        node = self.leaves + room
        self.any[node] = is_open
        while node > 1:
            node //= 2
            self.any[node] = self.any[2 * node] or self.any[2 * node + 1]

    def tightest(self, need: int) -> int | None:
        """The least room of at least ``need`` that is open."""
        node = self.leaves + need
        while not self.any[node]:
            while node % 2:
                node //= 2
                if node <= 1:
                    return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.any[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_plan(counts: dict[int, int], window: int) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length, none over ``window``.

    Each row (length, first, sequence, offset) holds from the ``first`` piece
    of that length on: that piece lies in ``sequence`` at ``offset``, the next
    one at the same offset of the next sequence.
    """
    tree = RoomTree(window)
    rooms: dict[int, list[tuple[int, int]]] = {}
    plan, opened = [], 0
    for length in sorted(counts, reverse=True):
        placed, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, fits = window, window // length
                first, size = opened, max(left // fits, 1)
                opened += size
            else:
                fits = room // length
                first, size = rooms[room].pop()
                taken = min(size, max(left // fits, 1))
                if taken < size:
                    rooms[room].append((first + taken, size - taken))
                size = taken
                if not rooms[room]:
                    tree.mark(room, False)
            fits = min(fits, left)
            for k in range(fits):
                plan.append((length, placed, first, window - room + k * length))
                placed += size
            left -= fits * size
            rest = room - fits * length
            if rest:
                rooms.setdefault(rest, []).append((first, size))
                tree.mark(rest, True)
    return np.array(plan, dtype=np.int64).reshape(-1, 4)


def token_pieces(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID,
                 with_ids: bool = False) -> DataFrame:
    """Each document's ids and ``end_id``, cut into windows and a remainder.

    A null text has only ``end_id``.  ``with_ids`` adds the ids themselves.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            lists = token_lists(batch.column("text"), tokenizer, end_id)
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), lists, strict=True):
                for start in range(0, len(ids), window):
                    piece = ids[start:start + window].astype("<u4").tobytes()
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), len(ids),
                                 *([np.frombuffer(piece, "<i4")] if with_ids else [])))
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names)
        give_back()

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids
    types = [pa.int64()] * 5 + [pa.list_(pa.int32())] * with_ids
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        cut, ", ".join(f"{n} {'array<int>' if n == 'ids' else 'long'}" for n in names))


def pack(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` up to ``window``.

    ``pieces`` also has ``doc_id`` and ``start``, which number pieces of equal
    length; rows that agree in both still get places of their own.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = best_fit_plan(counts, window)
    total = sum(counts.values())
    keys = plan[:, 0] << 44 | plan[:, 1]
    order = np.argsort(keys)
    keys, plan, columns = keys[order], plan[order], pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "_number"))
            own = plan[np.searchsorted(keys, length << 44 | number, side="right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns),
                 pa.array(own[:, 2] + number - own[:, 1]), pa.array(own[:, 3])],
                [*columns, "sequence_id", "offset"])

    schema = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes)
    return numbered(pieces, "length", ["doc_id", "start"], "_number", total).mapInArrow(
        place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW,
                   end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """One row per piece of each row of ``docs`` (``doc_id``, ``text``) and its place.

    Null and empty texts are pieces of one token, repeated rows are packed
    once each, and other columns are ignored.
    """
    pieces = corpus.stored(token_pieces(docs, tokenizer, window, end_id, with_ids), "pieces")
    return pack(pieces, window)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(corpus.read(spark, folder, "documents"), tokenizer_path())
