"""Near-duplicate documents by an exact similarity join of word shingles.

Two documents link when their sets of five-word shingles have a Jaccard index
of at least ``MIN_PERCENT``.  The join keeps a token-group matrix:

1. Equal sets are one set.  Only sets take part in what follows.
2. Linked sets must share several shingles among the first fifth of each, in an
   order that puts frequent shingles last.  These (shingle, set) entries are dealt by
   shingle; those of one set only are dropped at once.
3. Each set is compared with one of those it meets, preferably one that meets
   many, as the original of many copies does.  Sets linked this way form groups
   of similar documents.
4. A group stores the union of its members' shingles as counts per column (a
   column is a range of shingle hashes), and no member can share more with a
   query than the sum of the smaller counts.  Groups whose shingles a set from
   elsewhere meets are opened only if this bound reaches the needed overlap;
   the bound is then taken for each member, and what is left is compared
   shingle by shingle.

Sets of one group are already connected, so its members are never paired with
each other, and yet no link that connects two groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.llm import corpus
from pricelake.llm.id_filter import IdFilter
from pricelake.llm.packed import dealt, dealt_schema, gathered
from pricelake.llm.worker_memory import give_back
from pricelake.llm.words import mix, text_blocks
from pricelake.operators.components import connected_components

SHINGLE = 5
MIN_PERCENT = 80
GROUP_MEMBERS = 64
# Leading shingles that linked sets share at least, if they have as many.
MIN_SHARED = 4
FREQUENT = 1 << 18
ENTRIES_PER_TASK = 1 << 20
SAMPLE_SHINGLES = 1 << 21


def shingle_sets(column: pa.Array) -> Iterator[list[np.ndarray]]:
    """The sorted distinct shingles of each text, some texts at a time."""
    for block in text_blocks(column, lower=True):
        first, hashes = block.shingles(SHINGLE, whole_if_shorter=True)
        text = block.word_text[first]
        order = np.lexsort((hashes, text))
        hashes, text = hashes[order], text[order]
        new = np.ones(len(text), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        yield np.split(hashes[new], np.searchsorted(text[new], np.arange(1, block.n_texts)))


def set_id(shingles: np.ndarray) -> int:
    """A number that stands for the whole set; 0 for the empty one."""
    if not len(shingles):
        return 0
    total = mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total]))[0].astype(np.int64)) or 1


def columns_of(shingles: np.ndarray) -> np.ndarray:
    """How many shingles fall into each column, about four to a column."""
    bits = max(4, int(len(shingles) // 4).bit_length())
    return np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64),
                       minlength=1 << bits).astype(np.uint32)


def folded(columns: np.ndarray, width: int) -> np.ndarray:
    """The same counts over fewer, wider columns."""
    return columns.reshape(width, -1).sum(1)


def may_link(n: int, columns: np.ndarray, other_n: int, other: np.ndarray) -> bool:
    """False only if the shared columns leave too little overlap for a link.

    ``other_n`` is the smallest set that ``other`` may stand for.
    """
    width = min(len(columns), len(other))
    shared = int(np.minimum(folded(columns, width), folded(other, width)).sum())
    return (100 + MIN_PERCENT) * shared >= MIN_PERCENT * (n + other_n)


def describe_sets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` and column counts of each document.

    Rows without ``set_id`` carry the shingles that several sets among the last
    ``SAMPLE_SHINGLES`` of a task share, with the number of sets.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_shingles", "set_id", "columns", "frequent", "times"]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), *[pa.list_(pa.int64())] * 2]
        seen: dict[int, np.ndarray] = {}
        held = 0

        def frequent() -> pa.RecordBatch:
            shingles, times = np.unique(np.concatenate(list(seen.values())), return_counts=True)
            often = times > 2
            row = [None] * 4 + [shingles[often].astype(np.int64), times[often]]
            return pa.RecordBatch.from_arrays(
                [pa.array([x], t) for x, t in zip(row, types, strict=True)], names)

        for batch in batches:
            rows = []
            for sets in shingle_sets(batch.column("text")):
                for s in sets:
                    key = set_id(s)
                    rows.append((len(s), key, columns_of(s).tobytes() if key else None))
                    if key not in seen:
                        seen[key] = s.copy()
                        held += len(s)
            if rows:
                columns = [batch.column("doc_id"), *zip(*rows, strict=True), *[[None] * len(rows)] * 2]
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) else pa.array(c, t)
                     for c, t in zip(columns, types, strict=True)], names)
            if held > SAMPLE_SHINGLES:
                yield frequent()
                seen, held = {}, 0
                give_back()
        if seen:
            yield frequent()
        seen.clear()
        give_back()

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        describe, "doc_id long, n_shingles long, set_id long, columns binary, "
                  "frequent array<long>, times array<long>")


def frequent_shingles(described: DataFrame, limit: int = FREQUENT) -> np.ndarray:
    """The ``limit`` most frequent shared shingles, the rarest first.

    They only set the order in which shingles are tried, never what links.
    """
    rows = (described.where("frequent is not null")
            .select(F.explode(F.arrays_zip("frequent", "times")).alias("x"))
            .groupBy(F.col("x.frequent").alias("shingle")).agg(F.sum("x.times").alias("times"))
            .orderBy(F.desc("times"), "shingle").limit(limit).toPandas())
    return rows["shingle"].to_numpy(dtype=np.int64).astype(np.uint64)[::-1]


def meetings(docs: DataFrame, frequent: np.ndarray, n_tasks: int) -> DataFrame:
    """(``shingle``, ``set_id``, ``size``, ``place``) where ``size`` sets share a leading shingle.

    ``place`` counts the set's shingles before this one.
    """
    known = np.sort(frequent)
    rank = np.argsort(frequent) + 1

    def leading(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            taken: dict[int, np.ndarray] = {}
            for sets in shingle_sets(batch.column("text")):
                for s in sets:
                    key = set_id(s)
                    if not key or key in taken:
                        continue
                    if len(known):
                        at = np.minimum(np.searchsorted(known, s), len(known) - 1)
                        late = np.where(known[at] == s, rank[at], 0)
                        s = s[np.argsort(late, kind="stable")] if late.any() else s
                    taken[key] = s[:len(s) - ceil(MIN_PERCENT * len(s) / 100) + MIN_SHARED]
            if not taken:
                continue
            shingles = np.concatenate(list(taken.values()))
            owner = np.repeat(np.fromiter(taken, np.int64, len(taken)),
                              [len(x) for x in taken.values()])
            place = np.concatenate([np.arange(len(x), dtype=np.int32) for x in taken.values()])
            yield dealt(mix(shingles), n_tasks, shingles, owner, place)
        give_back()

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, owners, places = gathered(batches, "u8", "i8", "i4")
        if not len(shingles):
            return
        order = np.lexsort((owners, shingles))
        shingles, owners, places = shingles[order], owners[order], places[order]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (owners[1:] != owners[:-1])
        shingles, owners, places = shingles[new], owners[new], places[new]
        start = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1]))
        size = np.diff(np.append(start, len(shingles)))
        shared = np.repeat(size > 1, size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(shingles[shared].astype(np.int64)), pa.array(owners[shared]),
             pa.array(np.repeat(size, size)[shared]), pa.array(places[shared])],
            ["shingle", "set_id", "size", "place"])

    return (docs.select("text")
            .mapInArrow(leading, dealt_schema(3)).repartition(n_tasks, "part")
            .mapInArrow(meet, "shingle long, set_id long, size long, place int"))


def _shares_enough(times: str, n: str) -> Column:
    """Whether ``times`` shared leading shingles allow a set of ``n`` to link."""
    return F.col(times) >= F.least(F.lit(MIN_SHARED), F.ceil(F.col(n) * MIN_PERCENT / 100))


def asking_and_answering(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Leading shingles of the sets that ask, and of the groups that answer.

    ``entries`` are meetings with each set's size ``n``, ``label`` and ``grp``.
    The shingles that a set shares with no other, and those before the shingle
    in question, leave it too little overlap to link with sets above some size:
    ``up_to`` for one that asks, ``to_n`` for a group.  So a family of texts
    that each changed too much costs nothing further.
    """
    n, place, own = F.col("n"), F.col("place"), Window.partitionBy("set_id")
    needed = F.least(F.lit(MIN_SHARED), F.ceil(n * MIN_PERCENT / 100))
    entries = (entries.withColumn("nth", F.row_number().over(own.orderBy("place")))
               .withColumn("from_place", F.max(F.when(F.col("nth") == needed, place)).over(own))
               .where("from_place is not null"))
    left = n + MIN_SHARED - 1 - F.greatest(place, "from_place")
    entries = entries.withColumn("up_to", F.floor(left * (100 + MIN_PERCENT) / MIN_PERCENT) - n)
    asking = entries.where("up_to >= n").select(
        "shingle", F.col("set_id").alias("a"), "n", "up_to", F.col("label").alias("own"))
    answering = entries.groupBy("shingle", "label", "grp").agg(
        F.min("n").alias("least_n"), F.max("n").alias("most_n"), F.max("up_to").alias("to_n"))
    return asking, answering


def _bounded(pairs: DataFrame) -> DataFrame:
    """Rows (set, its columns, group with union and members) to pairs that may link."""
    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = [], []
            for row in batch.to_pylist():
                own = np.frombuffer(row["columns"], np.uint32)
                if not may_link(row["n"], own, row["least_n"], np.frombuffer(row["all"], np.uint32)):
                    continue
                for member in row["members"]:
                    if may_link(row["n"], own, member["n"], np.frombuffer(member["columns"], np.uint32)):
                        left.append(row["a"])
                        right.append(member["set_id"])
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())],
                                             ["a", "b"])

    return pairs.mapInArrow(bound, "a long, b long")


def group_unions(members: DataFrame) -> DataFrame:
    """Each group with the union of its members' columns.

    ``members`` has ``grp``, ``set_id``, ``n`` and ``columns``, with at most
    about ``GROUP_MEMBERS`` rows to a group.
    """
    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unions = []
            for own in batch.column("members").to_pylist():
                columns = [np.frombuffer(m["columns"], np.uint32) for m in own]
                width = min(map(len, columns))
                union = np.max([folded(c, width) for c in columns], axis=0)
                unions.append(union.astype(np.uint32).tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(unions, pa.binary())],
                                             [*batch.schema.names, "all"])

    grouped = members.groupBy("grp").agg(
        F.min("n").alias("least_n"),
        F.collect_list(F.struct("set_id", "n", "columns")).alias("members"))
    return grouped.mapInArrow(unite, T.StructType(
        [*grouped.schema, T.StructField("all", T.BinaryType())]))


def linked(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) of set ids whose documents do link.

    Shingles are read again from the texts, and only for sets in a pair.
    """
    wanted = IdFilter.of(pairs.select(F.explode(F.array("a", "b")).alias("id")))

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[int, bytes] = {}
            for sets in shingle_sets(batch.column("text")):
                keys = np.fromiter(map(set_id, sets), np.int64, len(sets))
                for k in np.flatnonzero(wanted.may_have(keys)):
                    found[int(keys[k])] = sets[k].tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.binary())],
                ["set_id", "shingles"])
        give_back()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist(),
                            strict=True):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = np.sort(np.concatenate([x, y]))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= MIN_PERCENT * (len(both) - shared))
            yield pa.RecordBatch.from_arrays(
                [batch.column("a").filter(pa.array(keep, pa.bool_())),
                 batch.column("b").filter(pa.array(keep, pa.bool_()))], ["a", "b"])

    sets = corpus.stored(docs.select("text").mapInArrow(load, "set_id long, shingles binary")
                         .groupBy("set_id").agg(F.first("shingles").alias("shingles")), "sets")
    return (pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
            .mapInArrow(compare, "a long, b long"))


def _components(links: DataFrame) -> DataFrame:
    """``set_id`` and the smallest ``label`` it is connected with, for linked sets."""
    edge = F.struct("a", "b").alias("grp")
    return connected_components(links.select(F.explode(F.array("a", "b")).alias("node"), edge)
                                ).toDF("set_id", "label")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Class of near duplicates for each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` that links lead to.  Texts of fewer than five words have one
    shingle, all their words.  Documents without words, or with a null text,
    have none and link with nothing; repeated rows link with each other; other
    columns are ignored.
    """
    described = corpus.stored(describe_sets(docs), "shingle-sets")
    rows = described.where("frequent is null").select("doc_id", "n_shingles", "set_id")
    sets = (described.where("set_id != 0").groupBy("set_id")
            .agg(F.first("n_shingles").alias("n"), F.first("columns").alias("columns")))
    total = rows.agg(F.sum("n_shingles")).first()[0] or 0
    met = corpus.stored(
        meetings(docs, frequent_shingles(described),
                 max(4, ceil(total * (1 - MIN_PERCENT / 100) / ENTRIES_PER_TASK))), "meetings")

    # Each set with the best-connected one it meets: the groups of similar sets.
    one = F.col
    weight = met.groupBy("set_id").agg(F.sum("size").alias("weight"))
    centres = (met.join(weight, "set_id").groupBy("shingle")
               .agg(F.max_by("set_id", F.struct("weight", "set_id")).alias("hub")))
    hubs = (met.join(centres, "shingle").where("set_id != hub")
            .groupBy("set_id", "hub").agg(F.count("*").alias("times"))
            .groupBy("set_id").agg(F.max_by("hub", F.struct("times", "hub")).alias("hub"),
                                   F.max("times").alias("times")))
    alone = sets.select(one("set_id").alias("hub"), one("n").alias("least_n"),
                        F.array(F.struct("set_id", "n", "columns")).alias("members"))
    near = _bounded(
        hubs.join(sets, "set_id").where(_shares_enough("times", "n")).join(alone, "hub")
        .select(one("set_id").alias("a"), "n", "columns", "least_n",
                one("members")[0]["columns"].alias("all"), "members"))
    labels = _components(linked(docs, corpus.stored(near, "near-sets")))

    # Sets against the groups they meet; of two sets the smaller one asks.
    size = labels.groupBy("label").agg(F.count("*").alias("size"))
    placed = (met.select("set_id").distinct().join(labels, "set_id", "left").join(size, "label", "left")
              .select("set_id", F.coalesce("label", "set_id").alias("label"),
                      F.struct(F.coalesce("label", "set_id").alias("label"), F.coalesce(
                          F.pmod(F.xxhash64("set_id"), F.ceil(one("size") / GROUP_MEMBERS)),
                          F.lit(0)).alias("part")).alias("grp"))
              .join(sets.select("set_id", "n"), "set_id"))
    placed = corpus.stored(placed, "groups")
    unions = group_unions(placed.select("set_id", "grp").join(
        sets.select("set_id", "n", "columns"), "set_id"))
    asking, answering = asking_and_answering(met.join(placed, "set_id"))
    asked = (asking.join(answering, "shingle")
             .where((one("own") != one("label")) & (one("n") <= one("to_n"))
                    & ((one("n") < one("most_n")) | (one("n") == one("most_n")) & (one("own") < one("label")))
                    & (one("least_n") <= one("up_to"))
                    & (one("least_n") * MIN_PERCENT <= one("n") * 100))
             .groupBy("a", "n", "grp").agg(F.count("*").alias("times"))
             .where(_shares_enough("times", "n")).select("a", "grp"))
    across = _bounded(asked.join(sets.withColumnRenamed("set_id", "a"), "a").join(unions, "grp")
                      .select("a", "n", "columns", "least_n", "all", "members"))
    more = linked(docs, corpus.stored(across, "near-groups"))
    label = placed.select("set_id", "label")
    bridges = (more.join(label.toDF("a", "la"), "a").join(label.toDF("b", "lb"), "b")
               .select(one("la").alias("a"), one("lb").alias("b")).distinct())
    final = _components(bridges).toDF("label", "top")

    classes = (rows.join(labels, "set_id", "left")
               .withColumn("label", F.coalesce("label", "set_id")).join(final, "label", "left")
               .select("doc_id", "n_shingles", F.when(one("set_id") != 0, F.coalesce(
                   "top", "label")).alias("class")))
    classes = corpus.stored(classes, "classes")
    # Stored, so that the rows of one large class can be split between tasks.
    smallest = corpus.stored(classes.where("class is not null").groupBy("class").agg(
        F.min("doc_id").alias("smallest"), F.count("*").alias("size")).where("size > 1")
        .drop("size"), "smallest-ids")
    return classes.join(smallest, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(corpus.read(spark, folder, "documents"))
