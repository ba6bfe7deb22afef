"""Even shards that keep linked documents together.

Balanced label propagation.  Large groups of linked documents, of which there
can only be a few per shard, are settled first: from the largest on, each goes
whole to the fullest shard that still has room for it.  Only a group that fits
nowhere is split, and then fills up one shard after another.

All other documents start in shards by a hash of their id.  In each round every
group of linked documents looks at where its members are and asks to move to
the shard that holds most of them.  A shard accepts only as many as its quota
still allows and the others ask again, for shards with room, until a round moves
nothing.  In the end
documents without links fill every shard to exactly its quota.

Everything is DataFrame operations; the driver sees one number per shard and
the sizes of the large groups.
"""

from __future__ import annotations

from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.llm import corpus
from pricelake.llm.numbering import numbered

SHARDS = 16
# A group of at least this fraction of a shard is large.
LARGE_PER_SHARD = 64


def _pick(values: list[float], index: str) -> Column:
    """The entry of a short list at the place that column ``index`` names."""
    return F.element_at(F.array(*(F.lit(v) for v in values)), F.col(index) + 1)


def _per_shard(rows: DataFrame, shard: str, n_shards: int, size: Column) -> list[int]:
    held = {r[0]: r[1] for r in rows.groupBy(shard).agg(size).collect()}
    return [held.get(s, 0) for s in range(n_shards)]


def propagate(linked: DataFrame, quota: list[int]) -> DataFrame:
    """Move the rows of each ``part`` into one shard while quotas allow.

    ``linked`` has ``part`` and ``shard``, and whatever else a row holds;
    ``settled`` is added.
    """
    n_shards = len(quota)
    state = corpus.stored(linked.withColumn("settled", F.lit(False)), "shard-labels")
    before = -1
    for turn in count():
        taken = _per_shard(state.where("settled"), "shard", n_shards, F.count("*"))
        if sum(taken) == before:
            break
        before = sum(taken)
        free = [max(q - t, 0) for q, t in zip(quota, taken, strict=True)]
        votes = state.where("not settled").groupBy("part", "shard").agg(F.count("*").alias("n"))
        own = F.when(_pick(free, "shard") > 0, F.struct("n", F.xxhash64("part", "shard")))
        # A group whose shards are all full asks elsewhere, more often where there is more room.
        room = F.pmod(F.xxhash64("part", F.lit(turn)), F.lit(max(sum(free), 1)))
        away = sum(((room >= end).cast("int") for end in list(accumulate(free))[:-1]), F.lit(0))
        wishes = (votes.groupBy("part").agg(F.sum("n").alias("members"),
                                            F.max_by("shard", own).alias("wish"))
                  .withColumn("wish", F.coalesce("wish", away)))
        asked = _per_shard(wishes, "wish", n_shards, F.sum("members"))
        if not sum(asked):
            break
        share = [min(1.0, f / a) if a else 0.0 for f, a in zip(free, asked, strict=True)]
        luck = F.pmod(F.xxhash64("wish", "part", F.lit(turn)), F.lit(1 << 20)) / (1 << 20)
        moves = wishes.where(luck < _pick(share, "wish")).select("part", "wish")
        state = corpus.stored(
            state.join(moves, "part", "left")
            .withColumn("shard", F.coalesce("wish", "shard"))
            .withColumn("settled", F.col("settled") | F.col("wish").isNotNull()).drop("wish"),
            "shard-labels")
    return state


def place_whole(groups: list[tuple], quota: list[int]) -> tuple[list[tuple], list[int]]:
    """Places for (link, members) groups, the largest first, and what they leave free.

    A place is (link, first member, member after the last, shard, slot of the first).
    """
    free, places = list(quota), []
    for link, members in sorted(groups, key=lambda g: (-g[1], g[0])):
        first = 0
        while first < members:
            left = members - first
            shard = min(range(len(free)), key=lambda s: (free[s] < left, abs(free[s] - left)))
            size = min(left, free[shard])
            places.append((link, first, first + size, shard, quota[shard] - free[shard]))
            free[shard] -= size
            first += size
    return places, free


def balanced_shards(rows: DataFrame, n_shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` and ``slot`` to rows with a ``doc_id`` and a ``link``.

    Columns named ``part``, ``members``, ``settled`` or ``number`` are not
    allowed; all others are kept.  Rows with the same ``link`` belong together; a null link joins nothing.
    Shard sizes differ by one row at most, and ``slot`` numbers the rows of a
    shard from 0 without gaps.  Repeated rows each get a slot of their own.
    """
    total = rows.count()
    quota = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    members = (rows.where("link is not null").groupBy("link").agg(F.count("*").alias("members"))
               .where("members > 1"))
    large = max(2, total // n_shards // LARGE_PER_SHARD)
    places, free = place_whole([tuple(r) for r in members.where(F.col("members") >= large).collect()],
                               quota)
    used = [q - f for q, f in zip(quota, free, strict=True)]
    start = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(n_shards)).cast("int")
    grouped = rows.join(members, "link", "left")
    linked = propagate(grouped.where(F.col("members").between(2, large - 1)).select(
        *rows.columns, F.xxhash64("link").alias("part"), start.alias("shard")), free)

    place = F.broadcast(rows.sparkSession.createDataFrame(places, T.StructType([
        T.StructField("_link", rows.schema["link"].dataType), T.StructField("_first", T.LongType()),
        T.StructField("_end", T.LongType()), T.StructField("shard", T.IntegerType()),
        T.StructField("_slot", T.LongType())])))
    whole = (numbered(grouped.where(F.col("members") >= large), "link", ["doc_id"], "number", total)
             .join(place, (F.col("link") == F.col("_link")) & (F.col("number") >= F.col("_first"))
                   & (F.col("number") < F.col("_end")))
             .select(*rows.columns, "shard", (F.col("number") - F.col("_first") + F.col("_slot")).alias("slot")))

    ranked = corpus.stored(numbered(linked, "shard", ["part", "doc_id"], "slot", total, ["part"]), "linked")
    stays = F.col("slot") < _pick(free, "shard")
    held = _per_shard(ranked.where(stays), "shard", n_shards, F.count("*"))
    loose = (grouped.where("members is null").select(*rows.columns, F.xxhash64("doc_id").alias("_group"))
             .unionByName(ranked.where(~stays).select(*rows.columns, F.col("part").alias("_group")))
             .withColumn("part", F.lit(0)))
    first = [0, *accumulate(f - h for f, h in zip(free, held, strict=True))]
    shard = sum(((F.col("number") >= f).cast("int") for f in first[1:-1]), F.lit(0))
    filled = (numbered(loose, "part", ["_group", "doc_id"], "number", total, ["_group"]).withColumn("shard", shard)
              .select(*rows.columns, "shard", (F.col("number") - _pick(first[:-1], "shard")
                                          + _pick(held, "shard") + _pick(used, "shard")).alias("slot")))
    settled = ranked.where(stays).select(*rows.columns, "shard",
                                         (F.col("slot") + _pick(used, "shard")).alias("slot"))
    return whole.unionByName(settled).unionByName(filled)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of equal row counts, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    size, checksum = F.octet_length(text) + 1, F.crc32(text.cast("binary"))
    docs = corpus.stored(corpus.read(spark, folder, "documents").select(
        F.col("doc_id").cast("long"), size.cast("long").alias("size"), checksum.alias("text_crc32"),
        F.xxhash64(text, size, checksum).alias("link")), "document-links")
    return balanced_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
        F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))
