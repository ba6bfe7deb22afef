"""Token ids, packing, entropy coding and token files: exact round trips."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from pricelake.llm import packing, range_coder, token_files
from pricelake.llm.tokens import encoder, token_lists, tokenizer_path
from tests.llm.corpus_rows import ODD_TEXTS, documents, prose

TEXTS = [*ODD_TEXTS, "it's don't 'tis x's,", "İstanbul ΟΔΟΣ, ½x Ⅷa", "a—, “q” 日本語。テスト",
         "<|endoftext|>,b", "क़लम x़", prose(5000, 8)]


def plain(text):
    return encoder(tokenizer_path()).tokenizer.encode(text or "", add_special_tokens=False).ids


def test_remembered_words_give_the_tokenizers_ids():
    for _ in range(2):
        found = token_lists(pa.array(TEXTS), tokenizer_path(), 7)
        assert [x.tolist() for x in found] == [[*plain(t), 7] for t in TEXTS]


@pytest.mark.parametrize("n", [0, 1, 31, 33, 40_000])
def test_range_coder_round_trip(n):
    values = np.minimum(np.random.default_rng(n).zipf(1.2, n), 50_000).astype(np.uint16)
    assert (range_coder.decode(range_coder.encode(values)) == values).all()


def test_one_block_decodes_alone_and_damage_is_noticed():
    values = np.random.default_rng(1).integers(0, 60_000, 100_000).astype(np.uint16)
    coded = range_coder.encode(values)
    size = coded.steps * range_coder.LANES
    assert (range_coder.decode(coded, 1, 2) == values[size:2 * size]).all()
    coded.words[coded.offsets[1] + 5] ^= 1
    with pytest.raises(ValueError, match="block 1"):
        range_coder.decode(coded, 1, 2)


def test_token_files_round_trip(spark, scratch):
    token_files.write_tokens(documents(spark, TEXTS), tokenizer_path(), f"{scratch}/t",
                             segment_tokens=3000)
    rows = sorted(token_files.read_tokens(spark, f"{scratch}/t").collect())
    start = 0
    for row, text in zip(rows, TEXTS, strict=True):
        ids = [*plain(text), 2]
        assert (row["start"], row["n_tokens"], row["ids"]) == (start, len(ids), ids)
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_repeated_documents_come_back_once_each(spark, scratch):
    rows = documents(spark, ["a b"]).selectExpr("explode(array(1L, 1L, 2L)) doc_id", "text")
    token_files.write_tokens(rows, tokenizer_path(), f"{scratch}/t", segment_tokens=1)
    found = sorted((r["doc_id"], r["start"]) for r in token_files.read_tokens(spark, f"{scratch}/t").collect())
    size = len(plain("a b")) + 1
    assert found == [(1, 0), (1, size), (2, 2 * size)]


def test_packing_keeps_every_token_and_fills_sequences(spark):
    texts = TEXTS + [prose(n, n) for n in range(20, 420, 10)]
    rows = packing.pack_documents(documents(spark, texts), tokenizer_path(), with_ids=True).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r["doc_id"], []).append((r["start"], r["ids"]))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for k, text in enumerate(texts):
        assert [i for _, ids in sorted(pieces[k]) for i in ids] == [*plain(text), 1]
    ends = []
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= packing.WINDOW
        ends.append(end)
    assert sum(ends) / packing.WINDOW > len(ends) - 2


def test_plan_is_best_fit_decreasing():
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 65, 700).tolist()
    rooms = []
    for length in sorted(lengths, reverse=True):
        fits = [k for k, room in enumerate(rooms) if room >= length]
        if fits:
            rooms[min(fits, key=lambda k: rooms[k])] -= length
        else:
            rooms.append(64 - length)
    counts = {n: lengths.count(n) for n in set(lengths)}
    plan = packing.best_fit_plan(counts, 64)
    assert len({int(p[2]) for p in plan}) <= len(rooms) == max(
        p[2] + n for p, n in zip(plan.tolist(), _runs(plan, counts), strict=True))


def _runs(plan, counts):
    """How many pieces each row of the plan places."""
    rows = plan.tolist()
    return [(rows[k + 1][1] if k + 1 < len(rows) and rows[k + 1][0] == r[0] else counts[r[0]]) - r[1]
            for k, r in enumerate(rows)]
