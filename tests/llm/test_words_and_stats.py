"""Word spans, hashes and counts against plain Python."""

import re
from collections import Counter

import pyarrow as pa
import pytest

from pricelake.llm.text_stats import text_stats
from pricelake.llm.words import text_blocks
from tests.llm.corpus_rows import ODD_TEXTS, documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    text = text or ""
    words = WORD.findall(text)
    runs = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
    covered = {j for k in range(len(words) - 4) if runs[tuple(words[k:k + 5])] > 1
               for j in range(k, k + 5)}
    lines = Counter(line for line in text.split("\n") if WORD.search(line))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(n - 1 for n in lines.values()), len(covered))


@pytest.mark.parametrize("block_bytes", [1, 50, 1 << 20])
def test_words_do_not_depend_on_blocks(block_bytes):
    found, hashes = [], {}
    for block in text_blocks(pa.array(ODD_TEXTS), block_bytes=block_bytes):
        start, end = block.words
        words = [block.data[s:e].tobytes().decode() for s, e in zip(start, end, strict=True)]
        found += [words[i:j] for i, j in zip(block.word_bounds, block.word_bounds[1:], strict=False)]
        hashes.update(zip(words, block.word_hashes.tolist(), strict=True))
    assert found == [WORD.findall(t or "") for t in ODD_TEXTS]
    assert len(set(hashes.values())) == len(hashes)


def test_counts_match_plain_python(spark):
    texts = [*ODD_TEXTS, "a b c d e\na b c d e\n\n#$\n#$", prose(50, 3) + prose(50, 3)]
    rows = {r["doc_id"]: r for r in text_stats(documents(spark, texts)).collect()}
    for k, text in enumerate(texts):
        row = rows[k]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"],
                row["n_repeat_words"]) == expected(text)


def test_empty_table(spark):
    assert text_stats(documents(spark, [])).count() == 0
