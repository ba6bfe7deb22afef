"""Near duplicates and benchmark leaks against brute force."""

import re

from pricelake.llm.decontamination import contaminated, tiles
from pricelake.llm.near_duplicates import near_duplicates
from tests.llm.corpus_rows import ODD_TEXTS, documents, prose


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def brute_force(texts):
    sets = [shingle_set(t) for t in texts]
    label = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for a, x in enumerate(sets):
            for b in range(a):
                y = sets[b]
                if x and y and label[a] != label[b] and 100 * len(x & y) >= 80 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return {k: (len(sets[k]), label[k]) for k in range(len(texts))}


def edited(text, every, shift):
    words = text.split()
    return " ".join(f"new{k}{shift}" if k % every == shift else w for k, w in enumerate(words))


def test_near_duplicates_equal_brute_force(spark):
    shared = prose(60, 99)
    texts = [*ODD_TEXTS, "ONE", "a B c d"]
    for k in range(12):
        base = prose(120 + 10 * k, k)
        texts += [base, base.upper(), edited(base, 60, 1), edited(base, 40, 2), edited(base, 25, 3),
                  shared + prose(15 + k, 100 + k)]
    rows = near_duplicates(documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == brute_force(texts)


def test_families_of_much_changed_copies_equal_brute_force(spark):
    base = prose(150, 5)
    texts = [base] + [edited(base, every, shift) for every in (31, 37, 43, 61, 97)
                      for shift in range(0, every, 5)]
    texts += [" ".join(t.split()[:140 - k]) for k, t in enumerate(texts)]
    rows = near_duplicates(documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == brute_force(texts)


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
    rows = near_duplicates(documents(spark, [None, ""])).collect()
    assert [(r["n_shingles"], r["component_id"]) for r in sorted(rows)] == [(0, 0), (0, 1)]


def test_tiles_take_the_longest_first_and_never_overlap():
    import numpy as np
    # The benchmark text's second half stands before its first half.
    found = tiles(np.array([(k, k + 20) for k in range(12)] + [(k + 30, k) for k in range(10)]
                           + [(k + 60, k) for k in range(3)]))
    assert found == [(0, 20, 16), (30, 0, 14)]


def test_leaks_are_found_even_when_reordered(spark):
    item = prose(40, 7).split()
    reordered = " ".join([*item[20:], "filler", "words", *item[:20]])
    texts = [prose(300, 1) + " ".join(item).upper() + " " + prose(50, 2), reordered, prose(300, 3),
             prose(30, 4) + " ".join(item[:12]), *ODD_TEXTS]
    items = spark.createDataFrame([(5, " ".join(item), "x"), (6, None, "x"), (7, "too short", "x")],
                                  "item_id long, text string, doc_id string")
    rows = contaminated(documents(spark, texts), items).collect()
    assert {(r["doc_id"], r["item_id"]): r["covered_words"] for r in rows} == {(0, 5): 40, (1, 5): 40}
    assert contaminated(documents(spark, texts), items.limit(0)).count() == 0
