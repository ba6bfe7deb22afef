"""Token counts, filter orders and source vocabularies against plain Python."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelake.llm import filter_audit, source_divergence, token_counts
from pricelake.llm.text_tries import TextTrie, renewed
from pricelake.llm.tokens import tokenizer_path
from pricelake.llm.transducer import Transducer
from tests.llm.corpus_rows import ODD_TEXTS, documents, prose

# Invented texts that hold a tokenizer's control strings.
CONTROL = ["a<|endoftext|>b <|startoftext|>", "<|endoftext|>", "it's WE'LL 12,5% éé ŒUVRE ΟΔΟΣ x y"]


@pytest.mark.parametrize("frequent", [0, 20, 1 << 19])
def test_token_counts_equal_whole_texts(spark, frequent):
    texts = [*ODD_TEXTS, *CONTROL, *(prose(80, k) for k in range(20))]
    tokenizer = Tokenizer.from_file(tokenizer_path())
    docs = documents(spark, texts)
    got = token_counts.token_counts(docs.unionByName(docs.where("doc_id < 9")), tokenizer_path(),
                                    frequent_words=frequent).collect()
    want = Counter()
    for k, text in enumerate(texts):
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        want[(k, len((text or "").encode()), n, n > 2048)] += 1 + (k < 9)
    assert Counter(map(tuple, got)) == want


def test_token_counts_of_no_documents(spark):
    assert token_counts.token_counts(documents(spark, []), tokenizer_path()).count() == 0


def failures(texts):
    """Filters that each (doc_id, text) fails, read off their definitions."""
    smallest = {}
    for k, text in texts:
        smallest[text or ""] = min(k, smallest.get(text or "", k))
    for k, text in texts:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield {name for name, failed in {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": smallest[text] < k}.items() if failed}


def test_filter_orders_match_plain_python(spark):
    pick = random.Random(5)
    pool = [*ODD_TEXTS, prose(60, 1), prose(60, 1) + "x", prose(90, 2).upper(), prose(70, 3) + "#",
            prose(60, 1)[:300], "word " * 80, *(prose(55, k) for k in range(4, 9))]
    texts = [pick.choice(pool) for _ in range(150)]
    sources = [pick.choice(["a", "b", None]) for _ in texts]
    labels = [(k, pick.choice([0, 1, None]), pick.choice([0, 1])) for k in range(0, 150, 2)]
    docs = spark.createDataFrame([(k, t, s, "x") for k, (t, s) in enumerate(zip(texts, sources, strict=True))],
                                 "doc_id long, text string, source string, mask string").repartition(5)
    table = spark.createDataFrame(labels + labels[:3], "doc_id long, quality int, toxic int")
    want, fails = {}, list(failures(list(enumerate(texts))))
    marks = {k: (q, t) for k, q, t in labels}
    for part in ("a", "b", ""):
        rows = [(fails[k], *marks.get(k, (0, 0))) for k, s in enumerate(sources) if (s or "") == part]
        total = Counter()
        for order in permutations("ABCDE"):
            for step, name in enumerate(order):
                before = set(order[:step])
                here = [r for r in rows if name in r[0] and not r[0] & before]
                total[name] += len(here)
                want[(part, "".join(order), step + 1)] = [
                    sum(not r[0] & (before | {name}) for r in rows), len(here),
                    sum(name in r[0] and bool(r[0] & before) for r in rows), sum(r[0] == {name} for r in rows),
                    sum(r[1] == 1 for r in here), sum(r[2] == 1 for r in here), name]
        for key, row in want.items():
            if key[0] == part:
                row[-1] = total[row[-1]]
    for sizes in ({}, {"range_bytes": 20_000, "trie_bytes": 5_000}):
        got = filter_audit.filter_interactions(docs, table, **sizes).collect()
        assert len(got) == len(want) == 3 * 120 * 5
        assert {tuple(r[:3]): list(r[3:]) for r in got} == want


def test_filters_without_rows_or_ids(spark):
    schema = "doc_id long, text string, source string"
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_interactions(spark.createDataFrame([], schema), labels).count() == 0
    masks = filter_audit.failure_masks(spark.createDataFrame(
        [(None, "a", "s"), (None, "a", "s"), (3, "a", "s"), (3, "a", "s"), (4, "a", "s")], schema)).collect()
    assert sorted((r["doc_id"] or 0, r["mask"] >= 16) for r in masks) == [
        (0, False), (0, False), (3, False), (3, False), (4, True)]


def test_range_bounds_follow_long_common_beginnings(spark):
    texts = ["the same long beginning " * 10 + prose(100, k) for k in range(400)]
    bounds = filter_audit.range_bounds(documents(spark, texts), range_bytes=20_000)
    assert len(bounds) > 10 and bounds == sorted(set(bounds))


def test_trie_keeps_the_smallest_id_of_each_text():
    pick = random.Random(1)
    texts = ["".join(pick.choice("ab") for _ in range(pick.randrange(7))).encode() for _ in range(400)]
    trie, smallest = TextTrie(), {}
    for k, text in enumerate(reversed(texts)):
        smallest[text] = min(-k, smallest.get(text, 0))
        assert trie.insert(text, -k).smallest == smallest[text]
    times = Counter(texts)
    assert {t: (k, n) for t, k, n in trie.repeated()} == {
        t: (smallest[t], n) for t, n in times.items() if n > 1}
    assert renewed(trie, 1).insert(b"b", 9).smallest <= 9


def test_transducer_numbers_sorted_terms():
    pick = random.Random(2)
    terms = sorted({"".join(pick.choice("abcé漢") for _ in range(pick.randrange(1, 9))).encode()
                    for _ in range(3000)})
    transducer = Transducer(terms)  # checks every ordinal itself
    assert len(transducer.final) < sum(map(len, terms)) / 4
    assert transducer.after(b"zz")[0] == -1
    assert len(Transducer([]).target) == 0
    # Words with all endings in common need one state per letter.
    assert len(Transducer(sorted(a + b + b"ing" for a in (b"x", b"y") for b in (b"k", b"l"))).final) == 6


def divergence(rows):
    """The report from its definition: rows of (text, lang, source)."""
    found = [(lang or "", source or "", re.findall(
        "[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
        for text, lang, source in rows]
    out = []
    for lang in {f[0] for f in found}:
        docs = Counter(t for f in found if f[0] == lang for t in set(f[2]))
        kept = {t for t, n in docs.items() if n >= 10}
        counts = defaultdict(Counter)
        for f in found:
            if f[0] == lang:
                counts[f[1]].update(t for t in f[2] if t in kept)
        counts[None] = sum(counts.values(), Counter())

        def share(source, term, counts=counts, kept=kept):
            return 1 + 10**9 * (counts[source][term] + 2) // (sum(counts[source].values()) + 2 * len(kept))

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        sources = {f[1] for f in found if f[0] == lang}
        for a in sources:
            pairs = [(-sum(apart(share(a, t), share(b, t)) for t in kept), b) for b in sources if b != a]
            terms = [(-apart(share(a, t), share(None, t)), t) for t in kept
                     if counts[a][t] and share(a, t) > share(None, t)]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                out += [(lang, a, part, item, -v, k) for k, (v, item) in enumerate(items, 1)]
    return sorted(out)


@pytest.mark.parametrize("transducer_terms", [0, 7, 1 << 18])
def test_divergence_matches_its_definition(spark, transducer_terms):
    pick = random.Random(3)
    vocabulary = [prose(1, k).strip() for k in range(60)] + ["É漢", "éa", "B", "b"]
    rows = []
    for k in range(240):
        lang, source = pick.choice(["en", "de", None]), pick.choice(["s1", "s2", "s10", None])
        first = 10 * (source == "s2")
        text = None if k % 40 == 0 else " ".join(pick.choice(vocabulary[first:]) for _ in range(25)) + ". x-1"
        rows.append((text, lang, source))
    rows += [("only here", "fr", "s1"), (None, "fr", "s2"), ("long" * 30, "it", "s1")] + [("long" * 30, "it", "s2")] * 12
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, n int")
    got = source_divergence.source_divergence(docs, transducer_terms=transducer_terms).collect()
    assert sorted(map(tuple, got)) == divergence(rows)
    assert source_divergence.source_divergence(docs.where(F.lit(False))).count() == 0
