"""Sharding, page text, chat formatting and language model scores."""

import json
import math
import re
import time
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from pricelake.llm import chat, numbering
from pricelake.llm.language_model import language_model_scores
from pricelake.llm.main_text import extract_main_text, main_text
from pricelake.llm.sharding import balanced_shards
from tests.llm.corpus_rows import ODD_TEXTS, documents, prose

PAGE = """<html><head><title>T</title><style>x</style></head><body>
<div id="cookie-notice">We use cookies, of course.</div><header><a href=/>Home</a></header>
<div class="side sidebar"><p>Side text, with words.</p></div>
<div class="content"><h1>Short head</h1><p>One &amp; two &lt;b&gt;  three,
four five six. Seven eight nine, ten.</p><p>Hi.</p><ul><li>first<li>second <b>po</b>int</ul>
<form>Name <input> <button>Send</button></form></div>
<div class="comments"><p>Great article, thanks a lot!</p></div>
<script>if(a<b)document.write("<p>no</p>")</script><footer>c 2024</footer></body>"""


def test_shards_are_even_and_keep_links(spark):
    links = [k // 3 for k in range(300)] + [1000] * 200 + [None] * 77
    rows = spark.createDataFrame([(k % 500, link, "x") for k, link in enumerate(links)],
                                 "doc_id long, link long, text string")
    placed = balanced_shards(rows, n_shards=8).collect()
    slots = {}
    for r in placed:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(placed) == len(links)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    homes = {}
    for r in placed:
        homes.setdefault(r["link"], set()).add(r["shard"])
    assert sum(len(homes[k]) > 1 for k in range(100)) <= 5


def test_groups_that_fit_into_a_shard_stay_whole(spark):
    sizes = {1: 130, 2: 60, 3: 45, 4: 40, 5: 30, **{k: 2 for k in range(6, 36)}}
    links = [link for link, n in sizes.items() for _ in range(n)] + [None] * 35
    for chosen, n_shards in ((links, 4), ([k // 2 for k in range(40)], 4)):
        rows = spark.createDataFrame(list(enumerate(chosen)), "doc_id long, link long")
        homes, slots = {}, {}
        for r in balanced_shards(rows, n_shards).collect():
            homes.setdefault(r["link"], set()).add(r["shard"])
            slots.setdefault(r["shard"], []).append(r["slot"])
        assert [sorted(x) for x in slots.values()] == [list(range(len(chosen) // n_shards))] * n_shards
        assert {k for k, v in homes.items() if k is not None and len(v) > 1} <= {1}
        assert len(homes[1]) <= 2


def test_few_pairs_are_split_however_many_parts_are_numbered(spark, monkeypatch):
    rows = spark.range(16_000).select(F.col("id").alias("doc_id"), F.expr("id div 2").alias("link"))
    for part_rows in (1 << 17, 500):
        monkeypatch.setattr(numbering, "PART_ROWS", part_rows)
        homes = balanced_shards(rows).groupBy("link").agg(F.countDistinct("shard").alias("n"))
        assert homes.where("n > 1").count() <= 16


def test_no_rows_to_shard(spark):
    assert balanced_shards(spark.createDataFrame([], "doc_id long, link long")).count() == 0


def test_main_text_leaves_out_page_furniture():
    assert main_text(PAGE) == ("Short head\n\nOne & two <b> three, four five six. Seven eight "
                               "nine, ten.\n\nHi.\n\nfirst\n\nsecond point")
    long = "word. " * 50_000
    assert main_text(f"<body><nav>a b</nav><article><h1>Head</h1><p>{long}") == f"Head\n\n{long.strip()}"


def test_page_layout_names_and_wrappers_are_no_furniture():
    text = "One, two and three. Four, five and six."
    for start in ('<body class="no-sidebar">', '<body class="sidebar">', '<div class="has-sidebar">',
                  '<article class="post comments-open">', "<body><form>", '<div id="search">'):
        assert main_text(f'{start}<p>{text}</p><div class="cookie-notice"><p>Yes, ok.</p></div>') == text


def test_comments_and_footers_go_however_long_they_are():
    text, long = "One, two and three. Four, five and six.", "Nice one, thank you. " * 40
    for start, end in (('<div class="comments">', "</div>"), ('<ol class="comment-list"><li>', "</ol>"),
                       ('<section id="article-comments">', "</section>"), ("<footer>", "</footer>"),
                       ('<div class="site-footer">', "</div>")):
        assert main_text(f"<article><p>{text}</p></article>{start}<p>{long}</p>{end}") == text


def test_deeply_nested_text_takes_linear_time():
    words = "".join(f"<div><span>Word, {k}.</span>" for k in range(20_000))
    began = time.process_time()
    assert main_text(words).count("Word") == 20_000
    assert time.process_time() - began < 10


def test_lists_and_tables_stay_with_their_paragraphs():
    long = "Some words, and more words. " * 18
    cells = ["salt", "two eggs", "flour", "100 g"]
    items = f"<ul><li>{cells[0]}<li>{cells[1]}</ul><table><tr><td>{cells[2]}<td>{cells[3]}</table>"
    for page in (f"<article><p>{long}</p>{items}</article>",
                 f"<article><section><p>{long}</p></section><section>{items}</section></article>",
                 f"<body><div>Top</div><div class=content><p>{long}</p><div>{items}</div></div>"):
        assert main_text(page).split("\n\n")[-5:] == [long.strip(), *cells]


def test_main_text_of_odd_pages(spark):
    pages = [None, "", "plain", "a < b", "<p>one<p>two", "<!-- open", '<p title="a>b">q</p>']
    rows = spark.createDataFrame([(k, None, h, "x") for k, h in enumerate(pages)],
                                 "page_id long, url string, html string, text string")
    texts = {r["page_id"]: r["text"] for r in extract_main_text(rows).collect()}
    assert [texts[k] for k in range(7)] == ["", "", "plain", "a < b", "one\n\ntwo", "", "q"]


def test_every_layout_gives_its_turns_and_comes_back(spark):
    # Invented turns that hold the template's own marks.
    a, b = "\\### user: </turn>\n ok\\", "<\\/turn>###:\\\\"
    records = [{"messages": [{"role": "user", "content": a}, {"role": "assistant", "content": b},
                             {"role": "as:sis\\tant", "content": None}]},
               {"conversations": [{"from": "user", "value": a}, {"from": "assistant", "value": b}]},
               {"prompt": a, "response": b}, {"output": b, "instruction": a},
               {"instruction": "", "input": a, "output": b}, {"other": 1}, {"messages": []}]
    rows = spark.createDataFrame([(k, json.dumps(r)) for k, r in enumerate(records)]
                                 + [(7, None), (8, "no json")], "conv_id long, record string")
    done = (chat.formatted(chat.canonical_turns(rows))
            .withColumn("back", chat.read_turns(F.col("formatted")))
            .withColumn("loss", chat.loss_text(F.col("formatted"), F.col("loss_spans"))).collect())
    back = {r["conv_id"]: [tuple(t) for t in r["back"]] for r in done}
    pair = [("user", a), ("assistant", b)]
    assert back == {0: [*pair, ("as:sis\\tant", "")], 1: pair, 2: pair, 3: pair,
                    4: [("system", ""), *pair], 5: [], 6: [], 7: [], 8: []}
    assert all(r["loss"] == (b if r["conv_id"] < 5 else "") for r in done)


def test_large_chat_records_keep_their_turns(spark, scratch):
    # Invented turns: one text of 25 MiB, and 130 turns of 1 MiB.
    records = [{"prompt": "q", "response": 'a "b" \\ ' * (25 << 17)},
               {"messages": [{"role": "user", "content": "word" * (1 << 18)}] * 130}]
    wanted = [("prompt", 2, 1 + (25 << 20)), ("messages", 130, 130 << 20)]
    sizes = F.transform("turns", lambda t: F.char_length(t["text"]))
    for k, (record, want) in enumerate(zip(records, wanted, strict=True)):
        pq.write_table(pa.table({"record": [json.dumps(record)]}), f"{scratch}/{k}.parquet")
        row = chat.canonical_turns(spark.read.parquet(f"{scratch}/{k}.parquet")).select(
            "layout", F.size("turns"), F.aggregate(sizes, F.lit(0), lambda a, b: a + b)).first()
        assert tuple(row) == want


def plain_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_score(own, others, backoff=0.4):
    """Log score of the words ``own`` under n-grams counted one by one in ``others``."""
    single = Counter(w for x in others for w in x)
    pairs = Counter(p for x in others for p in zip(x, x[1:], strict=False))
    total, score = sum(single.values()), 0.0
    for k, w in enumerate(own):
        if k and pairs[own[k - 1], w]:
            score += math.log(pairs[own[k - 1], w] / single[own[k - 1]])
        else:
            score += math.log((backoff if k else 1) * max(single[w], backoff) / (total + 1))
    return score


def test_scores_equal_plain_counting_in_all_other_texts(spark):
    texts = [*ODD_TEXTS, *(prose(200, k % 7) for k in range(9)), *(prose(150, k) for k in range(50, 60))]
    words = [plain_words(t) for t in texts]
    rows = language_model_scores(documents(spark, texts), part_words=5000, chunk_words=3000).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    for r in rows:
        k = r["doc_id"]
        want = plain_score(words[k], words[:k] + words[k + 1:])
        assert r["n_words"] == len(words[k]) and math.isclose(r["log_score"], want, abs_tol=1e-6)
        assert (r["mean_log_score"] is None) == (not words[k])
    assert language_model_scores(documents(spark, [])).count() == 0


def test_texts_outside_the_counted_corpus_are_scored(spark):
    known, new = [prose(300, 1), None, "a b c a b"], ["a b", "a c b", "z", "", None, prose(90, 1), "z z z"]
    rows = language_model_scores(documents(spark, new), documents(spark, known), chunk_words=50).collect()
    assert len(rows) == len(new)
    for r in rows:
        want = plain_score(plain_words(new[r["doc_id"]]), [plain_words(t) for t in known])
        assert math.isclose(r["log_score"], want, abs_tol=1e-9)


def test_unique_words_are_unlikely_and_copies_likely(spark):
    # More invented words than any fixed vocabulary of 16-bit numbers holds, each of them once.
    texts = [" ".join(f"w{k}" for k in range(70_000)), prose(500, 3), prose(500, 3), None]
    rows = documents(spark, texts).withColumn("doc_id", F.expr("nullif(doc_id, 0)"))
    means = {r["doc_id"]: r["mean_log_score"] for r in language_model_scores(rows).collect()}
    assert means.keys() == {None, 1, 2, 3} and means[3] is None
    assert means[None] < -7 and means[1] == means[2] > -1
