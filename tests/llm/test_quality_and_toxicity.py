"""Learnt filters on small invented corpora."""

import numpy as np
import pyarrow as pa

from pricelake.llm import boosted_trees, quality, toxicity
from pricelake.llm.words import text_blocks
from tests.llm.corpus_rows import ODD_TEXTS, documents, prose


def test_trees_learn_and_respect_directions():
    rows = np.random.default_rng(0).random((4000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.7)).astype(float)
    free = boosted_trees.fit(rows, labels, [0, 0, 0])
    assert ((free.probability(rows) > 0.5) == labels).mean() > 0.97
    bound = boosted_trees.fit(rows, labels, [-1, 1, 0])
    for feature, sign in ((0, -1), (1, 1)):
        moved = np.repeat(rows[:50], 20, axis=0)
        moved[:, feature] = np.tile(np.linspace(0, 1, 20), 50)
        steps = np.diff(bound.probability(moved).reshape(50, 20), axis=1)
        assert (sign * steps >= -1e-12).all()


def test_quality_keeps_prose_and_rejects_junk(spark):
    texts = [prose(80, k) if k % 2 else prose(80, k).replace(" ", "### ") for k in range(120)]
    docs = documents(spark, texts + ODD_TEXTS)
    labels = spark.createDataFrame([(k, k % 2) for k in range(60)] + [(61, None), (None, 1)],
                                   "doc_id long, quality int")
    rows = {r["doc_id"]: r for r in quality.quality_rules(docs, labels).collect()}
    assert len(rows) == len(texts) + len(ODD_TEXTS)
    assert all(rows[k]["kept"] == bool(k % 2) for k in range(120))
    assert rows[120]["base_failed"] and not rows[120]["kept"]


def test_quality_without_labels_uses_fixed_rules(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    rows = quality.quality_rules(documents(spark, [prose(50, 1), "too short"]), labels).collect()
    assert {r["doc_id"]: r["kept"] for r in rows} == {0: True, 1: False}


def labelled(spark, name_share):
    """Invented texts; insulted ones more often name one of two groups."""
    rows = []
    for k in range(400):
        toxic = k % 2
        named = k % 20 < name_share * 20 if toxic else k % 20 < 2
        words = prose(40, k).split()
        words[5:5] = ["muslims" if named else "christians"]
        words[20:20] = ["zzidiot"] * toxic * (k % 10 != 1)
        rows.append((" ".join(words), toxic))
    return spark.createDataFrame(rows, "text string, toxic int")


def scores(model, texts):
    return np.concatenate([model.score(b) for b in text_blocks(pa.array(texts), lower=True)])


def test_toxicity_learns_insults_and_ignores_group_names(spark):
    data = labelled(spark, 0.9)
    plain = "the {} met at the river"
    gaps = []
    for fairness in (0.0, 10.0):
        model = toxicity.fit_toxicity(data, n_features=64, fairness=fairness)
        a, b, insult = scores(model, [plain.format("muslims"), plain.format("christians"),
                                      "you zzidiot"])
        assert insult > max(a, b)
        gaps.append(abs(a - b))
    assert gaps[1] < gaps[0] / 3


def test_toxicity_on_odd_rows_and_without_labels(spark):
    none = spark.createDataFrame([("x", None)], "text string, toxic int")
    model = toxicity.fit_toxicity(none)
    rows = toxicity.toxicity_scores(documents(spark, ODD_TEXTS), model).collect()
    assert len(rows) == len(ODD_TEXTS) and all(0 <= r["score"] <= 1 for r in rows)
    assert toxicity.without_toxic(documents(spark, ODD_TEXTS), model).count() == len(ODD_TEXTS)


def test_swapped_names_every_other_group():
    groups = (("cats", "dogs", "birds"),)
    assert toxicity.swapped("Cats sleep.", groups) == ["dogs sleep.", "birds sleep."]
    assert toxicity.swapped("scatsy", groups) == []
