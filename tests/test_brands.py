"""Brand alternation: escaping, longest-first deletion, leftmost matching."""

import random
import re

from pyspark.sql import functions as F

from pricelake.functions.brands import (brand_pattern, brand_pattern_frame, matched_brand,
                                        nested_pattern)
from pricelake.functions.cleaning import remove_pattern

BRANDS = ["Halden\\E (Trade)", "Halden", "Halden Finest", "Q.E.D. Foods", "Fold+Co",
          "K(9) Treats", "Marlow & Finch", "Marlow & Finch ", "A", "AB", "ABC", "", None]


def _brand_frame(spark, brands):
    return spark.createDataFrame([("x", b, "facet", None) for b in brands],
                                 "retailer string, brand string, source string, added_on date")


def _brute_delete(text, brands):
    """Scan left to right; at each place delete the longest brand starting there."""
    out, i = [], 0
    ordered = sorted(brands, key=len, reverse=True)
    while i < len(text):
        hit = next((b for b in ordered if text.startswith(b, i)), None)
        if hit:
            i += len(hit)
        else:
            out.append(text[i])
            i += 1
    return "".join(out)


def test_pattern_counts_distinct_non_empty(spark):
    row = brand_pattern_frame(_brand_frame(spark, BRANDS)).first()
    assert row["brands"] == 11
    lengths = [len(re.sub(r"\\(.)", r"\1", alt)) for alt in row["pattern"].split("|")]
    assert lengths == sorted(lengths, reverse=True)


def test_deletion_matches_brute_force(spark):
    brands = [b for b in BRANDS if b]
    pattern = brand_pattern(_brand_frame(spark, BRANDS))
    rng = random.Random(3)
    pieces = brands + [" ", "x", "Fin", "est", "(", ")", "\\E", "Q", "."]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 8))) for _ in range(300)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(remove_pattern(F.col("t"), pattern)).collect()]
    assert got == [_brute_delete(t, set(brands)) for t in texts]


def test_matched_brand_is_leftmost_then_longest(spark):
    pattern = brand_pattern(_brand_frame(spark, BRANDS))
    df = spark.createDataFrame([("Tea by Halden Finest",), ("ABCD",), ("none here",), (None,)],
                               "t string")
    got = [r[0] for r in df.select(matched_brand(F.col("t"), pattern)).collect()]
    assert got == ["Halden Finest", "ABC", None, None]


def test_no_brands_deletes_nothing(spark):
    pattern = brand_pattern(_brand_frame(spark, [None, ""]))
    assert pattern == ""
    df = spark.createDataFrame([("Acme Tea",)], "t string")
    assert df.select(remove_pattern(F.col("t"), pattern)).first()[0] == "Acme Tea"


def test_python_and_java_escape_agree_on_metacharacters(spark):
    pattern = brand_pattern(_brand_frame(spark, ["Q.E.D. Foods"]))
    assert re.fullmatch(pattern, "Q.E.D. Foods")
    assert not re.fullmatch(pattern, "QxExDx Foods")


def test_prefix_tree_equals_the_flat_alternation(spark):
    pick = random.Random(4)
    brands = {"".join(pick.choice("ab.-[]é 😀") for _ in range(pick.randrange(1, 7))) for _ in range(1500)}
    names = ["".join(pick.choice("ab.-[]é 😀x") for _ in range(25)) for _ in range(300)]
    rows = spark.createDataFrame([(n,) for n in names], "name string")
    flat = brand_pattern_frame(_brand_frame(spark, sorted(brands))).first()["pattern"]
    nested = nested_pattern(brands)
    got = rows.select("name", remove_pattern(F.col("name"), nested).alias("left"), matched_brand(F.col("name"), nested),
                      remove_pattern(F.col("name"), flat), matched_brand(F.col("name"), flat)).collect()
    assert all(r[1:3] == r[3:5] for r in got)
    assert got[0]["left"] == _brute_delete(names[0], brands)
