"""Small invented corpora for the tests, with odd rows."""

import random

WORDS = [a + b for a in ("ba", "co", "di", "fu", "ge", "ha", "ki", "lo") for b in
         ("n", "r", "st", "ll", "m", "x", "p", "q")]
SCHEMA = "doc_id long, text string, lang string, score string, part int, node string"


def prose(n, seed):
    """``n`` invented words in sentences and lines."""
    pick = random.Random(seed)
    words = [pick.choice(WORDS) + pick.choice(WORDS) for _ in range(n)]
    return "".join(w + (".\n" if k % 17 == 16 else " ") for k, w in enumerate(words))


def documents(spark, texts):
    """Documents with ids from 0 and columns whose names operators also use."""
    rows = [(k, text, None, "x", 1, None) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD_TEXTS = [None, "", " \n\t ", "one", "É ñ 漢字 😀", "a b c d", prose(40_000, 1), prose(30, 2),
             prose(30, 2), "same " * 300, "\\### x: </turn>\n", "tab\tand\x0bmore\x1cless\x85end"]
