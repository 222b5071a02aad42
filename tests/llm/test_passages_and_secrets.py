"""Repeated passages and secrets against plain searches.  All texts and credentials are made up for the tests."""

import random
import re
import time
from collections import Counter

from logpulse.llm import secrets, shared_passages

DOCS = "doc_id long, text string"


def invented(draw, n):
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(3, 8))) for _ in range(n))


def test_text_marked_for_cutting_stands_in_its_first_document(spark):
    draw = random.Random(9)
    texts = {}
    for pair in range(60):      # copies that differ in the case of one letter
        text = invented(draw, 60)
        at = draw.choice([i for i, c in enumerate(text) if c != " "])
        texts[2 * pair], texts[2 * pair + 1] = text, text[:at] + text[at].upper() + text[at + 1:]
    found = shared_passages.repeated_passages(spark.createDataFrame(list(texts.items()), DOCS)).where("not kept").collect()
    assert len(found) > 60
    for row in found:
        assert texts[row["doc_id"]].encode()[row["start"]:row["stop"]] in texts[row["first_doc_id"]].encode()


def plain_spans(text):
    out = []
    for rank, (kind, pattern, group, least) in enumerate(secrets.PATTERNS):
        out += [(m.start(), rank, kind, m.end()) for m in re.finditer(pattern, text) if len(m.group(group)) >= least]
    return sorted(out)


def test_pattern_matches_equal_a_plain_search(spark):
    draw = random.Random(4)
    pieces = ["password=", "Token : ", "api-key=", "api_key='", "secret\"=", "x1", "AKIA" + "Z9" * 9, "AKIAX", "0123456789abcdef" * 2, "語é🙂", " ", "\n", "=", "abc.def/9",
              "k7Qz9xW2mP4vT8rB1nL6"]
    texts = [(i, "".join(draw.choices(pieces, k=draw.randint(0, 30)))) for i in range(300)] + [(300, None), (301, "")]
    found = secrets.find_secrets(spark.createDataFrame(texts + texts[:3], DOCS)).collect()
    assert len(found) == len(texts) + 3
    wanted = {i: plain_spans(text or "") for i, text in texts}
    for row in found:
        spans = [tuple(x) for x in row["spans"]]
        base = [x for x in spans if x[2] != "random"]
        assert base == wanted[row["doc_id"]]
        assert all(x[3] <= y[0] or x[0] >= y[3] for x in spans if x[2] == "random" for y in base)


def test_endless_runs_and_many_matches_take_seconds(spark):
    texts = [(1, "abcdefghij" * 200_000), (2, "-" * 500_000), (3, "token=abcdef12 " * 30_000), (4, "Zq3" * 20 + " " + "hello-world-again-and-again1 " * 10_000)]
    begun = time.time()
    found = {row["doc_id"]: row["spans"] for row in secrets.find_secrets(spark.createDataFrame(texts, DOCS)).collect()}
    assert time.time() - begun < 120
    assert [len(found[i]) for i in (1, 2, 3)] == [0, 0, 30_000]
    assert (found[3][-1]["start"], found[3][-1]["end"]) == (15 * 29_999, 15 * 29_999 + 14)


def test_character_pairs_are_counted_without_a_function_call_for_each(spark):
    values = ["hello-world_1", "hello-world_1", "Zq3+/=" * 100, "ab", "a", "", None]
    found = secrets._counted_pairs(spark.createDataFrame([(x,) for x in values], "value string"))
    wanted = Counter()
    for value in filter(None, values):
        for piece in re.findall(secrets.PIECE, value):
            wanted.update((ord(a) - 32) * 96 + ord(b) - 32 for a, b in zip(piece, piece[1:]))
    assert {row["pair"]: row["count"] for row in found.collect()} == wanted
    assert "lambda" not in found._jdf.queryExecution().executedPlan().toString()
