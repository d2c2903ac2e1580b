"""Ranked search against a plain computation of every score."""

import math
import random
import re
from collections import Counter

import pytest

from quarry.llm.ranked_search import build_index, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]


def expected(docs, items, best):
    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    N, L = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item_id, text in items:
        scored = []
        for doc_id, counts in held:
            m = 25 + 75 * sum(counts.values()) * N // L
            score = sum(math.floor(1000 * math.log((2 * N + 2) / (2 * df[t] + 1))) * (10 ** 9 * counts[t] // (1000 * counts[t] + 8 * m))
                        for t in terms(text) if counts[t])
            if score:
                scored.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


@pytest.mark.parametrize("block, pack", [(1024, 20_000), (3, 20)])
def test_search_equals_all_scores(spark, block, pack):
    """Made-up texts with ties, copies, very different lengths and terms that almost every document holds."""
    rng = random.Random(4)
    words = ["the", "The", "of", "É", "é2", "x_y", "naïve", "日本", "a\x00b", "rare1", "rare2", "\x85"] + [f"w{i}" for i in range(30)]
    weights = [30, 5, 20] + [2] * (len(words) - 3)
    docs = [(i, rng.choice(" \n-").join(rng.choices(words, weights, k=rng.choice([1, 5, 5, 9, 60])))) for i in range(250)]
    docs += [(1000 + i, docs[7][1]) for i in range(30)] + [(2000, None), (2001, ""), (2002, " -\n"), (2003, "the " * 40_000 + "rare1")]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 12)))) for i in range(25)] + [(50, None), (51, "unheard"), (52, "the of")]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, terms string")
    asked = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, score int")
    got = search(build_index(frame, block_documents=block), asked, best=7, pack_terms=pack)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == expected(docs, items, 7)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(build_index(docs.limit(0)), items).count() == 0
    assert search(build_index(docs), items.limit(0)).count() == 0
