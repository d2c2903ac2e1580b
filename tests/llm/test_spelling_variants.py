"""Spelling variants against a comparison of all pairs of words."""

import random

import numpy as np
import pytest

from quarry.llm.spelling_variants import count_words, near_pairs, spelling_variants


def one_edit(a: str, b: str) -> bool:
    """Whether ``a`` becomes ``b`` by one inserted, deleted or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def expected(words: dict[str, int], ratio: int) -> list[tuple]:
    form, rows = {}, []
    for word, n in words.items():
        near = [w for w in words if one_edit(word, w)]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        form[word] = best if best and words[best] >= ratio * n else None
        rows.append((word, n, len(near)))
    out = []
    for word, n, near in rows:
        root = word
        while form[root]:
            root = form[root]
        out.append((word, form[word], root, n, near, words.get(form[word])))
    return sorted(out)


def random_words(seed: int, count: int) -> dict[str, int]:
    rng = random.Random(seed)
    return {"".join(rng.choices("abß", k=rng.randint(1, 6))): 3 ** rng.randint(0, 7) for _ in range(count)}


@pytest.mark.parametrize("seed", range(3))
def test_near_pairs_equal_all_pairs(seed):
    words = sorted(random_words(seed, 150))
    group = np.sort(np.random.default_rng(seed).integers(0, 3, len(words)))
    asking, found = near_pairs(group, words, np.ones(len(words), dtype=bool))
    want = {(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if group[i] == group[j] and one_edit(a, b)}
    assert len(asking) == len(want) and set(zip(asking.tolist(), found.tolist())) == want


@pytest.mark.parametrize("largest_group", [10_000, 3])
def test_variants_equal_brute_force(spark, largest_group):
    """Also when nearly every half counts as crowded; one word is very long."""
    words = random_words(9, 300) | {"b" * 5000: 1, "b" * 4999 + "a": 30, "b" * 4999: 900}
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    got = spelling_variants(table, ratio=3, largest_group=largest_group)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, got.collect())) == expected(words, 3)


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Straße-STRAßE straßen, École école\n" * 2, 7), (1, None, 7), (None, "", 7), (2, "abcdefg", 7)],
                                 "word long, text string, n int")
    got = dict(map(tuple, count_words(docs, min_letters=5).collect()))
    assert got == {"straße": 4, "straßen": 2, "École": 2, "école": 2}
    assert spelling_variants(count_words(docs.limit(0))).count() == 0
