"""Spelling variants against a plain search over all pairs of words."""

import re
from collections import Counter

import numpy as np
import pytest

from blotter.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def plain_variants(texts: list[str | None], least_length: int) -> set[tuple]:
    n = Counter()
    for text in texts:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        n.update(w for w in re.findall("[A-Za-zÀ-ÿ]+", lowered) if len(w) >= least_length)
    n = {word: count for word, count in n.items() if count >= 2}
    near = {a: [b for b in n if one_edit(a, b)] for a in n}
    best = {a: min(b, key=lambda w: (-n[w], w)) for a, b in near.items() if b}
    form = {a: b for a, b in best.items() if n[b] >= 10 * n[a]}
    rows = set()
    for word in n:
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n[word], len(near[word]), n.get(form.get(word))))
    return rows


@pytest.fixture(scope="module")
def texts():
    """Texts of made-up words from few letters, so that many are near, with misspellings in chains."""
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abÀé"), rng.integers(4, 9))) for _ in range(400)]
    texts = [" ".join(rng.choice(words, 60)) for _ in range(40)]
    chain = " ".join(["Received"] * 300 + ["recieved"] * 3 + ["receved"] * 25 + ["receveed"] * 2)
    return [None, "", " \n", "x", chain, chain[:5000], "aaaaaaaa " * 30, "aaaaaaaaa " * 2, " ".join(["a" * 30_000, "a" * 29_999 + "b", "b" * 63, "b" * 64, "b" * 65, "b" * 66] * 2), "naïve—naïve ΑΒΓ中文 word", *texts, texts[0]]


@pytest.mark.parametrize("least_length", [4, 7])
def test_all_near_words_are_found(spark, texts, least_length):
    docs = spark.createDataFrame([(text, "x", 1) for text in texts], "text string, word string, n int")
    found = spelling.spelling_variants(docs, least_length)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = list(map(tuple, found.collect()))
    assert len(rows) == len(set(rows))
    assert set(rows) == plain_variants(texts, least_length)


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("",)], "text string")).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def test_pivots_do_not_overlap_and_cost_least():
    rng = np.random.default_rng(4)
    at = np.sort(np.array([rng.choice(9, 3, replace=False) for _ in range(200)]), 1)
    cost = rng.integers(1, 20, at.shape).astype(float)
    for places, costs, (one, two) in zip(at.tolist(), cost.tolist(), spelling.choose_pivots(at, cost).tolist()):
        total = lambda a, b: costs[places.index(a)] + costs[places.index(b)]
        assert two - one >= 2
        assert total(one, two) == min(total(a, b) for a in places for b in places if b - a >= 2)
