"""Vector operators against brute force, and classifiers by held-out accuracy."""

import numpy as np
import pytest

from blotter.llm import nearest_vectors, quality, similar_vectors, toxicity
from blotter.llm.components import components
from blotter.llm.labelled import labelled_sample

ODD = [(900, None, 1), (901, [0.0] * 8, 1), (902, [1.0, None] + [0.0] * 6, 1), (903, [float("nan")] * 8, 1), (904, [1.0, 2.0], 1),
       (None, [1.0] * 8, None)]


@pytest.fixture(scope="module")
def vectors():
    """Groups of similar vectors with labels, one of them large, and single ones."""
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(30, 8))
    which = np.where(np.arange(300) < 100, 0, rng.integers(1, 30, 300))
    return [(k, (centres[c] + 0.05 * rng.normal(size=8)).astype(np.float32).tolist(), int(c % 3)) for k, c in enumerate(which)]


@pytest.fixture(scope="module")
def table(spark, vectors):
    return spark.createDataFrame([*vectors, *ODD], "vec_id long, embedding array<float>, label int")


def test_similar_vectors(table, vectors):
    x = similar_vectors.unit(np.array([v for _, v, _ in vectors], np.float64))
    label = np.array([c for *_, c in vectors])
    linked = (x @ x.T >= 0.93) & (label[:, None] == label[None, :])
    np.fill_diagonal(linked, False)
    found = {r.vec_id: r for r in similar_vectors.similar_vectors(table, share_rows=32).collect()}
    counts = np.array([found[k].n_links for k in range(len(vectors))])
    assert (counts <= linked.sum(1)).all() and counts.sum() >= 0.9 * linked.sum()
    assert all(found[k].component_id <= k for k in range(len(vectors)))
    assert all(found[k].kept and not found[k].n_links for k, *_ in ODD)
    assert similar_vectors.similar_vectors(table.limit(0)).count() == 0


def test_vectors_of_every_length_link(spark):
    rows = [(k, [1.0, float(k % 2)] + [0.0] * (k % 3), 1) for k in range(24)]
    found = similar_vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert {tuple(r)[:3] for r in found.collect()} == {(k, 3, k % 6) for k in range(24)}


def test_links_within_a_large_group(spark):
    """Half of the vectors are slightly different copies of one."""
    rng = np.random.default_rng(9)
    x = rng.normal(size=(8000, 64))
    x[::2] = x[0] + 0.25 * rng.normal(size=(4000, 64))
    table = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    links = similar_vectors.unit(x) @ similar_vectors.unit(x).T >= 0.93
    found = similar_vectors.similar_vectors(table).agg({"n_links": "sum"}).first()[0]
    assert 0.99 * (links.sum() - len(x)) <= found <= links.sum() - len(x)


def test_links_of_equal_vectors(spark):
    """Copies link with each other and with all copies of a similar vector, but not across labels."""
    rows = [(k, [1.0, 0.0] if k % 3 else [1.0, 0.1], k % 2) for k in range(120)] + [(500, [0.0, 1.0], 0)]
    found = similar_vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert {tuple(r)[:3] for r in found.collect()} == {(k, 59, k % 2) for k in range(120)} | {(500, 0, 500)}


@pytest.mark.parametrize("shard_rows", [40, 1000])
def test_highest_products(table, vectors, shard_rows):
    x = np.floor(256 * np.array([v for _, v, _ in vectors], np.float64))
    # The vector without an id takes part like the others, and loses ties.
    everything = np.vstack([x, np.full((1, 8), 256.0)])
    expected = set()
    for query in range(0, len(vectors), 50):
        scores = everything @ x[query]
        scores[query] = -np.inf
        for rank, at in enumerate(np.lexsort((np.arange(len(scores)), -scores))[:5]):
            expected.add((query, rank + 1, int(at) if at < len(x) else None, int(scores[at])))
    found = nearest_vectors.highest_products(table, "vec_id % 50 = 0 AND vec_id < 900", shard_rows=shard_rows)
    assert set(map(tuple, found.collect())) == expected
    assert nearest_vectors.highest_products(table.limit(0), "vec_id % 50 = 0").count() == 0


def test_large_ids_stay_exact_beside_missing_ones(spark):
    big = 2**53 + 1
    rows = [(big, [1.0, 0.0]), (None, [2.0, 0.0]), (big + 2, [3.0, 0.0])]
    found = nearest_vectors.highest_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), f"vec_id = {big}")
    assert set(map(tuple, found.collect())) == {(big, 1, big + 2, 768 * 256), (big, 2, None, 512 * 256)}


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 300).selectExpr("id AS a", "id - 1 AS b").union(spark.createDataFrame([(500, 501), (7, 7)], "a long, b long"))
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {k: 0 for k in range(300)} | {500: 500, 501: 500}


def _accuracy(scored, labels):
    rows = {r.doc_id: r.score for r in scored.collect()}
    assert all(0 <= s <= 1 for s in rows.values())
    return np.mean([(rows[k] >= 0.5) == bool(y) for k, y in labels.items()])


def test_classifiers_on_held_out_texts(spark):
    """Insults and noisy symbols are made up for the test."""
    rng = np.random.default_rng(8)
    texts, toxic, good = [], {}, {}
    for k in range(400):
        words = [f"word{x}" for x in rng.integers(0, 300, 60)]
        toxic[k], good[k] = int(k % 4 == 0), int(k % 5 != 0)
        if toxic[k]:
            for at in rng.integers(0, 60, 4):
                words[at] = str(rng.choice(["idiot", "grumbok", "Grumboks", "VÉLTRÖ", "véltrön"]))
        texts.append((k, " ".join(words if good[k] else [w + "$$$" for w in words])))
    texts += [(1000, None), (1001, ""), (None, "some text")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    for module, fit, score, label in ((toxicity, toxicity.fit_toxicity, toxicity.score_toxicity, toxic),
                                      (quality, quality.fit_quality, quality.score_quality, good)):
        known = spark.createDataFrame([(text, label[k]) for k, text in texts[:300]], "text string, label int")
        scored = score(docs, fit(known))
        assert scored.count() == len(texts)
        assert _accuracy(scored, {k: y for k, y in label.items() if k >= 300}) > 0.95
        without = score(docs, fit(known.limit(0)))
        assert without.count() == len(texts)
        assert score(docs.limit(0), fit(known.limit(0))).count() == 0


def test_repeated_ids_give_one_labelled_text(spark):
    docs = spark.createDataFrame([(1, f"text {k}") for k in range(50)] + [(2, None), (3, "c"), (None, "d")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, 0), (3, None), (None, 1)], "doc_id long, toxic int")
    found = labelled_sample(docs, labels, "toxic")
    assert sorted(map(tuple, found.collect()), key=str) == [("text 0", 1), (None, 0)]
