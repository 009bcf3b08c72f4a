"""Text operators against plain computations over rows made up for the tests."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from blotter.llm import licences, mixing, near_duplicates, packing, passages, token_counts
from blotter.llm.pieces import PieceTable, default_tokenizer, encode_texts, read_tokenizer
from blotter.llm.words import text_blocks

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(seed, n):
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 400, n)]


@pytest.fixture(scope="module")
def rows():
    """Documents with nulls, copies, shared passages, ties, a very long text and a repeated row."""
    shared = " ".join(words(1, 60))
    texts = [None, "", "  \n", "one", shared, f"{' '.join(words(2, 40))} {shared} end", f"x {shared}\ty", shared,
             "again " * 90, " ".join(words(3, 30_000)), *(" ".join(words(k, 50)) for k in range(10, 60))]
    near = words(4, 200)
    texts += [" ".join(near), " ".join([*near[:100], "other", *near[101:]]), " ".join(near).upper()]
    found = [(k, text, "abc"[k % 3] if k % 7 else None, k) for k, text in enumerate(texts)]
    return [*found, found[4], (None, "lost id", "a", 1)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """``n_words``, ``length`` and ``key`` clash with names that operators use."""
    return spark.createDataFrame([(a, b, c, d, "k", 0) for a, b, c, d in rows],
                                 "doc_id long, text string, source string, n_words long, key string, length int")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def test_ids_are_those_of_the_tokenizer():
    texts = ["Don't STOP.", "a<|endoftext|>b <|ENDOFTEXT|>.", None, "", "'store' o'the.'s é.É… \x1cq ǅ", "İ.I ΑΣ.Σ a|b\x0bf\u0085i 42;x"]
    real = Tokenizer.from_file(default_tokenizer())
    table = PieceTable(read_tokenizer(default_tokenizer()), max_parts=3)
    for _ in range(2):
        (block,) = text_blocks(pa.array(texts))
        ids, first = encode_texts(block, table)
        for k, text in enumerate(texts):
            assert ids[first[k]: first[k + 1]].tolist() == real.encode(text or "", add_special_tokens=False).ids


def test_tokenizer_that_keeps_white_space_is_refused():
    with pytest.raises(ValueError):
        read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_packed_numbers_round_trip():
    values = np.array([0, 1, 127, 128, 16383, 16384, 2097151, 2097152, 2**28 - 1, 0, 5])
    data, ends = token_counts.pack_numbers(values)
    assert token_counts.unpack_numbers(data).tolist() == values.tolist()
    assert ends.tolist() == np.cumsum([1, 1, 1, 2, 2, 3, 3, 4, 4, 1, 1]).tolist()
    assert not len(token_counts.unpack_numbers(token_counts.pack_numbers(values[:0])[0]))


def test_token_counts(docs, nothing, rows):
    real = Tokenizer.from_file(default_tokenizer())
    expected = Counter()
    for doc_id, text, *_ in rows:
        n = len(real.encode(text or "", add_special_tokens=False).ids)
        expected[doc_id, len((text or "").encode()), n, n > 2048] += 1
    assert Counter(map(tuple, token_counts.token_counts(docs).collect())) == expected
    assert token_counts.token_counts(nothing).count() == 0


def test_token_counts_of_texts_without_words(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " \n")], "doc_id long, text string").coalesce(1)
    assert sorted(map(tuple, token_counts.token_counts(docs).collect())) == [(1, 0, 0, False), (2, 0, 0, False), (3, 2, 0, False)]


def test_pieces_round_trip_and_fill_sequences(docs, nothing, rows):
    real = Tokenizer.from_file(default_tokenizer())
    packed = packing.pack(packing.cut_pieces(docs, capacity=512), capacity=512, partition_sequences=20).collect()
    texts, places = {}, {}
    for row in sorted(packed, key=lambda r: r.piece):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == row.length <= 512
        if row.doc_id is not None and row.doc_id != 4:
            texts[row.doc_id] = texts.get(row.doc_id, []) + ids
        places.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for doc_id, text, *_ in rows:
        if doc_id is not None and doc_id != 4:
            assert texts[doc_id] == [*real.encode(text or "", add_special_tokens=False).ids, 1]
    for spans in places.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 512
    # Packing in partitions costs at most a sequence or two against packing everything at once.
    lengths = np.array([r.length for r in packed])
    assert packing.fewest_sequences(lengths, 512) <= len(places) <= packing.best_fit_decreasing(lengths, 512)[0].max() + 3
    assert packing.pack(packing.cut_pieces(nothing)).count() == 0


def test_bound_never_exceeds_a_packing():
    rng = np.random.default_rng(5)
    for most in (20, 60, 100):
        lengths = rng.integers(1, most + 1, 200)
        sequence, _ = packing.best_fit_decreasing(lengths, 100)
        assert np.bincount(sequence, lengths).max() <= 100
        assert -(-lengths.sum() // 100) <= packing.fewest_sequences(lengths, 100) <= sequence.max() + 1
    assert packing.fewest_sequences(np.full(9, 51), 100) == 9


@pytest.mark.parametrize("window", [2, 4, 35])
def test_repeated_windows_go(docs, rows, window):
    split = [WORD.findall(text or "") for _, text, *_ in rows]
    seen = Counter(tuple(x[i: i + window]) for x in split for i in range(len(x) - window + 1))
    expected = Counter()
    for (doc_id, *_), x in zip(rows, split):
        gone = [False] * len(x)
        for i in range(len(x) - window + 1):
            if seen[tuple(x[i: i + window])] > 1:
                gone[i: i + window] = [True] * window
        kept = " ".join(w for w, g in zip(x, gone) if not g)
        expected[doc_id, len(x), sum(gone), hashlib.sha256(kept.encode()).hexdigest()] += 1
    out = passages.remove_repeated_passages(docs, window)
    assert set(out.columns) == set(docs.columns) | {"n_removed"}
    found = Counter((r.doc_id, r.n_words, r.n_removed, hashlib.sha256(" ".join(WORD.findall(r.text or "")).encode()).hexdigest())
                    for r in out.collect())
    assert found == expected


def test_no_passages_in_an_empty_table(nothing):
    with pytest.raises(ValueError):
        passages.remove_repeated_passages(nothing, 1)
    assert passages.remove_repeated_passages(nothing).count() == 0


def test_near_duplicates(docs, nothing, rows):
    groups = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    by_text = {text: doc_id for doc_id, text, *_ in reversed(rows)}
    first = len(rows) - 5
    assert groups[first] == groups[first + 1] == groups[first + 2] == first
    assert groups[7] == groups[4] == by_text[rows[4][1]] == groups[6]
    assert all(groups[k] == k for k in range(10, 60))
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(ids, key=str) == sorted({g for g in groups.values()}, key=str)
    assert near_duplicates.drop_near_duplicates(nothing).count() == 0


def test_unrelated_documents_stay(spark):
    """Also if they share an id or have none."""
    rows = [(doc_id, " ".join(words(k, 50))) for k, doc_id in enumerate([None, None, 5, 5, 6])]
    docs = spark.createDataFrame([*rows, *rows[1:4], (7, rows[0][1])], "doc_id long, text string")
    kept = near_duplicates.drop_near_duplicates(docs)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(7, rows[0][1]), *rows[1:]], key=str)


@pytest.mark.parametrize("changed", [1, 200])
def test_near_copies_of_a_frequent_text(spark, changed):
    """A third of the documents are one text, of which some have another word in one place."""
    common = words(5, 100)
    texts = [" ".join([*common[:50], f"other{k}", *common[51:]] if k < changed else common) for k in range(200)]
    texts += [" ".join(words(k, 100)) for k in range(100, 500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert groups == {k: 0 if k < 200 else k for k in range(600)}


def test_copies_do_not_change_frequencies(spark):
    texts = spark.createDataFrame([(k, " ".join(words(k, 50))) for k in range(20)], "key long, text string")
    copies = texts.union(texts.filter("key < 3")).union(texts.filter("key = 1"))
    found = [near_duplicates.inverse_frequencies(x, 5) for x in (texts, copies)]
    assert (found[0] == found[1]).all()


def test_block_comparison_is_weighted_jaccard():
    rng = np.random.default_rng(6)
    idf = rng.random(1 << near_duplicates.FREQUENCY_BITS, np.float32) + 0.5
    sets = [np.sort(rng.choice(np.arange(40, dtype=np.uint32) << np.uint32(20), 60)) for _ in range(12)]
    found = near_duplicates.similar_pairs(sets[:5], sets[5:], idf, 0.5)
    for i in range(5):
        for j in range(7):
            a, b = Counter(sets[i].tolist()), Counter(sets[5 + j].tolist())
            weigh = lambda c: sum(n * idf[x >> (32 - near_duplicates.FREQUENCY_BITS)] for x, n in c.items())
            assert found[i, j] == (weigh(a & b) >= 0.5 * weigh(a | b))


def test_mix_reaches_targets(docs, nothing, rows):
    size = Counter()
    for _, text, source, _ in rows:
        size[source] += len(WORD.findall(text or ""))
    weight, free, target = dict(zip(["a", "b", "c", None], [3, 1, 2, 3])), set(size), {}
    while free:
        left = 1.5 * sum(size.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        full = {s for s in free if share[s] > 2 * size[s]}
        target |= {s: 2 * size[s] for s in full} if full else share
        free = free - full if full else set()
    plan = mixing.mix_plan(docs, range_rows=5)
    taken = Counter()
    for row in plan.collect():
        taken[round(row.target, 3)] += row.taken
        assert row.taken <= 2 * row["size"]
    assert set(taken) == {round(t, 3) for t in target.values()}
    # A cut shared by repeated rows may leave a word over.
    assert all(abs(t - n) <= 2 for t, n in taken.items())
    assert Counter(map(tuple, plan.collect())) == Counter(map(tuple, mixing.mix_plan(docs, range_rows=5).collect()))
    mixed = mixing.mix(docs, range_rows=5)
    assert mixed.columns == docs.columns
    assert sum(len(WORD.findall(r.text or "")) for r in mixed.collect()) == sum(taken.values())
    assert mixing.mix(nothing).count() == mixing.mix_plan(nothing).count() == 0


def test_licences(spark):
    mit = licences.TEMPLATES[0][1]
    texts = {1: "x CC-BY y; GNU general  public License. All rights, reserved all rights reserved", 2: None,
             3: "so " + mit.replace("merge, publish,", "merge & then publish,"), 4: "permission is hereby granted", 5: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in licences.find_licences(docs).collect()}
    assert [(p.label, p.first) for p in found[1].phrases] == [("cc-by", 1), ("gpl", 5), ("reserved", 8), ("reserved", 11)]
    assert [(s.label, s.first) for s in found[3].spans] == [("mit", 1)] and found[3].spans[0].covered > 0.9
    assert not found[4].spans and not found[2].spans and found[2].n_words == found[5].n_words == 0
    assert licences.find_licences(docs.limit(0)).count() == 0
