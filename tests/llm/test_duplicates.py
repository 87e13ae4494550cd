"""Exact and near duplicates and repeated passages against brute force over made-up rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from switchyard.llm.components import components
from switchyard.llm.exact import drop_exact_duplicates, exact_duplicates
from switchyard.llm.repeats import repeated_passages
from switchyard.llm.simhash import drop_near_duplicates, fingerprint, linked_roots, simhash_groups
from switchyard.llm.suffixes import sort_suffixes
from switchyard.llm.vectors import MultiIndex, embedding_groups

# Columns named like the operators' own must pass through unharmed.
SCHEMA = "doc_id long, text string, kept string, cell string, row string, part string"


def frame(spark, rows, partitions=3):
    return spark.createDataFrame([(i, t, "k", "c", "r", "p") for i, t in rows], SCHEMA).repartition(partitions)


def words(seed, count):
    made = random.Random(seed)
    return " ".join("".join(made.choice("abcdefgh") for _ in range(made.randint(2, 8))) for _ in range(count))


ODD = [(9, None), (8, ""), (7, "\t \n"), (3, "a  b"), (2, "a\nb"), (2, "a\nb"), (5, "A b"), (None, "a b"), (None, "alone")]


def test_exact_duplicates_keep_the_smallest_id(spark):
    got = {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_duplicates(frame(spark, ODD)).collect()}
    assert got == {(9, 8, 2, False), (8, 8, 2, True), (7, 7, 1, True), (3, 2, 4, False), (2, 2, 4, True), (2, 2, 4, False),
                   (5, 5, 1, True), (None, 2, 4, False), (None, None, 1, True)}
    digest = exact_duplicates(frame(spark, [(1, "a \r\n b")])).first()["text_sha256"]
    assert digest == hashlib.sha256(b"a b").hexdigest()


def test_dropping_exact_duplicates_keeps_columns_and_one_row_each(spark):
    docs = frame(spark, ODD)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == [
        (0, "alone"), (2, "a\nb"), (5, "A b"), (7, "\t \n"), (8, "")]


@pytest.mark.parametrize("shared", [None, 7])
def test_texts_that_share_an_id_or_have_none_all_stay(spark, shared):
    first, second, third = (words(seed, 40) for seed in (20, 21, 22))
    twice = frame(spark, [(shared, first), (shared, second)] * 2 + [(9, third)])
    assert sorted(r["text"] for r in drop_exact_duplicates(twice).collect()) == sorted([first, second, third])
    near = frame(spark, [(1, first), (shared, first.upper()), (shared, second), (shared, third), (shared, third.upper())])
    kept = drop_near_duplicates(near)
    assert kept.columns == near.columns
    assert sorted(r["text"].lower() for r in kept.collect()) == sorted([first, second, third])
    assert {(r["doc_id"], r["component_id"]) for r in simhash_groups(near).collect()} == {(1, 1), (shared, 1), (shared, shared)}


def brute_components(nodes, linked):
    group = {n: n for n in nodes}

    def root(n):
        while group[n] != n:
            n = group[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = root(a), root(b)
                group[max(x, y)] = min(x, y)
    return {n: root(n) for n in nodes}


def test_simhash_groups_equal_brute_force(spark):
    base = words(1, 400).split()
    rows = [(i, " ".join(base[:i] + ["x"] + base[i:])) for i in range(60)] + [(100 + i, words(i, 30)) for i in range(40)]
    rows += [(200, None), (201, " "), (202, "One"), (203, "one two"), (204, "ONE\ttwo"), (205, "é É"), (205, "é É")]
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash_groups(frame(spark, rows)).collect()}
    prints = {i: fingerprint(t, 3) for i, t in rows}
    want = brute_components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert got == {i: (f"{prints[i]:016x}", want[i]) for i in prints}
    assert want[201] == 200 and want[204] == 203
    kept = drop_near_duplicates(frame(spark, rows))
    assert {r["doc_id"] for r in kept.collect()} == {i for i in prints if want[i] == i}


@pytest.mark.parametrize("max_bits", [0, 2, 3])
def test_tries_link_what_comparing_all_pairs_links(max_bits):
    made = np.random.default_rng(max_bits)
    centers = made.integers(0, 1 << 63, 6, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in made.integers(0, 64, made.integers(0, 4))) & (1 << 64) - 1 for _ in range(300)], np.uint64)
    prints = np.unique(centers[made.integers(0, 6, 300)] ^ flips)
    run = np.array([[0, len(prints)]])
    got = linked_roots(prints, np.arange(len(prints)), run, run, max_bits)
    want = brute_components(range(len(prints)), lambda a, b: int(prints[a] ^ prints[b]).bit_count() <= max_bits)
    assert got.tolist() == [want[i] for i in range(len(prints))]


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 51)}, **{i: 100 for i in range(101, 140)}}


def test_suffixes_are_sorted_with_their_common_prefixes():
    made = random.Random(3)
    for _ in range(40):
        strings = [bytes(made.choice(b"abc") for _ in range(made.randint(0, 12))) for _ in range(made.randint(1, 9))]
        found = sort_suffixes(strings)
        suffixes = [strings[o][len(strings[o]) - s :] for o, s in zip(found.owner.tolist(), found.size.tolist(), strict=True)]
        assert suffixes == sorted(suffixes) and len(suffixes) == sum(len(s) + 1 for s in strings)
        for before, here, common in zip(suffixes, suffixes[1:], found.common[1:].tolist(), strict=False):
            assert here[:common] == before[:common] and here[: common + 1] != before[: common + 1] or here == before


def brute_repeats(rows, window):
    seen, found = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if data[i : i + window] in seen:
                gone[i : i + window] = b"\1" * window
            seen.add(data[i : i + window])
        kept = bytes(byte for byte, cut in zip(data, gone, strict=True) if not cut)
        found[doc_id] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    return found


@pytest.mark.parametrize("largest_group, group_bytes", [(2, 1 << 20), (16_384, 1 << 20), (16_384, 2_000)])
def test_repeated_passages_equal_brute_force(spark, largest_group, group_bytes):
    made = random.Random(5)
    passages = [words(i, 8 * i + 3) for i in range(9)]
    rows = [(i, " ".join(made.choice(passages) if made.random() < 0.4 else words(1000 * i + k, 20) for k in range(i % 8)))
            for i in range(120)]
    rows += [(200, "a" * 500), (201, "ab" * 300), (202, "é" * 150), (203, None), (204, ""), (205, "x" + "a" * 99)]
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"])
           for r in repeated_passages(frame(spark, rows), largest_group=largest_group, group_bytes=group_bytes).collect()}
    assert got == brute_repeats(rows, 100)


def test_rows_that_repeat_a_document_do_not_remove_it(spark):
    text = words(4, 60)
    got = repeated_passages(frame(spark, [(1, text), (1, text), (None, text)])).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in got) == [(0, len(text)), (1, 0), (1, 0)]


def test_embedding_groups_equal_brute_force(spark):
    made = np.random.default_rng(2)
    centers = made.normal(size=(12, 16))
    vectors = [(centers[i % 12] + made.normal(scale=0.02 * (i % 9), size=16)).astype("float32").tolist() for i in range(400)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(500, vectors[0], 0), (501, vectors[0], 0)]
    odd = [(600, None, 0), (601, [0.0] * 16, 0), (602, [float("nan")] * 16, 0), (603, vectors[0], None), (604, [None] * 16, 0),
           (605, [], 0), (606, [float("inf")] * 16, 0), (607, [1.0, 2.0, 3.0], 0)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in embedding_groups(df).collect()}
    units = np.array([v for _, v, _ in rows], float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([label for *_, label in rows])
    linked = (units @ units.T >= 0.98) & (labels[:, None] == labels)
    ids = [i for i, *_ in rows]
    want = brute_components(range(len(ids)), lambda a, b: linked[a, b])
    assert sum(got[i][0] for i in ids) >= 0.99 * (linked.sum() - len(ids))
    assert all(got[i][0] <= n - 1 for i, n in zip(ids, linked.sum(1), strict=True))
    assert [got[i][1] for i in ids] == [ids[want[k]] for k in range(len(ids))]
    assert all(got[i] == (0, i, True) for i, *_ in odd)


def test_a_dense_group_does_not_hide_links_of_other_vectors():
    made = np.random.default_rng(6)

    def unit(vectors):
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    sample = unit(made.normal(size=(9000, 64)))
    sample[:3000] = unit(sample[0] + made.normal(scale=0.00125, size=(3000, 64)))
    index = MultiIndex(sample, codes=70, min_cosine=0.98, recall=0.999)
    left = unit(made.normal(size=(1000, 64)))
    away = made.normal(size=left.shape)
    away = unit(away - (away * left).sum(1, keepdims=True) * left)
    cosine = made.uniform(0.98, 0.995, (1000, 1))
    right = cosine * left + np.sqrt(1 - cosine**2) * away
    (homes, costs), (other_homes, other_costs) = index.locate(left), index.locate(right)
    found = [tuple(other_homes[i]) in index.cells(costs[0][i], costs[1][i])
             or tuple(homes[i]) in index.cells(other_costs[0][i], other_costs[1][i]) for i in range(1000)]
    assert np.mean(found) >= 0.99


@pytest.mark.parametrize("operator", [exact_duplicates, drop_exact_duplicates, simhash_groups, drop_near_duplicates, repeated_passages])
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def test_no_vectors_give_no_rows(spark):
    assert embedding_groups(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
