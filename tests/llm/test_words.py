"""Operators on words against brute force over made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from switchyard.llm.periodic import periodic_runs
from switchyard.llm.phrases import collocations
from switchyard.llm.queries import periodic_documents
from switchyard.llm.scoring import score_texts
from switchyard.llm.words import split_words, text_slices

SCHEMA = "doc_id long, text string, runs string, collapsed string, lang string"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "r", "c", "en") for i, t in rows], SCHEMA).repartition(3)


def test_words_are_split_lowered_and_numbered():
    text = pa.array(["a B  c, d\n", "", None, "  x;y  ", " ", "É é\x1fq z", "a"])
    words = split_words(text, b" \t", b".,;\n", lower=True)
    assert [words.distinct[i].as_py().decode() for i in words.codes] == ["a", "b", "c", "d", "x", "y", "É", "é\x1fq z", "a"]
    assert words.borders.tolist() == [0, 4, 4, 4, 6, 6, 8, 9]
    assert words.breaks.tolist() == [True, False, False, True, True, True, True, False, True]
    parts = list(text_slices(pa.RecordBatch.from_arrays([text], ["text"]), "text", 9))
    assert [len(p) for p in parts] == [1, 4, 1, 1]


def runs_by_definition(words, times=4, least=6):
    found = []
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            size = end + period - start
            if size >= max(least, times * period) and not any(
                    words[start : start + size - shorter] == words[start + shorter : start + size] for shorter in range(1, period)):
                found.append((start, size, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def looping_text(made):
    words = []
    for _ in range(made.randint(0, 6)):
        unit = [made.choice("abcde"[: made.randint(1, 5)]) for _ in range(made.choice([1, 2, 3, 5, 8, 9, 12, 16, 17, 24, 33, 40]))]
        words += [unit[i % len(unit)] for i in range(made.randint(1, len(unit) * made.choice([1, 3, 5, 9]) + 1))]
    return " ".join(words)


def test_periodic_runs_equal_the_definition(spark):
    made = random.Random(5)
    texts = {i: looping_text(made) for i in range(300)} | {500: "w " * 5000, 501: " ".join(str(i % 700) for i in range(5000))}
    for row in periodic_runs(frame(spark, texts.items())).collect():
        words = texts[row["doc_id"]].split()
        if row["doc_id"] < 500:
            assert [tuple(run) for run in row["runs"]] == runs_by_definition(words)
        dropped = {at for start, length, period in row["runs"] for at in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(word for at, word in enumerate(words) if at not in dropped)
        if row["doc_id"] >= 500:
            assert [tuple(run) for run in row["runs"]] == [(0, 5000, {500: 1, 501: 700}[row["doc_id"]])]


def test_periodic_runs_of_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "x\ny"), (4, "x\ny"), (None, "z " * 7), (6, "a b " * 6 + "c " * 12)]
    got = {(r["doc_id"], r["n_runs"]): r for r in periodic_documents(frame(spark, rows)).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    assert sorted(got, key=str) == [(1, 0), (2, 0), (3, 0), (4, 0), (6, 2), (None, 1)]
    assert [got[1, 0][c] for c in ("start", "exponent_milli", "runs_sha256", "collapsed_sha256")] == [None, None, empty, empty]
    most = got[6, 2]
    assert (most["start"], most["length"], most["period"], most["exponent_milli"]) == (12, 12, 1, 12000)
    assert most["runs_sha256"] == hashlib.sha256(b"0,12,2\n12,12,1\n").hexdigest()
    assert most["collapsed_sha256"] == hashlib.sha256(b"a b c").hexdigest()
    assert periodic_runs(frame(spark, rows).where("false")).count() == 0




def phrases_by_definition(rows, least, top):
    counts, words_in, longer, found = Counter(), Counter(), Counter(), []
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_in[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i : i + size]) for size in range(1, 5) for i in range(len(words) - size + 1))
    phrases = {phrase: a for phrase, a in counts.items() if len(phrase) > 2 and a >= least}
    for (lang, *words), a in phrases.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                part = (lang, *words[i : i + size])
                longer[part] = max(longer[part], a)
    for phrase, a in phrases.items():
        if 100 * longer[phrase] < 80 * a:
            parts = [(counts[phrase[:k]], counts[phrase[0], *phrase[k:]]) for k in range(2, len(phrase))]
            score, _, left, right = min((2_000_000 * a // (left + right), k, left, right) for k, (left, right) in enumerate(parts))
            found.append((phrase[0], -score, -a, " ".join(phrase[1:]).encode(), left, right))
    ranks = Counter()
    for lang, score, a, phrase, left, right in sorted(found):
        ranks[lang] += 1
        if ranks[lang] <= top:
            yield lang, ranks[lang], phrase.decode(), -a, left, right, words_in[lang], -score


@pytest.mark.parametrize("group_suffixes", [1 << 20, 400])
def test_collocations_equal_the_definition(spark, group_suffixes):
    made = random.Random(8)
    rows = [(None, None, "en"), (1, "", None), (2, " . ;\n", "fr")]
    for i in range(400):
        words = made.choices(["the", "of", "The", "a", "b.", "c", "d,e", "É", "g\x0bh", "i  j", "k\tl"], [9, 8, 7, 3, 2, 2, 1, 1, 1, 1, 1], k=made.randint(1, 30))
        rows.append((i, " ".join(words), made.choice(["en", "en", "und", None, "fr"])))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumns({"phrase": F.lit("p"), "total": F.lit(1)})
    got = collocations(docs, least=5, top=40, group_suffixes=group_suffixes)
    assert sorted(tuple(row) for row in got.collect()) == sorted(phrases_by_definition(rows, 5, 40))
    assert collocations(docs.where("false")).count() == 0


def model_by_definition(trained, least):
    """Probability of a word after a context of up to two words, from plain counts of the trained texts."""
    after, total = {}, Counter(word for text in trained for word in text)
    tokens, known = total.total(), len(total)
    for text in trained:
        for i in range(1, len(text)):
            for size in (1, 2)[: i]:
                after.setdefault(tuple(text[i - size : i]), Counter())[text[i]] += 1

    def smoothed(context, word):
        if not context:
            return (total[word] + 0.5) / (tokens + 0.5 * (known + 1))
        seen = after.get(context, Counter())
        weight = len(seen) or 1
        return (seen[word] + weight * smoothed(context[1:], word)) / (seen.total() + weight)

    def kept(context):
        seen, shorter = after.get(context, Counter()), after.get(context[1:], Counter()) if context[1:] else total
        gain = sum(n * math.log(n / seen.total() * shorter.total() / shorter[word]) for word, n in seen.items())
        return all(total[word] >= least for word in context) and gain > len(seen) * math.log(known)

    def probability(before, word):
        if total[before[-1]] < least if before else True:
            return smoothed((), word)
        return smoothed(next((before[-size:] for size in (2, 1) if len(before) >= size and kept(before[-size:])), ()), word)

    return probability, total


@pytest.mark.parametrize("group_places", [1 << 20, 300])
def test_scores_equal_those_of_plain_counts(spark, group_places):
    made = random.Random(3)
    follow = {word: made.choices("abcdefghij", k=2) for word in "abcdefghij"}
    texts = {0: None, 1: "", 2: "new words a"}
    for i in range(3, 200):
        words, last = [], "a"
        for _ in range(made.randint(0, 60)):
            last = made.choice(follow[last] if made.random() < 0.9 else "abcdefghij")
            words += made.choice([[last], [last.upper()], [last], [last, "x", "y", made.choice("zklmnop")]])
        texts[i] = " ".join(words)
    got = {r["doc_id"]: r for r in score_texts(frame(spark, texts.items()), F.col("doc_id") % 5 != 1, least_context=4, group_places=group_places).collect()}
    split = {i: (*(text or "").lower().split(), "") for i, text in texts.items()}
    probability, total = model_by_definition([text for i, text in split.items() if i % 5 != 1], 4)
    assert len(got) == len(texts)
    for i, text in split.items():
        expected = sum(math.log10(probability(text[max(0, at - 2) : at], word)) for at, word in enumerate(text))
        assert got[i]["score"] == pytest.approx(expected, rel=1e-5)
        assert got[i]["base_score"] == pytest.approx(sum(math.log10(probability((), word)) for word in text))
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(text), sum(total[w] > 0 for w in text), total.total())
    for before in [("a",), ("x", "y"), ("b", "a"), ()]:  # with one unknown word, everything that may follow adds up
        assert sum(probability(before, word) for word in [*total, "unknown"]) == pytest.approx(1)
    held_out = [row for i, row in got.items() if i % 5 == 1]
    assert sum(row["score"] for row in held_out) > 0.8 * sum(row["base_score"] for row in held_out)


def test_scores_of_odd_tables(spark):
    rows = frame(spark, [(1, "a b"), (1, "a b"), (None, None)])
    assert score_texts(rows.where("false"), F.lit(True)).count() == 0
    untrained = score_texts(rows, F.lit(False)).collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"], r["n_known"], r["score"]) for r in untrained) == [(0, 1, 0, 0), (1, 3, 0, 0), (1, 3, 0, 0)]
