"""Toxicity by a chain of linear classifiers."""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents that a chain is fitted on at most, the terms it looks at at most, and folds for its own predictions.
SAMPLE_ROWS = 8000
VOCABULARY = 192
FOLDS = 5
# Letters of a word's beginnings, which stand for the forms that share them.
STEMS = (4, 6)
# Share of a text's words from which on a term counts in full.
FULL_SHARE = 0.02
WORD = r"[\p{L}]+"
# Nouns that insult a person.
NAME_CALLING = ("clown", "idiot", "loser", "moron", "scum", "trash")
WORDS = re.compile(r"[^\W\d_]+").findall


class Chain(NamedTuple):
    """Linear models, one for each category. Each also sees the probabilities of the categories before it."""

    categories: tuple[str, ...]
    words: tuple[str, ...]
    weights: tuple[np.ndarray, ...]

    def probabilities(self, texts: pd.Series) -> np.ndarray:
        """A column for each category."""
        features = term_densities(texts, self.words)
        for weights in self.weights:
            features = np.column_stack([features, _predict(features, weights)])
        return features[:, len(self.words) :]


def term_densities(texts: pd.Series, terms: tuple[str, ...]) -> np.ndarray:
    """How densely each text uses each term (a word, or a beginning and ``*``): 1 from ``FULL_SHARE`` of its words on.

    A long text has some rare words by chance, so their mere presence tells little.
    """
    place = {term: i for i, term in enumerate(terms)}
    densities = np.zeros((len(texts), len(terms)))
    for row, text in enumerate(texts):
        words = Counter(WORDS((text or "").lower()))
        for word in place.keys() & words.keys():
            densities[row, place[word]] = words[word]
        for letters in STEMS:
            for word, count in words.items():
                at = place.get(word[:letters] + "*")
                if at is not None:
                    densities[row, at] += count
        densities[row] /= max(1, words.total()) * FULL_SHARE
    return np.minimum(densities, 1)


def _predict(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[1:] + weights[0], -30, 30)))


def _fit(features: np.ndarray, labels: np.ndarray, ridge: float = 0.1, rounds: int = 12) -> np.ndarray:
    """Intercept and weights of a ridge logistic regression, by Newton's method."""
    if not labels.any():
        return np.concatenate([[-30.0], np.zeros(features.shape[1])])
    design = np.column_stack([np.ones(len(features)), features])
    penalty = np.full(design.shape[1], ridge)
    penalty[0] = 1e-3
    weights = np.zeros(design.shape[1])
    for _ in range(rounds):
        p = _predict(features, weights)
        slope = design.T @ (labels - p) - penalty * weights
        step = np.linalg.solve((design * (p * (1 - p) + 1e-9)[:, None]).T @ design + np.diag(penalty), slope)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def fit_chain(examples: DataFrame, categories: list[str], text_col: str = "text") -> Chain:
    """Fit a chain on ``examples``, which hold a text and a 0/1 label for each category, in the chain's order.

    At most ``SAMPLE_ROWS`` rows are used, chosen by a hash of their text. The
    words and word beginnings that best tell the categories apart are picked by
    Spark, and only how densely each example uses them reaches the driver. Later models are trained
    with probabilities of earlier categories that come from models fitted on
    other folds, so they learn how far those can be trusted. Rows with a null
    label are left out; a null text is empty. Without a positive example a
    category's probability is nearly zero.
    """
    labelled = examples.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.array(
        *[F.col(c).cast("double") for c in categories]).alias("labels")).where(~F.exists("labels", lambda x: x.isNull()))
    found = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(f"({WORD})"), 1))
    stems = F.flatten(F.array(*[F.transform(
        "words", lambda word: F.concat(F.left(word, F.lit(letters)), F.lit("*"))) for letters in STEMS]))
    sample = labelled.orderBy(F.xxhash64("text"), "labels").limit(SAMPLE_ROWS).select("text", "labels", found.alias("words")).select(
        "text", "labels", F.array_union("words", stems).alias("words")).cache()
    totals = sample.agg(F.count("*").alias("n"), *[F.sum(F.get("labels", F.lit(i))).alias(f"y{i}") for i in range(len(categories))]).first()
    used = sample.select("labels", F.explode("words").alias("word"))
    words = set()
    for i in range(len(categories)):  # by category, as one may mark a language, whose every word then tells it apart
        positive, label = float(totals[f"y{i}"] or 0), F.sum(F.get("labels", F.lit(i)))
        rest = (F.count("*") - label) / max(totals["n"] - positive, 1.0)
        best = used.groupBy("word").agg((F.sqrt(label / max(positive, 1.0)) - F.sqrt(rest)).alias("score"))
        words |= {r["word"] for r in best.orderBy(F.desc("score"), "word").limit(VOCABULARY // len(categories)).collect()}
    words = tuple(sorted(words))

    @F.pandas_udf("array<double>")
    def densities(texts: pd.Series) -> pd.Series:
        return pd.Series(list(term_densities(texts, words)))

    seen = sample.select("labels", densities("text").alias("densities")).toPandas()
    sample.unpersist()
    features = np.array(seen.densities.tolist()).reshape(len(seen), len(words))
    labels = np.array(seen.labels.tolist()).reshape(len(seen), len(categories))
    fold = np.arange(len(seen)) % FOLDS
    weights = []
    for i in range(len(categories)):
        weights.append(_fit(features, labels[:, i]))
        held_out = np.zeros(len(seen))
        for k in range(FOLDS):
            held_out[fold == k] = _predict(features[fold == k], _fit(features[fold != k], labels[fold != k, i]))
        features = np.column_stack([features, held_out])
    return Chain(tuple(categories), words, tuple(weights))


def probabilities(chain: Chain, text: Column) -> Column:
    """A struct with the probability of each of the chain's categories for ``text``; null counts as empty."""
    schema = ", ".join(f"`{c}` double" for c in chain.categories)

    @F.pandas_udf(schema)
    def score(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(chain.probabilities(texts), columns=list(chain.categories))

    return score(text)


def toxicity(docs: DataFrame, chain: Chain, threshold: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, a probability for each category, and ``rejected``: the last category reaches ``threshold``."""
    return docs.select(F.col(id_col).alias("doc_id"), probabilities(chain, F.col(text_col)).alias("p")).select(
        "doc_id", "p.*", (F.col("p")[chain.categories[-1]] >= threshold).alias("rejected"))


def drop_toxic(docs: DataFrame, chain: Chain, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` whose text the chain doesn't reject, columns unchanged."""
    return docs.where(probabilities(chain, docs[text_col])[chain.categories[-1]] < threshold)


def chain_from_labels(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Chain:
    """Fit the categories ``name_calling`` and then ``toxic`` from reviewed documents.

    ``labels`` holds ``doc_id`` and ``toxic`` (0/1; rows with a null are left
    out). Reviewers only said whether a document is toxic, so one that also uses
    a word of ``NAME_CALLING`` counts for that category. At most ``SAMPLE_ROWS``
    labels are used, chosen by a hash of their id.
    """
    reviewed = labels.select(F.col("doc_id").alias("labelled_id"), F.col("toxic").alias("label")).dropna()
    sample = F.broadcast(reviewed.orderBy(F.xxhash64("labelled_id"), "label").limit(SAMPLE_ROWS))
    texts = docs.join(sample, docs[id_col] == sample["labelled_id"]).select(docs[text_col].alias("text"), sample["label"])
    named = F.lower(F.coalesce("text", F.lit(""))).rlike(r"\b(" + "|".join(NAME_CALLING) + r")\b")
    return fit_chain(texts.select("text", (F.col("label") * named.cast("int")).alias("name_calling"),
                                  F.col("label").alias("toxic")), ["name_calling", "toxic"])
