"""Toxicity by multiple-instance learning.

Labels say only whether a document is toxic.  The model scores sentences, and
a document is toxic if at least one of its sentences is (noisy-or), so fitting
to document labels teaches it which sentences offend, and scoring can point at
them.

Defined results: a NULL or empty text has no sentence and scores 0; without
labels of both classes nothing is learned and every document scores 0; rows
with equal texts score alike; the columns of the input are kept, and one named
like the result column is replaced.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")

RESULT = "score double, offending array<struct<start:int,length:int,score:double>>"


@dataclass(frozen=True)
class TrainingLimits:
    """Bounds of the fitted sample; scoring always covers every row."""

    positives: int = 2_000
    negatives: int = 3_000
    features: int = 4_000
    steps: int = 300


@dataclass(frozen=True)
class SentenceModel:
    """Log-odds of a sentence: ``bias`` plus the weights of its words' parts."""

    bias: float = -math.inf
    weights: dict[str, float] = field(default_factory=dict)


class WordWeights(dict):
    """Log-odds per word, worked out once per worker and kept up to a bound."""

    MOST = 500_000

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) >= self.MOST:
            self.clear()
        weight = sum(self.weights.get(part, 0.0) for part in word_parts(word))
        self[word] = weight
        return weight


def word_parts(word: str) -> set[str]:
    """The word itself and its five-letter pieces, ends marked, so that
    inflected forms share weights."""
    marked = f"<{word}>"
    return {marked} | {marked[i : i + 5] for i in range(len(marked) - 4)}


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, limits: TrainingLimits) -> pd.DataFrame:
    """At most ``limits.positives`` and ``limits.negatives`` labelled texts,
    chosen by a hash of the id, with their class's share of all labels."""
    known = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.max(F.col(label_col).cast("int")).alias("label"))
    )
    counts = dict(known.groupBy("label").count().collect())
    parts = [
        known.where(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(most)
        for value, most in ((1, limits.positives), (0, limits.negatives))
    ]
    chosen = F.broadcast(parts[0].unionByName(parts[1]))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    sample = texts.join(chosen, "id").select("text", "label").toPandas()
    sample["weight"] = sample["label"].map(lambda v: counts[v] / (sample["label"] == v).sum())
    return sample


def fit_sentences(sample: pd.DataFrame, limits: TrainingLimits) -> SentenceModel:
    """Fit the sentence model to document labels by gradient descent on the
    noisy-or likelihood."""
    labels = sample["label"].to_numpy()
    if len(set(labels)) < 2:
        return SentenceModel()
    words: dict[str, int] = {}
    sentence_of, word_of, doc_of_sentence = [], [], []
    for doc, text in enumerate(sample["text"]):
        for sentence in SENTENCE.findall(text.lower()):
            found = WORD.findall(sentence)
            sentence_of.append(np.full(len(found), len(doc_of_sentence), dtype=np.int32))
            word_of.append(np.fromiter((words.setdefault(w, len(words)) for w in found), np.int32, len(found)))
            doc_of_sentence.append(doc)
    if not words:
        return SentenceModel()
    sentence_of, word_of = np.concatenate(sentence_of), np.concatenate(word_of)
    doc_of_sentence = np.array(doc_of_sentence)

    names, part_of, parts_word = _index_parts(words)
    kept = _telling_parts(names, part_of, parts_word, word_of, doc_of_sentence[sentence_of], labels, limits.features)
    column = np.full(len(names), -1)
    column[kept] = np.arange(len(kept))
    chosen = column[part_of] >= 0
    order = np.argsort(parts_word[chosen], kind="stable")
    by_word, columns = parts_word[chosen][order], column[part_of][chosen][order]
    first = np.searchsorted(by_word, np.arange(len(words) + 1))
    many = np.diff(first)[word_of]
    at_sentence = np.repeat(sentence_of, many)
    at_column = columns[np.repeat(first[word_of], many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)]

    weights, bias = _noisy_or_descent(at_sentence, at_column, doc_of_sentence, labels, sample["weight"].to_numpy(), len(kept), limits.steps)
    return SentenceModel(float(bias), {names[k]: float(w) for k, w in zip(kept, weights)})


def _index_parts(words: dict[str, int]) -> tuple[list[str], np.ndarray, np.ndarray]:
    parts: dict[str, int] = {}
    part_of, parts_word = [], []
    for word, number in words.items():
        for part in word_parts(word):
            part_of.append(parts.setdefault(part, len(parts)))
            parts_word.append(number)
    return list(parts), np.array(part_of), np.array(parts_word)


def _telling_parts(names, part_of, parts_word, word_of, doc_of, labels, most) -> np.ndarray:
    """The parts whose share of documents differs most between the classes."""
    pairs = np.unique(doc_of.astype(np.int64) * (word_of.max() + 1) + word_of)
    docs, words = np.divmod(pairs, word_of.max() + 1)
    toxic = np.bincount(words, labels[docs], word_of.max() + 1)
    clean = np.bincount(words, 1 - labels[docs], word_of.max() + 1)
    seen = np.stack([np.bincount(part_of, c[parts_word], len(names)) for c in (toxic, clean)])
    totals = np.array([[labels.sum()], [(1 - labels).sum()]])
    share = (seen + 0.5) / (totals + 1)
    gain = np.abs(np.log(share[0] / share[1])) * np.sqrt(seen.sum(axis=0))
    gain[seen.sum(axis=0) < 2] = 0
    best = np.argsort(-gain, kind="stable")[:most]
    return best[gain[best] > 0]


def _noisy_or_descent(at_sentence, at_column, doc_of_sentence, labels, importance, columns, steps):
    """Adam on the negative log-likelihood with P(toxic) = 1 - prod(1 - p)."""
    importance = importance / importance.sum()
    theta = np.zeros(columns + 1)
    theta[-1] = -6.0
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        logit = np.bincount(at_sentence, theta[at_column], len(doc_of_sentence)) + theta[-1]
        total = np.maximum(np.bincount(doc_of_sentence, np.logaddexp(0, logit), len(labels)), 1e-9)
        slope = importance * np.where(labels == 1, -1 / np.expm1(np.minimum(total, 50)), 1.0)
        by_sentence = slope[doc_of_sentence] / (1 + np.exp(-np.clip(logit, -50, 50)))
        gradient = np.append(np.bincount(at_column, by_sentence[at_sentence], columns) + 1e-5 * theta[:-1], by_sentence.sum())
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        theta -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return theta[:-1], theta[-1]


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", limits: TrainingLimits = TrainingLimits()) -> SentenceModel:
    """Learn to score sentences from documents' labels.

    Only a bounded sample of labelled rows is fitted (``limits``).
    """
    return fit_sentences(labelled_sample(docs, labels, id_col, text_col, label_col, limits), limits)


def score_text(text: str | None, bias: float, weights: dict[str, float]) -> tuple[float, list[tuple[int, int, float]]]:
    """Noisy-or of a text's sentences, and where the likely offending ones are.

    Texts are lower-cased by sentence, so positions refer to the text as given.
    """
    clean, offending = 0.0, []
    if text and bias > -math.inf:
        for match in SENTENCE.finditer(text):
            logit = bias + sum(map(weights.__getitem__, WORD.findall(match[0].lower())))
            if logit > -30:
                clean += math.log1p(math.exp(logit)) if logit < 30 else logit
            if logit >= 0:
                offending.append((match.start(), match.end() - match.start(), 1 / (1 + math.exp(-logit))))
    return -math.expm1(-clean), offending


def score_documents(docs: DataFrame, model: SentenceModel, text_col: str = "text", result_col: str = "toxicity") -> DataFrame:
    """Add ``result_col``: the document's score, and start, length and score
    of each sentence that is more likely toxic than not."""

    @F.pandas_udf(RESULT)
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weights = WordWeights(model.weights)
        for texts in batches:
            rows = [score_text(text, model.bias, weights) for text in texts]
            yield pd.DataFrame({"score": [r[0] for r in rows], "offending": [[dict(zip(("start", "length", "score"), s)) for s in r[1]] for r in rows]})

    return docs.withColumn(result_col, scored(F.col(text_col)))
