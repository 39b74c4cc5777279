"""Toxicity scoring of deobfuscated text.

Labelled texts are used to estimate, for each word and word prefix, the probability that a text
containing it is toxic. A logistic regression then scores each deobfuscated text on the count and
density of its high-probability words.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, greatest, xxhash64

from assaygrid.llm import ragged
from assaygrid.llm.corpus import deduplicate_by_id
from assaygrid.llm.deobfuscation import Deobfuscator
from assaygrid.llm.texts import (
    lowercase_letters,
    padded_code_points,
    prefix_hashes,
    find_true_runs,
)
from assaygrid.llm.workers import WorkerSingleton, map_text
from assaygrid.operators.arrays import to_matrix, to_vectors
from assaygrid.operators.joins import join_lookup
from assaygrid.workspace import spread, staged

# Each word yields four terms: its 4-, 6- and 8-letter prefixes, and the whole word.
_TERM_LENGTHS = (4, 6, 8, 2**31)
# Pseudo-count of non-toxic texts added to every term, to down-weight rare terms.
_NON_TOXIC_PRIOR = 2
# Pseudo-count of words added to every text, so that a single word cannot produce a high density.
_LENGTH_PRIOR = 50
# For each threshold, the features count the words whose highest term probability exceeds it.
_TOXICITY_THRESHOLDS = (0.35, 0.5, 0.65, 0.8)
_NUM_FEATURES = 2 * len(_TOXICITY_THRESHOLDS) + 1
_L2_PENALTY = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier; see :func:`train_toxicity_model`."""

    deobfuscator: Deobfuscator
    lexicon: WorkerSingleton
    weights: np.ndarray

    def score(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` for each row of ``docs``.

        The score depends only on the text. ``predicted`` is 1 if it is at least ``threshold``.
        Null text is scored as empty text, which has no toxic words. Duplicate rows and null ids
        are scored like any other row.
        """

        def score_texts(texts: pa.Array) -> pa.Array:
            features = self.lexicon.get().features(
                self.deobfuscator.restore_chunk(texts)
            )
            return pa.array(_sigmoid((features * self.weights).sum(axis=1)))

        scored = docs.select(
            "doc_id", map_text("text", score_texts, "double").alias("score")
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 10_000,
    max_terms: int = 200_000,
) -> ToxicityModel:
    """Train a model on at most ``sample_size`` documents, using the ``toxic`` flags in ``labels``.

    The character model is unsupervised and is fitted on all of ``docs``. Documents are sampled by
    a hash of ``doc_id``, and the model keeps the ``max_terms`` most toxic terms. Labels other than
    0 and 1 are ignored, a document with both labels is toxic, and identical texts are deduplicated.
    If there are no toxic examples, all scores are low.
    """
    deobfuscator = Deobfuscator(docs)
    by_doc = labels.where(col("toxic").isin(0, 1)).groupBy("doc_id")
    labelled = by_doc.agg(F.max("toxic").alias("toxic")).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    sampled = labelled.orderBy(xxhash64("doc_id"), "doc_id").limit(sample_size)
    examples = (
        deduplicate_by_id(
            join_lookup(docs.select("doc_id", "text"), sampled, ["doc_id"]), "doc_id"
        )
        .groupBy(deobfuscator.restore("text").alias("text"))
        .agg(F.max("toxic").alias("toxic"))
    )
    with staged(examples) as sample:
        sample = spread(sample)
        lexicon = WorkerSingleton(
            docs.sparkSession, _Lexicon, *_count_terms(sample, max_terms)
        )
        return ToxicityModel(deobfuscator, lexicon, _fit_weights(sample, lexicon))


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of term hashes with one row per word, and each text's row offsets."""
    code_points, offsets = padded_code_points(texts)
    letters = lowercase_letters(code_points)
    starts, ends = find_true_runs(letters > 0)
    bounds = ragged.lengths_to_offsets(ends - starts)
    sums = prefix_hashes(letters[letters > 0], bounds).view(np.int64)
    stops = np.minimum(bounds[:-1, None] + _TERM_LENGTHS, bounds[1:, None])
    return sums[stops] - sums[bounds[:-1, None]] + _TERM_LENGTHS, np.searchsorted(
        starts, offsets
    )


def _count_terms(sample: DataFrame, max_terms: int) -> list[np.ndarray]:
    """Return the most toxic terms with their toxic and total document frequencies."""

    def extract_terms(texts: pa.Array) -> pa.Array:
        terms, offsets = _terms(texts)
        distinct = [
            pd.unique(words.ravel()) for words in np.split(terms, offsets[1:-1])
        ]
        return pa.array(distinct, pa.list_(pa.int64()))

    probability = col("n_toxic") / (col("n_texts") + _NON_TOXIC_PRIOR)
    # Keep terms that pass the threshold once a single non-toxic text is left out. Otherwise that
    # text's leave-one-out features would differ from those of an unseen text.
    leave_one_out_total = greatest(col("n_texts") - 1, "n_toxic") + _NON_TOXIC_PRIOR
    term_counts = (
        sample.select(
            "toxic",
            explode(map_text("text", extract_terms, "array<bigint>")).alias("term"),
        )
        .groupBy("term")
        .agg(F.sum("toxic").alias("n_toxic"), count("*").alias("n_texts"))
        .where(col("n_toxic") / leave_one_out_total > min(_TOXICITY_THRESHOLDS))
        .orderBy(probability.desc(), "term")
        .limit(max_terms)
    )
    return [column.to_numpy() for column in term_counts.toArrow().columns]


class _Lexicon:
    def __init__(self, terms: np.ndarray, n_toxic: np.ndarray, n_texts: np.ndarray):
        self._terms = pd.Index(terms)
        self._n_toxic = n_toxic
        self._n_texts = n_texts

    def features(self, texts: pa.Array, label: int | None = None) -> np.ndarray:
        """Return each text's log count and density of words above each threshold, plus a bias term.

        For training texts, pass their ``label`` to exclude each text from the term counts
        (leave-one-out). Otherwise its rare words would leak the label.
        """
        terms, offsets = _terms(texts)
        term_indices = self._terms.get_indexer(terms.ravel())
        matches = np.flatnonzero(term_indices >= 0)
        n_toxic = self._n_toxic[term_indices[matches]] - (label or 0)
        n_texts = self._n_texts[term_indices[matches]] - (label is not None)
        probs = np.zeros(len(terms))
        np.maximum.at(
            probs, matches // len(_TERM_LENGTHS), n_toxic / (n_texts + _NON_TOXIC_PRIOR)
        )
        counts = np.column_stack(
            [
                ragged.row_sums(probs > cutoff, offsets)
                for cutoff in _TOXICITY_THRESHOLDS
            ]
        )
        hundreds_of_words = (np.diff(offsets)[:, None] + _LENGTH_PRIOR) / 100
        densities = counts / hundreds_of_words
        return np.column_stack(
            [np.log1p(counts), np.log1p(densities), np.ones(len(texts))]
        )


def _fit_weights(sample: DataFrame, lexicon: WorkerSingleton) -> np.ndarray:
    """Fit a ridge logistic regression by damped Newton steps, collecting only the features."""

    def featurize(label: int) -> DataFrame:
        def extract_features(texts: pa.Array) -> pa.Array:
            return to_vectors(lexicon.get().features(texts, label))

        features = map_text("text", extract_features, "array<double>").alias("features")
        return sample.where(col("toxic") == label).select("toxic", features)

    examples = featurize(0).union(featurize(1)).toArrow()
    # Regularize towards a model that predicts non-toxic for every text.
    prior = np.append(np.zeros(_NUM_FEATURES - 1), -3.0)
    if not len(examples):
        return prior
    features = to_matrix(examples["features"])
    labels = examples["toxic"].to_numpy()
    weights = prior.copy()
    while True:
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) + _L2_PENALTY * (weights - prior)
        hessian = (features.T * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(_NUM_FEATURES), gradient)
        max_logit_change = np.abs(features @ step).max()
        if max_logit_change < 1e-8:
            return weights
        weights -= step / max(max_logit_change, 1.0)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
