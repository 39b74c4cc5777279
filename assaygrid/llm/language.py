"""Hierarchical language identification: predict the family, then the language within it.

Both stages use majority voting among one-vs-one linear SVMs over hashed character n-grams. The
classifier for two related languages is trained on those two only, so its weights concentrate on
the few features that distinguish them.
"""

import math
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, xxhash64

from assaygrid.llm.ragged import chunk_slices
from assaygrid.llm.texts import lowercase_letters, padded_code_points
from assaygrid.llm.workers import map_text, to_struct_array, sanitize_text
from assaygrid.operators.arrays import to_matrix, to_vectors
from assaygrid.operators.joins import join_lookup
from assaygrid.operators.ordering import top_n_per_group
from assaygrid.operators.skew import repartition_for_fan_out
from assaygrid.sources.tables import create_local_df
from assaygrid.workspace import staged

UNDETERMINED = "und"

# Groups of closely related languages, by ISO 639-1 code.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
}

_FEATURE_BITS = 13
_NUM_FEATURES = 2**_FEATURE_BITS
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_BYTES, _CHUNK_ROWS = 2**18, 128
_MAX_MODEL_BYTES = 2**27

# Augment each training text with one excerpt per word count, so the model handles short texts.
_EXCERPT_WORDS = (2, 6)
_SVM_COST = 1.0
_TOLERANCE = 0.1
# Sigmoid slope for converting margins to scores: the target margin of 1 maps to 0.98.
_SCORE_SLOPE = 4.0

Families = Mapping[str, Sequence[str]]
_Example = tuple[np.ndarray, np.ndarray, float]


class LanguageModel:
    """A trained model: its languages grouped by family, and one weight row per classifier."""

    def __init__(self, families: Families, weights: np.ndarray):
        self.families, self.weights = families, weights

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, ``score`` and ``family`` for each row of ``docs``.

        Predictions depend only on the text. The score, in [0, 1], increases with the predicted
        class's minimum margin at each stage. Ties are broken by the larger margin sum, then
        alphabetically. Null texts and texts without letters get ``und``, score 0 and a null
        family, as do all texts if the model is empty. Duplicate rows and null ids get no special
        handling.
        """
        families = self.families
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)
        prediction = map_text(
            "text",
            lambda texts: _predict(families, weights.value, texts),
            "lang_pred string, score double, family string",
            _CHUNK_BYTES,
            _CHUNK_ROWS,
        )
        return docs.select("doc_id", prediction.alias("verdict")).select(
            "doc_id", "verdict.*"
        )


def train_language_model(
    docs: DataFrame, sample_size: int = 1000, families: Families = LANGUAGE_FAMILIES
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, using up to ``sample_size`` documents per language.

    Documents are sampled by a hash of ``doc_id`` and deduplicated by id. Rows with a null id, a
    null language or no letters are ignored. A language missing from ``families`` forms its own
    family. Each classifier is trained in a separate task.
    """
    with staged(_sample_per_language(docs, sample_size)) as sample:
        languages = [row.lang for row in sample.select("lang").distinct().collect()]
        model_families = _group_by_family(languages, families)
        if (
            4 * _NUM_FEATURES * sum(_count_classifiers(model_families))
            > _MAX_MODEL_BYTES
        ):
            raise ValueError(
                "The model is too large to broadcast; group its languages in families"
            )
        return LanguageModel(
            model_families,
            _train_classifiers(sample, _one_vs_one_pairs(model_families)),
        )


def _sample_per_language(docs: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` documents per language.

    Each language is first downsampled to about twice that size, so that no single task receives
    all of a large language's rows.
    """
    labelled = docs.select("doc_id", "lang", "text").dropna(subset=["doc_id", "lang"])
    strides = labelled.groupBy("lang").agg(
        ceil(count("*") / (2 * sample_size)).alias("step")
    )
    id_hash = xxhash64("doc_id")
    downsampled = join_lookup(labelled, strides, ["lang"]).filter(
        id_hash % col("step") == 0
    )
    texts = downsampled.groupBy("doc_id", "lang").agg(F.max("text").alias("text"))
    return top_n_per_group(
        texts.filter(col("text").rlike(r"\p{L}")), ["lang"], [id_hash], sample_size
    )


def _group_by_family(languages: Sequence[str], families: Families) -> Families:
    language_to_family = {
        language: family for family, members in families.items() for language in members
    }
    grouped = {}
    for language in sorted(languages):
        grouped.setdefault(language_to_family.get(language, language), []).append(
            language
        )
    return dict(sorted(grouped.items()))


def _one_vs_one_pairs(families: Families) -> list[tuple[Sequence[str], Sequence[str]]]:
    """Return each classifier's two classes: family pairs, then language pairs in each family."""
    class_pairs = list(combinations(families.values(), 2))
    for members in families.values():
        class_pairs += combinations([[language] for language in members], 2)
    return class_pairs


def _count_classifiers(families: Families) -> list[int]:
    """Return the number of family-level classifiers, followed by the number within each family."""
    return [math.comb(len(classes), 2) for classes in (families, *families.values())]


def _train_classifiers(sample: DataFrame, class_pairs: list[tuple]) -> np.ndarray:
    if not class_pairs:
        return np.zeros((0, _NUM_FEATURES), np.float32)
    label_rows = [
        (language, classifier_id, label)
        for classifier_id, class_pair in enumerate(class_pairs)
        for members, label in zip(class_pair, (1.0, -1.0))
        for language in members
    ]
    labels = create_local_df(
        sample.sparkSession, label_rows, "lang string, machine int, sign double"
    )
    examples = sample.withColumn("text", sanitize_text("text")).join(
        broadcast(labels), "lang"
    )
    by_classifier = repartition_for_fan_out(examples, "machine").groupBy("machine")
    trained = by_classifier.applyInArrow(
        _train_classifier, "machine int, weights array<float>"
    )
    return to_matrix(trained.toArrow().sort_by("machine")["weights"])


def _train_classifier(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("doc_id")
    rng = np.random.default_rng(0)
    examples = []
    for chunk in chunk_slices(
        pc.binary_length(rows["text"]).to_numpy(), _CHUNK_BYTES, _CHUNK_ROWS
    ):
        texts = rows["text"][chunk].to_pylist()
        excerpts = (
            [_random_excerpt(text, n_words, rng) for text in texts]
            for n_words in _EXCERPT_WORDS
        )
        for variant in (texts, *excerpts):
            for features, label in zip(
                _extract_features(pa.array(variant)), rows["sign"][chunk].to_pylist()
            ):
                indices = np.flatnonzero(features)
                examples.append((indices, features[indices], label))
    weights = _fit_svm(examples, rng).astype(np.float32)
    return pa.table(
        {"machine": rows["machine"][:1], "weights": to_vectors(weights[None])}
    )


def _random_excerpt(text: str, n_words: int, rng: np.random.Generator) -> str:
    words = text.split()
    start = rng.integers(max(len(words) - n_words, 0) + 1)
    return " ".join(words[start : start + n_words])


def _fit_svm(examples: list[_Example], rng: np.random.Generator) -> np.ndarray:
    """Minimise the squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(_NUM_FEATURES)
    duals = np.zeros(len(examples))
    ridge = 0.5 / _SVM_COST
    max_violation = np.inf
    while max_violation > _TOLERANCE:
        max_violation = 0.0
        for i in rng.permutation(len(examples)):
            indices, values, label = examples[i]
            gradient = label * (weights[indices] @ values) - 1 + ridge * duals[i]
            if gradient < 0 or duals[i] > 0:
                # Feature vectors have an L2 norm of at most 1, which bounds the curvature.
                step = max(-gradient / (1 + ridge), -duals[i])
                duals[i] += step
                weights[indices] += step * label * values
                max_violation = max(max_violation, abs(gradient))
    return weights


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of the relative frequencies of hashed character 1- to 3-grams.

    A text without letters gets an all-zero vector.
    """
    code_points, offsets = padded_code_points(texts)
    letters = lowercase_letters(code_points)
    positions = np.flatnonzero(letters)
    n_letters = np.diff(np.searchsorted(positions, offsets))
    row_starts = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS, n_letters
    )
    hashes = np.zeros(len(positions), np.uint32)
    flat_indices = []
    for shift in (0, 1, -1):
        hashes = (hashes + letters.take(positions + shift) + 1) * _NGRAM_HASH_MULTIPLIER
        flat_indices.append(row_starts | hashes >> (32 - _FEATURE_BITS))
    counts = np.bincount(
        np.concatenate(flat_indices), minlength=len(texts) * _NUM_FEATURES
    )
    totals = np.maximum(len(flat_indices) * n_letters, 1).astype(np.float32)
    return np.sqrt(
        counts.astype(np.float32).reshape(-1, _NUM_FEATURES) / totals[:, None]
    )


def _predict(
    families: Families, weights: np.ndarray, texts: pa.Array
) -> pa.StructArray:
    languages = np.full(len(texts), UNDETERMINED, object)
    family_names = np.full(len(texts), None)
    scores = np.zeros(len(texts))
    features = _extract_features(texts)
    if families:
        family_weights, *language_weights = np.split(
            weights, np.cumsum(_count_classifiers(families))
        )
        family_idx, family_score = _vote(features @ family_weights.T, len(families))
        has_letters = features.any(axis=1)
        for i, (family, members) in enumerate(families.items()):
            mask = has_letters & (family_idx == i)
            language_idx, language_score = _vote(
                features[mask] @ language_weights[i].T, len(members)
            )
            languages[mask], family_names[mask] = (
                np.array(members, object)[language_idx],
                family,
            )
            scores[mask] = family_score[mask] * language_score
    to_strings = partial(pa.array, type=pa.string())
    return to_struct_array(
        lang_pred=to_strings(languages), score=scores, family=to_strings(family_names)
    )


def _vote(margins: np.ndarray, n_classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's class with the most pairwise votes, and a score from its minimum margin."""
    pairwise = np.zeros((len(margins), n_classes, n_classes))
    first, second = np.triu_indices(n_classes, 1)
    pairwise[:, first, second], pairwise[:, second, first] = margins, -margins
    predicted = (
        (pairwise > 0).sum(axis=2) + np.arctan(pairwise.sum(axis=2)) / np.pi
    ).argmax(axis=1)
    pairwise[:, range(n_classes), range(n_classes)] = np.inf
    min_margin = pairwise[np.arange(len(margins)), predicted].min(axis=1)
    return predicted, 0.5 + 0.5 * np.tanh(_SCORE_SLOPE * min_margin / 2)
