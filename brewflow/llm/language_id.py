"""Nearest-centroid language identification with several centroids per language.

Each text is encoded as an L2-normalized TF-IDF vector of hashed character n-grams. Spherical k-means clusters each
language's training vectors, so that different scripts, registers and lengths get their own centroids. A text is assigned
the language of the centroid with the highest cosine similarity, and is rejected if it is outside that language's radius.
"""

import math
import sys
import unicodedata
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewflow.llm.arrays import hash_ngrams
from brewflow.llm.steps import lot, stored, to_utf8_bytes, with_udf_columns

UNDETERMINED = "und"

GRAM_LENGTHS = (1, 2, 3)
FEATURE_BITS = 14
NUM_FEATURES = 2**FEATURE_BITS

# The model is broadcast; at 64 KiB per centroid, this keeps it within 128 MiB.
MAX_CENTROIDS = 2_048

_OTHER, _MARK, _LETTER = range(3)
_MAX_ITERATIONS = 50


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``centroids`` has a column per entry of ``languages`` and ``radii``, and a row per ``idf`` entry."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: list[float]


def fit_languages(
    docs: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 800,
    radius_quantile: float = 0.99,
) -> LanguageModel:
    """Fit a model on the full ``text`` and the ``lang`` of at most ``sample_per_language`` documents per language.

    Documents are sampled by a hash of ``doc_id`` and deduplicated. A language's radius is the ``radius_quantile``
    quantile of the cosine distances from its sampled texts to their nearest centroid. Rows with a null in any of the
    three columns, or with no letters, are ignored; if no rows remain, the model has no languages.
    """
    labelled = docs.select(
        "doc_id", F.col("lang").cast("string"), to_utf8_bytes().alias("text")
    ).dropna()
    sampled_ids = _draw_sample(
        labelled, sample_per_language, MAX_CENTROIDS // centroids_per_language
    )
    texts = labelled.join(F.broadcast(sampled_ids), ["doc_id", "lang"], "semi")
    featurize = partial(_count_ngrams, _build_char_class_table())
    featurized = with_udf_columns(
        texts, featurize, ["text"], "features array<long>, weights array<float>"
    )
    sample = stored(
        featurized.drop("text")
        .filter(F.size("features") > 0)
        .dropDuplicates(["doc_id", "lang"])
    )

    feature_counts = (
        sample.select(F.explode("features").alias("feature"))
        .groupBy("feature")
        .count()
        .toArrow()
    )
    doc_freq = np.zeros(NUM_FEATURES)
    doc_freq[feature_counts["feature"].to_numpy()] = feature_counts["count"].to_numpy()
    idf = (1 + np.log((1 + sample.count()) / (1 + doc_freq))).astype(np.float32)

    def fit_centroids(group: pa.Table) -> pa.Table:
        vectors = _build_tfidf_vectors(group.sort_by("doc_id"), idf)
        lang_centroids = _spherical_k_means(vectors, centroids_per_language)
        radius = float(
            np.quantile(
                1 - (vectors @ lang_centroids.T).max(axis=1),
                radius_quantile,
                method="higher",
            )
        )
        shared = {"lang": group["lang"][0].as_py(), "radius": radius}
        return pa.Table.from_pylist(
            [{**shared, "centre": centroid} for centroid in lang_centroids]
        )

    clusters = sample.groupBy("lang").applyInArrow(
        fit_centroids, "lang string, radius double, centre array<float>"
    )
    rows = sorted(clusters.collect())
    centroids = np.array([row.centre for row in rows], np.float32).reshape(
        -1, NUM_FEATURES
    )
    return LanguageModel(
        idf,
        centroids.T.copy(),
        [row.lang for row in rows],
        [row.radius for row in rows],
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` (the nearest centroid's language), ``score`` (its cosine similarity) and ``rejected``.

    Only ``text`` is read, without truncation, so duplicate rows get the same result. A rejected text still reports its
    nearest language. Ties go to the language that sorts first. If the text is null or has no letters, or the model has
    no languages, the row is labelled ``und``, scores 0 and is rejected. Other columns pass through unless an output
    column overwrites them. Empty input yields empty output.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        {**vars(model), "kinds": _build_char_class_table()}
    )
    return with_udf_columns(
        docs,
        partial(_classify, shared),
        [to_utf8_bytes()],
        "lang_pred string, score double, rejected boolean",
    )


def _draw_sample(
    labelled: DataFrame, sample_size: int, max_languages: int
) -> DataFrame:
    """Sample the ids with the smallest hashes per language, prefiltering by a threshold so few extra rows are ranked."""
    ids = stored(labelled.select("doc_id", "lang"))
    lang_counts = stored(ids.groupBy("lang").count())
    if lang_counts.count() > max_languages:
        raise ValueError(
            f"At most {max_languages} languages fit into a model of {MAX_CENTROIDS} centroids"
        )
    threshold = (sample_size + 4 * math.sqrt(sample_size) + 16) / F.col("count")
    candidates = (
        ids.join(F.broadcast(lang_counts), "lang")
        .filter(lot("doc_id") < threshold)
        .distinct()
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(lot("doc_id"), "doc_id")
    )
    return (
        candidates.withColumn("place", rank)
        .filter(F.col("place") <= sample_size)
        .select("doc_id", "lang")
    )


def _classify(shared: Broadcast, text: bytes | None) -> tuple:
    model = shared.value
    features, weights = _count_ngrams(model["kinds"], text)
    if not len(features) or not model["languages"]:
        return UNDETERMINED, 0.0, True
    similarities = _l2_normalize(weights * model["idf"][features]) @ model[
        "centroids"
    ].take(features, axis=0)
    nearest = similarities.argmax()
    score = min(float(similarities[nearest]), 1.0)
    # The tolerance allows for float32 rounding error.
    return (
        model["languages"][nearest],
        round(score, 6),
        1 - score > model["radii"][nearest] + 1e-5,
    )


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table that classifies each code point as a letter, a combining mark or neither."""
    char_classes = {"L": _LETTER, "M": _MARK}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.array(
        [char_classes.get(category[0], _OTHER) for category in categories], np.uint8
    )


def _count_ngrams(
    kinds: np.ndarray, text: bytes | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return feature indices and sublinear term frequencies, after lowercasing and collapsing separators to one space."""
    code_points = np.frombuffer(
        f" {(text or b'').decode(errors='replace').lower()} ".encode("utf-32-le"),
        np.uint32,
    )
    char_classes = kinds.take(code_points)
    if char_classes.max() < _LETTER:
        return np.empty(0, np.int64), np.empty(0, np.float32)
    in_word = char_classes != _OTHER
    normalized = np.where(in_word, code_points, ord(" "))[
        in_word | np.append(True, in_word[:-1])
    ].astype(np.uint64)
    hashes = np.concatenate(
        [hash_ngrams(normalized, length) for length in GRAM_LENGTHS]
    )
    counts = np.bincount((hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64))
    features = np.flatnonzero(counts > 0)
    return features, 1 + np.log(counts[features], dtype=np.float32)


def _l2_normalize(vector: np.ndarray) -> np.ndarray:
    return vector / np.linalg.norm(vector)


def _build_tfidf_vectors(sample: pa.Table, idf: np.ndarray) -> np.ndarray:
    vectors = np.zeros((sample.num_rows, NUM_FEATURES), np.float32)
    for vector, features, weights in zip(
        vectors, sample["features"], sample["weights"]
    ):
        indices = features.values.to_numpy()
        vector[indices] = _l2_normalize(weights.values.to_numpy() * idf[indices])
    return vectors


def _spherical_k_means(vectors: np.ndarray, k: int) -> np.ndarray:
    """Fit up to ``k`` unit-length centroids, initialized from the mean direction and k-means++ style sampling."""
    rng = np.random.default_rng(0)
    centroids = _l2_normalize(vectors.sum(axis=0))[None]
    while len(centroids) < min(k, len(vectors)):
        distances = np.maximum(
            1 - (vectors @ centroids.T).max(axis=1).astype(float), 1e-12
        )
        centroids = np.vstack(
            [
                centroids,
                vectors[rng.choice(len(vectors), p=distances / distances.sum())],
            ]
        )
    labels = None
    for _ in range(_MAX_ITERATIONS):
        prev_labels, labels = labels, (vectors @ centroids.T).argmax(axis=1)
        if np.array_equal(prev_labels, labels):
            break
        centroids = np.array(
            [
                _l2_normalize((labels == cluster) @ vectors)
                for cluster in np.unique(labels)
            ]
        )
    return centroids
