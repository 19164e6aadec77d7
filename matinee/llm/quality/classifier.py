"""NBSVM quality classifier: a support vector machine on naive Bayes features (Wang and Manning, 2012).

Each binary n-gram feature is scaled by its log-count ratio between positive (good) and negative (bad) texts, and a
linear model with hinge loss is fitted to the scaled vectors.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    pmod,
    size,
    xxhash64,
)

from matinee.batches import flatten_lists
from matinee.llm.quality.ngrams import NUM_FEATURES, extract_hashed_features
from matinee.llm.ragged import (
    as_lists,
    lengths_to_offsets,
    value_lengths,
    map_texts,
    parent_indices,
)
from matinee.workspace import materialize, release

# A text exactly on the margin scores 0.95 or 0.05.
_LOG_ODDS_AT_MARGIN = 3.0
_MAX_EPOCHS = 100
_GRADIENT_TOLERANCE = 0.01
_SAMPLING_BUCKETS = 4096


@dataclass(frozen=True)
class QualityClassifier:
    """An NBSVM model with ``NUM_FEATURES`` log-count ratios and weights (2 MB in total) and a bias."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        most_labels: int = 100_000,
        most_entries: int = 8_000_000,
        min_doc_freq: int = 5,
        cost: float = 1.0,
    ) -> QualityClassifier:
        """Train on the texts in ``docs`` whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``.

        The ratios are computed on a random sample of up to ``most_labels`` labelled documents. The weights are
        fitted on a subsample with at most ``most_entries`` feature entries in total, which bounds solver memory at
        eight bytes per entry. Features found in fewer than ``min_doc_freq`` texts are ignored. ``cost`` is the
        weight of the hinge loss (the SVM's C parameter).

        Null ids, null labels and ids with conflicting labels are ignored, and duplicate rows count once. With no
        examples, every text scores 0.5. With only one class, every text is assigned to that class. Raises
        ``ValueError`` if there are examples but ``most_entries`` leaves the subsample empty.
        """
        examples_df = materialize(_build_training_examples(docs, labels, most_labels))
        ratios = _log_count_ratios(examples_df, min_doc_freq)
        sample = (
            _sample_within_budget(examples_df, most_entries).toArrow().sort_by("draw")
        )
        budget_too_small = not sample.num_rows and not examples_df.isEmpty()
        release(examples_df)
        if budget_too_small:
            raise ValueError(
                f"most_entries={most_entries:,} leaves no example to fit the weights on; raise it."
            )
        features = flatten_lists(sample["features"])
        offsets = lengths_to_offsets(value_lengths(sample["features"]))
        row_features = [features[start:end] for start, end in pairwise(offsets)]
        rows = [
            (indices, ratios[indices] / (np.linalg.norm(ratios[indices]) or 1))
            for indices in row_features
        ]
        weights, bias = dual_coordinate_descent(
            rows, 2 * sample["label"].to_numpy() - 1, NUM_FEATURES, cost
        )
        return cls(ratios, weights.astype(np.float32), bias)

    def score(self, text: Column | str = "text") -> Column:
        """Return a score in [0, 1], where 0.5 or more predicts label 1. Null or empty text uses only the bias."""
        ratios = self.ratios
        weights = self.weights
        bias = self.bias

        def score_batch(texts: pa.Array) -> pa.Array:
            features, offsets = extract_hashed_features(texts)
            text_indices = parent_indices(offsets)
            values = ratios[features]
            norms = np.sqrt(np.bincount(text_indices, values * values, len(texts)))
            dot_products = np.bincount(
                text_indices, values * weights[features], len(texts)
            )
            margins = dot_products / np.where(norms > 0, norms, 1) + bias
            return pa.array((1 + np.tanh(margins * _LOG_ODDS_AT_MARGIN / 2)) / 2)

        return map_texts(score_batch, "double", text)

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Return the rows whose ``text`` scores at least 0.5, including duplicates. Other columns pass through."""
        return docs.filter(self.score() >= 0.5)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single-row Parquet table, overwriting any existing one."""
        model = pa.table(
            {"ratios": [self.ratios], "weights": [self.weights], "bias": [self.bias]}
        )
        spark.createDataFrame(model).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityClassifier:
        """Load a model written by ``save``."""
        model = spark.read.parquet(path).toArrow()
        return cls(
            flatten_lists(model["ratios"]),
            flatten_lists(model["weights"]),
            model["bias"][0].as_py(),
        )


def dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]],
    signed_labels: np.ndarray,
    num_features: int,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM by dual coordinate descent (Hsieh et al., 2008) and return its weights and bias.

    Minimises half the squared norm of the weights and bias plus ``cost`` times the hinge loss. Each row is a sparse
    vector, given as distinct feature indices and their values. Each step solves exactly for one row's dual
    variable, clipped to [0, ``cost``], and updates the weights accordingly.
    """
    weights = np.zeros(num_features)
    bias = 0.0
    duals = np.zeros(len(rows))
    hessian_diag = [float(values @ values) + 1 for _, values in rows]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for i in rng.permutation(len(rows)):
            features, values = rows[i]
            gradient = signed_labels[i] * (weights[features] @ values + bias) - 1
            new_dual = min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost)
            if new_dual != duals[i]:
                step = (new_dual - duals[i]) * signed_labels[i]
                weights[features] += step * values
                bias, duals[i], max_gradient = (
                    bias + step,
                    new_dual,
                    max(max_gradient, abs(gradient)),
                )
        if max_gradient < _GRADIENT_TOLERANCE:
            break
    return weights, float(bias)


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, most_labels: int
) -> DataFrame:
    """Sample labelled documents and return their ``features``, ``label`` and a pseudorandom sort key, ``draw``."""
    valid_labels_df = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
    )
    matched = valid_labels_df.join(docs.select("doc_id").distinct(), "doc_id", "semi")
    sampled = (
        matched.select("doc_id", "label", xxhash64("doc_id").alias("draw"))
        .orderBy("draw")
        .limit(most_labels)
    )

    def featurize(texts: pa.Array) -> pa.Array:
        return as_lists(*extract_hashed_features(texts))

    labelled_df = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    features_df = labelled_df.select(
        "draw", "label", map_texts(featurize, "array<int>", "text").alias("features")
    )
    return features_df.groupBy("draw", "label").agg(F.max("features").alias("features"))


def _log_count_ratios(examples_df: DataFrame, min_doc_freq: int) -> np.ndarray:
    exploded_df = examples_df.select("label", explode("features").alias("feature"))
    counts_df = exploded_df.groupBy("feature").agg(
        F.sum("label").alias("good"), count("*").alias("all")
    )
    table = counts_df.filter(col("all") >= min_doc_freq).toArrow()
    pos = table["good"].to_numpy()
    neg = table["all"].to_numpy() - pos
    ratios = np.zeros(NUM_FEATURES, np.float32)
    if pos.any() and neg.any():
        # Smoothing in proportion to class size keeps uninformative features at 0, regardless of class imbalance.
        prior = 2 / (pos.sum() + neg.sum())
        ratios[table["feature"].to_numpy()] = np.log(
            (pos / pos.sum() + prior) / (neg / neg.sum() + prior)
        )
    return ratios


def _sample_within_budget(examples_df: DataFrame, most_entries: int) -> DataFrame:
    """Hash the examples into buckets and keep the leading buckets that total at most ``most_entries`` features."""
    # Rehash ``draw``: the sampled values are the smallest hashes, so they share their leading bits.
    bucket = pmod(xxhash64("draw", lit(1)), lit(_SAMPLING_BUCKETS))
    bucket_sizes = (
        examples_df.groupBy(bucket.alias("lot"))
        .agg(F.sum(size("features")).alias("entries"))
        .toArrow()
    )
    cumulative_entries = np.bincount(
        bucket_sizes["lot"].to_numpy(), bucket_sizes["entries"].to_numpy()
    ).cumsum()
    return examples_df.filter(
        bucket < int(cumulative_entries.searchsorted(most_entries, "right"))
    )
