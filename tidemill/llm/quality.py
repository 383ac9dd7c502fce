"""Score document quality with a Bradley-Terry model of pairwise preferences, thresholded at a corpus quantile.

A document's *strength* is a weighted sum of its text features. The probability that one document is preferred to
another is the sigmoid of their strength difference. Text is scanned once; all later stages process only the features.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    row_number,
    xxhash64,
    zip_with,
)

from tidemill.functions.columns import add_up
from tidemill.llm.optimize import fit_logistic_regression
from tidemill.llm.ragged import to_list_array, parent_indices, run_bounds
from tidemill.llm.words import Words, apply_words_udf
from tidemill.operators.relational import union_all
from tidemill.storage import materialize

# The fraction of a text's bytes in each of these classes is used as a feature.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_feeds": b"\n",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "brackets_and_quotes": b"()[]{}<>\"'`",
    "symbols": b"#$%&*+-/=@\\^_|~",
}
FEATURES = (
    *_BYTE_CLASSES,
    "short_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_triples",
    "log_words",
    "log_word_length",
)

# Bin width and clipping limit for strengths. Together they bound the size of the histogram used for quantiles.
_STEP, _LIMIT = 1 / 256, 256.0


def extract_text_features(documents: DataFrame) -> DataFrame:
    """Return doc_id and a ``features`` vector in ``FEATURES`` order for each row. Null text is treated as empty."""
    return documents.select(
        "doc_id", apply_words_udf(_features, "array<double>").alias("features")
    )


def preferences_from_labels(
    labels: DataFrame, max_per_label: int = 20_000, rivals: int = 4
) -> DataFrame:
    """Build (winner_id, loser_id) pairs from (doc_id, label) rows, where the winner has label 1 and the loser 0.

    Up to ``max_per_label`` documents per class are sampled by hash. Each majority-class document is paired round-robin
    with ``rivals`` minority-class documents, so every sampled document is used. Rows with a null id or label are ignored.
    """
    sort_keys = [xxhash64("doc_id"), "doc_id"]
    valid_df = labels.select("doc_id", "label").dropna().distinct()
    sampled_df = union_all(
        valid_df.filter(col("label") == label).orderBy(*sort_keys).limit(max_per_label)
        for label in (0, 1)
    )
    sampled_df = materialize(
        sampled_df.withColumn(
            "seat",
            row_number().over(Window.partitionBy("label").orderBy(*sort_keys)) - 1,
        )
    )
    class_counts = sampled_df.agg(
        count_if(col("label") == 0), count_if(col("label") == 1)
    ).first()
    majority_label = int(class_counts[1] >= class_counts[0])
    join_keys = array(
        *[
            (col("seat") * rivals + offset) % max(min(class_counts), 1)
            for offset in range(rivals)
        ]
    )
    majority_df = sampled_df.filter(col("label") == majority_label).select(
        "doc_id", explode(array_distinct(join_keys)).alias("seat")
    )
    minority_df = sampled_df.filter(col("label") != majority_label).select(
        col("doc_id").alias("rival_id"), "seat"
    )
    pairs_df = majority_df.join(minority_df, "seat").select(
        *(["doc_id", "rival_id"] if majority_label else ["rival_id", "doc_id"])
    )
    return pairs_df.toDF("winner_id", "loser_id")


def fit_bradley_terry(
    features: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 100_000,
    l2: float = 1.0,
) -> np.ndarray:
    """Fit weights that minimize logistic loss on the feature differences of up to ``max_pairs`` hash-sampled pairs.

    For a duplicate doc_id, the feature vector that sorts first is used. If there are no pairs, all weights are zero.
    """
    pairs_df = preferences.select("winner_id", "loser_id").dropna()
    pairs_df = materialize(
        pairs_df.orderBy(xxhash64(*pairs_df.columns), *pairs_df.columns).limit(
            max_pairs
        )
    )
    ids_df = pairs_df.select(
        explode(array(*pairs_df.columns)).alias("doc_id")
    ).distinct()
    vectors_df = (
        features.join(broadcast(ids_df), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("features"))
    )
    pairs_df = pairs_df.join(vectors_df.toDF("winner_id", "winner"), "winner_id").join(
        vectors_df.toDF("loser_id", "loser"), "loser_id"
    )
    feature_diff = zip_with("winner", "loser", lambda winner, loser: winner - loser)
    diff_table = pairs_df.select(
        "winner_id", "loser_id", feature_diff.alias("lead")
    ).toArrow()
    if not len(diff_table):
        return np.zeros(len(FEATURES))
    diffs = diff_table.sort_by([("winner_id", "ascending"), ("loser_id", "ascending")])[
        "lead"
    ].combine_chunks()
    diffs = diffs.flatten().to_numpy().reshape(-1, len(FEATURES))
    scales = np.sqrt(np.mean(diffs**2, axis=0)).clip(min=0.01)
    return fit_logistic_regression(diffs / scales, l2) / scales


def strength(weights: np.ndarray) -> Column:
    """Compute the clipped Bradley-Terry strength for rows produced by ``extract_text_features``."""
    weighted_sum = add_up(
        col("features")[i] * float(weight) for i, weight in enumerate(weights)
    )
    return greatest(least(weighted_sum, lit(_LIMIT)), lit(-_LIMIT))


def score_quality(
    documents: DataFrame,
    preferences: DataFrame,
    reject: float | DataFrame,
    pass_mark: float = 0.5,
    max_pairs: int = 100_000,
) -> DataFrame:
    """Return doc_id, ``strength``, a ``score`` in [0, 1] that increases with strength and a ``kept`` flag for each row.

    The threshold is a quantile of all strengths and maps to a score of ``pass_mark``. ``reject`` is either the fraction
    of rows below the threshold, or (doc_id, label) rows used to choose the fraction with the fewest misclassifications.
    Rows in the same strength bin (width 1/256) are kept or rejected together; if the fraction would split a bin, fewer
    rows are rejected.
    """
    features = materialize(extract_text_features(documents))
    strengths_df = features.select(
        "doc_id",
        strength(fit_bradley_terry(features, preferences, max_pairs)).alias("strength"),
    )
    odds_against = (
        (1 - pass_mark) / pass_mark * exp(_cut(strengths_df, reject) - col("strength"))
    )
    scored_df = strengths_df.withColumn("score", 1 / (1 + odds_against))
    return scored_df.withColumn("kept", col("score") >= pass_mark)


def _cut(strengths_df: DataFrame, reject: float | DataFrame) -> float:
    """Return the strength threshold, midway between the highest rejected bin and the lowest kept bin."""
    binned_df = strengths_df.withColumn("step", floor(col("strength") / _STEP))
    histogram = binned_df.groupBy("step").count().toArrow().sort_by("step")
    bins = histogram["step"].to_numpy()
    counts = histogram["count"].to_numpy()
    if not len(bins):
        return 0.0
    gap_starts = np.append(bins[0] - 1, bins + 1)
    gap_ends = np.append(bins, bins[-1] + 2)
    cdf = np.append(0, np.cumsum(counts)) / counts.sum()
    if isinstance(reject, DataFrame):
        labelled_df = binned_df.join(
            reject.select("doc_id", "label").filter("label IN (0, 1)").distinct(),
            "doc_id",
        )
        net_positives = (
            labelled_df.groupBy("step")
            .agg(F.sum(2 * col("label") - 1).alias("good"))
            .toArrow()
        )
        error_deltas = np.zeros(len(cdf))
        error_deltas[np.searchsorted(bins, net_positives["step"].to_numpy()) + 1] = (
            net_positives["good"].to_numpy()
        )
        reject = (
            cdf[np.lexsort((gap_starts - gap_ends, np.cumsum(error_deltas)))[0]]
            if len(net_positives)
            else 0.0
        )
    split_idx = np.searchsorted(cdf, reject, "right") - 1
    return float(gap_starts[split_idx] + gap_ends[split_idx]) / 2 * _STEP


def _features(words: Words) -> pa.Array:
    """Compute each text's feature vector. Ratios are square-root transformed to amplify rare character classes."""
    n_texts = len(words.bounds) - 1
    doc_indices = parent_indices(words.bounds)
    n_words = np.diff(words.bounds)
    word_lengths = words.ends - words.starts
    text_ranges = zip(words.text_bounds, words.text_bounds[1:] - 1)
    byte_counts = np.stack(
        [
            np.bincount(words.data[start:end], minlength=256)
            for start, end in text_ranges
        ]
    )
    n_bytes = byte_counts.sum(axis=1).clip(min=1)

    def mean_per_word(
        doc_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(doc_indices, weights, n_texts) / n_words.clip(min=1)

    def count_values(
        doc_indices: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the document index and count of each distinct (document, value) pair. Values must fit in 40 bits."""
        keys = np.sort(doc_indices << 40 | values)
        bounds = run_bounds(keys)
        return keys[bounds[:-1]] >> 40, np.diff(bounds)

    codes = words.codes.astype(np.int64)
    unigram_docs, unigram_counts = count_values(doc_indices, codes)
    top_word_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(top_word_counts, unigram_docs, unigram_counts)
    repeats_previous = (codes[1:] == codes[:-1]) & (doc_indices[1:] == doc_indices[:-1])
    in_same_doc = doc_indices[2:] == doc_indices[:-2]
    bigrams = (
        pa.array(codes[:-2] << 32 | codes[1:-1])
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    trigrams = (
        pa.array(bigrams << 32 | codes[2:]).dictionary_encode().indices.to_numpy()
    )
    trigram_docs, trigram_counts = count_values(
        doc_indices[2:][in_same_doc], trigrams[in_same_doc]
    )
    ratios = [
        byte_counts[:, list(byte_class)].sum(axis=1) / n_bytes
        for byte_class in _BYTE_CLASSES.values()
    ]
    ratios += [
        mean_per_word(doc_indices[word_lengths <= 3]),
        mean_per_word(unigram_docs),
        top_word_counts / n_words.clip(min=1),
    ]
    ratios += [
        mean_per_word(doc_indices[1:][repeats_previous]),
        mean_per_word(trigram_docs, trigram_counts - 1),
    ]
    feature_matrix = np.column_stack(
        [
            *np.sqrt(ratios),
            np.log1p(n_words),
            np.log1p(mean_per_word(doc_indices, word_lengths)),
        ]
    )
    return to_list_array(feature_matrix.ravel(), np.arange(n_texts + 1) * len(FEATURES))
