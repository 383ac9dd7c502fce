"""Detect toxic spans and documents with a word-level conditional random field (CRF).

The CRF is trained on a bounded sample of labelled words, then applied to every text without a shuffle. If only
document labels are available, word labels are inferred from them first. A document's score is a logistic function of
the maximum, sum and mean of its words' marginal probabilities, so the training labels determine whether a single toxic
word is enough to flag a long text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, xxhash64

from tidemill.llm.corpus import select_id_and_text
from tidemill.llm.crf import SpanTagger, feature_names, fit_tagger
from tidemill.llm.optimize import logistic, fit_logistic_regression
from tidemill.llm.ragged import to_struct_array, parent_indices
from tidemill.llm.words import Words, apply_words_udf
from tidemill.operators.relational import union_all

_RESULT_SCHEMA = "struct<score: double, toxic_words: double, spans: array<struct<start: long, end: long>>>"
# Minimum ratio of a word's frequency in toxic versus clean documents for it to count as a toxicity marker.
_MIN_ENRICHMENT = 10
# Prior log odds that a document is toxic.
_PRIOR = -3.0


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF word tagger and the logistic regression ``weights`` that score a text from its marginals."""

    tagger: SpanTagger
    weights: np.ndarray


def fit_on_spans(
    annotated: DataFrame, max_documents: int = 2000, max_bytes: int = 8 * 2**20
) -> ToxicityModel:
    """Fit a model on rows of ``text`` and toxic ``spans`` (start, end) in code points. Null spans are treated as empty.

    A word is toxic if it starts inside a span. Texts with and without spans are sampled separately by hash, and each
    class is limited to ``max_documents`` whole texts and ``max_bytes``.
    """
    rows = annotated.select(
        "text",
        "spans",
        coalesce(F.size("spans") > 0, lit(False)).cast("int").alias("label"),
    )
    sample = _collect_within_byte_limit(
        _sample_per_label(rows.filter(col("text") != ""), "text", max_documents),
        max_bytes,
    )
    words = Words(sample["text"].combine_chunks())
    return _fit(words, words.within(sample["spans"]), sample["label"].to_numpy() == 1)


def fit_on_labels(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 2000,
    max_bytes: int = 8 * 2**20,
) -> ToxicityModel:
    """Fit a model on document ``labels`` (doc_id, label), where 1 is toxic and 0 is clean. Other rows are ignored.

    Each class is sampled by hash, up to ``max_documents`` ids and ``max_bytes`` of whole texts. Word labels are
    inferred by ``label_words``. If either class is missing, the model flags nothing as toxic.
    """
    sampled_labels = _sample_per_label(
        labels.select("doc_id", "label").dropna().distinct(), "doc_id", max_documents
    )
    sample = _collect_within_byte_limit(
        select_id_and_text(documents)
        .join(broadcast(sampled_labels), "doc_id")
        .drop("doc_id"),
        max_bytes,
    )
    words = Words(sample["text"].combine_chunks())
    is_toxic_text = sample["label"].to_numpy() == 1
    return _fit(words, label_words(words, is_toxic_text), is_toxic_text)


def predict_toxicity(model: ToxicityModel) -> Column:
    """Return a (score, toxic_words, spans) struct of predictions for the ``text`` column.

    ``toxic_words`` is the sum of the marginals. ``spans`` are the code point ranges of consecutive words with marginals
    above 0.5. Null texts and texts without words have no spans and score 0.
    """

    def predict_batch(words: Words) -> pa.Array:
        marginals = model.tagger.marginals(words)
        n_words = np.diff(words.bounds)
        scores = np.where(
            n_words > 0,
            logistic(_PRIOR + _build_text_features(words, marginals) @ model.weights),
            0,
        )
        totals = _aggregate_per_text(np.add, words, marginals)
        return to_struct_array(
            score=scores, toxic_words=totals, spans=words.spans(marginals > 0.5)
        )

    return apply_words_udf(predict_batch, _RESULT_SCHEMA)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id and the ``predict_toxicity`` fields for each input row."""
    return documents.select("doc_id", predict_toxicity(model).alias("found")).select(
        "doc_id", "found.*"
    )


def drop_toxic_documents(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep only rows with a toxicity score below ``threshold``."""
    return documents.filter(predict_toxicity(model)["score"] < threshold)


def label_words(words: Words, is_toxic_text: np.ndarray) -> np.ndarray:
    """Infer word labels from document labels by flagging marker words that occur in toxic texts.

    A marker is a word that is far more frequent in toxic texts, beyond chance given the vocabulary size. The remaining
    words are then tested by prefix, longest first, to catch related words that are individually too rare.
    """
    vocab_size = len(words.vocabulary)
    clean_freqs, toxic_freqs = doc_freqs = np.zeros((2, vocab_size))
    for label, n_copies, start, end in zip(
        is_toxic_text.astype(int), _copies(words), words.bounds, words.bounds[1:]
    ):
        # Fancy-indexed += counts each word once per text, even if it is repeated.
        doc_freqs[label, words.codes[start:end]] += 1 / n_copies
    is_marker = np.zeros(vocab_size, bool)
    if toxic_freqs.any() and clean_freqs.any():
        base_rate = toxic_freqs.sum() / (toxic_freqs.sum() + clean_freqs.sum())
        for names in feature_names(words.vocabulary):
            features = names.dictionary_encode().indices.fill_null(-1).to_numpy()
            candidates = np.flatnonzero(~is_marker & (features >= 0))
            positives, negatives = (
                np.bincount(features[candidates], freqs[candidates], vocab_size)
                for freqs in (toxic_freqs, clean_freqs)
            )
            is_enriched = positives / base_rate >= _MIN_ENRICHMENT * negatives / (
                1 - base_rate
            )
            is_marker[candidates] = (
                is_enriched
                & (
                    _log_likelihood_ratio(positives, negatives, base_rate)
                    >= np.log(vocab_size)
                )
            )[features[candidates]]
    return is_marker[words.codes] & np.repeat(is_toxic_text, np.diff(words.bounds))


def _fit(
    words: Words, is_toxic_word: np.ndarray, is_toxic_text: np.ndarray
) -> ToxicityModel:
    tagger = fit_tagger(words, is_toxic_word)
    signs = np.where(is_toxic_text, 1, -1)
    signed_features = signs[:, None] * _build_text_features(
        words, tagger.marginals(words)
    )
    weights = (
        fit_logistic_regression(signed_features, 0.1, signs * _PRIOR)
        if is_toxic_word.any()
        else np.zeros(signed_features.shape[1])
    )
    return ToxicityModel(tagger, weights)


def _build_text_features(words: Words, marginals: np.ndarray) -> np.ndarray:
    """Build per-text features: intercept, max marginal, and log1p of the toxic word count and its rate per 100 words."""
    total = _aggregate_per_text(np.add, words, marginals)
    density = 100 * total / np.diff(words.bounds).clip(min=1)
    return np.column_stack(
        [
            np.ones_like(total),
            _aggregate_per_text(np.maximum, words, marginals),
            *np.log1p([total, density]),
        ]
    )


def _aggregate_per_text(
    ufunc: np.ufunc, words: Words, marginals: np.ndarray
) -> np.ndarray:
    results = np.zeros(len(words.bounds) - 1)
    ufunc.at(results, parent_indices(words.bounds), marginals)
    return results


def _log_likelihood_ratio(
    positives: np.ndarray, negatives: np.ndarray, base_rate: float
) -> np.ndarray:
    """Compute the binomial log-likelihood ratio of the observed positive rate against ``base_rate``."""
    total = (positives + negatives).clip(min=1e-9)
    return sum(
        count * np.log(count.clip(min=1e-9) / (total * p))
        for count, p in ((positives, base_rate), (negatives, 1 - base_rate))
    )


def _copies(words: Words) -> np.ndarray:
    """Estimate how often each text occurs in the sample, including near duplicates, as its median trigram count."""
    trigrams = words.codes.astype(np.int64)
    for shift in (1, -1):
        trigrams *= len(words.vocabulary)
        trigrams += np.roll(words.codes, shift)
    sorted_trigrams = np.sort(trigrams)
    n_copies = np.ones(len(words.bounds) - 1)
    for i in np.flatnonzero(np.diff(words.bounds)):
        text_trigrams = np.sort(trigrams[words.bounds[i] : words.bounds[i + 1]])
        n_copies[i] = np.sort(
            sorted_trigrams.searchsorted(text_trigrams, "right")
            - sorted_trigrams.searchsorted(text_trigrams)
        )[len(text_trigrams) // 2]
    return n_copies


def _sample_per_label(df: DataFrame, key: str, max_per_label: int) -> DataFrame:
    label_dfs = [df.filter(col("label") == label) for label in (0, 1)]
    return union_all(
        label_df.orderBy(xxhash64(key), key).limit(max_per_label)
        for label_df in label_dfs
    )


def _collect_within_byte_limit(sample: DataFrame, max_bytes: int) -> pa.Table:
    """Collect distinct rows in hash order, up to ``max_bytes`` of text per label."""
    size = octet_length("text") + 1
    sort_keys = [xxhash64(*sample.columns), "text"]
    cumulative_bytes = F.sum(size).over(Window.partitionBy("label").orderBy(*sort_keys))
    rows = (
        sample.filter(size <= max_bytes)
        .distinct()
        .withColumn("so_far", cumulative_bytes)
        .filter(col("so_far") <= max_bytes)
    )
    return rows.toArrow().sort_by([("label", "ascending"), ("so_far", "ascending")])
