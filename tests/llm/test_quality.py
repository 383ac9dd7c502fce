"""Test quality ranking on held-out labels and filtering by a quantile threshold."""

import zlib

import numpy as np
import pytest

from tests.llm.support import (
    make_corpus,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    stored_rows,
    write_corpus_with_flipped_labels,
)
from tests.measures import auc
from tests.support import collect_column, get_data_dir, make_df, collect_rows
from tidemill.llm import queries
from tidemill.llm.quality import (
    FEATURES,
    fit_bradley_terry,
    preferences_from_labels,
    score_quality,
    extract_text_features,
)


def make_preferences(pairs):
    return make_df("winner_id long, loser_id long", pairs)


def make_labels(rows):
    return make_df("doc_id long, label int", rows)


def test_extracts_text_features():
    ((_, values),) = collect_rows(
        extract_text_features(make_corpus([(1, "Go go go go, 4ever!\n")]))
    )
    ratios = {
        "capitals": 1 / 20,
        "digits": 1 / 20,
        "spaces": 4 / 20,
        "line_feeds": 1 / 20,
        "commas": 1 / 20,
    }
    ratios |= {
        "exclamations": 1 / 20,
        "short_words": 4 / 5,
        "distinct_words": 2 / 5,
        "commonest_word": 4 / 5,
    }
    ratios |= {"doubled_words": 3 / 5, "repeated_triples": 1 / 5}
    expected = [
        *np.sqrt([ratios.get(name, 0) for name in FEATURES[:-2]]),
        np.log(6),
        np.log(1 + 13 / 5),
    ]
    assert values == pytest.approx(expected)


def test_bradley_terry_odds_match_win_loss_ratio():
    features_df = make_df(
        "doc_id long, features array<double>",
        [(doc_id, [float(doc_id)] * len(FEATURES)) for doc_id in (0, 1)],
    )
    weights = fit_bradley_terry(
        features_df,
        make_preferences([(1, 0)] * 3 + [(0, 1), (None, 1), (7, 0)]),
        l2=1e-6,
    )
    assert weights.sum() == pytest.approx(np.log(3), abs=1e-3)


def test_preference_pairs_cover_every_labelled_document():
    labels = [(doc_id, int(doc_id >= 10)) for doc_id in range(100)] + [
        (None, 1),
        (200, None),
        (3, 0),
    ]
    pairs = collect_rows(preferences_from_labels(make_labels(labels), rivals=2))
    winners, losers = zip(*pairs)
    assert (
        len(set(pairs)) == 180
        and set(winners) == set(range(10, 100))
        and set(losers) == set(range(10))
    )


def test_rejection_threshold_is_a_quantile_of_all_documents():
    # Quality decreases as the symbol count grows. Preference pairs only compare adjacent IDs among the first few documents.
    documents = [
        (doc_id, generate_text(0, 60) + " " + "#" * 3 * doc_id) for doc_id in range(100)
    ]
    scored_df = score_quality(
        make_corpus(documents),
        make_preferences((doc_id, doc_id + 1) for doc_id in range(10)),
        reject=0.3,
    )
    assert collect_column(scored_df, "kept", "doc_id") == [True] * 70 + [False] * 30
    assert collect_column(scored_df, "doc_id", "score") == list(range(99, -1, -1))


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 4 == 2

    scored_pdf = (
        queries.quality_scores(spark, get_data_dir("sf0.01"))
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    assert scored_pdf["held_out"].tolist() == list(map(is_held_out, scored_pdf.index))
    assert (
        scored_pdf["predicted"] == (scored_pdf["score"] >= 0.7)
    ).all() and scored_pdf["score"].between(0, 1).all()
    test_pdf = (
        scored_pdf.assign(
            label=scored_pdf.index.map(dict(stored_rows("labels", "sf0.01")))
        )
        .dropna()
        .query("held_out")
    )
    assert (
        auc(test_pdf["label"], test_pdf["score"]) > 0.99
        and (test_pdf["label"] == test_pdf["predicted"]).mean() > 0.97
    )

    flipped_df = queries.quality_scores(
        spark, write_corpus_with_flipped_labels(tmp_path, "quality", is_held_out)
    )
    assert collect_column(flipped_df, "score", "doc_id") == pytest.approx(
        scored_pdf["score"].tolist()
    )


@pytest.mark.parametrize(
    "labels", [[(904, 1), (902, 0), (907, 1), (None, 0), (900, None)], [(904, 1)], []]
)
def test_handles_edge_case_rows_and_missing_labels(labels):
    labels_df = make_labels(labels)
    rows = collect_rows(
        score_quality(
            make_corpus(make_edge_case_documents()),
            preferences_from_labels(labels_df),
            labels_df,
        )
    )
    assert sort_rows(row[0] for row in rows) == sort_rows(
        row[0] for row in make_edge_case_documents()
    )
    assert all(0 <= score <= 1 for _, _, score, _ in rows)
    if len(labels) > 1:
        predictions = {
            (doc_id, is_kept)
            for doc_id, *_, is_kept in rows
            if doc_id in (902, 904, 907)
        }
        assert predictions == {(902, False), (904, True), (907, True)}
    else:
        assert all(is_kept for *_, is_kept in rows)


def test_handles_empty_corpus():
    assert (
        collect_rows(
            score_quality(make_corpus([]), make_preferences([(1, 2)]), reject=0.1)
        )
        == []
    )
