"""Test the CRF against brute-force tag enumeration and toxicity scoring on held-out labels. Toxic words are synthetic."""

import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_corpus,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    stored_rows,
    write_corpus_with_flipped_labels,
)
from tests.support import collect_column, get_data_dir, make_df, collect_rows
from tidemill.llm import queries
from tidemill.llm.crf import forward_backward
from tidemill.llm.toxicity import (
    fit_on_labels,
    fit_on_spans,
    label_words,
    score_toxicity,
    drop_toxic_documents,
)
from tidemill.llm.words import Words


def test_posterior_matches_brute_force_enumeration():
    offsets = np.cumsum([0, *[0, 1, 7, 5] * 25])
    emissions = np.random.default_rng(1).normal(0, 2, offsets[-1])
    marginals = []
    expected_transitions = 0
    log_partition = 0
    for start, stop in pairwise(offsets):
        tags = np.array(list(product((0, 1), repeat=stop - start)))
        transition_counts = (tags[:, 1:] * tags[:, :-1]).sum(axis=1)
        weights = np.exp(tags @ emissions[start:stop] + 1.5 * transition_counts)
        marginals.extend(weights @ tags / weights.sum())
        expected_transitions += weights @ transition_counts / weights.sum()
        log_partition += np.log(weights.sum())
    posterior = forward_backward(emissions, 1.5, offsets)
    assert posterior.marginals == pytest.approx(marginals)
    assert posterior[1:] == pytest.approx((expected_transitions, log_partition))


def test_evidence_propagates_along_long_strongly_coupled_chain():
    # Extending a span has no net cost but starting one is heavily penalized, so the endpoints determine all marginals.
    emissions = np.array([-15 + np.log(3), *[-30.0] * 998, -15])
    assert forward_backward(
        emissions, 30, np.array([0, 1000])
    ).marginals == pytest.approx([0.75] * 1000, abs=1e-3)


def test_learns_spans_and_reports_code_point_offsets():
    def make_annotated_row(seed: int) -> tuple:
        prefix = f"😀 {generate_text(seed, 20)} "
        span = {"start": len(prefix), "end": len(prefix) + len("zorbling fnord")}
        return (f"{prefix}zorbling fnord.", [span]) if seed % 2 else (prefix, None)

    train_df = make_df(
        "text string, spans array<struct<start: long, end: long>>",
        [*map(make_annotated_row, range(40)), (None, [])],
    )
    scored_df = score_toxicity(
        make_corpus([(1, "é😀 ka, ZORBLING  fnord! lo"), (2, "ka lo mé")]),
        fit_on_spans(train_df),
    )
    (_, toxic_score, n_toxic_words, toxic_spans), (_, clean_score, _, clean_spans) = (
        sorted(collect_rows(scored_df))
    )
    assert (toxic_spans, clean_spans) == ([{"start": 7, "end": 22}], [])
    assert (
        clean_score < 0.1
        and toxic_score > 0.9
        and n_toxic_words == pytest.approx(2, abs=0.1)
    )


def test_benign_words_in_toxic_near_duplicates_are_not_labelled_toxic():
    toxic_texts = [f"{generate_text(seed, 40)} zorbling" for seed in range(30)]
    toxic_texts += [
        f"{generate_text(999, 60)} harmless zorbling copy{i}" for i in range(100)
    ]
    clean_texts = [generate_text(seed, 40) for seed in range(100, 300)]
    words = Words(pa.array(toxic_texts + clean_texts))
    word_labels = label_words(
        words, np.arange(len(toxic_texts + clean_texts)) < len(toxic_texts)
    )
    assert set(words.vocabulary.take(words.codes[word_labels]).to_pylist()) == {
        b"zorbling"
    }


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    scored_pdf = (
        queries.toxicity_scores(spark, get_data_dir("sf0.1"))
        .toPandas()
        .set_index("doc_id")
    )
    assert scored_pdf["held_out"].tolist() == list(map(is_held_out, scored_pdf.index))
    labels = {
        doc_id: toxic for doc_id, _, toxic in stored_rows("labels", "sf0.1", columns=3)
    }
    positive_rates = (
        scored_pdf.assign(label=scored_pdf.index.map(labels))
        .query("held_out")
        .groupby("label")["predicted"]
        .mean()
    )
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01

    data_dirs = [
        get_data_dir("sf0.01"),
        write_corpus_with_flipped_labels(tmp_path, "toxic", is_held_out),
    ]
    baseline_scores, flipped_scores = (
        collect_column(queries.toxicity_scores(spark, data_dir), "score")
        for data_dir in data_dirs
    )
    assert flipped_scores == pytest.approx(baseline_scores)


@pytest.mark.parametrize(
    "labelled", [range(60), range(0, 60, 2), []], ids=["both", "only clean", "none"]
)
def test_handles_edge_case_rows_and_missing_labels(labelled):
    documents = [
        (doc_id, generate_text(doc_id, 40) + " zorbling, zorbling" * (doc_id % 2))
        for doc_id in range(60)
    ]
    labels_df = make_df(
        "doc_id long, label int",
        [(doc_id, doc_id % 2) for doc_id in labelled]
        + [(None, 1), (904, None), (900, 1)],
    )
    documents_df = make_corpus(documents + make_edge_case_documents())
    clean_df = drop_toxic_documents(
        documents_df, fit_on_labels(documents_df, labels_df)
    )
    expected = documents[:: 2 if 1 in labelled else 1] + make_edge_case_documents()
    assert clean_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert sort_rows(collect_rows(clean_df, "doc_id", "text")) == sort_rows(expected)


def test_handles_empty_corpus():
    assert (
        collect_rows(
            score_toxicity(
                make_corpus([]),
                fit_on_labels(make_corpus([]), make_df("doc_id long, label int", [])),
            )
        )
        == []
    )
