"""Test benchmark decontamination against a brute-force lookup of every n-gram in every document."""

import hashlib
from collections import defaultdict

import pytest

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_corpus,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    stored_rows,
    find_word_matches,
    split_words,
)
from tests.support import collect_column, get_data_dir, make_df, collect_rows
from tidemill.llm import queries
from tidemill.llm.decontamination import (
    find_contamination,
    remove_contaminated_documents,
)


def make_benchmark(items):
    return make_df("item_id long, text string", items)


def brute_force_contamination(documents, items, window=13):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window, 0) + 1) if words else ():
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in documents:
        words, matches, hit_positions, matched_item_ids = (
            split_words(text),
            find_word_matches(text),
            set(),
            set(),
        )
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions |= set(range(start, start + length))
                    matched_item_ids |= item_ids
        starts = [
            matches[pos].start()
            for pos in sorted(hit_positions)
            if pos - 1 not in hit_positions
        ]
        ends = [
            matches[pos].end()
            for pos in sorted(hit_positions)
            if pos + 1 not in hit_positions
        ]
        spans = [{"start": start, "end": end} for start, end in zip(starts, ends)]
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_item_ids - {None})
        ), spans, is_contaminated


@pytest.mark.parametrize(
    ("window", "automaton_bytes"), [(3, 10**6), (13, 10**6), (3, 150)]
)
def test_handles_overlapping_short_and_edge_case_items(window, automaton_bytes):
    question = generate_text(1, 30)
    items = [
        (2, question),
        (10, question),
        (3, "Café"),
        (3, "naïve 😀"),
        (4, None),
        (5, "..."),
        (None, "ka ka ka ka"),
    ]
    documents = [
        (1, f"😀 é {question.replace('k', 'K').replace(' ', ' _ ')} end"),
        (2, question[:40]),
        (3, question[40:]),
        (4, "café " * 40),
        (5, "xcafé cafés"),
        *make_edge_case_documents(),
    ]
    result_df = find_contamination(
        make_corpus(documents),
        make_benchmark(items),
        window=window,
        automaton_bytes=automaton_bytes,
    )
    assert sort_rows(collect_rows(result_df)) == sort_rows(
        brute_force_contamination(documents, items, window)
    )


def test_contamination_query_matches_brute_force(spark):
    expected = [
        (
            doc_id,
            n_words,
            n_matched,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            is_contaminated,
            spans,
        )
        for doc_id, n_words, n_matched, item_ids, spans, is_contaminated in brute_force_contamination(
            stored_rows("documents", "sf0.01"), stored_rows("benchmark", "sf0.01")
        )
    ]
    assert (
        collect_rows(queries.benchmark_contamination(spark, get_data_dir("sf0.01")))
        == expected
    )
    assert any(row[5] for row in expected)


def test_five_percent_contamination_threshold_is_inclusive():
    documents_df = make_corpus(
        [(1, "leak " + "word " * 19), (2, "leak " + "word " * 20), (3, None)]
    )
    clean_df = remove_contaminated_documents(
        documents_df, make_benchmark([(1, "Leak!")])
    )
    assert collect_column(clean_df, "doc_id", "doc_id") == [
        2,
        3,
    ] and clean_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]


def test_handles_empty_corpus_or_benchmark():
    assert (
        collect_rows(find_contamination(make_corpus([]), make_benchmark([(1, "a")])))
        == []
    )
    assert collect_rows(
        find_contamination(make_corpus([(1, "a b")]), make_benchmark([]))
    ) == [(1, 2, 0, [], [], False)]
