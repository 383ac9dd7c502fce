"""Test shard placement against hand-computed examples and check that the resulting shards are balanced."""

import zlib

import numpy as np
import pytest

from tests.llm.support import (
    make_corpus,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    stored_rows,
)
from tests.support import get_data_dir, collect_rows
from tidemill.llm import queries
from tidemill.llm.sharding import assign_shards, place, write_shards


def relative_range(totals) -> float:
    return (totals.max() - totals.min()) / totals.mean()


def assert_slots_are_contiguous(assigned_pdf) -> None:
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assigned_pdf.groupby("shard")["slot"]
    )


def test_places_group_by_highest_dot_product_among_shards_with_capacity():
    capacity = np.array([[9.0, 1.0], [5.0, 9.0], [2.0, 50.0]])
    assert place(np.array([[4.0, 0.0], [3.0, 4.0], [1.0, 1.0]]), capacity).tolist() == [
        0,
        1,
        2,
    ]
    assert capacity.tolist() == [[5, 1], [2, 5], [1, 49]]
    assert place(np.array([[6.0, 9.0]]), capacity).tolist() == [0]


def test_balances_bytes_tokens_and_rows_with_multiple_cells():
    text_generators = [
        lambda doc_id: f"{doc_id} " + "a " * 200,
        lambda doc_id: f"{doc_id}" + "x" * 900,
        str,
    ]
    documents = [
        (doc_id, text_generators[doc_id % 7 % 3](doc_id)) for doc_id in range(6000)
    ]
    assigned_pdf = assign_shards(make_corpus(documents), 5, cell_rows=1500).toPandas()
    totals = assigned_pdf.groupby("shard").agg(
        {"bytes": "sum", "tokens": "sum", "slot": "count"}
    )
    assert (
        len(totals) == 5
        and relative_range(totals["bytes"]) < 0.005
        and relative_range(totals).max() < 0.03
    )
    assert_slots_are_contiguous(assigned_pdf)
    reassigned_df = assign_shards(
        make_corpus(documents[::-1]).coalesce(1), 5, cell_rows=1500
    )
    assert sorted(collect_rows(reassigned_df)) == sorted(
        assigned_pdf.itertuples(index=False, name=None)
    )


def test_splits_duplicate_group_only_when_larger_than_a_shard():
    texts = [generate_text(i % 300 if i % 3 else 0, 30) for i in range(3000)]
    assigned_pdf = assign_shards(make_corpus(enumerate(texts)), 8).toPandas()
    shards_per_text = assigned_pdf.groupby(
        assigned_pdf["doc_id"].map(texts.__getitem__)
    )["shard"].nunique()
    assert shards_per_text.pop(texts[0]) > 2 and shards_per_text.max() == 1
    assert relative_range(assigned_pdf.groupby("shard")["bytes"].sum()) < 0.04


def test_sharding_query_balances_shards_and_colocates_duplicates(spark):
    texts = dict(stored_rows("documents", "sf0.01"))
    assigned_pdf = queries.balanced_shards(spark, get_data_dir("sf0.01")).toPandas()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert (
        sorted(
            zip(
                assigned_pdf["doc_id"], assigned_pdf["size"], assigned_pdf["text_crc32"]
            )
        )
        == expected
    )
    assert set(assigned_pdf["shard"]) == set(range(16))
    assert (
        assigned_pdf.groupby(assigned_pdf["doc_id"].map(texts))["shard"].nunique().max()
        == 1
    )
    assert relative_range(assigned_pdf.groupby("shard")["size"].sum()) < 0.01
    assert_slots_are_contiguous(assigned_pdf)


@pytest.mark.parametrize(
    "documents",
    [make_edge_case_documents(), [(1, None)], []],
    ids=["odd", "single", "empty"],
)
def test_every_row_is_assigned_and_written_exactly_once(spark, tmp_path, documents):
    assigned_df = assign_shards(make_corpus(documents), 3)
    expected_sizes = [
        (doc_id, len((text or "").encode()) + 1) for doc_id, text in documents
    ]
    assert sort_rows(collect_rows(assigned_df, "doc_id", "bytes")) == sort_rows(
        expected_sizes
    )
    assert_slots_are_contiguous(assigned_df.toPandas())

    write_shards(make_corpus(documents), f"{tmp_path}/shards", 3)
    written_df = spark.read.schema("doc_id long, text string, shard int").parquet(
        f"{tmp_path}/shards"
    )
    assert sort_rows(collect_rows(written_df, "doc_id", "text")) == sort_rows(documents)
    assert sort_rows(collect_rows(written_df, "doc_id", "shard")) == sort_rows(
        collect_rows(assigned_df, "doc_id", "shard")
    )
