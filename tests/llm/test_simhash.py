"""Test SimHash clustering against a brute-force pairwise comparison of fingerprints."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_corpus,
    sort_rows,
    lower_ascii,
    make_edge_case_documents,
    generate_text,
    stored_rows,
)
from tests.support import get_data_dir, make_df, collect_rows
from tidemill.llm import queries
from tidemill.llm.components import connected_components
from tidemill.llm.simhash import (
    build_covering_masks,
    find_fingerprint_components,
    cluster_near_duplicates,
    remove_near_duplicates,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints, radius: int) -> dict[int, set[int]]:
    components = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left, right in combinations(list(components), 2):
        if ((left ^ right) % 2**64).bit_count() <= radius and components[
            left
        ] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return components


def brute_force_clusters(documents):
    rows = [(doc_id, reference_fingerprint(text)) for doc_id, text in documents]
    components = reference_components([fingerprint for _, fingerprint in rows], 4)
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    other_id
                    for other_id, other in rows
                    if other in components[fingerprint] and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in rows
    ]


def test_every_four_bit_difference_is_excluded_by_some_mask():
    differences = np.array(
        [sum(bits) for bits in combinations([1 << bit for bit in range(64)], 4)],
        np.uint64,
    )
    for fixed_mask in (0, build_covering_masks(4)[7]):
        uncovered = differences.view(np.int64)[
            differences.view(np.int64) & fixed_mask == 0
        ]
        for mask in build_covering_masks(4, fixed_mask):
            assert mask & fixed_mask == fixed_mask and mask != fixed_mask
            uncovered = uncovered[uncovered & mask != 0]
        assert not len(uncovered)


@pytest.mark.parametrize(("radius", "max_bucket"), [(4, 4096), (4, 64), (1, 8), (0, 4)])
def test_fingerprint_components_handle_chains_and_dense_clusters(radius, max_bucket):
    rng = random.Random(1)
    chain = [rng.getrandbits(64)]
    for _ in range(200):
        chain.append(
            chain[-1]
            ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.choice([1, 4, 4, 4, 5]))
            )
        )
    dense_cluster = [
        chain[0] ^ rng.getrandbits(20) & rng.getrandbits(20) & rng.getrandbits(20)
        for _ in range(400)
    ]
    fingerprints = np.array(chain + dense_cluster, np.uint64).view(np.int64).tolist()
    components_df = find_fingerprint_components(
        make_df("fingerprint long", zip(fingerprints)), radius, max_bucket
    )
    roots = {
        fingerprint: min(members)
        for fingerprint, members in reference_components(fingerprints, radius).items()
    }
    assert sorted(collect_rows(components_df)) == sorted(
        (fingerprint, root)
        for fingerprint, root in roots.items()
        if fingerprint != root
    )


def test_connected_components_handle_long_path_and_star_graphs():
    path = random.Random(1).sample(range(1000), 1000)
    edges = [
        *zip(path, path[1:]),
        *[(9000, leaf) for leaf in range(5000, 6000)],
        (7, 7),
    ]
    expected = [(node, 0) for node in range(1, 1000)] + [
        (node, 5000) for node in [*range(5001, 6000), 9000]
    ]
    assert (
        sorted(
            collect_rows(
                connected_components(make_df("a long, b long", edges).repartition(3))
            )
        )
        == expected
    )


def test_connected_components_handle_duplicate_edges_across_partitions(spark):
    edges_df = spark.range(4, numPartitions=4).selectExpr(
        "inline(array(struct(3L, 2L), struct(2L, 1L), struct(3L, 1L)))"
    )
    assert sorted(collect_rows(connected_components(edges_df))) == [(2, 1), (3, 1)]


def test_simhash_query_matches_brute_force(spark):
    expected = [
        (doc_id, f"{fingerprint:016x}", cluster_id)
        for doc_id, fingerprint, cluster_id in brute_force_clusters(
            stored_rows("documents")
        )
    ]
    assert (
        sorted(collect_rows(queries.simhash_classes(spark, get_data_dir("sf0.001"))))
        == expected
    )


def test_clusters_and_deduplicates_edge_case_rows():
    text = generate_text(1, 3000)
    documents = [
        (1, text),
        (2, f"{text} more"),
        (None, text),
        (3, "Two\vWords"),
        (4, "two words"),
    ]
    documents += make_edge_case_documents(40_000)
    actual = [
        (doc_id, fingerprint % 2**64, cluster_id)
        for doc_id, fingerprint, cluster_id in collect_rows(
            cluster_near_duplicates(make_corpus(documents))
        )
    ]
    assert sort_rows(actual) == sort_rows(brute_force_clusters(documents))

    deduplicated_df = remove_near_duplicates(make_corpus(documents))
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    expected_ids = [900, 903, 904, None, None, 907, 907, -5, 1, 3]
    assert sort_rows(collect_rows(deduplicated_df, "doc_id")) == sort_rows(
        zip(expected_ids)
    )


def test_handles_empty_corpus():
    assert collect_rows(cluster_near_duplicates(make_corpus([]))) == []
