"""Pack documents into training sequences alongside their nearest lexical neighbours.

Each sequence starts with a seed document. All unused documents in the corpus are ranked by BM25, using the seed's full
text as the query, and fill the rest of the sequence in descending score order. The document that overflows is split,
and its remainder seeds the next sequence, so sequences form a *chain* in which only the last one is padded.

Documents are hash-partitioned into index shards of bounded size. A single-shard corpus is packed into one chain by one
task. Larger corpora build many chains concurrently: seeds are sent to all shards in batches, and the chains then claim
their neighbours one at a time. Scoring runs on the executors in O(seeds * documents); the driver holds only a few
numbers per document.

Document frequencies and the average document length are corpus-wide. Spark aggregates the frequencies by 64-bit term.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length

from tidemill.llm.bm25 import BM25, InvertedIndex, invert
from tidemill.llm.corpus import group_by_hash_shard, compute_num_partitions
from tidemill.llm.neighbours import (
    NeighbourSearch,
    Shard,
    read_columns,
    write_columns,
    write_forward_index,
)
from tidemill.llm.ragged import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    lengths_to_bounds,
    concat_ranges,
    run_bounds,
    iter_batch_slices,
)
from tidemill.llm.tokens import Encoder, broadcast_encoder
from tidemill.storage import (
    materialize,
    qualify_path,
    create_scratch_folder,
    scratch_scope,
)

_DENSE_THRESHOLD_DIVISOR = 16
# Average number of sequences per concurrent chain. Longer chains need less padding but more sequential search rounds.
_CHAIN_SEQUENCES = 64
_SEED_TOKENS_PER_SEARCH = 8 * 2**20
# Approximate per-row overhead, in equivalent bytes of text. Also bounds the shard size when texts are very short.
_ROW_BYTES = 256
_PLACEMENT_SCHEMA = "doc_id long, text string, bundle long, place long"
_SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, input_ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)


def pack_sequences(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    length: int = 2048,
    pad_id: int = 0,
    shard_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Return one row per packed sequence with a unique ``sequence_id``, ``n_tokens``, ``input_ids`` and ``pieces``.

    ``input_ids`` are little-endian 32-bit integers, padded to ``length`` unless the token count is a power of two. Each
    piece covers ``length`` tokens from position ``start`` of a document with ``doc_tokens`` tokens, and is located at
    ``offset`` in the sequence.

    Every row is packed in full and followed by ``end_id``, including duplicates and rows with a null id; null or empty
    text yields only ``end_id``. Ties are broken by lowest doc_id. The result is independent of the input partitioning.
    ``shard_bytes`` is the amount of text indexed per task; neighbours are searched across all shards.
    """
    spark = documents.sparkSession
    get_encoder = broadcast_encoder(spark, tokenizer_path, end_id)
    text_bytes, n_documents = documents.agg(
        F.sum(octet_length("text")), count("*")
    ).first()
    n_shards = compute_num_partitions(
        (text_bytes or 0) + _ROW_BYTES * n_documents, shard_bytes
    )
    shards = group_by_hash_shard(documents, n_shards)

    def build_sequences(
        chain_id: int,
        token_stream: np.ndarray,
        doc_ids: pa.ChunkedArray,
        token_counts: np.ndarray,
    ) -> pa.Table:
        sequences = _cut(
            token_stream, doc_ids.combine_chunks(), token_counts, length, pad_id
        )
        return sequences.add_column(
            0, "sequence_id", pa.array((chain_id << 32) + np.arange(len(sequences)))
        )

    def pack_single_shard(shard: pa.Table) -> pa.Table:
        shard = _sort_shard(shard)
        token_ids, bounds = get_encoder().encode(shard["text"])
        token_counts = np.diff(bounds)
        index = invert(shard["text"])
        bm25 = BM25(len(shard), int(index.lengths.sum()))
        order = compute_retrieval_order(
            index, bm25.idf(np.diff(index.bounds)), bm25, token_counts, length
        )
        token_stream = np.concatenate(
            [token_ids[bounds[row] : bounds[row + 1]] for row in order]
        )
        return build_sequences(
            0, token_stream, shard["doc_id"].take(order), token_counts[order]
        )

    def assign_placements(shard: pa.Table, shard_plan: pa.Table) -> pa.Table:
        placements = np.frombuffer(shard_plan["places"][0].as_py(), np.int64)
        shard = _sort_shard(shard)
        bundle_ids = (placements >> 32) % n_shards
        return pa.table(
            {
                "doc_id": shard["doc_id"],
                "text": shard["text"],
                "bundle": bundle_ids,
                "place": placements,
            }
        )

    def pack_chains(bundle: pa.Table) -> pa.Table:
        bundle = bundle.sort_by("place")
        token_ids, bounds = get_encoder().encode(bundle["text"])
        chain_ids = bundle["place"].to_numpy() >> 32
        token_counts = np.diff(bounds)
        doc_ids = bundle["doc_id"]
        return pa.concat_tables(
            build_sequences(
                chain_ids[start],
                token_ids[bounds[start] : bounds[end]],
                doc_ids[start:end],
                token_counts[start:end],
            )
            for start, end in pairwise(run_bounds(chain_ids))
        )

    if n_shards == 1:
        return shards.applyInArrow(pack_single_shard, _SEQUENCE_SCHEMA)
    with scratch_scope():
        index_dir = qualify_path(spark, create_scratch_folder(spark, "index"))
        manifest = _write_shard_indexes(shards, index_dir, get_encoder)
        bm25 = BM25(n_documents, manifest.agg(F.sum("n_words")).first()[0])
        manifest = (
            _with_idf(manifest, n_shards, index_dir, bm25).toArrow().sort_by("shard")
        )
        plan_df = spark.createDataFrame(_plan_packing(spark, manifest, bm25, length))
    placements_df = shards.cogroup(plan_df.groupBy("shard")).applyInArrow(
        assign_placements, _PLACEMENT_SCHEMA
    )
    return placements_df.groupBy("bundle").applyInArrow(pack_chains, _SEQUENCE_SCHEMA)


def _sort_shard(shard: pa.Table) -> pa.Table:
    return shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _write_shard_indexes(
    shards: GroupedData, index_dir: str, get_encoder: Callable[[], Encoder]
) -> DataFrame:
    """Write each shard's index and return a manifest of file paths, doc ids and token counts, one row per shard."""

    def write_shard_index(shard: pa.Table) -> pa.Table:
        shard = _sort_shard(shard)
        index = invert(shard["text"])
        shard_bounds = np.array([0, len(shard)])
        manifest_entry = {
            "rows": [write_forward_index(index_dir, index)],
            "terms": [
                write_columns(
                    index_dir,
                    terms=index.terms,
                    frequencies=np.diff(index.bounds).astype(np.int32),
                )
            ],
            "n_words": [index.lengths.sum()],
            "doc_ids": to_list_array(shard["doc_id"].combine_chunks(), shard_bounds),
            "sizes": to_list_array(
                np.diff(get_encoder().encode(shard["text"])[1]), shard_bounds
            ),
        }
        return pa.table({"shard": shard["shard"][:1], **manifest_entry})

    schema = "shard long, rows string, terms string, n_words long, doc_ids array<long>, sizes array<long>"
    return materialize(shards.applyInArrow(write_shard_index, schema))


def _with_idf(
    manifest: DataFrame, n_shards: int, index_dir: str, bm25: BM25
) -> DataFrame:
    """Write corpus-wide IDF values, in term order, for each shard that has terms, and add the path as ``idf``."""

    def read_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            terms, doc_freqs = read_columns(entry["terms"])
            yield pa.record_batch(
                [np.full(len(terms), entry["shard"]), terms, doc_freqs],
                ["shard", "term", "held"],
            )

    def write_idf(terms: pa.Table) -> pa.Table:
        path = write_columns(
            index_dir, idf=bm25.idf(terms.sort_by("term")["frequency"].to_numpy())
        )
        return pa.table({"shard": terms["shard"][:1], "idf": [path]})

    n_partitions = min(
        n_shards, 2 * manifest.sparkSession.sparkContext.defaultParallelism
    )
    term_files_df = manifest.select("shard", "terms").repartitionById(
        n_partitions, col("shard").cast("int")
    )
    shard_freqs_df = term_files_df.mapInArrow(
        read_doc_freqs, "shard long, term long, held int"
    )
    corpus_freqs_df = shard_freqs_df.groupBy("term").agg(
        F.sum("held").alias("frequency")
    )
    # Force a sort-merge join: Spark would estimate the size from the small manifest and broadcast the vocabulary.
    shard_terms_df = shard_freqs_df.drop("held").join(
        corpus_freqs_df.hint("merge"), "term"
    )
    idf_files_df = materialize(
        shard_terms_df.groupBy("shard").applyInArrow(
            write_idf, "shard long, idf string"
        )
    )
    return manifest.join(idf_files_df, "shard", "left")


def _plan_packing(
    spark: SparkSession, manifest: pa.Table, bm25: BM25, length: int
) -> pa.Table:
    """Return each shard's row placements (``places``): chain id in the high 32 bits, chain position in the low 32."""
    doc_id_order = pc.sort_indices(pc.list_flatten(manifest["doc_ids"])).to_numpy()
    ordinals = np.empty(len(doc_id_order), np.uint32)
    ordinals[doc_id_order] = np.arange(len(doc_id_order))
    ordinals = np.split(
        ordinals, np.cumsum(pc.list_value_length(manifest["doc_ids"]).to_numpy())[:-1]
    )
    shards = list(
        map(
            Shard,
            *[manifest[name].to_pylist() for name in ("rows", "terms", "idf")],
            ordinals,
        )
    )
    token_counts = pc.list_flatten(manifest["sizes"]).to_numpy()[doc_id_order]
    placements = np.empty(len(doc_id_order), np.int64)
    for chain_id, chain in enumerate(
        _grow_chains(NeighbourSearch(spark, shards, bm25), token_counts, length)
    ):
        placements[np.asarray(chain)] = (chain_id << 32) + np.arange(len(chain))
    return pa.table(
        {
            "shard": manifest["shard"],
            "places": [
                placements[shard_ordinals].tobytes() for shard_ordinals in ordinals
            ],
        }
    )


def _grow_chains(
    search: NeighbourSearch, token_counts: np.ndarray, length: int
) -> list[array]:
    """Greedily assign documents to chains and return each chain's document ordinals in packing order.

    The shortest chains are extended first. If a seed's candidates run out before its sequence is full, it is searched
    again, so each neighbour is the best unused match in the whole corpus at the time it is selected.
    """
    chains = [
        array("I")
        for _ in range(
            min(
                len(token_counts),
                compute_num_partitions(
                    int(token_counts.sum()), _CHAIN_SEQUENCES * length
                ),
            )
        )
    ]
    chain_tokens, seeds = np.zeros((2, len(chains)), np.int64)
    used = np.zeros(len(token_counts), bool)
    unused = (ordinal for ordinal in range(len(token_counts)) if not used[ordinal])

    def append_document(chain_id: int, ordinal: int) -> None:
        chains[chain_id].append(ordinal)
        chain_tokens[chain_id] += token_counts[ordinal]
        used[ordinal] = True

    while True:
        active_chains = np.argsort(chain_tokens, kind="stable")[: search.max_seeds]
        for chain_id in active_chains:
            while (
                chain_tokens[chain_id] % length == 0
                and (ordinal := next(unused, None)) is not None
            ):
                append_document(chain_id, ordinal)
                seeds[chain_id] = ordinal
        if used.all():
            return chains
        active_chains = active_chains[
            next(
                iter_batch_slices(
                    lengths_to_bounds(token_counts[seeds[active_chains]]),
                    _SEED_TOKENS_PER_SEARCH,
                )
            )
        ]
        with scratch_scope():
            for chain_id, ranking in zip(
                active_chains, search.rankings(seeds[active_chains], used)
            ):
                sequence_idx = chain_tokens[chain_id] // length
                for ordinal in ranking[~used[ranking]]:
                    append_document(chain_id, ordinal)
                    if chain_tokens[chain_id] // length > sequence_idx:
                        seeds[chain_id] = ordinal
                        break


def compute_retrieval_order(
    index: InvertedIndex,
    idf: np.ndarray,
    bm25: BM25,
    token_counts: np.ndarray,
    length: int,
) -> list[int]:
    """Return a shard's row indices in packing order, given each row's token count."""
    score_similarity = _make_similarity_scorer(index, idf, bm25)
    used = np.zeros(len(token_counts), bool)
    order, filled_tokens, scores = [], 0, None
    while len(order) < len(token_counts):
        if filled_tokens == 0:
            row = int(used.argmin())
        else:
            if scores is None:
                scores = np.where(used, -1, score_similarity(order[-1]))
            row = int(scores.argmax())
            scores[row] = -1
        order.append(row)
        used[row] = True
        n_completed, filled_tokens = divmod(filled_tokens + token_counts[row], length)
        if n_completed:
            scores = None
    return order


def _make_similarity_scorer(
    index: InvertedIndex, idf: np.ndarray, bm25: BM25
) -> Callable[[int], np.ndarray]:
    """Return a function that scores all rows against one row's terms. Long posting lists are densified for speed."""
    n_rows = len(index.lengths)
    doc_freqs = np.diff(index.bounds)
    posting_rows = index.rows.astype(np.intp)
    weights = np.repeat(idf, doc_freqs) * bm25.impact(
        index.counts, index.lengths[posting_rows]
    )
    is_dense = _DENSE_THRESHOLD_DIVISOR * doc_freqs >= n_rows
    dense_weights = np.zeros((is_dense.sum(), n_rows), np.float32)
    dense_indices = np.cumsum(is_dense) - 1
    postings = concat_ranges(index.bounds[:-1][is_dense], doc_freqs[is_dense])
    dense_weights[
        np.repeat(dense_indices[is_dense], doc_freqs[is_dense]), posting_rows[postings]
    ] = weights[postings]
    terms, term_bounds = index.by_row()

    def score_similarity(row: int) -> np.ndarray:
        query_terms = terms[term_bounds[row] : term_bounds[row + 1]]
        dense_terms = query_terms[is_dense[query_terms]]
        sparse_terms = query_terms[~is_dense[query_terms]]
        postings = concat_ranges(index.bounds[sparse_terms], doc_freqs[sparse_terms])
        return dense_weights[dense_indices[dense_terms]].sum(axis=0) + np.bincount(
            posting_rows[postings], weights[postings], n_rows
        )

    return score_similarity


def _cut(
    token_stream: np.ndarray,
    doc_ids: pa.Array,
    token_counts: np.ndarray,
    length: int,
    pad_id: int,
) -> pa.Table:
    """Split the concatenated token ids of consecutive documents into sequences."""
    doc_starts = np.cumsum(token_counts) - token_counts
    sequence_bounds = np.append(
        np.arange(0, len(token_stream), length), len(token_stream)
    )
    piece_bounds = np.union1d(doc_starts, sequence_bounds)
    piece_starts = piece_bounds[:-1]
    doc_indices = np.searchsorted(doc_starts, piece_starts, "right") - 1
    pieces = to_struct_array(
        doc_id=doc_ids.take(doc_indices),
        start=piece_starts - doc_starts[doc_indices],
        length=np.diff(piece_bounds),
        doc_tokens=token_counts[doc_indices],
        offset=piece_starts % length,
    )
    n_tokens = np.diff(sequence_bounds)
    padding = 0 if int(n_tokens[-1]).bit_count() == 1 else length - n_tokens[-1]
    sequence_bounds[-1] += padding
    input_ids = to_binary_array(
        np.pad(token_stream, (0, padding), constant_values=pad_id), sequence_bounds
    )
    pieces = to_list_array(pieces, run_bounds(piece_starts // length))
    return pa.table({"n_tokens": n_tokens, "input_ids": input_ids, "pieces": pieces})
