"""Balance shards by bytes, tokens and rows using dot-product vector bin packing (Panigrahy et al. 2011).

Documents are grouped by identical text. Each group is assigned in turn to the shard whose remaining capacity has the
highest dot product with the group's load, among those with room for its bytes. Loads are fractions of corpus totals.

Large groups, at most a few hundred per shard, are assigned on the driver. The rest are hash-partitioned into cells.
Each cell gets a proportional share of every shard's remaining capacity and is packed in parallel by the same heuristic.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    crc32,
    lit,
    octet_length,
    pmod,
    regexp_count,
    xxhash64,
)

from tidemill.functions.columns import any_of
from tidemill.llm.corpus import (
    digest,
    document_key,
    select_id_and_text,
    compute_num_partitions,
)
from tidemill.operators.ordered import numbered
from tidemill.operators.relational import lookup_join
from tidemill.storage import materialize

LOAD_METRICS = ("bytes", "tokens", "rows")

_GROUP_KEYS = ["high", "low", "part"]
_ASSIGNMENT_SCHEMA = "high long, low long, part long, shard int"
# A group is heavy if any load metric reaches this fraction of a shard. Groups exceeding a shard are split to this size.
_HEAVY_GROUP_FRACTION = 1 / 64


def assign_shards(
    documents: DataFrame,
    shards: int,
    tokens: Column | None = None,
    cell_rows: int = 50_000,
) -> DataFrame:
    """Return doc_id, ``bytes``, ``tokens``, ``text_crc32``, ``shard`` and ``slot`` for each input row.

    ``bytes`` is the UTF-8 length plus one separator. ``tokens`` is an expression over the ``text`` column and defaults
    to the word count. Identical texts share a shard (null is treated as empty) unless their total bytes exceed a shard,
    in which case they are distributed by doc_id. ``slot`` is the zero-based position within the shard, ordered by
    doc_id. Duplicate rows each get their own slot.
    """
    assignments = _compute_shard_assignments(documents, shards, tokens, cell_rows)
    slots = numbered(assignments, ["shard"], ["document"], "slot").withColumn(
        "slot", col("slot") - 1
    )
    return slots.select(
        "document.doc_id", "bytes", "tokens", "text_crc32", "shard", "slot"
    )


def write_shards(
    documents: DataFrame, folder: str, shards: int, tokens: Column | None = None
) -> None:
    """Write ids and texts as Parquet to ``folder/shard=N``, with multiple tasks per shard. ``folder`` must not exist."""
    assignments = (
        _compute_shard_assignments(documents, shards, tokens)
        .select("document", "shard")
        .distinct()
    )
    rows = (
        documents.select("doc_id", "text", document_key().alias("document"))
        .join(assignments, "document")
        .drop("document")
    )
    rows.repartitionByRange("shard", "doc_id").write.partitionBy("shard").parquet(
        folder
    )


def place(loads: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Assign each row of ``loads`` to a bin, subtracting it from that bin's ``capacity`` in place.

    The first load dimension must fit. If it fits in no bin, the bin with the most capacity in that dimension is used.
    Ties go to the lowest bin index.
    """
    bins = np.zeros(len(loads), np.int32)
    for row in _bin_packing_order(loads, len(capacity)):
        remaining = capacity[:, 0]
        bins[row] = np.where(
            remaining >= min(loads[row, 0], remaining.max()),
            capacity @ loads[row],
            -np.inf,
        ).argmax()
        capacity[bins[row]] -= loads[row]
    return bins


def _bin_packing_order(loads: np.ndarray, n_bins: int) -> np.ndarray:
    """Order the largest 5% of items first and the rest in input order, with the tail sorted by size to balance the bins.

    With a full sort by size, a bin short on rows would only see the small groups after using up its byte capacity.
    """
    sizes = np.einsum("ij,ij->i", loads, loads)
    tail_length = 8 * n_bins
    order = np.argsort(-sizes, kind="stable")
    order[max(len(order) // 20, tail_length) :].sort()
    order[-tail_length:] = order[-tail_length:][
        np.argsort(-sizes[order[-tail_length:]], kind="stable")
    ]
    return order


def _compute_shard_assignments(
    documents: DataFrame, shards: int, tokens: Column | None, cell_rows: int = 50_000
) -> DataFrame:
    if shards < 1:
        raise ValueError("there must be at least one shard")
    doc_stats = materialize(_measure_documents(documents, tokens))
    totals = {
        name: total or 1
        for name, total in doc_stats.agg(*_load_aggregates()).first().asDict().items()
    }
    doc_stats = _split_oversized_groups(doc_stats, totals["bytes"] / shards)
    groups = materialize(doc_stats.groupBy(*_GROUP_KEYS).agg(*_load_aggregates()))

    def normalize_loads(table: pa.Table) -> np.ndarray:
        return np.stack(
            [table[name].to_numpy() / totals[name] for name in LOAD_METRICS], axis=1
        )

    is_heavy = any_of(
        col(name) >= _HEAVY_GROUP_FRACTION * totals[name] / shards
        for name in LOAD_METRICS
    )
    heavy_groups = _sort_by_group_keys(groups.filter(is_heavy).toArrow())
    remaining = np.full((shards, len(LOAD_METRICS)), 1 / shards)
    heavy_groups = heavy_groups.select(_GROUP_KEYS).append_column(
        "shard", pa.array(place(normalize_loads(heavy_groups), remaining))
    )
    remaining = remaining.clip(min=1e-15)

    def pack_cell(cell: pa.Table) -> pa.Table:
        cell = _sort_by_group_keys(cell)
        loads = normalize_loads(cell)
        capacity = remaining / remaining.sum(axis=0) * loads.sum(axis=0)
        return cell.select(_GROUP_KEYS).append_column(
            "shard", pa.array(place(loads, capacity))
        )

    light_groups = groups.filter(~is_heavy).withColumn(
        "cell", pmod("high", compute_num_partitions(totals["rows"], cell_rows))
    )
    assignments = light_groups.groupBy("cell").applyInArrow(
        pack_cell, _ASSIGNMENT_SCHEMA
    )
    assignments = assignments.union(
        documents.sparkSession.createDataFrame(heavy_groups, _ASSIGNMENT_SCHEMA)
    )
    return lookup_join(doc_stats, materialize(assignments), _GROUP_KEYS).drop(
        *_GROUP_KEYS
    )


def _measure_documents(documents: DataFrame, tokens: Column | None) -> DataFrame:
    tokens = regexp_count("text", lit(r"\S+")) if tokens is None else tokens
    text_digest = digest(col("text"))
    return select_id_and_text(documents).select(
        document_key().alias("document"),
        text_digest["high"].alias("high"),
        text_digest["low"].alias("low"),
        (octet_length("text").cast("long") + 1).alias("bytes"),
        coalesce(tokens.cast("long"), lit(0)).alias("tokens"),
        crc32(col("text").cast("binary")).alias("text_crc32"),
    )


def _load_aggregates() -> list[Column]:
    return [
        F.sum("bytes").alias("bytes"),
        F.sum("tokens").alias("tokens"),
        count("*").alias("rows"),
    ]


def _split_oversized_groups(df: DataFrame, shard_bytes: float) -> DataFrame:
    """Salt groups larger than a shard with a ``part`` number. There are fewer such groups than shards."""
    oversized = (
        df.groupBy("high", "low")
        .agg(*_load_aggregates())
        .filter(col("bytes") > shard_bytes)
    )
    oversized = oversized.select(
        "high",
        "low",
        ceil(col("bytes") / (_HEAVY_GROUP_FRACTION * shard_bytes)).alias("parts"),
    )
    df = df.join(broadcast(materialize(oversized)), ["high", "low"], "left")
    return df.withColumn(
        "part", coalesce(pmod(xxhash64("document"), "parts"), lit(0))
    ).drop("parts")


def _sort_by_group_keys(groups: pa.Table) -> pa.Table:
    return groups.sort_by([(name, "ascending") for name in _GROUP_KEYS])
