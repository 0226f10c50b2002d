"""Bin packing of tokenized documents into training sequences, without splitting documents that fit in one."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casemill.llm.batches import lengths_to_offsets, offsets_to_segment_ids
from casemill.llm.bins import best_fit_decreasing, improve_by_swaps
from casemill.llm.bpe import ID_BYTES, token_count
from casemill.llm.columns import unwrap_columns, wrap_columns
from casemill.workspace import stage

# Groups are packed independently. Each wastes about one sequence out of thousands.
PIECES_PER_GROUP = 50_000


def split_into_pieces(
    docs: DataFrame, capacity: int, eos_id: int, ids_column: str = "ids"
) -> DataFrame:
    """Append ``eos_id`` to each document and return one row per ``piece``, with its ``start``, ``length`` and ``ids``.

    Only documents longer than ``capacity`` tokens are split; the first piece holds the remainder and the
    rest are full. Null or empty ids produce a single piece containing the EOS token. Other columns are
    copied to each piece, unless an output column of the same name overwrites them.
    """
    ids_with_eos = F.concat(
        F.coalesce(ids_column, F.lit(b"")), F.lit(eos_id.to_bytes(ID_BYTES, "little"))
    )
    rows = wrap_columns(docs, ids=ids_with_eos).withColumn("n_ids", token_count("ids"))
    rows = rows.withColumn(
        "piece",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("n_ids") - 1) / capacity))),
    )
    end = (F.col("n_ids") - 1) % capacity + 1 + F.col("piece") * capacity
    start = F.greatest(end - capacity, F.lit(0))
    ids = F.substring(
        "ids",
        (start * ID_BYTES + 1).cast("int"),
        ((end - start) * ID_BYTES).cast("int"),
    )
    piece = F.col("piece").cast("int")
    return unwrap_columns(
        rows, {"piece": piece, "start": start, "length": end - start, ids_column: ids}
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    id_column: str = "doc_id",
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, heuristically minimizing the sequence count.

    Pieces are hash-partitioned into groups, so each group has a representative sample of lengths regardless
    of source. Each group is packed by best-fit decreasing and then improved by swaps. Length ties are broken
    by document id and piece, duplicate rows are placed separately, and empty input gives empty output. The
    two output columns overwrite input columns of the same names. All other columns are shuffled with the
    pieces, so drop the token ids first and let ``assemble_sequences`` join them back.
    """
    pieces = stage(pieces.drop("sequence_id", "offset"))
    n_pieces, min_length, max_length = pieces.agg(
        F.count("*"), F.min(F.ifnull("length", F.lit(0))), F.max("length")
    ).first()
    if n_pieces and not 0 < min_length <= max_length <= capacity:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [("length", "ascending"), (id_column, "ascending"), ("piece", "ascending")]
        )
        bins = improve_by_swaps(
            best_fit_decreasing(group["length"].to_pylist(), capacity), capacity
        )
        lengths = np.concatenate(bins)
        bin_offsets = lengths_to_offsets([len(items) for items in bins])
        bin_ids = offsets_to_segment_ids(bin_offsets)
        starts = lengths_to_offsets(lengths)
        length_order = np.argsort(lengths, kind="stable")
        sequence_ids = group["sequence_id"].to_numpy() << 32 | bin_ids[length_order]
        offsets = (starts[:-1] - starts[bin_offsets[bin_ids]])[length_order]
        packed = group.drop_columns("sequence_id").append_column(
            "sequence_id", pa.array(sequence_ids)
        )
        return packed.append_column("offset", pa.array(offsets))

    # The group id becomes the upper 32 bits of the sequence id.
    group_id = F.pmod(
        F.xxhash64(id_column, "piece"), F.lit(n_pieces // pieces_per_group + 1)
    )
    schema = (
        StructType([*pieces.schema]).add("sequence_id", "long").add("offset", "long")
    )
    # An explicit partition count stops AQE from coalescing these partitions, which are small but costly to pack.
    partitioned = pieces.withColumn("sequence_id", group_id).repartition(
        n_pieces // pieces_per_group + 1, "sequence_id"
    )
    return partitioned.groupBy("sequence_id").applyInArrow(pack_group, schema)


def assemble_sequences(
    pieces: DataFrame,
    placements: DataFrame,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, the packed ``ids``, and the start ``offsets`` of its pieces."""
    join_keys = [id_column, "piece"]
    piece_tokens = pieces.select(
        *join_keys, F.col(ids_column).alias("ids")
    ).dropDuplicates(join_keys)
    sorted_parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return (
        placements.select(*join_keys, "sequence_id", "offset")
        .join(piece_tokens, join_keys)
        .groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
