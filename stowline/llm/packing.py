"""Pack tokenized documents into fixed-length training sequences with little padding.

A document is split only where it exceeds the sequence length or to avoid excessive padding. The
piece lengths define a cutting-stock problem, and pieces are assigned to the resulting patterns by
their rank among pieces of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    posexplode,
    rpad,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from stowline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from stowline.llm.cutting_stock import solve_cutting_stock
from stowline.llm.tasks import Columns, map_texts, store
from stowline.llm.vocabularies import ByteLevelBpe
from stowline.operators.ordered import add_row_number

SEQUENCE_LENGTH = 1024

_SLOT_SCHEMA = pa.schema(
    (name, pa.int64())
    for name in "length first_rank end_rank per_sequence first_sequence first_offset".split()
)


def split_into_pieces(
    documents: DataFrame,
    tokenizer: ByteLevelBpe,
    sequence_length: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
    max_padding: float = 0.01,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split it into full sequences and a remainder.

    Each piece has ``doc_id``, ``start``, ``length``, ``doc_tokens`` and its ``ids`` as
    little-endian 32-bit integers. A null or empty text yields only the EOS token. Every row is a
    separate document, including duplicates and rows with a null id. Other columns are ignored.

    If the pieces cannot be packed with a padding ratio of at most ``max_padding``, e.g. when many
    duplicates each fill over half a sequence, the pieces that cause the padding are split in two.
    """

    def tokenize_and_split(batch: pa.RecordBatch) -> Columns:
        ids, offsets = tokenizer.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], eos_id)
        offsets = offsets + np.arange(len(offsets))
        piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // sequence_length))
        rows = offsets_to_row_indices(piece_offsets)
        starts = (np.arange(len(rows)) - piece_offsets[rows]) * sequence_length
        bounds = np.append(offsets[rows] + starts, len(ids))
        return {
            "doc_id": batch["doc_id"].take(rows),
            "start": starts,
            "length": np.diff(bounds),
            "doc_tokens": np.diff(offsets)[rows],
            "ids": to_binary_array(ids, bounds),
        }

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    pieces = map_texts(
        documents.select("doc_id", "text"),
        tokenize_and_split,
        schema,
        batch_bytes=2**22,
    )
    pieces = store(pieces, "token-pieces")
    plan = _plan_packing(pieces, sequence_length)
    padding = {pattern: 1 - sum(pattern) / sequence_length for pattern in plan}
    # Allow one sequence of slack, since one may be nearly empty however the pieces are split.
    if (
        sum(count * (padding[pattern] - max_padding) for pattern, count in plan.items())
        <= 1
    ):
        return pieces
    return _split_pieces_in_two(
        pieces,
        {max(pattern) for pattern, ratio in padding.items() if ratio > max_padding},
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Pack pieces by ``length``, adding ``sequence_id`` and ``offset``, both contiguous from 0.

    Existing columns with those names are replaced. Pieces of equal length are ranked by a row hash,
    which is deterministic and mixes the documents; duplicate rows get distinct positions. Empty
    input gives an empty result. Only the length histogram is collected to the driver, and only the
    packing plan is broadcast.
    """
    piece = struct("*").alias("piece")
    stored = store(
        pieces.select("length", piece, xxhash64("*").alias("order")), "pieces"
    )
    slots = broadcast(
        pieces.sparkSession.createDataFrame(
            _build_slot_table(_plan_packing(stored, sequence_length))
        )
    )
    rank = col("number") - 1
    joined = add_row_number(stored, ["length"], ["order"], "number").join(
        slots, "length"
    )
    joined = joined.filter((rank >= col("first_rank")) & (rank < col("end_rank")))
    rank_in_slot = rank - col("first_rank")
    sequence_id = col("first_sequence") + call_function(
        "div", rank_in_slot, col("per_sequence")
    )
    offset = col("first_offset") + rank_in_slot % col("per_sequence") * col("length")
    assigned_piece = (
        col("piece").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return joined.select(assigned_piece.alias("piece")).select("piece.*")


def assemble_sequences(
    assigned_pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, ``n_tokens`` and piece ``offsets``.

    The ids are padded to ``sequence_length`` unless ``n_tokens`` is a power of two.
    """
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list("offset")).alias("offsets"),
    )
    padded = rpad("ids", 4 * sequence_length, lit(pad_id.to_bytes(4, "little")))
    return sequences.withColumn(
        "ids", when(bit_count("n_tokens") == 1, col("ids")).otherwise(padded)
    )


def _plan_packing(
    pieces: DataFrame, sequence_length: int
) -> dict[tuple[int, ...], int]:
    return solve_cutting_stock(
        dict(pieces.groupBy("length").count().collect()), sequence_length
    )


def _split_pieces_in_two(pieces: DataFrame, lengths: set[int]) -> DataFrame:
    """Split pieces of the given lengths at hash-derived positions to get parts of varied sizes."""
    start = col("start")
    length = col("length")
    head = col("head")
    split_point = 1 + pmod(xxhash64("doc_id", "start"), length)
    with_head = pieces.withColumn(
        "head", when(length.isin(lengths), split_point).otherwise(length)
    )
    part_offset = col("second") * head
    size = col("size")
    parts = with_head.select(
        "*", posexplode(array(head, length - head)).alias("second", "size")
    )
    ids = substring("ids", (4 * part_offset + 1).cast("int"), (4 * size).cast("int"))
    parts = parts.filter(size > 0)
    parts = parts.withColumns(
        {"start": start + part_offset, "length": size, "ids": ids}
    )
    return parts.select(pieces.columns)


def _build_slot_table(plan: Mapping[tuple[int, ...], int]) -> pa.Table:
    """Build a lookup table of the piece ranks assigned to each length in each pattern."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern, num_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, count in Counter(pattern).items():
            end_rank = next_rank[length] + count * num_sequences
            slot = length, next_rank[length], end_rank, count, sequence_id, offset
            slots.append(dict(zip(_SLOT_SCHEMA.names, slot)))
            next_rank[length], offset = end_rank, offset + count * length
        sequence_id += num_sequences
    return pa.Table.from_pylist(slots, _SLOT_SCHEMA)
