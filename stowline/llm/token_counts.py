"""Per-document token counts, computed without building each document's token ids.

Each distinct pre-token in the corpus is tokenized once. Its piece count is joined to the
per-document pre-token frequencies, and the products are summed.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    floor,
    isnull,
    length,
    lit,
    log2,
    when,
)

from stowline.llm.arrays import offsets_to_row_indices, run_offsets
from stowline.llm.corpus import DOC_KEY, DOC_KEY_SCHEMA, to_keyed_texts, take_doc_keys
from stowline.llm.tasks import Columns, map_texts, map_values, store
from stowline.llm.vocabularies import ByteLevelBpe, PieceBpe
from stowline.operators.joins import left_join_salting_nulls

_MAX_BROADCAST_LENGTH = 32


def count_tokens(
    documents: DataFrame,
    tokenizer: ByteLevelBpe | PieceBpe,
    broadcast_rows: int = 2**18,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each document.

    Counts match the underlying tokenizer library, with no special tokens added. A null text is
    treated as empty and has no tokens. Rows are deduplicated by id and text, treating null like any
    other id. Other columns are ignored.

    Up to ``broadcast_rows`` of the most frequent short pre-tokens use a broadcast join, which keeps
    all hot keys and most rows out of the shuffle join. The limit does not affect the result.
    """
    texts = to_keyed_texts(documents.select("doc_id", "text"))
    pieces = store(count_pre_token_pieces(texts, tokenizer), "pre-tokens")
    is_frequent = _is_frequent_pre_token(pieces, broadcast_rows)
    frequencies = map_texts(
        texts.select(*DOC_KEY, "text"),
        partial(_count_pre_tokens, tokenizer=tokenizer),
        f"{DOC_KEY_SCHEMA}, pre_token binary, uses int",
    )
    # Pre-aggregate each document's frequent pre-tokens into one row holding their piece total.
    subtotals = (
        frequencies.join(
            broadcast(pieces.filter(is_frequent).drop("uses")), "pre_token", "left"
        )
        .groupBy(*DOC_KEY, when(isnull("pieces"), col("pre_token")).alias("pre_token"))
        .agg(_total_pieces().alias("uses"))
    )
    joined = left_join_salting_nulls(
        subtotals, pieces.filter(~is_frequent).drop("uses"), "pre_token", "doc_tag"
    )
    totals = joined.groupBy(*DOC_KEY).agg(_total_pieces().alias("total"))
    sizes = texts.groupBy(
        *DOC_KEY, "rest.doc_id", length("text").cast("bigint").alias("n_bytes")
    )
    return (
        sizes.count()
        .join(totals, DOC_KEY, "left")
        .select(
            "doc_id", "n_bytes", expr("zeroifnull(total) DIV count").alias("n_tokens")
        )
    )


def count_pre_token_pieces(
    texts: DataFrame, tokenizer: ByteLevelBpe | PieceBpe
) -> DataFrame:
    """Count occurrences (``uses``) and ``pieces`` for each distinct ``pre_token`` in ``text``."""

    def count_occurrences(batch: pa.RecordBatch) -> Columns:
        value_counts = pc.value_counts(tokenizer.pre_tokens(batch["text"])[0])
        return {
            "pre_token": value_counts.field("values"),
            "uses": value_counts.field("counts"),
        }

    batch_counts = map_texts(
        texts.select("text"), count_occurrences, "pre_token binary, uses bigint", 2**22
    )
    frequencies = batch_counts.groupBy("pre_token").agg(F.sum("uses").alias("uses"))
    return frequencies.withColumn(
        "pieces", map_values(tokenizer.count, "int", "pre_token")
    )


def _total_pieces() -> Column:
    return F.sum(col("uses").cast("bigint") * coalesce("pieces", lit(1)))


def _is_frequent_pre_token(pieces: DataFrame, limit: int) -> Column:
    """Build a predicate matching at most ``limit`` short pre-tokens, using a frequency histogram."""
    is_short = length("pre_token") <= _MAX_BROADCAST_LENGTH
    frequency_bin = floor(8 * log2("uses"))
    histogram = pieces.filter(is_short).groupBy(frequency_bin).count().collect()
    for cutoff_bin, count in sorted(histogram, reverse=True):
        if (limit := limit - count) < 0:
            return is_short & (frequency_bin > cutoff_bin)
    return is_short


def _count_pre_tokens(
    batch: pa.RecordBatch, tokenizer: ByteLevelBpe | PieceBpe
) -> Columns:
    pre_tokens, offsets = tokenizer.pre_tokens(batch["text"])
    encoded = pre_tokens.dictionary_encode()
    packed_pairs = np.sort(
        offsets_to_row_indices(offsets) << 32 | encoded.indices.to_numpy()
    )
    runs = run_offsets(packed_pairs)
    distinct_pairs = packed_pairs[runs[:-1]]
    return {
        **take_doc_keys(batch, distinct_pairs >> 32),
        "pre_token": encoded.dictionary.take(distinct_pairs & 0xFFFFFFFF),
        "uses": np.diff(runs),
    }
