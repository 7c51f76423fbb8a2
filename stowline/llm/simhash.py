"""Near-duplicate document detection using SimHash over word shingles (Charikar, 2002)."""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by, struct, xxhash64

from stowline.llm.arrays import lengths_to_offsets
from stowline.llm.corpus import DOC_KEY, to_keyed_texts
from stowline.llm.hamming import hamming_clusters
from stowline.llm.hashing import simhash_from_hashes
from stowline.llm.tasks import map_values, store
from stowline.operators.joins import join_skewed_to_summary

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text column as a bigint.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, counting repeats.
    Words are split on ASCII whitespace and A-Z is lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle, and a null or blank text has fingerprint 0.
    """
    return map_values(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint", text
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    lowest id in each connected component. It is null only if every id in the component is null.
    Null and empty texts are matched like any other. Other columns are ignored, and empty input
    returns no rows.
    """
    components = _assign_components(
        to_keyed_texts(documents.select("doc_id", "text")), shingle_words, max_distance
    )
    return components.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the lowest id, unchanged.

    Null ids sort last. Ties are broken by a hash of the text, then by a hash of the whole row.
    """
    texts = to_keyed_texts(documents.select("doc_id", "text", struct("*").alias("row")))
    components = _assign_components(texts, shingle_words, max_distance)
    canonical_keys = components.filter(struct(*DOC_KEY) == col("first")).select(
        *DOC_KEY
    )
    canonical_rows = texts.select(*DOC_KEY, "rest.row").join(
        canonical_keys, DOC_KEY, "left_semi"
    )
    min_hash_row = min_by("row", xxhash64(col("row").cast("string")))
    return (
        canonical_rows.groupBy(*DOC_KEY).agg(min_hash_row.alias("row")).select("row.*")
    )


def _assign_components(
    texts: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints = store(
        texts.select(*DOC_KEY, "rest.doc_id", fingerprint), "fingerprints"
    )
    # Deduplicate fingerprints first, so exact copies add no comparisons.
    min_aggs = F.min("doc_id").alias("component_id"), F.min(struct(*DOC_KEY)).alias(
        "first"
    )
    distinct = store(
        fingerprints.groupBy("fingerprint").agg(*min_aggs), "distinct-fingerprints"
    )
    clustered = distinct.join(
        hamming_clusters(distinct, max_distance), "fingerprint", "left"
    )
    clustered = clustered.withColumn("cluster", coalesce("cluster", "fingerprint"))
    labels = clustered.groupBy("cluster").agg(
        F.min("component_id").alias("component_id"), F.min("first").alias("first")
    )
    labelled = join_skewed_to_summary(
        clustered.select("fingerprint", "cluster"), labels, ["cluster"]
    )
    return join_skewed_to_summary(fingerprints, labelled, ["fingerprint"])


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    hashes = [
        _shingle_hashes(text or b"", shingle_words)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    return simhash_from_hashes(
        np.concatenate(hashes), lengths_to_offsets(np.fromiter(map(len, hashes), int))
    )


def _shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    return np.fromiter(hashes, np.uint64)
