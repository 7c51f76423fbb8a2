"""Queries that run the operators on a data directory's tables, reducing large outputs to hashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from stowline.llm.bpe import encode_documents
from stowline.llm.lines import drop_duplicate_lines
from stowline.llm.mtree import exact_top_k, quantize_vector
from stowline.llm.multiprobe import approximate_top_k
from stowline.llm.packing import split_into_pieces, assign_pieces_to_sequences
from stowline.llm.repeats import remove_repeats
from stowline.llm.simhash import near_duplicate_groups
from stowline.llm.token_counts import count_tokens
from stowline.llm.toxicity import fit_toxicity, score_toxicity
from stowline.llm.vocabularies import load_tokenizer, resolve_tokenizer_path
from stowline.sources.tables import read_table

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"


def is_held_out(id_column: str) -> Column:
    """Check whether an id is in the 20% holdout set, which is excluded from all model training."""
    return crc32(col(id_column).cast("string")) % 5 == 0


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    deduplicated = drop_duplicate_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.withColumn("n_chars", length("text").cast("bigint"))


def exact_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5, query_stride: int = 50
) -> DataFrame:
    """Return the exact top ``k`` quantized inner products for ids divisible by ``query_stride``."""
    vectors = read_table(spark, data_dir, "embeddings")
    vectors = vectors.withColumn("embedding", quantize_vector("embedding"))
    return exact_top_k(vectors, vectors.filter(col("vec_id") % query_stride == 0), k)


def approximate_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_stride: int = 20
) -> DataFrame:
    """Return the top ``k`` inner products found by LSH for ids divisible by ``query_stride``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return approximate_top_k(
        vectors, vectors.filter(col("vec_id") % query_stride == 0), k
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repeated-passage statistics and a digest of the remaining bytes."""
    deduplicated = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    removed_bytes = aggregate(
        "spans.length", lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return deduplicated.select(
        "doc_id",
        (length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels outside the holdout set."""
    scored = with_toxicity(read_table(spark, data_dir, "documents"), data_dir)
    return scored.select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "score", "predicted"
    )


def with_toxicity(documents: DataFrame, data_dir: str) -> DataFrame:
    """Add ``score`` and the ``predicted`` class from a model trained on the ``labels`` table."""
    labels = read_table(documents.sparkSession, data_dir, "labels").filter(
        ~is_held_out("doc_id")
    )
    scored = score_toxicity(documents, fit_toxicity(documents, labels))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the lowest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing_layout(read_table(spark, data_dir, "documents"), tokenizer_dir)


def packing_layout(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign the documents' pieces to sequences, replacing their token ids with a checksum."""
    pieces = split_into_pieces(
        documents, load_tokenizer(resolve_tokenizer_path(BYTE_BPE, tokenizer_dir))
    )
    checksum = crc32("ids").alias("ids_crc32")
    return assign_pieces_to_sequences(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    max_tokens: int = 4096,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``max_tokens``."""
    tokenizer = load_tokenizer(resolve_tokenizer_path(PIECE_BPE, tokenizer_dir))
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer)
    return counts.withColumn("over_limit", col("n_tokens") > max_tokens)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = load_tokenizer(resolve_tokenizer_path(BYTE_BPE, tokenizer_dir))
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_documents(documents, tokenizer, round_trip=True).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
