"""Word proximity jobs that read their input tables from a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stowline.operators.proximity import add_min_distance_from_index
from stowline.plans.proximity import documents, lists
from stowline.sources.tables import read_table
from stowline.workspace import new_work_path

SEARCH_PAIRS = (("the", "of"), ("was", "with"), ("de", "pour"), ("auf", "sich"))


def word_min_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum distance for each requested word pair in each list."""
    return lists.min_distances(read_table(spark, data_dir, "word_lists"))


def word_last_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance between each pair's last occurrences, i.e. the final running gap."""
    distances = lists.last_distances(read_table(spark, data_dir, "word_lists"))
    return distances.select("list_id", "pair_no", "distance")


def word_running_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both words' latest positions and their gap at each match in a left-to-right scan."""
    return lists.running_gaps(read_table(spark, data_dir, "word_lists"))


def word_position_index(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Build, write and return the word position index."""
    output_dir = index_dir or new_work_path(spark, "word-index")
    return lists.build_index(read_table(spark, data_dir, "word_lists"), output_dir)


def word_distance_from_index(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Compute minimum distances from the index in ``index_dir``, building it only if missing."""
    word_lists = read_table(spark, data_dir, "word_lists")
    index = lists.get_or_build_index(
        word_lists, index_dir or new_work_path(spark, "word-index")
    )
    return add_min_distance_from_index(
        lists.explode_lookups(word_lists), index, "list_id"
    )


def _read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def document_word_distance(
    spark: SparkSession, data_dir: str, first: str = "the", second: str = "of"
) -> DataFrame:
    """Return the minimum and last-occurrence distances between two words in each document."""
    return documents.compute_word_distances(
        _read_corpus(spark, data_dir), first, second
    )


def document_proximity_search(
    spark: SparkSession,
    data_dir: str,
    pairs: Sequence[tuple[str, str]] = SEARCH_PAIRS,
    top: int = 100,
) -> DataFrame:
    """Return the ``top`` documents for each word pair, ranked by ascending distance."""
    return documents.proximity_search(_read_corpus(spark, data_dir), pairs, top)


def document_pair_distance_matrix(
    spark: SparkSession, data_dir: str, vocabulary_size: int = 20
) -> DataFrame:
    """Return pairwise within-document distance statistics for each language's top words."""
    return documents.compute_pair_distance_matrix(
        _read_corpus(spark, data_dir), vocabulary_size
    )


def corpus_nearest_word_distances(
    spark: SparkSession, data_dir: str, word: str = "the", target: str = "of"
) -> DataFrame:
    """Count distances from ``word`` to the nearest ``target`` in the concatenated corpus."""
    return documents.count_corpus_distances(_read_corpus(spark, data_dir), word, target)
