"""Word distances in a corpus of raw ``text``, keyed by ``doc_id``."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    col,
    collect_list,
    explode,
    get,
    inline,
    inline_outer,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    transform,
)

from stowline.functions.evaluation import once
from stowline.functions.pair_distances import pair_distances
from stowline.functions.positions import (
    closest_occurrences,
    last_distance,
    min_distance,
)
from stowline.functions.text import split_words
from stowline.operators.joins import join_null_safe
from stowline.operators.ordered import top_n_per_group
from stowline.operators.proximity import nearest_distances
from stowline.workspace import materialize


def tokenize_documents(documents: DataFrame) -> DataFrame:
    """Replace the ``text`` column with a ``words`` array of its tokens."""
    return documents.withColumn("words", once(split_words(col("text")))).drop("text")


def compute_word_distances(documents: DataFrame, first: str, second: str) -> DataFrame:
    """Return each document's word count and the pair's minimum and last-occurrence distances."""
    distance_args = col("words"), lit(first), lit(second)
    return tokenize_documents(documents).select(
        "doc_id",
        size("words").alias("word_count"),
        min_distance(*distance_args).alias("min_distance"),
        last_distance(*distance_args).alias("last_distance"),
    )


def proximity_search(
    documents: DataFrame, pairs: Sequence[tuple[str, str]], top: int
) -> DataFrame:
    """Return the ``top`` documents per word pair by ascending distance, with the matched passage.

    All pairs are evaluated in one corpus scan, and each task emits only its local top hits.
    """

    def build_hit(first: Column, second: Column) -> Column:
        closest = closest_occurrences(col("words"), first, second)
        return struct(
            first.alias("first_word"), second.alias("second_word"), closest.alias("at")
        )

    def with_passage(hit: Column) -> Column:
        words = F.slice("words", hit["at"]["start_pos"] + 1, hit["at"]["distance"] + 1)
        return hit.withField("passage", array_join(words, " "))

    pair_keys = ["first_word", "second_word"]
    text = col("text")
    pair_hits = array(*(build_hit(lit(a), lit(b)) for a, b in dict.fromkeys(pairs)))
    contains_any_pair = reduce(
        or_, (text.contains(a) & text.contains(b) for a, b in pairs)
    )
    hits = (
        tokenize_documents(documents.filter(contains_any_pair))
        .select("doc_id", inline(transform(pair_hits, with_passage)))
        .filter(col("at").isNotNull())
        .select(*pair_keys, "doc_id", "at.*", "passage")
    )
    top_hits = top_n_per_group(hits, pair_keys, ["distance", "doc_id"], top, "hit_rank")
    return top_hits.select(
        *pair_keys, "hit_rank", "doc_id", "distance", "start_pos", "passage"
    )


def get_frequent_words(documents: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` most frequent words per ``lang`` as a sorted ``vocabulary`` array."""
    frequencies = (
        documents.select("lang", explode(split_words(col("text"))).alias("word"))
        .groupBy("lang", "word")
        .agg((-F.count("*")).alias("rarity"))
    )
    top_words = top_n_per_group(
        frequencies, ["lang"], ["rarity", "word"], count, "word_rank"
    )
    return top_words.groupBy("lang").agg(
        sort_array(collect_list("word")).alias("vocabulary"),
        F.max(octet_length("word")).alias("longest"),
    )


def compute_pair_distance_matrix(
    documents: DataFrame, vocabulary_size: int
) -> DataFrame:
    """Aggregate per-document minimum distances for each pair of a language's most frequent words.

    The vocabularies are materialized first so that Spark has accurate size statistics and
    broadcasts them instead of shuffling the documents by language.
    """
    vocabularies = materialize(
        get_frequent_words(documents, vocabulary_size), "vocabularies"
    )
    vocabulary = col("vocabulary")
    distances = pair_distances(split_words(col("text")), vocabulary, col("longest"))
    statistics = (
        join_null_safe(documents, vocabularies, ["lang"], "inner")
        .select("lang", inline_outer(distances))
        .filter(col("distance").isNotNull())
        .groupBy("lang", "first", "second")
        .agg(
            F.count("*").alias("document_count"),
            F.min("distance").alias("min_distance"),
            F.max("distance").alias("max_distance"),
            avg("distance").alias("mean_distance"),
        )
    )
    return join_null_safe(statistics, vocabularies, ["lang"], "inner").select(
        "lang",
        get(vocabulary, "first").alias("first_word"),
        get(vocabulary, "second").alias("second_word"),
        *statistics.columns[3:],
    )


def count_corpus_distances(documents: DataFrame, word: str, target: str) -> DataFrame:
    """Count occurrences of ``word`` by distance to the nearest ``target``, across documents."""
    occurrences = nearest_distances(
        tokenize_documents(documents), "doc_id", word, target
    )
    return occurrences.groupBy("distance").agg(
        F.count("*").alias("occurrences"), F.min("position").alias("first_pos")
    )
