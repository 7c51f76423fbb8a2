"""Compare word distances with manually computed and brute-force results."""

from __future__ import annotations

import random
from itertools import combinations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    sequence,
    struct,
    transform,
)

from stowline.functions.pair_distances import pair_distances
from stowline.operators.proximity import (
    add_min_distance_from_index,
    nearest_distances,
    row_sequence_distance,
)
from stowline.plans.proximity import documents, lists, queries
from tests.support import (
    assert_rows,
    get_final_plan,
    collect_sorted_rows,
    session_settings,
    table,
)


def find_word_positions(words, word):
    return [
        position
        for position, token in enumerate(words)
        if token == word and word is not None
    ]


def smallest(words, first, second):
    position_pairs = product(
        find_word_positions(words, first), find_word_positions(words, second)
    )
    return min((abs(a - b) for a, b in position_pairs), default=-1)


def latest(words, first, second):
    a = find_word_positions(words, first)
    b = find_word_positions(words, second)
    return abs(a[-1] - b[-1]) if a and b else -1


def test_sentence_distances_match_known_values(spark):
    words = "the quick brown fox jumped over the lazy lazy dog".split()
    expected = {
        ("lazy", "lazy"): (0, 0),
        ("lazy", "dog"): (1, 1),
        ("lazy", "bob"): (-1, -1),
        ("the", "lazy"): (1, 2),
        ("the", "dog"): (3, 3),
        ("the", "quick"): (1, 5),
    }
    word_lists_df = table(
        spark, "word_lists", {"list_id": 1, "words": words, "pairs": list(expected)}
    )
    for index, distance_fn in enumerate([lists.min_distances, lists.last_distances]):
        result_df = distance_fn(word_lists_df).select(
            "first_word", "second_word", "distance"
        )
        assert_rows(
            result_df,
            [(*pair, distances[index]) for pair, distances in expected.items()],
        )


def test_all_short_lists_match_brute_force(spark, tmp_path):
    alphabet = ["a", "", None]
    sequences = [
        list(tokens) for size in range(7) for tokens in product(alphabet, repeat=size)
    ]
    pairs = list(product(alphabet, repeat=2))
    records = (
        {"list_id": n, "words": words, "pairs": pairs}
        for n, words in enumerate(sequences)
    )
    word_lists_df = table(spark, "word_lists", *records)
    index_df = lists.build_index(word_lists_df, str(tmp_path / "index"))
    for result_df, brute_force in [
        (lists.min_distances(word_lists_df), smallest),
        (lists.last_distances(word_lists_df), latest),
        (
            add_min_distance_from_index(
                lists.explode_lookups(word_lists_df), index_df, "list_id"
            ),
            smallest,
        ),
    ]:
        assert_rows(
            result_df.select("list_id", "pair_no", "distance"),
            [
                (n, k, brute_force(words, *pair))
                for n, words in enumerate(sequences)
                for k, pair in enumerate(pairs)
            ],
        )


def test_lookups_reuse_existing_index(spark, tmp_path):
    def query_distances(words):
        row = {"list_id": 1, "words": words, "pairs": [("a", "b"), ("a", "z")]}
        table(spark, "word_lists", row).write.parquet(
            f"{tmp_path}/word_lists.parquet", "overwrite"
        )
        return queries.word_distance_from_index(
            spark, str(tmp_path), f"{tmp_path}/index"
        )

    query_distances(["a", "x", "b"])
    result_df = query_distances(None)
    assert collect_sorted_rows(result_df, "pair_no", "distance") == [(0, 2), (1, -1)]
    assert get_final_plan(result_df).count("FileScan parquet [word#") == 1


def test_running_gaps_processes_long_list_in_linear_time(spark):
    words = transform(sequence(lit(0), lit(399_999)), lambda n: (n % 2).cast("string"))
    pair = struct(lit("0").alias("first_word"), lit("1").alias("second_word"))
    long_list_df = spark.range(1).select(
        col("id").alias("list_id"),
        explode(array(words)).alias("words"),
        array(pair).alias("pairs"),
    )
    gap_stats_df = lists.running_gaps(long_list_df).agg(
        count("*"), count("gap"), F.max("gap")
    )
    assert_rows(gap_stats_df, [(400_000, 399_999, 1)])


def test_build_index_overwrites_existing_index(spark, tmp_path):
    index_dir = str(tmp_path / "index")
    lists.build_index(
        table(spark, "word_lists", {"list_id": 1, "words": ["old"]}), index_dir
    )
    new_lists_df = table(spark, "word_lists", {"list_id": 2, "words": ["a", None, "a"]})
    assert_rows(lists.build_index(new_lists_df, index_dir), [("a", 2, 2, (0, 2))])


@pytest.mark.parametrize("second", ["b", "a"])
def test_row_sequence_distance_matches_brute_force(spark, many_partitions, second):
    rng = random.Random(5)
    sequences = [
        rng.choices(["a", "b", "x", None], [1, 1, 9, 9], k=size)
        for size in range(1, 25)
    ]
    sequences += [
        ["a", *["x"] * 900, "b", "x"],
        ["b", *[None] * 500, "a", *["x"] * 300, "a"],
    ]
    rows = [
        (n, 3 * pos, item)
        for n, items in enumerate(sequences)
        for pos, item in enumerate(items)
    ]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "id int, at int, item string"
    )
    assert_rows(
        row_sequence_distance(df, ["id"], ["at"], "item", "a", second),
        [
            (n, len(items), smallest(items, "a", second), latest(items, "a", second))
            for n, items in enumerate(sequences)
        ],
    )


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(st.sampled_from("aaaxxxb"), max_size=6), min_size=12, max_size=30)
)
def test_nearest_distances_across_chunks_match_brute_force(spark, chunks):
    words = [word for chunk in chunks for word in chunk]
    df = spark.createDataFrame(
        list(enumerate(chunks))[::-1], "id int, words array<string>"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_rows(
            nearest_distances(df, "id", "a", "b"),
            [
                (
                    a_pos,
                    min(
                        (
                            abs(a_pos - b_pos)
                            for b_pos in find_word_positions(words, "b")
                        ),
                        default=-1,
                    ),
                )
                for a_pos in find_word_positions(words, "a")
            ],
        )


def test_pair_distances_match_brute_force(spark):
    rng = random.Random(3)
    rows = [
        (
            n,
            rng.choices([*"abcdefxyz", None], k=rng.randrange(30)),
            rng.sample("abcdefg", n % 6),
        )
        for n in range(300)
    ]
    df = spark.createDataFrame(
        [*rows, (-1, None, ["a"]), (-2, ["a"], None)],
        "id int, words array<string>, vocabulary array<string>",
    )
    result_df = df.select("id", inline(pair_distances(col("words"), col("vocabulary"))))
    expected = [
        (n, i, j, smallest(words, vocabulary[i], vocabulary[j]))
        for n, words, vocabulary in rows
        for i, j in combinations(range(len(vocabulary)), 2)
    ]
    assert_rows(result_df, [row for row in expected if row[-1] > 0])


def test_proximity_search_ranks_by_distance_then_doc_id(spark):
    texts = ["a x x b", "x b\t\tx a x b", "b y a", "a a", None]
    corpus_df = table(
        spark, "documents", *({"doc_id": n, "text": t} for n, t in enumerate(texts))
    )
    hits_df = documents.proximity_search(corpus_df, [("a", "b")], top=2)
    assert collect_sorted_rows(hits_df) == [
        ("a", "b", 1, 1, 2, 1, "b x a"),
        ("a", "b", 2, 2, 2, 0, "b y a"),
    ]
