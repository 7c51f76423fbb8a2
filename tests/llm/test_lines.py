"""Tests that line deduplication matches a brute-force comparison of all line pairs."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stowline.llm import line_search
from stowline.llm.corpus import normalise_texts
from stowline.llm.edit_distance import are_similar, edit_distance, is_similar
from stowline.llm.lines import LineMatchConfig, drop_duplicate_lines, line_simhash
from stowline.llm.outlines import SketchBatch, compute_sketches
from stowline.workspace import materialize
from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    hamming_distance,
    documents,
    frame,
    brute_force_components,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows, collect_sorted_rows


def reference_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


@settings(deadline=None)
@given(
    st.text("abé", max_size=90), st.text("abé", max_size=90), st.text("ab", max_size=60)
)
def test_edit_distance_and_similarity_match_reference(left, right, shared):
    left = left[:9] + shared + left[9:]
    right = right[:4] + shared + right[4:]
    distance = reference_edit_distance(left, right)
    assert edit_distance(left, right) == distance
    assert is_similar(left, right, 0.75) == (4 * distance <= max(len(left), len(right)))


@pytest.mark.parametrize("similarity", [0.5, 0.8, 1])
def test_batch_similarity_bound_has_no_false_negatives(similarity):
    # The randomly edited texts are synthetic test data.
    rng, pairs = random.Random(3), []
    for size in [0, 1, 5, 10, 62, 63, 64, 127, 400] * 60:
        original = edited = "".join(rng.choices("abcdefg é日🙂\0", k=size))
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(edited))
            edit_len = rng.choice([1, size // 10, size // 5])
            inserted, deleted = rng.choice(
                [(edit_len, 0), (0, edit_len), (edit_len, edit_len)]
            )
            edited = edited[:pos] + "x" * inserted + edited[pos + deleted :]
        pairs += [(original, edited), (edited, original)]
    expected = [is_similar(*pair, similarity) for pair in pairs]
    assert are_similar(*zip(*pairs), similarity).tolist() == expected


def test_unrelated_long_lines_skip_edit_distance(monkeypatch):
    monkeypatch.delattr("stowline.llm.edit_distance.edit_distance")
    lines = [generate_text(seed, 300)[:1200] for seed in range(41)]
    assert not are_similar(lines[1:], lines[:-1], 0.8).any()


@pytest.mark.parametrize("letters", [2, 63, 64, 5000])
def test_batch_similarity_is_exact_near_threshold_without_scalar_fallback(
    monkeypatch, letters
):
    # The randomly edited texts are synthetic test data.
    rng, pairs = random.Random(5), []
    alphabet = [chr(0x4E00 + i) for i in range(letters)]
    for size in [20, 56, 110, 300] * 60:
        original = edited = "".join(rng.choices(alphabet, k=size))
        for _ in range(rng.randint(size // 6, size // 2)):
            pos, (inserted, deleted) = rng.randrange(size), rng.choice(
                [(1, 0), (0, 1), (1, 1)]
            )
            edited = (
                edited[:pos] + rng.choice(alphabet) * inserted + edited[pos + deleted :]
            )
        pairs += [(original, edited[:size]), (edited[:size], original)]
    expected = [5 * edit_distance(*pair) <= max(map(len, pair)) for pair in pairs]
    assert 0 < sum(expected) < len(pairs)
    monkeypatch.delattr("stowline.llm.edit_distance.edit_distance")
    assert are_similar(*zip(*pairs), 0.8).tolist() == expected


def test_unrelated_long_lines_have_distant_fingerprints():
    left, right = line_simhash(
        *normalise_texts(pa.array([generate_text(seed, 20_000) for seed in (1, 2)]))
    )
    assert hamming_distance(left, right) > 16


def test_removes_near_duplicate_lines_and_preserves_edge_case_rows(spark):
    line = generate_text("line", 150)
    long_line = generate_text("long line", 40_000)
    rows = [
        (3, f"{generate_text(3, 9)}\n{line[:400]}x{line[401:]}\n\nok"),
        (1, f"{line}\n\nok\n  {line.upper()}!\r\n{long_line}"),
        (None, line),
        (2, f"x{long_line}x"),
    ]
    expected = [
        (3, f"{generate_text(3, 9)}\n", 2),
        (1, f"{line}\n\nok\n{long_line}", 1),
        (None, "", 1),
        (2, "", 1),
        *((*row, 0) for row in make_edge_case_rows(10)),
    ]
    result = drop_duplicate_lines(
        documents(spark, rows + make_edge_case_rows(10), "lines_removed")
    )
    assert_rows(
        result,
        [
            (*row[:2], *["extra"] * len(CONFLICTING_COLUMN_NAMES), row[2])
            for row in expected
        ],
    )


def test_removes_duplicates_at_any_position_and_preserves_other_bytes(spark):
    line = "Größe 日本語のテキスト 🙂"
    templates = [
        "{0}",
        "{0}\n",
        "\n{0}",
        "é\n{0}\n{0}\nü\r\n",
        "{0}\n🙂\n{0}",
        "{0}\n{0}",
    ]
    rows = [
        (doc_id, template.format(line)) for doc_id, template in enumerate(templates)
    ]
    result = drop_duplicate_lines(documents(spark, rows)).select(
        "doc_id", "text", "lines_removed"
    )
    expected = [(line, 0), ("", 1), ("", 1), ("é\nü\r\n", 2), ("🙂", 2), ("", 2)]
    assert_rows(result, [(doc_id, *row) for doc_id, row in enumerate(expected)])


def test_deduplicates_short_lines_unless_they_have_no_words(spark):
    rows = [(1, "Menu.\na\n\n--\nMENU\né"), (2, "A!\n\n--\nb\nmenu\nÉ"), (3, "b")]
    result = drop_duplicate_lines(documents(spark, rows)).select(
        "doc_id", "text", "lines_removed"
    )
    assert_rows(result, [(1, "Menu.\na\n\n--\né", 1), (2, "\n--\nb", 3), (3, "", 1)])


@pytest.mark.parametrize("tile_rows", [4, 256])
def test_clusters_match_brute_force(spark, tile_rows):
    rng = random.Random(1)
    lines = [generate_text(seed, 50) for seed in range(3)]
    while len(lines) < 120:
        line, pos = rng.choice(lines), rng.randrange(200)
        lines.append(
            re.sub(" +", " ", line[:pos] + rng.choice("xyq") + line[pos + 1 :])
        )
    rng.shuffle(lines)

    def cluster_lines(similarity):
        return brute_force_components(
            lines, lambda left, right: is_similar(left, right, similarity)
        )

    labels = cluster_lines(0.995)
    assert len(set(cluster_lines(0))) < len(set(labels)) < len(set(lines))
    rows = [
        (start, "\n".join(lines[start : start + 3]))
        for start in range(0, len(lines), 3)
    ]
    expected = [
        [lines[i] for i in range(start, start + 3) if labels[i] == i]
        for start, _ in rows
    ]
    config = LineMatchConfig(min_similarity=0.995, tile_rows=tile_rows)
    result = drop_duplicate_lines(documents(spark, rows), config).select(
        "doc_id", "text"
    )
    assert_rows(
        result,
        [(row[0], "\n".join(doc_lines)) for row, doc_lines in zip(rows, expected)],
    )


def generate_edited_lines(word_counts):
    """Generate a line per word count, plus variants made by successive word substitutions."""
    rng, lines = random.Random(2), []
    for seed, num_words in enumerate(word_counts):
        variants = [generate_text(seed, num_words).split()]
        for _ in range(4):
            words = list(rng.choice(variants))
            for pos in rng.sample(range(num_words), max(num_words // 7, 1)):
                words[pos] = generate_text(rng.random(), 1)
            variants.append(words)
        lines += map(" ".join, variants)
    rng.shuffle(lines)
    return lines


def assert_grouped_by_similarity(spark, lines):
    labels = brute_force_components(
        lines, lambda left, right: is_similar(left, right, 0.8)
    )
    assert len(set(labels)) < len(set(lines)) / 2
    result = drop_duplicate_lines(documents(spark, list(enumerate(lines))))
    expected = [(i, line if labels[i] == i else "") for i, line in enumerate(lines)]
    assert_rows(result.select("doc_id", "text"), expected)


def test_removes_near_duplicates_regardless_of_fingerprint_distance(spark):
    short_lines = [
        "hello",
        "hallo",
        "sign in now",
        "sign up now",
        "日本語の本",
        "日本人の本",
        "ab",
        "ac",
    ]
    assert_grouped_by_similarity(
        spark, short_lines + generate_edited_lines(range(3, 60, 2))
    )


def test_removes_long_near_duplicate_lines(spark):
    assert_grouped_by_similarity(
        spark, generate_edited_lines([110, 150, 200, 400, 800, 2000])
    )


@pytest.mark.parametrize("similarity", [0, 0.5, 0.8, 0.95, 1])
def test_sketch_filter_has_no_false_negatives(similarity):
    # The randomly edited texts are synthetic test data. Each copy uses exactly its edit budget.
    rng, texts = random.Random(4), []
    for size in [0, 1, 5, 10, 55, 56, 57, 112, 113, 400, 900] * 40 + [8192, 8193]:
        original = edited = "".join(rng.choices("abcdefg é日🙂\0", k=size))
        budget = int((1 - similarity) * size + 1e-9)
        while budget:
            edit_len = rng.choice([1, 1, 1, rng.randint(1, budget)])
            pos = rng.choice([0, len(edited), *[rng.randint(0, len(edited))] * 3])
            inserted, deleted = rng.choice(
                [(edit_len, 0), (0, edit_len), (edit_len, edit_len)]
            )
            edited = edited[:pos] + "x" * inserted + edited[pos + deleted :]
            budget = budget - edit_len
        texts += [original, edited]
    indices = np.arange(len(texts))
    assert (
        SketchBatch(compute_sketches(pa.array(texts)))
        .may_match(indices, indices ^ 1, similarity)
        .all()
    )


def test_min_edits_equal_best_match_distance_for_any_segment_size():
    # The random texts are synthetic test data. Each of these letters maps to a distinct symbol.
    rng = random.Random(9)
    for size in range(1, 57):
        segment, text = ("".join(rng.choices("leta", k=size)) for _ in range(2))
        row = [0] * (size + 1)
        for char in segment:
            prev_row, row = row, [row[0] + 1]
            for j, text_char in enumerate(text):
                row.append(
                    min(
                        row[-1] + 1,
                        prev_row[j + 1] + 1,
                        prev_row[j] + (char != text_char),
                    )
                )
        sketches = SketchBatch(compute_sketches(pa.array([segment, text])))
        assert sketches._least_edits(*np.array([[0], [1], [0], [size]])).tolist() == [
            min(row)
        ]


def test_keys_do_not_depend_on_neighbouring_lines():
    texts = [
        "a",
        generate_text(1, 40),
        "é🙂",
        "",
        generate_text(2, 3),
        "日本語の本",
        "b",
    ]
    for sampling in line_search._SAMPLINGS:
        expected = [line_search._keys(pa.array([text]), sampling, 1) for text in texts]
        assert np.array_equal(
            line_search._keys(pa.array(texts), sampling, 1), np.hstack(expected)
        )


@pytest.fixture
def fetched_pairs(monkeypatch):
    """Record the number of line pairs whose texts are fetched in each search step."""
    counts = []
    store_counting = line_search.store_counting

    def spy_store_counting(df, purpose, condition):
        stored_df, count = store_counting(df, purpose, condition)
        if purpose == "line-pairs":
            counts.append(count)
        return stored_df, count

    monkeypatch.setattr(line_search, "store_counting", spy_store_counting)
    return counts


def test_lines_that_only_share_a_phrase_are_not_paired(spark, fetched_pairs):
    lines = [
        f"{generate_text('phrase', 12)} {generate_text(seed, 30)}"
        for seed in range(300)
    ]
    rows = list(enumerate([*lines, lines[7] + "x"]))
    result = drop_duplicate_lines(documents(spark, rows)).select("doc_id", "text")
    assert_rows(result, list(enumerate([*lines, ""])))
    assert 0 < sum(fetched_pairs) < len(lines)


def test_false_positive_candidates_are_not_joined_or_pooled(spark, monkeypatch):
    counts = []
    store = line_search.store
    plausible = line_search._plausible

    def spy_store(df, purpose):
        stored_df = store(df, purpose)
        if purpose == "pooled-lines":
            counts.append(stored_df.count())
        return stored_df

    def spy_plausible(pairs_df, **kwargs):
        counts.append(pairs_df.distinct().count())
        return plausible(pairs_df, **kwargs)

    monkeypatch.setattr(line_search, "store", spy_store)
    monkeypatch.setattr(line_search, "_plausible", spy_plausible)
    lines = [
        f"{generate_text('phrase', 12)} {generate_text(seed, 30)}"
        for seed in range(600)
    ]
    rows = list(enumerate([*lines, lines[7] + "x"]))
    result = drop_duplicate_lines(documents(spark, rows)).select("doc_id", "text")
    assert_rows(result, list(enumerate([*lines, ""])))
    joined_count, pooled_count = counts
    assert joined_count < len(lines)
    assert pooled_count < len(lines) / 10


@pytest.mark.parametrize("tile_rows", [2, 256])
def test_single_shared_key_links_similar_lines_across_sections(spark, tile_rows):
    # The randomly edited texts and their fingerprints are synthetic test data.
    rng, lines = random.Random(7), []
    for seed in range(150):
        line = f"{generate_text('phrase', 4)} {generate_text(seed, 60)}"[
            : rng.choice([20, 40, 100, 240])
        ]
        lines.append(line)
        for _ in range(seed % 4):
            positions = rng.sample(
                range(len(line)), len(line) // rng.choice([4, 5, 6, 7])
            )
            replacement = rng.choice(["", "#"])
            lines.append(
                "".join(
                    replacement if i in positions else char
                    for i, char in enumerate(line)
                )
            )
    lines = {1000 * i: line for i, line in enumerate(dict.fromkeys(lines))}
    batch = pa.record_batch({"line": [*lines], "text": [*lines.values()]})
    shared_key_counts = Counter()
    for part in range(4):
        buckets = defaultdict(set)
        for row in pa.record_batch(
            line_search._shard_keys(batch, part, 1, 0.8)
        ).to_pylist():
            keys = np.frombuffer(row["keys"], "<i8")
            offsets = np.frombuffer(row["lines"], "<u2")
            for key, offset in zip(keys.tolist(), offsets.tolist()):
                buckets[key >> 16].add(row["page"] << 16 | offset)
        shared_key_counts.update(
            pair
            for bucket in buckets.values()
            for pair in combinations(sorted(bucket), 2)
        )
    edges = {
        pair for pair in shared_key_counts if is_similar(*map(lines.get, pair), 0.8)
    }
    assert sum(shared_key_counts[pair] == 1 for pair in edges) > 10
    line_ids = list(lines)
    labels = brute_force_components(
        line_ids, lambda *pair: tuple(sorted(pair)) in edges
    )
    texts_df = frame(spark, lines.items(), line=pa.int64(), text=pa.string())
    fingerprints = [(line_id, rng.getrandbits(63)) for line_id in line_ids]
    fingerprints = frame(spark, fingerprints, line=pa.int64(), fingerprint=pa.int64())
    result = line_search.cluster_similar_lines(
        texts_df, fingerprints, 0.8, max_distance=4, tile_rows=tile_rows
    )
    assert_rows(
        result,
        [
            (line_ids[i], line_ids[label])
            for i, label in enumerate(labels)
            if label != i
        ],
    )


def generate_near_duplicates_and_misses(num_duplicates, num_misses):
    """Generate near duplicates of a line, and near misses just below the similarity threshold."""
    rng = random.Random(6)
    line = generate_text("family", 60).replace(" ", "")[:200]

    def replace_suffix(size, alphabet):
        return line[:-size] + "".join(rng.choices(alphabet, k=size))

    cjk_chars = [chr(0x4E00 + i) for i in range(2000)]
    duplicates = [replace_suffix(8, "0123456789") for _ in range(num_duplicates)]
    return duplicates, [replace_suffix(46, cjk_chars) for _ in range(num_misses)]


def test_near_misses_of_large_cluster_do_not_materialize_a_row_per_pair(
    spark, monkeypatch
):
    counts = []
    store_counting = line_search.store_counting

    def spy_store_counting(*args):
        stored_df, count = store_counting(*args)
        counts.append(count)
        return stored_df, count

    monkeypatch.setattr(line_search, "store_counting", spy_store_counting)
    duplicates, misses = generate_near_duplicates_and_misses(400, 100)
    # This line is similar only to the last near duplicate.
    single_match = duplicates[-1][:152] + "q" * 40 + duplicates[-1][192:]
    lines = [*duplicates, *misses, single_match]
    result = drop_duplicate_lines(documents(spark, list(enumerate(lines)))).select(
        "doc_id", "text"
    )
    assert_rows(result, list(enumerate([duplicates[0], *[""] * 399, *misses, ""])))
    assert max(counts) < 10 * len(lines)


@pytest.mark.parametrize("tile_rows", [16, 256])
def test_near_duplicates_do_not_materialize_a_row_per_shared_key(
    spark, monkeypatch, tile_rows
):
    counts = Counter()
    store = line_search.store
    plausible = line_search._plausible

    def spy_store(df, purpose):
        stored_df = store(df, purpose)
        counts[purpose] += stored_df.count()
        return stored_df

    def spy_plausible(pairs_df, **kwargs):
        counts["pairs"] += pairs_df.count()
        return plausible(pairs_df, **kwargs)

    monkeypatch.setattr(line_search, "store", spy_store)
    monkeypatch.setattr(line_search, "_plausible", spy_plausible)
    duplicates, misses = generate_near_duplicates_and_misses(600, 10)
    # The final line is similar only to the last near duplicate.
    lines = [
        *duplicates,
        *misses,
        duplicates[-1][:152] + "q" * 40 + duplicates[-1][192:],
    ]
    docs_df = documents(spark, list(enumerate(lines)))
    config = LineMatchConfig(tile_rows=tile_rows)
    result = drop_duplicate_lines(docs_df, config).select("doc_id", "text")
    assert_rows(result, list(enumerate([duplicates[0], *[""] * 599, *misses, ""])))
    assert {
        step: count for step, count in counts.items() if count > 10 * len(lines)
    } == {}


@pytest.mark.parametrize("tile_rows", [2, 256])
def test_pooling_preserves_all_pairs_when_sections_have_different_leading_components(
    spark, tile_rows
):
    rng = random.Random(8)
    line_ids = range(0, 120_000, 2000)
    buckets = [sorted(rng.sample(line_ids, size)) for size in [2, 3, 10, 40] * 5]
    component_by_line = {
        line: rng.choice(line_ids[:3]) for line in rng.sample(line_ids[3:], 45)
    }
    members = [(bucket, line) for bucket, lines in enumerate(buckets) for line in lines]
    members = frame(spark, members + members[::3], bucket=pa.int64(), line=pa.int64())
    components_df = frame(
        spark, component_by_line.items(), line=pa.int64(), component=pa.int64()
    )
    pooled_df = line_search._assign_pools(members, components_df, tile_rows)
    tiled_df = line_search._assign_tiles(
        pooled_df.withColumn("outline", pooled_df.line), tile_rows
    )
    (batch,) = (
        tiled_df.orderBy("pool", "low", "high").toArrow().combine_chunks().to_batches()
    )
    actual = batch["line"].to_numpy()[
        np.hstack(list(line_search._iter_candidate_pairs(batch)))
    ]
    expected = {
        (left, right)
        for lines in buckets
        for left, right in combinations(lines, 2)
        if component_by_line.get(left, left) != component_by_line.get(right, right)
    }
    assert set(map(tuple, np.sort(actual.T).tolist())) == expected


@pytest.mark.parametrize("tile_rows", [3, 256])
def test_tiles_emit_each_candidate_pair_exactly_once(spark, tile_rows):
    # Buckets 0 to 9 overlap heavily. Buckets 10 to 19 share only one component.
    buckets = [
        [line for line in range(20) if line != excluded] for excluded in range(8, 18)
    ]
    buckets += [[100, 101, 200 + 2 * i, 201 + 2 * i] for i in range(10)]
    component_by_line = {**dict.fromkeys(range(1, 12), 0), 101: 100}
    members = [(bucket, line) for bucket, lines in enumerate(buckets) for line in lines]
    members = frame(spark, members, bucket=pa.int64(), line=pa.int64())
    components_df = frame(
        spark, component_by_line.items(), line=pa.int64(), component=pa.int64()
    )
    pooled_df = line_search._assign_pools(members, components_df, tile_rows)
    tiled_df = line_search._assign_tiles(
        pooled_df.withColumn("outline", pooled_df.line), tile_rows
    )
    (batch,) = (
        tiled_df.orderBy("pool", "low", "high").toArrow().combine_chunks().to_batches()
    )
    actual = batch["line"].to_numpy()[
        np.hstack(list(line_search._iter_candidate_pairs(batch)))
    ]
    expected = {
        (left, right)
        for lines in buckets
        for left, right in combinations(lines, 2)
        if component_by_line.get(left, left) != component_by_line.get(right, right)
    }
    assert sorted(map(tuple, np.sort(actual.T).tolist())) == sorted(expected)
    assert len(batch["pool"].unique()) == (11 if tile_rows == 3 else 2)


def test_equal_and_close_fingerprints_link_lines_that_share_no_key(spark):
    # The edited texts and their fingerprints are synthetic test data.
    lines = [generate_text(seed, 60)[:240] for seed in range(3)]
    lines += [re.sub("(.....).", r"\1x", line) for line in lines]
    fingerprints = [
        0,
        0xFFFF << 16,
        0xFFFF << 32,
        0,
        0xFFFF << 16 | 0b1111,
        0xFFFF << 32 | 0b11111,
    ]
    texts_df = frame(spark, enumerate(lines), line=pa.int64(), text=pa.string())
    fingerprints = frame(
        spark, enumerate(fingerprints), line=pa.int64(), fingerprint=pa.int64()
    )
    result = line_search.cluster_similar_lines(
        texts_df, fingerprints, 0.8, max_distance=4, tile_rows=1
    )
    assert_rows(result, [(3, 0), (4, 1)])


def test_shuffled_keys_use_ten_bytes_each_and_preserve_line_ids():
    texts = [generate_text(seed, 60) for seed in range(100)]
    line_ids = [*range(2**16 - 50, 2**16 + 50), 2**40 + 7]
    batch = pa.record_batch({"line": line_ids, "text": [*texts, texts[49] + "x"]})
    sharded = pa.record_batch(
        line_search._shard_keys(batch, part=0, shards=3, min_similarity=0.8)
    )
    assert sharded.nbytes < 10.2 * 32 * len(line_ids)
    members = line_search._find_bucket_members(sharded, min_similarity=0.8)
    assert set(zip(members["line"], members["hub"])) == {(line_ids[-1], line_ids[49])}


def test_search_cleans_up_only_its_own_intermediate_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("stowline.workspace.shared_folder", lambda _: str(tmp_path))
    input_df = materialize(
        documents(spark, [(1, "sign in now"), (2, "sign up now")]), "given"
    )
    result = drop_duplicate_lines(input_df).select("doc_id", "text")
    remaining_tables = sorted(
        path.name.rpartition("-")[0] for path in tmp_path.glob("*/*")
    )
    assert remaining_tables == ["given", "surplus-lines"]
    assert_rows(result, [(1, "sign in now"), (2, "")])


def test_empty_input(spark):
    assert collect_sorted_rows(drop_duplicate_lines(documents(spark, []))) == []
