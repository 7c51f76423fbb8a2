"""Compression-based toxicity scoring: toxic text compresses better with a toxic dictionary.

One zstandard dictionary is trained on toxic text and one on ordinary (non-toxic) text. Each window
of a document is compressed with both, and its gain is the number of bytes the toxic dictionary
saves. The counts of windows that reach each gain threshold are calibrated into a probability.

A toxic document is mostly ordinary text, which would dilute the gain in long windows. Windows are
therefore word-sized, and the toxic dictionary is trained only on the windows that discriminate
toxic documents from ordinary ones.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from math import log

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from stowline.functions.evaluation import once
from stowline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from stowline.llm.corpus import normalise_texts, compress_text, decompress_texts
from stowline.llm.tasks import MemoCache, map_values, store, store_bloom_filtered_join

GAIN_THRESHOLDS = (1, 2, 3, 4)

_WINDOW_BYTES = 24
_LEVEL = 6
_FOLDS = 4
_TOXIC_DICTIONARY_BYTES = 2**13
_ORDINARY_DICTIONARY_BYTES = 2**16
_SHORTEST_SAMPLE = 256

# A window is discriminative if one of its stems (prefixes) is at least this many times as frequent
# in toxic documents as in ordinary ones.
_TELLING_RATIO = 8
_STEM_BYTES = (4, 6, 8)
_TELLING_WINDOWS_PER_TEXT = 8

# zstandard stores very short inputs uncompressed. This padding forces it to search for matches.
_FILLER = bytes(24)


@dataclass(frozen=True)
class CompressionDictionaries:
    """The zstandard dictionaries for toxic and ordinary text."""

    toxic: bytes
    ordinary: bytes

    @cached_property
    def gains(self) -> MemoCache:
        """Memoized bytes saved per window by the toxic dictionary relative to the ordinary one."""
        toxic, ordinary = (
            zstandard.ZstdCompressor(
                _LEVEL, zstandard.ZstdCompressionDict(data), write_dict_id=False
            )
            for data in (self.toxic, self.ordinary)
        )

        def compute_gains(windows: list[bytes]) -> list[int]:
            padded = [b" " + window + _FILLER for window in windows]
            return [
                len(ordinary.compress(data)) - len(toxic.compress(data))
                for data in padded
            ]

        return MemoCache(compute_gains)


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries and logistic regression weights (intercept, window count, one per threshold)."""

    dictionaries: CompressionDictionaries
    weights: tuple[float, ...]


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, sample_bytes: int = 2**22
) -> ToxicityModel:
    """Fit a model on the documents that have a ``toxic`` label of 0 or 1, joined on ``doc_id``.

    The dictionaries are trained on at most ``sample_bytes`` of distinct texts per class, sampled by
    hash. Calibration uses all labelled documents, each evaluated with out-of-fold dictionaries.
    Null ids and labels are ignored, and conflicting labels resolve to toxic. Without toxic
    examples, every text scores 0.

    Only the sampled texts are shuffled. The trade-off is that ``documents`` is scanned three times:
    to select the samples, to fetch them and to calibrate. Materialize it first if it is expensive
    to compute.
    """
    is_valid = col("toxic").isin(0, 1)
    doc_labels = (
        labels.filter(is_valid).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    # Repeat the filter because Spark only builds a Bloom filter from a filtered scan.
    doc_labels = store(doc_labels, "marks").filter(is_valid)
    text = coalesce("text", lit(""))
    texts = documents.select(
        "doc_id",
        xxhash64(text.cast("binary")).alias("order"),
        greatest(octet_length(text), lit(_SHORTEST_SAMPLE)).alias("size"),
        text.alias("text"),
    ).withColumn("fold", pmod("order", _FOLDS))

    def join_labels(purpose: str, *columns: Column | str) -> DataFrame:
        # Labels may grow with the corpus, so they are never broadcast.
        joined = texts.select("doc_id", *columns).join(
            doc_labels.hint("merge"), "doc_id"
        )
        return store_bloom_filtered_join(joined.drop("doc_id"), purpose)

    sampled = _collect_training_texts(
        texts, join_labels("labelled-sizes", "order", "size"), sample_bytes
    )
    ordinary, toxic = (_ClassSample.of(sampled, label) for label in (0, 1))
    out_of_fold_dictionaries = [_train(toxic, ordinary, fold) for fold in range(_FOLDS)]

    def compute_fold_profiles(texts: pa.Array, folds: pa.Array) -> list:
        fold_ids = folds.to_numpy()
        profiles = np.zeros((len(texts), 1 + len(GAIN_THRESHOLDS)), np.int32)
        for fold, dictionaries in enumerate(out_of_fold_dictionaries):
            profiles[fold_ids == fold] = _compute_profiles(
                texts.filter(fold_ids == fold), dictionaries
            )
        return profiles.tolist()

    profile = map_values(
        compute_fold_profiles, "array<int>", "text", "fold", batch_bytes=2**21
    ).alias("profile")
    profile_counts = (
        join_labels("labelled-profiles", profile)
        .groupBy("profile", "toxic")
        .count()
        .collect()
    )
    return ToxicityModel(
        _train(toxic, ordinary, None), _calibrate(sorted(profile_counts))
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` column: the probability that ``text`` as a whole is toxic.

    The score depends only on the text, so identical texts score the same and nulls in other columns
    have no effect. A text with no positive-gain window, such as a null or empty one, scores 0.
    """
    score = map_values(
        partial(_score_texts, model=model), "double", "text", batch_bytes=2**21
    )
    return documents.withColumn("score", once(score))


def _score_texts(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    profiles = _compute_profiles(texts, model.dictionaries)
    return np.where(
        profiles[:, 1] > 0,
        _predict_probabilities(profiles, np.array(model.weights)),
        0.0,
    )


def _compute_profiles(
    texts: pa.Array, dictionaries: CompressionDictionaries
) -> np.ndarray:
    """Count each text's windows, in total and reaching each gain threshold, on a log scale.

    Using two bins per power of two bounds the number of distinct profiles at any corpus size.
    """
    windows, offsets = _extract_windows(texts)
    distinct_gains, indices = dictionaries.gains(windows)
    gains = np.array(distinct_gains, np.int8)[indices]
    threshold_hits = [
        np.flatnonzero(gains >= threshold) for threshold in GAIN_THRESHOLDS
    ]
    counts = np.diff(
        [offsets, *(np.searchsorted(hits, offsets) for hits in threshold_hits)]
    ).T
    return np.rint(2 * np.log2(1 + counts)).astype(np.int32)


def _extract_windows(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return one window per word and per-text offsets. Long words get windows with 50% overlap."""
    data, offsets = normalise_texts(texts)
    word_offsets = np.append(0, np.flatnonzero(data == 32) + 1)
    stride = _WINDOW_BYTES // 2
    window_offsets = lengths_to_offsets(
        np.maximum((np.diff(word_offsets) - 1) // stride, 1)
    )
    word_ids = offsets_to_row_indices(window_offsets)
    starts = (
        word_offsets[word_ids]
        + (np.arange(len(word_ids)) - window_offsets[word_ids]) * stride
    )
    lengths = np.minimum(word_offsets[word_ids + 1] - starts, _WINDOW_BYTES)
    windows = to_binary_array(
        data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )
    return windows, np.searchsorted(starts, offsets)


def _collect_training_texts(
    texts: DataFrame, labelled: DataFrame, sample_bytes: int
) -> list[Row]:
    """Collect the distinct compressed texts used to train the dictionaries, sorted by hash."""
    ordinary, toxic = (
        _sample_text_hashes(labelled.filter(col("toxic") == label), sample_bytes)
        for label in (0, 1)
    )
    sampled = texts.join(broadcast(ordinary.union(toxic)), "order")
    frame = compress_text(col("text").cast("binary")).alias("frame")
    return sorted(sampled.select("order", "fold", frame, "toxic").distinct().collect())


def _sample_text_hashes(labelled: DataFrame, sample_bytes: int) -> DataFrame:
    """Select the hashes of texts totalling at most ``sample_bytes``, regardless of corpus size."""
    candidates = labelled.filter(col("size") <= sample_bytes // 8)
    sizes = candidates.select("order", "size").distinct().orderBy("order")
    sizes = sizes.limit(sample_bytes // _SHORTEST_SAMPLE).collect()
    sample_count = np.searchsorted(
        np.cumsum([row.size for row in sizes]), sample_bytes, "right"
    )
    max_hash = sizes[sample_count - 1].order if sample_count else None
    return (
        candidates.filter(col("order") <= lit(max_hash))
        .select("order", "toxic")
        .distinct()
    )


@dataclass(frozen=True)
class _ClassSample:
    """One class's sample, by fold: distinct windows per text and document frequency per stem."""

    texts: list[list[list[bytes]]]
    stems: list[Counter]

    @classmethod
    def of(cls, sampled: Sequence[Row], label: int) -> _ClassSample:
        sample = cls([[] for _ in range(_FOLDS)], [Counter() for _ in range(_FOLDS)])
        for fold, frame in (
            (row.fold, row.frame) for row in sampled if row.toxic == label
        ):
            windows = (
                _extract_windows(decompress_texts(pa.array([frame])))[0]
                .unique()
                .to_pylist()
            )
            sample.texts[fold].append(windows)
            sample.stems[fold].update(
                {window[:size] for window in windows for size in _STEM_BYTES}
            )
        return sample

    def without(self, left_out: int | None) -> tuple[list[list[bytes]], Counter]:
        """Return the texts and stem counts of every fold except ``left_out``."""
        texts, stems = [], Counter()
        for fold in set(range(_FOLDS)) - {left_out}:
            texts += self.texts[fold]
            stems.update(self.stems[fold])
        return texts, stems


def _train(
    toxic: _ClassSample, ordinary: _ClassSample, left_out: int | None
) -> CompressionDictionaries:
    toxic_texts, toxic_stems = toxic.without(left_out)
    ordinary_texts, ordinary_stems = ordinary.without(left_out)
    scale = len(ordinary_texts) / max(len(toxic_texts), 1)
    stem_scores = {
        stem: count * log(ratio)
        for stem, count in toxic_stems.items()
        if count > 1
        and (ratio := scale * count / (ordinary_stems[stem] + 1)) >= _TELLING_RATIO
    }
    toxic_samples = [
        b" " + window
        for text in toxic_texts
        for window in _select_discriminative_windows(text, stem_scores)
    ]
    # Sort by checksum so that common windows are adjacent and pack densely into the dictionary.
    ordinary_samples = [
        b" " + b"".join(sorted(text, key=zlib.crc32)) for text in ordinary_texts
    ]
    ordinary_dict = _train_dictionary(ordinary_samples, _ORDINARY_DICTIONARY_BYTES)
    toxic_dict = (
        _train_dictionary(toxic_samples, _TOXIC_DICTIONARY_BYTES)
        if toxic_samples
        else ordinary_dict
    )
    return CompressionDictionaries(toxic=toxic_dict, ordinary=ordinary_dict)


def _select_discriminative_windows(
    windows: list[bytes], stem_scores: dict[bytes, float]
) -> list[bytes]:
    """Return the windows most predictive of a toxic label, dropping those that merely co-occur."""
    stems = ((window[:size], window) for window in windows for size in _STEM_BYTES)
    scored = (
        (stem_scores[stem], window) for stem, window in stems if stem in stem_scores
    )
    ranked = sorted(scored, reverse=True)
    top_windows = dict.fromkeys(
        window for score, window in ranked if 3 * score >= ranked[0][0]
    )
    return list(top_windows)[:_TELLING_WINDOWS_PER_TEXT]


def _train_dictionary(samples: list[bytes], size: int) -> bytes:
    # The trainer rejects very small sample sets. Repeating them does not change what it learns.
    samples = [sample.ljust(8) for sample in samples or [b""]]
    samples *= -(-64 // len(samples))
    return zstandard.train_dictionary(size, samples, k=24, d=6, level=_LEVEL).as_bytes()


def _calibrate(
    profile_counts: Sequence[tuple], ridge: float = 0.1
) -> tuple[float, ...]:
    """Fit a logistic regression to ``(profile, label, count)`` rows using Newton's method."""
    weights = np.zeros(2 + len(GAIN_THRESHOLDS))
    if profile_counts:
        profiles, labels, counts = map(np.array, zip(*profile_counts))
        features = _build_features(profiles)
        for _ in range(50):
            probabilities = _predict_probabilities(profiles, weights)
            gradient = (
                features.T @ (counts * (probabilities - labels)) + ridge * weights
            )
            hessian = (
                features.T * counts * probabilities * (1 - probabilities)
            ) @ features
            step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
            weights -= step / max(np.abs(step).max(), 1)
    return tuple(weights.tolist())


def _build_features(profiles: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(profiles)), profiles * log(2) / 2])


def _predict_probabilities(profiles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -(_build_features(profiles) * weights).sum(axis=1)))
