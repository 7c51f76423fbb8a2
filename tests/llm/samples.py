"""Small test inputs for the corpus operators. All texts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\n\x0b\x0c ",
    "one",
    "Two  WORDS",
    "\x00nul\x00 and \ufeffmark",
    "It's 1234.50, isn't it?  They'll   see...\n\n  indented\r\n",
    "a\u00a0  b\u2003 \u3000c\u0085 d\u1680\te\u205f  f\x1c g",
    "<|endoftext|> in<|endoftext|>side <s> </s> <unk> <0x41> a▁b ▁▁",
    "Größe İstanbul ǅ ﬁ e\u0301 日本語のテキスト 🙂🙂 👩\u200d👩\u200d👧",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "doc_no",
    "doc_tag",
    "rest",
    "row",
    "notes",
    "result",
    "start",
    "fingerprint",
    "a.b",
]


def generate_text(seed, num_words):
    """Generate deterministic text of ``num_words`` synthetic words."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéü"
    ]
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def frame(spark, rows, **types):
    """Create a DataFrame of up to two partitions from tuples and Arrow column types."""
    table = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    return spark.createDataFrame(table).coalesce(2)


def documents(spark, rows, *extra_cols):
    """Create a ``(doc_id, text)`` DataFrame with conflicting and extra columns set to "extra"."""
    df = frame(spark, rows, doc_id=pa.int64(), text=pa.string())
    return df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in (*CONFLICTING_COLUMN_NAMES, *extra_cols)
        ),
    )


def make_edge_case_rows(first_id):
    """Return rows covering edge-case texts, null ids, a duplicate id and a duplicate row."""
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        (None, None),
        (None, generate_text("null id", 30)),
        (None, generate_text("other null id", 30)),
        (-1, generate_text("shared id", 30)),
        (-1, generate_text("other shared id", 30)),
        *[(-2, generate_text("repeated row", 30))] * 2,
    ]


def embeddings(spark, rows):
    """Create a ``(vec_id, embedding)`` DataFrame plus columns that conflict with search columns."""
    df = frame(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))
    return df.withColumns(
        {name: lit("extra") for name in ("id", "vector", "score", "shard")}
    )


def make_invalid_vectors(first_id, dimension):
    """Return rows that every search must ignore: invalid vectors and a null id."""
    invalid = (
        [value, *[9.0] * (dimension - 1)] for value in (None, np.nan, np.inf, -np.inf)
    )
    return [*enumerate([None, *invalid], first_id), (None, [9.0] * dimension)]


def brute_force_components(items, are_linked):
    """Label each item with the lowest index in its connected component by checking all pairs."""
    labels = list(range(len(items)))
    for i, item in enumerate(items):
        for j in range(i):
            if labels[j] != labels[i] and are_linked(items[j], item):
                low, high = sorted((labels[j], labels[i]))
                labels = [low if label == high else label for label in labels]
    return labels


def hamming_distance(left, right):
    return ((int(left) ^ int(right)) % 2**64).bit_count()
