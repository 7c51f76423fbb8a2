"""Unsupervised template mining for log messages.

Each message is first normalised to a pattern (``shape``) by masking numbers and identifiers. Its
indented lines, such as a stack trace, get a separate pattern (``detail``), which becomes a
second-level template. This leaves far fewer patterns than lines. Parameters that look like words
are then detected by frequency, following Vaarandi, "A Data Clustering Algorithm for Mining Patterns
from Event Logs" (2003). Messages are only grouped, never compared pairwise.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    inline,
    lit,
    md5,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from stowline.functions.evaluation import once
from stowline.functions.text import split_words
from stowline.functions.times import start_of_day
from stowline.operators.joins import join_skewed_to_summary
from stowline.plans.runlog.runs import is_error
from stowline.workspace import materialize

PLACEHOLDER = "<*>"

# Minimum distinct tokens for a position to count as a parameter rather than fixed alternatives.
MIN_VARIANTS = 4


def extract_message_patterns(message: Column) -> list[Column]:
    """Return the patterns of a message's unindented (``shape``) and indented (``detail``) lines.

    In ``detail``, quoted tokens are also masked and line patterns are deduplicated, so the result
    does not depend on stack trace depth or list length.
    """
    lines = split(coalesce(message, lit("")), "\n")

    def is_indented(line: Column, index: Column) -> Column:
        return (index > 0) & line.rlike(r"^[ \t]")

    def mask_tokens(text: Column, char_class: str) -> Column:
        token_regex = (
            rf"(?<![^ \t\r\n])[^ \t\r\n{char_class}]*+[{char_class}][^ \t\r\n]*+"
        )
        return array_join(
            split_words(regexp_replace(text, token_regex, PLACEHOLDER)), " "
        )

    unindented_lines = F.filter(lines, lambda line, index: ~is_indented(line, index))
    details = transform(
        F.filter(lines, is_indented), lambda line: mask_tokens(line, '0-9"')
    )
    return [
        mask_tokens(array_join(unindented_lines, " "), "0-9").alias("shape"),
        array_join(array_remove(array_distinct(details), ""), " ").alias("detail"),
    ]


def learn_templates(df: DataFrame, min_variants: int = MIN_VARIANTS) -> DataFrame:
    """Add ``template`` and ``detail_template``, given the ``extract_message_patterns`` columns.

    Patterns are clustered by signature (``skeleton``). An infrequent token becomes a placeholder
    if its cluster has at least ``min_variants`` distinct tokens at that position, or if any pattern
    in the cluster already has a placeholder there.
    """
    all_patterns = df.select(explode(array("shape", "detail")).alias("shape"))
    patterns = materialize(
        _with_template_signature(all_patterns.distinct()), "skeletons"
    )
    is_parameter = (count("*") >= min_variants) | bool_or(col("word") == PLACEHOLDER)
    sorted_positions = sort_array(collect_list(struct("position", "is_slot")))
    clusters = (
        patterns.select("skeleton", inline("gaps"))
        .distinct()
        .groupBy("skeleton", "position")
        .agg(is_parameter.alias("is_slot"))
        .groupBy("skeleton")
        .agg(sorted_positions["is_slot"].alias("slots"))
    )

    def mask_parameter(token: Column, should_mask: Column) -> Column:
        return when(should_mask, token.withField("word", lit(PLACEHOLDER))).otherwise(
            token
        )

    tokens = sort_array(concat("usual", zip_with("gaps", "slots", mask_parameter)))[
        "word"
    ]
    # A signature made up only of placeholders would cluster unrelated messages.
    has_literal_token = size(array_remove("usual.word", PLACEHOLDER)) > 0
    template = coalesce(when(has_literal_token, array_join(tokens, " ")), "shape")
    templates = join_skewed_to_summary(patterns, clusters, ["skeleton"], "left")
    templates = materialize(
        templates.select("shape", template.alias("template")), "templates"
    )
    return df.join(templates, "shape").join(
        templates.toDF("detail", "detail_template"), "detail"
    )


def _with_template_signature(patterns: DataFrame) -> DataFrame:
    """Split each pattern into frequent (``usual``) and infrequent (``gaps``) tokens.

    A token's support is the number of patterns of the same length that have it at the same
    position. It is infrequent if its support is at most half the pattern's median support.
    The frequent tokens are hashed into the pattern's signature (``skeleton``).
    """
    tokens = split("shape", " ")
    token_keys = ["length", "position", "word"]
    exploded_tokens = patterns.select(
        md5("shape").alias("shape_id"),
        size(tokens).alias("length"),
        tokens.alias("words"),
    ).select("shape_id", "length", posexplode("words").alias("position", "word"))
    support_counts = exploded_tokens.groupBy(*token_keys).agg(
        count("*").alias("support")
    )
    entries = col("entries")
    median = sort_array(entries["support"])[floor(size(entries) / 2).cast("int")]
    tokens_by_pattern = (
        join_skewed_to_summary(exploded_tokens, support_counts, token_keys)
        .groupBy("shape_id")
        .agg(
            sort_array(collect_list(struct("position", "word", "support"))).alias(
                "entries"
            )
        )
        .withColumn("median", once(median))
    )
    frequent_tokens = F.filter(
        entries, lambda entry: 2 * entry["support"] > col("median")
    )
    infrequent_tokens = F.filter(
        entries, lambda entry: 2 * entry["support"] <= col("median")
    )
    return tokens_by_pattern.select(
        array_join(entries["word"], " ").alias("shape"),
        xxhash64(size(entries), frequent_tokens).alias("skeleton"),
        frequent_tokens.alias("usual"),
        infrequent_tokens.alias("gaps"),
    )


def build_template_report(run_log: DataFrame, run_day: date) -> DataFrame:
    """Report line and error counts, first and last occurrence, and an example per template pair.

    ``is_new`` flags templates first seen on or after the run day. Null messages are excluded.
    """
    pattern_stats = (
        run_log.filter(col("message").isNotNull())
        .select("run_id", "seq", "logged_at", "log_level", "message")
        .distinct()
        .groupBy(*extract_message_patterns(col("message")))
        .agg(
            count("*").alias("lines"),
            count_if(is_error()).alias("errors"),
            F.min(struct("logged_at", "message")).alias("first"),
            F.max("logged_at").alias("last_seen"),
        )
    )
    first_occurrence = F.min("first")
    templated_stats = learn_templates(materialize(pattern_stats, "shapes"))
    template_groups = templated_stats.groupBy("template", "detail_template")
    return template_groups.agg(
        F.sum("lines").alias("line_count"),
        F.sum("errors").alias("error_count"),
        first_occurrence["logged_at"].alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        (first_occurrence["logged_at"] >= start_of_day(run_day)).alias("is_new"),
        first_occurrence["message"].alias("example"),
    )


def summarise_failure_causes(run_log: DataFrame) -> DataFrame:
    """Count failed runs and affected stacks by the template of each run's first error."""
    first_errors = (
        run_log.filter(is_error())
        .groupBy("run_id")
        .agg(F.min(struct("seq", "instance_nm", "logged_at", "message")).alias("error"))
        .groupBy(*extract_message_patterns(col("error.message")), "error.instance_nm")
        .agg(count("*").alias("runs"), F.max("error.logged_at").alias("latest"))
    )
    causes = learn_templates(materialize(first_errors, "errors"))
    cause_cols = col("template").alias("cause"), col("detail_template").alias("detail")
    return causes.groupBy(*cause_cols).agg(
        F.sum("runs").alias("failed_runs"),
        count_distinct("instance_nm").alias("stack_count"),
        F.max("latest").alias("last_failed_at"),
    )
