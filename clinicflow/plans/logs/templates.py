"""Mine log message templates for each service.

Values with a known format, such as numbers and ids, are masked by regex. The resulting patterns
(``shapes``) are generalized iteratively until convergence. A token is a parameter if many messages
differ only in that token. A tail is a payload if messages with a common prefix have highly variable
suffixes.

The planner estimates the size of the tokens from the compressed patterns, although the tokens are
hundreds of times larger. They are therefore kept on the left side of left and semi joins, which is
never broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    avg,
    bit_xor,
    coalesce,
    col,
    concat,
    concat_ws,
    count_distinct,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    log2,
    map_keys,
    md5,
    posexplode,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    to_json,
    transform,
    trim,
    when,
    xxhash64,
)

from clinicflow.functions import json_fields, times
from clinicflow.operators.joins import lookup_join
from clinicflow.plans.logs.reports import is_error
from clinicflow.scratch import materialized, release, stage
from clinicflow.session import get_shuffle_partitions

WILDCARD, TAIL = "<*>", "<...>"

# A single shared token, such as a log level, is not enough to group messages.
_MIN_WORDS_BEFORE_TAIL = 2

# Placeholders and the regexes they replace, most specific first.
_MASKS = {
    "<time>": times.RFC_3339_PATTERN,
    "<id>": r"\b\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\b",
    "<ip>": r"\b\d{1,3}(?:\.\d{1,3}){3}\b",
    "<n>": r"\d+(?:\.\d+)?",
}


def mask_variables(message: Column) -> Column:
    """Normalize whitespace and mask values in ``name=value`` pairs or in known formats."""
    text = regexp_replace(message, r'\b=[^\s",]*', f"={WILDCARD}")
    text = trim(regexp_replace(text, r"\s{2,}|[^\S ]", " "))
    for placeholder, regex in _MASKS.items():
        text = regexp_replace(text, regex, placeholder)
    return text


def mine_templates(
    entries: DataFrame, min_variants: int = 5, rare_share: float = 0.001
) -> DataFrame:
    """Return one row per app and template, with usage statistics, an example and a ``rare`` flag.

    A token becomes `WILDCARD`, and a suffix `TAIL`, if it has at least ``min_variants`` variants.
    A template is rare if it occurs once, or in less than ``rare_share`` of the app's entries.
    """
    shapes = _generalize_patterns(entries, min_variants)
    templates = shapes.withColumnRenamed("shape", "template")
    totals = shapes.groupBy("app").agg(F.sum("entries").alias("app_entries"))
    share = col("entries") / col("app_entries")
    return lookup_join(
        templates, totals, ["app"], spread_by=["template"], like=shapes
    ).select(
        "app",
        "template",
        "entries",
        "error_entries",
        share.alias("share"),
        col("first.logged_at").alias("first_at"),
        "last_at",
        col("first.message").alias("example"),
        ((col("entries") == 1) | (share < rare_share)).alias("rare"),
    )


@materialized
def _generalize_patterns(entries: DataFrame, min_variants: int) -> DataFrame:
    """Generalize patterns until no rule applies. Each change masks tokens, so the loop terminates."""
    shapes = _aggregate_patterns(_extract_patterns(entries))
    while True:
        tokenized = shapes.withColumns(
            {
                "shape_id": md5(to_json(array("app", "shape"))),
                "words": split("shape", " "),
            }
        ).repartition(get_shuffle_partitions(entries.sparkSession), "shape_id")
        rule_results = (
            stage(rule(tokenized, min_variants))
            for rule in (_find_parameter_positions, _find_tail_positions)
        )
        changes = next(
            (result for result in rule_results if not result.isEmpty()), None
        )
        if changes is None:
            return shapes
        position, placeholder = col("at"), col("mark")
        max_suffix_length = when(placeholder == TAIL, 0).otherwise(size("words"))
        tokens = concat(
            F.slice("words", 1, position),
            array(placeholder),
            F.slice("words", position + 2, max_suffix_length),
        )
        shape = coalesce(array_join(tokens, " "), "shape")
        with_changes = tokenized.join(changes.hint("merge"), "shape_id", "left")
        merged = _aggregate_patterns(with_changes.withColumn("shape", shape))
        release(shapes, changes)
        shapes = merged


def _extract_patterns(entries: DataFrame) -> DataFrame:
    """Mask each entry into a ``shape``. JSON entries use their message followed by their other keys."""
    message = concat_ws(" ", json_fields.text("msg"), json_fields.text("message"))
    other_keys = array_except(
        map_keys(json_fields.members("variant")), lit(["msg", "message"])
    )
    fields = array_join(transform(other_keys, lambda key: concat(key, lit("="))), " ")
    text = coalesce(concat(message, lit(" "), fields), "message")
    return json_fields.with_parsed_json_object(entries, "message").select(
        coalesce("app", lit("")).alias("app"),
        mask_variables(text).alias("shape"),
        lit(1).alias("entries"),
        when(is_error(), 1).otherwise(0).alias("error_entries"),
        struct("logged_at", "pod_uid", "container", "line_no", "message").alias(
            "first"
        ),
        col("logged_at").alias("last_at"),
    )


def _aggregate_patterns(shapes: DataFrame) -> DataFrame:
    """Aggregate to one row per app and pattern. Mining runs on these rows rather than on entries."""
    aggregated = shapes.groupBy("app", "shape").agg(
        F.sum("entries").alias("entries"),
        F.sum("error_entries").alias("error_entries"),
        F.min("first").alias("first"),
        F.max("last_at").alias("last_at"),
    )
    return stage(aggregated)


def _find_parameter_positions(shapes: DataFrame, min_variants: int) -> DataFrame:
    """Find each pattern's most variable token position, if it has at least ``min_variants`` variants."""
    # The fingerprint XORs the (position, token) hashes, so excluding a token takes one more XOR.
    hashes = transform("words", lambda token, position: xxhash64(position, token))
    fingerprint = aggregate(
        hashes, lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
    positions = (
        shapes.withColumn("fingerprint", fingerprint)
        .select(
            "app", "shape_id", "fingerprint", posexplode("words").alias("at", "word")
        )
        .withColumn(
            "other_words", col("fingerprint").bitwiseXOR(xxhash64("at", "word"))
        )
    )
    context_keys = ["app", "at", "other_words"]
    token = col("word")
    # An existing wildcard meets the variant threshold on its own.
    variant_count = F.sum(when(token == WILDCARD, min_variants).otherwise(1)).alias(
        "variants"
    )
    variable_contexts = stage(
        positions.groupBy(*context_keys)
        .agg(variant_count)
        .filter(col("variants") >= min_variants)
    )
    most_variable = F.max(when(isnotnull("variants"), struct("variants", "at")))
    return (
        lookup_join(
            positions.filter(~token.isin(WILDCARD, TAIL)),
            variable_contexts,
            context_keys,
            spread_by=["shape_id"],
        )
        .groupBy("shape_id")
        .agg(most_variable["at"].alias("at"), lit(WILDCARD).alias("mark"))
        .dropna()
    )


def _find_tail_positions(shapes: DataFrame, min_variants: int) -> DataFrame:
    """Find the first position where same-prefix patterns vary in token and length and rarely repeat."""
    prefix_window = (
        Window.partitionBy("shape_id")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    positions = (
        shapes.join(
            _compute_tail_bounds(shapes, min_variants).hint("merge"), "shape_id"
        )
        .withColumns(
            {"length": size("words"), "words": F.slice("words", 1, col("reach"))}
        )
        .select(
            "app",
            "shape_id",
            "entries",
            "length",
            posexplode("words").alias("at", "word"),
        )
        .withColumn("beginning", bit_xor(xxhash64("at", "word")).over(prefix_window))
        .filter(col("at") >= _MIN_WORDS_BEFORE_TAIL)
    )
    variant_count = least(count_distinct("word"), count_distinct("length"))
    has_variable_tail = (variant_count >= min_variants) & (avg("entries") < 2)
    tail_prefixes = stage(
        positions.groupBy("app", "beginning")
        .agg(has_variable_tail.alias("is_open"))
        .filter("is_open")
    )
    return (
        lookup_join(
            positions,
            tail_prefixes,
            ["app", "beginning"],
            spread_by=["shape_id"],
            how="left_semi",
        )
        .groupBy("shape_id")
        .agg(F.min("at").alias("at"), lit(TAIL).alias("mark"))
    )


def _compute_tail_bounds(shapes: DataFrame, min_variants: int) -> DataFrame:
    """Compute ``reach``, an upper bound in tokens on where each candidate pattern's tail can start.

    A tail must follow a prefix shared by enough patterns, so prefixes of doubling length are counted.
    """
    exponents = sequence(lit(0), floor(log2(size("words"))))
    prefix_lengths = transform(
        exponents, lambda n: (_MIN_WORDS_BEFORE_TAIL * F.pow(2, n)).cast("int")
    )
    prefix_hash = xxhash64("app", "size", F.slice("words", 1, col("size"))).alias(
        "beginning"
    )
    prefixes = shapes.withColumn("size", explode(prefix_lengths)).select(
        "shape_id", "size", prefix_hash
    )
    shared_prefixes = stage(
        prefixes.groupBy("beginning").count().filter(col("count") >= min_variants)
    )
    return (
        lookup_join(
            prefixes,
            shared_prefixes,
            ["beginning"],
            spread_by=["shape_id"],
            how="left_semi",
        )
        .groupBy("shape_id")
        .agg((2 * F.max("size")).alias("reach"))
    )
