"""Unsupervised log template mining.

Tokens containing a digit are always treated as variables. Any other token is a variable if enough
messages differ only in that token, or if another message has a variable in its place.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    bool_and,
    col,
    count_if,
    max_by,
    posexplode,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from tripstrata.operators.joins import join_lookup
from tripstrata.sources.scratch import Materialized, materialize

WILDCARD = "<*>"
MIN_VARIANTS = 5
MIN_FIXED_WORDS = 2


def mask_values(message: Column) -> Column:
    """Replace each run of tokens containing digits with one wildcard and normalize whitespace."""
    masked = regexp_replace(
        message, r"(?<!\S)(?:[^\s\d]*+\d\S*+\s*+)++", f"{WILDCARD} "
    )
    normalized = trim(regexp_replace(masked, r"\s++", " "))
    # Collapse repeated token-wildcard pairs, since stack traces have any number of such frames.
    return regexp_replace(normalized, rf"( \S++ \Q{WILDCARD}\E)\1++", "$1")


def learn_templates(
    patterns: DataFrame, min_variants: int = MIN_VARIANTS
) -> Materialized:
    """Map each distinct `pattern` to its `template`.

    Each iteration replaces at most one token per template with a wildcard, choosing the token with
    the most variants. Iteration stops when no token qualifies.
    """
    distinct_patterns = patterns.select("pattern").distinct()
    mapping = materialize(distinct_patterns.withColumn("template", col("pattern")))
    while True:
        contexts = _explode_word_contexts(mapping.rows.select("template").distinct())
        variant_counts = (
            contexts.groupBy("context")
            .agg(
                count_if("is_fixed").alias("count"),
                bool_and("is_fixed").alias("all_fixed"),
            )
            .where(col("count") >= when(col("all_fixed"), min_variants).otherwise(1))
        )
        with materialize(variant_counts) as variable_contexts:
            if not variable_contexts.row_count:
                return mapping
            slots_to_mask = (
                join_lookup(contexts.where("is_fixed"), variable_contexts, ["context"])
                .groupBy("template_key")
                .agg(max_by("slot", struct("count", "slot")).alias("slot"))
            )
            tokens = transform(
                split("template", " "),
                lambda token, pos: when(pos == col("slot"), WILDCARD).otherwise(token),
            )
            with mapping as previous:
                keyed = previous.rows.withColumn("template_key", xxhash64("template"))
                generalized = join_lookup(
                    keyed, slots_to_mask, ["template_key"], "left"
                )
                mapping = materialize(
                    generalized.select(
                        "pattern", array_join(tokens, " ").alias("template")
                    )
                )


def _explode_word_contexts(templates: DataFrame) -> DataFrame:
    """Return one row per token, with a hash of the rest of its template as `context`.

    The context is computed by XORing the token's hash out of the template's hash, which is O(n)
    rather than O(n^2) for n tokens. Fixed tokens are excluded once a template has
    `MIN_FIXED_WORDS` or fewer of them.
    """
    tokens = col("words")
    n_fixed = size(array_remove(tokens, WILDCARD))
    template_hash = aggregate(
        transform(tokens, lambda token, pos: xxhash64(pos, token)),
        xxhash64(size(tokens)),
        lambda acc, token_hash: acc.bitwiseXOR(token_hash),
    )
    return (
        templates.withColumn("words", split("template", " "))
        .withColumns(
            {
                "template_key": xxhash64("template"),
                "whole": template_hash,
                "n_fixed": n_fixed,
            }
        )
        .select(
            "template_key", "whole", "n_fixed", posexplode(tokens).alias("slot", "word")
        )
        .withColumn("is_fixed", col("word") != WILDCARD)
        .where(f"NOT is_fixed OR n_fixed > {MIN_FIXED_WORDS}")
        .selectExpr(
            "template_key",
            "slot",
            "is_fixed",
            "whole ^ xxhash64(slot, word) AS context",
        )
    )
