"""Format pairs of chosen and rejected conversations for preference training.

The common prefix of the two conversations is rendered once as the prompt. The remaining turns of
each form its completion, with a character-level loss mask. Formatting uses only built-in column
expressions and requires no shuffle.

For conversations too long for a single row or task, `gather_parts` and `format_parts` produce the
same text split into consecutive parts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    floor,
    get,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tripstrata.operators.joins import join_lookup
from tripstrata.operators.ordered import with_rank
from tripstrata.sources.scratch import materialize

TURNS_PER_PART = 1024
TURNS_TYPE = "array<struct<role: string, text: string>>"
SPANS_TYPE = "array<struct<start: int, end: int>>"
SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as `turn_start`, role, `role_end`, text, `turn_end`. Defaults to ChatML."""

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def header(self, turn: Column) -> Column:
        return concat(lit(self.turn_start), turn["role"], lit(self.role_end))

    def body(self, turn: Column) -> Column:
        return concat(turn["text"], lit(self.turn_end))

    def render(self, turns: Column) -> Column:
        rendered = transform(
            turns, lambda turn: concat(self.header(turn), self.body(turn))
        )
        return array_join(rendered, "")

    def loss_mask(self, turns: Column) -> Column:
        """Return the half-open code point spans of `trained_role` turn bodies in `render(turns)`."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["written"] + length(self.header(turn))
            end = start + length(self.body(turn))
            appended = array_append(
                acc["spans"], struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn["role"] == self.trained_role, appended).otherwise(
                acc["spans"]
            )
            return struct(end.alias("written"), spans.alias("spans"))

        initial = struct(
            lit(0).alias("written"), array().cast(SPANS_TYPE).alias("spans")
        )
        return aggregate(turns, initial, accumulate_spans, lambda acc: acc["spans"])


def gather_turns(turns: DataFrame) -> DataFrame:
    """Group rows of `conv_id`, `turn`, `role` and `text` into one `turns` array per `conv_id`.

    Rows are deduplicated. Turns with the same number are ordered by role and text, and null turn
    numbers sort last. Rows with a null `conv_id` are dropped.
    """
    return (
        turns.where("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(_collect_ordered_turns())
    )


def gather_parts(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Like `gather_turns`, but return one row per zero-based `part` of `turns_per_part` turns.

    Only a conversation's last part can be shorter. Long conversations are ranked in slices to
    distribute each one across tasks. Other columns are ignored.
    """
    valid_turns = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", "role", "text"
    )
    long_convs = materialize(
        valid_turns.groupBy("conv_id").count().where(col("count") > turns_per_part)
    )
    short_conv_turns = join_lookup(valid_turns, long_convs, ["conv_id"], "left_anti")
    long_conv_turns = join_lookup(valid_turns, long_convs, ["conv_id"], "left_semi")
    slice_key = struct(col("turn").isNull(), floor(col("turn") / turns_per_part))
    ranked = with_rank(
        long_conv_turns.distinct(),
        ["conv_id"],
        slice_key,
        ["turn", "role", "text"],
        "rank",
    )
    return (
        ranked.selectExpr(
            *valid_turns.columns, f"(rank - 1) DIV {turns_per_part} AS part"
        )
        .union(short_conv_turns.selectExpr(*valid_turns.columns, "0L"))
        .groupBy("conv_id", "part")
        .agg(_collect_ordered_turns())
    )


def format_preferences(
    pairs: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render rows whose `chosen` and `rejected` are arrays of turns with a `role` and a `text`.

    Replaces those two columns with the completions. Adds `prompt`, its turn count `prompt_turns`,
    `chosen_mask`, `rejected_mask`, and `is_trainable`, which is true when both completions start
    with a turn of the trained role. Existing columns with these names are replaced, and all
    others pass through.

    Returns one row per input row, regardless of length. Null conversations and texts are treated
    as empty, and null roles default to the template's `missing_role`. If one conversation is a
    prefix of the other, or equal to it, its completion is empty and the pair is not trainable.
    """
    return _format(_clean_turns(pairs, template), template, has_parted=lit(False))


def format_parts(
    pairs: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Like `format_preferences`, but for rows of `conv_id`, `part`, `chosen` and `rejected`.

    Both sides must be split at the same turns, as in `gather_parts`. Concatenating the parts in
    order gives the pair's full prompt and completions. Mask offsets are relative to each part,
    and only the part in which the sides first diverge can be `is_trainable`.
    Other columns are ignored.
    """
    parts = _clean_turns(pairs.select("conv_id", "part", *SIDES), template)
    long_convs = parts.where("part > 0").select("conv_id").distinct()
    # A filter here would prevent Spark from pruning short conversations before aggregating turns.
    first_diff = expr("min(IF(chosen != rejected, part, NULL)) AS fork")
    divergences = (
        join_lookup(parts, long_convs, ["conv_id"], "left_semi")
        .groupBy("conv_id")
        .agg(first_diff)
    )
    joined = join_lookup(parts, divergences, ["conv_id"], "left")
    return _format(joined, template, has_parted=expr("part > fork")).drop("fork")


def _collect_ordered_turns() -> Column:
    """Return an aggregate expression that collects a group's distinct `turns` in order."""
    entry = struct(col("turn").isNull().alias("unnumbered"), "turn", "role", "text")
    sorted_turns = sort_array(collect_set(entry))
    return transform(
        sorted_turns, lambda turn: turn.dropFields("unnumbered", "turn")
    ).alias("turns")


def _clean_turns(pairs: DataFrame, template: ChatTemplate) -> DataFrame:
    def fill_nulls(turn: Column) -> Column:
        role = coalesce(turn["role"], lit(template.missing_role))
        return struct(role.alias("role"), coalesce(turn["text"], lit("")).alias("text"))

    return pairs.withColumns(
        {
            side: coalesce(transform(side, fill_nulls), array().cast(TURNS_TYPE))
            for side in SIDES
        }
    )


def _format(pairs: DataFrame, template: ChatTemplate, has_parted: Column) -> DataFrame:
    """Render each pair. If the sides diverged earlier, the prompt is empty even if turns match."""

    def starts_with_response(side: str) -> Column:
        return get(side, 0)["role"].eqNullSafe(template.trained_role)

    prompt_turns = col("prompt_turns")
    not_diverged = ~has_parted.eqNullSafe(True)
    turn_matches = array_append(
        zip_with(*SIDES, lambda left, right: left.eqNullSafe(right)), False
    )
    prefix_length = (array_position(turn_matches, False) - 1).cast("int")
    both_start_with_response = starts_with_response("chosen") & starts_with_response(
        "rejected"
    )
    return (
        pairs.withColumn("prompt_turns", when(not_diverged, prefix_length).otherwise(0))
        .withColumn("prompt", template.render(F.slice("chosen", 1, prompt_turns)))
        .withColumns(
            {side: F.slice(side, prompt_turns + 1, size(side)) for side in SIDES}
        )
        .withColumns({f"{side}_mask": template.loss_mask(col(side)) for side in SIDES})
        .withColumn("is_trainable", not_diverged & both_start_with_response)
        .withColumns({side: template.render(col(side)) for side in SIDES})
    )
