"""Format chosen and rejected conversations as a shared prompt and two completions with loss masks.

Uses only built-in expressions. The text of single-part pairs is shuffled once.
"""

from __future__ import annotations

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
    count,
    exists,
    expr,
    greatest,
    ifnull,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from siltless.llm.expressions import let
from siltless.operators.joins import Lookup, lookup_join
from siltless.operators.sequences import Sequences
from siltless.runtime.scratch import checkpoint, write_temp_table

SIDES = ("chosen", "rejected")

_SPAN_ACCUMULATOR_SCHEMA = (
    "struct<done: int, spans: array<struct<start: int, end: int>>>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``before_role + role + after_role + text + end_of_turn + separator``.

    The loss mask covers the text and end-of-turn marker of turns with a role in ``trained_roles``.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    separator: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    unknown_role: str = "unknown"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 512,
    pair_id_col: str = "conv_id",
) -> DataFrame:
    """Match two tables of ``turn``, ``role`` and ``text`` on ``pair_id_col`` and render each pair.

    - ``prompt``: the longest common prefix of turns, compared by role and text. ``prompt_turns``
      is its length in turns.
    - ``chosen``, ``rejected``: the remaining turns of each side.
    - ``chosen_mask``, ``rejected_mask``: the loss mask spans, as zero-based code point offsets
      ``start`` (inclusive) and ``end`` (exclusive).
    - ``usable``: whether both completions have a turn to train on. False for identical
      conversations (all prompt) and for pairs with a missing side (treated as empty).

    Each pair produces one row with ``part`` 0, unless a side exceeds ``turns_per_part`` turns.
    Longer pairs are split across rows so that no task collects an unbounded conversation.
    Concatenate each text column in ``part`` order to reconstruct the full text.

    Input rows are deduplicated. Turns with the same number are ordered by role and text, and null
    turn numbers sort first. Null text is treated as empty, a null role defaults to the template's
    ``unknown_role``, and rows with a null pair id are dropped. Other columns are ignored.
    """
    turns = _select_turns(chosen, "chosen", pair_id_col, template).union(
        _select_turns(rejected, "rejected", pair_id_col, template)
    )
    message_aggs = [
        sort_array(collect_set(when(col("side") == side, col("message")))).alias(side)
        for side in SIDES
    ]
    parts = (
        _assign_parts(turns, turns_per_part).groupBy("pair", "part").agg(*message_aggs)
    )
    parts = write_temp_table(
        parts.withColumn("shared", _common_prefix_length(*map(col, SIDES)))
    )

    # Only multi-part pairs need values aggregated across rows.
    diverges = col("shared") < greatest(*map(size, SIDES))
    summaries = parts.groupBy("pair").agg(
        count("*").alias("parts"),
        F.min(when(diverges, col("part"))).alias("fork"),
        _is_valid_across_parts(diverges, template).alias("usable"),
    )
    long_pairs = Lookup.of(summaries.where("parts > 1"), ["pair"])
    prefix_length = when(col("part") > col("fork"), 0).otherwise(col("shared"))
    completions = {side: _after(side, prefix_length) for side in SIDES}
    is_usable = _has_trained_turn(completions["chosen"], template) & _has_trained_turn(
        completions["rejected"], template
    )
    return lookup_join(parts, long_pairs).select(
        col("pair").alias(pair_id_col),
        "part",
        prefix_length.alias("prompt_turns"),
        _render(F.slice("chosen", 1, prefix_length), template).alias("prompt"),
        *(
            _render(messages, template).alias(side)
            for side, messages in completions.items()
        ),
        *(
            _mask(messages, template).alias(f"{side}_mask")
            for side, messages in completions.items()
        ),
        coalesce("usable", is_usable).alias("usable"),
    )


def _select_turns(
    df: DataFrame, side: str, pair_id_col: str, template: ChatTemplate
) -> DataFrame:
    message = struct(
        col("turn").cast("long").alias("turn"),
        ifnull("role", lit(template.unknown_role)).alias("role"),
        ifnull("text", lit("")).alias("text"),
    )
    valid_df = df.where(isnotnull(pair_id_col))
    return valid_df.select(pair_id_col, lit(side), message).toDF(
        "pair", "side", "message"
    )


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign each turn a ``part``. Turns are only ranked for pairs that may need multiple parts."""
    long_sides = (
        turns.groupBy("pair", "side").count().where(col("count") > turns_per_part)
    )
    long_pairs = long_sides.groupBy("pair").agg(F.sum("count").alias("rows"))
    long_pairs = Lookup.of(long_pairs, ["pair"], weight="rows")
    if not long_pairs.size_bytes:
        return turns.withColumn("part", lit(0).cast("long"))
    joined = lookup_join(turns, long_pairs)
    turns_to_rank = checkpoint(joined.where(isnotnull("rows")).distinct())
    ranked = Sequences.of(turns_to_rank, ["pair", "side"], ["message"]).running_total(
        "place", lit(1)
    )
    numbered = (
        joined.where(isnull("rows"))
        .withColumn("place", lit(1))
        .unionByName(ranked.rows)
    )
    return numbered.withColumn("part", expr(f"(place - 1) DIV {turns_per_part}"))


def _common_prefix_length(left: Column, right: Column) -> Column:
    def is_same_message(a: Column, b: Column) -> Column:
        return a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"])

    matches = array_append(zip_with(left, right, is_same_message), False)
    return array_position(matches, False).cast("int") - 1


def _after(side: str, prefix_length: Column) -> Column:
    return F.slice(side, prefix_length + 1, size(side))


def _is_trained(message: Column, template: ChatTemplate) -> Column:
    return message["role"].isin(*template.trained_roles)


def _has_trained_turn(messages: Column, template: ChatTemplate) -> Column:
    return exists(messages, lambda message: _is_trained(message, template))


def _is_valid_across_parts(diverges: Column, template: ChatTemplate) -> Column:
    """Aggregate over parts to check that both sides have a turn to train on after they diverge."""
    divergent_part = when(diverges, col("part"))

    def is_trainable(side: str) -> Column:
        at_divergence = min_by(
            _has_trained_turn(_after(side, col("shared")), template), divergent_part
        )
        in_later_part = F.max(
            when(_has_trained_turn(col(side), template), col("part"))
        ) > F.min(divergent_part)
        return ifnull(at_divergence | in_later_part, lit(False))

    return is_trainable("chosen") & is_trainable("rejected")


def _render_header(message: Column, template: ChatTemplate) -> Column:
    return concat(lit(template.before_role), message["role"], lit(template.after_role))


def _render(messages: Column, template: ChatTemplate) -> Column:
    footer = lit(template.end_of_turn + template.separator)
    turns = transform(
        messages, lambda msg: concat(_render_header(msg, template), msg["text"], footer)
    )
    return array_join(turns, "")


def _mask(messages: Column, template: ChatTemplate) -> Column:
    """Compute loss mask spans from lengths, so template markers in the text cannot shift them."""

    def add_message(acc: Column, message: Column) -> Column:
        start = acc["done"] + length(_render_header(message, template))
        end = start + length(message["text"]) + len(template.end_of_turn)

        def update_accumulator(span: Column) -> Column:
            appended = array_append(acc["spans"], span)
            spans = when(_is_trained(message, template), appended).otherwise(
                acc["spans"]
            )
            next_offset = span["end"] + len(template.separator)
            return struct(next_offset.alias("done"), spans.alias("spans"))

        return let(struct(start.alias("start"), end.alias("end")), update_accumulator)

    return aggregate(
        messages, struct(lit(0), array()).cast(_SPAN_ACCUMULATOR_SCHEMA), add_message
    )["spans"]
