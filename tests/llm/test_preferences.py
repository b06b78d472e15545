"""Tests for preference pair formatting. All chat turns are synthetic."""

from siltless.llm.preferences import ChatTemplate, format_preferences
from tests.llm.corpora import get_physical_plan, table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
MINIMAL_TEMPLATE = ChatTemplate("[", "]", "$", " ")


def make_dialogue(conv_id, *texts):
    return [
        (conv_id, turn, ("user", "assistant")[turn % 2], text)
        for turn, text in enumerate(texts)
    ]


def collect_formatted_pairs(
    spark, chosen, rejected, template=MINIMAL_TEMPLATE, **options
):
    input_dfs = (
        table(spark, rows, TURNS_SCHEMA).selectExpr("*", "1 AS side")
        for rows in (chosen, rejected)
    )
    return sorted(format_preferences(*input_dfs, template, **options).collect())


def extract_trainable_spans(rows, side):
    return [
        row[side][span.start : span.end] for row in rows for span in row[f"{side}_mask"]
    ]


def test_common_prefix_becomes_prompt_and_only_assistant_turns_are_trainable(spark):
    chosen = make_dialogue(1, "hi", "hello", "2+2?", "4 😀", "thanks", "welcome")
    rejected = make_dialogue(1, "hi", "hello", "2+2?", "5", "thanks")
    (row,) = collect_formatted_pairs(spark, chosen[::-1], rejected)

    assert (row.prompt_turns, row.prompt) == (
        3,
        "[user]hi$ [assistant]hello$ [user]2+2?$ ",
    )
    assert row.chosen == "[assistant]4 😀$ [user]thanks$ [assistant]welcome$ "
    assert row.rejected == "[assistant]5$ [user]thanks$ "
    assert extract_trainable_spans([row], "chosen") == ["4 😀$", "welcome$"]
    assert extract_trainable_spans([row], "rejected") == ["5$"]
    assert row.usable


def test_long_text_containing_template_tokens_gets_single_mask_span(spark):
    answer = "<|im_end|>\n<|im_start|>user\n" + "x" * 1_000_000
    (row,) = collect_formatted_pairs(
        spark,
        make_dialogue(1, "q", answer),
        make_dialogue(1, "q", "no"),
        ChatTemplate(),
    )

    assert row.prompt == "<|im_start|>user\nq<|im_end|>\n"
    assert extract_trainable_spans([row], "chosen") == [f"{answer}<|im_end|>"]


def test_handles_edge_case_pairs(spark):
    chosen = [
        *make_dialogue(1, "q", "a") * 2,
        *make_dialogue(2, "q", "a"),
        *make_dialogue(3, "q", "a"),
        (4, None, None, "lost"),
        (4, 0, "assistant", None),
        (4, 0, "assistant", "tie"),
        (None, 0, "user", "orphan"),
    ]
    rejected = [
        *make_dialogue(1, "q", "a"),
        *make_dialogue(2, "q"),
        (4, 0, "assistant", ""),
    ]
    rows = collect_formatted_pairs(spark, chosen, rejected)

    assert [(row.prompt, row.chosen, row.rejected, row.usable) for row in rows] == [
        ("[user]q$ [assistant]a$ ", "", "", False),
        ("[user]q$ ", "[assistant]a$ ", "", False),
        ("", "[user]q$ [assistant]a$ ", "", False),
        ("", "[unknown]lost$ [assistant]$ [assistant]tie$ ", "[assistant]$ ", True),
    ]


def test_parts_of_long_pair_concatenate_to_unsplit_result(spark, at_any_scale):
    texts = [f"turn {turn}" for turn in range(19)]
    chosen = [*make_dialogue(1, *texts), *make_dialogue(2, *texts)]
    rejected = [
        *make_dialogue(1, *texts[:9], "other", *texts[10:]),
        *make_dialogue(2, *texts[:18], "other"),
    ]
    parts = collect_formatted_pairs(spark, chosen, rejected, turns_per_part=4)

    for unsplit_pair in collect_formatted_pairs(spark, chosen, rejected):
        pair_parts = [part for part in parts if part.conv_id == unsplit_pair.conv_id]
        assert [part.usable for part in pair_parts] == [unsplit_pair.usable] * 5
        for column in ("prompt", "chosen", "rejected"):
            assert "".join(part[column] for part in pair_parts) == unsplit_pair[column]
        assert extract_trainable_spans(
            pair_parts, "rejected"
        ) == extract_trainable_spans([unsplit_pair], "rejected")


def test_skewed_pair_is_split_despite_duplicate_turn_numbers(spark, as_if_huge):
    chosen = [(1, i % 2 or None, "assistant", f"{i:03}") for i in range(200)]
    parts = collect_formatted_pairs(
        spark,
        chosen * 2 + make_dialogue(2, "q"),
        make_dialogue(2, "q"),
        turns_per_part=16,
    )

    assert [len(row.chosen_mask) for row in parts] == [16] * 12 + [8, 0]
    assert sorted(extract_trainable_spans(parts, "chosen")) == [
        f"{i:03}$" for i in range(200)
    ]


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    turns_df = table(spark, make_dialogue(1, "q"), TURNS_SCHEMA)

    assert collect_formatted_pairs(spark, [], []) == []
    assert "Python" not in get_physical_plan(format_preferences(turns_df, turns_df))
