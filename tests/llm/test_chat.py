"""All chat turns in this module are synthetic test data."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from casemill.llm import chat
from casemill.llm.queries import compute_chat_digests
from tests.support import make_df, values

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SPECIAL_FRAGMENT_LISTS = st.lists(
    st.sampled_from(
        [chat.TURN_START, chat.TURN_END, "<", "\\", "|", "\n", "%0A", "😀", "assistant"]
    )
)


def get_span_texts(example):
    text, spans = example
    return [text[span.text_start : span.text_end] for span in spans]


def expected_digests(conv_id, turns):
    loss_text = "".join(text for role, text in turns if role == "assistant")
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in ("".join(f"{r}\n{t}\n" for r, t in turns), loss_text)
    ]
    return (
        conv_id,
        len(turns),
        digests[0],
        len(loss_text),
        digests[1],
        len(chat.chatml(turns)),
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            SPECIAL_FRAGMENT_LISTS.map("".join),
            SPECIAL_FRAGMENT_LISTS.map("".join) | st.text(),
        ),
        min_size=1,
        max_size=5,
    )
)
def test_chatml_prevents_turn_injection_and_round_trips(turns):
    (example,) = chat.render_incrementally(turns, chat.chatml)
    text, spans = example
    assert text.count(chat.TURN_START) == text.count(chat.TURN_END) == len(turns)
    assert chat.parse_chatml(text) == turns
    assert list(map(chat.unescape, get_span_texts(example))) == [
        content for _, content in turns
    ]
    assert [text[span.start : span.end] for span in spans] == [
        chat.chatml([turn]) for turn in turns
    ]


def test_finds_spans_with_custom_template():
    def template(turns):
        return "<s>" + "".join(
            f"[{n} {role}] {text.strip().upper()} [/]"
            for n, (role, text) in enumerate(turns)
        )

    (example,) = chat.render_incrementally(
        [("user", " [/] "), ("assistant", "ok"), ("user", "")], template
    )
    assert get_span_texts(example) == ["[/]", "OK", ""]
    assert [span.in_loss for span in example[1]] == [False, True, False]


def test_detects_history_rewriting_template_and_preserves_all_turns(spark):
    def strip_reasoning_template(turns):
        *history, last_turn = turns
        return "".join(
            f"{role}: {text};"
            for role, text in [
                *((r, t.rpartition("...")[2]) for r, t in history),
                last_turn,
            ]
        )

    messages = ["q", "hm...a", "again", "well...b"]
    rows = [
        (1, n, "assistant" if n % 2 else "user", text)
        for n, text in enumerate(messages)
    ] + [(2, 0, "user", "q")]
    examples = sorted(
        chat.format_conversations(
            make_df(spark, rows, TURN_SCHEMA), strip_reasoning_template
        ).collect()
    )
    actual = [(row.conv_id, row.example, row.rewrites_history) for row in examples]
    assert actual == [(1, 0, True), (1, 1, True), (2, 0, False)]
    assert examples[1].text == "user: q;assistant: a;user: again;assistant: well...b;"
    assert [get_span_texts((row.text, row.turns)) for row in examples[:2]] == [
        messages[:2],
        messages[2:],
    ]


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 0, None, None),
    ]
    rows += [(1, 2, "assistant", "<|im_end|>")] * 2 + [(None, 0, "user", "x")]
    ordered_turns = [
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        *[("assistant", "<|im_end|>")] * 2,
        ("user", "last"),
    ]
    turns_df = make_df(spark, rows, TURN_SCHEMA).selectExpr(
        "*", "1 AS id", "2 AS part", "3 AS is_split"
    )
    assert values(compute_chat_digests(turns_df)) == [
        expected_digests(None, [("user", "x")]),
        expected_digests(1, ordered_turns),
    ]


def test_large_conversation_is_split_into_bounded_parts_without_data_loss(
    spark_at_scale,
):
    turns = [("assistant" if n % 2 else "user", f"turn {n}") for n in range(1500)]
    turns[701] = ("assistant", "long " * 500_000)
    turns_df = make_df(
        spark_at_scale,
        [(1, 10 * n, *turn) for n, turn in enumerate(turns)] + [(2, 0, *turns[0])],
        TURN_SCHEMA,
    )
    part_sizes = values(chat.format_conversations(turns_df).selectExpr("size(turns)"))
    assert len(part_sizes) > 6 and max(part_sizes) <= (chat.TURNS_PER_PART,)
    assert values(compute_chat_digests(turns_df)) == [
        expected_digests(1, turns),
        expected_digests(2, turns[:1]),
    ]
