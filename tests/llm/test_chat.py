"""Tests for chat formatting. All conversation turns are synthetic."""

from __future__ import annotations

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import with_conflicting_columns
from windfare.llm import chat

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
adversarial_texts = st.lists(
    st.sampled_from(
        [*chat.CONTROL_STRINGS, "[", "<", "\\", "INST]", "/s>", "a", "\n", "🌊"]
    )
).map("".join)


def part(part_type: str | None, **fields) -> dict:
    return dict.fromkeys(["text", "uri", "width", "height", "seconds", "pages"]) | {
        "type": part_type,
        **fields,
    }


@given(adversarial_texts)
def test_escape_round_trips_and_leaves_no_control_strings(text):
    assert chat.unescape(chat.escape(text)) == text
    assert not any(control in chat.escape(text) for control in chat.CONTROL_STRINGS)


@given(
    st.lists(
        st.tuples(
            st.sampled_from(list(chat.ROLE_MARKERS)) | adversarial_texts,
            st.lists(adversarial_texts, max_size=3),
        )
    )
)
def test_turns_and_loss_text_round_trip(turns):
    flattener = chat.TurnFlattener(chat.TokenCosts(), "assistant")
    for role, texts in turns:
        flattener.visit_turn(role, [part("text", text=text) for text in texts])
    assert list(chat.parse_turns(flattener.text)) == [
        (role, "".join(texts)) for role, texts in turns
    ]
    spans = [{"start": start, "end": end} for start, end in flattener.loss_spans]
    assert chat.extract_loss_text(flattener.text, spans) == "".join(
        "".join(texts) for role, texts in turns if role == "assistant"
    )


def test_attachments_become_placeholders_in_order(spark):
    user_parts = [
        part("text", text="See "),
        part("image", uri="a.png", width=57, height=28),
        None,
        part(None, text="<|image|>"),
    ]
    assistant_parts = [
        part("text", text="Hear"),
        part("audio", uri="b.wav", seconds=2.1),
        part("text", text="!"),
    ]
    tool_parts = [
        part("document", uri="c.pdf", pages=3),
        part("hologram"),
        part("image", width=-1),
    ]
    rows = [
        (7, 1, "assistant", assistant_parts),
        (7, 0, "user", user_parts),
        (7, 2, "tool", tool_parts),
        (7, 3, "user", None),
    ]
    turns_df = spark.createDataFrame(
        rows, f"conv_id long, turn long, role string, content {chat.PARTS_TYPE}"
    )
    (row,) = chat.format_conversations(turns_df, parts="content").collect()
    assert row.text == (
        r"[INST]See <|image|><\|image|>[/INST][ANSWER]Hear<|audio|>!</s>"
        "[ROLE]tool[SAYS]<|document|><|document|><|image|>[/ROLE][INST][/INST]"
    )
    expected = [
        ("image", "a.png", 3),
        ("audio", "b.wav", 53),
        ("document", "c.pdf", 768),
        ("document", None, 256),
    ]
    assert [(a.type, a.uri, a.tokens) for a in row.attachments] == [
        *expected,
        ("image", None, 256),
    ]
    assert all(
        row.text.startswith(chat.PLACEHOLDERS[a.type], a.position)
        for a in row.attachments
    )
    assert (
        row.attachment_tokens,
        [row.text[start:end] for start, end in row.loss_spans],
    ) == (1336, ["Hear", "!"])


def test_long_conversation_splits_losslessly_at_turn_boundaries(spark):
    rows = [
        (1, n, ("user", "assistant")[n % 2], f"{n} " * (5000 if n == 40 else 3))
        for n in range(300)
    ]
    formatted_df = chat.format_conversations(
        spark.createDataFrame(rows[::-1], TURNS_SCHEMA),
        turns_per_segment=64,
        piece_chars=900,
    )
    chunks = sorted(formatted_df.collect())
    assert {chunk.segment for chunk in chunks} == set(range(5)) and max(
        chunk.piece for chunk in chunks
    ) > 0
    assert sum(chunk.n_turns for chunk in chunks) == 300
    assert list(chat.parse_turns("".join(chunk.text for chunk in chunks))) == [
        row[2:] for row in rows
    ]
    transcript = "".join(f"{role}\n{text}\n" for *_, role, text in rows)
    loss_text = "".join(row[3] for row in rows[1::2])
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    ]
    assert chat.compute_conversation_digests(formatted_df).first()[:5] == (
        1,
        300,
        digests[0],
        len(loss_text),
        digests[1],
    )


def test_format_conversations_handles_edge_cases(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    turns_df = with_conflicting_columns(
        spark.createDataFrame([*rows, (None, 0, "assistant", "")], TURNS_SCHEMA),
        "parts",
        "segment",
    )
    chunks = (
        chat.format_conversations(turns_df)
        .orderBy("conv_id", "segment", "piece")
        .collect()
    )
    assert [
        (chunk.conv_id, *turn)
        for chunk in chunks
        for turn in chat.parse_turns(chunk.text)
    ] == [
        (None, "assistant", ""),
        *[
            (1, "user", "a"),
            (1, "user", "a"),
            (1, "user", "b"),
            (1, "", ""),
            (1, "user", "last"),
        ],
    ]
    assert chat.format_conversations(turns_df.limit(0)).count() == 0
