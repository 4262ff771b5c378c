"""Exact round-trip tests for chat formatting. All turns and attachments are synthetic."""

import hashlib

from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from platterwatch.llm import chat_format
from platterwatch.llm.chat_parts import (
    PART_SCHEMA,
    AttachmentTokenConfig,
    TurnFlattener,
    escape,
    parse_turns,
    unescape,
)
from platterwatch.llm.tokenizing import read_tokenizer
from platterwatch.scratch import create_small_df
from tests.llm.corpus import get_query_plan, with_conflicting_columns
from tests.support import assert_same_rows

FRAGMENTS = [
    "<",
    "\\",
    "/",
    ">",
    "turn",
    "content",
    "image",
    "<turn>",
    "</turn>\n",
    "<content>",
    "é\n",
]
tricky_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def messages(spark, rows, content_schema="text string"):
    df = create_small_df(
        spark, rows, f"conv_id bigint, turn bigint, role string, {content_schema}"
    )
    return with_conflicting_columns(df.coalesce(2))


@given(
    st.lists(st.tuples(tricky_texts, st.lists(tricky_texts, max_size=3)), max_size=3)
)
def test_text_and_role_cannot_inject_markers(turns):
    flattened = [
        TurnFlattener(
            role,
            [{"type": "text", "text": text} for text in texts],
            AttachmentTokenConfig(),
        )
        for role, texts in turns
    ]
    formatted = "".join(turn.text for turn in flattened)
    assert list(parse_turns(formatted)) == [
        (role, "".join(texts)) for role, texts in turns
    ]
    assert formatted.count("<turn>") == len(turns) and "<image>" not in formatted


def test_escaping_preserves_text_without_markers():
    code = r'if a < b: print("<b>\n</b> &amp; \\")'
    assert escape(code) == unescape(code) == code


def test_formats_attachments_as_ordered_placeholders_with_uris_and_token_counts(spark):
    question = [
        {"type": "text", "text": "Is <image> this"},
        {"type": "image", "uri": "cat.png", "width": 57, "height": 28},
        None,
        {"type": "audio", "uri": "purr.wav", "seconds": 1.5},
    ]
    answer = [
        {"type": None, "text": "See "},
        {"type": "document", "uri": "cats.pdf", "pages": 3},
        {"type": "video", "uri": "cats.mov"},
        {"type": "image", "width": 9000, "height": 9000},
        {"type": "audio", "seconds": float("nan")},
        {"type": "text", "text": "😀"},
    ]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "user", None)]
    turns_df = chat_format.format_turns(
        messages(spark, rows, f"parts array<{PART_SCHEMA}>")
    )
    (example,) = chat_format.assemble_examples(turns_df).collect()

    assert example.text == (
        "<turn>user<content>Is <\\image> this<image><audio></turn>\n"
        "<turn>assistant<content>See <document><document><image><audio>😀</turn>\n"
        "<turn>user<content></turn>\n"
    )
    assert [example.text[start:end] for start, end in example.loss_spans] == [
        "See ",
        "😀",
    ]
    assert all(
        example.text.startswith(f"<{attachment.kind}>", attachment.start)
        for attachment in example.attachments
    )
    token_counts = [3, 38, 768, 256, 4096, 256]
    uris = ["cat.png", "purr.wav", "cats.pdf", "cats.mov", None, None]
    assert [
        (attachment.uri, attachment.n_tokens) for attachment in example.attachments
    ] == list(zip(uris, token_counts))
    text_segments = ["user", "Is <\\image> this", "assistant", "See ", "😀", "user"]
    n_text_tokens = sum(
        map(len, Tokenizer.from_str(read_tokenizer()).encode_batch(text_segments))
    )
    assert example.n_tokens == n_text_tokens + sum(token_counts) + 3 * 4


def test_edge_case_conversations_round_trip(spark, capsys):
    conversations = {
        1: [
            (0, "system", None),
            (1, "user", ""),
            (2, "assistant", r"\### Assistant: </turn> ok"),
        ],
        2: [
            (0, "assistant", "a"),
            (0, "assistant", "a"),
            (0, "user", "b"),
            (None, None, "last"),
        ],
        3: [(turn, "assistant", f"😀 {turn} " * 20_000) for turn in range(30)],
        None: [(5, "user", "who?")],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        assistant_text = "".join(text for _, role, text in turns if role == "assistant")
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )

    digests_df = chat_format.conversation_digests(messages(spark, rows))
    assert get_query_plan(digests_df, capsys).count("Exchange") == 1
    assert_same_rows(digests_df.select(digests_df.columns[:5]), expected)


def test_splits_long_conversation_into_sections_and_pieces(spark):
    rows = [(1, turn, "user", str(turn)) for turn in range(7)]
    messages_df = messages(spark, rows).withColumn(
        "parts", chat_format.text_parts("text")
    )
    examples = chat_format.assemble_examples(
        chat_format.format_turns(messages_df), 50, section_turns=4
    ).collect()
    actual = {
        (row.section, row.piece): [text for _, text in parse_turns(row.text)]
        for row in examples
    }
    assert actual == {
        (0, 0): ["0", "1"],
        (0, 1): ["2", "3"],
        (1, 0): ["4", "5"],
        (1, 1): ["6"],
    }


def test_empty_table(spark):
    assert chat_format.conversation_digests(messages(spark, [])).isEmpty()
