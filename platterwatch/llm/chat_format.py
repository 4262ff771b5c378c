"""Format conversations of typed content parts as training examples with a loss mask.

Messages are flattened and tokenized map-side, so long conversations do not skew that work. A single
shuffle then orders the formatted turns, which are concatenated in a streaming pass. A task never
buffers more than one example's worth of a conversation.
"""

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    expr,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platterwatch.llm.batches import CHUNK_BYTES, text_chunks
from platterwatch.llm.chat_parts import (
    AttachmentTokenConfig,
    TurnFlattener,
    parse_turns,
    unescape,
)
from platterwatch.llm.tokenizing import Encoder, read_tokenizer

LOSS_ROLE = "assistant"
MAX_EXAMPLE_CHARS = 1 << 20
_BATCH_ROWS = 2048
_BYTES_PER_ROW = 256
_FORMATTED_FIELDS = (
    "text string, loss_spans array<struct<start bigint, end bigint>>, "
    "attachments array<struct<start bigint, kind string, uri string, n_tokens bigint>>, "
    "n_tokens bigint"
)
_TURN_SCHEMA = f"conv_id bigint, turn bigint, {_FORMATTED_FIELDS}"
_EXAMPLE_SCHEMA = f"conv_id bigint, section bigint, piece int, {_FORMATTED_FIELDS}"
_DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_attachments bigint, n_tokens bigint"
)


def text_parts(text: Column | str) -> Column:
    """Wrap plain text in a single-element array of content parts."""
    return array(struct(lit("text").alias("type"), make_valid_utf8(text).alias("text")))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield from batch.slice(start, _BATCH_ROWS).to_pylist()


def _batch_rows(
    rows: Iterable[dict], max_chars: int, row_overhead: int = 0
) -> Iterator[list[dict]]:
    """Batch rows by text size, flushing after the row that reaches or exceeds ``max_chars``."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += len(row.get("text", "")) + row_overhead
        if size >= max_chars:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _map_rows(
    df: DataFrame, transform: Callable[[Iterator], Iterator], schema: str
) -> DataFrame:
    """Stream each partition's rows, as dicts, through the generator function ``transform``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _batch_rows(transform(_rows(batches)), CHUNK_BYTES, _BYTES_PER_ROW):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return df.mapInArrow(map_partition, schema)


def _format_messages(
    messages: Iterator[dict], tokenizer: str, expansion: AttachmentTokenConfig
) -> Iterator[dict]:
    def flatten(message: dict) -> dict:
        flattened = TurnFlattener(
            message["role"] or "", message["parts"] or (), expansion
        )
        return message | {
            "text": flattened.text,
            "loss_spans": flattened.runs if message["role"] == LOSS_ROLE else [],
            "attachments": flattened.attachments,
            "n_tokens": flattened.marker_tokens,
            "plain": flattened.plain_texts,
        }

    encoder = Encoder(tokenizer)
    for turns in _batch_rows(map(flatten, messages), CHUNK_BYTES, _BYTES_PER_ROW):
        texts = pa.array(
            [text for turn in turns for text in turn["plain"]], pa.large_string()
        )
        token_counts = (
            n
            for chunk in text_chunks(texts)
            for n in encoder.encode(chunk).lengths.tolist()
        )
        for turn in turns:
            turn["n_tokens"] += sum(next(token_counts) for _ in turn["plain"])
            yield turn


def format_turns(
    messages: DataFrame,
    tokenizer_path: str | None = None,
    expansion: AttachmentTokenConfig = AttachmentTokenConfig(),
) -> DataFrame:
    """Format each ``conv_id, turn, role, parts`` as ``text, loss_spans, attachments, n_tokens``.

    ``parts`` is an array of :data:`platterwatch.llm.chat_parts.PART_SCHEMA`; unused fields may be
    omitted. Loss spans are end-exclusive code point ranges over the assistant's text, excluding
    markers and attachments. ``n_tokens`` is the token count after attachment expansion.

    Every row becomes a turn, including duplicates. A null role or text is treated as empty, null
    parts are skipped, extra columns are ignored, and empty input produces an empty result.
    """
    formatter = partial(
        _format_messages, tokenizer=read_tokenizer(tokenizer_path), expansion=expansion
    )
    return _map_rows(
        messages.select("conv_id", "turn", "role", "parts"), formatter, _TURN_SCHEMA
    )


def _concat_turns(turns: list[dict]) -> dict:
    spans, attachments, offset = [], [], 0
    for turn in turns:
        spans += [
            (span["start"] + offset, span["end"] + offset)
            for span in turn["loss_spans"]
        ]
        attachments += [
            item | {"start": item["start"] + offset} for item in turn["attachments"]
        ]
        offset += len(turn["text"])
    return {
        "text": "".join(turn["text"] for turn in turns),
        "loss_spans": spans,
        "attachments": attachments,
        "n_tokens": sum(turn["n_tokens"] for turn in turns),
    }


def _build_examples(turns: Iterator[dict], max_chars: int) -> Iterator[dict]:
    for (conv_id, section), section_rows in groupby(
        turns, itemgetter("conv_id", "section")
    ):
        for piece, batch in enumerate(_batch_rows(section_rows, max_chars)):
            yield {
                "conv_id": conv_id,
                "section": section,
                "piece": piece,
            } | _concat_turns(batch)


def assemble_examples(
    turns: DataFrame,
    max_chars: int = MAX_EXAMPLE_CHARS,
    section_turns: int | None = None,
) -> DataFrame:
    """Concatenate :func:`format_turns` output into examples keyed by ``conv_id, section, piece``.

    Each conversation is one example, split at a turn boundary whenever a piece reaches
    ``max_chars``. If ``section_turns`` is set, each range of that many turn numbers is shuffled and
    assembled as a separate section. Null turn numbers sort last, ties are broken by content, and
    rows with a null ``conv_id`` form one conversation.
    """
    section_expr = f"floor(turn / {section_turns:d})" if section_turns else "0L"
    sorted_turns = (
        turns.withColumn("section", expr(section_expr))
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", asc_nulls_last("turn"), "text", "attachments"
        )
    )
    return _map_rows(
        sorted_turns, partial(_build_examples, max_chars=max_chars), _EXAMPLE_SCHEMA
    )


def _compute_digests(examples: Iterator[dict]) -> Iterator[dict]:
    for conv_id, pieces in groupby(examples, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        totals = Counter(loss_chars=0)
        for expected_piece, example in enumerate(pieces):
            if (example["section"], example["piece"]) != (0, expected_piece):
                raise ValueError(
                    f"Conversation {conv_id} is not in one section and in order"
                )
            for role, content in parse_turns(example["text"]):
                turns_hash.update(f"{role}\n{content}\n".encode())
                totals["n_turns"] += 1
            for span in example["loss_spans"]:
                loss_text = unescape(example["text"][span["start"] : span["end"]])
                loss_hash.update(loss_text.encode())
                totals["loss_chars"] += len(loss_text)
            totals["formatted_chars"] += len(example["text"])
            totals["n_attachments"] += len(example["attachments"])
            totals["n_tokens"] += example["n_tokens"]
        digests = {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
        yield {"conv_id": conv_id} | digests | dict(totals)


def digest_examples(examples: DataFrame) -> DataFrame:
    """Parse and hash formatted conversations to verify that formatting is lossless.

    ``turns_sha256`` covers each turn's role and content, each followed by a newline, and
    ``loss_sha256`` covers the unescaped text in the loss spans. Hashing is sequential, so this
    streams through unsectioned :func:`assemble_examples` output and relies on its row order and
    partitioning.

    Columns: conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars,
    n_attachments, n_tokens
    """
    return _map_rows(examples, _compute_digests, _DIGEST_SCHEMA)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format plain-text ``conv_id, turn, role, text`` rows and apply :func:`digest_examples`."""
    return digest_examples(
        assemble_examples(
            format_turns(conversations.withColumn("parts", text_parts("text")))
        )
    )
