"""Chat formatting with perspective rotation: each conversation yields one training example per participant.

In each example, that participant takes the assistant role and the others become named users. Only assistant turns
contribute to the training loss.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rollbook.functions.sql import named_exprs, literal, with_exprs
from rollbook.llm.arrays import (
    to_list_array,
    byte_sizes,
    flatten_bytes,
    lengths_to_offsets,
    slice_by_size,
)
from rollbook.llm.tokenizing import ID_TYPE, Encoder, read_tokenizer
from rollbook.operators.ordering import Ordering, RunningAggregate

# ChatML format: "<|im_start|>user name=Asha\nHello<|im_end|>\n".
MESSAGE_START = "<|im_start|>"
MESSAGE_END = "<|im_end|>"
NAME_PREFIX = " name="
# Estimated markup overhead per message, used when splitting long conversations into parts.
MARKUP_BYTES = 32
SLICE_BYTES = 2 << 20
RENDERED_SCHEMA = "text string, loss_spans array<struct<start: long, end: long>>, input_ids array<int>, loss_mask array<boolean>"


def rotate_perspectives(
    turns: DataFrame,
    system_role: str = "system",
    unknown_role: str = "unknown",
    part_bytes: int = 1 << 20,
) -> DataFrame:
    """Return a row per conversation part and participant: ``conv_id``, ``perspective``, ``part`` and ``messages``.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``; other columns are ignored. Every
    role except ``system_role`` is a participant. Each message has a ``role`` (system, assistant or user), a ``name``
    (users only) and ``content``. Conversations larger than ``part_bytes`` are split at turn boundaries so that no task
    collects an unbounded conversation. The parts, in ascending order, cover every turn. Long turns are never split.

    Null roles become ``unknown_role`` and null text becomes an empty string. Null turn numbers sort last, ties are
    broken by role and then text hash, and duplicate rows are kept. Rows with a null ``conv_id`` form one
    conversation. System-only conversations and empty input produce no rows.
    """
    speaker_sql = f"coalesce(role, {literal(unknown_role)})"
    normalized_df = turns.select(
        *named_exprs(
            conversation="struct(conv_id)",
            turn="turn",
            speaker=speaker_sql,
            said="coalesce(text, '')",
        )
    )
    normalized_df = with_exprs(
        normalized_df,
        place="struct(turn IS NULL AS unnumbered, turn, speaker, xxhash64(said) AS digest)",
    )
    cumulative_bytes = RunningAggregate(
        "sum", f"bigint(octet_length(said)) + octet_length(speaker) + {MARKUP_BYTES}"
    )
    turns_with_offsets = Ordering.of(normalized_df, ["conversation"], ["place"]).before(
        normalized_df, ahead=cumulative_bytes
    )
    grouped_turns = with_exprs(
        turns_with_offsets, part=f"coalesce(ahead, 0) DIV {part_bytes}"
    ).groupBy("conversation", "part")
    parts = grouped_turns.agg(
        *named_exprs(turns="sort_array(collect_list(struct(place, said)))")
    )

    participants = normalized_df.filter(col("speaker") != system_role).selectExpr(
        "conversation", "speaker AS perspective"
    )
    role_sql = f"CASE t.place.speaker WHEN {literal(system_role)} THEN 'system' WHEN perspective THEN 'assistant' END"
    name_sql = f"IF({role_sql} IS NULL, t.place.speaker, NULL)"
    messages_sql = f"transform(turns, t -> struct(coalesce({role_sql}, 'user') AS role, {name_sql} AS name, t.said AS content))"
    rotated_df = parts.join(participants.distinct(), "conversation")
    return rotated_df.selectExpr(
        "conversation.conv_id", "perspective", "part", f"{messages_sql} AS messages"
    )


def render_chats(chats: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Replace the ``messages`` column from ``rotate_perspectives`` with rendered text, token ids and loss masks.

    ``text`` is ChatML, and ``loss_spans`` holds the half-open code point ranges to train on: assistant content and its
    end marker. ``input_ids`` and ``loss_mask`` are the token-level equivalents. The start and end markers use the first
    two ids after the vocabulary, so content cannot inject these special tokens. Characters in a name that could break
    the header are replaced with underscores. ``tokenizer`` is a path accepted by ``read_tokenizer``.
    """
    tokenizer_definition = read_tokenizer(tokenizer)
    passthrough_df = chats.drop(
        "messages", "text", "loss_spans", "input_ids", "loss_mask"
    )
    passthrough_columns = passthrough_df.columns

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_definition)
            messages, chat_offsets = _flatten_messages(batch["messages"])
            chat_sizes = np.diff(
                lengths_to_offsets(
                    byte_sizes(messages.field("content")) + MARKUP_BYTES
                )[chat_offsets]
            )
            for chunk in (
                batch[row_slice] for row_slice in slice_by_size(chat_sizes, SLICE_BYTES)
            ):
                yield pa.record_batch(
                    {
                        **{name: chunk[name] for name in passthrough_columns},
                        **_render_batch(chunk["messages"], encoder),
                    }
                )

    return chats.mapInArrow(
        render_partition,
        ", ".join(filter(None, [passthrough_df.schema.toDDL(), RENDERED_SCHEMA])),
    )


def _flatten_messages(chats: pa.ListArray) -> tuple[pa.StructArray, np.ndarray]:
    """Return the flattened message array and each chat's offset into it."""
    return chats.flatten(), lengths_to_offsets(pc.list_value_length(chats).to_numpy())


def _render_batch(chats: pa.ListArray, encoder: Encoder) -> dict[str, pa.Array]:
    messages, chat_offsets = _flatten_messages(chats)
    contents = messages.field("content")
    is_assistant = pc.equal(messages.field("role"), "assistant").to_numpy(
        zero_copy_only=False
    )
    sanitized_names = pc.replace_substring_regex(
        messages.field("name"), r"[\s<>|]", "_"
    )
    speakers = pc.binary_join_element_wise(
        messages.field("role"), sanitized_names, NAME_PREFIX, null_handling="skip"
    )
    headers = pc.binary_join_element_wise(speakers, "\n", "")

    texts = pc.binary_join_element_wise(
        MESSAGE_START, headers, contents, MESSAGE_END + "\n", ""
    )
    char_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    span_ends = (
        char_offsets[1:]
        - len("\n")
        - np.repeat(char_offsets[chat_offsets[:-1]], np.diff(chat_offsets))
    )
    span_starts = span_ends - len(MESSAGE_END) - pc.utf8_length(contents).to_numpy()
    loss_spans = pa.StructArray.from_arrays(
        [span_starts[is_assistant], span_ends[is_assistant]], ["start", "end"]
    )

    start_id, end_id = (
        np.array(encoder.vocabulary_size + i, ID_TYPE).tobytes() for i in range(2)
    )
    encoded = encoder.encode(pa.concat_arrays([headers, contents, pa.array(["\n"])]))
    segments = [
        pc.binary_join_element_wise(start_id, encoded[: len(messages)], b""),
        pc.binary_join_element_wise(encoded[len(messages) : -1], end_id, b""),
        pa.repeat(encoded[-1], len(messages)),
    ]
    id_bytes, id_byte_offsets = flatten_bytes(
        pc.binary_join_element_wise(*segments, b"")
    )
    segment_lengths = (
        np.column_stack([byte_sizes(segment) for segment in segments])
        // ID_TYPE.itemsize
    )
    loss_mask = np.repeat(
        (is_assistant[:, None] & [False, True, False]).ravel(), segment_lengths.ravel()
    )
    chat_token_offsets = id_byte_offsets[chat_offsets] // ID_TYPE.itemsize
    return {
        "text": pc.binary_join(to_list_array(texts, chat_offsets), ""),
        "loss_spans": to_list_array(
            loss_spans, lengths_to_offsets(is_assistant)[chat_offsets]
        ),
        "input_ids": to_list_array(
            id_bytes.view(ID_TYPE).astype(np.int32), chat_token_offsets
        ),
        "loss_mask": to_list_array(loss_mask, chat_token_offsets),
    }
