"""Encoding of conversations as token IDs with a loss mask.

Roles and texts are tokenized separately, and their delimiters are inserted as reserved IDs above
the vocabulary. This prevents special-token injection and ensures no token spans a mask boundary.
"""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from stampcard.llm.buffers import (
    split_batches,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from stampcard.llm.tokenizing import (
    BATCH_BYTES,
    library_encoder,
    broadcast_cached_loader,
)

PART_KEY_SCHEMA = "conv_id long, first_turn long, part long"


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as start marker, role, separator, text and end marker.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of every marker and ``foreign`` control string. The loss mask covers the text and
    end marker of each ``trained_role`` turn.
    """

    markers: tuple[str, str, str] = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
    foreign: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        if any(
            len(token) < 2 or "\\" in token for token in self.markers + self.foreign
        ):
            raise ValueError(
                "a control string needs two characters and may hold no backslash"
            )

    def escape(self, content: Column) -> Column:
        pattern = "|".join(map(re.escape, ("\\", *self.markers, *self.foreign)))
        return F.regexp_replace(
            F.coalesce(content, F.lit("")), f"(?s)(?={pattern}).", r"$0\\"
        )

    @staticmethod
    def unescape(content: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", content)


class ChatCodec:
    """Encodes turns as token IDs and decodes them. The tokenizer must decode losslessly."""

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._encoder = library_encoder(tokenizer_json)
        self.first_reserved = self._tokenizer.get_vocab_size()

    def assemble(
        self, conversations: pa.ListArray, trained_role: str
    ) -> tuple[pa.Array, pa.Array]:
        """Return the token IDs and loss mask for each list of escaped turns."""
        turns = conversations.flatten()
        role_ids, role_offsets = self._encoder.encode(turns.field("role"))
        text_ids, text_offsets = self._encoder.encode(turns.field("text"))
        turn_offsets = role_offsets + text_offsets + 3 * np.arange(len(turns) + 1)
        start_pos = turn_offsets[:-1]
        end_pos = turn_offsets[1:] - 1
        sep_pos = start_pos + 1 + np.diff(role_offsets)

        ids = np.empty(turn_offsets[-1], np.int32)
        ids[concat_ranges(start_pos + 1, np.diff(role_offsets))] = role_ids
        ids[concat_ranges(sep_pos + 1, np.diff(text_offsets))] = text_ids
        ids[start_pos], ids[sep_pos], ids[end_pos] = self.first_reserved + np.arange(3)

        is_trained = pc.equal(turns.field("role"), trained_role).to_numpy(
            zero_copy_only=False
        )
        mask_deltas = np.zeros(len(ids) + 1, np.int8)
        mask_deltas[sep_pos[is_trained] + 1], mask_deltas[end_pos[is_trained] + 1] = (
            1,
            -1,
        )
        mask = np.cumsum(mask_deltas[:-1], dtype=np.int8) > 0
        offsets = turn_offsets[
            lengths_to_offsets(conversations.value_lengths().to_numpy())
        ]
        return build_list_array(ids, offsets), build_list_array(mask, offsets)

    def segments(self, ids: np.ndarray) -> list[str]:
        """Decode and unescape the text segment before each reserved ID."""
        marker_pos = np.flatnonzero(ids >= self.first_reserved)
        segment_ids = (
            part[:-1].tolist() for part in np.split(ids, marker_pos + 1)[:-1]
        )
        decoded = (
            self._tokenizer.decode(part, skip_special_tokens=False)
            for part in segment_ids
        )
        return list(map(ChatTemplate.unescape, decoded))


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 512,
) -> DataFrame:
    """Build conversation ``text``, ``ids`` and ``loss_mask`` from conv_id, turn, role and text.

    Conversations are split into one row per ``part_turns`` turn numbers, so very long ones are
    spread across tasks. To reassemble one, order by ``first_turn`` (nulls last) and ``part``.

    Every input row is a turn, including duplicates. Null turn numbers sort last, and ties are
    broken by role and text. A null role or text is treated as empty. Rows with a null ``conv_id``
    form one conversation. Other columns are ignored, and empty input gives an empty result.
    """
    get_codec = broadcast_cached_loader(turns.sparkSession, tokenizer_path, ChatCodec)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES // 4):
            ids, mask = get_codec().assemble(batch["turns"], template.trained_role)
            output = batch.drop_columns("turns")
            yield output.append_column("ids", ids).append_column("loss_mask", mask)

    def render_turn(turn: Column) -> Column:
        start_marker, sep_marker, end_marker = map(F.lit, template.markers)
        return F.concat(
            start_marker, turn["role"], sep_marker, turn["text"], end_marker
        )

    df = turns.selectExpr(
        "bigint(conv_id) AS conv_id", "bigint(turn) AS turn", "role", "text"
    )
    turn_window = Window.partitionBy("conv_id", "stretch").orderBy(
        "turn", "role", "text"
    )
    escaped_cols = [
        template.escape(F.col(name)).alias(name) for name in ("role", "text")
    ]
    parts = (
        df.withColumn("stretch", F.expr(f"turn DIV {part_turns}"))
        .withColumn("place", F.row_number().over(turn_window) - 1)
        .groupBy("conv_id", "stretch", F.expr(f"place DIV {part_turns}").alias("part"))
        .agg(
            F.min("turn").alias("first_turn"),
            F.sort_array(F.collect_list(F.struct("place", *escaped_cols))).alias(
                "turns"
            ),
        )
    )
    text = F.concat_ws("", F.transform("turns", render_turn)).alias("text")
    return parts.select("conv_id", "first_turn", "part", text, "turns").mapInArrow(
        encode_batches,
        f"{PART_KEY_SCHEMA}, text string, ids array<int>, loss_mask array<boolean>",
    )


def decode_conversations(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's token IDs into ``turns``, and those in the loss mask into ``loss_text``."""
    get_codec = broadcast_cached_loader(
        formatted.sparkSession, tokenizer_path, ChatCodec
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, loss_texts = [], []
            for ids, mask in zip(batch["ids"], batch["loss_mask"], strict=True):
                segments = get_codec().segments(ids.values.to_numpy())
                role_text_pairs = zip(segments[1::3], segments[2::3], strict=True)
                turns.append(
                    [{"role": role, "text": text} for role, text in role_text_pairs]
                )
                loss_ids = ids.values.filter(mask.values).to_numpy()
                loss_texts.append("".join(get_codec().segments(loss_ids)))
            output = batch.drop_columns(["ids", "loss_mask"]).append_column(
                "turns", pa.array(turns)
            )
            yield output.append_column("loss_text", loss_texts)

    n_chars = F.length("text").alias("formatted_chars")
    parts = formatted.select(
        "conv_id", "first_turn", "part", n_chars, "ids", "loss_mask"
    )
    return parts.mapInArrow(
        decode_batches,
        f"{PART_KEY_SCHEMA}, formatted_chars int, turns array<struct<role: string, text: string>>, "
        "loss_text string",
    )


def _compute_digests(conv_id: int | None, parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    row = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        for turn in part["turns"]:
            turns_hash.update(f"{turn['role']}\n{turn['text']}\n".encode())
        loss_hash.update(part["loss_text"].encode())
        row["n_turns"] += len(part["turns"])
        row["loss_chars"] += len(part["loss_text"])
        row["formatted_chars"] += part["formatted_chars"]
    return row | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def audit_conversations(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests to validate an export.

    Both are derived from the output of ``decode_conversations``. Hashing is sequential, so a
    conversation's parts are streamed through a single task, one at a time.
    """
    schema = StructType.fromDDL(
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long"
    )
    arrow_schema = to_arrow_schema(schema)

    def hash_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parts = (part.as_py() for batch in batches for part in batch.to_struct_array())
        rows = (
            _compute_digests(*group)
            for group in groupby(parts, lambda part: part["conv_id"])
        )
        while chunk := list(islice(rows, 1024)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return (
        decode_conversations(formatted, tokenizer_path)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_last("first_turn"), "part")
        .mapInArrow(hash_conversations, schema)
    )
