"""Vectorized chat template formatting, and parsing of the formatted output.

Each turn has five segments: three template markers, the role and the text. For each batch of turns, NumPy
converts the segment lengths to offsets and scatters the bytes of each segment type into one preallocated Arrow
buffer. No intermediate strings are built per turn or per conversation.

Conversations are split into parts by turn number range, so a very long one is distributed across many tasks and
rows. Concatenating the parts in order gives the full conversation; a typical conversation has a single part.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, row_number
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanewise.functions.columns import column, build_struct
from lanewise.llm.batches import (
    get_byte_buffer,
    lengths_to_offsets,
    expand_ranges,
    sanitize_utf8,
    iter_slices,
    struct_array,
)

_PART_COLUMNS = (
    "part bigint, overflow bigint, is_whole boolean, n_turns bigint, formatted string,"
    " loss_spans array<struct<start: bigint, stop: bigint>>"
)
_DIGEST_COLUMNS = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
_DIGESTS_PER_BATCH = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """A template that formats each turn as ``turn_start``, role, ``header_end``, text and ``turn_end``.

    Roles and texts are escaped by doubling ``escape`` and inserting it after the first character of each string in
    ``controls``. No control strings remain, so neither a parser nor a tokenizer can mistake content for markers.
    """

    turn_start: str = "<s>[ROLE]"
    header_end: str = "[/ROLE]\n"
    turn_end: str = "</s>\n"
    controls: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[ROLE]",
        "[/ROLE]",
        "[INST]",
        "[/INST]",
    )
    escape: str = "␛"

    def __post_init__(self) -> None:
        markers = (self.turn_start, self.header_end, self.turn_end, *self.controls)
        if len(self.escape) != 1 or any(
            self.escape in marker or len(marker) < 2 for marker in markers
        ):
            raise ValueError(
                "the escape is one character; markers and controls have two or more, and not that one"
            )
        if not (
            self.header_end.startswith(self.controls)
            and self.turn_end.startswith(self.controls)
        ):
            raise ValueError("header_end and turn_end must start with a control string")
        for first, second in product(self.controls, repeat=2):
            if any(
                second.startswith(first[pos:]) or second in first[pos:]
                for pos in range(1, len(first))
            ):
                raise ValueError(
                    f"the control strings {first!r} and {second!r} can overlap"
                )

    def escaped(self, texts: pa.Array) -> pa.Array:
        """Escape all control strings and escape characters in the texts."""
        texts = pc.replace_substring(texts, self.escape, 2 * self.escape)
        for control in self.controls:
            texts = pc.replace_substring(
                texts, control, control[0] + self.escape + control[1:]
            )
        return texts

    def unescaped(self, text: str) -> str:
        """Restore the original text from its escaped form."""
        return (
            re.sub(f"{re.escape(self.escape)}(.)", r"\1", text, flags=re.DOTALL)
            if self.escape in text
            else text
        )

    def turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse a formatted conversation, yielding the unescaped role and text of each turn."""
        position = 0
        while position < len(formatted):
            if not formatted.startswith(self.turn_start, position):
                raise ValueError(f"no turn starts at character {position}")
            role_start = position + len(self.turn_start)
            role_stop = formatted.index(self.header_end, role_start)
            text_start = role_stop + len(self.header_end)
            text_stop = formatted.index(self.turn_end, text_start)
            yield self.unescaped(formatted[role_start:role_stop]), self.unescaped(
                formatted[text_start:text_stop]
            )
            position = text_stop + len(self.turn_end)


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Iterable[str] = ("assistant",),
    turns_per_part: int = 1024,
    id_col: str = "conv_id",
) -> DataFrame:
    """Apply a chat template to rows with a conversation ID, ``turn``, ``role`` and ``text``.

    Returns the ID, ``part``, ``overflow``, ``is_whole`` (the row contains the entire conversation), ``n_turns``,
    ``formatted`` and ``loss_spans``. Each row has at most ``turns_per_part`` turns. A part that exceeds this limit
    because of duplicate turn numbers continues in additional rows, numbered by ``overflow``.

    Loss spans cover the texts of ``trained_roles``, as code point offsets into ``formatted``. Null roles and texts
    are treated as empty. Null turn numbers sort last, in a null part, and rows with a null ID form one conversation.
    Ties are broken by role and text, and duplicate rows are kept. Other columns are ignored. An empty input
    produces an empty result.
    """
    # Wrap the join key in a struct so the join is null-safe for IDs and parts.
    key = build_struct(
        id=column(id_col), part=floor(col("turn") / turns_per_part).cast("bigint")
    )
    keyed_df = turns_df.select(
        key.alias("key"),
        "turn",
        sanitize_utf8("role").alias("role"),
        sanitize_utf8("text").alias("text"),
    )
    sort_cols = [col("turn").asc_nulls_last(), "role", "text"]
    # The join, window and final sort share one shuffle, and the sort preserves the order of duplicate rows.
    sorted_df = (
        keyed_df.join(
            _find_multipart_conversations(keyed_df, turns_per_part), "key", "left"
        )
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("key").orderBy(*sort_cols)) - 1,
        )
        .sortWithinPartitions("key", *sort_cols)
        .select(
            "key.*",
            "role",
            "text",
            floor(col("place") / turns_per_part).alias("overflow"),
            col("is_divided").isNull().alias("is_whole"),
            (col("place") % turns_per_part == 0).alias("opens"),
            col("role").isin(list(trained_roles)).alias("trained"),
        )
    )
    schema = StructType([sorted_df.schema["id"], *StructType.fromDDL(_PART_COLUMNS)])

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _assemble_parts(batch, template)
            for batch in _align_batches_to_parts(batches)
        )

    return sorted_df.mapInArrow(assemble, schema).withColumnRenamed("id", id_col)


def compute_chat_digests(
    parts_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    id_col: str = "conv_id",
) -> DataFrame:
    """Compute counts and checksums for each conversation from the ``formatted`` text and ``loss_spans`` of its parts.

    ``turns_sha256`` hashes the role and text of all ``n_turns`` turns, each followed by a newline; ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text in the loss spans. Single-part conversations are hashed map-side, so
    only multipart text is shuffled. SHA-256 is sequential, so each multipart conversation is hashed by a single
    task, which streams the parts instead of loading them all into memory.
    """
    df = parts_df.select(
        column(id_col).alias("id"),
        "part",
        "overflow",
        "is_whole",
        "formatted",
        "loss_spans",
    )
    digest_type = StructType.fromDDL(_DIGEST_COLUMNS)
    map_schema = df.schema.toNullable().add("digest", digest_type)
    output_schema = StructType([df.schema["id"], *digest_type])
    return (
        df.mapInArrow(
            partial(_digest_single_part_chats, template, to_arrow_schema(map_schema)),
            map_schema,
        )
        .repartition("id")
        .sortWithinPartitions("id", col("part").asc_nulls_last(), "overflow")
        .mapInArrow(
            partial(_digest_batches, template, to_arrow_schema(output_schema)),
            output_schema,
        )
        .withColumnRenamed("id", id_col)
    )


def _find_multipart_conversations(
    keyed_df: DataFrame, turns_per_part: int
) -> DataFrame:
    """Return the keys of conversations that need multiple rows; the window runs on per-part counts, not text."""
    rows_needed = F.sum(ceil(col("count") / turns_per_part)).over(
        Window.partitionBy("key.id")
    )
    return (
        keyed_df.groupBy("key")
        .count()
        .select("key", (rows_needed > 1).alias("is_divided"))
        .where("is_divided")
    )


def _align_batches_to_parts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows on part boundaries, buffering the last part of each batch until it is complete."""
    buffered = []
    for batch in batches:
        part_starts = pc.indices_nonzero(batch["opens"])
        if len(part_starts) and (buffered or len(part_starts) > 1):
            last_start = part_starts[-1].as_py()
            yield pa.concat_batches([*buffered, batch[:last_start]])
            buffered, batch = [], batch[last_start:]
        buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)


def _assemble_parts(turns: pa.RecordBatch, template: ChatTemplate) -> pa.RecordBatch:
    def repeat(marker: str) -> pa.Array:
        return pa.repeat(marker, len(turns))

    roles = template.escaped(turns["role"])
    texts = template.escaped(turns["text"])
    segments = [
        repeat(template.turn_start),
        roles,
        repeat(template.header_end),
        texts,
        repeat(template.turn_end),
    ]
    byte_lengths = np.column_stack([pc.binary_length(segment) for segment in segments])
    byte_offsets = lengths_to_offsets(byte_lengths.ravel())
    byte_starts = byte_offsets[:-1].reshape(byte_lengths.shape)

    buffer = pa.allocate_buffer(byte_offsets[-1])
    target = np.frombuffer(buffer, np.uint8)
    for index, segment in enumerate(segments):
        rows = slice(0, 0)
        for chunk in iter_slices(segment):
            rows = slice(rows.stop, rows.stop + len(chunk))
            target[
                expand_ranges(byte_starts[rows, index], byte_lengths[rows, index])
            ] = get_byte_buffer(chunk)

    part_starts = pc.indices_nonzero(turns["opens"])
    bounds = np.append(part_starts.to_numpy().astype(np.int64), len(turns))
    part_offsets = pa.array(byte_offsets[len(segments) * bounds], pa.int32())
    formatted = pa.StringArray.from_buffers(
        len(part_starts), part_offsets.buffers()[1], buffer
    )

    char_offsets = lengths_to_offsets(
        np.column_stack([pc.utf8_length(segment) for segment in segments]).ravel()
    )
    char_starts = char_offsets[:-1].reshape(byte_lengths.shape)
    char_starts = char_starts - np.repeat(
        char_starts[bounds[:-1], :1], np.diff(bounds), axis=0
    )
    loss_rows = np.flatnonzero(turns["trained"].to_numpy(zero_copy_only=False))
    spans = struct_array(
        start=char_starts[loss_rows, -2], stop=char_starts[loss_rows, -1]
    )
    return pa.record_batch(
        {
            **{
                name: turns[name].take(part_starts)
                for name in ("id", "part", "overflow", "is_whole")
            },
            "n_turns": np.diff(bounds),
            "formatted": formatted,
            "loss_spans": pa.ListArray.from_arrays(
                pa.array(np.searchsorted(loss_rows, bounds), pa.int32()), spans
            ),
        }
    )


def _digest_single_part_chats(
    template: ChatTemplate, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def maybe_digest(part: dict) -> dict:
        return (
            {"id": part["id"], "digest": _digest([part], template)}
            if part["is_whole"]
            else part
        )

    return (
        pa.RecordBatch.from_pylist(
            [maybe_digest(part) for part in batch.to_pylist()], schema
        )
        for batch in batches
    )


def _digest_batches(
    template: ChatTemplate, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    digests = (
        {"id": conv_id, **_digest(group, template)}
        for conv_id, group in groupby(parts, itemgetter("id"))
    )
    while chunk := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _digest(parts: Iterable[dict], template: ChatTemplate) -> dict[str, object]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        if precomputed_digest := part.get("digest"):
            return precomputed_digest
        counts["formatted_chars"] += len(part["formatted"])
        for role, text in template.turns(part["formatted"]):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            text = template.unescaped(part["formatted"][span["start"] : span["stop"]])
            counts["loss_chars"] += len(text)
            loss_hash.update(text.encode())
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
