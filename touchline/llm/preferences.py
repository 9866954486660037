"""Format pairs of a chosen and a rejected conversation for preference training.

The common prefix of turns is rendered once, as the prompt. The remaining turns on each side form a completion,
with a loss mask covering the assistant's text and its end-of-turn marker.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import CHUNK_BYTES
from touchline.llm.byte_bpe import encode_texts
from touchline.llm.expressions import let
from touchline.llm.ragged import Ragged, bounded_slices, lengths_to_offsets
from touchline.llm.tables import unique_column_name, sanitize_text
from touchline.llm.vocabulary import Vocabulary
from touchline.operators.keyed import lookup_join
from touchline.operators.ordered import with_row_numbers
from touchline.session import materialize


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as `turn_start`, its role, a newline, its text, `turn_end` and a newline."""

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    trained_role: str = "assistant"
    missing_role: str = "unknown"


def assemble_conversations(turns: DataFrame, turns_per_part: int = 1024) -> DataFrame:
    """Aggregate rows of `conv_id`, `turn`, `role` and `text` into `conv_id`, `part` and the ordered array `turns`.

    Conversations are split into zero-indexed parts of at most `turns_per_part` turns, which bounds row and task
    size regardless of how the turns are numbered. Rows are deduplicated, and ties on turn number are broken by
    role and text. A row with a null id or turn number becomes a single-turn conversation with a null part.
    Other columns are ignored, and empty input produces empty output.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be positive")
    entries = turns.select("conv_id", F.struct("turn", "role", "text").alias("entry"))
    has_keys = F.isnotnull("conv_id") & F.isnotnull("entry.turn")
    parts = _assign_parts(entries.where(has_keys), turns_per_part).groupBy(
        "conv_id", "part"
    )
    orphan_turns = (
        entries.where(~has_keys)
        .distinct()
        .select("conv_id", F.lit(None), F.array("entry"))
    )
    conversations = parts.agg(
        F.sort_array(F.collect_set("entry")).alias("turns")
    ).union(orphan_turns)
    return conversations.withColumn(
        "turns", F.transform("turns", lambda entry: entry.dropFields("turn"))
    )


def _assign_parts(entries: DataFrame, turns_per_part: int) -> DataFrame:
    """Add `part`. Only conversations that exceed one part need a distributed sort to assign row numbers."""
    oversized = materialize(
        entries.groupBy("conv_id").count().where(F.col("count") > turns_per_part)
    )
    first_part = F.lit(0).cast("bigint")
    if oversized.isEmpty():
        return entries.withColumn("part", first_part)
    numbered = with_row_numbers(
        entries.join(oversized, "conv_id", "left_semi").distinct(), entries.columns
    )
    first_rows = numbered.groupBy("conv_id").agg(F.min("row_no").alias("first_row_no"))
    part_expr = f"(row_no - first_row_no) div {turns_per_part}"
    split_entries = lookup_join(numbered, first_rows, ["conv_id"], "inner").selectExpr(
        *entries.columns, part_expr
    )
    return (
        entries.join(oversized, "conv_id", "left_anti")
        .withColumn("part", first_part)
        .union(split_entries)
    )


def format_preferences(
    pairs: DataFrame,
    chosen_column: str = "chosen",
    rejected_column: str = "rejected",
    template: ChatTemplate = ChatTemplate(),
    vocabulary: Vocabulary | None = None,
    part_columns: tuple[str, str] | None = None,
) -> DataFrame:
    """Add the prompt and both completions to rows that hold two arrays of turns, each with `role` and `text`.

    Adds or replaces these columns: `prompt_turns`, the number of turns in the common prefix; `prompt`;
    `<side>_text` and `<side>_mask` for each side, where the mask lists the spans to train on in code points with
    `end` exclusive; and `trainable`, true if both sides have such a span. Passing a vocabulary also adds
    `prompt_ids`, `<side>_ids` and `<side>_loss_mask`. The turn markers use the two ids after its last token id.

    A null conversation or text is treated as empty, and a null role defaults to the template's `missing_role`.
    Identical conversations have empty completions and are not trainable. A marker inside a role or text is escaped
    with a space after its first character to prevent turn injection. Nothing is truncated or dropped.

    Rows are independent pairs unless `part_columns` names the id and part columns from `assemble_conversations`.
    In that case the prompt ends at the first divergence across all parts, and later parts belong to the completions
    even where they match. Concatenating the per-part prompts and completions then reproduces those of the full pair.
    """
    cleaned = F.array(
        *(
            _clean_turns(F.col(name), template)
            for name in (chosen_column, rejected_column)
        )
    )
    split_column = unique_column_name(pairs, "parted")
    divergence_column = unique_column_name(pairs, "fork")
    after_divergence = F.lit(False)
    if part_columns:
        pairs = _with_first_part(
            pairs, cleaned[0] != cleaned[1], *part_columns, divergence_column
        )
        after_divergence = (
            F.col(part_columns[1]) > F.col(divergence_column)
        ).eqNullSafe(True)
    sections = {
        name: F.col(split_column)[name] for name in ("prompt", "chosen", "rejected")
    }

    columns = {
        "prompt_turns": F.size(sections["prompt"]),
        "prompt": _render_turns(sections["prompt"], template),
    }
    for side in ("chosen", "rejected"):
        columns[f"{side}_text"] = _render_turns(sections[side], template)
        columns[f"{side}_mask"] = _loss_mask_spans(sections[side], template)
    has_reply = [
        F.array_contains(sections[side].role, template.trained_role)
        for side in ("chosen", "rejected")
    ]
    columns["trainable"] = has_reply[0] & has_reply[1]
    if vocabulary:
        encoded = _encode(F.array(*sections.values()), template, vocabulary)
        columns["prompt_ids"] = encoded[0].ids
        for index, side in enumerate(("chosen", "rejected"), start=1):
            columns |= {
                f"{side}_ids": encoded[index].ids,
                f"{side}_loss_mask": encoded[index].trained,
            }
    split_turns = let(
        cleaned, lambda sides: _split_at_divergence(sides, after_divergence)
    )
    return (
        pairs.withColumn(split_column, split_turns)
        .withColumns(columns)
        .drop(split_column, divergence_column)
    )


def _with_first_part(
    pairs: DataFrame,
    condition: Column,
    id_column: str,
    part_column: str,
    output_column: str,
) -> DataFrame:
    """For multi-part pairs, add the lowest part number that satisfies `condition` as `output_column`.

    This requires an extra scan of the texts, so first check the ids to see whether any multi-part pairs exist.
    """
    multipart_ids = materialize(
        pairs.where(F.col(part_column) > 0).select(id_column).distinct()
    )
    if multipart_ids.isEmpty():
        return pairs.withColumn(output_column, F.lit(None))
    grouped = pairs.join(multipart_ids, id_column, "left_semi").groupBy(id_column)
    join_key = unique_column_name(pairs, f"{output_column}_of")
    first_parts = materialize(
        grouped.agg(F.min(F.when(condition, F.col(part_column)))).toDF(
            join_key, output_column
        )
    )
    return pairs.join(first_parts, F.col(id_column) == F.col(join_key), "left").drop(
        join_key
    )


def _clean_turns(turns: Column, template: ChatTemplate) -> Column:
    markers = (template.turn_start, template.turn_end)
    marker_start_pattern = "|".join(
        f"{re.escape(marker[0])}(?={re.escape(marker[1:])})" for marker in markers
    )

    def escape_markers(text: Column) -> Column:
        return F.regexp_replace(sanitize_text(text), marker_start_pattern, "$0 ")

    def clean_turn(turn: Column) -> Column:
        role = F.coalesce(turn.role, F.lit(template.missing_role))
        return F.struct(
            escape_markers(role).alias("role"), escape_markers(turn.text).alias("text")
        )

    return F.coalesce(F.transform(turns, clean_turn), F.array())


def _split_at_divergence(sides: Column, after_divergence: Column) -> Column:
    chosen, rejected = sides[0], sides[1]
    turn_matches = F.array_append(
        F.zip_with(chosen, rejected, lambda left, right: left.eqNullSafe(right)), False
    )
    return let(
        F.when(after_divergence, 1).otherwise(
            F.array_position(turn_matches, False).cast("int")
        ),
        lambda first_mismatch: F.struct(
            F.slice(chosen, 1, first_mismatch - 1).alias("prompt"),
            F.slice(chosen, first_mismatch, F.size(chosen)).alias("chosen"),
            F.slice(rejected, first_mismatch, F.size(rejected)).alias("rejected"),
        ),
    )


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    def render(turn: Column) -> Column:
        return F.concat(
            F.lit(template.turn_start),
            turn.role,
            F.lit("\n"),
            turn.text,
            F.lit(f"{template.turn_end}\n"),
        )

    return F.array_join(F.transform(turns, render), "")


def _loss_mask_spans(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.length + len(template.turn_start) + F.length(turn.role) + 1
        end = start + F.length(turn.text) + len(template.turn_end)
        with_span = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn.role == template.trained_role, with_span).otherwise(
            acc.spans
        )
        return F.struct((end + 1).alias("length"), spans.alias("spans"))

    initial = F.expr(
        "named_struct('length', 0, 'spans', cast(array() AS array<struct<start: int, end: int>>))"
    )
    return F.aggregate(turns, initial, accumulate_spans).spans


def _encode(
    conversations: Column, template: ChatTemplate, vocabulary: Vocabulary
) -> Column:
    """Tokenize each conversation in a row, returning its token `ids` and the `trained` loss mask."""

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            byte_offsets = lengths_to_offsets(
                pc.binary_length(batch.flatten().flatten().field("text")).to_numpy()
            )
            for chunk in bounded_slices(
                np.diff(byte_offsets[_offsets(batch.flatten())[_offsets(batch)]]),
                CHUNK_BYTES,
            ):
                encoded = _encode_conversations(
                    batch[chunk].flatten(), template, vocabulary
                )
                yield pa.ListArray.from_arrays(
                    pa.array(_offsets(batch[chunk]), pa.int32()), encoded
                )

    return F.arrow_udf(
        encode_batches, "array<struct<ids: array<int>, trained: array<boolean>>>"
    )(conversations)


def _encode_conversations(
    conversations: pa.Array, template: ChatTemplate, vocabulary: Vocabulary
) -> pa.Array:
    """Encode each turn as six separate segments so that no token crosses a loss mask boundary."""
    roles, texts = (
        field.cast(pa.string()) for field in conversations.flatten().flatten()
    )
    count = len(roles)
    vocab_size = len(vocabulary.token_bytes)
    encoded = encode_texts(
        pa.concat_arrays([roles, texts, pa.array(["\n"])]), vocabulary
    )
    marker_ids = np.array([vocab_size, vocab_size + 1], np.int32)
    lookup = Ragged(
        np.append(encoded.values, marker_ids),
        lengths_to_offsets(np.append(encoded.lengths, [1, 1])),
    )

    role, text, (newline, start, end) = (
        np.arange(count),
        np.arange(count) + count,
        range(2 * count, 2 * count + 3),
    )
    segments = lookup.take(
        np.column_stack(
            np.broadcast_arrays(start, role, newline, text, end, newline)
        ).ravel()
    )
    is_trained = np.outer(
        pc.equal(roles, template.trained_role), [False, False, False, True, True, False]
    ).ravel()
    offsets = segments.offsets[6 * _offsets(conversations)]
    columns = (segments.values, np.repeat(is_trained, segments.lengths))
    return pa.StructArray.from_arrays(
        [Ragged(values, offsets).to_lists() for values in columns], ["ids", "trained"]
    )


def _offsets(lists: pa.Array) -> np.ndarray:
    return lengths_to_offsets(lists.value_lengths().to_numpy())
