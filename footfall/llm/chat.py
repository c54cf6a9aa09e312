"""Format conversations as training windows within a token budget.

Spans of whole turns are selected using prefix sums of their token counts. Each window starts with
the conversation's system turn and a limited amount of history. Repeated turns are context only, so
every assistant turn contributes to the loss exactly once.

Each window depends on where the previous one ended. To spread long conversations across tasks, a
window boundary is forced every ``section_turns`` turns and each section is formatted independently.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, batched, groupby
from operator import itemgetter

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from footfall.llm.chat_template import ASSISTANT, BEGIN, END, SYSTEM, Turn, render_turn
from footfall.llm.frames import (
    MEGABYTE,
    Batches,
    Columns,
    map_batches,
    iter_chunks,
    sanitize_text,
)
from footfall.llm.tokens import read_tokenizer
from footfall.operators.keys import broadcast_if_small, null_safe_join, salted_join
from footfall.operators.ordering import add_row_numbers
from footfall.session import get_shuffle_partitions
from footfall.tables.scratch import materialize

_WINDOW_SCHEMA = (
    "conv_id long, first_turn long, n_context int, text string, "
    "loss_spans array<struct<start int, end int>>, input_ids array<int>, loss_mask array<boolean>, "
    "over_budget boolean"
)
_WINDOW_BATCH_SIZE = 256


@dataclass(frozen=True)
class WindowSettings:
    """Per-window token ``budget``, with history limits in both turns and tokens."""

    budget: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    section_turns: int = 1024


def build_chat_windows(
    conversations_df: DataFrame,
    rules: WindowSettings = WindowSettings(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return one row per window from turns with ``conv_id``, ``turn``, ``role`` and ``text``.

    A window's ``text`` begins with ``n_context`` repeated turns. ``first_turn`` is the zero-based
    index of the first new turn and orders the windows of a conversation. ``loss_spans`` holds the
    code point ranges of the new assistant texts. ``loss_mask`` marks their ``input_ids``, including
    each end token so that the model learns to stop. Turns are never truncated: a turn that does not
    fit alongside the system turn gets its own window, flagged ``over_budget``.

    Turns are ordered by ``turn`` (nulls last), with ties broken by role and text. Duplicate rows
    are kept as separate turns. A null role or text is treated as empty, and rows with a null
    ``conv_id`` form one conversation. Only a leading system turn is repeated in every window. Empty
    input produces no windows. The tokenizer is a SentencePiece model and defaults to
    ``$TOKENIZER_DIR/piece_bpe_32k.model``.
    """
    spark = conversations_df.sparkSession
    model = spark.sparkContext.broadcast(
        read_tokenizer(tokenizer_path, "piece_bpe_32k.model")
    )
    turns_df = conversations_df.select(
        F.col("conv_id").cast("long"), "turn", sanitize_text("role"), sanitize_text()
    )
    order_by = [F.asc_nulls_last("turn"), "role", "text"]
    sections_df = (
        _assign_sections(turns_df, order_by, rules)
        .repartition(get_shuffle_partitions(spark), "conv_id", "section")
        .sortWithinPartitions("conv_id", "section", F.desc("carried"), *order_by)
    )
    return map_batches(
        sections_df.drop("turn"),
        partial(_format_sections, model, rules),
        _WINDOW_SCHEMA,
    )


def _assign_sections(
    turns_df: DataFrame, order_by: list, rules: WindowSettings
) -> DataFrame:
    """Assign each turn a ``section``, copying context into later sections as ``carried`` rows."""
    turn_counts_df = (
        turns_df.groupBy("conv_id").count().filter(F.col("count") > rules.section_turns)
    )
    long_ids_df = materialize(turn_counts_df.select("conv_id"), "long-chats")
    num_long_convs = long_ids_df.count()
    long_ids_df = broadcast_if_small(long_ids_df, num_long_convs)
    single_section_cols = {"section": F.lit(0).cast("long"), "carried": F.lit(False)}
    short_convs_df = null_safe_join(
        turns_df, long_ids_df, ["conv_id"], "left_anti"
    ).withColumns(single_section_cols)
    if num_long_convs == 0:
        return short_convs_df
    long_convs_df = null_safe_join(turns_df, long_ids_df, ["conv_id"], "left_semi")
    numbered_df = add_row_numbers(long_convs_df, ["conv_id", *order_by], "number")
    return short_convs_df.unionByName(
        _split_into_sections(numbered_df, rules).select(*short_convs_df.columns)
    )


def _split_into_sections(numbered_df: DataFrame, rules: WindowSettings) -> DataFrame:
    conv_stats_df = numbered_df.groupBy("conv_id").agg(
        F.min("number").alias("first"), F.count("*").alias("turns")
    )
    joined_df = salted_join(numbered_df, conv_stats_df, ["conv_id"], ["number"])
    position = F.col("number") - F.col("first")
    is_system_prompt = (position == 0) & (F.col("role") == SYSTEM)
    last_context_position = F.when(~is_system_prompt, position + rules.history_turns)
    first_section = F.floor(position / rules.section_turns)
    last_section = F.floor(
        F.least(last_context_position, F.col("turns") - 1) / rules.section_turns
    )
    exploded_df = joined_df.withColumn(
        "section", F.explode(F.sequence(first_section, last_section))
    )
    return exploded_df.withColumn("carried", F.col("section") > first_section)


def select_window_spans(
    token_counts: Sequence[int],
    first_new_turn: int,
    has_system_prompt: bool,
    rules: WindowSettings,
) -> Iterator[tuple[list[int], range]]:
    """Yield the indices of each window's context turns and new turns.

    Turns before ``first_new_turn`` are context only. If ``has_system_prompt`` is true, turn 0 is
    included in every window.
    """
    prefix_sums = [0, *accumulate(token_counts)]
    start = first_new_turn
    while start < len(token_counts):
        num_pinned = int(has_system_prompt and start > 0)
        # Reserve one token for BOS.
        available_tokens = rules.budget - 1 - prefix_sums[num_pinned]
        history_budget = max(
            0, min(rules.history_tokens, available_tokens - token_counts[start])
        )
        history_start = max(
            num_pinned,
            start - rules.history_turns,
            bisect_left(prefix_sums, prefix_sums[start] - history_budget),
        )
        stop = max(
            start + 1,
            bisect_right(prefix_sums, prefix_sums[history_start] + available_tokens)
            - 1,
        )
        yield [*range(num_pinned), *range(history_start, start)], range(start, stop)
        start = stop


class _RenderedTurn:
    """A turn's opening delimiter, content and closing delimiter, as text and as token IDs."""

    def __init__(self, turn: Turn, tokenizer: SentencePieceProcessor):
        self.role = turn.role
        self.parts = render_turn(turn)
        self.ids = [
            [tokenizer.eos_id()] if part == END else tokenizer.encode(part)
            for part in self.parts
        ]
        self.size = sum(map(len, self.ids))


def _format_sections(
    model: Broadcast, rules: WindowSettings, batches: Batches
) -> Iterator[Columns]:
    tokenizer = SentencePieceProcessor(model_proto=model.value)
    rows = (
        row
        for chunk in iter_chunks(batches, "text", MEGABYTE)
        for row in chunk.to_pylist()
    )
    sections = groupby(rows, itemgetter("conv_id", "section"))
    windows = (
        w
        for _, group in sections
        for w in _iter_section_windows(list(group), tokenizer, rules)
    )
    for batch in batched(windows, _WINDOW_BATCH_SIZE):
        yield {name: [window[name] for window in batch] for name in batch[0]}


def _iter_section_windows(
    rows: list[dict], tokenizer: SentencePieceProcessor, rules: WindowSettings
):
    turns = [_RenderedTurn(Turn(row["role"], row["text"]), tokenizer) for row in rows]
    num_carried = sum(row["carried"] for row in rows)
    first_turn = rows[0]["section"] * rules.section_turns - num_carried
    # A carried system turn may be ordinary history. It is the system prompt only if it is at
    # position 0 or lies beyond the history limit.
    has_system_prompt = turns[0].role == SYSTEM and (
        first_turn == 0 or num_carried > rules.history_turns
    )
    for context, new_turns in select_window_spans(
        [turn.size for turn in turns], num_carried, has_system_prompt, rules
    ):
        window = _window(
            [turns[i] for i in (*context, *new_turns)], len(context), tokenizer.bos_id()
        )
        yield window | {
            "conv_id": rows[0]["conv_id"],
            "first_turn": first_turn + new_turns.start,
            "over_budget": len(window["input_ids"]) > rules.budget,
        }


def _window(turns: list[_RenderedTurn], n_context: int, bos_id: int) -> dict:
    text = BEGIN
    loss_spans = []
    input_ids = [bos_id]
    loss_mask = [False]
    for i, turn in enumerate(turns):
        is_target = i >= n_context and turn.role == ASSISTANT
        opening, content, closing = turn.parts
        if is_target:
            start = len(text) + len(opening)
            loss_spans.append({"start": start, "end": start + len(content)})
        text += opening + content + closing
        for part_ids, in_loss in zip(turn.ids, (False, is_target, is_target)):
            input_ids += part_ids
            loss_mask += [in_loss] * len(part_ids)
    return {
        "n_context": n_context,
        "text": text,
        "loss_spans": loss_spans,
        "input_ids": input_ids,
        "loss_mask": loss_mask,
    }
