"""Convert conversations to training examples: one per reply, with all preceding turns as context."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    left,
    length,
    lit,
    max_by,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``opening``, role, ``separator``, text, ``closing``.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of any
    of ``control_strings``. Escaping is reversible and prevents content from terminating or injecting a turn.
    """

    opening: str = "<|"
    separator: str = "|>\n"
    closing: str = "</s>\n"
    control_strings: tuple[str, ...] = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError("A control string needs two characters and no backslash.")
        for marker in (self.separator, self.closing):
            overlaps_itself = any(
                marker.startswith(marker[offset:]) for offset in range(1, len(marker))
            )
            if overlaps_itself or not any(
                control in marker for control in self.control_strings
            ):
                raise ValueError(
                    f"{marker!r} must contain a control string and must not end as it begins."
                )

    def escape(self, text: Column) -> Column:
        control_pattern = "|".join(map(re.escape, self.control_strings))
        return regexp_replace(text, rf"(?s)(?=\\|{control_pattern}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of ``(role, text)`` structs."""

        def parse_turn(raw_turn: Column) -> Column:
            parts = split(
                substr(raw_turn, lit(len(self.opening) + 1)),
                re.escape(self.separator),
                2,
            )
            return struct(
                self.unescape(parts[0]).alias("role"),
                self.unescape(parts[1]).alias("text"),
            )

        return transform(
            array_remove(split(formatted, re.escape(self.closing)), ""), parse_turn
        )


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    reply_role: str = "assistant",
    keep_unanswered: bool = False,
    turns_per_task: int = 1000,
) -> DataFrame:
    """Build one training example per reply in ``turns`` (columns ``conv_id``, ``turn``, ``role`` and ``text``).

    Each example has ``conv_id``; ``n_turns``; ``text``, all turns up to and including the reply; and a
    loss mask ``[loss_start, loss_end)``, in code points, that covers only the reply's text. With
    ``keep_unanswered``, a conversation that does not end in a reply produces an extra example with all
    of its turns and an empty mask.

    Null roles and texts are treated as empty strings. Turns are ordered by ``turn`` (nulls last), role and
    text, and duplicate rows count as separate turns. Rows with a null ``conv_id`` form one conversation.
    Other columns are ignored. Nothing is truncated, so each full conversation must fit in a single string.
    Output size is quadratic in conversation length, so conversations with more than ``turns_per_task``
    turns are expanded across multiple tasks. Empty input produces no examples.
    """
    turns = turns.select(
        "conv_id",
        "turn",
        *(
            coalesce(col(name).cast("string"), lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    numbered = turns.select(
        "conv_id",
        row_number().over(turn_window).cast("long").alias("n_turns"),
        (col("role") == reply_role).alias("is_reply"),
        "role",
        "text",
    )
    header = concat(
        lit(template.opening), template.escape(col("role")), lit(template.separator)
    )
    formatted = numbered.withColumn("text", template.escape(col("text")))
    formatted = formatted.withColumn(
        "written", concat(header, "text", lit(template.closing))
    )
    cumulative_window = (
        Window.partitionBy("conv_id")
        .orderBy("n_turns")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = formatted.withColumn(
        "end", F.sum(length("written")).over(cumulative_window)
    )

    # Format each conversation once, and slice out its examples only after the shuffle.
    loss_length = when(col("is_reply"), length("text")).otherwise(0)
    conversations = with_offsets.groupBy("conv_id").agg(
        array_join(
            sort_array(collect_list(struct("n_turns", "written")))["written"], ""
        ).alias("whole"),
        collect_list(
            struct("n_turns", "is_reply", "end", loss_length.alias("trainable"))
        ).alias("cuts"),
        count("*").alias("all_turns"),
    )
    if turns.groupBy("conv_id").count().filter(col("count") > turns_per_task).count():
        conversations = _distribute_conversations(conversations, turns_per_task)

    extra_turn = col("all_turns") if keep_unanswered else lit(0)
    cutoffs = F.filter(
        "cuts", lambda cutoff: cutoff["is_reply"] | (cutoff["n_turns"] == extra_turn)
    )
    loss_end = col("end") - len(template.closing)
    return conversations.select("conv_id", "whole", inline(cutoffs)).select(
        "conv_id",
        "n_turns",
        left("whole", col("end")).alias("text"),
        (loss_end - col("trainable")).alias("loss_start"),
        loss_end.alias("loss_end"),
    )


def summarize_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation counts and checksums from the examples to verify that formatting is lossless.

    ``n_turns`` and ``turns_sha256`` (over each turn's role, newline, text, newline) come from parsing the
    longest example. ``loss_chars`` and ``loss_sha256`` cover the unescaped text of all loss masks,
    concatenated in order. ``formatted_chars`` is the total length of all ``n_examples`` examples.
    """
    loss_text = substr(
        "text", col("loss_start") + 1, col("loss_end") - col("loss_start")
    )
    targets = sort_array(
        collect_list(struct("n_turns", template.unescape(loss_text).alias("target")))
    )
    conversations = examples.groupBy("conv_id").agg(
        template.parse(max_by("text", "n_turns")).alias("turns"),
        array_join(targets["target"], "").alias("loss"),
        F.sum(length("text")).alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
    serialized = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return conversations.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(serialized, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def _distribute_conversations(conversations: DataFrame, chunk_size: int) -> DataFrame:
    """Explode each conversation into one row per ``chunk_size`` elements of ``cuts`` and repartition to reduce skew."""
    partitions = int(
        conversations.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    chunks = conversations.withColumn(
        "first", explode(sequence(lit(1), size("cuts"), lit(chunk_size)))
    )
    return chunks.withColumn(
        "cuts", F.slice("cuts", col("first"), chunk_size)
    ).repartition(partitions, "conv_id", "first")
