r"""Format conversations as training text with a loss mask, using only Spark expressions.

    <s>[SYS]be brief[/SYS][INST]hello[MORE]are you there?[/INST][REPLY]yes</s>

Consecutive turns with the same role are merged into one block, separated by ``[MORE]``. Other roles
are rendered as ``[ROLE]name[TEXT]...[/ROLE]``. Control strings inside a text are escaped with a
backslash after their first character, as in ``[\INST]``, and already escaped ones get an extra
backslash. This prevents turn injection and lets the turns be parsed back losslessly.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.llm.corpus import text_or_empty
from pricewright.operators.common.joins import broadcast_if_small
from pricewright.sources.scratch import materialize

SEGMENT_TURNS = 1024

_LOSS_ROLE = "assistant"
_BEGIN, _MORE = "<s>", "[MORE]"
_ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
_OTHER_NAME = "[ROLE]"
_OTHER_TEXT = "[TEXT]"
_OTHER_END = "[/ROLE]"
_OPEN_MARKERS = [opener for opener, _ in _ROLE_MARKERS.values()]
_CLOSE_MARKERS = [*(closer for _, closer in _ROLE_MARKERS.values()), _OTHER_END]
_CONTROL_STRINGS = [
    _BEGIN,
    _MORE,
    _OTHER_NAME,
    _OTHER_TEXT,
    *_OPEN_MARKERS,
    *_CLOSE_MARKERS,
]


def _regex_alternation(strings: Iterable[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, strings))})"


_CONTROL_SUFFIX_LOOKAHEAD = (
    rf"(?=\\*+{_regex_alternation(string[1:] for string in _CONTROL_STRINGS)})"
)


def escape_control_strings(text: Column) -> Column:
    """Escape every control string in the text."""
    return F.regexp_replace(text, rf"([<\[]){_CONTROL_SUFFIX_LOOKAHEAD}", r"$1\\")


def unescape_control_strings(text: Column) -> Column:
    """Reverse ``escape_control_strings``."""
    return F.regexp_replace(text, rf"([<\[])\\{_CONTROL_SUFFIX_LOOKAHEAD}", "$1")


def _open_marker(role: Column) -> Column:
    cases = (
        F.when(role == name, opener) for name, (opener, _) in _ROLE_MARKERS.items()
    )
    return F.coalesce(
        *cases,
        F.concat(F.lit(_OTHER_NAME), escape_control_strings(role), F.lit(_OTHER_TEXT)),
    )


def _close_marker(role: Column) -> Column:
    cases = (
        F.when(role == name, closer) for name, (_, closer) in _ROLE_MARKERS.items()
    )
    return F.coalesce(*cases, F.lit(_OTHER_END))


def _merged(turns: Column) -> Column:
    """Merge sorted turns into (role, escaped texts) blocks of consecutive same-role turns."""

    def append_turn(blocks: Column, turn: Column) -> Column:
        last_block = F.try_element_at(blocks, F.lit(-1))
        text = F.array(escape_control_strings(turn["text"]))
        extended_block = last_block.withField(
            "texts", F.concat(last_block["texts"], text)
        )
        new_block = F.struct(turn["role"].alias("role"), text.alias("texts"))
        return F.when(
            last_block["role"] == turn["role"],
            F.array_append(F.slice(blocks, 1, F.size(blocks) - 1), extended_block),
        ).otherwise(F.array_append(blocks, new_block))

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role:string,texts:array<string>>>"),
        append_turn,
    )


def _render_block_parts(block: Column, number: Column) -> Column:
    """Return each text of the block at index ``number``, with its markers and loss mask flag."""
    role = block["role"]
    last_idx = F.size(block["texts"]) - 1
    needs_open = (number > 0) | ~role.eqNullSafe(F.col("role_before"))
    needs_close = (number < F.size("blocks") - 1) | ~role.eqNullSafe(
        F.col("role_after")
    )
    return F.transform(
        block["texts"],
        lambda text, idx: F.struct(
            F.when((idx == 0) & needs_open, _open_marker(role))
            .otherwise(_MORE)
            .alias("before"),
            text.alias("text"),
            F.when((idx == last_idx) & needs_close, _close_marker(role))
            .otherwise("")
            .alias("after"),
            (role == _LOSS_ROLE).alias("is_learned"),
        ),
    )


def _compute_loss_spans(parts: Column, offset: Column) -> Column:
    def make_state(position: Column, spans: Column) -> Column:
        return F.struct(position.alias("position"), spans.alias("spans"))

    def update_state(acc: Column, part: Column) -> Column:
        start = acc["position"] + F.length(part["before"])
        end = start + F.length(part["text"])
        appended = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(part["is_learned"], appended).otherwise(acc["spans"])
        return make_state(end + F.length(part["after"]), spans)

    initial_state = make_state(
        offset, F.array().cast("array<struct<start:int,end:int>>")
    )
    return F.aggregate(parts, initial_state, update_state, lambda acc: acc["spans"])


def _with_turn_rank(turns: DataFrame) -> DataFrame:
    """Add ``rank``, the 0-based turn index within a conversation, even if it spans partitions."""
    position_cols = {
        "range": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    sorted_turns = materialize(
        turns.orderBy("conv_id", "entry").withColumns(position_cols)
    )
    by_partition = sorted_turns.groupBy(
        F.col("conv_id").alias("own_id"), F.col("range").alias("own_range")
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy("own_id").orderBy("own_range")
    ) - F.col("size")
    sizes = by_partition.agg(F.count("*").alias("size"), F.min("place").alias("first"))
    offsets = sizes.select(
        "own_id", "own_range", (preceding_count - F.col("first")).alias("shift")
    )
    join_cond = F.col("conv_id").eqNullSafe(F.col("own_id")) & (
        F.col("range") == F.col("own_range")
    )
    joined = sorted_turns.join(broadcast_if_small(materialize(offsets)), join_cond)
    return joined.select(
        *turns.columns, (F.col("place") + F.col("shift")).alias("rank")
    )


def _with_segments(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Add ``segment``: numbered from 1 in conversations over ``segment_turns`` turns, otherwise 0.

    Extra rows with a null entry carry the ``role_before`` and ``role_after`` of each segment.
    """
    turn_counts = turns.groupBy(F.col("conv_id").alias("long_id")).count()
    long_ids = materialize(
        turn_counts.filter(F.col("count") > segment_turns).select("long_id")
    )
    null_roles = dict.fromkeys(
        ["role_before", "role_after"], F.lit(None).cast("string")
    )
    unsegmented = turns.withColumns({"segment": F.lit(0).cast("bigint"), **null_roles})
    if long_ids.isEmpty():
        return unsegmented
    long_ids = broadcast_if_small(long_ids)
    is_long = F.col("conv_id").eqNullSafe(F.col("long_id"))
    ranked = _with_turn_rank(turns.join(long_ids, is_long, "left_semi"))
    segmented = ranked.withColumn("segment", F.expr(f"1 + rank div {segment_turns}"))

    def get_boundary_roles(position: int, offset: int, col_name: str) -> DataFrame:
        return segmented.filter(F.col("rank") % segment_turns == position).select(
            "conv_id",
            (F.col("segment") + offset).alias("segment"),
            F.col("entry.role").alias(col_name),
        )

    return (
        unsegmented.join(long_ids, is_long, "left_anti")
        .unionByName(segmented.drop("rank"), allowMissingColumns=True)
        .unionByName(
            get_boundary_roles(segment_turns - 1, 1, "role_before"),
            allowMissingColumns=True,
        )
        .unionByName(get_boundary_roles(0, -1, "role_after"), allowMissingColumns=True)
    )


def format_conversations(
    turns: DataFrame, segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as (conv_id, segment, formatted, loss_spans).

    Loss spans cover the assistant's texts, as 0-based, end-exclusive code point offsets relative to
    each row. A conversation normally produces one row, segment 0. One with more than
    ``segment_turns`` turns is sorted across partitions and split into segments of that size plus a
    remainder, numbered from 1. Concatenating them in order reproduces the unsegmented text exactly.

    Null texts and roles are treated as empty, null turn numbers sort last, and ties are broken by
    role and text. Duplicate rows count as separate turns, and rows with a null conv_id form a
    single conversation. Other columns are ignored, and empty input produces empty output.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role")
    entry = F.struct(
        F.col("turn").isNull().alias("is_last"), "turn", role, text_or_empty()
    )
    segments = _with_segments(
        turns.select("conv_id", entry.alias("entry")), segment_turns
    )
    blocks = _merged(F.sort_array(F.collect_list("entry")))
    boundary_roles = (F.max(name).alias(name) for name in ("role_before", "role_after"))
    aggregated = (
        segments.groupBy("conv_id", "segment")
        .agg(blocks.alias("blocks"), *boundary_roles)
        .filter(F.size("blocks") > 0)
        .withColumn("pieces", F.flatten(F.transform("blocks", _render_block_parts)))
    )
    prefix = F.when(F.col("segment") <= 1, _BEGIN).otherwise("")
    rendered = F.transform(
        "pieces", lambda x: F.concat(x["before"], x["text"], x["after"])
    )
    return aggregated.select(
        "conv_id",
        "segment",
        F.concat(prefix, F.array_join(rendered, "")).alias("formatted"),
        _compute_loss_spans(F.col("pieces"), F.length(prefix)).alias("loss_spans"),
    )


def _parse_block_turns(block: Column) -> Column:
    """Parse the turns of a block whose closing marker has been stripped."""
    cases = (
        F.when(block.startswith(opener), name)
        for name, (opener, _) in _ROLE_MARKERS.items()
    )
    custom_role = F.substr(
        F.substring_index(block, _OTHER_TEXT, 1), F.lit(len(_OTHER_NAME) + 1)
    )
    role = F.when(
        ~block.startswith(_MORE),
        F.coalesce(*cases, unescape_control_strings(custom_role)),
    )
    body = F.split(block, _regex_alternation([*_OPEN_MARKERS, _OTHER_TEXT, _MORE]), 2)[
        1
    ]
    return F.transform(
        F.split(body, re.escape(_MORE)),
        lambda text: F.struct(
            role.alias("role"), unescape_control_strings(text).alias("text")
        ),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into an array of (role, text) turns.

    When parsing a single segment, turns that continue the previous segment's block get a null role.
    """
    blocks = F.split(
        F.regexp_replace(formatted, f"^{_BEGIN}", ""),
        _regex_alternation(_CLOSE_MARKERS),
    )
    return F.flatten(F.transform(F.array_remove(blocks, ""), _parse_block_turns))


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss spans, unescaped and concatenated."""

    def extract_span(span: Column) -> Column:
        return unescape_control_strings(
            F.substr(formatted, span["start"] + 1, span["end"] - span["start"])
        )

    return F.array_join(F.transform(loss_spans, extract_span), "")


def audit_conversations(segments: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute checksums for reconciliation with the source.

    Returns conv_id, n_turns, turns_sha256 (over role, line feed, text, line feed for each turn),
    loss_chars, loss_sha256 and formatted_chars. SHA-256 cannot be combined from partial results,
    so unlike formatting, this requires each conversation to fit in a single task.
    """
    lines = F.transform(
        parse_turns(F.col("formatted")),
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    loss_text = extract_loss_text(F.col("formatted"), F.col("loss_spans"))
    part = F.struct("segment", "formatted", loss_text.alias("learned")).alias("part")
    parts_df = segments.select("conv_id", part)
    is_segmented = F.col("part.segment") > 0
    sorted_parts = F.sort_array(F.collect_list("part")).alias("parts")
    reassembled = parts_df.filter(is_segmented).groupBy("conv_id").agg(sorted_parts)
    conversations = (
        reassembled.union(
            parts_df.filter(~is_segmented).select("conv_id", F.array("part"))
        )
        .withColumn("formatted", F.array_join("parts.formatted", ""))
        .withColumns(
            {"lines": lines, "formatted_chars": F.length("formatted").cast("bigint")}
        )
    )
    all_lines = F.col("lines")
    all_loss_text = F.array_join("parts.learned", "")
    return conversations.select(
        "conv_id",
        F.size(all_lines).cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(all_lines, ""), 256).alias("turns_sha256"),
        F.length(all_loss_text).cast("bigint").alias("loss_chars"),
        F.sha2(all_loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )
