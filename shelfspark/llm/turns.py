"""Number conversation turns and split conversations into segments of bounded length.

Each turn is shuffled as a 128-bit digest and a word count. No step collects a long conversation
into a single task, so the input can be arbitrarily skewed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    col,
    collect_list,
    concat,
    concat_ws,
    isnotnull,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from shelfspark.llm.corpus import text_or_empty
from shelfspark.llm.prefix_intervals import DIGEST_BYTES
from shelfspark.operators.joins import lookup_join
from shelfspark.operators.numbering import with_positions
from shelfspark.storage import Scratch, stored

# Conversations with up to this many turns are sorted in one task, and longer ones across several.
# This does not affect results.
MAX_TURNS_PER_TASK = 1 << 12

_TURN_ORDER_COLUMNS = ("turn", "tie_break")
_NUMBERED_TURN_COLUMNS = ("conv_id", "position", "digest", "words")


def number_turns(
    turns: DataFrame, max_turns_per_task: int = MAX_TURNS_PER_TASK
) -> DataFrame:
    """Return each turn's ``conv_id``, zero-based ``position`` in it, ``digest`` and ``words``.

    Reads ``conv_id, turn, role, text`` and ignores other columns. A null role or text is treated as
    empty, and long texts are processed in full. Null turn numbers sort first, ties are broken by
    role and text, and duplicate rows count as separate turns. Rows with a null ``conv_id`` are
    dropped, and empty input returns no rows.
    """
    normalized = normalize_turns(turns).filter(isnotnull("conv_id"))
    normalized = normalized.withColumn("slot", struct("conv_id", "turn"))
    with Scratch(turns.sparkSession, "turns") as scratch:
        duplicate_keys = scratch.keep(
            normalized.groupBy("slot").count().filter("count > 1"), "tied"
        )
        hashed_turns = lookup_join(normalized, duplicate_keys, "slot").select(
            "conv_id",
            "turn",
            # Include the text in the sort only when it is needed to break a tie.
            when(isnotnull("count"), struct("role", "text")).alias("tie_break"),
            digest().alias("digest"),
            regexp_count("text", lit(r"[^\x20\x09-\x0D]+"))
            .cast("bigint")
            .alias("words"),
        )
        long_conv_ids = (
            normalized.groupBy("conv_id")
            .count()
            .filter(col("count") > max_turns_per_task)
        )
        long_conv_ids = scratch.keep(long_conv_ids.select("conv_id"), "too-long")
        if long_conv_ids.isEmpty():
            return stored(_number_with_window(hashed_turns), "numbered-turns")
        hashed_turns = scratch.keep(hashed_turns, "entries")
        short_conv_turns = _number_with_window(
            lookup_join(hashed_turns, long_conv_ids, "conv_id", "left_anti")
        )
        long_conv_turns = scratch.keep(
            lookup_join(hashed_turns, long_conv_ids, "conv_id", "left_semi"), "long"
        )
        return stored(
            short_conv_turns.union(_number_with_range_sort(long_conv_turns)),
            "numbered-turns",
        )


def _number_with_window(hashed_turns: DataFrame) -> DataFrame:
    """Number turns with a single shuffle that sends each conversation to one task."""
    row_number = F.row_number().over(
        Window.partitionBy("conv_id").orderBy(*_TURN_ORDER_COLUMNS)
    )
    return hashed_turns.withColumn("position", row_number.cast("bigint") - 1).select(
        *_NUMBERED_TURN_COLUMNS
    )


def _number_with_range_sort(hashed_turns: DataFrame) -> DataFrame:
    """Number turns with a range sort that spreads even identical rows across tasks.

    The input must be a materialized table so that a retried task gives duplicate rows the same ids.
    """
    turns_with_ids = hashed_turns.withColumn("copy", monotonically_increasing_id())
    ranked = with_positions(
        turns_with_ids, ["conv_id", *_TURN_ORDER_COLUMNS, "copy"], "place"
    )
    conv_offsets = ranked.groupBy("conv_id").agg(F.min("place").alias("start"))
    numbered_turns = lookup_join(ranked, conv_offsets, "conv_id", "inner")
    return numbered_turns.withColumn("position", col("place") - col("start")).select(
        *_NUMBERED_TURN_COLUMNS
    )


def normalize_turns(turns: DataFrame) -> DataFrame:
    """Select ``conv_id, turn, role, text``, replacing a null role or text with an empty string."""
    return turns.select(
        "conv_id", "turn", *(text_or_empty(c).alias(c) for c in ("role", "text"))
    )


def digest() -> Column:
    """Hash the role and text of a row from :func:`normalize_turns`.

    The role is length-prefixed to make the boundary between role and text unambiguous.
    """
    serialized_turn = concat_ws(":", octet_length("role"), "role", "text")
    return unhex(substring(sha2(serialized_turn, 256), 1, 2 * DIGEST_BYTES))


def split_into_segments(
    numbered_turns: DataFrame, segment_length: int
) -> tuple[DataFrame, DataFrame]:
    """Return each conversation's first and later segments, of up to ``segment_length`` turns each.

    A segment has a ``conv_id``, the number of turns ``before`` it, a ``path`` of concatenated
    digests and their word counts in ``words``. The path starts with an *anchor*, a hash of all
    preceding turns with a word count of zero. Two segments therefore share a prefix if and only if
    their conversations are identical up to the end of that prefix. Every full segment is followed
    by another, which may contain only an anchor.
    """
    position = col("position")
    turn_struct = when(
        position.isNotNull(), struct(position, F.hex("digest").alias("hex"), "words")
    )
    segment_offset = (
        zeroifnull(position - position % segment_length).cast("bigint").alias("before")
    )
    grouped = numbered_turns.groupBy(
        col("conv_id").cast("bigint").alias("conv_id"), segment_offset
    ).agg(sort_array(collect_list(turn_struct)).alias("turns"))
    path = unhex(array_join("turns.hex", "")).alias("path")
    segments = stored(
        grouped.select("conv_id", "before", path, "turns.words"), "segments"
    )

    # The window processes only two 64-bit hashes per full segment, not the turns themselves.
    hash_columns = {
        name: xxhash64(lit(name), "before", "path") for name in ("high", "low")
    }
    hashed_segments = segments.filter(size("words") == segment_length).withColumns(
        hash_columns
    )
    running_window = Window.partitionBy("conv_id").orderBy("before")
    running_hashes = (
        lpad(F.hex(bit_xor(name).over(running_window)), DIGEST_BYTES, "0")
        for name in hash_columns
    )
    anchors = hashed_segments.withColumn(
        "anchor", unhex(concat(*running_hashes))
    ).selectExpr("conv_id", f"before + {segment_length} AS before", "anchor")
    first_segments = segments.filter("before = 0").withColumn(
        "anchor", lit(bytes(DIGEST_BYTES))
    )
    later_segments = anchors.join(
        segments.filter("before > 0"), ["conv_id", "before"], "left"
    )
    return _prepend_anchor(first_segments), _prepend_anchor(later_segments)


def _prepend_anchor(segments: DataFrame) -> DataFrame:
    return segments.selectExpr(
        "conv_id",
        "before",
        "concat(anchor, coalesce(path, X'')) AS path",
        "concat(array(0L), coalesce(words, array())) AS words",
    )
