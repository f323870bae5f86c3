"""Reassemble JSON values from the lines of large files without loading a file into one task.

Tasks read file blocks independently. Lines are first merged within each block. Only a block's first
and last fragments, which may continue in an adjacent block, are then merged across blocks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    count_if,
    lag,
    last,
    lead,
    sort_array,
    struct,
    when,
)

from shelfspark.functions.json_text import ends_with_bracket, is_continuation


def assemble_json_values(lines_df: DataFrame) -> DataFrame:
    """Merge ``file, block, line, text`` rows into ``file, text``, split only at value boundaries.

    ``block`` must increase within each file, and ``line`` within each block.
    """
    positioned_df = lines_df.select(
        "file", "block", struct("block", "line").alias("place"), "text"
    )
    fragments_df = _merge_fragments(positioned_df, "file", "block")
    interior_df = fragments_df.filter("NOT at_edge")
    boundary_df = _merge_fragments(fragments_df.filter("at_edge"), "file")
    return interior_df.select("file", "text").union(boundary_df.select("file", "text"))


def _merge_fragments(fragments_df: DataFrame, *partition_cols: str) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy("place")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    text = col("text")
    is_nonblank = text.rlike(r"\S")
    follows_bracket = last(
        when(is_nonblank, ends_with_bracket(text)), ignorenulls=True
    ).over(preceding_window)
    prev_line, next_line = (
        offset_fn("place.line").over(window) for offset_fn in (lag, lead)
    )
    flagged_df = fragments_df.withColumns(
        {
            "begins": follows_bracket & is_nonblank & ~is_continuation(text),
            "at_edge": prev_line.isNull() | next_line.isNull(),
        }
    )
    numbered_df = flagged_df.withColumn(
        "value", count_if("begins").over(cumulative_window)
    )
    sorted_fragments = sort_array(collect_list(struct("place", "text")))
    return numbered_df.groupBy(*partition_cols, "value").agg(
        F.min("place").alias("place"),
        array_join(sorted_fragments["text"], "\n").alias("text"),
        bool_or("at_edge").alias("at_edge"),
    )
