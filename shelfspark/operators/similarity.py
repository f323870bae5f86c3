"""Edit-distance similarity join that avoids comparing all pairs of texts.

Uses prefix filtering from Chaudhuri et al., "A primitive operator for similarity joins in data
cleaning" (ICDE 2006). An edit affects only a few of a text's character n-grams. If each of two
texts lacks at most ``k`` of the other's n-grams, their ``k + 1`` rarest n-grams must overlap, so
only texts that share such a rare n-gram become candidates. A bigram signature prunes most candidate
pairs before they are shuffled, and the rest are verified. There are no false negatives.

Texts are deduplicated first, and n-grams that are still skewed after prefix filtering are salted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_distinct,
    call_function,
    col,
    concat,
    count,
    count_if,
    exists,
    explode,
    expr,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    overlay,
    pmod,
    repeat,
    reverse,
    row_number,
    sequence,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from shelfspark.operators.joins import lookup_join, salted_left_join
from shelfspark.storage import stored

# Longer n-grams are more selective, but each edit affects more of them.
SHORTEST_GRAM, LONGEST_GRAM = 3, 6

# Comparing a text's signature with up to this many others is cheaper than shuffling its n-grams.
MOST_DIRECT_RIVALS = 64


def similar_texts(
    left: DataFrame,
    right: DataFrame,
    text: str,
    block: Sequence[str],
    letters_per_edit: int,
) -> DataFrame:
    """Return distinct similar ``left_text, right_text`` pairs per ``block``, with their ``edits``.

    The maximum edit distance is one, plus one for every ``letters_per_edit`` characters in the
    shorter text. An edit is an insertion, deletion or substitution. Texts that differ only by one
    adjacent transposition also have distance one. Rows with a null text or block key never match.
    """
    texts = distinct_texts(left, right, text, block, letters_per_edit)
    left_texts = texts.selectExpr(*block, "id AS left_id", "text AS left_text")
    right_texts = texts.selectExpr("id AS right_id", "text AS right_text")
    pairs = lookup_join(
        lookup_join(candidate_pairs(texts), left_texts, "left_id"),
        right_texts,
        "right_id",
    )
    scored_pairs = pairs.withColumn(
        "edits", edit_distance(col("left_text"), col("right_text"))
    )
    return scored_pairs.filter("edits <= allowed").select(
        *block, "left_text", "right_text", "edits"
    )


def distinct_texts(
    left: DataFrame,
    right: DataFrame,
    text: str,
    block: Sequence[str],
    letters_per_edit: int,
) -> DataFrame:
    """Deduplicate texts per block and add an ``id``, side flags and the ``allowed`` edit distance.

    ``gram`` is the n-gram length, chosen so that the allowed edits leave about two thirds of a long
    text's n-grams intact.
    """
    sides = (
        df.select(*block, col(text).alias("text"), lit(is_left).alias("is_left"))
        for df, is_left in ((left, True), (right, False))
    )
    grouped = DataFrame.union(*sides).dropna().groupBy(*block, "text")
    texts = grouped.agg(
        expr("any(is_left) AS on_left"), expr("any(NOT is_left) AS on_right")
    )
    derived_columns = {
        "id": monotonically_increasing_id(),
        "scope": struct(*block) if block else lit(0),
        "allowed": expr(f"1 + length(text) DIV {letters_per_edit:d}"),
        "gram": lit(min(max(letters_per_edit // 3, SHORTEST_GRAM), LONGEST_GRAM)),
        "size": length("text"),
        "sketch": _bigram_signature(col("text")),
    }
    return stored(texts.withColumns(derived_columns), "texts")


def candidate_pairs(texts: DataFrame) -> DataFrame:
    """Return ``left_id, right_id`` pairs from :func:`distinct_texts` that may meet the edit limit.

    Blocks with a small side are compared exhaustively. Only IDs and hashes are shuffled.
    """
    texts = texts.withColumn("scope", xxhash64("scope"))
    min_side_count = least(count_if("on_left"), count_if("on_right")).alias("rivals")
    large_blocks = (
        texts.groupBy("scope")
        .agg(min_side_count)
        .filter(col("rivals") > MOST_DIRECT_RIVALS)
    )
    large_blocks = stored(large_blocks.select("scope"), "crowded-blocks")
    small_block_tokens = lookup_join(
        texts, large_blocks, "scope", "left_anti"
    ).withColumn("token", col("scope"))
    prefixes = _rarest_grams(lookup_join(texts, large_blocks, "scope", "left_semi"))
    tokens = stored(
        prefixes.union(small_block_tokens.select(prefixes.columns)), "tokens"
    )

    def select_side(side: str) -> DataFrame:
        aliases = (
            f"{column} AS {side}_{column}"
            for column in ("id", "size", "allowed", "sketch")
        )
        return tokens.filter(f"on_{side}").selectExpr("token", *aliases)

    pairs = salted_left_join(
        select_side("left"), select_side("right"), "token", ("left_id", "right_id")
    )
    pairs = pairs.withColumn("allowed", least("left_allowed", "right_allowed"))
    # An edit affects at most two bigrams, and a transposition at most three.
    candidates = pairs.filter("abs(left_size - right_size) <= allowed").filter(
        "greatest(bit_count(left_sketch & ~right_sketch), bit_count(right_sketch & ~left_sketch))"
        " <= greatest(2 * allowed, 3)"
    )
    return candidates.select("left_id", "right_id", "allowed").distinct()


def _rarest_grams(texts: DataFrame) -> DataFrame:
    """Emit each text's rarest n-grams in its block as ``token``, one more than edits can affect."""
    ngram_size = col("gram")
    padding = repeat(lit("\0"), ngram_size - 1)
    padded = texts.withColumn("text", concat(padding, "text", padding))
    hashes = transform(
        sequence(lit(1), length("text") - ngram_size + 1),
        lambda start: xxhash64("scope", substring("text", start, ngram_size)),
    )
    max_affected = greatest(ngram_size * col("allowed"), ngram_size + 1)
    # Edits can affect every n-gram of a short text, so short texts also join on a per-block token.
    fallback_token = when(size("hashes") <= max_affected, col("scope"))
    tokens = explode(array_compact(array_append("hashes", fallback_token))).alias(
        "token"
    )
    ngrams = padded.withColumn("hashes", array_distinct(hashes)).select(
        "id", tokens, "size", "allowed", "gram", "sketch", "on_left", "on_right"
    )
    token_counts = ngrams.groupBy("token").agg(
        count("*").alias("texts"), expr("any(on_left) AND any(on_right) AS is_shared")
    )
    rank = row_number().over(Window.partitionBy("id").orderBy("texts", "token"))
    ranked = lookup_join(ngrams, token_counts, "token", "inner").withColumn(
        "rank", rank
    )
    return ranked.filter((col("rank") <= max_affected + 1) & col("is_shared")).select(
        ngrams.columns
    )


def _bigram_signature(text: Column) -> Column:
    """Compute a 64-bit signature in which each character bigram sets one bit."""

    def set_bigram_bit(acc: Column, start: Column) -> Column:
        bit_index = pmod(F.hash(substring(text, start, 2)), 64)
        return acc.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), bit_index))

    zero = lit(0).cast("long")
    signature = aggregate(sequence(lit(1), length(text) - 1), zero, set_bigram_bit)
    return when(length(text) > 1, signature).otherwise(zero)


def edit_distance(a: Column, b: Column) -> Column:
    """Return the Levenshtein distance, or 1 if the texts differ by one adjacent transposition."""

    def matches_after_swap(position: Column) -> Column:
        return overlay(a, reverse(substring(a, position, 2)), position) == b

    distance = levenshtein(a, b)
    is_transposition = (distance == 2) & exists(
        sequence(lit(1), length(a)), matches_after_swap
    )
    return when(is_transposition, 1).otherwise(distance)
