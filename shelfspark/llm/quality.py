"""Document quality rules, with failures recorded as a bitmask.

:func:`ledger` scans each text once and records its metrics and failed rules. A :class:`Policy` is
a mask over the failure bits. Once the ledger is persisted, any policy or ablation can be evaluated
with a bitwise query, without rescanning the texts. All logic uses native Spark expressions, and
only the summary aggregations require a shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    bit_and,
    col,
    explode,
    expr,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from shelfspark.llm.corpus import text_or_empty, unique_column_name

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

# Failure predicates over document metrics. A rule's position determines its bit in persisted
# ledgers, so append new rules at the end and add a new rule instead of changing a threshold.
RULES: dict[str, Callable[[Column], Column]] = {
    "too_short": lambda doc: doc.n_words < 50,
    "repeated_phrases": lambda doc: 2 * doc.n_repeat_words > doc.n_words,
    "many_symbols": lambda doc: 10 * doc.n_symbols > doc.n_words,
    "repeated_lines": lambda doc: 2 * doc.n_dup_lines > doc.n_lines,
    "short_words": lambda doc: doc.word_chars < 3 * doc.n_words,
    "long_words": lambda doc: doc.word_chars > 12 * doc.n_words,
    "mostly_capitals": lambda doc: 2 * doc.n_capitals > doc.n_letters,
    "few_letters": lambda doc: 2 * doc.n_letters < doc.word_chars,
    "some_repeated_phrases": lambda doc: 5 * doc.n_repeat_words > doc.n_words,
    "some_repeated_lines": lambda doc: 10 * doc.n_dup_lines > 3 * doc.n_lines,
    "short_lines": lambda doc: doc.n_words < 5 * doc.n_lines,
    "too_long": lambda doc: doc.n_words > 100_000,
}

RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned quality policy. A document is kept only if it passes all ``rules``."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self):
        if unknown := sorted(set(self.rules) - RULES.keys()):
            raise ValueError(f"unknown quality rules: {', '.join(unknown)}")

    @property
    def mask(self) -> int:
        """The bitmask of the policy's rules."""
        return sum(RULE_BITS[name] for name in set(self.rules))

    def violations(self, failures: Column | str = "failures") -> Column:
        """Return a document's failure bits for the rules this policy enforces."""
        return (col(failures) if isinstance(failures, str) else failures).bitwiseAND(
            self.mask
        )

    def keeps(self, failures: Column | str = "failures") -> Column:
        """Return whether a document with these failure bits passes the policy."""
        return self.violations(failures) == 0


BASE_POLICY = Policy("base-1", ("too_short", "repeated_phrases"))
STANDARD_POLICY = Policy(
    "standard-1",
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "repeated_lines",
        "short_words",
        "long_words",
        "mostly_capitals",
        "few_letters",
    ),
)
STRICT_POLICY = Policy(
    "strict-1",
    (
        *STANDARD_POLICY.rules,
        "some_repeated_phrases",
        "some_repeated_lines",
        "short_lines",
        "too_long",
    ),
)


def ledger(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, metrics and the ``failures`` bitmask for every row, including duplicates.

    ==================  ========================================================================
    ``n_words``         words, delimited by ASCII whitespace
    ``word_chars``      code points in words
    ``n_symbols``       characters that match :data:`SYMBOL_PATTERN`
    ``n_lines``         non-blank lines
    ``n_dup_lines``     non-blank lines that duplicate an earlier line
    ``n_repeat_words``  words covered by a repeated trigram, including its first occurrence
    ``n_letters``       letters of any script
    ``n_capitals``      uppercase letters
    ==================  ========================================================================

    Null or empty text has all-zero metrics and fails only ``too_short``. Text is never truncated,
    extra columns are ignored, and empty input produces no rows.
    """
    metrics_df = docs.select(
        "doc_id", _evaluate_once(_compute_metrics()).alias("measured")
    )
    return metrics_df.select(
        "doc_id", "measured.*", _failure_bitmask(col("measured")).alias("failures")
    )


def filter_by_quality(docs: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Return the rows that pass the policy.

    Rows are evaluated independently, so duplicates get the same result.
    """
    metrics_col = unique_column_name(docs, "measured")
    return (
        docs.withColumn(metrics_col, _evaluate_once(_compute_metrics()))
        .filter(policy.keeps(_failure_bitmask(col(metrics_col))))
        .drop(metrics_col)
    )


def compute_rule_ablations(
    ledger_df: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Summarize each rule's impact on a :func:`ledger` under a policy. Empty input yields no rows.

    Each ``rule`` has an ``in_policy`` flag and a ``failing_docs`` count. ``decisive_docs`` and
    ``decisive_words`` count the documents and words whose outcome would change if only this rule
    were removed or added. ``always_with`` is the bitmask of other rules that all its failing
    documents also fail; if one of those is in the policy, the rule is redundant.
    """
    rules = [
        struct(lit(name).alias("rule"), lit(bit).cast("bigint").alias("bit"))
        for name, bit in RULE_BITS.items()
    ]
    fails_rule = expr("failures & bit <> 0")
    other_failures = expr("failures & ~bit")
    is_decisive = fails_rule & policy.keeps(other_failures)
    return (
        _aggregate_by_failure_mask(ledger_df)
        .select("*", inline(array(*rules)))
        .groupBy("rule", (~policy.keeps("bit")).alias("in_policy"))
        .agg(
            _sum_where(fails_rule, "docs").alias("failing_docs"),
            _sum_where(is_decisive, "docs").alias("decisive_docs"),
            _sum_where(is_decisive, "words").alias("decisive_words"),
            bit_and(when(fails_rule, other_failures)).alias("always_with"),
        )
    )


def compare_policies(
    ledger_df: DataFrame,
    policies: Sequence[Policy] = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY),
) -> DataFrame:
    """Return ``kept_docs``, ``kept_words`` and ``rejected_docs`` for each policy ``version``."""
    policy_results = [
        struct(lit(policy.version).alias("version"), policy.keeps().alias("kept"))
        for policy in policies
    ]
    return (
        _aggregate_by_failure_mask(ledger_df)
        .select("*", inline(array(*policy_results)))
        .groupBy("version")
        .agg(
            _sum_where(col("kept"), "docs").alias("kept_docs"),
            _sum_where(col("kept"), "words").alias("kept_words"),
            _sum_where(~col("kept"), "docs").alias("rejected_docs"),
        )
    )


def _aggregate_by_failure_mask(ledger_df: DataFrame) -> DataFrame:
    return ledger_df.groupBy("failures").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )


def _sum_where(condition: Column, value_col: str) -> Column:
    return F.sum(when(condition, col(value_col)).otherwise(0))


def _failure_bitmask(metrics: Column) -> Column:
    bits = (
        when(fails(metrics), RULE_BITS[name]).otherwise(0)
        for name, fails in RULES.items()
    )
    return reduce(Column.bitwiseOR, bits).cast("bigint")


def _compute_metrics() -> Column:
    def split_text(text: Column) -> Column:
        return struct(
            regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
            F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
                "lines"
            ),
        )

    def build_metrics(parts: Column, characters: Column) -> Column:
        counts = {
            "n_words": size(parts.words),
            "word_chars": length(characters),
            "n_symbols": regexp_count(characters, lit(SYMBOL_PATTERN)),
            "n_lines": size(parts.lines),
            "n_dup_lines": size(parts.lines) - size(array_distinct(parts.lines)),
            "n_repeat_words": _count_words_in_repeated_trigrams(parts.words),
            "n_letters": length(characters) - regexp_count(characters, lit(r"\P{L}")),
            "n_capitals": regexp_count(characters, lit(r"\p{Lu}")),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return _let(
        _let(text_or_empty(), split_text),
        lambda parts: _let(
            array_join(parts.words, ""), lambda joined: build_metrics(parts, joined)
        ),
    )


def _count_words_in_repeated_trigrams(words: Column) -> Column:
    """Count the words covered by a repeated trigram.

    Sorting each row's trigram array makes duplicates adjacent without a shuffle.
    """
    n_trigrams = size(words) - 2
    trigrams = arrays_zip(
        *(
            F.slice(words, offset + 1, n_trigrams).alias(name)
            for offset, name in enumerate("abc")
        ),
        sequence(lit(1), n_trigrams).alias("place"),
    )

    def is_same_trigram(left: Column, right: Column) -> Column:
        return (left.c == right.c) & (left.b == right.b) & (left.a == right.a)

    def count_covered_words(sorted_trigrams: Column) -> Column:
        repeated = F.filter(
            sorted_trigrams,
            lambda trigram, i: is_same_trigram(trigram, get(sorted_trigrams, i - 1))
            | is_same_trigram(trigram, get(sorted_trigrams, i + 1)),
        )
        positions = transform(
            repeated, lambda trigram: sequence(trigram.place, trigram.place + 2)
        )
        return size(array_distinct(flatten(positions)))

    return when(
        n_trigrams > 1, _let(sort_array(trigrams), count_covered_words)
    ).otherwise(0)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), body)[0]


def _evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so the optimizer does not inline it into downstream filters."""
    return explode(array(value))
