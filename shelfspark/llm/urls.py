"""Classify pages as allowed or blocked by URL, using curated rules with a model as the fallback.

The model is a logistic regression on hashed character n-grams of the host and path. Training and
scoring use MLlib, and classifying a DataFrame takes a single pass with no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    concat,
    endswith,
    get,
    isnotnull,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    startswith,
    transform,
    translate,
    when,
)

from shelfspark.errors import InputError
from shelfspark.llm.corpus import text_or_empty

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)
BUCKETS = 1 << 17

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a lowercase host and its subdomains, under a ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")


def train_url_model(
    labeled_df: DataFrame, regularization: float = 5e-4
) -> PipelineModel:
    """Fit the model on ``url`` and boolean ``blocked`` columns, dropping rows with null labels.

    The L1 part of the elastic net penalty keeps nonzero weights only for n-grams that recur in one
    class, so a URL with unseen tokens is not blocked just because it lacks known ones.
    """
    train_df = _with_ngrams(
        labeled_df.select("url", col("blocked").cast("double").alias("label"))
    )
    train_df = train_df.filter(isnotnull("label"))
    if tuple(train_df.agg(F.min("label"), F.max("label")).first()) != (0, 1):
        raise InputError("the labelled URLs must include allowed and blocked ones")
    hasher = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=BUCKETS, binary=True
    )
    classifier = LogisticRegression(
        regParam=regularization, elasticNetParam=0.4, standardization=False, maxIter=80
    )
    return Pipeline(stages=[hasher, classifier]).fit(train_df)


def classify_urls(
    pages_df: DataFrame,
    model: PipelineModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, block_probability`` for every row.

    The longest matching rule applies, with ties going to the longer host and then to a block rule.
    If no rule matches, a page is blocked when its probability is at least ``threshold``. A URL that
    is null or lacks ``://`` has an empty host and path and is scored with no n-grams. URLs are not
    truncated, duplicate rows are kept, other columns are ignored, and empty input returns no rows.
    """
    scored_df = model.transform(_with_ngrams(pages_df.select("page_id", "url"))).select(
        "page_id",
        "host",
        "path",
        _find_matching_rule(rules).alias("deciding"),
        vector_to_array(col("probability"))[1].alias("block_probability"),
    )
    model_verdict = when(col("block_probability") >= threshold, BLOCK).otherwise(ALLOW)
    return scored_df.select(
        "page_id",
        "host",
        "path",
        concat("deciding.host", "deciding.path").alias("rule"),
        coalesce("deciding.verdict", model_verdict).alias("verdict"),
        "block_probability",
    )


def _with_ngrams(df: DataFrame) -> DataFrame:
    host, path = (
        regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed_df = df.withColumns(
        {"host": translate(host, ascii_uppercase, ascii_lowercase), "path": path}
    )
    return parsed_df.withColumn(
        "grams", concat(_extract_ngrams("host"), _extract_ngrams("path"))
    )


def _extract_ngrams(column: str) -> Column:
    """Return a column's n-grams, prefixed with its initial. Normalizes digits and separators."""
    normalized = translate(lower(column), "123456789", "000000000")
    padded = regexp_replace(concat(lit("."), normalized, lit(".")), r"[-._/+]+", ".")
    ngrams = (
        regexp_extract_all(padded, lit(f"(?s)(?=(.{{{n}}}))")) for n in NGRAM_LENGTHS
    )
    return transform(concat(*ngrams), lambda ngram: concat(lit(column[0]), ngram))


def _find_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def precedence(rule: UrlRule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == BLOCK

    def matches_url(rule: Column) -> Column:
        host_matches = (col("host") == rule.host) | endswith(
            "host", concat(lit("."), rule.host)
        )
        return host_matches & startswith("path", rule.path)

    sorted_rules = sorted(rules, key=precedence, reverse=True)
    fields = (
        lit([getattr(rule, field) for rule in sorted_rules])
        .cast("array<string>")
        .alias(field)
        for field in ("verdict", "host", "path")
    )
    return get(F.filter(arrays_zip(*fields), matches_url), 0)
