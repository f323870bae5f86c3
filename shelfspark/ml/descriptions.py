"""TF-IDF features for the unigrams and bigrams of catalog descriptions, over the full vocabulary.

The vocabulary is a DataFrame with no size limit. Terms are counted within each volume's row, so a
term is shuffled once per volume regardless of its frequency. Skewed terms, such as a word found in
every description, are spread across tasks in the vocabulary join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    get,
    inline,
    lit,
    log,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
)

from shelfspark.functions.text import has_value, normalize, null_if_empty
from shelfspark.operators.joins import lookup_join
from shelfspark.operators.numbering import with_positions
from shelfspark.schemas import TableSchema

MIN_VOLUMES = 2

# Approximate limit on the terms each task sorts when normalizing weights per volume.
TERMS_PER_TASK = 500_000

# A larger vocabulary exceeds Spark's default auto-broadcast threshold.
_MOST_BROADCAST_TERMS = 500_000

TERM_VOCABULARY = TableSchema(
    "term_vocabulary",
    {
        "term": "string",
        "term_index": "bigint",
        "volume_count": "bigint",
        "idf": "double",
    },
)


def count_terms(catalog_df: DataFrame) -> DataFrame:
    """Count occurrences of each ``term`` (a normalized unigram or bigram) per ``volume_id``."""
    descriptions_df = catalog_df.select(
        "volume_id", "volume_info.description"
    ).distinct()
    text = null_if_empty(when(has_value("description"), normalize("description")))
    words = col("words")
    terms = col("terms")
    run_ends = col("ends")

    def evaluate_once(value: Column) -> Column:
        # Unlike a plain column, a generator is not inlined into downstream filters and lambdas.
        return explode(array(value))

    def to_term_count(end: Column, run_idx: Column) -> Column:
        run_length = (end - zeroifnull(get(run_ends, run_idx - 1))).cast("bigint")
        return struct(get(terms, end - 1).alias("term"), run_length.alias("term_count"))

    def is_run_end(end: Column) -> Column:
        return ~get(terms, end).eqNullSafe(get(terms, end - 1))

    next_words = F.slice(words, 2, size(words))
    bigrams = transform(
        next_words, lambda word, i: concat(get(words, i), lit(" "), word)
    )
    return (
        descriptions_df.select(
            "volume_id", evaluate_once(split(text, " ")).alias("words")
        )
        .dropna()
        .select(
            "volume_id",
            evaluate_once(sort_array(concat(words, bigrams))).alias("terms"),
        )
        .withColumn(
            "ends", evaluate_once(F.filter(sequence(lit(1), size(terms)), is_run_end))
        )
        .select("volume_id", inline(transform(run_ends, to_term_count)))
    )


def fit_vocabulary(
    term_counts_df: DataFrame, min_volumes: int = MIN_VOLUMES
) -> DataFrame:
    """Return the terms found in at least ``min_volumes`` volumes, with their smoothed ``idf``.

    Terms are indexed in code point order. Persist ``term_counts_df`` first, as it is read twice.
    """
    num_volumes = term_counts_df.select("volume_id").distinct().count()
    doc_freq = col("volume_count")
    terms_df = term_counts_df.groupBy("term").agg(count("*").alias("volume_count"))
    indexed_df = with_positions(
        terms_df.filter(doc_freq >= min_volumes), ["term"], "term_index"
    )
    idf = 1 + log((1 + num_volumes) / (1 + doc_freq))
    return indexed_df.withColumn("idf", idf).select(*TERM_VOCABULARY.types)


def compute_tfidf(term_counts_df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each volume's in-vocabulary terms with a TF-IDF ``weight``, L2-normalized per volume.

    Persist ``term_counts_df`` first, as it is read twice.
    """
    if vocabulary.count() > _MOST_BROADCAST_TERMS:
        # A shuffle hash join streams the counts, which avoids sorting them by term.
        vocabulary = vocabulary.hint("shuffle_hash")
    parallelism = term_counts_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, term_counts_df.count() // TERMS_PER_TASK + 1)
    weighted_df = lookup_join(term_counts_df, vocabulary, "term", "inner").select(
        "volume_id",
        "term",
        "term_index",
        "term_count",
        "volume_count",
        (col("term_count") * col("idf")).alias("weight"),
    )
    raw_weight = col("weight")
    l2_norm = sqrt(F.sum(raw_weight * raw_weight).over(Window.partitionBy("volume_id")))
    return weighted_df.repartition(num_partitions, "volume_id").withColumn(
        "weight", raw_weight / l2_norm
    )
