"""Corpus operators with production settings, each as ``(spark, data_dir) -> DataFrame``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    inline_outer,
    length,
    lit,
    lower,
    lpad,
    posexplode,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from shelfspark.functions.literals import constant
from shelfspark.llm import (
    decontamination,
    extraction,
    licenses,
    packing,
    pii,
    quality,
    sharding,
    simhash,
    token_counts,
    toxicity,
    urls,
    whitening,
)
from shelfspark.llm.corpus import load, text_or_empty
from shelfspark.llm.pii_patterns import PATTERN_KINDS
from shelfspark.llm.starter import license_templates, models
from shelfspark.llm.vocabulary import tokenizer_path
from shelfspark.storage import Scratch

URL_RULES = (
    urls.UrlRule(urls.ALLOW, "com"),
    urls.UrlRule(urls.BLOCK, "example.com", "/en/"),
    urls.UrlRule(urls.ALLOW, "www.example.com", "/en/"),
    urls.UrlRule(urls.BLOCK, "net", "/es/"),
    urls.UrlRule(urls.BLOCK, "net", "/fr/"),
)
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
NUM_SHARDS = 24
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
LABEL_FOLDS = 5
QUANTIZATION_STEPS = 256
NUM_COMPONENTS = 4


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(load(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path and allow/block decision. Rules override the model."""
    return urls.classify_urls(
        load(spark, data_dir, "pages"), models.url_model(spark), URL_RULES
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    return extraction.extract_main_text(
        load(spark, data_dir, "pages"), models.extractor(spark)
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest.

    The per-kind counts and the digest cover only the fixed pattern matches, so they are comparable
    across runs regardless of the trained tagger. ``n_tagged`` counts the spans the tagger added.
    """
    detected = pii.detect_pii(load(spark, data_dir, "documents"), models.tagger(spark))
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)

    def count_spans(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return detected.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        (size("spans") - size(pattern_spans)).cast("bigint").alias("n_tagged"),
    )


def prefix_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, over-limit flag and prefix length within the limit."""
    docs = load(spark, data_dir, "documents")
    counts = token_counts.count_tokens(
        docs, tokenizer_path(COUNTING_TOKENIZER), TOKEN_LIMIT
    )
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "fitting_chars")


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failure bitmask, and base and standard policy results."""
    return quality.ledger(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE_POLICY.keeps()).alias("base_failed"),
        quality.STANDARD_POLICY.keeps().alias("kept"),
        "n_lines",
        "n_letters",
        "n_capitals",
        "failures",
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each quality rule, report the documents that fail it and those whose outcome it decides."""
    return quality.compute_rule_ablations(
        quality.ledger(load(spark, data_dir, "documents"))
    )


def feistel_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shard manifest with each document's shard, slot, stored size and checksum.

    A document is stored as its text and an 8-byte id. Shards are balanced by row count, and
    changing the shard count reassigns all rows, so ``grown_shard`` is always null.
    """
    text = text_or_empty().cast("binary")
    records = load(spark, data_dir, "documents").select(
        "doc_id",
        (length(text).cast("bigint") + 8).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    return sharding.assign_shards(records, NUM_SHARDS, records.columns).select(
        *records.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all (document, benchmark item) pairs where the document contains the item."""
    docs, benchmark = (
        load(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, benchmark)


def binary_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the packing manifest, listing each document chunk with a checksum of its token ids."""
    docs = load(spark, data_dir, "documents")
    chunks = packing.chunk_documents(
        docs, tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return packing.bucket_sequences(
        chunks.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per license notice. A document with none gets one row with null fields."""
    docs = load(spark, data_dir, "documents")
    scanned = licenses.scan_licenses(docs, license_templates.TEMPLATES)
    return scanned.select("doc_id", inline_outer("notices"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and its toxic sentence spans as ``start:end``.

    One fifth of the documents are ``held_out`` from training and can be used for evaluation.
    """
    docs, labels = (load(spark, data_dir, table) for table in ("documents", "labels"))
    held_out = (crc32(col("doc_id").cast("string")) % LABEL_FOLDS).eqNullSafe(0)
    model = toxicity.train_toxicity_model(docs, labels.filter(~held_out))
    spans = transform("offending", lambda span: concat_ws(":", span.start, span.end))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "n_sentences",
        array_join(spans, ",").alias("offending"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top whitened components of each valid embedding, with fit diagnostics.

    Whitening is fitted on the ``n`` distinct quantized vectors. ``deviation`` is a vector's exact
    squared distance from their mean, times ``n`` squared, or null on ``bigint`` overflow.
    """
    valid = load(spark, data_dir, "embeddings").filter(
        whitening.is_valid_vector("embedding")
    )
    quantized = valid.select(
        "vec_id", whitening.quantize_vector("embedding", QUANTIZATION_STEPS).alias("x")
    )
    with Scratch(spark, "whitening") as scratch:
        distinct_vectors = scratch.keep(quantized.select("x").distinct(), "distinct")
        model = whitening.fit_whitening(distinct_vectors, "x", NUM_COMPONENTS)
        error = whitening.identity_error(distinct_vectors, model, "x")

    totals = constant([int(total) for total in model.total], "array<bigint>")
    n = lit(model.rows).cast("bigint")
    diffs = zip_with(
        "x", totals, lambda x, total: try_subtract(try_multiply(n, x), total)
    )
    deviation = aggregate(
        diffs,
        lit(0).cast("bigint"),
        lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
    )
    whitened = whitening.apply_whitening(
        quantized.withColumn("deviation", deviation), model, "x"
    )
    return whitened.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(constant(model.explained.tolist(), "array<double>"), "pos").alias(
            "explained"
        ),
        lit(error).alias("identity_error"),
    )
