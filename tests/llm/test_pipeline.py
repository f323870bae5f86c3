"""Per-stage and end-to-end corpus pipeline tests. All documents and addresses are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

import corpus_pipeline
from shelfspark.llm import queries
from shelfspark.storage import stored
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_null_safe,
    load_reference_encoder,
    generate_text,
    to_sorted_tuples,
    with_clashing_columns,
)
from tests.support import save

ITEM = generate_text(50, 30)


@pytest.fixture
def data_dir(tmp_path):
    items = [{"item_id": 1, "text": ITEM}, {}]
    save(tmp_path / "benchmark.parquet", "item_id bigint, text string", items)
    return str(tmp_path)


def run_stages(spark, docs, data_dir):
    for name, stage in corpus_pipeline.STAGES:
        yield (docs := stored(stage(spark, docs, data_dir), name))


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    original_text = generate_text(10, 3000)
    clean_text = generate_text(13)
    low_quality_row, near_duplicate_row = (9, " ### ".join(generate_text(9).split())), (
        11,
        f"{original_text} again",
    )
    contaminated_row = (12, f"{generate_text(12)} {ITEM}")
    pii_row = (13, f"{clean_text} jo@mail.example")
    docs = with_clashing_columns(
        documents(
            spark,
            [
                *EDGE_CASE_ROWS,
                low_quality_row,
                (10, original_text),
                near_duplicate_row,
                contaminated_row,
                pii_row,
            ],
        )
    )
    docs = docs.withColumns(
        {"lang": lit(None).cast("string"), "n_chars": lit(None).cast("bigint")}
    )
    *cleaning_outputs, packed = run_stages(spark, docs, data_dir)

    valid_rows = [*EDGE_CASE_ROWS[3:-1], (10, original_text)]
    masked_rows = [*set(valid_rows), (13, f"{clean_text} [EMAIL]")]
    expected = [
        [*valid_rows, near_duplicate_row, contaminated_row, pii_row],
        [*set(valid_rows), contaminated_row, pii_row],
        [*set(valid_rows), pii_row],
        masked_rows,
    ]
    for result, rows in zip(cleaning_outputs, expected, strict=True):
        assert result.dtypes == docs.dtypes
        assert to_sorted_tuples(result.select("doc_id", "text")) == sort_null_safe(rows)

    encode = load_reference_encoder(queries.PACKING_TOKENIZER)
    chunks = packed.filter("doc_id = 13").orderBy("start").collect()
    ids = np.frombuffer(b"".join(chunk.ids for chunk in chunks), "<u4")
    assert ids.tolist() == [*encode(masked_rows[-1][1]), queries.END_OF_DOCUMENT_ID]
    assert packed.agg(F.sum("length")).first()[0] == sum(
        len(encode(text)) + 1 for _, text in masked_rows
    )


def test_every_stage_handles_null_text_blank_text_and_empty_input(spark, data_dir):
    blank_docs = documents(spark, EDGE_CASE_ROWS[:3])
    row_counts = [
        len(stage(spark, blank_docs, data_dir).collect())
        for _, stage in corpus_pipeline.STAGES
    ]
    assert row_counts == [0, 1, 3, 3, 3]
    assert all(
        result.isEmpty() for result in run_stages(spark, documents(spark, []), data_dir)
    )


def test_run_keeps_exactly_the_documents_that_pass_all_filters(spark, tiny, tmp_path):
    passed_quality = queries.quality_ledger(spark, tiny).filter("kept")
    docs = spark.read.parquet(f"{tiny}/documents.parquet").join(
        passed_quality, "doc_id", "left_semi"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    canonical_ids = {
        row.component_id
        for row in queries.simhash_groups(spark, str(tmp_path)).collect()
    }
    contaminated_ids = {
        row.doc_id for row in queries.benchmark_leaks(spark, tiny).collect()
    }
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, tiny).collect()
    } == canonical_ids - contaminated_ids
