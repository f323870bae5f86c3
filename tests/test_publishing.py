"""Tests for atomic overwrites, versioned and bucketed tables, and write metrics."""

import pytest
from pyspark.errors import PySparkException
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, count_if, expr, lit, spark_partition_id

from shelfspark import storage
from shelfspark.errors import InputError
from shelfspark.jobs import analysis, enrichment, stores
from shelfspark.plans import volumes
from shelfspark.queries import analysis_sql, lists
from shelfspark.schemas import (
    CATALOG_VOLUMES,
    LIBRARY_RECORDS,
    LIST_ENTRIES,
    VOLUME_RECORDS,
    WEEKLY_PAYLOADS,
    TableSchema,
)
from shelfspark.sources.buckets import store_join_sides, bucketed_left_join
from shelfspark.sources.readers import load, read_or_empty, table_path
from shelfspark.sources.writers import (
    append_table,
    publish_table,
    write_counted,
    write_table,
)
from tests.support import assert_same_rows, physical_plan, query_duckdb

NUMBERS_LAYOUT = TableSchema("numbers", {"id": "bigint"})


def numbers(spark, path: str) -> list[int]:
    return sorted(
        row.id for row in read_or_empty(spark, path, NUMBERS_LAYOUT).collect()
    )


def run_failing_write(spark, path: str) -> None:
    with pytest.raises(PySparkException, match="halfway"):
        failing_df = spark.range(9).selectExpr(
            "if(id = 7, raise_error('halfway'), id) AS id"
        )
        write_table(failing_df, path)


@pytest.mark.parametrize("name", ["table", "table.csv", "table.jsonl"])
def test_failed_overwrite_preserves_existing_table(spark, tmp_path, name):
    path = str(tmp_path / name)
    write_table(spark.range(3), path)
    files = set((tmp_path / name).iterdir())
    run_failing_write(spark, path)
    assert (
        numbers(spark, path) == [0, 1, 2] and set((tmp_path / name).iterdir()) == files
    )
    write_table(
        read_or_empty(spark, path, NUMBERS_LAYOUT).selectExpr("id + 5 AS id"), path
    )
    assert numbers(spark, path) == [5, 6, 7]


def test_overwrite_interrupted_between_renames_keeps_new_table(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "table")
    write_table(spark.range(1), path)

    def rename_then_interrupt(*args, rename=storage.rename):
        rename(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(storage, "rename", rename_then_interrupt)
        write_table(spark.range(2), path)
    append_table(spark.range(2, 3), path)
    assert numbers(spark, path) == [0, 1, 2]
    write_table(spark.range(4), path)
    assert spark.read.parquet(path).count() == len(numbers(spark, path)) == 4


def test_versioned_store_isolates_readers_from_writes(spark, tmp_path):
    store_path = str(tmp_path / "store")
    assert publish_table(spark.range(2), store_path) == 1
    snapshot_df = read_or_empty(spark, store_path, NUMBERS_LAYOUT)
    run_failing_write(spark, store_path)
    assert numbers(spark, store_path) == [0, 1]
    write_table(spark.range(3), store_path)
    assert numbers(spark, store_path) == [0, 1, 2] and snapshot_df.count() == 2
    stores.restore_version(spark, store_path, 1)
    assert numbers(spark, store_path) == [0, 1]
    with pytest.raises(InputError, match="never added to"):
        append_table(spark.range(1), store_path)
    with pytest.raises(InputError, match="no store of versions"):
        publish_table(spark.range(1), str(tmp_path))


def test_bucketed_join_avoids_shuffle_and_salts_skewed_keys(spark, tmp_path):
    left = spark.range(3000).selectExpr(
        "id AS a", "nullif(if(id < 1000, 0, id % 700 + 1), 5) AS k"
    )
    right_key = "if(id < 3, 0, if(id < 400, 1, nullif(id, 450)))"
    right = spark.range(900).selectExpr("id AS b", f"{right_key} AS k")
    store_path = str(tmp_path / "it's here")
    store_join_sides(
        left, right, "k", ("a", "b"), store_path, buckets=16, rows_per_salt=50
    )
    joined = bucketed_left_join(spark.newSession(), store_path, "k")
    assert_same_rows(joined, left.join(right, "k", "left"))
    assert "Exchange" not in physical_plan(joined)
    task_counts = (
        joined.withColumn("task", spark_partition_id()).groupBy("k", "task").count()
    )
    max_task_rows = dict(task_counts.groupBy("k").max("count").collect())
    assert max_task_rows[0] < 3000 / 4 and max_task_rows[1] < 3 * 397 / 3
    assert not spark.catalog.listTables(pattern="shelfspark*")


def test_merge_and_clean_jobs_share_bucketed_store(spark, roughened, tmp_path):
    store, merged, cleaned = (
        str(tmp_path / name) for name in ("store", "merged", "cleaned")
    )
    input_paths = (
        table_path(roughened, schema) for schema in (VOLUME_RECORDS, LIBRARY_RECORDS)
    )
    analysis.store_by_isbn(spark, *input_paths, store)
    assert "Exchange" not in physical_plan(
        analysis.read_merged_from_store(spark, store)
    )
    [expected] = query_duckdb(roughened, analysis_sql.KEY_FIGURES)
    metrics = list(analysis.merge_stored(spark, store, merged).values())
    metric_names = ("merged_rows", "matched_rows", "match_rate")
    assert metrics == pytest.approx([expected[name] for name in metric_names])
    analysis.clean_stored(spark, store, cleaned)
    assert_same_rows(
        spark.read.parquet(cleaned), query_duckdb(roughened, analysis_sql.CLEANED_BOOKS)
    )


@pytest.mark.parametrize("rows", [0, 100])
def test_write_metrics_trigger_no_extra_spark_job(spark, tmp_path, rows):
    sc = spark.sparkContext
    job_group = f"counted-{rows}"
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    metrics = write_counted(
        spark.range(rows), str(tmp_path), odd=count_if(expr("id % 2 = 1"))
    )
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert metrics == {"rows": rows, "odd": rows // 2}
    assert len(sc.statusTracker().getJobIdsForGroup(job_group)) == 1


def test_model_fit_and_transform_succeed_after_observed_write(spark, tmp_path):
    write_counted(spark.range(3), str(tmp_path))
    df = spark.range(2).select(array_to_vector(array("id")).alias("features"), "id")
    model = LogisticRegression(labelCol="id", maxIter=1).fit(df)
    assert len(model.transform(df).collect()) == 2


def test_enrichment_recounts_only_for_unknown_match_method(
    spark, tiny, tmp_path, monkeypatch
):
    inputs = table_path(tiny, LIST_ENTRIES), table_path(tiny, CATALOG_VOLUMES)
    manual_matches = load(spark, tiny, VOLUME_RECORDS).withColumn(
        "match_method", lit("hand")
    )
    manual_matches.write.parquet(manual_path := str(tmp_path / "saved"))
    assert enrichment.enrich_from_volumes(
        spark, *inputs, str(tmp_path / "a"), manual_path
    )["method:hand"]
    monkeypatch.delattr(volumes, "reconcile")
    default_path = table_path(tiny, VOLUME_RECORDS)
    assert enrichment.enrich_from_volumes(
        spark, *inputs, str(tmp_path / "b"), default_path
    )["method:isbn"]
