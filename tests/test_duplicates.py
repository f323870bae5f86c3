"""Test duplicate grouping against brute force, and the deduplication job, on synthetic books."""

import re
from itertools import combinations

import pytest
from pyspark.sql.functions import expr

from shelfspark.errors import InputError
from shelfspark.jobs.features import deduplicate_labeled_books
from shelfspark.plans import duplicates
from shelfspark.plans.spellings import generate_book_variants
from shelfspark.queries import modeling
from shelfspark.schemas import LABELED_BOOKS, VARIANT_VOLUMES
from shelfspark.sources.readers import table_path
from tests.support import assert_scalable_plan, save
from tests.test_title_search import edits


def is_typo(a: str, b: str) -> bool:
    min_len = min(len(a), len(b))
    max_edits = 1 + min(len(a), len(b)) // 16
    return (
        min_len >= 10
        and re.findall(r"\d", a) == re.findall(r"\d", b)
        and edits(a, b) <= max_edits
    )


def test_duplicate_groups_match_pairwise_comparison(spark, small):
    books = spark.read.parquet(table_path(small, VARIANT_VOLUMES)).selectExpr(
        "variant_id AS book",
        "string(NULL) AS isbn",
        "volume_info.title",
        "array_join(volume_info.authors, ';') AS author",
    )
    variants = generate_book_variants(books).filter("is_named AND shortened = 0")
    variants = variants.select("book", "number", "title", "name").collect()
    groups, typo_count = {row.book: {row.book} for row in books.collect()}, 0
    for (a, num_a, title_a, name_a), (b, num_b, title_b, name_b) in combinations(
        variants, 2
    ):
        if num_a == num_b and (title_a == title_b or name_a == name_b):
            texts = (title_a, title_b) if name_a == name_b else (name_a, name_b)
            if texts[0] == texts[1] or is_typo(*texts):
                typo_count += texts[0] != texts[1]
                merged = groups[a] | groups[b]
                groups |= dict.fromkeys(merged, merged)
    expected = sorted((book, min(group)) for book, group in groups.items())
    assert (
        sorted(duplicates.same_books(books).collect()) == expected and typo_count > 30
    )


def test_deduplication_keeps_best_row_per_book(spark, tmp_path):
    isbn, author = "9780000000017", "Gilbert Moberly"
    rows = [
        (1, None, "The Stone Harbor Lights", author, 0),
        (1, isbn, "stone harbor ligths (Large Print)", "Moberly, Gilbert", 1),
        (1, f"{isbn}.0", None, None, 0),
        (1, None, "Stone Harbor Lights", "Hal Roe and Gilbert Moberley", 0),
        (5, None, "Stone Harbor Lights, Book Two", author, 0),
        (5, "9780000000024", "Stone Harbor Lights II", author, 0),
        (7, None, "Stone Harbor Lights III", author, 0),
        (8, None, "Stone Harbor Lights: The Return", author, 0),
        (9, None, "Stone Harbor Lights", "Ida Poe", 1),
        (10, None, "Cold Sea", author, 0),
        (11, None, "Gold Sea", author, 0),
        (12, None, "Room 101 at Midnight", author, 0),
        (13, None, "Room 102 at Midnight", author, 0),
        (14, None, "Тихая гавань", author, 0),
        (14, None, "ТИХАЯ  ГАВАНЬ!", author, 0),
        (16, None, "Белая ночь", author, 0),
        (17, "nan", "Poems", None, 0),
        (18, "nan", "Poems", " ", 0),
        (19, "", None, author, 0),
        (20, "", "", author, 0),
    ]
    columns = ("row_id", "isbn13_clean", "title", "author", "is_bestseller")
    books = [
        dict(zip(columns, (row_id, *row[1:])))
        for row_id, row in enumerate(rows, start=1)
    ]
    source = save(tmp_path / "in.parquet", LABELED_BOOKS, books)
    output = str(tmp_path / "out")
    metrics = deduplicate_labeled_books(spark, source, output)

    groups = spark.read.parquet(f"{output}/groups").orderBy("row_id").collect()
    assert [row.group_id for row in groups] == [row[0] for row in rows]
    assert [row.row_id for row in groups if row.labels_disagree] == [1, 2, 3, 4]
    expected = spark.read.parquet(source).filter("row_id NOT IN (1, 3, 4, 5, 15)")
    assert sorted(spark.read.parquet(f"{output}/labeled_books").collect()) == sorted(
        expected.collect()
    )
    leaks = sum(row.is_test_leak for row in groups)
    assert metrics == {
        "rows": 20,
        "kept": 15,
        "copies": 5,
        "disputed": 1,
        "test_leaks": leaks,
    }
    with pytest.raises(InputError, match="would replace the input"):
        deduplicate_labeled_books(spark, f"{output}/labeled_books", output)


def test_grouping_handles_heavily_skewed_duplicates(spark, tmp_path):
    exprs = {
        "row_id": "id",
        "title": "if(id % 3 = 0, 'Stone Harbor Lights', md5(string(id DIV 3)))",
        "author": "'Gilbert Moberly'",
        "is_bestseller": "id % 3 = 0",
    }
    dtypes = LABELED_BOOKS.types.items()
    columns = (
        expr(exprs.get(name, "NULL")).cast(dtype).alias(name) for name, dtype in dtypes
    )
    spark.range(30_000).select(*columns).write.parquet(
        str(tmp_path / "labeled_books.parquet")
    )
    result = modeling.group_duplicate_books(spark, str(tmp_path))
    assert_scalable_plan(result)
    splits = modeling.stratified_split_and_folds(spark, str(tmp_path)).select(
        "row_id", "split"
    )
    splits, rows = dict(splits.collect()), sorted(result.collect())
    group_ids = [n - n % 3 + 1 if n % 3 else 0 for n in range(30_000)]
    train_groups = {group_ids[n] for n, split in splits.items() if split == "train"}
    assert [
        (row.group_id, row.group_size, row.is_kept, row.is_test_leak) for row in rows
    ] == [
        (
            group,
            2 if group else 10_000,
            n == group,
            splits[n] == "test" and group in train_groups,
        )
        for n, group in enumerate(group_ids)
    ]


def test_deduplication_handles_empty_table(spark, tmp_path):
    source = save(tmp_path / "in.parquet", LABELED_BOOKS, [])
    assert set(
        deduplicate_labeled_books(spark, source, str(tmp_path / "out")).values()
    ) == {0}
