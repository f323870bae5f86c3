"""Tests for readers, writers and UpsertTable, using synthetic edge-case and malformed input."""

import json
from datetime import UTC, date, datetime
from types import SimpleNamespace

import pytest

from shelfspark import storage
from shelfspark.errors import InputError
from shelfspark.jobs.inputs import (
    read_labeled_books,
    read_blocklist_books,
    read_negatives,
)
from shelfspark.schemas import LABELED_BOOKS, TableSchema
from shelfspark.sources.readers import read_json, read_or_empty, read_table
from shelfspark.sources.upserts import UpsertTable
from shelfspark.sources.writers import append_new, require_no_path_overlap, write_table
from tests.support import assert_same_rows, collect_dicts, make_df, save

NOTES_LAYOUT = TableSchema("notes", {"id": "bigint", "text": "string"}, row_id="id")

EDGE_CASE_STRINGS = [
    " padded\t",
    'a "quote"',
    '"',
    "back\\slash\\",
    '\\"',
    "a,b",
    "one\ntwo",
    "cr\rlf\r\n",
    "nan",
    "None",
    "#",
    "é😀",
    "0123",
]


@pytest.mark.parametrize("name", ["table", "table.csv", "table.json", "table.jsonl"])
def test_round_trip(spark, tmp_path, name):
    extra_types = {
        "items": "array<string>",
        "share": "double",
        "flag": "boolean",
        "day": "date",
        "moment": "timestamp",
    }
    schema = TableSchema("mixed", NOTES_LAYOUT.types | extra_types)
    common_fields = {
        "share": 1e-7 / 3,
        "flag": False,
        "day": date(2026, 5, 3),
        "moment": datetime(2026, 5, 3, 1, 2, 3, tzinfo=UTC),
    }
    rows = [
        {"id": 2**62 + n, "text": text, "items": [text, ""], **common_fields}
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    input_df = make_df(spark, schema, [*rows, {"id": 0, "items": []}])
    for _ in range(2):
        write_table(input_df, str(tmp_path / name))
    assert_same_rows(read_table(spark, str(tmp_path / name), schema), input_df)


def test_csv_reader_resolves_columns_by_name_and_assigns_row_ids(spark, tmp_path):
    (tmp_path / "notes.csv").write_bytes(b"extra,text\r\nx,first\r\ny,second\r\n")
    assert collect_dicts(
        read_table(spark, str(tmp_path / "notes.csv"), NOTES_LAYOUT)
    ) == [
        {"id": 1, "text": "first"},
        {"id": 2, "text": "second"},
    ]


def test_mismatched_csv_headers_raise(spark, tmp_path):
    csv_dir = tmp_path / "notes.csv"
    csv_dir.mkdir()
    (csv_dir / "a.csv").write_text("id,text\n1,a\n")
    (csv_dir / "b.csv").write_text("text,id\nb,2\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|header"):
        read_table(spark, str(csv_dir), NOTES_LAYOUT).collect()


def test_numeric_isbn_is_cast_to_string_without_losing_digits(spark, tmp_path):
    path = save(
        tmp_path / "list.parquet",
        "primary_isbn13 double",
        [{"primary_isbn13": 9700000000001.0}],
    )
    assert read_blocklist_books(spark, path).first().primary_isbn13 == "9700000000001"


def test_blocklist_requires_isbn_column(spark, tmp_path):
    with pytest.raises(
        InputError, match="blocklist lacks required columns: primary_isbn13"
    ):
        read_blocklist_books(
            spark, save(tmp_path / "list.parquet", "title string", [{}])
        )


def test_read_negatives_fills_missing_columns_with_null(spark, tmp_path):
    path = save(
        tmp_path / "drawn.parquet",
        "primary_isbn13 string",
        [{"primary_isbn13": "970-1.0"}],
    )
    book = read_negatives(spark, path).first()
    assert (book.isbn13_clean, book.page_count) == ("9701", None)


@pytest.mark.parametrize("label", ["", "yes", "0.5", "2"])
def test_invalid_label_raises(spark, tmp_path, label):
    (tmp_path / "books.csv").write_text(
        f"{','.join(LABELED_BOOKS.types)}\n1{',' * 12}1.0\n2{',' * 12}{label}\n"
    )
    with pytest.raises(InputError, match="1 rows, such as row_id 2"):
        read_labeled_books(spark, str(tmp_path / "books.csv"))


def test_read_json_accepts_json_lines_objects_and_arrays(spark, tmp_path):
    notes = [{"id": n, "text": "}\n{"} for n in range(40)]
    (tmp_path / "pretty.json").write_text(
        json.dumps(notes[0] | {"unknown": [{"a": 1}, {"a": 2}]}, indent=0)
    )
    (tmp_path / "array.json").write_text(json.dumps(notes[1:3], indent=2))
    (tmp_path / "few.json").write_text("\r\n\r\n".join(map(json.dumps, notes[3:5])))
    (tmp_path / "many.json").write_text("\n".join(map(json.dumps, notes[5:])) + "\n\n")
    (tmp_path / "sparse.json").write_text('{"id": 40}')
    (tmp_path / "empty.json").write_text("")
    (tmp_path / "readme.txt").write_text("not JSON")
    assert_same_rows(
        read_json(spark, str(tmp_path), NOTES_LAYOUT),
        [*notes, {"id": 40, "text": None}],
    )


def test_json_read_mode_is_independent_of_file_size(spark, tmp_path, configure):
    large_row = {"id": 1, "text": "x" * (9 << 20)}
    (tmp_path / "large.json").write_text(json.dumps(large_row, indent=2))
    assert collect_dicts(
        read_table(spark, str(tmp_path / "large.json"), NOTES_LAYOUT)
    ) == [large_row]

    configure({"spark.sql.files.maxPartitionBytes": "200"})
    notes = [{"id": n, "text": "}\n{"} for n in range(40)]
    (tmp_path / "notes.jsonl").write_text("\n".join(map(json.dumps, notes)))
    jsonl_df = read_table(spark, str(tmp_path / "notes.jsonl"), NOTES_LAYOUT)
    assert_same_rows(jsonl_df, notes)
    assert jsonl_df.selectExpr("spark_partition_id()").distinct().count() > 1


def test_partially_missing_ids_raise_instead_of_renumbering(spark, tmp_path):
    (tmp_path / "notes.json").write_text(
        '{"id": 900}\n{"id": 5}\n{"text": "unnumbered"}'
    )
    with pytest.raises(InputError, match="1 of 3 .* lack their id"):
        read_table(spark, str(tmp_path / "notes.json"), NOTES_LAYOUT)


def test_json_reader_assigns_row_ids_when_all_are_missing(spark, tmp_path):
    (tmp_path / "notes.json").write_text('{"text": "first"}\n{"text": "second"}')
    notes = read_table(spark, str(tmp_path / "notes.json"), NOTES_LAYOUT)
    assert [row.text for row in sorted(notes.collect())] == ["first", "second"]


def test_truncated_csv_row_raises(spark, tmp_path):
    (tmp_path / "notes.csv").write_text("id,text\n1,whole\n2\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_table(spark, str(tmp_path / "notes.csv"), NOTES_LAYOUT).collect()


def test_malformed_json_raises(spark, tmp_path):
    (tmp_path / "cut.json").write_text('{"id": 1, "text": "cu')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_json(spark, str(tmp_path), NOTES_LAYOUT).collect()


def test_missing_or_empty_output_reads_as_empty_table(spark, tmp_path):
    (tmp_path / "blank.csv").write_text("")
    (tmp_path / "unfinished" / "_temporary").mkdir(parents=True)
    for name in ("absent", "blank.csv", "unfinished"):
        assert (
            collect_dicts(read_or_empty(spark, str(tmp_path / name), NOTES_LAYOUT))
            == []
        )


@pytest.mark.parametrize("name", ["log", "log.csv", "log.json"])
def test_append_new_skips_existing_keys(spark, tmp_path, name):
    path = str(tmp_path / name)
    append_new(make_df(spark, NOTES_LAYOUT, [{"id": 1, "text": "first"}]), path, "id")
    append_new(
        make_df(
            spark, NOTES_LAYOUT, [{"id": 1, "text": "again"}, {"id": 2, "text": "new"}]
        ),
        path,
        "id",
    )
    assert dict(read_table(spark, path, NOTES_LAYOUT).collect()) == {
        1: "first",
        2: "new",
    }


def test_overlapping_input_and_output_paths_raise(spark, tmp_path):
    require_no_path_overlap(spark, f"{tmp_path}/books", f"{tmp_path}/books_raw")
    with pytest.raises(InputError, match="would replace"):
        require_no_path_overlap(
            spark, f"file:{tmp_path}/books/", f"{tmp_path}/books/part.parquet"
        )


def test_write_table_refuses_to_overwrite_non_table_path(spark, tmp_path):
    (tmp_path / "notes.csv").write_text("kept")
    for path in (tmp_path, tmp_path / "notes.csv"):
        with pytest.raises(InputError, match="other than a table"):
            write_table(spark.range(1), str(path))
    assert (tmp_path / "notes.csv").read_text() == "kept"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(SimpleNamespace(sparkContext=sc, conf={}))


def test_scratch_cleanup_removes_only_its_own_directory(spark, tmp_path):
    (tmp_path / "other").write_text("kept")
    with storage.Scratch(spark, "trial", str(tmp_path)) as scratch:
        assert scratch.keep(spark.range(3), "rows").count() == 3
    assert [path.name for path in tmp_path.iterdir()] == ["other"]


@pytest.mark.parametrize("precedence, winner", [((), "b"), (("text",), "z")])
def test_upsert_handles_replays_compaction_and_uncommitted_writes(
    spark, tmp_path, precedence, winner
):
    table = UpsertTable(spark, str(tmp_path), ["id"], precedence, compact_every=2)
    for batch_id, text in enumerate("azcb"):
        for _ in range(2):
            table.upsert(
                make_df(
                    spark,
                    NOTES_LAYOUT,
                    [{"id": -1, "text": text}, {"id": batch_id, "text": text}],
                ),
                batch_id,
            )
    save(
        tmp_path / "batch=4" / "part.parquet",
        NOTES_LAYOUT,
        [{"id": -1, "text": "zz unfinished"}],
    )
    assert dict(table.read().collect()) == {-1: winner, **dict(enumerate("azcb"))}
    partition_dirs = {file.split("/")[-2] for file in table.read().inputFiles()}
    assert partition_dirs == {"batch=0", "batch=2", "batch=3"}
    assert table.next_batch() == 4


def test_replayed_batch_is_not_double_counted(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["text"], summed=["id"], compact_every=2)
    for batch_id in (0, 1, 1, 2, 2, 3):
        table.upsert(
            make_df(spark, NOTES_LAYOUT, [{"id": 1, "text": "a"}] * 2), batch_id
        )
    assert collect_dicts(table.read()) == [{"id": 8, "text": "a"}]


def test_compaction_merges_deltas_without_rewriting_initial_load(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"], compact_every=2)
    table.upsert(spark.range(100, 1000), 0)
    for batch_id in range(1, 7):
        table.upsert(spark.range(batch_id, batch_id + 1), batch_id)
    rows_per_batch = dict(
        spark.read.parquet(str(tmp_path)).groupBy("batch").count().collect()
    )
    assert rows_per_batch == {0: 900, 1: 1, 2: 2, 3: 1, 4: 4, 5: 1, 6: 2}
    assert table.read().count() == 906
