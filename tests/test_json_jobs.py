"""Tests that jobs account for every file, record and request. The malformed JSON is synthetic."""

import json
from pathlib import Path

import pytest

from shelfspark.errors import InputError
from shelfspark.jobs.recovery import recover_records
from shelfspark.operators.json_layout import profile_keys
from shelfspark.plans.requests import REQUESTS
from shelfspark.streaming.lists import ingest_lists
from tests.support import save


def write_landing_files(landing_dir: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_text(text)
    return str(landing_dir)


def table(spark, output_dir: Path, name: str):
    return spark.read.parquet(str(output_dir / name))


def to_canonical_json(objects) -> list[str]:
    without_nulls = (
        {key: value for key, value in obj.items() if value is not None}
        for obj in objects
    )
    return sorted(json.dumps(obj, sort_keys=True) for obj in without_nulls)


def test_recovery_preserves_values_and_types(spark, tmp_path):
    objects = [
        {
            "title": "A\n}\n{",
            "year": 1999,
            "tags": ["x"],
            "series": {"raw": 1, "RAW": [{}]},
        },
        {
            "Title": "B",
            "year": "May 1999",
            "tags": [],
            "note.by": "hand",
            "": 1,
            "a`\"'b": True,
        },
        {
            "title": None,
            "unset": None,
            "big": 10**30 + 1,
            "size": 2**62 + 1,
            "series": "Tides",
        },
        {"big": 7, "size": 1e300, "rating": 4.25, "mixed": [1, "1", None]},
        {},
    ]
    files = {
        "one.json": "\ufeff" + json.dumps(objects[0], indent=0),
        "deep/er/a+b %20é.json": json.dumps(objects[1], indent=2),
        "_tmp/.lines.json": "".join(json.dumps(obj) + "\r\n" for obj in objects[2:]),
        "_again.json": json.dumps(objects[3]),
        "ignored.jsonl": '{"other": 1}',
    }
    for _ in range(2):
        metrics = recover_records(
            spark, write_landing_files(tmp_path / "saved", files), str(tmp_path)
        )
    conflicts = {
        "series": {"object": 1, "string": 1},
        "year": {"number": 1, "string": 1},
    }
    assert metrics == {
        "recovered": 6,
        "quarantine": 0,
        "keys": 13,
        "type_conflicts": conflicts,
    }

    recovered_df = table(spark, tmp_path, "recovered")
    keys = table(spark, tmp_path, "keys").collect()
    key_by_column = {row.column_name: row.key_name for row in keys}
    records = map(json.loads, recovered_df.toJSON().collect())
    restored = (
        {key_by_column[column]: value for column, value in record.items()}
        for record in records
    )
    assert to_canonical_json(restored) == to_canonical_json([*objects, objects[3]])
    types = {row.key_name: row.column_type for row in keys}
    assert (types["title"], types["tags"], types["year"]) == (
        "string",
        "array<string>",
        "variant",
    )
    profile = {row[:2]: row[2:] for row in profile_keys(recovered_df).collect()}
    assert profile["big", "number"] == (3, 2, 3, False)
    assert profile["year", "string"] == (1, 1, 4, True)


def test_recovery_quarantines_invalid_records_and_keeps_valid_ones(spark, tmp_path):
    files = {
        "lines.json": '{"n": 1}\n{"n": "cut\n{"n": 2}\noops\n{"n": 3}\n, "rest": 1}\n{"n": 4}',
        "pretty.json": '{\n "n": 5\n}\n{\n "n": [\n  {"inner": 0}\n{\n "n": 6\n}',
        "odd.json": '[{"n": 0}]\n"text"',
        "more.json": '{"n": 0} and more',
        "twice.json": '{"n": 0, "n": 0}',
        "empty.json": "",
        "blank.json": " \n",
    }
    metrics = recover_records(
        spark, write_landing_files(tmp_path / "saved", files), str(tmp_path)
    )
    assert sorted(table(spark, tmp_path, "recovered").collect()) == [
        (n,) for n in range(1, 7)
    ]
    assert sorted(table(spark, tmp_path, "quarantine").collect()) == [
        ("blank.json", "blank", None),
        ("empty.json", "blank", None),
        ("lines.json", "malformed", ', "rest": 1}'),
        ("lines.json", "malformed", "oops"),
        ("lines.json", "malformed", '{"n": "cut'),
        ("more.json", "malformed", files["more.json"]),
        ("odd.json", "not_object", '"text"'),
        ("odd.json", "not_object", '[{"n": 0}]'),
        ("pretty.json", "malformed", '{\n "n": [\n  {"inner": 0}'),
        ("twice.json", "malformed", files["twice.json"]),
    ]
    assert (metrics["recovered"], metrics["quarantine"]) == (6, 10)


def test_recovery_handles_empty_input_and_enforces_max_keys(spark, tmp_path):
    landing_dir = write_landing_files(tmp_path / "saved", {"notes.txt": "no records"})
    assert recover_records(spark, landing_dir, str(tmp_path))["recovered"] == 0
    assert profile_keys(table(spark, tmp_path, "recovered")).isEmpty()
    write_landing_files(
        tmp_path / "saved", {"wide.json": json.dumps(dict.fromkeys("abc", 1))}
    )
    with pytest.raises(InputError, match="more than 2 different keys"):
        recover_records(spark, landing_dir, str(tmp_path), max_keys=2)
