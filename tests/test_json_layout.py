"""Tests for profiling nested JSON and reading files split across tasks. All JSON is synthetic."""

import json
import re
from collections import Counter, defaultdict
from random import Random

import pytest

from shelfspark.functions.json_text import parsed
from shelfspark.jobs.recovery import recover_records
from shelfspark.operators.json_paths import LEVELS_PER_PASS, profile_paths
from shelfspark.schemas import WEEKLY_PAYLOADS
from shelfspark.sources import folders
from shelfspark.storage import Scratch
from tests.support import assert_scalable_plan, make_df, physical_plan, save
from tests.test_json_jobs import to_canonical_json, write_landing_files, table

KEYS = ["a", "A", "b_1", "a.b", "", "[*]", 'say "é"', "a\n"]
JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def random_json_value(rng: Random, depth: int):
    draw = rng.random() if depth else 1
    if draw < 0.4:
        return random_json_object(rng, depth - 1)
    if draw < 0.65:
        return [random_json_value(rng, depth - 1) for _ in range(rng.randrange(3))]
    return rng.choice([None, True, 7, 2.5, 10**30, "", "}\n{", "[1]"])


def random_json_object(rng: Random, depth: int) -> dict:
    return {
        key: random_json_value(rng, depth) for key in rng.sample(KEYS, rng.randrange(4))
    }


def walk_json_paths(value, path="$", parent_path=None):
    yield path, JSON_TYPE_NAMES.get(type(value), "number"), parent_path
    for element in value if isinstance(value, list) else ():
        yield from walk_json_paths(element, f"{path}[*]")
    for key, member in value.items() if isinstance(value, dict) else ():
        segment = (
            key
            if re.fullmatch(r"[A-Za-z]\w*", key)
            else json.dumps(key, ensure_ascii=False)
        )
        yield from walk_json_paths(member, f"{path}.{segment}", path)


@pytest.mark.parametrize("levels_per_pass", [2, LEVELS_PER_PASS])
def test_profile_paths_matches_recursive_traversal(spark, levels_per_pass):
    rng = Random(levels_per_pass)
    values = [random_json_value(rng, 9) for _ in range(150)] * 2
    occurrences = defaultdict(list)
    parents = {}
    path_counts = Counter()
    types_by_path = defaultdict(set)
    for row_id, value in enumerate(values):
        for path, json_type, parent_path in walk_json_paths(value):
            occurrences[path, json_type].append(row_id)
            parents[path] = parent_path
            path_counts[path] += 1
            types_by_path[path] |= {json_type} - {"null"}

    def count_missing(path: str) -> int:
        return (
            len(occurrences[parents[path], "object"]) - path_counts[path]
            if parents[path]
            else 0
        )

    expected = [
        (
            path,
            json_type,
            len(row_ids),
            count_missing(path),
            len(types_by_path[path]) > 1,
            row_ids[0],
            row_ids[-1],
        )
        for (path, json_type), row_ids in occurrences.items()
    ]
    texts = enumerate([*map(json.dumps, values), None, '{"cut'])
    df = make_df(
        spark, "path int, text string", ({"path": n, "text": text} for n, text in texts)
    )
    with Scratch(spark, "paths") as scratch:
        profile = profile_paths(df, parsed("text"), scratch, "path", levels_per_pass)
        assert sorted(profile.collect()) == sorted(expected)
        assert_scalable_plan(profile)


def test_recovery_reports_nested_type_conflicts(spark, tmp_path):
    lines = (
        '{"n": 1, "series": {"part": 1}}\n{"series": {"part": "II"}}\noops\n\n{"n": 3}'
    )
    landing_dir = write_landing_files(tmp_path / "saved", {"a.json": lines})
    metrics = recover_records(spark, landing_dir, str(tmp_path), lines=True)
    assert (metrics["recovered"], metrics["quarantine"], metrics["type_conflicts"]) == (
        3,
        1,
        {},
    )
    assert sorted(table(spark, tmp_path, "nested_keys").collect()) == [
        ("$", "object", 3, 0, False),
        ("$.series", "object", 2, 1, False),
        ("$.series.part", "number", 1, 0, True),
        ("$.series.part", "string", 1, 0, True),
    ]


@pytest.fixture
def in_blocks(monkeypatch, configure):
    """Return a function that enables splitting files larger than 100 bytes across tasks."""

    def enable_file_splitting(block_bytes: int) -> None:
        monkeypatch.setattr(folders, "WHOLE_FILE_BYTES", 100)
        configure({"spark.sql.files.maxPartitionBytes": block_bytes})

    return enable_file_splitting


@pytest.mark.parametrize("block_bytes", [97, 1000])
def test_split_reads_return_all_documents_regardless_of_formatting(
    spark, tmp_path, in_blocks, block_bytes
):
    rng = Random(block_bytes)
    objects = [random_json_object(rng, 3) for _ in range(25)] + [
        {"long": [{}] * 150},
        {},
    ]
    files = {
        "lines.json": "\ufeff" + "\r\n".join(map(json.dumps, objects)),
        "a b/flush+left.json": "\n\n".join(
            json.dumps(obj, indent=0) for obj in objects
        ),
        "pretty.json": "".join(json.dumps(obj, indent=2) + "\n" for obj in objects),
        "small.json": "{}",
    }
    in_blocks(block_bytes)
    documents = folders.FileListing(
        spark, write_landing_files(tmp_path, files)
    ).json_documents(".json")
    values_by_file = defaultdict(list)
    for name, document in documents.collect():
        values_by_file[name].append(json.loads(document))
    expected = dict.fromkeys(files, to_canonical_json(objects)) | {"small.json": ["{}"]}
    assert {
        name: to_canonical_json(values) for name, values in values_by_file.items()
    } == expected
    assert "ReusedExchange" in physical_plan(documents)


def test_malformed_file_recovery_matches_for_whole_file_and_split_reads(
    spark, tmp_path, in_blocks
):
    malformed = '{"n": 1}\n{"n": "cut\n{"n": 2}\noops\n{\n "n": [\n  {"x": 0}\n{\n "n": 3\n}\n[4]\n'
    files = {
        "a.json": malformed * 9,
        "_hidden.json": malformed * 2,
        "blank.json": " \n" * 200,
    }
    landing_dir = write_landing_files(tmp_path / "saved", files)

    def run_recovery() -> tuple:
        metrics = recover_records(spark, landing_dir, str(tmp_path))
        quarantine = table(spark, tmp_path, "quarantine").collect()
        normalized_quarantine = sorted(
            (*metadata, (text or "").strip()) for *metadata, text in quarantine
        )
        return (
            metrics,
            sorted(table(spark, tmp_path, "recovered").collect()),
            normalized_quarantine,
        )

    whole_file_result = run_recovery()
    assert whole_file_result[1] == [(n,) for n in (1, 2, 3) for _ in range(11)]
    in_blocks(50)
    assert run_recovery() == whole_file_result
