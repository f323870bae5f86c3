"""Copy a data directory, injecting synthetic data quality issues for testing."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfspark import schemas

# Non-nullable columns of the tables whose first column is a unique ID.
_SEQUENCE_COLUMNS = {
    schemas.WEEKLY_PAYLOADS.name: ("fetch_id", "fetched_at"),
    schemas.LIST_ENTRIES.name: ("entry_id",),
    schemas.SEARCH_DOCS.name: ("candidate_id",),
    schemas.VOLUME_RECORDS.name: ("record_id",),
    schemas.LIBRARY_RECORDS.name: ("library_record_id",),
    schemas.LABELED_BOOKS.name: ("row_id", "is_bestseller"),
    schemas.TITLE_LOOKUPS.name: ("lookup_id",),
    schemas.VARIANT_VOLUMES.name: ("variant_id", "volume_id", "hit_rank"),
}

# Non-nullable columns of the tables in which rows sharing a key are duplicates.
_KEY_COLUMNS = {
    schemas.CATALOG_VOLUMES.name: ("volume_id", "hit_rank"),
    schemas.LIBRARY_EDITIONS.name: ("isbn13",),
    schemas.LIBRARY_WORKS.name: ("work_key",),
    schemas.LIBRARY_AUTHORS.name: ("author_key",),
    schemas.SUBMISSIONS.name: ("submission_id", "submitted_at"),
    schemas.SCREEN_PHRASES.name: ("phrase", "applies_to"),
}


def write_dirty_copy(source: Path, target: Path) -> None:
    """Copy each table to several shuffled files, adding duplicates and nulls at any depth."""
    rng = random.Random(7)
    for name, required_columns in (_SEQUENCE_COLUMNS | _KEY_COLUMNS).items():
        table = pq.read_table(source / f"{name}.parquet")
        key = required_columns[0]
        rows = []
        for row in table.to_pylist():
            # Seed by key so that duplicate rows get the same nulls and remain duplicates.
            row_rng = random.Random(f"{name} {row[key]}")
            rows.append(
                {
                    column: (
                        value
                        if column in required_columns
                        else _inject_nulls(value, row_rng)
                    )
                    for column, value in row.items()
                }
            )
        duplicates = [dict(row) for row in rng.sample(rows, len(rows) // 10)]
        if name in _SEQUENCE_COLUMNS:
            for new_id, row in enumerate(
                duplicates, start=max(row[key] for row in rows) + 1
            ):
                row[key] = new_id
        rows += duplicates
        rng.shuffle(rows)
        out_dir = target / f"{name}.parquet"
        out_dir.mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], table.schema),
                out_dir / f"part-{part}.parquet",
            )


def _inject_nulls(value, rng: random.Random):
    is_payload = isinstance(value, str) and value.startswith("{")
    if rng.random() < (0.004 if is_payload else 0.03):
        return None
    if isinstance(value, list):
        return [_inject_nulls(item, rng) for item in value]
    if isinstance(value, dict):
        return {field: _inject_nulls(item, rng) for field, item in value.items()}
    return value
