"""Recover saved JSON records that have no declared schema."""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode_outer,
    flatten,
    isnotnull,
    isnull,
    transform,
    when,
)

from shelfspark.functions.json_text import json_type, parsed, salvage, split_json_values
from shelfspark.functions.literals import create_literal_df
from shelfspark.jobs.reporting import Figures, report, validate_outcome_counts
from shelfspark.operators.json_layout import (
    MAX_KEYS,
    flatten_records,
    discover_keys,
    select_variant_keys,
)
from shelfspark.operators.json_paths import profile_paths
from shelfspark.sources.folders import FileListing
from shelfspark.sources.observed import Observed
from shelfspark.sources.writers import require_no_path_overlap, write_tables
from shelfspark.storage import Scratch

_KEY_REPORT_SCHEMA = (
    "key_name string, column_name string, column_type string, value_counts map<string,bigint>,"
    " type_conflict boolean"
)


def recover_records(
    spark: SparkSession,
    records: str,
    output_dir: str,
    max_keys: int = MAX_KEYS,
    lines: bool = False,
) -> Figures:
    """Load a directory's ``.json`` files into one table whose schema is the union of their keys.

    Files can be any size and contain one or more single-line or multiline objects. Writes
    ``recovered``, ``keys`` (each key's column and types), ``nested_keys`` (the nested schema of
    the ``variant`` columns), and ``quarantine`` (the file name and text of anything that is not a
    JSON object, including blank files). Reports keys with conflicting types.

    Set ``lines`` if there is one object per line, to avoid a shuffle for large files. Blank lines
    and files are then skipped.
    """
    output_names = ("recovered", "keys", "nested_keys", "quarantine")
    for name in output_names:
        require_no_path_overlap(spark, join(output_dir, name), records)
    with Scratch(spark, "recover-records") as scratch:
        listing = FileListing.complete(spark, records, (".json",), scratch)
        raw_df = (
            listing.json_documents(None, [".json"])
            if lines
            else listing.json_texts(".json")
        )
        observed = Observed(_parse_records(raw_df.toDF("file_name", "text")))
        parsed_df = scratch.keep(observed.rows, "found")
        valid_df = parsed_df.filter(isnull("problem"))
        keys = discover_keys(valid_df, max_keys)
        key_report_rows = [
            key._asdict() | {"type_conflict": key.type_conflict} for key in keys
        ]
        tables = (
            flatten_records(valid_df, keys),
            create_literal_df(spark, key_report_rows, _KEY_REPORT_SCHEMA),
            profile_paths(valid_df, select_variant_keys(keys), scratch),
            parsed_df.filter(isnotnull("problem")).select(
                "file_name", "problem", "text"
            ),
        )
        written_counts = write_tables(
            spark, dict(zip(output_names, tables)), output_dir
        )
    counts = {name: written_counts[name] for name in ("recovered", "quarantine")}
    validate_outcome_counts("records", observed.count(), counts)
    conflicts = {key.key_name: key.value_counts for key in keys if key.type_conflict}
    return report(
        "recovered records", counts | {"keys": len(keys), "type_conflicts": conflicts}
    )


def _parse_records(files_df: DataFrame) -> DataFrame:
    """Parse each JSON value into a ``record``, or return its ``problem`` and raw ``text`` if invalid."""
    text = col("text")
    fragments = flatten(transform(split_json_values(text), salvage))
    non_blank_fragments = F.filter(fragments, lambda fragment: fragment.rlike(r"\S"))
    values_df = files_df.select(
        "file_name", explode_outer(non_blank_fragments).alias("text")
    )
    values_df = values_df.withColumn("record", parsed(text)).withColumn(
        "kind", json_type("record")
    )
    error_reason = (
        when(text.isNull(), "blank")
        .when(isnull("kind"), "malformed")
        .when(col("kind") != "object", "not_object")
    )
    return values_df.select(
        "file_name",
        when(error_reason.isNull(), col("record")).alias("record"),
        error_reason.alias("problem"),
        when(error_reason.isNotNull(), text).alias("text"),
    )
