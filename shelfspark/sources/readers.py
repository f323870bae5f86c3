"""Read Parquet, CSV and JSON and conform the data to explicit schemas."""

from collections.abc import Collection
from posixpath import join, splitext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from shelfspark import storage
from shelfspark.errors import InputError
from shelfspark.functions.lists import decode_list_text, encode_list_text
from shelfspark.functions.numbers import coerce_double, coerce_flag, coerce_integer
from shelfspark.schemas import TableSchema
from shelfspark.sources.folders import FileListing
from shelfspark.sources.versions import resolve_current_location

# RFC 4180: a header, doubled quotes, and line breaks allowed inside quoted fields.
CSV_DIALECT = {"header": True, "escape": '"', "multiLine": True}

JSON_EXTENSIONS = (".json", ".jsonl")

_FORMAT_BY_EXTENSION = {".csv": "csv", ".json": "json", ".jsonl": "jsonl"}


def infer_file_format(location: str) -> str:
    """Infer ``csv``, ``json`` or ``jsonl`` from the extension, defaulting to ``parquet``."""
    return _FORMAT_BY_EXTENSION.get(
        splitext(location.rstrip("/"))[1].lower(), "parquet"
    )


def table_path(data_dir: str, schema: TableSchema) -> str:
    """Return the table's Parquet path under ``data_dir``."""
    return join(data_dir, f"{schema.name}.parquet")


def load(spark: SparkSession, data_dir: str, schema: TableSchema) -> DataFrame:
    """Load a Parquet table from ``data_dir``. The data must already match ``schema``."""
    return spark.read.schema(schema.ddl).parquet(table_path(data_dir, schema))


def empty(spark: SparkSession, schema: TableSchema) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    null_exprs = [
        f"CAST(NULL AS {dtype}) AS {column}" for column, dtype in schema.types.items()
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def read_table(
    spark: SparkSession,
    location: str,
    schema: TableSchema,
    optional: Collection[str] = (),
) -> DataFrame:
    """Read a table in any supported format and apply :func:`conform_to_schema`."""
    return conform_to_schema(
        read_with_stored_schema(spark, location, schema), schema, optional
    )


def read_or_empty(
    spark: SparkSession, location: str | None, schema: TableSchema
) -> DataFrame:
    """Read existing output, or return an empty DataFrame if the location is missing or empty."""
    if location and storage.has_data(spark, resolve_current_location(spark, location)):
        return read_table(spark, location, schema)
    return empty(spark, schema)


def read_with_stored_schema(
    spark: SparkSession,
    location: str,
    schema: TableSchema,
    file_format: str | None = None,
) -> DataFrame:
    """Read a table with its stored columns, or with the columns of ``schema`` for JSON.

    Versioned tables are read at the current version. ``file_format`` overrides
    :func:`infer_file_format`.
    """
    file_format = file_format or infer_file_format(location)
    location = resolve_current_location(spark, location)
    match file_format:
        case "csv":
            return read_csv(spark, location)
        case "json" | "jsonl":
            df = read_json(spark, location, schema, lines=file_format == "jsonl")
            return df.drop(schema.row_id) if _needs_row_ids(df, schema) else df
        case _:
            return spark.read.parquet(location)


def _needs_row_ids(df: DataFrame, schema: TableSchema) -> bool:
    """Return whether row IDs need to be generated.

    Raise ``InputError`` if only some rows have an ID, because their write order is then unknown.
    """
    if not schema.row_id:
        return False
    id_count, row_count = df.agg(count(schema.row_id), count("*")).first()
    if 0 < id_count < row_count:
        raise InputError(
            f"{row_count - id_count} of {row_count} {schema.name} lack their {schema.row_id}"
        )
    return id_count < row_count


def read_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read CSV with a header, keeping all columns as strings so ISBNs are not parsed as numbers.

    The read fails on mismatched headers or rows with the wrong number of fields.
    """
    header = spark.read.options(**CSV_DIALECT).csv(location).columns
    schema = StructType([StructField(column, StringType()) for column in header])
    strict_reader = spark.read.options(
        **CSV_DIALECT, enforceSchema=False, mode="FAILFAST"
    )
    return strict_reader.schema(schema).csv(location)


def read_json(
    spark: SparkSession, location: str, schema: TableSchema, lines: bool = False
) -> DataFrame:
    """Read JSON records from a directory. Missing keys become null; malformed JSON fails the read.

    ``.json`` files may use any formatting. With ``lines`` set, they must contain one record per
    line, like ``.jsonl`` files.
    """
    records = from_json(
        "document", f"array<struct<{schema.ddl}>>", {"mode": "FAILFAST"}
    )
    return json_documents(FileListing(spark, location), lines).select(inline(records))


def json_documents(listing: FileListing, lines: bool = False) -> DataFrame:
    """Return the raw documents for :func:`read_json`, ignoring files without a JSON extension."""
    if lines:
        return listing.json_documents(None, JSON_EXTENSIONS)
    return listing.json_documents(".json", [".jsonl"])


def conform_to_schema(
    df: DataFrame, schema: TableSchema, optional: Collection[str] = ()
) -> DataFrame:
    """Select the schema's columns by name and cast them to the declared types.

    Values that cannot be cast become null. A missing row ID column is generated in file order,
    missing ``optional`` columns are filled with null, and other missing columns raise an error.
    """
    if schema.row_id and schema.row_id not in df.columns:
        # Checkpoint to keep the IDs stable, since a rescan might split the files differently.
        # Rebalance for parallelism, since each CSV file is read by a single task.
        df = assign_row_ids(df, schema.row_id).hint("rebalance", schema.row_id)
        df = storage.checkpoint_rows(df.sortWithinPartitions(schema.row_id))
    source_types = dict(df.dtypes)
    if missing := [
        name
        for name in schema.types
        if name not in source_types and name not in optional
    ]:
        raise InputError(f"{schema.name} lacks required columns: {', '.join(missing)}")
    cast_exprs = {
        column: _cast_column(column, source_types.get(column), target_type)
        for column, target_type in schema.types.items()
        if source_types.get(column) != target_type
    }
    return df.withColumns(cast_exprs).select(*schema.types)


def _cast_column(column: str, source_type: str | None, target_type: str) -> Column:
    match source_type, target_type:
        case None, _:
            return lit(None).cast(target_type)
        case "string", "int" | "bigint":
            return coerce_integer(column, target_type)
        case "string", "double":
            return coerce_double(column)
        case "string", "boolean":
            return when(isnotnull(column), coerce_flag(column))
        case "string", "array<string>":
            return decode_list_text(column)
        case "array<string>", "string":
            return encode_list_text(column)
        case "double", "string":
            # Cast through decimal to avoid scientific notation for ISBNs stored as doubles.
            return col(column).try_cast("decimal(20,0)").cast("string")
        case _:
            return col(column).try_cast(target_type)


def assign_row_ids(df: DataFrame, column: str, offset: int = 0) -> DataFrame:
    """Assign unique row IDs above ``offset``, increasing within each file but not consecutive.

    ``df`` must be read directly from files so that retried tasks generate the same IDs.
    """
    return df.withColumn(column, monotonically_increasing_id() + (offset + 1))


def get_max_id(df: DataFrame, column: str) -> int:
    """Return the maximum ID, or 0 if there is none, for use as the offset for new rows."""
    return df.agg(F.max(column)).first()[0] or 0
