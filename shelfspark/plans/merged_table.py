"""The analysis table represented by its two join inputs, to summarize it without materializing it.

An ISBN with m volume records and n library records has m * n rows in the joined table. A summary of
one side's columns needs each of its records only once, weighted by its join multiplicity
(``copies``). For summaries that need both sides, their distinct values are joined instead of their
full records.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, xxhash64

from shelfspark.defaults import AS_OF_YEAR
from shelfspark.operators.joins import lookup_join, salted_left_join
from shelfspark.plans import merging
from shelfspark.session import run_concurrently
from shelfspark.storage import stored

ISBN = "isbn13_clean"


@dataclass(frozen=True)
class MergedTable:
    """The unmaterialized :func:`merging.merge` of ``volumes`` and ``library``, features included."""

    volumes: DataFrame
    library: DataFrame
    as_of_year: int = AS_OF_YEAR

    @classmethod
    def of_records(
        cls,
        volume_records: DataFrame,
        library_records: DataFrame,
        as_of_year: int = AS_OF_YEAR,
    ) -> Self:
        """Derive both sides from saved records."""
        volumes = merging.with_volume_features(
            merging.with_longevity_targets(volume_records)
        )
        return cls(volumes, merging.with_library_features(library_records), as_of_year)

    def stored_for(self, columns: Iterable[str]) -> Self:
        """Return a copy with both sides pruned to what ``columns`` require and written to storage."""
        required = {ISBN, "library_record_id"}.union(
            *(self._inputs.get(c, {c}) for c in columns)
        )
        write_tasks = (
            partial(
                stored, side.select(sorted(required.intersection(side.columns))), "side"
            )
            for side in (self.volumes, self.library)
        )
        return MergedTable(
            *run_concurrently(self.volumes.sparkSession, *write_tasks), self.as_of_year
        )

    @cached_property
    def types(self) -> dict[str, str]:
        """The data type of each column, excluding the record ids."""
        joined = merging.with_agreement_columns(
            self.volumes.join(self._facts, ISBN), self.as_of_year
        )
        return dict(joined.drop(*merging.RECORD_IDS).dtypes)

    @cached_property
    def volume_side(self) -> DataFrame:
        """One row per volume record, with ``copies`` and the first matching library record id."""
        library_counts = self.library.groupBy(ISBN).agg(
            count("*").alias("copies"),
            F.min("library_record_id").alias("library_record_id"),
        )
        weighted = lookup_join(self.volumes, library_counts, ISBN).fillna({"copies": 1})
        return merging.with_agreement_columns(weighted, self.as_of_year)

    @cached_property
    def library_side(self) -> DataFrame:
        """One row per matched library record with ``copies``, plus null rows for unmatched books."""
        volume_counts = self.volumes.groupBy(ISBN).agg(count("*").alias("copies"))
        matched = lookup_join(self._facts, volume_counts, ISBN, "inner")
        unmatched = volume_counts.join(
            self.library.select(ISBN).distinct(), ISBN, "left_anti"
        )
        weighted = matched.unionByName(unmatched, allowMissingColumns=True)
        return merging.with_agreement_columns(weighted, self.as_of_year)

    def weighted(self, *columns: str) -> DataFrame:
        """Return rows that reproduce the merged table's ``columns`` when weighted by ``copies``."""
        return self._rows_of(self._source(columns))

    def summarize(
        self,
        column_specs: Iterable[str | tuple[str, str]],
        summary_fn: Callable[..., DataFrame],
    ) -> DataFrame:
        """Union the results of ``summary_fn(df, specs, weight=...)`` for columns or column pairs.

        Specs with the same source are computed in a single pass over it.
        """
        specs_by_source = defaultdict(list)
        for spec in column_specs:
            columns = [spec] if isinstance(spec, str) else spec
            specs_by_source[self._source(columns)].append(spec)
        # Each join of distinct values eagerly counts its keys, so build the sources concurrently.
        tables = run_concurrently(
            self.volumes.sparkSession,
            *(partial(self._rows_of, source) for source in specs_by_source),
        )
        summaries = map(
            partial(summary_fn, weight="copies"), tables, specs_by_source.values()
        )
        return reduce(DataFrame.unionByName, summaries)

    def _source(self, columns: Sequence[str]) -> DataFrame | frozenset[str]:
        """Return the side containing all ``columns``, or else the inputs needed from both sides."""
        for side, side_columns in self._columns_by_side.items():
            if side_columns.issuperset(columns):
                return side
        return frozenset().union(*(self._inputs.get(name, {name}) for name in columns))

    def _rows_of(self, source: DataFrame | frozenset[str]) -> DataFrame:
        if isinstance(source, DataFrame):
            return source

        def count_by_value(side: DataFrame, count_column: str) -> DataFrame:
            group_columns = sorted(source.intersection(side.columns) | {ISBN})
            counts = side.groupBy(group_columns).agg(count("*").alias(count_column))
            return counts.withColumn(f"{count_column}_id", xxhash64(*group_columns))

        sides = count_by_value(self.volumes, "books"), count_by_value(
            self._facts, "facts"
        )
        joined = salted_left_join(*sides, ISBN, ("books_id", "facts_id"))
        weighted = joined.withColumn("copies", expr("books * coalesce(facts, 1)"))
        return merging.with_agreement_columns(weighted, self.as_of_year)

    @cached_property
    def _columns_by_side(self) -> dict[DataFrame, set[str]]:
        return {
            side: set(side.columns) for side in (self.volume_side, self.library_side)
        }

    @cached_property
    def _inputs(self) -> dict[str, set[str]]:
        derived = merging.agreement_columns(self.as_of_year)
        return {name: column.inputs for name, column in derived.items()}

    @cached_property
    def _facts(self) -> DataFrame:
        return self.library.withColumnRenamed("primary_isbn13", "primary_isbn13_ol")
