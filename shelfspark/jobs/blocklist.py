"""Jobs that build the blocklist of listed books to exclude from negative sampling."""

import json
from collections.abc import Sequence
from dataclasses import astuple
from functools import reduce
from hashlib import sha256
from itertools import batched
from posixpath import join

from pyspark.sql import DataFrame, SparkSession

from shelfspark import storage
from shelfspark.jobs.inputs import read_blocklist_books
from shelfspark.jobs.reporting import Figures, log, report
from shelfspark.plans import archive
from shelfspark.plans.payloads import (
    POSITION,
    Week,
    flatten,
    newest_weeks,
    of_weeks,
    parse,
)
from shelfspark.plans.screening import count_match_keys
from shelfspark.schemas import BLOCKLIST, WEEKLY_PAYLOADS
from shelfspark.sources.readers import empty, read_with_stored_schema, read_table
from shelfspark.sources.writers import (
    require_no_path_overlap,
    write_parquet,
    write_table,
)

_BOOK_FIELDS = ("title", "author", "primary_isbn13")


def build_blocklist(
    spark: SparkSession,
    payloads: str,
    output: str,
    weeks: int = 260,
    weeks_per_step: int = 52,
    checkpoint_dir: str | None = None,
) -> Figures:
    """Build a blocklist of all ISBNs in the latest linked weeks, including superseded fetches.

    Payloads are parsed once into a narrow table. Weeks are then processed in steps, each saved
    under ``checkpoint_dir`` (in the shared directory by default). A restart skips completed steps.
    """
    require_no_path_overlap(spark, output, payloads)
    payloads_df = read_table(spark, payloads, WEEKLY_PAYLOADS)
    checkpoint = WeekCheckpoint(
        spark, checkpoint_dir or _default_checkpoint(spark, output)
    )
    with storage.Scratch(spark, "parsed-lists") as scratch:
        parsed_df = scratch.keep(
            parse(payloads_df, _BOOK_FIELDS).drop("payload"), "parsed"
        )
        target_weeks = newest_weeks(parsed_df, weeks)
        pending_weeks = checkpoint.resume(target_weeks)
        for step_weeks in batched(pending_weeks, weeks_per_step):
            appearances_df = archive.appearances(
                flatten(of_weeks(parsed_df, step_weeks)), POSITION
            )
            checkpoint.save(
                step_weeks, archive.get_latest_appearances(appearances_df, POSITION)
            )

    blocklist_df = (
        archive.blocklist(checkpoint.read(), POSITION)
        if target_weeks
        else empty(spark, BLOCKLIST)
    )
    write_table(blocklist_df, output)
    checkpoint.clear()
    metrics = {
        "weeks": len(target_weeks),
        "weeks_resumed": len(target_weeks) - len(pending_weeks),
        "isbns": read_with_stored_schema(spark, output, BLOCKLIST).count(),
    }
    return report("blocklist", metrics)


def _default_checkpoint(spark: SparkSession, output: str) -> str:
    if not spark.conf.get("spark.checkpoint.dir", None):
        log.warning(
            "without checkpoint_dir or spark.checkpoint.dir, a restart begins afresh"
        )
    output_digest = sha256(storage.qualify_path(spark, output).encode()).hexdigest()
    return join(storage.get_shared_dir(spark), f"blocklist-{output_digest}")


def import_blocklists(
    spark: SparkSession, blocklists: Sequence[str], output: str
) -> Figures:
    """Combine blocklists with different schemas into one table of screening keys.

    Each blocklist is read using its own header. Screening and sampling jobs accept the output in
    place of a blocklist. Reports the number of keys of each kind.
    """
    require_no_path_overlap(spark, output, *blocklists)
    books_df = reduce(
        DataFrame.union, (read_blocklist_books(spark, path) for path in blocklists)
    )
    keys_df = write_parquet(count_match_keys(books_df), output)
    return report("blocked keys", dict(keys_df.groupBy("kind").count().collect()))


class WeekCheckpoint:
    """Partial results stored in one directory per step, with a marker file listing its weeks."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._made: list[storage.Scratch] = []
        self._inherited: list[str] = []

    def resume(self, target_weeks: Sequence[Week]) -> list[Week]:
        """Reuse completed steps from an interrupted run and return the pending weeks.

        A step is reused only if all its weeks are still requested and have no new payloads.
        """
        pending = {_week_signature(week): week for week in target_weeks}
        for name in storage.children(self._spark, self._folder):
            step_dir = join(self._folder, name)
            completed = self._covered(step_dir)
            if completed and completed <= pending.keys():
                self._inherited.append(step_dir)
                pending = {
                    key: week for key, week in pending.items() if key not in completed
                }
        return list(pending.values())

    def save(self, weeks: Sequence[Week], df: DataFrame) -> None:
        """Write the results for ``weeks``, then commit the step by writing its marker file."""
        step = storage.Scratch(self._spark, "step", self._folder)
        self._made.append(step)
        df.write.parquet(step.location)
        storage.write_text(
            self._spark,
            _marker_path(step.location),
            "\n".join(map(_week_signature, weeks)),
        )

    def read(self) -> DataFrame:
        """Read the results of all resumed and newly saved steps."""
        return self._spark.read.parquet(
            *self._inherited, *(step.location for step in self._made)
        )

    def clear(self) -> None:
        """Delete this run's steps. Invalidate resumed steps by emptying only their marker files."""
        for step in self._made:
            step.remove()
        for step_dir in self._inherited:
            storage.write_text(self._spark, _marker_path(step_dir), "")

    def _covered(self, step_dir: str) -> set[str]:
        if not storage.exists(self._spark, _marker_path(step_dir)):
            return set()
        return set(storage.read_text(self._spark, _marker_path(step_dir)).splitlines())


def _marker_path(step_dir: str) -> str:
    return join(step_dir, "_WEEKS")


def _week_signature(week: Week) -> str:
    return json.dumps(astuple(week), default=str)
