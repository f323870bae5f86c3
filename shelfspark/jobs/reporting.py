"""Job metrics logging and row count reconciliation."""

import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfspark.errors import ReconciliationError
from shelfspark.storage import checkpoint_rows

type Figures = dict[str, Any]

log = logging.getLogger("shelfspark.jobs")


def report(job_name: str, metrics: Figures) -> Figures:
    """Log a job's metrics and return them."""
    log.info("%s: %s", job_name, metrics)
    return metrics


def validate_match_counts(expected: int, found: int, not_found: int) -> None:
    """Raise ``ReconciliationError`` unless ``found`` and ``not_found`` sum to ``expected``."""
    if found + not_found != expected:
        raise ReconciliationError(
            f"{found} books found and {not_found} not found, of {expected}"
        )


def validate_outcome_counts(
    entity_name: str, input_count: int, outcome_counts: Mapping[str, int]
) -> None:
    """Raise ``ReconciliationError`` unless the outcome counts sum to the input count."""
    if sum(outcome_counts.values()) != input_count:
        raise ReconciliationError(
            f"{input_count} {entity_name} were read, but became {dict(outcome_counts)}"
        )


def warn_if_unreconciled(metrics_df: DataFrame) -> DataFrame:
    """Checkpoint and return the reconciliation metrics, logging a warning on a count mismatch."""
    metrics_df = checkpoint_rows(metrics_df)
    totals_df = metrics_df.filter(col("measure").isin("expected", "found", "not_found"))
    try:
        validate_match_counts(**dict(totals_df.collect()))
    except ReconciliationError as exc:
        log.warning("enrichment does not reconcile: %s", exc)
    return metrics_df
