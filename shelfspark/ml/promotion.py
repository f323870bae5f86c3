"""Promote a newly trained model only if it outperforms the current model on the holdout set."""

import json
from collections.abc import Mapping
from posixpath import join

from shelfspark import storage
from shelfspark.ml.metrics import SELECTION_ORDER
from shelfspark.ml.model import BookModel
from shelfspark.ml.training import Experiment
from shelfspark.sources.versions import Store

DECISION_FILE = "decision.json"

# Floating-point sums vary slightly by cluster, so metrics within this tolerance count as a tie.
_TIE_TOLERANCE = 1e-12


def is_better(
    candidate_metrics: Mapping[str, float | None],
    current_metrics: Mapping[str, float | None],
) -> bool:
    """Return whether the candidate scores higher on the first selection metric that differs.

    Returns False if any selection metric is None, which happens when the test set lacks a class.
    """
    if any(
        metrics[name] is None
        for metrics in (candidate_metrics, current_metrics)
        for name in SELECTION_ORDER
    ):
        return False
    deltas = (
        candidate_metrics[name] - current_metrics[name] for name in SELECTION_ORDER
    )
    return next((delta > 0 for delta in deltas if abs(delta) > _TIE_TOLERANCE), False)


def evaluate_and_promote(
    store: Store, candidate: BookModel, experiment: Experiment
) -> dict:
    """Save the candidate as a new version and promote it if it beats the current model, if any.

    Both models are evaluated on the experiment's test set, each with its own features. The version
    is saved either way, along with the returned decision record. It is published only after all
    writes complete, so a failure leaves the previous version in service.
    """
    spark = store.spark
    current_version = store.current()
    store.require_only_versions()
    candidate_metrics = experiment.evaluate(candidate)
    current_metrics = current_version and experiment.evaluate(
        BookModel.load(spark, store.folder(current_version))
    )
    version = store.next_version()
    promoted = current_metrics is None or is_better(candidate_metrics, current_metrics)
    decision = {
        "version": version,
        "metrics": candidate_metrics,
        "rival_version": current_version,
        "rival_metrics": current_metrics,
        "promoted": promoted,
        "served_version": version if promoted else current_version,
    }
    candidate.save(spark, store.folder(version))
    storage.write_text(
        spark,
        join(store.folder(version), DECISION_FILE),
        json.dumps(decision, indent=2),
    )
    if promoted:
        store.publish(version)
    return decision
