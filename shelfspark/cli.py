"""Run a job, a stream or a report from the command line.

The options of a command are the parameters of its function.
"""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfspark.errors import InputError, ReconciliationError
from shelfspark.jobs import (
    analysis,
    blocklist,
    end_to_end,
    enrichment,
    features,
    inputs,
    lists,
    negatives,
    recovery,
    scoring,
    stores,
    training,
)
from shelfspark.ml.learners import LEARNERS, Learner
from shelfspark.plans.library import Library
from shelfspark.plans.screening import Screen
from shelfspark.queries import get_queries_by_name
from shelfspark.session import build_session
from shelfspark.sources.writers import write_table
from shelfspark.streaming import catalogs as catalog_streams
from shelfspark.streaming import lists as list_streams
from shelfspark.streaming import submissions as submission_streams
from shelfspark.streaming.feed import Feed


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame | None:
    """Run a named query on a data directory, and write the result or show its first rows."""
    queries = get_queries_by_name()
    if name not in queries:
        raise InputError(
            f"there is no query {name}; choose from {', '.join(sorted(queries))}"
        )
    result_df = queries[name](spark, data_dir)
    return write_table(result_df, output) if output else result_df


COMMANDS = (
    lists.ingest_response_files,
    lists.audit_list_payloads,
    lists.audit_payload_layout,
    lists.collect_weekly_lists,
    lists.merge_lists_into_archive,
    lists.update_archive,
    lists.build_unique_books,
    blocklist.build_blocklist,
    blocklist.import_blocklists,
    enrichment.enrich_from_volumes,
    enrichment.rebuild_volume_table,
    recovery.recover_records,
    enrichment.enrich_from_library,
    negatives.sample_negatives,
    negatives.top_up_negatives,
    analysis.clean_combined_sources,
    analysis.build_merged_features,
    analysis.store_by_isbn,
    analysis.merge_stored,
    analysis.clean_stored,
    analysis.build_labeled_books,
    analysis.write_profile_report,
    features.find_label_proxies,
    features.deduplicate_labeled_books,
    features.fit_description_terms,
    features.encode_descriptions,
    training.train_model,
    training.cross_validate_models,
    training.train_and_select_model,
    training.tune_forest_depth,
    training.tune_boosting,
    training.calibrate_model,
    training.retrain_and_promote,
    training.export_pipeline,
    training.describe_model,
    stores.describe_store,
    stores.restore_version,
    scoring.validate_submissions,
    scoring.validate_batch_requests,
    scoring.score_submissions,
    scoring.score_records,
    scoring.explain_submissions,
    scoring.recent_predictions,
    end_to_end.training_set_from_sources,
    end_to_end.sources_to_predictions,
    list_streams.ingest_lists,
    list_streams.track_unique_books,
    list_streams.grow_blocklist,
    catalog_streams.enrich_arrivals,
    catalog_streams.screen_arrivals,
    submission_streams.score_arrivals,
    submission_streams.count_arrivals,
    query,
)

# Parameters of these types are loaded from a data directory given on the command line.
_INPUT_LOADERS = {Library: inputs.load_library, Screen: inputs.load_screen}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    try:
        values = [
            _resolve_argument(spark, parameter, args)
            for parameter in _get_command_parameters(args.command)
        ]
        result = args.command(spark, *values)
    except (InputError, ReconciliationError) as error:
        parser.exit(1, f"error: {error}\n")
    match result:
        case StreamingQuery():
            result.awaitTermination()
        case DataFrame():
            result.show(truncate=60)
        case dict():
            print(json.dumps(result, indent=2))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfspark", description=__doc__)
    parser.add_argument("--master", help="where to run, unless spark-submit decides")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        docstring = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__),
            help=docstring.splitlines()[0],
            description=docstring,
        )
        subparser.set_defaults(command=command)
        for parameter in _get_command_parameters(command):
            _add_option(subparser, parameter)
    return parser


def _get_command_parameters(command: Callable) -> list[inspect.Parameter]:
    _, *cli_parameters = inspect.signature(command).parameters.values()
    return cli_parameters


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    annotation = parameter.annotation
    kwargs = {
        "default": parameter.default,
        "required": parameter.default is parameter.empty,
    }
    converters = {int: int, float: float, dict[int, int]: json.loads, Learner: learner}
    if annotation is bool:
        kwargs["action"] = "store_true"
    elif get_origin(annotation) is Sequence:
        kwargs |= {"type": converters.get(get_args(annotation)[0], str), "nargs": "+"}
    else:
        kwargs["type"] = converters.get((get_args(annotation) or [annotation])[0], str)
    parser.add_argument(f"--{_to_kebab_case(parameter.name)}", **kwargs)
    if annotation is Feed:
        parser.add_argument("--files-per-batch", type=int)
        parser.add_argument(
            "--interval", help='keep running, with a batch every "1 minute", say'
        )


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, args: argparse.Namespace
) -> Any:
    value = getattr(args, parameter.name)
    if parameter.annotation is Feed:
        return Feed(value, args.files_per_batch, args.interval)
    if loader := _INPUT_LOADERS.get(parameter.annotation):
        return loader(spark, value)
    return value


def learner(name: str) -> Learner:
    """Look up a learner by name."""
    learners_by_name = {candidate.name: candidate for candidate in LEARNERS}
    if name not in learners_by_name:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(learners_by_name)}")
    return learners_by_name[name]


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
