"""Command-line interface: one subcommand per job, with arguments derived from its signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import (
    classification,
    features,
    ingestion,
    lookups,
    maintenance,
    moderation,
    resizing,
    term_selection,
)
from starsift.operators.parsing import error_counts, profile_fields
from starsift.operators.sampling import sample_rows
from starsift.session import SERVICE_SETTINGS, build_session
from starsift.sources.dumps import read_corpus, read_numbered_dump
from starsift.sources.review_stores import read_keys
from starsift.sources.wordlist_files import read_word_lists
from starsift.streaming.notifications import notify

COMMANDS: dict[str, Callable[..., object]] = {
    "check-dump": error_counts,
    "profile-dump": profile_fields,
    "ingest": ingestion.ingest_dump,
    "describe-dump": ingestion.describe_dump,
    "load": ingestion.load_dump,
    "term-report": term_selection.build_term_report,
    "occurrence-report": term_selection.build_occurrence_report,
    "count": term_selection.count_dump,
    "merge-counts": term_selection.merge_dump_counts,
    "score-counts": term_selection.score_count_files,
    "tokenize": term_selection.tokenize_dump,
    "score-tokens": term_selection.score_through_token_store,
    "fit-features": features.fit_feature_model,
    "active-terms": features.export_active_terms,
    "compare-terms": features.compare_term_files,
    "train": classification.train_classifier,
    "predict": classification.apply_classifier,
    "check-convergence": classification.check_convergence,
    "compare-selectors": classification.compare_selectors,
    "tune-feature-count": classification.tune_feature_count,
    "stage": moderation.stage_dump,
    "moderate": moderation.moderate_inbox,
    "upload": moderation.upload_dump,
    "notify": notify,
    "moderate-notified": moderation.moderate_notified,
    "outcomes": moderation.notified_outcomes,
    "publish-stopwords": moderation.publish_stopwords,
    "backfill": moderation.backfill,
    "list": moderation.list_store,
    "documents": moderation.read_documents,
    "scan": moderation.scan_table,
    "look-up": lookups.look_up,
    "trace": lookups.trace_reviews,
    "folders-in-use": moderation.list_folders_in_use,
    "inventory": maintenance.inventory_stores,
    "measure-folders": maintenance.measure_folders,
    "repair": maintenance.repair_results,
    "repair-reviews": maintenance.repair_reviews,
    "recount": maintenance.recount_strikes,
    "resize-results": resizing.resize_result_stores,
    "resize-reviews": resizing.resize_review_store,
}
# Sampling is only allowed for classifier training. All other commands process their full input.
TRAINING_COMMANDS = (
    "train",
    "check-convergence",
    "compare-selectors",
    "tune-feature-count",
)

# Job parameters that are loaded as tables, mapped to their CLI help text and reader function.
TABLE_PARAMETERS = {
    "lines": ("a JSON-lines dump", read_numbered_dump),
    "reviews": (
        "a JSON-lines dump, or a table of reviews named *.parquet",
        read_corpus,
    ),
    "lists": ("a folder of word lists", read_word_lists),
    "keys": ("one key, or @ and the path of a file with one key per line", read_keys),
    "requests": (
        "a Parquet table of requests",
        lambda spark, path: spark.read.parquet(path),
    ),
}
DUMP_PARAMETERS = ("lines", "reviews")
PREVIEW_ROWS = 50


def _get_parameters(job: Callable[..., object]) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name, default = parameter.name, parameter.default
    option = "--" + name.replace("_", "-")
    if name in TABLE_PARAMETERS:
        parser.add_argument(name, help=TABLE_PARAMETERS[name][0])
    elif default is inspect.Parameter.empty:
        parser.add_argument(name)
    elif isinstance(default, bool):
        parser.add_argument(option, action="store_true")
    else:
        parser.add_argument(
            option, type=type(default), default=default, help=f"default: {default}"
        )
    if name in DUMP_PARAMETERS:
        parser.add_argument(
            "--dump-id", default="", help="tells apart dumps that reuse file names"
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each entry in ``COMMANDS``."""
    parser = argparse.ArgumentParser(prog="starsift")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--save", help="write a resulting table here as Parquet, not to the screen"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in _get_parameters(job):
            if parameter.name != "spark":
                _add_argument(subparser, parameter)
        if name in TRAINING_COMMANDS:
            subparser.add_argument(
                "--sample", type=float, help="learn from this share of the rows"
            )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the parsed command in the given session."""
    job, job_args = COMMANDS[args.command], {**vars(args), "spark": spark}
    for name, (_, reader) in TABLE_PARAMETERS.items():
        if name in job_args:
            options = (
                {"dump_id": job_args["dump_id"]} if name in DUMP_PARAMETERS else {}
            )
            job_args[name] = reader(spark, job_args[name], **options)
    if job_args.get("sample") is not None:
        job_args["reviews"] = sample_rows(
            job_args["reviews"], "review_no", job_args["sample"]
        )

    result = job(
        **{
            parameter.name: job_args[parameter.name]
            for parameter in _get_parameters(job)
        }
    )
    if isinstance(result, DataFrame) and args.save:
        result.write.parquet(args.save)
    elif isinstance(result, DataFrame):
        result.show(PREVIEW_ROWS, truncate=80)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, start a session and run the command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("starsift").setLevel(logging.INFO)
    spark = build_session(f"starsift {args.command}", args.master, SERVICE_SETTINGS)
    try:
        run(spark, args)
    finally:
        spark.stop()
