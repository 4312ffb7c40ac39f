"""Command-line interface with one subcommand per job, generated from the job function's signature.

Required parameters become positional arguments and the rest become options. A source takes its path as a
positional argument and its remaining fields as prefixed options, such as ``--source-label``.
"""

import argparse
import dataclasses
import inspect
import json
import logging
import sys
import typing
from collections.abc import Callable, Sequence

from pyspark.sql.streaming import StreamingQuery

from tabwinnow.errors import DataError, OutputError
from tabwinnow.plans import (
    end_to_end,
    loading,
    models,
    normalizing,
    reduction,
    reports,
    sampling,
    weighting,
)
from tabwinnow.session import build_session
from tabwinnow.streaming import appending, summaries, upserts

JOBS = (
    loading.ingest,
    loading.load_delimited,
    loading.load_validated,
    loading.import_csv,
    normalizing.normalize_files,
    normalizing.normalize_table,
    normalizing.fit_dictionary,
    normalizing.fit_ranges,
    normalizing.fit_scale,
    normalizing.apply_scale,
    normalizing.merge_delivery,
    normalizing.fit_from_statistics,
    sampling.sample,
    sampling.balance,
    sampling.split_by_class,
    weighting.weigh_features,
    weighting.weigh_mixed_files,
    weighting.weigh_mixed_table,
    weighting.start_search,
    weighting.resume_search,
    reduction.project_top_features,
    reduction.make_vectors,
    reduction.select_prototypes,
    reduction.tune_prototypes,
    reduction.condense,
    reduction.condense_in_buckets,
    models.train_classifier,
    models.compare_feature_counts,
    reports.rank_features,
    reports.classify_points,
    reports.check_files,
    reports.check_raw_table,
    reports.check_scaled_table,
    reports.check_search,
    reports.check_ranking,
    reports.check_points,
    end_to_end.raw_to_ranking,
    end_to_end.prepare_mixed,
    end_to_end.raw_to_reduced_table,
    appending.stream_ingest,
    appending.stream_normalize,
    appending.stream_balance,
    upserts.stream_upsert,
    upserts.export_upserted,
    summaries.stream_class_ratio,
    summaries.stream_statistics,
    summaries.stream_ranking,
)


def _job_parameters(function: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(function).parameters.items()
        if name != "spark"
    ]


def _add_arguments(
    parser: argparse.ArgumentParser, function: Callable, prefix: str = ""
) -> None:
    for parameter in _job_parameters(function):
        name = prefix + parameter.name
        arg_type = parameter.annotation
        if dataclasses.is_dataclass(arg_type):
            _add_arguments(parser, arg_type, f"{name}_")
        elif parameter.default is parameter.empty:
            parser.add_argument(name, type=arg_type)
        else:
            if arg_type is bool:
                option_kwargs = {"action": argparse.BooleanOptionalAction}
            else:
                is_tuple = typing.get_origin(arg_type) is tuple
                option_kwargs = {
                    "type": (typing.get_args(arg_type) or [arg_type])[0],
                    "nargs": "+" if is_tuple else None,
                }
            option = "--" + name.replace("_", "-")
            parser.add_argument(
                option,
                default=parameter.default,
                help="default: %(default)s",
                **option_kwargs,
            )


def _build_kwargs(
    function: Callable, args: argparse.Namespace, prefix: str = ""
) -> dict:
    kwargs = {}
    for parameter in _job_parameters(function):
        name = prefix + parameter.name
        arg_type = parameter.annotation
        is_nested = dataclasses.is_dataclass(arg_type)
        kwargs[parameter.name] = (
            arg_type(**_build_kwargs(arg_type, args, f"{name}_"))
            if is_nested
            else vars(args)[name]
        )
    return kwargs


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tabwinnow", description="Prepare wide, imbalanced tables for learning."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "'")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=description.splitlines()[0]
        )
        subparser.description, subparser.formatter_class = (
            description,
            argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        _add_arguments(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. A batch job prints its report as JSON; a streaming job blocks until its query terminates."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tabwinnow").setLevel(logging.INFO)
    spark = build_session(f"tabwinnow {args.job.__name__}")
    try:
        result = args.job(spark, **_build_kwargs(args.job, args))
    except (DataError, OutputError) as error:
        sys.exit(f"tabwinnow: {error}")
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result.report:
        print(json.dumps(result.report, indent=2))
