"""Run a job from the command line. Each parameter of the job function is exposed as an option."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from starbasket.models import (
    category_votes,
    neighbours,
    rating_bias,
    topics,
    word_sentiment,
)
from starbasket.plans import (
    activity,
    archive,
    audits,
    basket_store,
    baskets,
    categories,
    deliveries,
    estimates,
    extracts,
    ingest,
    itemset_reports,
    itemsets,
    layout,
    levelwise,
    network,
    pairs,
    refreshes,
    reports,
    rules,
    upserts,
    watch_sets,
    words,
)
from starbasket.plans.outputs import JobResult
from starbasket.session import build_session
from starbasket.streaming import baskets as basket_streams
from starbasket.streaming import extracts as extract_streams
from starbasket.streaming import reviews as review_streams

JOB_MODULES = (
    *(
        reports,
        extracts,
        itemset_reports,
        ingest,
        audits,
        upserts,
        refreshes,
        deliveries,
        archive,
        basket_store,
    ),
    *(activity, categories, layout, words, estimates),
    *(baskets, watch_sets, pairs, itemsets, levelwise, rules, network),
    *(review_streams, extract_streams, basket_streams),
    *(rating_bias, word_sentiment, neighbours, category_votes, topics),
)

# Alternative command-line flags, keyed by parameter name.
OPTION_ALIASES = {
    "review_path": ["--review_file", "--input_file"],
    "business_path": ["--business_file"],
    "input_path": ["--input_file"],
    "output_path": ["--output_file"],
    "stopword_path": ["--stopwords"],
    "year": ["--y"],
    "n_users": ["--m"],
    "n_words": ["--n"],
    "case": ["--c"],
    "support": ["--s"],
}


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Callable]:
    """Map command names to jobs: the public functions defined in ``modules`` that take a ``spark`` parameter."""
    return {
        name.removeprefix("run_"): function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flags = [f"--{parameter.name}", *OPTION_ALIASES.get(parameter.name, [])]
    if parameter.annotation is bool:
        action = argparse.BooleanOptionalAction if parameter.default else "store_true"
        parser.add_argument(*flags, action=action, default=parameter.default)
        return
    required = parameter.default is parameter.empty
    parser.add_argument(
        *flags,
        type=(typing.get_args(parameter.annotation) or [parameter.annotation])[0],
        nargs="+" if typing.get_origin(parameter.annotation) is Sequence else None,
        required=required,
        default=parameter.default,
        help=None if required else f"default: {parameter.default}",
    )


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starbasket", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc, allow_abbrev=False
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--rows_path",
            help="write the result rows as Parquet instead of showing some",
        )
        subparser.add_argument(
            "--conf", action="append", default=[], help="a Spark setting as KEY=VALUE"
        )
        subparser.set_defaults(job=job)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    rows_path = options.pop("rows_path")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("starbasket").setLevel(logging.INFO)

    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    result = job(build_session(f"starbasket {job.__name__}", spark_conf), **options)
    if isinstance(result, JobResult):
        print(f"skipped lines: {result.skipped_lines}")
        result = result.rows
    if rows_path:
        result.write.parquet(rows_path)
    else:
        result.show()
