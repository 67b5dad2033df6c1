"""Command-line interface: ``python -m tastemill <job> --option value``. Options come from each job's signature."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tastemill.plans import (
    diagnosis,
    experiments,
    export,
    ingest,
    refresh,
    split,
    study,
    training,
)
from tastemill.queries.catalog import run_query
from tastemill.session import build_session
from tastemill.streaming.ingest import follow_deliveries
from tastemill.streaming.monitoring import follow_hit_rate
from tastemill.streaming.popular import follow_monthly_popular, follow_popular
from tastemill.streaming.users import follow_latest_ratings, follow_newcomers

JOBS: Sequence[Callable[..., DataFrame]] = (
    study.run_study,
    split.split_ratings,
    experiments.tune_baseline,
    experiments.tune_factorization,
    training.train_model,
    training.continue_training,
    training.fold_in_users,
    export.export_model,
    export.export_popularity,
    export.export_samples,
    export.export_lists,
    export.export_serving_lists,
    diagnosis.map_movies,
    diagnosis.map_users,
    diagnosis.analyze_errors,
    ingest.ingest_ratings,
    ingest.ingest_tags,
    ingest.merge_catalog,
    ingest.import_vectors,
    ingest.import_lists,
    refresh.upsert_ratings,
    refresh.refresh_popular,
    follow_deliveries,
    follow_popular,
    follow_monthly_popular,
    follow_latest_ratings,
    follow_hit_rate,
    follow_newcomers,
    run_query,
)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tastemill", description="Build, evaluate and diagnose movie recommenders."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"), **_option(parameter)
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    logging.basicConfig(format="tastemill: %(message)s")
    logging.getLogger("tastemill").setLevel(logging.INFO)
    try:
        job(build_session(f"tastemill {job.__name__}"), **options).show()
    except (FileExistsError, ValueError) as error:
        raise SystemExit(f"tastemill: {error}") from error


def _option(parameter: inspect.Parameter) -> dict[str, object]:
    hint = parameter.annotation
    if hint is bool:
        return {"action": "store_true"}
    kwargs = (
        {"type": typing.get_args(hint)[0], "nargs": "*"}
        if typing.get_origin(hint)
        else {"type": hint}
    )
    if parameter.default is parameter.empty:
        return {**kwargs, "required": True}
    return {
        **kwargs,
        "default": parameter.default,
        "help": f"default: {parameter.default!r}",
    }
