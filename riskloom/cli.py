"""Run a job from the command line with ``python -m riskloom JOB ...``, or by passing this file to ``spark-submit``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskloom import catalogue
from riskloom.jobs import (
    card_detection,
    card_ensemble,
    card_exploration,
    card_sampling,
    card_scoring,
    card_training,
    ingest,
    loan_exploration,
    loan_preparation,
    loan_scoring,
    loan_training,
    model_evaluation,
    model_selection,
    profile_refresh,
    validation,
)
from riskloom.jobs.training import Params
from riskloom.models import ensemble
from riskloom.operators import evaluation, rebalancing, scaling
from riskloom.runtime import build_session
from riskloom.sources.delimited import ReaderOptions
from riskloom.streaming import accounts, loans, monitoring, scoring

JOBS = {
    "ingest": ingest.ingest_exports,
    "validate-cards": validation.validate_cards,
    "validate-bank": validation.validate_bank,
    "explore-cards": card_exploration.explore_cards,
    "explore-loans": loan_exploration.explore_loans,
    "split-cards": card_sampling.split_cards,
    "sample-cards": card_sampling.sample_cards,
    "undersample-cards": card_sampling.undersample_cards,
    "oversample-cards": card_sampling.oversample_cards,
    "train-cards": card_training.train_card_models,
    "train-cards-rebalanced": card_training.train_rebalanced,
    "fit-card-logistic": card_training.fit_logistic,
    "fit-card-lof": card_training.score_local_outliers,
    "cross-validate-cards": card_training.cross_validate_cards,
    "search-card-grids": card_training.search_card_grids,
    "search-card-autoencoder": card_training.search_card_autoencoder,
    "study-cards": card_training.study_card_models,
    "detect-cards": card_detection.detect_unlabelled,
    "study-card-detectors": card_detection.study_detectors,
    "explain-cards": card_training.explain_card_model,
    "score-cards": card_scoring.score_cards,
    "backtest-cards": card_scoring.backtest_cards,
    "blend-cards": card_scoring.blend_cards,
    "build-card-ensemble": card_ensemble.build_ensemble,
    "decode-requests": card_scoring.decode_requests,
    "answer-requests": card_scoring.summarise_batch_requests,
    "refresh-profiles": profile_refresh.refresh_profiles,
    "build-loan-features": loan_preparation.build_loan_features,
    "select-loan-features": loan_preparation.select_loan_features,
    "train-loans": loan_training.train_loan_models,
    "tune-loans": loan_training.tune_loan_models,
    "search-loan-autoencoder": loan_training.search_loan_autoencoder,
    "study-loans": loan_training.study_loan_tuning,
    "explain-loans": loan_training.explain_loan_forest,
    "score-loans": loan_scoring.score_loans,
    "select-model": model_selection.select_model,
    "evaluate-models": model_evaluation.evaluate_models,
    "calibrate-detectors": model_evaluation.calibrate_detectors,
    "stream-replies": scoring.score_requests,
    "stream-hourly-alerts": scoring.track_hourly_alerts,
    "stream-profiles": accounts.track_profiles,
    "stream-overdrafts": accounts.flag_overdrawn_loans,
    "stream-loan-scores": loans.score_arriving_loans,
    "stream-model-monitor": monitoring.monitor_models,
    "run-query": catalogue.run_query,
}
LIST_QUERIES = "list-queries"
JSON_ARGUMENTS = (
    Params | None,
    ReaderOptions | None,
    model_selection.Candidates,
    card_ensemble.CustomModels | None,
)
ARGUMENT_CONVERTERS = {int: int, float: float, float | None: float} | dict.fromkeys(
    JSON_ARGUMENTS, json.loads
)
ARGUMENT_HELP = {
    "source": "the input file or folder",
    "output": "the folder that receives the results",
    "store": "a training job's output folder, or a folder with the saved_models and saved_trees tables",
    "checkpoint": "the stream's checkpoint folder, to be kept together with its output",
    "kind": f"one of {', '.join(ingest.LAYOUTS)}",
    "method": f"one of {', '.join(rebalancing.METHODS)}; default: %(default)s",
    "metric": f"one of {', '.join(evaluation.METRICS)}; default: %(default)s",
    "scaling": f"one of {', '.join(scaling.SCALINGS)}; default: %(default)s",
    "params": 'changed model settings as JSON, such as {"random_forest": {"trees": 200}}',
    "grids": 'values to try as JSON, such as {"random_forest": {"trees": [100, 300], "depth": [6, 12]}}',
    "ranges": 'other ranges as JSON, such as {"boosted_trees": {"positive_weight": {"low": 1, "high": "3r"}}}',
    "candidates": 'JSON, such as [{"model": "random_forest", "settings": {"min_leaf": [2, 10]}}]',
    "prune_by": "keep one in so many trials after each short rehearsal, such as 5; default: 1, all trials in full",
    "domain": f"one of {', '.join(model_selection.DOMAINS)}",
    "own": 'saved pyspark.ml pipeline models by name, as JSON, such as {"mine": "models/mine"}',
    "combination": f"one of {', '.join(ensemble.METHODS)}; default: %(default)s",
    "weights": "the models to combine, each as MODEL=WEIGHT; default: %(default)s",
    "name": f"a name from {LIST_QUERIES}",
    "data_dir": "a folder that holds the tables as NAME.parquet",
    "delivery_no": "the delivery's number; later deliveries have higher ones",
    "loans": "the Parquet table of loans, to which files may be added",
    "ledger": "the Parquet table of the bookings so far",
    "memory_seconds": "how long the stream's state keeps a request id; default: %(default)s",
    "every": "poll at this interval, such as '30 seconds', instead of stopping when the input is worked off",
    "csv_options": 'how to read CSV input, as JSON, such as {"sep": ";", "encoding": "ISO-8859-1"}',
}


class _StoreWeightsAction(argparse.Action):
    """Parse MODEL=WEIGHT arguments into a dictionary."""

    def __call__(self, parser, namespace, values, option_string=None):
        pairs = [value.partition("=") for value in values]
        try:
            setattr(
                namespace, self.dest, {name: float(weight) for name, _, weight in pairs}
            )
        except ValueError:
            parser.error(f"{option_string} takes pairs such as boosted_trees=2")


def _add_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a job's required parameters as positional arguments and its optional parameters as options."""
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        kwargs = (
            {"type": ARGUMENT_CONVERTERS[parameter.annotation]}
            if parameter.annotation in ARGUMENT_CONVERTERS
            else {}
        )
        if parameter.default is parameter.empty:
            parser.add_argument(name, help=ARGUMENT_HELP.get(name), **kwargs)
            continue
        if parameter.annotation is bool:
            kwargs["action"] = argparse.BooleanOptionalAction
        help_text = ARGUMENT_HELP.get(name, "default: %(default)s")
        if name == "models":
            kwargs["nargs"], help_text = (
                "+",
                f"default: {' '.join(parameter.default or ['all that are saved'])}",
            )
        if name == "components":
            kwargs["nargs"], help_text = (
                "+",
                f"those of pca_magnitude; default: {' '.join(parameter.default)}",
            )
        if name == "weights":
            kwargs |= {"nargs": "+", "action": _StoreWeightsAction}
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            default=parameter.default,
            help=help_text,
            **kwargs,
        )


def build_job_parser(
    prog: str, description: str, jobs: Mapping[str, Callable]
) -> tuple[argparse.ArgumentParser, Callable]:
    """Return a parser with one subcommand per job, and a function for adding more subcommands."""
    parser = argparse.ArgumentParser(prog=prog, description=description)
    add_command = parser.add_subparsers(
        dest="job", required=True, metavar="JOB"
    ).add_parser
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        _add_arguments(
            add_command(name, help=docstring.splitlines()[0], description=docstring),
            job,
        )
    return parser, add_command


def run_job(job: Callable, job_args: Mapping[str, object]) -> None:
    """Run a job, then show the first rows of a batch result or wait for a streaming query to terminate."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    result: DataFrame | StreamingQuery = job(build_session(), **job_args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    else:
        result.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job or list the built-in queries."""
    parser, add_command = build_job_parser(
        "riskloom", "Card-fraud and loan-default analytics on Spark.", JOBS
    )
    add_command(LIST_QUERIES, help="List the ready-made queries that run-query takes.")
    args = vars(parser.parse_args(argv))
    job_name = args.pop("job")
    if job_name == LIST_QUERIES:
        for name, query in catalogue.all_queries().items():
            print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")
    else:
        run_job(JOBS[job_name], args)


if __name__ == "__main__":
    main()
