"""Command-line interface. Each subcommand runs a job, with arguments derived from the job's function signature."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wakeline.plans import (
    backfill,
    end_to_end,
    lake_files,
    learning,
    maintenance,
    model_data,
    poll_files,
    preprocess,
    profile,
    responses,
)
from wakeline.queries.catalog import QUERIES
from wakeline.session import build_session
from wakeline.sources.tables import NoInputError
from wakeline.streaming import (
    aircraft_state,
    alerts,
    collector,
    health,
    imports,
    scoring,
    segments,
    totals,
    traffic,
    windows,
)
from wakeline.streaming.tables import compact_history
from wakeline.workspace import scratch_space

log = logging.getLogger("wakeline")


def run_query(
    spark: SparkSession, query: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a named query on a directory of tables, and preview the result or write it to a new directory."""
    result = QUERIES[query](spark, data_dir)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)
    return result


JOBS: dict[str, Callable] = {
    "collect": collector.start_collector,
    "collect-responses": collector.start_response_collector,
    "adopt-lake": collector.adopt_lake,
    "load-responses": responses.load_responses,
    "export-responses": responses.export_responses,
    "backfill": backfill.backfill_reports,
    "extract-vectors": backfill.extract_vectors,
    "quarantine": backfill.quarantine_vectors,
    "import-polls": poll_files.import_poll_files,
    "profile-polls": poll_files.profile_poll_files,
    "quick-look": poll_files.quick_look,
    "poll-windows": poll_files.preprocess_poll_files,
    "deduplicate": maintenance.deduplicate_lake,
    "merge": maintenance.merge_reports,
    "repair-rates": maintenance.repair_rates,
    "compact": maintenance.compact_lake,
    "inventory": lake_files.take_inventory,
    "sample": lake_files.sample_lake_files,
    "profile": profile.profile_lake,
    "count-aircraft": profile.count_aircraft,
    "track": profile.export_track,
    "legs": profile.find_legs,
    "routes": profile.find_routes,
    "clean": preprocess.clean_stage,
    "segment": preprocess.segment_stage,
    "resample": preprocess.resample_stage,
    "windows": preprocess.build_windows,
    "refresh-windows": preprocess.refresh_windows,
    "compact-windows": preprocess.compact_windows,
    "grid-windows": preprocess.build_grid_windows,
    "model-data": model_data.prepare_model_data,
    "fit-scaler": model_data.fit_scaler,
    "apply-scaler": model_data.apply_scaler,
    "feed-to-model-data": end_to_end.feed_to_model_data,
    "fit-baseline": learning.fit_reconstruction_detector,
    "train": learning.train_sequence_model,
    "score": learning.score_windows,
    "score-reports": learning.score_reports,
    "incidents": learning.find_incidents,
    "evaluate": learning.evaluate_detector,
    "fit-forecast": learning.fit_forecaster,
    "fit-regimes": learning.fit_flight_regimes,
    "infer-categories": learning.infer_categories,
    "live-import": imports.start_poll_import,
    "live-health": health.start_feed_health,
    "live-state": aircraft_state.start_aircraft_state,
    "live-totals": totals.start_ingest_totals,
    "live-traffic": traffic.start_hourly_traffic,
    "live-alerts": alerts.start_extreme_alerts,
    "live-segments": segments.start_segments,
    "live-windows": windows.start_windows,
    "live-scores": scoring.start_scoring,
    "compact-history": compact_history,
    "query": run_query,
}
_CHOICES = {"query": list(QUERIES)}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Parameters without a default become positional arguments."""
    parser = argparse.ArgumentParser(
        prog="wakeline", description="Jobs on aircraft surveillance data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def _add_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    arg_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    if parameter.default is parameter.empty:
        subparser.add_argument(parameter.name, choices=_CHOICES.get(parameter.name))
    elif parameter.name == "interval":
        subparser.add_argument(
            flag,
            help='keep running at a pace like "30 seconds"; else catch up and stop',
        )
    elif arg_type in (int, float, str):
        nargs = "+" if typing.get_origin(parameter.annotation) is Sequence else None
        subparser.add_argument(
            flag,
            type=arg_type,
            nargs=nargs,
            default=parameter.default,
            help="default: %(default)s",
        )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    args = vars(build_parser().parse_args(argv))
    job = JOBS[args.pop("command")]
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = spark or build_session()
    try:
        with scratch_space(spark):
            if isinstance(result := job(spark, **args), StreamingQuery):
                result.awaitTermination()
    except NoInputError as error:
        log.error("%s", error)
        return 1
    return 0
