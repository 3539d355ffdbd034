"""Command-line interface: ``python -m tideweir <job> ...``, with one subcommand per job function."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from types import NoneType, UnionType
from typing import Any, Union, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from tideweir.jobs import (
    alerts,
    books,
    cameras,
    chat,
    consumers,
    logs,
    machines,
    mail,
    retail,
    sensors,
    telemetry,
    tracks,
    vectors,
)
from tideweir.plans.catalog import all_queries
from tideweir.session import build_session
from tideweir.sinks.catalog import run_sql
from tideweir.sinks.tables import list_folders, list_superseded, read_table
from tideweir.streaming.managed_state import saved_state
from tideweir.streaming.runner import RunOptions

JOBS = (
    machines.poll_measurement,
    machines.follow_measurement,
    machines.poll_and_downsample,
    machines.downsample_topic,
    machines.downsample_to_points,
    machines.downsample_live,
    machines.downsample_open_windows,
    machines.downsample_strictly,
    machines.keep_latest_readings,
    machines.store_points,
    machines.store_rollup_tiers,
    tracks.total_distances,
    tracks.keep_distance_table,
    tracks.replay_distances,
    tracks.running_distances,
    tracks.buffer_points,
    sensors.pressure_episodes,
    sensors.export_samples,
    sensors.export_chunks,
    sensors.forward_spikes,
    alerts.queue_cpu_alerts,
    alerts.queue_post_alerts,
    alerts.send_alerts,
    cameras.watch_traffic,
    cameras.keep_fleet_totals,
    cameras.apply_per_camera,
    cameras.keep_camera_state,
    cameras.export_peak_state,
    cameras.saved_peaks,
    chat.censor_and_score,
    chat.try_blocklist,
    chat.build_room_view,
    chat.read_room,
    chat.route_chat,
    chat.average_sentiment,
    chat.match_sentiment,
    chat.buffer_chat,
    chat.publish_frames,
    chat.settle_drafts,
    chat.publish_drafts,
    chat.track_typing,
    chat.track_typing_strictly,
    chat.keep_mood_panel,
    chat.learn_and_score_drafts,
    mail.train_spam_filter,
    mail.evaluate_spam_filter,
    mail.compare_spam_models,
    mail.retrain_spam_filter,
    mail.flag_spam,
    mail.write_back_flags,
    books.publish_catalogue,
    books.merge_delivery,
    books.index_books,
    books.search_books,
    books.refresh_and_search,
    books.learn_embeddings,
    vectors.collect_vectors,
    vectors.build_cell_index,
    vectors.answer_queries,
    vectors.measure_recall,
    vectors.refresh_index,
    vectors.link_neighbours,
    retail.revenue_per_chunk,
    retail.ingest_exports,
    retail.keep_revenue_totals,
    telemetry.publish_ticks,
    telemetry.load_ticks,
    logs.ship_logs,
    logs.read_log_topic,
    consumers.handle_events,
    consumers.track_progress,
    consumers.forward_to_kafka,
    read_table,
    run_sql,
    list_folders,
    list_superseded,
    saved_state,
)


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def named_seconds(text: str) -> dict[str, timedelta]:
    return {name: seconds(duration) for name, duration in json.loads(text).items()}


_BY_TYPE: dict[Any, dict[str, Any]] = {
    str: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    timedelta: {"type": seconds, "metavar": "SECONDS"},
    datetime: {"type": datetime.fromisoformat, "metavar": "ISO_TIME"},
    Sequence[str]: {"nargs": "+"},
    Mapping[str, str]: {"type": json.loads, "metavar": "JSON"},
    Mapping[str, timedelta]: {"type": named_seconds, "metavar": "JSON"},
}
# Models, encoders, gateways, writers and user functions are specified by import path.
_IMPORTED = {"type": pkgutil.resolve_name, "metavar": "MODULE:NAME"}


def _get_argument_options(annotation: Any) -> dict[str, Any]:
    if get_origin(annotation) in (Union, UnionType):
        annotation = next(
            arg_type for arg_type in get_args(annotation) if arg_type is not NoneType
        )
    return _BY_TYPE.get(annotation, _IMPORTED)


def _add_command(subparsers: Any, job: Callable) -> None:
    description = inspect.getdoc(job).replace("`", "")
    parser = subparsers.add_parser(
        job.__name__.replace("_", "-"),
        help=description.splitlines()[0],
        description=description,
        argument_default=argparse.SUPPRESS,
    )
    parser.set_defaults(job=job)
    hints = get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        if parameter.kind is not parameter.KEYWORD_ONLY:
            parser.add_argument(name)
        elif hints[name] is RunOptions:
            for option, annotation in get_type_hints(RunOptions).items():
                _add_option(
                    parser, option, annotation, getattr(parameter.default, option)
                )
        else:
            _add_option(parser, name, hints[name], parameter.default)


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    display_default = (
        default.total_seconds() if isinstance(default, timedelta) else default
    )
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        required=default is inspect.Parameter.empty,
        help=(
            f"default: {display_default}"
            if isinstance(display_default, str | int | float | tuple)
            else None
        ),
        **_get_argument_options(annotation),
    )


def run_query(
    spark: SparkSession, name: str, tables: str, output: str | None
) -> DataFrame:
    result = all_queries()[name](spark, tables)
    if output is None:
        return result
    result.write.parquet(output)
    return spark.read.parquet(output)


def _add_query_command(subparsers: Any) -> None:
    queries = all_queries()
    parser = subparsers.add_parser(
        "query",
        help="Run a ready-made query over a folder of tables.",
        epilog="\n".join(
            f"{name}\n    {inspect.getdoc(query)}"
            for name, query in sorted(queries.items())
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.set_defaults(job=run_query)
    parser.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    parser.add_argument("tables", help="the folder of Parquet tables")
    parser.add_argument("--output", help="a new folder for the result")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tideweir", description="Run one of the library's jobs."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=0,
        metavar="ROWS",
        help="print this many rows of the result",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        _add_command(subparsers, job)
    _add_query_command(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    job, master, rows_to_show = (
        arguments.pop(name) for name in ("job", "master", "show")
    )
    if options := inspect.signature(job).parameters.get("options"):
        overrides = {
            name: arguments.pop(name)
            for name in get_type_hints(RunOptions)
            if name in arguments
        }
        arguments["options"] = replace(options.default, **overrides)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tideweir").setLevel(logging.INFO)
    result = job(build_session(f"tideweir {job.__name__}", master), **arguments)
    for df in result.values() if isinstance(result, Mapping) else [result]:
        if rows_to_show and isinstance(df, DataFrame):
            df.show(rows_to_show)
