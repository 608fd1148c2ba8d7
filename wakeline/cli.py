"""Find likely ship collisions in AIS position reports."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.analytics.audits import audit_members
from wakeline.config import (
    DEFAULT_RULES,
    DEFAULT_THRESHOLDS,
    Circle,
    KeepRules,
    Thresholds,
)
from wakeline.jobs.encounter_tables import COLLISIONS
from wakeline.jobs.reporting import (
    REPORT_FILE,
    RESULTS_DIR,
    SERIES_TABLE,
    report_collisions,
    report_on_stage,
)
from wakeline.jobs.staging import stage_csv_files
from wakeline.plans.catalog import QUERIES
from wakeline.runtime import build_session
from wakeline.sources.archives import list_members
from wakeline.sources.store import Store
from wakeline.streaming import alerts, tables
from wakeline.streaming.feed import BATCH_BYTES, read_feed, run_available_now

_RULE_LIST_FIELDS = tuple(
    field.name for field in fields(KeepRules) if field.name != "circle"
)
_THRESHOLD_FIELDS = tuple(field.name for field in fields(Thresholds))
_SHOW_DEFAULT = "default: %(default)s"


def _add_field_options(
    group: argparse._ArgumentGroup, defaults: object, field_names: Sequence[str]
) -> None:
    for name in field_names:
        default = getattr(defaults, name)
        kwargs = (
            {"nargs": "*", "type": type(default[0])}
            if isinstance(default, tuple)
            else {"type": type(default)}
        )
        group.add_argument(
            f"--{name.replace('_', '-')}", default=default, help=_SHOW_DEFAULT, **kwargs
        )


def _add_rule_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("which pings count")
    circle = DEFAULT_RULES.circle
    group.add_argument(
        "--center",
        nargs=2,
        type=float,
        metavar=("LAT", "LON"),
        default=(circle.lat, circle.lon),
        help=_SHOW_DEFAULT,
    )
    group.add_argument(
        "--radius-nm", type=float, default=circle.radius_nm, help=_SHOW_DEFAULT
    )
    _add_field_options(group, DEFAULT_RULES, _RULE_LIST_FIELDS)


def _add_threshold_options(parser: argparse.ArgumentParser) -> None:
    _add_field_options(
        parser.add_argument_group("limits of the search"),
        DEFAULT_THRESHOLDS,
        _THRESHOLD_FIELDS,
    )


def _build_rules(arguments: argparse.Namespace) -> KeepRules:
    rule_lists = {name: tuple(getattr(arguments, name)) for name in _RULE_LIST_FIELDS}
    return KeepRules(Circle(*arguments.center, arguments.radius_nm), **rule_lists)


def _build_thresholds(arguments: argparse.Namespace) -> Thresholds:
    threshold_values = {name: getattr(arguments, name) for name in _THRESHOLD_FIELDS}
    return Thresholds(
        **threshold_values | {"bucket_offsets": tuple(arguments.bucket_offsets)}
    )


def _print_results(ranked_df: DataFrame, output_dir: str) -> None:
    print(f"{ranked_df.count()} likely collision(s): {output_dir}/{REPORT_FILE}")
    results_store = Store(ranked_df.sparkSession, f"{output_dir}/{RESULTS_DIR}")
    for table in (COLLISIONS, SERIES_TABLE):
        print(f"{table}: {results_store.path(table)}")


def _run_report(arguments: argparse.Namespace) -> None:
    """Search ZIP archives of daily CSV files and write the stage, the result tables and the text report."""
    ranked_df = report_collisions(
        build_session(),
        arguments.archives,
        arguments.output,
        arguments.rules,
        arguments.thresholds,
        arguments.batches,
    )
    _print_results(ranked_df, arguments.output)


def _run_search(arguments: argparse.Namespace) -> None:
    """Search an existing stage and write the result tables and the text report."""
    ranked_df = report_on_stage(
        build_session(),
        arguments.stage,
        arguments.output,
        arguments.thresholds,
        arguments.days,
    )
    _print_results(ranked_df, arguments.output)


def _run_audit(arguments: argparse.Namespace) -> None:
    """Check ZIP archives member by member and write the findings to a new Parquet folder."""
    spark = build_session()
    audit_members(
        list_members(spark, arguments.archives), arguments.rules
    ).write.parquet(arguments.output)
    spark.read.parquet(arguments.output).groupBy("status").count().show()


def _run_stage(arguments: argparse.Namespace) -> None:
    """Append the valid pings of loose CSV files to a stage."""
    changed_df = stage_csv_files(
        build_session(),
        arguments.files,
        arguments.output,
        arguments.rules,
        arguments.fresh,
    )
    count, example = changed_df.agg(F.count("*"), F.min("file")).first()
    if count:
        raise SystemExit(
            f"{count} file(s) changed after they were staged, such as {example}; load with --fresh"
        )


_STREAMING_JOBS = {
    "jumps": lambda feed, folder, rules, thresholds: alerts.alert_on_jumps(
        feed, folder, thresholds.max_knots
    ),
    "proximity": alerts.alert_on_proximity,
    "collisions": alerts.watch_collisions,
    "silence": lambda feed, folder, rules, thresholds: alerts.alert_on_silence(
        feed, folder
    ),
    "positions": lambda feed, folder, rules, thresholds: tables.keep_latest_positions(
        feed, folder
    ),
    "distinct": lambda feed, folder, rules, thresholds: tables.keep_distinct_pings(
        feed, folder
    ),
}


def _run_watch(arguments: argparse.Namespace) -> None:
    """Run a streaming job on a folder in which Parquet files of pings land."""
    spark = build_session()
    feed = read_feed(spark, arguments.feed, arguments.batch_bytes)
    writers = _STREAMING_JOBS[arguments.job](
        feed, arguments.output, arguments.rules, arguments.thresholds
    )
    if arguments.every is None:
        run_available_now(writers)
        return
    for writer in writers:
        writer.trigger(processingTime=f"{arguments.every} seconds").start()
    spark.streams.awaitAnyTermination()


def _run_query(arguments: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of Parquet tables."""
    result_df = QUERIES[arguments.name](build_session(), arguments.data_dir)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=False)


def _run_list(arguments: argparse.Namespace) -> None:
    """List the ready-made queries."""
    print("\n".join(f"{name}: {query.__doc__}" for name, query in QUERIES.items()))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wakeline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *option_groups: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    report = add_command(
        "report", _run_report, _add_rule_options, _add_threshold_options
    )
    report.add_argument("archives", help="a ZIP file, a folder of them or a glob")
    report.add_argument("output")
    report.add_argument(
        "--batches",
        type=int,
        default=1,
        help="commit the stage in this many restartable parts",
    )

    audit = add_command("audit", _run_audit, _add_rule_options)
    audit.add_argument("archives", help="a ZIP file, a folder of them or a glob")
    audit.add_argument("output")

    stage = add_command("stage", _run_stage, _add_rule_options)
    stage.add_argument("files", help="a CSV file, a folder of them or a glob")
    stage.add_argument("output")
    stage.add_argument("--fresh", action="store_true", help="start from an empty stage")

    search = add_command("search", _run_search, _add_threshold_options)
    search.add_argument("stage")
    search.add_argument("output")
    search.add_argument(
        "--days",
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
        help="UTC; default: all",
    )

    watch = add_command("watch", _run_watch, _add_rule_options, _add_threshold_options)
    watch.add_argument("job", choices=_STREAMING_JOBS)
    watch.add_argument("feed")
    watch.add_argument("output")
    watch.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running; without it, catch up and stop",
    )
    watch.add_argument(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="read a backlog in batches of this size",
    )

    query = add_command("query", _run_query)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of those that `list` shows"
    )
    query.add_argument("data_dir")
    query.add_argument(
        "--output", help="a new Parquet folder; without it the first rows are shown"
    )

    add_command("list", _run_list)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        if "center" in arguments:
            arguments.rules = _build_rules(arguments)
        if "max_dist_m" in arguments:
            arguments.thresholds = _build_thresholds(arguments)
    except ValueError as error:
        parser.error(str(error))
    arguments.run(arguments)
