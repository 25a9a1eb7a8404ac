"""Reliability and risk analytics for electricity distribution assets."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from functools import partial

from gridwear.errors import GridwearError
from gridwear.models.leakage import audit_leakage
from gridwear.plans import (
    assessment,
    full_run,
    handover,
    intake,
    modelling,
    outside,
    preparation,
    refresh,
    reporting,
    tables,
)
from gridwear.plans.job import write_report
from gridwear.queries.catalog import all_queries
from gridwear.session import session_builder
from gridwear.sources import inputs
from gridwear.sources.warehouse import Warehouse
from gridwear.streaming.alerts import start_alerts
from gridwear.streaming.intake import start_intake
from gridwear.streaming.landing import FILES_PER_BATCH, read_landed, start_landing
from gridwear.streaming.totals import start_asset_state, start_monthly_faults

log = logging.getLogger(__name__)

STORED_INPUT_JOBS = {
    "features": modelling.build_features,
    "models": modelling.fit_ensemble,
    "rescore": modelling.score_fleet,
    "forecast": modelling.forecast_faults,
    "validate": modelling.validate_forecasts,
    "risk": assessment.score_risk,
    "work-lists": reporting.publish_work_lists,
    "handover": handover.hand_over,
}
SCORE_READING_JOBS = {
    "chronic": assessment.analyse_chronic,
    "deliverables": reporting.export_deliverables,
}
STREAMS = {
    "intake": start_intake,
    "assets": start_asset_state,
    "months": start_monthly_faults,
    "alerts": start_alerts,
}


def _run_pipeline(warehouse: Warehouse, args: Namespace) -> None:
    """Run all six stages, from the raw inputs to the work lists."""
    full_run.run_all(warehouse, args.faults, args.register, run_id=args.run_id)


def _run_prepare(warehouse: Warehouse, args: Namespace) -> None:
    """Validate and clean both inputs, and write events, asset tables and quality reports."""
    preparation.prepare_files(warehouse, args.faults, args.register).show()


def _run_load(warehouse: Warehouse, args: Namespace) -> None:
    """Load directories of input files with differing schemas, and show the schema drift."""
    schemas_df = intake.load_deliveries(warehouse, args.faults, args.register)
    schemas_df.filter("stored_type IS DISTINCT FROM declared_type").drop(
        "first_file"
    ).show(100)


def _run_refresh(warehouse: Warehouse, args: Namespace) -> None:
    """Merge a batch of faults into the stored chronic table, and record the changes."""
    faults_df = inputs.read_faults(warehouse.spark, args.faults, numbered=True)
    register_df = inputs.read_register(warehouse.spark, args.register)
    refresh.merge_delivery(warehouse, faults_df, register_df).groupBy(
        "change_kind"
    ).count().show()


def _load_csv_extracts(warehouse: Warehouse, args: Namespace) -> None:
    """Load the lines of CSV extracts, and quarantine the invalid ones."""
    lines_df = inputs.read_table(warehouse.spark, args.lines)
    for kind in intake.EXTRACT_READERS:
        status_df = intake.load_extracts(warehouse, lines_df, kind)
        log.info(
            "%s lines: %s", kind, dict(status_df.groupBy("status").count().collect())
        )


def _import_scores(warehouse: Warehouse, args: Namespace) -> None:
    """Import external model scores, and store their blend alongside that of the fitted models."""
    intake.apply_scoring_runs(
        warehouse, inputs.read_model_scores(warehouse.spark, args.runs)
    )
    intake.blend_delivered_scores(warehouse)


def _run_with_score_source(
    stage: Callable, warehouse: Warehouse, args: Namespace
) -> None:
    stage(warehouse, delivered=args.delivered)


def _assess_external_risk(warehouse: Warehouse, args: Namespace) -> None:
    """Assess risk from external probability and consequence lists."""
    external_lists = outside.OutsideLists.read(
        warehouse.spark, args.pof, args.cof, args.static
    )
    outside.assess_outside_risk(
        warehouse, external_lists, warehouse.read(tables.ASSET_MASTER)
    )


def _detect_leakage(warehouse: Warehouse, _args: Namespace) -> None:
    """Detect stored features that leak the failure label."""
    write_report(
        warehouse, "leakage_audit", audit_leakage(modelling.load_design(warehouse))
    )


def _run_landing(warehouse: Warehouse, args: Namespace) -> None:
    """Conform incoming fault files to the declared schema, for the streaming jobs to read."""
    start_landing(
        args.landing, warehouse, args.every, args.files_per_batch
    ).awaitTermination()


def _run_stream(warehouse: Warehouse, args: Namespace) -> None:
    """Update a table incrementally from a landing directory of fault files."""
    if args.landing:
        fault_stream = inputs.read_fault_stream(
            warehouse.spark, args.landing, args.files_per_batch
        )
    else:
        fault_stream = read_landed(warehouse, args.files_per_batch)
    STREAMS[args.table](fault_stream, warehouse, args.every).awaitTermination()


def _run_query(warehouse: Warehouse, args: Namespace) -> None:
    """Run a named query on a directory of input tables, save the result and show its first rows."""
    result_df = all_queries()[args.name](warehouse.spark, args.data)
    warehouse.write(f"queries/{args.name}", result_df).show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gridwear", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, help_text: str | None = None
    ) -> argparse.ArgumentParser:
        summary = (help_text or action.__doc__).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--warehouse", required=True, help="the folder of stored tables"
        )
        subparser.set_defaults(action=action)
        return subparser

    run_parser = add_command("run", _run_pipeline)
    run_parser.add_argument(
        "--run-id", default="latest", help="a stopped run carries on under its id"
    )
    raw_input_commands = {
        "load": _run_load,
        "prepare": _run_prepare,
        "refresh": _run_refresh,
    }
    for subparser in (
        run_parser,
        *(add_command(name, action) for name, action in raw_input_commands.items()),
    ):
        subparser.add_argument(
            "--faults", required=True, help="the fault log, Parquet or CSV"
        )
        subparser.add_argument(
            "--register", required=True, help="the asset register, Parquet or CSV"
        )
    for name, stage in STORED_INPUT_JOBS.items():
        add_command(
            name, lambda warehouse, _args, stage=stage: stage(warehouse), stage.__doc__
        )
    for name, stage in SCORE_READING_JOBS.items():
        subparser = add_command(
            name, partial(_run_with_score_source, stage), stage.__doc__
        )
        subparser.add_argument(
            "--delivered", action="store_true", help="prefer delivered scores"
        )
    add_command("leakage", _detect_leakage)
    add_command("extracts", _load_csv_extracts).add_argument(
        "--lines", required=True, help="a table of lines"
    )
    add_command("scores", _import_scores).add_argument(
        "--runs", required=True, help="a table of scores"
    )

    external_risk_parser = add_command("outside-risk", _assess_external_risk)
    for kind in ("pof", "cof", "static"):
        help_text = "places to look for the list, in order"
        external_risk_parser.add_argument(
            f"--{kind}",
            nargs="+",
            required=kind != "static",
            default=(),
            help=help_text,
        )

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("table", choices=STREAMS)
    stream_parser.add_argument(
        "--landing", help="deliveries in the declared schema; else those of `land`"
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    land_parser = add_command("land", _run_landing)
    land_parser.add_argument(
        "--landing", required=True, help="the folder of Parquet deliveries"
    )
    land_parser.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    for subparser in (stream_parser, land_parser):
        help_text = 'poll at this interval, such as "5 minutes", and never stop'
        subparser.add_argument("--every", help=help_text)

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of %(choices)s"
    )
    query_parser.add_argument(
        "--data", required=True, help="the folder of input tables"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gridwear").setLevel(logging.INFO)
    try:
        args.action(Warehouse(session_builder().getOrCreate(), args.warehouse), args)
    except GridwearError as error:
        log.error("%s", error)
        return 1
    return 0
