"""Run a job from the command line. The exit status is 0 only if the job reports no failures."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame

from staylytics.operators.channels import LOOK_BACK_DAYS
from staylytics.operators.pricing import HORIZON_DAYS
from staylytics.operators.scope import filter_by_property
from staylytics.plans import (
    catch_up,
    dashboards,
    kpi_tables,
    maintenance,
    monthly_report,
    sync,
)
from staylytics.queries.catalog import get_all_queries
from staylytics.session import build_session
from staylytics.sources.exports import FORMAT_OPTIONS, ExportSource
from staylytics.sources.warehouse import Warehouse
from staylytics.streaming import cancellations, monitors, source_mix
from staylytics.streaming.sync import incremental_sync

# Maps each stream name to its start function and source table.
STREAMS = {
    "sync": (incremental_sync, "pms_responses"),
    "source-mix": (source_mix.stream_source_mix, "pms_responses"),
    "cancellations": (cancellations.stream_cancellations, "pms_responses"),
    "feed-health": (monitors.stream_feed_health, "pms_responses"),
    "forward-occupancy": (monitors.stream_forward_occupancy, "reservations"),
    "booking-pickup": (monitors.stream_booking_pickup, "reservations"),
}
# These streams join a batch's pages to its details, so all of its files must be in the same micro-batch.
FOREACH_BATCH_STREAMS = ("sync", "cancellations")
# Options of the `query` command that are forwarded to queries with a parameter of the same name.
QUERY_OPTIONS = ("property_id", "horizon", "look_back", "first", "last")


class UsageError(ValueError):
    """Raised when command-line options are incompatible."""


def _load_exports(args: argparse.Namespace) -> ExportSource:
    return ExportSource(build_session(), args.input, args.format)


def _warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), args.output, seed=_load_exports(args))


def _bind_as_of(func: Callable, as_of: date) -> Callable:
    return (
        partial(func, as_of=as_of)
        if "as_of" in inspect.signature(func).parameters
        else func
    )


def _count_by(df: DataFrame, column: str) -> dict[str, int]:
    """Print and return the row count for each value of a low-cardinality column."""
    counts = dict(sorted(df.groupBy(column).count().collect()))
    print(", ".join(f"{label}: {count}" for label, count in counts.items()) or "none")
    return counts


def _create_warehouse(args: argparse.Namespace) -> bool:
    """Load the warehouse tables from their exports."""
    maintenance.create_warehouse(_warehouse(args), _load_exports(args))
    return True


def _sync(args: argparse.Namespace) -> bool:
    """Merge pending batches and refresh the KPI tables; fails if a page could not be read."""
    warehouse = _warehouse(args)
    job = sync.delta_sync if args.delta else sync.daily_sync
    result = job(
        warehouse,
        warehouse.read("pms_responses"),
        args.as_of,
        keep_history=args.history,
    )
    return "failed" not in _count_by(result.closed_runs, "status")


def _backfill(args: argparse.Namespace) -> bool:
    """Backfill a date range by running the sync as of each day in order; fails if any day fails."""
    warehouse = _warehouse(args)
    runs_df = catch_up.catch_up_sync(
        warehouse, warehouse.read("pms_responses"), args.first, args.last or args.as_of
    )
    return "failed" not in _count_by(runs_df, "status")


def _refresh_kpis(args: argparse.Namespace) -> bool:
    """Rebuild the KPI tables from the stored reservations."""
    kpi_tables.refresh_kpi_tables(_warehouse(args), args.as_of)
    return True


def _monthly_report(args: argparse.Namespace) -> bool:
    """Build, store, address and audit the owner reports; fails if any property's report fails."""
    options = monthly_report.ReportOptions(
        as_of=args.as_of,
        portal_url=args.portal_url,
        month_override=args.month,
        test_mode=args.test_mode,
        test_recipient=args.test_recipient,
        model=args.model,
        export_files=args.export_files,
    )
    return "failed" not in _count_by(
        monthly_report.run_monthly_reports(_warehouse(args), options), "outcome"
    )


def _reissue_reports(args: argparse.Namespace) -> bool:
    """Generate all missing or outdated reports for past months; fails if any report fails."""
    outcomes_df = monthly_report.reissue_reports(
        _warehouse(args), args.as_of, args.portal_url
    )
    return "failed" not in _count_by(outcomes_df, "outcome")


def _show_report(args: argparse.Namespace) -> bool:
    """Look up a stored report by key and print it as JSON or HTML; fails if it is not found."""
    report = monthly_report.find_report(
        Warehouse(build_session(), args.warehouse), args.report_key
    ).first()
    print(report["document" if args.document else "record"] if report else "none")
    return report is not None


def _owner_portal(args: argparse.Namespace) -> bool:
    """Publish the owner portal tabs for the selected statement month and reservation date range."""
    options = dashboards.PortalOptions(args.as_of, args.month, args.first, args.last)
    dashboards.publish_owner_portal(_warehouse(args), options)
    return True


def _revenue_dashboard(args: argparse.Namespace) -> bool:
    """Publish the revenue dashboard for one or all properties, given a pricing horizon and channel look-back."""
    options = dashboards.DashboardOptions(
        args.as_of, args.property_id, args.horizon, args.look_back
    )
    dashboards.publish_revenue_dashboard(_warehouse(args), options)
    return True


def _dashboards(args: argparse.Namespace) -> bool:
    """Publish both the revenue dashboard and the owner portal."""
    return _revenue_dashboard(args) and _owner_portal(args)


def _append_expenses(args: argparse.Namespace) -> bool:
    """Append valid expense entries and quarantine the rest."""
    warehouse = _warehouse(args)
    _count_by(
        maintenance.append_expenses(warehouse, warehouse.read("expense_entries")),
        "outcome",
    )
    return True


def _offboard(args: argparse.Namespace) -> bool:
    """Remove inactive properties and units, cascading to dependent records."""
    maintenance.offboard(_warehouse(args), args.as_of)
    return True


def _validate_schema(args: argparse.Namespace) -> bool:
    """Publish the rows that violate schema constraints; fails if there are any."""
    warehouse = _warehouse(args)
    warehouse.publish(
        {"constraint_violations": maintenance.check_constraints(warehouse)}
    )
    return not _count_by(warehouse.read("constraint_violations"), "rule")


def _stream(args: argparse.Namespace) -> bool:
    """Stream an input table, resuming from this warehouse's last checkpoint."""
    if args.max_files is not None and args.name in FOREACH_BATCH_STREAMS:
        raise UsageError(
            f"--max-files could part a page from its details in {args.name}; use catch-up for a backlog"
        )
    start_stream, table = STREAMS[args.name]
    stream_df = _load_exports(args).stream(table, args.max_files)
    _bind_as_of(start_stream, args.as_of)(
        stream_df, _warehouse(args), every=args.every
    ).awaitTermination()
    return True


def _list_unused_folders(args: argparse.Namespace) -> bool:
    """List warehouse folders that are no longer referenced by any table, without removing them."""
    for folder in Warehouse(build_session(), args.warehouse).superseded_folders():
        print(folder)
    return True


def _run_query(args: argparse.Namespace) -> bool:
    """Run a predefined query on Parquet exports, and show its first rows or write the full result."""
    query = _bind_as_of(get_all_queries()[args.name], args.as_of)
    options = {
        name: value
        for name in QUERY_OPTIONS
        if (value := getattr(args, name)) is not None
    }
    query_kwargs = {
        name: options.pop(name)
        for name in list(options)
        if name in inspect.signature(query).parameters
    }
    if options.keys() - {"property_id"}:
        raise UsageError(f"{args.name} has no use for {', '.join(options)}")
    result_df = query(build_session(), args.input, **query_kwargs)
    if options and "property_id" not in result_df.columns:
        raise UsageError(
            f"{args.name} covers the whole portfolio and cannot be narrowed to a property"
        )
    result_df = filter_by_property(result_df, options.get("property_id"))
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)
    return True


def _list_queries(args: argparse.Namespace) -> bool:
    """List the predefined queries."""
    for name, query in get_all_queries().items():
        print(f"{name}: {inspect.getdoc(query)}")
    return True


def _build_parser() -> argparse.ArgumentParser:
    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument(
        "--input", required=True, help="folder of exported and landed tables"
    )
    input_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        help="default: today in UTC",
    )
    io_parser = argparse.ArgumentParser(add_help=False, parents=[input_parser])
    io_parser.add_argument(
        "--output",
        required=True,
        help="warehouse folder; its tables take precedence over the input's",
    )
    io_parser.add_argument(
        "--format",
        choices=FORMAT_OPTIONS,
        default="parquet",
        help="file format of the input",
    )

    date_range_parser = argparse.ArgumentParser(add_help=False)
    date_range_parser.add_argument(
        "--from", dest="first", type=date.fromisoformat, help="first check-in to list"
    )
    date_range_parser.add_argument(
        "--to", dest="last", type=date.fromisoformat, help="last check-in to list"
    )
    portal_parser = argparse.ArgumentParser(add_help=False, parents=[date_range_parser])
    portal_parser.add_argument(
        "--month", type=date.fromisoformat, help="any day of the statement's month"
    )
    dashboard_parser = argparse.ArgumentParser(add_help=False)
    dashboard_parser.add_argument(
        "--property", dest="property_id", help="id of an active property; default: all"
    )
    dashboard_parser.add_argument(
        "--horizon", type=int, default=HORIZON_DAYS, help="days to price, 14 to 90"
    )
    dashboard_parser.add_argument(
        "--look-back",
        type=int,
        default=LOOK_BACK_DAYS,
        help="days of channels, 30 to 365",
    )

    parser = argparse.ArgumentParser(prog="staylytics", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("create-warehouse", _create_warehouse, io_parser)
    sync_cmd = add_command("sync", _sync, io_parser)
    sync_cmd.add_argument(
        "--delta",
        action="store_true",
        help="take only bookings modified since the last success",
    )
    sync_cmd.add_argument(
        "--history",
        action="store_true",
        help="also record each change in reservation_history",
    )
    backfill_cmd = add_command("catch-up", _backfill, io_parser)
    backfill_cmd.add_argument(
        "--from",
        dest="first",
        type=date.fromisoformat,
        required=True,
        help="first day to sync",
    )
    backfill_cmd.add_argument(
        "--to", dest="last", type=date.fromisoformat, help="last day; default: --as-of"
    )
    add_command("refresh-kpis", _refresh_kpis, io_parser)
    report_cmd = add_command("monthly-report", _monthly_report, io_parser)
    report_cmd.add_argument(
        "--portal-url", required=True, help="address of the owner portal, for links"
    )
    report_cmd.add_argument("--month", help="YYYY-MM; default: the last full month")
    report_cmd.add_argument(
        "--test-mode",
        action="store_true",
        help="address every report to the test recipient",
    )
    report_cmd.add_argument("--test-recipient")
    report_cmd.add_argument(
        "--model",
        type=pkgutil.resolve_name,
        help="module:function that writes missing commentary",
    )
    report_cmd.add_argument(
        "--export-files",
        action="store_true",
        help="also write each record to a JSON file of its own",
    )
    reissue_cmd = add_command("reissue-reports", _reissue_reports, io_parser)
    reissue_cmd.add_argument(
        "--portal-url", required=True, help="address of the owner portal, for links"
    )
    show_cmd = add_command("show-report", _show_report)
    show_cmd.add_argument("warehouse")
    show_cmd.add_argument("report_key", help="<property id>/<YYYY-MM>")
    show_cmd.add_argument(
        "--document", action="store_true", help="print the HTML instead of the record"
    )
    add_command("owner-portal", _owner_portal, io_parser, portal_parser)
    add_command("revenue-dashboard", _revenue_dashboard, io_parser, dashboard_parser)
    add_command("dashboards", _dashboards, io_parser, portal_parser, dashboard_parser)
    add_command("append-expenses", _append_expenses, io_parser)
    add_command("offboard", _offboard, io_parser)
    add_command("check", _validate_schema, io_parser)
    stream_cmd = add_command("stream", _stream, io_parser)
    stream_cmd.add_argument("name", choices=STREAMS)
    stream_cmd.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    stream_cmd.add_argument(
        "--max-files",
        type=int,
        help="most files in one micro-batch; not for sync or cancellations",
    )
    add_command("superseded", _list_unused_folders).add_argument("warehouse")
    query_cmd = add_command("query", _run_query, input_parser, date_range_parser)
    query_cmd.add_argument("name", choices=get_all_queries(), metavar="name")
    query_cmd.add_argument("--output", help="new folder for the result as Parquet")
    query_cmd.add_argument(
        "--property", dest="property_id", help="answer for this property id only"
    )
    query_cmd.add_argument("--horizon", type=int, help="days to price")
    query_cmd.add_argument("--look-back", type=int, help="days of channel history")
    add_command("list-queries", _list_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        return 0 if args.run(args) else 1
    except UsageError as error:
        parser.error(str(error))
