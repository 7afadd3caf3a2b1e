"""Help-desk and phone-centre reports on Spark."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo, available_timezones

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallydesk.config import DEFAULT_RULES, DayRange, ReportRules, start_of_day_utc
from tallydesk.jobs import loads, upkeep
from tallydesk.jobs.archive import archive_pages
from tallydesk.jobs.backfill import DAYS_PER_BATCH, backfill
from tallydesk.jobs.daily import run_daily_reports
from tallydesk.jobs.erasure import UnsafeFolderError, erase_customers
from tallydesk.jobs.intake import (
    IncrementalPageIngestor,
    PageIngestor,
    InvalidPagesError,
)
from tallydesk.models import outcomes
from tallydesk.models.outcomes import IntakeModel
from tallydesk.models.triage import TriageModels
from tallydesk.operators.history import service_clocks
from tallydesk.plans import catalog
from tallydesk.session import build_session
from tallydesk.sources.formats import FORMATS
from tallydesk.sources.inputs import has_input, read_input, stream_input
from tallydesk.sources.tables import Table, Warehouse
from tallydesk.streaming import contacts, day_close, tickets, triage, volume
from tallydesk.streaming.job import StreamingJob


class UsageError(ValueError):
    """Raised when a required option is missing or an argument refers to a nonexistent resource."""


class Run:
    """Run context that builds job inputs from the parsed CLI arguments."""

    def __init__(self, args: Namespace) -> None:
        self.args = args

    @property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session(
            f"tallydesk {self.args.command}"
        )

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.out)

    @property
    def table(self) -> Table:
        table = Table(self.spark, self.args.table)
        if not table.exists:
            raise UsageError(f"nothing has been published at {table.path}")
        return table

    @property
    def intake(self) -> PageIngestor:
        return PageIngestor(
            self.warehouse, self.args.data, self.args.format, self.args.strict
        )

    @property
    def rules(self) -> ReportRules:
        excluded = tuple(self.args.excluded_queues)
        return ReportRules(self.args.zone, self.args.project, excluded_queues=excluded)

    @property
    def days(self) -> DayRange:
        return DayRange.through(self.required("first_day"), self.required("last_day"))

    @property
    def grace(self) -> timedelta:
        return timedelta(hours=self.args.grace_hours)

    def required(self, option: str):
        """Return the value of a job-specific option, raising ``UsageError`` if it is not set."""
        if (value := getattr(self.args, option)) is None:
            raise UsageError(f"this job needs --{option.replace('_', '-')}")
        return value

    def stored(self, name: str) -> DataFrame:
        """Read an input table from the data directory."""
        return read_input(self.spark, self.args.data, name, self.args.format)

    def stored_if_any(self, name: str) -> DataFrame | None:
        """Read the seed data for a warehouse table's initial load, or return None if absent."""
        exists = has_input(self.spark, self.args.data, name, self.args.format)
        return self.stored(name) if exists else None


LOAD_JOBS: dict[str, Callable[[Run], object]] = {
    "queues": lambda run: loads.refresh_queues(run.intake, run.stored_if_any("queues")),
    "agents": lambda run: loads.refresh_agents(run.intake, run.stored_if_any("agents")),
    "tickets": lambda run: loads.upsert_tickets(
        run.intake, run.stored_if_any("tickets")
    ),
    "contact_metrics": lambda run: loads.upsert_metrics(
        run.intake, run.stored_if_any("contact_metrics"), run.args.zone
    ),
    "issues": lambda run: loads.load_issues(run.intake),
    "metric_results": lambda run: loads.load_metric_results(run.intake, run.args.zone),
    "contacts": lambda run: loads.load_contacts(
        run.warehouse, run.stored("contacts"), run.required("batch"), run.args.zone
    ),
    "ticket_history": lambda run: loads.build_ticket_history(
        run.warehouse, run.stored("ticket_updates")
    ),
}

STREAMING_JOBS: dict[str, Callable[[Run], StreamingJob]] = {
    "issue_pages": lambda run: tickets.TicketsFromPages(run.warehouse),
    "ticket_merge": lambda run: tickets.TicketMerge(
        run.warehouse, run.stored("tickets")
    ),
    "backlog_ledger": lambda run: tickets.BacklogLedgers(
        run.warehouse, run.stored("backlog_openings"), run.days, run.args.zone
    ),
    "unresolved_by_channel": lambda run: tickets.UnresolvedBoard(run.warehouse),
    "stale_ticket_alerts": lambda run: tickets.StaleTicketAlerts(run.warehouse),
    "intake_triage": lambda run: triage.IntakeTriage(
        run.warehouse,
        TriageModels.load(run.required("model_dir"), run.args.zone),
        start_of_day_utc(run.required("first_day"), run.args.zone),
    ),
    "hourly_contacts": lambda run: contacts.HourlyContacts(
        run.warehouse, run.stored("queues")
    ),
    "agent_sessions": lambda run: contacts.AgentSessions(run.warehouse),
    "queue_surges": lambda run: contacts.QueueSurges(
        run.warehouse, run.stored("queues")
    ),
    "channel_volume": lambda run: volume.ChannelVolume(
        run.warehouse, run.stored("queues"), run.rules
    ),
    "day_close": lambda run: day_close.DayClose(
        run.warehouse,
        run.stored("queues"),
        run.required("first_day"),
        run.rules,
        run.grace,
    ),
}

# Model name -> (model class, fit function, predict function).
MODELS = {
    "resolution_time": (
        IntakeModel,
        outcomes.fit_resolution_time,
        outcomes.predict_resolution_time,
    ),
    "overnight_risk": (
        IntakeModel,
        outcomes.fit_overnight_risk,
        outcomes.predict_overnight_risk,
    ),
    "triage": (TriageModels, TriageModels.fit, TriageModels.score),
}

HANDLED_ERRORS = (
    UsageError,
    InvalidPagesError,
    UnsafeFolderError,
    BlockingIOError,
    AnalysisException,
)


def _run_daily(run: Run) -> None:
    """Publish yesterday's reports and the backlog ledger from landed pages."""
    args = run.args
    run_date = args.run_date or datetime.now(ZoneInfo(args.zone)).date()
    ledger_days = DayRange(args.ledger_start, args.ledger_end)
    ingestor = IncrementalPageIngestor(
        run.warehouse, args.data, args.format, args.strict
    )
    manifest_df = run_daily_reports(
        ingestor, run_date, ledger_days, args.opening, run.rules
    )
    manifest_df.show(truncate=False)


def _run_backfill(run: Run) -> None:
    """Publish the daily reports for stored history, skipping the days that are complete."""
    input_dfs = map(run.stored, ("tickets", "contact_metrics", "queues"))
    batch_options = {
        "days_per_step": run.args.days_per_step,
        "max_steps": run.args.max_steps,
    }
    for batch in backfill(
        run.warehouse, *input_dfs, run.days, run.rules, **batch_options
    ):
        print(f"published {batch.start} through {batch.last}")


def _run_load(run: Run) -> None:
    """Bring one warehouse table up to date from landed pages or a delivered feed."""
    LOAD_JOBS[run.args.table](run)


def _run_streaming(run: Run) -> None:
    """Keep a table current from the files that land in an inbox."""
    args = run.args
    job = STREAMING_JOBS[args.job](run)
    streams = {
        feed: stream_input(
            run.spark, args.inbox, feed, args.format, args.files_per_batch
        )
        for feed in job.feeds
    }
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job.start(streams, **trigger).awaitTermination()
    if args.compact:
        job.compact()


def _run_train(run: Run) -> None:
    """Fit an intake model to the stored tickets and save it."""
    _, fit, _ = MODELS[run.args.model]
    fit(run.stored("tickets"), run.args.zone).save(run.args.model_dir)


def _run_score(run: Run) -> None:
    """Publish a saved model's prediction for every ticket of a data folder."""
    args, tickets_df = run.args, run.stored("tickets")
    model_cls, _, predict = MODELS[args.model]
    model = model_cls.load(args.model_dir, args.zone)
    run.warehouse.publish(args.model, predict(model, tickets_df))


def _run_merge_names(run: Run) -> None:
    """Publish the spellings of each assignee and customer, and the tickets under one of them."""
    upkeep.merge_name_spellings(run.warehouse, run.stored("tickets"))


def _run_reconcile(run: Run) -> None:
    """Publish where the reported phone figures disagree with the raw contacts."""
    input_dfs = map(run.stored, ("contacts", "contact_metrics", "queues"))
    upkeep.reconcile_phone_sources(run.warehouse, *input_dfs, run.args.zone)


def _run_service_clocks(run: Run) -> None:
    """Publish each ticket's service clock, and when and with whom it passed the target."""
    as_of = start_of_day_utc(run.args.as_of, run.args.zone)
    target = timedelta(hours=run.args.target_hours)
    clocks_df = service_clocks(run.stored("ticket_updates"), as_of, target)
    run.warehouse.publish("service_clocks", clocks_df)


def _run_forecast(run: Run) -> None:
    """Publish a forecast of each project's backlog."""
    forecast_args = run.args.cut, run.args.days, run.args.zone
    tickets_df = run.stored("tickets")
    upkeep.publish_backlog_forecast(run.warehouse, tickets_df, *forecast_args)
    if run.args.trial_weeks:
        upkeep.publish_backlog_forecast_intervals(
            run.warehouse, tickets_df, *forecast_args, run.args.trial_weeks
        )


def _run_dispatch(run: Run) -> None:
    """Publish a balanced plan for the open tickets that nobody owns."""
    upkeep.publish_dispatch_plan(run.warehouse, run.stored("tickets"))


def _run_archive(run: Run) -> None:
    """Publish the landed pages that reports still read, and archive the others."""
    pages_df = archive_pages(run.warehouse, run.args.data, run.args.format)
    pages_df.groupBy("source", "outcome").count().orderBy("source", "outcome").show()


def _run_erase(run: Run) -> None:
    """Publish copies of the tickets, their changes and the issue pages without some customers."""
    audit_df = erase_customers(
        run.warehouse, run.args.data, run.args.customers, run.args.format
    )
    audit_df.groupBy("source").sum().orderBy("source").show()


def _run_query(run: Run) -> None:
    """Run a named query, and print the start of its result or publish all of it."""
    args = run.args
    result_df = catalog()[args.name](run.spark, args.data)
    if args.out:
        run.warehouse.publish(args.name, result_df, file_format=args.out_format)
    else:
        result_df.show(truncate=False)


def _list_queries(run: Run) -> None:
    """List the named queries."""
    for name, query in catalog().items():
        print(f"{name:30} {query.__doc__}")


def _show_table(run: Run) -> None:
    """Print the start of a published table."""
    run.table.read(run.args.partitions).show(truncate=False)


def _list_superseded_paths(run: Run) -> None:
    """Print the paths of what earlier runs left beside a table, for a retention job."""
    for path in run.table.superseded():
        print(path)


def _validate_timezone(name: str) -> str:
    if name not in available_timezones():
        raise ArgumentTypeError(
            f"{name} is not a time zone such as {DEFAULT_RULES.zone}"
        )
    return name


def _build_input_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    add = parser.add_argument
    add(
        "--data",
        required=True,
        help="folder with the inputs, each named <table>.<format>",
    )
    add("--format", choices=FORMATS, default="parquet", help="format of the inputs")
    add(
        "--zone",
        type=_validate_timezone,
        default=DEFAULT_RULES.zone,
        help="of report days (%(default)s)",
    )
    return parser


def _build_output_parser() -> ArgumentParser:
    parser = _build_input_parser()
    parser.add_argument("--out", required=True, help="warehouse folder to publish in")
    return parser


def _build_job_parser() -> ArgumentParser:
    parser = _build_output_parser()
    add = parser.add_argument
    add(
        "--project",
        default=DEFAULT_RULES.project,
        help="project to report on (%(default)s)",
    )
    add(
        "--excluded-queues",
        nargs="*",
        default=DEFAULT_RULES.excluded_queues,
        metavar="NAME",
    )
    return parser


def _build_model_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument("model", choices=MODELS)
    parser.add_argument("--model-dir", required=True, help="folder of the saved model")
    return parser


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(prog="tallydesk", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    strict_kwargs = {
        "action": "store_true",
        "help": "fail on an unusable page before publishing",
    }

    def add_command(
        name: str, handler: Callable[[Run], None], *parents: ArgumentParser
    ):
        summary = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(action=handler)
        return subparser.add_argument

    add = add_command("daily", _run_daily, _build_job_parser())
    add("--run-date", **date_kwargs, help="the reports cover the day before (today)")
    add("--ledger-start", required=True, **date_kwargs, help="first day of the ledger")
    add(
        "--ledger-end",
        default=date.max,
        **date_kwargs,
        help="first day after the ledger (none)",
    )
    add("--opening", required=True, type=int, help="backlog at the start of the ledger")
    add("--strict", **strict_kwargs)

    add = add_command("backfill", _run_backfill, _build_job_parser())
    add("--first-day", required=True, **date_kwargs)
    add("--last-day", required=True, **date_kwargs)
    add(
        "--days-per-step",
        type=int,
        default=DAYS_PER_BATCH,
        help="days to publish at a time",
    )
    add("--max-steps", type=int, help="stop after this many steps; a later run resumes")

    add = add_command("load", _run_load, _build_job_parser())
    add("table", choices=LOAD_JOBS)
    add("--batch", help="for contacts: the name of this delivery")
    add("--strict", **strict_kwargs)

    add = add_command("live", _run_streaming, _build_job_parser())
    add("job", choices=STREAMING_JOBS)
    add(
        "--inbox",
        required=True,
        help="folder with a subfolder <feed>.<format> for each feed",
    )
    add(
        "--every",
        help='keep running at an interval such as "1 minute", not just catch up',
    )
    add("--files-per-batch", type=int, help="most new files per feed and batch")
    add(
        "--first-day",
        **date_kwargs,
        help="for backlog_ledger, day_close and intake_triage",
    )
    add("--model-dir", help="for intake_triage: folder of the saved triage models")
    add("--last-day", **date_kwargs, help="for backlog_ledger")
    add(
        "--grace-hours",
        type=float,
        default=0,
        help="for day_close: wait this long for late rows",
    )
    add(
        "--compact",
        action="store_true",
        help="after catching up, leave no superseded row",
    )

    add_command("train", _run_train, _build_input_parser(), _build_model_parser())
    add_command("score", _run_score, _build_output_parser(), _build_model_parser())

    add_command("merge-names", _run_merge_names, _build_output_parser())
    add_command("reconcile", _run_reconcile, _build_output_parser())
    add_command("dispatch", _run_dispatch, _build_output_parser())
    add_command("archive", _run_archive, _build_output_parser())
    add = add_command("erase", _run_erase, _build_output_parser())
    add("--customers", required=True, nargs="+", metavar="NAME")
    add = add_command("service-clocks", _run_service_clocks, _build_output_parser())
    add(
        "--as-of",
        required=True,
        **date_kwargs,
        help="read the clocks at the start of this day",
    )
    add("--target-hours", type=float, default=24, help="of running time (%(default)s)")
    add = add_command("forecast", _run_forecast, _build_output_parser())
    add("--cut", required=True, **date_kwargs, help="first day to forecast")
    add("--days", type=int, default=21, help="how many days (%(default)s)")
    add(
        "--trial-weeks",
        type=int,
        help="also publish ranges, from trials in this many past weeks",
    )

    add = add_command("query", _run_query)
    add("name", choices=catalog(), metavar="name", help="see the list command")
    add(
        "--data",
        required=True,
        help="folder with the inputs, each named <table>.parquet",
    )
    add("--out", help="warehouse folder to publish the result in")
    add("--out-format", choices=FORMATS, default="parquet")

    add_command("list", _list_queries)
    add = add_command("show", _show_table)
    add("table", help="folder of a published table")
    add("--partitions", nargs="+", help="only these, such as 2023-08-31")
    add = add_command("superseded", _list_superseded_paths)
    add("table", help="folder of a published table")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    try:
        args.action(Run(args))
    except HANDLED_ERRORS as error:
        if (
            isinstance(error, AnalysisException)
            and error.getCondition() != "PATH_NOT_FOUND"
        ):
            raise
        print(f"tallydesk: {error}", file=sys.stderr)
        return 1
    return 0
