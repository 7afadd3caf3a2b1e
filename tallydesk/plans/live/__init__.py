"""Streaming jobs, run by replaying the stored feeds in batches with a restart after each batch."""

from __future__ import annotations

from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallydesk.models.triage import TriageModels
from tallydesk.plans import schedule
from tallydesk.sources.inputs import read_input
from tallydesk.sources.scratch import scratch_folder
from tallydesk.sources.tables import Warehouse
from tallydesk.streaming import contacts, day_close, tickets, triage, volume
from tallydesk.streaming.job import StreamingJob
from tallydesk.streaming.replay import replay


def _replay(
    spark: SparkSession, data_dir: str, job: type[StreamingJob], *settings: Any
) -> DataFrame:
    return replay(partial(job, Warehouse.scratch(spark), *settings), data_dir)


def stream_issue_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a flat table of current tickets as issue pages land."""
    return _replay(spark, data_dir, tickets.TicketsFromPages)


def stream_ticket_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously merge the change feed into a copy of the tickets table."""
    return _replay(
        spark, data_dir, tickets.TicketMerge, read_input(spark, data_dir, "tickets")
    )


def stream_backlog_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each project's backlog ledger, retracting resolutions when tickets reopen."""
    balances = read_input(spark, data_dir, "backlog_openings")
    return _replay(
        spark, data_dir, tickets.BacklogLedgers, balances, schedule.PROJECT_LEDGER_DAYS
    )


def stream_unresolved_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain unresolved ticket counts per project and channel."""
    return _replay(spark, data_dir, tickets.UnresolvedBoard)


def stream_stale_ticket_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on unresolved tickets that have been inactive for three days, until their next update."""
    return _replay(spark, data_dir, tickets.StaleTicketAlerts)


def stream_intake_triage(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score each new ticket once on arrival using saved models, for triage by dispatchers."""
    path = model_dir or scratch_folder(spark, "model")
    TriageModels.fit(
        read_input(spark, data_dir, "tickets"), cut=schedule.MODEL_CUTOFF
    ).save(path)
    models = TriageModels.load(path)
    return _replay(spark, data_dir, triage.IntakeTriage, models, schedule.MODEL_CUTOFF)


def stream_hourly_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly counts per standard queue as contacts arrive."""
    return _replay(
        spark, data_dir, contacts.HourlyContacts, read_input(spark, data_dir, "queues")
    )


def stream_agent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each phone agent's contacts into periods of continuous activity."""
    return _replay(spark, data_dir, contacts.AgentSessions)


def stream_queue_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a queue's volume in the last 60 minutes spikes relative to the previous 60."""
    return _replay(
        spark, data_dir, contacts.QueueSurges, read_input(spark, data_dir, "queues")
    )


def stream_channel_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the ticket and contact streams into incoming volume per channel and time of day."""
    return _replay(
        spark, data_dir, volume.ChannelVolume, read_input(spark, data_dir, "queues")
    )


def stream_day_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each day's reports once both streams advance past it, and divert late records."""
    queues = read_input(spark, data_dir, "queues")
    return _replay(spark, data_dir, day_close.DayClose, queues, schedule.HISTORY.start)
