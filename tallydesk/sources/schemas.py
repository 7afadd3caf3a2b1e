"""Explicit schemas for stored tables. Nothing is inferred, so empty inputs keep their schema."""

from __future__ import annotations

_TICKET_TYPES = {
    "ticket_key": "string",
    "channel": "string",
    "created": "timestamp",
    "updated": "timestamp",
    "resolved": "timestamp",
    "assignee": "string",
    "t1_transfer_date": "string",
    "status_snapshot": "string",
    "organization": "string",
    "component": "string",
    "project": "string",
}
_TICKET = ", ".join(f"{name} {dtype}" for name, dtype in _TICKET_TYPES.items())

TICKET_COLUMNS = tuple(_TICKET_TYPES)
METRIC_KEY = ("hour_start", "queue_id", "agent_id")

SCHEMAS = {
    "queue_pages": "page_id bigint, fetched_at timestamp, body string",
    "agent_pages": "page_id bigint, fetched_at timestamp, body string",
    "metric_pages": (
        "page_id bigint, hour_start timestamp, page_token string, fetched_at timestamp, body string"
    ),
    "issue_pages": (
        "page_id bigint, search_id bigint, search_field string, start_at int, http_status int, "
        "fetched_at timestamp, body string"
    ),
    "queues": "queue_id string, queue_name string",
    "agents": "agent_id string, username string",
    "contacts": (
        "contact_id bigint, queue_id string, agent_id string, queued_at timestamp, "
        "exported_at timestamp"
    ),
    "contact_metrics": (
        "queue_id string, agent_id string, contacts_queued double, hour_start timestamp"
    ),
    "tickets": _TICKET,
    "ticket_updates": f"update_id bigint, {_TICKET}, received_at timestamp",
    "backlog_openings": "project string, opening bigint",
}
