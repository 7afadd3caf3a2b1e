"""Random input tables sampled from small sets of edge cases, so ties and boundaries are common.

All names and malformed responses are synthetic.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from tests.rows import parse_local_time, make_page

ANCHOR_TIMES = [
    parse_local_time("2023-03-12 01:30"),
    parse_local_time("2023-08-07 00:00"),
    parse_local_time("2023-08-18 00:00"),
    parse_local_time("2023-08-24 00:00"),
    parse_local_time("2023-08-31 00:00"),
    parse_local_time("2023-08-31 07:00"),
    parse_local_time("2023-08-31 19:00"),
    parse_local_time("2023-09-01 00:00"),
    parse_local_time("2023-09-02 00:00"),
    parse_local_time("2023-09-03 20:00"),
    parse_local_time("2023-10-01 00:00"),
    parse_local_time("2023-10-02 00:00"),
    parse_local_time("2023-10-23 00:00"),
    parse_local_time("2023-11-01 00:00"),
    parse_local_time("2023-11-05 01:00", fold=1),
    parse_local_time("2023-11-13 00:00"),
]
OFFSETS = [timedelta(minutes=minutes) for minutes in (-60, -30, 0, 0, 0, 15, 30, 60)]
MICROSECOND_OFFSETS = [timedelta(microseconds=micros) for micros in (-1, 0, 0, 0, 1)]
DELAYS = [timedelta(hours=hours) for hours in (-1, 0, 0, 0.5, 0.5, 1, 24, 72, 168)]

# The last two values sort differently by code point than by UTF-16 code unit.
NAMES = [
    None,
    "",
    "Ana",
    "Ana",
    "Ana",
    "ana",
    " Ana ",
    'a,"b"\r\nc\\',
    "Ａ",
    "\U0001f600",
]
CHANNELS = [
    None,
    "",
    "Email",
    "Email",
    "Portal",
    "Portal ",
    "Live Chat",
    "Phone",
    "API",
]
STATUSES = [
    None,
    "Open",
    "Closed",
    "resolved",
    " RESOLVED ",
    "Resolved\t",
    *["Resolved"] * 5,
]
PROJECTS = [None, "10001", "10009", *["10000"] * 7]
TRANSFER_DATES = [
    *(
        None,
        "",
        "tbd",
        "2023-08-31",
        "2023-02-30",
        "2023-8-31",
        " 2023-08-31",
        "2023-08-31\n",
    ),
    *(
        "2023-09-01T",
        "2023-09-01T23:00\n?",
        "01-Sep-2023",
        "01-SEP-2023",
        "31-Sep-2023",
    ),
]
NUMERIC_VALUES = [None, 0.0, 0.25, 0.5, 1.0, 2.75, -1.5, 120.0]
QUEUES = [
    ("q1", "Billing"),
    ("q2", "Billing"),
    ("q3", None),
    ("q4", "testqueue"),
    ("q5", "Testqueue"),
    ("a1", ""),
    ("idle", "Idle"),
]
QUEUE_IDS = [None, "", "q1", "q1", "q1", "q2", "q3", "q4", "q5", "a1", "unknown"]
AGENT_IDS = [None, "", "a1", "a1", "a2", "a3", "q1"]


class _RandomSampler(random.Random):
    def time(self) -> datetime:
        return (
            self.choice(ANCHOR_TIMES)
            + self.choice(OFFSETS)
            + self.choice(MICROSECOND_OFFSETS)
        )

    def later(self, time: datetime) -> datetime:
        return time + self.choice(DELAYS) + self.choice(MICROSECOND_OFFSETS)

    def mostly(self, value, probability: float = 0.9):
        return value if self.random() < probability else None

    def with_copies(self, rows: list) -> list:
        return self.sample(rows, len(rows)) + self.choices(rows, k=len(rows) // 5)

    def sparse(self, fields: dict) -> dict:
        """Return a copy of a JSON object with random fields dropped or set to null."""
        retained_keys = (name for name in fields if self.mostly(True, 0.95))
        return {name: self.mostly(fields[name], 0.95) for name in retained_keys}


def _ticket_key(number: int) -> str:
    return "no number" if number == 0 else f"HD-{number * 20_011}"


def _random_ticket(draw: _RandomSampler, number: int, created: datetime) -> dict:
    return {
        "ticket_key": _ticket_key(number),
        "channel": draw.choice(CHANNELS),
        "created": draw.mostly(created),
        "updated": draw.mostly(draw.later(created)),
        "resolved": draw.mostly(draw.later(created), 0.6),
        "assignee": draw.choice(NAMES),
        "t1_transfer_date": draw.choice(TRANSFER_DATES),
        "status_snapshot": draw.choice(STATUSES),
        "organization": draw.choice(NAMES),
        "component": draw.choice([None, "", "Login", "Login", "Login"]),
        "project": draw.choice(PROJECTS),
    }


def _random_updates(draw: _RandomSampler) -> list[dict]:
    creation_times = {number: draw.time() for number in range(0, 480, 6)}
    updates = []
    for update_id in range(600):
        number = draw.choice(list(creation_times))
        created = draw.mostly(creation_times[number]) or draw.time()
        version = _random_ticket(draw, number, created)
        received_at = draw.later(version["updated"] or created)
        updates.append({**version, "update_id": update_id, "received_at": received_at})
    return draw.with_copies(updates)


def _random_contacts(draw: _RandomSampler) -> list[tuple]:
    contacts = []
    for contact_id in range(800):
        queued_at = draw.time()
        ids = draw.choice(QUEUE_IDS), draw.choice(AGENT_IDS)
        contacts.append(
            (contact_id, *ids, draw.mostly(queued_at), draw.later(queued_at))
        )
    return draw.with_copies(contacts)


def _format_timestamp(draw: _RandomSampler, time: datetime | None) -> str | None:
    if time is None:
        return draw.choice(
            [None, "", "soon", "2023-13-01T00:00:00Z", "2023-08-31T09:00:00"]
        )
    text = time.astimezone(
        timezone(timedelta(hours=draw.choice([-4, 0, 5.5])))
    ).isoformat()
    return draw.choice([text, text[:-3] + text[-2:], text.replace("+00:00", "Z")])


def _random_issue(draw: _RandomSampler) -> dict:
    row = _random_ticket(draw, draw.randrange(0, 600, 3), draw.time())
    fields = {
        "project": {"id": row["project"]},
        "created": _format_timestamp(draw, row["created"]),
        "updated": _format_timestamp(draw, row["updated"]),
        "resolutiondate": _format_timestamp(draw, row["resolved"]),
        "status": {"name": row["status_snapshot"]},
        "assignee": draw.mostly({"displayName": row["assignee"]})
        or draw.choice([{}, "Ana", [1]]),
        "components": [{"name": row["component"]}, {"name": "Other"}][
            : draw.randrange(3)
        ],
        "customfield_10002": [{"name": row["organization"]}],
        "customfield_10035": {"value": row["channel"]},
        "customfield_10300": row["t1_transfer_date"],
        "Created": draw.choice([1, 1.5, "1", True, [], {}]),
    }
    return draw.sparse({"key": row["ticket_key"], "fields": draw.sparse(fields)})


def _random_metric_result(draw: _RandomSampler) -> dict:
    dimensions = draw.sparse(
        {"QUEUE": draw.choice(QUEUE_IDS), "AGENT": draw.choice(AGENT_IDS)}
    )
    values = [
        {"Value": draw.choice(NUMERIC_VALUES)}
        for _ in range(draw.choice([0, 1, 1, 1, 2]))
    ]
    return draw.sparse({"Dimensions": dimensions, "Collections": values})


def _random_queue_entry(draw: _RandomSampler) -> dict:
    queue_id, name = draw.choice([*QUEUES[:-1], ("new", "New"), ("q2", "Sales")])
    queue_type = draw.mostly("STANDARD") or "AGENT"
    return draw.sparse({"Id": queue_id, "Name": name, "QueueType": queue_type})


def _random_agent_entry(draw: _RandomSampler) -> dict:
    return draw.sparse(
        {"Id": draw.choice(AGENT_IDS), "Username": draw.choice(NAMES[:4])}
    )


def _random_pages(
    draw: _RandomSampler,
    count: int,
    list_key: str,
    make_entry: Callable[[_RandomSampler], dict],
) -> list[dict]:
    pages, tokens = [], [None, None, "", "t1", "t2"]
    for page_id in draw.sample(range(count), count):
        entries = [
            draw.mostly(make_entry(draw), 0.97) for _ in range(draw.randrange(8))
        ]
        pagination = draw.sparse(
            {"total": draw.randrange(12), "NextToken": draw.choice(tokens)}
        )
        body = json.dumps(
            {list_key: entries, **pagination}, ensure_ascii=draw.random() < 0.5
        )
        malformed = [
            None,
            "",
            " ",
            "null",
            "<html>",
            body[:-1],
            f"{body}]",
            f"[{body}]",
            body * 2,
        ]
        malformed += [
            body.swapcase(),
            json.dumps({list_key: {}}),
            json.dumps({list_key: "[]"}),
        ]
        pages.append(
            make_page(
                page_id,
                draw.mostly(f" {body}\n", 0.8) or draw.choice(malformed),
                fetched=draw.choice(["2023-09-01 07:00", "2023-09-02 07:00"]),
                search_id=draw.randrange(count // 2),
                http_status=draw.mostly(200) or 500,
                hour_start=draw.choice(ANCHOR_TIMES[3:7] + ANCHOR_TIMES[-3:])
                + draw.choice(OFFSETS),
                page_token=draw.choice(tokens),
            )
        )
    return pages


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for all eleven input tables."""
    draw = _RandomSampler(seed)
    values = [*NUMERIC_VALUES, float("nan"), float("inf"), float("-inf")]
    metric_pages = _random_pages(draw, 100, "MetricResults", _random_metric_result)
    hours = [draw.time() for _ in range(100)] + [
        row["hour_start"] for row in metric_pages
    ]
    metrics = [
        (
            draw.choice(QUEUE_IDS),
            draw.choice(AGENT_IDS),
            draw.choice(values),
            draw.choice(hours),
        )
        for _ in range(400)
    ]
    return {
        "queue_pages": _random_pages(draw, 12, "QueueSummaryList", _random_queue_entry),
        "agent_pages": _random_pages(draw, 12, "UserSummaryList", _random_agent_entry),
        "metric_pages": metric_pages,
        "issue_pages": _random_pages(draw, 150, "issues", _random_issue),
        "queues": QUEUES,
        "agents": [("a1", "Ana"), ("a2", None), ("gone", "Gus")],
        "contacts": _random_contacts(draw),
        "contact_metrics": draw.with_copies(metrics),
        "tickets": [_random_ticket(draw, number, draw.time()) for number in range(400)],
        "ticket_updates": _random_updates(draw),
        "backlog_openings": [("10000", 3), ("10001", 0), ("10020", 35)],
    }
