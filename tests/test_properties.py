"""Property-based tests that check invariants on rows generated by Hypothesis."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta
from zoneinfo import ZoneInfo

from hypothesis import given, settings
from hypothesis import strategies as st

from tallydesk.config import ONE_HOUR, WRITTEN_CHANNELS, TIMEZONE, DayRange
from tallydesk.operators.backlog import backlog_ledger
from tallydesk.operators.scorecards import close_rates
from tallydesk.operators.spans import bucket_spans, merge_spans
from tallydesk.operators.staffing import busiest_windows
from tallydesk.operators.tickets import daily_cohorts, unresolved_details
from tallydesk.operators.volume import pivot_day_parts, pivot_hours, tickets_by_hour
from tests.compare import assert_same_rows, collect_rows
from tests.rows import parse_local_time, make_dataframe, make_ticket

few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)

# Three days spanning the autumn DST transition.
DAYS = DayRange(date(2023, 11, 4), date(2023, 11, 7))


def instants(start: str, step: timedelta, max_steps: int):
    return st.integers(0, max_steps).map(lambda n: parse_local_time(start) + n * step)


ticket_times = instants("2023-11-03 22:00", timedelta(minutes=30), 160)
ticket_lists = st.lists(
    st.fixed_dictionaries(
        {
            "created": ticket_times | st.none(),
            "resolved": ticket_times | st.none(),
            "status_snapshot": st.sampled_from(["Resolved", "Closed", None]),
            "channel": st.sampled_from([*WRITTEN_CHANNELS, "Phone", None]),
            "assignee": st.sampled_from(["Ana", "Ben"]),
        }
    ),
    min_size=30,
).map(lambda rows: [make_ticket(f"T{i}") | row for i, row in enumerate(rows)])
call_times = st.lists(
    instants("2023-11-04 22:30", timedelta(seconds=40), 400), min_size=60
)


def count_within(rows, column):
    start, end = DAYS.bounds()
    return sum(row[column] is not None and start <= row[column] < end for row in rows)


@few_examples
@given(rows=ticket_lists)
def test_ledger_daily_balances_reconcile(spark, rows):
    balance = 5
    for _, opening_balance, created, resolved, closing_balance in collect_rows(
        backlog_ledger(make_dataframe(spark, "tickets", rows), DAYS, opening=balance)
    ):
        assert (
            opening_balance == balance
            and closing_balance == opening_balance + created - resolved
        )
        balance = closing_balance
    assert balance == 5 + count_within(rows, "created") - count_within(rows, "resolved")


@few_examples
@given(rows=ticket_lists)
def test_closed_and_unresolved_sum_to_total_regardless_of_partitioning(spark, rows):
    cohort_df = daily_cohorts(make_dataframe(spark, "tickets", rows), days=DAYS)
    scores = close_rates(cohort_df).collect()
    closed_count = sum(score.tickets_closed for score in scores)
    assert closed_count + unresolved_details(cohort_df).count() == count_within(
        rows, "created"
    )
    assert set(close_rates(cohort_df.repartition(7)).collect()) == set(scores)


@few_examples
@given(rows=ticket_lists)
def test_day_part_rollup_preserves_channel_totals(spark, rows):
    hourly_df = tickets_by_hour(daily_cohorts(make_dataframe(spark, "tickets", rows)))
    hourly_totals, day_part_totals = (
        {channel: sum(volumes) for channel, *volumes in collect_rows(pivot(hourly_df))}
        for pivot in (pivot_hours, pivot_day_parts)
    )
    assert hourly_totals == day_part_totals


@few_examples
@given(times=call_times)
def test_pruned_busiest_window_search_matches_brute_force(spark, times):
    loads_by_day = defaultdict(list)
    for time in sorted(times):
        load = sum(time - ONE_HOUR < other <= time for other in times)
        loads_by_day[time.astimezone(ZoneInfo(TIMEZONE)).date()].append((load, time))
    expected = [
        ("q", day, len(loads), *max(loads, key=lambda pair: pair[0]))
        for day, loads in loads_by_day.items()
    ]
    calls = [
        (contact_id, "q", None, time, time) for contact_id, time in enumerate(times)
    ]
    assert_same_rows(
        busiest_windows(make_dataframe(spark, "contacts", calls + calls[:9])), expected
    )


@few_examples
@given(times=call_times)
def test_bucketed_sessionization_matches_event_level_sessionization(spark, times):
    gap, sessions = timedelta(minutes=4), []
    for time in sorted(times):
        extends_session = sessions and time - sessions[-1][-1] <= gap
        sessions.append(("a", sessions.pop()[1] if extends_session else time, time))
    events_df = make_dataframe(
        spark, "agent string, at timestamp", [("a", time) for time in times]
    )
    spans_df = bucket_spans(events_df, ["agent"], "at", gap)
    assert_same_rows(merge_spans(spans_df, ["agent"], gap), sessions)
