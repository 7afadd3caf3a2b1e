"""Dates and parameters for the named queries. Jobs receive all of these as arguments."""

from datetime import date, timedelta

from tallydesk.config import DayRange, start_of_day_utc

# The daily run date, the ledger's date range and its opening balance on the first day.
RUN_DATE = date(2023, 9, 1)
LEDGER_DAYS = DayRange(date(2023, 8, 18), date(2023, 9, 4))
OPENING_BACKLOG = 3286

# The 14 weeks of stored history and the as-of timestamp for queries over it.
HISTORY = DayRange.through(date(2023, 8, 7), date(2023, 11, 12))
AS_OF = start_of_day_utc(HISTORY.end)
PROJECT_LEDGER_DAYS = DayRange(LEDGER_DAYS.start, date(2023, 12, 1)).as_of(HISTORY.last)

# The date ranges for which hourly phone metrics were requested.
METRIC_FETCH_DAYS = (
    DayRange.through(date(2023, 8, 16), date(2023, 9, 5)),
    DayRange.through(date(2023, 11, 4), date(2023, 11, 6)),
)

# The export day on which two contact batches overlap, and when open tickets were first published.
REDELIVERED_DAY = DayRange.through(date(2023, 10, 1), date(2023, 10, 1))
OPEN_TICKETS_PUBLISHED_AT = start_of_day_utc(date(2023, 11, 1))

# Time-based train/test splits: models train on data before these dates and score later data.
MODEL_CUTOFF_DAY = date(2023, 10, 23)
MODEL_CUTOFF = start_of_day_utc(MODEL_CUTOFF_DAY)
BACKLOG_FORECAST_DAYS = 21
FORECAST_DAYS = DayRange(date(2023, 11, 6), HISTORY.end)

SITE_ZONES = ("America/New_York", "Asia/Kolkata")
SERVICE_TARGET = timedelta(hours=24)
DEPARTED_CUSTOMERS = ("Vrelloskan Group", "Aazel Resellers")
