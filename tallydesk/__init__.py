"""Help-desk and phone-centre analytics on PySpark."""

from tallydesk.config import DayRange, ReportRules

__all__ = ["DayRange", "ReportRules"]
