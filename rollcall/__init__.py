"""Exact daily, weekly and monthly active users, and their underlying tables, on Apache Spark."""

from rollcall import plans, reports
from rollcall.days import DayRange
from rollcall.session import build_session
from rollcall.sources.tables import Warehouse

__all__ = ["DayRange", "Warehouse", "build_session", "plans", "reports"]
