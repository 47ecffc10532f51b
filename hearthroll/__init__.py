"""Enrollment reporting for housing programs, on Apache Spark."""

from hearthroll.config import ReportConfig
from hearthroll.session import build_session
from hearthroll.sources.tables import Tables

__all__ = ["ReportConfig", "Tables", "build_session"]
