"""Clickstream, pricing and course-review analytics for a web shop, built on PySpark."""

from clickloom.session import build_session
from clickloom.settings import Experiment, Grid, Period, ReportSettings
from clickloom.sources.warehouse import Warehouse

__all__ = [
    "Experiment",
    "Grid",
    "Period",
    "ReportSettings",
    "Warehouse",
    "build_session",
]
