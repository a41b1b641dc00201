"""Spark pipelines that convert broadcast traffic exports into billing run sheets and revenue reports."""

from spotledger.operators.run_sheet import SheetOptions
from spotledger.session import build_session
from spotledger.sinks.output import Output
from spotledger.sources.tables import Limits, Tables

__all__ = ["Limits", "Output", "SheetOptions", "Tables", "build_session"]
