"""A bank accounting data warehouse on Spark: ingestion, daily marts, Form 101 and audit checks."""

from tallyhouse.days import DayRange
from tallyhouse.session import build_session
from tallyhouse.sources.ledger import Ledger
from tallyhouse.sources.warehouse import Warehouse

__all__ = ["DayRange", "Ledger", "Warehouse", "build_session"]
