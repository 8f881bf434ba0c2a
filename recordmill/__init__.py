"""Spark jobs that clean raw public records into documented tables and run analytical queries on them."""

from recordmill.session import build_session
from recordmill.sources.tables import Table
from recordmill.sources.warehouse import Warehouse

__all__ = ["Table", "Warehouse", "build_session"]
