"""Daily standings on Spark: ingestion, validation, history, reports and models."""

from pennant.session import build_session
from pennant.sources.warehouse import Warehouse
from pennant.spec import SnapshotSpec

__all__ = ["SnapshotSpec", "Warehouse", "build_session"]
