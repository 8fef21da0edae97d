"""Player-tracking analytics for American football, written as Spark jobs."""

from hashmark.session import build_session
from hashmark.sources.tables import RawTables

__all__ = ["RawTables", "build_session"]
