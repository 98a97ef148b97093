"""Data sources: JDBC databases and file-based database extracts."""

from tableferry.sources.base import Source, SourceTable
from tableferry.sources.files import FileSource, FrameTable

__all__ = ["FileSource", "FrameTable", "Source", "SourceTable"]
