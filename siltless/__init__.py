"""Spark jobs that turn dirty payment exports and station feeds into clean, queryable tables."""

from siltless.runtime.session import build_session
from siltless.tables.lake import Lake

__all__ = ["Lake", "build_session"]
