"""Declared-schema scans of the tick, label and request tables, plus ingest jobs."""

from volsmith.sources.tables import (
    BOOK_SCHEMA,
    LABEL_SCHEMA,
    REQUEST_SCHEMA,
    TRADE_SCHEMA,
    distinct_ticks,
    read_book,
    read_labels,
    read_requests,
    read_trade,
)

__all__ = [
    "BOOK_SCHEMA",
    "TRADE_SCHEMA",
    "LABEL_SCHEMA",
    "REQUEST_SCHEMA",
    "read_book",
    "read_trade",
    "read_labels",
    "read_requests",
    "distinct_ticks",
]
