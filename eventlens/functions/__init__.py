"""Column expressions and distribution helpers."""

from eventlens.functions.features import (
    EVENT_END,
    EVENT_START,
    KNOWN_INDICATORS,
    event_flag,
    in_window,
    log_count,
    month_index,
    month_start,
    normalise_indicator,
    strip_ws,
)

__all__ = [
    "EVENT_END", "EVENT_START", "KNOWN_INDICATORS", "event_flag", "in_window",
    "log_count", "month_index", "month_start",
    "normalise_indicator", "strip_ws",
]
