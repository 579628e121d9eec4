"""Comparison helpers shared by the tests."""

import datetime
import math


def normalise(value, digits=9):
    """Make a value comparable across engines: floats rounded to
    ``digits`` significant digits, lists and structs recursively."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if value == 0:
            return 0.0
        return float(f"{value:.{digits}g}")
    if isinstance(value, dict):
        return tuple(normalise(v, digits) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalise(v, digits) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, digits) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def as_bag(rows, digits=9):
    return sorted((tuple(normalise(v, digits) for v in r) for r in rows), key=repr)
