"""Comparable forms of result rows, and the folder of test tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime
from decimal import Decimal

DATA_DIR = os.environ["TEST_DATA_DIR"]


def normalize(value):
    """Comparable form of a result value: decimals and floats rounded, NaN as None."""
    if isinstance(value, Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, (date, datetime, str, int, bool)) or value is None:
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    return value


def as_sorted_rows(rows):
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))
