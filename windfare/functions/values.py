"""Helpers for reusing a subexpression and building constant arrays."""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, function: Callable[[Column], Column]) -> Column:
    """Return ``function(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return F.transform(F.array(value), function)[0]


def constant_array(values: list, element_type: str) -> Column:
    """Convert a list to a single array constant; ``lit`` would build and analyse one expression per element."""
    return F.from_json(
        F.lit(json.dumps(values, default=date.isoformat)), f"array<{element_type}>"
    )
