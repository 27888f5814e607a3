"""Helpers that keep large expressions cheap to build and to evaluate."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it repeatedly."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def constant(value: Any, data_type: str) -> Column:
    """Build an array or struct as one constant-folded literal, not one expression per element."""
    return F.from_json(F.lit(json.dumps(value, ensure_ascii=False)), data_type)
