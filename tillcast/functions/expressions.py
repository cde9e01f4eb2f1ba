"""General helpers for building expressions."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, from_json, lit


def typed_literal(value: Any, data_type: str) -> Column:
    """Convert a small, possibly nested list or dict to a single literal of the given Spark type."""
    json_text = json.dumps(value, default=lambda dt: dt.isoformat())
    return from_json(lit(json_text), data_type, {"mode": "FAILFAST"})


def with_pushdown_barrier(column: Column | str) -> Column:
    """Wrap ``column`` in a single-row generator to block predicate pushdown.

    Spark pushes a filter below a projection by inlining the projection's expressions, which
    repeats expensive parsing. A filter on a generated column is never pushed below its generator.
    """
    return explode(array(column))
