"""Helpers for embedding array and map literals in query plans."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: list, data_type: str) -> Column:
    """Convert a Python list to a single literal of ``data_type``.

    ``F.lit`` makes one JVM call per element, which takes seconds for a model's coefficients.
    A JSON string needs only one call, and Catalyst constant-folds it before execution.
    """
    return F.from_json(F.lit(json.dumps(values)), data_type)


def map_literal(mapping: Mapping, key_type: str, value_type: str) -> Column:
    """Convert a Python mapping to a single map literal."""
    return F.map_from_arrays(
        array_literal(list(mapping), f"array<{key_type}>"),
        array_literal(list(mapping.values()), f"array<{value_type}>"),
    )
