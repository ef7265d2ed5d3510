"""Serialize a fitted model's scalars and arrays to a Parquet table with one row per field."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from io import BytesIO

import numpy as np
from pyspark.sql import SparkSession

from halfstar.sources.tables import read_committed_table, small_table, write_table

_SCHEMA = "part string, field string, npy binary"


def save_fields(spark: SparkSession, path: str, **parts: Mapping) -> None:
    """Write the numeric fields of each named model part to a new table, serialized as ``.npy``."""
    rows = []
    for part, fields in parts.items():
        for field, value in fields.items():
            np.save(buffer := BytesIO(), value, allow_pickle=False)
            rows.append((part, field, buffer.getvalue()))
    write_table(small_table(spark, rows, _SCHEMA).coalesce(1), path)


def load_fields(spark: SparkSession, path: str) -> dict[str, dict]:
    """Load the model parts from a table committed by :func:`save_fields`."""
    parts = defaultdict(dict)
    for part, field, data in read_committed_table(spark, path, _SCHEMA).collect():
        value = np.load(BytesIO(data))
        parts[part][field] = value if value.ndim else value.item()
    return parts
