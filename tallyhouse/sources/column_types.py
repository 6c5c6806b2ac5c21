"""Translate the log database's column types into a Spark schema."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql.types import (
    ByteType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
    TimestampType,
)

# Spark types by log database type name. Spark has no unsigned integers, so those are widened.
SPARK_TYPES = {
    "Int8": ByteType(),
    "Int16": ShortType(),
    "Int32": IntegerType(),
    "Int64": LongType(),
    "UInt8": ShortType(),
    "UInt16": IntegerType(),
    "UInt32": LongType(),
    "UInt64": DecimalType(20, 0),
    "Float32": FloatType(),
    "Float64": DoubleType(),
    "Date": DateType(),
    "DateTime": TimestampType(),
}


def translate_schema(columns: Mapping[str, str]) -> StructType:
    """Build a schema from column names and source types. Unmapped types default to string."""
    schema = StructType()
    for name, source_type in columns.items():
        base_type = re.sub(r"^Nullable\((.*)\)$", r"\1", source_type)
        schema.add(name, SPARK_TYPES.get(base_type, StringType()))
    return schema
