"""Build small DataFrames, such as one audit row, from literals without starting a Python worker."""

import json
from collections.abc import Mapping
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reachmark.functions.times import as_utc


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.sql(f"SELECT {', '.join(columns)} LIMIT 0")


def create_literal_df(
    spark: SparkSession, schema: StructType, *rows: Mapping[str, Any]
) -> DataFrame:
    """Create a DataFrame from the given rows, filling missing columns with null."""
    parse_expr = (
        f"from_json(:rows, 'array<{schema.simpleString()}>', map('mode', 'FAILFAST'))"
    )
    return spark.sql(
        f"SELECT inline({parse_expr})",
        {"rows": json.dumps(rows, default=_to_iso_string)},
    )


def _to_iso_string(value: date) -> str:
    return (as_utc(value) if isinstance(value, datetime) else value).isoformat()
