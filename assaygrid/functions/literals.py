"""Literals for complex types."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def constant(value: Sequence | Mapping | None, ddl_type: str) -> Column:
    """Build an array or map literal from JSON, avoiding one expression per element."""
    return from_json(lit(json.dumps(value)), ddl_type)
