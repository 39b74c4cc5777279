"""Job results, run metrics and data quality errors."""

import json
import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

_LOG = logging.getLogger("assaygrid")


class DataQualityError(ValueError):
    """Raised in strict mode for invalid input that a job would otherwise quarantine."""


@dataclass(frozen=True)
class JobResult:
    """A job's main output DataFrame and its run metrics."""

    rows: DataFrame
    report: dict[str, Any]


def log_report(label: str, metrics: dict[str, Any]) -> dict[str, Any]:
    """Log run metrics as a single line of JSON and return them."""
    _LOG.info("%s: %s", label, json.dumps(metrics, ensure_ascii=False))
    return metrics


def raise_if_any_invalid(invalid_df: DataFrame, message_template: str) -> None:
    """Raise :class:`DataQualityError` if ``invalid_df`` is not empty.

    ``message_template`` is formatted with the column values of the first row.
    """
    first_row = invalid_df.first()
    if first_row is not None:
        raise DataQualityError(message_template.format(**first_row.asDict()))
