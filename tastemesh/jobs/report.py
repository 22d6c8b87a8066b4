"""The result type returned by jobs."""

import logging
import sys
from typing import NamedTuple

from pyspark.sql import DataFrame

log = logging.getLogger("tastemesh")


class Report(NamedTuple):
    rows: DataFrame
    figures: dict[str, int | float | None]

    def announced(self) -> DataFrame:
        """Print the metrics to stderr and return the rows, for callers that only return a DataFrame."""
        for name, value in self.figures.items():
            print(f"{name}: {value}", file=sys.stderr)
        return self.rows


def build_report(rows: DataFrame, **metrics: int | float | None) -> Report:
    """Log a job's summary metrics and bundle them with its result rows."""
    for name, value in metrics.items():
        log.info("%s: %s", name, value)
    return Report(rows, metrics)
