"""Reports written alongside a job's output: rejected records, missing data and model error metrics."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from touchline.sinks.table import Table

log = logging.getLogger(__name__)


def write_table(rows: DataFrame, output: str, name: str) -> DataFrame:
    """Overwrite the table at ``output/name`` with ``rows`` and read it back."""
    return Table(rows.sparkSession, f"{output}/{name}").replace(rows)


def report_findings(rows: DataFrame, output: str, name: str) -> DataFrame:
    """Write rows that need review and log a warning if there are any."""
    observation = Observation()
    findings = write_table(
        rows.observe(observation, F.count("*").alias("rows")), output, name
    )
    if count := observation.get["rows"]:
        log.warning(
            "%s: %d, listed in %s/%s", name.replace("_", " "), count, output, name
        )
    return findings


def report_metrics(
    metrics: DataFrame, output: str, name: str
) -> dict[str, float | None]:
    """Write and log one row of metrics, such as model and baseline error."""
    values = write_table(metrics, output, name).first().asDict()
    log.info("%s: %s", name.replace("_", " "), values)
    return values
