"""Human-readable summary reports, stored as JSON alongside the tables they describe."""

import json
import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.runtime import run_concurrently
from lapsewatch.sources.filesystem import FileSystem

Report = dict[str, list[dict]]

# The leading underscore makes Spark skip this file when reading the table in the same folder.
REPORT_FILE = "_report.json"

logger = logging.getLogger(__name__)


def write_report(
    spark: SparkSession, folder: str, sections: Mapping[str, Callable[[], DataFrame]]
) -> Report:
    """Compute the sections concurrently, then write, log and return the report.

    Each section is collected to the driver, so it must have a small, fixed number of rows.
    """
    section_rows = run_concurrently(
        spark,
        [partial(_collect_section_rows, section) for section in sections.values()],
    )
    report = dict(zip(sections, section_rows))
    FileSystem(spark, folder).create(
        f"{folder}/{REPORT_FILE}", json.dumps(report, indent=1)
    )
    logger.info("Report in %s\n%s", folder, format_report(report))
    return report


def format_report(report: Report) -> str:
    """Format the report as text, with each section title followed by one indented line per row."""
    lines = []
    for title, rows in report.items():
        lines.append(title)
        lines += [
            "".join(f"  {name}={value}" for name, value in row.items()) for row in rows
        ]
    return "\n".join(lines)


def _collect_section_rows(section: Callable[[], DataFrame]) -> list[dict]:
    return [row.asDict() for row in section().collect()]
