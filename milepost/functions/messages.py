"""Response messages for service calls."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Success and error messages for the three operations. Callers depend on the exact wording.
MESSAGE_TEMPLATES = {
    "camera_report": "Camera %s, on %s at %s has taken %s photos.",
    "unknown_camera": "No camera exists whose id is %s",
    "exits_opened": "%s exits were opened by openAllExits",
    "unknown_highway": "There is no highway whose number is %s",
    "fines_total": "Total fines for maxFineTotal %s is %s",
    "fines_error": "error in stored Function for maxtotalfine %s",
}


def format_message(template_name: str, *columns: str) -> Column:
    """Format a ``MESSAGE_TEMPLATES`` entry with the given columns.

    Nulls render as empty strings, and mile markers keep their decimal place.
    """
    values = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in columns]
    return F.format_string(MESSAGE_TEMPLATES[template_name], *values)
