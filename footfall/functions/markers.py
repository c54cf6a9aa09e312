"""Message markers that classify an event as an alert or a warning."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.text import contains_any

# Markers that services write to error_msg. The warning markers' double N and spaces are intentional.
ALERT_MARKERS = ("[PANIC]", "[panic]", "[ERROR]", "[error]")
WARNING_MARKERS = (" WARNNING ", " warnning ")
# The warehouse report counts a message as an error only if it matches this exactly.
EXACT_ERROR_MARKER = "[error]"


def is_alert(markers: Sequence[str] = ALERT_MARKERS) -> Column:
    """Check whether the row's ``error_msg`` reports an error or a panic. Never null."""
    return _message_contains_any(markers)


def is_warning(markers: Sequence[str] = WARNING_MARKERS) -> Column:
    """Check whether the row's ``error_msg`` reports a warning. Never null."""
    return _message_contains_any(markers)


def _message_contains_any(markers: Sequence[str]) -> Column:
    message = F.col("error_msg")
    return message.isNotNull() & contains_any(message, markers)
