"""Display formatting for values in reports and responses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from runlore.functions.columns import ColumnOrName, as_column

MISSING = "N/A"
MINUTE_FORMAT = "yyyy-MM-dd HH:mm"
PREVIEW_LENGTH = 200

# Icons shown before each run status, with a fallback for unknown statuses.
STATUS_ICONS = {"SUCCESS": "✅", "FAILED": "❌", "TIMEDOUT": "⏱️", "CANCELLED": "🚫"}
DEFAULT_ICON = "❓"


def format_or_missing(col: ColumnOrName) -> Column:
    """Cast a column to string, replacing null with N/A."""
    return F.coalesce(as_column(col).cast("string"), F.lit(MISSING))


def or_default(text: ColumnOrName, default: str = MISSING) -> Column:
    """Replace null and empty strings with ``default``."""
    return F.coalesce(F.nullif(text, F.lit("")), F.lit(default))


def format_duration(seconds: ColumnOrName) -> Column:
    """Format as ``7s``, ``2m 3s`` or ``25h 0m 5s``. Only hours, being floored, can be negative."""
    total_secs = as_column(seconds).cast("long")
    remainder_secs = F.pmod(total_secs, F.lit(3600))
    hours = F.call_function("div", total_secs - remainder_secs, F.lit(3600))
    template = (
        F.when(total_secs != remainder_secs, "%1$dh %2$dm %3$ds")
        .when(total_secs >= 60, "%2$dm %3$ds")
        .when(total_secs >= 0, "%3$ds")
        .otherwise(MISSING)
    )
    return F.printf(template, hours, F.floor(remainder_secs / 60), remainder_secs % 60)


def format_minute(time: ColumnOrName) -> Column:
    """Format a timestamp as ``2025-01-31 08:05``, preserving nulls."""
    return F.date_format(time, MINUTE_FORMAT)


def format_timestamp(time: ColumnOrName) -> Column:
    """Format a timestamp as ``2025-01-31 08:05 UTC``, replacing null with N/A."""
    return F.coalesce(F.date_format(time, f"{MINUTE_FORMAT} 'UTC'"), F.lit(MISSING))


def status_label(status: ColumnOrName) -> Column:
    """Prefix a status with its icon, e.g. ``✅ SUCCESS``."""
    pairs = ", ".join(f"'{name}', '{icon}'" for name, icon in STATUS_ICONS.items())
    icon = F.coalesce(
        F.try_element_at(F.expr(f"map({pairs})"), status), F.lit(DEFAULT_ICON)
    )
    return F.concat_ws(" ", icon, format_or_missing(status))


def preview(text: ColumnOrName, length: int = PREVIEW_LENGTH) -> Column:
    """Truncate text to a single-line preview for search results."""
    return F.translate(F.substring(text, 1, length), "\n", " ")
