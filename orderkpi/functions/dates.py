"""Date parsing and calendar keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderkpi.functions.text import missing_to_null



def parse_iso_date(c: Column | str, what: str = "date") -> Column:
    """Parse ISO ``yyyy-MM-dd`` text. Null stays null; malformed text fails the job.

    The failure does not depend on the session's ANSI setting: an unparseable
    non-null value raises an error explicitly. A cast also takes days of one
    digit and text after a ``T``, so the places of dashes and digits are checked;
    that costs less than matching a pattern on every row.
    """
    text = missing_to_null(F.col(c) if isinstance(c, str) else c)
    sign = lambda place: F.substring(text, place, 1)
    iso = (F.length(text) == 10) & (sign(5) == "-") & (sign(8) == "-") & sign(10).between("0", "9")
    malformed = F.raise_error(F.concat(F.lit(f"malformed {what}: "), text)).cast("date")
    return F.coalesce(F.when(iso, text.try_cast("date")), F.when(text.isNotNull(), malformed))


def year_month(d: Column | str) -> Column:
    """Month key 'YYYY-MM' of a date; null without a date."""
    return F.date_format(F.col(d) if isinstance(d, str) else d, "yyyy-MM")
