"""Labels and flags derived from hit records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The prefix that marks a click event; removed once, case-sensitively.
CLICK_PREFIX = "click-"


def event_label(path: Column) -> Column:
    """The click-report label: ``path`` without one leading ``click-``."""
    return F.when(path.startswith(CLICK_PREFIX),
                  F.substr(path, F.lit(len(CLICK_PREFIX) + 1))).otherwise(path)


def event_or_false(event: Column) -> Column:
    """The flag used to match stored and staged facts: NULL counts as FALSE."""
    return F.coalesce(event, F.lit(False))
