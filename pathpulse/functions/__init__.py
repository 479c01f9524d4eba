"""Column expressions shared by the operators; all run inside the JVM."""

from pathpulse.functions.values import (
    NUMBER_TEXT,
    is_number_text,
    to_int_lenient,
    to_int_strict,
    day_to_date,
    day_to_date_strict,
)
from pathpulse.functions.labels import event_label, event_or_false
from pathpulse.functions.dates import (
    week_start,
    lookback_date,
    iso_date_text,
    created_at_utc,
    utc_date,
)
