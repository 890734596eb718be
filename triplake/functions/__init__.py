"""Column-expression helpers: exact rounding, time parsing, text tidying, keys.

All helpers return built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from triplake.functions.numeric import (
    avg_round2,
    delay_minutes_from_seconds,
    pct_round2,
    round_ratio2,
)
from triplake.functions.text import tidy_name, unicode_trim
from triplake.functions.timeparse import (
    instant_to_text,
    parse_iso_instant,
    seconds_between,
    utc_date,
)
