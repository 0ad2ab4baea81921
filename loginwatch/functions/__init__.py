"""Column expressions: calendar and clock arithmetic, instance names, client patterns and alert text."""

from loginwatch.functions.calendar import (
    epoch_micros,
    from_epoch_micros,
    hms,
    jalali_date,
    jalali_date_py,
    ntz,
    punch_seconds,
    time_of_day,
    truncate_to_second,
)
from loginwatch.functions.names import build_endpoints, qualified_instance_label, qualify_instance_name
from loginwatch.functions.patterns import (
    admits,
    client_pattern_pairs,
    pattern_regex,
    with_pattern_match,
    with_pattern_regex,
)
from loginwatch.functions.text import alert_description

__all__ = [
    "admits",
    "alert_description",
    "build_endpoints",
    "client_pattern_pairs",
    "epoch_micros",
    "from_epoch_micros",
    "hms",
    "jalali_date",
    "jalali_date_py",
    "ntz",
    "pattern_regex",
    "punch_seconds",
    "qualified_instance_label",
    "qualify_instance_name",
    "time_of_day",
    "truncate_to_second",
    "with_pattern_match",
    "with_pattern_regex",
]
