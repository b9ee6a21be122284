"""Column expressions: cleaning of codes, numbers and dates, and the domain rules.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation.
"""

from varzea.functions.codes import (
    blank_to_null,
    code_upper,
    compact_date,
    facility_id,
    month_from_index,
    month_index,
    month_key,
    month_key_from_compact,
    month_of_key,
    month_start,
    parent_code,
    period_label,
    to_number,
    trimmed,
)
from varzea.functions.rules import (
    effective_capacity,
    is_mobile_unit,
    is_waterborne,
    length_of_stay,
    occupancy_rate,
    pressure_status,
    season_of_key,
    season_of_month,
    sentinel_prefix,
    sentinel_priority,
)

__all__ = [
    "blank_to_null",
    "code_upper",
    "compact_date",
    "effective_capacity",
    "facility_id",
    "is_mobile_unit",
    "is_waterborne",
    "length_of_stay",
    "month_from_index",
    "month_index",
    "month_key",
    "month_key_from_compact",
    "month_of_key",
    "month_start",
    "occupancy_rate",
    "parent_code",
    "period_label",
    "pressure_status",
    "season_of_key",
    "season_of_month",
    "sentinel_prefix",
    "sentinel_priority",
    "to_number",
    "trimmed",
]
