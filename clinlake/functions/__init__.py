"""Column expressions shared by the clinical models (all JVM-side, no UDFs)."""

from clinlake.functions.labels import age_group, gender_display, is_active
from clinlake.functions.numeric import half_up_mean, half_up_pct, half_up_ratio
from clinlake.functions.text import blank_to_null, reference_id
from clinlake.functions.timefmt import (
    age_years,
    minutes_between,
    parse_birth_date,
    parse_wall_clock,
    utc_date,
)

__all__ = [
    "age_group", "gender_display", "is_active", "half_up_mean", "half_up_pct",
    "half_up_ratio", "blank_to_null", "reference_id", "age_years", "minutes_between",
    "parse_birth_date", "parse_wall_clock", "utc_date",
]
