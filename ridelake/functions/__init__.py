"""Column expressions shared by the operators."""

from ridelake.functions.ids import message_id, sha256_text
from ridelake.functions.labels import (
    MONTH_LABELS,
    month_label,
    temp_category,
    weather_condition,
)
from ridelake.functions.numbers import finite, read_decimal
from ridelake.functions.rounding import (
    max_half_up,
    mean_half_up,
    min_half_up,
    round_half_up,
    sum_half_up,
)
from ridelake.functions.time import epoch_to_utc_date, utc_date

__all__ = [
    "MONTH_LABELS",
    "epoch_to_utc_date",
    "finite",
    "max_half_up",
    "mean_half_up",
    "message_id",
    "min_half_up",
    "month_label",
    "read_decimal",
    "round_half_up",
    "sha256_text",
    "sum_half_up",
    "temp_category",
    "utc_date",
    "weather_condition",
]
