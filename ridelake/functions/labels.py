"""Category labels used by the marts and dashboard reports.

The label texts are part of the published data (French, as the marts were first built),
so they are kept verbatim.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Daily rain classes by total precipitation in mm: heavy above 5, light above 0, else dry.
HEAVY_RAIN = "Pluie forte"
LIGHT_RAIN = "Pluie légère"
DRY = "Sec"
HEAVY_RAIN_MM = 5.0

# Daily temperature classes by mean temperature in °C: frost below 0, cold below 5,
# cool below 15, else mild.
FROST = "Gel"
COLD = "Froid"
COOL = "Frais"
MILD = "Doux"

# Short month labels for January to April, as shown on the comparison charts.
MONTH_LABELS = ("Jan", "Fev", "Mar", "Avr")


def weather_condition(precip_mm: Column, unknown_label: str | None = None) -> Column:
    """Rain class of a day. A null precipitation is ``Sec`` unless ``unknown_label`` is given."""
    label = (
        F.when(precip_mm > HEAVY_RAIN_MM, F.lit(HEAVY_RAIN))
        .when(precip_mm > 0, F.lit(LIGHT_RAIN))
    )
    if unknown_label is not None:
        label = label.when(precip_mm.isNull(), F.lit(unknown_label))
    return label.otherwise(F.lit(DRY))


def temp_category(temp_c: Column, unknown_label: str | None = None) -> Column:
    """Temperature class of a day. A null temperature is ``Doux`` unless ``unknown_label``."""
    label = (
        F.when(temp_c < 0, F.lit(FROST))
        .when(temp_c < 5, F.lit(COLD))
        .when(temp_c < 15, F.lit(COOL))
    )
    if unknown_label is not None:
        label = label.when(temp_c.isNull(), F.lit(unknown_label))
    return label.otherwise(F.lit(MILD))


def month_label(month_num: Column, labels: Sequence[str] = MONTH_LABELS[:3]) -> Column:
    """Label of month ``1..len(labels)``; null for any other month."""
    return F.try_element_at(F.array(*[F.lit(x) for x in labels]), month_num)
