"""Binning for power, wind speed and wind direction."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gustline.functions.numbers import round_down

# Generation band labels, and the lower bounds in kW of the upper three bands.
BAND_LABELS = ("Low", "Medium", "High", "Exceptional")
BAND_EDGES = (200, 600, 1000)

SPEED_BIN_WIDTH = 0.5
SECTORS = 12


def band(
    power: Column,
    edges: Sequence[float] = BAND_EDGES,
    labels: Sequence[str] = BAND_LABELS,
    null_label: str | None = None,
) -> Column:
    """Return the band label for ``power``. Lower bounds are inclusive.

    Null power matches no condition and falls through to the top label, unless ``null_label`` is set.
    """
    if not edges or list(edges) != sorted(edges) or len(labels) != len(edges) + 1:
        raise ValueError("Bands need rising edges and one label more than edges")
    band_expr = F.when(power < edges[0], labels[0])
    for edge, label in zip(edges[1:], labels[1:]):
        band_expr = band_expr.when(power < edge, label)
    if null_label is not None:
        band_expr = band_expr.when(power.isNull(), null_label)
    return band_expr.otherwise(labels[-1])


def speed_bin(speed: Column) -> Column:
    """Return the lower edge of the wind speed's 0.5 m/s bin, the standard bin width for power curves."""
    return round_down(speed, SPEED_BIN_WIDTH)


def is_valid_bearing(direction: Column) -> Column:
    """Check whether ``direction`` is a compass bearing rather than an error code."""
    return direction.between(0, 360)


def sector(direction: Column, sectors: int = SECTORS) -> Column:
    """Return the compass sector of ``direction``, numbered clockwise with sector 0 centred on north."""
    width = 360 / sectors
    return F.pmod(F.floor((direction + width / 2) / width), F.lit(sectors)).cast("int")
