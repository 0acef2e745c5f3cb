"""Turbine telemetry signals and their field names at each pipeline stage."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Measure:
    """A numeric telemetry signal.

    Attributes:
        name: Column name after parsing to a numeric type.
        wire: CSV header and JSON field name.
        stored: Column name in a readings table.
        average: Column name of the mean in an hourly table.
    """

    name: str
    wire: str
    stored: str
    average: str


# Telemetry field names and their corresponding table columns.
TIME_FIELD = "Date/Time"
POWER = Measure(
    "power", "LV ActivePower (kW)", "activepower_kw", "active_power_average"
)
SPEED = Measure("speed", "Wind Speed (m/s)", "windspeed_m_s", "wind_speed_average")
CURVE = Measure(
    "curve",
    "Theoretical_Power_Curve (KWh)",
    "powercurve_kwh",
    "theo_power_curve_average",
)
DIRECTION = Measure(
    "direction", "Wind Direction (°)", "winddirection_deg", "wind_direction_average"
)

MEASURES = (POWER, SPEED, CURVE, DIRECTION)
MEASURE_NAMES = tuple(measure.name for measure in MEASURES)
STORED_MEASURES = tuple(measure.stored for measure in MEASURES)
AVERAGES = tuple(measure.average for measure in MEASURES)
WIRE_FIELDS = (TIME_FIELD, *(measure.wire for measure in MEASURES))

# Minimum theoretical power for the wind to count as usable.
USABLE_CURVE_KW = 200
# Power < MIN_POWER_KW and speed >= MAX_SPEED are error codes. An idle turbine draws only a few kW.
MIN_POWER_KW = -100
MAX_SPEED = 50
