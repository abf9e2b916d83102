"""Colour scales for charts."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_string,
    greatest,
    least,
    lit,
    try_divide,
    when,
)


@dataclass(frozen=True)
class DivergingScale:
    """A diverging colour scale with two fixed stops and a third at the chart's maximum value.

    The defaults show losing teams in blue, .500 teams in black and the best team in red.
    """

    low: float = 0.499
    middle: float = 0.5
    low_colour: str = "#118DFF"
    middle_colour: str = "#000000"
    top_colour: str = "#D64550"

    def colour(self, value: Column, max_value: Column) -> Column:
        """Return the #RRGGBB colour for `value` on a scale ending at `max_value`. Null is treated as 0."""
        value = coalesce(value, lit(0.0))
        lower_colour = _interpolate_colour(
            self.low_colour,
            self.middle_colour,
            (value - self.low) / (self.middle - self.low),
        )
        upper_fraction = try_divide(value - self.middle, max_value - self.middle)
        upper_colour = _interpolate_colour(
            self.middle_colour, self.top_colour, upper_fraction
        )
        return when(value <= self.middle, lower_colour).otherwise(upper_colour)


def _interpolate_colour(start_colour: str, end_colour: str, fraction: Column) -> Column:
    fraction = greatest(lit(0.0), least(lit(1.0), fraction))
    channel_pairs = zip(bytes.fromhex(start_colour[1:]), bytes.fromhex(end_colour[1:]))
    # Round to six decimals first so floating-point error cannot change how an exact .5 is rounded.
    channels = [
        F.round(F.round(start + (end - start) * fraction, 6)).cast("int")
        for start, end in channel_pairs
    ]
    return format_string("#%02X%02X%02X", *channels)
