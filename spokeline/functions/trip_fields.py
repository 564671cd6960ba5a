"""Column expressions that parse and derive values from raw trip fields."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    inline,
    length,
    lit,
    replace,
    struct,
    substring,
    when,
)

_DAY_LENGTH = 10

# Length of the yyyy-MM-dd prefix that identifies each period.
_PERIOD_LENGTHS = {"day": 10, "month": 7, "year": 4}


def day_of(start_time: Column | str) -> Column:
    """Return the first ten characters, or null if shorter. The day is not parsed as a date."""
    return when(
        length(start_time) >= _DAY_LENGTH, substring(start_time, 1, _DAY_LENGTH)
    )


def parse_duration(trip_duration: Column | str) -> Column:
    """Parse a duration in seconds as a double, ignoring commas; return null if not numeric."""
    seconds = replace(trip_duration, lit(",")).try_cast("double")
    # Adding zero normalises -0.0 to 0.0.
    return seconds + 0.0


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values. Spark orders NaN above infinity."""
    return value.isNotNull() & (F.abs(value) < math.inf)


def four_digit_year(birthyear: Column) -> Column:
    """Return the string if it is exactly four ASCII digits, else null. There is no range check."""
    return when(birthyear.rlike(r"\A[0-9]{4}\z"), birthyear)


def explode_periods(day: Column | str, *levels: str) -> Column:
    """Explode a day into one (level, period) row per given level, plus an "all" row."""
    periods = {level: substring(day, 1, _PERIOD_LENGTHS[level]) for level in levels}
    periods["all"] = lit("all")
    period_structs = [
        struct(lit(level).alias("level"), period.alias("period"))
        for level, period in periods.items()
    ]
    return inline(array(*period_structs))
