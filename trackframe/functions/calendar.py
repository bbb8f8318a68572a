"""UTC date and time arithmetic, independent of the session time zone."""

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US

# Subtracting this offset maps all timestamps in a European night to the date on which the night began.
NIGHT_SHIFT_HOURS = 12


def utc_date(ts: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({ts}) / 86400)))"


def utc_year(ts: str) -> str:
    """Return the UTC calendar year of a timestamp."""
    return f"year({utc_date(ts)})"


def night_date(ts: str) -> str:
    """Return the start date of the night (noon to noon UTC) that contains a timestamp."""
    return utc_date(shift_timestamp(ts, -NIGHT_SHIFT_HOURS * HOUR_US))


def month_start(date: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({date}, 'month')"


def life_year(date: str, cutoff: str) -> str:
    """Return the year of the most recent birthday, assuming all birthdays fall on ``cutoff`` (``MM-DD``)."""
    month, day = (int(part) for part in cutoff.split("-"))
    return (
        f"(year({date}) - int(month({date}) * 100 + day({date}) < {month * 100 + day}))"
    )


def shift_timestamp(ts: str, micros: int) -> str:
    """Shift a timestamp by elapsed microseconds. Adding an interval would apply the session's DST rules."""
    return f"timestamp_micros(unix_micros({ts}) + {micros})"


def floor_micros(micros: str, step: int) -> str:
    """Round epoch microseconds down to a multiple of ``step``, including for times before 1970."""
    return f"({micros} - pmod({micros}, {step}))"


def micros_between(start: str, end: str) -> str:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def hours_between(start: str, end: str) -> str:
    """Return the elapsed time from ``start`` to ``end`` in fractional hours."""
    return f"({micros_between(start, end)} / {HOUR_US})"
