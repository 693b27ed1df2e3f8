"""Timestamp parsing and calendar attributes. Timestamps are timezone-naive."""

DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

# Supported formats: yyyy-MM-dd or MM/dd/yyyy with an optional time of day, from the year 1753 onwards.
_TIME_PATTERN = r"(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?+)?+"
_YEAR_FIRST_PATTERN = rf"\A\d{{4}}-\d\d-\d\d{_TIME_PATTERN}\z"
_MONTH_FIRST_PATTERN = rf"\A\d\d/\d\d/\d{{4}}{_TIME_PATTERN}\z"
_MIN_YEAR = 1753


def read_time(expr: str) -> str:
    """Trim a string and parse it as a timestamp; null if the format is unsupported or the date is invalid.

    A plain cast would be too lenient: it also accepts '2024', '2024-1-5' and time zone suffixes.
    """
    trimmed = f"trim({expr})"
    year = f"substr({trimmed}, 7, 4)"
    return (
        f"try_cast(CASE WHEN {trimmed} RLIKE r'{_YEAR_FIRST_PATTERN}' AND {trimmed} >= '{_MIN_YEAR}' THEN {trimmed}"
        f" WHEN {trimmed} RLIKE r'{_MONTH_FIRST_PATTERN}' AND {year} >= '{_MIN_YEAR}'"
        f" THEN concat({year}, '-', replace(left({trimmed}, 5), '/', '-'), substr({trimmed}, 11)) END AS timestamp_ntz)"
    )


def parse_date(expr: str) -> str:
    """Parse a string as a date, using the same rules as ``read_time``."""
    return f"date({read_time(expr)})"


def month_start(date_expr: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({date_expr}, 'month')"


def month_index(date_expr: str) -> str:
    """Return a sequential index that increases by one per calendar month."""
    return f"(year({date_expr}) * 12 + month({date_expr}))"


def hour_start(timestamp_expr: str) -> str:
    """Truncate a timestamp to the hour. ``date_trunc`` would convert it through the session time zone."""
    return f"timestampadd(HOUR, hour({timestamp_expr}), cast(date({timestamp_expr}) AS timestamp_ntz))"


def date_key(date_expr: str) -> str:
    """Encode a date as a yyyymmdd integer key."""
    return f"(year({date_expr}) * 10000 + month({date_expr}) * 100 + day({date_expr}))"


def date_from_key(key: str) -> str:
    """Convert a yyyymmdd key from ``date_key`` back to a date."""
    return f"make_date({key} div 10000, {key} div 100 % 100, {key} % 100)"


def week_start(date_expr: str) -> str:
    """Return the Sunday on or before the date."""
    return f"date_sub({date_expr}, dayofweek({date_expr}) - 1)"


def week_of_year(date_expr: str) -> str:
    """Return the retail (non-ISO) week number, 1 to 54. Week 1 contains 1 January, and weeks start on Sunday."""
    year_start = f"trunc({date_expr}, 'year')"
    return f"int(datediff({date_expr}, {week_start(year_start)}) div 7 + 1)"


def day_name(date_expr: str) -> str:
    """Return the English name of the weekday."""
    return _name_at_position(f"dayofweek({date_expr})", DAY_NAMES)


def month_name(date_expr: str) -> str:
    """Return the English name of the month."""
    return _name_at_position(f"month({date_expr})", MONTH_NAMES)


def _name_at_position(position: str, names: tuple[str, ...]) -> str:
    return f"elt({position}, {', '.join(map(repr, names))})"
