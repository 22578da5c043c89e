"""Date expressions, all independent of the session time zone."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_format,
    date_from_unix_date,
    date_sub,
    expr,
    lit,
    pmod,
    trunc,
    unix_micros,
    weekday,
)

MICROS_PER_DAY = 86_400_000_000


def scrape_date_in(days: Iterable[date]) -> Column:
    """Return whether `scrape_date` is in `days`. The predicate supports partition and row group pruning."""
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return expr(f"scrape_date IN ({date_literals})") if date_literals else lit(False)


def lookup_by_scrape_date(values_by_date: Mapping[date, int]) -> Column:
    """Look up the value for a row's `scrape_date`, returning null if there is none."""
    map_entries = ", ".join(
        f"DATE '{day}', {value}L" for day, value in values_by_date.items()
    )
    return expr(f"map({map_entries})").cast("map<date, long>")[col("scrape_date")]


def week_start(day: Column) -> Column:
    """Return the Monday of the week containing `day`."""
    return date_sub(day, weekday(day))


def month_start(day: Column) -> Column:
    return trunc(day, "month")


def format_month(day: Column) -> Column:
    """Format a date as year and month, e.g. `2024-03`."""
    return date_format(day, "yyyy-MM")


def to_utc_date(timestamp: Column) -> Column:
    micros = unix_micros(timestamp)
    midnight_micros = micros - pmod(micros, MICROS_PER_DAY)
    return date_from_unix_date(F.round(midnight_micros / MICROS_PER_DAY).cast("int"))
