"""Column expressions for the crawl schedule, page URLs and fetch validation."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, replace, sequence, weekday

# The crawl rotates through 70 result pages a week: 0-9 on Monday, 60-69 on Sunday.
PAGES_PER_NIGHT = 10


def first_planned_page(day: Column) -> Column:
    return weekday(day) * PAGES_PER_NIGHT


def planned_page_numbers(day: Column) -> Column:
    """Return the array of result page numbers scheduled for `day`."""
    first_page = first_planned_page(day)
    return sequence(first_page, first_page + (PAGES_PER_NIGHT - 1))


def is_planned(day: Column, page_number: Column) -> Column:
    first_page = first_planned_page(day)
    return page_number.between(first_page, first_page + (PAGES_PER_NIGHT - 1))


def build_page_url(search_url: Column, page_number: Column) -> Column:
    """Replace `{page}` in the search URL with the page number, preserving percent-encoding."""
    return replace(search_url, lit("{page}"), page_number.cast("string"))


def is_successful_fetch() -> Column:
    """Return whether a fetch got HTTP 200 with non-empty HTML. Never null."""
    return coalesce((col("http_status") == 200) & (col("html") != ""), lit(False))
