"""Brute-force reference implementations of the library's logic in plain Python, used as test oracles."""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from datetime import timedelta
from html.parser import HTMLParser
from itertools import combinations
from statistics import fmean, stdev

from tests.rows import read_rows

VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "wbr",
}


@dataclass
class Element:
    tag: str
    attributes: dict
    children: list = field(default_factory=list)

    def descendants(self) -> Iterable["Element"]:
        for child in self.children:
            if isinstance(child, Element):
                yield child
                yield from child.descendants()

    def has_class(self, name: str) -> bool:
        return name in (self.attributes.get("class") or "").split()

    def find(
        self, tag: str, css_class: str | None = None, itemprop: str | None = None
    ) -> "Element":
        for element in self.descendants():
            if (
                element.tag == tag
                and (css_class is None or element.has_class(css_class))
                and itemprop in (None, element.attributes.get("itemprop"))
            ):
                return element
        return MISSING_ELEMENT

    @property
    def text(self) -> str | None:
        if self is MISSING_ELEMENT:
            return None
        if self.tag in ("script", "style"):
            return ""
        return "".join(
            child if isinstance(child, str) else child.text for child in self.children
        )


MISSING_ELEMENT = Element("", {})


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element("", {})]

    def handle_startendtag(self, tag, attrs):
        self.open[-1].children.append(Element(tag, dict(attrs)))

    def handle_starttag(self, tag, attrs):
        self.handle_startendtag(tag, attrs)
        if tag not in VOID_TAGS:
            self.open.append(self.open[-1].children[-1])

    def handle_endtag(self, tag):
        matches = [
            depth for depth, element in enumerate(self.open) if element.tag == tag
        ]
        if matches:
            del self.open[matches[-1] :]

    def handle_data(self, data):
        self.open[-1].children.append(data)


def elements(html: str | None) -> list[Element]:
    """Parse a page with the standard library's HTML parser and return all of its elements."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return list(builder.open[0].descendants())


def cards(html: str | None) -> list[Element]:
    return [
        element for element in elements(html) if element.has_class("l-card__content")
    ]


def card_fields(card: Element) -> tuple:
    prices = card.find("div", "listing-price")
    location = card.find("section", "card__location")
    features = ("floorSize", "numberOfRooms", "numberOfBathroomsTotal")
    return (
        prices.find("p", "l-text--variant-body-small").text,
        prices.find("p", "l-text--variant-heading-small").text,
        location.find("p", "card__street").text,
        location.find("h2", "card__address").text,
        *(
            (text := card.find("p", itemprop=name).text) and text.strip()
            for name in features
        ),
    )


def extract_bronze_fields(card: Element) -> tuple:
    price, total, street, locality, *features = card_fields(card)
    address = None if None in (street, locality) else f"{street}, {locality}"
    return tuple(text or "" for text in (price, total, address, *features))


def extract_planned_cards(data_dir: str) -> list[tuple]:
    """Return the fetch ID, run ID, scrape date, index and six raw fields of each card on a planned page."""
    return [
        (fetch_id, run_id, scrape_date, card_index, *extract_bronze_fields(card))
        for fetch_id, run_id, _, scrape_date, page_number, _, _, html in set(
            read_rows(data_dir, "stored_pages")
        )
        if page_number // 10 == scrape_date.weekday()
        for card_index, card in enumerate(cards(html))
    ]


def bronze(data_dir: str) -> list[tuple]:
    rows_by_date = group_by_key(extract_planned_cards(data_dir), lambda row: row[2])
    latest_run_ids = {
        day: max(row[1] for row in rows) for day, rows in rows_by_date.items()
    }
    return [
        (day, *row[4:])
        for day, rows in rows_by_date.items()
        for row in rows
        if row[1] == latest_run_ids[day]
    ]


def _as_int(text: str) -> int | None:
    return int(text) if text and -(2**31) <= int(text) < 2**31 else None


def parse_digits(text: str | None) -> int | None:
    return _as_int("".join(c for c in text or "" if c in "0123456789"))


def count(text: str | None) -> int | None:
    trim_chars = "".join(map(chr, [*range(33), 127]))
    match = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]*)?", (text or "").strip(trim_chars))
    return _as_int(match[1]) if match else None


def typed(raw_fields: tuple) -> tuple:
    price, total, address, size, rooms, bathrooms = raw_fields
    return (
        parse_digits(price),
        parse_digits(total),
        address,
        parse_digits(size),
        count(rooms),
        count(bathrooms),
    )


def sightings(data_dir: str) -> list[tuple]:
    """Return a (scrape date, parsed listing) pair for each complete raw row."""
    rows = ((row[1], typed(row[3:])) for row in read_rows(data_dir, "raw_listings"))
    return [(day, listing) for day, listing in rows if None not in listing]


def located(listings: Iterable[tuple], lookup: list[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list[float]:
        return [x if x is not None and math.isfinite(x) else math.inf for x in row[1:]]

    coords_by_address = {
        address: min(map(sort_key, rows))[1:]
        for address, rows in group_by_key(lookup, lambda r: r[0]).items()
    }
    return [
        (*row, *coords_by_address[row[2]], row[2].split(",")[1])
        for row in listings
        if "," in row[2] and math.inf not in coords_by_address.get(row[2], [math.inf])
    ]


GOLD_COLUMN_INDEXES = {"total_price": 1, "latitude": 6, "longitude": 7, "floor_size": 3}


def find_outliers(rows: list[tuple], column_index: int) -> set[tuple] | None:
    """Return rows over three standard deviations from the mean, or None if the column has no variance."""
    values = [row[column_index] for row in rows]
    if len(set(values)) < 2:
        return None
    mean, std = fmean(values), stdev(values)
    return {row for row in rows if abs(row[column_index] - mean) > 3 * std}


def remove_outliers(rows: list[tuple]) -> list[tuple]:
    for column_index in GOLD_COLUMN_INDEXES.values():
        outliers = find_outliers(rows, column_index)
        rows = [] if outliers is None else [row for row in rows if row not in outliers]
    return rows


def group_by_key(rows: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def get_week_start(day):
    return day - timedelta(day.weekday())


def edit_distance(a: str, b: str) -> int:
    previous_row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        current_row = [i]
        for j, y in enumerate(b, 1):
            current_row.append(
                min(
                    previous_row[j] + 1,
                    current_row[-1] + 1,
                    previous_row[j - 1] + (x != y),
                )
            )
        previous_row = current_row
    return previous_row[-1]


def haversine_metres(a: tuple, b: tuple) -> float:
    lat_a, lng_a, lat_b, lng_b = map(math.radians, (*a, *b))
    lng_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_b - lng_a) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(min(1, math.sin((lat_b - lat_a) / 2) ** 2 + lng_term) ** 0.5)
    )


def components(nodes: Iterable, has_edge: Callable) -> set[frozenset]:
    """Return the connected components by checking every pair of nodes."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in combinations(list(component_by_node), 2):
        if component_by_node[a] is not component_by_node[b] and has_edge(a, b):
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())
