"""Small test tables covering edge cases. All values are synthetic, and malformed ones are intentional."""

from math import inf, nan
from random import Random

from tests.rows import (
    DEFAULT_ADDRESS,
    make_geocode_response_body,
    card,
    make_date,
    make_timestamp,
    page,
    make_raw_listing,
)

INT_MAX = 2**31 - 1
STREETS = [
    f"Rua {name}, Vila {'BD'[n % 2]}, Porto C" for n, name in enumerate("ABCDEFGHIJKL")
]
EDGE_CASE_ADDRESSES = [
    "",
    " ",
    ",",
    ",,",
    "Rua sem vírgula",
    ", Vila B, Porto C",
    "Rua A, 12, Vila B, Porto C",
    "Rua A,, Porto C",
    "RUA  Á , Vila B,Porto C\n",
    "Rua Á, Vila B, Porto C",
    "Rua 🌿, Vila B, Porto C",
    "Ruaa A, Vila B, Porto C",
    f"Rua {'longa ' * 300}, Vila B, Porto C",
]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    " ",
    "Sob consulta",
    "R$ 1.234,56",
    "50 - 70 m²",
    "70 m2",
    "-5",
    "0",
    "R$ ２.２４０",
    "2147483647",
    "2147483648",
    "000000000000000000012",
    "R$ 9.999.999.999,99",
    "1.2.3. 4",
]
EDGE_CASE_COUNTS = [
    None,
    "",
    " 2 ",
    "\t3\n",
    "+2",
    "-1",
    "2.",
    "2.5",
    ".5",
    "1e1",
    "2 - 3",
    "2 ",
    "２",
]
EDGE_CASE_COUNTS += ["2 ", "2147483648", "-2147483648", "x"]


def _make_raw_listing_rows() -> list[tuple]:
    rng = Random(1)
    rows = [
        make_raw_listing(
            rng.choice([1900, 2000, 2100, 2300, 4500]),
            rng.choice(STREETS[:6] + [DEFAULT_ADDRESS] * 3),
            rng.choice([50, 51, 52, 70]),
            rng.choice([1, 2]),
            on=(
                day_offset := rng.choice([0, 1, 6, 7, 14, 15, 29, 31, 45, 62, 63, 100])
            ),
            landed=day_offset + rng.choice([0.1, 0.1, 0.2, 7.99, 8.0, 20.0]),
        )
        for _ in range(400)
    ]
    rows += [make_raw_listing(price=text, on=1) for text in EDGE_CASE_AMOUNTS]
    rows += [make_raw_listing(size=text, on=7) for text in EDGE_CASE_AMOUNTS]
    rows += [make_raw_listing(rooms=text, on=8) for text in EDGE_CASE_COUNTS]
    rows += [
        make_raw_listing(address=text, on=14) for text in [*EDGE_CASE_ADDRESSES, None]
    ]
    rerun_without_usable_rows = make_raw_listing(price=None, on=15, run=115)
    latest_but_incomplete = make_raw_listing(price="", on=114)
    return (
        rows
        + rows[:40]
        + [
            make_raw_listing(777, on=0, run=90),
            rerun_without_usable_rows,
            latest_but_incomplete,
        ]
    )


def _make_silver_rows() -> list[tuple]:
    rng = Random(2)
    rows = {
        (
            price := rng.randrange(1000, 4000, 50),
            price + rng.randrange(0, 900, 100),
            address,
        )
        + (rng.randrange(40, 60), rng.randint(1, 3), rng.randint(1, 2))
        for address in (STREETS + [DEFAULT_ADDRESS] * 6) * 12 + EDGE_CASE_ADDRESSES
    }
    extreme_rows = [
        (INT_MAX, INT_MAX, DEFAULT_ADDRESS, 50, 2, 1),
        (2000, 90_000, DEFAULT_ADDRESS, 50, 2, 1),
        (2000, 2500, DEFAULT_ADDRESS, 400, 2, 1),
        (2000, 2500, DEFAULT_ADDRESS, INT_MAX, 2, 33),
        (0, 0, STREETS[1], 0, -1, 1),
        (-5, -501, STREETS[2], -10, 2, 1),
        (3000, 100, STREETS[3], 45, 2, 1),
    ]
    return sorted(rows) + extreme_rows


def _make_served_rows() -> list[tuple]:
    rng = Random(3)
    city_points = [
        (-19.6 + rng.gauss(0, 0.002), -49.4 + rng.gauss(0, 0.002)) for _ in range(14)
    ]
    antimeridian_points = [(10.0, 179.9996), (10.0003, -179.9999), (10.0, 180.0)]
    polar_points = [(89.9995, 10.0), (89.9992, -160.0)]
    outlier_points = [
        (0.0, 0.0),
        (-0.0004, 0.0001),
        (-19.7, -49.4),
        (91.0, 0.0),
        (nan, 1.0),
        (1.0, inf),
    ]
    points = (
        city_points * 4 + antimeridian_points * 6 + polar_points * 7 + outlier_points
    )
    return [
        (*row, *rng.choice(points), (row[2] + ",").split(",")[1])
        for row in _make_silver_rows()[::-1]
    ]


def _make_lookup_rows() -> list[tuple]:
    rows = [
        (address, 0, -19.6 - n / 500, -49.4 + n % 5 / 300)
        for n, address in enumerate(STREETS[:8])
    ]
    return rows + [
        rows[0],
        (DEFAULT_ADDRESS, 1, 0.0, 0.0),
        (STREETS[1], 0, nan, -49.0),
        (STREETS[2], 0, -19.604, None),
        (STREETS[8], 1, None, -49.4),
        (STREETS[8], 2, -19.6, -49.4),
        (STREETS[9], 0, -inf, -49.4),
        (EDGE_CASE_ADDRESSES[0], 0, -19.6, -49.4),
        (EDGE_CASE_ADDRESSES[4], 0, -19.6, -49.4),
        (EDGE_CASE_ADDRESSES[6], 0, 0.0, 0.0),
        (EDGE_CASE_ADDRESSES[7], 0, -19.61, -49.41),
        (EDGE_CASE_ADDRESSES[12].replace("longa", "lonja", 2), 0, -19.6, -49.4),
    ]


def _make_geocode_response_rows() -> list[tuple]:
    valid_body = make_geocode_response_body((-19.5, -49.5), (-19, -49))
    bodies = [
        valid_body,
        None,
        "",
        "null",
        "<html>502</html>",
        valid_body[:-9],
        valid_body + "x",
        valid_body + valid_body,
        valid_body + "]",
        f"[{valid_body}]",
        f" \n{valid_body}\n",
        "{}",
        "{'status': 'OK'}",
        '{"status": 200, "results": {"0": 1}}',
        '{"status": "\\u004fK", "results": [null, 7, {"geometry": []}]}',
        '{"status": "OK", "results": [{"geometry": {"bounds": {"lat": 1, "lng": 2}}}]}',
        make_geocode_response_body(status="ZERO_RESULTS"),
        make_geocode_response_body(),
        make_geocode_response_body((1, 2), status="OVER_QUERY_LIMIT"),
        make_geocode_response_body(("-19.5", True)),
        make_geocode_response_body((1e-7, None), (3, 4)),
        make_geocode_response_body((-19.123456789012345, 100)),
    ]
    addresses = [DEFAULT_ADDRESS, STREETS[1], *EDGE_CASE_ADDRESSES[5:12]]
    rows = [
        (n, addresses[n % 9], make_timestamp(13 + n // 6), body)
        for n, body in enumerate(bodies)
    ]
    tied_timestamp_rows = [
        (
            100 + n,
            EDGE_CASE_ADDRESSES[3],
            make_timestamp(14.5),
            make_geocode_response_body((n, n)),
        )
        for n in range(3)
    ]
    return rows + rows[:2] + tied_timestamp_rows


def _make_export_rows() -> list[tuple]:
    rows = _make_served_rows()
    invalid_row = (1, 2, "", 3, 4, 5, nan, -inf, "")
    return [
        *((1, *row) for row in rows[:5]),
        *((2, *row) for row in [*rows[3:9], rows[4], invalid_row]),
        *((3, *row) for row in [*rows[:4], (None, *rows[5][1:8], None)]),
    ]


EDGE_CASE_MARKUP = [
    card().replace('<p class="card__street">Rua A</p>', ""),
    card(street=""),
    card().replace(
        '<div class="listing-price">',
        "<div class='listing-price'></div><div class=listing-price>",
    ),
    card().replace(
        "R$ 2500/mês", "R$&nbsp;<b>2.<!-- 9 -->500</b>/m&ecirc;s<script>'</p>'</script>"
    ),
    card()
    .replace("<p ", "<P ")
    .replace("class=", "CLASS = ")
    .replace("</section>", "</span></SECTION >"),
    card().replace("</p>", ""),
    card().replace("</div></div>", f"</div>{card(900)}</div>"),
    card().replace("l-card__content", "l-card__content-x")
    + card().replace("l-card", "L-CARD"),
    f"<!-- {card()} --><style>{card()}</style><script>{card()}</script>",
    '<br class="l-card__content"><div class="x l-card__content"/><img alt="a > b"><i class=l-card__content>',
    card()[:260],
    card().replace(" 70 m² ", "  70 m²\n").replace(">2<", "><"),
    card().replace(
        "</section>",
        '</section><p class="card__fees">IPTU R$ x Cond. R$ 1.192,50 • IPTU R$ 38</p>'
        '<p itemprop="numberOfParkingSpaces"> 02 </p><p class="card__description"> sol &amp; mar </p>',
    ),
    card().replace(
        "</section>",
        '</section><p class="card__fees">cond. R$ 5 • IPTU R$ 2.147.483.648</p>'
        '<p itemprop="numberOfParkingSpaces">1 - 2</p>',
    ),
]


def _make_page_rows() -> list[tuple]:
    rows = [page(n, html, number=n % 10) for n, html in enumerate(EDGE_CASE_MARKUP)]
    multi_card_html = "".join(
        card(1000 + 37 * n, f"Rua {'ACE'[n % 3]}", size=40 + n) for n in range(20)
    )
    return rows + [
        rows[0],
        page(20, card(1111), on=1, run=1),
        page(21, multi_card_html, on=1, run=2, status=503),
        page(22, "<html>Acesso negado</html>", on=1, run=3, status=403),
        page(23, card(3333), on=1, run=4, number=20),
        page(24, None, on=2, status=None),
        page(25, "", on=2),
        page(26, "", on=2, status=429),
        page(27, card().replace("listing-price", "listing-price-v2"), on=6, number=69),
    ]


EDGE_CASE_TABLES = {
    "crawl_runs": [
        (
            run_id,
            make_date(day_offset),
            make_timestamp(day_offset),
            None,
            "failed" if run_id % 2 else "success",
        )
        for run_id, day_offset in [
            (0, 0),
            (90, 0),
            (91, 0),
            (1, 1),
            (2, 2),
            (6, 5),
            (15, 15),
            (115, 15),
        ]
    ],
    "saved_searches": [
        (1, "https://rentals.example/?pagina={page}", make_date(0), None),
        (
            1,
            "https://rentals.example/?onde=A%20B&pagina={page}#{page}",
            make_date(0),
            make_date(1),
        ),
        (2, "https://rentals.example/{novos}/{page}", make_date(2), make_date(5)),
        (2, "https://rentals.example/{novos}/{page}", make_date(2), make_date(5)),
        (3, "https://rentals.example/{page}", make_date(5), make_date(1)),
    ],
    "stored_pages": _make_page_rows(),
    "raw_listings": _make_raw_listing_rows(),
    "geocode_lookup": _make_lookup_rows(),
    "geocoder_answers": _make_geocode_response_rows(),
    "silver_archive": _make_silver_rows(),
    "gold_exports": _make_export_rows(),
    "served_listings": _make_served_rows(),
    "pages": [
        (
            1,
            "a",
            "<ARTICLE><h1>A &amp B</h1><p><b>bold<br><p>next</p></article><p>after",
        ),
        (2, "b", "<article><article><p>inner</article><h1></h1>"),
        (3, None, None),
        (4, "b", "<article><article><p>inner</article><h1></h1>"),
    ],
}
