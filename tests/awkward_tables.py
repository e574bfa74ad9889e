"""Generate small input tables with a hot key, many ties and a wide range of edge-case values.

All data is synthetic, including the names, addresses and malformed lines.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tallyloom.sources.tables import SCHEMAS
from tests.support import NAN, write_table

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "NULL",
    " a,b ",
    'say "hi"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "\ttab",
    "#é🙂",
]


def _maybe_corrupt(rng: random.Random, value, *replacements):
    return rng.choice(replacements or (None, NAN)) if rng.random() < 0.12 else value


def _add_duplicates(rng: random.Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 20) + [rows[7]] * (len(rows) // 3)
    return rng.sample(rows, len(rows))


def _generate_orders(rng: random.Random) -> list:
    cities = [
        "velmora",
        f"{NO_BREAK_SPACE}VELMORA\t",
        "Ostrelle ",
        "kel'voran",
        "нова тулімка",
        "éSKAVEL-on-sea",
        "",
        " ",
        None,
    ]
    products = ["lamp"] * 6 + [
        "Lamp ",
        "drive 2tb",
        "DRIVE 2TB",
        "e-reader",
        "other",
        "x_y",
        "",
        None,
    ]
    invalid_dates = [
        None,
        "",
        "2026-02-30",
        "2026-3-7",
        "2026-01-05 ",
        "20260105",
        "2026-01-05\n",
        "2026-13-01",
    ]
    rows = [
        (-5, -1, "2025-01-01", "Lonely", "never priced", None, None, None, None, None)
    ]
    for row_id in rng.sample(range(10**12, 10**12 + 5000), 600):
        order_date = _maybe_corrupt(
            rng,
            str(date(2025, 11, 1) + timedelta(rng.choice([0, rng.randrange(420)]))),
            *invalid_dates,
        )
        quantity, discount = rng.choice([1.0, 2.0, 5.0, -1.0]), rng.choice(
            [0.0, 0.1, 0.25]
        )
        price = _maybe_corrupt(
            rng, round(rng.uniform(5, 90), 2), 50.0, 9000.0 + row_id % 97, -700.0
        )
        total = _maybe_corrupt(
            rng, quantity * price * (1 - discount) + rng.choice([0, 0, 0, 500])
        )
        numeric_values = [
            _maybe_corrupt(rng, value) for value in (quantity, price, discount)
        ]
        order_id = rng.choice([7, rng.randrange(900), rng.randrange(900)])
        rating = rng.choice([None, -1, 0, 1, 2, 4, 5, 8])
        rows.append(
            (
                row_id,
                order_id,
                order_date,
                rng.choice(cities),
                rng.choice(products),
                *numeric_values,
                rating,
                total,
            )
        )
    return rows


def _generate_readings(rng: random.Random) -> list:
    start = datetime(2025, 12, 29)
    # The second timestamp falls in a daylight saving gap in the test session's time zone.
    readings = [
        (datetime(2026, 1, 15), 2, 3.0),
        (datetime(2026, 3, 8, 2, 30, 0, 123456), 1, 4.5),
        (start, 9, None),
    ]
    readings += [(start + timedelta(day), 5, 0.0) for day in range(45)] + [
        (start, 6, 1.5),
        (start + timedelta(13), 6, 2.5),
    ]
    for _ in range(1500):
        consumer_id = rng.choice([1, 1, 1, 2, 3, 2**40])
        hours = rng.choice([*rng.sample(range(24 * 60), 4), 100])
        power = round(rng.gauss(5 + 4 * (hours > 700) + hours // 24 % 7, 2), 2)
        if not 240 <= hours < 360:
            is_missing = consumer_id == 1 and (hours < 20 or 500 < hours < 760)
            power = (
                None
                if is_missing
                else _maybe_corrupt(rng, power, None, NAN, -2.0, 80.0)
            )
            readings.append(
                (
                    _maybe_corrupt(rng, start + timedelta(hours=hours), None),
                    _maybe_corrupt(rng, consumer_id, None),
                    power,
                )
            )
    categories = ["home", "home", "Home", "business ", "", None, 'a "b", c']
    rows = [
        (
            3 * i,
            *reading,
            _maybe_corrupt(rng, round(rng.uniform(-10, 30), 1), None, NAN, 20.0),
            rng.choice(categories),
        )
        for i, reading in enumerate(readings)
    ]
    return _add_duplicates(rng, rows)


def _generate_consumers(rng: random.Random) -> list:
    rows = []
    for consumer_id in range(1, 400):
        cluster_params = rng.choice([(0.0, 0.03), (0.4, 0.12), (-3.0, 1.0), (5.0, 0.0)])
        x, y = (_maybe_corrupt(rng, rng.gauss(*cluster_params)) for _ in "xy")
        contact_fields = [
            rng.choice([*EDGE_CASE_STRINGS, f"Ana{NO_BREAK_SPACE}Bel  Cor"])
            for _ in range(3)
        ]
        labels = rng.choice(["home", "Home", "a.b `c`", "", None]), rng.choice(
            ["S", "XL", "s", "", None]
        )
        district = rng.choice(
            [
                None,
                "",
                "Ünter",
                "🙂",
                "\N{FULLWIDTH LATIN SMALL LETTER A}",
                f"d{rng.randrange(30)}",
            ]
        )
        annual_kwh = rng.choice([None, 0, 4200, 3_037_000_499, 3_037_000_500, -(2**63)])
        connected_at = rng.choice(
            [
                None,
                datetime(2026, 3, 8, 2, 30, 0, 1),
                datetime(1969, 12, 31, 23, 59, 59, 999999),
            ]
        )
        rows.append(
            (
                consumer_id,
                *contact_fields,
                *labels,
                district,
                annual_kwh,
                connected_at,
                x,
                y,
            )
        )
    return rows


def _generate_links(rng: random.Random) -> list:
    chain_nodes = rng.sample(range(150, 390), 200)
    hub_links = [(1, node) for node in range(3, 90)]
    edge_cases = [
        (None, 700),
        (701, None),
        (None, None),
        (702, 702),
        (5, 1),
        (-4, 2),
        (2, 2**40),
    ]
    return _add_duplicates(
        rng, [*hub_links, *zip(chain_nodes, chain_nodes[1:]), *edge_cases]
    )


def _generate_solar_days(rng: random.Random) -> list:
    rows = [
        (plant_id, date(2026, 3, 1 + 2 * day), 3.0 + day, 9.0 - day**2)
        for plant_id in (1, 2, 3, 4)
        for day in range(plant_id)
    ]
    rows += [(5, date(2026, 3, 1 + day), 4.0, 0.0) for day in range(6)] + [
        (6, None, 1.0, 1.0)
    ]
    for _ in range(200):
        obs_date = _maybe_corrupt(
            rng, date(2026, 3, 1) + timedelta(rng.randrange(70)), None
        )
        rows.append(
            (
                rng.choice([7, 7, 8]),
                obs_date,
                _maybe_corrupt(rng, rng.uniform(0, 8)),
                _maybe_corrupt(rng, rng.uniform(0, 90)),
            )
        )
    return _add_duplicates(rng, rows)


def _generate_magnetic_lines(rng: random.Random) -> list:
    valid_lines = [
        "+.5,1.,-2E+1,3e0,Lounge",
        "-0.0,1,2,3, Lounge",
        "0.0,1,2,3, Lounge",
        "1e-1,900,0,0,Induction Hob",
    ]
    malformed_lines = [
        None,
        "",
        "0.1,1,2,3",
        "0.1,1,2,3,",
        "0.1,1,2,3,Lounge,ok",
        "0,1;1,5;2;3;Lounge",
        "0.1,NaN,2,3,Lounge",
    ]
    malformed_lines += [
        "0.1,1e999,2,3,Lounge",
        "0.1, 1,2,3,Lounge",
        "0.1,1d,2,3,Lounge",
        ",1,2,3,Lounge",
        "9" * 9000,
    ]
    rows = [
        (9, line_no, line)
        for line_no, line in enumerate(valid_lines + malformed_lines, 1)
    ]
    for file_id in range(3):
        rows.append((file_id, 1, "time_s,field_x,field_y,field_z,place"))
        for line_no in range(2, 90):
            axes = ",".join(
                f"{rng.gauss(25, rng.choice([3, 3, 3, 40])):.1f}" for _ in "xyz"
            )
            line = f"{line_no / 10},{axes},{rng.choice(['Nursery', 'Nursery', 'Lounge', 'Комора'])}"
            rows.append(
                (
                    file_id,
                    line_no,
                    _maybe_corrupt(rng, line, *valid_lines, *malformed_lines),
                )
            )
    return rows


def _generate_risk_profiles(rng: random.Random) -> list:
    """Generate rank-deficient data for least squares: the last feature is constant and the fifth copies the fourth."""
    rows = []
    for profile_id in rng.sample(range(-500, 5000), 700):
        latent_factor = rng.random()
        features = [
            round(0.5 * latent_factor + 0.5 * rng.random(), 3) for _ in range(9)
        ] + [0.3]
        features[4] = features[3]
        score = (
            0.9 * features[0]
            + 0.2 * features[1]
            - 0.3 * features[3]
            + rng.gauss(0, 0.02)
        )
        features[2] = _maybe_corrupt(rng, features[2])
        rows.append(
            (
                profile_id,
                *features,
                _maybe_corrupt(rng, score),
                _maybe_corrupt(rng, int(rng.gauss(score, 0.08) > 0.4), None),
            )
        )
    return rows


_LEXICON = [
    ("good", False, False, None, 0.7, None),
    ("bad", False, False, None, -0.8, NAN),
    ("plain", False, False, None, 0.0, None),
    ("very", True, False, None, NAN, 1.6),
    ("awfully", False, False, None, -0.5, 1.3),
    ("not", True, True, None, None, None),
    ("hardly", False, True, None, None, 0.5),
    ("lamps", False, False, "lamp", None, None),
    ("lamp", False, False, "the", None, None),
    ("the", True, False, None, None, None),
]


def _generate_review_body(rng: random.Random, liked: int) -> str | None:
    vocabulary = [entry[0] for entry in _LEXICON] + [
        "GOOD.",
        "bad!",
        "a.b",
        "...",
        "x",
        "été?",
        "Ліхтар",
        "4k_2",
        "🙂",
    ]
    words = (
        rng.choices(vocabulary, k=rng.randrange(1, 12)) + [["bad", "good"][liked]] * 2
    )
    text = "".join(
        word + rng.choice([" ", " ", "\n", NO_BREAK_SPACE, ", "])
        for word in rng.sample(words, len(words))
    )
    return _maybe_corrupt(rng, text, None, "", " \t", "not very good")


def _generate_reviews(rng: random.Random) -> list:
    labels = [rng.randrange(2) for _ in range(300)]
    rows = [
        (
            review_id,
            rng.choice([7, None, *rng.sample(range(1000), 9)]),
            _generate_review_body(rng, liked),
            _maybe_corrupt(rng, liked, None),
        )
        for review_id, liked in enumerate(labels)
    ]
    return _add_duplicates(rng, rows)


def _generate_photos(rng: random.Random) -> list:
    sizes = [(1, 1), (1, 9), (9, 1), (2, 2), (12, 17), (20, 15)]
    valid_photos = [
        (h, w, 3, bytes(rng.randrange(upper_bound) for _ in range(h * w * 3)))
        for h, w in sizes
        for upper_bound in (90, 256)
    ]
    corrupt_photos = [
        (None, 2, 3, b""),
        (0, 0, 3, b""),
        (-1, -1, 3, b"abc"),
        (1, 3, 1, b"abc"),
        (1, 1, None, b"abc"),
    ]
    corrupt_photos += [
        (1, 1, 3, None),
        (2, 2, 3, b"abc"),
        (2**31 - 1, 2**31 - 1, 3, b"abc"),
    ]
    return [
        (photo_id, *photo)
        for photo_id, photo in enumerate(valid_photos + corrupt_photos)
    ]


def _generate_map_sheets(_: random.Random) -> list:
    polygon = {
        "type": "Polygon",
        "coordinates": [[[0, 1.10], [1e-7, 0.12345678901234568], [-3, 2], [0, 1.10]]],
    }
    properties = [
        ("Aland", 10, 25),
        ("Antarctica", 5, 1),
        ("antarctica", 2**40, 1.5),
        (None, 4.0, "7"),
        ("Half", 2.5, 1),
    ]
    properties += [
        ("Text", "12", 1),
        ("Empty", 0, 1),
        ("Sunk", -3, 1),
        ("Unknown", None, 1),
        ("Flag", True, 1),
    ]
    features = [
        {
            "properties": {"name": name, "pop_est": population, "gdp_md_est": gdp},
            "geometry": polygon,
        }
        for name, population, gdp in properties
    ]
    features += [
        None,
        {"properties": None},
        {"properties": {"pop_est": 3}, "geometry": None},
        features[0],
    ]
    geojson = json.dumps({"type": "FeatureCollection", "features": features})
    valid_docs = [
        geojson,
        json.dumps({"features": features}, indent=2) + "\n",
        '{"features": []}',
    ]
    malformed_docs = [
        None,
        "",
        geojson[:-1],
        geojson[:400],
        geojson + "}",
        geojson + " x",
        f"[{geojson}]",
        geojson.replace('"', "'"),
    ]
    return list(
        enumerate(
            [
                *valid_docs,
                *malformed_docs,
                "{}",
                '{"features": {}}',
                geojson.replace("25", "NaN"),
            ]
        )
    )


def write_edge_case_tables(data_dir: Path) -> str:
    generators = {
        "retail_orders": _generate_orders,
        "product_catalog": lambda _: [
            ("Lamp", " home ", 12),
            ("Drive 2Tb", None, None),
            ("", "", 1),
            ("lamp", "x", 2),
        ],
        "meter_readings": _generate_readings,
        "consumers": _generate_consumers,
        "grid_links": _generate_links,
        "solar_days": _generate_solar_days,
        "magnetic_lines": _generate_magnetic_lines,
        "risk_profiles": _generate_risk_profiles,
        "reviews": _generate_reviews,
        "lexicon": lambda _: _LEXICON,
        "documents": lambda rng: [
            (doc_id, _generate_review_body(rng, doc_id % 2)) for doc_id in range(60)
        ],
        "photos": _generate_photos,
        "map_sheets": _generate_map_sheets,
    }
    for name, generate_rows in generators.items():
        write_table(data_dir, name, generate_rows(random.Random(name)))
    return str(data_dir)


def write_empty_tables(data_dir: Path) -> str:
    for name in SCHEMAS:
        write_table(data_dir, name, [])
    return str(data_dir)
