"""A small synthetic marketplace dataset with as many data quality issues as the schemas allow.

The only guarantees are that customer, seller, product, category, order and line IDs are unique,
key columns are non-null, and rows that share an item, payment, review or update key are exact
duplicates.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from random import Random

NAN, INFINITY = math.nan, math.inf

STATES = ["SP"] * 8 + ["BV", "CQ", "sp", " SP", "SP\t", "null", "a.b`c", "", None]
STATUSES = ["delivered"] * 14 + [
    "shipped",
    "canceled",
    "unavailable",
    "unavailable ",
    "Delivered",
    None,
]
CITIES = [
    "São  Tê",
    "SAO TE",
    " são te\t",
    'a,"b"\r\nc\\',
    "x\x0by\xa0",
    " \t",
    "",
    "NaN",
    None,
]
TRANSLATION = [
    ("aa", "toys"),
    ("bb", "Toys"),
    ("cc", "tea.ware"),
    ("dd", "tea.ware"),
    ("ee", None),
    ("ff", "seller_state"),
    ("gg", "émail"),
    ("unused", "unused"),
]
CATEGORIES = [name for name, _ in TRANSLATION[:-1]] * 2 + ["AA", "aa ", None]
AMOUNTS = [0, 0, 10, 10, 19.9, 45.55, 120.01, 999.99, -4.5, None]
TEXTS = [
    "bom bom ótimo",
    "RUIM, péssimo",
    'say "ok"\r\nor\nnot\r',
    "ends in \\",
    " padded ",
    "📦",
    "",
    None,
]
ITEM_LINES = [
    "\ufefforder_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value\r",
    "",
    "\r",
    "o,1,p,s,2023-01-31 10:00:00,12.5,0\r",
    '\ufeff"o,1","-2","",,"2024-02-29 23:59:59","9999999999.99",-0.01',
    "o,1,,,,,",
    " o ,2147483647, p , s ,,,",
    "o,2147483648,p,s,,,",
    "o, 1,p,s,,,",
    "o,1.0,p,s,,,",
    ",1,p,s,,,",
    "o,1,p,s,2023-02-29 10:00:00,,",
    "o,1,p,s,2023-01-01 24:00:00,,",
    "o,1,p,s,2023-01-01T10:00:00,,",
    "o,1,p,s,2023-01-01,,",
    'o,1,p,s,,"19,90",',
    "o,1,p,s,,1.234,",
    "o,1,p,s,,12345678901,",
    "o,1,p,s,,1.,",
    "o,1,p,s,,,NaN",
    "o,1,p,s,,,1\r\r",
    "o,1,p,s,,,,",
    'o,1,"p,s,,,',
    "o",
]
ZIP_TEXTS = [
    "01001",
    " 1002\t",
    '" 1003"',
    "1004.0",
    "01005-000",
    "001006",
    "",
    "s/n",
    "١٠٠١",
    "7",
]


def messy_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every exported table, keyed by table name."""
    rng = Random(seed)
    choice = rng.choice

    def make_ids(prefix: str, count: int) -> list[str]:
        return [f"{prefix}{i:03d}" for i in range(count)]

    def maybe_null(value, keep_probability: float = 0.85):
        return value if rng.random() < keep_probability else None

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    def random_timestamp(start: datetime, min_days: float, max_days: float) -> datetime:
        return start + timedelta(days=rng.uniform(min_days, max_days))

    def make_order_row(order_id: str) -> tuple:
        # The fixed timestamp falls in the DST gap for time zones that spring forward that night.
        purchased_at = choice(
            [datetime(2023, 3, 12, 2, 30)]
            + [random_timestamp(datetime(2022, 11, 1), 0, 420)] * 9
        )
        status_times = [
            maybe_null(random_timestamp(purchased_at, -1, days), 0.7)
            for days in (2, 6, 40)
        ]
        estimated_delivery = maybe_null(random_timestamp(purchased_at, 5, 30))
        return (
            order_id,
            choice([*customer_ids, "nobody"]),
            choice(STATUSES),
            purchased_at,
            *status_times,
            estimated_delivery,
        )

    centroids = [
        (-23.5 + rng.gauss(0, 0.1), -46.6 + rng.gauss(0, 0.1)) for _ in range(24)
    ]
    centroids += [(rng.uniform(-30, 0), rng.uniform(-60, -35)) for _ in range(8)]
    centroids += [(89.99, 0.0), (89.99, 180.0), (10.0, 179.99), (10.0, -179.99)]
    geo_points = [
        (1000 + i, lat + rng.gauss(0, 0.001), lng + rng.gauss(0, 0.001))
        for i, (lat, lng) in enumerate(centroids)
        for _ in range(rng.randint(1, 6))
    ]
    geo_points += [
        (2000, -20.5, -44.25),
        (2004, -20.5, -44.25),
        (1000, 0.0, 0.0),
        (1001, 95.0, 200.0),
    ]
    geo_points += [
        (2010, None, -40.0),
        (2011, NAN, -40.0),
        (2012, -20.0, INFINITY),
        (None, 1.0, 2.0),
    ]
    geo_points += [(1002, None, -46.6), (1002, -23.5, None)]
    geo_points += [(-5, -10.0, -50.0), (1234567, -9.0, -51.0)]
    zip_codes = sorted({point[0] for point in geo_points} - {None}) + [
        2002,
        99999,
        None,
    ]

    customer_ids = make_ids("c", 150)
    seller_ids = make_ids("s", 40)
    product_ids = make_ids("p", 40)
    order_ids = make_ids("o", 320)
    skewed_product_ids = product_ids[:6] * 4 + product_ids + ["nothing", None]
    skewed_seller_ids = seller_ids[:2] * 8 + seller_ids + ["nobody", None]
    dimensions = [0.0, 10.0, 22.5, 31.0, NAN, None]
    export_times = [datetime(2024, 1, day) for day in (1, 2, 3)]
    lines = [("order_items", line) for line in ITEM_LINES]
    lines += [
        ("sellers", f"{seller_id},{zip_text},town")
        for seller_id in ("s", '""')
        for zip_text in ZIP_TEXTS
    ]
    lines += [("sellers", line) for line in ("\ufeffseller_id,zip", "s", "s,1001\r")]
    orders = [make_order_row(order_id) for order_id in order_ids[:300]]
    purchase_times = {order[0]: order[3] for order in orders}

    return {
        "customers": [
            (
                customer_id,
                choice(make_ids("b", 60)),
                choice(zip_codes),
                choice(CITIES),
                choice(STATES),
            )
            for customer_id in customer_ids
        ],
        "sellers": [
            (seller_id, choice(zip_codes), choice(CITIES), choice(STATES))
            for seller_id in seller_ids
        ],
        "products": [
            (
                product_id,
                choice(CATEGORIES),
                maybe_null(30),
                maybe_null(400),
                maybe_null(2),
            )
            + (
                maybe_null(choice([0, 150, 900, 4000])),
                choice(dimensions),
                choice(dimensions),
                choice(dimensions),
            )
            for product_id in product_ids
        ],
        "category_translation": TRANSLATION,
        "geolocation": add_duplicates(
            [(*point, choice(CITIES), choice(STATES)) for point in geo_points]
        ),
        "market_orders": orders,
        "order_items": add_duplicates(
            [
                (order_id, i + 1, choice(skewed_product_ids), choice(skewed_seller_ids))
                + (
                    maybe_null(
                        random_timestamp(
                            purchase_times.get(order_id, export_times[0]), 1, 5
                        )
                    ),
                )
                + (choice(AMOUNTS), choice(AMOUNTS))
                for order_id in order_ids
                for i in range(choice([0, 1, 1, 1, 2, 2, 3, 5] * 5 + [30]))
            ]
        ),
        "order_payments": add_duplicates(
            [
                (
                    order_id,
                    i + 1,
                    choice(["card", "Card ", "", None]),
                    choice([0, 1, 6, None]),
                )
                + (choice(AMOUNTS),)
                for order_id in order_ids
                for i in range(choice([0, 1, 1, 1, 1, 3]))
            ]
        ),
        "order_reviews": add_duplicates(
            [
                (
                    review_id,
                    order_id,
                    maybe_null(rng.randint(1, 5)),
                    choice(TEXTS),
                    choice(TEXTS),
                )
                + (
                    random_timestamp(datetime(2023, 1, 1), 0, 364),
                    choice([*export_times, None]),
                )
                for order_id in order_ids
                for review_id in rng.sample(make_ids("r", 200), choice([0, 1, 1, 3]))
            ]
        ),
        "order_updates": add_duplicates(
            [
                (i, *make_order_row(choice(order_ids[296:304])), choice(export_times))
                for i in range(30)
            ]
        ),
        "csv_lines": [
            (i, table, f"{table}.csv", i + 1, line)
            for i, (table, line) in enumerate(lines)
        ],
    }
