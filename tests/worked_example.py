"""Marketplace test dataset small enough to verify by hand. All coordinates lie on the equator."""

import math

KM_PER_DEGREE = 6371 * math.pi / 180
_TIMESTAMP = "2023-05-01 12:00:00"

TABLES = {
    "geolocation": [
        (1000, 0.0, -1.0),
        (1000, 0.0, 1.0),
        (2000, 0.0, 1.0),
        (3000, 0.0, 2.0),
        (3000, 0.0, 2.0),
        (3000, 0.0, 5.0),
        (4000, None, None),
        (None, 0.0, 9.0),
    ],
    "customers": [("c1", "b1", 1000), ("c2", "b2", 2000), ("c3", "b3", 9999)],
    "sellers": [
        ("s1", 1000, '  old \n "town", ', "SP"),
        ("s2", 3000, "port", "RJ"),
        ("s3", 4000, None, "MG"),
    ],
    "category_translation": [("aa", "toys"), ("bb", "drinks")],
    "products": [
        ("p1", "aa", 1, 1, 1, 100),
        ("p2", "bb", 1, 1, 1, 200),
        ("p3", "cc", 1, 1, 1, 300),
        ("p4", None, 1, 1, 1, 400),
        ("p5", "bb", 1, 1, 1, None),
    ],
    "market_orders": [
        ("o1", "c1", "delivered", _TIMESTAMP, _TIMESTAMP, _TIMESTAMP, _TIMESTAMP),
        ("o2", "c2", "delivered", _TIMESTAMP, _TIMESTAMP, None, None),
        ("o3", "c1", "delivered", _TIMESTAMP, None, None, None),
        ("o4", "c1", "unavailable", _TIMESTAMP, _TIMESTAMP, None, None),
        ("o5", "c2", "canceled", _TIMESTAMP, None, None, None),
        ("o6", "c1", None, _TIMESTAMP, _TIMESTAMP, _TIMESTAMP, _TIMESTAMP),
        ("o7", "c3", "shipped", _TIMESTAMP, _TIMESTAMP, _TIMESTAMP, None),
    ],
    "order_items": [
        ("o1", 1, "p1", "s1"),
        ("o1", 2, "p2", "s2"),
        ("o2", 1, "p1", "s1"),
        ("o2", 2, "p1", "s1"),
        ("o2", 3, "p2", "s1"),
        ("o3", 1, "p1", "s1"),
        ("o5", 1, "p1", "s3"),
        ("o5", 2, "p3", "s2"),
        ("o7", 1, "p1", "s1"),
    ],
    "order_payments": [
        ("o1", 1, "card", 1, 60),
        ("o1", 2, "voucher", 1, 40),
        ("o2", 1, "card", 1, 30),
        ("o5", 1, "card", 1, None),
        ("o7", 1, "card", 1, 500),
    ],
}
