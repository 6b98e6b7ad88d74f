"""Small source datasets for tests. All rows and data quality issues are synthetic."""

import math
import random
from datetime import datetime, timedelta

from vitrine.sources.files import DELTA_SUFFIX

# A dataset small enough to verify by hand, with one case per cleaning rule.
WORKED_EXAMPLE = {
    "clientes": [
        (1, "Ana antiga", "rj", "brasil", "2023-01-01"),
        (1, " Ana ", " sp ", "BRASIL", "2023-06-01"),
        (2, "", None, None, None),
        (3, "Caio", "mg", "guiné-bissau", "2023-02-01"),
        (None, "Sem id", "sp", "brasil", None),
    ],
    "produtos": [
        (10, "Mesa", "casa", "acme", "900", "2023-01-01"),
        (10, "Mesa", "casa", "acme", "1000", "2023-06-01"),
        (11, "Cadeira", "casa", None, "500", None),
    ],
    "vendas": [
        (1, "2024-01-07 09:00:00", 1, 10, "ecommerce", 1, "1000"),
        (1, "2024-01-07 10:00:00", 1, 10, " Ecommerce ", 10, "1000"),
        (1, "2024-01-07 11:00:00", 1, 10, "ecommerce", 0, "1000"),
        (2, "2024-01-07 10:30:00", 2, 11, "Loja Fisica", 10, "500"),
        (3, "2024-02-01 23:59:59", 9, 12, None, 1, "99.995"),
        (4, "2024-02-02 08:00:00", 1, 13, "ecommerce", 1, "0.004"),
    ],
    "preco_competidores": [
        (10, "loja alfa", "700", "2024-01-07 08:00:00"),
        (10, " LOJA ALFA", "800", "2024-01-07 20:00:00"),
        (10, "loja alfa", "800", "2024-01-08 08:00:00"),
        (10, "beta-shop", "1400", "2024-01-07 08:00:00"),
        (12, "beta-shop", "90", "2024-01-07 08:00:00"),
        (11, "", "450", "2024-01-07 08:00:00"),
    ],
}

_PRICES = [
    "0.005",
    "9.99",
    "30",
    "50",
    "99.995",
    "100",
    "300",
    "500",
    "500.005",
    "1000",
    "2500.5",
]
_BAD_PRICES = ["0", "-5", "0.004"]
_CHANNELS = [
    "ecommerce",
    " Loja Fisica",
    "LOJA FÍSICA",
    "\tecommerce",
    "NAO_INFORMADO",
    " ",
]
_COMPETITORS = [
    "alfa-um",
    " ALFA-UM",
    "Bê.Ta",
    "d'gama 24h",
    "x\ty",
    "NAO_INFORMADO",
    "  ",
]
_CUSTOMER_NAMES = [
    "Ana",
    "ana",
    "Anna",
    "Ann",
    "Anny",
    "A",
    "B",
    "Jõo",
    "João",
    "🎁a",
    "🎁",
    " ",
]


def generate_adversarial_deliveries(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate base and delta sources with nulls, ties, duplicates, hot keys and large baskets."""
    rng = random.Random(seed)
    # The first timestamp falls in the DST gap of the test session's time zone.
    start = datetime(2023, 10, 1, 0, 30)
    timestamps = [
        start + timedelta(weeks=week, hours=hour)
        for week in range(66)
        for hour in (0, 1, 47)
    ]

    def make_skewed_key(max_key: int) -> int:
        return 1 if rng.random() < 1 / 3 else rng.randint(-1, max_key)

    def make_price() -> str:
        return rng.choice(_PRICES * 3 + _BAD_PRICES)

    def make_sale(max_id: int, max_product_id: int) -> tuple:
        quantity = rng.choice([-1, 0, 1, 1, 1, 1, 2, 2, 3, 10])
        keys = (
            make_skewed_key(max_id),
            rng.choice(timestamps),
            make_skewed_key(45),
            make_skewed_key(max_product_id),
        )
        return (*keys, rng.choice(_CHANNELS), quantity, make_price())

    def make_customer(max_id: int) -> tuple:
        name = rng.choice(
            _CUSTOMER_NAMES
            + ["x" * 300 + infix + "x" * 200 for infix in ("", "a", "b")]
        )
        location = (
            rng.choice(["sp", " SP", "rj", ""]),
            rng.choice(["e.u.a.", "CÔTE D'IVOIRE"]),
        )
        return (make_skewed_key(max_id), name, *location, rng.choice(timestamps[:40]))

    def make_product(max_id: int) -> tuple:
        attributes = map(rng.choice, (["Mesa", "a\nb"], ["casa", " Moda", ""], "xy"))
        return (
            make_skewed_key(max_id),
            *attributes,
            make_price(),
            rng.choice(timestamps),
        )

    def make_competitor_price(max_product_id: int) -> tuple:
        return (
            make_skewed_key(max_product_id),
            rng.choice(_COMPETITORS),
            make_price(),
            rng.choice(timestamps),
        )

    def inject_nulls_and_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = [
            tuple(None if rng.random() < 0.03 else value for value in row)
            for row in rows
        ]
        rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
        return rows

    large_basket_sales = [
        (
            10_000 * customer_id + product_id,
            timestamps[customer_id],
            customer_id,
            product_id,
            "ecommerce",
            1,
            make_price(),
        )
        for customer_id in (2, 3, 4)
        for product_id in rng.sample(range(160), 110)
    ]
    tables = {
        "vendas": [make_sale(900, 30) for _ in range(1500)] + large_basket_sales,
        "clientes": [make_customer(35) for _ in range(150)],
        "produtos": [make_product(25) for _ in range(400)],
        "preco_competidores": [make_competitor_price(28) for _ in range(1200)],
        "vendas" + DELTA_SUFFIX: [make_sale(1100, 180) for _ in range(300)],
        "clientes" + DELTA_SUFFIX: [make_customer(45) for _ in range(40)],
        "produtos" + DELTA_SUFFIX: [make_product(200) for _ in range(60)],
        "preco_competidores"
        + DELTA_SUFFIX: [make_competitor_price(32) for _ in range(300)],
    }

    def make_malformed_sales(convert, edge_cases: dict[int, list]) -> list[tuple]:
        rows = [
            [convert(i, value) for i, value in enumerate(make_sale(200, 30))]
            for _ in range(400)
        ]
        for row in rows[:200]:
            column = rng.choice(list(edge_cases))
            row[column] = rng.choice(edge_cases[column])
        return [tuple(row) for row in rows]

    tables["vendas_texto"] = make_malformed_sales(
        lambda column, value: str(value),
        {
            0: ["007", " 7 ", "\t7", "  "],
            1: [
                "2024-02-30",
                "2024",
                " 2024-02-29T01:02:03.123456 ",
                "2024-01-01 24:00:00",
                "",
            ],
            5: ["+2", "2.7", "2147483648", "002", "1\n", "٣"],
            6: [
                ".5",
                "5.",
                ".",
                "1e2",
                "1.299,90",
                "99999999.995",
                "99999999.994",
                " ",
            ],
        },
    )
    tables["vendas_float"] = make_malformed_sales(
        lambda column, value: value if column in (1, 4) else float(value),
        {
            0: [math.nan, math.inf, 1.5, 1e15, 1e15 - 1, 12345678901.0],
            5: [0.5, 1.5, 2.5, 2.7, 2147483647.5, -math.inf, math.nan],
            6: [1.005, 99999999.995, 1e300, math.inf, math.nan],
        },
    )
    tables = {name: inject_nulls_and_duplicates(rows) for name, rows in tables.items()}
    costs = [
        (make_skewed_key(27), make_price(), rng.choice(timestamps)) for _ in range(600)
    ]
    return tables | {"custos_produtos": inject_nulls_and_duplicates(costs)}
