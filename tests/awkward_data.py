"""Edge-case data for a small shop: ties, blanks, malformed values, hot keys and extreme amounts.

All names and emails are synthetic, and the invalid values are intentional.
"""

import random
from collections.abc import Callable
from datetime import date, datetime, timedelta

from tests.builders import line, order
from tillhouse.feeds import ORDER_ITEMS, ORDERS, Feed

BLANKS = [None, "", "  "]
FIRST_NAMES = [
    "ana",
    " ANA ",
    "Anna",
    "Éva",
    "ana maría",
    "Ю",
    "𝒜na",
    "x" * 300,
    'A "B", C',
]
LAST_NAMES = [
    "sol",
    "Slo",
    "SOL-MAR",
    "o'hara",
    "\tsol",
    "sol\\",
    "NULL",
    "\\N",
    "ブイ",
]
CITIES = [
    "villa",
    " VILLA",
    "Víllà",
    "Villa ",
    "new  york",
    "a\nb",
    "a\r\nb",
    "a\rb",
    "#1",
]
COUNTRIES = ["Norte", "norte ", "Ñorte", "Sur"]
SEGMENTS = ["Élite", "Élite", "elite", "ELITE", " Plus", "sin segmento"]
STATUSES = ["delivered"] * 6 + [
    "Cancelled",
    " returned",
    "CANCELADO",
    "devuelto",
    "refunded",
]
DISCOUNTS = [
    "0",
    "5",
    "15%",
    "12,5",
    "-5",
    "120",
    "999.99",
    "999.995",
    "10 %",
    "7.5\r",
    "\r",
    ".5",
]
BAD_DATES = [
    "2025-02-30",
    "0999-01-01",
    "2025-13-01",
    "20250101",
    "2025-01-01\r",
    "2025-01",
    "n/a",
]
PRODUCT_NAMES = [
    "Steel Kettle",
    "steel PAN",
    'Lamp "Nova", 2-pack',
    "Lamp 💡",
    "?!",
    "y" * 200,
]
CATEGORIES = ["Décor", "Decor", "décor ", "Toys, Games", "Tools", "sin categoría"]
QUANTITIES = ["0", "-1", "+2", " 3\r", "2.0", "two", "2147483647", "2147483648", "007"]
PRICES = [
    "0",
    "-4.50",
    "10.105",
    "+3",
    "9,99",
    "$5",
    "99999999.99",
    "99999999.995",
    "\t8\r",
    "1e2",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table in a data directory, keyed by table name."""
    generator = _ShopDataGenerator(random.Random(seed))
    orders = (
        [generator.order(200) for _ in range(450)]
        + generator.restless_order()
        + generator.email_chain()
    )
    lines = [generator.line(900, 220) for _ in range(1300)]
    for basket in range(4):
        orders.append(order(f"bulk{basket}", order_date="2025-11-20"))
        product_ids = generator.random.sample(range(150), 90 + 10 * basket)
        lines += [
            line(f"b{basket}-{p}", f"bulk{basket}", product_id=str(p))
            for p in product_ids
        ]
    return {
        "stg_orders": orders + orders[:20] + orders[:1] * 100,
        "stg_order_items": lines + lines[:30],
        "order_updates": [generator.order(240) for _ in range(120)] + orders[:10],
        "order_item_updates": [generator.line(1000, 240) for _ in range(250)]
        + lines[:10],
        "order_files": generator.files(ORDERS, lambda: generator.order(60)),
        "order_item_files": generator.files(
            ORDER_ITEMS, lambda: generator.line(200, 60)
        ),
        "report_selections": [generator.selection(i) for i in range(40)],
    }


class _ShopDataGenerator:
    def __init__(self, source: random.Random):
        self.random = source
        self.loads = [
            datetime(2025, 11, 1)
            + timedelta(days=days, hours=hours, microseconds=micros)
            for days in (0, 1, 61, 130)
            for hours, micros in ((0, 0), (0, 1), (23, 0))
        ]

    def mostly(self, default, alternatives: list, probability: float = 0.8):
        return (
            default
            if self.random.random() < probability
            else self.random.choice(alternatives + BLANKS)
        )

    def any_of(self, values: list):
        return self.mostly(self.random.choice(values), [], 0.9)

    def id(self, count: int, hot_share: float = 0.0) -> str | None:
        key = 7 if self.random.random() < hot_share else self.random.randrange(count)
        return self.mostly(str(key), [f" {key}", f"{key}  ", f"00{key}"], 0.9)

    def date(self) -> str | None:
        day = date(2024, 12, 20) + timedelta(self.random.choice([0, 300, 420, 480]))
        day += timedelta(self.random.randrange(60))
        return self.mostly(
            str(day), [f" {day.year}-{day.month}-{day.day} "] * 8 + BAD_DATES
        )

    def email(self) -> str | None:
        return self.mostly(
            f"U{self.random.randrange(300)}@x.example", ["no@x.example"] * 9, 0.4
        )

    def order(self, count: int) -> dict:
        return {
            "order_id": self.id(count),
            "customer_id": self.id(70, hot_share=0.33),
            "first_name": self.any_of(FIRST_NAMES),
            "last_name": self.mostly("Sol", LAST_NAMES, 0.4),
            "email": self.email(),
            "city": self.mostly("Villa", CITIES, 0.4),
            "country": self.any_of(COUNTRIES),
            "signup_date": self.date(),
            "segment": self.any_of(SEGMENTS),
            "order_date": self.date(),
            "status": self.any_of(STATUSES),
            "discount_pct": self.any_of(DISCOUNTS),
            "loaded_at": self.random.choice(self.loads),
        }

    def line(self, count: int, order_count: int) -> dict:
        return {
            "order_item_id": self.id(count),
            "order_id": self.id(order_count, hot_share=0.05),
            "product_id": self.id(14, hot_share=0.33),
            "product_name": self.any_of(PRODUCT_NAMES),
            "category": self.any_of(CATEGORIES),
            "quantity": self.mostly(str(self.random.randint(1, 3)), QUANTITIES),
            "unit_price": self.mostly(self.random.choice(["10.10", "28.50"]), PRICES),
            "loaded_at": self.random.choice(self.loads),
        }

    def restless_order(self) -> list[dict]:
        """Generate versions of a single order whose status changes several times a day."""
        timestamps = [
            datetime(2025, 12, 1) + timedelta(hours=3 * step) for step in range(80)
        ]
        return [
            order("restless", loaded_at=ts, status=self.random.choice("aabc"))
            for ts in timestamps
        ]

    def email_chain(self) -> list[dict]:
        """Generate orders for 30 customers, each sharing an email address with the next."""
        customer_ids = self.random.sample(range(500, 530), 30)
        return [
            order(
                f"c{i}-{offset}",
                customer_id=str(customer_id),
                email=f"{i + offset}@chain.example",
            )
            for i, customer_id in enumerate(customer_ids)
            for offset in (0, 1)
        ]

    def files(self, feed: Feed, record_factory: Callable[[], dict]) -> list[dict]:
        header = ",".join(feed.columns)
        malformed_lines = [header, "\t", ","]
        texts = ["", header, f"{header}\r\n", f"{header}\r", f"{header}\n1,2\r"]
        for first_line in (header, header, f"\ufeff{header}", header.upper(), "", "  "):
            line_ending = self.random.choice(["\n", "\r\n"])
            lines = [
                self.mostly(self.csv_line(feed, record_factory()), malformed_lines)
                for _ in range(30)
            ]
            text = line_ending.join([first_line, *(text or "" for text in lines)])
            texts.append(text + self.random.choice(["", line_ending]))
        return [
            {
                "file_id": 50 - i,
                "loaded_at": self.random.choice(self.loads),
                "csv_text": text,
            }
            for i, text in enumerate([*texts, texts[-1], texts[-1], ""])
        ]

    def csv_line(self, feed: Feed, record: dict) -> str:
        values = [(record[name] or "").replace("\n", " ") for name in feed.columns]
        values = self.random.choice(
            [values] * 8 + [values[:3], [*values, "", "surplus"]]
        )
        quote_all = self.random.random() < 0.2
        quoted_values = ['"' + value.replace('"', '""') + '"' for value in values]
        return ",".join(
            quoted_value if quote_all or set(value) & set(',"') else value
            for value, quoted_value in zip(values, quoted_values)
        )

    def selection(self, selection_id: int) -> dict:
        def sample_filter(values: list) -> list | None:
            sampled = self.random.choices([*values, None], k=self.random.randint(1, 4))
            return self.random.choice([None, None, [], sampled, sampled])

        return {
            "selection_id": selection_id,
            "segments": sample_filter(["Élite", "Plus", "elite", "sin segmento"]),
            "countries": sample_filter(["NORTE", "SUR", "", "Norte"]),
            "categories": sample_filter(
                ["Décor", "Tools", "Toys, Games", "Kitchen", "none"]
            ),
            "order_years": sample_filter([2024, 2025, 2026, 1999]),
            "statuses": sample_filter(["delivered", "cancelled", "desconocido"]),
        }
