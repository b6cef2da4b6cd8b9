"""Small synthetic input tables for the tests.

Each table has a signal for the models to learn, plus edge cases: nulls and NaN, exact duplicates, a skewed key that
holds a third of the rows, constant and very short series, ties, and deliberately malformed or hard-to-parse text.
"""

import datetime as dt
from collections.abc import Mapping, Sequence
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.sources.tables import SCHEMAS

EDGE_CASE_STRINGS = [
    "",
    " padded ",
    'say "hi", twice',
    "naïve café",
    "it's 100% ${x}",
    "back\\slash.dot",
    "two\nlines",
]


class SyntheticDataGenerator:
    """Generate test data with one method per table, each returning a list of rows in schema column order."""

    def __init__(self, seed: int) -> None:
        self.rng = np.random.default_rng(seed)

    def pick(self, options: Sequence):
        return options[self.rng.integers(len(options))]

    def whole(self, low: int, high: int) -> int:
        return int(self.rng.integers(low, high + 1))

    def noisy(self, mean: float, stddev: float, decimals: int = 2) -> float:
        return round(float(self.rng.normal(mean, stddev)), decimals)

    def chance(self, probability: float) -> bool:
        return bool(self.rng.random() < probability)

    def gappy(self, value, missing_rate: float = 0.05):
        if not self.chance(missing_rate):
            return value
        return self.pick([None, float("nan")]) if isinstance(value, float) else None

    def hot(self, value, hot_value):
        return hot_value if self.chance(1 / 3) else value

    def with_copies(self, rows: list) -> list:
        return (
            rows
            + [self.pick(rows) for _ in range(len(rows) // 20)]
            + [rows[0]] * (len(rows) // 2)
        )

    def invoice_lines(self) -> list:
        product_types = ["MUGS", "LAMP", "CUSHION", "CARDS", "CLOCK", "TOTE"]
        start = dt.datetime(2024, 1, 5, 9)
        rows = []
        for invoice in range(500):
            customer_id = self.gappy(self.hot(self.whole(1, 90), 1), 0.1)
            timestamp = start + dt.timedelta(
                days=4 * self.whole(0, 50), minutes=self.whole(0, 500)
            )
            category = (customer_id or 0) % 6
            country = self.gappy(self.hot(self.pick(["Eastland", "Westland"]), "Home"))
            items = self.hot(
                [10 * category + self.whole(0, 9) for _ in range(self.whole(1, 6))]
                + [invoice % 60],
                [0, 1],
            )
            for item in range(70) if invoice == 7 else items:
                name = f"{self.pick(['RED', 'BLUE'])} OAK {product_types[item // 10 % 6]} {item}CM"
                description = self.gappy(
                    self.pick([*EDGE_CASE_STRINGS, "check", " ?? "])
                    if self.chance(0.05)
                    else name
                )
                quantity = self.pick([1, 1, 2, 2, 6, 12, 12, 24, 0, -3])
                price = (
                    self.pick([0.0, -1.0])
                    if self.chance(0.03)
                    else 0.5 * (1 + item % 7)
                )
                invoice_no = ("C" if invoice % 40 == 39 else "") + str(1000 + invoice)
                rows.append(
                    (
                        invoice_no,
                        f"P{item}",
                        description,
                        quantity,
                        timestamp,
                        price,
                        customer_id,
                        country,
                    )
                )
        for customer_id, stock_code in enumerate(
            ["POST", "p1", "M", "gift_0001_10", "LONE", "TWIN", "TWIN", "TWIN"], 200
        ):
            rows.append(
                (
                    f"A{customer_id}",
                    stock_code,
                    "ODD ONE",
                    customer_id,
                    start,
                    2.0,
                    customer_id,
                    "Home",
                )
            )
        return self.with_copies(rows)

    def web_sessions(self) -> list:
        pages = ["/home", "/Home", "/shop", "/café", "/cart", "/a > b", ""]
        rows = []
        for visit in range(500):
            hits = [
                self.gappy(
                    (
                        self.gappy(hit_number),
                        self.pick(["PAGE", "PAGE", "EVENT"]),
                        self.gappy((self.pick(pages),)),
                    )
                )
                for hit_number in self.rng.permutation(self.whole(0, 7)).tolist()
            ]
            variant, page = self.pick(
                [("control", "old_page"), ("treatment", "new_page")] * 9
                + [("control", "new_page")]
            )
            converted = self.chance(0.3 if variant == "treatment" else 0.2)
            totals = (
                (len(hits), 1, self.whole(1, 90) * 250_000)
                if converted
                else (len(hits), None, None)
            )
            rows.append(
                (
                    f"{self.hot(self.whole(2, 300), 1):019}",
                    visit // 2,
                    self.whole(1, 5),
                    f"20240{6 + visit % 2}{self.whole(10, 19)}",
                    self.gappy(totals),
                    self.gappy(
                        (
                            "ads.example",
                            self.gappy(self.pick(["organic", "Organic", "cpc", ""])),
                        )
                    ),
                    self.gappy((self.gappy(variant), self.gappy(page))),
                    self.gappy(hits),
                )
            )
        return self.with_copies(rows)

    def subscribers(self) -> list:
        rows = []
        for subscriber_id in range(1_200):
            contract, mean_lifetime = self.pick(
                [("Month-to-month", 14), ("One year", 70), ("Two year", 200)]
            )
            internet_service = self.pick(["DSL", "Fiber optic", "No"])
            payment_method = self.pick(
                [
                    "Electronic check",
                    "electronic check",
                    "Mailed check",
                    "Card (it's auto.)",
                ]
            )
            charge = self.hot(self.whole(300, 2400) / 20, 70.0)
            lifetime = int(self.rng.exponential(mean_lifetime * 70 / charge))
            censoring_time = self.whole(0, 72)
            tenure = min(lifetime, censoring_time)
            flags = [self.gappy(self.pick(["Yes", "No"])) for _ in range(10)]
            total = (
                self.pick([" ", None, "n/a", "NaN", "-5"])
                if self.chance(0.05)
                else f"{tenure * charge:.2f}"
            )
            rows.append(
                (
                    f"{subscriber_id:05}-X",
                    self.gappy(self.pick(["Female", "Male"])),
                    self.whole(0, 1),
                    *flags[:2],
                    tenure,
                    self.pick(["Yes", "Yes", "No"]),
                    flags[2],
                    internet_service,
                    *flags[3:9],
                    "Trial" if subscriber_id < 3 else contract,
                    flags[9],
                    "Barter" if subscriber_id == 9 else self.gappy(payment_method),
                    charge,
                    total,
                    (
                        "Unknown"
                        if subscriber_id == 11
                        else self.gappy("Yes" if lifetime <= censoring_time else "No")
                    ),
                )
            )
        return rows

    def card_transactions(self) -> list:
        rows = []
        for transaction_id in range(1, 701):
            is_fraud = transaction_id % 14 == 1
            features = [
                self.noisy(
                    4 * is_fraud * (-1) ** dim, (2 - dim / 16) * (1 + is_fraud), 3
                )
                for dim in range(28)
            ]
            elapsed = float(self.whole(0, 172_799))
            amount = self.pick([0.0, -1.0, *[self.whole(1, 90_000) / 100] * 20])
            if transaction_id % 3 == 0 and not is_fraud:
                elapsed = 60.0
                features = [0.25] * 28
                amount = 9.99
            rows.append((transaction_id, elapsed, *features, amount, int(is_fraud)))
        return [*rows, (701, *rows[0][1:])]

    def loan_applications(self) -> list:
        rows = []
        for application_id in range(1, 901):
            credit_quality = self.rng.random()
            credit = 500.0 * self.hot(self.whole(100, 2_000), 500)
            scores = [
                self.gappy(
                    float(np.clip(self.noisy(credit_quality, 0.15), 0, 1)), missing_rate
                )
                for missing_rate in (0.5, 0.02, 0.15)
            ]
            rows.append(
                (
                    application_id,
                    self.gappy(int(self.chance(0.7 * (1 - credit_quality) ** 2)), 0.1),
                    dt.date(2024, self.whole(1, 12), self.whole(1, 28)),
                    self.pick(["Cash loans", "Revolving"]),
                    self.gappy(self.pick(EDGE_CASE_STRINGS)),
                    self.gappy(self.pick(["Degree", "School"])),
                    (
                        "Rare"
                        if application_id == 1
                        else self.gappy(self.pick(["Cook", "cook", "other"]), 0.3)
                    ),
                    self.whole(0, 3),
                    1e9 if application_id == 2 else 500.0 * self.whole(100, 600),
                    credit,
                    self.gappy(credit / self.whole(10, 30)),
                    self.gappy(0.9 * credit + self.whole(0, 9)),
                    -self.whole(7_500, 25_000),
                    self.hot(-self.whole(0, 9_000), 999_999),
                    None,
                    1,
                    self.gappy(self.whole(1, 3)),
                    *scores,
                )
            )
        return rows

    def loan_performance(self) -> list:
        rows = []
        for loan_id in range(500):
            borrower_id = self.gappy(self.hot(self.whole(1, 950), 3))
            origination_month = self.whole(0, 30)
            num_months = self.whole(1, 14)
            delinquency = 0
            for month in range(num_months):
                delinquency = (
                    delinquency + 1 if self.chance(0.7 if delinquency else 0.12) else 0
                )
                code = (
                    self.pick(["01", "01", "09", "03", None])
                    if month == num_months - 1 or self.chance(0.01)
                    else None
                )
                date = dt.date(
                    2020 + (origination_month + month) // 12,
                    (origination_month + month) % 12 + 1,
                    1,
                )
                if not self.chance(0.05):
                    rows.append(
                        (
                            f"L;{loan_id}",
                            borrower_id,
                            date,
                            self.gappy(1e7 / (month + 3)),
                            self.gappy(float(delinquency)),
                            code,
                        )
                    )
        return self.with_copies(rows)

    def stock_history(self) -> list:
        rows = []
        for symbol, length in {
            "A": 280,
            "B&C": 280,
            "a": 280,
            "D": 200,
            "É": 140,
            "FLAT": 280,
            "G": 280,
            "H": 2,
        }.items():
            prices = 50 * np.exp(np.cumsum(self.rng.normal(0.003, 0.02, length)))
            for lag, price in enumerate(prices[::-1].round(2).tolist()):
                price, volume = (
                    (12.3, 700)
                    if symbol == "FLAT"
                    else (price, self.whole(1, 9_000) * 100)
                )
                date = dt.date(2024, 6, 28) - dt.timedelta(days=4 * lag + lag % 3)
                rows.append(
                    (
                        symbol,
                        date,
                        self.gappy(0.0 if self.chance(0.01) else price, 0.02),
                        self.gappy(volume, 0.02),
                    )
                )
        return self.with_copies(rows)

    def station_entries(self) -> list:
        rows = [
            (9, "Tiny", dt.date(2024, 1, 1), "U", 5),
            (8, "Unknown", dt.date(2024, 1, 1), "U", None),
        ]
        for station, baseline in enumerate([4_000, 900, 150, 2_000]):
            for day in range(560):
                date = dt.date(2023, 1, 1) + dt.timedelta(days=day)
                multiplier = (0.5 if date.weekday() > 4 else 1) * (
                    1 + day / 3_000 + 0.1 * np.sin(day / 58.1)
                )
                rides = (
                    baseline
                    if station == 3
                    else int(baseline * multiplier * self.noisy(1, 0.03, 4))
                )
                if station == 1 and (200 < day < 275 or self.chance(0.04)):
                    continue
                rides = (
                    self.pick([0, 6 * rides, None])
                    if station == 1 and self.chance(0.03)
                    else rides
                )
                rows += [
                    (
                        station,
                        "Stop",
                        date,
                        "U" if day % 45 == 10 else "W",
                        rides and rides + offset,
                    )
                    for offset in range(1 + (station == 0 and day % 50 == 0))
                ]
        return self.with_copies(rows)

    def station_weather(self) -> list:
        rows = []
        for station, day in product(range(4), range(-3, 562)):
            readings = (
                self.noisy(55, 15),
                max(self.noisy(-0.2, 0.3), 0.0),
                self.noisy(9, 3),
                self.whole(30, 95),
            )
            date = dt.date(2023, 1, 1) + dt.timedelta(days=day)
            if not (station == 2 and (day < 30 or 500 < day < 515)):
                rows.append((station, date, *map(self.gappy, readings), "Clear"))
        return self.with_copies(rows)

    def case_reports(self) -> list:
        locations = [
            ("NATION_0", "North"),
            ("NATION_ 0*", "South, upper"),
            (" NATION_1", None),
            ("NATION_7", ""),
            ("Vessel", "Deck"),
        ]
        rows = []
        for report_id in range(900):
            country, province = self.hot(self.pick(locations), locations[0])
            day = self.whole(0, 59)
            date = dt.date(2024, 2, 1) + dt.timedelta(days=day)
            raw_date = (
                self.pick(["31/02/2024", "n/a", "", "2024-2-3"])
                if self.chance(0.03)
                else date.strftime(self.pick(["%Y-%m-%d", "%d/%m/%Y"]))
            )
            totals = [
                self.gappy(max(0, day * rate + self.whole(-9, 9)))
                for rate in (15, 1, 6)
            ]
            population = self.gappy(self.pick([400_000] * 20 + [0]))
            rows.append(
                (
                    report_id,
                    country,
                    province,
                    self.gappy(10.5),
                    population,
                    raw_date,
                    *totals,
                    dt.datetime(2024, 4, 1),
                )
            )
        return rows

    def area_indicators(self) -> list:
        settings = [
            ("H", "sr2", "Y", 10),
            ("L", "cr", "Y", 10),
            ("L", "%", "N", 10),
            ("O", "n", "Y", 10),
            (None,) * 4,
        ]
        files = ["legacy_all.csv", "a.csv", "B été+1.csv", "_c:d.csv"]
        areas = {
            "N1": "Nation",
            "N2": "Nation",
            "H1": "Health board",
            "Z1": "Zone",
            "Z2": "Zone",
            "Z3": "Zone",
        }
        rows = []
        for indicator, filenames in enumerate(
            [files[:2], files[1:3], files[:1], files[3:], files[1:2]]
        ):
            combinations = [
                (f, a, y, q)
                for f in filenames
                for a in areas
                for y in (2020, 2021, 2022)
                for q in ("Total", "1", "5")
            ]
            for filename, area, year, quintile in combinations:
                rate = self.noisy(50, 8, 5)
                measures = [
                    self.gappy(value)
                    for value in (float(self.whole(0, 30)), rate, rate - 4, rate + 4)
                ]
                if not self.chance(0.1):
                    rows.append(
                        (
                            indicator,
                            area,
                            areas[area],
                            year,
                            quintile,
                            *measures,
                            *settings[indicator],
                            filename,
                        )
                    )
        return self.with_copies(rows)

    def qc_log(self) -> list:
        lines = [
            "\ufeffserial,rig,product",
            "",
            "# note",
            'U1,"R',
            ",".join(["x"] * 3_000),
        ]
        for serial in range(600):
            time = (
                f"3/{self.whole(9, 10)}/2024 {self.whole(1, 3)}:{self.whole(0, 5)}0:00"
            )
            time = (
                self.pick(["2/30/2024 8:00:00", "3/9/2024 24:00:00", "3/9/24 8:00:00"])
                if self.chance(0.03)
                else time
            )
            product = self.pick(["A", "A", " B ", "c/dé", "STEADY", ""])
            reading = (
                90.0
                if product == "STEADY"
                else self.noisy(95 + 1.5 * (" 3:" in time), 1 + 3 * self.chance(0.03))
            )
            reading = (
                self.pick(["ERR", "NaN", "1e3", "5.", "-400.5"])
                if self.chance(0.05)
                else reading
            )
            lines.append(
                ",".join(
                    [
                        f"U{serial}",
                        "R",
                        product,
                        "early",
                        "L",
                        time,
                        *["1"] * 58,
                        "9470",
                        f" {reading}",
                    ]
                )
            )
        return [
            (f"run_{index % 3}.log", index // 3 + 1, line)
            for index, line in enumerate(lines)
        ]

    def homes(self) -> list:
        district_names = [
            "Old Town",
            "old  town ",
            "Côte-Nord",
            "Hill 9",
            "",
            " ",
            "Quay",
            None,
        ]
        rows = []
        for home_id in range(1, 901):
            district = self.hot(self.whole(0, 7), 0)
            coordinates = [
                self.noisy(centre + 0.03 * district, 0.006, 5)
                for centre in (-0.1, -0.05)
            ]
            lot_area, quality, year_built, living_area = self.hot(
                (
                    int(self.rng.lognormal(9, 0.6)),
                    self.whole(2, 10),
                    self.whole(1900, 2020),
                    self.whole(500, 3_000),
                ),
                (9_000, 6, 1990, 1_500),
            )
            garage_cars = self.whole(0, 3)
            price = round(
                900 * living_area**0.6 * np.exp(0.12 * quality + self.noisy(0, 0.1)), -3
            )
            grades = [
                self.gappy(
                    self.pick(["Po", "Fa", "TA", "TA", "Gd", "Ex", "??"]), missing_rate
                )
                for missing_rate in (0.05, 0.05, 0.9)
            ]
            rows.append(
                (
                    home_id,
                    f"Lane {home_id}" if home_id < 6 else district_names[district],
                    *[self.gappy(x, 0.02) for x in self.hot(coordinates, [0.0, 0.0])],
                    (
                        "Hut"
                        if home_id == 1
                        else self.pick(["Detached", "Terrace", "Flat"])
                    ),
                    self.gappy(self.pick([-1.0, *[lot_area // 130 * 1.0] * 9]), 0.2),
                    lot_area,
                    quality,
                    self.whole(3, 9),
                    year_built,
                    8 if home_id == 2 else living_area,
                    self.whole(400, 1_500),
                    self.gappy(self.whole(0, 1_200)),
                    self.gappy(garage_cars),
                    self.gappy(250 * garage_cars + self.whole(0, 60)),
                    *grades,
                    self.pick(["Y", "Y", "N"]),
                    "Mains",
                    self.gappy(
                        self.pick(["deck, fence", " fireplace ,deck", "sundeck", ""])
                    ),
                    0.0 if home_id in (1, 2) else self.gappy(price, 0.2),
                )
            )
        return rows

    def documents(self) -> list:
        vocabulary = "the running runners generously connected Connection ponies caresses rather Straße été ab 12 a".split()
        rows = [
            (0, None, None, "web", 0),
            (1, "", "en", "web", 0),
            (2, "İstanbul 😀 www.example.org 3.5! <b", None, "web", 0),
        ]
        for doc_id in range(3, 320):
            words = [self.pick(vocabulary) for _ in range(self.whole(1, 40))] + [
                "splendid"
            ] * self.chance(0.8 if doc_id % 2 else 0.1)
            words += ["solely"] * (doc_id % 2) + [
                '<a href="x">\nlinked</a>,'
            ] * self.chance(0.3)
            rows.append(
                (
                    doc_id,
                    " ".join(words),
                    self.hot(self.pick(["de", "fr"]), "en"),
                    "web",
                    0,
                )
            )
        return rows

    def labels(self) -> list:
        return [(doc_id, self.gappy(doc_id % 2), 0) for doc_id in range(330)]

    def pages(self) -> list:
        pages = [
            None,
            "",
            '<P>One &amp;amp; <B>two</b><br/>three<p>\n Four \t<div>out</div><a HREF="/a?x=1&amp;y=2">t</a>',
            '<script>var t="<p>no</p>";</script><!-- <p>no</p> --><style>p{}</style><p> </p><p>yes&nbsp;</p>',
            "<ul><li><p>in list</li>after<a name=n>x</a><a href=''>e</a><a href=/b>b</a><a href=/b>b</a></ul>",
            '<article><p><b>open</article>tail<p>cut off <a href="/c">here</a> <a href="/unfini',
        ]
        return [
            (page_id, "https://example.org/", page)
            for page_id, page in enumerate(pages)
        ]

    def events(self) -> list:
        event_types = ["click", "VIEW", "purchase error", "other"]
        start = dt.datetime(2024, 3, 9, 2, 30)
        return self.with_copies(
            [
                (
                    event_id,
                    self.gappy(start + dt.timedelta(hours=self.whole(0, 99))),
                    1,
                    self.gappy(self.pick(event_types)),
                    self.gappy(self.noisy(5, 3)),
                    self.pick(
                        [f'{{"k": {self.whole(-5, 99)}}}', "{}", "not json", None]
                    ),
                )
                for event_id in range(300)
            ]
        )

    def embeddings(self) -> list:
        vectors = [
            (
                n,
                [self.noisy(3 * (dim == n % 3), 0.6) for dim in range(6)],
                self.gappy(n % 3),
            )
            for n in range(200)
        ]
        return [*vectors, (200, None, 1), (201, [1.0], 1), (202, [None] * 6, 2)]

    def region(self) -> list:
        return [(key, f"REGION_{key}") for key in range(2)]

    def nation(self) -> list:
        return [(key, f"NATION_{key}", key % 2) for key in range(8)]

    def customer(self) -> list:
        return [
            (
                key,
                "C",
                self.gappy(key % 9),
                0.0,
                self.gappy(self.pick(["AUTO", "HOME"])),
            )
            for key in range(120)
        ]

    def part(self) -> list:
        names = ["small red bolt", "gear", "hot rod", None]
        types = ["PROMO  X-1", "", None]
        return [
            (
                key,
                self.pick(names),
                self.pick(["Brand#12", "none"]),
                self.pick(types),
                self.whole(-1, 12),
                self.gappy(self.noisy(900, 900)),
            )
            for key in range(40)
        ]

    def orders(self) -> list:
        return [
            (
                key,
                self.gappy(self.hot(self.whole(0, 130), 5)),
                self.gappy(self.pick("FO")),
                self.gappy(100.0 * self.whole(1, 20)),
                self.gappy(
                    dt.datetime(2000, 1, 1) + dt.timedelta(days=self.whole(0, 800))
                ),
                self.gappy(self.pick(["1-URGENT", "5-LOW"])),
            )
            for key in range(400)
        ]

    def lineitem(self) -> list:
        return self.with_copies(
            [
                (
                    self.whole(0, 410),
                    self.gappy(self.whole(0, 42)),
                    1,
                    1,
                    self.gappy(float(self.whole(-2, 50))),
                    self.noisy(500, 300),
                    self.gappy(self.whole(0, 9) / 100),
                    0.0,
                    self.gappy(self.pick("ANRX")),
                    self.pick("FO"),
                    self.gappy(
                        dt.datetime(2000, 1, 1) + dt.timedelta(days=self.whole(0, 800))
                    ),
                )
                for _ in range(600)
            ]
        )


def to_arrow_table(table_name: str, rows: Sequence[Sequence]) -> pa.Table:
    """Convert rows to an Arrow table with the named table's schema. Requires an active Spark session."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write each table to a Parquet file and return the output directory."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(to_arrow_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def write_synthetic_tables(output_dir: Path, seed: int = 1) -> str:
    """Write all synthetic tables as Parquet files and return the output directory."""
    return write_tables(
        output_dir,
        {name: getattr(SyntheticDataGenerator(seed), name)() for name in SCHEMAS},
    )
