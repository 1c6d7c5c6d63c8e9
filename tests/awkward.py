"""Small synthetic versions of all input tables, with frequent nulls, ties, duplicates, hot keys and malformed text."""

import json
import math
from datetime import datetime
from random import Random

from tests.support import day

CITIES = ["Velmünd", "Velmünd", "velmünd", "St. Anna/Nord", ""]
DISTRICTS = [
    "Kern",
    "Kern",
    "Kern",
    "kern ",
    "Kerm",
    "Höhe",
    "HÃ¶he",
    "A,B",
    'Die "Au"',
    "🍜",
    "Ｋ",
    "",
]
CATEGORIES = [
    "Bar",
    "Bar",
    "Bar",
    "",
    "",
    "BAR",
    "Park",
    "Bus Stop",
    "a`b.c",
    "postal_code",
    "🍜",
    "Ｋ",
    None,
]
NAMES = [
    "Zum  Anker",
    " zum anker",
    "ZUM ANKER",
    "Ölmühle",
    "ölmühle",
    "No. 1",
    "  ",
    "",
    None,
]
CENTER_POINTS = [
    (46.2, -31.4),
    (46.2, -31.4),
    (-50.0, 180.0),
    (78.2, 15.6),
    (0.0, 0.0),
    (89.999, 0.0),
]
INVALID_COORDINATES = [
    (None, 1.0),
    (1.0, None),
    (math.nan, 0.0),
    (-999.0, -999.0),
    (90.001, 0.0),
]
REWRITE_RULES = {
    "Ã¶": "ö",
    "^ +| +$": "",
    "Ker[mn]": "Kern",
    r"(A|o)\.": "$1\\",
    "(": "x",
    "": "x",
    None: "Höhe",
}
CODES = range(-2, 70)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for `append_input_tables`. Where duplicates are allowed, one row is about a third of the table."""
    gen = _RowGenerator(seed)
    tables_allowing_duplicates = {
        "postal_pages": [(key, "url", gen.time(), gen.page()) for key in range(14)],
        "csv_files": [gen.csv_file(key) for key in range(60)],
        "venue_responses": [
            (key, gen.code(), *gen.point(), gen.time(), gen.body())
            for key in range(260)
        ],
        "rent_reports": [
            (key, *gen.district(), gen.rent(), gen.time()) for key in range(300)
        ],
        "venues": [
            (key, *gen.venue(), gen.or_null(gen.time())) for key in range(-5, 900)
        ],
        "venue_changes": [gen.change(key) for key in range(300)],
        "address_lookups": [(key, gen.address(), gen.time()) for key in range(150)],
    }
    return {
        name: gen.with_copies(rows) for name, rows in tables_allowing_duplicates.items()
    } | {
        "name_rules": [gen.rule(key) for key in range(60)],
        "postal_areas": [
            (code, gen.or_null(gen.choice(CITIES)), *gen.point()) for code in CODES[1:]
        ],
        "district_codes": [
            (3 * key, *gen.district(), gen.or_null(gen.code())) for key in range(160)
        ],
        "gazetteer": [gen.entry(key) for key in range(40)],
        "saved_centroids": [
            (cluster, category, gen.choice([0.0, 0.25, 0.5, 1.0, math.nan, -math.inf]))
            for cluster in range(5)
            for category in ("Bar", "", "Park", "Unseen")
        ],
    }


class _RowGenerator(Random):
    def or_null(self, value: object) -> object:
        return None if self.random() < 0.08 else value

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        all_rows = (
            rows
            + self.choices(rows, k=len(rows) // 10)
            + [self.choice(rows)] * (len(rows) // 2)
        )
        return self.sample(all_rows, len(all_rows))

    def time(self) -> datetime:
        return day(self.choice([0, 30.9999999, 31, 100, 365]))

    def code(self) -> int:
        return 1 if self.random() < 0.3 else self.choice(CODES)

    def district(self) -> tuple:
        return self.or_null(self.choice(CITIES)), self.or_null(self.choice(DISTRICTS))

    def rent(self) -> float | None:
        return self.choice(
            [
                None,
                math.nan,
                math.inf,
                0.0,
                -3.5,
                *[self.randrange(800, 2500) / 100] * 12,
            ]
        )

    def point(self) -> tuple:
        if self.random() < 0.08:
            return self.choice(INVALID_COORDINATES)
        latitude, longitude = self.choice(CENTER_POINTS)
        stddev = self.choice([0, 0, 0.0005, 0.002, 0.002, 0.01, 0.05])
        longitude += self.gauss(0, stddev)
        return min(latitude + self.gauss(0, stddev), 90.0), longitude - 360 * (
            longitude > 180
        )

    def venue(self) -> tuple:
        return (
            self.choice(NAMES),
            *self.point(),
            self.choice(CATEGORIES),
            self.or_null(self.code()),
        )

    def change(self, key: int) -> tuple:
        kind = self.choice(["upsert", "upsert", "delete", "Upsert"])
        return (
            key,
            self.choice([7, self.randrange(1000), self.randrange(40)]),
            kind,
            *self.venue(),
            self.time(),
        )

    def entry(self, key: int) -> tuple:
        names = self.or_null(self.choice(DISTRICTS)), self.choice(
            ["XA", "xa ", "XB", "", None]
        )
        return key, *names, self.choice([1, 2, None]), *self.point()

    def address(self) -> str | None:
        return self.or_null(
            self.choice(DISTRICTS).upper()
            + self.choice([", XA", " ,xb ", ",", "", ",XA,"])
        )

    def body(self) -> str | None:
        def make_item() -> dict:
            latitude, longitude = (
                None if value != value else value for value in self.point()
            )
            venue = {"id": self.choice(NAMES), "name": self.choice(NAMES)}
            venue["location"] = {"lat": latitude, "lng": longitude}
            venue["categories"] = [{"name": self.choice(CATEGORIES)}]
            return {"venue": venue}

        items = [make_item() for _ in range(self.choice([0, 1, 2, 2, 4, 9, 101]))]
        payload = json.dumps({"response": {"groups": [{"items": items}]}})
        return self.choice(
            [None, "", payload[:-1], payload + "}", "[]", *[payload] * 12]
        )

    def page(self) -> str | None:
        def make_place_rows() -> str:
            point = "/".join(
                f"{value:.4f}" for value in self.point() if value is not None
            )
            return f"<tr><td rowspan=2>1<td> {self.choice(CITIES)}<td>0{self.code()}<tr><TD colspan=5>&nbsp;{point}"

        rows_html = "".join(make_place_rows() for _ in range(self.randrange(16)))
        return self.or_null(
            "<table></table>" * 2
            + f"<table><tr><th><th>Place<th>Code{rows_html}<tr><td>end</table>"
        )

    def csv_file(self, key: int) -> tuple:
        kind = self.choice(["rent", "bridge"])

        def make_line() -> str:
            value = self.rent() if kind == "rent" else self.code()
            name = '"' + self.choice(DISTRICTS).replace('"', '""') + '"'
            edge_cases = [
                "",
                name,
                f"{name},n/a",
                f"{name},{value},",
                f"Kern, {value} ",
            ]
            return self.choice(edge_cases + [f"{name},{value}"] * 6)

        lines = [
            "\N{BYTE ORDER MARK}name,value",
            *(make_line() for _ in range(self.randrange(25))),
        ]
        text = self.choice(["\n", "\r\n"]).join(lines)
        return (
            key,
            kind,
            f"{kind} {self.randrange(12)}",
            self.choice(CITIES),
            self.time(),
            self.or_null(text),
        )

    def rule(self, key: int) -> tuple:
        rule_type = self.choice(
            ["place", "rent_before", "rent_after", "bridge", "bridge", "venue"]
        )
        pattern, replacement = self.choice(list(REWRITE_RULES.items()))
        file_id = self.choice([None, self.randrange(60)])
        return (
            key,
            rule_type,
            file_id,
            pattern,
            replacement,
            self.or_null(self.randrange(9)),
            self.or_null(self.randrange(9)),
        )
