"""Small synthetic input tables with a high proportion of edge cases."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

from tests.builders import (
    BYTE_ORDER_MARK,
    NO_BREAK_SPACE,
    START_TIME,
    csv_line,
    customer,
    delivered,
    make_zip,
)
from tierhouse.plans.subscribers import (
    ADD_ON_COLUMNS,
    CATEGORICAL_COLUMNS,
    CHARGE_COLUMNS,
    COLUMNS,
    NUMERIC_TYPES,
)

# Synthetic, deliberately malformed test values.
_EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " Yes ",
    "yes",
    "\tNo",
    f"No{NO_BREAK_SPACE}",
    "a,b",
    "x\\",
    "null",
]
_EDGE_CASE_STRINGS += [
    "Che\N{COMBINING GRAVE ACCENT}que",
    "Chèque",
    "CHÈQUE",
    "\U0001f600",
    "\N{FULLWIDTH TILDE}",
]
_EDGE_CASE_NUMBERS = [
    None,
    "",
    "  ",
    "n/a",
    "NaN",
    "Infinity",
    "$9.50",
    "9,50",
    "950E-2",
    "1e999",
    "1d",
]
_EDGE_CASE_NUMBERS += [
    "12.7",
    "-0.5",
    "-1.5",
    ".5",
    "5.",
    ".",
    "+7",
    "007",
    "-0",
    " 12 ",
    "\t3",
    "0x1A",
]
_EDGE_CASE_NUMBERS += [
    "2147483647.9",
    "2147483648",
    "-2147483648",
    "0.99999999999999999999",
    "1_0",
    "١٢",
]


class _EdgeCaseRowGenerator:
    """Generates random rows with frequent edge-case values, ties and duplicate keys."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick(self, typical: list, edge_cases: list, edge_case_rate: float = 0.25):
        return self.random.choice(
            edge_cases if self.random.random() < edge_case_rate else typical
        )

    def customer_id(self) -> str | None:
        return self.pick(
            [f"C{i}" for i in range(90)],
            [None, "", " ", " C1 ", "c1"] + ["HOT"] * 9,
            0.5,
        )

    def categories(self) -> dict:
        row = {
            name: self.pick(["Yes", "No"], _EDGE_CASE_STRINGS, 0.15)
            for name in CATEGORICAL_COLUMNS
        }
        return row | {
            "churn": self.pick(
                ["Yes", "No"], [" YES ", "no ", "\tYes", "Pending", None]
            )
        }

    def moment(self) -> datetime:
        days = self.random.choice([-31, 0, 30, 31, 59, 91, 151, 152, 200])
        return START_TIME + timedelta(
            days=days, microseconds=self.random.choice([-1, 0, 1, 3_600_000_000])
        )

    def bronze(self) -> dict:
        numeric_values = {
            name: self.pick(["0", "1", "24"], _EDGE_CASE_NUMBERS)
            for name in NUMERIC_TYPES
        }
        return delivered(self.customer_id(), **self.categories(), **numeric_values)

    def silver(self, customerid: str) -> dict:
        charges = [19.99, 50.0, 50.0, 70.25], [0.0, -0.0, -5.0, 900.0]
        return customer(
            customerid,
            **self.categories(),
            seniorcitizen=self.pick([0, 1], [None, 2]),
            tenure=self.pick([0, 1, 11, 12, 60], [999]),
            monthlycharges=self.pick(*charges),
            totalcharges=self.pick(*charges),
        )

    def change(self, change_id: int) -> dict:
        row = self.silver(self.customer_id()) | {
            "tenure": self.pick([0, 7], [None, -1], 0.1)
        }
        row |= {
            name: self.pick([row[name]], [None, math.nan], 0.1)
            for name in CHARGE_COLUMNS
        }
        timestamps = {
            "changed_at": self.pick([self.moment()], [None], 0.05),
            "received_at": self.moment(),
        }
        return (
            row
            | timestamps
            | {"change_id": change_id, "is_delete": self.pick([False], [True])}
        )

    def csv_text(self, custom_header: bool) -> str | None:
        columns = list(COLUMNS)
        if custom_header:
            columns = self.random.sample(
                [*columns, "", "Extra", "extra ", " TENURE", '"Churn"'], 18
            )
        header = ",".join(columns)
        lines = [
            csv_line(self.bronze()) for _ in range(self.random.choice([0, 1, 2, 30]))
        ]
        lines = [
            self.pick([line], ["", "  ", header, "a,b", line + ",", '"",1', ","])
            for line in lines
        ]
        newline = self.random.choice(["\n", "\r\n"])
        prefix = self.pick(
            [""], [BYTE_ORDER_MARK, newline, f"{BYTE_ORDER_MARK}  {newline}"], 0.5
        )
        text = (
            prefix + newline.join([header, *lines]) + self.random.choice([newline, ""])
        )
        return self.pick(
            [text], [None, "", " \n", BYTE_ORDER_MARK, "a,b\nTRUE,9999999999\nfalse,1"]
        )

    def files(self, own_headers: bool) -> list[dict]:
        texts = [self.csv_text(own_headers) for _ in range(30)]
        texts += self.random.choices(texts, k=12)
        return [
            {
                "file_id": 2**33 * (i - 3),
                "file_name": "x.csv",
                "received_at": self.moment(),
                "csv_text": text,
            }
            for i, text in enumerate(texts)
        ]

    def order_line(self) -> dict:
        keys = {
            name: self.pick([1, 2, 3], [None, 9])
            for name in ("l_partkey", "l_suppkey", "l_linenumber")
        }
        measure_columns = ("l_quantity", "l_extendedprice", "l_discount")
        measures = {
            name: self.pick([0.0, 2.0], [None, math.nan, -1.0])
            for name in measure_columns
        }
        ship_date = self.pick([START_TIME, START_TIME + timedelta(days=1)], [None])
        return (
            keys
            | measures
            | {"l_orderkey": self.pick([1, 2, 3], [9]), "l_shipdate": ship_date}
        )

    def served(self, columns: tuple[str, ...]) -> list[dict]:
        rows = (
            tuple(self.pick(["Yes", "No"], _EDGE_CASE_STRINGS) for _ in columns)
            for _ in range(12)
        )
        return [dict(zip(columns, row, strict=True)) for row in dict.fromkeys(rows)]

    def rule(self, rule_id: int) -> dict:
        bounds = [None, math.nan, 0.0, 11.5, 60.0]
        return {
            "rule_id": rule_id,
            "target_column": self.pick(
                ["gender", "churn", "issenior", *NUMERIC_TYPES], [None, "Gender"]
            ),
            "rule_kind": self.pick(
                ["not_null", "unique", "between", "one_of"], [None, "UNIQUE"], 0.1
            ),
            "low_bound": self.random.choice(bounds),
            "high_bound": self.random.choice(bounds),
            "allowed_values": self.random.choice(
                [None, [], [None], ["Yes", None], ["Yes", "No", ""]]
            ),
        }

    def tables(self) -> dict[str, list[dict]]:
        bronze = [self.bronze() for _ in range(400)]
        changes = [self.change(2**40 - i) for i in range(400)]
        extracts = self.files(own_headers=False)
        archives = [
            {
                "archive_id": file["file_id"],
                "received_at": START_TIME,
                "zip_bytes": make_zip(("x.csv", file["csv_text"] or "")),
            }
            for file in extracts
        ]
        return {
            "landing_archives": archives,
            "raw_extracts": extracts,
            "reseller_extracts": self.files(own_headers=True),
            "bronze_subscribers": bronze + self.random.choices(bronze, k=60) + [{}],
            "silver_subscribers": [
                self.silver(key)
                for key in ["", "HOT", *(f"C{n}" for n in range(20, 131))]
            ],
            "subscriber_changes": changes
            + self.random.choices(changes, k=60)
            + changes[:1] * 100,
            "served_contracts": self.served(("contract", "paperlessbilling")),
            "served_services": self.served(("internetservice", *ADD_ON_COLUMNS)),
            "served_payments": self.served(("paymentmethod",)),
            "quality_rules": [self.rule(rule_id) for rule_id in range(120)],
            "lineitem": [self.order_line() for _ in range(300)],
            "orders": [{"o_orderkey": key} for key in (1, 2, 3)],
            "part": [{"p_partkey": key} for key in (1, 2, 3)],
            "supplier": [{"s_suppkey": key} for key in (1, 2, 3)],
        }


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate small input tables covering the edge cases their data contracts allow."""
    return _EdgeCaseRowGenerator(seed).tables()
