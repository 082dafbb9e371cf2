"""Small, fully synthetic input tables with a high proportion of edge cases.

The data is skewed: one hot account has a third of the rows. Dates are sampled from a short list to
produce tied deals, zero-length periods and events exactly on period boundaries.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from renewcast import catalog
from renewcast.sources.layouts import DEALS, OPPORTUNITIES
from renewcast.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}

_EDGE_CASE_ACCOUNTS = [
    None,
    "",
    " ",
    "a1 ",
    "A1",
    'say "hi",\r\nthen\\',
    "NULL",
    "é",
    "\uffee",
    "😀",
]
_ANCHOR_TIMESTAMPS = [
    datetime(2019, 1, 31, 10),
    datetime(2020, 2, 29),
    datetime(2020, 12, 31, 23, 59, 59),
    datetime(2021, 1, 1),
    datetime(2021, 3, 14, 2, 30),
    datetime(2021, 11, 7, 1, 30),
    datetime(2022, 3, 15),
    datetime(2022, 6, 15),
    datetime(2022, 10, 1, 12, 5),
    datetime(2023, 3, 17),
    datetime(2023, 4, 1),
    datetime(2023, 8, 1, 0, 45),
]
_EVENT_TIMESTAMPS = [
    anchor - timedelta(days) for anchor in _ANCHOR_TIMESTAMPS for days in (0, 0, 30, 90)
]
_BAD_DATES = [
    "",
    " ",
    "soon",
    "2/30/2021",
    "12/31/9999",
    "44197",
    "2021-03-07\n",
    "3/7/2021 2:05 pm",
]
_TERMS = [
    "1 Year Membership",
    "12",
    "18 MONTHS",
    "3 Year Membership",
    " 6 Months ",
    "48.0",
    "0",
    "2",
]
_EDGE_CASE_TERMS = [None, "", "1 month", "18months", "84 Months", "6 months membership"]
_EDGE_CASE_NUMBERS = ["1,234", "-4", "45%", "$ 7", " 2.50 ", "0", None]


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to Parquet using an input table's schema. Missing fields are written as null."""
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


class _TestDataGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def mostly(self, common_values, rare_values, rare_share: float = 0.2):
        return self.random.choice(
            rare_values if self.random.random() < rare_share else common_values
        )

    def with_repeats(self, row_factory, count: int) -> list[dict]:
        rows = [row_factory() for _ in range(count)]
        rows += self.random.sample(rows, count // 10) + rows[:1] * 30
        self.random.shuffle(rows)
        return rows

    def account(self, among: int = 90) -> str | None:
        account_id = self.mostly([f"a{i}" for i in range(among)], _EDGE_CASE_ACCOUNTS)
        return self.mostly([account_id], ["hot"], 1 / 3)

    def date(self, missing_share: float = 0.05) -> str | None:
        ts = self.random.choice(_EVENT_TIMESTAMPS)
        us_date = f"{ts.month}/{ts.day}/{ts.year}"
        date_strings = [
            f"{ts:%F}",
            f"{ts:%F %T}",
            f" {us_date} ",
            f"{us_date} {ts:%-I:%M %p}",
        ]
        return self.mostly(
            [self.mostly(date_strings, _BAD_DATES, 0.04)], [None], missing_share
        )

    def deal(self) -> dict:
        areas = ["Tax", "tax", "Family", " "]
        statuses = [catalog.STATUS_CHURNED, *catalog.OPEN_STATUSES]
        return {
            "deal_id": self.mostly([f"d{self.random.randrange(500)}"], [None], 0.05),
            "account_id": self.account(),
            "opportunity_id": self.mostly(["o1", "o2"], [None], 0.04),
            "deal_name": self.mostly(
                ["Firm"], [None, "On the WaitList", 'Two\nlines, "quoted"']
            ),
            "membership_type": self.mostly(
                ["New", "Renewal", "Upgrade"], [None, "no value", *statuses]
            ),
            "membership_length": self.mostly(
                _TERMS, [*_EDGE_CASE_TERMS, *catalog.TERM_PLACEHOLDERS]
            ),
            "installments": self.mostly(["12", "24.0"], [None, "many"]),
            "area_1": self.mostly(areas, [None]),
            **{f"area_{i}": self.mostly([None], areas, 0.1) for i in range(2, 6)},
            **{name: self.date() for name in DEALS.date_columns},
        }

    def opportunity(self) -> dict:
        other_stages = [None, "deal", catalog.STAGE_PROSPECT, *catalog.FUNNEL_STAGES]
        return {
            **{
                name: self.date(missing_share=0.4)
                for name in OPPORTUNITIES.date_columns
            },
            "created": self.date(),
            "contact_id": self.mostly(["c1", "c2"], [None], 0.05),
            "account_id": self.account(among=85),
            "stage": self.mostly(
                [catalog.STAGE_WON, catalog.STAGE_LOST], other_stages, 0.3
            ),
            "lead_source": self.mostly(
                catalog.LEAD_SOURCES[:6], [None, "campaign", " SAVE", ""]
            ),
            "n_opportunities": self.mostly(["1"], [None, "1.0"]),
            "opportunity_id": self.mostly(
                [f"o{self.random.randrange(900)}"], [None], 0.05
            ),
        }

    def usage(self) -> dict:
        def generate_measure() -> str | None:
            valid_value = self.mostly(
                [str(self.random.randrange(12))], _EDGE_CASE_NUMBERS
            )
            return self.mostly(
                [valid_value], ["Yes", "", "1e3", "2.", "٣", "--1"], 0.005
            )

        return {
            "account_id": self.account(among=95),
            "login_name": self.mostly(["kim", "Kim", "lee"], [None, ""]),
            "matched": self.date(),
            **{name: generate_measure() for name in catalog.MEASURES},
            "source_file": "usage.csv",
            "exported_at": self.random.choice(
                [*_ANCHOR_TIMESTAMPS, datetime(2023, 1, 1)]
            ),
        }

    def updates(self, count: int) -> list[dict]:
        update_ids = iter(range(count))

        def generate_update() -> dict:
            exported_at = datetime(2023, 6, 16 + self.random.randrange(4), 2)
            metadata = {"update_id": next(update_ids), "exported_at": exported_at}
            deal_id = self.mostly([f"d{self.random.randrange(60)}"], [None], 0.05)
            return (
                self.deal()
                | metadata
                | {"deal_id": deal_id, "is_deleted": self.mostly([False], [True])}
            )

        return self.with_repeats(generate_update, count)

    def weights(self) -> list[dict]:
        models = {
            1: {"no_such_feature": 3.0},
            2: {"intercept": -900.0, "stage_deal": 5000.0, "responses": float("nan")},
            7: {
                name: self.random.uniform(-3, 3)
                for name in ("intercept", *catalog.FEATURES[1:])
            },
        }
        models[7] |= {
            "has_login": float("-inf"),
            "Intercept": 50.0,
            "oppty_count": 50.0,
        }
        return [
            {"model_id": model_id, "feature": feature, "weight": weight}
            for model_id, weights in models.items()
            for feature, weight in weights.items()
        ]


def build_column_sheet() -> list[dict]:
    """Build a column reference covering the whole feature table, with one incorrect title."""
    titles = catalog.TERM_COLUMNS | catalog.SOURCE_COLUMNS | catalog.STAGE_COLUMNS
    titles["src_campaign"] = "Campaign"
    return [
        {
            "column_name": name,
            "title": titles.get(name, name),
            "column_role": "any",
            "ordinal": i,
        }
        for i, name in enumerate(catalog.FEATURE_TABLE_COLUMNS, start=1)
    ]


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    """Generate and write every input table except ``export_files``."""
    generator = _TestDataGenerator(seed)
    tables = {
        "deals": generator.with_repeats(generator.deal, 500),
        "opportunities": generator.with_repeats(generator.opportunity, 700),
        "activity": generator.with_repeats(generator.usage, 1500),
        "deal_updates": generator.updates(120),
        "model_weights": generator.weights(),
        "column_reference": build_column_sheet(),
    }
    for name, rows in tables.items():
        write_rows(output_dir / f"{name}.parquet", name, rows)
