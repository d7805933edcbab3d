"""Edge-case source tables covering everything their types and keys allow. All values, texts and files are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from creditloom.sources.schemas import (
    DECLARED_TYPES,
    PREVIOUS_APPLICATION,
    SOURCE_TABLES,
)
from tests.support import INF, NAN

ARROW_TYPES = {
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
ALL_TABLES = (*SOURCE_TABLES, "bureau_updates", "previous_csv_files")

HOT_APPLICANT_ID = 7
MIDNIGHT = datetime(2024, 3, 1, tzinfo=timezone.utc)

# Deliberate edge cases: near-identical strings, null markers, and values that need quoting in CSV.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "NA",
    "null",
    "é",
    "é",
    'x,"y"',
    '"',
    "b\\",
    "1\n2",
    "3\r\n4",
    "5\r",
    "🚲",
]
CODES = {
    "name_contract_status": [
        "Approved",
        "Approved",
        "Refused",
        "approved",
        "Refused ",
        "Lapsed",
        None,
    ],
    "credit_active": ["Active", "Active", "Closed", "Active ", "active", None],
    "status": ["0", "0", "1", "2", "4", "5", "C", "X", " 1", "c", "", None],
}
DAYS = [-731, -730, -485, -366, -365, -245, -180, -150, -90, -31, -30, -29, 0]


def get_arrow_schema(table_name: str) -> pa.Schema:
    return pa.schema(
        {
            column: ARROW_TYPES[data_type]
            for column, data_type in DECLARED_TYPES[table_name].items()
        }
    )


def write_tables(
    directory: Path, rows_by_table: dict[str, list[dict[str, Any]]]
) -> str:
    """Write all ten tables as Parquet. Omitted tables are empty and omitted columns are null."""
    directory.mkdir(exist_ok=True)
    for name in ALL_TABLES:
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), get_arrow_schema(name)),
            directory / f"{name}.parquet",
        )
    return str(directory)


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[dict[str, Any]]]:
    rng = random.Random(seed)

    def make_row(table: str, **overrides: Any) -> dict[str, Any]:
        return {
            name: _random_value(rng, name, data_type)
            for name, data_type in DECLARED_TYPES[table].items()
        } | overrides

    def make_rows_with_duplicates(table: str, count: int) -> list[dict[str, Any]]:
        rows = [make_row(table) for _ in range(count)]
        return rows + rows[:10] + rows[:1] * 30

    ids = rng.sample(range(-5, 85), 90)
    constant_columns = {
        "flag_paper_1": 0,
        "building_stat_1": None,
        "heating_kind": None,
        "cnt_fam_members": 2.0,
    }
    updates = [make_row("bureau_updates", update_id=i) for i in range(70)]
    return {
        "application_train": [
            make_row(
                "applications", sk_id_curr=i, target=int(i % 4 == 0), **constant_columns
            )
            for i in ids[:70]
        ],
        "application_test": [
            make_row("applications", sk_id_curr=i, employer_name=f"new {i % 3}")
            for i in ids[70:]
        ],
        "previous_application": [
            make_row("previous_application", sk_id_prev=i) for i in range(130)
        ],
        "bureau": [make_row("bureau", sk_id_bureau=i) for i in range(130)],
        "bureau_balance": make_rows_with_duplicates("bureau_balance", 300),
        "pos_cash_balance": make_rows_with_duplicates("pos_cash_balance", 250),
        "installments_payments": make_rows_with_duplicates(
            "installments_payments", 400
        ),
        "credit_card_balance": make_rows_with_duplicates("credit_card_balance", 200),
        "bureau_updates": rng.sample(updates + updates[:15], 85),
        "previous_csv_files": [
            {
                "file_id": i,
                "file_name": "same.csv",
                "received_at": MIDNIGHT,
                "csv_text": text,
            }
            for i, text in enumerate(
                [
                    None,
                    "",
                    "\n",
                    '"a,b\n1,2',
                    "\n1",
                    *(_generate_corrupt_csv(rng) for _ in range(14)),
                ]
            )
        ],
    }


def _random_value(rng: random.Random, column: str, data_type: str) -> Any:
    if column == "sk_id_curr":
        return HOT_APPLICANT_ID if rng.random() < 1 / 3 else rng.randrange(100)
    if column in ("sk_id_prev", "sk_id_bureau"):
        return 3 if rng.random() < 1 / 3 else rng.randrange(150)
    if data_type == "string":
        return rng.choice(CODES.get(column, EDGE_CASE_STRINGS))
    if data_type == "timestamp":
        return MIDNIGHT + timedelta(
            days=rng.randrange(40), microseconds=rng.choice([-1, 0, 1])
        )
    if column == "months_balance":
        return rng.choice([-96, -21, -20, -19, -4, -3, -1])
    if data_type in ("smallint", "int"):
        return rng.choice([-1, 0, 0, 1, 119, 120, 121])
    if data_type == "bigint":
        return rng.choice([None, 0, 1, -9000, 365243, rng.randrange(-20000, 0)])
    if rng.random() < 0.3:
        return rng.choice(
            [None, None, None, NAN, NAN, 0.0, 0.0, 0.0, -1.0, 365243.0, INF, -INF]
        )
    if column == "num_instalment_version":
        return rng.choice([0.0, -0.0, 1.0, 2.0])
    if column.startswith("ext_source"):
        return rng.randrange(17) / 16
    return (
        float(rng.choice(DAYS))
        if column.startswith("days_")
        else rng.choice([5e5, 1e6, *range(500, 9000, 500)])
    )


def _generate_corrupt_csv(rng: random.Random) -> str:
    """Return the contents of a deliberately corrupted CSV file."""
    header = rng.sample([*PREVIOUS_APPLICATION, "desk_no", "amt_credit"], 26)[
        : rng.choice([25, 26, 26])
    ]
    edge_case_fields = [
        "",
        "NA",
        '"NULL"',
        '""',
        "+7",
        '"12"',
        "007",
        " 1",
        "1.0",
        "1.",
        ".5",
        "1e3",
        "-2.5E-2",
        "12d",
    ]
    edge_case_fields += [
        "inf",
        "2147483648",
        "9223372036854775808",
        '"a, ""b"""',
        "back\\",
        'a"b',
        '"a"b',
        '"open',
        "٣",
    ]
    lines = [",".join(rng.choice([name, name.upper(), f'"{name}"']) for name in header)]
    for _ in range(rng.choice([0, 25, 25, 25])):
        fields = [
            (
                rng.choice(edge_case_fields)
                if rng.random() < 0.06
                else str(rng.randrange(150))
            )
            for _ in header
        ]
        line = ",".join(fields)
        lines.append(
            rng.choice(
                [line] * 12
                + ["", lines[0], lines[-1], line + ",", ",".join(fields[1:])]
            )
        )
    return rng.choice(["\n", "\r\n"]).join(lines + [""] * rng.randrange(2))
