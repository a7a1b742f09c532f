"""Generate a small lead database of edge-case values. All data, including malformed text, is synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

STAMP = "etl_last_update_date"

# Each column spec is an (Arrow type, value pool) pair. The pools are small so that ties and collisions are common.
TEXT = pa.string(), [
    None,
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "NULL",
    "a||b",
    "b",
    "||",
    "é",
    "é",
    "😀\r\n'\\",
]
LONG_TEXT = pa.string(), [*TEXT[1], "x" * 40_000 + "1", "x" * 40_000 + "2"]
ID = pa.int64(), [None, -17, 0, 1, 1, 1, 2, 3, 16, 2**40]
NUMBER = pa.int32(), [None, 0, -1, 200]
DOUBLE = pa.float64(), [None, 0.0, -0.0, float("nan"), 1.5]
FLAG = pa.bool_(), [None, True, False]
MONEY = pa.decimal128(19, 4), [
    None,
    Decimal(0),
    Decimal("0.5"),
    Decimal("-120000.0001"),
]
PRICE = pa.decimal128(10, 4), MONEY[1]
DATE = pa.date32(), [None, date(1900, 1, 1), date(2024, 2, 29), date(2024, 3, 1)]
TIMESTAMP = pa.timestamp("us"), [
    None,
    datetime(2024, 1, 31, 23, 59, 59, 999999),
    datetime(2024, 2, 29, 23, 59, 59, 999999),
    datetime(2024, 3, 1),
    datetime(2024, 3, 10, 1, 30),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 2, 30, 0, 1),
    datetime(2024, 4, 1),
    datetime(2024, 5, 1),
    datetime(2024, 5, 31, 12, 0, 0, 120000),
]

LEAD_COLUMNS = {
    "lead_id": ID,
    "vendor_id": ID,
    "county_id": ID,
    **dict.fromkeys(
        [
            "lead_type",
            "lead_status",
            "first_name",
            "last_name",
            "home_phone",
            "cell_phone",
            "email",
        ],
        TEXT,
    ),
    "birth_date": DATE,
    "mortgage_amount": MONEY,
    "is_exclusive": FLAG,
    "notes": LONG_TEXT,
    "received_at": TIMESTAMP,
    STAMP: TIMESTAMP,
}
CHANGE_LOG_COLUMNS = {
    "change_id": ID,
    "batch_no": NUMBER,
    "committed_at": TIMESTAMP,
    **LEAD_COLUMNS,
}
RESPONSE_COLUMNS = {
    **dict.fromkeys(["response_id", "delivery_id", "lead_id"], ID),
    "response_type": TEXT,
    "http_status": NUMBER,
    "latency_ms": NUMBER,
    "bid_amount": MONEY,
    "buyer_ref": TEXT,
    "response_body": LONG_TEXT,
    "sent_at": TIMESTAMP,
    STAMP: TIMESTAMP,
}
ALLOCATION_COLUMNS = {
    "lead_id": ID,
    "agent_id": ID,
    "lead_level": TEXT,
    "allocation_status": TEXT,
    "price": PRICE,
    "allocated_on": DATE,
    "returned_on": DATE,
}
PHONE_ENTRY_COLUMNS = {
    **dict.fromkeys(["phone", "alt_phone", "reason", "remark"], TEXT),
    "added_on": DATE,
    "created_by": TEXT,
}
LOG_COLUMNS = {
    "log_id": ID,
    "lead_id": ID,
    "log_level": TEXT,
    "log_text": LONG_TEXT,
    "elapsed_seconds": DOUBLE,
    "logged_at": TIMESTAMP,
    STAMP: TIMESTAMP,
}
COUNTY_COLUMNS = {
    "county_id": ID,
    "county_name": TEXT,
    "state_code": TEXT,
    "utc_offset": NUMBER,
    "is_active": FLAG,
    STAMP: TIMESTAMP,
}

SOURCE_TYPES = {
    "mortgage_amount": "money",
    "bid_amount": "money",
    "buyer_ref": "sql_variant",
}

WATERMARK_FILES = {
    "lead_intake": " 2024-05-01 00:00:00 \r\n2030-01-01 00:00:00",
    "delivery_responses": "2024-03-10 02:30:00\n",
    "phone_blacklist": "2024-01-01 00:00:00.5",
    "intake_logs": "2024-02-30 00:00:00",
    "counties": "2099-01-01 00:00:00",
    "no_file": None,
    "blank": " \n2024-01-01 00:00:00",
    "year_zero": "0000-01-01 00:00:00",
    "year_one": "0001-01-01 00:00:00",
    "midnight": "2024-01-01 24:00:00",
    "leap_second": "2024-01-01 23:59:60",
    "wide_digits": "２024-01-01 00:00:00",
    "too_fine": "2024-01-01 00:00:00.1234567",
    "zoned": "2024-01-01 00:00:00Z",
}


def write_edge_case_database(
    output_dir: Path, seed: int = 1, leads: int = 40, stamped: bool = True
) -> str:
    """Write all tables to ``output_dir``. ``leads=0`` leaves data tables empty; ``stamped=False`` nulls the change column."""
    generator = _RowGenerator(random.Random(seed))
    prior, changes, current = generator.lead_tables(leads)
    tables = {
        "lead_intake_prior": (LEAD_COLUMNS, prior),
        "lead_intake_changes": (CHANGE_LOG_COLUMNS, changes),
        "lead_intake": (LEAD_COLUMNS, current),
        "delivery_responses": (
            RESPONSE_COLUMNS,
            generator.with_twins(
                RESPONSE_COLUMNS, generator.numbered(RESPONSE_COLUMNS, leads)
            ),
        ),
        "allocation_snapshots": (
            {"snapshot_no": NUMBER, **ALLOCATION_COLUMNS},
            generator.snapshots(leads),
        ),
        "phone_blacklist": (PHONE_ENTRY_COLUMNS, generator.blacklist(leads)),
        "intake_logs": (LOG_COLUMNS, generator.numbered(LOG_COLUMNS, leads)),
        "counties": (COUNTY_COLUMNS, generator.numbered(COUNTY_COLUMNS, leads // 8)),
    }
    for name, (columns, rows) in (tables | _catalog(tables)).items():
        schema = pa.schema(
            [(column, data_type) for column, (data_type, _) in columns.items()]
        )
        rows = rows if stamped else [row | {STAMP: None} for row in rows]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


class _RowGenerator:
    def __init__(self, rng: random.Random):
        self._chance = rng

    def row(self, columns: dict) -> dict:
        return {
            name: self._chance.choice(values) for name, (_, values) in columns.items()
        }

    def numbered(self, columns: dict, count: int) -> list[dict]:
        """Generate rows with unique IDs in the first column, including gaps and negative values."""
        return [
            self.row(columns) | {next(iter(columns)): (i - 3) ** 3}
            for i in range(count)
        ]

    def edited(self, row: dict, columns: dict, fixed: int = 1) -> dict:
        """Return a copy of the row with one random column resampled, excluding the first ``fixed`` columns."""
        name = self._chance.choice(list(columns)[fixed:])
        return row | {name: self.row(columns)[name]}

    def with_twins(self, columns: dict, rows: list[dict]) -> list[dict]:
        timestamp_variants = [
            row | {STAMP: self._chance.choice(TIMESTAMP[1])} for row in rows[::2]
        ]
        return (
            rows
            + rows[:1] * 9
            + timestamp_variants
            + [self.edited(row, columns) for row in rows[::3]]
        )

    def lead_tables(self, count: int) -> tuple[list[dict], list[dict], list[dict]]:
        all_leads = self.numbered(LEAD_COLUMNS, count)
        leads_by_id = {lead["lead_id"]: lead for lead in all_leads}
        changes = []
        for change_id in self._chance.sample(range(1000), 3 * count):
            lead_id = self._chance.choice([0, self._chance.choice(list(leads_by_id))])
            batch_no = self._chance.choice([2, 3, 10])
            committed_at = TIMESTAMP[1][-1] + timedelta(
                days=min(batch_no, 4) - 1, hours=self._chance.choice([-1, 0])
            )
            updated_at = self._chance.choice(
                [
                    None,
                    *(
                        committed_at - timedelta(hours=lag)
                        for lag in (0, 0, 24, 30, 48, 2000)
                    ),
                ]
            )
            leads_by_id[lead_id] = self.edited(leads_by_id[lead_id], LEAD_COLUMNS) | {
                STAMP: updated_at
            }
            changes.append(
                {
                    "change_id": change_id,
                    "batch_no": batch_no,
                    "committed_at": committed_at,
                    **leads_by_id[lead_id],
                }
            )
        current = [
            self._chance.choice(
                [lead, self.edited(lead, LEAD_COLUMNS), _with_phones_swapped(lead)]
            )
            for lead in list(leads_by_id.values())[2:]
        ]
        return (
            all_leads[: count * 3 // 4],
            changes + changes[::5] + changes[:1] * 9,
            current,
        )

    def snapshots(self, count: int) -> list[dict]:
        rows, snapshot_rows = [self.row(ALLOCATION_COLUMNS) for _ in range(count)], []
        for snapshot_no in (-1, 2, 7, 8):
            near_duplicates = [
                self.edited(row, ALLOCATION_COLUMNS, fixed=0)
                for row in rows[:1] * 6 + rows[::7]
            ]
            rows = [
                self._chance.choice(
                    [row, row, self.edited(row, ALLOCATION_COLUMNS, fixed=0)]
                )
                for row in rows
            ]
            sampled_rows = [
                row
                for row in rows + near_duplicates + rows[::6]
                if self._chance.random() < 0.85
            ]
            snapshot_rows += [
                {"snapshot_no": snapshot_no, **row} for row in sampled_rows
            ]
        return snapshot_rows

    def blacklist(self, count: int) -> list[dict]:
        colliding_rows = [
            {},
            {"phone": ""},
            {"phone": "a||b"},
            {"phone": "a", "reason": "b"},
            {"alt_phone": "a", "remark": "b"},
        ]
        rows = [self.row(PHONE_ENTRY_COLUMNS) for _ in range(count)] + (
            colliding_rows if count else []
        )
        return self.with_twins(PHONE_ENTRY_COLUMNS, rows)


def _with_phones_swapped(lead: dict) -> dict:
    return lead | {"home_phone": lead["cell_phone"], "cell_phone": lead["home_phone"]}


def _catalog(tables: dict) -> dict:
    data_tables = [
        "lead_intake",
        "delivery_responses",
        "phone_blacklist",
        "intake_logs",
        "counties",
    ]
    table_entries = [
        *[(name, "dbo") for name in data_tables],
        *[
            ("counties", "DBO"),
            ("odd [names]*", "Dbo"),
            ("hidden", "dbo"),
            ("Archived", "dbo_old"),
            ("bare ", "dbo"),
        ],
    ]
    edge_case_names = [
        "a b",
        "a-b",
        "A_B",
        "x_ y",
        "é",
        "é ²",
        "$",
        "ETL_Last_Update_Date",
    ]
    columns = [
        *[
            (t, "dbo", c, SOURCE_TYPES.get(c, "int"), n, True)
            for t in data_tables
            for n, c in enumerate(tables[t][0], 1)
        ],
        *[
            ("odd [names]*", "Dbo", name, "MONEY", position, True)
            for position, name in enumerate(edge_case_names, 1)
        ],
        *[
            ("odd [names]*", "Dbo", *old_column, False)
            for old_column in [
                ("a b", "money", 2),
                ("$", "MONEY", 1),
                ("gone", "int", 3),
            ]
        ],
        *[
            ("hidden", "dbo", "price", "money", 1, is_current)
            for is_current in (False, True)
        ],
        ("Archived", "dbo_old", STAMP, "datetime2", 1, True),
    ]
    config = [
        ("lead_intake", "lead_key", "stg_leads", False, True),
        ("delivery_responses", "reply_key", None, False, False),
        ("phone_blacklist", "number_key", "stg_numbers", False, False),
        ("intake_logs", "", "stg_logs", False, False),
        ("counties", "county_key", "stg_counties", False, True),
        ("hidden", "hidden_key", "stg_hidden", True, True),
        ("Archived", None, None, False, True),
        ("bare", "bare_key", "stg_bare", False, True),
    ]

    def build_table(rows, **column_specs) -> tuple[dict, list[dict]]:
        return column_specs, [dict(zip(column_specs, row)) for row in rows]

    identifier_columns = {"table_name": TEXT, "table_schema": TEXT}
    return {
        "source_tables": build_table(
            [(*entry, "VIEW") for entry in table_entries],
            **identifier_columns,
            table_type=TEXT,
        ),
        "source_columns": build_table(
            columns,
            **identifier_columns,
            column_name=TEXT,
            data_type=TEXT,
            ordinal_position=NUMBER,
            is_current=FLAG,
        ),
        "sync_config": build_table(
            config,
            table_name=TEXT,
            key_column=TEXT,
            target_table=TEXT,
            is_excluded=FLAG,
            is_required=FLAG,
        ),
        "watermark_files": build_table(
            WATERMARK_FILES.items(), table_name=TEXT, file_text=TEXT
        ),
    }
