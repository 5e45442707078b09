"""Generate a small, seeded dataset for all source tables in which nearly every value is an edge case.

All names, tax IDs and corrupted lines are synthetic. Values are sampled from short lists, so ties, duplicates,
cycles and boundary values are frequent. Only the key constraints guaranteed by the source systems are preserved.
"""

import random
from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from partledger.sources.schemas import INVENTORY_BALANCE, SUPPLIER_MASTER
from tests.support.tables import Row

MATERIALS = [f"M{number:02d}" for number in range(36)] + [
    "m01",
    "M01 ",
    "Ä1",
    "𝔸1",
    "～1",
]
SUPPLIERS = [f"S{number:02d}" for number in range(50)]
PLANTS = ["P1", "P1", "P2", "p1", "Unknown", "NA"]
TEXTS = [
    None,
    "",
    "  ",
    "\t",
    " ",
    "steel bolt M6 zinc",
    "Bolt, steel: m6 zinc",
    "steel bolt M6 zinc short",
]
TEXTS += ['say "hi", \\ twice\r\nover', " größe Ø5 ", " GRößE Ø5", "NA", "---"]
NUMBERS = [
    None,
    "",
    " ",
    "0",
    "-3",
    " 7 ",
    "+12",
    "10.0",
    "2.345",
    "2.355",
    "-0.005",
    "40",
    "500",
    "99999999999.995",
]
NUMBERS += ["12,5", "NaN", "1e3", "TBD", ".5", "5.", "5\n", "\t5", "٥"]
UNITS = [None, "", "EA", "EA", "KG", "ea", " EA", " "]
STATUSES = [
    None,
    "ACTIVE",
    "ACTIVE",
    "ACTIVE",
    "ACTIVE",
    "active",
    "OBSOLETE",
    "BLOCKED",
    "DISCONTINUED",
    "DELETED",
]
FLAGS = [None, "Y", "Y", "Y", "N", "y"]
NAMES = [
    None,
    "",
    " \t",
    "Acme Corp",
    " acme  corporation",
    "ACME CORP",
    "Acme Corp.",
    "Acme Corporations",
]
NAMES += [
    "Weiß Supplies",
    "WEISS SUPPLY",
    "éCorporation",
    "écorp",
    "a-corporation",
    "A-Corp",
    "Acme|US",
    "Acme",
]
AMOUNTS = [None, "0", "-4.50", "0.50", "1", "3", "12.25", "100", "99999999999.99"]
VALUES = [
    None,
    "0",
    "-20",
    "5000",
    "5000.01",
    "10000",
    "10000.50",
    "11369773.98",
    "3",
    "36.75",
]
IDLE_DAYS = [-1, 0, 30, 31, 90, 91, 180, 181, 365, 366, 900]
HISTORICAL_DATES = [
    None,
    "2019-05-05",
    "2019-05-05",
    "2021-12-31",
    "2022-01-01",
    "2024-02-29",
]
ORDER_DATES = [
    None,
    "2024-01-31",
    "2024-03-31",
    "2024-04-01",
    "2024-06-30",
    "2024-07-01",
    "2024-12-31",
    "2025-01-02",
]
TIMESTAMPS = [
    "2024-03-30 23:59:59",
    "2024-03-31 00:00:00",
    "2024-03-31 02:30:00",
    "2024-06-30 12:00:00",
]
TIMESTAMPS += [
    "2024-12-31 23:59:59.999999",
    "2025-01-01 00:00:00",
    "2025-01-02 00:00:00",
    "2025-03-31 08:00:00",
]

MATERIAL_VALUES = {
    "material_type": [
        None,
        "FERT",
        "FERT",
        "FERT",
        "HALB",
        "ROH",
        "VERP",
        "HIBE",
        "fert",
    ],
    "description": TEXTS,
    "uom": UNITS,
    "lifecycle_status": STATUSES,
    **dict.fromkeys(
        (
            "lead_time_days",
            "lot_size",
            "safety_stock",
            "reorder_point",
            "standard_cost_usd",
        ),
        NUMBERS,
    ),
    "procurement_type": [None, "E", "F", "X", "e"],
    "mrp_controller": [None, "", " ", "\t", "K1", " K1", "UNASSIGNED"],
    "hazmat_flag": FLAGS,
    "country_of_origin": [None, "NA", "DE"],
    "batch_tracking": [None, "X", "x"],
    "created_date": HISTORICAL_DATES,
}
SUPPLIER_VALUES = {
    "supplier_name": NAMES,
    "country": [None, "", "US", "US", "us", "NA", "US|"],
    "tax_id": [
        None,
        None,
        "",
        " ",
        "--",
        "t-1",
        "T1",
        "T 2",
        "t2é",
        "T3",
        "T4",
        "T5",
        "T6",
        "T7",
    ],
    "payment_terms": [None, "", "  ", "\t", "NET30"],
    "risk_category": [None, " ", "HIGH", "HIGH", "HIGH", "high", "LOW"],
    **dict.fromkeys(("certified", "single_source_flag", "active"), FLAGS),
    "created_date": HISTORICAL_DATES,
}


def generate_edge_case_tables(seed: int) -> dict[str, list[Row]]:
    """Generate rows for every source table, keyed by table name."""
    rng = _RowGenerator(seed)
    material_ids = [*MATERIALS, None, "GHOST", ""]
    snapshot_dates = [date(2023, 12, 31), date(2024, 6, 30), date(2024, 9, 30)]
    return {
        "material_master": [
            rng.row(MATERIAL_VALUES, material_id=material_id)
            for material_id in MATERIALS
        ],
        "supplier_master": [
            rng.row(SUPPLIER_VALUES, supplier_id=supplier_id)
            for supplier_id in SUPPLIERS
        ],
        "plant_material_view": rng.rows(
            60,
            material_id=[*MATERIALS, "GHOST"],
            plant=PLANTS,
            plant_specific_lead_time=[None, -1, 0, 61],
            plant_status=[None, "ACTIVE", "BLOCKED", "blocked"],
        ),
        **_generate_boms(rng),
        "purchase_order_header": [
            rng.row(
                {
                    "supplier_id": [*SUPPLIERS[:14], None, "GHOST"],
                    "po_date": ORDER_DATES,
                    "plant": [None, *PLANTS[:3]],
                    "status": [
                        None,
                        "OPEN",
                        "OPEN",
                        "CLOSED",
                        "CANCELLED",
                        "cancelled",
                    ],
                },
                po_number=po_number,
            )
            for po_number in range(70)
        ],
        "purchase_order_line": rng.rows(
            500,
            po_number=range(4, 75),
            line_number=[1, 2, 3],
            material_id=[*MATERIALS[::3], None, "GHOST"],
            quantity_ordered=[None, -2, 0, 1, 5, 5, 2_147_483_647],
            quantity_received=[None, -1, 0, 5],
            unit_price_usd=AMOUNTS,
            promised_delivery_date=ORDER_DATES,
            actual_delivery_date=ORDER_DATES,
        ),
        "inventory_balance": _generate_stock(rng, date(2024, 12, 31), material_ids),
        "inventory_history": [
            row
            for day in snapshot_dates
            for row in _generate_stock(rng, day, material_ids)
        ],
        "material_change": _generate_changes(rng),
        "plm_design": _generate_designs(rng),
        "landing_line": _generate_landed_files(rng),
    }


class _RowGenerator(random.Random):
    def row(self, choices: Mapping[str, Sequence], **overrides: object) -> Row:
        return {
            column: self.choice(options) for column, options in choices.items()
        } | overrides

    def rows(self, count: int, **choices: Sequence) -> list[Row]:
        return self.with_repeats([self.row(choices) for _ in range(count)])

    def with_repeats(self, rows: list[Row]) -> list[Row]:
        rows_with_duplicates = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))


def _generate_boms(rng: _RowGenerator) -> dict[str, list[Row]]:
    validity_values = {
        "valid_from": [
            None,
            "2024-04-01",
            "2024-12-31",
            "2025-01-01",
            *["2020-01-01"] * 8,
        ],
        "valid_to": [
            None,
            "2024-03-31",
            "2024-12-30",
            "2024-12-31",
            *["9999-12-31"] * 8,
        ],
    }
    header_values = {
        "bom_usage": [None, "3", *["1"] * 6],
        "bom_status": [None, "active", *["ACTIVE"] * 10],
        "plant": [None, *PLANTS[:3]],
        "base_quantity": [None, "0", "-1", "1", "3", "0.007"],
    }
    item_values = {
        "item_number": [10, 20, 30],
        "quantity": [None, "0", "-1.5", "0.001", "0.333", "1", "1.005", "2", "48.294"],
        "uom": UNITS,
        "scrap_factor": [None, "0", "0.050", "-1.5"],
        "is_phantom": FLAGS,
    }
    headers = []
    items = [rng.row(item_values, bom_number="HEADLESS", component_material="GHOST")]
    for bom_idx in range(60):
        parent_idx = rng.randrange(len(MATERIALS) - 6)
        headers.append(
            rng.row(
                header_values | validity_values,
                bom_number=f"B{bom_idx}",
                parent_material=MATERIALS[parent_idx],
            )
        )
        # Most components come after their parent in MATERIALS; the few that do not introduce cycles.
        components = [
            *MATERIALS[parent_idx + 1 : parent_idx + 12] * 3,
            *MATERIALS[max(parent_idx - 3, 0) : parent_idx + 1],
            None,
            "GHOST",
        ]
        for component in rng.choices(components, k=rng.randrange(5)):
            items.append(
                rng.row(
                    item_values | validity_values,
                    bom_number=f"B{bom_idx}",
                    component_material=component,
                )
            )
    return {"bom_header": headers, "bom_item": rng.with_repeats(items)}


def _generate_stock(
    rng: _RowGenerator, snapshot_date: date, material_ids: Sequence
) -> list[Row]:
    return rng.rows(
        90,
        material_id=material_ids,
        plant=[None, *PLANTS],
        storage_location=[None, "L1"],
        **dict.fromkeys(
            (
                "qty_on_hand",
                "qty_available",
                "qty_blocked",
                "qty_qc_hold",
                "unit_value_usd",
            ),
            AMOUNTS,
        ),
        total_value_usd=VALUES,
        last_movement_date=[
            None,
            *[snapshot_date - timedelta(days) for days in IDLE_DAYS],
        ],
        snapshot_date=[snapshot_date],
    )


def _generate_changes(rng: _RowGenerator) -> list[Row]:
    envelope = {
        "material_id": [*MATERIALS[::3], "NEW"],
        "changed_at": TIMESTAMPS,
        "extracted_at": TIMESTAMPS,
    }
    low_cardinality_values = {
        "description": [None, ""],
        "uom": ["EA", "EA", None],
        "standard_cost_usd": ["1", "1.00", "1.001", "x"],
    }
    changes = []
    for change_id in range(160):
        change_type = rng.choice(["I", "U", "U", "U", "D", "d"])
        payload = {} if change_type == "D" else MATERIAL_VALUES | low_cardinality_values
        changes.append(
            rng.row(envelope | payload, change_id=change_id, change_type=change_type)
        )
    return rng.with_repeats(changes)


def _generate_designs(rng: _RowGenerator) -> list[Row]:
    choices = {
        "article_no": [
            None,
            "",
            "  ",
            "plm-only",
            *MATERIALS[:30],
            *[f" {material_id.lower()} " for material_id in MATERIALS[:9]],
        ],
        "revision": [None, 1, 2, 2],
        "title": TEXTS,
        "maturity": [
            None,
            "Draft",
            "Released",
            "released",
            "Held",
            "Retired",
            "Withdrawn",
        ],
        "spec": [
            None,
            {},
            {"unit": " ea ", "hazardous": True},
            {"unit": "kg", "hazardous": False},
            {"unit": " "},
        ],
        "alternates": [
            None,
            [],
            [None, "GHOST"],
            *[rng.choices(MATERIALS, k=5) * 2 for _ in range(9)],
        ],
        "modified_at": TIMESTAMPS[:2],
    }
    return [rng.row(choices, record_id=record_id) for record_id in range(90)]


def _generate_landed_files(rng: _RowGenerator) -> list[Row]:
    rows = []
    for table, column_values in _cell_values_by_source().items():
        for file_idx in range(9):
            file_metadata = {
                "file_name": f"{table}_{file_idx}.csv",
                "source_table": table,
            }
            rows += [
                rng.row(
                    {"landed_at": TIMESTAMPS[-3:]},
                    **file_metadata,
                    line_no=line_no,
                    line_text=text,
                )
                for line_no, text in _generate_numbered_lines(
                    rng, column_values, file_idx
                )
            ]
    return rng.with_repeats(rows)


def _cell_values_by_source() -> dict[str, dict[str, list]]:
    dates = [
        None,
        "2025-01-31",
        "2025-01-31",
        "2025-02-28",
        " 2024-02-29 ",
        "2025-02-30",
        "2025-1-5",
        "0000-01-01",
    ]
    inventory_values = {
        column: dates if dtype == "date" else NUMBERS
        for column, dtype in INVENTORY_BALANCE.items()
    }
    inventory_values |= {
        "material_id": [None, *MATERIALS[:4]],
        "plant": [None, *PLANTS[:3]],
        "storage_location": [None, " "],
    }
    supplier_values = (
        dict.fromkeys(SUPPLIER_MASTER, ["7", '1,"2"', None]) | SUPPLIER_VALUES
    )
    supplier_values |= {
        "supplier_id": [None, "N1", "N2", "N3", *SUPPLIERS[:20]],
        "created_date": dates,
    }
    other_values = {
        "whole": ["1", " -2 ", None],
        "part": ["1", "2.5"],
        "day": dates[:5],
        "nothing": [None, " "],
    }
    return {
        "supplier_master": supplier_values,
        "inventory_balance": inventory_values,
        "other": other_values,
    }


def _generate_numbered_lines(
    rng: _RowGenerator, column_values: Mapping[str, list], file_idx: int
) -> list[tuple[int, str | None]]:
    """Generate numbered lines for a CSV file. The header is null in file 0, malformed in file 1 and missing in file 2."""
    columns = rng.sample(
        list(column_values), len(column_values) - file_idx % 2
    ) + rng.choices([*column_values, "extra", ""], k=file_idx % 3)
    line_count = rng.choice([0, 15, 15, 15])
    lines = [
        _format_csv_line(
            rng, [rng.choice(column_values.get(column, ["x"])) for column in columns]
        )
        for _ in range(line_count)
    ]
    lines = [_maybe_corrupt_line(rng, line) for line in lines]
    header = {0: None, 1: f'"{_format_csv_line(rng, columns)}'}.get(
        file_idx, _format_csv_line(rng, columns)
    )
    numbered_lines = list(enumerate([header, *lines], 1))
    return numbered_lines[1:] if file_idx == 2 else numbered_lines


def _format_csv_line(rng: _RowGenerator, fields: Sequence[str | None]) -> str:
    def format_field(text: str) -> str:
        should_quote = "," in text or '"' in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    return ",".join(format_field(field or "") for field in fields)


def _maybe_corrupt_line(rng: _RowGenerator, line: str) -> str | None:
    return rng.choice(
        [*[line] * 14, None, "", " ", f"{line},", f'"{line}', f'x"{line}', f'""x{line}']
    )
