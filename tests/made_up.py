"""Synthetic input rows for tests, including intentionally malformed JSON."""

from __future__ import annotations

import json
import random
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tallyhouse.sources.schemas import TABLE_SCHEMAS
from tests.helpers import arrow_table


def oid(number: int) -> str:
    """Return a document ID that includes letters so tests can exercise case sensitivity."""
    return f"abc{number:021x}"


def utc_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def price(amount: object) -> dict:
    return {"amount": None if amount is None else Decimal(str(amount))}


def company(number: int, **fields: object) -> dict:
    return {
        "_id": oid(number),
        "id": oid(number),
        "name": f"Firm {number}",
        "status": 0,
        **fields,
    }


def bill(
    number: int,
    company_number: int,
    created_at: str | datetime,
    amount: object,
    **fields,
) -> dict:
    return {
        "_id": oid(1000 + number),
        "type": "resume",
        "societyId": oid(company_number),
        "createdAt": (
            utc_timestamp(created_at) if isinstance(created_at, str) else created_at
        ),
        "price": price(amount),
        **fields,
    }


def export_line(
    line_id: int,
    number: int,
    company_number: int,
    created_date: str,
    amount: object,
    **fields,
) -> dict:
    document = {
        "_id": {"$oid": oid(1000 + number)},
        "type": "resume",
        "societyId": oid(company_number),
        "createdAt": {"$date": f"{created_date}T00:00:00Z"},
        "price": {"amount": amount},
        **fields,
    }
    exported_at = utc_timestamp("2025-12-01") + timedelta(minutes=20 * line_id)
    return {"line_id": line_id, "exportedAt": exported_at, "doc": json.dumps(document)}


def change(
    change_id: int,
    company_number: int,
    changed_at: str,
    op: str = "update",
    **fields: object,
) -> dict:
    document = (
        None
        if op == "delete"
        else json.dumps({"_id": {"$oid": oid(company_number)}, **fields})
    )
    return {
        "change_id": change_id,
        "societyId": oid(company_number),
        "op": op,
        "changedAt": utc_timestamp(changed_at),
        "doc": document,
    }


def page(page_id: int, *organisations: object) -> dict:
    return {
        "page_id": page_id,
        "body": json.dumps({"success": True, "data": organisations}),
    }


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


_N_COMPANIES = 40

_TEXTS = [
    None,
    "",
    " ",
    "nan",
    "NaN",
    "null",
    "007",
    "=1+1",
    "#note",
    " padded ",
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines",
    "carriage\r\nreturn\r",
    "+Simple +Simple +simple",
    "a\nExCluded",
    "Ze\u0301phyr 霧 🧭",
]
_NAMES = [
    "Alpha SA",
    "alpha sa ",
    "Alpho SA",
    "Alpha SAS",
    "Béta 🧭",
    "Beta",
    "ab",
    "x",
    "Gamma",
]
_AMOUNTS = [
    None,
    0,
    0.01,
    0.1,
    0.2,
    -0.3,
    149,
    149,
    149,
    -149,
    980.5,
    -980.5,
    25_000,
    50_000,
]
_BOUNDARY_TIMESTAMPS = [
    "1969-12-31T23:59:59.500000",
    "2022-10-01T00:00:00",
    "2022-10-01T00:00:00.000001",
    "2023-09-30T23:59:59.999999",
    "2024-02-29T12:00:00",
    "2024-10-01T00:00:00",
    "2025-09-01T00:00:00",
    "2025-11-15T00:00:00",
    "2025-12-15T00:00:00",
    "2026-01-01T00:00:00",
    "2100-06-30T10:00:00",
]
_BOUNDARY_INTERVALS = [
    timedelta(0),
    timedelta(minutes=10),
    *(timedelta(days=n) for n in (30, 60, 90)),
]
_CRM_DATES = [
    None,
    "",
    "soon",
    "31/12/2025",
    "2025-02-30",
    "2024-1-5",
    "2022-10-01",
    "2023-05-04 10:00:00",
    "2023-05-20",
    "2025-12-15",
    "2026-06-13",
    "2026-06-14",
    20250101,
]
_WRONG_TYPES = [None, True, 12, 1.5, "12", [], [1, [2]], {}, {"a": {"b": None}}]
_NOT_JSON = [None, "", "<html>", '{"a":', "{} {}", "{},{}", "{}]", "{'a':1}"]
_NOT_ONE_OBJECT = [*_NOT_JSON, "null", "[{}]", '"{}"']


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate tables with nulls, ties, boundary values and type mismatches.

    The data is skewed so that one hot key accounts for about a third of each table.
    """
    rng = random.Random(seed)
    bills = _generate_edge_case_bills(rng)
    return {
        "bills": bills,
        "societies": [
            _generate_edge_case_company(rng, number) for number in range(_N_COMPANIES)
        ],
        "billings": [
            {
                **_generate_edge_case_entity(rng),
                "_id": oid(500 + n),
                "companyId": _random_raw_company_id(rng),
            }
            for n in range(40)
        ],
        "trip_items": [
            _generate_edge_case_item(rng, number, bills) for number in range(450)
        ],
        "crm_pages": _generate_edge_case_pages(rng),
        "bill_export": _add_duplicates(rng, _generate_edge_case_export(rng)),
        "society_changes": _add_duplicates(rng, _generate_edge_case_changes(rng)),
    }


def _sample_skewed_index(rng: random.Random, size: int) -> int:
    return 0 if rng.random() < 1 / 3 else int(size * rng.random() ** 2)


def _random_raw_company_id(rng: random.Random) -> str | None:
    clean_id = oid(_sample_skewed_index(rng, _N_COMPANIES + 3))
    dirty_ids = [
        None,
        "",
        "junk",
        clean_id.upper(),
        clean_id.upper(),
        f"{clean_id} ",
        f"{clean_id}\n",
        clean_id[1:],
    ]
    return rng.choice(dirty_ids) if rng.random() < 0.2 else clean_id


def _random_timestamp(rng: random.Random) -> datetime:
    if rng.random() < 0.25:
        return utc_timestamp(rng.choice(_BOUNDARY_TIMESTAMPS))
    return utc_timestamp("2022-09-01") + timedelta(days=rng.uniform(0, 1230))


def _random_boundary_duration(rng: random.Random) -> timedelta:
    return rng.choice(_BOUNDARY_INTERVALS) + timedelta(
        microseconds=rng.choice([-1, 0, 1])
    )


def _generate_edge_case_bills(rng: random.Random) -> list[dict]:
    bills = [
        bill(0, 0, "2024-03-03", "9999999999999999.99"),
        bill(1, 39, "2026-02-02", 5),
    ]
    for number in range(2, 900):
        previous_bill = bills[-1]
        if number > 2 and previous_bill["createdAt"] and rng.random() < 0.4:
            amount = (previous_bill["price"] or {}).get("amount") or 0
            row = {**previous_bill, "price": price(amount * rng.choice([1, 1, -1]))}
            row["createdAt"] += _random_boundary_duration(rng)
        else:
            row = {
                "type": rng.choice(
                    [*["resume"] * 12, "Resume", "resume ", "detail", "", None]
                ),
                "societyId": _random_raw_company_id(rng),
                "billingId": rng.choice(
                    [None, oid(500 + _sample_skewed_index(rng, 45))]
                ),
                "createdAt": _random_timestamp(rng) if rng.random() < 0.97 else None,
                "storedAt": rng.choice([None, _random_timestamp(rng)]),
                "price": rng.choice([None, *map(price, _AMOUNTS)]),
            }
        bills.append({**row, "_id": oid(1000 + number)})
    rng.shuffle(bills)
    return bills


def _generate_edge_case_entity(rng: random.Random) -> dict:
    return {
        "_id": rng.choice([None, oid(500), oid(500 + rng.randrange(45))]),
        "raison": rng.choice(["Head office", rng.choice(_TEXTS)]),
        "service": rng.choice(_TEXTS),
        "address": rng.choice([None, {"label": rng.choice(_TEXTS)}]),
        "mandatId": rng.choice([None, "", f"M{rng.randrange(20)}"]),
        "status": rng.choice(
            [None, "active", "unactive", "unactive", "Unactive", "unactive "]
        ),
    }


def _random_nullable_list(
    rng: random.Random, element_factory, most: int = 4
) -> list | None:
    """Generate a random list that may be null, be empty or contain nulls."""
    elements = [
        element_factory() if rng.random() < 0.85 else None
        for _ in range(rng.randrange(most + 1))
    ]
    return elements if rng.random() < 0.85 else None


def _generate_edge_case_company(rng: random.Random, number: int) -> dict:
    def generate_subscription() -> dict:
        name = rng.choice([None, "Pro", "pro", "", "nan"])
        return {
            "name": name,
            "price": rng.choice([None, price(None), price(49), price(149)]),
        }

    settings = {
        "subscriptions": _random_nullable_list(rng, generate_subscription),
        "flight": rng.choice(
            [None, {"bluebizz": rng.choice(_TEXTS), "sabre": {"vendor": "C1"}}]
        ),
        "hotel": {"SAB": rng.choice([None, "", "C2"])},
        "config": rng.choice([None, {"ssoConnect": rng.choice([None, True, False])}]),
        "amex": {
            "cardHolderName": rng.choice([None, None, None, "", "M1", "Card", "card"])
        },
    }
    prices = ["149", " 49 ", "1e3", "1E-2", "-.5", "5.", "0.005"]
    prices += [None, "", "\t49", "74,50", "12d", "1e16"]
    return company(
        number,
        id=rng.choice([oid(number), oid(number), oid(0), None]) if number else oid(0),
        name=rng.choice(_NAMES + _TEXTS),
        status=rng.choice([0, 0, 0, 1, None]) if number else 0,
        createdAt=rng.choice([None, _random_timestamp(rng), _random_timestamp(rng)]),
        sub_price=rng.choice(prices),
        fceCode=rng.choice(_TEXTS),
        salesName=rng.choice([None, "Ana", "ana", "Bo"]),
        fullVoucher=rng.choice([None, True, False]),
        corporateCodes=_random_nullable_list(
            rng, lambda: rng.choice(["C1", "C2", 'é"'])
        ),
        settings=settings if rng.random() < 0.9 else None,
        billings=_random_nullable_list(rng, lambda: _generate_edge_case_entity(rng)),
    )


def _generate_edge_case_item(
    rng: random.Random, number: int, bills: list[dict]
) -> dict:
    linked_bill = bills[_sample_skewed_index(rng, len(bills))]
    return {
        "_id": oid(5000 + number),
        "society": rng.choice(
            [None, {"_id": None}, *[{"_id": oid(_sample_skewed_index(rng, 45))}] * 12]
        ),
        "type": rng.choice([None, "hotel", "flight", "train", "car", "boat"]),
        "status": rng.choice(
            [None, "confirmed", "confirmed", "cancelled", "Confirmed"]
        ),
        "createdAt": linked_bill["createdAt"]
        and linked_bill["createdAt"] - _random_boundary_duration(rng),
        "price": rng.choice([linked_bill["price"], price(rng.choice(_AMOUNTS))]),
        "rateCode": rng.choice([None, "", "C1", "c1", "C2", "PUBLIC"]),
        "billId": rng.choice([None, "unknown", *[linked_bill["_id"]] * 6]),
    }


def _apply_schema_drift(rng: random.Random, document: dict) -> dict:
    """Return a copy with random fields, at any depth, dropped, retyped or renamed to uppercase."""
    drifted = {}
    for key, value in document.items():
        random_draw = rng.random()
        if random_draw < 0.06:
            drifted[key] = rng.choice(_WRONG_TYPES)
        elif random_draw < 0.08:
            drifted[key.upper()] = value
        elif random_draw > 0.11:
            drifted[key] = (
                _apply_schema_drift(rng, value) if isinstance(value, dict) else value
            )
    return drifted


def _add_duplicates(rng: random.Random, records: list[dict]) -> list[dict]:
    with_duplicates = (
        records + rng.sample(records, 20) + [records[-1]] * (len(records) // 2)
    )
    rng.shuffle(with_duplicates)
    return with_duplicates


def _generate_edge_case_pages(rng: random.Random) -> list[dict]:
    def generate_organisation() -> dict:
        return _apply_schema_drift(
            rng,
            {
                "id": _sample_skewed_index(rng, 120),
                "name": rng.choice(_NAMES + _TEXTS),
                "cf_company": _random_raw_company_id(rng),
                "cf_status": rng.choice(
                    [763, "763", "755", 747, "751", "749", "999", None]
                ),
                **{
                    f"cf_{key}": rng.choice(_CRM_DATES)
                    for key in ("golive", "signature", "end")
                },
                "cf_churn": rng.choice([None, rng.choice(_CRM_DATES)]),
                "cf_award": rng.choice(
                    [0, 149, 1000, "980.50", "12k", "1.234", -5, " 7"]
                ),
                "cf_account": {
                    "id": 1,
                    "name": rng.choice(["Kim", "Kim", "kim", "", None]),
                },
            },
        )

    pages = [
        page(n, *(generate_organisation() for _ in range(rng.randrange(14))))
        for n in range(30)
    ]
    pages += [page(30, None, 3, "{}", [{}], generate_organisation()), page(31, 7)]
    pages.append(page(-1, *[{"id": 9}] * 500))
    bodies = [
        *_NOT_ONE_OBJECT,
        "{}",
        '{"data":null}',
        '{"data":{"id":1}}',
        ' {"data":"[{}]"}\n',
    ]
    pages += [{"page_id": 40 + n, "body": body} for n, body in enumerate(bodies)]
    rng.shuffle(pages)
    return pages


def _generate_edge_case_export(rng: random.Random) -> list[dict]:
    lines = [
        {**export_line(n, 0, 0, "2024-01-01", 0), "doc": doc}
        for n, doc in enumerate(_NOT_ONE_OBJECT)
    ]
    for line_id in range(20, 220):
        bill_id = oid(1000 + 880 + _sample_skewed_index(rng, 60))
        edge_case_dates = [
            "2024-01-31T23:30:00-02:00",
            "2024-01-05",
            "2024-13-01T00:00:00Z",
        ]
        dates = [_random_timestamp(rng).isoformat(), *edge_case_dates]
        document = {
            "_id": {"$oid": rng.choice([*[bill_id] * 6, bill_id.upper(), bill_id[1:]])},
            "type": rng.choice(["resume", "resume", "detail"]),
            "societyId": _random_raw_company_id(rng),
            "billingId": rng.choice(_TEXTS),
            "createdAt": {"$date": rng.choices(dates, [9, 1, 1, 1])[0]},
            "price": {
                "amount": rng.choice(
                    [*_AMOUNTS, 1.005, -2.675, 1e-7, 1e16, 10**20, "3.5"]
                )
            },
        }
        line = export_line(line_id, 0, 0, "2024-01-01", 0)
        lines.append({**line, "doc": json.dumps(_apply_schema_drift(rng, document))})
    return lines


def _generate_edge_case_changes(rng: random.Random) -> list[dict]:
    def generate_entity() -> dict:
        return _apply_schema_drift(
            rng, {"_id": {"$oid": oid(500 + rng.randrange(9))}, "raison": "R"}
        )

    def generate_subscription() -> dict:
        return _apply_schema_drift(
            rng, {"name": rng.choice(["Pro", None]), "price": {"amount": 49.5}}
        )

    changes = [
        {**change(n, n, "2025-12-10"), "doc": doc}
        for n, doc in enumerate(_NOT_ONE_OBJECT)
    ]
    for change_id in range(20, 260):
        company_number = _sample_skewed_index(rng, _N_COMPANIES + 10)
        document = {
            "_id": {"$oid": oid(company_number).upper()},
            "name": rng.choice(["Same"] * 30 + _TEXTS),
            "status": rng.choice([0, 0, 0, 0, 1, 2**40]),
            "createdAt": {"$date": "2020-02-02T02:02:02.222Z"},
            "sub_price": rng.choice(["49 €", 49, 49.0]),
            "salesName": rng.choice(["Ana", "Ana", "Ana", "Bo", None]),
            "settings": {
                "subscriptions": _random_nullable_list(
                    rng, generate_subscription, most=2
                ),
                "flight": {"sabre": {"vendor": "C1"}},
                "config": {"ssoConnect": rng.choice([True, False, "true"])},
            },
            "billings": rng.choice(
                [generate_entity(), _random_nullable_list(rng, generate_entity)]
            ),
        }
        changed_at = rng.choice(
            [_random_timestamp(rng).isoformat(), "2025-12-01", "2025-12-05"]
        )
        row = change(
            change_id,
            company_number,
            changed_at,
            rng.choice(["insert", "update", "update", "delete"]),
        )
        if row["op"] != "delete" or rng.random() < 0.3:
            row["doc"] = json.dumps(_apply_schema_drift(rng, document))
        changes.append(row)
    return changes
