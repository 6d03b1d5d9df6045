"""Input table schemas. Any field except a table's own id may be null."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tallyhouse.functions.money import MONEY

TEXT = StringType()
TIMESTAMP = TimestampType()


def record(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_PRICE_SCHEMA = record(amount=MONEY)
_ADDRESS_SCHEMA = record(label=TEXT)

BILLS_SCHEMA = record(
    _id=TEXT,
    type=TEXT,
    societyId=TEXT,
    billingId=TEXT,
    createdAt=TIMESTAMP,
    storedAt=TIMESTAMP,
    price=_PRICE_SCHEMA,
)

# A society is a client company.
SOCIETIES_SCHEMA = record(
    _id=TEXT,
    id=TEXT,
    name=TEXT,
    status=IntegerType(),
    createdAt=TIMESTAMP,
    sub_price=TEXT,
    fceCode=TEXT,
    salesName=TEXT,
    fullVoucher=BooleanType(),
    corporateCodes=ArrayType(TEXT),
    settings=record(
        subscriptions=ArrayType(record(name=TEXT, price=_PRICE_SCHEMA)),
        flight=record(bluebizz=TEXT, sabre=record(vendor=TEXT)),
        hotel=record(SAB=TEXT),
        config=record(ssoConnect=BooleanType()),
        amex=record(cardHolderName=TEXT),
    ),
    billings=ArrayType(
        record(
            _id=TEXT,
            raison=TEXT,
            service=TEXT,
            address=_ADDRESS_SCHEMA,
            mandatId=TEXT,
            status=TEXT,
        )
    ),
)

# Standalone billing entity records; `raison` is the legal name.
BILLINGS_SCHEMA = record(
    _id=TEXT, companyId=TEXT, status=TEXT, raison=TEXT, address=_ADDRESS_SCHEMA
)

# `society._id` is a foreign key to a company's `id`, not its `_id`.
TRIP_ITEMS_SCHEMA = record(
    _id=TEXT,
    society=record(_id=TEXT),
    type=TEXT,
    status=TEXT,
    createdAt=TIMESTAMP,
    price=_PRICE_SCHEMA,
    rateCode=TEXT,
    billId=TEXT,
)

CRM_PAGES_SCHEMA = record(page_id=LongType(), fetchedAt=TIMESTAMP, body=TEXT)

# In both logs, rows with the same id are exact duplicates.
BILL_EXPORT_SCHEMA = record(line_id=LongType(), exportedAt=TIMESTAMP, doc=TEXT)
SOCIETY_CHANGES_SCHEMA = record(
    change_id=LongType(), societyId=TEXT, op=TEXT, changedAt=TIMESTAMP, doc=TEXT
)

TABLE_SCHEMAS = {
    "bills": BILLS_SCHEMA,
    "societies": SOCIETIES_SCHEMA,
    "billings": BILLINGS_SCHEMA,
    "trip_items": TRIP_ITEMS_SCHEMA,
    "crm_pages": CRM_PAGES_SCHEMA,
    "bill_export": BILL_EXPORT_SCHEMA,
    "society_changes": SOCIETY_CHANGES_SCHEMA,
}
