"""Factories for small test tables. Records have valid defaults that tests can override."""

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StructField,
    StructType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from loanbook.book import Book
from loanbook.schemas import (
    CUSTOMERS,
    ENTITIES,
    INSTALLMENTS,
    LOANS,
    PAYMENT_INBOX,
    SIDE_TABLES,
)
from loanbook.staging.layer import stage_book

FILE_SCHEMAS = {
    **{f"raw_{entity.name}": entity.raw for entity in ENTITIES},
    "customer_updates": CUSTOMERS.raw,
    "loan_updates": LOANS.raw,
    "installment_updates": INSTALLMENTS.raw,
    "payment_inbox": PAYMENT_INBOX,
    **SIDE_TABLES,
}


def customer(customer_id="C1", **values) -> dict:
    return {
        "customer_id": customer_id,
        "full_name": "Ada Example",
        "city": "Northtown",
        "segment": "Premium",
        "monthly_income": 1000,
        "created_at": "2024-01-01",
    } | values


def loan(loan_id="L1", **values) -> dict:
    return {
        "loan_id": loan_id,
        "customer_id": "C1",
        "origination_date": "2025-01-15",
        "principal_amount": 1200,
        "annual_rate": "0.12",
        "term_months": 12,
        "loan_status": "ACTIVE",
        "product_type": "Cash",
    } | values


def make_installment(installment_id="I1", **values) -> dict:
    return {
        "installment_id": installment_id,
        "loan_id": "L1",
        "installment_number": 1,
        "due_date": "2025-02-15",
        "principal_due": 100,
        "interest_due": 10,
        "installment_status": "DUE",
    } | values


def make_payment(payment_id="P1", **values) -> dict:
    return {
        "payment_id": payment_id,
        "loan_id": "L1",
        "installment_id": "I1",
        "payment_date": "2025-02-15",
        "payment_amount": 110,
        "payment_channel": "WEB",
        "payment_status": "CONFIRMED",
        "loaded_at": "2025-02-16",
    } | values


def make_inbox_line(line_id=1, **values) -> dict:
    metadata = {
        "line_id": line_id,
        "sent_at": "2025-10-15 12:00:00",
        "sent_zone": "UTC",
    }
    return make_payment(f"P{line_id}", payment_amount="110.00") | metadata | values


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def create_arrow_table(
    schema: StructType, records: Iterable[Mapping | tuple]
) -> pa.Table:
    """Build a typed Arrow table from records. Dates, UTC timestamps and decimals may be given as strings."""
    parsers = {DateType: date.fromisoformat, TimestampType: utc, DecimalType: Decimal}

    def parse_value(field: StructField, value: object) -> object:
        parser = parsers.get(type(field.dataType))
        return parser(value) if parser and isinstance(value, str | int) else value

    record_dicts = (
        record if isinstance(record, Mapping) else dict(zip(schema.names, record))
        for record in records
    )
    rows = [
        {field.name: parse_value(field, record[field.name]) for field in schema}
        for record in record_dicts
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType | str, records: Iterable[Mapping | tuple]
) -> DataFrame:
    schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, records), schema)


def raw_book(spark: SparkSession, **records: list[dict]) -> Book:
    """Build a raw book from ``customers``, ``loans``, etc. Each table defaults to one valid record."""
    defaults = {
        "customers": [customer()],
        "loans": [loan()],
        "installments": [make_installment()],
        "payments": [make_payment()],
    }
    return Book(
        lambda entity: create_df(spark, entity.raw, (defaults | records)[entity.name])
    )


def staged_book(spark: SparkSession, **records: list[dict]) -> Book:
    return stage_book(raw_book(spark, **records))


def write_input_files(folder: Path, **records: list[dict]) -> str:
    """Write Parquet files for both deliveries and the side tables. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in FILE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, records.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def collect_records(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, *columns: str) -> dict:
    """Collect ``columns`` keyed by the DataFrame's first column: a scalar for one column, a tuple for several."""
    records = collect_records(df)
    values_by_key = {
        record[df.columns[0]]: tuple(record[name] for name in columns)
        for record in records
    }
    assert len(values_by_key) == len(records), "the first column repeats"
    return {
        key: values if len(columns) > 1 else values[0]
        for key, values in values_by_key.items()
    }
