"""Raw and staging schemas for the four lending entities, and their allowed values."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
COUNT = LongType()
DAY = DateType()
INSTANT = TimestampType()
FLAG = BooleanType()
RATE = DecimalType(18, 9)
MONEY = DecimalType(18, 2)
MONEY_DUE = DecimalType(19, 2)
MONEY_TOTAL = DecimalType(28, 2)

# The codes and limits that the lender's systems allow.
SEGMENTS = ("Mass Market", "Premium", "SME")
LOAN_STATUSES = ("ACTIVE", "CLOSED", "DEFAULT")
INSTALLMENT_STATUSES = ("PAID", "PARTIAL", "LATE", "DUE")
UNSETTLED_STATUSES = ("LATE", "DUE", "PARTIAL")
PAYMENT_STATUSES = ("CONFIRMED", "PENDING", "REVERSED")
MIN_RATE = Decimal("0.01")
MAX_RATE = Decimal("0.99")
MAX_TERM_MONTHS = 360


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def column_types(schema: StructType) -> dict[str, DataType]:
    """Map each column name in a schema to its data type."""
    return {field.name: field.dataType for field in schema}


class SchemaMismatch(ValueError):
    """Raised when the columns or types of a dataset don't match its declared schema."""


def validate_schema(actual: StructType, expected: StructType, source: str) -> None:
    """Raise :class:`SchemaMismatch` on missing or extra columns or mismatched types. Column order is ignored."""
    actual_types = column_types(actual)
    expected_types = column_types(expected)
    errors = [
        f"{name} is missing" for name in expected_types if name not in actual_types
    ]
    errors += [
        f"{name} is not declared" for name in actual_types if name not in expected_types
    ]
    errors += [
        f"{name} is {actual_types[name].simpleString()}, not {expected_type.simpleString()}"
        for name, expected_type in expected_types.items()
        if actual_types.get(name, expected_type) != expected_type
    ]
    if errors:
        raise SchemaMismatch(f"{source}: {'; '.join(errors)}")


@dataclass(frozen=True, eq=False, repr=False)
class Entity:
    """A record type and its schemas. ``amount`` names the raw column used for monetary totals.

    If a daily mart aggregates these records, ``dated_by`` names the date column used to partition them by month.
    """

    name: str
    raw: StructType
    staged: StructType
    amount: str
    dated_by: str | None = None

    @property
    def key(self) -> str:
        """The primary key column, unique and non-null once staged."""
        return self.raw.names[0]

    @property
    def staged_amount(self) -> str:
        """The staged column that holds a row's monetary amount."""
        return "total_due" if "total_due" in self.staged.names else self.amount

    def __repr__(self) -> str:
        return self.name


_CUSTOMER = dict(
    customer_id=TEXT,
    full_name=TEXT,
    city=TEXT,
    segment=TEXT,
    monthly_income=MONEY,
    created_at=DAY,
)
_LOAN = dict(
    loan_id=TEXT,
    customer_id=TEXT,
    origination_date=DAY,
    principal_amount=MONEY,
    annual_rate=RATE,
    term_months=COUNT,
    loan_status=TEXT,
    product_type=TEXT,
)
_INSTALLMENT = dict(
    installment_id=TEXT,
    loan_id=TEXT,
    installment_number=COUNT,
    due_date=DAY,
    principal_due=MONEY,
    interest_due=MONEY,
    installment_status=TEXT,
)
_PAYMENT = dict(
    payment_id=TEXT,
    loan_id=TEXT,
    installment_id=TEXT,
    payment_date=DAY,
    payment_amount=MONEY,
    payment_channel=TEXT,
    payment_status=TEXT,
)

CUSTOMERS = Entity(
    "customers",
    raw=columns(**_CUSTOMER),
    staged=columns(**_CUSTOMER, is_valid=FLAG, loaded_at=INSTANT),
    amount="monthly_income",
)
LOANS = Entity(
    "loans",
    raw=columns(**_LOAN),
    staged=columns(**_LOAN, loan_cohort=TEXT, is_valid=FLAG, loaded_at=INSTANT),
    amount="principal_amount",
    dated_by="origination_date",
)
INSTALLMENTS = Entity(
    "installments",
    raw=columns(**_INSTALLMENT),
    staged=columns(
        **_INSTALLMENT, total_due=MONEY_DUE, is_valid=FLAG, loaded_at=INSTANT
    ),
    amount="principal_due",
)
PAYMENTS = Entity(
    "payments",
    raw=columns(**_PAYMENT, loaded_at=INSTANT),
    staged=columns(
        **_PAYMENT,
        raw_loaded_at=INSTANT,
        has_null_channel=FLAG,
        is_reversed=FLAG,
        is_pending=FLAG,
        loaded_at=INSTANT,
    ),
    amount="payment_amount",
    dated_by="payment_date",
)

ENTITIES = (CUSTOMERS, LOANS, INSTALLMENTS, PAYMENTS)
# These sources have no change timestamp, so each delivery is staged in full instead of from a watermark.
MASTER_DATA = (CUSTOMERS, LOANS, INSTALLMENTS)

# The payment columns other than the primary key and load timestamp.
PAYMENT_VALUES = tuple(_PAYMENT)[1:]

PAYMENT_INBOX = columns(
    line_id=COUNT, **dict.fromkeys(_PAYMENT, TEXT), sent_at=TEXT, sent_zone=TEXT
)

# Tables from other departments, keyed by file name. They are not part of any delivery and are read in place.
SIDE_TABLES = {
    "loan_prepayments": columns(
        prepayment_id=COUNT, loan_id=TEXT, prepaid_on=DAY, prepaid_amount=MONEY
    ),
    "risk_grades": columns(
        rule_id=COUNT,
        grade=TEXT,
        min_days_late=COUNT,
        unsecured_rate=RATE,
        secured_rate=RATE,
    ),
    "collateral_appraisals": columns(
        appraisal_id=COUNT,
        collateral_id=COUNT,
        loan_id=TEXT,
        collateral_type=TEXT,
        appraised_on=DAY,
        appraised_value=MONEY,
    ),
}
