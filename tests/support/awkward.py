"""Generate a small synthetic loan book covering the edge cases that the schemas allow.

Values are drawn from short lists, so ties and boundary values are common. Any value may be null, IDs and
whole rows are duplicated, and the data is skewed toward one customer, loan, installment and payment.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tests.support.rows import utc

MAX_AMOUNT = "9999999999999999.99"
# IDs that differ only in case or padding, and two whose sort order differs between UTF-8 and UTF-16.
EDGE_CASE_ID_SUFFIXES = ["1 ", "a", "A", "\uff5e", "\U0001f600"]
NAMES = [
    "Ana Marina Sol",
    "ana  marina sol",
    "Ana Marina Sole",
    "Ana Marino Sole",
    "\tAna Marína Sol\u00a0",
    "Al",
    "",
]
CITIES = [
    "san orvelo",
    " SAN ORVELO\n",
    "río-alto d.e.",
    "Rio-Alto D.E.",
    "l'isle (norte)",
    "",
    "\u2003",
]
PRODUCTS = ["Cash", "Cash", " Cash\t", "cash", "Motorbike", ""]
START_DATES = [
    "2022-11-30",
    "2023-04-30",
    "2024-01-31",
    "2024-02-29",
    "2024-09-30",
    "2024-10-01",
    "2025-03-31",
]
RECENT_START_DATES = [
    "2025-05-01",
    "2025-07-31",
    "2025-08-30",
    "2025-09-30",
    "2025-10-01",
]
DELAY_DAYS = [-400, -21, -1, 0, 0, 0, 1, 2, 3, 4, 30, 31, 61, 95]
LOAD_HOURS = [0, 0, 6, 24, 72, 78, 24 * 31]
EDGE_CASE_LOAD_TIMES = [
    utc("1970-01-01"),
    utc("1969-12-31"),
    utc("1970-01-01 00:00:00.000001"),
    utc("2025-07-01"),
]
DATE_STRINGS = [
    " 2025-10-03 ",
    "2025-02-30",
    "03/10/2025",
    "1899-12-31",
    "1900-01-01",
    "2025-10-3",
    "2025-10-03\n",
    "",
]
AMOUNT_STRINGS = [
    " 55 ",
    "55.5",
    "-0",
    "1,100.00",
    "1e3",
    "55.555",
    "55.",
    ".5",
    "+5",
    "\u0665",
    MAX_AMOUNT,
    "1" * 17,
    " ",
]
SEND_TIMES = [
    "2025-10-26 02:30:00",
    "2025-10-05 02:15:00",
    "2025-10-15 24:00:00",
    "1969-12-31 23:59:59",
    "soon",
    "",
]
TIME_ZONES = [
    "UTC",
    "Europe/Madrid",
    "Australia/Lord_Howe",
    "Asia/Kathmandu",
    "utc",
    "CET",
    "Mars/Base",
    "",
]
RISK_GRADES = [
    (1, "A", 0, "0.01", "0"),
    (2, "B", 31, "0.2", "0.1"),
    (3, "E", 181, "1", "0.5"),
    (4, "C", 31, "0.333333333", "0.05"),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the records for both deliveries, keyed by file name."""
    generator = _RecordGenerator(seed)
    customers = [generator.customer(key) for key in generator.customer_ids]
    loans = [generator.loan(key) for key in generator.loan_ids]
    installments = [
        installment for loan in loans for installment in generator.schedule(loan)
    ]
    payments = [
        version
        for key in _generate_ids("P", 500)
        for version in generator.versions(key, installments)
    ]

    tables = {}
    for name, records in {
        "customer": customers,
        "loan": loans,
        "installment": installments,
    }.items():
        tables[f"raw_{name}s"], tables[f"{name}_updates"] = generator.deliver(records)
    tables["raw_payments"], payment_updates = generator.deliver(payments)
    tables["payment_inbox"] = [
        generator.as_text(2 * i, payment) for i, payment in enumerate(payment_updates)
    ]
    tables["loan_prepayments"] = [
        generator.prepayment(i, generator.skewed(loans)) for i in range(300)
    ]
    tables["collateral_appraisals"] = [generator.appraisal(i) for i in range(200)]
    tables["risk_grades"] = RISK_GRADES
    return tables


def _generate_ids(prefix: str, count: int) -> list[str]:
    return [
        *(f"{prefix}{suffix}" for suffix in [*range(1, count), *EDGE_CASE_ID_SUFFIXES]),
        "",
    ]


class _RecordGenerator(Random):
    customer_ids = _generate_ids("C", 25)
    loan_ids = _generate_ids("L", 70)

    def mostly(self, default: object, *edge_cases: object) -> object:
        return self.choice(edge_cases) if self.random() < 0.12 else default

    def skewed(self, choices: list) -> object:
        return choices[0] if self.random() < 0.25 else self.choice(choices)

    def customer(self, key: str) -> dict:
        return {
            "customer_id": key,
            "full_name": self.choice(NAMES),
            "city": self.choice(CITIES),
            "segment": self.mostly(
                self.choice(["Mass Market", "Premium", "SME"]), " SME", "sme", ""
            ),
            "monthly_income": self.mostly(
                self.choice(["275", "274.99", "5000"]), "0", "-1", "0.01", MAX_AMOUNT
            ),
            "created_at": self.choice(["2022-01-01", "2023-06-30", "1900-01-01"]),
        }

    def loan(self, key: str) -> dict:
        return {
            "loan_id": key,
            "customer_id": self.mostly(self.skewed(self.customer_ids), "C404", "c1"),
            "origination_date": date.fromisoformat(
                self.choice(START_DATES + RECENT_START_DATES)
            ),
            "principal_amount": self.mostly(
                self.choice(["300", "1000.01"]),
                "0",
                "0.50",
                "1",
                MAX_AMOUNT,
                MAX_AMOUNT,
            ),
            "annual_rate": self.mostly(
                self.choice(["0.12", "0.333333333"]),
                "0.01",
                "0.99",
                "0.990000001",
                "24",
            ),
            "term_months": self.mostly(
                self.choice([1, 3, 3, 7, 24]), 0, -1, 360, 361, 2**40
            ),
            "loan_status": self.mostly(
                self.choice(["ACTIVE", "ACTIVE", "CLOSED", "DEFAULT"]),
                " closed",
                "SOLD",
                "",
            ),
            "product_type": self.choice(PRODUCTS),
        }

    def schedule(self, loan: dict) -> list[dict]:
        installment_count = (
            40 if loan["loan_id"] == "L1" else self.choice([0, 1, 3, 3, 8])
        )
        installment_numbers = [
            position % 8 + 1 for position in range(installment_count)
        ]
        return [
            {
                "installment_id": f"I{loan['loan_id']}/{position}",
                "loan_id": self.mostly(loan["loan_id"], "L404", "L1", loan["loan_id"]),
                "installment_number": self.mostly(number, 0, -1, 1, 99),
                "due_date": loan["origination_date"]
                + timedelta(self.mostly(round(30.4 * number), -1, 0, 30)),
                "principal_due": self.mostly(
                    "100", "0", "-20", "101", "101.01", MAX_AMOUNT
                ),
                "interest_due": self.mostly(
                    self.choice(["10", "10", "3"]), "0", "-0.01", MAX_AMOUNT
                ),
                "installment_status": self.mostly(
                    self.choice(["PAID", "PARTIAL", "LATE", "DUE"]), "late\t", "WAIVED"
                ),
            }
            for position, number in enumerate(installment_numbers)
        ]

    def versions(self, key: str, installments: list[dict]) -> list[dict]:
        installment = self.skewed(installments)
        delay = self.choice(DELAY_DAYS)
        payment_versions = []
        for _ in range(60 if key == "P1" else self.choice([1, 1, 1, 2, 4])):
            installment = self.mostly(installment, self.choice(installments))
            delay = self.mostly(delay, *DELAY_DAYS)
            payment_date = min(
                installment["due_date"] + timedelta(delay), date(2025, 10, 3)
            )
            loaded_at = utc(payment_date.isoformat()) + timedelta(
                hours=self.choice(LOAD_HOURS)
            )
            status = self.choice(["CONFIRMED"] * 4 + ["PENDING", "REVERSED"])
            payment_versions.append(
                {
                    "payment_id": key,
                    "loan_id": self.mostly(
                        installment["loan_id"],
                        installment["loan_id"],
                        "L404",
                        self.choice(self.loan_ids),
                    ),
                    "installment_id": self.mostly(
                        installment["installment_id"],
                        installment["installment_id"],
                        "I404",
                    ),
                    "payment_date": payment_date,
                    "payment_amount": self.mostly(
                        self.choice(["110", "110", "55"]),
                        "0",
                        "-5",
                        "0.01",
                        "330",
                        MAX_AMOUNT,
                    ),
                    "payment_channel": self.mostly(
                        self.choice(["WEB", "AGENT"]), "", "web", " WEB"
                    ),
                    "payment_status": self.mostly(
                        status, status, "reversed", " PENDING", ""
                    ),
                    "loaded_at": self.mostly(
                        min(loaded_at, utc("2025-09-30 18:00")), *EDGE_CASE_LOAD_TIMES
                    ),
                }
            )
        return payment_versions

    def prepayment(self, prepayment_id: int, loan: dict) -> tuple:
        prepayment_date = loan["origination_date"] + timedelta(
            self.choice([-1, 0, 1, 28, 29, 30, 31, 61, 89, 92, 200, 800])
        )
        amount = self.mostly(
            self.choice(["0.01", "50", "100", "200"]), "0", "-5", None, MAX_AMOUNT
        )
        return (
            prepayment_id,
            self.mostly(loan["loan_id"], "L404", None),
            self.mostly(prepayment_date, None),
            amount,
        )

    def appraisal(self, appraisal_id: int) -> tuple:
        asset_id = self.mostly(self.skewed(range(70)), None)
        loan_id = self.mostly(self.skewed(self.loan_ids), "L404", None)
        value = self.mostly(
            self.choice(["0", "120.55", "5000"]), "-1", None, MAX_AMOUNT
        )
        return (
            appraisal_id,
            asset_id,
            loan_id,
            "VEHICLE",
            self.mostly(self.choice(RECENT_START_DATES), None),
            value,
        )

    def deliver(self, records: list[dict]) -> tuple[list[dict], list[dict]]:
        """Split records across the two deliveries, injecting duplicates, modified versions and nulls."""
        initial, updates = [], []
        for record in records:
            for delivery in self.choice(
                [[initial]] * 6
                + [[initial, initial], [initial, updates, updates], [updates]]
            ):
                other_record = self.choice(records)
                null_column = self.mostly(None, *record)
                version = {
                    name: None if name == null_column else value
                    for name, value in record.items()
                }
                if (
                    modified_column := self.mostly(None, *list(record)[1:])
                ) is not None:
                    version[modified_column] = other_record[modified_column]
                delivery.extend([version] * self.mostly(1, 2, 3))
        self.shuffle(initial)
        return initial, updates

    def as_text(self, line_id: int, payment: dict) -> dict:
        serialized = {
            name: str(value) if isinstance(value, date | datetime | Decimal) else value
            for name, value in payment.items()
        }
        return serialized | {
            "line_id": line_id,
            "payment_date": self.mostly(serialized["payment_date"], *DATE_STRINGS),
            "payment_amount": self.mostly(
                serialized["payment_amount"], *AMOUNT_STRINGS
            ),
            "sent_at": self.choice([None, "2025-10-15 08:00:00", *SEND_TIMES]),
            "sent_zone": self.choice([None, *TIME_ZONES]),
        }
