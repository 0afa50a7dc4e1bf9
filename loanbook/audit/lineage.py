"""Row-level lineage from raw to staging, so that no row is silently dropped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.book import Book
from loanbook.functions.dates import EPOCH
from loanbook.functions.money import or_zero, total
from loanbook.functions.text import concat_flag_names
from loanbook.operators.changes import union_all
from loanbook.operators.joins import join_with_parent_flag, lookup, filter_with_parent
from loanbook.operators.ranking import first_by_precedence
from loanbook.schemas import CUSTOMERS, ENTITIES, INSTALLMENTS, LOANS, PAYMENTS, Entity
from loanbook.staging.customers import deduplicate_customers, customer_validity_rules
from loanbook.staging.installments import (
    deduplicate_installments,
    is_within_loan_term,
    installment_validity_rules,
    loan_terms,
)
from loanbook.staging.loans import deduplicate_loans, loan_validity_rules
from loanbook.staging.payments import (
    has_positive_amount,
    known_installment_ids,
    is_loaded_after,
)
from loanbook.staging.validity import is_valid


def _is_false_or_null(condition: Column) -> Column:
    return ~F.coalesce(condition, F.lit(False))


def quarantined_rows(raw: Book) -> DataFrame:
    """Return one row per failed validation rule for each invalid staged row, with the failure reason."""

    def get_rule_violations(
        entity: Entity, deduplicated_df: DataFrame, rules: dict[str, Column]
    ) -> DataFrame:
        reasons = [
            F.when(F.col(name).isNull(), "missing")
            .when(_is_false_or_null(condition), "bad_value")
            .alias(name)
            for name, condition in rules.items()
        ]
        return (
            deduplicated_df.filter(_is_false_or_null(is_valid(rules)))
            .select(
                F.lit(entity.name).alias("entity"),
                F.col(entity.key).alias("row_id"),
                *reasons
            )
            .unpivot(["entity", "row_id"], list(rules), "column_name", "reason")
            .filter(F.col("reason").isNotNull())
        )

    return union_all(
        [
            get_rule_violations(
                CUSTOMERS,
                deduplicate_customers(raw.customers),
                customer_validity_rules(),
            ),
            get_rule_violations(
                LOANS, deduplicate_loans(raw.loans), loan_validity_rules()
            ),
            get_rule_violations(
                INSTALLMENTS,
                deduplicate_installments(raw.installments, raw.loans),
                installment_validity_rules(),
            ),
        ]
    )


def get_dropped_rows(raw: Book, entity: Entity) -> DataFrame:
    """Return the full raw rows that staging filters out, each with the first matching ``reason``."""
    reason = F.when(F.col(entity.key).isNull(), "null_id")
    df = raw[entity]
    if entity is INSTALLMENTS:
        terms = loan_terms(raw.loans)
        unmatched_df = lookup(
            df,
            terms,
            "loan_id",
            "left_anti",
            where=is_within_loan_term() & F.col(entity.key).isNotNull(),
        )
        max_terms = terms.groupBy("loan_id").agg(
            F.max("term_months").alias("term_months")
        )
        df = join_with_parent_flag(unmatched_df, max_terms, "loan_id", "is_known")
        reason = (
            reason.when(~F.col("is_known"), "unknown_loan")
            .when(
                _is_false_or_null(F.col("installment_number") <= F.col("term_months")),
                "outside_term",
            )
            .otherwise("before_origination")
        )
    elif entity is PAYMENTS:
        df = join_with_parent_flag(
            df, known_installment_ids(raw.installments), "installment_id", "is_known"
        )
        reason = (
            reason.when(_is_false_or_null(has_positive_amount()), "bad_amount")
            .when(~F.col("is_known"), "unknown_installment")
            .when(_is_false_or_null(is_loaded_after(EPOCH)), "below_mark")
        )
    return df.select(*entity.raw.names, reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def count_dropped(dropped_df: DataFrame, entity: Entity) -> DataFrame:
    """Count the rows from :func:`get_dropped_rows` by id and reason."""
    return dropped_df.groupBy(
        F.lit(entity.name).alias("entity"), F.col(entity.key).alias("row_id"), "reason"
    ).agg(F.count("*").alias("row_count"))


def duplicate_key_conflicts(raw: Book) -> DataFrame:
    """Find duplicate keys in the raw tables and the columns with conflicting values."""

    def find_conflicts(entity: Entity) -> DataFrame:
        duplicate_keys = (
            raw[entity].groupBy(entity.key).count().filter(F.col("count") > 1)
        )
        versions = (
            filter_with_parent(raw[entity], duplicate_keys, entity.key)
            .groupBy(*entity.raw.names)
            .count()
        )
        conflict_flags = {
            name: (F.min(name) != F.max(name))
            | F.count(name).between(1, F.count("*") - 1)
            for name in entity.raw.names[1:]
        }
        return versions.groupBy(
            F.lit(entity.name).alias("entity"), F.col(entity.key).alias("row_id")
        ).agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("version_count"),
            concat_flag_names(conflict_flags).alias("differing_columns"),
        )

    return union_all(map(find_conflicts, ENTITIES))


def layer_reconciliation(raw: Book) -> DataFrame:
    """Aggregate row counts and amounts by entity and outcome: dropped, superseded, excluded or usable.

    Each raw row is flagged with whether it passes the staging filters and whether it would be usable. A single
    aggregation per id gives the outcome of the row kept by deduplication; its other rows count as superseded.
    """
    terms = loan_terms(raw.loans)
    matched_df, unmatched_df = (
        lookup(raw.installments, terms, "loan_id", how, where=is_within_loan_term())
        for how in ("left_semi", "left_anti")
    )
    installments = union_all([matched_df.withColumn("fits", F.lit(True)), unmatched_df])
    known_installments = installments.groupBy("installment_id").agg(
        F.max("fits").alias("is_billed")
    )
    payments = join_with_parent_flag(
        raw.payments, known_installments, "installment_id", "is_known"
    )
    is_loadable = has_positive_amount() & F.col("is_known") & is_loaded_after(EPOCH)

    def date_desc_nulls_last(date_col: str) -> Column:
        return F.struct(F.col(date_col).isNull(), -F.unix_date(date_col))

    return union_all(
        [
            _aggregate_by_outcome(
                CUSTOMERS,
                raw.customers,
                F.lit(True),
                date_desc_nulls_last("created_at"),
                is_valid(customer_validity_rules()),
            ),
            _aggregate_by_outcome(
                LOANS,
                raw.loans,
                F.lit(True),
                date_desc_nulls_last("origination_date"),
                is_valid(loan_validity_rules()),
            ),
            _aggregate_by_outcome(
                INSTALLMENTS,
                installments,
                F.col("fits"),
                F.col("due_date"),
                is_valid(installment_validity_rules()),
            ),
            _aggregate_by_outcome(
                PAYMENTS,
                payments,
                is_loadable,
                -F.unix_micros("loaded_at"),
                _is_cash() & F.col("is_billed"),
            ),
        ]
    )


def _is_cash() -> Column:
    return ~F.col("payment_status").isin("REVERSED", "PENDING")


def _aggregate_by_outcome(
    entity: Entity,
    df: DataFrame,
    passes_filters: Column,
    precedence: Column,
    is_usable: Column,
) -> DataFrame:
    payload = F.struct(is_usable.alias("usable"), F.col(entity.amount).alias("amount"))
    # All dropped rows are grouped under the null id.
    totals_by_id = df.groupBy(
        F.when(passes_filters, F.col(entity.key)).alias("id")
    ).agg(
        F.count("*").alias("rows"),
        total(entity.amount).alias("amount"),
        first_by_precedence(payload, precedence, entity.raw.names[1:]).alias("winner"),
    )
    is_staged = F.col("id").isNotNull()
    retained_count = F.lit(1)
    retained_amount = or_zero("winner.amount")
    outcomes = {
        "dropped": (~is_staged, F.col("rows"), F.col("amount")),
        "superseded": (is_staged, F.col("rows") - 1, F.col("amount") - retained_amount),
        "excluded": (
            is_staged & _is_false_or_null(F.col("winner.usable")),
            retained_count,
            retained_amount,
        ),
        "usable": (is_staged & F.col("winner.usable"), retained_count, retained_amount),
    }
    outcome_totals = [
        F.struct(
            F.lit(entity.name),
            F.lit(outcome),
            or_zero(F.sum(F.when(condition, count))),
            total(amount, condition),
        )
        for outcome, (condition, count, amount) in outcomes.items()
    ]
    return totals_by_id.agg(F.array(*outcome_totals).alias("fates")).select(
        F.inline("fates").alias("entity", "fate", "row_count", "total_amount")
    )
