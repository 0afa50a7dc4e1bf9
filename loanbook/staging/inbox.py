"""Parsing and validation for the payment inbox, where gateways deliver every value as a string."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.dates import EPOCH, SECONDS_PER_DAY, load_timestamp, to_instant
from loanbook.functions.text import concat_flag_names
from loanbook.schemas import DAY, INSTANT, MONEY, PAYMENTS

# The only accepted formats. Values are never inferred or rounded.
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_LOCAL_TIMESTAMP_PATTERN = f"{_DATE_PATTERN} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_AMOUNT_PATTERN = r"-?[0-9]{1,16}(\.[0-9]{1,2})?"
_MIN_PAYMENT_DATE = date(1900, 1, 1)


def _match_or_null(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text)


def _parse_values() -> dict[str, Column]:
    payment_date = _match_or_null(F.trim("payment_date"), _DATE_PATTERN).try_cast(DAY)
    return {
        "payment_date": F.when(payment_date >= _MIN_PAYMENT_DATE, payment_date),
        "payment_amount": _match_or_null(
            F.trim("payment_amount"), _AMOUNT_PATTERN
        ).try_cast(MONEY),
    }


def _rejection_reason() -> Column:
    """Build the rejection reason from the fields that fail to parse. Blanks count as missing, not malformed."""
    return concat_flag_names(
        {
            f"bad_{name}": (F.trim(name) != "") & parsed_value.isNull()
            for name, parsed_value in _parse_values().items()
        }
    )


def accepted_lines(inbox_df: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """Parse well-formed lines into raw payments with a shared load timestamp, keeping ``line_id``."""
    accepted_df = inbox_df.filter(_rejection_reason() == "")
    parsed_df = accepted_df.withColumns(
        {**_parse_values(), "loaded_at": load_timestamp(run_ts)}
    )
    return parsed_df.select("line_id", *PAYMENTS.raw.names)


def rejected_lines(inbox_df: DataFrame) -> DataFrame:
    """Return the malformed lines unchanged, with a rejection ``reason``."""
    return inbox_df.withColumn("reason", _rejection_reason()).filter(
        F.col("reason") != ""
    )


def normalize_send_times(inbox_df: DataFrame) -> DataFrame:
    """Convert each line's send time to UTC, with a ``time_status`` of ok, ambiguous, skipped or invalid.

    An ambiguous local time (DST overlap) resolves to the earlier instant. A skipped one (DST gap)
    uses the offset in effect before the transition.
    """
    parsed_ts = F.concat(
        _match_or_null(F.col("sent_at"), _LOCAL_TIMESTAMP_PATTERN), F.lit("Z")
    ).try_cast(INSTANT)
    parsed_df = inbox_df.withColumns(
        {
            "wall": F.when(parsed_ts >= to_instant(EPOCH), parsed_ts),
            "zone": F.when(
                _is_known_zone(inbox_df.sparkSession, "sent_zone"), F.col("sent_zone")
            ),
        }
    )
    local_ts = F.col("wall")
    zone = F.col("zone")
    sent_utc = F.col("sent_utc")

    def to_local_seconds(epoch_seconds: Column) -> Column:
        return F.unix_seconds(
            F.from_utc_timestamp(F.timestamp_seconds(epoch_seconds), zone)
        )

    # In a DST overlap, the next day's offset yields a second UTC instant for the same local time.
    local_seconds = F.unix_seconds(local_ts)
    utc_seconds = F.unix_seconds(sent_utc)
    next_day_seconds = utc_seconds + SECONDS_PER_DAY
    alt_utc_seconds = local_seconds - (
        to_local_seconds(next_day_seconds) - next_day_seconds
    )
    status = (
        F.when(sent_utc.isNull(), "invalid")
        .when(to_local_seconds(utc_seconds) != local_seconds, "skipped")
        .when(
            (alt_utc_seconds != utc_seconds)
            & (to_local_seconds(alt_utc_seconds) == local_seconds),
            "ambiguous",
        )
        .otherwise("ok")
    )
    converted_df = parsed_df.withColumn("sent_utc", F.to_utc_timestamp(local_ts, zone))
    return converted_df.select(
        "line_id", "payment_id", "sent_utc", status.alias("time_status")
    )


def _is_known_zone(spark: SparkSession, column: str) -> Column:
    """Check whether a column contains UTC or an Area/Location name from Spark's own time zone database."""
    java = spark._jvm.java
    available_zones = java.lang.String.join(
        " ", java.time.ZoneId.getAvailableZoneIds()
    ).split()
    valid_zones = [
        "UTC",
        *sorted(
            zone
            for zone in available_zones
            if "/" in zone and not zone.startswith("SystemV/")
        ),
    ]
    return F.expr(f"{column} IN ({', '.join(map(repr, valid_zones))})")
