"""Readers for deliveries: batches of Parquet files exported by the lender's source systems."""

from dataclasses import dataclass
from posixpath import normpath
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from loanbook.book import Book
from loanbook.schemas import (
    CUSTOMERS,
    ENTITIES,
    INSTALLMENTS,
    LOANS,
    SIDE_TABLES,
    Entity,
    SchemaMismatch,
    validate_schema,
)
from loanbook.sources.files import Folder

# A sentinel value per type, extreme enough that it almost always falls outside a file's min/max statistics.
_SENTINEL_DEFAULTS = {
    "string": r"'\U0010FFFF'",
    "long": "-9223372036854775807L",
    "decimal": "-999999999BD",
    "date": "DATE '9876-05-04'",
    "timestamp": "TIMESTAMP '9876-05-04 00:00:00Z'",
}


@dataclass(frozen=True)
class Delivery:
    """The file paths of a delivery. Payments arrive either typed and timestamped, or as raw strings in ``inbox``."""

    paths: dict[Entity, str]
    inbox: str | None = None

    @classmethod
    def opening(cls, folder: str) -> Self:
        """Create the initial full-load delivery from ``raw_<entity>.parquet`` files."""
        return cls(
            {entity: f"{folder}/raw_{entity.name}.parquet" for entity in ENTITIES}
        )

    @classmethod
    def follow_up(cls, folder: str) -> Self:
        """Create an incremental delivery of the records added or changed since the previous one."""
        return cls(
            {
                CUSTOMERS: f"{folder}/customer_updates.parquet",
                LOANS: f"{folder}/loan_updates.parquet",
                INSTALLMENTS: f"{folder}/installment_updates.parquet",
            },
            inbox=f"{folder}/payment_inbox.parquet",
        )

    def __str__(self) -> str:
        return ", ".join(
            normpath(path) for path in (*self.paths.values(), self.inbox) if path
        )

    def path_of(self, entity: Entity) -> str:
        """Return the path of the file or folder that holds an entity's rows."""
        return self.paths.get(entity, self.inbox)

    def book(self, spark: SparkSession) -> Book:
        """Return the delivered tables, read in place with their declared schemas."""
        return Book(
            lambda entity: spark.read.schema(entity.raw).parquet(self.paths[entity])
        )


def read_side_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the ``SIDE_TABLES`` from a delivery or warehouse folder."""
    return read_with_schema_check(spark, f"{folder}/{name}.parquet", SIDE_TABLES[name])


def read_with_schema_check(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read Parquet files, raising :class:`SchemaMismatch` if any file's columns or types differ from ``schema``.

    A plain read would fill missing columns with nulls and ignore extra ones. The file footers are
    read on the executors.
    """
    try:
        merged_schema = spark.read.option("mergeSchema", True).parquet(path).schema
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        raise SchemaMismatch(
            f"{path}: its files disagree on a column's type"
        ) from error
    validate_schema(merged_schema, schema, path)
    if not Folder(spark, path).is_file() and (
        missing_cols := _find_missing_columns(spark, path, schema)
    ):
        raise SchemaMismatch(
            f"{path}: {', '.join(missing_cols)} missing from some of its files"
        )
    return spark.read.schema(schema).parquet(path)


def _find_missing_columns(
    spark: SparkSession, path: str, schema: StructType
) -> list[str]:
    """Return the columns that are in the merged schema but missing from at least one non-empty file.

    Spark fills a missing column with its declared default, so such a column has more sentinel values when read with
    sentinel defaults than without. Filtering on the sentinels lets Spark skip complete files using footer statistics.
    """
    sentinels = {
        field.name: _SENTINEL_DEFAULTS[field.dataType.typeName()] for field in schema
    }
    predicates = {name: f"`{name}` = {value}" for name, value in sentinels.items()}

    def count_sentinels(read_schema: StructType) -> dict[str, int]:
        df = (
            spark.read.schema(read_schema)
            .parquet(path)
            .filter(" OR ".join(predicates.values()))
        )
        return (
            df.agg(
                *(
                    F.count_if(F.expr(expr)).alias(name)
                    for name, expr in predicates.items()
                )
            )
            .first()
            .asDict()
        )

    def with_default(field: StructField) -> StructField:
        default = f"CAST({sentinels[field.name]} AS {field.dataType.simpleString()})"
        return StructField(
            field.name, field.dataType, metadata={"EXISTS_DEFAULT": default}
        )

    counts_with_defaults = count_sentinels(StructType(list(map(with_default, schema))))
    baseline_counts = (
        count_sentinels(schema)
        if any(counts_with_defaults.values())
        else counts_with_defaults
    )
    return [
        name
        for name in schema.names
        if counts_with_defaults[name] > baseline_counts[name]
    ]
