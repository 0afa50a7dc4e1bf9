"""Bucketed Parquet tables, which Spark can join on the bucket key without shuffling them."""

from collections.abc import Sequence
from hashlib import sha256
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanbook.sources.files import Folder

BUCKETS_SETTING = "spark.loanbook.buckets"

# IF NOT EXISTS alone doesn't prevent a race condition between threads.
_CATALOG_LOCK = Lock()


def get_bucket_count(spark: SparkSession) -> int:
    """Return the bucket count for new keyed tables. The default, 0, disables bucketing."""
    return int(spark.conf.get(BUCKETS_SETTING, "0"))


class BucketedFiles:
    """A folder of bucketed files, registered as a table because Spark only reads bucket metadata from the catalog."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str],
        key: str,
        buckets: int,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._partition_by = partition_by
        self._key = key
        self._buckets = buckets
        self._entered_folders: set[str] = set()
        table_ddl = f"""
            ({schema.toDDL()}) USING parquet
            PARTITIONED BY ({", ".join(partition_by)})
            CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS
            LOCATION {_quote_sql_string(self._folder.full_path())}
        """
        self._name = f"loanbook_{sha256(table_ddl.encode()).hexdigest()[:16]}"
        self._declare(f"CREATE TABLE IF NOT EXISTS {self._name} {table_ddl}")

    def read(self) -> DataFrame:
        """Read the table, including partitions added by other sessions."""
        folders = self._folder.find(
            "/".join(f"{column}=*" for column in self._partition_by)
        )
        if added := set(folders) - self._entered_folders:
            self._declare(
                f"ALTER TABLE {self._name} ADD IF NOT EXISTS {' '.join(map(_build_partition_spec, added))}"
            )
            self._entered_folders |= added
        return self._spark.table(self._name)

    def append(self, df: DataFrame) -> None:
        """Append rows as one file per bucket and partition, filling missing columns with nulls."""
        table_cols = self._spark.table(self._name).columns
        aligned_df = df.select(
            *(
                name if name in df.columns else F.lit(None).alias(name)
                for name in table_cols
            )
        )
        aligned_df.repartition(self._buckets, self._key).write.insertInto(self._name)

    def _declare(self, statement: str) -> None:
        with _CATALOG_LOCK:
            self._spark.sql(statement)


def _build_partition_spec(folder: str) -> str:
    levels = (level.split("=") for level in folder.split("/"))
    return f"PARTITION ({', '.join(f'{column} = {_quote_sql_string(unquote(value))}' for column, value in levels)})"


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
