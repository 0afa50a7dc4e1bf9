"""Static lookup tables that each micro-batch of a stream joins against."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.operators.joins import KeySet
from loanbook.sources.files import Folder
from loanbook.sources.scratch import create_scratch_folder
from loanbook.sources.tables import Table

BROADCAST_THRESHOLD_KEY = "spark.loanbook.broadcastLookupBytes"
DEFAULT_BROADCAST_BYTES = 8 * 2**20


class MaterializedLookup:
    """A lookup table that is materialized once to avoid recomputing it for every micro-batch."""

    def __init__(self, df: DataFrame, key: str):
        spark = df.sparkSession
        self._table = Table(spark, create_scratch_folder(spark, "lookup"), key)
        self._table.replace(df)
        self.rows = self._table.read()
        broadcast_threshold = int(
            spark.conf.get(BROADCAST_THRESHOLD_KEY, str(DEFAULT_BROADCAST_BYTES))
        )
        self._is_small = Folder(spark, self._table.path).size() <= broadcast_threshold

    def needed_by(self, batch_df: DataFrame) -> DataFrame:
        """Return lookup rows covering the batch's join keys. With many keys, a small table is broadcast in full."""
        keys = KeySet(batch_df, self._table.key)
        return (
            F.broadcast(self.rows)
            if keys.listed is None and self._is_small
            else self._table.read_around(keys)
        )
