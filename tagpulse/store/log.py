"""An append-only Parquet log to which each load is written exactly once."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tagpulse.files import HadoopDirectory
from tagpulse.store.table import LoadId, cast_to_schema, create_empty_df


class ResultLog:
    """A log with one subdirectory of ``path`` per load, staged under a hidden name and then published."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._folder = HadoopDirectory(spark, path)
        self._schema = StructType.fromDDL(schema)

    def read(self) -> DataFrame:
        if not self._folder.has(""):
            return create_empty_df(self._spark, self._schema)
        return (
            self._spark.read.schema(self._schema)
            .option("recursiveFileLookup", True)
            .parquet(self._folder.path)
        )

    def append(self, df: DataFrame, load_id: LoadId) -> bool:
        """Append ``df`` to the log. Return False if the load was already appended."""
        load_dir = f"load-{sha256(load_id.source.encode()).hexdigest()[:16]}-{load_id.number:012d}"
        if self._folder.has(load_dir):
            return False
        staging_dir = self._folder.reserve("_draft")
        try:
            cast_to_schema(df, self._schema).write.parquet(
                self._folder.path_of(staging_dir)
            )
            self._folder.publish(staging_dir, load_dir)
        finally:
            self._folder.discard(staging_dir)
        return True
