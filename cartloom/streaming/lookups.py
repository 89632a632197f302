"""Lookup tables for stream-static joins, partitioned so each batch reads only the buckets it needs."""

import hashlib
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from cartloom.runtime.filesystem import FileSystem
from cartloom.runtime.scratch import materialized
from cartloom.sources.warehouse import Warehouse


class StaticLookup:
    """A lookup table, materialized once and hash-partitioned by ``key`` into bounded-size buckets.

    A restarted stream reuses the stored table as long as ``rows`` has the same input files.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        rows: DataFrame,
        key: str,
        bucket_rows: int = 500_000,
    ):
        spark = warehouse.spark
        fs = FileSystem(warehouse.spark, warehouse.root)
        cache_key = "\n".join(sorted(rows.inputFiles())) or uuid4().hex
        path = f"{warehouse.root}/streams/lookups/{name}-{hashlib.md5(cache_key.encode()).hexdigest()}"
        self._key = key
        if not fs.exists(path):
            staging_path = f"{path}.{uuid4().hex}.draft"
            with materialized(rows, spark) as lookup_df:
                self._n_buckets = lookup_df.count() // bucket_rows + 1
                bucketed_df = self._with_bucket(lookup_df).hint("rebalance", "bucket")
                bucketed_df.write.parquet(staging_path, partitionBy="bucket")
            fs.create_text(f"{staging_path}/_n_buckets", str(self._n_buckets))
            fs.move(staging_path, path)
        self._n_buckets = int(fs.read_text(f"{path}/_n_buckets"))
        self._stored = spark.read.schema(self._with_bucket(rows).schema).parquet(path)

    def rows_for(self, batch: DataFrame) -> DataFrame:
        """Return rows matching the join keys in ``batch``, reading at most one bucket per key."""
        buckets_df = self._with_bucket(batch).select("bucket").distinct()
        bucket_ids = [row.bucket for row in buckets_df.collect()]
        pruned_df = self._stored.filter(col("bucket").isin(bucket_ids)).drop("bucket")
        # Use an inner join rather than a semi-join so that Spark can broadcast a small batch.
        return pruned_df.join(batch.select(self._key).distinct(), self._key)

    def _with_bucket(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "bucket", pmod(xxhash64(self._key), lit(self._n_buckets))
        )
