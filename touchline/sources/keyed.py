"""A table that keeps the latest version of each key.

Rows lie in a fixed number of buckets by a hash of their key, one row per key.
A merge rewrites the buckets it touches into a folder of its own, which counts
from the moment Spark marks it complete; readers take each bucket from the
latest complete merge.  So a merge that breaks off changes nothing, and merging
a batch again leaves the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.sources.tables import latest_per_key

BUCKET = "_bucket"


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder of any file system that Spark knows; none if it is missing."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in store.listStatus(folder)] if store.exists(folder) else []


class LatestByKeyTable:
    """Latest row per ``key`` by ``version_col``, stored under ``path``.

    ``buckets`` must stay the same over a table's life; choose it so that one
    bucket fits a task.  Superseded buckets stay on disk until someone removes
    them.
    """

    def __init__(self, path: str, key: str = "match_id", version_col: str = "ingested_at", buckets: int = 16):
        self.path, self.key, self.version_col, self.buckets = path, key, version_col, buckets

    def merge(self, batch: DataFrame) -> None:
        """Insert unseen keys and replace rows by those with a later version."""
        spark = batch.sparkSession
        rows = batch.withColumn(BUCKET, F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int"))
        touched = {r[0] for r in rows.select(BUCKET).distinct().collect()}
        if not touched:
            return
        merges = self._complete_merges(spark)
        stored = [path for bucket, path in self._latest_buckets(spark, merges).items() if bucket in touched]
        if stored:
            rows = rows.unionByName(spark.read.option("basePath", self.path).parquet(*stored).drop("_merge"))
        current = latest_per_key(rows, [self.key, BUCKET], self.version_col)
        (current.repartition(len(touched), BUCKET).write.mode("overwrite").partitionBy(BUCKET)
         .parquet(f"{self.path}/_merge={max(merges, default=0) + 1:08d}"))

    def read(self, spark: SparkSession) -> DataFrame:
        """The current table: one row per key, columns as delivered."""
        paths = self._latest_buckets(spark, self._complete_merges(spark)).values()
        return spark.read.option("basePath", self.path).parquet(*paths).drop("_merge", BUCKET)

    def _complete_merges(self, spark: SparkSession) -> list[int]:
        names = [n for n in names_in(spark, self.path) if n.startswith("_merge=")]
        return sorted(int(n.partition("=")[2]) for n in names if "_SUCCESS" in names_in(spark, f"{self.path}/{n}"))

    def _latest_buckets(self, spark: SparkSession, merges: list[int]) -> dict[int, str]:
        """Each bucket's folder in the latest merge that wrote it."""
        found = {}
        for merge in merges:
            folder = f"{self.path}/_merge={merge:08d}"
            found |= {int(n.partition("=")[2]): f"{folder}/{n}" for n in names_in(spark, folder) if n.startswith(BUCKET)}
        return found
