"""Readers for the corpus tables stored in a single folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from threadmill.sources import files

# A Parquet file in this size range usually has one row group, so a single task would process it.
_UNSPLITTABLE_BYTES = range(2**20, 128 * 2**20)


@dataclass(frozen=True)
class CorpusData:
    """Read-only access to a folder with one ``<table>.parquet`` file or subfolder per table."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        return self._read("documents", "doc_id")

    def pages(self) -> DataFrame:
        return self._read("pages", "page_id")

    def benchmark(self) -> DataFrame:
        return self._read("benchmark", "item_id")

    def _read(self, table: str, partition_key: str) -> DataFrame:
        path = f"{self.folder}/{table}.parquet"
        df = self.spark.read.options(**files.STRICT_READ).parquet(path)
        file_system, hadoop_path = files.resolve_hadoop_path(self.spark, path)
        status = file_system.getFileStatus(hadoop_path)
        if status.isFile() and status.getLen() in _UNSPLITTABLE_BYTES:
            return df.repartition(
                self.spark.sparkContext.defaultParallelism, partition_key
            )
        return df
