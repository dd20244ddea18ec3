"""Idempotent upserts into a partitioned Parquet table. An interrupted merge never loses or duplicates rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, xxhash64
from pyspark.sql.types import StructType

from stopclock.frames import join_lookup
from stopclock.storage.files import (
    ScratchFolder,
    exists,
    read_json,
    read_marker,
    require_path,
    write_json,
)
from stopclock.storage.tables import DENSE_CODEC, overwrite_partitions, save_table

CombineFn = Callable[[DataFrame], DataFrame]

DEFAULT_BUCKETS = 8

_SLICES_PER_PARTITION = 8


def hash_bucket(key: str, num_buckets: int = DEFAULT_BUCKETS) -> Column:
    """Hash a key with no natural partition column into ``bucket``. Keep ``num_buckets`` fixed for a given table."""
    return pmod(xxhash64(key), lit(num_buckets)).alias("bucket")


@dataclass(frozen=True)
class UpsertTable:
    """A plain Parquet table in ``<folder>/rows`` that a single writer updates in batches.

    A merge reads and rewrites only the partitions affected by its batch. It stages their full new content,
    writes a staging marker, and then overwrites them. After a failure at any step, the next merge can either
    start over or retry the overwrite. Each batch has an id, and batches that were already applied are skipped.

    Attributes:
        folder: The directory containing the table's data and metadata.
        keys: The merge keys used to match incoming rows to existing rows.
        partition_column: A non-null, low-cardinality column with the same value for all rows of a key.
    """

    folder: str
    keys: Sequence[str]
    partition_column: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table. Raises ``FileNotFoundError`` before the first merge."""
        metadata = read_json(
            spark, require_path(spark, f"{self.folder}/table.json", "Table")
        )
        return spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
            f"{self.folder}/rows"
        )

    def merge(
        self, batch: str | int, updates_df: DataFrame, combine: CombineFn | None = None
    ) -> None:
        """Upsert a batch exactly once. ``updates_df`` is read several times, so materialize it unless it is cheap.

        ``combine`` receives the union of the updates and the existing rows with the same keys, and returns the
        rows that replace both. If it is omitted, the updates replace the matching existing rows.
        """

        def build_partitions(existing_df: DataFrame | None) -> DataFrame:
            if existing_df is None:
                return self._clustered(combine(updates_df) if combine else updates_df)
            return self._clustered(
                self._merged_partitions(existing_df, updates_df, combine)
            )

        self._apply(str(batch), updates_df, build_partitions)

    def rewrite(
        self, batch: str | int, updates_df: DataFrame, combine: CombineFn
    ) -> None:
        """Like ``merge``, but ``combine`` receives the updates and all existing rows in the affected partitions.

        The result is written without a further shuffle, so it should already be clustered by the partition column.
        """

        def build_partitions(existing_df: DataFrame | None) -> DataFrame:
            return combine(
                updates_df
                if existing_df is None
                else existing_df.unionByName(updates_df, allowMissingColumns=True)
            )

        self._apply(str(batch), updates_df, build_partitions)

    def _apply(
        self,
        batch: str,
        updates_df: DataFrame,
        build_partitions: Callable[[DataFrame | None], DataFrame],
    ) -> None:
        spark = updates_df.sparkSession
        metadata = read_marker(spark, f"{self.folder}/table.json")
        if metadata is None:
            self._create(batch, build_partitions(None))
            return
        self._publish_staged(spark)
        if batch == metadata["first_batch"] or exists(spark, self._receipt(batch)):
            return
        staging_dir = ScratchFolder(spark, self.folder, "staging")
        save_table(
            build_partitions(self._touched_partitions(updates_df)),
            staging_dir.path,
            codec=DENSE_CODEC,
        )
        write_json(
            spark,
            f"{self.folder}/staged.json",
            {"batch": batch, "staging": staging_dir.name},
        )
        self._publish_staged(spark)
        staging_dir.remove()

    def _create(self, batch: str, rows: DataFrame) -> None:
        if exists(rows.sparkSession, f"{self.folder}/applied"):
            raise FileNotFoundError(
                f"{self.folder} has merged batches but no readable table.json; not starting over"
            )
        save_table(
            rows, f"{self.folder}/rows", self.partition_column, codec=DENSE_CODEC
        )
        metadata = {"first_batch": batch, "schema": rows.schema.jsonValue()}
        write_json(rows.sparkSession, f"{self.folder}/table.json", metadata)

    def _touched_partitions(self, updates_df: DataFrame) -> DataFrame:
        partition_values = [
            value
            for (value,) in updates_df.select(self.partition_column)
            .distinct()
            .collect()
        ]
        return self.read(updates_df.sparkSession).filter(
            col(self.partition_column).isin(partition_values)
        )

    def _merged_partitions(
        self, existing_df: DataFrame, updates_df: DataFrame, combine: CombineFn | None
    ) -> DataFrame:
        updated_keys = updates_df.select(*self.keys).distinct()
        if combine:
            matched_df = join_lookup(existing_df, updated_keys, self.keys, "left_semi")
            updates_df = combine(
                matched_df.unionByName(updates_df, allowMissingColumns=True)
            )
        return join_lookup(
            existing_df, updated_keys, self.keys, "left_anti"
        ).unionByName(updates_df)

    def _publish_staged(self, spark: SparkSession) -> None:
        marker = read_marker(spark, f"{self.folder}/staged.json")
        if marker and not exists(spark, self._receipt(marker["batch"])):
            staged_df = spark.read.parquet(f"{self.folder}/{marker['staging']}")
            overwrite_partitions(
                staged_df,
                f"{self.folder}/rows",
                self.partition_column,
                codec=DENSE_CODEC,
            )
            write_json(spark, self._receipt(marker["batch"]), marker)

    def _clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance each partition into a few salted slices to limit the file count. Spark splits oversized slices."""
        salted_df = rows.withColumn(
            "slice", spark_partition_id() % _SLICES_PER_PARTITION
        )
        return salted_df.hint("rebalance", self.partition_column, "slice").drop("slice")

    def _receipt(self, batch: str) -> str:
        return f"{self.folder}/applied/{batch}.json"
