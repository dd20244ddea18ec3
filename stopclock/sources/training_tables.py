"""Read and write the encoded training table as CSV, with its ordered feature list in a sidecar file."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from stopclock.operators.encoding import LABEL, ROW_KEYS
from stopclock.sources.csv_tables import read_csv, write_csv
from stopclock.storage.files import read_json, require_path, write_json

TRAINING_FILE = "training_data.csv"
FEATURE_LIST_FILE = "feature_columns.json"


@dataclass(frozen=True)
class TrainingTable:
    """Encoded training rows with their ordered feature column names and label column name."""

    rows: DataFrame
    features: Sequence[str]
    label: str = LABEL

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, file_name: str = TRAINING_FILE
    ) -> TrainingTable:
        """Read a training CSV. Raises ``FileNotFoundError`` if it is missing.

        The label is ``arrival_delay_minutes`` if present, otherwise the last column. Features are read from
        the sidecar feature list and default to all other columns except ``id`` and ``line_no``.
        """
        raw_df = read_csv(
            spark,
            require_path(
                spark, f"{folder}/{file_name}", "Training table (build it first)"
            ),
        )
        label = LABEL if LABEL in raw_df.columns else raw_df.columns[-1]
        features = read_json(spark, f"{folder}/{FEATURE_LIST_FILE}")
        df = raw_df.select(
            *(
                col(name).try_cast("bigint" if name in ROW_KEYS else "double")
                for name in raw_df.columns
            )
        )
        return cls(
            df,
            features or [name for name in df.columns if name not in (*ROW_KEYS, label)],
            label,
        )

    def save(self, folder: str) -> None:
        """Write the table as gzipped part files along with its feature list, overwriting any existing output."""
        write_csv(self.rows, f"{folder}/{TRAINING_FILE}", gzip=True)
        write_json(
            self.rows.sparkSession, f"{folder}/{FEATURE_LIST_FILE}", list(self.features)
        )

    @property
    def split_key(self) -> Column:
        """The train/test split key: the ping id, or a hash of the row if the table has no ``id`` column."""
        return col("id") if "id" in self.rows.columns else xxhash64(*self.rows.columns)
