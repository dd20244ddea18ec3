from dataclasses import replace

from pyspark.sql.functions import col, udf

from stopclock.models.forest import ForestSettings
from stopclock.operators.encoding import LABEL, assign_split
from stopclock.plans.training import train_from_saved_table
from stopclock.sources.training_tables import TrainingTable

ROWS = 400


def test_training_csv_is_parsed_once_for_train_and_test_splits(
    spark, tmp_path, monkeypatch
):
    df = spark.range(ROWS).selectExpr(
        "id", "id % 2 AS x", "sin(id) AS noise", f"id % 2 * 10 AS {LABEL}"
    )
    TrainingTable(df, ["x", "noise"]).save(str(tmp_path))
    table = TrainingTable.load(spark, str(tmp_path))
    parsed_row_count = spark.sparkContext.accumulator(0)

    def count_row(_):
        parsed_row_count.add(1)
        return True

    instrumented_df = table.rows.filter(
        udf(count_row, "boolean").asNondeterministic()("id")
    )
    monkeypatch.setattr(
        TrainingTable, "load", lambda *_: replace(table, rows=instrumented_df)
    )
    settings = ForestSettings(trees=2, features_per_split="all")
    metrics = train_from_saved_table(
        spark, str(tmp_path), str(tmp_path / "model"), settings
    )
    test_count = df.filter(assign_split(col("id")) == "test").count()
    assert (metrics["train_rows"], metrics["test_rows"], metrics["mae"]) == (
        ROWS - test_count,
        test_count,
        0,
    )
    assert parsed_row_count.value == ROWS
