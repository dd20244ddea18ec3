import pytest
from pyspark.sql.functions import col, expr

from stopclock.functions.draws import uniform_hash
from stopclock.models.forest import TrainingSet
from stopclock.operators.encoding import encode_columns, assign_split


@pytest.mark.parametrize("count, stored_columns", [(5, 4), (65, 6)])
def test_boolean_features_are_bit_packed_and_read_back_as_numeric(
    spark, count, stored_columns
):
    flags = {
        f"flag {i}": expr(f"nullif(pmod(hash(id, {i}), 3), 2) = 1")
        for i in range(count)
    }
    df = spark.range(50).selectExpr(
        "id", "if(id % 2 = 0, double('nan'), id / 3) AS x", "id * 2 AS y"
    )
    df = df.withColumns(flags)
    features = ["x", *flags, "id"]
    actual = TrainingSet.of(df, features, "y").table
    expected = df.select(*encode_columns(df, [*features, "y"]))
    assert (actual.dtypes, sorted(actual.collect())) == (
        expected.dtypes,
        sorted(expected.collect()),
    )
    assert len(spark.read.parquet(*actual.inputFiles()).columns) == stored_columns


def test_split_matches_uniform_hash_threshold_exactly(spark):
    df = spark.range(500).selectExpr("nullif(id, 7) AS id")
    key = col("id")
    (hash_value,) = df.select(uniform_hash(key)).first()
    fractions = [
        -1.0,
        0.0,
        0.2,
        hash_value - 2**-40,
        hash_value,
        hash_value + 2**-40,
        1 - 2**-32,
        1 - 2**-40,
        1.0,
        3.0,
    ]
    checks = (
        (assign_split(key, fraction) == "test")
        == (uniform_hash(key) < fraction).eqNullSafe(True)
        for fraction in fractions
    )
    assert df.select(*checks).distinct().collect() == [(True,) * len(fractions)]
