"""Encode the feature table as numeric model inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit, when
from pyspark.sql.types import BooleanType, NumericType

from stopclock.frames import join_lookup, clear_partitioning
from stopclock.functions.draws import DEFAULT_SEED, is_sampled
from stopclock.functions.measures import total
from stopclock.operators.features import SPEED_BANDS
from stopclock.operators.ordered import add_row_index
from stopclock.storage.tables import materialize

LABEL = "arrival_delay_minutes"
ROW_KEYS = ("id", "line_no")
TEST_FRACTION = 0.2

# Input features of the delay model, in training table column order.
MODEL_FEATURES = tuple("""
    latitude longitude bearing speed current_stop_sequence stop_sequence route_code timepoint
    arrival_time_seconds departure_time_seconds is_weekend is_rush_hour is_morning_rush is_evening_rush
    time_of_day route_frequency vehicle_frequency has_speed is_moving speed_category has_bearing
    bearing_direction has_location status_stopped status_in_transit status_incoming status_IN_TRANSIT_TO
    status_STOPPED_AT is_at_stop trip_start_scheduled_seconds scheduled_elapsed_seconds is_delayed is_early
    is_on_time departure_scheduled_elapsed_seconds sequence_match sequence_diff
    """.split())
# The model features that are numeric rather than boolean or categorical.
NUMERIC_FEATURES = tuple("""
    latitude longitude bearing speed current_stop_sequence stop_sequence route_code timepoint
    arrival_time_seconds departure_time_seconds time_of_day route_frequency vehicle_frequency
    trip_start_scheduled_seconds scheduled_elapsed_seconds departure_scheduled_elapsed_seconds sequence_diff
    """.split())
# These flags are derived from the label, so training on them causes target leakage and inflates model metrics.
LABEL_DERIVED_FLAGS = ("is_delayed", "is_early", "is_on_time")
LEAK_FREE_FEATURES = tuple(
    name for name in MODEL_FEATURES if name not in LABEL_DERIVED_FLAGS
)

# Labels, IDs, raw times and pass-through columns, which are never used as features.
EXCLUDED_FEATURES = frozenset("""
    arrival_delay_minutes arrival_delay_seconds departure_delay_minutes departure_delay_seconds
    predicted_delay_minutes id trip_id route_id vehicle_id vehicle_label stop_id trip_id_numeric
    trip_date_suffix timestamp datetime start_date scheduled_arrival expected_arrival arrival_time
    departure_time current_status schedule_relationship stop_headsign pickup_type drop_off_type
    """.split())
# Intermediate columns that duplicate another feature or would leak the exact label.
_INTERMEDIATE_COLUMNS = frozenset("""
    line_no hour day_of_week day_of_month month actual_time_seconds trip_start_actual_seconds
    actual_elapsed_seconds scheduled_stop_sequence status_INCOMING_AT arrival_time_seconds_seq
    departure_time_seconds_seq predicted_delay_seconds
    """.split())

# Fixed vocabularies, ordered by category code: speeds from slowest to fastest, directions alphabetically.
CATEGORIES = {
    "speed_category": tuple(label for _, label in SPEED_BANDS),
    "bearing_direction": ("E", "N", "NE", "NW", "S", "SE", "SW", "W"),
}
UNKNOWN_CODE = -1

_FLAGS_PER_WORD = 63


def select_features(df: DataFrame) -> list[str]:
    """Return the numeric, boolean and categorical columns usable for training, in ``MODEL_FEATURES`` order first."""
    usable = [
        field.name
        for field in df.schema
        if field.name not in EXCLUDED_FEATURES | _INTERMEDIATE_COLUMNS
        and (
            isinstance(field.dataType, (NumericType, BooleanType))
            or field.name in CATEGORIES
        )
    ]
    return [name for name in MODEL_FEATURES if name in usable] + [
        name for name in usable if name not in MODEL_FEATURES
    ]


def encode_columns(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Encode columns as doubles: booleans as 0 or 1, categories as their code or -1, and other nulls as 0.

    Columns that are already encoded are unchanged. Raises ``ValueError`` listing any missing columns or
    free-text columns; the latter must be encoded with ``apply_vocabularies`` first.
    """
    dtypes = dict(df.dtypes)
    if missing := [name for name in columns if name not in dtypes]:
        raise ValueError(f"The data lacks these features: {', '.join(missing)}")
    if free_text := [
        name for name in columns if dtypes[name] == "string" and name not in CATEGORIES
    ]:
        raise ValueError(
            f"These features are free text and need a vocabulary: {', '.join(free_text)}"
        )

    def encode(name: str) -> str:
        if dtypes[name] == "string":
            when_clauses = " ".join(
                f"WHEN '{value}' THEN {code}"
                for code, value in enumerate(CATEGORIES[name])
            )
            return f"CASE `{name}` {when_clauses} ELSE {UNKNOWN_CODE} END"
        if dtypes[name] in ("boolean", "int", "bigint"):
            # Skip redundant NaN checks, which would make the generated method too large for the JVM to compile.
            return f"coalesce(double(`{name}`), 0)"
        return f"coalesce(nanvl(double(`{name}`), 0), 0)"

    return [expr(f"double({encode(name)})").alias(name) for name in columns]


def materialize_encoded(
    df: DataFrame, columns: Sequence[str], *passthrough: str
) -> DataFrame:
    """Materialize the ``passthrough`` columns unchanged, followed by the output of ``encode_columns``.

    Write cost is about the same for every column, so boolean flags are bit-packed into a single column for storage.
    """
    encoded = dict(zip(columns, encode_columns(df, columns)))
    dtypes = dict(df.dtypes)
    flags = [name for name in columns if dtypes[name] == "boolean"][:_FLAGS_PER_WORD]
    bitmask = " | ".join(
        ["0L", *(f"if(`{name}`, {1 << bit}L, 0L)" for bit, name in enumerate(flags))]
    )
    non_flags = (column for name, column in encoded.items() if name not in flags)
    packed_df = materialize(
        clear_partitioning(df).select(
            *passthrough, *non_flags, expr(bitmask).alias("flag_bits")
        ),
        "examples",
    )
    unpack_exprs = {
        name: f"double(shiftright(flag_bits, {bit}) & 1) AS `{name}`"
        for bit, name in enumerate(flags)
    }
    return packed_df.selectExpr(
        *(unpack_exprs.get(name, f"`{name}`") for name in (*passthrough, *columns))
    )


def filter_labelled(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null label."""
    return df.filter(col(LABEL).isNotNull())


def build_training_rows(
    df: DataFrame,
    columns: Sequence[str] = MODEL_FEATURES,
    keys: Sequence[str] = ROW_KEYS,
) -> DataFrame:
    """Select the keys, encoded features and label, in that order, from the labelled rows."""
    return filter_labelled(df).select(*keys, *encode_columns(df, columns), LABEL)


def non_finite_aggregates(feature_columns: Sequence[str]) -> list[Column]:
    """Return aggregates for ``row_count`` and the counts of NaN-or-null and infinite feature and label values."""
    checks = {
        "nan": "isnan(`{0}`) OR `{0}` IS NULL",
        "infinite": "abs(`{0}`) <=> double('inf')",
    }
    counts = (
        total(
            expr(" + ".join(f"int({predicate.format(name)})" for name in columns))
        ).alias(f"{check}_in_{group}")
        for group, columns in (("features", feature_columns), ("label", [LABEL]))
        for check, predicate in checks.items()
    )
    return [count("*").alias("row_count"), *counts]


def assign_split(
    key: Column, test_fraction: float = TEST_FRACTION, seed: int = DEFAULT_SEED
) -> Column:
    """Assign ``train`` or ``test`` deterministically by key, independent of the other rows in the dataset."""
    return when(is_sampled(key, test_fraction, seed), "test").otherwise("train")


def fit_vocabularies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index each string column's distinct values in code point order, as ``column_name``, ``value`` and ``code``.

    The vocabularies remain a DataFrame to support high-cardinality columns, such as those with one value per trip.
    """
    values_df = (
        df.unpivot([], list(columns), "column_name", "value")
        .filter(col("value").isNotNull())
        .distinct()
    )
    return add_row_index(values_df, ["column_name"], "value", "code")


def apply_vocabularies(
    df: DataFrame, vocabularies: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``<name>_code`` for each column, using -1 for nulls and out-of-vocabulary values."""
    for name in columns:
        lookup_df = vocabularies.filter(col("column_name") == name).select(
            col("value").alias(name), "code"
        )
        code = coalesce("code", lit(UNKNOWN_CODE))
        df = (
            join_lookup(df, lookup_df, [name])
            .withColumn(f"{name}_code", code)
            .drop("code")
        )
    return df
