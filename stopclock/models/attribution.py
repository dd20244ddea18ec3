"""Decomposition of delay into route, stop and hour effects using ridge regression.

A stop's raw mean delay is confounded by the routes that serve it and the hours at which they run. Fitting
all three factors jointly estimates each effect while controlling for the others.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, floor, lit, when

from stopclock.frames import join_lookup
from stopclock.functions.measures import all_not_null
from stopclock.storage.tables import materialize

RIDGE_PENALTY = 10.0
TOLERANCE_MINUTES = 0.005

_FACTORS = ["route", "stop", "hour"]
_MAX_SOLVER_ITERATIONS = 2000
_MAX_REFINEMENTS = 300


def attribute_delays(delays: DataFrame, penalty: float = RIDGE_PENALTY) -> DataFrame:
    """Return one row per factor and level, with its raw mean and its fitted effect on the relative delay.

    The effects minimise the squared error on mean-centred delays plus an L2 term weighted by ``penalty``.
    Pings are pre-aggregated to one weighted cell per route, stop and hour, which does not change the solution.
    Raises ``RuntimeError`` if the fit does not converge to within ``TOLERANCE_MINUTES``.
    """
    hour = floor(col("arrival_time_seconds") / 3600).cast("string")
    cells = materialize(
        delays.filter(all_not_null(["route_id", "stop_id"]))
        .groupBy(
            col("route_id").alias("route"),
            col("stop_id").alias("stop"),
            hour.alias("hour"),
        )
        .agg(
            count("*").alias("pings"),
            F.sum("relative_delay_seconds").alias("delay_sum"),
        ),
        "delay-cells",
    )
    mean_minutes = F.sum("delay_sum") / F.sum("pings") / 60
    levels = (
        cells.unpivot(["pings", "delay_sum"], _FACTORS, "factor", "level")
        .groupBy("factor", "level")
        .agg(
            F.sum("pings").alias("observations"),
            mean_minutes.alias("avg_delay_minutes"),
        )
    )
    (overall_mean,) = cells.agg(mean_minutes).first()
    if overall_mean is None:
        return levels.withColumn("effect_minutes", lit(0.0))

    # MLlib rescales its own penalty by the label's standard deviation, so use pseudo-observations instead. A row with
    # one level set, a zero label and the penalty as its weight adds the exact L2 term, and predicts that level's effect.
    factor_columns = {
        name: when(col("factor") == name, col("level")) for name in _FACTORS
    }
    pseudo_rows = materialize(levels.withColumns(factor_columns), "levels")
    observed = cells.select(
        *_FACTORS,
        (col("delay_sum") / col("pings") / 60 - overall_mean).alias("label"),
        col("pings").cast("double").alias("weight"),
    )
    model = _build_ridge_pipeline().fit(
        _prefix_levels(
            observed.union(pseudo_rows.select(*_FACTORS, lit(0.0), lit(penalty)))
        )
    )
    effects = model.transform(_prefix_levels(pseudo_rows)).select(
        *levels.columns, col("prediction").alias("effect_minutes")
    )
    return _refine_until_converged(effects, observed, penalty)


def _refine_until_converged(
    effects: DataFrame, cells: DataFrame, penalty: float
) -> DataFrame:
    """Run block coordinate descent, one factor at a time, until each effect is optimal given the others.

    With many levels MLlib uses an iterative solver, which may silently stop before converging.
    """
    for iteration in range(_MAX_REFINEMENTS):
        effects = materialize(effects, "effects")
        fitted = cells
        for name in _FACTORS:
            factor_effects = effects.filter(col("factor") == name).select(
                "level", "effect_minutes"
            )
            fitted = join_lookup(
                fitted, factor_effects.toDF(name, f"{name}_effect"), [name]
            )
        weighted_residual = col("weight") * (
            col("label") - sum(col(f"{name}_effect") for name in _FACTORS)
        )
        residuals = fitted.withColumn("miss", weighted_residual).unpivot(
            "miss", _FACTORS, "factor", "level"
        )
        joined = effects.join(
            residuals.groupBy("factor", "level").agg(F.sum("miss").alias("miss")),
            ["factor", "level"],
        )
        step = (col("miss") - penalty * col("effect_minutes")) / (
            col("observations") + penalty
        )
        if joined.agg(F.max(F.abs(step))).first()[0] <= TOLERANCE_MINUTES:
            return effects
        factor_step = when(
            col("factor") == _FACTORS[iteration % len(_FACTORS)], step
        ).otherwise(0)
        effects = joined.withColumn(
            "effect_minutes", col("effect_minutes") + factor_step
        ).drop("miss")
    raise RuntimeError("The delay effects did not converge")


def _prefix_levels(examples: DataFrame) -> DataFrame:
    """Prefix each level with its factor name, because MLlib rejects an empty string as a category name."""
    return examples.withColumns(
        {name: concat(lit(f"{name} "), name) for name in _FACTORS}
    )


def _build_ridge_pipeline() -> Pipeline:
    """Build the regression pipeline. A null level gets the last index, which is dropped, so it encodes as all zeros."""
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in _FACTORS] for suffix in ("index", "indicator")
    )
    return Pipeline(
        stages=[
            StringIndexer(
                inputCols=_FACTORS,
                outputCols=index_cols,
                handleInvalid="keep",
                stringOrderType="alphabetAsc",
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols, dropLast=True),
            VectorAssembler(inputCols=one_hot_cols, outputCol="features"),
            LinearRegression(
                weightCol="weight",
                fitIntercept=False,
                maxIter=_MAX_SOLVER_ITERATIONS,
                tol=1e-14,
            ),
        ]
    )
