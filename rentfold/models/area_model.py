"""Robust log-linear model with per-area effects, used for the rent and floor size estimates.

    ln(target) = slopes . features + effect of the most specific area seen in training

Scraped values are often off by a factor of ten or more, so slopes are fitted with outliers removed
and effects are medians. Each address contributes once to those medians, which prevents a catch-all
address from dominating its area. Medians are computed on rounded logarithms, which have bounded
cardinality, so aggregation state stays small regardless of group size.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    median,
    min_by,
    percentile,
    pmod,
    rint,
    xxhash64,
)

from rentfold.operators.regression import linear_combination, compute_moments
from rentfold.operators.skew import find_hot_keys, salted_join
from rentfold.sources.scratch import staged

# Rows whose residual from the initial fit exceeds this (about a factor of three) are treated as data errors.
MAX_PLAUSIBLE_LOG_ERROR = 1.1
# Fallback log offsets for the prediction interval when there are no validation addresses.
DEFAULT_INTERVAL_OFFSETS = (-0.25, 0.25)


@dataclass(frozen=True)
class ModelSpec:
    """SQL expressions for a positive target, its features, and its areas from most to least specific."""

    target: str
    features: tuple[str, ...]
    areas: tuple[str, ...]


@dataclass(frozen=True)
class AreaModel:
    """A fitted model. `effects` is a DataFrame of `area` and `effect` because the area count grows with the data."""

    design: ModelSpec
    slopes: list[float]
    lowest: list[float]
    highest: list[float]
    overall_effect: float
    range_offsets: tuple[float, float]
    effects: DataFrame

    def score(self, df: DataFrame) -> DataFrame:
        """Add `estimate` and the `low` and `high` bounds of its 80% prediction interval."""
        joined_df = _with_area_effect(
            df.withColumns(_build_area_columns(self.design)), self.design, self.effects
        )
        log_estimate = self._trend() + coalesce("effect", lit(self.overall_effect))
        estimate = exp(greatest(lit(-30.0), least(log_estimate, lit(30.0))))
        low, high = (estimate * exp(lit(offset)) for offset in self.range_offsets)
        return joined_df.select(
            *df.columns,
            estimate.alias("estimate"),
            low.alias("low"),
            high.alias("high"),
        )

    def _trend(self) -> Column:
        return _trend(self.design, self.slopes, self.lowest, self.highest)

    def save(self, path: str) -> None:
        settings = {"target": self.design.target, "overall_effect": self.overall_effect}
        settings |= {
            name: list(getattr(self.design, name)) for name in ("features", "areas")
        }
        settings |= {
            name: list(getattr(self, name))
            for name in ("slopes", "lowest", "highest", "range_offsets")
        }
        single_row_df = self.effects.sparkSession.range(1, numPartitions=1)
        self.effects.write.mode("overwrite").parquet(f"{path}/effects")
        single_row_df.select(
            *(lit(value).alias(name) for name, value in settings.items())
        ).write.mode("overwrite").parquet(f"{path}/settings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AreaModel":
        row = spark.read.parquet(f"{path}/settings").first()
        spec = ModelSpec(row.target, tuple(row.features), tuple(row.areas))
        effects = spark.read.parquet(f"{path}/effects")
        return cls(
            spec,
            row.slopes,
            row.lowest,
            row.highest,
            row.overall_effect,
            tuple(row.range_offsets),
            effects,
        )


def fit(
    train_df: DataFrame, spec: ModelSpec, with_range: bool = True
) -> AreaModel | None:
    """Fit `spec` to `train_df`, which must have an `address` column. Return None for empty input."""
    feature_cols = [f"x{i}" for i in range(len(spec.features))]
    variables = dict(zip(feature_cols, map(expr, spec.features))) | {
        "y": log(expr(spec.target))
    }
    features_df = train_df.withColumns(variables | _build_area_columns(spec))

    quantiles = features_df.select(
        *(
            percentile(_fast_round(col(v), 2), [0.002, 0.05, 0.95, 0.998])
            for v in variables
        )
    )
    quantiles = dict(zip(variables, quantiles.first()))
    if quantiles["y"] is None:
        return None

    def is_within_quantiles(columns, low_idx: int, high_idx: int) -> Column:
        return reduce(
            and_,
            (
                _fast_round(col(v), 2).between(
                    quantiles[v][low_idx], quantiles[v][high_idx]
                )
                for v in columns
            ),
        )

    initial_fit = compute_moments(
        features_df.filter(is_within_quantiles(variables, 1, 2)), list(variables)
    )
    centered = [
        col(name) - float(mean) for name, mean in zip(variables, initial_fit.means)
    ]
    is_inlier = (
        F.abs(centered[-1] - linear_combination(initial_fit.slopes(), centered))
        <= MAX_PLAUSIBLE_LOG_ERROR
    )
    slopes = (
        compute_moments(
            features_df.filter(is_inlier & is_within_quantiles(feature_cols, 0, 3)),
            list(variables),
            ["area_0"],
        )
        .slopes()
        .tolist()
    )

    lower_bounds, upper_bounds = (
        [quantiles[name][i] for name in feature_cols] for i in (0, 3)
    )
    residual = _fast_round(
        col("y") - _trend(spec, slopes, lower_bounds, upper_bounds), 3
    )
    address_residuals = staged(
        features_df.groupBy("address", *_build_area_columns(spec)).agg(
            _fast_round(median(residual), 3).alias("typical"),
            min_by(residual, xxhash64(*train_df.columns)).alias("drawn"),
        )
    )
    overall_effect = address_residuals.agg(median("typical")).first()[0]
    offsets = (
        _estimate_interval_offsets(address_residuals, spec, overall_effect)
        if with_range
        else (0.0, 0.0)
    )
    return AreaModel(
        spec,
        slopes,
        lower_bounds,
        upper_bounds,
        overall_effect,
        offsets,
        staged(_compute_area_effects(address_residuals, spec)),
    )


def _fast_round(value: Column, decimals: int) -> Column:
    """Round using `F.rint`. Several times faster than `F.round`, which converts each double to a decimal."""
    return rint(value * 10**decimals) / 10**decimals


def _trend(
    spec: ModelSpec,
    slopes: list[float],
    lower_bounds: list[float],
    upper_bounds: list[float],
) -> Column:
    """Build the linear predictor, clipping each feature to its training range."""
    feature_bounds = zip(spec.features, lower_bounds, upper_bounds)
    return linear_combination(
        slopes,
        [
            expr(f"least(greatest({x}, {low}D), {high}D)")
            for x, low, high in feature_bounds
        ],
    )


def _build_area_columns(spec: ModelSpec) -> dict[str, Column]:
    return {
        f"area_{i}": expr(f"concat('{i}:', {area})")
        for i, area in enumerate(spec.areas)
    }


def _compute_area_effects(address_residuals: DataFrame, spec: ModelSpec) -> DataFrame:
    area_residuals = address_residuals.select(
        "typical", explode(array(*_build_area_columns(spec))).alias("area")
    ).dropna()
    return area_residuals.groupBy("area").agg(median("typical").alias("effect"))


def _with_area_effect(df: DataFrame, spec: ModelSpec, effects: DataFrame) -> DataFrame:
    """Add the effect of each row's most specific known area, or null if none matches."""
    area_cols = list(_build_area_columns(spec))
    joined_df = df
    for name in area_cols:
        joined_df = salted_join(
            joined_df,
            effects.toDF(name, f"{name}_effect"),
            [name],
            "left",
            find_hot_keys(df, [name]),
        )
    return joined_df.withColumn(
        "effect", coalesce(*(f"{name}_effect" for name in area_cols))
    )


def _estimate_interval_offsets(
    address_residuals: DataFrame, spec: ModelSpec, overall_effect: float
) -> tuple[float, float]:
    """Estimate the 10th and 90th percentile errors on 20% of addresses, using effects fitted on the rest."""
    is_validation = pmod(xxhash64("address"), 5) == 0
    validation_df = _with_area_effect(
        address_residuals.filter(is_validation),
        spec,
        _compute_area_effects(address_residuals.filter(~is_validation), spec),
    )
    error = _fast_round(col("drawn") - coalesce("effect", lit(overall_effect)), 3)
    offsets = validation_df.agg(percentile(error, [0.1, 0.9])).first()[0]
    return (
        (min(offsets[0], 0.0), max(offsets[1], 0.0))
        if offsets
        else DEFAULT_INTERVAL_OFFSETS
    )
