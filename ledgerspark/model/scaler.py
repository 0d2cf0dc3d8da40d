"""Feature statistics and robust scaling.

Quantiles use linear interpolation at position (n - 1) * q of the ascending values, which
is what Spark's ``percentile`` computes. MLlib's RobustScaler differs (no interpolation, no
centring by default, a zero range maps to 0), so it is not used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import FEATURES
from . import quantiles

QUARTILES = [0.25, 0.5, 0.75]
# percentile_approx accuracy: relative rank error is about 1 / accuracy.
APPROX_ACCURACY = 10_000


def _quartiles(c: str, approx: bool) -> F.Column:
    if approx:
        return F.percentile_approx(F.col(c), QUARTILES, APPROX_ACCURACY)
    return F.percentile(F.col(c), F.lit(QUARTILES))


def feature_summary(features: DataFrame, feature_cols=FEATURES, in_task_limit: int = quantiles.IN_TASK_LIMIT) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of each feature.

    One global aggregate computes the moments of all features (partial aggregates per task,
    merged once); the quartiles come from ``quantiles.exact_quantiles``. The result is three
    rows built from those values.
    """
    aggs = []
    for f in feature_cols:
        aggs += [
            F.count(F.col(f)).alias(f"{f}__count"),
            F.avg(f).alias(f"{f}__mean"),
            F.stddev_samp(f).alias(f"{f}__std"),
            F.min(f).cast("double").alias(f"{f}__min"),
            F.max(f).cast("double").alias(f"{f}__max"),
        ]
    moments = features.agg(*aggs).first()
    profiles = max(int(moments[f"{f}__count"]) for f in feature_cols)
    qv = quantiles.exact_quantiles(features, list(feature_cols), QUARTILES, n=profiles, limit=in_task_limit)
    rows = []
    for f in feature_cols:
        p25, p50, p75 = qv[f]
        rows.append(
            (f, int(moments[f"{f}__count"]), moments[f"{f}__mean"], moments[f"{f}__std"], moments[f"{f}__min"], p25, p50, p75, moments[f"{f}__max"])
        )
    schema = "feature string, count bigint, mean double, std double, min double, p25 double, p50 double, p75 double, max double"
    return features.sparkSession.createDataFrame(rows, schema)


def robust_scaler_fit(
    features: DataFrame,
    approx: bool = False,
    feature_cols=FEATURES,
    n: int | None = None,
    in_task_limit: int = quantiles.IN_TASK_LIMIT,
) -> DataFrame:
    """Per feature: q25, median, q75 and scale = q75 - q25 (a zero range becomes 1).

    Exact quantiles are computed in one aggregate for up to ``in_task_limit`` profiles and
    by distributed ranking beyond. ``approx=True`` uses ``percentile_approx`` instead.
    The result is three rows built from the fitted values.
    """
    spark = features.sparkSession
    if approx:
        row = features.agg(*[_quartiles(f, approx=True).alias(f) for f in feature_cols]).first()
        values = {f: (list(row[f]) if row[f] is not None else [None] * 3) for f in feature_cols}
    else:
        values = quantiles.exact_quantiles(features, list(feature_cols), QUARTILES, n=n, limit=in_task_limit)
    rows = []
    for f in feature_cols:
        q25, med, q75 = [None if v is None else float(v) for v in values[f]]
        scale = None if q25 is None else (1.0 if q75 - q25 == 0 else q75 - q25)
        rows.append((f, q25, med, q75, scale))
    return spark.createDataFrame(rows, "feature string, q25 double, median double, q75 double, scale double")


def scaler_params(stats: DataFrame) -> dict[str, tuple[float, float]]:
    """{feature: (median, scale)} from a fitted statistics frame (three rows)."""
    return {r["feature"]: (r["median"], r["scale"]) for r in stats.collect()}


def robust_scale(features: DataFrame, params: dict[str, tuple[float, float]], feature_cols=FEATURES) -> DataFrame:
    """(value - median) / scale per feature; the statistics are literals in the plan."""
    scaled = [
        ((F.col(f) - F.lit(params[f][0])) / F.lit(params[f][1])).alias(f) for f in feature_cols
    ]
    others = [c for c in features.columns if c not in feature_cols]
    return features.select(*others, *scaled)
