"""Impute missing scores from a hospital's observed scores."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from wardlens.functions.numbers import clamp
from wardlens.plans.benchmarks import with_mean_and_stddev
from wardlens.plans.measures import MEASURE, MEASURE_KEY

log = logging.getLogger(__name__)

# Effects are fitted to a hospital's z-scores level by level, each on the residuals of the previous
# levels. The number is a pseudo-count that shrinks that level's effect towards zero.
EFFECT_LEVELS = (
    (["hospital_id", "domain", "measure_id"], 0.5),
    (["hospital_id", "domain", "snapshot_date"], 4.0),
)
_MAX_STANDARD_SCORE = 3.0


def impute_scores(measures: DataFrame, held_out: Column) -> DataFrame:
    """Impute null scores in long-format measures, plus those masked by `held_out` for evaluation.

    Held-out scores do not leak into any estimate. The result has `actual_score`, `estimated_score`
    and the `mean` and `spread` of the measure's observed scores. Constant measures are excluded.
    Each window partition stays within one hospital and domain: at most measures x snapshots rows.
    """
    observed_score = when(~held_out, col("score"))
    scores = measures.select(*MEASURE_KEY, "score", observed_score.alias("known"))
    limit = _MAX_STANDARD_SCORE
    z_score = clamp(expr("try_divide(known - mean, spread)"), -limit, limit)
    df = (
        with_mean_and_stddev(scores, MEASURE, "known")
        .repartition("hospital_id", "domain")
        .withColumns({"standard": z_score, "fitted": lit(0.0)})
    )
    residual = col("standard") - col("fitted")
    for keys, pseudo_count in EFFECT_LEVELS:
        window = Window.partitionBy(keys)
        effect = F.sum(residual).over(window) / (
            count("standard").over(window) + pseudo_count
        )
        df = df.withColumn("fitted", col("fitted") + coalesce(effect, lit(0.0)))
    return df.filter("known IS NULL").selectExpr(
        *MEASURE_KEY,
        "score AS actual_score",
        "mean + spread * fitted AS estimated_score",
        "mean",
        "spread",
    )


def evaluate_holdout_error(estimates: DataFrame) -> dict[str, float | None]:
    """Log and return the mean absolute holdout error, in standard deviations of each measure.

    The baseline always predicts the measure's mean.
    """
    metrics = estimates.selectExpr(
        "count(actual_score) AS held_out",
        "avg(try_divide(abs(estimated_score - actual_score), spread)) AS model_error",
        "avg(try_divide(abs(mean - actual_score), spread)) AS baseline_error",
    ).first()
    log.info("error on held-out scores: %s", metrics.asDict())
    return metrics.asDict()
