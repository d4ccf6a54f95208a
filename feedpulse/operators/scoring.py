"""An additive model that predicts a binary outcome from user attributes, fitted with aggregations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.operators.joins import join_lookup
from feedpulse.operators.series import unpivot_metrics
from feedpulse.scratch import materialize
from feedpulse.sources.schemas import ATTRIBUTES

# Shrinkage prior: each attribute value's effect is estimated as if this many extra users had zero effect.
PRIOR_USERS = 100


def score_by_attributes(
    users: DataFrame, label_col: str, prior_users: int = PRIOR_USERS
) -> DataFrame:
    """Add ``score``, the predicted probability of the boolean ``label_col``, trained on rows not ``held_out``.

    The additive model starts from ``baseline``, the positive rate in the user's ten-year age bucket. Each
    attribute in turn then adds ``<attribute>_effect``: the mean residual of the users who share its
    value, shrunk toward 0. No step can increase the training error.
    """
    label = F.col(label_col).cast("double")
    is_training = ~F.col("held_out")
    users = materialize(
        users.withColumn("_level", _null_safe_join_key(F.floor(F.col("age") / 10)))
    )
    overall_rate = (
        users.filter(is_training)
        .select(F.coalesce(F.avg(label), F.lit(0.5)))
        .first()[0]
    )
    age_baselines = (
        users.filter(is_training).groupBy("_level").agg(F.avg(label).alias("baseline"))
    )
    scored = join_lookup(users, age_baselines, ["_level"], "left").fillna(
        overall_rate, "baseline"
    )
    scored = scored.withColumn("score", F.col("baseline"))
    for attribute in ATTRIBUTES:
        effect_col = f"{attribute}_effect"
        scored = scored.withColumn("_level", _null_safe_join_key(attribute))
        shrunk_residual = F.sum(label - F.col("score")) / (F.count("*") + prior_users)
        effects = (
            scored.filter(is_training)
            .groupBy("_level")
            .agg(shrunk_residual.alias(effect_col))
        )
        scored = join_lookup(scored, effects, ["_level"], "left").fillna(
            0.0, effect_col
        )
        scored = materialize(
            scored.withColumn("score", F.col("score") + F.col(effect_col))
        )
    return scored.drop("_level").withColumns(
        {
            "score": F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)),
            "age_effect": F.col("age_effect") + F.col("baseline") - overall_rate,
        }
    )


def compute_attribute_importance(scored: DataFrame) -> DataFrame:
    """Compute the standard deviation, minimum and maximum of each attribute's effect on the score."""
    effects = scored.select(
        *(F.col(f"{name}_effect").alias(name) for name in ATTRIBUTES)
    )
    return (
        unpivot_metrics(effects, [], ATTRIBUTES, "attribute")
        .groupBy("attribute")
        .agg(
            F.stddev_pop("value").alias("influence"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
    )


def compute_score_mse(scored: DataFrame, label_col: str) -> DataFrame:
    """Compute the mean squared error of the score and its baseline, separately for training and held-out users."""
    mse_aggs = [
        F.avg(F.pow(F.col(label_col).cast("double") - F.col(name), 2)).alias(
            f"{name}_mse"
        )
        for name in ("score", "baseline")
    ]
    return scored.groupBy("held_out").agg(F.count("*").alias("users"), *mse_aggs)


def _null_safe_join_key(column: str | Column) -> Column:
    """Encode a column as a join key on which nulls match each other."""
    return F.to_json(F.array(column))
