"""Predict delivery duration from the features available when the delivery is created.

The model is a least-squares regression of actual duration on estimated minutes, plus random effects
for the hour of day and the agent's vehicle. Effects with less evidence are shrunk further towards
zero, so with sparse or uninformative data the model falls back to the regression. Fitting takes two
aggregations with decimal sums, so the result does not depend on partitioning.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from tiffin.functions.parsing import matches
from tiffin.functions.sqltext import literal, unpivot
from tiffin.model.entities import AGENT, DELIVERY
from tiffin.operators.newest import get_current_rows
from tiffin.operators.relational import (
    aggregate,
    create_literal_df,
    join_lookup,
    with_group_aggregates,
)
from tiffin.reports.deliveries import (
    IS_DELIVERED,
    DELIVERY_DURATION_SECONDS,
    with_values_at_creation,
)
from tiffin.scratch import materialize
from tiffin.sources.store import save_table

# Longer durations are treated as data errors.
MAX_DURATION_MINUTES = 240

# SQL expressions for the categorical features, keyed by their term name in the model.
_CATEGORICAL_FEATURES = {
    "hour": "CAST(hour(created_date) AS STRING)",
    "vehicle": "vehicle",
}


def build_examples(raw_delivery: DataFrame, raw_agent: DataFrame) -> DataFrame:
    """Return completed deliveries that have a valid estimate, with their duration and the vehicle as of creation."""
    deliveries_df = get_current_rows(
        raw_delivery,
        DELIVERY,
        ["delivery_status", "estimated_time", "delivery_date", "created_date"],
    )
    has_estimate = matches("estimated_time", r"\d{1,3} mins")
    durations_df = deliveries_df.filter(
        f"{IS_DELIVERED} AND {has_estimate}"
    ).selectExpr(
        *DELIVERY.key,
        "created_date",
        "try_cast(substring_index(estimated_time, ' ', 1) AS INT) AS estimated_minutes",
        f"{DELIVERY_DURATION_SECONDS} AS seconds",
    )
    valid_df = durations_df.filter(
        f"seconds > 0 AND seconds <= {60 * MAX_DURATION_MINUTES}"
    )
    return with_values_at_creation(
        valid_df, "delivery_agent_id_fk", raw_agent, AGENT, {"vehicle_type": "vehicle"}
    )


def fit(training_df: DataFrame) -> DataFrame:
    """Return model rows of ``term``, ``level`` and ``weight`` (seconds); coefficients are null for empty input."""
    intercept, slope = _fit_linear_regression(training_df)
    coefficients = [("line", "intercept", intercept), ("line", "slope", slope)]
    coefficients_df = create_literal_df(
        training_df.sparkSession, ["term", "level", "weight"], coefficients
    )
    residuals_df = training_df.selectExpr(
        unpivot(
            ["term", "level"],
            [
                (literal(term), level_expr)
                for term, level_expr in _CATEGORICAL_FEATURES.items()
            ],
        ),
        f"CAST(seconds - ({literal(intercept)} + {literal(slope)} * estimated_minutes) AS DECIMAL(12, 3)) AS residual",
    )
    return coefficients_df.unionByName(
        _fit_random_effects(residuals_df.filter("level IS NOT NULL"))
    )


def predict(df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add ``predicted_minutes``. Categorical levels not seen in training have no effect."""
    coefficients = {
        level: literal(weight)
        for _, level, weight in model_df.filter("term = 'line'").collect()
    }
    scored_df = df.selectExpr(
        "*",
        f"{coefficients['intercept']} + {coefficients['slope']} * estimated_minutes AS _sum",
    )
    for term, level_expr in _CATEGORICAL_FEATURES.items():
        effects_df = model_df.filter(f"term = {literal(term)}").drop("term")
        scored_df = join_lookup(
            scored_df.selectExpr("*", f"{level_expr} AS level"), effects_df, ["level"]
        ).selectExpr(
            "* EXCEPT (level, weight, _sum)", "_sum + coalesce(weight, 0) AS _sum"
        )
    return scored_df.selectExpr("* EXCEPT (_sum)", "_sum / 60 AS predicted_minutes")


def backtest(
    raw_delivery: DataFrame, raw_agent: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Fit and save a model on deliveries created before the cutoff, then predict the later ones."""
    examples_df = materialize(build_examples(raw_delivery, raw_agent), "examples").rows
    is_training = f"created_date < {literal(cutoff)}"
    model_df = save_table(
        fit(examples_df.filter(is_training)),
        model_path,
        "duration_model",
        "Terms of the duration model",
    )
    return predict(examples_df.filter(f"NOT {is_training}"), model_df).selectExpr(
        *DELIVERY.key,
        "estimated_minutes",
        "CAST(seconds AS DOUBLE) / 60 AS actual_minutes",
        "predicted_minutes",
    )


def _fit_linear_regression(
    training_df: DataFrame,
) -> tuple[float, float] | tuple[None, None]:
    """Return the least-squares intercept and slope. The slope is zero if all estimates are equal."""
    count, sum_x, sum_y, sum_xx, sum_xy = training_df.selectExpr(
        "count(*)",
        "sum(estimated_minutes)",
        "sum(seconds)",
        "sum(estimated_minutes * estimated_minutes)",
        "sum(estimated_minutes * seconds)",
    ).first()
    if not count:
        return None, None
    denominator = count * sum_xx - sum_x * sum_x
    slope = float(count * sum_xy - sum_x * sum_y) / denominator if denominator else 0.0
    return (float(sum_y) - slope * sum_x) / count, slope


def _fit_random_effects(residuals_df: DataFrame) -> DataFrame:
    """Return each level's mean residual, shrunk using a one-way random-effects model for its term."""
    level_stats_df = aggregate(
        residuals_df,
        ["term", "level"],
        size="count(*)",
        total="sum(residual)",
        squares="sum(residual * residual)",
    ).selectExpr(
        "*", "CAST(CAST(total AS DOUBLE) * total / size AS DECIMAL(30, 3)) AS explained"
    )
    pooled_stats_df = with_group_aggregates(
        level_stats_df,
        ["term"],
        noise="try_divide(CAST(sum(squares) - sum(explained) AS DOUBLE), sum(size) - count(*))",
        all_explained="CAST(sum(explained) AS DOUBLE)",
        level_count="count(*)",
        example_count="sum(size)",
    )
    # Between-level variance is the explained variance in excess of that expected from noise alone.
    variance_df = pooled_stats_df.selectExpr(
        "*", "(all_explained - level_count * noise) / example_count AS signal"
    )
    return variance_df.filter("signal > 0").selectExpr(
        "term", "level", "total * signal / (size * signal + noise) AS weight"
    )
