"""Predict fund categories from trading behaviour, as suggestions for funds missing from the manual classification."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.models.tiles import MIN_DAYS
from fundlake.operators.ordering import with_global_row_number
from fundlake.scratch import materialize
from fundlake.sources.classification import flatten

log = logging.getLogger(__name__)

# Every fifth labelled fund is held out.
HOLDOUT_MODULUS = 5


@dataclass(frozen=True)
class CategoryPredictions:
    """One row per fund with its `predicted_type`, plus the test set size and accuracy."""

    rows: DataFrame
    test_funds: int
    test_accuracy: float | None


def predict_categories(
    bars: DataFrame, navs: DataFrame, classification: DataFrame
) -> CategoryPredictions:
    """Fit a random forest on the training split and predict a category for every eligible fund.

    Features come only from trading behaviour, never from fund codes, names or tracking indices.
    """
    funds = materialize(_assign_split_roles(bars, classification))
    train = funds.filter("role = 'train'")
    categories = sorted(
        category for (category,) in train.select("known_type").distinct().collect()
    )
    if len(categories) < 2:
        only_category, confidence = (categories[0], 1.0) if categories else (None, None)
        predictions = funds.withColumns(
            {
                "predicted_type": F.lit(only_category).cast("string"),
                "confidence": F.lit(confidence).cast("double"),
            }
        )
    else:
        labelled = funds.withColumn(
            "label", F.array_position(F.lit(categories), F.col("known_type")) - 1
        )
        features = _build_features(
            bars, navs, labelled.filter("role = 'train'"), len(categories)
        )
        predictions = _fit_predict(
            materialize(labelled.join(features, "symbol")), categories
        ).select(*funds.columns, "predicted_type", "confidence")
    is_correct = F.expr("CAST(predicted_type <=> known_type AS int)")
    test_metrics = (
        predictions.filter("role = 'test'").agg(F.count("*"), F.avg(is_correct)).first()
    )
    log.info("Accuracy on the %d held-out funds: %s", *test_metrics)
    return CategoryPredictions(predictions, *test_metrics)


def _assign_split_roles(bars: DataFrame, classification: DataFrame) -> DataFrame:
    """Split funds with at least `MIN_DAYS` returns into train, test and unlabelled, as (symbol, role, known_type)."""
    eligible = (
        bars.groupBy("symbol")
        .agg(F.count("pct_chg").alias("days"))
        .filter(F.col("days") >= MIN_DAYS)
    )
    funds = eligible.join(flatten(classification), "symbol", "left").selectExpr(
        "symbol", "etf_type AS known_type"
    )
    is_unlabelled = F.isnull("known_type")
    role = (
        F.when(is_unlabelled, "unlabelled")
        .when(F.col("number") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    return with_global_row_number(funds, "number", is_unlabelled, "symbol").select(
        "symbol", role.alias("role"), "known_type"
    )


def _build_features(
    bars: DataFrame, navs: DataFrame, train: DataFrame, num_categories: int
) -> DataFrame:
    """Build `features` per symbol: median absolute return, range and premium, and directional agreement per category.

    Medians and signs are used because a single split or bad price would dominate a variance.
    """
    returns = bars.join(train.select("symbol", "label"), "symbol", "left").withColumn(
        "direction", F.signum("pct_chg")
    )
    vote_exprs = [
        f"if(label <=> {label}, direction, 0)" for label in range(num_categories)
    ]
    votes = returns.groupBy("date").agg(
        *(
            F.expr(f"sum({vote}) AS votes_{label}")
            for label, vote in enumerate(vote_exprs)
        )
    )
    # Subtract each training fund's own vote (leave-one-out) to prevent label leakage.
    agreement_exprs = [
        f"avg(direction * signum(votes_{label} - {vote}))"
        for label, vote in enumerate(vote_exprs)
    ]
    median_exprs = [
        "median(abs(pct_chg))",
        "median((high - low) / close)",
        "median(abs(close / nav - 1))",
    ]
    features = F.array(
        *(
            F.expr(f"coalesce({feature}, -1)")
            for feature in [*median_exprs, *agreement_exprs]
        )
    )
    # `votes` has one row per date, so it is small enough to broadcast.
    joined = returns.join(navs, ["date", "symbol"], "left").join(
        F.broadcast(votes), "date"
    )
    return joined.groupBy("symbol").agg(array_to_vector(features).alias("features"))


def _fit_predict(funds: DataFrame, categories: list[str]) -> DataFrame:
    # Disable bootstrapping so every tree trains on every fund and single-fund categories are still learnt.
    model = RandomForestClassifier(
        numTrees=60, maxDepth=8, bootstrap=False, seed=0
    ).fit(funds.filter("role = 'train'"))
    # Copy the model to drop its training summary, whose session is not serializable once it has observed a metric.
    return (
        model.copy()
        .transform(funds)
        .withColumns(
            {
                "predicted_type": F.get(
                    F.lit(categories), F.col("prediction").cast("int")
                ),
                "confidence": F.array_max(vector_to_array("probability")),
            }
        )
    )
