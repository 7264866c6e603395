"""Predict which monthly active desktop users will not return within 28 days."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from rollcall.days import DATE_COLUMN, MONTH_DAYS, DayRange, shift_date, sql_date
from rollcall.plans.desktop import Desktop
from rollcall.session import materialize
from rollcall.vocabulary import DEFAULT_DAYS

ACTIVITY_COLUMNS = ("days_since_seen", "days_since_first", "days_active")

# ``silence`` measures how unlikely the current inactivity gap is given the client's past activity
# rate: a week of inactivity is normal for a monthly user but a strong signal for a daily user.
_PAST_ACTIVITY_RATE = "days_active / (days_since_first - days_since_seen + 3)"
FEATURES = {
    "recency": "log1p(days_since_seen)",
    "frequency": "ln(days_active)",
    "silence": f"log1p(-days_since_seen * ln(1 - {_PAST_ACTIVITY_RATE}))",
}


def build_churn_examples(activity: DataFrame, cutoff: date) -> DataFrame:
    """Return activity up to ``cutoff`` and a ``churned`` label for its monthly active users."""
    date_range = DayRange(
        shift_date(cutoff, 1 - MONTH_DAYS), shift_date(cutoff, MONTH_DAYS)
    )
    with_age = activity.filter(date_range.holds()).selectExpr(
        "client_id", f"datediff({sql_date(cutoff)}, {DATE_COLUMN}) AS age"
    )
    history_filter = "FILTER (WHERE age >= 0)"
    clients = with_age.groupBy("client_id").agg(
        expr(f"bigint(min(age) {history_filter}) AS days_since_seen"),
        expr(f"max(age) {history_filter} AS days_since_first"),
        expr(f"bit_count(bit_or(shiftleft(1, age)) {history_filter}) AS days_active"),
        expr("every(age >= 0) AS churned"),
    )
    return clients.filter("days_since_seen IS NOT NULL")


def fit_churn_model(examples: DataFrame) -> Column:
    """Fit a logistic regression and return the churn probability as a column expression.

    ``examples`` comes from ``build_churn_examples``. Clients with identical activity columns are
    aggregated into one weighted example, so training uses under 4,000 rows for any number of
    clients. If either class is missing, every client gets the smoothed overall churn rate.
    """
    counts = materialize(
        examples.groupBy(*ACTIVITY_COLUMNS).agg(
            expr("count(*) AS clients"), expr("count_if(churned) AS lost")
        )
    )
    [(total, churned)] = counts.selectExpr(
        "nvl(sum(clients), 0)", "nvl(sum(lost), 0)"
    ).collect()
    if churned in (0, total):
        return lit((churned + 1) / (total + 2))

    features = (f"{expression} AS {name}" for name, expression in FEATURES.items())
    training = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(counts.selectExpr("clients", "lost / clients AS label", *features))
    model = GeneralizedLinearRegression(
        family="binomial", weightCol="clients", regParam=0.001, tol=0.01
    ).fit(training)
    terms = (
        f"{weight}D * {term}"
        for weight, term in zip(model.coefficients, FEATURES.values())
    )
    return expr(f"1 / (1 + exp(-({model.intercept}D + {' + '.join(terms)})))")


def desktop_churn_model(
    spark: SparkSession,
    source_dir: str,
    cutoff: date = shift_date(DEFAULT_DAYS.last, -MONTH_DAYS),
) -> DataFrame:
    """Return the churn probability and actual outcome of each monthly active user at ``cutoff``.

    The model is trained on the cohort from 28 days earlier, whose labels become available at the
    cutoff. Rows after the cutoff are used only for the ``churned`` column.
    """
    activity = Desktop(spark, source_dir).sightings()
    probability = fit_churn_model(
        build_churn_examples(activity, shift_date(cutoff, -MONTH_DAYS))
    )
    return build_churn_examples(activity, cutoff).select(
        "client_id",
        "days_since_seen",
        "churned",
        probability.alias("churn_probability"),
    )
