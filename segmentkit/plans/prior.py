"""Jobs that learn from the prior extract and apply what they learned to the current one."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit import columns as C
from segmentkit.operators.features import Standardizer, category_text, median_fit, medians_to_fill, standardizer_fit
from segmentkit.operators.fitting import fit_all
from segmentkit.plans.base import CURRENT, PRIOR, latest_rows
from segmentkit.session import durable, job_folder
from segmentkit.sources.snapshots import write_table
from segmentkit.sources.tables import read_table

PENALTY = 0.005  # times the sum of squared weights, added to the mean log loss


@dataclass(frozen=True)
class LeaveModel:
    """A logistic regression on standardised model features: how likely a customer-brand is to leave."""

    scaler: Standardizer
    weights: tuple[float, ...]
    intercept: float

    def margin(self, rows: DataFrame) -> Column:
        """Log odds of leaving; a missing feature counts as average."""
        terms = [F.coalesce(self.scaler.expr(rows, f), F.lit(0.0)) * w for f, w in zip(C.MODEL_FEATURES, self.weights)]
        return sum(terms, F.lit(self.intercept))

    def probability(self, rows: DataFrame) -> Column:
        return 1 / (1 + F.exp(-self.margin(rows)))


def prior_customers(spark: SparkSession, root: str) -> DataFrame:
    """Each prior customer-brand's latest version, prepared for the model, and whether it has left since (``left``)."""
    still = read_table(spark, root, CURRENT).select(*C.KEYS).distinct().withColumn("_still", F.lit(True))
    prior = latest_rows(spark, root, PRIOR)
    return prior.join(still, list(C.KEYS), "left").withColumn("left", F.col("_still").isNull()).drop("_still")


def fit_leave_model(customers: DataFrame) -> LeaveModel:
    """Learn from customers with ``left``. Fails when none left, or all did."""
    rows, left = customers.agg(F.count(F.lit(1)), F.count_if("left")).first()
    if not left or left == rows:
        raise ValueError(f"nothing to learn: {left} of {rows} customer-brands left since the prior extract")
    (moments,) = fit_all(customers, standardizer_fit(customers, C.MODEL_FEATURES))
    scaler = Standardizer.from_moments(moments)
    features = F.array(*[F.coalesce(scaler.expr(customers, f), F.lit(0.0)) for f in C.MODEL_FEATURES])
    marked = customers.select(array_to_vector(features).alias("features"), F.col("left").cast("double").alias("label"))
    # Spark halves the sum of squares in its penalty.
    model = LogisticRegression(regParam=2 * PENALTY, standardization=False, tol=1e-14, maxIter=1000).fit(marked)
    return LeaveModel(scaler, tuple(float(w) for w in model.coefficients), float(model.intercept))


def saved_leave_model(spark: SparkSession, root: str) -> LeaveModel:
    """The model learned from all prior customers; its weights, means and deviations are saved as a table."""
    model = fit_leave_model(durable(prior_customers(spark, root)))
    saved = [(f, model.scaler.means[f], model.scaler.stds[f], w) for f, w in zip(C.MODEL_FEATURES, model.weights)]
    write_table(spark.createDataFrame([*saved, ("intercept", None, None, model.intercept)],
                                      "feature string, mean double, std double, weight double"),
                job_folder(spark, root, "models"), "churn_risk.parquet")
    return model


def churn_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each current customer-brand's probability of leaving, learned from who left since the prior extract.

    The model looks at every key's latest version. Fails when no key left, or
    all did.
    """
    model = saved_leave_model(spark, root)
    current = latest_rows(spark, root, CURRENT)
    return current.select(*C.KEYS, model.probability(current).alias("p_leave"))


def prior_fitted_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Encode every current row with the flag medians and category levels of the prior extract.

    ``levels`` lists the indicators that are 1, as 'column=level'; ``unseen``
    the columns whose level the prior extract lacks. A missing household
    attribute is a level of its own, a missing channel none. What was learned
    is saved as a table of one row per column.
    """
    traits = ("channel", *C.EDM_ATTRIBUTES)

    def level(rows: DataFrame, trait: str):
        text = category_text(rows, trait)
        return text if trait == "channel" else F.coalesce(text, F.lit(C.UNKNOWN_LEVEL))

    prior, current = (read_table(spark, root, name) for name in (PRIOR, CURRENT))
    (medians,) = fit_all(prior, median_fit(prior, C.PASSPORT_FLAGS))
    flags = spark.createDataFrame([(f, *medians[f]) for f in C.PASSPORT_FLAGS], "column string, median double")
    sets = prior.agg(*[F.collect_set(level(prior, t)).alias(t) for t in traits])
    found = sets.select(F.inline(F.array(*[F.struct(F.lit(t).alias("column"), F.col(t).alias("levels")) for t in traits])))
    saved = spark.read.parquet(write_table(flags.unionByName(found, allowMissingColumns=True),
                                           job_folder(spark, root, "models"), "prior_encoding.parquet"))
    known = saved.where("levels is not null").agg(F.map_from_entries(F.collect_list(F.struct("column", "levels")))).scalar()
    rows = medians_to_fill(medians).transform(current).withColumn("_known", known)
    entries = F.array(*[F.struct(F.lit(t).alias("trait"), level(current, t).alias("level")) for t in traits])
    seen = F.transform(F.filter(entries, lambda e: e["level"].isNotNull()), lambda e: F.struct(
        e["trait"].alias("trait"), e["level"].alias("level"), F.array_contains(F.element_at("_known", e["trait"]), e["level"]).alias("seen")))
    rows = rows.withColumn("_seen", seen)
    return rows.select(
        *C.KEYS, C.LOADED_AT, *C.PASSPORT_FLAGS,
        F.transform(F.filter("_seen", lambda e: e["seen"]), lambda e: F.concat(e["trait"], F.lit("="), e["level"])).alias("levels"),
        F.transform(F.filter("_seen", lambda e: ~e["seen"]), lambda e: e["trait"]).alias("unseen"))
