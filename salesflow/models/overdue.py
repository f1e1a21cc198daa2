"""Overdue risk model for invoices."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from salesflow.functions.text import to_date
from salesflow.operators.joins import lookup_join
from salesflow.records.invoices import current_invoices, read_invoices
from salesflow.scratch import materialize, new_scratch_path

# Features available when an invoice is issued. String features are categorical.
_DAYS_TO_PAY_SQL = f"datediff({to_date('due_date')}, {to_date('issue_date')})"
FEATURES = {
    "payment_method": "payment_method",
    "currency": "currency",
    "log_days_to_pay": f"ln(1 + greatest({_DAYS_TO_PAY_SQL}, 0))",
    "has_due_date": f"double(nvl({_DAYS_TO_PAY_SQL} >= 0, false))",
    "log_amount": "ln(1 + least(abs(nvl(nullif(amount, 0), zeroifnull(subtotal))), 1e12))",
    "discounted": "double(zeroifnull(discount) > 0)",
}
PARTY_COLUMNS = ("seller_ssn", "buyer_ssn")

# Precision (1 / variance) of the prior that shrinks each party's log-odds offset towards 0.
_PARTY_PRIOR_PRECISION = 4
_NUM_HASHED_FEATURES = 1024
_RISK_SQL = "1 / (1 + exp(-log_odds))"


def build_invoice_features(invoices: DataFrame) -> DataFrame:
    """Build features from each invoice's latest state, with ``label`` 1 if OVERDUE and 0 if PAID."""
    label_sql = "CASE status WHEN 'OVERDUE' THEN 1 WHEN 'PAID' THEN 0 END AS label"
    feature_exprs = (f"{sql} AS {name}" for name, sql in FEATURES.items())
    return current_invoices(
        invoices, "status", label_sql, *PARTY_COLUMNS, *feature_exprs
    )


@dataclass(frozen=True)
class OverdueModel:
    """Logistic regression on invoice terms, with per-seller and per-buyer log-odds offsets.

    The offsets (``shifts``) are tables rather than coefficients, to scale to any number of parties.
    """

    regression: LogisticRegressionModel
    shifts: dict[str, DataFrame]

    @classmethod
    def fit(cls, training: DataFrame, folder: str) -> "OverdueModel":
        """Train on labelled ``build_invoice_features`` output and save the model to a new folder."""
        # Add one featureless example per label so the fit is well-defined with little or no data.
        prior_examples = training.sparkSession.sql(
            "SELECT explode(array(0, 1)) AS label"
        )
        examples = _vectorize(
            training.unionByName(prior_examples, allowMissingColumns=True)
        )
        LogisticRegression(regParam=1e-3, tol=1e-4).fit(examples).save(
            f"{folder}/regression"
        )
        # Reload the model to drop the training summary, which references the session and cannot
        # be serialised to executors.
        model = cls(LogisticRegressionModel.load(f"{folder}/regression"), {})
        shift_sql = f"sum(label - risk) / (sum(risk * (1 - risk)) + {_PARTY_PRIOR_PRECISION}) AS shift"
        for party_col in PARTY_COLUMNS:
            shifts = (
                model.score(training)
                .dropna(subset=party_col)
                .groupBy(party_col)
                .agg(expr(shift_sql))
            )
            model.shifts[party_col] = materialize(shifts, f"{folder}/{party_col}")
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "OverdueModel":
        """Load a model saved by ``fit``."""
        shifts = {
            party_col: spark.read.parquet(f"{folder}/{party_col}")
            for party_col in PARTY_COLUMNS
        }
        return cls(LogisticRegressionModel.load(f"{folder}/regression"), shifts)

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``risk``, the probability of becoming overdue, to ``build_invoice_features`` output."""
        predictions = self.regression.transform(_vectorize(features))
        scored = predictions.withColumn("log_odds", vector_to_array("rawPrediction")[1])
        for party_col, shifts in self.shifts.items():
            joined = lookup_join(scored, shifts, [party_col])
            scored = joined.withColumn(
                "log_odds", expr("log_odds + nvl(shift, 0)")
            ).drop("shift")
        return scored.selectExpr(*features.columns, f"{_RISK_SQL} AS risk")


def overdue_risk_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train an overdue risk model on paid and overdue invoices, and score the pending ones.

    ``risk`` is the probability of becoming overdue, based on the invoice's terms and the payment
    history of its seller and buyer. For evaluation, 20% of the labelled invoices are held out and
    also scored, with ``split`` set to ``test``. Use ``OverdueModel.load`` to load the model from
    ``output_dir``.
    """
    invoices = materialize(
        build_invoice_features(read_invoices(spark, data_dir))
    ).selectExpr(
        "*",
        """CASE WHEN status = 'PENDING' THEN 'pending' WHEN label IS NULL THEN NULL
            WHEN offset_no % 5 = 0 THEN 'test' ELSE 'train' END AS split""",
    )
    model_dir = output_dir or new_scratch_path(spark, "overdue-model")
    model = OverdueModel.fit(invoices.filter("split = 'train'"), model_dir)
    scored = model.score(invoices.filter("split != 'train'"))
    return scored.select("invoice_id", "split", "label", "risk")


def _vectorize(features: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES, inputCols=list(FEATURES), outputCol="features"
    )
    return hasher.transform(features)
