"""Risk models for mortality and length of stay, trained on the case mix of historical encounters.

All codes and ages are used, however rare: feature hashing avoids a vocabulary cutoff, and
regularization keeps the coefficients of rare terms small.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.errors import InputError
from wardline.functions import stays
from wardline.functions.values import to_column, flag, or_default, parse_date
from wardline.layout import DIAGNOSES, ENCOUNTER_KEY, HEADER_DATES, PROCEDURES
from wardline.operators.checks import totals
from wardline.operators.ordering import cumulative_frame
from wardline.plans.encounters import current_encounters

NUM_HASH_FEATURES = 2**14

_NUMERIC_FEATURES = ("age", "diagnoses", "log_diagnoses", "complications")


def _categorical_term(prefix: str, value: Column | str) -> Column:
    return F.concat(F.lit(f"{prefix}="), to_column(value).cast("string"))


def _case_mix_features(*extra_terms: Column) -> list[Column]:
    """Build the case-mix features: categorical ``terms`` and numeric columns of roughly unit scale."""
    age = stays.age_in_years("dob", "admdate", rounded=False)
    header_terms = F.array(
        _categorical_term("decade", or_default(F.floor(age / 10), -1)),
        *[
            _categorical_term(name, or_default(name, ""))
            for name in ("sex", "admtype", "admsrc")
        ],
        _categorical_term(
            "principal", stays.diagnosis_category(F.get(DIAGNOSES.codes, 0))
        ),
    )
    secondary_terms = F.transform(
        F.slice(DIAGNOSES.codes, 2, DIAGNOSES.size),
        lambda code: _categorical_term("secondary", stays.diagnosis_category(code)),
    )
    diagnosis_count = stays.count_filled_slots(DIAGNOSES.codes)
    return [
        F.array_compact(F.concat(header_terms, secondary_terms, *extra_terms)).alias(
            "terms"
        ),
        # Nearly linear for plausible ages and saturating beyond them, which limits the leverage of a mistyped birth year.
        or_default(6 * F.tanh(age / 150), 0.0).alias("age"),
        (diagnosis_count / 5).alias("diagnoses"),
        F.log1p(diagnosis_count).alias("log_diagnoses"),
        F.log1p(F.size(F.filter(DIAGNOSES.details, lambda poa: poa == "N"))).alias(
            "complications"
        ),
    ]


def _select_encounters(extracts: DataFrame, *columns: str) -> DataFrame:
    dates = [parse_date(name).alias(name) for name in HEADER_DATES]
    return current_encounters(
        extracts,
        *dates,
        "sex",
        "admtype",
        "admsrc",
        DIAGNOSES.codes,
        DIAGNOSES.details,
        *columns,
    )


def _fit_pipeline(cases: DataFrame, estimator: Estimator) -> PipelineModel:
    if cases.isEmpty():
        raise InputError("there are no past encounters to learn from")
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="flags", numFeatures=NUM_HASH_FEATURES, binary=True
    )
    assembler = VectorAssembler(
        inputCols=["flags", *_NUMERIC_FEATURES], outputCol="features"
    )
    return Pipeline(stages=[hashing_tf, assembler, estimator]).fit(cases)


def mortality_cases(extracts: DataFrame) -> DataFrame:
    """Build the ``died`` label and case-mix features for encounters with a discharge date and status."""
    encounters = _select_encounters(extracts, "status").dropna(
        subset=["disdate", "status"]
    )
    return encounters.select(
        *ENCOUNTER_KEY,
        "disdate",
        flag(stays.died()).alias("died"),
        *_case_mix_features(),
    )


def fit_mortality(cases: DataFrame) -> PipelineModel:
    """Fit a logistic regression with L1 (lasso) regularization to drop the many uninformative terms."""
    estimator = LogisticRegression(
        labelCol="died",
        family="binomial",
        regParam=0.002,
        elasticNetParam=1.0,
        maxIter=20,
    )
    return _fit_pipeline(cases, estimator)


def score_mortality(model: PipelineModel, cases: DataFrame) -> DataFrame:
    """Predict the probability of death for each case."""
    return model.transform(cases).select(
        *ENCOUNTER_KEY, "died", vector_to_array("probability")[1].alias("risk")
    )


def evaluate_mortality_model(scores: DataFrame) -> dict[str, float | None]:
    """Evaluate discrimination (ROC AUC over 10,000 risk bins) and calibration on scored cases."""
    risk_bins = scores.groupBy(F.round("risk", 4).alias("level")).agg(
        F.sum("died").alias("deaths"),
        F.sum(1 - F.col("died")).alias("survivors"),
        F.sum("risk").alias("risk"),
    )
    lower_risk_survivors = (
        F.sum("survivors").over(cumulative_frame(Window.orderBy("level")))
        - F.col("survivors") / 2
    )
    pair_count = F.sum("deaths").cast("double") * F.sum("survivors")
    metrics = {
        "area_under_roc": F.try_divide(
            F.sum(F.col("deaths") * F.col("outranked")), pair_count
        ),
        "observed_deaths": F.sum("deaths"),
        "expected_deaths": F.sum("risk"),
    }
    return totals(risk_bins.withColumn("outranked", lower_risk_survivors), metrics)


def length_of_stay_cases(extracts: DataFrame) -> DataFrame:
    """Build the ``los`` label and case-mix features, including procedures, for stays of positive length."""
    procedure_terms = F.transform(
        PROCEDURES.codes, lambda code: _categorical_term("procedure", code)
    )
    los = stays.length_of_stay("admdate", "disdate").alias("los")
    cases = _select_encounters(extracts, PROCEDURES.codes).select(
        *ENCOUNTER_KEY, "disdate", los, *_case_mix_features(procedure_terms)
    )
    return cases.filter("los > 0")


def fit_stay(cases: DataFrame) -> PipelineModel:
    """Fit a ridge regression on log length of stay; the log dampens outliers such as a mistyped century.

    A final stage converts the prediction to the log-normal mean in days, using the residual variance.
    """
    estimator = LinearRegression(
        labelCol="log_los",
        regParam=0.001,
        standardization=False,
        solver="l-bfgs",
        maxIter=30,
    )
    model = _fit_pipeline(cases.withColumn("log_los", F.log("los")), estimator)
    variance = model.stages[-1].summary.meanSquaredError
    back_transform = SQLTransformer(
        statement=f"SELECT *, exp(prediction + {variance / 2}D) AS expected_los FROM __THIS__"
    )
    return PipelineModel([*model.stages, back_transform])


def score_stay(model: PipelineModel, cases: DataFrame) -> DataFrame:
    """Predict the expected length of stay in days for each case."""
    return model.transform(cases).select(*ENCOUNTER_KEY, "los", "expected_los")


def evaluate_length_of_stay_model(
    scores: DataFrame, training_cases: DataFrame
) -> dict[str, float | None]:
    """Compare the model's mean absolute error with a baseline that always predicts the training mean."""
    mean_los = training_cases.agg(F.avg("los")).first()[0]
    metrics = {
        "mean_absolute_error": F.avg(F.abs(F.col("los") - F.col("expected_los"))),
        "constant_prediction_error": F.avg(F.abs(F.col("los") - mean_los)),
        "observed_days": F.sum("los"),
        "expected_days": F.sum("expected_los"),
    }
    return totals(scores, metrics)
