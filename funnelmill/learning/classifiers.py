"""Logistic regression classifiers for lead conversion and grade.

Features are hashed, so there is no vocabulary to collect or join, model size does not grow with the
number of campaigns or domains, and null or unseen values need no special handling.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    concat,
    floor,
    get,
    ifnull,
    lit,
    log2,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    to_date,
    transform,
    when,
)

from funnelmill.analytics.leads import filter_dated_leads
from funnelmill.learning import regression
from funnelmill.rules import GRADES
from funnelmill.sources.scratch import materialize

# Lead source attributes. None depends on the lead's outcome, so there is no target leakage.
ORIGIN_FEATURES = (
    "country",
    "lead_channel",
    "account_first_touch",
    "account_last_touch",
    "channel_first_touch",
    "channel_last_touch",
    "campaign_first_touch",
    "campaign_last_touch",
)

# Size of the hashed feature space, independent of the data. Increase it for millions of campaigns or domains.
NUM_FEATURES = 2**17

# L2 penalty on the summed loss. A feature value needs a few dozen leads to get a substantial weight.
REGULARIZATION_STRENGTH = 10.0

# Training stops when the relative improvement is below the tolerance. Not converging within the limit is an error.
TOLERANCE = 1e-6
MAX_ITERATIONS = 5_000


def _hash_feature(name: str, value: Column) -> Column:
    """Hash a feature name and value to an integer, treating null as its own category."""
    return F.hash(lit(name), value)


def _extract_email_domain() -> Column:
    return regexp_extract("contact", "@([^@]*)$", 1)


def _hash_word_features(name: str, text: Column) -> Column:
    """Tokenize ``text`` and hash each word, so the model generalizes to unseen forms or domains with shared words."""
    words = regexp_extract_all(lower(ifnull(text, lit(""))), lit(r"[\p{L}\p{N}]+"), 0)
    return transform(words, lambda word: _hash_feature(name, word))


def _build_features(columns: Sequence[str]) -> Column:
    hashes = array(*(_hash_feature(name, col(name)) for name in columns))
    return concat(hashes, _hash_word_features("domain", _extract_email_domain()))


def _fit_and_predict(examples: DataFrame, num_features: int) -> DataFrame:
    """Fit ``label`` on ``terms`` where ``trains`` is true; return the rest with ``chances`` and ``prediction``."""
    feature_indices = array_distinct(
        transform("terms", lambda term: pmod(F.hash(term), lit(num_features)))
    )
    examples = materialize(examples.withColumn("slots", feature_indices).drop("terms"))
    training = examples.filter("trains")
    holdout = examples.filter("NOT trains")
    if training.isEmpty():
        return holdout.filter(lit(False)).selectExpr(
            "*", "array(0D) AS chances", "0 AS prediction"
        )
    return regression.fit(
        training, num_features, REGULARIZATION_STRENGTH, TOLERANCE, MAX_ITERATIONS
    ).predict(holdout)


def score_mql_propensity(
    leads: DataFrame, cutoff: date, num_features: int = NUM_FEATURES
) -> DataFrame:
    """Train an MQL classifier on leads before ``cutoff`` and give later leads a ``score`` from 0 to 1."""
    bucketed = filter_dated_leads(leads).withColumn(
        "conversions_band", floor(log2("qty_conversions"))
    )
    examples = bucketed.select(
        "id",
        _build_features(
            ["icp_score", "conversions_band", "is_new_lead", *ORIGIN_FEATURES]
        ).alias("terms"),
        col("converted_to_mql").cast("double").alias("label"),
        (col("data_referencia") < cutoff).alias("trains"),
    )
    scored = _fit_and_predict(examples, num_features)
    return scored.selectExpr("id", "label = 1 AS is_mql", "get(chances, 1) AS score")


def predict_grades(
    leads: DataFrame, cutoff: date, num_features: int = NUM_FEATURES
) -> DataFrame:
    """Train on leads before ``cutoff`` that have a valid grade, and predict the grade of all other leads."""
    known_grade = when(col("icp_score").isin(*GRADES), col("icp_score"))
    forms = [
        _hash_word_features(name, col(name))
        for name in ("identifier_first_touch", "identifier_last_touch")
    ]
    examples = leads.select(
        "id",
        known_grade.alias("known_grade"),
        concat(_build_features(ORIGIN_FEATURES), *forms).alias("terms"),
        (array_position(lit(list(GRADES)), known_grade) - 1)
        .cast("double")
        .alias("label"),
        (known_grade.isNotNull() & (to_date("last_touch_date") < cutoff))
        .eqNullSafe(True)
        .alias("trains"),
    )
    predicted_grade = get(lit(list(GRADES)), col("prediction")).alias("predicted_grade")
    return _fit_and_predict(examples, num_features).select(
        "id", "known_grade", predicted_grade
    )
