"""Logistic regression models for bot detection, purchase propensity and review recommendations.

Each model holds out the keys divisible by five. Held-out and unlabelled rows are scored but never
used for training, and features are hashed, so those rows cannot leak into the model.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.clock import seconds_between
from clickloom.functions.events import PAGE_NUMBER, SEARCH_TEMPLATES, is_product_page
from clickloom.operators.reviews import REVIEW_ID, is_approved
from clickloom.operators.sessions import flag_ordering_sessions
from clickloom.sources.scratch import materialize

HOLD_OUT_EVERY = 5


def score_held_out(
    examples: DataFrame, key_col: str, score_col: str, *, features: int, penalty: float
) -> DataFrame:
    """Fit a model predicting a 0/1 ``label`` from ``tokens``, and score the non-training rows.

    ``penalty`` is the precision of a normal prior on each weight (L2 regularization), so its effect
    decreases as the data grows. If either class is missing from the training set, every row gets
    the Laplace-smoothed positive rate.
    """
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=features, binary=True
    )
    examples = materialize(
        hashing_tf.transform(examples).select(key_col, "label", "features")
    )
    is_training = F.col("label").isNotNull() & (F.col(key_col) % HOLD_OUT_EVERY != 0)
    training = examples.filter(is_training)
    scoring = examples.filter(~is_training)
    num_rows, num_positives = training.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if num_positives in (0, num_rows):
        return scoring.select(
            key_col,
            "label",
            F.lit((num_positives + 1) / (num_rows + 2)).alias(score_col),
        )
    estimator = LogisticRegression(
        regParam=penalty / num_rows, standardization=False, tol=1e-4
    )
    scored = estimator.fit(training).transform(scoring)
    return scored.select(
        key_col, "label", vector_to_array(F.col("probability"))[1].alias(score_col)
    )


def bot_scores(pageviews: DataFrame, sessions: DataFrame) -> DataFrame:
    """Score sessions by time per page, length and page mix, with the latest bot flags as labels."""
    length_bin = _log_bin(F.count("*"))
    pace_bin = _log_bin(_seconds_per_page())
    conditions = {
        "products": is_product_page(),
        "searches": F.col("page_template").isin(*SEARCH_TEMPLATES),
        "carts": F.col("page_template") == "cart",
        "unreferred": F.isnull("previous_page_name"),
        "cookieless": F.isnull("visitor_key"),
    }
    tokens = [
        _feature_token("length", length_bin),
        _feature_token("pace", pace_bin),
        _feature_token("length and pace", length_bin, pace_bin),
        *[
            _feature_token(name, F.ceil(4 * F.avg(condition.cast("int"))))
            for name, condition in conditions.items()
        ],
    ]
    session_features = pageviews.groupBy("session_key").agg(
        F.array(*tokens).alias("tokens")
    )
    labels = (
        sessions.groupBy("session_key")
        .agg(F.max_by("session_bot_flag", "load_datetime").alias("label"))
        .filter(F.col("label").isin(0, 1))
    )
    examples = session_features.join(labels, "session_key", "left")
    return score_held_out(
        examples, "session_key", "bot_score", features=2**12, penalty=2.0
    )


def order_scores(
    pageviews: DataFrame, checkouts: DataFrame, num_pages: int = 3
) -> DataFrame:
    """Predict a session's order probability from the templates and timing of its first pages."""
    templates = [
        F.coalesce(
            F.min(F.when(F.col(PAGE_NUMBER) == page, F.col("page_template"))),
            F.lit("-"),
        )
        for page in range(1, num_pages + 1)
    ]
    tokens = [
        *[
            _feature_token(f"page {page}", template)
            for page, template in enumerate(templates, 1)
        ],
        _feature_token("path", *templates),
        _feature_token("pace", _log_bin(_seconds_per_page())),
        _feature_token("saw a product", F.bool_or(is_product_page())),
        _feature_token("cookieless", F.bool_or(F.isnull("visitor_key"))),
    ]
    session_features = (
        pageviews.filter(F.col(PAGE_NUMBER) <= num_pages)
        .groupBy("session_key")
        .agg(F.array(*tokens).alias("tokens"))
    )
    examples = flag_ordering_sessions(session_features, checkouts, "label")
    return score_held_out(
        examples, "session_key", "order_score", features=2**12, penalty=5.0
    )


def recommend_scores(reviews: DataFrame) -> DataFrame:
    """Predict an approved review's recommendation probability from the n-grams of all its texts."""
    flag = F.col("product_recommended_flag")
    # Lower- then upper-casing also case-folds letters like U+00DF, whose upper case is two letters.
    text = F.upper(F.concat_ws(" ", F.lower("review_title"), F.lower("review_text")))
    tokenized = reviews.filter(is_approved()).select(
        REVIEW_ID,
        F.when(flag.isin(0, 1), flag).alias("label"),
        F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}']+|\p{So}"), 0).alias("words"),
    )
    distinct_texts = F.sort_array(F.collect_set(F.concat("words", "pairs")))
    examples = (
        NGram(n=2, inputCol="words", outputCol="pairs")
        .transform(tokenized)
        .groupBy(REVIEW_ID)
        .agg(F.max("label").alias("label"), F.flatten(distinct_texts).alias("tokens"))
    )
    return score_held_out(
        examples, REVIEW_ID, "recommend_score", features=2**16, penalty=10.0
    )


def _seconds_per_page() -> Column:
    time_col = "session_pageview_datetime"
    page_span = F.max(PAGE_NUMBER).cast("bigint") - F.min(PAGE_NUMBER)
    return F.try_divide(seconds_between(F.min(time_col), F.max(time_col)), page_span)


def _log_bin(value: Column) -> Column:
    """Bin a value on a log2 scale so that a linear model can fit nonlinear effects."""
    return F.floor(F.log2(value + 1))


def _feature_token(name: str, *values: Column) -> Column:
    return F.concat_ws("/", F.lit(name), *values)
