"""Attribution of orders to page templates by their removal effect in a Markov chain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.events import PAGE_NUMBER
from clickloom.functions.stats import sum_or_zero
from clickloom.operators.joins import skew_join, union_all
from clickloom.operators.matrices import invert
from clickloom.operators.sequences import with_row_number
from clickloom.operators.sessions import flag_ordering_sessions
from clickloom.operators.traffic import with_session_lags
from clickloom.sources.literals import create_literal_df
from clickloom.sources.scratch import materialize

# State 0 represents an order. Templates are numbered from 1, using _NUMBERING_CHUNKS tasks.
_CONVERSION_STATE = 0
_NUMBERING_CHUNKS = 64


def count_transitions(pageviews: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Count transitions from each ``source`` to each template, overall and in converting sessions.

    ``source`` is null at the start of a session.
    """
    steps = (
        pageviews.filter(F.col("page_template").isNotNull())
        .select("session_key", PAGE_NUMBER, "page_template")
        .distinct()
    )
    return (
        with_session_lags(steps, {"source": ("page_template", 1)}, "page_template")
        .transform(flag_ordering_sessions, checkouts, "ordered")
        .groupBy("source", "page_template")
        .agg(F.count("*").alias("moves"), F.sum("ordered").alias("buyer_moves"))
    )


def removal_effects(transitions: DataFrame) -> DataFrame:
    """Compute, per template, the conversion probability if reaching it ended the session.

    A single distributed matrix inversion gives the expected visits between the states from
    ``count_transitions``, from which all removal effects follow. The number of paths reaching a
    template is its arrivals divided by the expected visits per such path. Removing the template
    loses the paths that would have gone on to convert.
    """
    transitions = materialize(transitions)
    arrivals = transitions.groupBy("page_template").agg(
        F.sum("moves").alias("arrivals")
    )
    chunk = F.pmod(F.xxhash64("page_template"), F.lit(_NUMBERING_CHUNKS))
    states = materialize(with_row_number(arrivals, [], chunk, ["page_template"], "row"))

    def get_expected_visits(state: Column) -> Column:
        return F.zeroifnull(
            F.max(F.get("values", (state - F.col("first_column")).cast("int")))
        )

    lost_conversions = (
        F.col("arrivals")
        * get_expected_visits(F.lit(_CONVERSION_STATE))
        / get_expected_visits(F.col("row"))
    )
    losses = materialize(
        invert(_identity_minus_transitions(transitions, states), states.count() + 1)
        .join(states, "row")
        .groupBy("page_template", "arrivals")
        .agg(F.greatest(lost_conversions, F.lit(0.0)).alias("lost"))
    )
    session_totals = transitions.filter(F.isnull("source")).agg(
        sum_or_zero("moves"), sum_or_zero("buyer_moves")
    )
    num_sessions, num_conversions = map(F.lit, session_totals.first())
    lost_conversions = F.least("lost", num_conversions)
    return losses.select(
        "page_template",
        F.try_divide(num_conversions, num_sessions).alias("base_chance"),
        F.try_divide(num_conversions - lost_conversions, num_sessions).alias(
            "chance_without"
        ),
        F.try_divide(lost_conversions, num_conversions).alias("removal_effect"),
        F.try_divide(
            num_conversions * lost_conversions,
            losses.agg(F.sum(lost_conversions)).scalar(),
        ).alias("credited_sessions"),
    )


def _identity_minus_transitions(transitions: DataFrame, states: DataFrame) -> DataFrame:
    """Return the entries of I - Q, whose inverse (the fundamental matrix) gives expected visits.

    A template's transitions to the conversion state are its incoming minus its outgoing transitions
    in converting sessions.
    """
    sources = states.select("page_template", "row", "arrivals").toDF(
        "source", "origin", "leaving"
    )
    incoming = skew_join(transitions, states, ["page_template"])
    outgoing = skew_join(incoming, sources, ["source"])
    conversion_state = F.lit(_CONVERSION_STATE)
    buyer_transitions = F.col("buyer_moves")
    entries = [
        create_literal_df(
            transitions.sparkSession,
            [(_CONVERSION_STATE, _CONVERSION_STATE, 1.0)],
            "a long, b long, c double",
        ),
        states.select("row", "row", F.lit(1.0)),
        outgoing.select("origin", "row", -F.col("moves") / F.col("leaving")),
        incoming.select(
            "row", conversion_state, -buyer_transitions / F.col("arrivals")
        ),
        outgoing.select(
            "origin", conversion_state, buyer_transitions / F.col("leaving")
        ),
    ]
    return union_all(part.toDF("row", "column", "value") for part in entries)
