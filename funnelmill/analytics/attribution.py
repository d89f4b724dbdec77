"""Multi-touch attribution of MQLs to campaigns and channels."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from funnelmill.analytics.leads import TOUCH_ORDER, filter_dated_leads
from funnelmill.functions.dates import MICROS_PER_HOUR, epoch_micros
from funnelmill.functions.measures import ratio
from funnelmill.operators import ordered
from funnelmill.operators.chains import compute_expected_visits
from funnelmill.operators.joins import LARGE_GROUP_ROWS
from funnelmill.sources.scratch import materialize

LOOKBACK_HOURS = 720


def linear_attribution(
    leads: DataFrame,
    lookback_hours: int = LOOKBACK_HOURS,
    large_group_rows: int = LARGE_GROUP_ROWS,
) -> DataFrame:
    """Split each MQL's credit evenly across its contact's touches in the lookback window, and sum by campaign.

    Two range sums avoid joining touches to MQLs: the first counts the touches preceding each MQL, and the
    second sums the credit from the MQLs following each touch.
    """
    lookback_micros = lookback_hours * MICROS_PER_HOUR
    touches = filter_dated_leads(leads, "contact", "campaign").select(
        "contact",
        "campaign",
        "converted_to_mql",
        "seq",
        epoch_micros(col("last_touch_date")).alias("instant"),
    )

    def assign_credit(range_sum: Callable[..., DataFrame], df: DataFrame) -> DataFrame:
        add_range_sum = partial(range_sum, key="contact", time="instant")
        with_touch_counts = add_range_sum(df, "sharing", lit(1), (-lookback_micros, 0))
        return add_range_sum(
            with_touch_counts,
            "credit",
            when(col("converted_to_mql"), 1 / col("sharing")),
            (0, lookback_micros),
        )

    credited_touches = ordered.apply_by_group_size(
        touches,
        "contact",
        ordinary=partial(assign_credit, ordered.range_sum),
        large=partial(assign_credit, partial(ordered.chunked_range_sum, unique="seq")),
        large_group_rows=large_group_rows,
    )
    return credited_touches.groupBy("campaign").agg(
        count("*").alias("touches"),
        count_if("converted_to_mql").alias("last_touch_mqls"),
        F.sum("credit").alias("credited_mqls"),
    )


def _build_journey_steps(leads: DataFrame, large_group_rows: int) -> DataFrame:
    """Return each contact's touches up to and including the first MQL, with the previous channel as ``source``."""
    touches = filter_dated_leads(leads, "contact", "channel").select(
        "contact", *TOUCH_ORDER, "channel", "converted_to_mql"
    )
    preceding_exprs = {
        "previous": struct(*TOUCH_ORDER, "channel"),
        "finished": col("converted_to_mql"),
    }
    steps = ordered.with_preceding_max(
        touches, "contact", TOUCH_ORDER, preceding_exprs, large_group_rows
    )
    return steps.filter("finished IS NOT TRUE").withColumn(
        "source", col("previous.channel")
    )


def _compute_removal_losses(transitions: DataFrame) -> DataFrame:
    """Compute the direct conversions (``successes``) of each ``channel`` and the conversions ``lost`` without it.

    Lost conversions are journeys that reach the channel and go on to convert. They equal the channel's
    total visits, divided by the expected visits per journey that reaches it, times its conversion probability.
    One expected-visits table therefore covers all channels, so the Markov chain is solved only once.
    """
    channels = transitions.groupBy("target").agg(
        F.sum("moves").alias("seen"), F.sum("successes").alias("successes")
    )
    outgoing = transitions.join(
        channels.selectExpr("target AS source", "seen"), "source"
    )
    future_visits = compute_expected_visits(
        outgoing.withColumn("probability", ratio("moves", "seen"))
    )
    visits = future_visits.union(
        channels.selectExpr("target AS source", "target", "1D AS visits")
    )

    def diagonal_value(col_name: str) -> Column:
        return when(col("source") == col("target"), col(col_name))

    journey_count = F.max(diagonal_value("seen")) / F.sum(diagonal_value("visits"))
    conversion_prob = F.sum(col("visits") * ratio("successes", "seen"))
    by_channel = visits.join(channels, "target").groupBy(col("source").alias("channel"))
    return by_channel.agg(
        F.max(diagonal_value("successes")).alias("successes"),
        (journey_count * conversion_prob).alias("lost"),
    )


def markov_attribution(
    leads: DataFrame, large_group_rows: int = LARGE_GROUP_ROWS
) -> DataFrame:
    """Attribute MQLs to channels by their removal effect in a first-order Markov chain."""
    steps = _build_journey_steps(leads, large_group_rows)
    transitions = steps.groupBy("source", col("channel").alias("target")).agg(
        count("*").alias("moves"), count_if("converted_to_mql").alias("successes")
    )
    losses = materialize(_compute_removal_losses(materialize(transitions)))
    total_conversions, total_lost = (
        losses.agg(F.sum(col_name)).scalar() for col_name in ("successes", "lost")
    )
    journeys = steps.groupBy("channel").agg(count_distinct("contact").alias("journeys"))
    return journeys.join(losses, "channel").select(
        "channel",
        "journeys",
        ratio("lost", total_conversions).alias("removal_effect"),
        (ratio("lost", total_lost) * total_conversions).alias("attributed_mqls"),
    )
