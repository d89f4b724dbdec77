"""Contact-level analytics. The data may be heavily skewed toward one email, such as a test address."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    pmod,
    struct,
    trim,
    trunc,
    when,
    zeroifnull,
)

from funnelmill.analytics.leads import TOUCH_ORDER, filter_dated_leads
from funnelmill.functions.dates import (
    MICROS_PER_HOUR,
    epoch_micros,
    micros_between,
    month_of,
)
from funnelmill.functions.parsing import read_contact
from funnelmill.operators.components import find_component_roots
from funnelmill.operators.joins import join_salted, with_group_aggregate
from funnelmill.rules import GRADES
from funnelmill.sources.scratch import materialize

SESSION_GAP_HOURS = 72


def contact_profiles(leads: DataFrame) -> DataFrame:
    """Return one row per contact, with first and latest touch, latest valid grade and furthest funnel stage."""

    def with_sort_key(col_name: str) -> Column:
        return struct(*TOUCH_ORDER, col_name)

    valid_grade = when(col("icp_score").isin(*GRADES), with_sort_key("icp_score"))
    best_stage = (
        when(F.max("converted_to_sal"), "SAL")
        .when(F.max("converted_to_mql"), "MQL")
        .otherwise("LEAD")
    )
    return (
        filter_dated_leads(leads, "contact")
        .groupBy("contact")
        .agg(
            count("*").alias("leads"),
            count_distinct("campaign").alias("campaigns"),
            F.min("last_touch_date").alias("first_seen"),
            F.max("last_touch_date").alias("last_seen"),
            F.min(with_sort_key("campaign"))["campaign"].alias("first_campaign"),
            F.max(with_sort_key("campaign"))["campaign"].alias("last_campaign"),
            F.max(valid_grade)["icp_score"].alias("icp_score"),
            best_stage.alias("best_stage"),
        )
    )


def new_vs_returning(leads: DataFrame) -> DataFrame:
    """Count active contacts (new, retained or reactivated) and lapsed contacts per account and month."""
    month = trunc("data_referencia", "month").alias("month")
    active_contacts = (
        filter_dated_leads(leads, "contact")
        .select("account", "contact", month)
        .distinct()
    )
    last_active_expr = lag("month").over(
        Window.partitionBy("account", "contact").orderBy("month")
    )
    last_active = col("last_active")
    prev_month = add_months("month", -1)
    monthly_counts = (
        active_contacts.withColumn("last_active", last_active_expr)
        .groupBy("account", "month")
        .agg(
            count("*").alias("active_contacts"),
            count_if(last_active.isNull()).alias("new_contacts"),
            count_if(last_active == prev_month).alias("retained_contacts"),
            count_if(last_active < prev_month).alias("reactivated_contacts"),
        )
    )
    account_window = Window.partitionBy("account").orderBy("month")
    prev_active_count = when(
        lag("month").over(account_window) == prev_month,
        lag("active_contacts").over(account_window),
    )
    lapsed_count = zeroifnull(prev_active_count) - col("retained_contacts")
    with_lapsed = monthly_counts.withColumn("lapsed_contacts", lapsed_count).withColumn(
        "month", month_of(col("month"))
    )
    return with_lapsed.withColumnRenamed("month", "mes_ano")


def contact_sessions(leads: DataFrame, gap_hours: int = SESSION_GAP_HOURS) -> DataFrame:
    """Sessionize each contact's leads, starting a new session after more than ``gap_hours`` of inactivity.

    Leads in the same ``gap_hours`` time bucket always share a session, so they are pre-aggregated before the shuffle.
    This bounds the rows per contact by the number of buckets, which ``session_window`` would not guarantee.
    """
    gap_micros = gap_hours * MICROS_PER_HOUR
    touch_micros = epoch_micros(col("last_touch_date"))
    buckets = (
        filter_dated_leads(leads, "contact")
        .groupBy(
            "contact",
            (touch_micros - pmod(touch_micros, lit(gap_micros))).alias("stretch"),
        )
        .agg(
            F.min("last_touch_date").alias("start"),
            F.max("last_touch_date").alias("end"),
            count("*").alias("leads"),
            count_if("converted_to_mql").alias("mqls"),
        )
    )
    contact_window = Window.partitionBy("contact").orderBy("stretch")
    with_gap_flags = buckets.withColumn(
        "paused",
        micros_between(lag("end").over(contact_window), col("start")) > gap_micros,
    )
    with_session_ids = with_gap_flags.withColumn(
        "session", count_if("paused").over(contact_window)
    )
    sessions = with_session_ids.groupBy("contact", "session").agg(
        F.min("start").alias("session_start"),
        F.max("end").alias("session_end"),
        F.sum("leads").alias("leads"),
        F.sum("mqls").alias("mqls"),
    )
    return sessions.drop("session")


def identity_clusters(raw_funnel: DataFrame) -> DataFrame:
    """Resolve each contact in the raw data to a ``person``, with that person's number of ``addresses``.

    Each person is a connected component of contacts linked by a shared id, directly or transitively.
    """
    non_blank_id = when(trim("id") != "", col("id")).alias("id")
    contact_rows = raw_funnel.select(
        non_blank_id, read_contact(col("email")).alias("contact")
    ).dropna(subset="contact")
    rows_with_id = contact_rows.dropna(subset="id")
    id_stats = rows_with_id.groupBy("id").agg(
        F.min("contact").alias("least"),
        F.max("contact").alias("greatest"),
        count("*").alias("count"),
    )
    shared_ids = materialize(id_stats.filter("least != greatest"))
    edges = join_salted(
        rows_with_id, shared_ids.select("id", "least"), shared_ids.select("id", "count")
    )

    roots = find_component_roots(edges, "contact", "least")
    members = roots.selectExpr(
        "explode(array(node, root)) AS contact", "root AS person"
    ).distinct()
    linked_contacts = with_group_aggregate(
        members, "person", "addresses", F.sum, lit(1), "contact"
    )
    all_contacts = (
        contact_rows.select("contact")
        .distinct()
        .join(linked_contacts, "contact", "left")
    )
    return all_contacts.selectExpr(
        "contact",
        "coalesce(person, contact) AS person",
        "coalesce(addresses, 1) AS addresses",
    )
