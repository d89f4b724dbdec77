"""Table definitions for the daily job, which drive schemas, cleaning, column tests and catalog comments.

Report and target columns keep the Portuguese names that downstream users are familiar with.
"""

from funnelmill.functions.column_tests import NOT_NULL, UNIQUE, accepted_values
from funnelmill.model import (
    BIGINT,
    DATE,
    DOUBLE,
    BOOLEAN,
    INTEGER,
    TIMESTAMP_NTZ,
    STRING,
    Field,
    Partitioning,
    Table,
)
from funnelmill.rules import GRADES

SEQ = Field(
    "seq",
    BIGINT,
    "Position of the record in its export; the lowest wins among copies of an id.",
)
EXPORT_DATE = Field(
    "export_date",
    DATE,
    "Day of the export that the row came from; null for the first load.",
)
RUN_ID = Field("run_id", STRING, "The run that appended the row.")

BY_EXPORT = Partitioning("export", "export_date", lambda day: day.cast("string"))

_FUNNEL_FIELDS = (
    Field("id", STRING, "Key of the conversion.", (UNIQUE, NOT_NULL)),
    Field("email", STRING, "Address of the person, who may convert many times."),
    Field(
        "created_month",
        DATE,
        "First day of the month in which the person was recorded.",
    ),
    Field("created_date", TIMESTAMP_NTZ, "When the person was recorded."),
    Field(
        "lead_created_month", DATE, "First day of the month in which this lead arose."
    ),
    Field("lead_created_date", TIMESTAMP_NTZ, "When this lead arose."),
    Field(
        "mql_created_month",
        DATE,
        "First day of the month in which marketing qualified the lead.",
    ),
    Field(
        "mql_created_date", TIMESTAMP_NTZ, "When marketing qualified the lead (MQL)."
    ),
    Field(
        "sal_created_month",
        DATE,
        "First day of the month in which sales accepted the lead.",
    ),
    Field("sal_created_date", TIMESTAMP_NTZ, "When sales accepted the lead (SAL)."),
    Field("first_touch_date", TIMESTAMP_NTZ, "Time of the first touch."),
    Field(
        "last_touch_date",
        TIMESTAMP_NTZ,
        "Time of the latest touch; it sets the report day.",
        (NOT_NULL,),
    ),
    Field("account_first_touch", STRING, "Business unit of the first touch."),
    Field("account_last_touch", STRING, "Business unit of the latest touch."),
    Field("channel_first_touch", STRING, "Channel of the first touch."),
    Field("channel_last_touch", STRING, "Channel of the latest touch."),
    Field("campaign_first_touch", STRING, "Campaign of the first touch."),
    Field("campaign_last_touch", STRING, "Campaign of the latest touch."),
    Field("identifier_first_touch", STRING, "Form or page of the first touch."),
    Field("identifier_last_touch", STRING, "Form or page of the latest touch."),
    Field(
        "icp_score", STRING, "Ideal-customer-profile grade.", (accepted_values(GRADES),)
    ),
    Field("lead_channel", STRING, "Channel that captured the lead."),
    Field("lead_type", STRING, "Kind of lead, such as HR."),
    Field("country", STRING, "Country of the person."),
    Field("qty_conversions", INTEGER, "Conversions of the person so far."),
    Field("is_new_lead", BOOLEAN, "The person was unknown before."),
    Field("converted_to_mql", BOOLEAN, "The lead became an MQL."),
    Field("is_blank_mql", BOOLEAN, "The MQL record is blank."),
    Field("converted_to_sal", BOOLEAN, "The lead became a SAL; it need not be an MQL."),
    Field("is_a", BOOLEAN, "The grade is A."),
    Field("is_b", BOOLEAN, "The grade is B."),
    Field("is_c", BOOLEAN, "The grade is C."),
    Field("is_d", BOOLEAN, "The grade is D."),
    Field("is_abc", BOOLEAN, "The grade is A, B or C."),
)

_TARGET_FIELDS = (
    Field("conta", STRING, "Account that the target is set for."),
    Field("canal_mkt", STRING, "Marketing channel."),
    Field("etapa", STRING, "Funnel stage: LEAD, MQL or SAL."),
    Field("perfil", STRING, "Ideal-customer-profile grade."),
    Field("mes", INTEGER, "Month number."),
    Field("meta", INTEGER, "Count to reach in the month."),
    Field("data", DATE, "First day of the month; only its year is used."),
)


def _as_text_fields(fields: tuple[Field, ...]) -> tuple[Field, ...]:
    return tuple(Field(field.name, STRING, field.description) for field in fields)


RAW_FUNNEL = Table(
    "raw",
    "funnel_raw",
    "The funnel export as landed, one row per record.",
    _as_text_fields(_FUNNEL_FIELDS),
    bookkeeping=(SEQ,),
)

RAW_TARGETS = Table(
    "raw",
    "metas_raw",
    "The monthly targets as landed, one row per record.",
    _as_text_fields(_TARGET_FIELDS),
    bookkeeping=(SEQ,),
)

CLEAN_FUNNEL = Table(
    "clean",
    "clean_funnel",
    "One typed row per conversion.",
    _FUNNEL_FIELDS,
    bookkeeping=(SEQ,),
)

CLEAN_TARGETS = Table(
    "clean",
    "clean_metas",
    "Typed targets without exact repeats.",
    _TARGET_FIELDS,
)

MONTHLY_TARGETS = Table(
    "clean",
    "pivot_daily_metrics",
    "The targets behind the daily report, one row per account, month and grade.",
    (
        Field("conta", STRING, "Account that the targets are set for."),
        Field("mes_ano", STRING, "Month, as yyyy-MM."),
        Field("icp_score", STRING, "Ideal-customer-profile grade."),
        Field("meta_leads", BIGINT, "Leads to reach in the month."),
        Field("meta_mql", BIGINT, "MQLs to reach in the month."),
        Field("meta_sal", BIGINT, "SALs to reach in the month."),
    ),
)

DAILY_METRICS = Table(
    "delivery",
    "daily_metrics",
    "Daily funnel counts, conversion rates and month-to-date progress against the targets.",
    (
        Field("data_referencia", DATE, "Local day of the last touch.", (NOT_NULL,)),
        Field("account", STRING, "Business unit of the last touch."),
        Field("icp_score", STRING, "Ideal-customer-profile grade."),
        Field("tipo_lead", STRING, "Leading characters of the lead type."),
        Field("pais", STRING, "Country."),
        Field("leads", INTEGER, "Leads of the day."),
        Field("emails_unicos", INTEGER, "Distinct addresses among them."),
        Field("mqls", INTEGER, "MQLs among them."),
        Field("sals", INTEGER, "SALs among them."),
        Field(
            "ultimo_horario_conversao",
            STRING,
            "Latest last touch of the day, as HH:mm:ss.SSSSSS.",
        ),
        Field(
            "meta_leads_diaria",
            DOUBLE,
            "Share of the monthly lead target that falls on one day.",
        ),
        Field(
            "meta_mql_diaria",
            DOUBLE,
            "Share of the monthly MQL target that falls on one day.",
        ),
        Field(
            "meta_sal_diaria",
            DOUBLE,
            "Share of the monthly SAL target that falls on one day.",
        ),
        Field("taxa_lead_mql_pct", DOUBLE, "MQLs per lead, as a fraction."),
        Field(
            "taxa_mql_sal_pct", DOUBLE, "SALs per MQL, as a fraction that may exceed 1."
        ),
        Field(
            "leads_mtd", INTEGER, "Leads from the first of the month through the day."
        ),
        Field("mqls_mtd", INTEGER, "MQLs from the first of the month through the day."),
        Field(
            "leads_vs_meta_mtd_pct",
            DOUBLE,
            "Month-to-date leads as a fraction of the budget so far.",
        ),
    ),
    bookkeeping=(RUN_ID,),
    partitioning=Partitioning("report_month", "data_referencia"),
)

TOP_CAMPAIGNS = Table(
    "delivery",
    "top_campaigns_all",
    "The campaign and grade pairs with the most leads.",
    (
        Field("campaign_last_touch", STRING, "Campaign of the last touch."),
        Field("icp_score", STRING, "Ideal-customer-profile grade."),
        Field("leads", INTEGER, "Leads of the pair."),
        Field("mqls", INTEGER, "MQLs of the pair."),
        Field("sals", INTEGER, "SALs of the pair."),
        Field("rank_leads", INTEGER, "Rank by leads among all pairs."),
        Field("rank_mqls", INTEGER, "Rank by MQLs among all pairs."),
        Field("rank_sals", INTEGER, "Rank by SALs among all pairs."),
    ),
)

TOP_HR_CAMPAIGNS = Table(
    "delivery",
    "top_campaigns_hr",
    "The campaigns with the most leads of type HR.",
    (
        Field("campaign_last_touch", STRING, "Campaign of the last touch."),
        Field("leads_hr", INTEGER, "Its leads of type HR."),
    ),
)

REPORTS = (DAILY_METRICS, TOP_CAMPAIGNS, TOP_HR_CAMPAIGNS)

# Tables created before the first run. The monthly targets table is recreated on each delivery run.
LAYER_TABLES = (RAW_FUNNEL, RAW_TARGETS, CLEAN_FUNNEL, CLEAN_TARGETS, *REPORTS)
