"""Business rules for cleaning, the data contract and the reports."""

from dataclasses import dataclass

# Ideal customer profile grades (best first) and lead stages (in funnel order).
GRADES = ("A", "B", "C", "D")
STAGES = ("LEAD", "MQL", "SAL")

# Placeholder for null strings under the standard rules.
NULL_TEXT = "None"


@dataclass(frozen=True)
class Rules:
    """Business constants, plus one feature flag for each known defect in the standard reports.

    The flags are independent, so a team can enable the fixes one at a time with
    ``dataclasses.replace`` and explain each change in its metrics.

    Attributes:
        time_zone: Time zone for all local timestamps and report dates. ``Etc/GMT+3`` is a fixed UTC-3.
        time_formats: Fallback formats for UTC timestamps, such as ``dd/MM/yyyy HH:mm``, tried in order.
        target_channel: The channel whose targets the daily report is measured against.
        days_per_month: Number of days over which a monthly target is prorated.
        lead_type_length: Length of the lead type prefix that the daily report groups by.
        ranked_lead_type: The lead type that gets a separate campaign ranking.
        ranking_size: Number of rows in each campaign ranking.
        keep_nulls: Preserve null strings instead of filling them with ``"None"``.
        strict_flags: Parse missing or unrecognized boolean values as false instead of true.
        day_first_dates: Parse ``01/11/2023`` as 1 November instead of 11 January.
        fail_on_empty: Treat an empty funnel as a data contract violation.
        check_target_months: Assign no month to a target whose month number is outside 1 to 12.
        match_targets_by_account: Join each report row to its own account's target instead of
            fanning it out across the targets of all accounts.
        true_month_length: Prorate targets over the actual days in the month instead of ``days_per_month``.
        budget_idle_days: Include days without leads in the month-to-date budget.
        reload_daily_report: Overwrite the daily report on each run instead of appending it again.
    """

    time_zone: str = "Etc/GMT+3"
    time_formats: tuple[str, ...] = ()
    target_channel: str = "Email"
    days_per_month: int = 30
    lead_type_length: int = 10
    ranked_lead_type: str = "HR"
    ranking_size: int = 5

    keep_nulls: bool = False
    strict_flags: bool = False
    day_first_dates: bool = False
    fail_on_empty: bool = False
    check_target_months: bool = False
    match_targets_by_account: bool = False
    true_month_length: bool = False
    budget_idle_days: bool = False
    reload_daily_report: bool = False


STANDARD = Rules()

CORRECTED = Rules(
    keep_nulls=True,
    strict_flags=True,
    day_first_dates=True,
    fail_on_empty=True,
    check_target_months=True,
    match_targets_by_account=True,
    true_month_length=True,
    budget_idle_days=True,
    reload_daily_report=True,
)
