"""Daily ETL job: load two CSV inputs into the raw and clean layers, validate the funnel, and publish three reports."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial
from uuid import uuid4

from funnelmill import tables
from funnelmill.plans import cleaning, daily_report, rankings
from funnelmill.plans.contract import contract_report, enforce_contract
from funnelmill.plans.delivery import publish_daily_report, store_clean_funnel
from funnelmill.plans.landing import land_csv
from funnelmill.rules import STANDARD, Rules
from funnelmill.session import run_concurrently
from funnelmill.sources.files import StoredPath
from funnelmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Phases run sequentially. Stages within a phase run concurrently.
PHASES = (
    ("land_funnel", "land_targets"),
    ("clean_funnel", "clean_targets"),
    ("check_contract",),
    ("pivot_targets",),
    ("publish_daily_metrics", "publish_top_campaigns", "publish_top_hr_campaigns"),
)
STAGE_NAMES = tuple(stage for phase in PHASES for stage in phase)


@dataclass(frozen=True)
class DailyRun:
    """A single run of the daily job.

    Stages are idempotent and share data only through warehouse tables. :meth:`run` executes them all;
    an external orchestrator can also call them individually. To resume an interrupted run, create an
    instance with the same ``run_id``.
    """

    warehouse: Warehouse
    funnel_csv: str
    targets_csv: str
    rules: Rules = STANDARD
    run_id: str = field(default_factory=lambda: uuid4().hex)

    def run(self, stop_after: str = STAGE_NAMES[-1]) -> list[str]:
        """Run the pending stages up to and including ``stop_after`` and return their names.

        Raises:
            ContractBroken: Validation failed. The raw and clean tables are kept; no reports are published.
        """
        requested_stages = STAGE_NAMES[: STAGE_NAMES.index(stop_after) + 1]
        self.warehouse.create(*tables.LAYER_TABLES)
        pending_stages = self.unfinished_stages()
        for stage in reversed(pending_stages):
            self._record(stage).write_text("")
        stages_to_run = [stage for stage in pending_stages if stage in requested_stages]
        for phase in PHASES:
            run_concurrently(
                self.warehouse.spark,
                [partial(self._do, stage) for stage in phase if stage in stages_to_run],
            )
        return stages_to_run

    def unfinished_stages(self) -> Sequence[str]:
        """Return the stages that are still pending for this run.

        Each stage has a progress marker identifying the last run to complete it. If another run has used
        the tables since, or the inputs or rules differ, the markers no longer match and the stages are rerun.
        """
        for index, phase in enumerate(PHASES):
            pending_stages = [
                stage
                for stage in phase
                if self._record(stage).read_text() != self._signature()
            ]
            if pending_stages:
                return pending_stages + [
                    stage
                    for later_phase in PHASES[index + 1 :]
                    for stage in later_phase
                ]
        return []

    def land_funnel(self) -> None:
        """Overwrite the raw funnel table with the records from the funnel export."""
        land_csv(self.warehouse, tables.RAW_FUNNEL, self.funnel_csv)

    def land_targets(self) -> None:
        """Overwrite the raw targets table with the records from the targets CSV."""
        land_csv(self.warehouse, tables.RAW_TARGETS, self.targets_csv)

    def clean_funnel(self) -> None:
        """Rebuild the clean funnel table from the raw layer."""
        store_clean_funnel(self.warehouse, self.rules)

    def clean_targets(self) -> None:
        """Rebuild the clean targets table from the raw layer."""
        raw_df = self.warehouse.read(tables.RAW_TARGETS)
        self.warehouse.replace(
            tables.CLEAN_TARGETS, cleaning.clean_targets(raw_df, self.rules)
        )

    def check_contract(self) -> None:
        """Fail the run if the clean funnel violates the data contract."""
        enforce_contract(
            contract_report(self.warehouse.published(tables.CLEAN_FUNNEL), self.rules)
        )

    def pivot_targets(self) -> None:
        """Rebuild the monthly targets table by pivoting the clean targets."""
        targets = self.warehouse.published(tables.CLEAN_TARGETS)
        self.warehouse.replace(
            tables.MONTHLY_TARGETS,
            daily_report.pivot_monthly_targets(targets, self.rules),
        )

    def publish_daily_metrics(self) -> None:
        """Publish this run's daily report exactly once."""
        funnel = self.warehouse.published(tables.CLEAN_FUNNEL)
        targets = self.warehouse.published(tables.MONTHLY_TARGETS)
        report = daily_report.daily_metrics(funnel, targets, self.rules)
        publish_daily_report(self.warehouse, report, self.rules, self.run_id)

    def publish_top_campaigns(self) -> None:
        """Reload the ranking of campaign and grade pairs."""
        counts = rankings.campaign_counts(self.warehouse.published(tables.CLEAN_FUNNEL))
        self.warehouse.reload(
            tables.TOP_CAMPAIGNS, rankings.top_campaigns(counts, self.rules)
        )

    def publish_top_hr_campaigns(self) -> None:
        """Reload the ranking of campaigns by HR leads."""
        funnel = self.warehouse.published(tables.CLEAN_FUNNEL)
        self.warehouse.reload(
            tables.TOP_HR_CAMPAIGNS,
            rankings.top_campaigns_of_lead_type(funnel, self.rules),
        )

    def _do(self, stage: str) -> None:
        getattr(self, stage)()
        self._record(stage).write_text(self._signature())
        log.info("Run %s finished %s", self.run_id, stage)

    def _record(self, stage: str) -> StoredPath:
        return StoredPath(
            self.warehouse.spark, f"{self.warehouse.location}/_progress/{stage}"
        )

    def _signature(self) -> str:
        return "\n".join(
            [self.run_id, self.funnel_csv, self.targets_csv, repr(self.rules)]
        )
