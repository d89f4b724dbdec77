"""Marketing-funnel ETL, reporting and analytics on Apache Spark."""

from funnelmill.rules import CORRECTED, STANDARD, Rules
from funnelmill.sources.warehouse import Warehouse

__all__ = ["CORRECTED", "STANDARD", "Rules", "Warehouse"]
