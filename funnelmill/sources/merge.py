"""Replace a subset of a warehouse table's rows, writing only the changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from funnelmill.model import Table
from funnelmill.operators.rows import union_by_name
from funnelmill.sources.scratch import materialize, scratch_scope
from funnelmill.sources.warehouse import Warehouse


@scratch_scope()
def restate_rows(
    warehouse: Warehouse, table: Table, outdated: DataFrame, rows: DataFrame
) -> None:
    """Replace the ``outdated`` rows, as returned by ``Warehouse.locate``, with ``rows``."""
    grouped = union_by_name(
        [table.typed(rows), outdated.select(*table.columns, "slot")]
    ).groupBy(*table.columns)
    changes_df = materialize(
        grouped.agg(count("*").alias("sides"), F.max("slot").alias("slot")).filter(
            "sides = 1"
        )
    )
    warehouse.amend(
        table, changes_df.filter("slot IS NULL"), changes_df.filter("slot IS NOT NULL")
    )
