"""Exact intersection sizes for all pairs of sets that share at least two members.

Candidate pairs are generated by prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). Members are ordered by
frequency across sets, and each set's prefix excludes its most frequent member. Sets that share two members
still match on another one, while a member that is in every set, such as a test address, generates no candidates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    lit,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from funnelmill.operators.joins import join_salted, with_group_aggregate
from funnelmill.sources.scratch import materialize

# Sets that share a member are hashed into blocks of about this size; a task joins two blocks at a time.
SETS_PER_BLOCK = 500


def find_overlapping_sets(
    memberships: DataFrame,
    set_col: str,
    member_col: str,
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return pairs ``set_a`` < ``set_b`` with ``size_a``, ``size_b`` and a ``shared`` member count of at least two.

    Each row of ``memberships`` assigns ``member_col`` to ``set_col``. Duplicates are allowed; nulls are not.
    """
    deduplicated = materialize(
        memberships.select(set_col, member_col).toDF("name", "member").distinct()
    )
    members = materialize(
        with_group_aggregate(deduplicated, "member", "sets", F.sum, lit(1), "name")
    )
    most_frequent = F.max(struct("sets", "member")).alias("busiest")
    max_candidates = (F.sum("sets") - F.max("sets")).alias("most_partners")
    set_stats = materialize(
        members.groupBy("name").agg(
            count("*").alias("size"), most_frequent, max_candidates
        )
    )

    shared_members = members.filter("sets > 1")
    prefixes = shared_members.join(
        set_stats.select("name", "busiest.member"), ["name", "member"], "anti"
    )
    pairs = _count_prefix_overlaps(prefixes, sets_per_block)
    for side in "ab":
        side_stats = set_stats.selectExpr(
            f"name AS set_{side}", f"size AS size_{side}", f"busiest AS busiest_{side}"
        )
        pairs = join_salted(
            pairs,
            side_stats,
            set_stats.selectExpr(f"name AS set_{side}", "most_partners AS count"),
        )

    # Of the two members excluded from the prefixes, only the less frequent one can also be in the other set.
    probes = pairs.selectExpr(
        "*",
        "least(busiest_a, busiest_b).member AS member",
        "if(busiest_a < busiest_b, set_b, set_a) AS name",
    )
    joined = probes.join(
        shared_members.selectExpr("name", "member", "1 AS held_back"),
        ["name", "member"],
        "left",
    )
    shared_count = (col("meetings") + zeroifnull("held_back")).alias("shared")
    return joined.select("set_a", "set_b", "size_a", "size_b", shared_count).filter(
        "shared >= 2"
    )


def _count_prefix_overlaps(prefixes: DataFrame, sets_per_block: int) -> DataFrame:
    """Count the prefix members shared by each pair of sets."""
    num_blocks = ceil(col("sets") / sets_per_block)
    blocked = prefixes.withColumns(
        {"blocks": num_blocks, "block": pmod(xxhash64("name"), num_blocks)}
    )
    explode_blocks = "explode(sequence(0L, blocks - 1))"
    left = blocked.selectExpr(
        "member", "name AS set_a", "block AS block_a", f"{explode_blocks} AS block_b"
    )
    right = blocked.selectExpr(
        "member", "name AS set_b", f"{explode_blocks} AS block_a", "block AS block_b"
    )
    matches = left.join(right.hint("merge"), ["member", "block_a", "block_b"]).filter(
        "set_a < set_b"
    )
    return matches.groupBy("set_a", "set_b").agg(count("*").alias("meetings"))
