"""Synthetic text generators and reference implementations for the corpus operators."""

import re
from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

DOCS_SCHEMA = "doc_id bigint, text string"


def generate_words(rng: Random, count: int) -> list[str]:
    """Generate random words of one to five syllables. Repeated word sequences are unlikely."""
    syllables = [
        "ka",
        "lo",
        "mi",
        "ré",
        "su",
        "ten",
        "vor",
        "ßa",
        "ni",
        "do",
        "pe",
        "zu",
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(count)]


def replace_random_words(rng: Random, words: list[str], num_edits: int) -> list[str]:
    """Return a copy with ``num_edits`` randomly chosen words replaced by new ones."""
    positions = set(rng.sample(range(len(words)), num_edits))
    return [
        f"new{rng.getrandbits(40)}" if i in positions else word
        for i, word in enumerate(words)
    ]


def shingle_set(text: str | None, length: int = 5) -> set[tuple]:
    """Return the distinct word shingles. A non-empty text of fewer than ``length`` words is a single shingle."""
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, bool(words)))
    }


def find_component_min_ids(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the minimum id in its connected component, using union-find."""
    parents = {node_id: node_id for node_id in node_ids}

    def find_root(node_id: int) -> int:
        while parents[node_id] != node_id:
            node_id = parents[node_id]
        return node_id

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node_id: find_root(node_id) for node_id in parents}


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in a data directory."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for table in ("documents", "pages", "embeddings", "conversations"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{data_dir}/{table}.parquet')"
            )
        return pa.table(connection.sql(query))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether evaluating the DataFrame starts Python workers on the executors."""
    return bool(re.search("Python|Pandas|Arrow", get_physical_plan(df)))
