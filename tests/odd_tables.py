"""Generate deliberately corrupted copies of the input tables. All corruption is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tickmart.sources.inputs import SCHEMAS

# Columns that are never null in any table that has them.
NON_NULL_COLUMNS = set("""
    collection_id collected_date source source_feed page_no silver_path processed_at price_at
    price_date article_id published_at published_date created_at created_date loaded_at dag_id
    run_id result_path written_at line_no node_id node_type label src_id relation dst_id rule_no
    kind term
    """.split())
NON_NULL_COLUMNS_BY_TABLE = {
    "broker_payloads": {"stock_code"},
    "disclosure_pages": {"collected_at"},
    "silver_quotes": {"collected_at"},
    "silver_bars": {"collected_at", "stock_code"},
    "silver_articles": {"collected_at"},
}
TABLES_WITHOUT_DUPLICATES = {
    "silver_articles",
    "silver_manifests",
    "graph_nodes",
    "graph_edges",
    "title_rules",
}
EXTREME_NUMBERS = [
    float("nan"),
    float("inf"),
    -float("inf"),
    1e17,
    0.0,
    -2.675,
    2.675,
    0.005,
]
EMPTY_STRING_COLUMNS = {"stock_name", "industry_name", "title", "description"}


def write(source: Path, target: Path) -> None:
    """Write a corrupted copy of each table, in random row order, as three Parquet part files."""
    for table_name in SCHEMAS:
        rng = random.Random(table_name)
        table = pq.read_table(source / f"{table_name}.parquet")
        rows = [_corrupt_row(row, table_name, rng) for row in _distinct_rows(table)]
        if table_name not in TABLES_WITHOUT_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 20)
            rows += [rng.choice(rows)] * (len(rows) // 2)
        rng.shuffle(rows)
        table_dir = target / f"{table_name}.parquet"
        table_dir.mkdir()
        for part in range(3):
            part_table = pa.Table.from_pylist(rows[part::3], table.schema)
            pq.write_table(part_table, table_dir / f"part-{part}.parquet")


def _distinct_rows(table: pa.Table) -> list[dict]:
    return list({repr(row): row for row in table.to_pylist()}.values())


def _corrupt_row(row: dict, table_name: str, rng: random.Random) -> dict:
    non_null_columns = NON_NULL_COLUMNS | NON_NULL_COLUMNS_BY_TABLE.get(
        table_name, set()
    )
    for column in [name for name in row if name not in non_null_columns]:
        random_value = rng.random()
        if random_value < 0.03:
            row[column] = None
        elif random_value < 0.06 and isinstance(row[column], float):
            row[column] = rng.choice(EXTREME_NUMBERS)
        elif random_value < 0.06 and column in EMPTY_STRING_COLUMNS:
            row[column] = ""
    return row
