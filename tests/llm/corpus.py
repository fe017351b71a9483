"""Helpers for building small test corpora. All texts, pages and addresses are synthetic."""

import random
import tracemalloc
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.brute_force import create_materialized_df

_ID, _TEXT = pa.int64(), pa.string()
COLUMNS = {
    "documents": {"doc_id": _ID, "text": _TEXT, "lang": _TEXT, "source": _TEXT},
    "pages": {"page_id": _ID, "url": _TEXT, "html": _TEXT},
    "labels": {"doc_id": _ID, "toxic": pa.int32()},
    "benchmark": {"item_id": _ID, "text": _TEXT},
    "embeddings": {"vec_id": _ID, "embedding": pa.list_(pa.float32())},
}
SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at en es of or nt ea ti to it st io le is ou ar as de rt ve".split(),
    "bb": "sch ung keit ich ein zu pf tz ß ö ü ä lich ver ge be ach heit au eu mm ck wa mu".split(),
}
# Column names that collide with the operators' intermediate and output columns.
CLASHING = "key digest score result features margin leak kept split number place row size host rule".split()


def generate_text(seed: object, n_words: int, language: str = "aa") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_materialized_df(spark, list(rows), "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CLASHING})


def write_corpus(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write every table as Parquet with the ``CLASHING`` columns added. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    extra_columns = dict.fromkeys(CLASHING, "mine")
    for name, columns in COLUMNS.items():
        records = [
            dict(zip(columns, row, strict=True)) | extra_columns
            for row in tables.get(name, [])
        ]
        schema = pa.schema(columns | dict.fromkeys(CLASHING, _TEXT))
        table = pa.Table.from_pylist(records, schema)
        if name == "documents":
            table = table.append_column("n_chars", pc.utf8_length(table["text"]))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_records(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def run_page_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW pages AS FROM '{data_dir}/pages.parquet'")
        return pa.table(connection.sql(sql))


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def measure_peak_memory(func) -> tuple:
    """Call ``func`` and return its result and the peak memory allocated by Python and NumPy, in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
