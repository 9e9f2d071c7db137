"""Test helpers for building small synthetic corpora."""

import random

import duckdb
import pyarrow as pa

from lanewise.llm.tables import CONVERSATIONS, DOCUMENTS
from lanewise.sources.tables import table_path

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "key",
    "row",
    "digest",
    "salt",
    "node",
    "component",
    "size",
    "kept",
    "label",
    "count",
    "a.b`c",
)


def documents(spark, rows, num_partitions=3):
    """Create a DataFrame from (doc_id, text) pairs."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(num_partitions)


def with_clashing_columns(df):
    return df.select(
        "*",
        *(df[df.columns[0]].cast("string").alias(name) for name in CLASHING_COLUMNS),
    )


def random_words(num_words, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(2, 9)))
        for _ in range(num_words)
    ]


def random_text(num_words, seed):
    return " ".join(random_words(num_words, seed))


def replace_random_words(words, num_edits, seed):
    """Replace ``num_edits`` randomly chosen words with new ones and return the joined text."""
    words = list(words)
    for index, word in zip(
        random.Random(seed).sample(range(len(words)), num_edits),
        random_words(num_edits, f"new {seed}"),
    ):
        words[index] = word
    return " ".join(words)


def get_physical_plan(df):
    """Return the physical plan, which is the final executed plan once ``df`` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def run_sql(data_dir, query):
    """Run a SQL query in DuckDB against the text tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in (DOCUMENTS, CONVERSATIONS):
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        return conn.sql(query).to_arrow_table()
