"""Helpers for building test inputs and comparing results."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from duewatch.sources.tables import SCHEMAS

BASE_TIME = datetime(2025, 6, 1)


def ts_at(seconds):
    """Return the UTC timestamp `seconds` after `BASE_TIME`."""
    return BASE_TIME + timedelta(seconds=seconds)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts; columns omitted from a dict are null.

    `schema` is a DDL string or a table name.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(data_dir, **tables):
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), f"{data_dir}/{name}.parquet")
    return str(data_dir)


def deliver(input_dir, table, rows):
    """Write rows as a new Parquet file in a stream's input directory."""
    Path(input_dir).mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), f"{input_dir}/{uuid4().hex}.parquet")


def eval_column_function(spark, func, texts):
    """Evaluate a column function on each text in a Spark task, avoiding constant folding."""
    df = make_df(spark, "text string", [(text,) for text in texts]).coalesce(1)
    return [row[0] for row in df.select(func(F.col("text"))).collect()]


def to_multiset(result, *columns):
    """Convert a DataFrame or list of rows to a multiset for order-insensitive comparison."""
    if hasattr(result, "collect"):
        result = result.select(*columns or ["*"]).collect()
    return Counter(tuple(map(_normalize_value, row)) for row in result)


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    return float(f"{value:.12g}") if isinstance(value, float) else value


def run_sql(data_dir, sql):
    """Run `sql` in DuckDB over the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def assert_matches_sql(result, data_dir, sql):
    columns, expected = run_sql(data_dir, sql)
    assert sorted(result.columns) == sorted(columns)
    assert to_multiset(result, *columns) == to_multiset(expected)


class SimulatedCrash(BaseException):
    """Simulates a process crash, which `except Exception` handlers cannot catch."""


@contextmanager
def stopped_at_write(folder_name):
    """Inject a crash just before a write to `folder_name` and assert that the block raises it."""
    original_write = DataFrameWriter.parquet
    original_foreach_batch = DataStreamWriter.foreachBatch

    def crashing_write(writer, path, *args, **kwargs):
        if f"/{folder_name}/" in f"{path}/":
            raise SimulatedCrash("stopped by the test")
        original_write(writer, path, *args, **kwargs)

    def patched_foreach_batch(writer, handler):
        def wrapped_handler(batch_df, batch_id):
            try:
                handler(batch_df, batch_id)
            except SimulatedCrash as crash:
                # Only a regular Exception propagates to the JVM and terminates the stream.
                raise RuntimeError(crash) from crash

        return original_foreach_batch(writer, wrapped_handler)

    with (
        mock.patch.object(DataFrameWriter, "parquet", crashing_write),
        mock.patch.object(DataStreamWriter, "foreachBatch", patched_foreach_batch),
        pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped by the test"
        ),
    ):
        yield


def make_receivable(id, customer="c1", unpaid="10,00", company=1, **overrides):
    """Build a receivable record that is overdue by default."""
    defaults = {
        "status": "ATRASADO",
        "data_vencimento": "2025-01-10",
        "nao_pago": unpaid,
    }
    customer_json = json.dumps({"id": customer, "nome": "embedded"})
    return {
        "id": id,
        "company_id": company,
        "cliente": customer_json,
        **defaults,
        **overrides,
    }


def make_person(uuid, name, company=1, **overrides):
    defaults = {"ativo": True, "tipo_perfil": "CLIENTE"}
    return {"uuid": uuid, "company_id": company, "nome": name, **defaults, **overrides}


def make_pull(company, pulled_at, *debtors):
    """Build the four API pages of a complete pull in which each debtor owes 10."""
    items_by_endpoint = {
        "receivables": [
            {"id": f"r-{n}", "nao_pago": "10", "cliente": {"id": n}} for n in debtors
        ],
        "people": [{"uuid": name, "nome": name} for name in (*debtors, "Paid Up")],
    }
    return [
        (company, pulled_at, endpoint, page_no, 200, json.dumps({"itens": page_items}))
        for endpoint, items in items_by_endpoint.items()
        for page_no, page_items in enumerate((items, []), start=1)
    ]


def roster(company, properties='{"Cliente": {"type": "title"}}'):
    return (company, "0" * 32, properties, None)


def make_roster_response(company, *titles, **other_properties):
    """Build a roster response with one page per title, using page IDs p0, p1, ..."""
    pages = [
        (
            f"p{n}",
            json.dumps(
                {"Cliente": {"title": [{"plain_text": title}]}, **other_properties}
            ),
        )
        for n, title in enumerate(titles)
    ]
    return (company, 1, None, pages, False, None)


def simulate_firings(signals, debounce=10, cooldown=60):
    """Compute expected firings for `(company, ts)` signals with a timer that each signal resets."""
    debounce_delay = timedelta(seconds=debounce)
    cooldown_delay = timedelta(seconds=cooldown)
    firings = []
    for company in {company for company, _ in signals}:
        pending = []
        fire_at = None
        cooldown_end = datetime.min
        for ts in [
            *sorted(ts for company_id, ts in signals if company_id == company),
            datetime.max,
        ]:
            if pending and ts > fire_at:
                is_deferred = fire_at > pending[-1] + debounce_delay
                firings.append(
                    (
                        company,
                        fire_at,
                        pending[0],
                        pending[-1],
                        len(pending),
                        is_deferred,
                    )
                )
                pending = []
                cooldown_end = fire_at + cooldown_delay
            if ts != datetime.max:
                pending = [*pending, ts]
                fire_at = max(ts + debounce_delay, cooldown_end)
    return firings
