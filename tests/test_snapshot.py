"""Tests for building and storing the overdue snapshot."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from duewatch import OverdueRule
from duewatch.jobs.snapshot import store_overdue_snapshot, write_snapshot
from duewatch.operators import snapshot
from duewatch.operators.versions import deduplicate_receivables
from duewatch.sinks.tables import JdbcTable
from tests.helpers import to_multiset, make_df, make_person, make_receivable

OVERDUE_RULE = OverdueRule(as_of=date(2025, 6, 30))
UUID = "0123abcd-0000-4000-8000-000000000000"


@pytest.fixture
def people(spark):
    rows = [
        make_person("c1", " Ana", documento="1"),
        make_person("c2", "Bia"),
        make_person("c2", "Bia B."),
    ]
    rows += [make_person("c3", "Caio", tipo_perfil=None), make_person(None, "Nil")]
    return make_df(spark, "people", rows)


def test_duplicate_keys_fan_out_and_unmatched_receivables_have_null_name(spark, people):
    rows = [
        make_receivable("a"),
        make_receivable("a"),
        make_receivable("b", "c2"),
        make_receivable("c", "c3"),
    ]
    rows += [
        make_receivable("d", None),
        make_receivable("e", "C1"),
        make_receivable("f", company=2),
    ]
    result = snapshot.overdue_snapshot(
        make_df(spark, "receivables", rows), people, OVERDUE_RULE
    )
    assert to_multiset(result, "ID", "Nome") == to_multiset(
        [
            ("a", " Ana"),
            ("a", " Ana"),
            ("b", "Bia"),
            ("b", "Bia B."),
            *((i, None) for i in "cdef"),
        ]
    )


def test_due_date_range_is_inclusive(spark, people):
    due_dates = [
        "2024-12-31",
        "2025-01-01",
        "2025-01-31T23:00:00-03:00",
        "2025-02-01",
        "soon",
    ]
    df = make_df(
        spark,
        "receivables",
        [make_receivable(day, data_vencimento=day) for day in due_dates],
    )
    january_rule = OverdueRule(as_of=date(2025, 1, 31), first_due=date(2025, 1, 1))
    result = snapshot.overdue_snapshot(df, people, january_rule)
    assert to_multiset(result, "ID") == to_multiset((day,) for day in due_dates[1:3])


def test_flatten_customer_accepts_any_json_value(spark):
    expected = {
        '{"id":"c1","nome":" Ana "}': ("c1", " Ana "),
        '{"nome": "A\\"B", "x": {"id": 1}, "id": 1.50}': ("1.50", 'A"B'),
        '{"id": {"a": 1}}': ('{"a": 1}', None),
        "{}": (None, None),
        '"c1"': ("c1", "c1"),
        " 4711.0": ("4711.0", "4711.0"),
        "[1, 2]": ("[1, 2]", "[1, 2]"),
        "true": ("true", "true"),
        **dict.fromkeys(
            [None, "null", "", "c1", '{"id":"c1"} x', "{'id':'c1'}"], (None, None)
        ),
    }
    df = make_df(
        spark, "raw string, cliente string", [(text, text) for text in expected]
    )
    flattened = snapshot.flatten_customer(df.coalesce(1)).collect()
    assert {
        row.raw: (row.cliente_id, row.cliente_nome) for row in flattened
    } == expected


@pytest.mark.parametrize(
    "column, expected",
    [
        ("named_struct('id', 'c1', 'nome', 'Ana')", ("c1", "Ana")),
        ("named_struct('id', 7)", ("7", None)),
        ("""parse_json('{"nome": "Ana"}')""", (None, "Ana")),
        ("4711", ("4711", "4711")),
    ],
)
def test_flatten_customer_accepts_typed_columns(spark, column, expected):
    df = spark.range(1).select(F.expr(column).alias("cliente"))
    assert to_multiset(snapshot.flatten_customer(df)) == to_multiset([expected])


def test_missing_columns_are_omitted_and_unknown_columns_pass_through(
    spark, people, tmp_path
):
    receivables = (
        make_df(
            spark,
            "receivables",
            [make_receivable("a", total="1,00", valor_total="2,00")],
        )
        .drop("valor_total", "pago", "data_alteracao")
        .withColumns({"cost.centre": F.lit(7), "Nome": F.lit("invoice")})
    )
    store_overdue_snapshot(
        receivables, people.drop("documento"), str(tmp_path), OVERDUE_RULE
    )
    stored = spark.read.parquet(f"{tmp_path}/snapshot").first().asDict()
    assert (
        not {"Pago", "Data_Alteracao", "Documento", "uuid", "cliente_nome"}
        & stored.keys()
    )
    assert (stored["Total"], stored["cost.centre"]) == (1, 7)
    assert (stored["Nome"], stored["Nome_receivable"]) == (" Ana", "invoice")


def test_conform_types_accepts_already_typed_columns(spark):
    df = make_df(
        spark,
        "Total double, Data_Criacao timestamp",
        [(1.005, datetime(2025, 1, 1, 12))],
    )
    assert to_multiset(snapshot.conform_types(df)) == to_multiset(
        [(Decimal("1.01"), datetime(2025, 1, 1, 12))]
    )


def test_ensure_column_adds_only_missing_columns(spark):
    result = snapshot.ensure_column(
        snapshot.ensure_column(spark.range(1), "ID"), "note"
    )
    assert result.dtypes == [("id", "bigint"), ("note", "string")]


def test_raises_when_people_has_no_uuid_column(spark, people):
    with pytest.raises(ValueError, match="'uuid' column"):
        snapshot.overdue_snapshot(
            make_df(spark, "receivables", []), people.drop("uuid"), OVERDUE_RULE
        )


def test_overwrites_stored_snapshot_even_when_result_is_empty(spark, people, tmp_path):
    def store_and_read(*rows):
        store_overdue_snapshot(
            make_df(spark, "receivables", rows), people, str(tmp_path), OVERDUE_RULE
        )
        return spark.read.parquet(f"{tmp_path}/snapshot")

    schema = store_and_read(make_receivable("a")).schema
    assert store_and_read(make_receivable("a")).count() == 1
    empty_df = store_and_read(make_receivable("a", status="RECEBIDO"))
    assert (empty_df.count(), empty_df.schema) == (0, schema)


def test_deduplication_keeps_entire_latest_row_across_time_zones(spark):
    rows = [
        make_receivable(
            "a", unpaid="5", pago="1", data_alteracao="2025-01-02T00:00:00Z"
        ),
        make_receivable("a", unpaid="4", data_alteracao="2025-01-01T23:00:00-03:00"),
        make_receivable("a", unpaid="9"),
    ]
    latest = deduplicate_receivables(make_df(spark, "receivables", rows))
    assert to_multiset(latest, "Nao_Pago", "Pago", "rows_seen") == to_multiset(
        [(4, None, 3)]
    )


@pytest.mark.parametrize("relational", [False, True])
def test_load_overwrites_target_and_quarantines_invalid_ids(
    spark, people, tmp_path, relational
):
    # The relational target is Spark's bundled Derby, embedded in this process.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    table = JdbcTable("jdbc:derby:memory:ledger;create=true", "overdue")
    target = table if relational else f"{tmp_path}/target"
    quarantine = f"{tmp_path}/quarantine"

    def load(*rows):
        snapshot_df = snapshot.overdue_snapshot(
            make_df(spark, "receivables", rows), people, OVERDUE_RULE
        )
        return write_snapshot(snapshot_df, target, quarantine)

    load(make_receivable(UUID, UUID, company=9), make_receivable("old"))
    noncanonical_uuid = UUID.replace("-", "").upper()
    totals = load(
        make_receivable(UUID, UUID, "0,10", data_vencimento="2020-01-01"),
        make_receivable(noncanonical_uuid, noncanonical_uuid, "0,20"),
        make_receivable(UUID, None, None),
        make_receivable(UUID, "4711"),
        make_receivable("x", "y", company=2),
    )
    assert to_multiset(
        totals, "company_id", "stored", "rejected", "customers", "Nao_Pago"
    ) == to_multiset([(1, 3, 1, 1, Decimal("0.30")), (2, 0, 1, 0, 0)])
    reasons = to_multiset(spark.read.parquet(quarantine), "rejected_for")
    assert reasons == to_multiset([("Cliente_ID",), ("ID, Cliente_ID",)])
