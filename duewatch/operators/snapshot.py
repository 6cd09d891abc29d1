"""Build the typed snapshot of overdue debt from raw receivables and people.

Export schemas vary, so each step applies only if its column exists, and unrecognized columns pass
through unchanged.
"""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from duewatch.functions import json_text
from duewatch.functions.dates import DateFormats, parse_day, parse_instant
from duewatch.functions.ids import cast_uuid
from duewatch.functions.money import AMOUNT_TYPE, parse_amount
from duewatch.functions.text import first_match
from duewatch.operators.joins import skew_join
from duewatch.rules import CUSTOMER_PROFILE, OverdueRule

# Maps accounting source fields to snapshot columns, in snapshot column order.
SNAPSHOT_COLUMN_MAP = {
    "id": "ID",
    "status": "Status",
    "total": "Total",
    "descricao": "Descricao",
    "data_vencimento": "Data_Vencimento",
    "status_traduzido": "Status_Traduzido",
    "nao_pago": "Nao_Pago",
    "pago": "Pago",
    "data_criacao": "Data_Criacao",
    "data_alteracao": "Data_Alteracao",
    "cliente_id": "Cliente_ID",
    "nome": "Nome",
    "documento": "Documento",
    "ativo": "Ativo",
}
CUSTOMER_FIELDS = ("uuid", "nome", "documento", "ativo")
EMBEDDED_CUSTOMER_SCHEMA = (
    StructType().add("id", StringType()).add("nome", StringType())
)
# Fast path: nearly all embedded customers have exactly this format and need no JSON parsing.
_SIMPLE_CUSTOMER_PATTERN = (
    r'\A\{"id": ?"([^"\\\x00-\x1f]*+)", ?"nome": ?"([^"\\\x00-\x1f]*+)"\}\z'
)

AMOUNT_COLUMNS = ("Total", "Pago", "Nao_Pago")
DATE_COLUMNS = ("Data_Vencimento",)
TIMESTAMP_COLUMNS = ("Data_Criacao", "Data_Alteracao")
UUID_COLUMNS = ("ID", "Cliente_ID")
TEXT_COLUMNS = ("Status", "Descricao", "Status_Traduzido", "Nome", "Documento", "Ativo")

COMPANY_KEY = ("company_id",)


def overdue_snapshot(
    receivables: DataFrame,
    people: DataFrame,
    rule: OverdueRule,
    date_formats: DateFormats = (),
) -> DataFrame:
    """Return typed overdue receivables, left-joined to all customer records with a matching ID."""
    overdue = flatten_customer(filter_overdue(receivables, rule, date_formats))
    return build_snapshot(
        overdue, filter_customer_profile(people), COMPANY_KEY, date_formats
    )


def build_snapshot(
    receivables: DataFrame,
    customers: DataFrame,
    scope: Sequence[str] = COMPANY_KEY,
    date_formats: DateFormats = (),
) -> DataFrame:
    """Build the snapshot from flattened receivables, matching customer IDs within `scope`."""
    typed_df = (
        enrich_receivables(receivables, customers, scope)
        .transform(drop_helper_columns)
        .transform(rename_canonical)
        .transform(conform_types, date_formats)
    )
    known = [*scope, *SNAPSHOT_COLUMN_MAP.values()]
    return select_existing(
        typed_df, [*known, *(c for c in typed_df.columns if c not in known)]
    )


def cast_receivables(receivables: DataFrame) -> DataFrame:
    """Conform receivables to the snapshot's column names and types, without joining customers."""
    return conform_types(rename_canonical(flatten_customer(receivables)))


def get_overdue_debts(receivables: DataFrame, rule: OverdueRule) -> DataFrame:
    """Return typed overdue receivables, without joining customers."""
    return cast_receivables(filter_overdue(receivables, rule))


def filter_overdue(
    receivables: DataFrame, rule: OverdueRule, date_formats: DateFormats = ()
) -> DataFrame:
    """Keep the raw receivables that are overdue, dropping rows with an unparseable due date."""
    if "status" in receivables.columns:
        receivables = receivables.filter(F.col("status") == rule.status)
    if "data_vencimento" in receivables.columns:
        due_date = parse_day(F.col("data_vencimento").cast("string"), date_formats)
        receivables = receivables.filter(due_date.between(rule.first_due, rule.as_of))
    return receivables


def is_overdue(rule: OverdueRule) -> Column:
    """Return the equivalent of the `filter_overdue` predicate for typed receivables."""
    return (F.col("Status") == rule.status) & is_due(rule)


def is_due(rule: OverdueRule) -> Column:
    """Check whether a typed receivable of any status is due within the rule's date range."""
    return F.col("Data_Vencimento").between(rule.first_due, rule.as_of)


def filter_customer_profile(
    people: DataFrame, profile: str = CUSTOMER_PROFILE
) -> DataFrame:
    """Keep the people who are customers, active or not."""
    if "tipo_perfil" not in people.columns:
        return people
    return people.filter(F.col("tipo_perfil") == profile)


def flatten_customer(receivables: DataFrame) -> DataFrame:
    """Replace `cliente` with `cliente_id` and `cliente_nome`.

    An object yields its `id` and `nome`, any other value is copied to both columns, and invalid
    JSON yields nulls. `cliente` may be a JSON string or a typed column, such as a struct or variant.
    """
    if "cliente" not in receivables.columns:
        return receivables
    customer_id, name = _extract_customer_fields(receivables.schema["cliente"].dataType)
    flattened_df = receivables.withColumns(
        {"cliente_id": customer_id, "cliente_nome": name}
    )
    return flattened_df.drop("cliente")


@cache
def _extract_customer_fields(given_type: DataType) -> tuple[Column, Column]:
    customer = F.col("cliente")
    schema = StructType().add("cliente", EMBEDDED_CUSTOMER_SCHEMA)
    if isinstance(given_type, StringType):
        wrapped = F.format_string('{"cliente":%s}', customer)
        parsed = F.when(
            json_text.is_valid(customer), json_text.read(wrapped, schema)["cliente"]
        )
        return (
            F.coalesce(
                first_match(customer, _SIMPLE_CUSTOMER_PATTERN, 1), parsed["id"]
            ),
            F.coalesce(
                first_match(customer, _SIMPLE_CUSTOMER_PATTERN, 2), parsed["nome"]
            ),
        )
    if given_type != EMBEDDED_CUSTOMER_SCHEMA:
        customer = json_text.read(F.to_json(F.struct(customer)), schema)["cliente"]
    return customer["id"], customer["nome"]


def select_existing(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns` in the given order, skipping any that do not exist."""
    existing = set(rows.columns)
    return rows.select(
        *("`" + name.replace("`", "``") + "`" for name in columns if name in existing)
    )


def ensure_column(rows: DataFrame, name: str) -> DataFrame:
    """Add a null string column if `name` is missing; an existing column of any type is kept."""
    if name.lower() in (column.lower() for column in rows.columns):
        return rows
    return rows.withColumn(name, F.lit(None).cast("string"))


def enrich_receivables(
    receivables: DataFrame, customers: DataFrame, scope: Sequence[str] = COMPANY_KEY
) -> DataFrame:
    """Left-join receivables to customers on `cliente_id = uuid`.

    Neither side is deduplicated, so duplicate customers fan out the join. Receivable columns whose
    names collide with a customer field get the suffix `_receivable`.
    """
    if "uuid" not in customers.columns:
        raise ValueError(
            f"people need a 'uuid' column to be matched; found {customers.columns}"
        )
    if "cliente_id" not in receivables.columns:
        return receivables
    renames = {
        c: f"{c}_receivable"
        for c in receivables.columns
        if c.lower() in CUSTOMER_FIELDS
    }
    customer_records = select_existing(customers, [*scope, *CUSTOMER_FIELDS])
    return skew_join(
        receivables.withColumnsRenamed(renames),
        customer_records.withColumn("cliente_id", F.col("uuid").cast("string")),
        [*scope, "cliente_id"],
        "left",
    )


def drop_helper_columns(rows: DataFrame) -> DataFrame:
    """Drop the join key and the embedded name; the snapshot uses the customer record's name."""
    return rows.drop("uuid", "cliente_nome")


def rename_canonical(rows: DataFrame) -> DataFrame:
    """Rename source fields to snapshot columns, preferring a non-null `valor_total` to `total`."""
    if "valor_total" in rows.columns:
        totals = [
            F.col(c).cast("string")
            for c in ("valor_total", "total")
            if c in rows.columns
        ]
        rows = rows.withColumn("total", F.coalesce(*totals)).drop("valor_total")
    return rows.withColumnsRenamed(SNAPSHOT_COLUMN_MAP)


def conform_types(rows: DataFrame, date_formats: DateFormats = ()) -> DataFrame:
    """Cast every snapshot column to its target type; invalid values become null."""
    typed_df = clean_timestamps(
        clean_dates(clean_amounts(rows), date_formats), date_formats
    )
    columns_to_cast = _find_untyped_columns(
        typed_df, UUID_COLUMNS + TEXT_COLUMNS, "string"
    )
    return typed_df.withColumns(
        {name: F.col(name).cast("string") for name in columns_to_cast}
    )


def clean_amounts(rows: DataFrame) -> DataFrame:
    """Parse the billed, paid and unpaid amounts as exact decimals."""
    return _convert_columns(rows, AMOUNT_COLUMNS, AMOUNT_TYPE, parse_amount)


def clean_dates(rows: DataFrame, formats: DateFormats = ()) -> DataFrame:
    """Parse the due date column as a date."""
    return _convert_columns(rows, DATE_COLUMNS, "date", parse_day, tuple(formats))


def clean_timestamps(rows: DataFrame, formats: DateFormats = ()) -> DataFrame:
    """Parse the creation and modification times as timestamps."""
    return _convert_columns(
        rows, TIMESTAMP_COLUMNS, "timestamp", parse_instant, tuple(formats)
    )


def split_by_uuid_validity(snapshot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into valid rows, with UUIDs normalized, and rejected rows, with `rejected_for`."""
    columns = [name for name in UUID_COLUMNS if name in snapshot.columns]
    checks = (
        F.when(F.col(c).isNotNull() & cast_uuid(F.col(c)).isNull(), c) for c in columns
    )
    errors = F.concat_ws(", ", *checks)
    valid_df = snapshot.filter(errors == "").withColumns(
        {c: cast_uuid(F.col(c)) for c in columns}
    )
    return valid_df, snapshot.filter(errors != "").withColumn("rejected_for", errors)


def _convert_columns(
    rows: DataFrame,
    columns: Sequence[str],
    target_type: str,
    parse: Callable[..., Column],
    *options,
) -> DataFrame:
    untyped = _find_untyped_columns(rows, columns, target_type)
    return rows.withColumns(
        {name: _parse_column(name, parse, *options) for name in untyped}
    )


def _find_untyped_columns(
    rows: DataFrame, columns: Sequence[str], target_type: str
) -> list[str]:
    return [
        name for name, dtype in rows.dtypes if name in columns and dtype != target_type
    ]


@cache
def _parse_column(name: str, parse: Callable[..., Column], *options) -> Column:
    """Build a parse expression, cached because it is large and every micro-batch needs it."""
    return parse(F.col(name).cast("string"), *options)
