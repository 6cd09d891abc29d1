"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from duewatch.folders import Folder

SCHEMAS = {
    "receivables": (
        "id string, company_id bigint, status string, status_traduzido string, descricao string, "
        "total string, valor_total string, pago string, nao_pago string, data_vencimento string, "
        "data_criacao string, data_alteracao string, cliente string, categoria string"
    ),
    "people": (
        "uuid string, company_id bigint, nome string, documento string, ativo boolean, "
        "tipo_perfil string"
    ),
    "api_pages": (
        "company_id bigint, pulled_at timestamp, endpoint string, page_no bigint, "
        "http_status int, body string"
    ),
    "rosters": "company_id bigint, roster_id string, properties string, title_override string",
    "roster_responses": (
        "company_id bigint, response_no bigint, start_cursor string, "
        "results array<struct<id: string, properties: string>>, has_more boolean, "
        "next_cursor string"
    ),
    "debtor_history": "company_id bigint, snapshot_no int, nome string, saldo decimal(18,2)",
    "debtor_notes": (
        "note_id bigint, company_id bigint, nome string, note string, written_at timestamp"
    ),
    "watch_manifest": "company_id bigint, ord bigint, path string",
    "file_crawls": (
        "company_id bigint, crawl_no int, path string, is_dir boolean, size_bytes bigint, "
        "content binary"
    ),
    "observations": (
        "seq bigint, company_id bigint, scan_id bigint, kind string, path string, ts timestamp, "
        "sha256 string, landed_at timestamp"
    ),
    "change_events": "company_id bigint, ts timestamp, landed_at timestamp",
    "refund_workbook": (
        "company_id bigint, data string, categoria string, receita string, restituicao string, "
        "custo string"
    ),
}

# Exports of these tables may omit optional columns or add others, so use the Parquet file schema.
_OPEN_SCHEMA_TABLES = {"receivables", "people"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`, falling back to JSON Lines in `<name>.json`.

    Either path may be a single file or a directory. A malformed JSON line fails the read.
    """
    parquet_source, json_source = (
        Folder(spark, data_dir) / f"{name}.{ext}" for ext in ("parquet", "json")
    )
    if not parquet_source.exists() and json_source.exists():
        return spark.read.json(json_source.path, schema=SCHEMAS[name], mode="FAILFAST")
    reader = (
        spark.read if name in _OPEN_SCHEMA_TABLES else spark.read.schema(SCHEMAS[name])
    )
    return reader.parquet(parquet_source.path)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from `data_dir` and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_stream(
    spark: SparkSession, input_dir: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files of table `name` as they arrive in `input_dir`."""
    options = {"maxFilesPerTrigger": max_files} if max_files else {}
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(input_dir)
