"""Full-overwrite sinks for Parquet directories and JDBC tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class JdbcTable:
    """A JDBC target table. `options` (user, password, etc.) are passed to Spark's JDBC source.

    Reads are range-partitioned across `connections` on the date or numeric column `split_by`.

    Spark has no UUID type. To keep native UUID columns in PostgreSQL, create the table once and
    pass `{"truncate": "true", "stringtype": "unspecified"}`.
    """

    url: str = field(repr=False)
    table: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    rows_per_insert: int = 5000
    connections: int = 16
    split_by: str = "Data_Vencimento"


def replace_table(df: DataFrame, target: str | JdbcTable) -> DataFrame:
    """Overwrite a Parquet directory or JDBC table with `df` and return the stored table."""
    spark = df.sparkSession
    if isinstance(target, str):
        df.write.mode("overwrite").parquet(target)
        return spark.read.schema(df.schema).parquet(target)
    options = {
        "url": target.url,
        "dbtable": target.table,
        "batchsize": target.rows_per_insert,
        "fetchsize": target.rows_per_insert,
        "numPartitions": target.connections,
        **target.options,
    }
    df.write.format("jdbc").options(**options).mode("overwrite").save()
    return (
        spark.read.format("jdbc")
        .options(**options, **_ranges(df, target.split_by))
        .load()
    )


def _ranges(df: DataFrame, partition_column: str) -> dict[str, str]:
    if partition_column not in df.columns:
        return {}
    lower, upper = df.agg(F.min(partition_column), F.max(partition_column)).first()
    if lower == upper:
        return {}
    return {
        "partitionColumn": partition_column,
        "lowerBound": str(lower),
        "upperBound": str(upper),
    }
