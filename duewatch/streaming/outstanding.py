"""Maintain overdue balances per customer from receivable versions that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.folders import Folder
from duewatch.functions.money import total
from duewatch.operators.snapshot import is_overdue, cast_receivables
from duewatch.operators.versions import (
    RECEIVABLE_KEY,
    get_latest_versions,
    build_version_struct,
)
from duewatch.rules import OverdueRule
from duewatch.sinks.logs import BUCKET, MergedTable
from duewatch.streaming.deliveries import Feed, for_each_micro_batch
from duewatch.workspace import materialize, run_concurrently

_RECEIVABLES_SCHEMA = (
    "company_id bigint, ID string, Data_Alteracao timestamp, Nao_Pago decimal(18,2), "
    "Pago decimal(18,2), Total decimal(18,2), Data_Vencimento date, Status string, "
    "Cliente_ID string"
)
_NUM_BUCKETS = 1024
_BALANCES_SCHEMA = (
    "company_id bigint, Cliente_ID string, receivables bigint, unpaid decimal(38,2)"
)


class LedgerStore:
    """Stores the current `receivables` and the `balances` derived from them.

    A micro-batch reads only the buckets its receivables hash to. It writes only the new or newer
    versions and the resulting balance deltas.
    """

    def __init__(self, output: Folder, rule: OverdueRule):
        self._bucket = F.pmod(F.hash(*RECEIVABLE_KEY), F.lit(_NUM_BUCKETS))
        self.receivables = MergedTable(
            output / "receivables",
            _RECEIVABLES_SCHEMA,
            _get_current_versions,
            bucket=self._bucket,
        )
        self.balances = MergedTable(
            output / "balances", _BALANCES_SCHEMA, _merge_balances
        )
        self._spark = output.spark
        self._rule = rule

    def upsert(self, batch_df: DataFrame, batch_no: int) -> None:
        """Upsert raw receivables, ignoring duplicates and versions older than the stored one."""
        join_keys = list(RECEIVABLE_KEY)
        incoming = _get_current_versions(cast_receivables(batch_df))
        affected_buckets = batch_df.agg(F.collect_set(self._bucket)).first()[0]
        buckets_sql = ", ".join(map(str, affected_buckets)) or "NULL"
        history = self.receivables.unmerged(
            batch_no, F.expr(f"{BUCKET} IN ({buckets_sql})")
        )
        stored = _get_current_versions(history.join(incoming, join_keys, "left_semi"))
        version_pairs = stored.select(
            *join_keys, build_version_struct().alias("old")
        ).join(
            incoming.select(*join_keys, build_version_struct().alias("new")),
            join_keys,
            "right",
        )
        updates = materialize(
            version_pairs.filter("old IS NULL OR new > old"), "versions"
        )
        balance_deltas = self._effect(updates, "new", 1).union(
            self._effect(updates, "old", -1)
        )
        run_concurrently(
            self._spark,
            lambda: self.receivables.upsert(
                batch_no, updates.select(*join_keys, "new.*")
            ),
            lambda: self.balances.upsert(batch_no, _merge_balances(balance_deltas)),
        )

    def _effect(self, updates: DataFrame, version_column: str, sign: int) -> DataFrame:
        overdue = updates.select("company_id", f"{version_column}.*").filter(
            is_overdue(self._rule)
        )
        return overdue.withColumns(
            {"receivables": F.lit(sign), "unpaid": F.col("Nao_Pago") * sign}
        )


def _get_current_versions(typed: DataFrame) -> DataFrame:
    return get_latest_versions(typed).drop("rows_seen")


def _merge_balances(entries: DataFrame) -> DataFrame:
    balances = entries.groupBy("company_id", "Cliente_ID").agg(
        F.sum("receivables").alias("receivables"), total("unpaid").alias("unpaid")
    )
    return balances.filter("receivables != 0 OR unpaid != 0")


def stream_outstanding(
    spark: SparkSession, feed: Feed, output: str, rule: OverdueRule
) -> DataFrame:
    """Stream `receivables`, upsert them under `output` and return each debtor's balance."""
    folder = Folder(spark, output)
    ledger = LedgerStore(folder, rule)
    for_each_micro_batch(feed, "receivables", folder, ledger.upsert)
    return ledger.balances.read()
