"""Reference SQL for the final results of streaming jobs that have no batch equivalent."""

from duewatch.plans.ledger_sql import (
    CUSTOMERS,
    IS_OVERDUE,
    LATEST_RECEIVABLES,
    TYPED_RECEIVABLES,
)
from duewatch.plans.pulls_sql import COMPLETE_PULLS, SCAN_OUTCOMES, SNAPSHOTS_BY_PULL
from duewatch.plans.rosters_sql import DISTINCT_TITLES, USABLE_ROSTERS
from duewatch.plans.sql_terms import FIRST_DUE, total, trim_whitespace
from duewatch.plans.watcher_sql import (
    CHANGE_HISTORY,
    POLLED_CHANGES,
    THROTTLED_FIRINGS,
    build_throttle_sql,
)

LEDGER_REFRESH_RUNS = f"""
WITH runs AS (
    SELECT company_id, fired_at,
           row_number() OVER (PARTITION BY company_id ORDER BY fired_at) AS run_no,
           fired_at::DATE AS as_of
    FROM ({THROTTLED_FIRINGS})
), debts AS (
    SELECT d.* FROM ({TYPED_RECEIVABLES}) d
    LEFT JOIN ({CUSTOMERS}) c ON c.company_id = d.company_id AND c.uuid = d.Cliente_ID
    WHERE Status = 'ATRASADO' AND Data_Vencimento >= {FIRST_DUE}
)
SELECT r.*, count(d.ID) AS snapshot_rows, {total("Nao_Pago")} AS unpaid
FROM runs r LEFT JOIN debts d ON d.company_id = r.company_id AND Data_Vencimento <= as_of
GROUP BY ALL
"""

_RUNS_FROM_PULLS = f"""
WITH pulls AS (
    SELECT company_id, pulled_at, pull_complete, count(s.company_id) AS stored,
           {total("Nao_Pago")} AS owed
    FROM (SELECT DISTINCT company_id, pulled_at, pull_complete FROM ({SCAN_OUTCOMES}))
    LEFT JOIN ({SNAPSHOTS_BY_PULL}) s USING (company_id, pulled_at) GROUP BY ALL
)
SELECT f.company_id, fired_at, events AS changes,
       if(pull_complete, 'success', 'failure') AS outcome,
       pulled_at, if(pull_complete, stored, NULL) AS snapshot_rows,
       if(pull_complete, owed, NULL) AS unpaid
FROM fired f
ASOF LEFT JOIN pulls p ON p.company_id = f.company_id AND f.fired_at >= p.pulled_at
"""

WATCHER_RUNS = (
    f"WITH fired AS ({build_throttle_sql(CHANGE_HISTORY)}) FROM ({_RUNS_FROM_PULLS})"
)

POLLED_RUNS = f"""
WITH rounds AS (
    SELECT crawl_no, TIMESTAMP '2025-06-30 12:00:00'
           + INTERVAL 30 SECOND * (row_number() OVER (ORDER BY crawl_no) - 1) AS ts
    FROM (SELECT DISTINCT crawl_no FROM file_crawls)
), fired AS ({build_throttle_sql(f"FROM ({POLLED_CHANGES}) JOIN rounds USING (crawl_no)")})
SELECT r.*, crawl_no AS last_crawl_no
FROM ({_RUNS_FROM_PULLS}) r JOIN fired USING (company_id, fired_at) JOIN rounds ON ts = last_ts
"""

SCHEDULED_REFRESHES = """
SELECT company_id, time_bucket(INTERVAL 2 MINUTE, utc) + INTERVAL 2 MINUTE AS refresh_at,
       count(*) AS events, epoch_us(refresh_at) - epoch_us(min(utc)) AS longest_wait_us
FROM (SELECT company_id, timezone('UTC', ts) AS utc FROM change_events)
GROUP BY company_id, refresh_at
"""

CURRENT_BALANCES = f"""
SELECT company_id, Cliente_ID, count(*) AS receivables, {total("Nao_Pago")} AS unpaid
FROM ({LATEST_RECEIVABLES}) WHERE {IS_OVERDUE} GROUP BY ALL
"""

NAMES_AFTER_ALL_PULLS = f"""
WITH overdue AS (
    SELECT company_id, {trim_whitespace("s.Nome")} AS Nome, min(pulled_at) AS first_overdue_at,
           max(pulled_at) AS last_overdue_at, count(DISTINCT pulled_at) AS runs
    FROM ({SNAPSHOTS_BY_PULL}) s GROUP BY ALL
), served AS (
    SELECT company_id, max(pulled_at) AS last_run_at
    FROM ({COMPLETE_PULLS}) JOIN ({USABLE_ROSTERS}) USING (company_id) GROUP BY ALL
)
SELECT company_id, Nome, if(last_overdue_at = last_run_at, 'Sim', 'Não') AS Inadimplente,
       if(page_id IS NULL, first_overdue_at, NULL) AS created_at, last_overdue_at,
       coalesce(runs, 0) AS overdue_runs
FROM overdue FULL JOIN ({DISTINCT_TITLES}) USING (company_id, Nome) JOIN served USING (company_id)
WHERE Nome <> ''
"""
