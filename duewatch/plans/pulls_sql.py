"""SQL definitions of the results in `pulls`."""

from duewatch.plans.ledger_sql import TYPED_COLUMNS
from duewatch.plans.rosters_sql import DISTINCT_TITLES, TITLE_PROPERTIES, USABLE_ROSTERS
from duewatch.plans.sql_terms import (
    AS_OF,
    aging_bucket,
    parse_amount,
    extract_customer_field,
    parse_iso_date,
    json_object,
    total,
    trim_whitespace,
)

_PAGES = f"""
SELECT DISTINCT * REPLACE (timezone('UTC', pulled_at) AS pulled_at), {json_object("body")} AS page
FROM api_pages
"""

SCAN_OUTCOMES = f"""
WITH landed AS ({_PAGES}),
pulls AS (
    SELECT company_id, pulled_at, count(*) AS size, unnest(['receivables', 'people']) AS endpoint
    FROM landed GROUP BY company_id, pulled_at
), walk AS (SELECT *, unnest(range(1, size + 2)) AS page_no FROM pulls),
judged AS (
    SELECT company_id, pulled_at, endpoint, page_no, json_array_length(page, '$.itens') AS n,
           CASE WHEN http_status IS NULL THEN 'missing_page'
                WHEN http_status <> 200 THEN 'http_error'
                WHEN page IS NULL OR json_type(page, '$.itens') NOT IN ('ARRAY', 'NULL')
                    THEN 'bad_body'
                WHEN coalesce(n, 0) = 0 THEN 'complete' END AS outcome,
           sum(n) OVER (PARTITION BY company_id, pulled_at, endpoint ORDER BY page_no
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
    FROM walk LEFT JOIN landed USING (company_id, pulled_at, endpoint, page_no)
), stops AS (
    FROM judged WHERE outcome IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY company_id, pulled_at, endpoint ORDER BY page_no) = 1
)
SELECT company_id, pulled_at, endpoint, outcome, page_no AS stop_page,
       coalesce(earlier, 0)::BIGINT AS items,
       bool_and(outcome = 'complete') OVER (PARTITION BY company_id, pulled_at) AS pull_complete
FROM stops
"""

COMPLETE_PULLS = (
    f"SELECT DISTINCT company_id, pulled_at FROM ({SCAN_OUTCOMES}) WHERE pull_complete"
)

_LATEST_PULLS = (
    f"SELECT company_id, max(pulled_at) AS pulled_at FROM ({COMPLETE_PULLS}) GROUP BY 1"
)

_ITEMS = f"""
SELECT company_id, pulled_at, endpoint, page_no,
       (generate_subscripts(json_extract(page, '$.itens[*]'), 1) - 1)::INTEGER AS pos,
       unnest(json_extract(page, '$.itens[*]')) AS item
FROM ({_PAGES}) JOIN ({SCAN_OUTCOMES}) USING (company_id, pulled_at, endpoint)
WHERE outcome = 'complete' AND page_no >= 1 AND page_no < stop_page
"""

RECEIVABLE_ITEMS = f"""
SELECT company_id, pulled_at, page_no, pos, item ->> 'id' AS id, item ->> 'status' AS status,
       item ->> 'status_traduzido' AS status_traduzido, item ->> 'descricao' AS descricao,
       item ->> 'total' AS total, item ->> 'valor_total' AS valor_total, item ->> 'pago' AS pago,
       item ->> 'nao_pago' AS nao_pago, item ->> 'data_vencimento' AS data_vencimento,
       item ->> 'data_criacao' AS data_criacao, item ->> 'data_alteracao' AS data_alteracao,
       item ->> 'categoria' AS categoria,
       {extract_customer_field("json_extract(item, '$.cliente')", "id")} AS cliente_id,
       {extract_customer_field("json_extract(item, '$.cliente')", "nome")} AS cliente_nome
FROM ({_ITEMS}) WHERE endpoint = 'receivables'
"""

CUSTOMER_ITEMS = f"""
SELECT company_id, pulled_at, page_no, pos, item ->> 'uuid' AS uuid, item ->> 'nome' AS nome,
       item ->> 'documento' AS documento,
       if(json_type(item, '$.ativo') = 'BOOLEAN', (item ->> 'ativo') = 'true', NULL) AS ativo
FROM ({_ITEMS}) WHERE endpoint = 'people'
"""

SNAPSHOTS_BY_PULL = f"""
SELECT d.* EXCLUDE (categoria), c.nome AS Nome, c.documento AS Documento,
       c.ativo::VARCHAR AS Ativo, d.categoria
FROM (SELECT company_id, pulled_at, {TYPED_COLUMNS}, categoria
      FROM ({RECEIVABLE_ITEMS}) SEMI JOIN ({COMPLETE_PULLS}) USING (company_id, pulled_at)) d
LEFT JOIN ({CUSTOMER_ITEMS}) c
  ON c.company_id = d.company_id AND c.pulled_at = d.pulled_at AND c.uuid = d.Cliente_ID
"""

LATEST_SNAPSHOTS = f"""
SELECT * FROM ({SNAPSHOTS_BY_PULL}) SEMI JOIN ({_LATEST_PULLS}) USING (company_id, pulled_at)
"""

FIELD_DRIFT = f"""
WITH fields AS (
    SELECT *, unnest(json_keys(item)) AS field,
           json_type(unnest(json_extract(item, '$.*'))) AS kind
    FROM ({_ITEMS})
)
SELECT endpoint, field,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(DISTINCT (company_id, pulled_at, page_no, pos)) AS items,
       count(DISTINCT company_id) AS companies,
       min(pulled_at) AS first_seen, max(pulled_at) AS last_seen
FROM fields GROUP BY ALL
"""

_COMPARED_ITEMS = f"""
WITH pairs AS (
    SELECT *, lag(pulled_at) OVER (PARTITION BY company_id ORDER BY pulled_at) AS previous_pulled_at
    FROM ({COMPLETE_PULLS}) QUALIFY previous_pulled_at IS NOT NULL
), lists AS (
    SELECT company_id, pulled_at AS listed_at, id AS ID, {parse_amount("nao_pago")} AS unpaid,
           {parse_iso_date("data_vencimento")} AS due
    FROM ({RECEIVABLE_ITEMS}) WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY company_id, pulled_at, id ORDER BY page_no, pos) = 1
), both_lists AS (FROM pairs JOIN lists USING (company_id))
SELECT company_id, pulled_at, ID, previous_pulled_at,
       CASE WHEN o.listed_at IS NULL THEN 'added' WHEN n.listed_at IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       o.unpaid AS old_unpaid, n.unpaid AS new_unpaid, previous_pulled_at::DATE - o.due AS age
FROM (FROM both_lists WHERE listed_at = previous_pulled_at) o
FULL JOIN (FROM both_lists WHERE listed_at = pulled_at) n
    USING (company_id, pulled_at, previous_pulled_at, ID)
"""

PULL_DIFFERENCES = f"""
SELECT * EXCLUDE (age) FROM ({_COMPARED_ITEMS})
WHERE change <> 'changed' OR old_unpaid IS DISTINCT FROM new_unpaid
"""

RECOVERY_BY_AGE = f"""
WITH measured AS (
    SELECT *, CASE WHEN change = 'removed' OR new_unpaid < 0 THEN old_unpaid
                   WHEN new_unpaid < old_unpaid THEN old_unpaid - new_unpaid END AS gone
    FROM ({_COMPARED_ITEMS}) WHERE old_unpaid > 0 AND age IS NOT NULL
)
SELECT company_id, {aging_bucket("age")} AS bucket, count(*) AS receivables,
       count(*) FILTER (change = 'removed') AS settled, {total("old_unpaid")} AS owed,
       {total("gone")} AS recovered, recovered::DOUBLE / owed::DOUBLE AS rate
FROM measured GROUP BY company_id, bucket
"""

SNAPSHOT_FRESHNESS = f"""
WITH dated AS (
    SELECT *, max(pulled_at) FILTER (pull_complete) OVER (PARTITION BY company_id) AS complete_at,
           outcome <> 'complete' AND coalesce(pulled_at > complete_at, true) AS failing
    FROM ({SCAN_OUTCOMES})
)
SELECT company_id, complete_at, ({AS_OF} - complete_at::DATE)::INTEGER AS days_old,
       count(DISTINCT pulled_at) FILTER (failing) AS failed_since,
       last(outcome ORDER BY pulled_at, endpoint) FILTER (failing) AS last_fault
FROM dated GROUP BY company_id, complete_at
"""

SYNCED_NAMES = f"""
WITH debtors AS (
    SELECT DISTINCT company_id, {trim_whitespace("s.Nome")} AS Nome, 'Sim' AS flag
    FROM ({LATEST_SNAPSHOTS}) s
)
SELECT company_id, Nome, coalesce(flag, 'Não') AS Inadimplente,
       if(page_id IS NULL, 'create', 'update') AS action, page_id
FROM debtors FULL JOIN ({DISTINCT_TITLES}) USING (company_id, Nome)
WHERE Nome <> '' AND company_id IN (
    SELECT company_id FROM ({_LATEST_PULLS}) JOIN ({USABLE_ROSTERS}) USING (company_id)
)
"""

SYNC_RUN_REPORT = f"""
WITH served AS (FROM ({_LATEST_PULLS}) SEMI JOIN ({USABLE_ROSTERS}) USING (company_id)),
captured AS (SELECT company_id, count(*) AS titles FROM ({DISTINCT_TITLES}) GROUP BY ALL),
loaded AS (SELECT company_id, count(*) AS stored FROM ({LATEST_SNAPSHOTS}) GROUP BY ALL),
counts AS (
    SELECT company_id, pulled_at, coalesce(titles, 0) AS names_captured,
           coalesce(stored, 0) AS snapshot_rows, count(Nome) AS compared,
           count(*) FILTER (Inadimplente = 'Sim') AS delinquent,
           count(*) FILTER (action = 'create') AS created
    FROM served LEFT JOIN captured USING (company_id) LEFT JOIN loaded USING (company_id)
    LEFT JOIN ({SYNCED_NAMES}) USING (company_id)
    GROUP BY ALL
)
SELECT company_id,
       CASE WHEN source IS NULL THEN 'no_roster' WHEN source = 'none' THEN 'no_title_property'
            WHEN pulled_at IS NULL THEN 'no_complete_pull' ELSE 'synced' END AS outcome,
       pulled_at, names_captured, snapshot_rows, compared, delinquent, created
FROM (SELECT company_id FROM api_pages UNION SELECT company_id FROM rosters)
LEFT JOIN ({TITLE_PROPERTIES}) USING (company_id) LEFT JOIN counts USING (company_id)
"""
