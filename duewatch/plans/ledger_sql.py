"""SQL definitions of the results in `ledger`."""

from duewatch.plans.sql_terms import (
    AS_OF,
    FIRST_DUE,
    parse_amount,
    extract_customer_field,
    parse_iso_date,
    parse_day_first_date,
    parse_iso_timestamp,
    normalize_id,
    total,
    trim_whitespace,
)

_UUID_PATTERN = "[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"

IS_OVERDUE = f"Status = 'ATRASADO' AND Data_Vencimento BETWEEN {FIRST_DUE} AND {AS_OF}"

TYPED_COLUMNS = f"""
    id AS ID, status AS Status, {parse_amount("coalesce(valor_total, total)")} AS Total,
    descricao AS Descricao, {parse_iso_date("data_vencimento")} AS Data_Vencimento,
    status_traduzido AS Status_Traduzido, {parse_amount("nao_pago")} AS Nao_Pago,
    {parse_amount("pago")} AS Pago, {parse_iso_timestamp("data_criacao")} AS Data_Criacao,
    {parse_iso_timestamp("data_alteracao")} AS Data_Alteracao, cliente_id AS Cliente_ID
"""

FLAT_RECEIVABLES = f"""
SELECT * EXCLUDE (cliente),
       {extract_customer_field("try_cast(cliente AS JSON)", "id")} AS cliente_id,
       {extract_customer_field("try_cast(cliente AS JSON)", "nome")} AS cliente_nome
FROM receivables
"""

TYPED_RECEIVABLES = (
    f"SELECT company_id, {TYPED_COLUMNS}, categoria FROM ({FLAT_RECEIVABLES})"
)

OVERDUE_DEBTS = f"SELECT * FROM ({TYPED_RECEIVABLES}) WHERE {IS_OVERDUE}"

CUSTOMERS = "SELECT * FROM people WHERE tipo_perfil = 'CLIENTE'"

OVERDUE_SNAPSHOT = f"""
SELECT d.* EXCLUDE (categoria), c.nome AS Nome, c.documento AS Documento,
       c.ativo::VARCHAR AS Ativo, d.categoria
FROM ({OVERDUE_DEBTS}) d
LEFT JOIN ({CUSTOMERS}) c ON c.company_id = d.company_id AND c.uuid = d.Cliente_ID
"""

SNAPSHOT_CONTROL_TOTALS = f"""
WITH judged AS (
    SELECT *, coalesce(regexp_full_match(ID, '{_UUID_PATTERN}|[0-9a-fA-F]{{32}}'), true)
              AND coalesce(regexp_full_match(Cliente_ID, '{_UUID_PATTERN}|[0-9a-fA-F]{{32}}'), true) AS ok
    FROM ({OVERDUE_SNAPSHOT})
)
SELECT company_id, count(*) FILTER (ok) AS stored, count(*) FILTER (NOT ok) AS rejected,
       count(DISTINCT lower(replace(Cliente_ID, '-', ''))) FILTER (ok) AS customers,
       {total("Total", "ok")} AS Total, {total("Pago", "ok")} AS Pago,
       {total("Nao_Pago", "ok")} AS Nao_Pago
FROM judged GROUP BY company_id
"""

OVERDUE_RECEIVABLES = f"SELECT company_id, ID, Data_Vencimento FROM ({OVERDUE_DEBTS})"

EMBEDDED_CUSTOMERS = f"""
SELECT company_id, id AS ID, cliente_id, cliente_nome FROM ({FLAT_RECEIVABLES})
"""

CLEAN_AMOUNTS = (
    f"SELECT company_id, ID, Total, Pago, Nao_Pago FROM ({TYPED_RECEIVABLES})"
)

CLEAN_DATES = f"""
SELECT company_id, ID, Data_Vencimento, Data_Criacao, Data_Alteracao FROM ({TYPED_RECEIVABLES})
"""

LATEST_RECEIVABLES = f"""
SELECT company_id, ID, Status, Total, Pago, Nao_Pago, Data_Vencimento, Data_Alteracao, Cliente_ID,
       count(*) OVER (PARTITION BY company_id, ID) AS rows_seen
FROM ({TYPED_RECEIVABLES})
QUALIFY 1 = row_number() OVER (
    PARTITION BY company_id, ID
    ORDER BY Data_Alteracao DESC NULLS LAST, Nao_Pago DESC NULLS LAST, Pago DESC NULLS LAST,
             Total DESC NULLS LAST, Data_Vencimento DESC NULLS LAST, Status DESC NULLS LAST,
             Cliente_ID DESC NULLS LAST
)
"""

NORMALIZED_IDS = f"""
WITH ids AS (
    SELECT company_id, 'roster' AS source, coalesce(roster_id, '') AS raw_id FROM rosters
    UNION ALL
    SELECT company_id, 'customer', coalesce(cliente_id, '') FROM ({FLAT_RECEIVABLES})
)
SELECT company_id, source, raw_id, {normalize_id("raw_id")} AS normalized_id,
       regexp_full_match(normalized_id, '{_UUID_PATTERN}') AS is_uuid, count(*) AS occurrences
FROM ids GROUP BY company_id, source, raw_id
"""

BAD_VALUES = f"""
SELECT company_id, id AS ID, field, raw_value, count(*) AS occurrences
FROM receivables UNPIVOT (raw_value FOR field IN (
    total, valor_total, pago, nao_pago, data_vencimento, data_criacao, data_alteracao
))
WHERE if(field LIKE 'data%', {parse_iso_date("raw_value")} IS NULL, {parse_amount("raw_value")} IS NULL)
GROUP BY ALL
"""

UNMATCHED_RECEIVABLES = f"""
WITH owed AS (
    SELECT company_id, Cliente_ID, count(*) AS receivables, {total("Nao_Pago")} AS unpaid
    FROM ({OVERDUE_DEBTS}) GROUP BY ALL
), alike AS (
    SELECT o.*, p.uuid, p.uuid = o.Cliente_ID AS same_id,
           same_id AND p.tipo_perfil = 'CLIENTE' AS is_match, {trim_whitespace("p.nome")} <> '' AS is_named
    FROM owed o
    LEFT JOIN people p ON p.company_id = o.company_id
        AND lower(replace(p.uuid, '-', '')) = lower(replace(o.Cliente_ID, '-', ''))
)
SELECT company_id, Cliente_ID,
       CASE WHEN Cliente_ID IS NULL THEN 'no_id'
            WHEN bool_or(is_match) THEN 'no_name'
            WHEN bool_or(same_id) THEN 'not_a_customer'
            WHEN count(uuid) > 0 THEN 'id_spelling'
            ELSE 'unknown_id' END AS reason,
       receivables, unpaid
FROM alike GROUP BY company_id, Cliente_ID, receivables, unpaid
HAVING count(*) FILTER (is_match AND is_named) = 0
"""

DOUBLE_COUNTED_DEBT = f"""
WITH source AS (SELECT company_id, ID, count(*) AS source_rows FROM ({OVERDUE_DEBTS}) GROUP BY ALL)
SELECT company_id, ID, source_rows, count(*) AS snapshot_rows,
       CASE WHEN count(*) = source_rows THEN 'receivable'
            WHEN source_rows = 1 THEN 'customer' ELSE 'both' END AS cause,
       {total("Nao_Pago")} AS unpaid_summed,
       coalesce(sum(Nao_Pago) - max(Nao_Pago), 0)::DECIMAL(38, 2) AS excess
FROM ({OVERDUE_SNAPSHOT}) JOIN source USING (company_id, ID)
GROUP BY company_id, ID, source_rows HAVING count(*) > 1
"""

MISDATED_DEBT = f"""
WITH missed AS (
    SELECT company_id, id AS ID, cliente_id AS Cliente_ID, data_vencimento AS raw_due,
           {parse_day_first_date("r.data_vencimento")} AS Data_Vencimento, {parse_amount("nao_pago")} AS Nao_Pago
    FROM ({FLAT_RECEIVABLES}) r WHERE status = 'ATRASADO' AND {parse_iso_date("r.data_vencimento")} IS NULL
)
SELECT missed.*,
       CASE WHEN Data_Vencimento IS NULL THEN 'unreadable'
            WHEN Data_Vencimento BETWEEN {FIRST_DUE} AND {AS_OF} THEN 'recovered'
            ELSE 'outside_window' END AS outcome,
       known IS NOT NULL AS known_debtor
FROM missed LEFT JOIN (SELECT DISTINCT company_id, Cliente_ID, 1 AS known FROM ({OVERDUE_DEBTS}))
USING (company_id, Cliente_ID)
"""
