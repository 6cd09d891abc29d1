"""SQL definitions of the exact results in `reports`."""

from duewatch.plans.collections_sql import DEBT_BY_NAME
from duewatch.plans.ledger_sql import (
    CUSTOMERS,
    IS_OVERDUE,
    LATEST_RECEIVABLES,
    OVERDUE_SNAPSHOT,
)
from duewatch.plans.sql_terms import (
    AS_OF,
    FIRST_DUE,
    aging_bucket,
    parse_amount,
    parse_iso_date,
    parse_day_first_date,
    total,
    trim_whitespace,
)

_SUMS = f"{total('Total')} AS billed, {total('Pago')} AS paid, {total('Nao_Pago')} AS unpaid"

MEMBER_TOTALS = f"""
WITH members AS (
    SELECT company_id, uuid AS customer_key, min(nullif({trim_whitespace("c.nome")}, '')) AS Nome,
           bool_or(ativo IS TRUE) AS active
    FROM ({CUSTOMERS}) c WHERE uuid IS NOT NULL GROUP BY ALL
), facts AS (
    SELECT r.*, coalesce(m.customer_key, 'unknown') AS customer_key
    FROM ({LATEST_RECEIVABLES}) r
    LEFT JOIN members m ON m.company_id = r.company_id AND m.customer_key = r.Cliente_ID
    WHERE {IS_OVERDUE}
)
SELECT company_id, customer_key, Nome, active, count(ID) AS receivables,
       {total("Nao_Pago")} AS unpaid, min(Data_Vencimento) AS oldest_due
FROM members FULL JOIN facts USING (company_id, customer_key) GROUP BY ALL
"""

OUTSTANDING_BY_CUSTOMER = f"""
SELECT company_id, Cliente_ID, Nome, count(*) AS receivables, {_SUMS},
       count(*) - count(Nao_Pago) AS unknown_unpaid, min(Data_Vencimento) AS oldest_due
FROM ({OVERDUE_SNAPSHOT}) GROUP BY ALL
"""

AGING_BUCKETS = f"""
SELECT company_id, {aging_bucket("age")} AS bucket,
       count(*) AS receivables, count(DISTINCT Cliente_ID) AS customers,
       {total("Nao_Pago")} AS unpaid, {total("Nao_Pago", "Ativo = 'false'")} AS unpaid_inactive
FROM (SELECT *, {AS_OF} - Data_Vencimento AS age FROM ({OVERDUE_SNAPSHOT})) GROUP BY ALL
"""

TOP_DEBTORS = f"""
SELECT company_id, (row_number() OVER ranking)::INTEGER AS place, Nome, unpaid,
       unpaid::DOUBLE / (sum(unpaid) OVER company)::DOUBLE AS share,
       (sum(unpaid) OVER ranking)::DOUBLE / (sum(unpaid) OVER company)::DOUBLE AS cumulative_share
FROM ({DEBT_BY_NAME}) WHERE unpaid > 0
WINDOW company AS (PARTITION BY company_id),
       ranking AS (PARTITION BY company_id ORDER BY unpaid DESC, Nome)
QUALIFY place <= 10
"""

OVERDUE_ROLLUP = f"""
SELECT CASE grouping(company_id, due_year, due_month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'company' ELSE 'all' END AS level,
       company_id, due_year, due_month, count(*) AS receivables,
       count(DISTINCT debtor) AS customers, {_SUMS}
FROM (SELECT *, year(Data_Vencimento)::INTEGER AS due_year,
             month(Data_Vencimento)::INTEGER AS due_month, company_id || '/' || Cliente_ID AS debtor
      FROM ({OVERDUE_SNAPSHOT}))
GROUP BY ROLLUP (company_id, due_year, due_month)
"""

MONTHLY_DELINQUENCY_RATES = f"""
WITH months AS (
    SELECT company_id, date_trunc('month', Data_Vencimento)::DATE AS due_month,
           count(*) AS receivables, {total("Total")} AS billed,
           count(*) FILTER (Status = 'ATRASADO') AS overdue_receivables,
           {total("Nao_Pago", "Status = 'ATRASADO'")} AS overdue_unpaid
    FROM ({LATEST_RECEIVABLES}) WHERE Data_Vencimento BETWEEN {FIRST_DUE} AND {AS_OF} GROUP BY ALL
)
SELECT *, if(billed > 0, overdue_unpaid::DOUBLE / billed::DOUBLE, NULL) AS rate,
       sum(overdue_unpaid) OVER (PARTITION BY company_id ORDER BY due_month) AS running_unpaid
FROM months
"""

_WORKBOOK_LINES = f"""
SELECT company_id, nullif({trim_whitespace("categoria")}, '') AS categoria,
       date_trunc('month', coalesce({parse_iso_date("data")}, {parse_day_first_date("data")}))::DATE AS month,
       {parse_amount("receita")} AS earned, {parse_amount("restituicao")} AS returned,
       {parse_amount("custo")} AS spent,
       coalesce(earned::DECIMAL(38, 2), 0) - coalesce(returned, 0) AS kept,
       month IS NULL OR (earned IS NULL AND {trim_whitespace("receita")} <> '')
           OR (returned IS NULL AND {trim_whitespace("restituicao")} <> '')
           OR (spent IS NULL AND {trim_whitespace("custo")} <> '') AS doubtful
FROM refund_workbook
"""

REFUND_MARGINS = f"""
WITH months AS (
    SELECT company_id, categoria, month, count(*) AS lines,
           count(*) FILTER (doubtful) AS doubtful_lines, {total("earned")} AS revenue,
           {total("returned")} AS refunded, revenue - refunded AS net, count(spent) AS costed_lines,
           sum(kept) FILTER (spent IS NOT NULL) AS costed_net, sum(spent) AS cost,
           costed_net - cost AS profit
    FROM ({_WORKBOOK_LINES}) GROUP BY company_id, categoria, month
)
SELECT *, if(costed_net > 0, profit::DOUBLE / costed_net::DOUBLE, NULL) AS margin,
       if(revenue > 0, refunded::DOUBLE / revenue::DOUBLE, NULL) AS refund_drag,
       margin >= 0.2 AS meets_target,
       sum(profit) OVER (PARTITION BY company_id, categoria, year(month) ORDER BY month)
           AS profit_to_date
FROM months
"""

REINVESTMENT_CANDIDATES = f"""
WITH sums AS (
    SELECT company_id, categoria, grouping(categoria) = 1 AS whole, sum(kept) AS costed_net,
           sum(kept - spent) AS profit,
           if(costed_net > 0, profit::DOUBLE / costed_net::DOUBLE, NULL) AS margin
    FROM ({_WORKBOOK_LINES}) WHERE spent IS NOT NULL GROUP BY company_id, ROLLUP (categoria)
), judged AS (
    SELECT own.* EXCLUDE (whole), c.margin AS company_margin,
           if(own.margin + c.margin IS NULL, NULL,
              own.profit * c.costed_net >= c.profit * own.costed_net) AS adequate,
           adequate AND own.profit > 0 AND own.categoria IS NOT NULL AS candidate
    FROM sums own JOIN sums c ON c.company_id = own.company_id AND c.whole AND NOT own.whole
)
SELECT * EXCLUDE (candidate), if(candidate, row_number() OVER (
           PARTITION BY company_id, candidate ORDER BY profit DESC, categoria
       ), NULL)::INTEGER AS place
FROM judged
"""
