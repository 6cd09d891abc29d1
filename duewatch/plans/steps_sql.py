"""SQL definitions of the results in `steps` that no other module defines."""

from duewatch.plans.ledger_sql import CLEAN_DATES, CUSTOMERS, FLAT_RECEIVABLES
from duewatch.plans.rosters_sql import DEBTOR_NAMES, DISTINCT_TITLES
from duewatch.plans.sql_terms import AS_OF, FIRST_DUE, parse_iso_date

CUSTOMER_FIELDS = f"SELECT company_id, uuid, nome, documento, ativo FROM ({CUSTOMERS})"

ENRICHED_RECEIVABLES = f"""
SELECT r.*, c.* EXCLUDE (company_id)
FROM ({FLAT_RECEIVABLES}) r
LEFT JOIN ({CUSTOMER_FIELDS}) c ON c.company_id = r.company_id AND c.uuid = r.cliente_id
WHERE status = 'ATRASADO' AND {parse_iso_date("data_vencimento")} BETWEEN {FIRST_DUE} AND {AS_OF}
"""

WITHOUT_HELPER_COLUMNS = (
    f"SELECT * EXCLUDE (uuid, cliente_nome) FROM ({ENRICHED_RECEIVABLES})"
)

UNTYPED_SNAPSHOT = f"""
SELECT company_id, id AS ID, status AS Status, coalesce(valor_total, total) AS Total,
       descricao AS Descricao, data_vencimento AS Data_Vencimento,
       status_traduzido AS Status_Traduzido, nao_pago AS Nao_Pago, pago AS Pago,
       data_criacao AS Data_Criacao, data_alteracao AS Data_Alteracao, cliente_id AS Cliente_ID,
       nome AS Nome, documento AS Documento, ativo AS Ativo, categoria
FROM ({WITHOUT_HELPER_COLUMNS})
"""

CLEAN_TIMESTAMPS = f"SELECT * EXCLUDE (Data_Vencimento) FROM ({CLEAN_DATES})"

WRITABLE_NAMES = f"SELECT * FROM ({DEBTOR_NAMES}) WHERE Nome <> ''"

DEBTOR_PAGES = f"""
SELECT company_id, Nome, page_id
FROM ({WRITABLE_NAMES}) LEFT JOIN ({DISTINCT_TITLES}) USING (company_id, Nome)
"""

KNOWN_NAMES = f"{WRITABLE_NAMES} UNION SELECT company_id, Nome FROM ({DISTINCT_TITLES})"
