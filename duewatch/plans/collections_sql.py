"""Reference SQL queries for the results in `collections`."""

from duewatch.plans.ledger_sql import OVERDUE_SNAPSHOT
from duewatch.plans.sql_terms import AS_OF, total, trim_whitespace

_LAST_SHEET_NO = "(SELECT coalesce(max(snapshot_no), 0) FROM debtor_history)"

_LISTINGS = f"""
SELECT company_id, {trim_whitespace("h.nome")} AS Nome, snapshot_no, {total("saldo")} AS balance
FROM debtor_history h WHERE {trim_whitespace("h.nome")} <> '' GROUP BY ALL
"""

_LATEST_NOTES = f"""
SELECT company_id, {trim_whitespace("n.nome")} AS Nome, note_id, note, written_at FROM debtor_notes n
QUALIFY 1 = row_number() OVER (
    PARTITION BY company_id, {trim_whitespace("n.nome")} ORDER BY written_at DESC NULLS LAST, note_id DESC
)
"""

DEBT_BY_NAME = f"""
SELECT company_id, {trim_whitespace("s.Nome")} AS Nome, count(*) AS receivables,
       {total("Nao_Pago")} AS unpaid, ({AS_OF} - min(Data_Vencimento))::INTEGER AS days_overdue
FROM ({OVERDUE_SNAPSHOT}) s WHERE {trim_whitespace("s.Nome")} <> '' GROUP BY ALL
"""

CLASSIFIED_DEBTORS = f"""
WITH earlier AS (
    SELECT company_id, Nome, max(snapshot_no) AS last_listed_no FROM ({_LISTINGS}) GROUP BY ALL
)
SELECT company_id, Nome, {_LAST_SHEET_NO} + 1 AS snapshot_no,
       CASE WHEN receivables IS NULL THEN 'absent' WHEN last_listed_no = {_LAST_SHEET_NO} THEN 'continuing'
            WHEN last_listed_no IS NULL THEN 'new' ELSE 'recurring' END AS state,
       last_listed_no
FROM ({DEBT_BY_NAME}) FULL JOIN earlier USING (company_id, Nome)
WHERE receivables IS NOT NULL OR last_listed_no = {_LAST_SHEET_NO}
"""

WORKLIST = f"""
SELECT company_id, Nome, state, receivables, unpaid, days_overdue,
       if(state = 'continuing', n.note, NULL) AS note
FROM ({DEBT_BY_NAME}) JOIN ({CLASSIFIED_DEBTORS}) USING (company_id, Nome)
LEFT JOIN ({_LATEST_NOTES}) n USING (company_id, Nome)
"""

_TRANSITIONS = f"""
WITH listed AS (
    SELECT *, min(snapshot_no) OVER (PARTITION BY company_id, Nome) AS first_no FROM ({_LISTINGS})
), just_before AS (
    SELECT company_id, Nome, snapshot_no + 1 AS snapshot_no, balance AS previous FROM listed
)
SELECT company_id, Nome, snapshot_no, balance, previous,
       CASE WHEN balance IS NULL THEN 'absent' WHEN previous IS NOT NULL THEN 'continuing'
            WHEN snapshot_no = first_no THEN 'new' ELSE 'recurring' END AS state
FROM listed FULL JOIN just_before USING (company_id, Nome, snapshot_no)
WHERE snapshot_no <= {_LAST_SHEET_NO}
"""

LIFECYCLE = f"SELECT company_id, Nome, snapshot_no, state FROM ({_TRANSITIONS})"

CARRIED_NOTES = f"""
SELECT company_id, Nome, state, if(state = 'continuing', n.note_id, NULL) AS note_id,
       if(state = 'continuing', n.note, NULL) AS note,
       n.note_id IS NOT NULL AND state <> 'continuing' AS cleared
FROM ({LIFECYCLE}) LEFT JOIN ({_LATEST_NOTES}) n USING (company_id, Nome)
WHERE snapshot_no = {_LAST_SHEET_NO}
"""

SPELLS = f"""
WITH numbered AS (
    SELECT *, count(*) FILTER (state <> 'continuing')
              OVER (PARTITION BY company_id, Nome ORDER BY snapshot_no) AS spell
    FROM ({LIFECYCLE}) WHERE state <> 'absent'
), spells AS (
    SELECT company_id, Nome, spell::INTEGER AS spell_no, min(snapshot_no) AS first_no,
           max(snapshot_no) AS last_no, count(*)::INTEGER AS sheets
    FROM numbered GROUP BY ALL
)
SELECT *,
       first_no - 1 - lag(last_no) OVER (PARTITION BY company_id, Nome ORDER BY spell_no)
           AS gap_before,
       last_no = {_LAST_SHEET_NO} AS ongoing
FROM spells
"""

BALANCE_MOVEMENT = f"""
SELECT company_id, snapshot_no, count(balance) AS debtors, {total("previous")} AS opening,
       {total("balance", "state = 'new'")} AS from_new,
       {total("balance", "state = 'recurring'")} AS from_recurring,
       {total("balance - previous")} AS from_continuing,
       {total("previous", "state = 'absent'")} AS cleared, {total("balance")} AS closing
FROM ({_TRANSITIONS}) GROUP BY company_id, snapshot_no
"""

COHORTS = f"""
WITH debtors AS (
    SELECT company_id, Nome, list(snapshot_no) AS sheets FROM ({_LISTINGS}) GROUP BY ALL
), followed AS (
    SELECT sheets, list_min(sheets) AS cohort_no,
           unnest(range(list_min(sheets), {_LAST_SHEET_NO} + 1)) AS sheet
    FROM debtors
)
SELECT cohort_no, (sheet - cohort_no)::INTEGER AS age, count(*) AS cohort_size,
       count(*) FILTER (list_contains(sheets, sheet)) AS listed,
       count(*) FILTER (list_has_all(sheets, range(cohort_no, sheet + 1))) AS never_cleared,
       listed - never_cleared AS relapsed
FROM followed GROUP BY cohort_no, sheet
"""

PREVENTIVE_ACTIONS = f"""
WITH debtors AS (
    SELECT company_id, Nome, state, coalesce(d.unpaid, 0) AS unpaid, days_overdue,
           coalesce(earlier, 0) + (state IN ('new', 'recurring'))::INTEGER AS spells,
           if(state = 'continuing' AND {trim_whitespace("note")} <> '',
              {AS_OF} - timezone('UTC', written_at)::DATE, NULL)::INTEGER AS days_since_contact
    FROM ({CLASSIFIED_DEBTORS}) LEFT JOIN ({DEBT_BY_NAME}) d USING (company_id, Nome)
    LEFT JOIN ({_LATEST_NOTES}) USING (company_id, Nome)
    LEFT JOIN (SELECT company_id, Nome, count(*) AS earlier FROM ({SPELLS}) GROUP BY ALL)
        USING (company_id, Nome)
)
SELECT *,
       CASE WHEN state = 'absent' THEN 'confirm_settlement' WHEN unpaid <= 0 THEN 'review_ledger'
            WHEN days_since_contact <= 14 THEN 'await_reply'
            WHEN days_overdue <= 30 THEN 'send_reminder' WHEN days_overdue <= 90 THEN 'call'
            WHEN days_overdue <= 360 THEN 'offer_payment_plan'
            WHEN unpaid >= 1000 THEN 'escalate' ELSE 'consider_write_off' END AS action,
       CASE WHEN days_overdue > 90 AND unpaid > 0 THEN 'suspend_credit'
            WHEN spells >= 3 THEN 'require_prepayment' WHEN spells = 2 THEN 'shorten_terms'
            ELSE 'unchanged' END AS credit_terms
FROM debtors
"""
