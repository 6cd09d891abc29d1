"""SQL definitions of the results in `rosters`."""

from duewatch.plans.ledger_sql import CUSTOMERS, OVERDUE_DEBTS, OVERDUE_SNAPSHOT
from duewatch.plans.sql_terms import (
    WHITESPACE_PATTERN,
    json_object,
    normalize_id,
    total,
    trim_whitespace,
)


def _property_names(properties: str) -> str:
    return f"coalesce(json_keys({json_object(properties)}), [])"


def _property_values(properties: str) -> str:
    return f"json_extract({json_object(properties)}, '$.*')"


def _property_value(properties: str, name: str) -> str:
    return f"{_property_values(properties)}[list_position({_property_names(properties)}, {name})]"


def _first_matching_property(properties: str, condition: str) -> str:
    matches = f"[{condition} FOR v IN {_property_values(properties)}]"
    return f"nullif({_property_names(properties)}[list_position({matches}, true)], '')"


def _plain_text(array: str) -> str:
    texts = f"json_extract({array}, '$[*].plain_text')"
    return f"array_to_string([(t ->> '$') FOR t IN {texts} IF json_type(t) = 'VARCHAR'], '')"


def _normalize_text(text: str) -> str:
    return f"regexp_replace(lower(strip_accents({text})), '{WHITESPACE_PATTERN}+', ' ', 'g')"


ROSTER_PAGES = """
WITH entries AS (
    SELECT company_id, response_no, unnest(results) AS entry,
           (generate_subscripts(results, 1) - 1)::INTEGER AS pos
    FROM roster_responses
), firsts AS (
    SELECT company_id, entry.id AS page_id, response_no, pos, entry.properties AS properties
    FROM entries WHERE entry.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY company_id, entry.id ORDER BY response_no, pos) = 1
)
SELECT company_id, page_id, response_no, pos,
       row_number() OVER (PARTITION BY company_id ORDER BY response_no, pos) AS scan_rank,
       properties
FROM firsts
"""

ROSTER_READ_OUTCOMES = """
WITH landed AS (SELECT DISTINCT * FROM roster_responses),
companies AS (
    SELECT company_id, count(response_no) AS responses,
           coalesce(sum(len(results)), 0)::BIGINT AS entries
    FROM rosters FULL JOIN landed USING (company_id) GROUP BY company_id
), walk AS (SELECT *, unnest(range(1, responses + 2)) AS n FROM companies),
judged AS (
    SELECT w.*, CASE WHEN r.response_no IS NULL THEN 'missing_response'
                     WHEN n > 1 AND (r.start_cursor = b.next_cursor) IS NOT TRUE THEN 'broken_link'
                     WHEN r.has_more IS NOT TRUE THEN 'complete'
                     WHEN coalesce(r.next_cursor, '') = '' THEN 'no_cursor' END AS outcome
    FROM walk w
    LEFT JOIN landed r ON r.company_id = w.company_id AND r.response_no = n
    LEFT JOIN landed b ON b.company_id = w.company_id AND b.response_no = n - 1
)
SELECT company_id, arg_min(outcome, n) AS outcome, min(n) AS stop_response, responses, entries
FROM judged WHERE outcome IS NOT NULL GROUP BY company_id, responses, entries
"""

TITLE_PROPERTIES = f"""
WITH candidates AS (
    SELECT company_id,
           {_first_matching_property("r.properties", "(v ->> 'type') = 'title' OR json_exists(v, '$.title')")}
               AS declared,
           {_first_matching_property("p.properties", "json_type(v, '$.title') = 'ARRAY'")} AS sampled,
           nullif(title_override, '') AS given, {_property_names("r.properties")} AS seen
    FROM rosters r LEFT JOIN (FROM ({ROSTER_PAGES}) WHERE scan_rank = 1) p USING (company_id)
)
SELECT company_id, coalesce(declared, sampled, given) AS title_property,
       CASE WHEN declared IS NOT NULL THEN 'metadata' WHEN sampled IS NOT NULL THEN 'sample'
            WHEN given IS NOT NULL THEN 'override' ELSE 'none' END AS source,
       coalesce(array_to_string(seen, ', '), '') AS properties_seen
FROM candidates
"""

USABLE_ROSTERS = f"""
SELECT company_id, title_property FROM ({TITLE_PROPERTIES}) WHERE title_property IS NOT NULL
"""

_TITLED_PAGES = f"""
WITH picked AS (
    SELECT *, {_property_value("properties", "title_property")} AS held,
           {_property_value("properties", "'Inadimplente?'")} AS shown
    FROM ({ROSTER_PAGES}) JOIN ({USABLE_ROSTERS}) USING (company_id)
)
SELECT *,
       nullif({trim_whitespace(_plain_text("coalesce(json_extract(held, '$.title'), held)"))}, '') AS Nome,
       nullif({_plain_text("json_extract(shown, '$.rich_text')")}, '') AS stored_flag
FROM picked
"""

PAGE_TITLES = f"SELECT company_id, page_id, Nome AS title FROM ({_TITLED_PAGES})"

DISTINCT_TITLES = f"""
SELECT company_id, Nome,
       row_number() OVER (PARTITION BY company_id ORDER BY min(scan_rank)) AS ordinal,
       arg_min(page_id, scan_rank) AS page_id, count(*) AS pages
FROM ({_TITLED_PAGES}) WHERE Nome IS NOT NULL GROUP BY company_id, Nome
"""

PROPERTIES_WITH_FLAG = f"""
WITH given AS (
    SELECT company_id, unnest({_property_names("properties")}) AS property,
           unnest({_property_values("properties")}) AS definition,
           generate_subscripts({_property_names("properties")}, 1) AS place
    FROM rosters
), offered AS (
    SELECT company_id, property, place, false AS added,
           if(json_type(definition, '$.type') = 'VARCHAR', definition ->> 'type', NULL) AS kind
    FROM given
    UNION ALL SELECT company_id, 'Inadimplente?', 0, true, 'rich_text' FROM rosters
), kept AS (
    FROM offered
    QUALIFY row_number() OVER (PARTITION BY company_id, property ORDER BY added, place) = 1
)
SELECT company_id, property,
       (row_number() OVER (PARTITION BY company_id ORDER BY added, place))::INTEGER AS ordinal,
       kind AS property_type, added
FROM kept
"""

DEBTOR_NAMES = f"""
SELECT DISTINCT company_id, {trim_whitespace("s.Nome")} AS Nome
FROM ({OVERDUE_SNAPSHOT}) s WHERE s.Nome IS NOT NULL
"""

DELINQUENCY_FLAGS = f"""
SELECT company_id, Nome, if(bool_or(overdue), 'Sim', 'Não') AS Inadimplente,
       bool_or(NOT overdue) AS on_roster
FROM (SELECT company_id, Nome, true AS overdue FROM ({DEBTOR_NAMES}) WHERE Nome <> ''
      UNION ALL SELECT company_id, Nome, false FROM ({DISTINCT_TITLES}))
GROUP BY company_id, Nome
"""

UPSERT_PLAN = f"""
SELECT * FROM (
    SELECT company_id, Nome, Inadimplente, if(on_roster, 'update', 'create') AS action, page_id
    FROM ({DELINQUENCY_FLAGS}) LEFT JOIN ({DISTINCT_TITLES}) USING (company_id, Nome)
    UNION ALL SELECT company_id, Nome, 'Sim', 'skip', NULL FROM ({DEBTOR_NAMES}) WHERE Nome = ''
) SEMI JOIN ({USABLE_ROSTERS}) USING (company_id)
"""

REQUEST_BODIES = f"""
WITH sent AS (
    SELECT *, json_object(
        title_property, {{'title': [{{'text': {{'content': Nome}}}}]}},
        'Inadimplente?', {{'rich_text': [{{'text': {{'content': Inadimplente}}}}]}}
    ) AS content
    FROM ({UPSERT_PLAN}) JOIN ({USABLE_ROSTERS}) USING (company_id) JOIN rosters USING (company_id)
)
SELECT company_id, Nome, action, page_id,
       if(action = 'update', json_object('properties', content), json_object(
           'parent', {{'database_id': {normalize_id("roster_id")}}}, 'properties', content
       ))::VARCHAR AS body
FROM sent WHERE action <> 'skip'
"""

RECONCILED_PAGES = f"""
WITH planned AS ({UPSERT_PLAN})
SELECT t.company_id, t.page_id, t.Nome, coalesce(p.Inadimplente, stored_flag) AS Inadimplente,
       if(p.action IS NULL, 'untouched', 'updated') AS action,
       coalesce(array_to_string(list_sort(
           [n FOR n IN {_property_names("properties")} IF n <> title_property AND n <> 'Inadimplente?']
       ), ', '), '') AS other_properties
FROM ({_TITLED_PAGES}) t LEFT JOIN planned p USING (company_id, page_id)
UNION ALL
SELECT company_id, 'new:' || Nome, Nome, Inadimplente, 'created', '' FROM planned
WHERE action = 'create'
"""

UPSERT_COUNTS = f"""
SELECT company_id, count(*) FILTER (action = 'updated') AS updated,
       count(*) FILTER (action = 'created') AS created,
       count(*) FILTER (action = 'untouched') AS untouched
FROM ({RECONCILED_PAGES}) GROUP BY company_id
"""

STALE_FLAGS = f"""
SELECT * FROM (
    SELECT company_id, page_id, Nome, stored_flag, Inadimplente AS right_flag,
           row_number() OVER (PARTITION BY company_id, Nome ORDER BY scan_rank) > 1 AS shadowed
    FROM ({_TITLED_PAGES}) JOIN ({DELINQUENCY_FLAGS}) USING (company_id, Nome)
) WHERE stored_flag IS DISTINCT FROM right_flag
"""

SAME_NAME_CONFLICTS = f"""
WITH holders AS (
    SELECT DISTINCT c.company_id, {trim_whitespace("c.nome")} AS Nome, uuid, d.ID IS NOT NULL AS overdue
    FROM ({CUSTOMERS}) c
    LEFT JOIN ({OVERDUE_DEBTS}) d ON d.company_id = c.company_id AND d.Cliente_ID = c.uuid
    WHERE uuid IS NOT NULL
)
SELECT company_id, Nome, count(*) AS customers, count(*) FILTER (overdue) AS overdue_customers,
       count(*) FILTER (NOT overdue) AS clear_customers
FROM holders WHERE Nome <> '' GROUP BY ALL HAVING bool_or(overdue) AND NOT bool_and(overdue)
"""

SPELLING_VARIANTS = f"""
SELECT p.company_id, p.Nome, t.Nome AS roster_title, t.page_id
FROM ({UPSERT_PLAN}) p
JOIN ({DISTINCT_TITLES}) t
  ON t.company_id = p.company_id AND {_normalize_text("t.Nome")} = {_normalize_text("p.Nome")}
WHERE p.action = 'create'
"""

IDENTITY_GROUPS = f"""
WITH RECURSIVE records AS (
    SELECT company_id, uuid, nullif({trim_whitespace("nome")}, '') AS name,
           regexp_replace(documento, '[^0-9]', '', 'g') AS digits
    FROM ({CUSTOMERS}) WHERE uuid IS NOT NULL
), links AS (
    SELECT company_id, a.uuid, b.uuid AS linked
    FROM records a JOIN records b USING (company_id, name)
    UNION
    SELECT company_id, a.uuid, b.uuid FROM records a JOIN records b USING (company_id, digits)
    WHERE list_unique(string_split(digits, '')) > 1
), reached AS (
    SELECT company_id, uuid AS origin, uuid FROM records
    UNION SELECT company_id, origin, linked FROM reached JOIN links USING (company_id, uuid)
)
SELECT company_id, origin AS uuid, min(reached.uuid) AS group_id, count(*) AS group_size
FROM reached GROUP BY company_id, origin
"""

MULTI_ID_DEBTORS = f"""
WITH parts AS (
    SELECT g.company_id, group_id, count(*) AS items, {total("Nao_Pago")} AS part
    FROM ({IDENTITY_GROUPS}) g
    JOIN ({OVERDUE_DEBTS}) d ON d.company_id = g.company_id AND d.Cliente_ID = g.uuid
    GROUP BY g.company_id, group_id, uuid
)
SELECT company_id, group_id, count(*) AS owing_ids, sum(items)::BIGINT AS receivables,
       sum(part) AS unpaid, max(part) AS largest_part
FROM parts GROUP BY ALL HAVING count(*) > 1
"""
