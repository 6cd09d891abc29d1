"""SQL definitions of the results in `watcher`."""

from duewatch.plans.sql_terms import base_name, parent

_MANIFEST_FILES = (
    "SELECT company_id, path, min(ord) AS ord FROM watch_manifest GROUP BY ALL"
)

_CRAWL_LISTING = """
SELECT company_id, crawl_no, path, is_dir, if(is_dir, NULL, sha256(content)) AS sha256
FROM file_crawls
"""

_SIGNALS = "SELECT company_id, timezone('UTC', ts) AS ts FROM change_events"

_READS = """
SELECT *, lag(ts) OVER in_file AS last_read_at,
       lag(sha256 IGNORE NULLS) OVER in_file AS old_sha256,
       last_read_at IS NOT NULL AND sha256 IS NOT NULL AND sha256 IS DISTINCT FROM old_sha256
           AS changed
FROM (SELECT DISTINCT * EXCLUDE (landed_at) REPLACE (timezone('UTC', ts) AS ts) FROM observations)
WINDOW in_file AS (PARTITION BY company_id, path ORDER BY ts, seq)
"""

_CHANGES = f"SELECT * FROM ({_READS}) WHERE changed"


def _build_debounce_sql(events_sql: str) -> str:
    return f"""
    WITH gaps AS (
        SELECT company_id, ts, count(*) AS n,
               ts - lag(ts) OVER (PARTITION BY company_id ORDER BY ts) AS gap
        FROM ({events_sql}) GROUP BY company_id, ts
    ), numbered AS (
        SELECT *, count(*) FILTER (gap > INTERVAL 10 SECOND)
                  OVER (PARTITION BY company_id ORDER BY ts) AS burst
        FROM gaps
    )
    SELECT company_id, max(ts) + INTERVAL 10 SECOND AS fired_at, min(ts) AS first_ts,
           max(ts) AS last_ts, sum(n)::BIGINT AS events
    FROM numbered GROUP BY company_id, burst
    """


def build_throttle_sql(events_sql: str) -> str:
    """Build a recursive query that derives refresh triggers from each company's events in order."""
    return f"""
    WITH RECURSIVE times AS MATERIALIZED (
        SELECT company_id, ts, count(*) AS n, row_number() OVER in_time AS i,
               lead(ts) OVER in_time AS next_ts
        FROM ({events_sql}) GROUP BY company_id, ts
        WINDOW in_time AS (PARTITION BY company_id ORDER BY ts)
    ), walk AS (
        SELECT company_id, i, NULL::TIMESTAMP AS last_fired FROM times WHERE i = 1
        UNION ALL
        SELECT company_id, i + 1, if(next_ts > due, due, last_fired)
        FROM (SELECT *, greatest(ts + INTERVAL 10 SECOND, last_fired + INTERVAL 60 SECOND) AS due
              FROM walk JOIN times USING (company_id, i))
    )
    SELECT company_id,
           greatest(max(ts) + INTERVAL 10 SECOND, last_fired + INTERVAL 60 SECOND) AS fired_at,
           min(ts) AS first_ts, max(ts) AS last_ts, sum(n)::BIGINT AS events,
           fired_at > last_ts + INTERVAL 10 SECOND AS deferred
    FROM walk JOIN times USING (company_id, i) GROUP BY company_id, last_fired
    """


def _build_digest_sql(changes_sql: str) -> str:
    return f"""
    SELECT company_id, scan_id, max(ts) AS ts, count(*) AS files,
           'Mudança detectada:'
               || string_agg({base_name("path")}, ', ' ORDER BY ord NULLS LAST, path) AS message
    FROM (SELECT company_id, scan_id, path, max(ts) AS ts FROM ({changes_sql}) GROUP BY ALL)
    LEFT JOIN ({_MANIFEST_FILES}) USING (company_id, path)
    GROUP BY company_id, scan_id
    """


STARTUP_CHECK = f"""
WITH crawl AS (FROM ({_CRAWL_LISTING}) WHERE crawl_no = (SELECT min(crawl_no) FROM file_crawls)),
files AS (
    SELECT company_id, path, {parent("path")} AS folder, sha256
    FROM ({_MANIFEST_FILES}) LEFT JOIN crawl USING (company_id, path)
)
SELECT f.company_id, f.path, folder, coalesce(d.is_dir, false) AS folder_exists, f.sha256,
       if(bool_or(d.is_dir) OVER (PARTITION BY f.company_id), 'events', 'polling') AS mode
FROM files f LEFT JOIN crawl d ON d.company_id = f.company_id AND d.path = f.folder
"""

POLLED_CHANGES = f"""
SELECT company_id, path, crawl_no,
       lag(sha256) OVER (PARTITION BY company_id, path ORDER BY crawl_no) AS old_sha256,
       sha256 AS new_sha256, 'Mudança em: ' || {base_name("path")} AS message
FROM ({_CRAWL_LISTING}) JOIN ({_MANIFEST_FILES}) USING (company_id, path)
WHERE sha256 IS NOT NULL
QUALIFY new_sha256 IS DISTINCT FROM old_sha256
    AND crawl_no > (SELECT min(crawl_no) FROM file_crawls)
"""

MANIFEST_FOLDERS = f"""
SELECT company_id, folder, row_number() OVER (PARTITION BY company_id ORDER BY folder) AS ordinal,
       count(*) AS files
FROM (SELECT company_id, {parent("path")} AS folder FROM ({_MANIFEST_FILES})) GROUP BY company_id, folder
"""

MISSING_INPUTS = f"""
WITH expected AS (
    SELECT *, unnest((SELECT list(DISTINCT crawl_no) FROM file_crawls)) AS crawl_no
    FROM (SELECT company_id, 'file' AS kind, path FROM watch_manifest
          UNION SELECT company_id, 'folder', {parent("path")} FROM watch_manifest)
)
SELECT company_id, crawl_no, kind, path,
       CASE WHEN is_dir IS NULL THEN 'absent' WHEN is_dir <> (kind = 'folder') THEN 'wrong_type'
            WHEN kind = 'file' AND content IS NULL THEN 'unreadable' END AS reason,
       if(kind = 'folder', 'Pasta inexistente: ' || path,
          'Arquivo ausente: ' || {base_name("path")}) AS message
FROM expected LEFT JOIN file_crawls USING (company_id, crawl_no, path)
WHERE reason IS NOT NULL
"""

FILE_FINGERPRINTS = f"""
WITH crawl AS (FROM ({_CRAWL_LISTING}) WHERE crawl_no = (SELECT max(crawl_no) FROM file_crawls))
SELECT company_id, path, ord, sha256 FROM ({_MANIFEST_FILES}) LEFT JOIN crawl USING (company_id, path)
"""

FINGERPRINT_DIFF = f"""
WITH aged AS (SELECT *, dense_rank() OVER (ORDER BY crawl_no DESC) AS age FROM ({_CRAWL_LISTING}))
SELECT company_id, path, max(sha256) FILTER (age = 2) AS old_sha256,
       max(sha256) FILTER (age = 1) AS new_sha256,
       new_sha256 IS NOT NULL AND new_sha256 IS DISTINCT FROM old_sha256 AS changed,
       coalesce(new_sha256, old_sha256) AS next_sha256
FROM aged WHERE age <= 2 AND NOT is_dir GROUP BY company_id, path
"""

CHANGE_HISTORY = f"""
SELECT seq, company_id, path, scan_id, ts, old_sha256, sha256 AS new_sha256 FROM ({_CHANGES})
"""

CHANGE_DIGESTS = _build_digest_sql(_CHANGES)

CURRENT_FINGERPRINTS = f"""
WITH reads AS (
    SELECT *, row_number() OVER (PARTITION BY company_id, path, sha256 ORDER BY ts, seq) AS time
    FROM ({_READS})
)
SELECT company_id, path,
       last(reads.sha256 ORDER BY ts, seq) FILTER (reads.sha256 IS NOT NULL) AS sha256,
       last(reads.sha256 IS NOT NULL ORDER BY ts, seq) AS readable, max(ts) AS last_seen_at,
       count(*) AS reads, count(*) FILTER (changed) AS changes,
       max(ts) FILTER (changed) AS last_changed_at,
       count(*) FILTER (changed AND time > 1) AS reverts
FROM reads GROUP BY company_id, path
"""

FILE_OUTAGES = f"""
WITH reads AS (
    SELECT *, count(sha256) OVER in_file AS run, lead(ts) OVER in_file AS next_ts,
           lead(sha256) OVER in_file AS next_sha256
    FROM ({_READS}) WINDOW in_file AS (PARTITION BY company_id, path ORDER BY ts, seq)
)
SELECT first(seq ORDER BY ts, seq) AS first_seq, company_id, path, min(ts) AS missing_from,
       last(next_ts ORDER BY ts, seq) AS back_at, count(*) AS failed_reads,
       CASE WHEN back_at IS NULL THEN 'still_missing' WHEN max(old_sha256) IS NULL THEN 'appeared'
            WHEN max(old_sha256) = max(next_sha256) THEN 'same' ELSE 'changed' END AS outcome
FROM reads WHERE sha256 IS NULL GROUP BY company_id, path, run
"""

DOWNTIME_CHANGES = f"""
WITH changes AS ({_CHANGES})
SELECT seq, company_id, path, ts, last_read_at,
       (SELECT min(o.ts) FROM changes o
        WHERE o.company_id = c.company_id AND o.kind <> 'start' AND o.ts > c.ts) AS next_change_at
FROM changes c WHERE kind = 'start'
"""

DEBOUNCED_FIRINGS = _build_debounce_sql(_SIGNALS)

THROTTLED_FIRINGS = build_throttle_sql(_SIGNALS)

REFRESH_LATENCY = f"""
WITH fired AS ({THROTTLED_FIRINGS}),
waits AS (
    SELECT s.company_id, list_sort(list(epoch_us(fired_at) - epoch_us(ts))) AS waits
    FROM ({_SIGNALS}) s ASOF JOIN fired f ON f.company_id = s.company_id AND s.ts < f.fired_at
    GROUP BY ALL
)
SELECT company_id, len(waits) AS events, refreshes, deferred,
       waits[(len(waits) + 1) // 2] AS median_wait_us,
       waits[(95 * len(waits) + 99) // 100] AS p95_wait_us, waits[-1] AS max_wait_us
FROM waits JOIN (
    SELECT company_id, count(*) AS refreshes, count(*) FILTER (deferred) AS deferred
    FROM fired GROUP BY company_id
) USING (company_id)
"""

REFRESH_SAVINGS = f"""
SELECT company_id, day,
       count(*) FILTER (stage = 1) AS scans, count(*) FILTER (stage = 2) AS changes,
       count(*) FILTER (stage = 3) AS debounced, count(*) FILTER (stage = 4) AS refreshes
FROM (
    SELECT company_id, ts::DATE AS day, 1 AS stage FROM ({_READS}) GROUP BY company_id, day, scan_id
    UNION ALL SELECT company_id, ts::DATE, 2 FROM ({_CHANGES})
    UNION ALL SELECT company_id, fired_at::DATE, 3 FROM ({_build_debounce_sql(_CHANGES)})
    UNION ALL SELECT company_id, fired_at::DATE, 4 FROM ({build_throttle_sql(_CHANGES)})
) GROUP BY company_id, day
"""

WATCHER_NOTICES = f"""
SELECT company_id, ts, 'missing' AS kind, 'Arquivo ausente: ' || {base_name("path")} AS message
FROM ({_READS}) r WHERE r.kind = 'start' AND sha256 IS NULL
UNION ALL
SELECT company_id, ts, 'polled', 'Mudança em: ' || {base_name("path")}
FROM ({_CHANGES}) WHERE kind = 'poll'
UNION ALL
SELECT company_id, ts, 'changed', message FROM ({_build_digest_sql(_CHANGES + " AND kind <> 'poll'")})
UNION ALL
SELECT company_id, fired_at, 'refresh', 'Atualização detectada' FROM ({build_throttle_sql(_CHANGES)})
"""
