"""DuckDB batch queries that give the tests the expected final output of each streaming job."""

from tarn.health.duckdb_sql import HEARTBEATS_CTE, READINGS_CTE, WATCH_REPLICATION
from tarn.history.duckdb_sql import (
    COMPLETED,
    EVENTS_CTE,
    JOB_ID,
    SUBMITTED,
    TASK_ID,
    TIMESTAMP,
)
from tarn.logs.duckdb_sql import PARSED_LINES
from tarn.versioned.duckdb_sql import LATEST_CHANGES

WATCH_REPLICATION_STREAM = (
    f"SELECT * EXCLUDE fsck_pct FROM ({WATCH_REPLICATION}) WHERE path = '/'"
)

INGEST_LANDING_STREAM = """
SELECT file_name, count(*) AS line_count, count(*) FILTER (trim(line, ' ') = '') AS blank_lines,
       sum(length(line))::bigint AS total_chars, min(landed_at) AS first_landed_at,
       max(line_no) AS last_line_no
FROM (SELECT DISTINCT * FROM landed_trades) GROUP BY file_name
"""

STREAM_DEDUP_HEARTBEATS = f"""
WITH {HEARTBEATS_CTE} SELECT node_id, sent_at, received_at, used_bytes, transfers FROM beats
"""

STREAM_TUMBLING_REQUESTS = """
SELECT date_trunc('hour', requested_at) AS window_start, cluster_id, queue, count(*) AS requests,
       coalesce(sum(memory_mb), 0)::bigint AS memory_mb, coalesce(sum(vcores), 0)::bigint AS vcores
FROM container_allocations GROUP BY ALL
"""

STREAM_SLIDING_TRANSFERS = """
SELECT time_bucket(INTERVAL 30 SECOND, sent_at) - to_seconds(shift) AS window_start, cluster_id,
       count(*) AS deliveries, avg(transfers) AS mean_transfers, max(transfers) AS max_transfers
FROM node_heartbeats, (VALUES (0), (30), (60)) shifts(shift) GROUP BY ALL
"""

STREAM_LATE_HEARTBEATS = """
WITH slotted AS (
    SELECT *, time_bucket(INTERVAL 2 MINUTE, received_at) AS slot,
           time_bucket(INTERVAL 30 SECOND, sent_at) AS window_start
    FROM node_heartbeats
), judged AS (
    SELECT *, coalesce(window_start + INTERVAL 30 SECOND <= (
               SELECT max(sent_at) - INTERVAL 30 SECOND FROM slotted e WHERE e.slot < s.slot
           ), false) AS late
    FROM slotted s
)
SELECT window_start, cluster_id, count(*) FILTER (NOT late) AS accepted,
       count(*) FILTER (late) AS dropped
FROM judged GROUP BY ALL
"""

STREAM_USER_SESSIONS = """
WITH marked AS (
    SELECT *, requested_at > lag(requested_at) OVER w + INTERVAL 30 MINUTE AS opens
    FROM container_allocations WHERE user_name IS NOT NULL
    WINDOW w AS (PARTITION BY cluster_id, user_name ORDER BY requested_at)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER w AS burst FROM marked
    WINDOW w AS (PARTITION BY cluster_id, user_name ORDER BY requested_at)
)
SELECT cluster_id, user_name, min(requested_at) AS session_start,
       max(requested_at) AS last_request_at, count(*) AS requests,
       coalesce(sum(memory_mb), 0)::bigint AS memory_mb
FROM numbered GROUP BY cluster_id, user_name, burst
"""

STREAM_DISK_ALERTS = """
SELECT node_id, sent_at, used_bytes, host, rack, hardware.model AS model
FROM node_heartbeats LEFT JOIN datanodes USING (node_id)
WHERE capacity_bytes > 0 AND 100 * used_bytes::hugeint > 99 * capacity_bytes::hugeint
"""

STREAM_NODE_TRANSITIONS = """
WITH linked AS (
    SELECT *, lag(sent_at) OVER w AS earlier,
           coalesce(lead(sent_at) OVER w, max(sent_at) OVER ()) AS later
    FROM (SELECT DISTINCT node_id, sent_at FROM node_heartbeats)
    WINDOW w AS (PARTITION BY node_id ORDER BY sent_at)
)
SELECT node_id, sent_at AS changed_at, 'live' AS new_state FROM linked
WHERE earlier IS NULL OR sent_at > earlier + INTERVAL 90 SECOND
UNION ALL
SELECT node_id, sent_at + INTERVAL 90 SECOND, 'dead' FROM linked
WHERE later > sent_at + INTERVAL 90 SECOND
"""

REFRESH_APPLICATION_HISTORY = f"""
WITH {EVENTS_CTE}, summed AS (
    SELECT app_id,
           first(j ORDER BY file_no, line_no) FILTER (kind = 'ApplicationStart') AS opening,
           first({TIMESTAMP} ORDER BY file_no, line_no) FILTER (kind = 'ApplicationStart') AS began,
           first({TIMESTAMP} ORDER BY file_no, line_no) FILTER (kind = 'ApplicationEnd') AS ended,
           bool_or(kind = 'ApplicationEnd') AS completed,
           count(DISTINCT {JOB_ID}) FILTER (kind = 'JobStart') AS jobs,
           count(DISTINCT {TASK_ID}) FILTER (kind = 'TaskEnd') AS tasks
    FROM logged WHERE kind IN ('ApplicationStart', 'ApplicationEnd', 'JobStart', 'TaskEnd')
    GROUP BY app_id
)
SELECT app_id, opening->>'App Name' AS app_name, opening->>'User' AS user_name,
       epoch_ms(began) AS started_at, epoch_ms(ended) AS ended_at, completed,
       ended - began AS duration_ms, jobs, tasks
FROM summed
"""

STREAM_JOB_DEADLINES = f"""
WITH {EVENTS_CTE}, starts AS (
    SELECT app_id, {JOB_ID} AS job_id, {SUBMITTED} AS ms FROM logged WHERE kind = 'JobStart'
), ends AS (
    SELECT app_id, {JOB_ID} AS job_id, {COMPLETED} AS ms FROM logged WHERE kind = 'JobEnd'
)
SELECT s.app_id, s.job_id, epoch_ms(s.ms) AS submitted_at, epoch_ms(min(e.ms)) AS completed_at,
       count(e.ms) = 0 AS overdue
FROM starts s LEFT JOIN ends e
  ON e.app_id = s.app_id AND e.job_id = s.job_id AND e.ms - s.ms BETWEEN 0 AND 60000
WHERE s.job_id IS NOT NULL AND s.ms IS NOT NULL GROUP BY ALL
"""

UPSERT_WALLET_STREAM = f"""
SELECT wallet_id, change_id, changed_at, asset, balance, status, note, tier
FROM {LATEST_CHANGES} WHERE op = 'U'
"""

STREAM_BACKLOG_ALERTS = f"""
WITH {READINGS_CTE}, polls AS (
    SELECT cluster_id, polled_at, max(admin_under) AS backlog,
           polled_at + INTERVAL 300 SECOND AS due
    FROM readings WHERE admin_under IS NOT NULL GROUP BY cluster_id, polled_at
), neighboured AS (
    SELECT *, lead(polled_at) OVER w AS next_at,
           NOT coalesce(lag(backlog) OVER w > 0 AND polled_at <= lag(due) OVER w, false) AS opens
    FROM polls WINDOW w AS (PARTITION BY cluster_id ORDER BY polled_at)
), alerts AS (
    SELECT cluster_id, min(polled_at) AS opened_at, count(*) AS polls, max(backlog) AS peak_blocks,
           max(due) AS due, last(next_at ORDER BY polled_at) AS next_at
    FROM (SELECT *, sum(opens::int) OVER (PARTITION BY cluster_id ORDER BY polled_at) AS alert
          FROM neighboured WHERE backlog > 0)
    GROUP BY cluster_id, alert
)
SELECT cluster_id, opened_at, 'opened' AS transition, opened_at AS changed_at, 1::bigint AS polls,
       backlog AS peak_blocks
FROM alerts JOIN polls USING (cluster_id) WHERE polled_at = opened_at
UNION ALL
SELECT cluster_id, opened_at, if(next_at <= due, 'cleared', 'timed_out'), least(next_at, due),
       polls, peak_blocks
FROM alerts WHERE next_at <= due OR due < (SELECT max(polled_at) FROM polls)
"""

STREAM_FAILURE_ERRORS = f"""
WITH {PARSED_LINES}
SELECT container_id, c.app_id, ended_at, exit_code, count(line_no) AS error_lines,
       max(logged_at) AS last_error_at,
       last(message ORDER BY logged_at, log_file, line_no) AS last_error
FROM container_allocations c LEFT JOIN headers h
  ON h.app_id = c.app_id AND level IN ('ERROR', 'FATAL')
 AND logged_at BETWEEN ended_at - INTERVAL 300 SECOND AND ended_at + INTERVAL 60 SECOND
WHERE exit_code <> 0 AND ended_at IS NOT NULL GROUP BY ALL
"""
