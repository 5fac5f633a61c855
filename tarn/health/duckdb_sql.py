"""DuckDB reference queries used by the tests to verify the storage health jobs."""

from tarn.logs.duckdb_sql import PARSED_LINES

READINGS_CTE = r"""
labelled AS (
    SELECT capture_id, cluster_id, polled_at, path,
           [l FOR l IN admin IF contains(lower(l), 'under replicated')][1] AS under_line,
           [l FOR l IN admin IF contains(l, 'Live datanodes')][1] AS live_line,
           [l FOR l IN admin IF contains(l, 'Dead datanodes')][1] AS dead_line,
           [l FOR l IN fsck IF contains(l, 'Under-replicated blocks')][1] AS fsck_line
    FROM (SELECT DISTINCT *, string_split(admin_text, chr(10)) AS admin,
                 string_split(fsck_text, chr(10)) AS fsck FROM report_captures)
), readings AS (
    SELECT capture_id, cluster_id, polled_at, path,
           try_cast(regexp_extract(live_line, 'Live datanodes \((\d+)\)', 1) AS bigint) AS live,
           coalesce(try_cast(regexp_extract(dead_line, 'Dead datanodes \((\d+)\)', 1) AS bigint),
                    live * 0) AS dead,
           try_cast(regexp_extract(under_line, '\s(\d+)\s*$', 1) AS bigint) AS admin_under,
           try_cast(fsck.n AS bigint) AS fsck_under, try_cast(fsck.p AS double) AS fsck_pct
    FROM (SELECT *, regexp_extract(fsck_line,
              'Under-replicated blocks:[ \t]*(\d+) \((\d+(?:\.\d+)?) %\)', ['n', 'p']) AS fsck
          FROM labelled)
)"""

HEARTBEATS_CTE = """
beats AS (
    SELECT * FROM node_heartbeats
    QUALIFY row_number() OVER (PARTITION BY node_id, sent_at ORDER BY received_at) = 1
)"""

_LIVE_REPLICAS_CTE = """
copies AS (
    SELECT DISTINCT block_id, node_id FROM block_replicas
    WHERE node_id IN (SELECT node_id FROM datanodes WHERE state = 'LIVE')
)"""

_FILES_CTE = """
files AS (
    SELECT cluster_id, path, count(*) AS blocks, coalesce(sum(size_bytes), 0)::bigint AS size_bytes
    FROM fs_blocks GROUP BY ALL
)"""

WATCH_REPLICATION = f"""
WITH {READINGS_CTE}
SELECT *, strftime(polled_at, '[%Y-%m-%d %H:%M:%S]')
       || '  live=' || coalesce(live::varchar, 'n/a') || '  dead=' || coalesce(dead::varchar, 'n/a')
       || '  under-replicated(admin)=' || coalesce(admin_under::varchar, 'n/a')
       || '  under-replicated(fsck)=' || coalesce(fsck_under::varchar, 'n/a') AS status_line
FROM readings
"""

CLUSTER_READINESS_PERIODS = r"""
WITH polls AS (
    SELECT cluster_id, polled_at, bool_or(coalesce(contains(safemode_text, 'Safe mode is OFF')
           AND regexp_matches(admin_text, 'Live datanodes \(\d*[1-9]\d*\)'), false)) AS ready
    FROM report_captures GROUP BY ALL
), runs AS (
    SELECT *, sum((NOT ready)::int) OVER w AS run, lead(polled_at) OVER w AS next_at
    FROM polls WINDOW w AS (PARTITION BY cluster_id ORDER BY polled_at)
)
SELECT cluster_id, min(polled_at) AS ready_from, max(polled_at) AS last_ready_at,
       count(*) AS polls, last(next_at ORDER BY polled_at) AS ended_at
FROM runs WHERE ready GROUP BY cluster_id, run
"""

REPLICATION_BACKLOG_EPISODES = f"""
WITH {READINGS_CTE}, polls AS (
    SELECT cluster_id, polled_at, max(admin_under) AS backlog FROM readings
    WHERE admin_under IS NOT NULL GROUP BY ALL
), runs AS (
    SELECT *, sum((backlog = 0)::int) OVER w AS run, lead(polled_at) OVER w AS next_at
    FROM polls WINDOW w AS (PARTITION BY cluster_id ORDER BY polled_at)
), episodes AS (
    SELECT cluster_id, min(polled_at) AS started_at, count(*) AS polls, max(backlog) AS peak_blocks,
           first(polled_at ORDER BY backlog DESC, polled_at) AS peak_at,
           last(next_at ORDER BY polled_at) AS ended_at
    FROM runs WHERE backlog > 0 GROUP BY cluster_id, run
)
SELECT *, peak_blocks / ((epoch_us(ended_at) - epoch_us(peak_at)) / 1e6) AS blocks_per_second
FROM episodes
"""

HEALTH_AT_CONTAINER_START = """
SELECT container_id, started_at, capture_id, polled_at,
       CASE WHEN contains(safemode_text, 'Safe mode is ON') THEN true
            WHEN contains(safemode_text, 'Safe mode is OFF') THEN false END AS safe_mode
FROM (SELECT * FROM container_allocations WHERE started_at IS NOT NULL) c
LEFT JOIN report_captures r ON r.cluster_id = c.cluster_id
      AND polled_at BETWEEN started_at - INTERVAL 24 HOUR AND started_at
QUALIFY row_number() OVER (PARTITION BY container_id ORDER BY polled_at DESC, capture_id DESC) = 1
"""

REPLICA_AUDIT = f"""
WITH {_LIVE_REPLICAS_CTE}, counted AS (
    SELECT *, (SELECT count(*) FROM copies c WHERE c.block_id = b.block_id) AS live FROM fs_blocks b
)
SELECT scope, cluster_id, count(*) AS blocks, count(*) FILTER (live = 0) AS missing,
       count(*) FILTER (live > 0 AND live < target_replicas) AS under_target,
       count(*) FILTER (live > 0 AND live = target_replicas) AS on_target,
       count(*) FILTER (live > 0 AND live > target_replicas) AS over_target,
       100 * under_target / blocks AS under_pct
FROM counted JOIN (VALUES ('/'), ('/datasets'), ('/datasets/cryptodb')) scopes(scope)
  ON scope = '/' OR starts_with(path || '/', scope || '/')
GROUP BY scope, cluster_id
"""

NODE_LOSS_EXPOSURE = f"""
WITH {_LIVE_REPLICAS_CTE}, held AS (
    SELECT node_id, b.*, count(*) OVER (PARTITION BY block_id) = 1 AS sole
    FROM copies JOIN fs_blocks b USING (block_id)
)
SELECT node_id, n.cluster_id, host, count(block_id) AS blocks_held,
       count(*) FILTER (sole) AS sole_blocks,
       coalesce(sum(size_bytes) FILTER (sole), 0)::bigint AS sole_bytes,
       count(DISTINCT (held.cluster_id, path)) FILTER (sole) AS sole_files
FROM datanodes n LEFT JOIN held USING (node_id) WHERE state = 'LIVE' GROUP BY ALL
"""

FILES_TO_REPAIR = f"""
WITH {_LIVE_REPLICAS_CTE}, counted AS (
    SELECT *, (SELECT count(*) FROM copies c WHERE c.block_id = b.block_id) AS live FROM fs_blocks b
)
SELECT cluster_id, path,
       CASE WHEN bool_or(live = 0) THEN 'corrupt' WHEN bool_or(live = 1) THEN 'last_copy'
            ELSE 'under_replicated' END AS state,
       count(*) FILTER (live = 0) AS missing_blocks,
       count(*) FILTER (live > 0) AS under_replicated_blocks,
       coalesce(sum(target_replicas - live) FILTER (live > 0), 0)::bigint AS copies_to_make,
       coalesce(sum((target_replicas - live) * size_bytes) FILTER (live > 0), 0)::bigint
           AS bytes_to_copy
FROM counted WHERE live = 0 OR live < target_replicas GROUP BY cluster_id, path
"""

RACK_LOSS_EXPOSURE = f"""
WITH {_LIVE_REPLICAS_CTE}, confined AS (
    SELECT block_id, list(DISTINCT coalesce(rack, '/default-rack')) AS racks, count(*) AS holders
    FROM copies JOIN datanodes USING (node_id) GROUP BY block_id HAVING len(racks) = 1
)
SELECT cluster_id, racks[1] AS rack, count(*) AS blocks,
       coalesce(sum(size_bytes), 0)::bigint AS bytes,
       count(*) FILTER (holders > 1) AS misplaced_blocks
FROM confined JOIN fs_blocks USING (block_id) GROUP BY ALL
"""

NODE_RETIREMENT_PROGRESS = f"""
WITH {_LIVE_REPLICAS_CTE}, held AS (
    SELECT node_id, size_bytes, greatest(target_replicas, 1)
           > (SELECT count(*) FROM copies c WHERE c.block_id = r.block_id) AS waiting
    FROM (SELECT DISTINCT block_id, node_id FROM block_replicas) r JOIN fs_blocks USING (block_id)
)
SELECT node_id, cluster_id, host, count(waiting) AS blocks_held,
       count(*) FILTER (waiting) AS blocks_waiting,
       coalesce(sum(size_bytes) FILTER (waiting), 0)::bigint AS bytes_waiting,
       blocks_waiting = 0 AS can_stop
FROM datanodes LEFT JOIN held USING (node_id) WHERE state = 'RETIRING'
GROUP BY node_id, cluster_id, host
"""

RECONCILE_BLOCKS_AND_REPLICAS = """
SELECT block_id, path, count(DISTINCT node_id) AS holders,
       CASE WHEN path IS NULL THEN 'orphan' WHEN holders = 0 THEN 'unreported'
            WHEN bool_or(replica_bytes IS DISTINCT FROM size_bytes) THEN 'size_mismatch'
            ELSE 'ok' END AS status
FROM fs_blocks FULL JOIN block_replicas USING (block_id) GROUP BY block_id, path
"""

LATEST_BLOCK_REPORTS = """
SELECT block_id, node_id, max(reported_at) AS reported_at,
       first(replica_bytes ORDER BY reported_at DESC, replica_bytes DESC NULLS LAST)
           AS replica_bytes,
       count(*) AS reports, count(DISTINCT (reported_at, replica_bytes)) AS distinct_reports
FROM block_replicas GROUP BY block_id, node_id
"""

STORAGE_ONLY_NODES = """
SELECT node_id, cluster_id, host, state FROM datanodes n
WHERE EXISTS (SELECT 1 FROM block_replicas r WHERE r.node_id = n.node_id)
  AND NOT EXISTS (SELECT 1 FROM container_allocations c WHERE c.node_id = n.node_id)
"""

STORAGE_USAGE = """
SELECT cluster_id, '/' || coalesce(array_to_string(segments[1:depth], '/'), '') AS directory,
       depth, count(DISTINCT path) AS files, count(*) AS blocks,
       coalesce(sum(size_bytes), 0)::bigint AS logical_bytes,
       coalesce(sum(size_bytes * target_replicas), 0)::bigint AS replicated_bytes
FROM (SELECT *, [s FOR s IN string_split(path, '/') IF s <> ''] AS segments FROM fs_blocks)
JOIN (VALUES (0), (1), (2), (3)) depths(depth) ON depth = 0 OR depth < len(segments)
GROUP BY ALL
"""

SMALL_FILE_FOLDERS = f"""
WITH {_FILES_CTE}
SELECT cluster_id, coalesce(nullif(regexp_extract(path, '(?s)^(.*)/', 1), ''), '/') AS folder,
       count(*) AS files, count(*) FILTER (size_bytes < 134217728) AS small_files,
       sum(size_bytes)::bigint AS total_bytes, min(size_bytes) AS min_bytes,
       max(size_bytes) AS max_bytes, avg(size_bytes) AS mean_bytes,
       greatest(1, (total_bytes + 134217727) // 134217728) AS files_needed
FROM files GROUP BY cluster_id, folder HAVING small_files >= 2
"""

BLOCK_SIZE_DISTRIBUTION = """
SELECT cluster_id, limit_bytes, count(counted) AS blocks, count(counted) / count(*) AS share,
       floor(coalesce(sum(counted), 0) / 1048576)::bigint AS total_mib,
       exp(avg(ln(CASE WHEN counted > 0 THEN counted END))) AS geometric_mean_bytes
FROM (SELECT *, CASE WHEN size_bytes <= limit_bytes THEN size_bytes END AS counted
      FROM (SELECT *, 1::bigint << unnest([10, 15, 20, 24, 27]) AS limit_bytes
            FROM fs_blocks WHERE size_bytes IS NOT NULL))
GROUP BY cluster_id, limit_bytes
"""

LARGEST_FILES_PAGE = f"""
WITH {_FILES_CTE}
SELECT row_number() OVER (ORDER BY size_bytes DESC, path, cluster_id)::int AS position, *
FROM files QUALIFY position BETWEEN 51 AND 100
"""

SORTED_BLOCK_LISTING = """
SELECT row_number() OVER (ORDER BY size_bytes DESC NULLS LAST, owner_name NULLS FIRST, block_id)
           AS position, block_id, size_bytes, owner_name, path
FROM fs_blocks
"""

NODE_LIVENESS = """
WITH seen AS (
    SELECT node_id, max(sent_at) AS last_seen,
           epoch_us(max(max(sent_at)) OVER ()) - epoch_us(max(sent_at)) AS silence
    FROM node_heartbeats GROUP BY node_id
)
SELECT node_id, last_seen, silence // 1000 AS silent_ms,
       CASE WHEN last_seen IS NULL THEN 'never_seen' WHEN silence > 90000000 THEN 'dead'
            ELSE 'live' END AS status, host IS NOT NULL AS known
FROM seen FULL JOIN datanodes USING (node_id)
"""

DISK_PRESSURE = """
SELECT node_id, cluster_id, sent_at, used_bytes, capacity_bytes,
       100 * used_bytes::double / capacity_bytes AS used_pct,
       100 * used_bytes::hugeint > 99 * capacity_bytes::hugeint AS over_limit
FROM node_heartbeats WHERE used_bytes IS NOT NULL AND capacity_bytes > 0
QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY sent_at DESC, received_at) = 1
"""

DISK_BALANCE = f"""
SELECT node_id, cluster_id, used_pct, cluster_pct,
       CASE WHEN used_pct > cluster_pct + 10 THEN used_pct - cluster_pct - 10
            WHEN used_pct < cluster_pct - 10 THEN used_pct - cluster_pct + 10
            ELSE 0 END / 100 * capacity_bytes AS bytes_to_move
FROM (SELECT *, 100 * sum(used_bytes) OVER w / sum(capacity_bytes) OVER w AS cluster_pct
      FROM ({DISK_PRESSURE}) WINDOW w AS (PARTITION BY cluster_id))
"""

DISK_FILL_FORECAST = f"""
WITH {HEARTBEATS_CTE}, points AS (
    SELECT *, (epoch_us(sent_at) - epoch_us(min(sent_at) OVER (PARTITION BY node_id)))::hugeint AS x
    FROM beats WHERE used_bytes IS NOT NULL
), fitted AS (
    SELECT node_id, count(*) AS n,
           1e6 * (n * sum(x * used_bytes) - sum(x) * sum(used_bytes))
               / (n * sum(x * x) - sum(x) * sum(x)) AS slope,
           last(used_bytes ORDER BY sent_at) AS used, last(capacity_bytes ORDER BY sent_at) AS room
    FROM points GROUP BY node_id HAVING n >= 2
)
SELECT node_id, n AS beats, slope AS bytes_per_second,
       CASE WHEN slope >= 1 AND room > 0
            THEN greatest(0, (99 * room::hugeint - 100 * used::hugeint) / 100 / slope)
       END AS seconds_to_limit
FROM fitted
"""

HEARTBEAT_DELTAS = f"""
WITH {HEARTBEATS_CTE}
SELECT node_id, sent_at, (epoch_us(sent_at) - epoch_us(lag(sent_at) OVER w)) // 1000 AS gap_ms,
       lead(sent_at) OVER w AS next_sent_at, used_bytes - lag(used_bytes) OVER w AS used_delta,
       used_bytes - first_value(used_bytes) OVER w AS used_since_first,
       coalesce(sum(transfers) OVER w, 0)::bigint AS running_transfers,
       avg(transfers) OVER (w ROWS 9 PRECEDING) AS moving_transfers
FROM beats WINDOW w AS (PARTITION BY node_id ORDER BY sent_at)
"""

DAILY_CLUSTER_SCORECARD = f"""
WITH {READINGS_CTE}, {PARSED_LINES}, storage AS (
    SELECT cluster_id, polled_at::date AS day, count(*) AS captures, max(admin_under) AS backlog
    FROM readings GROUP BY ALL
), compute AS (
    SELECT cluster_id, requested_at::date AS day, count(*) AS containers,
           count(*) FILTER (exit_code <> 0) AS failed
    FROM container_allocations GROUP BY ALL
), homes AS (
    SELECT app_id, first(cluster_id ORDER BY requested_at, container_id) AS cluster_id
    FROM container_allocations GROUP BY app_id
), errors AS (
    SELECT cluster_id, logged_at::date AS day, count(*) AS lines
    FROM headers JOIN homes USING (app_id) WHERE level IN ('ERROR', 'FATAL') GROUP BY ALL
)
SELECT cluster_id, day, coalesce(captures, 0) AS captures, backlog AS worst_backlog,
       coalesce(containers, 0) AS containers, coalesce(failed, 0) AS failed_containers,
       coalesce(lines, 0) AS error_lines
FROM storage FULL JOIN compute USING (cluster_id, day) FULL JOIN errors USING (cluster_id, day)
"""

MATCH_STORAGE_RULES = """
WITH rules(n, prefix, days, size_limit, verb) AS (
    VALUES (1, '/tmp/', 1, NULL, 'delete'), (2, '/spark-logs/', 5, NULL, 'delete'),
           (3, '/datasets/', 3, NULL, 'archive'), (4, '', 1, 134217728, 'compact')
), files AS (
    SELECT cluster_id, path, coalesce(sum(size_bytes), 0)::bigint AS size_bytes,
           max(modified_at) AS modified_at
    FROM fs_blocks GROUP BY ALL
)
SELECT files.*, string_agg(n, ',' ORDER BY n) AS matched_rules, min(n) AS rule_no,
       coalesce(arg_min(verb, n), 'keep') AS action
FROM files LEFT JOIN rules
  ON starts_with(path, prefix) AND modified_at <= TIMESTAMP '2025-03-10' - to_days(days)
 AND coalesce(size_bytes < size_limit, true)
GROUP BY ALL
"""
