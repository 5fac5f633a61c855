"""DuckDB SQL reference implementations of the usage reports, used for comparison in tests."""

from string import ascii_lowercase, ascii_uppercase

from tarn.health.duckdb_sql import REPLICATION_BACKLOG_EPISODES

NORMALIZED_QUEUE = (
    f"translate(trim(queue, ' '), '{ascii_uppercase}', '{ascii_lowercase}')"
)
WAIT_MS = "floor((epoch_us(started_at) - epoch_us(requested_at)) / 1000)::bigint"

CLASSIFY_CONTAINERS = f"""
SELECT container_id,
       CASE WHEN started_at IS NULL THEN 'pending' WHEN ended_at IS NULL THEN 'running'
            WHEN exit_code IS NULL THEN 'unknown' WHEN exit_code = 0 THEN 'succeeded'
            ELSE 'failed' END AS outcome,
       coalesce(nullif({NORMALIZED_QUEUE}, ''), 'default') AS queue_name,
       coalesce(peak_memory_mb, memory_mb, 256) AS effective_mb,
       try_cast(regexp_extract(app_id, '_([0-9]{{1,18}})$', 1) AS bigint) AS app_number,
       peak_memory_mb / nullif(memory_mb, 0) AS memory_use
FROM container_allocations
"""

SCAN_LARGE_CONTAINERS = f"""
SELECT container_id, queue, user_name, memory_mb / 1024 AS memory_gb, {WAIT_MS} AS wait_ms
FROM container_allocations
WHERE requested_at >= '2025-03-04' AND requested_at < '2025-03-07'
  AND queue IN ('spring', 'jupyter') AND memory_mb BETWEEN 1024 AND 2048
  AND NOT starts_with(user_name, 'svc_') AND started_at IS NOT NULL
"""

OVERSIZED_CONTAINERS = """
SELECT container_id, app_id, queue, memory_mb, peak_memory_mb FROM container_allocations c
WHERE memory_mb > (SELECT avg(memory_mb) FROM container_allocations p
                   WHERE p.cluster_id = c.cluster_id AND p.queue = c.queue)
  AND peak_memory_mb < (SELECT avg(peak_memory_mb) FROM container_allocations)
  AND node_id IN (SELECT node_id FROM datanodes WHERE state = 'LIVE')
  AND app_id NOT IN (SELECT app_id FROM container_allocations WHERE exit_code <> 0)
"""

SAMPLE_APPLICATIONS = """
SELECT container_id, app_id, cluster_id, requested_at FROM container_allocations
WHERE ('0x' || md5(app_id)[1:8])::bigint < 429496730
"""

EXPLODE_CONTAINER_TAGS = """
SELECT container_id, generate_subscripts(tags, 1)::int - 1 AS position, unnest(tags) AS tag, app_id
FROM container_allocations
UNION ALL
SELECT container_id, NULL, NULL, app_id FROM container_allocations WHERE coalesce(len(tags), 0) = 0
"""

_AS_TEXT = {
    **dict.fromkeys(
        "container_id cluster_id app_id queue user_name is_master node_id memory_mb vcores "
        "peak_memory_mb exit_code diagnostics".split(),
        "{}::varchar",
    ),
    **dict.fromkeys(
        ["requested_at", "started_at", "ended_at"],
        "strftime({}, '%Y-%m-%d %H:%M:%S.%f')",
    ),
}

COLUMN_STATS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(DISTINCT {name}) AS distinct_count, {template.format(f"min({name})")} AS min_value,
           {template.format(f"max({name})")} AS max_value
    FROM container_allocations""" for name, template in _AS_TEXT.items())

_KNOWN_QUEUE = "queue IN ('default', 'spring', 'jupyter')"
_CAPACITY = """(
    SELECT cluster_id, sum(memory_mb) AS total_mb, sum(vcores) AS total_cores FROM datanodes
    GROUP BY cluster_id HAVING total_mb > 0 AND total_cores > 0)"""


def _held(keys: str, condition: str) -> str:
    """Build CTEs for allocated resources at each container start or end, and time to the next."""
    return f"""
runs AS (
    SELECT {keys}, started_at, coalesce(ended_at, TIMESTAMP '2025-03-10') AS until,
           memory_mb, vcores
    FROM container_allocations WHERE {condition} AND started_at < until
), instants AS (
    SELECT {keys}, started_at AS t FROM runs UNION SELECT {keys}, until FROM runs
), held AS (
    SELECT {keys}, t, count(*) FILTER (running) AS n,
           coalesce(sum(memory_mb * running::int), 0) AS mb,
           coalesce(sum(vcores * running::int), 0) AS cores,
           epoch_us(lead(t) OVER (PARTITION BY {keys} ORDER BY t)) - epoch_us(t) AS us
    FROM (SELECT *, started_at <= t AND t < until AS running FROM instants JOIN runs USING ({keys}))
    GROUP BY {keys}, t
)"""


QUEUE_USAGE = f"""
WITH {_held("cluster_id, queue", _KNOWN_QUEUE)}, shares AS (
    SELECT *, greatest(mb / total_mb, cores / total_cores) AS share
    FROM held JOIN {_CAPACITY} USING (cluster_id)
)
SELECT cluster_id, queue, max(mb)::bigint AS peak_memory_mb, max(cores)::bigint AS peak_vcores,
       max(share) AS peak_share,
       coalesce(sum(us) FILTER (share > CASE queue WHEN 'default' THEN 0 ELSE 0.5 END), 0) / 1e6
           AS seconds_above
FROM shares GROUP BY cluster_id, queue
"""

APPLICATION_MASTER_LIMITS = f"""
WITH {_held("cluster_id, queue", f"is_master AND {_KNOWN_QUEUE}")}
SELECT cluster_id, queue, max(n) AS peak_masters, max(mb)::bigint AS peak_memory_mb, limit_mb,
       coalesce(sum(us) FILTER (mb > limit_mb), 0) / 1e6 AS seconds_above
FROM (SELECT *, total_mb * CASE queue WHEN 'spring' THEN 20 ELSE 50 END / 100 AS limit_mb
      FROM held JOIN {_CAPACITY} USING (cluster_id))
GROUP BY ALL
"""

USER_LIMITS = f"""
WITH {_held("cluster_id, queue, user_name", f"user_name IS NOT NULL AND {_KNOWN_QUEUE}")}
SELECT cluster_id, queue, user_name, max(mb)::bigint AS peak_memory_mb, limit_mb,
       coalesce(sum(us) FILTER (mb > limit_mb), 0) / 1e6 AS seconds_above
FROM (SELECT *, greatest(CASE queue WHEN 'default' THEN 0 ELSE total_mb / 2 END, 256) AS limit_mb
      FROM held JOIN {_CAPACITY} USING (cluster_id))
GROUP BY ALL
"""

APPLICATION_LIMITS = f"""
WITH lives AS (
    SELECT cluster_id, queue, min(requested_at) AS since,
           max(coalesce(ended_at, TIMESTAMP '2025-03-10')) AS until
    FROM container_allocations WHERE {_KNOWN_QUEUE}
    GROUP BY cluster_id, queue, app_id HAVING since < until
), instants AS (
    SELECT cluster_id, queue, since AS t FROM lives UNION SELECT cluster_id, queue, until FROM lives
), active AS (
    SELECT i.cluster_id, i.queue, count(since) AS n,
           CASE i.queue WHEN 'default' THEN 0 ELSE 5000 END::bigint AS max_applications,
           epoch_us(lead(t) OVER (PARTITION BY i.cluster_id, i.queue ORDER BY t)) - epoch_us(t) us
    FROM instants i LEFT JOIN lives l
      ON l.cluster_id = i.cluster_id AND l.queue = i.queue AND since <= t AND t < until
    GROUP BY i.cluster_id, i.queue, t
)
SELECT cluster_id, queue, max(n) AS peak_applications, max_applications,
       coalesce(sum(us) FILTER (n > max_applications), 0) / 1e6 AS seconds_above
FROM active GROUP BY ALL
"""

QUEUE_BACKLOG = """
WITH waits AS (
    SELECT *, coalesce(started_at, ended_at, TIMESTAMP '2025-03-10') AS until
    FROM container_allocations WHERE requested_at < until
), instants AS (
    SELECT cluster_id, queue, requested_at AS t FROM waits
    UNION SELECT cluster_id, queue, until FROM waits
), waiting AS (
    SELECT i.cluster_id, i.queue, count(container_id) AS n, coalesce(sum(memory_mb), 0) AS mb,
           epoch_us(lead(t) OVER (PARTITION BY i.cluster_id, i.queue ORDER BY t)) - epoch_us(t) us
    FROM instants i LEFT JOIN waits w ON w.cluster_id = i.cluster_id
         AND w.queue IS NOT DISTINCT FROM i.queue AND requested_at <= t AND t < until
    GROUP BY i.cluster_id, i.queue, t
)
SELECT cluster_id, queue, max(n) AS peak_requests, max(mb)::bigint AS peak_memory_mb,
       sum(us) FILTER (n > 0) / 1e6 AS seconds_waiting
FROM waiting GROUP BY ALL
"""

NODE_OVERCOMMIT = f"""
WITH {_held("node_id", "true")}
SELECT node_id, memory_mb AS offered_mb, vcores AS offered_vcores,
       max(mb)::bigint AS peak_memory_mb, max(cores)::bigint AS peak_vcores,
       coalesce(sum(us) FILTER (mb > memory_mb OR cores > vcores), 0) / 1e6 AS seconds_over
FROM held JOIN datanodes USING (node_id) GROUP BY ALL
"""

CONTAINERS_DURING_POLLS = """
SELECT p.cluster_id, polled_at, count(container_id) AS containers,
       coalesce(sum(memory_mb), 0)::bigint AS memory_mb, coalesce(sum(vcores), 0)::bigint AS vcores
FROM (SELECT DISTINCT cluster_id, polled_at FROM report_captures) p
LEFT JOIN container_allocations c ON c.cluster_id = p.cluster_id AND started_at <= polled_at
      AND coalesce(ended_at, 'infinity') > polled_at
GROUP BY ALL
"""

FAILED_CONTAINER_NEIGHBOURS = """
WITH runs AS (
    SELECT container_id, node_id, exit_code, epoch_us(started_at) AS s, epoch_us(ended_at) AS e
    FROM container_allocations WHERE node_id IS NOT NULL AND started_at < ended_at
)
SELECT a.container_id, a.node_id, count(b.container_id) AS neighbours,
       count(*) FILTER (b.exit_code <> 0) AS failed_neighbours,
       coalesce(sum((least(a.e, b.e) - greatest(a.s, b.s)) // 1000) FILTER (b.s IS NOT NULL), 0)
           ::bigint AS overlap_ms
FROM runs a LEFT JOIN runs b
  ON a.node_id = b.node_id AND a.container_id <> b.container_id AND a.s < b.e AND b.s < a.e
WHERE a.exit_code <> 0 GROUP BY ALL
"""

TRAILING_HOUR_REQUESTS = """
SELECT container_id, requested_at, count(*) OVER w AS requests,
       coalesce(sum(memory_mb) OVER w, 0)::bigint AS requested_mb,
       max(memory_mb) OVER w AS largest_mb
FROM container_allocations
WINDOW w AS (PARTITION BY cluster_id ORDER BY requested_at RANGE INTERVAL 1 HOUR PRECEDING)
"""

DAILY_DISTINCT_USAGE = """
SELECT cluster_id, local_at::date AS local_day, date_trunc('week', local_at)::date AS week_start,
       isodow(local_at)::int AS weekday,
       strftime(arg_min(local_at, requested_at), '%H:%M:%S') AS first_local_time,
       count(*) AS containers, count(DISTINCT app_id) AS apps, count(DISTINCT user_name) AS users,
       count(DISTINCT node_id) AS nodes
FROM (SELECT *, timezone('America/New_York', timezone('UTC', requested_at)) AS local_at
      FROM container_allocations)
GROUP BY ALL
"""

USAGE_CUBE = """
SELECT grouping(cluster_id, queue, day)::int AS grouping_level, cluster_id, queue, day,
       count(*) AS containers, count(*) FILTER (exit_code <> 0) AS failed,
       coalesce(sum(memory_mb), 0)::bigint AS memory_mb
FROM (SELECT *, requested_at::date AS day FROM container_allocations)
GROUP BY CUBE (cluster_id, queue, day) HAVING count(*) > 0
"""

QUEUE_PIVOT = """
SELECT cluster_id, requested_at::date AS day, count(*) FILTER (queue = 'default') AS n_default,
       count(*) FILTER (queue = 'spring') AS n_spring,
       count(*) FILTER (queue = 'jupyter') AS n_jupyter,
       count(*) - n_default - n_spring - n_jupyter AS n_other
FROM container_allocations GROUP BY cluster_id, day
"""

CONTAINER_STATISTICS = """
SELECT queue, count(*) AS containers, avg(peak) AS mean_peak, stddev_samp(peak) AS stddev_peak,
       quantile_cont(peak, 0.5) AS median_peak, quantile_cont(peak, 0.95) AS p95_peak,
       covar_samp(memory_mb, peak) AS covariance,
       CASE WHEN count(DISTINCT peak) > 1 AND count(DISTINCT memory_mb) > 1
            THEN corr(memory_mb, peak) END AS correlation
FROM (SELECT *, peak_memory_mb AS peak FROM container_allocations)
WHERE memory_mb IS NOT NULL AND peak IS NOT NULL GROUP BY queue
"""

RANK_USERS_BY_USAGE = """
SELECT *, row_number() OVER strict AS position, rank() OVER tied AS usage_rank,
       dense_rank() OVER tied AS dense_usage_rank, ntile(4) OVER strict::int AS quartile,
       percent_rank() OVER tied AS rank_fraction, cume_dist() OVER tied AS cumulative_share
FROM (SELECT cluster_id, user_name, count(*) AS containers FROM container_allocations
      WHERE user_name IS NOT NULL GROUP BY ALL)
WINDOW tied AS (PARTITION BY cluster_id ORDER BY containers DESC),
       strict AS (PARTITION BY cluster_id ORDER BY containers DESC, user_name)
"""

COMPARE_ACTIVE_USERS = " UNION ALL ".join(
    f"""
    SELECT '{operation.lower().replace(" ", "_")}' AS operation, *, count(*) AS copies FROM (
        SELECT cluster_id, user_name FROM container_allocations WHERE requested_at < '2025-03-06'
        {operation}
        SELECT cluster_id, user_name FROM container_allocations WHERE requested_at >= '2025-03-06'
    ) GROUP BY cluster_id, user_name"""
    for operation in (
        "UNION ALL",
        "INTERSECT ALL",
        "EXCEPT ALL",
        "UNION",
        "INTERSECT",
        "EXCEPT",
    )
)

APPLICATION_NODE_LISTS = """
SELECT app_id, count(DISTINCT host) AS host_count,
       coalesce(string_agg(DISTINCT host, ',' ORDER BY host), '') AS hosts,
       coalesce(string_agg(exit_code::varchar, ',' ORDER BY ended_at NULLS LAST, container_id)
                FILTER (exit_code <> 0), '') AS failure_codes
FROM container_allocations LEFT JOIN datanodes USING (node_id) GROUP BY app_id
"""

USER_LIMIT_USAGE = f"""
WITH {_held("cluster_id, queue, user_name", f"user_name IS NOT NULL AND {_KNOWN_QUEUE}")}
SELECT cluster_id, queue, user_name, limit_share, max(share) AS peak_share,
       coalesce(sum(us) FILTER (share > limit_share), 0) / 1e6 AS seconds_above,
       min(t) FILTER (share > limit_share) AS first_above_at
FROM (SELECT *, greatest(mb / total_mb, cores / total_cores) AS share,
             if(queue = 'default', 0, 0.5)::double AS limit_share
      FROM held JOIN {_CAPACITY} USING (cluster_id))
GROUP BY ALL
"""

CONCURRENT_APPLICATIONS = """
WITH lives AS (
    SELECT cluster_id, min(requested_at) AS born, min(started_at) AS launched,
           coalesce(max(coalesce(ended_at, TIMESTAMP '2025-03-10')) FILTER (started_at IS NOT NULL),
                    TIMESTAMP '2025-03-10') AS gone
    FROM container_allocations GROUP BY cluster_id, app_id HAVING born < gone
), levels AS (
    SELECT cluster_id, t, count(*) AS n, count(*) FILTER (born <= t AND t < gone) AS active,
           count(*) FILTER (born <= t AND launched <= t AND t < gone) AS running,
           epoch_us(lead(t) OVER (PARTITION BY cluster_id ORDER BY t)) - epoch_us(t) AS us
    FROM (SELECT DISTINCT cluster_id, unnest([born, launched, gone]) AS t FROM lives)
    JOIN lives USING (cluster_id) WHERE t IS NOT NULL GROUP BY cluster_id, t
)
SELECT cluster_id, max(n) AS applications, max(active) AS peak_active,
       max(active - running) AS peak_pending, max(running) AS peak_running,
       first(t ORDER BY active DESC, t) AS peak_at, max(active) / 10000 AS peak_ratio,
       coalesce(sum(us) FILTER (active >= 10000), 0) / 1e6 AS seconds_at_limit
FROM levels GROUP BY cluster_id
"""

BACKLOG_EPISODE_WORKLOAD = f"""
WITH pairs AS (
    SELECT e.cluster_id, e.started_at AS episode_start, e.ended_at AS episode_end, app_id,
           exit_code, memory_mb,
           epoch_us(least(coalesce(e.ended_at, TIMESTAMP '2025-03-10'),
                          coalesce(c.ended_at, TIMESTAMP '2025-03-10')))
               - epoch_us(greatest(e.started_at, c.started_at)) AS us,
           c.started_at IS NOT NULL AND us > 0 AS meets
    FROM ({REPLICATION_BACKLOG_EPISODES}) e LEFT JOIN container_allocations c USING (cluster_id)
)
SELECT cluster_id, episode_start, episode_end, count(*) FILTER (meets) AS containers,
       count(DISTINCT app_id) FILTER (meets) AS apps,
       count(*) FILTER (meets AND exit_code <> 0) AS failed_containers,
       coalesce(sum(us) FILTER (meets), 0) / 1e6 AS container_seconds,
       coalesce(sum(us::hugeint * memory_mb) FILTER (meets), 0) / 1e6 AS mb_seconds
FROM pairs GROUP BY ALL
"""
