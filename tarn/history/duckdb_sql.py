"""DuckDB SQL reference implementations of the job-history reports, used to verify them in tests."""

from tarn.logs.duckdb_sql import PARSED_LINES

EVENTS_CTE = """
documents_read AS MATERIALIZED (
    SELECT DISTINCT app_id, file_no, line_no, CASE WHEN json_valid(line) THEN line::json END AS j
    FROM event_log_lines
), logged AS MATERIALIZED (
    SELECT *, j->>'Event' AS name, regexp_extract(j->>'Event', '(?:^|[.])SparkListener([^.]*)$', 1)
           AS kind
    FROM documents_read WHERE json_type(j) = 'OBJECT' AND json_type(j->'Event') = 'VARCHAR'
)"""


def _json_integer_sql(*steps: str) -> str:
    path = "'$" + "".join(f'."{step}"' for step in steps) + "'"
    return f"CASE WHEN json_type(j, {path}) LIKE '%BIGINT' THEN try_cast(j->>{path} AS bigint) END"


def _first_event_sql(kind: str, keys: str, columns: str, direction: str = "ASC") -> str:
    return f"""(
    SELECT app_id, {columns} FROM logged WHERE kind = '{kind}'
    QUALIFY row_number() OVER (PARTITION BY {keys}
                               ORDER BY file_no {direction}, line_no {direction}) = 1)"""


JOB_ID, SUBMITTED, COMPLETED = map(
    _json_integer_sql, ("Job ID", "Submission Time", "Completion Time")
)
TIMESTAMP = _json_integer_sql("Timestamp")
TASK_ID = _json_integer_sql("Task Info", "Task ID")

_TASK_FIELDS = f"""
    {TASK_ID} AS task_id, {_json_integer_sql("Stage ID")} AS stage_id,
    {_json_integer_sql("Stage Attempt ID")}::int AS attempt, j->'Task End Reason'->>'Reason' AS reason,
    j->'Task Info'->>'Executor ID' AS executor_id, j->'Task Info'->>'Host' AS host,
    j->'Task Info'->>'Locality' AS locality, (j->'Task Info'->'Failed')::varchar = 'true' AS failed,
    {_json_integer_sql("Task Info", "Finish Time")} - {_json_integer_sql("Task Info", "Launch Time")} AS duration,
    {_json_integer_sql("Task Info", "Launch Time")} AS launched,
    j->'Task End Reason'->>'Class Name' AS exception,
    {_json_integer_sql("Task Metrics", "Executor Run Time")} AS run_ms,
    {_json_integer_sql("Task Metrics", "JVM GC Time")} AS gc_ms,
    {_json_integer_sql("Task Metrics", "Disk Bytes Spilled")} AS spilled,
    {_json_integer_sql("Task Metrics", "Shuffle Read Metrics", "Remote Bytes Read")} AS fetched,
    {_json_integer_sql("Task Metrics", "Shuffle Write Metrics", "Shuffle Bytes Written")} AS written"""

TASKS_CTE = f"""{EVENTS_CTE}, tasks AS (
    SELECT * FROM {_first_event_sql("TaskEnd", "app_id, task_id", _TASK_FIELDS)} WHERE task_id IS NOT NULL
)"""

LOAD_EVENT_LOGS = f"""
WITH {EVENTS_CTE}
SELECT app_id, file_no, line_no,
       regexp_replace(string_split(name, '.')[-1], '^SparkListener', '') AS event_kind,
       epoch_ms(coalesce({TIMESTAMP}, {SUBMITTED}, {COMPLETED}, {_json_integer_sql("time")},
                         {_json_integer_sql("Task Info", "Finish Time")},
                         {_json_integer_sql("Stage Info", "Completion Time")})) AS event_time,
       {JOB_ID} AS job_id,
       coalesce({_json_integer_sql("Stage ID")}, {_json_integer_sql("Stage Info", "Stage ID")}) AS stage_id,
       {TASK_ID} AS task_id, {_json_integer_sql("executionId")} AS execution_id
FROM logged
"""

EVENT_FIELD_CENSUS = f"""
WITH {EVENTS_CTE}
SELECT name AS event_name, field.key AS field_name,
       CASE field.type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number'
            WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number'
            ELSE lower(field.type) END AS json_type,
       count(*) AS records, count(DISTINCT app_id) AS apps
FROM logged, json_each(j) field GROUP BY ALL
"""

JOB_SUMMARY = f"""
WITH {EVENTS_CTE}, starts AS {_first_event_sql("JobStart", "app_id, job_id", f'''
    {JOB_ID} AS job_id, {SUBMITTED} AS submitted, j->'Stage IDs' AS stages''')},
ends AS {_first_event_sql("JobEnd", "app_id, job_id", f'''
    {JOB_ID} AS job_id, {COMPLETED} AS completed, j->'Job Result'->>'Result' AS outcome''')}
SELECT app_id, job_id, epoch_ms(submitted) AS submitted_at, epoch_ms(completed) AS completed_at,
       completed - submitted AS duration_ms,
       CASE WHEN ends.app_id IS NULL THEN 'Unfinished' ELSE outcome END AS result,
       CASE WHEN json_type(stages) = 'ARRAY' THEN json_array_length(stages)::int END AS stage_count
FROM starts LEFT JOIN ends USING (app_id, job_id) WHERE job_id IS NOT NULL
"""

_EXECUTION_FIELDS = f"""{_json_integer_sql("executionId")} AS execution_id, {_json_integer_sql("time")} AS ms,
    j->>'description' AS description"""

SLOWEST_SQL_EXECUTIONS = f"""
WITH {EVENTS_CTE}, starts AS {_first_event_sql("SQLExecutionStart", "app_id, execution_id", _EXECUTION_FIELDS)},
ends AS {_first_event_sql("SQLExecutionEnd", "app_id, execution_id", _EXECUTION_FIELDS)}
SELECT app_id,
       row_number() OVER (PARTITION BY app_id ORDER BY ends.ms - starts.ms DESC, execution_id)::int
           AS position,
       execution_id, epoch_ms(starts.ms) AS started_at, ends.ms - starts.ms AS duration_ms,
       starts.description
FROM starts JOIN ends USING (app_id, execution_id)
WHERE ends.ms - starts.ms IS NOT NULL QUALIFY position <= 3
"""

SETTING_OVERRIDES = f"""
WITH {EVENTS_CTE}, environments AS {_first_event_sql("EnvironmentUpdate", "app_id", "j")},
defaults(setting, default_value) AS (VALUES
    ('spark.driver.memory', '512m'), ('spark.executor.cores', '1'),
    ('spark.executor.instances', '1'), ('spark.executor.memory', '512m'),
    ('spark.hadoop.dfs.replication', '1'), ('spark.sql.adaptive.enabled', 'false'),
    ('spark.submit.deployMode', 'client'))
SELECT app_id, setting, default_value, j->>('/Spark Properties/' || setting) AS actual_value
FROM environments, defaults WHERE lower(trim(actual_value, ' ')) IS DISTINCT FROM default_value
"""

APPLICATION_EFFICIENCY = f"""
WITH {TASKS_CTE}, reserved AS (
    SELECT app_id, count(*) AS containers,
           sum(coalesce(vcores, 0) * ((epoch_us(ended_at) - epoch_us(started_at)) // 1000))::bigint
               AS reserved_core_ms
    FROM container_allocations WHERE NOT is_master AND started_at < ended_at GROUP BY app_id
), used AS (
    SELECT app_id, count(*) AS tasks, coalesce(sum(run_ms), 0)::bigint AS task_run_ms
    FROM tasks GROUP BY app_id
)
SELECT *, task_run_ms / nullif(reserved_core_ms, 0) AS utilisation
FROM reserved FULL JOIN used USING (app_id)
"""

STAGE_METRICS = f"""
WITH {TASKS_CTE}
SELECT app_id, stage_id, attempt, count(*) AS tasks, count(*) FILTER (failed) AS failed_tasks,
       quantile_cont(duration, 0.25) AS p25_ms, quantile_cont(duration, 0.5) AS p50_ms,
       quantile_cont(duration, 0.75) AS p75_ms, max(duration) AS max_ms,
       CASE WHEN p50_ms > 0 THEN max_ms / p50_ms END AS skew,
       coalesce(sum(fetched), 0)::bigint AS shuffle_read_bytes,
       coalesce(sum(written), 0)::bigint AS shuffle_write_bytes,
       coalesce(sum(spilled), 0)::bigint AS spill_bytes
FROM tasks WHERE stage_id IS NOT NULL AND attempt IS NOT NULL GROUP BY app_id, stage_id, attempt
"""

EXECUTOR_METRICS = f"""
WITH {TASKS_CTE}
SELECT app_id, executor_id, count(*) AS tasks, count(*) FILTER (failed) AS failed_tasks,
       coalesce(sum(run_ms), 0)::bigint AS run_ms, coalesce(sum(gc_ms), 0)::bigint AS gc_ms,
       coalesce(sum(gc_ms), 0) / nullif(sum(run_ms), 0) AS gc_share,
       count(*) FILTER (locality = 'PROCESS_LOCAL') AS process_local,
       count(*) FILTER (locality = 'NODE_LOCAL') AS node_local,
       count(*) FILTER (locality = 'RACK_LOCAL') AS rack_local,
       count(*) - process_local - node_local - rack_local AS other_locality
FROM tasks WHERE executor_id IS NOT NULL GROUP BY app_id, executor_id
"""

STRAGGLER_HOSTS = f"""
WITH {TASKS_CTE}, compared AS (
    SELECT host, duration, quantile_cont(duration, 0.5) OVER stage AS middle FROM tasks
    WHERE reason = 'Success' AND host IS NOT NULL AND stage_id IS NOT NULL
      AND attempt IS NOT NULL AND duration IS NOT NULL
    WINDOW stage AS (PARTITION BY app_id, stage_id, attempt) QUALIFY count(*) OVER stage >= 4
)
SELECT host, count(*) AS tasks, count(*) FILTER (duration > 1.5 * middle) AS stragglers,
       stragglers / count(*) AS straggler_share,
       coalesce(sum(duration - middle) FILTER (duration > 1.5 * middle), 0) AS excess_ms
FROM compared GROUP BY host
"""

FAILING_HOSTS = f"""
WITH {TASKS_CTE}
SELECT host, count(*) AS tasks, count(*) FILTER (failed) AS failed_tasks,
       failed_tasks / count(*) AS failure_share, count(DISTINCT app_id) AS apps,
       count(DISTINCT app_id) FILTER (failed) AS apps_with_failures,
       coalesce(sum(run_ms) FILTER (failed), 0)::bigint AS lost_ms
FROM tasks WHERE host IS NOT NULL GROUP BY host
"""

STAGE_CRITICAL_PATH = f"""
WITH RECURSIVE {EVENTS_CTE}, stages AS MATERIALIZED (
    SELECT * FROM {_first_event_sql("StageCompleted", "app_id, stage_id", f'''
        {_json_integer_sql("Stage Info", "Stage ID")} AS stage_id,
        greatest(0, {_json_integer_sql("Stage Info", "Completion Time")}
                    - {_json_integer_sql("Stage Info", "Submission Time")}) AS own_ms,
        try_cast(j->'Stage Info'->'Parent IDs' AS bigint[]) AS parents''', "DESC")}
    WHERE stage_id IS NOT NULL
), links AS MATERIALIZED (SELECT *, unnest(parents) AS parent FROM stages), chains AS (
    SELECT app_id, stage_id, own_ms, 1 AS depth, own_ms AS path_ms FROM stages
    UNION ALL
    SELECT l.app_id, l.stage_id, l.own_ms, max(depth) + 1, max(path_ms) + l.own_ms
    FROM chains c JOIN links l
      ON l.app_id = c.app_id AND parent = c.stage_id AND parent < l.stage_id
    GROUP BY l.app_id, l.stage_id, l.own_ms
)
SELECT app_id, stage_id, own_ms, max(depth) AS depth, max(path_ms) AS path_ms
FROM chains GROUP BY ALL
"""

TABLE_LINEAGE_DEPTH = rf"""
WITH RECURSIVE {EVENTS_CTE}, edges AS MATERIALIZED (
    SELECT DISTINCT tail, head FROM logged,
        unnest(regexp_extract_all(j->>'physicalPlanDescription', 'Scan parquet ([\w.]+)', 1))
            reads(tail),
        unnest(regexp_extract_all(j->>'physicalPlanDescription', 'InsertIntoHiveTable ([\w.]+)', 1))
            writes(head)
    WHERE kind = 'SQLExecutionStart' AND tail <> head
), reached(node, hops, source) USING KEY (node) AS (
    SELECT DISTINCT tail, 0, tail FROM edges WHERE tail NOT IN (SELECT head FROM edges)
    UNION ALL
    SELECT head, min(hops) + 1, min(source) FROM reached JOIN edges ON tail = node
    WHERE head NOT IN (SELECT node FROM recurring.reached) GROUP BY head
)
SELECT node AS table_name, hops, source AS nearest_source,
       (SELECT count(*) FROM edges WHERE head = nodes.node) AS inputs
FROM (SELECT tail AS node FROM edges UNION SELECT head FROM edges) nodes
LEFT JOIN reached USING (node)
"""

_EXECUTOR_FIELDS = f"""
    j->>'Executor ID' AS executor_id, {TIMESTAMP} AS t, j->'Executor Info'->>'Host' AS host"""

EXECUTOR_LIFETIMES = f"""
WITH {TASKS_CTE}, lives AS (
    SELECT app_id, executor_id, a.host, a.t AS born, coalesce(r.t, e.t) AS gone
    FROM {_first_event_sql("ExecutorAdded", "app_id, executor_id", _EXECUTOR_FIELDS)} a
    LEFT JOIN {_first_event_sql("ExecutorRemoved", "app_id, executor_id", _EXECUTOR_FIELDS)} r
         USING (app_id, executor_id)
    LEFT JOIN {_first_event_sql("ApplicationEnd", "app_id", f"{TIMESTAMP} AS t")} e USING (app_id)
    WHERE executor_id IS NOT NULL
), runs AS (
    SELECT app_id, executor_id, launched, launched + duration AS finished FROM tasks
    WHERE duration > 0
), pauses AS (
    SELECT app_id, executor_id, t, least(gone, min(launched) FILTER (finished > t)) - t AS idle
    FROM (SELECT app_id, executor_id, born AS t FROM lives
          UNION SELECT app_id, executor_id, finished FROM runs)
    JOIN lives USING (app_id, executor_id) LEFT JOIN runs USING (app_id, executor_id)
    WHERE t >= born GROUP BY app_id, executor_id, t, gone HAVING idle > 0
)
SELECT app_id, executor_id, host, epoch_ms(born) AS added_at, epoch_ms(gone) AS ended_at,
       if(gone < born, 0, gone - born) AS lifetime_ms,
       (SELECT count(*) FROM tasks x WHERE reason = 'ExecutorLostFailure'
        AND x.app_id = lives.app_id AND x.executor_id = lives.executor_id) AS lost_tasks,
       0 * lifetime_ms + coalesce(total, 0)::bigint AS idle_ms,
       0 * lifetime_ms + coalesce(longest, 0) AS longest_idle_ms
FROM lives LEFT JOIN (
    SELECT app_id, executor_id, sum(idle) AS total, max(idle) AS longest FROM pauses GROUP BY ALL
) USING (app_id, executor_id)
"""

DIAGNOSE_FAILED_APPLICATIONS = f"""
WITH {TASKS_CTE}, {PARSED_LINES}, jobs AS (
    SELECT app_id, count(*) AS failed_jobs
    FROM {_first_event_sql("JobEnd", "app_id, id", f"{JOB_ID} AS id, j->'Job Result'->>'Result' AS outcome")}
    WHERE id IS NOT NULL AND outcome = 'JobFailed' GROUP BY ALL
), causes AS (
    SELECT app_id, sum(n)::bigint AS failed_tasks,
           first(cause ORDER BY cause IS NULL, n DESC, cause) AS top_cause
    FROM (SELECT app_id, coalesce(exception, reason) AS cause, count(*) AS n FROM tasks
          WHERE failed GROUP BY ALL)
    GROUP BY app_id
), containers AS (
    SELECT app_id, count(*) AS n, count(*) FILTER (peak_memory_mb > memory_mb) AS over_memory
    FROM container_allocations WHERE exit_code <> 0 GROUP BY app_id
), errors AS (
    SELECT app_id, count(*) AS error_lines, min(logged_at) AS first_error_at,
           first(message ORDER BY logged_at, log_file, line_no) AS first_error
    FROM headers WHERE level IN ('ERROR', 'FATAL') GROUP BY app_id
)
SELECT app_id, coalesce(failed_jobs, 0) AS failed_jobs, coalesce(failed_tasks, 0) AS failed_tasks,
       top_cause, coalesce(n, 0) AS failed_containers, coalesce(over_memory, 0) AS over_memory,
       coalesce(error_lines, 0) AS error_lines, first_error_at, first_error
FROM jobs FULL JOIN containers USING (app_id) LEFT JOIN causes USING (app_id)
LEFT JOIN errors USING (app_id)
"""
