"""DuckDB SQL reference implementations of the log reports, used by the tests."""

_TIMESTAMP_PATTERN = r"\d\d/\d\d/\d\d \d\d:\d\d:\d\d"
_HEADER_PATTERN = (
    rf"(?s)^({_TIMESTAMP_PATTERN}) (TRACE|DEBUG|INFO|WARN|ERROR|FATAL) ([^ :]+): (.*)$"
)

PARSED_LINES = f"""
split_lines AS (
    SELECT *, regexp_extract(line, '{_HEADER_PATTERN}', ['stamp', 'level', 'name', 'message']) AS part
    FROM (SELECT DISTINCT * FROM log_lines)
), parsed_lines AS (
    SELECT *, try_strptime('20' || part.stamp, '%Y/%m/%d %H:%M:%S') AS logged_at FROM split_lines
), headers AS (
    SELECT log_file, line_no, app_id, logger, logged_at, part.level AS level,
           part.name AS short_logger, part.message AS message
    FROM parsed_lines WHERE logged_at IS NOT NULL
)"""

LOAD_LOG_RECORDS = f"""
WITH {PARSED_LINES}, numbered AS (
    SELECT *, count(logged_at) OVER (PARTITION BY log_file ORDER BY line_no) AS record
    FROM parsed_lines
), records AS (
    SELECT log_file, min(line_no) AS line_no, record > 0 AS parsed,
           count(*) FILTER (logged_at IS NULL) AS extra_lines,
           string_agg(line, chr(10) ORDER BY line_no) FILTER (logged_at IS NULL) AS detail
    FROM numbered GROUP BY log_file, record
)
SELECT log_file, line_no, parsed, logged_at, level, short_logger, message, extra_lines, detail
FROM records LEFT JOIN headers USING (log_file, line_no)
"""

LOG_LEVEL_ROLLUP = f"""
WITH {PARSED_LINES}, entries(name, threshold) AS (VALUES
    ('org.apache.hadoop.hive.metastore.RetryingHMSHandler', 'FATAL'),
    ('org.apache.hadoop.hive.ql.exec.FunctionRegistry', 'ERROR'),
    ('org.apache.parquet', 'ERROR'),
    ('org.apache.spark.repl.Main', 'WARN'),
    ('org.apache.spark.repl.SparkILoop$SparkILoopInterpreter', 'INFO'),
    ('org.apache.spark.repl.SparkIMain$exprTyper', 'INFO'),
    ('org.spark_project.jetty', 'WARN'),
    ('org.spark_project.jetty.util.component.AbstractLifeCycle', 'ERROR'),
    ('parquet', 'ERROR')
), judged AS (
    SELECT *, ['TRACE', 'DEBUG', 'INFO', 'WARN', 'ERROR', 'FATAL'] AS levels,
           coalesce((SELECT arg_max(threshold, length(name)) FROM entries
                     WHERE starts_with(logger || '.', name || '.')), 'ERROR') AS threshold
    FROM headers
)
SELECT date_trunc('hour', logged_at) AS hour_start, logger, level, count(*) AS records
FROM judged WHERE list_position(levels, level) >= list_position(levels, threshold) GROUP BY ALL
"""

ERROR_SIGNATURES = f"""
WITH {PARSED_LINES}, signed AS (
    SELECT *, coalesce(array_to_string([
        CASE WHEN starts_with(word, '/') THEN '<path>' ELSE regexp_replace(
            translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[0-9]+', '#', 'g') END
        FOR word IN string_split(message, ' ') IF word <> ''], ' '), '') AS signature
    FROM headers WHERE level IN ('ERROR', 'FATAL')
)
SELECT signature, sha256(signature) AS signature_hash, count(*) AS records,
       count(DISTINCT log_file) AS files, min(logged_at) AS first_at, max(logged_at) AS last_at
FROM signed GROUP BY signature
"""
