"""Reference DuckDB SQL queries that the tests use to verify the results of the user code."""

from tarn.trades.duckdb_sql import PROMOTE_LANDED_TRADES
from tarn.usage.duckdb_sql import WAIT_MS

_VECTORS = """(
    SELECT vec_id, embedding,
           CASE WHEN len(embedding) > 0
                 AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
                THEN embedding::double[] END AS v
    FROM embeddings)"""

UDF_READABLE_SIZES = """
SELECT block_id, size_bytes,
       CASE WHEN size_bytes < 0 THEN NULL WHEN size_bytes < 1024 THEN size_bytes || ' B'
            ELSE (tenths // 10) || '.' || (tenths % 10) || ' ' || ['KiB', 'MiB', 'GiB', 'TiB'][unit]
       END AS size_text
FROM (SELECT *, len([p FOR p IN [10, 20, 30, 40] IF size_bytes >= 1::bigint << p]) AS unit,
             size_bytes::hugeint * 10 // (1::bigint << (10 * unit)) AS tenths
      FROM fs_blocks)
"""

UDF_VECTOR_SCORES = f"""
SELECT vec_id, sqrt(list_sum([x * x FOR x IN v])) AS l2_norm,
       list_position(v, top) - 1 AS top_position,
       1 / list_sum([exp(x - top) FOR x IN v]) AS top_weight
FROM (SELECT *, list_max(v) AS top FROM {_VECTORS})
"""

EMBEDDING_FEATURES = f"""
SELECT vec_id, len(embedding)::int AS dims, v[1] AS first_value,
       len([x FOR x IN v IF x > 0])::int AS positives, list_sum([abs(x) FOR x IN v]) AS l1_norm,
       list_sum([x * x FOR x IN v[1:8]]) AS head_energy,
       list_max([abs(v[i + 1] - v[i]) FOR i IN range(1, len(v))]) AS max_step
FROM {_VECTORS}
"""

UDAF_WEIGHTED_MEDIAN = f"""
SELECT cluster_id, queue, count(*) AS containers,
       min(wait) FILTER (2 * up_to >= whole) AS median_wait_ms
FROM (SELECT *, sum(memory_mb) OVER (PARTITION BY cluster_id, queue ORDER BY wait) AS up_to,
             sum(memory_mb) OVER (PARTITION BY cluster_id, queue) AS whole
      FROM (SELECT *, {WAIT_MS} AS wait FROM container_allocations)
      WHERE started_at IS NOT NULL AND memory_mb > 0)
GROUP BY ALL
"""

UDTF_SPLIT_BY_HOUR = """
SELECT container_id, hour_start,
       row_number() OVER (PARTITION BY container_id ORDER BY hour_start)::int AS piece_no,
       greatest(hour_start, started_at) AS piece_start,
       least(hour_start + INTERVAL 1 HOUR, ended_at) AS piece_end,
       (epoch_us(piece_end) - epoch_us(piece_start)) // 1000 AS piece_ms
FROM (SELECT *, unnest(range(date_trunc('hour', started_at), ended_at, INTERVAL 1 HOUR)) hour_start
      FROM container_allocations WHERE started_at < ended_at)
"""

SCRIPT_TRANSFORM_PATHS = r"""
SELECT block_id, len(s)::int AS depth, CASE WHEN len(s) > 1 THEN s[1] END AS zone,
       s[-1] AS file_name, nullif(regexp_extract(s[-1], '\.([^.]*)$', 1), '') AS extension
FROM (SELECT block_id,
             [p FOR p IN string_split(regexp_replace(path, '[\x00-\x1f\\]', ' ', 'g'), '/')
              IF p <> ''] AS s
      FROM fs_blocks)
"""

NOTEBOOK_DAILY_TREND = """
WITH daily AS (
    SELECT cluster_id, requested_at::date AS day, count(*) AS n FROM container_allocations
    GROUP BY ALL
), filled AS (
    SELECT cluster_id, day, coalesce(n, 0) AS containers
    FROM (SELECT cluster_id,
                 unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::date AS day
          FROM daily GROUP BY cluster_id)
    LEFT JOIN daily USING (cluster_id, day)
)
SELECT *, containers - lag(containers) OVER w AS day_change,
       avg(containers) OVER (w ROWS 2 PRECEDING) AS rolling_mean,
       (sum(containers) OVER w)::bigint AS cumulative,
       containers / sum(containers) OVER (PARTITION BY cluster_id) AS cluster_share
FROM filled WINDOW w AS (PARTITION BY cluster_id ORDER BY day)
"""

WORD_COUNT_INDEX = r"""
SELECT word, sum(n)::bigint AS occurrences, count(*) AS doc_count,
       first(doc_id ORDER BY n DESC, doc_id) AS top_doc_id
FROM (SELECT lower(word) AS word, doc_id, count(*) AS n
      FROM (SELECT doc_id, unnest(regexp_extract_all(text, '[\p{L}\p{N}]+')) AS word FROM documents)
      GROUP BY ALL)
GROUP BY word
"""

UDAF_MERGEABLE_MEMORY_USE = """
WITH uses AS (
    SELECT queue, peak_memory_mb / memory_mb AS x,
           memory_mb * ((epoch_us(ended_at) - epoch_us(started_at)) / 1e6) AS w
    FROM container_allocations
    WHERE started_at < ended_at AND peak_memory_mb IS NOT NULL AND memory_mb > 0
)
SELECT queue, count(*) AS containers, sum(w) AS mb_seconds, any_value(mean) AS mean_use,
       sqrt(sum(w * (x - mean) ** 2) / sum(w)) AS stddev_use
FROM (SELECT *, sum(w * x) OVER q / sum(w) OVER q AS mean FROM uses
      WINDOW q AS (PARTITION BY queue))
GROUP BY queue
"""

MAP_REDUCE_TURNOVER_BARS = f"""
WITH RECURSIVE instants AS MATERIALIZED (
    SELECT market, trade_date, traded_at, count(*) AS n, sum(quantity) AS quantity,
           sum(price::decimal(19,8) * quantity::decimal(19,8)) AS amount,
           row_number() OVER (PARTITION BY market, trade_date ORDER BY traded_at) AS step
    FROM ({PROMOTE_LANDED_TRADES}) GROUP BY market, trade_date, traded_at
), filled AS (
    SELECT *, 1::bigint AS bar_no, amount AS so_far FROM instants WHERE step = 1
    UNION ALL
    SELECT i.*, bar_no + (so_far >= 1000)::int, if(so_far >= 1000, 0, so_far) + i.amount
    FROM filled f JOIN instants i
      ON i.market = f.market AND i.trade_date = f.trade_date AND i.step = f.step + 1
)
SELECT market, trade_date, bar_no, min(traded_at) AS first_at, max(traded_at) AS last_at,
       sum(n)::bigint AS trades, sum(quantity)::decimal(28,8) AS volume,
       max(so_far)::double AS turnover, max(so_far) >= 1000 AS closed
FROM filled GROUP BY ALL
"""
