"""DuckDB reference queries that the tests compare the warehouse jobs against."""

from string import ascii_lowercase, ascii_uppercase

_REVENUE = """sum(l_extendedprice * (1 - l_discount))
           FILTER (isfinite(l_extendedprice * (1 - l_discount)))"""

CREATE_SUMMARY_TABLE = """
SELECT requested_at::date AS day, cluster_id, queue, count(*) AS containers,
       count(*) FILTER (exit_code <> 0) AS failed,
       coalesce(sum((epoch_us(ended_at) - epoch_us(started_at)) // 1000)
                FILTER (started_at < ended_at), 0)::bigint AS run_ms,
       max(memory_mb) AS max_memory_mb
FROM container_allocations GROUP BY ALL
"""

ROUTE_TO_TABLES = """
SELECT 'failed' AS route, container_id, app_id, exit_code FROM container_allocations
WHERE exit_code <> 0
UNION ALL
SELECT 'slow_start', container_id, app_id, exit_code FROM container_allocations
WHERE started_at > requested_at + INTERVAL 10 SECOND
UNION ALL
SELECT 'masters', container_id, app_id, exit_code FROM container_allocations WHERE is_master
"""

BUCKETED_ORDER_TOTALS = f"""
SELECT o_orderkey, o_custkey, count(*) AS line_count, {_REVENUE} AS revenue
FROM orders JOIN lineitem ON l_orderkey = o_orderkey GROUP BY ALL
"""

SQL_REVENUE_BY_NATION = f"""
SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY n_name), 0) AS nation_share FROM (
    SELECT n_name, c_mktsegment, count(*) AS line_count, count(DISTINCT o_orderkey) AS order_count,
           {_REVENUE} AS revenue
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON c_custkey = o_custkey
    JOIN nation ON n_nationkey = c_nationkey JOIN region ON r_regionkey = n_regionkey
    WHERE r_name = 'ASIA' AND o_orderdate >= '1997-01-01' AND o_orderdate < '1998-01-01'
    GROUP BY ALL)
"""

ZORDER_BLOCKS = """
WITH measured AS (
    SELECT *, size_bytes::hugeint AS a, floor(epoch_us(modified_at) / 1000)::hugeint AS b
    FROM fs_blocks
), scaled AS (
    SELECT *,
           coalesce((a - min(a) OVER w) * 65535 // nullif(max(a) OVER w - min(a) OVER w, 0), 0) x,
           coalesce((b - min(b) OVER w) * 65535 // nullif(max(b) OVER w - min(b) OVER w, 0), 0) y
    FROM measured WINDOW w AS ()
)
SELECT block_id, size_bytes, modified_at,
       list_sum([(((x >> i) & 1) + 2 * ((y >> i) & 1)) << (2 * i) FOR i IN range(16)])::bigint
           AS z_value
FROM scaled
"""

LEGACY_FORMAT_TABLES = r"""
SELECT storage_format, cluster_id, count(*) AS blocks,
       coalesce(sum(size_bytes), 0)::bigint AS total_bytes,
       count(*) - count(size_bytes) AS null_sizes, count(*) - count(owner_name) AS null_owners,
       count(DISTINCT regexp_replace(path, '[\x00-\x1f]', ' ', 'g')) AS files,
       sum(length(path))::bigint AS path_chars
FROM fs_blocks, (VALUES ('textfile'), ('sequencefile'), ('rcfile'), ('avro')) f(storage_format)
GROUP BY ALL
"""

_MASK_TEMPLATE = r"""CASE WHEN {0} = '' THEN '' ELSE array_to_string([
    CASE WHEN unicode(c) > 65535 THEN c WHEN regexp_matches(c, '\p{{Lu}}') THEN 'X'
         WHEN regexp_matches(c, '\p{{Ll}}') THEN 'x' WHEN regexp_matches(c, '\p{{Nd}}') THEN 'n'
         ELSE c END FOR c IN regexp_extract_all({0}, '(?s).')], '') END"""

REGISTERED_FUNCTION_MASK = f"""
SELECT container_id, {_MASK_TEMPLATE.format("user_name")} AS masked_user,
       {_MASK_TEMPLATE.format("app_id")} AS masked_app
FROM container_allocations
"""

SITE_SECTIONS = r"""
WITH parsed AS (
    SELECT unnest(regexp_extract(url, '^(\w+)://([^/?#:]+)(?::\d+)?([^?#]*)(\?[^#]*)?(#.*)?$',
                                 ['scheme', 'host', 'path', 'query', 'fragment']))
    FROM pages
)
SELECT lower(nullif(host, '')) AS host, nullif(regexp_extract(path, '[^/]+'), '') AS section,
       count(*) AS pages, count(DISTINCT path) FILTER (host != '') AS paths,
       count(*) FILTER (lower(scheme) = 'https') AS secure_pages,
       count(*) FILTER (regexp_matches(query, '[?&]utm_')) AS tracked_pages,
       count(*) FILTER (fragment != '') AS fragment_pages
FROM parsed GROUP BY ALL
"""

SQL_LAPSED_CUSTOMERS = """
WITH lapsed AS (
    SELECT c_custkey, c_name, count(*) AS order_count,
           last(o_orderkey ORDER BY o_orderdate, o_orderkey) AS last_orderkey,
           max(o_orderdate)::date AS last_order_day
    FROM customer JOIN orders ON o_custkey = c_custkey AND o_orderdate IS NOT NULL
    GROUP BY ALL HAVING max(o_orderdate) < TIMESTAMP '2000-08-01'
)
SELECT lapsed.*, count(l_orderkey) AS line_count,
       CASE WHEN bool_or(l_returnflag = 'R') THEN false
            WHEN count(l_returnflag) = count(l_orderkey) THEN true END AS nothing_returned
FROM lapsed LEFT JOIN lineitem ON l_orderkey = last_orderkey GROUP BY ALL
"""

SPLIT_PAGE_URLS = rf"""
WITH split AS (
    SELECT page_id, regexp_extract(url,
        '^([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#]*?)(?::(\d{{1,5}}))?' ||
        '(/[^?#]*)?(\?[^#]*)?(#.*)?$', ['s', 'h', 'n', 'p', 'q', 'f']) AS u
    FROM pages WHERE NOT regexp_matches(url, '[\x00-\x20\x7f]')
)
SELECT page_id, u IS NOT NULL AS valid, lower(u.s) AS scheme,
       translate(u.h, '{ascii_uppercase}', '{ascii_lowercase}') AS host,
       try_cast(u.n AS int) AS port, u.p AS path, nullif(u.q, '')[2:] AS query,
       nullif(u.f, '')[2:] AS fragment,
       [x[12:] FOR x IN string_split(query, '&') IF x[:11] = 'utm_source='][1] AS utm_source
FROM pages LEFT JOIN (FROM split WHERE u.h <> '') USING (page_id)
"""
