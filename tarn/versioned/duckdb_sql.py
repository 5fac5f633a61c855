"""DuckDB reference queries used to test edits, merges and time travel."""

_VALUE_COLUMNS = "table_name, partition_name, row_count, total_bytes, owner_name"


def _snapshot_sql(condition: str) -> str:
    return f"""(
    SELECT entry_id, commit_version, {_VALUE_COLUMNS} FROM catalog_history WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY commit_version DESC) = 1
        AND op <> 'D')"""


def _except_sql(left: str, right: str) -> str:
    return f"""(SELECT entry_id, {_VALUE_COLUMNS} FROM {left}
                EXCEPT SELECT entry_id, {_VALUE_COLUMNS} FROM {right})"""


LATEST_CHANGES = """(
    SELECT * FROM wallet_feed
    WHERE wallet_id IS NOT NULL AND changed_at IS NOT NULL AND op IN ('U', 'D')
    QUALIFY row_number() OVER (PARTITION BY wallet_id ORDER BY changed_at DESC, change_id DESC) = 1
)"""

MERGE_WALLET_FEED = f"""
WITH applied AS (
    SELECT * FROM {LATEST_CHANGES} c WHERE NOT EXISTS (
        SELECT 1 FROM wallets w WHERE w.wallet_id = c.wallet_id AND updated_at > changed_at)
)
SELECT * FROM wallets WHERE wallet_id NOT IN (SELECT wallet_id FROM applied)
UNION ALL
SELECT wallet_id, asset, balance, status, note, changed_at FROM applied WHERE op = 'U'
"""

MERGE_FULL_SYNC = """
WITH delivered AS (
    SELECT * FROM wallet_feed WHERE op = 'U' AND wallet_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY wallet_id ORDER BY change_id DESC) = 1
)
SELECT wallet_id, w.asset, d.balance, d.status, 'updated' AS action
FROM wallets w JOIN delivered d USING (wallet_id) WHERE d.status IS DISTINCT FROM 'closed'
UNION ALL
SELECT wallet_id, asset, balance, status, 'inserted'
FROM delivered ANTI JOIN wallets USING (wallet_id) WHERE status IS DISTINCT FROM 'closed'
UNION ALL
SELECT wallet_id, asset, balance, 'dormant', 'dormant'
FROM wallets ANTI JOIN delivered USING (wallet_id) WHERE balance IS DISTINCT FROM 0
"""

UPDATE_ROWS = """
SELECT * FROM wallets WHERE (balance < 0) IS NOT TRUE
UNION ALL
SELECT wallet_id, asset, 0::decimal(20,8), 'frozen', status, updated_at FROM wallets
WHERE balance < 0
"""

DELETE_ROWS = """
SELECT container_id, app_id, ended_at, exit_code FROM container_allocations
WHERE (ended_at < '2025-03-06' AND exit_code = 0) IS NOT TRUE
"""

ENFORCE_ALLOCATION_RULES = """
SELECT container_id, broken = '' AS accepted, nullif(broken, '') AS broken_rules FROM (
    SELECT container_id, concat_ws(',',
        CASE WHEN memory_mb IS NULL OR memory_mb NOT BETWEEN 256 AND 2048 THEN 'memory' END,
        CASE WHEN queue IS NULL OR queue NOT IN ('default', 'spring', 'jupyter') THEN 'queue' END,
        CASE WHEN started_at < requested_at OR ended_at < started_at THEN 'times' END,
        CASE WHEN user_name IS NULL THEN 'user' END,
        CASE WHEN vcores IS NULL OR vcores NOT BETWEEN 1 AND 4 OR vcores > 2 AND queue = 'spring'
             THEN 'vcores' END) AS broken
    FROM container_allocations)
"""

EVOLVE_SCHEMA = """
SELECT DISTINCT wallet_id, change_id, asset, balance, status, note, changed_at AS updated_at, tier
FROM wallet_feed WHERE op = 'U' AND wallet_id IS NOT NULL
UNION ALL BY NAME
SELECT * FROM wallets
"""

SNAPSHOT_AS_OF = f"""
SELECT 'version' AS as_of, * FROM {_snapshot_sql("commit_version <= 20")}
UNION ALL
SELECT 'time', * FROM {_snapshot_sql("committed_at <= '2025-03-08'")}
"""

TABLE_CHANGES = f"""
WITH earlier AS {_snapshot_sql("commit_version <= 12")}, later AS {_snapshot_sql("commit_version <= 36")}
SELECT entry_id, CASE WHEN entry_id IN (SELECT entry_id FROM later) THEN 'update_preimage'
                      ELSE 'delete' END AS change_type, {_VALUE_COLUMNS}
FROM {_except_sql("earlier", "later")}
UNION ALL
SELECT entry_id, CASE WHEN entry_id IN (SELECT entry_id FROM earlier) THEN 'update_postimage'
                      ELSE 'insert' END, {_VALUE_COLUMNS}
FROM {_except_sql("later", "earlier")}
"""

TABLE_HISTORY = """
WITH spans AS (
    SELECT op, commit_version AS since,
           lead(commit_version) OVER (PARTITION BY entry_id ORDER BY commit_version) AS until
    FROM catalog_history
)
SELECT *, (SELECT count(*) FROM spans WHERE op <> 'D' AND since <= commit_version
           AND (until IS NULL OR until > commit_version)) AS live_rows
FROM (SELECT commit_version, max(committed_at) AS committed_at,
             count(*) FILTER (op = 'I') AS inserted, count(*) FILTER (op = 'U') AS updated,
             count(*) FILTER (op = 'D') AS deleted
      FROM catalog_history GROUP BY commit_version)
"""

ENTRY_VALIDITY_PERIODS = f"""
WITH turns AS (
    SELECT * FROM catalog_history WINDOW w AS (PARTITION BY entry_id ORDER BY commit_version)
    QUALIFY op = 'D' OR lag(op, 1, 'D') OVER w = 'D'
         OR lag(json_array({_VALUE_COLUMNS})) OVER w <> json_array({_VALUE_COLUMNS})
)
SELECT entry_id, commit_version AS from_version, lead(commit_version) OVER w AS to_version,
       committed_at AS valid_from, lead(committed_at) OVER w AS valid_to, {_VALUE_COLUMNS}
FROM turns WINDOW w AS (PARTITION BY entry_id ORDER BY commit_version) QUALIFY op <> 'D'
"""

ROLLBACK_TO_VERSION = f"""
WITH wanted AS {_snapshot_sql("commit_version <= 20")}, latest AS {_snapshot_sql("true")},
next AS (SELECT max(commit_version) + 1 AS commit_version FROM catalog_history)
SELECT entry_id, commit_version,
       CASE WHEN entry_id IN (SELECT entry_id FROM latest) THEN 'U' ELSE 'I' END AS op, {_VALUE_COLUMNS}
FROM {_except_sql("wanted", "latest")}, next
UNION ALL BY NAME
SELECT entry_id, next.commit_version, 'D' AS op FROM latest, next
WHERE entry_id NOT IN (SELECT entry_id FROM wanted)
"""

EXPIRE_VERSIONS = f"""
SELECT * FROM catalog_history WHERE commit_version > 30
UNION ALL
SELECT entry_id, 30, (SELECT max(committed_at) FROM catalog_history WHERE commit_version <= 30),
       'I', {_VALUE_COLUMNS}
FROM {_snapshot_sql("commit_version <= 30")}
"""

REFRESH_TOTALS_FROM_CHANGES = f"""
SELECT table_name, count(*) AS entries, coalesce(sum(row_count), 0)::bigint AS row_count,
       coalesce(sum(total_bytes), 0)::bigint AS total_bytes
FROM {_snapshot_sql("true")} GROUP BY table_name
"""
