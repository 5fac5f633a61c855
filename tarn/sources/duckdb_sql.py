"""DuckDB reference queries that define the expected result of each round trip in the tests."""

CSV_ROUND_TRIP = "SELECT * FROM wallets"

ORC_ROUND_TRIP = "SELECT * FROM fs_blocks"

JSON_ROUND_TRIP = """
SELECT container_id, requested_at, memory_mb, vcores, len(tags)::int AS tag_count,
       CASE WHEN len(tags) = 0 THEN ''
            ELSE array_to_string([coalesce(tag, '?') FOR tag IN tags], '|') END AS tag_text,
       diagnostics
FROM container_allocations
"""

XML_ROUND_TRIP = """
SELECT node_id, nullif(trim(host, ' '), '') AS host, nullif(trim(rack, ' '), '') AS rack,
       nullif(trim(hardware.model, ' '), '') AS model, hardware.disk_gb AS disk_gb,
       nullif(array_to_string([trim(l, ' ') FOR l IN labels IF trim(l, ' ') <> ''], '|'), '')
           AS label_text
FROM datanodes
"""

DATABASE_ROUND_TRIP = """
SELECT container_id, cluster_id, node_id, queue, memory_mb FROM container_allocations
"""
