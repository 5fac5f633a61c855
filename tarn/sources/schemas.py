"""Declared schemas for all input tables. Timestamps are UTC, stored without a time zone."""

SCHEMAS = {
    # Application event log lines; each is expected to be a single JSON object.
    "event_log_lines": "app_id string, file_no int, line_no bigint, line string",
    # Raw output of the three probes that the replication watcher runs on each poll.
    "report_captures": (
        "capture_id bigint, cluster_id bigint, polled_at timestamp_ntz, path string, "
        "admin_text string, fsck_text string, safemode_text string"
    ),
    # Worker nodes, with the memory and cores available to containers.
    "datanodes": (
        "node_id bigint, cluster_id bigint, host string, rack string, state string, "
        "memory_mb bigint, vcores int, labels array<string>, "
        "hardware struct<model: string, disk_gb: bigint>"
    ),
    # Expected every three seconds; heartbeats may arrive late or be duplicated.
    "node_heartbeats": (
        "node_id bigint, cluster_id bigint, sent_at timestamp_ntz, received_at timestamp_ntz, "
        "used_bytes bigint, capacity_bytes bigint, transfers int"
    ),
    # Expected blocks, followed by the replicas that the nodes report.
    "fs_blocks": (
        "block_id bigint, cluster_id bigint, path string, block_index int, size_bytes bigint, "
        "target_replicas int, owner_name string, modified_at timestamp_ntz"
    ),
    "block_replicas": (
        "block_id bigint, node_id bigint, replica_bytes bigint, reported_at timestamp_ntz"
    ),
    # One row per container. started_at is null if never allocated; ended_at is null while running.
    "container_allocations": (
        "container_id bigint, cluster_id bigint, app_id string, queue string, user_name string, "
        "is_master boolean, node_id bigint, requested_at timestamp_ntz, "
        "started_at timestamp_ntz, ended_at timestamp_ntz, memory_mb bigint, vcores int, "
        "peak_memory_mb bigint, exit_code int, tags array<string>, diagnostics string"
    ),
    # Text log lines, and lines of the CSV files landed in the raw zone.
    "log_lines": "log_file string, line_no bigint, app_id string, logger string, line string",
    "landed_trades": "file_name string, line_no bigint, landed_at timestamp_ntz, line string",
    # Change log of the warehouse's partition catalog.
    "catalog_history": (
        "entry_id bigint, commit_version bigint, committed_at timestamp_ntz, op string, "
        "table_name string, partition_name string, row_count bigint, total_bytes bigint, "
        "owner_name string"
    ),
    # A mutable table and its change data capture (CDC) feed.
    "wallets": (
        "wallet_id bigint, asset string, balance decimal(20,8), status string, note string, "
        "updated_at timestamp_ntz"
    ),
    "wallet_feed": (
        "change_id bigint, wallet_id bigint, op string, changed_at timestamp_ntz, asset string, "
        "balance decimal(20,8), status string, note string, tier int"
    ),
    # User datasets in the data lake: sales, click events, documents, web pages and embeddings.
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": (
        "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string"
    ),
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
        "l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
        "l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz"
    ),
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, "
        "props string"
    ),
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
