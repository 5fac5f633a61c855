"""Build copies of the test tables with skewed keys, microsecond jitter and edge-case strings.

All added rows and strings are synthetic test data.
"""

import json
from pathlib import Path

import duckdb

EDGE_CASE_TEXTS = [
    "",
    " ",
    " padded ",
    "\\N",
    "NULL",
    'say "hi", twice\\',
    "two\nlines",
    "carriage\rreturn\r\n",
    "\ttabbed\t",
    "#hash",
    "<a href='x'>&amp;]]>",
    "Ǆé市場٣😀",
]
EDGE_CASE_PATHS = [
    "/",
    "//a//b/",
    "bare",
    "/datasets",
    "/datasets/cryptodb2/x.",
    "/a\tb\\c/.hid",
    "/0/00",
]
EDGE_CASE_REPORTS = [
    (
        "UNDER REPLICATED blocks:\t7 \r\nLive datanodes (02):",
        "Under-replicated blocks:3 (1 %)",
    ),
    (
        "Under replicated blocks:7\nUnder replicated: 9",
        "Under-replicated blocks: 3 (1.5 %",
    ),
    (
        "Live datanodes (x)\nLive datanodes (3)\nDead datanodes (1)",
        "under-replicated blocks: 1 (1 %)",
    ),
    ("Under replicated 99999999999999999999\nLive datanodes (0)\nDead datanodes (", ""),
    ("Under replicated ٣\nUnder replicated 4", "Under-replicated blocks: 1 (2,5 %)"),
]
EDGE_CASE_LOG_LINES = [
    "\tat before.the.First(Header.java:1)",
    "",
    "25/03/09 02:30:00 ERROR Clock: skipped by daylight saving",
    "25/03/09 02:30:00 FATAL Empty: ",
    "25/03/09 02:30:00 ERROR NoSpace:",
    "25/03/09 02:30:60 ERROR Clock: no such second",
    "00/02/29 00:00:00 ERROR Leap:  Two  SPACES /a/1 x/2 É9\tz\nnext",
    "25/03/09 02:30:00 ERROR Two Words: no",
]
EDGE_CASE_TRADES = [
    " 007 , xé ,2025-03-09 02:30:00.000, 0.00000001 ,9999999999.99999999, SeLL ",
    "7,x,2025-03-09 02:30:00.001,1,1,buy",
    "8,x,2025-02-29 00:00:00.000,1,1,buy",
    "9,x,2025-03-01 00:00:00.000,1.,1,buy",
    "10,x,2025-03-01 00:00:00.000,0.0,1,buy",
    "11,x,2025-03-01 00:00:00.000,1,1,buy\n",
    "12,x,2025-03-01 00:00:00.000,1,1,buy,",
    "+13,x,2025-03-01 00:00:00.000,1e3,1,buy",
    "14,x,1969-12-31 23:59:59.999,1,1,buy",
    "   ",
]


def _event(event_type: str, **fields) -> str:
    payload = {name.replace("_", " "): value for name, value in fields.items()}
    return json.dumps({"Event": f"SparkListener{event_type}", **payload})


def _make_edge_case_events() -> list[str]:
    start = _event("JobStart", Job_ID=1, Submission_Time=1741487400000)
    malformed = [
        start[:-1],
        start + "}",
        start + " x",
        start * 2,
        f"{start},{start}",
        f"[{start}]",
    ]
    lines = [
        *[line.replace('"Job ID": 1', '"Job ID": 9') for line in malformed],
        start.replace('"', "'"),
        '{"Event":"SparkListenerJobStart","Job ID":8,"Properties":{"a":tru},"x":1}',
        '{"Event":5,"time":1}',
        '{"Event":{"a":1}}',
        f"  {start} ",
        '{"Event":"SparkListener\\u004aobEnd","Job ID":1,"Completion Time":1741487460000}',
        _event("JobStart", Job_ID="2", Submission_Time=5),
        _event("JobStart", Job_ID=3, Submission_Time=1.5, Stage_IDs=7, time=-1),
        _event("JobEnd", Job_ID=3, Job_Result="flat"),
        _event(
            "TaskEnd",
            Stage_ID=0,
            Task_Info={"Launch Time": "x", "Task ID": 40000, "Failed": 1},
        ),
        _event(
            "TaskEnd", Task_Metrics=[1], Task_Info={"Task ID": -1, "Executor ID": ""}
        ),
        _event("EnvironmentUpdate", Spark_Properties={"spark.driver.memory": " 512M "}),
        '{"Event":"a.b.","say \\"x\\"":"5","":[],"n":-1e9,"t":false,"path":"c:\\\\"}',
    ]
    # Add a stage dependency chain that spans several blocks of the path search.
    for stage_id in range(0, 60_000, 500):
        info = {
            "Stage ID": stage_id,
            "Parent IDs": [stage_id - 500, stage_id - 1500, stage_id + 500, None],
        }
        times = {"Submission Time": 9, "Completion Time": stage_id % 37}
        lines.append(_event("StageCompleted", Stage_Info={**info, **times}))
    # Add a long table lineage chain, a back edge, and a cycle unreachable from any source table.
    chain = [(f"t{n}", f"t{n + 1}") for n in range(40)]
    for source_table, target_table in [
        *chain,
        ("t30", "t5"),
        ("r1", "r2"),
        ("r2", "r1"),
    ]:
        plan = f"InsertIntoHiveTable {target_table}\n+- Scan parquet {source_table}"
        lines.append(_event("SQLExecutionStart", physicalPlanDescription=plan))
    return lines


def _skew_expr(column: str, hash_key: str) -> str:
    return f"if(hash({hash_key}) % 3 = 0, min({column}) OVER (), {column}) AS {column}"


def _jitter_expr(column: str, hash_key: str) -> str:
    return f"{column} + to_microseconds((hash({hash_key}, {column}) % 3 * 333)::int) AS {column}"


def _edge_case_expr(column: str, hash_key: str, values_expr: str = "$texts") -> str:
    replacement = f"{values_expr}[(hash({hash_key}, 1) % len({values_expr}))::int + 1]"
    return (
        f"if(hash({hash_key}, '{column}') % 8 = 0, {replacement}, {column}) AS {column}"
    )


_NON_FINITE_VALUES = "['nan', 'inf', '-inf', NULL]::double[]"
_REWRITE_SQL_BY_TABLE = {
    "container_allocations": f"""
        SELECT * REPLACE (
            {_skew_expr("cluster_id", "container_id")}, {_skew_expr("node_id", "container_id")},
            {_skew_expr("app_id", "container_id, 2")}, {_edge_case_expr("queue", "container_id")},
            {_edge_case_expr("user_name", "container_id")}, {_edge_case_expr("diagnostics", "container_id")},
            {_jitter_expr("requested_at", "cluster_id")}, {_jitter_expr("started_at", "container_id")},
            {_jitter_expr("ended_at", "container_id")})
        FROM (SELECT * REPLACE (
                  if(container_id % 5 = 0, TIMESTAMP '2025-03-09 02:30:00'
                     + to_minutes(container_id % 4 * 30), requested_at) AS requested_at,
                  if(container_id % 10 = 0, TIMESTAMP '2025-03-09 02:31:00', started_at)
                     AS started_at,
                  if(container_id % 10 = 0, TIMESTAMP '2025-03-09 02:31:00'
                     + to_seconds(container_id % 7 * 1740), ended_at) AS ended_at)
              FROM source)""",
    "node_heartbeats": f"""
        WITH moved AS (
            SELECT DISTINCT ON (node_id, sent_at, received_at) * FROM (
                SELECT * REPLACE ({_skew_expr("node_id", "sent_at")}, {_jitter_expr("sent_at", "node_id")})
                FROM source)
        ), edges AS (
            SELECT unnest([1, 2]) AS node_id, 1 AS cluster_id, max(received_at) AS received_at,
                   max(sent_at) - to_microseconds(90000000 + unnest([0, 1])) AS sent_at FROM moved
        )
        SELECT * FROM moved UNION ALL SELECT * FROM moved WHERE hash(sent_at) % 9 = 0
        UNION ALL BY NAME SELECT * FROM edges""",
    "report_captures": f"""
        SELECT * REPLACE ({_skew_expr("cluster_id", "capture_id")},
            {_edge_case_expr("admin_text", "capture_id", "[r[1] FOR r IN $reports]")},
            {_edge_case_expr("fsck_text", "capture_id", "[r[2] FOR r IN $reports]")},
            if(capture_id % 7 = 0, TIMESTAMP '2025-03-09 02:31:00.5', polled_at) AS polled_at)
        FROM source""",
    "datanodes": f"""
        SELECT * REPLACE ({_edge_case_expr("rack", "node_id")},
                          if(node_id % 4 = 0, $texts || [NULL], labels) AS labels) FROM source""",
    "fs_blocks": f"""
        SELECT * REPLACE ({_skew_expr("cluster_id", "path")}, {_edge_case_expr("path", "block_id", "$paths")},
            {_edge_case_expr("owner_name", "block_id")}, {_jitter_expr("modified_at", "block_id")})
        FROM source""",
    "block_replicas": f"""
        SELECT * REPLACE ({_skew_expr("node_id", "reported_at")}, {_skew_expr("block_id", "reported_at, 2")})
        FROM source""",
    "wallets": f"""
        SELECT * REPLACE ({_edge_case_expr("note", "wallet_id")}, {_edge_case_expr("asset", "wallet_id")},
                          {_jitter_expr("updated_at", "wallet_id")}) FROM source""",
    "wallet_feed": f"SELECT * REPLACE ({_skew_expr('wallet_id', 'change_id')}) FROM source",
    "catalog_history": f"""
        SELECT * REPLACE (if(hash(entry_id, commit_version) % 9 = 0, 'D', op) AS op) FROM source
        UNION ALL BY NAME
        SELECT 1 AS entry_id, n AS commit_version,
               TIMESTAMP '2025-03-03' + to_hours(n) AS committed_at,
               ['I', 'U', 'U', 'D'][(hash(n) % 4)::int + 1] AS op, n // 7 AS row_count
        FROM range(1000) versions(n)""",
    "log_lines": """
        SELECT * FROM source UNION ALL BY NAME
        SELECT '/logs/long' AS log_file, n * 3 AS line_no, 'parquetry' AS logger,
               $log_lines[if(n BETWEEN 400 AND 1900, 1, n % len($log_lines) + 1)] AS line
        FROM range(2200) lines(n)""",
    "landed_trades": """
        SELECT * FROM source UNION ALL
        SELECT name, generate_subscripts($trades, 1), TIMESTAMP '2025-03-09 02:30:00',
               unnest($trades)
        FROM unnest(['a b+%2F/é.csv', '_x.csv', 'other.CSV']) names(name)""",
    "event_log_lines": """
        SELECT * FROM source UNION ALL
        SELECT 'awkward', 1, generate_subscripts($events, 1), unnest($events)""",
    "embeddings": f"""
        SELECT * REPLACE (CASE vec_id % 9 WHEN 0 THEN embedding[1:vec_id % 4]
            WHEN 1 THEN embedding || [({_NON_FINITE_VALUES})[vec_id % 4 + 1]::float]
            WHEN 2 THEN NULL ELSE embedding END AS embedding) FROM source""",
    "lineitem": f"""
        SELECT * REPLACE ({_skew_expr("l_orderkey", "l_partkey")},
                          {_edge_case_expr("l_discount", "l_suppkey", f"({_NON_FINITE_VALUES})")}) FROM source""",
    "events": f"SELECT * REPLACE ({_edge_case_expr('value', 'event_id', f'({_NON_FINITE_VALUES})')}) FROM source",
}


def write_edge_case_tables(data_dir: str, output_dir: Path) -> None:
    params = {
        "texts": EDGE_CASE_TEXTS,
        "paths": EDGE_CASE_PATHS,
        "reports": [list(report) for report in EDGE_CASE_REPORTS],
        "log_lines": EDGE_CASE_LOG_LINES,
        "trades": EDGE_CASE_TRADES,
        "events": _make_edge_case_events(),
    }
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view("source")
            sql = _REWRITE_SQL_BY_TABLE.get(path.stem, "SELECT * FROM source")
            query_params = {
                name: value for name, value in params.items() if f"${name}" in sql
            }
            connection.execute(
                "CREATE OR REPLACE TABLE rough AS SELECT * FROM source LIMIT 0"
            )
            connection.execute(f"INSERT INTO rough BY NAME {sql}", query_params)
            connection.table("rough").write_parquet(str(output_dir / path.name))
