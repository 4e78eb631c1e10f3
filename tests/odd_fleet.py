"""Generate a small random fleet dataset that enforces only the tables' key and not-null constraints.

Values are sampled from small pools to produce ties, dangling references, duplicate list entries, cycles
and time range boundary values. All text, including the malformed command output, is synthetic test data.
"""

import random
from datetime import datetime, timedelta

import pyarrow as pa

from fleetvitals.plans.defaults import WATCHED_STATEMENT
from fleetvitals.sources import schemas
from tests.support import ROW_DEFAULTS, arrow_schema, at

MICROSECOND = timedelta(microseconds=1)
# This local time does not exist in the United States because of the daylight saving time transition.
DST_GAP_TIME = datetime(2025, 3, 9, 2, 30, 0, 250_000)
BOUNDARY_TIMES = [
    datetime(2025, 3, 4),
    datetime(2025, 3, 4, 12),
    datetime(2025, 3, 8),
    datetime(2025, 3, 8, 12),
    at(),
]
TIMES = [
    datetime(2025, 3, 1, 23, 59, 59),
    DST_GAP_TIME,
    at(days=2),
    *(ts + n * MICROSECOND for ts in BOUNDARY_TIMES for n in (-1, 0, 1)),
]
TEXTS = [
    "",
    " ",
    "a",
    "A",
    "b ",
    "x (P003)",
    'p|"q"\r\nr\\',
    "<Größe & 😀>" * 9,
    "\uff5e",
    "\U0001f600",
    "#1\r",
]
NUMBERS = [
    -3,
    0,
    0,
    1,
    2,
    7,
    8,
    5_000,
    15_000,
    524_288,
    1_005_000,
    3_145_728,
    90_000_001,
]
FLAGS = ["YES", "YES", "NO", "NO", "yes"]
CONTAINERS = ["CDB$ROOT", "APP", "APP", "APP", "ä|/x ", ""]
HOSTS = [
    "alpha",
    "Alpha.lab",
    "alpha.lab.example",
    "beta",
    ".lab",
    "gamma",
    "delta",
    "épsilon",
    "zeta",
    "eta",
]

VALUE_POOLS = {
    "db_id": [1, 1, 1, 2, 3],
    "inst_id instance_number blocking_instance qcinst_id thread_no": [
        1,
        1,
        1,
        2,
        2,
        10,
    ],
    "sid blocking_session": range(1, 26),
    "serial_no session_stamp set_stamp set_count group_no indx line_no con_id partition_position": [
        1,
        1,
        2,
        3,
    ],
    "sql_child_number child_number incremental_level": [0, 0, 1],
    "statistic_no dest_id": [1, 1, 2, 2, 3],
    "sample_ts": [DST_GAP_TIME, at(-120), at(), at(15), at(30) + MICROSECOND, at(840)],
    "saddr paddr addr": [f"A{n}" for n in range(8)],
    "con_name containers.name": CONTAINERS,
    "dbid con_dbid": [10, 10, 11],
    "snap_id": range(1, 50),
    "task_name": [
        f"ADDM:{dbid}_{instance_prefix}{snap_id}"
        for dbid in (10, 11)
        for instance_prefix in ("", "1_", "2_")
        for snap_id in (31, 32, 33)
    ],
    "sql_id": [WATCHED_STATEMENT, WATCHED_STATEMENT, "q1", "Q1", ""],
    "plan_hash_value": [0, 1, 2, 3],
    "plan_source": ["CURSOR", "HISTORY", "HISTORY", "OTHER"],
    "operation": ["TABLE ACCESS FULL", "INDEX RANGE SCAN"],
    "owner object_owner job_name object_name tablespace_name event": [
        "SHOP",
        "SHOP",
        "shop",
        "Ö |\n",
    ],
    "object_type": ["TABLE", "TABLE", "TABLE PARTITION", "TABLE SUBPARTITION", "VIEW"],
    "object_id log_id sequence_no": [*range(60), *range(16_370, 16_400), 10**12],
    "session_recid": range(40),
    "username": ["SYS", "DBSNMP", "app", "app", "a_user_with_a_very_löng_name", ""],
    "session_samples.status": ["ACTIVE", "ACTIVE", "ACTIVE", "INACTIVE", "active"],
    "session_samples.command": [0, 3, 47, 63, -1],
    "wait_class": ["Idle", "idle", "User I/O", "Commit", ""],
    "view_name": [
        "process",
        "sesstat",
        "sesstat",
        "transaction",
        "sort_usage",
        "px_session",
        "other",
    ],
    "stat_names.name": [
        "CPU used by this session",
        "CPU used by this session",
        "IPC CPU used by this session",
        "cpu",
    ],
    "init_params.name": ["db_block_size", "db_block_size", "open_cursors"],
    "value": ["8192", "8192", "131072", "8k", "8192\n", "1234567890", ""],
    "ksppinm": ["_hidden", "_", "open", "x_"],
    "ksppiflg": [0, 256, 65_536, 131_072, 196_864, -1],
    "modified": [
        *(
            "28-OCT-2024 08:25:35",
            "09-mAr-2025 02:30:00",
            "29-Feb-2023 00:00:00",
            "28-OCT-2024 24:00:00",
        ),
        *(
            "8-OCT-2024 08:25:35",
            "28-OKT-2024 08:25:35",
            "28-OCT-2024 08:25:60",
            "28-OCT-2024 08:25:35\n",
        ),
    ],
    "db_unique_name": ["shop_a", "SHOP_A", "mill"],
    "database_role open_mode log_mode flashback_on": ["A"] * 8 + ["B"],
    "host_name": HOSTS,
    "state": ["SCHEDULED", "RUNNING", "DISABLED", "SUCCEEDED"],
    "contents": ["PERMANENT", "PERMANENT", "UNDO", "TEMPORARY"],
    "extent_management": ["LOCAL", "LOCAL", "DICTIONARY"],
    "block_size": [0, 8192, 32_768],
    "undo_extents.status": ["EXPIRED", "ACTIVE", "expired"],
    "autoextensible archived applied stale_stats controlfile_included input_file_scan_only": FLAGS,
    "backup_type": ["D", "D", "I", "L"],
    "input_type": ["DB FULL", "DB INCR", "ARCHIVELOG", "SPFILE"],
    "backup_jobs.status": [
        "COMPLETED",
        "COMPLETED WITH WARNINGS",
        "FAILED",
        "FAILED",
        "RUNNING",
    ],
    "job_runs.status": ["FAILED", "FAILED", "FAILED", "SUCCEEDED", "STOPPED"],
    "schema_objects.status": ["VALID", "INVALID", "invalid"],
    "additional_info": [
        "ORA-00001: a|b\r\nORA-06512 ORA-00001",
        " xORA-06512\n",
        "ORA-123456 ora-00001",
        *TEXTS[:3],
    ],
    "repeat_interval": [
        *(
            "FREQ=MINUTELY;INTERVAL=999",
            "FREQ=HOURLY",
            "FREQ=HOURLY;INTERVAL=12",
            "FREQ=DAILY",
            "FREQ=WEEKLY",
        ),
        *(
            "FREQ=MINUTELY",
            "FREQ=HOURLY;INTERVAL=01",
            "FREQ=DAILY\n",
            "freq=daily",
            "FREQ=DAILY;BYHOUR=2",
            "",
        ),
    ],
    "report": [
        "Finding 1 (40% of activity)\r\n  Statement 0123456789abc is slow \r\n Advice: tune <it>\r\n"
        * 2,
        "Finding 2 (007% of activity)\nstatement 0123456789abcd, statement ABCDEFGHIJKLM\nAdvice: ",
        " Finding 1 (5% of activity)\nFinding 2 (6% of activity)\nGröße\nAdvice:  😀",
        "Finding 3 (9% of activity)\nGröße\nAdvice:  \uff5e\nFinding 4 (1% of activity)",
        *("Finding 1 (5% of activity)\n \nlate", "\tFinding 1 (5% of activity)\nx"),
        *("Finding 1 (1234567890% of activity)\nx", *TEXTS[:4]),
    ],
    "sql_fulltext": [
        *(
            "SELECT 1 FROM t1 WHERE a = 'x''y'",
            " select\t23 from T1 where a = ''\n",
            "ÄB :1 $2 #3 _4 5.6 'a'7 'open",
        ),
        *("äb :1 $2 #3 _4 5.6 'a'7 'open", "''" * 4000, "😀" * 80),
    ],
}
VALUE_POOL_BY_COLUMN = {
    column: list(values)
    for columns, values in VALUE_POOLS.items()
    for column in columns.split()
}

OUTPUT_LINES = {
    "df -h": [
        *(
            "Filesystem Size Used Avail Use% Mounted on",
            "Filesystem 1G 1G 0 99% /named",
            "df: /gone: Stale handle",
        ),
        *(
            "/dev/a 1.5T 7.1G 512 80% /a",
            "/dev/a2 9P 1K 2M 100% /a",
            " /dev/b\t- 1. .5G 079%  /b  c\t",
            "/dev/wrapped",
        ),
        *(
            "   1G 1G 0 99% /wrapped",
            "/dev/c 1G 1G 0 95% /mnt/tmpfs",
            "cdrom 1 1 0 100% /d",
            "/dev/e 1 1 0 1000% /e",
        ),
        *(
            "/dev/f 1g 1E 0 99% ",
            "/dev/g 3G 2G 1G 81% /ü\u2028x",
            "/dev/h 1 1 1 ٩٩% /h",
            "",
        ),
    ],
    "cat /etc/oratab": [
        "shop_a:/u01:Y",
        "MILL",
        "+ASM1:/grid:N",
        "# note",
        " x:/y",
        ",x:/y",
        "old ::N",
        "é:/z",
        "",
    ],
    "srvctl config database -db SHOP_A": [
        *(
            "Database instances: s1, s2,,s4",
            "Database instance: solo",
            "Database instances: ",
            "Database instances:x",
        ),
        *(
            "Configured nodes: alpha, Alpha ,,beta,eta",
            "Configured nodes: ",
            "Configured nodes: beta",
        ),
    ],
    "lscpu": [
        "CPU(s):\t 8",
        "CPU(s):8",
        "CPU(s): many",
        "NUMA CPU(s): 3",
        "Thread(s) per core:  2",
        "Thread(s) per core",
    ],
    "free -h": [
        "Swap:\t0B 1.5K 7i",
        "Mem:  32Gi 1Gi 512",
        "Mem:\nSwap: 2Mi 1GB 3B",
        " Mem: 1G",
    ],
    "uptime": [" 10:00 up 3 days, 2 users", "\tno comma ", ""],
    **dict.fromkeys(
        ["hostname -i", "uname -o", "uname -r", "other"], [" 192.0.2.1\t", "", "\x0bx"]
    ),
}

# Table name -> (number of rows to generate, key columns). A key of None means no uniqueness constraint.
TABLE_SPECS = {
    "session_samples": (2500, schemas.SAMPLE_KEY),
    "session_resources": (2500, None),
    "sql_cursors": (
        300,
        (
            *schemas.CONTAINER_KEY,
            "plan_source",
            "inst_id",
            "sql_id",
            "child_number",
            "plan_hash_value",
        ),
    ),
    "awr_snapshots": (1500, schemas.SNAPSHOT_KEY),
    "awr_sqlstats": (3000, schemas.STATEMENT_INTERVAL_KEY),
    "database_polls": (120, schemas.CATALOG_POLL_KEY),
    "tablespace_polls": (400, schemas.TABLESPACE_POLL_KEY),
    "archived_logs": (700, None),
    "backup_jobs": (300, (*schemas.BACKUP_JOB_KEY, "collected_at")),
    "job_runs": (900, schemas.JOB_RUN_KEY),
    "schema_objects": (400, (*schemas.CONTAINER_KEY, "object_id")),
    "host_outputs": (500, ("host_name", "captured_at", "command")),
}
TABLES_WITHOUT_DUPLICATES = ("sql_cursors", "schema_objects")


def _random_value(
    rng: random.Random,
    parent: str,
    name: str,
    data_type: pa.DataType,
    nullable: bool = True,
) -> object:
    if nullable and rng.random() < (0.04 if pa.types.is_list(data_type) else 0.1):
        return None
    if pa.types.is_list(data_type):
        entries = [
            _random_value(rng, parent, name, data_type.value_type, False)
            for _ in range(rng.choice([0, 1, 3, 5, 8, 8]))
        ]
        return entries + entries[: rng.randrange(2)]
    if pa.types.is_struct(data_type):
        return {
            field.name: _random_value(rng, name, field.name, field.type)
            for field in data_type
        }
    default_pool = (
        TEXTS
        if pa.types.is_string(data_type)
        else TIMES if pa.types.is_timestamp(data_type) else NUMBERS
    )
    return rng.choice(
        VALUE_POOL_BY_COLUMN.get(f"{parent}.{name}")
        or VALUE_POOL_BY_COLUMN.get(name)
        or default_pool
    )


def _random_row(rng: random.Random, table: str) -> dict:
    row = {
        f.name: _random_value(
            rng, table, f.name, f.type, f.name not in ROW_DEFAULTS[table]
        )
        for f in arrow_schema(table)
    }
    if table == "session_samples" and rng.random() < 0.3:
        row["blocking_session"] = None
    if table == "awr_snapshots":
        # Snapshots are roughly hourly, but their end times do not always follow snap_id order.
        end_time = datetime(2025, 3, 9) + timedelta(
            hours=row["snap_id"], seconds=rng.choice([0, 0, -1, 40, 5000])
        )
        row |= {
            "end_interval_time": end_time,
            "begin_interval_time": end_time - timedelta(minutes=rng.choice([5, 60])),
        }
    if table in ("database_polls", "backup_jobs") and rng.random() < 0.6:
        row["db_id"] = rng.randrange(2, 30)
    if table == "database_polls" and row["db_id"] == 1:
        row["stat_names"] = [
            *(row["stat_names"] or []),
            {"statistic_no": 1, "name": "CPU used by this session"},
        ]
    if table == "database_polls" and row["db_id"] > 6:
        for instance in row["instances"] or []:
            instance["host_name"] = f"node{rng.randrange(200)}"
    if table == "host_outputs":
        row["command"] = rng.choice([*OUTPUT_LINES, "df -h", "df -h"])
        text = rng.choice(["\n", "\r\n"]).join(
            rng.choices(OUTPUT_LINES[row["command"]], k=rng.randrange(9))
        )
        row["output_text"] = None if row["output_text"] is None else text
    return row


def generate_edge_case_fleet(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    fleet = {}
    for table, (num_rows, key_columns) in TABLE_SPECS.items():
        rows = [_random_row(rng, table) for _ in range(num_rows)]
        if key_columns:
            rows = list(
                {
                    tuple(row[column] for column in key_columns): row for row in rows
                }.values()
            )
        if table not in TABLES_WITHOUT_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 3)
        fleet[table] = rng.sample(rows, len(rows))
    return fleet
