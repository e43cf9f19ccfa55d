"""Write a dirty copy of a snapshot, with synthetic nulls, duplicates, ties and edge-case values for testing."""

import re

from tests.support import connect_duckdb
from tideline.sources.tables import SCHEMAS

TABLES_WITH_DUPLICATES = ("wagers", "ad_impressions", "lineitem", "events")

# Rows left unmodified: those linking the arcade database's tables to their partition functions, and its future boundaries.
PROTECTED_ROW_FILTERS = {
    "retention_policies": "lower(db_name) = 'arcade'",
    "catalog_tables": "lower(db_name) = 'arcade'",
    "partition_slots": """function_id IN (SELECT function_id FROM partition_functions WHERE db_name = 'arcade')
        AND coalesce(boundary_time >= '2024-07-01', true)""",
}

# Replacement SQL expressions by table and column. ``dice`` is a placeholder for a deterministic hash bucket (0-99) per row and column.
EDGE_CASE_VALUES = {
    "wagers": {
        "placed_at": """CASE WHEN dice < 2 THEN TIMESTAMP '2024-03-10 02:30:00'
            WHEN dice < 4 THEN date_trunc('day', placed_at) - INTERVAL 1 MICROSECOND
            WHEN dice < 5 THEN TIMESTAMP '1900-01-01' ELSE placed_at END""",
        "wager_id": "if(dice < 10, 7, wager_id)",
    },
    "play_sessions": {
        "started_at": "if(dice < 5, TIMESTAMP '2024-01-31 02:30:00', started_at)",
        "ended_at": "if(dice < 10, started_at + INTERVAL 1 MONTH * (dice % 3), ended_at)",
    },
    "ad_impressions": {
        "time_key": "if(dice < 4, [-20240, 175212, 999912312359, 2 ** 62][dice + 1], time_key)"
    },
    "wager_feed": {
        "placed_text": """CASE dice WHEN 0 THEN placed_text || chr(10) WHEN 1 THEN '2024-03-10 02:30:00'
            WHEN 2 THEN '2024-01-01 23:59:60' WHEN 3 THEN '2024-01-01 10:00:00Z' ELSE placed_text END""",
        "stake_text": "if(dice < 5, ['1e3', '+1', '1.', '٣', '999999999999999.9999'][dice + 1], stake_text)",
        "game_code": "if(dice < 2, repeat('🎲', 24 + dice), game_code)",
        "received_at": "if(dice < 30, date_trunc('day', received_at), received_at)",
    },
    "retention_policies": {
        "db_name": "if(dice < 30, upper(db_name), db_name)",
        "days_to_keep_data": "if(dice < 8, dice - 6, days_to_keep_data)",
        "num_future_partitions": "if(dice < 10, [-1, 100][dice % 2 + 1], num_future_partitions)",
        "insert_time": "if(dice < 20, TIMESTAMP '2024-06-25 09:00:00' + to_days(dice), insert_time)",
    },
    "partition_slots": {
        "boundary_time": "if(dice < 5, date_trunc('week', boundary_time), boundary_time)",
        "boundary_int": "CASE WHEN dice < 3 THEN boundary_int // 100 WHEN dice < 6 THEN 7 ELSE boundary_int END",
    },
    "catalog_columns": {
        "column_name": "if(dice < 10, upper(column_name), column_name)"
    },
    "partition_sizes": {"row_total": "if(dice < 5, 0, row_total)"},
    "maintenance_log": {
        "insert_time": "if(dice < 20, date_trunc('hour', insert_time), insert_time)",
        "db_name": "if(log_id % 3 = 0, 'ARCADE', db_name)",
        "function_name": "if(log_id % 3 = 0, 'pf_Ads', function_name)",
    },
}


def write_dirty_dataset(source_dir, target_dir, seed=0):
    connection = connect_duckdb(source_dir)
    for table, schema in SCHEMAS.items():
        select_exprs = []
        for name, dtype, *_ in connection.sql(f"DESCRIBE {table}").fetchall():
            expr = EDGE_CASE_VALUES.get(table, {}).get(name, name)
            if not re.search(rf"\b{name} \S+ NOT NULL", schema):
                expr = f"if(dice >= 97, NULL, {expr})"
            expr = expr.replace(
                "dice", f"(hash(concat(row_no, '{name}{seed}')) % 100)::INT"
            )
            select_exprs.append(
                f"if({PROTECTED_ROW_FILTERS.get(table, 'false')}, {name}, {expr})::{dtype} AS {name}"
            )
        query = f"SELECT row_no, {', '.join(select_exprs)} FROM (SELECT *, row_number() OVER () AS row_no FROM {table})"
        duplicate_filter = (
            "row_no % 20 = 0" if table in TABLES_WITH_DUPLICATES else "false"
        )
        connection.sql(
            f"WITH rough AS ({query}) SELECT * EXCLUDE (row_no) FROM (FROM rough UNION ALL FROM rough WHERE {duplicate_filter})"
        ).write_parquet(f"{target_dir}/{table}.parquet")
