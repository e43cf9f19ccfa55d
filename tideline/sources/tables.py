"""Input tables and their explicit schemas. Schemas are never inferred from files."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # Policies, catalog and audit log.
    "retention_policies": """
        policy_id bigint NOT NULL, insert_time timestamp_ntz NOT NULL, db_name string NOT NULL,
        function_name string NOT NULL, days_to_keep_data int NOT NULL,
        num_future_partitions int NOT NULL, boundary_unit string NOT NULL,
        is_active boolean NOT NULL, is_merge boolean NOT NULL, is_split boolean NOT NULL,
        is_archive boolean NOT NULL, archive_path string, create_staging boolean NOT NULL,
        create_file_group boolean NOT NULL, file_group_path string""",
    "partition_functions": """
        function_id bigint NOT NULL, db_name string NOT NULL, function_name string NOT NULL,
        scheme_name string, key_type string NOT NULL""",
    "partition_slots": """
        function_id bigint NOT NULL, partition_number int NOT NULL, boundary_time timestamp_ntz,
        boundary_int bigint, file_group_id bigint NOT NULL""",
    "catalog_tables": """
        table_id bigint NOT NULL, db_name string NOT NULL, schema_name string NOT NULL,
        table_name string NOT NULL, function_id bigint, key_column string,
        is_system boolean NOT NULL""",
    "catalog_columns": """
        table_id bigint NOT NULL, column_no int NOT NULL, column_name string NOT NULL,
        data_type string NOT NULL, max_length int, num_precision int, num_scale int,
        is_nullable boolean NOT NULL, default_text string, computed_text string,
        is_identity boolean NOT NULL, key_ordinal int, is_descending boolean""",
    "partition_sizes": """
        table_id bigint NOT NULL, index_no int NOT NULL, partition_number int NOT NULL,
        row_total bigint NOT NULL, in_row_pages bigint NOT NULL, lob_pages bigint NOT NULL,
        compression_kind string NOT NULL""",
    "data_files": """
        file_id bigint NOT NULL, file_group_id bigint NOT NULL, db_name string NOT NULL,
        file_group string NOT NULL, data_file string NOT NULL, physical_name string NOT NULL,
        size_pages bigint NOT NULL, used_pages bigint""",
    "maintenance_log": """
        log_id bigint NOT NULL, insert_time timestamp_ntz NOT NULL, step_name string,
        db_name string, schema_name string, table_name string, function_name string,
        scheme_name string, file_group string, data_file string, physical_name string,
        partition_number int, boundary_time timestamp_ntz, row_total bigint, size_mb int,
        error_xml string, command_text string""",
    # User tables.
    "wagers": """
        wager_id bigint NOT NULL, placed_at timestamp_ntz, loaded_at timestamp_ntz NOT NULL,
        player_id bigint NOT NULL, session_id bigint, game_code string,
        stake decimal(19,4) NOT NULL, payout decimal(19,4), channel string NOT NULL,
        remark string""",
    "play_sessions": """
        session_id bigint NOT NULL, player_id bigint NOT NULL, started_at timestamp_ntz NOT NULL,
        ended_at timestamp_ntz, device struct<platform: string, app_version: string>,
        tags array<string>, latency_ms double, client_state binary""",
    "ad_impressions": """
        impression_id bigint NOT NULL, time_key bigint, placement_id bigint NOT NULL,
        player_id bigint, visible_ms int, charge decimal(19,4)""",
    "wager_feed": """
        feed_id bigint NOT NULL, received_at timestamp_ntz NOT NULL, wager_id bigint,
        player_id bigint, placed_text string, game_code string, stake_text string,
        payout_text string, remark string""",
    "orders": """
        o_orderkey bigint NOT NULL, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
    "lineitem": """
        l_orderkey bigint NOT NULL, l_partkey bigint, l_suppkey bigint, l_linenumber int,
        l_quantity double, l_extendedprice double, l_discount double, l_tax double,
        l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz""",
    "events": """
        event_id bigint NOT NULL, ts timestamp_ntz, user_id bigint, event_type string,
        value double, props string""",
}


class KeyedTable(NamedTuple):
    """A named DataFrame and its partition key, which is None for an unpartitioned side table."""

    name: str
    rows: DataFrame
    key: str | None = None


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, either a single file or a folder, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
