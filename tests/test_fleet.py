import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import (
    at,
    bag,
    make_catalog,
    column,
    day,
    get_executed_plan,
    make_input_table,
)
from tideline import Boundaries, Catalog, Policy, Unit
from tideline.fleet import capacity, exports, head, structure, tail
from tideline.fleet.packing import pack_ranges
from tideline.fleet.policies import validate_policies
from tideline.fleet.preview import preview_all
from tideline.jobs.registry import DEFAULT_POLICY
from tideline.plans.slide import Slide
from tideline.session import create_small_df

NOW = day(30, hours=12.5)
TABLE_DEFAULTS = {
    "db_name": "db",
    "schema_name": "dbo",
    "table_name": "t",
    "function_id": 0,
    "is_system": False,
}
COUNTER_DEFAULTS = {"table_id": 0, "index_no": 1, "in_row_pages": 0, "lob_pages": 0}


def make_fleet_catalog(spark, slides, file_group_ids=None, **table_overrides):
    """Build a catalog with one partition function, table and policy per slide, using the slide's index as their ID."""
    ids = range(len(slides))
    policies = [
        {
            "policy_id": n,
            "function_name": f"PF{n}",
            "boundary_unit": slide.policy.unit.name.title(),
            "days_to_keep_data": slide.policy.days_to_keep,
            "num_future_partitions": slide.policy.partitions_ahead,
        }
        for n, slide in enumerate(slides)
    ]
    slots = [
        {
            "function_id": n,
            "partition_number": number,
            "boundary_time": slide.boundaries.upper(number),
        }
        | {"file_group_id": file_group_ids and file_group_ids[number - 1]}
        for n, slide in enumerate(slides)
        for number in slide.boundaries.numbers
    ]
    functions = [{"function_id": n, "function_name": f"pf{n}"} for n in ids]
    default_tables = {
        "retention_policies": make_input_table(
            spark, "retention_policies", policies, **DEFAULT_POLICY, db_name="DB"
        ),
        "partition_functions": make_input_table(
            spark, "partition_functions", functions, db_name="db", key_type="Date"
        ),
        "partition_slots": make_input_table(spark, "partition_slots", slots),
        "catalog_tables": make_input_table(
            spark,
            "catalog_tables",
            [{"table_id": n, "function_id": n} for n in ids],
            **TABLE_DEFAULTS,
        ),
    }
    return make_catalog(spark, **default_tables | table_overrides)


def make_slide(boundary_values, unit=Unit.DAY, days=5, ahead=3):
    return Slide(
        Boundaries(boundary_values), Policy("db", "pf", unit, days, ahead), NOW
    )


def random_slide(rng):
    unit = rng.choice(list(Unit))
    first_boundary = unit.start(NOW, -rng.randrange(40)) + timedelta(
        hours=rng.choice([0, 0, 12, -24])
    )
    boundary_values = [
        unit.add(first_boundary, n)
        for n in range(rng.randrange(50))
        if rng.random() > 0.1
    ]
    return make_slide(
        boundary_values + rng.choice([[], [at("2100-01-01")]]),
        unit,
        rng.randrange(99),
        rng.randrange(90),
    )


def test_fleet_plans_match_single_family_plans(spark):
    rng = random.Random(3)
    slides = [random_slide(rng) for _ in range(150)]
    catalog = make_fleet_catalog(spark, slides)

    splits_df = head.plan_splits(catalog, NOW).select(
        "policy_id", "boundary", "cut_partition"
    )
    assert bag(splits_df) == bag(
        (n, boundary, slide.boundaries.number_of(boundary))
        for n, slide in enumerate(slides)
        for boundary in slide.splits
    )
    assert "row_number(), 2, Partial" in get_executed_plan(splits_df)
    counts_df = preview_all(catalog, NOW).outcomes.select(
        "policy_id", "expired_count", "merge_count", "split_count"
    )
    assert bag(counts_df) == bag(
        (n, *map(len, (slide.expired, slide.merges, slide.splits)))
        for n, slide in enumerate(slides)
    )
    expired_df = tail.expired_partitions(catalog, NOW).select(
        "policy_id", "partition_number", "will_merge"
    )
    assert bag(expired_df) == bag(
        (n, number, slide.boundaries.upper(number) in slide.merges)
        for n, slide in enumerate(slides)
        for number in slide.expired
    )
    gaps = head.find_boundary_gaps(catalog, NOW).collect()
    assert bag(
        (n, f"gap in the {zone} from {lo} to {hi}") for n, zone, lo, hi, _ in gaps
    ) == bag(
        (n, remark)
        for n, slide in enumerate(slides)
        for remark in slide.remarks()
        if remark.startswith("gap")
    )


def test_preview_reports_all_failures_and_scans_slots_once(spark, data_dir):
    sample_catalog = Catalog.at(spark, str(data_dir / "sf0.001"))
    unmatched_policies = [
        {"policy_id": -number, "function_name": f"pf{number}"}
        for number in range(10_001)
    ]
    policies_df = make_input_table(
        spark, "retention_policies", unmatched_policies, **DEFAULT_POLICY, db_name="db"
    )
    catalog = make_catalog(
        spark, retention_policies=policies_df, partition_slots=sample_catalog.slots
    )
    outcomes_df, error = preview_all(catalog, NOW)
    assert error.functions == [f"db.pf{number}" for number in reversed(range(10_001))]
    assert get_executed_plan(outcomes_df).count("partition_slots.parquet") == 1


def test_extreme_policy_values_do_not_affect_other_previews(spark):
    slides = [
        make_slide([day(1)], days=2**31 - 1, ahead=2**31 - 1),
        make_slide([day(1)]),
    ]
    counts_df = preview_all(make_fleet_catalog(spark, slides), NOW).outcomes.select(
        "policy_id", "expired_count", "split_count"
    )
    assert bag(counts_df) == bag([(0, 0, 2**31 - 2), (1, 1, 2)])
    assert slides[0].expired == []


def test_staging_table_exclusion_matches_suffix_literally(spark):
    names = ["t_EMPTY", "tNotEmpty", "system"]
    tables = [
        {
            "table_id": n,
            "function_id": n,
            "table_name": name,
            "is_system": name == "system",
        }
        for n, name in enumerate(names)
    ]
    catalog = make_fleet_catalog(
        spark,
        [make_slide([])] * 3,
        catalog_tables=make_input_table(
            spark, "catalog_tables", tables, **TABLE_DEFAULTS
        ),
    )
    assert bag(validate_policies(catalog)) == bag(
        [(0, 0, "no_tables"), (2, 2, "no_tables")]
    )


def test_reclaimable_storage_skips_used_file_groups_and_reserves_newest_free_one(spark):
    files = [
        {"file_id": n, "file_group_id": group_id, "size_pages": 255}
        for n, group_id in enumerate([1, 1, 2, 3, 9])
    ]
    catalog = make_fleet_catalog(
        spark,
        [make_slide([day(1), day(2), day(3)])],
        [1, 2, 3, 3],
        data_files=make_input_table(spark, "data_files", files),
    )
    assert bag(tail.reclaimable_storage(catalog, NOW)) == bag(
        [(0, 1, False, False, 2, 2, 0, 2), (0, 2, True, False, 1, 1, 0, 2)]
    )
    assert column(tail.find_orphaned_storage(catalog), "file_group_id") == [9]


def test_last_completed_partition_may_be_empty(spark):
    counters = [
        {"partition_number": n, "row_total": row_count}
        for n, row_count in enumerate([5, 0, 7, 0], 1)
    ]
    counters.append({"partition_number": 9, "row_total": 1, "index_no": 2})
    sizes_df = make_input_table(spark, "partition_sizes", counters, **COUNTER_DEFAULTS)
    catalog = make_fleet_catalog(spark, [make_slide([])] * 2, partition_sizes=sizes_df)
    assert bag(capacity.get_last_partition_sizes(catalog)) == bag(
        [(0, "t", 3, 2, 0, 64), (1, "t", None, None, 0, 64)]
    )


def test_median_partition_size_is_exact(spark):
    rng = random.Random(4)
    sizes_by_table = [
        [rng.choice([1, 2, 2, 3, 50, 999]) for _ in range(count)]
        for count in range(1, 40)
    ]
    counters = [
        {"table_id": table_id, "partition_number": number, "row_total": row_count}
        for table_id, sizes in enumerate(sizes_by_table)
        for number, row_count in enumerate([0, *sizes])
    ]
    catalog = make_fleet_catalog(
        spark,
        [make_slide([])] * len(sizes_by_table),
        partition_sizes=make_input_table(
            spark, "partition_sizes", counters, **COUNTER_DEFAULTS
        ),
    )
    medians_df = (
        capacity.find_oversized_partitions(catalog, factor=0)
        .select("table_id", "median_rows")
        .distinct()
    )
    assert bag(medians_df) == bag(enumerate(map(statistics.median, sizes_by_table)))


def test_staging_definitions_are_valid_spark_ddl(spark):
    columns = [
        {
            "column_no": 2,
            "column_name": "a `b`",
            "data_type": "Numeric",
            "num_precision": 9,
            "num_scale": 2,
        },
        {
            "column_no": 1,
            "column_name": "id",
            "data_type": "tinyint",
            "is_nullable": False,
            "key_ordinal": 1,
        },
        {"column_no": 1, "column_name": "x", "data_type": "cursor", "table_id": 1},
    ]
    columns_df = make_input_table(
        spark,
        "catalog_columns",
        columns,
        table_id=0,
        is_nullable=True,
        is_descending=True,
    )
    *supported_rows, unsupported_row = sorted(
        structure.build_staging_definitions(
            make_fleet_catalog(spark, [make_slide([])] * 2, catalog_columns=columns_df)
        ).collect()
    )
    schema = StructType.fromDDL(", ".join(row.definition for row in supported_rows))
    assert (schema.simpleString(), schema["id"].nullable) == (
        "struct<id:smallint,a `b`:decimal(9,2)>",
        False,
    )
    assert [(row.staging_name, row.key_direction) for row in supported_rows] == [
        ("t_Empty", "DESC"),
        ("t_Empty", None),
    ]
    assert unsupported_row.definition is None


def test_staging_reports_avoid_broadcast_joins_even_for_small_inputs(spark):
    tables = [{"table_id": 0}, {"table_id": 1, "table_name": "T_empty"}]
    columns = [
        {"table_id": 0},
        {"table_id": 0, "column_no": 2},
        {"table_id": 1, "data_type": "bigint"},
    ]
    catalog = make_catalog(
        spark,
        catalog_tables=make_input_table(
            spark, "catalog_tables", tables, **TABLE_DEFAULTS
        ),
        catalog_columns=make_input_table(
            spark,
            "catalog_columns",
            columns,
            column_no=1,
            column_name="c",
            data_type="int",
        ),
    )
    mismatches_df = structure.find_staging_mismatches(catalog)
    definitions_df = structure.build_staging_definitions(catalog)
    assert bag(mismatches_df) == bag([(0, 1, 1, "type"), (0, 1, 2, "missing")])
    assert sorted(column(definitions_df, "column_no")) == [1, 2]
    assert "Broadcast" not in get_executed_plan(mismatches_df) + get_executed_plan(
        definitions_df
    )


@pytest.mark.parametrize("block_slots", [1, 8, 4096])
def test_blockwise_packing_matches_sequential_packing(spark, block_slots):
    rng = random.Random(block_slots)
    slots = []
    expected_ranges = []
    for function_id, sizes in enumerate(
        [[0], [3], [0, 0, 0, 1], [0, 2, 5, 10, 11, 40]]
    ):
        for index, number in enumerate(sorted(rng.sample(range(1, 400), 150))):
            pages = rng.choice(sizes)
            slots.append((function_id, number, pages))
            if index and expected_ranges[-1][4] + pages <= 10:
                expected_ranges[-1][2:] = (
                    number,
                    expected_ranges[-1][3] + 1,
                    expected_ranges[-1][4] + pages,
                )
            else:
                expected_ranges.append([function_id, number, number, 1, pages])
    slots_df = create_small_df(
        spark, slots, "function_id bigint, partition_number int, pages bigint"
    )
    assert bag(pack_ranges(slots_df, 10, block_slots)) == bag(expected_ranges)


def test_detects_archive_target_collisions_across_policies(spark):
    # The first boundary falls in the daylight saving time gap of the session time zone.
    boundaries = Boundaries([at("2024-03-10 02:30:05.0079"), at("2024-03-11")])
    now = at("2024-06-01")
    catalog = make_fleet_catalog(
        spark, [Slide(boundaries, Policy("db", "pf", Unit.DAY, 5, 0), now)] * 4
    )
    archive_path_col = F.get(
        F.lit(["X:\\Cold", "x:\\cold\\", "X:\\Cold ", None]),
        F.col("policy_id").cast("int"),
    )
    counters = [
        {"table_id": n, "partition_number": number, "row_total": 2 - number}
        for n in range(4)
        for number in (1, 2)
    ]
    targets_df = exports.plan_archive_targets(
        make_catalog(
            spark,
            retention_policies=catalog.policies.withColumns(
                {"is_archive": F.lit(True), "archive_path": archive_path_col}
            ),
            partition_functions=catalog.functions,
            partition_slots=catalog.slots,
            catalog_tables=catalog.tables,
            partition_sizes=make_input_table(
                spark, "partition_sizes", counters, **COUNTER_DEFAULTS
            ),
        ),
        now,
    )
    suffix = "\\t_20240310_023005007"
    collision_counts = {"X:\\Cold": 1, "x:\\cold": 1, "X:\\Cold ": 0, "NONE": 0}
    assert bag(targets_df.select("target", "clash_count")) == bag(
        (path + suffix, count) for path, count in collision_counts.items()
    )
