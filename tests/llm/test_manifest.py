"""Tests that compare the Merkle manifest with reference trees built level by level."""

import pytest

from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import bag
from tideline.llm.manifest import Manifest, build_manifest
from tideline.llm.postorder_log import write_log
from tideline.llm.workspace import Workspace
from tideline.session import create_small_df

CONFLICTING_COLUMNS = "group leaf tree size index place first digest level position path block page presented".split()

# U+FF5E sorts before the emoji in UTF-8 and after it in UTF-16.
DOCS_PER_LANG = {
    None: 3,
    "": 1,
    "de": 2,
    "en": 37,
    "es": 16,
    "fr": 17,
    "～": 4,
    "🙂": 5,
}


def make_dataset_df(spark, rows):
    df = create_small_df(
        spark,
        rows,
        "doc_id long, source string, lang string, n_chars long, text string",
    )
    return df.repartition(3).selectExpr(
        "*", *(f"map('of', 1) AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


@pytest.fixture(scope="module")
def rows():
    langs = [lang for lang, size in DOCS_PER_LANG.items() for _ in range(size)]
    base_rows = [
        (n * 37 % 101 - 9, "web" if n % 5 else None, lang, n, EDGE_CASE_TEXTS[n % 7])
        for n, lang in enumerate(langs)
    ]
    edge_case_rows = [
        (None, None, "it", None, None),
        (200, "a", "it", 1, "é" * 500_000),
        (201, "a", "it", 1, "other text"),
    ]
    return base_rows + edge_case_rows + [(201, "a", "it", 1, "repeated")] * 3


@pytest.fixture(scope="module")
def manifest(spark, rows):
    return build_manifest(make_dataset_df(spark, rows), block_levels=2)


def postorder(levels, level, index):
    children = [
        child
        for child in (2 * index, 2 * index + 1)
        if level and child < len(levels[level - 1])
    ]
    return [
        node for child in children for node in postorder(levels, level - 1, child)
    ] + [levels[level][index]]


def test_log_positions_match_postorder_traversal(spark):
    sizes = range(1, 40)
    leaves = [
        (size, size, index, f"{size}/{index}")
        for size in sizes
        for index in range(size)
    ]
    leaves = create_small_df(
        spark, leaves, "tree long, size long, index long, digest string"
    )
    log = write_log(Workspace(spark), leaves, block_levels=3).select(
        "tree", "position", "digest"
    )
    trees = {
        size: brute_force.merkle_levels([f"{size}/{index}" for index in range(size)])
        for size in sizes
    }
    assert bag(log) == bag(
        (size, *entry)
        for size, levels in trees.items()
        for entry in enumerate(postorder(levels, len(levels) - 1, 0))
    )


def test_roots_and_proofs_match_brute_force(manifest, rows):
    root, proofs = brute_force.merkle_proofs(rows)
    actual = [
        (*row[:3], tuple(map(tuple, row.path))) for row in manifest.proofs().collect()
    ]
    assert manifest.root == root and bag(actual) == bag(proofs)


def test_saved_manifest_detects_modified_unknown_and_missing_rows(
    spark, manifest, rows, tmp_path
):
    manifest.save(str(tmp_path))
    loaded = Manifest.load(spark, str(tmp_path))
    modified_rows = [
        (*rows[0][:4], ""),
        (*rows[1][:2], "en", *rows[1][3:]),
        (201, "a", "it", 2, "repeated"),
    ]
    tampered_df = make_dataset_df(
        spark, [*rows[3:], *modified_rows, (999, "a", "en", 1, "unknown")]
    )
    results = loaded.verify(tampered_df).collect()
    assert bag((row.doc_id, row.verified) for row in results) == bag(
        [
            *((row[0], True) for row in rows[3:]),
            *((row[0], False) for row in modified_rows),
            (999, False),
        ]
    )
    assert all((row.folded_root == manifest.root) == row.verified for row in results)
    assert sorted(
        row.doc_id for row in loaded.missing_from(tampered_df).collect()
    ) == sorted(row[0] for row in rows[:3])


@pytest.mark.parametrize("count", [0, 1])
def test_root_is_leaf_for_single_row_and_none_for_empty_input(spark, rows, count):
    docs = make_dataset_df(spark, rows[:count])
    manifest = build_manifest(docs)
    assert manifest.root == (brute_force.merkle_leaf(rows[0]) if count else None)
    assert [(row.path, row.verified) for row in manifest.verify(docs).collect()] == [
        ([], True)
    ] * count
