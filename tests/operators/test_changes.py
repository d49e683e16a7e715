"""Tests for updates, deletes, inserts, merges, normalisation, duplicate detection and diffs."""

from decimal import Decimal

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from ordermill.errors import SchemaError
from ordermill.operators import changes, normalize
from ordermill.operators.compare import diff_tables
from ordermill.operators.constraints import ForeignKey
from ordermill.operators.duplicates import find_duplicates
from tests.support import to_multiset, largest_task_share, values


def test_update_reads_old_values_and_returns_all_matched_rows(spark):
    df = spark.createDataFrame([(1, 2), (3, 3), (5, 4), (None, 9)], "a int, b int")
    swap = {"a": col("b"), "b": col("a")}
    updated_df, matched_df = changes.update_where(df, col("a") <= col("b"), swap)
    assert to_multiset(updated_df) == to_multiset([(2, 1), (3, 3), (5, 4), (None, 9)])
    assert to_multiset(matched_df) == to_multiset([(2, 1), (3, 3)])


def test_update_preserves_column_type(spark):
    df = spark.createDataFrame([(Decimal("1.11"),)], "price decimal(12,2)")
    updated_df, _ = changes.update_where(
        df, lit(True), {"price": col("price") * Decimal("1.5")}
    )
    assert (updated_df.dtypes, values(updated_df, "price")) == (
        df.dtypes,
        [Decimal("1.67")],
    )


def test_delete_keeps_rows_where_condition_is_null(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "id int")
    assert values(changes.delete_where(df, col("id") == 1), "id") == [2, None]


@pytest.mark.parametrize(
    "change",
    [
        lambda df: changes.drop_column(df, "typo"),
        lambda df: changes.rename_column(df, "typo", "other"),
        lambda df: changes.rename_column(df, "id", "id"),
        lambda df: changes.update_where(df, lit(True), {"typo": lit(1)}),
        lambda df: changes.prepare_insert_rows(df, df.toDF("typo")),
    ],
)
def test_invalid_column_names_raise_schema_error(spark, change):
    with pytest.raises(SchemaError):
        change(spark.range(1))


def test_cascade_delete_follows_all_foreign_keys_and_keeps_existing_orphans(cluster):
    tables = {
        "a": cluster.createDataFrame([(1,), (2,)], "id int"),
        "b": cluster.createDataFrame(
            [(10, 1), (20, 2), (30, 7), (40, None)], "id int, a int"
        ),
        "c": cluster.createDataFrame(
            [(10, 2), (20, 1), (20, 2), (30, None)], "b int, a int"
        ),
    }
    foreign_keys = [
        ForeignKey(child, f"{child}_{parent}", parent, parent, "id")
        for child, parent in ("ba", "cb", "ca")
    ]
    changed_tables = changes.delete_cascade(tables, "a", col("id") == 1, foreign_keys)
    assert to_multiset(changed_tables["a"]) == to_multiset([(2,)])
    assert to_multiset(changed_tables["b"]) == to_multiset(
        [(20, 2), (30, 7), (40, None)]
    )
    assert to_multiset(changed_tables["c"]) == to_multiset([(20, 2), (30, None)])
    with pytest.raises(ValueError, match="cycle"):
        changes.delete_cascade(
            tables, "b", lit(True), [ForeignKey("b", "own", "a", "b", "id")]
        )


def test_insert_fills_missing_columns_with_null_and_assigns_next_ids(spark):
    target_df = spark.createDataFrame([(7, "x", 1)], "id long, text string, n int")
    new_df = spark.createDataFrame([("b",), ("a",), ("a",)], "text string")
    inserted_df = changes.prepare_insert_rows(target_df, new_df, serial="id")
    assert inserted_df.dtypes == target_df.dtypes
    assert to_multiset(inserted_df) == to_multiset(
        [(8, "a", None), (9, "a", None), (10, "b", None)]
    )


def test_merge_applies_latest_change_per_key_and_is_idempotent(spark):
    target_df = spark.createDataFrame(
        [(n, "old") for n in (1, 2, 3, 4)], "id int, text string"
    )
    entries = [
        (9, False, 1, None),
        (9, False, 1, None),
        (1, False, 1, "stale"),
        (2, True, 2, "x"),
        (4, False, 3, "back"),
        (3, True, 3, "x"),
        (5, False, 5, "new"),
        (6, True, 6, "x"),
    ]
    change_log_df = spark.createDataFrame(
        entries, "version int, gone boolean, id int, text string"
    )
    merged_df, deleted_df = changes.merge_change_log(
        target_df, change_log_df, "id", "version", "gone"
    )
    assert to_multiset(merged_df) == to_multiset(
        [(1, None), (3, "back"), (4, "old"), (5, "new")]
    )
    assert values(deleted_df, "id") == [2, 6]
    assert to_multiset(
        changes.merge_change_log(
            merged_df, change_log_df, "id", "version", "gone"
        ).table
    ) == to_multiset(merged_df)


@given(
    st.lists(
        st.sampled_from([None, "", "a", "A", "a ", "1", "й"]), min_size=5, max_size=20
    )
)
@example(["A", "A", None])
def test_normalization_is_lossless(spark, texts):
    original = dict(enumerate(texts))
    df = spark.createDataFrame(original.items(), "key int, text string").coalesce(2)

    parent_df, child_df = normalize.normalize_to_child_table(df, "key", "text", "id")
    assert parent_df.columns == ["key"]
    assert to_multiset(child_df) == to_multiset(
        (key + 1, text, key) for key, text in original.items()
    )

    _, lookup_df, links = normalize.normalize_to_link_table(
        df, "key", "text", value_id="text_id", link_id="id", owner_id="owner"
    )
    text_by_id, links = dict(lookup_df.collect()), links.collect()
    assert sorted(text_by_id) == list(range(1, len(set(texts)) + 1))
    assert sorted(link.id for link in links) == list(range(1, len(links) + 1))
    text_by_owner = {link.owner: text_by_id[link.text_id] for link in links}
    assert text_by_owner == {
        key: text for key, text in original.items() if text is not None
    }

    encoded_df, lookup_df = normalize.normalize_to_lookup_table(
        df, "text", value_id="text_id", value_name="name"
    )
    name_by_id = {str(key): name for key, name in lookup_df.collect()}
    assert None not in name_by_id.values()
    assert {key: name_by_id.get(code) for key, code in encoded_df.collect()} == original


def test_skewed_duplicate_group_maps_to_first_row_across_multiple_tasks(spread):
    id_col = col("id")
    text_col = when(id_col >= 3000, id_col.cast("string"))
    df = spread.range(0, 4000, numPartitions=16).select("id", text_col.alias("text"))
    duplicates_df = find_duplicates(df, "id", ["text"])
    assert to_multiset(duplicates_df) == to_multiset((key, 0) for key in range(1, 3000))
    assert largest_task_share(duplicates_df) < 0.6


def test_diff_reports_inserts_deletes_and_changed_columns(spark):
    schema = "id int, a string, b int"
    old_df = spark.createDataFrame(
        [(1, None, None), (2, "x", 1), (3, None, None)], schema
    )
    new_df = spark.createDataFrame(
        [(1, None, None), (2, "x ", None), (4, None, None)], schema
    )
    assert to_multiset(diff_tables(old_df, new_df, "id")) == to_multiset(
        [
            (2, "a", "x", "x "),
            (2, "b", "1", None),
            (3, "deleted", None, None),
            (4, "inserted", None, None),
        ]
    )
