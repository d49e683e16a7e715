"""Tests for schema validation, atomic publishing, catalog registration and scratch storage."""

from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col, lit

from ordermill.errors import (
    ConcurrentWriteError,
    ConfigurationError,
    MissingTableError,
    SchemaError,
)
from ordermill.sources import open_tables
from ordermill.sources.files import Folder
from ordermill.sources.scratch import materialize, get_scratch_root, tidying
from ordermill.sources.store import TableStore
from tests.support import (
    CATEGORIES,
    to_multiset,
    order_line,
    values,
    write_source,
    write_table,
)


def inject_failure(df):
    return df.filter(assert_true(col("id") < 0).isNull())


def make_stub_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    conf = {
        "spark.checkpoint.dir": checkpoint_dir,
        "spark.sql.warehouse.dir": "file:/warehouse",
    }
    return SimpleNamespace(conf=conf, sparkContext=context)


@pytest.mark.parametrize(
    "columns, complaint",
    [
        ({"category_id": [1]}, "category_name is missing"),
        (
            {"category_id": ["1"], "category_name": ["x"]},
            "category_id is string, not bigint",
        ),
    ],
)
def test_schema_drift_raises_schema_error(spark, tmp_path, columns, complaint):
    source = write_source(tmp_path, categories=CATEGORIES)
    assert open_tables(spark, source)["categories"].count() == 3
    pq.write_table(pa.table(columns), tmp_path / "categories.parquet")
    with pytest.raises(SchemaError, match=complaint):
        open_tables(spark, source)["categories"]


@pytest.mark.parametrize("good_files", [1, 20])
@pytest.mark.parametrize(
    "quantity, complaint",
    [
        ({"qty": [500]}, "quantity is missing"),
        ({"quantity": ["5"]}, "quantity is string"),
    ],
)
def test_schema_mismatch_in_one_file_rejects_table(
    spark, tmp_path, good_files, quantity, complaint
):
    table_dir = tmp_path / "a shop" / "order_details.parquet"
    for i in range(good_files):
        write_table(table_dir / f"{i} [a].parquet", "order_details", [order_line(i, 1)])
    assert open_tables(spark, table_dir.parent)["order_details"].count() == good_files

    pq.write_table(
        pa.table({"order_id": [1], "product_id": [1], **quantity}),
        table_dir / "5.parquet",
    )
    with pytest.raises(SchemaError, match=f"5.parquet.*{complaint}"):
        open_tables(spark, table_dir.parent)["order_details"]


def test_read_ignores_extra_columns_and_column_order(spark, tmp_path):
    arrow_table = pa.table({"note": ["n"], "category_name": ["x"], "category_id": [1]})
    pq.write_table(arrow_table, tmp_path / "categories.parquet")
    assert to_multiset(open_tables(spark, tmp_path)["categories"]) == to_multiset(
        [(1, "x")]
    )


def test_empty_directory_reads_as_empty_table_and_missing_directory_raises(
    spark, tmp_path
):
    (tmp_path / "products.parquet").mkdir()
    tables = open_tables(spark, tmp_path)
    assert tables["products"].count() == 0
    with pytest.raises(MissingTableError, match="no table customers"):
        tables["customers"]


def test_publish_replaces_only_specified_tables(spark, tmp_path):
    TableStore(spark, tmp_path).publish({"a": spark.range(3), "b": spark.range(1)})
    old_snapshot = TableStore(spark, tmp_path)
    TableStore(spark, tmp_path).publish({"a": spark.range(5, 7)})

    current = open_tables(spark, tmp_path)
    assert (values(current["a"], "id"), values(current["b"], "id")) == ([5, 6], [0])
    assert values(old_snapshot["a"], "id") == [0, 1, 2]


def test_superseded_folders_exclude_external_data(spark, odd_source, tmp_path):
    store = TableStore(spark, tmp_path).publish({"other": spark.range(1)})
    store.borrow(open_tables(spark, odd_source), ["products"])
    (replaced_dir,) = (
        store.publish({"products": spark.range(1)}).stored["products"].folders
    )
    assert store.superseded_folders() == []
    store.publish({"products": spark.range(2)})
    assert store.superseded_folders() == [store.folder.child(replaced_dir)]


def test_failed_write_publishes_no_tables(spark, tmp_path):
    store = TableStore(spark, tmp_path).publish(
        {"a": spark.range(1), "b": spark.range(1)}
    )
    with pytest.raises(Exception, match="is not true"):
        store.publish({"a": spark.range(9), "b": inject_failure(spark.range(9))})
    assert [df.count() for df in TableStore(spark, tmp_path).values()] == [1, 1]


def test_concurrent_commit_is_rejected(spark, tmp_path):
    first_writer = TableStore(spark, tmp_path)
    second_writer = TableStore(spark, tmp_path)
    first_writer.commit({}, writer="first")
    with pytest.raises(ConcurrentWriteError):
        second_writer.commit({}, writer="second")
    assert TableStore(spark, tmp_path).notes == {"writer": "first"}


def test_store_opens_latest_release(spark, tmp_path):
    for expected_release in range(20):
        store = TableStore(spark, tmp_path)
        assert store.release == expected_release
        store.commit({})


def test_create_adds_empty_typed_table_and_preserves_existing_table(spark, tmp_path):
    store = TableStore(spark, tmp_path).publish({"filled": spark.range(2)})
    store.create(dict.fromkeys(["filled", "new"], spark.range(1).schema))
    assert (store["filled"].count(), store["new"].count()) == (2, 0)
    assert store["new"].dtypes == [("id", "bigint")]


def test_stage_split_preserves_all_rows_and_allows_empty_output(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    df = spark.createDataFrame(
        [(1, True), (2, False), (3, None)], "id int, good boolean"
    )
    valid_df, rejected_df = map(
        store.read, store.stage_split("t", df, col("good"), ["id"])
    )
    assert (to_multiset(valid_df), to_multiset(rejected_df)) == (
        to_multiset([(1,)]),
        to_multiset([(2, False), (3, None)]),
    )
    assert store.read(store.stage_split("t", df, lit(True), ["id"])[1]).count() == 0


def test_catalog_tables_reflect_overwrites_appends_and_schema_changes(spark, tmp_path):
    root = tmp_path / "it's a store"
    store = TableStore(spark, root)
    store.create({"t": spark.range(1).schema})
    database = store.name_tables(["t"])
    database.define_view("v", f"SELECT count(*) AS n FROM {database.qualified('t')}")
    assert values(database.table("v"), "n") == [0]

    reopened_store = TableStore(spark, root).publish({"t": spark.range(3)})
    assert values(database.table("v"), "n") == [3]
    reopened_store.commit(
        {
            "t": reopened_store.stored["t"].plus(
                reopened_store.stage("t", spark.range(2))
            )
        }
    )
    assert values(database.table("v"), "n") == [5]
    reopened_store.publish({"t": spark.range(1).withColumn("extra", lit("x"))})
    assert to_multiset(database.table("t")) == to_multiset([(0, "x")])


def test_catalog_table_owned_by_another_store_is_not_overwritten(spark, tmp_path):
    store = TableStore(spark, tmp_path / "mine").publish({"t": spark.range(1)})
    other_store = TableStore(spark, tmp_path / "theirs").publish({"t": spark.range(2)})
    database = other_store.name_tables(["t"])
    with pytest.raises(ConfigurationError, match="does not belong"):
        store.name_tables(["t"], database.name)
    with pytest.raises(ConfigurationError, match="not a valid"):
        store.name_tables(["t"], "two words")
    assert database.table("t").count() == 2


def test_materialize_writes_to_shared_scratch_directory(spark):
    files = materialize(spark.range(3), "t").inputFiles()
    assert files and all(get_scratch_root(spark) in file for file in files)


def test_cleanup_deletes_only_unretained_tables_created_in_scope(spark):
    existing_df = materialize(spark.range(1), "t")
    with tidying() as keep_only:
        intermediate_df = materialize(existing_df, "t")
        retained_df = materialize(intermediate_df, "t")
        keep_only(retained_df)
    files = [df.inputFiles()[0] for df in (existing_df, intermediate_df, retained_df)]
    assert list(map(Folder(spark, get_scratch_root(spark)).exists, files)) == [
        True,
        False,
        True,
    ]


def test_checkpoint_directory_is_required_outside_local_mode():
    assert (
        get_scratch_root(make_stub_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    assert get_scratch_root(make_stub_session("local[2]", None)) == "file:/warehouse"
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
            get_scratch_root(make_stub_session(master, None))
