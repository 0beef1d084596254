"""Test file I/O, job outputs, scratch tables, the store and keyed tables."""

import csv
from datetime import datetime

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from guestkeep.plans.exchange.handover import support_log_csv_exchange
from guestkeep.session import collect_at_most, create_small_df
from guestkeep.sources import files, keyed, scratch
from guestkeep.sources.csv_files import read_csv
from guestkeep.sources.keyed import KeyedTable
from guestkeep.sources.outputs import Outputs
from guestkeep.sources.store import Store
from guestkeep.sources.tables import CUSTOMERS
from tests.samples import EDGE_CASE_TEXTS
from tests.support import Stopped, assert_same_rows, records

TRICKY_TEXT = st.text(
    st.sampled_from('",\\\r\n \t\x00#\N{BYTE ORDER MARK}')
    | st.characters(codec="utf-8"),
    max_size=8,
)


@settings(max_examples=25, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.none() | TRICKY_TEXT, st.datetimes(), st.none() | TRICKY_TEXT),
        min_size=30,
        max_size=60,
    )
)
@example(
    [
        (text, datetime(2024, 3, 10, 2, 30, 0, 1), text)
        for text in [*EDGE_CASE_TEXTS, None]
    ]
)
def test_csv_round_trip_is_lossless(spark, rows):
    df = create_small_df(
        spark, rows, "first string, at timestamp_ntz, last string"
    ).coalesce(2)
    assert_same_rows(Outputs(spark).save_csv("texts", df).collect(), rows)


def test_export_overwrites_previous_output_and_is_standard_csv(
    spark, medium, small, tmp_path
):
    support_log_csv_exchange(spark, medium, str(tmp_path))
    support_log_csv_exchange(spark, small, str(tmp_path))
    texts = []
    for path in (tmp_path / "support_logs_csv").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            texts += [row["log_text"] for row in csv.DictReader(file)]
    assert sorted(texts) == sorted(
        row["log_text"] for row in records(small, "support_logs")
    )


# These synthetic files are deliberately malformed.
@pytest.mark.parametrize(
    "content", ["id,text\nnine,a\n", "id,text\n1,a,b\n", "text,id\n1,2\n"]
)
def test_malformed_record_or_header_raises(spark, tmp_path, content):
    (tmp_path / "part.csv").write_text(content)
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_csv(spark, str(tmp_path), "id int, text string").collect()


def test_missing_dataset_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No CSV dataset"):
        read_csv(spark, f"{tmp_path}/absent", "id int")


def test_outputs_never_overwrite_unmanaged_files(spark, tmp_path):
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes" / "keep.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        Outputs(spark, str(tmp_path)).save_csv("notes", spark.range(1))
    assert (tmp_path / "notes" / "keep.txt").exists()


def test_interrupted_save_leaves_no_output(spark, tmp_path):
    def write_then_fail(path):
        spark.range(1).write.parquet(path)
        raise Stopped

    with pytest.raises(Stopped):
        Outputs(spark, str(tmp_path)).save("scores", write_then_fail)
    assert not (tmp_path / "scores").exists()


def test_temporary_tables_are_deleted_unless_retained(spark):
    with scratch.short_lived_tables() as retain:
        temp_df = scratch.materialize(spark.range(3))
        retained_df = retain(temp_df)
    assert retained_df.count() == 3 and not any(
        files.exists(spark, file) for file in temp_df.inputFiles()
    )


def test_scratch_tables_use_configured_directory(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf), "get", lambda _, name, default=None: str(tmp_path)
    )
    assert scratch.new_folder(spark, "table").startswith(str(tmp_path))


def test_cluster_requires_configured_shared_directory(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda _, name, default=None: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(spark)


def test_collect_over_limit_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 3 rows"):
        collect_at_most(spark.range(4), 3, "rows")


def test_only_first_concurrent_writer_can_publish(spark, worked_example, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    first_writer.append(CUSTOMERS, CUSTOMERS.read(spark, worked_example))
    assert not Store(spark, tmp_path).has(CUSTOMERS)
    first_writer.publish()
    with pytest.raises(FileExistsError):
        second_writer.publish()
    assert Store(spark, tmp_path).read(CUSTOMERS).count() == 6


def test_upserts_replace_all_rows_with_matching_keys(spark, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_PENDING_UPSERTS", 3)
    store, table, expected = (
        Store(spark),
        KeyedTable("pairs", {"key": "int", "value": "int"}, ["key"]),
        {},
    )
    for step in range(8):
        updates = {step % 3: [step] * (1 + step % 2), 10 + step: [step]}
        expected |= updates
        table.upsert(
            store,
            create_small_df(
                spark,
                [(k, v) for k, vs in updates.items() for v in vs],
                "key int, value int",
            ),
        )
        assert_same_rows(
            table.read(store).collect(),
            [(key, v) for key, values in expected.items() for v in values],
        )


def test_small_upserts_never_rewrite_a_large_table(spark, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_PENDING_UPSERTS", 2)
    store = Store(spark)
    table = KeyedTable("pairs", {"key": "bigint", "value": "int"}, ["key"])
    table.upsert(store, spark.range(50_000).selectExpr("id AS key", "-1 AS value"))
    initial_files = set(table.read(store).inputFiles())
    for step in range(7):
        table.upsert(
            store, create_small_df(spark, [(step % 2, step)], "key bigint, value int")
        )
    assert (
        initial_files < set(table.read(store).inputFiles())
        and len(store.parts(table._stored)) <= 3
    )
    assert_same_rows(
        table.read(store, keys_of=spark.range(3).toDF("key")).collect(),
        [(0, 6), (1, 5), (2, -1)],
    )
