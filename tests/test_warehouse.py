from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from recordmill import Table, Warehouse, scratch
from recordmill.errors import DataQualityError
from recordmill.sources import database
from tests.support import assert_same_rows, settings, read_data_files, to_sorted_tuples

OWNERS = Table(
    "owners",
    "Who owns a 'pet'.",
    {"owner": "The owner's id."},
    primary_key=("owner",),
    required=("name",),
)
PETS = Table("pets", "Pets.", references=(OWNERS,))
VISITS = Table(
    "visits", "Visits.", partition_by=("year",), cluster_by=("id",), appendable=True
)


def owners(spark, *rows):
    return spark.createDataFrame(rows, "owner int, name string")


def visits(spark, start, end):
    return spark.range(start, end).select(
        (col("id") % 2 + 2020).cast("int").alias("year"), "id"
    )


def test_replace_updates_catalog_metadata_and_retains_old_files(spark, warehouse):
    warehouse.replace(OWNERS, owners(spark, (1, "a")))
    old_location = warehouse.location("owners")
    old_files = read_data_files(warehouse.root.path)
    warehouse.replace(OWNERS, owners(spark, (2, "b")))
    table_name = warehouse.qualified("owners")
    assert (
        to_sorted_tuples(spark.table(table_name))
        == to_sorted_tuples(Warehouse(spark, warehouse.root.path).read(OWNERS))
        == [(2, "b")]
    )
    assert spark.catalog.getTable(table_name).description == OWNERS.description
    assert [column.description for column in spark.catalog.listColumns(table_name)] == [
        "The owner's id.",
        None,
    ]
    assert old_files.items() <= read_data_files(warehouse.root.path).items()
    assert warehouse.obsolete_folders("owners") == [old_location]


@pytest.mark.parametrize(
    ("rows", "expected_rows", "problem"),
    [
        ([(2, "b"), (2, "c")], None, "primary key 2"),
        ([(None, "b")], None, "primary key 1"),
        ([(2, None)], None, "without name 1"),
        ([(2, "b")], 2, "in writing -1"),
    ],
)
def test_failed_audit_keeps_previous_table_version(
    spark, warehouse, rows, expected_rows, problem
):
    warehouse.replace(OWNERS, owners(spark, (1, "a")))
    with pytest.raises(DataQualityError, match=problem):
        warehouse.replace(OWNERS, owners(spark, *rows), expected_rows=expected_rows)
    assert to_sorted_tuples(warehouse.read(OWNERS)) == [(1, "a")]


def test_foreign_key_violation_blocks_publishing_all_tables(spark, warehouse):
    with pytest.raises(DataQualityError, match="without a match in owners"):
        warehouse.replace_together(
            {OWNERS: owners(spark, (1, "a")), PETS: owners(spark, (2, "Rex"))}
        )
    assert not warehouse.exists(OWNERS) and not warehouse.exists(PETS)


def test_append_is_atomic_and_idempotent(spark, warehouse):
    warehouse.append(VISITS, visits(spark, 0, 4))
    failing_df = visits(spark, 4, 40).withColumn(
        "id", when(col("id") < 39, col("id")).otherwise(raise_error("lost"))
    )
    with pytest.raises(PySparkException):
        warehouse.append(replace(VISITS, cluster_by=()), failing_df)
    for _ in range(2):
        warehouse.append(VISITS, visits(spark, 4, 6), load_id=5)
    with pytest.raises(ValueError, match="progress lost"):
        warehouse.append(VISITS, visits(spark, 6, 8), load_id=1)
    assert warehouse.loads(VISITS) == [0, 5]
    assert to_sorted_tuples(
        spark.table(warehouse.qualified("visits")), "year", "id"
    ) == to_sorted_tuples(visits(spark, 0, 6))
    assert_same_rows(
        warehouse.not_stored(VISITS, visits(spark, 0, 8), "id"), visits(spark, 6, 8)
    )


def test_append_never_drops_table_from_catalog(spark, warehouse, events):
    warehouse.append(VISITS, visits(spark, 0, 2))
    for expected_count, df in (
        (4, visits(spark, 2, 4)),
        (5, spark.sql("SELECT int(NULL) AS year, 4L AS id")),
    ):
        warehouse.append(VISITS, df)
        assert spark.table(warehouse.qualified("visits")).count() == expected_count
    assert "DropTable" not in events.plans()


def test_csv_table_round_trip_is_lossless(spark, warehouse):
    df = owners(
        spark,
        *enumerate([None, "", " padded ", 'a,"b"', "two\nlines", "back\\slash", "#é🚲"])
    )
    assert_same_rows(warehouse.replace(Table("notes", "Notes.", format="csv"), df), df)


def test_replace_never_drops_managed_table_with_same_name(spark, warehouse):
    owners(spark, (1, "a")).write.saveAsTable(warehouse.qualified("owners"))
    with pytest.raises(FileExistsError):
        warehouse.replace(OWNERS, owners(spark, (2, "b")))
    assert to_sorted_tuples(spark.table(warehouse.qualified("owners"))) == [(1, "a")]


def test_scratch_space_uses_checkpoint_setting(spark):
    shared_folder = scratch.get_shared_folder(spark)
    assert (
        spark.conf.get(scratch.SHARED_FOLDER_SETTING, shared_folder).rstrip("/")
        == shared_folder
    )
    assert (
        shared_folder
        in Warehouse.scratch(spark).root.path
        != Warehouse.scratch(spark).root.path
    )


def test_database_url_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(database, "runs_in_one_process", lambda _: False)
    with pytest.raises(RuntimeError, match=database.URL_SETTING):
        database.Database.from_settings(spark)
    # Dummy JDBC URL used only for this test.
    with settings(
        spark, {database.URL_SETTING: "jdbc:postgresql://db.example/records"}
    ):
        assert database.Database.from_settings(spark).url.endswith("/records")
