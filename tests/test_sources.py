"""Tests for table I/O, session configuration, upserts and the CLI."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pandas as pd
import pytest

from tabfit import cli, session
from tabfit.sources import scratch
from tabfit.sources.outputs import OutputFolder
from tabfit.sources.tables import read_csv
from tabfit.streaming.upserts import UpsertTable
from tests import compare, odd_tables


def test_csv_column_is_inferred_as_numeric_only_if_all_values_are_numeric(
    spark, tmp_path
):
    (tmp_path / "t.csv").write_text(
        'n,mixed,a.b\n1.5,2,"say ""hi"", then"\nNA,7d,N/A\n'
    )
    assert read_csv(spark, str(tmp_path / "t.csv")).collect() == [
        (1.5, "2", 'say "hi", then'),
        (None, "7d", None),
    ]


def test_job_reads_csv_and_writes_to_output_directory(spark, tmp_path, out):
    train_pdf = (
        odd_tables.make_train_trips()
        .to_pandas()
        .replace([float("inf"), float("-inf")], None)
    )
    train_pdf.rename(columns={"id": "ID"}).to_csv(
        tmp_path / "trips_train.csv", index=False
    )
    cli.run_job(spark, cli.JOBS["holdout_split"], str(tmp_path), out)
    assert sorted(compare.read_parquet(out, "result")["id"]) == sorted(train_pdf["id"])
    assert compare.read_parquet(out, "dev")["total_cost"].dtype == float


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.JOBS)


def test_submission_preserves_ids_and_clips_negative_predictions(spark, out):
    predictions = spark.createDataFrame(
        [(' a,"b" ', -3.0), ("c", 2.5)], "id string, value double"
    )
    OutputFolder(spark, out, "test").submission("file", predictions, ("ID", "cost"))
    compare.assert_same(
        compare.read_csv(out, "file"),
        {"ID": [' a,"b" ', "c"], "cost": [0, 2.5]},
        ["ID"],
    )


def test_default_settings_preserve_explicit_config_and_revert_on_exit(spark):
    new_session, (explicit_key, unset_key) = spark.newSession(), session.STATE_SETTINGS
    new_session.conf.set(explicit_key, "chosen")
    with session.default_settings(new_session, session.STATE_SETTINGS):
        assert (
            new_session.conf.get(explicit_key),
            new_session.conf.get(unset_key),
        ) == ("chosen", session.STATE_SETTINGS[unset_key])
    assert (
        new_session.conf.get(explicit_key),
        new_session.conf.get(unset_key, None),
    ) == ("chosen", None)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_rejects_cluster_without_shared_directory(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_upsert_keeps_latest_record_across_compactions_and_replays(spark, out):
    batches = [
        [("a", 5), ("a", 4), ("b", 1)],
        [("a", 3), ("c", 1)],
        [("b", 2)],
        [("c", 0), ("d", 9)],
    ]
    batch_dfs = [
        spark.createDataFrame(rows, "key string, version int") for rows in batches
    ]
    table = UpsertTable(spark, out, batch_dfs[0].schema, ["key"], ["version"], fan_in=3)
    assert table.read().count() == 0
    for batch_id in (0, 1, 1, 2, 2, 3):
        table.upsert(batch_dfs[batch_id], batch_id)
        ingested_pdf = pd.DataFrame(
            sum(batches[: batch_id + 1], []), columns=["key", "version"]
        )
        compare.assert_same(
            table.read(), ingested_pdf.groupby("key", as_index=False).max(), ["key"]
        )
    assert len(list(Path(out).iterdir())) == 2
    assert dict(table.read(before=3).collect()) == {"a": 5, "b": 2, "c": 1}


def test_compaction_after_restart_bounds_directory_count_and_preserves_previous_run(
    spark, out
):
    def make_batch(batch_id):
        return spark.range(0, 3, numPartitions=1).selectExpr(
            f"(id * 7 + {batch_id}) % 30 AS key", f"{batch_id} AS version"
        )

    def open_table():
        return UpsertTable(spark, out, make_batch(0).schema, ["key"], fan_in=4)

    table, max_dir_count = open_table(), 0
    for batch_id in range(4):
        table.upsert(make_batch(batch_id), batch_id)
    table = open_table()
    previous_dirs = sorted(Path(out).iterdir())[:3]
    for batch_id in range(3, 45):
        table.upsert(make_batch(batch_id), batch_id)
        max_dir_count = max(max_dir_count, len(list(Path(out).iterdir())))
    expected = {
        (i * 7 + batch_id) % 30: batch_id for batch_id in range(45) for i in range(3)
    }
    assert dict(table.read().collect()) == expected
    assert max_dir_count <= len(previous_dirs) + 9 and all(
        path.exists() for path in previous_dirs
    )


def test_scratch_tables_are_deleted_on_context_exit_or_when_superseded(spark):
    def get_table_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    unscoped_dir = get_table_dir(scratch.stored(spark.range(1)))
    with scratch.releasing_tables(spark), scratch.successive_tables(
        spark
    ) as checkpoint:
        (scoped_dir,) = session.run_concurrently(
            spark, lambda: get_table_dir(scratch.stored(spark.range(1)))
        )
        first_df = checkpoint(spark.range(1))
        second_df = checkpoint(first_df.selectExpr("id + 1"))
        assert (
            scoped_dir.exists()
            and not get_table_dir(first_df).exists()
            and second_df.collect() == [(1,)]
        )
    assert (
        unscoped_dir.exists()
        and not scoped_dir.exists()
        and not get_table_dir(second_df).exists()
    )
