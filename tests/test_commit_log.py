"""Tables with a commit log: each batch counts once, untouched buckets keep their files, and offsets are saved with the rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import bag
from tidemark.plans import inventory
from tidemark.session import configure
from tidemark.sinks import tables
from tidemark.streaming import pipelines


def files(path):
    return {os.path.join(folder, name) for folder, _, names in os.walk(os.path.join(path, "data")) for name in names if name.endswith(".parquet")}


def add(spark, path, batch_id, rows):
    batch = spark.createDataFrame(rows, "k long, n long")
    return tables.merge_once(spark, path, batch_id, batch, ["k"], lambda cur: tables.add_to_totals(batch, cur, ["k"], "n"), buckets=8)


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    path = str(tmp_path / "t")
    assert add(spark, path, 0, [(k, 1) for k in range(100)])
    first = files(path)
    assert len(first) == 8
    assert add(spark, path, 1, [(5, 10), (None, 7)]) and not add(spark, path, 1, [(5, 10)])
    assert first < files(path) and len(files(path) - first) <= 2
    got = {r.k: r.n for r in tables.read_current(spark, path).collect()}
    assert got == {k: 11 if k == 5 else 1 for k in range(100)} | {None: 7}
    for batch_id in (2, 3, 4):
        add(spark, path, batch_id, [(5, 1)])
    assert len(files(path)) <= 10  # replaced files go, but for those of the last commit


def test_an_append_adds_only_its_rows_and_a_replay_nothing(spark, tmp_path):
    path = str(tmp_path / "t")
    for batch_id, n, new in ((0, 3, True), (1, 4, True), (1, 4, False)):
        before = files(path)
        assert tables.append_once(spark, path, batch_id, spark.range(n)) == new
        assert before < files(path) if new else before == files(path)
    assert tables.read_current(spark, path).count() == 7


def test_rows_without_a_commit_are_not_read(spark, tmp_path):
    path = str(tmp_path / "t")
    tables.append_once(spark, path, 0, spark.range(3))
    spark.range(9).write.parquet(f"{path}/data/unfinished")  # as a writer leaves it that fails before its commit
    assert tables.read_current(spark, path).count() == 3 and tables.current_version(spark, path) == 1


def test_a_reader_goes_on_from_the_saved_offsets(spark, data_root, tmp_path):
    configure(spark)
    messages = spark.read.parquet(os.path.join(data_root, "sf0.001", "stock_messages.parquet"))
    path = str(tmp_path / "details")
    write = pipelines.load_with_offsets(spark, path, lambda rows: rows.select("topic", "partition", "offset"))
    middle = messages.select(F.percentile_approx(F.unix_micros("timestamp"), 0.5)).first()[0]
    write(messages.where(F.unix_micros("timestamp") < middle), 0)
    # The reader stops here. A new one has only the table.
    rest = inventory.resume_after(messages, tables.read_offsets(spark, path))
    assert 0 < rest.count() < messages.count()
    write(messages.join(rest, ["topic", "partition", "offset"], "left_semi"), 1)
    assert bag(tables.read_current(spark, path).collect()) == bag(messages.select("topic", "partition", "offset").collect())
    assert inventory.resume_after(messages, tables.read_offsets(spark, path)).isEmpty()
    assert inventory.resume_after(messages, tables.read_offsets(spark, str(tmp_path / "none"))).count() == messages.count()


@pytest.mark.parametrize("parts", [1, 5])
def test_batches_are_counted_alike_for_any_trigger(spark, data_root, tmp_path, parts):
    configure(spark)
    messages = spark.read.parquet(os.path.join(data_root, "sf0.001", "stock_messages.parquet"))
    write = pipelines.delta_totals_batch(spark, str(tmp_path / "t"))
    for part in range(parts):
        write(messages.where(F.pmod("offset", F.lit(parts)) == part), part)
    assert bag(pipelines.read_delta_totals(spark, str(tmp_path / "t")).collect()) == bag(inventory.delta_totals(messages).collect())


def test_evolving_appends_make_few_files(spark, data_root, tmp_path):
    configure(spark)
    messages = spark.read.parquet(os.path.join(data_root, "sf0.001", "stock_messages.parquet"))
    table = inventory.evolving_appends(spark, messages, str(tmp_path / "t"))
    assert len([name for name in os.listdir(tmp_path / "t") if name.endswith(".parquet")]) <= 2
    assert table.count() == inventory.stock_detail(messages).count() + inventory.movement_detail(messages).count()
