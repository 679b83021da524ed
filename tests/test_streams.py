"""The streamed line table and figures equal the batch result, whatever happens on the way."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from ledgerlens import jobs
from ledgerlens.sources.tables import load_export
from ledgerlens.streaming import ingest


def _same(a, b):
    return Counter(rows_of_spark(a)) == Counter(rows_of_spark(b))


def _assert_current(spark, table, export):
    """The stored table and figures are those of all rows of ``export``."""
    lines = ingest.latest_lines(ingest.line_rows(export)).drop("source_file")
    assert _same(ingest.read_line_table(spark, table), lines)
    assert _same(ingest.read_monthly_table(spark, table), ingest.monthly_totals(lines))
    assert _same(ingest.read_kpi_summary(spark, table), ingest.kpi_totals(lines))


def _moved(export, days):
    """Later copies of some lines, made up for the test, with another month and amount."""
    return export.where("row_id % 5 = 0").withColumns({
        "extracted_at": F.col("extracted_at") + F.make_dt_interval(F.lit(days)),
        "order_date": F.lit("01/01/2016"), "sales": F.lit("2.25")})


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_one_file(spark, data_root, tables):
    export = load_export(spark, f"{data_root}/{tables}")
    # Tied copies may differ in the odd tables; either may stay.
    lines = ingest.latest_lines(ingest.line_rows(export)).drop("source_file")
    got = jobs.stream_export_ingest(spark, f"{data_root}/{tables}")
    assert _same(got, lines)
    assert _same(jobs.stream_kpi_summary(spark, f"{data_root}/{tables}"), ingest.kpi_totals(lines))
    assert _same(jobs.stream_monthly_revenue(spark, f"{data_root}/{tables}"), ingest.monthly_totals(lines))


def test_late_copies_in_any_order(spark, data_root, tmp_path):
    export = load_export(spark, f"{data_root}/sf0.001")
    landing, table, checkpoint = (f"{tmp_path}/{x}" for x in ("landing", "table", "checkpoint"))
    # The corrections come first, and the lines that they replace later.
    _moved(export, 3).coalesce(1).write.parquet(landing)
    ingest.run_to_end(spark, landing, table, checkpoint)
    _assert_current(spark, table, _moved(export, 3))
    export.repartition(3).write.mode("append").parquet(landing)
    ingest.run_to_end(spark, landing, table, checkpoint, max_files_per_trigger=2)
    _assert_current(spark, table, export.union(_moved(export, 3)))
    _moved(export, 5).withColumn("order_date", F.lit("none")).coalesce(1).write.mode("append").parquet(landing)
    ingest.run_to_end(spark, landing, table, checkpoint)
    _assert_current(spark, table, spark.read.parquet(landing))
    assert ingest.read_monthly_table(spark, table).where("order_year = 2016 and order_month = 1").isEmpty()


def test_restart_after_a_failure_between_two_writes(spark, data_root, tmp_path, monkeypatch):
    export = load_export(spark, f"{data_root}/sf0.001")
    landing, table, checkpoint = (f"{tmp_path}/{x}" for x in ("landing", "table", "checkpoint"))
    export.repartition(2).write.parquet(landing)
    with monkeypatch.context() as patch:
        def fail(*args):
            raise RuntimeError("made up for the test")

        patch.setattr(ingest, "refresh_months", fail)
        with pytest.raises(Exception, match="made up for the test"):
            ingest.run_to_end(spark, landing, table, checkpoint)
    ingest.run_to_end(spark, landing, table, checkpoint)
    _assert_current(spark, table, export)


def test_replaced_files_start_the_stream_over(spark, data_root, tmp_path):
    export = load_export(spark, f"{data_root}/sf0.001")
    source, base = f"{tmp_path}/order_export.parquet", f"{tmp_path}/state"
    export.repartition(3).write.parquet(source)
    first = ingest.state_folder(spark, base, source)
    assert ingest.state_folder(spark, base, source) == first
    export.limit(5).write.mode("append").parquet(source)
    assert ingest.state_folder(spark, base, source) == first
    export.limit(10).write.mode("overwrite").parquet(source)
    second = ingest.state_folder(spark, base, source)
    assert second > first and ingest.state_folder(spark, base, source) == second
    assert ingest.read_line_table(spark, f"{second}/table").isEmpty()
    assert ingest.read_monthly_table(spark, f"{second}/table").isEmpty()


def test_months_are_summed_up_by_many_tasks(spark, data_root, tmp_path):
    landing, table, checkpoint = f"{data_root}/sf0.001/order_export.parquet", f"{tmp_path}/table", f"{tmp_path}/checkpoint"
    ingest.run_to_end(spark, landing, table, checkpoint)
    figures = ingest.month_figures(spark, table, [201901, 201902])
    assert "Coalesce" not in figures._jdf.queryExecution().executedPlan().toString()
    assert figures.count() == 2 and figures.rdd.getNumPartitions() == 1


def test_copies_are_shuffled_once(spark, data_root):
    export = load_export(spark, f"{data_root}/sf0.001")
    assert "max_by" not in ingest.latest_lines(ingest.line_rows(export))._jdf.queryExecution().executedPlan().toString()


def test_a_large_backlog_gets_more_state_partitions(spark, data_root, tmp_path, monkeypatch):
    landing, checkpoint = f"{data_root}/sf0.001/order_export.parquet", tmp_path / "checkpoint"
    wanted = int(spark.conf.get("spark.sql.shuffle.partitions")) + 3
    monkeypatch.setattr(ingest, "STATE_BYTES", os.path.getsize(landing) // wanted)
    ingest.run_to_end(spark, landing, f"{tmp_path}/table", str(checkpoint))
    assert len([x for x in (checkpoint / "state" / "0").iterdir() if x.name.isdigit()]) >= wanted
