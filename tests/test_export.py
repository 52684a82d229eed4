"""The CSV export reads back exactly, one folder per area, and a new export replaces the old one."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfwise.plans.release_jobs import CSV_READ, REPORT_SCHEMA, current_export, export_report, read_export


def test_round_trip_with_awkward_text(spark, scratch_dir):
    # made-up labels with Thai text, delimiters, quotes, line breaks, empty strings and nulls
    names = ['ร้านค้า "ดี", สาขา 1', "multi\nline", "", None, 'trailing \\', "a,b;c"]
    rows = [
        (i, 1 + i % 2, 100 + i, 3, 1, f"C{i}", n, None if i % 2 else "", 13.5 + i, 100.25, n, None, "snack",
         f"EA-00{1 + i % 2}", "พื้นที่", None)
        for i, n in enumerate(names)
    ]
    report = spark.createDataFrame(rows, REPORT_SCHEMA)
    root = f"{scratch_dir}/export"
    first = export_report(report, root)
    back = read_export(spark, root)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, report.collect()), key=str)
    for code in ("EA-001", "EA-002"):
        part = spark.read.options(**CSV_READ).csv(f"{first}/area_code={code}")
        assert part.count() == report.filter(F.col("area_code") == code).count()
    second = export_report(report.filter(F.col("area_id") == 1), root)
    assert current_export(spark, root) == second
    assert read_export(spark, root).count() == report.filter(F.col("area_id") == 1).count()


def test_a_large_area_is_written_by_several_tasks(spark, scratch_dir):
    values = {"area_code": F.lit("EA-001"), "outlet_id": F.col("id"), "outlet_name": F.sha2(F.col("id").cast("string"), 512)}
    report = spark.range(0, 20_000, numPartitions=16).select(
        *(values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in REPORT_SCHEMA)
    )
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "200k")
    try:
        export_report(report, f"{scratch_dir}/export")
    finally:
        spark.conf.set(size, before)
    back = read_export(spark, f"{scratch_dir}/export")
    assert back.count() == 20_000
    assert len(back.inputFiles()) > 1
