"""Landing: the raw zone holds one load; file-by-file landing never loses or doubles a file."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tillroll.plans import exports, processing
from tillroll.sources import landing, sql_view
from tillroll.sources.sinks import read_typed_csv, write_table
from tillroll.sources.tables import read_table


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")


def _same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_raw_landing_replaces_previous_load(spark, odd_dir):
    zone = os.path.join(_scratch(), "raw")
    export = read_table(spark, odd_dir, "txn_text")
    for _ in range(3):
        landing.land_raw(export, zone)
    assert _same(landing.read_raw_zone(spark, zone), export)


def test_file_landing_over_runs_with_a_stop(spark, odd_dir):
    root = _scratch()
    zone, manifest = f"{root}/zone", f"{root}/landed"
    export = read_table(spark, odd_dir, "txn_text")
    files = sorted(r["source_file"] for r in export.select("source_file").distinct().collect())
    first, second = files[: len(files) // 2], files[len(files) // 2 :]
    assert landing.land_new_files(spark, export.where(F.col("source_file").isin(first)), zone, manifest) == len(first)
    # A run that wrote its files but stopped before recording them in the manifest:
    stopped = export.where(F.col("source_file").isin(second[:2]))
    stopped.dropDuplicates(["source_file", "line_no"]).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("source_file").parquet(zone)
    assert landing.land_new_files(spark, export, zone, manifest) == len(second)
    assert landing.land_new_files(spark, export, zone, manifest) == 0
    expected = export.dropDuplicates(["source_file", "line_no"])
    landed = landing.read_landed_files(spark, zone)
    # (source_file, line_no) is unique on both sides, so set equality plus counts is multiset equality.
    assert landed.count() == expected.count()
    assert landed.subtract(expected).isEmpty() and expected.subtract(landed).isEmpty()


def test_csv_reading_keeps_text_exactly(spark):
    folder = _scratch()
    header = "transaction_id,timestamp,customer_id,customer_name,city,customer_type,product_name,category,price,quantity,total_amount"
    with open(os.path.join(folder, "export_1.csv"), "w") as f:
        f.write(header + "\n")
        f.write('TX_1,2024-03-01 10:30:05, 12 ,Ada,"",b2c ,P,"Toys > Kites",nan,3.7,NULL\n')
        f.write('TX_2,10:30:05,7,"Port O\'Danner",Nørrevik,B2B,,C,1.5,2,3\n')
    rows = landing.read_raw_csv(spark, folder).orderBy("line_no").collect()
    assert [r["line_no"] for r in rows] == [2, 3]
    assert rows[0]["city"] == "" and rows[0]["customer_id"] == " 12 " and rows[0]["customer_type"] == "b2c "
    assert rows[0]["total_amount"] == "NULL" and rows[1]["city"] == "Nørrevik"
    assert rows[1]["product_name"] is None
    assert rows[0]["source_file"].endswith("export_1.csv")


# Made-up values with everything that CSV treats specially.
ODD_VALUES = ["a\nb", "a\rb", "a\r\nb", "\n", "\r", 'say "hi"', '"', '""', "back\\slash", '\\"', "\\", "a,b", " padded ", "", None, "NULL", "#x", "\t", "é🙂"]


def test_csv_keeps_line_breaks_quotes_and_backslashes(spark):
    """Every value survives, and ``line_no`` is the line on which its record begins."""
    names = landing.S.TRANSACTION_COLUMNS
    rows = [[f"T{i}", *[v] * (len(names) - 1)] for i, v in enumerate(ODD_VALUES)]
    folder = os.path.join(_scratch(), "csv")
    df = spark.createDataFrame(rows, ", ".join(f"`{n}` string" for n in names)).coalesce(1)
    write_table(df, folder, fmt="csv")
    found = landing.read_raw_csv(spark, folder).orderBy("line_no").collect()
    assert [list(r)[: len(names)] for r in found] == rows
    line, expected = 2, []
    for _, *values in rows:
        expected.append(line)
        line += 1 + sum(len((v or "").replace("\r\n", "\n").replace("\r", "\n").split("\n")) - 1 for v in values)
    assert [r["line_no"] for r in found] == expected
    typed = read_typed_csv(spark, folder, df.schema)
    assert sorted(map(repr, map(list, typed.collect()))) == sorted(map(repr, rows))


def test_a_second_run_over_the_same_exports_changes_nothing(spark, odd_dir):
    """The stored table equals the processed export, run after run, and a stopped run leaves it readable."""
    root = _scratch()
    export = read_table(spark, odd_dir, "txn_text")
    write_table(export.select(*landing.S.TRANSACTION_COLUMNS), f"{root}/arriving", fmt="csv")
    expected = processing.process_transactions(processing.typed_landing(spark, odd_dir))
    for _ in range(2):
        exports.process_exports(spark, f"{root}/arriving", f"{root}/warehouse")
        assert _same(exports.stored_transactions(spark, f"{root}/warehouse"), expected)
    os.makedirs(f"{root}/warehouse/processed/version=2")  # begun, but not complete
    assert _same(exports.stored_transactions(spark, f"{root}/warehouse"), expected)


def test_sql_view_binds_parameters(spark):
    from rows import frame, txn
    from tillroll.plans.processing import process_transactions

    sql_view.register_transactions(process_transactions(frame(spark, [txn(city="Port O'Danner")])))
    hit = sql_view.query_transactions(spark, sql_view.TOP_CATEGORY_IN_CITY_QUERY, city="Port O'Danner")
    miss = sql_view.query_transactions(spark, sql_view.TOP_CATEGORY_IN_CITY_QUERY, city="x' OR '1'='1")
    assert hit.count() == 1 and miss.count() == 0


def test_csv_line_numbers_across_file_splits(spark):
    folder = _scratch()
    header = "transaction_id,timestamp,customer_id,customer_name,city,customer_type,product_name,category,price,quantity,total_amount"
    with open(os.path.join(folder, "big.csv"), "w") as f:
        f.write(header + "\n")
        for line in range(2, 5002):
            f.write(f"L{line},2024-03-01 10:30:05,{line},n,c,B2C,p,k,1.0,1,1.0\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        splits = spark.read.option("header", "true").csv(folder).select("_metadata.file_block_start")
        assert splits.distinct().count() > 1  # the file really is read in several splits
        rows = landing.read_raw_csv(spark, folder, line_breaks=False).select("transaction_id", "line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(rows) == 5000
    assert all(r["transaction_id"] == f"L{r['line_no']}" for r in rows)
