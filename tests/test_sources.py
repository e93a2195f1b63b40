"""Reading landed CSV and JSON-lines files written by the test itself."""

import os

from pyspark.sql import functions as F

from tillflow.plans.batch import region_daily_sales_from_lines
from tillflow.plans.intake import batch_job_from_csv
from tillflow.session import prepare_session
from tillflow.sources.files import (
    MOST_COLUMNS,
    read_checked_csv,
    read_csv_headers,
    read_csv_lines,
)

HEADER = "transaction_id,customer_id,transaction_date,transaction_amount,region_id,product_id,quantity,payment_method"


def write(folder, name, text, encoding="utf-8"):
    path = os.path.join(folder, name)
    with open(path, "w", encoding=encoding, newline="") as handle:
        handle.write(text)
    return path


def test_csv_headers_checked_per_file(spark, scratch):
    # Made-up till files: one good, one with a byte-order mark, one with two
    # columns swapped, one lacking the last column.
    write(scratch, "a.csv", HEADER + "\nT1,C1,2024-03-17,10.00,R1,P1,1,Cash\n")
    write(scratch, "b.csv", "﻿" + HEADER + "\nT2,C2,2024-03-17,5.50,R1,P1,2,UPI\n")
    swapped = HEADER.replace("transaction_amount,region_id", "region_id,transaction_amount")
    write(scratch, "c.csv", swapped + "\nT3,C3,2024-03-17,R1,7.00,P1,1,Cash\n")
    short = HEADER.rsplit(",", 1)[0]
    write(scratch, "d.csv", short + "\nT4,C4,2024-03-17,1.00,R1,P1,1\n")
    headers = {
        os.path.basename(r["file_path"]): r["header_ok"] for r in read_csv_headers(spark, scratch).collect()
    }
    assert headers == {"a.csv": True, "b.csv": True, "c.csv": False, "d.csv": False}
    ids = sorted(r["transaction_id"] for r in read_checked_csv(spark, scratch).collect())
    assert ids == ["T1", "T2"]


def test_csv_empty_and_quoted_fields(spark, scratch):
    write(scratch, "e.csv", HEADER + '\nT1,,2024-03-17,"",R1,P1,1,Cash\nT2,C2,2024-03-17,3e2,R1,P1,2\n')
    rows = {r["transaction_id"]: r for r in read_csv_lines(spark, scratch).collect()}
    assert rows["T1"]["customer_id"] is None
    assert rows["T1"]["transaction_amount"] == ""
    assert rows["T2"]["payment_method"] is None
    summary = region_daily_sales_from_lines(read_csv_lines(spark, scratch)).collect()
    assert summary == []


def test_csv_fields_keep_every_character(spark, scratch):
    # Made-up till files: quotes, commas and line breaks inside fields, columns
    # in another order, an unknown one, one missing, and a line without values.
    write(scratch, "a.csv", HEADER + '\n"say ""hi"", you","two\nlines",2024-03-17," 1.00 ","","\u6f22\r\nx",,Cash\n,,,,,,,\n')
    write(scratch, "b.csv", "\ufeffquantity,note,transaction_id\n3,x,T1\n4,,T2\n")
    write(scratch, "c.csv", HEADER + "\n")
    found = {(os.path.basename(r[0]), r[1]): tuple(r)[2:] for r in read_csv_lines(spark, scratch).collect()}
    assert found == {
        ("a.csv", 1): ('say "hi", you', "two\nlines", "2024-03-17", " 1.00 ", "", "\u6f22\r\nx", None, "Cash"),
        ("a.csv", 2): (None,) * 8,
        ("b.csv", 1): ("T1", None, None, None, None, None, "3", None),
        ("b.csv", 2): ("T2", None, None, None, None, None, "4", None),
    }


def test_batch_job_starts_from_csv_files(spark, scratch):
    # Made-up landings; the second has two columns swapped and is refused.
    for k, header in enumerate([HEADER, HEADER.replace("customer_id,transaction_date", "transaction_date,customer_id")]):
        os.makedirs(f"{scratch}/in/file_id={k}")
        write(f"{scratch}/in/file_id={k}", "sales.csv", header + f"\nT{k},C1,2024-03-17,2.50,R1,P1,2,Cash\n")
    summary = batch_job_from_csv(spark, f"{scratch}/in", f"{scratch}/zones").collect()
    assert [(r["region_id"], r["transaction_count"], r["total_sales"]) for r in summary] == [("R1", 1, 2.5)]
    staged = spark.read.parquet(f"{scratch}/zones/staging/transactions")
    assert [r["customer_id"] for r in staged.orderBy("file_id").collect()] == ["C1", "2024-03-17"]


def test_csv_round_trip_through_batch_rules(spark, scratch):
    body = "\n".join(
        [
            "T1,C1,2024-03-17,10.005,R1,P1,1,Cash",
            "T1,C1,2024-03-17,10.004,R1,P1,1,Cash",
            "T2,C2,2024-03-17 23:59:59,1e1,R1,P2,3,UPI",
            "T3,C3,2024-02-30,1.00,R1,P2,3,UPI",
        ]
    )
    write(scratch, "f.csv", HEADER + "\n" + body + "\n")
    out = region_daily_sales_from_lines(read_csv_lines(spark, scratch)).collect()
    assert len(out) == 1
    row = out[0]
    assert (row["transaction_count"], row["total_quantity"]) == (2, 4)
    # The smaller amount survives for T1; 10.004 + 10 rounds to 20.00.
    assert row["total_sales"] == 20.0


def test_headers_of_files_split_into_many_blocks(spark, scratch):
    # Made-up till files large enough to be split into several read blocks.
    body = "".join(f"T{i},C{i},2024-03-17,1.00,R1,P1,1,Cash\n" for i in range(4000))
    write(scratch, "big1.csv", HEADER + "\n" + body)
    swapped = HEADER.replace("transaction_amount,region_id", "region_id,transaction_amount")
    write(scratch, "big2.csv", swapped + "\n" + body)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        headers = read_csv_headers(spark, scratch)
        assert spark.read.text(scratch).rdd.getNumPartitions() > 4
        got = {os.path.basename(r["file_path"]): (r["header_line"], r["header_ok"]) for r in headers.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == {"big1.csv": (HEADER, True), "big2.csv": (swapped, False)}


def test_short_lines_are_filled_by_the_parser(spark, scratch):
    # A made-up till file; selecting fewer columns than declared spares an exception per missing one.
    write(scratch, "a.csv", HEADER + "\nT1,C1,2024-03-17\n")
    lines = read_csv_lines(spark, scratch)
    declared = lines._jdf.queryExecution().optimizedPlan().collectLeaves().head().relation().schema()
    assert declared.length() == MOST_COLUMNS + 2
    assert [tuple(r)[2:] for r in lines.collect()] == [("T1", "C1", "2024-03-17", None, None, None, None, None)]


def test_many_folders_are_listed_by_few_tasks(spark, scratch):
    prepare_session(spark)
    spark.range(80).withColumn("day", F.col("id")).repartition(1).write.partitionBy("day").parquet(f"{scratch}/days")
    spark.sparkContext.setJobGroup("listing", "list folders")
    try:
        assert spark.read.schema("id long, day long").parquet(f"{scratch}/days").rdd.getNumPartitions() > 0
        tracker = spark.sparkContext.statusTracker()
        stages = [s for j in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(j).stageIds]
        tasks = [tracker.getStageInfo(s).numTasks for s in stages]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert tasks and max(tasks) <= 64
