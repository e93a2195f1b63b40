"""Event files taken into the raw zone over several runs."""

import datetime as dt
import os

import pytest

from tillflow.streaming.intake import read_event_files, take_in_event_files


def write(folder, name, text, age_days=0):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write(text)
    when = dt.datetime.now().timestamp() - age_days * 86400
    os.utime(path, (when, when))


def stored(spark, zone):
    return {(r["file_name"], r["line_number"]): r["payload"] for r in read_event_files(spark, zone).collect()}


def test_each_line_is_stored_once_even_from_old_files(spark, scratch):
    # Made-up event lines: broken, padded, blank, and a last one without line end.
    source, zone = f"{scratch}/in", f"{scratch}/zone"
    os.makedirs(source)
    take_in_event_files(spark, source, zone)
    assert stored(spark, zone) == {}
    write(source, "b.jsonl", '{"a":1}\n   \n\n  {"a":"漢"} \n{"cut')
    started = dt.datetime.now()
    take_in_event_files(spark, source, zone)
    first = {("b.jsonl", 1): '{"a":1}', ("b.jsonl", 4): '  {"a":"漢"} ', ("b.jsonl", 5): '{"cut'}
    assert stored(spark, zone) == first
    assert all(r["ingested_at"] >= started for r in read_event_files(spark, zone).collect())
    # A file far older than the one already read turns up.
    write(source, "a.jsonl", '{"a":1}\n{"a":1}\n', age_days=400)
    for _ in range(2):
        take_in_event_files(spark, source, zone)
        assert stored(spark, zone) == first | {("a.jsonl", 1): '{"a":1}', ("a.jsonl", 2): '{"a":1}'}
    assert read_event_files(spark, zone).count() == 5


def test_lines_are_numbered_across_blocks_and_batches(spark, scratch):
    source, zone = f"{scratch}/in", f"{scratch}/zone"
    os.makedirs(source)
    expected = {}
    for name in ("x.jsonl", "y.jsonl", "z.jsonl"):
        lines = [f"{name} {k}" if k % 7 else "" for k in range(1, 4001)]
        expected |= {(name, k): line for k, line in enumerate(lines, 1) if line}
        write(source, name, "\n".join(lines))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        take_in_event_files(spark, source, zone, max_files_per_trigger=2)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert stored(spark, zone) == expected


def test_missing_folder_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        take_in_event_files(spark, f"{scratch}/none", f"{scratch}/zone")
