"""Text folders: positions survive split files, order survives writing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from keyrank.sources.text import read_lines, write_lines


def test_read_lines_keeps_positions_blank_lines_and_crlf(spark, scratch):
    folder = os.path.join(scratch, "text-in")
    os.makedirs(os.path.join(folder, "day 1"), exist_ok=True)
    big = [f"k{i},{i},{i * 2}" for i in range(3000)] + ["", "   ", "tail"]
    with open(os.path.join(folder, "day 1", "a.csv"), "w", newline="") as f:
        f.write("\r\n".join(big))
    with open(os.path.join(folder, "b.csv"), "w", newline="") as f:
        f.write("x\ny\r\nz")
    with open(os.path.join(folder, "c+d %20é.txt"), "w", newline="") as f:
        f.write("only")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_lines(spark, folder).orderBy("file_name", "line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file: dict = {}
    for r in rows:
        by_file.setdefault(r.file_name, []).append((r.line_no, r.line))
    assert [line for _, line in by_file["day 1/a.csv"]] == big
    assert [n for n, _ in by_file["day 1/a.csv"]] == list(range(1, len(big) + 1))
    assert by_file["b.csv"] == [(1, "x"), (2, "y"), (3, "z")]
    assert by_file["c+d %20é.txt"] == [(1, "only")]
    assert {r.file_name for r in read_lines(spark, "file:" + folder).select("file_name").distinct().collect()} == set(by_file)


def test_write_lines_orders_files_by_name(spark, scratch):
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("k")).withColumn("line", F.format_string("%05d", "k"))
    folder = os.path.join(scratch, "text-out")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_lines(df.repartition(6), folder, order_by=["k"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    assert len(files) > 1
    text = "".join(open(os.path.join(folder, f)).read() for f in files)
    assert text == "".join(f"{k:05d}\n" for k in range(5000))
    back = read_lines(spark, folder, numbering="folder").orderBy("pos").collect()
    assert [(r.pos, r.line) for r in back] == [(k + 1, f"{k:05d}") for k in range(5000)]


def test_lines_are_numbered_across_the_splits_of_a_file(spark, tmp_path):
    for name, n in (("a.txt", 3000), ("b.txt", 1), ("c.txt", 500)):
        (tmp_path / name).write_text("".join(f"{name} {i}\n" for i in range(1, n + 1)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        by_file = read_lines(spark, str(tmp_path))
        assert by_file.rdd.getNumPartitions() > 3
        assert by_file.count() == 3501
        assert by_file.where("line != concat(file_name, ' ', line_no)").count() == 0
        whole = read_lines(spark, str(tmp_path), numbering="folder").orderBy("pos").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r.pos for r in whole] == list(range(1, 3502))
    assert [whole[i].line for i in (0, 2999, 3000, 3001, 3500)] == ["a.txt 1", "a.txt 3000", "b.txt 1", "c.txt 1", "c.txt 500"]
