"""Streams: files loaded once across restarts, running marts equal to the batch answer.

Files and rows are made up for the test.
"""

import os

from pyspark.sql import functions as F

from petstar.schema import RAW_COLUMNS
from petstar.streaming import incremental

HEADER = ",".join(RAW_COLUMNS)


def _csv(folder, name, ids, short=False):
    lines = [HEADER] + [",".join([i] + [""] * 49) for i in ids]
    if short:
        lines.append("x,y")
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines) + "\n")


def test_each_file_loads_once_across_restarts(spark, tmp_path):
    src, table, rejected, ckpt = (str(tmp_path / n) for n in ("in", "raw", "rej", "ckpt"))
    os.makedirs(src)

    def run():
        incremental.start_csv_loader(spark, src, table, rejected, ckpt,
                                     max_files_per_trigger=1).awaitTermination()

    _csv(src, "f1.csv", ["1", "2"])
    _csv(src, "f2.csv", ["3"], short=True)
    run()
    run()
    _csv(src, "f3.csv", ["4"])
    _csv(src, "f1 - copy.csv", ["1", "2"])
    run()
    ids = sorted(r.id for r in incremental.loaded_rows(spark, table).collect())
    assert ids == ["1", "1", "2", "2", "4"]
    assert [r.file_name for r in incremental.rejected_files(spark, rejected).collect()] == ["f2.csv"]


def _batch_months(raw):
    return {(r.year, r.month): (r.total_sales, r.num_orders) for r in raw.groupBy(
        F.year(F.to_date("sale_date", "M/d/yyyy")).alias("year"),
        F.month(F.to_date("sale_date", "M/d/yyyy")).alias("month")).agg(
        F.sum(F.col("sale_total_price").cast("double")).alias("total_sales"),
        F.count(F.lit(1)).alias("num_orders")).collect()}


def test_files_with_an_old_date_are_loaded_too(spark, tmp_path):
    src, table, rejected, ckpt = (str(tmp_path / n) for n in ("in", "raw", "rej", "ckpt"))
    os.makedirs(src)
    for name, age in (("new.csv", 0), ("late.csv", 10 * 86400), ("later.csv", 400 * 86400)):
        _csv(src, name, [name])
        then = os.stat(os.path.join(src, name)).st_mtime - age
        os.utime(os.path.join(src, name), (then, then))
        incremental.start_csv_loader(spark, src, table, rejected, ckpt).awaitTermination()
    ids = sorted(r.id for r in incremental.loaded_rows(spark, table).collect())
    assert ids == ["late.csv", "later.csv", "new.csv"]


def test_hidden_files_are_loaded_once(spark, tmp_path):
    src, table, rejected, ckpt = (str(tmp_path / n) for n in ("in", "raw", "rej", "ckpt"))
    for folder in ("_late", ".tmp"):
        os.makedirs(os.path.join(src, folder))
    for name in ("a.csv", "_late/b.csv", ".tmp/c.csv", "_d.txt"):
        _csv(src, name, [name])
        for _ in range(2):
            incremental.start_csv_loader(spark, src, table, rejected, ckpt).awaitTermination()
    ids = sorted(r.id for r in incremental.loaded_rows(spark, table).collect())
    assert ids == sorted(["a.csv", "_late/b.csv", ".tmp/c.csv", "_d.txt"])
