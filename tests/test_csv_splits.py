"""Large CSV feeds are read by several tasks unless a quoted field holds a line break."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from casefeed.sources.feeds import records_span_lines, scan_wide_feed

from fixtures import CSV_IDS


# Made up: names with quotes and commas, and one with a line break in the middle of the file.
@pytest.mark.parametrize("name, splits", [('"a ""b"", c"', True), ('"a\nb ""c"" d\ne"', False)])
def test_rows_keep_their_place_in_every_layout(spark, scratch, name, splits):
    rows = 20_000
    for file in ("a", "b"):
        with open(f"{scratch}/{file}.csv", "w") as out:
            out.write("Province/State,Country/Region,Lat,Long,1/1/20,1/2/20\n")
            out.writelines(f"{name if i == rows // 2 else 'p'},C,1.0,2.0,{i},{i + 1}\n" for i in range(rows))
    assert records_span_lines(spark, scratch) != splits
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "50k")
    try:
        feed = scan_wide_feed(spark, scratch, fmt="csv", id_columns=CSV_IDS).df
        tasks = feed.select(F.spark_partition_id().alias("t"), "row_pos", "province_state", F.col("counts")[0].alias("n"))
        found = tasks.orderBy("row_pos").collect()
    finally:
        spark.conf.set(size, before)
    assert [r.row_pos for r in found] == list(range(2 * rows))
    assert [r.n for r in found] == [*range(rows), *range(rows)]
    assert found[rows // 2].province_state == name[1:-1].replace('""', '"')
    assert (len({r.t for r in found}) > 4) == splits
