import os

from pyspark.sql import functions as F

from forgeline.operators.ids import assign_serial_ids, sort_into_ranges


def _stored_rows(spark, scratch_dir):
    """3,000 rows, a third of them copies of one record, read back from Parquet."""
    hot = [(1, "a", 5.0)] * 1000
    rest = [(i % 97, f"k{i}", float(i)) for i in range(2000)]
    path = os.path.join(scratch_dir, "rows")
    spark.createDataFrame(hot + rest, "day int, key string, value double").repartition(6).write.parquet(path)
    return spark.read.parquet(path)


def test_ids_follow_the_order_without_gaps(spark, scratch_dir):
    rows = _stored_rows(spark, scratch_dir)
    order = [F.col("day").asc(), F.col("key").asc(), F.col("value").asc()]
    numbered = assign_serial_ids(rows, order, "rid", 10, split_ties=True)
    got = numbered.orderBy("rid").collect()
    assert [r["rid"] for r in got] == list(range(11, 3011))
    keys = [(r["day"], r["key"], r["value"]) for r in got]
    assert keys == sorted(keys)


def test_a_run_of_copies_is_spread_over_several_ranges(spark, scratch_dir):
    rows = _stored_rows(spark, scratch_dir)
    order = [F.col("day").asc(), F.col("key").asc(), F.col("value").asc()]
    numbered = assign_serial_ids(rows, order, "rid", 0, split_ties=True)
    hot = numbered.where((F.col("day") == 1) & (F.col("key") == "a"))
    ids = sorted(r["rid"] for r in hot.collect())
    assert ids == list(range(ids[0], ids[0] + 1000))
    # Small test data would otherwise be merged into one partition at run time.
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        ranges = sort_into_ranges(rows, order, split_ties=True).where(F.col("key") == "a")
        assert ranges.select("__part").distinct().count() > 1
        plain = sort_into_ranges(rows, order).where(F.col("key") == "a")
        assert plain.select("__part").distinct().count() == 1
    finally:
        spark.conf.set(setting, before)


def test_unique_orders_need_no_tie_break(spark):
    rows = spark.createDataFrame([(i, f"b{i % 7}") for i in range(200)], "n int, name string")
    numbered = assign_serial_ids(rows, [F.col("n").desc()], "seq", 0)
    got = {r["n"]: r["seq"] for r in numbered.collect()}
    assert got == {n: 200 - n for n in range(200)}
