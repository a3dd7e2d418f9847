"""Numbering and sums over blocks of time equal a plain window, also for one very active group."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.functions.sequence import HOUR_MICROS, running_sums, sequence_within_groups


def rows(spark):
    # made-up rows: one hot group over many hours, a NULL group, small groups, missing and negative times
    made = [("hot", (i % 997 - 50) * HOUR_MICROS // 7, i) for i in range(4000)]
    made += [(None, i % 13 * HOUR_MICROS, 10_000 + i) for i in range(600)]
    made += [(f"g{i % 50}", None if i % 7 == 0 else i * HOUR_MICROS // 3, 20_000 + i) for i in range(500)]
    made += [("hot", None, 30_000 + i) for i in range(20)]
    return spark.createDataFrame(made, "g string, ts long, id long")


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_sequence_matches_window(spark):
    df = rows(spark)
    got = sequence_within_groups(df, ["g"], "ts", [F.col("id").asc()], "seq", "before")
    w = Window.partitionBy("g").orderBy(F.col("ts").asc_nulls_first(), "id")
    assert same(got, df.withColumn("seq", F.row_number().over(w).cast("long")).withColumn("before", F.lag("ts").over(w)))


def test_running_sums_match_window(spark):
    df = rows(spark)
    value = F.when(F.col("id") % 3 > 0, F.col("id"))
    got = running_sums(df, ["g"], "ts", [F.col("id").asc()], {"total": value})
    w = Window.partitionBy("g").orderBy(F.col("ts").asc_nulls_first(), "id").rowsBetween(Window.unboundedPreceding, 0)
    known = F.coalesce(value, F.lit(0))
    want = df.withColumn("total", F.sum(known).over(w)).withColumn("total_total", F.sum(known).over(Window.partitionBy("g")))
    assert same(got, want)
