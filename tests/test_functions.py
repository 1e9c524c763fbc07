"""Column functions on small, made-up edge-case rows."""

from lodgelake.functions import (
    holdout_flag,
    label_reserved,
    label_sentiment,
    parse_money,
    parse_percent,
    review_day,
    zero_fill,
)


def test_parse_money(spark):
    df = spark.createDataFrame([("$1,250.00",), (" 85.00 ",), ("$",), (None,), ("85",), ("abc",), ("1.5d",)], "p string")
    got = [r[0] for r in df.select(parse_money("p")).collect()]
    assert got == [1250.0, 85.0, None, None, 85.0, None, None]


def test_parse_percent(spark):
    df = spark.createDataFrame([("96%",), ("100 %",), ("N/A",), (None,)], "p string")
    assert [r[0] for r in df.select(parse_percent("p")).collect()] == [96.0, 100.0, None, None]


def test_review_day(spark):
    df = spark.createDataFrame(
        [("2019-02-28",), (" 2019-02-28 ",), ("2019-02-30",), ("2019/02/28",), ("28/02/2019",), ("",), (None,),
         ("2019-2-28",), ("2019-02-28\n",)], "d string")
    got = [str(r[0]) if r[0] else None for r in df.select(review_day("d")).collect()]
    assert got == ["2019-02-28", "2019-02-28", None, None, None, None, None, None, None]


def test_zero_fill(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (2.7,)], "x double")
    assert [r[0] for r in df.select(zero_fill("x")).collect()] == [0.0, 0.0, 2.7]


def test_labels(spark):
    df = spark.createDataFrame([(0.0, 8.0), (0.25, 8.25)], "rate double, rating double")
    got = df.select(label_reserved("rate"), label_sentiment("rating")).collect()
    assert [tuple(r) for r in got] == [(0, 0), (1, 1)]


def test_holdout_split_is_stable_and_near_20_percent(spark):
    df = spark.range(0, 20000).withColumn("h", holdout_flag("id"))
    share = df.where("h").count() / 20000
    assert abs(share - 0.2) < 0.01
    again = spark.range(0, 20000).repartition(7).withColumn("h", holdout_flag("id"))
    assert df.where("h").select("id").exceptAll(again.where("h").select("id")).count() == 0


def test_every_job_is_callable():
    from lodgelake.jobs import JOBS
    assert len(JOBS) >= 50 and all(callable(f) for f in JOBS.values())


def test_command_line_writes_a_job_result(spark, sf_small, tmp_dir):
    from lodgelake.__main__ import main
    main(["price_by_segment", sf_small, "--out", f"{tmp_dir}/out"])
    assert spark.read.parquet(f"{tmp_dir}/out").count() > 0
