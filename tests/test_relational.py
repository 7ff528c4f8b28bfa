"""Literal rows, union, filters, quality checks and the Python-rule UDF."""

from pyspark.sql import functions as F

from tripcast.functions.trips import distance_category, payment_label
from tripcast.functions.udf import python_scalar_udf
from tripcast.operators.quality import check_not_null, check_table_contract, check_unique, null_counts
from tripcast.operators.relational import (filter_equals, filter_not_null, literal_rows,
                                           union_all)
from tripcast.sources import read_table


def test_first_and_second_models(spark):
    first = union_all(literal_rows(spark, [1]), literal_rows(spark, [None], type_name="void"))
    assert first.schema["id"].dataType.simpleString() == "int"
    assert sorted(r.id for r in first.collect() if r.id is not None) == [1]
    assert first.count() == 2
    second = filter_equals(first, "id", 1)
    assert [r.id for r in second.collect()] == [1]
    assert filter_not_null(first, "id").count() == 1


def test_unique_and_not_null_checks(spark):
    df = literal_rows(spark, [1, None, None])
    assert check_unique(df, "id").count() == 0
    assert check_not_null(df, "id").count() == 2
    dup = literal_rows(spark, [1, 1, 2, None])
    assert [tuple(r) for r in check_unique(dup, "id").collect()] == [(1, 2)]


def test_table_contract_finds_planted_violations(spark):
    rows = [(1, "a"), (1, "b"), (None, "x" * 300), (2, "é" * 255), (3, None)]
    df = spark.createDataFrame(rows, "k bigint, s string")
    got = {r.rule: r.violations for r in check_table_contract(df, "k", {"s": 255}).collect()}
    assert got == {"k_not_null": 1, "k_unique": 1, "s_max_255": 1}
    nulls = {r.column_name: r.null_rows for r in null_counts(df, ["k", "s"]).collect()}
    assert nulls == {"k": 1, "s": 1}


def test_native_rules_equal_python_rules(spark, data_dir):
    def python_distance_rule(d):
        if d is None:
            return None
        if d <= 2:
            return "0-2 km"
        if d <= 5:
            return "2-5 km"
        return ">5 km"

    names = {1: "Credit Card", 2: "Cash", 3: "No Charge", 4: "Disputed"}
    trips = read_table(spark, f"{data_dir}/odd", "taxi_trips")
    band_udf = python_scalar_udf(python_distance_rule)
    pay_udf = python_scalar_udf(lambda c: names.get(c, "Unknown"))
    diff = trips.select(
        distance_category().alias("a"), band_udf(F.col("trip_distance")).alias("b"),
        payment_label().alias("c"), pay_udf(F.col("payment_type")).alias("d"),
    ).filter(~F.col("a").eqNullSafe(F.col("b")) | ~F.col("c").eqNullSafe(F.col("d")))
    assert diff.count() == 0


def test_scale_conf_sizes_partitions():
    from tripcast.session import scale_conf
    big = scale_conf(100 * 10**12, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) > 300_000
    small = scale_conf(10**6, 8, executor_memory_bytes=1 << 30)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(small["spark.sql.files.maxPartitionBytes"]) == 64 << 20
