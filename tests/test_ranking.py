"""Chunked numbering and running sums equal their single-window forms.

Inputs built here are made up for the tests.
"""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.functions.ranking import assign_ids, next_in_group, ordered_position, running_total, seq_chunk


def _frame(spark, rows):
    return spark.createDataFrame(rows, "seq bigint, grp string, v bigint")


ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.integers(-3, 3)), min_size=0, max_size=40
).map(lambda xs: [(i * 3 + 1, g, v) for i, (g, v) in enumerate(xs)])


@settings(max_examples=15, deadline=None)
@given(rows=ROWS, width=st.sampled_from([1, 2, 5, 1 << 18]))
def test_ordered_position_matches_row_number(spark, rows, width):
    df = _frame(spark, rows)
    got = ordered_position(df, [F.col("seq")], [(seq_chunk("seq", width), "asc")], partition=["grp"])
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("grp").orderBy("seq")))
    assert sorted(got.select("seq", "position").collect()) == sorted(want.select("seq", "position").collect())


@settings(max_examples=15, deadline=None)
@given(rows=ROWS, width=st.sampled_from([1, 4, 1 << 18]))
def test_running_total_and_next_in_group(spark, rows, width):
    df = _frame(spark, rows)
    got = running_total(df, ["grp"], "seq", F.col("v"), "total", width=width)
    w = Window.partitionBy("grp").orderBy("seq")
    want = df.withColumn("total", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    assert sorted(got.select("seq", "total").collect()) == sorted(want.select("seq", "total").collect())

    nxt = next_in_group(df, ["grp"], "seq", "v", "next_v", width=width)
    want_next = df.withColumn("next_v", F.lead("v").over(w))
    assert sorted(nxt.select("seq", "next_v").collect()) == sorted(want_next.select("seq", "next_v").collect())


def test_ids_do_not_depend_on_partitioning(spark):
    rows = [(s, "x", 0) for s in (9, 2, 40, 7, 1000000, 3)]
    stored = spark.createDataFrame([(10,)], "id bigint")
    a = assign_ids(_frame(spark, rows).repartition(1), stored).select("seq", "id").collect()
    b = assign_ids(_frame(spark, rows).repartition(5), stored).select("seq", "id").collect()
    assert sorted(a) == sorted(b)
    assert sorted(r.id for r in a) == list(range(11, 17))
    assert dict((r.seq, r.id) for r in a)[2] == 11


NAMES = st.lists(
    st.tuples(st.sampled_from(["Guest", "Ann", "Anna", "Bo", "", None]), st.integers(0, 99)),
    min_size=0, max_size=40, unique_by=lambda t: t[1],
)


@settings(max_examples=15, deadline=None)
@given(rows=NAMES)
def test_nested_chunks_match_row_number(spark, rows):
    df = spark.createDataFrame([(n, f"07{p:08d}") for n, p in rows], "name string, phone string")
    order = [F.col("name").asc_nulls_last(), F.col("phone").asc()]
    chunk = [
        (F.substring("name", 1, 1), "asc_nulls_last"),
        (F.col("name"), "asc_nulls_last"),
        (F.substring("phone", 1, 9), "asc"),
    ]
    got = ordered_position(df, order, chunk)
    want = df.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    assert sorted(got.select("phone", "position").collect()) == sorted(want.select("phone", "position").collect())
