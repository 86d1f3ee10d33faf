"""Core operators on random small tables with nulls, ties and repeats."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobgov.operators.latest import latest_per_key, top_n_per_key
from jobgov.plans import schedules
from tests.test_schedules import field_values

SETTINGS = settings(max_examples=25, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

# Made-up rows for the test: small value ranges force ties, None forces nulls.
ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]),
                          st.one_of(st.none(), st.integers(0, 3)),
                          st.one_of(st.none(), st.sampled_from(["x", "y", ""]))),
                min_size=0, max_size=30)


def key(v):
    return (0,) if v is None else (1, v)


@SETTINGS
@given(rows=ROWS)
def test_latest_per_key_is_the_python_maximum(spark, rows):
    df = spark.createDataFrame(rows, "k string, t int, s string")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], ["t", "s"]).collect())
    want = {}
    for k, t, s in rows:
        if k not in want or (key(t), key(s)) > (key(want[k][0]), key(want[k][1])):
            want[k] = (t, s)
    assert got == sorted((k, t, s) for k, (t, s) in want.items())


@SETTINGS
@given(rows=ROWS, n=st.integers(0, 4))
def test_top_n_per_key_ranks_like_python(spark, rows, n):
    df = spark.createDataFrame(rows, "k string, t int, s string").repartition(3)
    got = sorted((r.k, r.rank, r.t, r.s) for r in top_n_per_key(df, ["k"], ["t", "s"], n,
                                                                    rank_col="rank").collect())
    want = []
    for k in {r[0] for r in rows}:
        ordered = sorted([r for r in rows if r[0] == k], key=lambda r: (key(r[1]), key(r[2])),
                         reverse=True)[:n]
        want += [(k, i + 1, t, s) for i, (_, t, s) in enumerate(ordered)]
    assert got == sorted(want)


FIELD = st.lists(st.one_of(
    st.just("*"),
    st.integers(0, 59).map(str),
    st.tuples(st.integers(0, 59), st.integers(0, 59)).map(lambda p: f"{min(p)}-{max(p)}"),
    st.tuples(st.sampled_from(["*", "5", "10-40"]), st.integers(1, 20)).map(
        lambda p: f"{p[0]}/{p[1]}")), min_size=1, max_size=3).map(",".join)


@SETTINGS
@given(fields=st.lists(FIELD, min_size=1, max_size=8))
def test_cron_field_expansion_matches_python(spark, fields):
    df = spark.createDataFrame([(f,) for f in fields], "f string")
    got = [r[0] for r in df.select(schedules.expand_field(F.col("f"), 0, 59)).collect()]
    assert [set(g) for g in got] == [field_values(f, 0, 59) for f in fields]
    assert all(g == sorted(g) for g in got)
