"""Property tests on small generated inputs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from navette.operators.compare import MATCH, WARNING, compare_tables
from navette.operators.quantiles import order_statistics

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

values = st.lists(
    st.one_of(
        st.integers(-5, 5).map(float),
        st.floats(-1e12, 1e12, allow_nan=False, allow_infinity=False),
    ),
    min_size=1,
    max_size=60,
)


@SLOW
@given(xs=values, ys=values, buckets=st.sampled_from([2, 3, 16]))
def test_order_statistics_equal_sorting(spark, xs, ys, buckets):
    rows = [("x", v) for v in xs] + [("y", v) for v in ys]
    df = spark.createDataFrame(rows, "k string, v double")
    wanted = {"x": range(len(xs)), "y": [0, len(ys) // 2, len(ys) - 1]}
    got = order_statistics(df, "k", "v", wanted, buckets=buckets)
    for group, data in (("x", sorted(xs)), ("y", sorted(ys))):
        for r in wanted[group]:
            assert got[(group, r)] == data[r]


rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(-3, 3))),
    min_size=1,
    max_size=15,
)


@SLOW
@given(data=rows, seed=st.randoms())
def test_comparison_ignores_row_order_and_flags_changes(spark, data, seed):
    left = spark.createDataFrame(data, "n string, x bigint")
    shuffled = list(data)
    seed.shuffle(shuffled)
    as_double = [(n, None if x is None else float(x)) for n, x in shuffled]
    right = spark.createDataFrame(as_double, "n string, x double")
    assert compare_tables(left, right)[0] == MATCH
    changed = [(n, (x or 0) + 1) for n, x in shuffled[:1]] + shuffled[1:]
    other = spark.createDataFrame(changed, "n string, x bigint")
    same_multiset = sorted(map(repr, changed)) == sorted(map(repr, data))
    assert compare_tables(left, other)[0] == (MATCH if same_multiset else WARNING)
