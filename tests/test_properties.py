"""Properties of the gap fill and the blocked ordered scans (Hypothesis)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamloom.operators.intervals import fill_index_gaps

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.dictionaries(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 300)), st.integers(1, 5), min_size=1, max_size=40))
def test_fill_covers_every_interval_once(spark, counts):
    df = spark.createDataFrame([(g, k, n) for (g, k), n in counts.items()], "g string, k long, n long")
    got = {(r.g, r.k): r.n for r in fill_index_gaps(df, ["g"]).collect()}
    for g in {g for g, _ in counts}:
        ks = [k for h, k in counts if h == g]
        for k in range(min(ks), max(ks) + 1):
            assert got.pop((g, k)) == counts.get((g, k), 0)
    assert not got
