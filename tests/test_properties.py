"""Laws: the latest-version rule and the ridge fit do not depend on row order or partitioning."""

import random

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from turnstile.operators import keep_latest
from turnstile.plans import model

ROWS = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(0, 5)),          # key, sometimes null
              st.sampled_from(["F_01.json", "F_02.json", "F_10.json"]),
              st.integers(0, 3), st.integers(0, 3), st.integers(-50, 50)),
    min_size=1, max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, seed=st.integers(0, 1000), parts=st.integers(1, 5))
def test_keep_latest_is_order_and_partition_free(spark, rows, seed, parts):
    unique = {(r[0], r[1], r[2], r[3]): r for r in rows}
    rows = list(unique.values())
    random.Random(seed).shuffle(rows)
    df = spark.createDataFrame(rows, "key int, source_file string, position int, _item int, value int") \
        .repartition(parts)
    got = {r["key"]: (r["source_file"], r["position"], r["value"])
           for r in keep_latest(df, "key", earliest_first=["position", "_item"]).collect()}
    best = {}
    for k, f, p, i, v in rows:
        rank = (f, -p, -i)
        if k not in best or rank > best[k][0]:
            best[k] = (rank, (f, p, v))
    assert got == {k: v[1] for k, v in best.items()}


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(0, 10_000), parts=st.integers(1, 4))
def test_ridge_fit_is_partition_free(spark, seed, parts):
    rng = random.Random(seed)
    rows = [(i, rng.choice(["A", "B", "C"]), rng.choice(["X", "Y"]), rng.randint(1, 12), rng.randint(0, 1),
             rng.uniform(0, 1000)) for i in range(20)]
    schema = "session_id bigint, competition_name string, venue_name string, month int, is_weekend int, y double"
    one = {r["term"]: r["coefficient"] for r in model.ridge_fit(spark.createDataFrame(rows, schema), 1.0).collect()}
    shuffled = rows[:]
    rng.shuffle(shuffled)
    many = spark.createDataFrame(shuffled, schema).repartition(parts)
    other = {r["term"]: r["coefficient"] for r in model.ridge_fit(many, 1.0).collect()}
    assert set(one) == set(other)
    assert np.allclose([one[t] for t in one], [other[t] for t in one], rtol=1e-9, atol=1e-6)
