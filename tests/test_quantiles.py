"""Exact percentiles agree with numpy, including when values are refined through buckets."""

import numpy as np
import pytest

from aqflow.functions.quantiles import exact_percentiles


@pytest.mark.parametrize("max_rank_values,fanout", [(5_000_000, 1024), (40, 4), (7, 3)])
def test_matches_numpy(spark, max_rank_values, fanout):
    rng = np.random.default_rng(7)
    rows = []
    for g, n in (("a", 1), ("b", 2), ("c", 500), ("d", 3000)):
        vals = np.round(rng.normal(50, 20, n) * 4) / 4          # many repeated values
        rows += [(g, float(v)) for v in vals]
    rows += [("c", None), ("e", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.25, 0.5, 0.95, 1.0]
    got = {(r["g"], r["prob"]): (r["n"], r["value"])
           for r in exact_percentiles(df, "v", probs, ["g"], max_rank_values=max_rank_values, fanout=fanout).collect()}
    for g in "abcd":
        vals = np.array([v for k, v in rows if k == g and v is not None])
        for p in probs:
            n, value = got[(g, p)]
            assert n == len(vals)
            assert value == pytest.approx(float(np.quantile(vals, p)), abs=1e-12), (g, p)
    assert not any(k[0] == "e" for k in got)


def test_pooled_single_group(spark):
    df = spark.createDataFrame([(float(v),) for v in (10, 20, 30, 40)], "v double")
    r = exact_percentiles(df, "v", [0.95], max_rank_values=2, fanout=2).first()
    assert (r["n"], r["value"]) == (4, 38.5)
