"""Evaluations of question files and reports on saved results, against the tables and pandas."""

import json
import os

import pandas as pd
import pytest
from arbiter.operators import status
from arbiter.operators.inference import RecordedBackend
from arbiter.operators.statistics import describe
from arbiter.plans.saved_files import evaluate_files, report_saved_results
from arbiter.sources import results


def test_describe_equals_pandas(spark):
    values = [(g, (i * 7919 % 1000) / 7 if i % 11 else None) for g in range(3) for i in range(400 * g + 1)] + [(9, None), (8, 0.5), (8, 0.5)]
    got = {r.g: r for r in describe(spark.createDataFrame(values, "g int, v double"), ["g"], "v").collect()}
    for g, f in pd.DataFrame(values, columns=["g", "v"]).groupby("g"):
        d = f.v.astype(float).describe()
        want = [None if x != x else pytest.approx(x) for x in d]
        r = got[g]
        assert [r.n, r.mean, r.std, r.min, r.q25, r.q50, r.q75, r.max] == want
