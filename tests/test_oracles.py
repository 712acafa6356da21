"""Every job with reference SQL returns exactly what its SQL states.

Run on the smallest tables and on the odd tables (NULLs, repeated rows and
repeated keys), comparing multisets of rows.
"""

from __future__ import annotations

import os

import pytest

from formtally import jobs
from formtally.oracles import reference_sql
from helpers import assert_same, assert_same_aligned, duck

CASES = sorted(reference_sql().items())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, name, sql, folder, workdir):
    source = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    job = getattr(jobs, name)
    params = job.__code__.co_varnames[: job.__code__.co_argcount]
    df = job(spark, source, out_dir=workdir) if "out_dir" in params else job(spark, source)
    if "is_total" in df.columns:
        assert_same_aligned(df, duck(source), sql)
    else:
        assert_same(df, duck(source), sql)
