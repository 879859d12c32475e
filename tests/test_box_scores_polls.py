from __future__ import annotations

import pytest
from gridspark.plans import drives as D
from gridspark.plans import polls as P
from tests.conftest import assert_same, read_sql


@pytest.mark.parametrize("which", ["mid", "odd"])
@pytest.mark.parametrize("job", ["poll_rank_history", "recruiting_team_ranks"])
def test_poll_jobs_match_oracle(spark, request, which, job):
    root = request.getfixturevalue(which)
    assert_same(getattr(P, job)(spark, root), root, read_sql(P.__file__, job))


@pytest.mark.parametrize("which", ["mid", "odd"])
def test_drives_upsert_matches_oracle(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(D.drives_upsert(spark, root), root, read_sql(D.__file__, "drives_upsert"))
