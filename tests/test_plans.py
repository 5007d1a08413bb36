"""Physical plan properties that matter at scale: pruning, pushdown, no per-row Python, no edge reshuffle."""

from __future__ import annotations

import contextlib
import io
from tessera.plans import recommend, text


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_rating_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(recommend.latest_rating_per_pair(spark, sf0001))
    assert "PushedFilters: [IsNotNull(movie_id), IsNotNull(rating), In(rating," in plan
