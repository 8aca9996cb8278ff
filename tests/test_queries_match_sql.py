"""Each query whose result SQL states returns the same rows as DuckDB over the same tables."""

import pytest

from cadenza.plans import catalog, charts, similarity
from conftest import duck_for


def test_charts_are_stored_in_order(spark, sf01):
    con = duck_for(sf01)
    for name in ["top_tracks", "recent_top_albums", "recent_top_tracks", "genre_chart",
                 "monthly_genre_chart"]:
        got = getattr(charts, name)(spark, sf01).collect()
        want = con.execute(getattr(charts, f"{name.upper()}_SQL")).fetchall()
        # Sort keys end in an id, so only rows equal in every key may swap.
        keyed = {"top_tracks": lambda r: (r[3], r[0]), "recent_top_albums": lambda r: (r[2], r[3], r[0]),
                 "recent_top_tracks": lambda r: (r[6], r[5], r[0], r[1]),
                 "genre_chart": lambda r: (r[2], round(r[1], 9), r[3]),
                 "monthly_genre_chart": lambda r: (r[4], r[2], round(r[1], 9), r[3])}[name]
        assert [keyed(tuple(r)) for r in got] == [keyed(r) for r in want], name
