"""Properties of the core operators on small made-up tables with NULLs and repeats."""

from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from courtline.operators.dedup import asc, desc, first_per_group, newest_per_key, number_rows

KEYS = st.sampled_from(["a", "b", "c", None])
TEAMS = st.sampled_from(["2TM", "ATL", "BOS", "bos", None])
ROWS = st.lists(st.tuples(KEYS, TEAMS, st.integers(0, 3), st.one_of(st.none(), st.integers(0, 50))),
                min_size=0, max_size=40)
SCHEMA = "k string, team string, t int, g int"
SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))


def _order_key(row):
    k, team, t, g = row
    return (team is None, team or "", -t, g is None, -(g or 0))


@SETTINGS
@given(ROWS)
def test_first_per_group_is_the_smallest_by_order(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {r.k: (r.team, r.t, r.g) for r in first_per_group(df, ["k"], [asc("team"), desc("t"), desc("g")]).collect()}
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    assert set(got) == set(groups)
    for k, members in groups.items():
        best = min(_order_key(m) for m in members)
        assert _order_key((k, *got[k])) == best


@SETTINGS
@given(ROWS)
def test_newest_per_key_keeps_the_largest_time(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.k, r.team): r.t for r in newest_per_key(df, ["k", "team"], "t").collect()}
    want = {}
    for k, team, t, _ in rows:
        want[(k, team)] = max(t, want.get((k, team), -1))
    assert got == want


@SETTINGS
@given(ROWS, st.integers(1, 5))
def test_number_rows_matches_row_number(spark, rows, parts):
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    got = number_rows(df, ["k"], [asc("team")]).collect()
    by_key = defaultdict(list)
    for r in got:
        by_key[r.k].append((r.rn, r.team))
    for k, numbered in by_key.items():
        numbered.sort()
        assert [n for n, _ in numbered] == list(range(1, len(numbered) + 1))
        teams = [t for _, t in numbered]
        assert teams == sorted(teams, key=lambda x: (x is None, x or ""))
    assert Counter((r.k, r.team) for r in got) == Counter((k, team) for k, team, _, _ in rows)
