"""Page jobs on small made-up pages with hand-written results."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import DecimalType, LongType, StructField, StructType, TimestampType

from courtline.plans import pages, reconciliation

SEASON_HEAD = "<tr><th>Rk</th>" + "".join(f'<th class="poptip center" data-stat="s{i}">{t}</th>'
                                           for i, t in enumerate(pages.SEASON_TITLES)) + "</tr>"
WIDTH = len(pages.SEASON_TITLES)


def season_line(player: str, team: str, games: str, width: int = WIDTH) -> str:
    cells = [player, "25", team, "C", games] + ["1"] * (WIDTH - 5)
    return "<tr><th>1</th>" + "".join(f"<td>{c}</td>" for c in cells[:width]) + "</tr>"


def season_page(*lines: str) -> str:
    return f"<div id='div_totals_stats'><table>{SEASON_HEAD}{''.join(lines)}</table></div>"


LEGEND = "".join('<th class="center">x</th>' for _ in range(30)) + '<th class="over_header center">o</th>' * 3
CONTRACT_HEAD = "<tr><th>o</th></tr><tr>" + "".join(f'<th class="center">{t}</th>' for t in pages.CONTRACT_TITLES) + "</tr>"


def contract_page(*cells: list[str]) -> str:
    body = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in row) + "</tr>" for row in cells)
    return f"<div id='div_player-contracts'>{LEGEND}<table>{CONTRACT_HEAD}{body}</table></div>"


@pytest.fixture(scope="module")
def season_pages(spark):
    old = season_page(season_line("Ann", "AAA", "10"), season_line("Bo", "BBB", "9"), season_line("Cy", "CCC", "8"))
    new = season_page(season_line("Ann", "AAA", "11"), season_line("Bo", "BBB", "9"), season_line("Di", "DDD", "7", WIDTH - 2),
                      season_line("League Average", "", "5"))
    rows = [(1, "u", 2025, datetime(2025, 1, 1), old), (2, "u", 2025, datetime(2025, 2, 1), new),
            (3, "u", 2025, datetime(2025, 3, 1), "<p>error</p>"),
            (4, "hidden", 2025, datetime(2025, 1, 1), f"<!-- {old} -->"),
            (5, "early", 2020, datetime(2025, 1, 1), old)]
    return spark.createDataFrame(rows, "page_id long, url string, season long, fetched_at timestamp, html string")


@pytest.fixture(scope="module")
def contract_pages(spark):
    money = ["$1,000", "", "", "", "", "", "$1,000"]
    rows = [(11, "c", datetime(2025, 1, 1), contract_page(["Old", "AAA", *money])),
            (12, "c", datetime(2025, 2, 1), contract_page(["Ann", "AAA", *money], [""] * 9)),
            (13, "c", datetime(2025, 3, 1), "<p>error</p>")]
    return spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp, html string")


def test_container_check(season_pages, contract_pages):
    got = {tuple(r) for r in pages.page_container_check(season_pages, contract_pages).collect()}
    assert got == {(1, "season", True, 4), (2, "season", True, 5), (3, "season", False, 0), (4, "season", False, 0),
                   (5, "season", True, 4), (11, "contract", True, 3), (12, "contract", True, 4), (13, "contract", False, 0)}


def test_newest_fetches(season_pages, contract_pages):
    got = {tuple(r) for r in pages.latest_page_fetches(season_pages, contract_pages).collect()}
    assert got == {("u", 2, datetime(2025, 2, 1), 3, 2), ("hidden", None, None, 1, 0),
                   ("early", 5, datetime(2025, 1, 1), 1, 1), ("c", 12, datetime(2025, 2, 1), 3, 2)}


def test_season_coverage(spark, season_pages):
    lost = spark.createDataFrame([(6, "lost", 2024, datetime(2024, 1, 1), "<p>error</p><!-- div_totals_stats -->")], season_pages.schema)
    got = {tuple(r) for r in pages.season_page_coverage(season_pages.unionByName(lost)).collect()}
    assert got == {(2025, 4, 2, 0, 0, 1), (2020, 1, 1, 1, 0, 0), (2024, 1, 1, 0, 1, 0)}


def test_header_catalog(season_pages, contract_pages):
    got = pages.html_header_catalog(season_pages.where("page_id IN (1, 3, 4)"), contract_pages).orderBy("pos").collect()
    assert [tuple(r) for r in got] == [(1, i, t, ["poptip", "center"], f"s{i}") for i, t in enumerate(pages.SEASON_TITLES)]


def test_row_widths(season_pages, contract_pages):
    got = {tuple(r) for r in pages.row_width_audit(season_pages, contract_pages).collect()}
    assert got == {(1, WIDTH, WIDTH, 3), (2, WIDTH, WIDTH, 3), (2, WIDTH - 2, WIDTH, 1), (5, WIDTH, WIDTH, 3),
                   (11, 9, 9, 1), (12, 9, 9, 2)}


def test_differences_between_fetches(season_pages):
    got = {tuple(r) for r in pages.page_extraction_diff(season_pages).collect()}
    assert got == {("u", 1, 2, "Ann", "AAA", "changed"), ("u", 1, 2, "Cy", "CCC", "removed"), ("u", 1, 2, "Di", "DDD", "added")}


def test_extracted_contracts_keep_blank_rows(contract_pages):
    got = [tuple(r)[3:] for r in pages.extract_contracts(contract_pages).orderBy("row_idx").collect()]
    assert got == [("Ann", "AAA", "$1,000", "", "", "", "", "", "$1,000"), ("",) * 9]


def test_first_and_fewest_rows(season_pages):
    assert [tuple(r) for r in pages.first_extracted_rows(season_pages, 2).collect()] == [
        (2, 1, "Ann", "AAA", 2025), (2, 2, "Bo", "BBB", 2025)]
    # Games compare as text, so 11 comes before 7.
    assert [r.G for r in pages.fewest_games_rows(season_pages).collect()] == ["11", "7", "9"]


def test_season_filter_reaches_the_scan(spark, sf0001):
    plan = pages.run_extract_season_totals(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(season,2021)" in plan and "LessThanOrEqual(season,2025)" in plan


def test_every_table_of_a_page(spark):
    html = ("<table id=a><tr><th>H<td> x &amp; y <tr><td></td></tr><tr></table>text"
            "<!-- <table><tr><td>hidden<table id='in'><tr><td>deep</table></td><td>2</td></tr></table> --><table></table>"
            "<table><tbody><tr><td>last")
    frame = spark.createDataFrame([(1, html), (2, None), (3, "<p>none</p>")], "page_id long, html string")
    got = sorted(tuple(r) for r in pages.page_table_rows(some=frame).collect())
    assert got == [("some", 1, 0, "a", False, 0, ["H", "x & y"]), ("some", 1, 0, "a", False, 1, [""]), ("some", 1, 0, "a", False, 2, []),
                   ("some", 1, 1, None, True, 0, ["hiddendeep", "2"]), ("some", 1, 2, "in", True, 0, ["deep"]),
                   ("some", 1, 4, None, False, 0, ["last"])]


def test_pages_against_the_table(spark, season_pages):
    # The newest usable page has Ann 11 games, Bo 9, Di 7 with two cells too few; the early one is of another season.
    columns = [name for name, _ in reconciliation.CELLS]
    def loaded(player, team, games, day, season=2025, **other):
        held = dict.fromkeys(columns, 1) | {"player": player, "team": team, "pos": "C", "g": games, "awards": "1"} | other
        return (*(Decimal(held[c]) if isinstance(t, DecimalType) and held[c] is not None else held[c] for c, t in reconciliation.CELLS),
                season, datetime(2025, 1, day))
    schema = StructType([StructField(c, t) for c, t in reconciliation.CELLS]
                        + [StructField("season", LongType()), StructField("loaded_at", TimestampType())])
    rows = [loaded("Ann", "AAA", 11, 1), loaded("Ann", "AAA", 10, 2), loaded("Bo", "BBB", 8, 1), loaded("Bo", "BBB", 9, 2),
            loaded("Bo", "BBB", 9, 2), loaded("Di", "DDD", 7, 1), loaded("Ann", "AAA", 10, 1, 2020), loaded("Bo", "BBB", 9, 1, 2020)]
    got = {(r.season, r.player, r.team, r.status, tuple(r.columns))
           for r in reconciliation.page_vs_table(season_pages, spark.createDataFrame(rows, schema)).collect()}
    assert got == {(2025, "Ann", "AAA", "changed", ("g",)), (2025, "Di", "DDD", "changed", ("trp_dbl",)),
                   (2020, "Cy", "CCC", "missing", ())}


def test_pages_with_other_titles_are_reported_or_left_out(spark, season_pages, contract_pages):
    other = season_page(season_line("Eve", "EEE", "3")).replace(">G<", ">Games<")
    odd = season_pages.unionByName(spark.createDataFrame([(9, "odd", 2025, datetime(2025, 1, 1), other)], season_pages.schema))
    assert [(r.page_id, r.titles[4]) for r in pages.pages_with_other_titles(odd, contract_pages).collect()] == [(9, "Games")]
    with pytest.raises(Exception, match="page 9 has titles"):
        pages.extract_season_totals(odd).collect()
    assert {r.page_id for r in pages.extract_season_totals(odd, skip_other_titles=True).collect()} == {2}


def test_comments_are_searched_after_the_pages_are_dealt(spark):
    # Made-up pages: one holds its table, one only in a comment, one not at all.
    box = f"<div id='{pages.SEASON_CONTAINER}'><table></table></div>"
    rows = [(i, f"u{i}", 2024, datetime(2025, 1, 1), html) for i, html in enumerate([box, f"<!-- {box} -->", "<p>error</p>"])]
    found = pages.season_page_coverage(spark.createDataFrame(rows, "page_id bigint, url string, season int, fetched_at timestamp, html string"))
    assert [tuple(r) for r in found.collect()] == [(2024, 3, 3, 1, 1, 1)]
    dealt, scanned = found._jdf.queryExecution().optimizedPlan().toString().split("Repartition ")
    assert "regexp_extract_all" in dealt and "regexp_extract_all" not in scanned
