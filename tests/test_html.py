"""HTML extraction: parser edge cases on made-up markup, and a render-then-extract round trip."""

import re

import pyarrow as pa
from pyspark.sql import functions as F

from courtline.plans import pages
from courtline.schemas import TOTALS_FIELDS
from courtline.sources.html_tables import PAGES_AT_ONCE, TableReader, _few_pages, parse_page, parse_pages


def test_container_ignores_outside_table_and_survives_nested_div():
    html = ("<table><tr><td>outside</td></tr></table>"
            "<div id='box'><div class='inner'>x</div><table><tr><td>a</td></tr><tr><td>b</td></tr></table></div>"
            "<table><tr><td>after</td></tr></table>")
    p = parse_page(html, "box")
    assert p["found"] and [r["cells"] for r in p["rows"]] == [["a"], ["b"]]


def test_missing_or_commented_container_is_not_found():
    assert not parse_page("<p>error</p>", "box")["found"]
    assert not parse_page("<!-- <div id='box'><table><tr><td>a</td></tr></table></div> -->", "box")["found"]


def test_entities_links_and_empty_cells():
    p = parse_page("<div id='box'><table><tr><th>1</th><td><a>A &amp; B</a></td><td></td></tr></table></div>", "box")
    assert p["rows"][0]["cells"] == ["A & B", ""] and p["rows"][0]["n_th"] == 1


def test_unclosed_cells_and_rows():
    p = parse_page("<div id='box'><table><tr><td>a<td>b<tr><td>c</table></div>", "box")
    assert [r["cells"] for r in p["rows"]] == [["a", "b"], ["c"]]


def test_class_patterns_match_token_or_whole_string(spark):
    from courtline.sources.html_tables import HEADER, class_match
    rows = [("x", ["poptip", "center"], None), ("y", ["center", "poptip"], None), ("z", ["other"], None)]
    df = spark.createDataFrame([(rows,)], f"headers array<{HEADER.simpleString()}>")
    one = df.select(F.transform(F.filter("headers", class_match(["poptip center"])), lambda h: h["text"])).first()[0]
    token = df.select(F.transform(F.filter("headers", class_match(["center"])), lambda h: h["text"])).first()[0]
    assert one == ["x"] and token == ["x", "y"]


def render_season_pages(totals, season: int):
    """Render loaded rows into season pages inside Spark: 25 players per page, a rank
    cell, a link around the name, a repeated header row and a League Average row."""
    titles = pages.SEASON_TITLES
    cols = [c for c, *_ in TOTALS_FIELDS if c != "season"]
    head = "".join(f'<th class="poptip center">{t}</th>' for t in titles)
    header_row = f'<tr><th class="ranker poptip sort_default_asc center">Rk</th>{head}</tr>'
    repeat_row = "<tr class='thead'>" + "".join(f'<th class="center">{t}</th>' for t in ["Rk"] + titles) + "</tr>"
    rows = totals.where(F.col("season") == season).where(F.col("player").isNotNull() & F.col("team").isNotNull())
    rows = rows.withColumn("bucket", F.abs(F.hash("player")) % 4)
    cell = lambda c: F.concat(F.lit("<td>"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit("</td>"))
    name = F.concat(F.lit("<td><a href='/p'>"), F.col("player"), F.lit("</a></td>"))
    tr = F.concat(F.lit("<tr><th>1</th>"), name, *[cell(c) for c in cols[1:]], F.lit("</tr>"))
    avg = "<tr><th></th><td>League Average</td>" + "<td>1.0</td>" * (len(titles) - 1) + "</tr>"
    page = F.concat(F.lit("<html><body><div id='div_totals_stats'><table><thead>" + header_row + "</thead><tbody>"),
                    F.array_join(F.slice(F.col("trs"), 1, 20), ""), F.lit(repeat_row),
                    F.array_join(F.slice(F.col("trs"), 21, 1 << 20), ""), F.lit(avg + "</tbody></table></div></body></html>"))
    grouped = rows.groupBy("bucket").agg(F.collect_list(tr).alias("trs"))
    return grouped.select((F.col("bucket") + 1).cast("bigint").alias("page_id"),
                          F.format_string("https://pages.example/%d/%d.html", F.lit(season), "bucket").alias("url"),
                          F.lit(season).cast("bigint").alias("season"),
                          F.current_timestamp().alias("fetched_at"), page.alias("html"))


def test_round_trip_of_rendered_pages(spark, sf0001):
    totals = spark.read.parquet(f"{sf0001}/player_totals.parquet")
    rendered = render_season_pages(totals, 2025)
    got = pages.extract_season_totals(rendered, season=2025)
    back = got.select(F.col("Player").alias("player"), F.col("Team").alias("team"), F.col("G").cast("bigint").alias("g"),
                      F.col("PTS").cast("bigint").alias("pts"), F.col("Year").alias("season"))
    want = (totals.where("season = 2025 AND player IS NOT NULL AND team IS NOT NULL")
                  .select("player", "team", "g", "pts", "season"))
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    assert got.where(F.col("Player") == "League Average").count() == 0


def test_page_jobs_run_on_stored_pages(spark, sf001):
    check = pages.run_page_container_check(spark, sf001)
    assert check.count() == spark.read.parquet(f"{sf001}/season_pages.parquet").count() + \
        spark.read.parquet(f"{sf001}/contract_pages.parquet").count()
    fewest = pages.run_fewest_games_rows(spark, sf001).collect()
    assert len(fewest) == 20
    keys = [(r.G is None, r.G) for r in fewest]
    assert keys == sorted(keys)
    assert len(pages.run_first_extracted_rows(spark, sf001).collect()) == 5


def test_pages_are_parsed_a_few_at_a_time():
    batch = pa.record_batch({"page_id": list(range(20))})
    few = list(_few_pages([batch]))
    assert max(map(len, few)) == PAGES_AT_ONCE and pa.Table.from_batches(few).equals(pa.Table.from_batches([batch]))


def test_pages_of_one_row_group_are_dealt_over_the_tasks(spark, scratch):
    # The scan has a split per core and more, but all its rows lie in one of them.
    path = f"{scratch}/one_row_group"
    made_up = spark.range(200).select(F.col("id").alias("page_id"), F.sha2(F.col("id").cast("string"), 512).alias("html"))
    made_up.coalesce(1).write.parquet(path)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        stored = spark.read.parquet(path)
        assert stored.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
        per_task = parse_pages(stored, "box").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sum(r["count"] for r in per_task) == 200 and max(r["count"] for r in per_task) < 50


def test_pages_of_a_split_are_parsed_by_many_tasks(spark):
    made_up = spark.range(0, 640, 1, 40).select(F.col("id").alias("page_id"), F.lit("<p>x</p>").alias("html"))
    assert parse_pages(made_up, "box").rdd.getNumPartitions() >= 640


def test_plain_rows_equal_rows_read_tag_by_tag(monkeypatch):
    # Made-up rows, some with markup that only the parser reads.
    cells = ["<td>a</td>", "<td class='x'>b &amp; <a href=\"/c\">c</a></td>", "<th class=\"p q\" data-stat='s&amp;t'> h </th>", "<td>open",
             "<td>x<br/>y</td>", "<td><!-- <tr><td>z</td></tr> --></td>", "<td><table><tr><td>in</td></tr></table></td>", "<td title='<tr>'>t</td>"]
    rows = "".join(f"<tr>{one}{other}</tr>\n" for one in cells for other in cells)
    page = f"<table>{rows}</table><!-- <table>{rows}</table> --><div id='box'><table>{rows}</table></div>{rows}"
    found, tables = parse_page(page, "box"), TableReader(page).tables
    texts = [[["".join(cell) for cell in row] for row in table["rows"]] for table in tables]
    monkeypatch.setattr("courtline.sources.html_tables._PLAIN_ROW", re.compile("(?!)"))
    assert found == parse_page(page, "box") and len(found["rows"]) > 60
    assert texts == [[["".join(cell) for cell in row] for row in table["rows"]] for table in TableReader(page).tables]
