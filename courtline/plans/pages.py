"""Jobs over stored pages: container checks, header catalogs, extraction of the season
totals and contract tables, and comparisons between fetches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions import last_n_seasons
from courtline.operators.dedup import desc, first_per_group
from courtline.operators.partitioning import deal
from courtline.schemas import CONTRACT_FIELDS, CURRENT_SEASON, TOTALS_FIELDS
from courtline.sources import html_tables as H
from courtline.sources.tables import read_table, save_and_reload

SEASON_CONTAINER = "div_totals_stats"
CONTRACT_CONTAINER = "div_player-contracts"

# Header cells whose class list names the season-total titles, as the extractor of the
# season pages matches them.
SEASON_TITLE_CLASSES = [
    "poptip center",
    "poptip sort_default_asc center",
    "ranker poptip sort_default_asc show_partial_when_sorting center",
    "poptip hide_non_quals center",
    "poptip sort_col center",
]
# Header classes on the contracts page and the slice [33:42] of the matches that holds
# the nine contract titles (after a legend of 30 cells and 3 over-headers).
CONTRACT_TITLE_CLASSES = ["center", "right", "over_header center", "sort_default_asc left"]
CONTRACT_TITLE_SLICE = (33, 42)

SEASON_TITLES = [h for _, _, h in TOTALS_FIELDS if h != "Year"]
CONTRACT_TITLES = [h for _, _, h in CONTRACT_FIELDS]
SEASON_SKIP, CONTRACT_SKIP = 1, 2
SEASONS_EXTRACTED = 5
# The closing row of a season page that is not a player.
LEAGUE_AVERAGE = "League Average"


def season_titles(headers="headers"):
    return H.header_titles(F.col(headers), SEASON_TITLE_CLASSES)


def contract_titles(headers="headers"):
    return H.header_titles(F.col(headers), CONTRACT_TITLE_CLASSES, *CONTRACT_TITLE_SLICE)


def parsed_pages(pages: DataFrame, container_id: str, extra: list[str]) -> DataFrame:
    """Parse pages once, carrying ``extra`` page columns through the parsing pass."""
    return H.parse_pages(pages, container_id, keep=extra)


def page_container_check(season_pages: DataFrame, contract_pages: DataFrame) -> DataFrame:
    out = []
    for pages, kind, cid in [(season_pages, "season", SEASON_CONTAINER), (contract_pages, "contract", CONTRACT_CONTAINER)]:
        out.append(H.parse_pages(pages, cid).select("page_id", F.lit(kind).alias("kind"), "found",
                                                    F.size("rows").cast("bigint").alias("n_tr")))
    return out[0].unionByName(out[1])


def html_header_catalog(season_pages: DataFrame, contract_pages: DataFrame) -> DataFrame:
    return (H.header_catalog(H.parse_pages(season_pages, SEASON_CONTAINER))
            .unionByName(H.header_catalog(H.parse_pages(contract_pages, CONTRACT_CONTAINER))))


def latest_page_fetches(season_pages: DataFrame, contract_pages: DataFrame) -> DataFrame:
    out = []
    for pages, cid in [(season_pages, SEASON_CONTAINER), (contract_pages, CONTRACT_CONTAINER)]:
        fetches = H.parse_pages(pages, cid, keep=["url", "fetched_at"]).select("page_id", "url", "fetched_at", "found")
        per_url = fetches.groupBy("url").agg(
            F.max(F.when(F.col("found"), F.struct("fetched_at", "page_id"))).alias("newest"),
            F.count(F.lit(1)).alias("n_fetches"), F.count(F.when(F.col("found"), 1)).alias("n_usable"))
        out.append(per_url.select("url", "newest.page_id", "newest.fetched_at", "n_fetches", "n_usable"))
    return out[0].unionByName(out[1])


def season_page_coverage(season_pages: DataFrame) -> DataFrame:
    """Per season: pages and addresses, addresses whose newest fetch is usable or whose
    every fetch is an error page, and pages that hold the container only in a comment."""
    in_comment = F.exists(F.regexp_extract_all("html", F.lit(r"(?s)<!--(.*?)-->"), F.lit(1)),
                          lambda c: c.rlike(rf"""<[A-Za-z][^>]*\sid\s*=\s*["']?{SEASON_CONTAINER}["'\s>]"""))
    flagged = deal(season_pages).withColumn("in_comment", in_comment)
    parsed = H.parse_pages(flagged, SEASON_CONTAINER, keep=["url", "season", "fetched_at", "in_comment"], dealt=True)
    hidden = ~F.col("found") & F.col("in_comment")
    urls = parsed.groupBy("season", "url").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(hidden).alias("hidden"),
        F.max(F.struct("fetched_at", "page_id", "found"))["found"].alias("newest_usable"),
        F.bool_and(~F.col("found") & ~F.col("in_comment")).alias("all_errors"))
    return urls.groupBy("season").agg(
        F.sum("pages").alias("pages"), F.count(F.lit(1)).alias("urls"),
        F.count_if("newest_usable").alias("urls_newest_usable"), F.count_if("all_errors").alias("urls_all_errors"),
        F.sum("hidden").alias("pages_comment_only"))


def latest_usable(parsed: DataFrame) -> DataFrame:
    """The newest usable fetch of each url (largest fetched_at, then page_id), as an
    aggregate over the parsed pages: no second parse and no join back."""
    return first_per_group(parsed.where("found"), ["url"], [desc("fetched_at"), desc("page_id")])


def pages_with_other_titles(season_pages: DataFrame, contract_pages: DataFrame) -> DataFrame:
    """Pages whose container has other header titles than the extractions expect, with those titles."""
    out = []
    for pages, cid, titles, expected in [(season_pages, SEASON_CONTAINER, season_titles(), SEASON_TITLES),
                                         (contract_pages, CONTRACT_CONTAINER, contract_titles(), CONTRACT_TITLES)]:
        named = H.parse_pages(pages, cid, keep=["url"]).where("found").select("page_id", "url", titles.alias("titles"))
        out.append(named.where(F.col("titles") != F.array(*map(F.lit, expected))))
    return out[0].unionByName(out[1])


def season_rows(parsed: DataFrame, skip_other_titles: bool = False) -> DataFrame:
    """Data rows of parsed season pages with named columns, before any row filter."""
    checked = H.require_titles(parsed, season_titles(), SEASON_TITLES, skip_other_titles)
    rows = H.page_rows(checked, SEASON_SKIP, keep=["url", "season"]).where(F.size("cells") > 0)
    named = H.cells_to_columns(rows, SEASON_TITLES, ["page_id", "url", "row_idx", "season"])
    return named.withColumnRenamed("season", "Year").select(
        "page_id", "url", "row_idx", *SEASON_TITLES, F.col("Year").cast("bigint"))


def extract_season_totals(season_pages: DataFrame, season: int = CURRENT_SEASON,
                          n_seasons: int = SEASONS_EXTRACTED, skip_other_titles: bool = False) -> DataFrame:
    """Rows of the newest usable fetch of every page of the last ``n_seasons``
    seasons, named by the page titles plus ``Year``, without league averages.

    A page with other titles fails the job, or is left out with ``skip_other_titles``
    (``pages_with_other_titles`` lists those pages).
    """
    wanted = season_pages.where(last_n_seasons(F.col("season"), season, n_seasons))
    parsed = parsed_pages(wanted, SEASON_CONTAINER, ["url", "season", "fetched_at"])
    rows = season_rows(latest_usable(parsed), skip_other_titles)
    return rows.where(~F.col("Player").eqNullSafe(F.lit(LEAGUE_AVERAGE)))


def contract_rows(parsed: DataFrame, skip_other_titles: bool = False) -> DataFrame:
    checked = H.require_titles(parsed, contract_titles(), CONTRACT_TITLES, skip_other_titles)
    rows = H.page_rows(checked, CONTRACT_SKIP, keep=["url"])
    return H.cells_to_columns(rows, CONTRACT_TITLES, ["page_id", "url", "row_idx"])


def extract_contracts(contract_pages: DataFrame, skip_other_titles: bool = False) -> DataFrame:
    """Rows of the newest usable fetch of every contracts page, nine text columns.
    Pages with other titles as in ``extract_season_totals``."""
    parsed = parsed_pages(contract_pages, CONTRACT_CONTAINER, ["url", "fetched_at"])
    return contract_rows(latest_usable(parsed), skip_other_titles)


def row_width_audit(season_pages: DataFrame, contract_pages: DataFrame) -> DataFrame:
    seasons = parsed_pages(season_pages, SEASON_CONTAINER, ["url", "season"]).where("found")
    contracts = parsed_pages(contract_pages, CONTRACT_CONTAINER, ["url"]).where("found")
    s = (H.page_rows(seasons.withColumn("_n", F.size(season_titles())), SEASON_SKIP, keep=["_n"])
         .where(F.size("cells") > 0))
    c = H.page_rows(contracts.withColumn("_n", F.size(contract_titles())), CONTRACT_SKIP, keep=["_n"])
    rows = s.unionByName(c)
    return (rows.groupBy("page_id", F.size("cells").cast("bigint").alias("n_cells"))
                .agg(F.first("_n").cast("bigint").alias("n_titles"), F.count(F.lit(1)).alias("n_rows")))


def fewest_games_rows(season_pages: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows with the fewest games, games compared as text."""
    rows = extract_season_totals(season_pages)
    return (rows.orderBy(F.col("G").asc_nulls_last(), F.col("Player").asc_nulls_last(),
                         F.col("Team").asc_nulls_last(), "page_id", "row_idx")
                .limit(k).select("page_id", "row_idx", "Player", "Team", "G", "Year"))


def first_extracted_rows(season_pages: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in extraction order."""
    rows = extract_season_totals(season_pages)
    return (rows.orderBy(F.col("Year").desc(), "url", "row_idx").limit(n)
                .select("page_id", "row_idx", "Player", "Team", "Year"))


def page_extraction_diff(season_pages: DataFrame) -> DataFrame:
    """Player lines added, removed or changed between consecutive usable fetches of a url."""
    # Both the fetch sequence and the rows come from one parse, saved once.
    parsed = save_and_reload(parsed_pages(season_pages, SEASON_CONTAINER, ["url", "season", "fetched_at"])
                             .where("found"), "page_extraction_diff")
    seq = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    fetches = parsed.select("page_id", "url", F.lead("page_id").over(seq).alias("next_page"))
    rows = season_rows(parsed.drop("fetched_at")).where(~F.col("Player").eqNullSafe(F.lit(LEAGUE_AVERAGE)))
    rows = rows.where(F.col("Player").isNotNull() & F.col("Team").isNotNull())
    rows = rows.select("page_id", "Player", "Team", F.array(*SEASON_TITLES).alias("cells"))
    key_counts = rows.groupBy("page_id", "Player", "Team").agg(F.count(F.lit(1)).alias("n"), F.first("cells").alias("cells"))
    pairs = fetches.where(F.col("next_page").isNotNull()).select("url", F.col("page_id").alias("from_page"),
                                                                F.col("next_page").alias("to_page"))
    old = pairs.join(key_counts.withColumnRenamed("page_id", "from_page"), "from_page").select(
        "url", "from_page", "to_page", "Player", "Team", F.col("n").alias("n_old"), F.col("cells").alias("old"))
    new = pairs.join(key_counts.withColumnRenamed("page_id", "to_page"), "to_page").select(
        "url", "from_page", "to_page", "Player", "Team", F.col("n").alias("n_new"), F.col("cells").alias("new"))
    both = old.join(new, ["url", "from_page", "to_page", "Player", "Team"], "full")
    both = both.where(F.coalesce("n_old", F.lit(1)) == 1).where(F.coalesce("n_new", F.lit(1)) == 1)
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
               .when(~F.col("old").eqNullSafe(F.col("new")), "changed"))
    return (both.select("url", "from_page", "to_page", "Player", "Team", change.alias("change"))
                .where(F.col("change").isNotNull()))


def page_table_rows(**pages: DataFrame) -> DataFrame:
    """Every row of every table in the given pages, those inside comments included;
    ``source`` tells which argument a page came from."""
    named = [df.select(F.lit(name).alias("source"), "page_id", "html") for name, df in pages.items()]
    return H.table_rows(reduce(DataFrame.unionByName, named))


def _pages(spark, tables_dir):
    return read_table(spark, tables_dir, "season_pages"), read_table(spark, tables_dir, "contract_pages")


def run_page_container_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_container_check(*_pages(spark, tables_dir))


def run_season_page_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    groups = read_table(spark, tables_dir, "group_pages")
    return season_page_coverage(read_table(spark, tables_dir, "season_pages").unionByName(groups))


def run_page_table_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_table_rows(**{name: read_table(spark, tables_dir, name) for name in ("season_pages", "group_pages", "contract_pages")})


def run_html_header_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return html_header_catalog(*_pages(spark, tables_dir))


def run_latest_page_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_page_fetches(*_pages(spark, tables_dir))


def run_extract_season_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_season_totals(read_table(spark, tables_dir, "season_pages"))


def run_extract_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_contracts(read_table(spark, tables_dir, "contract_pages"))


def run_row_width_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return row_width_audit(*_pages(spark, tables_dir))


def run_fewest_games_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fewest_games_rows(read_table(spark, tables_dir, "season_pages"))


def run_first_extracted_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_extracted_rows(read_table(spark, tables_dir, "season_pages"))


def run_page_extraction_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_extraction_diff(read_table(spark, tables_dir, "season_pages"))
