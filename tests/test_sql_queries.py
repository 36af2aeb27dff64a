"""Every query that has equivalent SQL, compared with DuckDB on two table sets."""

import pytest

from courtline.plans import audits, contracts, dimensions, history, latest
from tests.sql_check import assert_same

CASES = [
    (history.run_season_summary_history, history.SEASON_SUMMARY_HISTORY_SQL),
    (history.run_player_career_totals, history.PLAYER_CAREER_TOTALS_SQL),
    (history.run_season_leaders, history.SEASON_LEADERS_SQL),
    (history.run_year_over_year_change, history.YEAR_OVER_YEAR_CHANGE_SQL),
    (history.run_player_team_moves, history.PLAYER_TEAM_MOVES_SQL),
    (history.run_age_curve, history.AGE_CURVE_SQL),
    (history.run_position_mix, history.POSITION_MIX_SQL),
    (history.run_debut_season_players, history.DEBUT_SEASON_PLAYERS_SQL),
    (history.run_salary_per_point, history.SALARY_PER_POINT_SQL),
    (lambda s, d: latest.run_latest_player_totals(s, d, table="latest_t"), latest.LATEST_PLAYER_TOTALS_SQL),
    (latest.run_team_rosters, latest.TEAM_ROSTERS_SQL),
    (latest.run_team_top_scorers, latest.TEAM_TOP_SCORERS_SQL),
    (latest.run_traded_players, latest.TRADED_PLAYERS_SQL),
    (latest.run_team_season_totals, latest.TEAM_SEASON_TOTALS_SQL),
    (latest.run_league_shooting_trend, latest.LEAGUE_SHOOTING_TREND_SQL),
    (latest.run_stat_changes_between_loads, latest.STAT_CHANGES_BETWEEN_LOADS_SQL),
    (latest.run_load_summary, latest.LOAD_SUMMARY_SQL),
    (latest.run_shared_name_suspects, latest.SHARED_NAME_SUSPECTS_SQL),
    (audits.run_stats_duplicate_audit, audits.STATS_DUPLICATE_AUDIT_SQL),
    (audits.run_contract_duplicate_audit, audits.CONTRACT_DUPLICATE_AUDIT_SQL),
    (audits.run_traded_player_relabel_join, audits.TRADED_PLAYER_RELABEL_JOIN_SQL),
    (audits.run_stat_consistency_check, audits.STAT_CONSISTENCY_CHECK_SQL),
    (audits.run_total_row_consistency, audits.TOTAL_ROW_CONSISTENCY_SQL),
    (audits.run_awards_exploded, audits.AWARDS_EXPLODED_SQL),
    (contracts.run_clean_contract_money, contracts.CLEAN_CONTRACT_MONEY_SQL),
    (contracts.run_contract_unpivot, contracts.CONTRACT_UNPIVOT_SQL),
    (contracts.run_contract_top_salary_text, contracts.CONTRACT_TOP_SALARY_TEXT_SQL),
    (lambda s, d: contracts.run_current_contracts(s, d, table="current_c"), contracts.CURRENT_CONTRACTS_SQL),
    (contracts.run_team_payroll, contracts.TEAM_PAYROLL_SQL),
    (contracts.run_expiring_contracts, contracts.EXPIRING_CONTRACTS_SQL),
    (contracts.run_contract_length, contracts.CONTRACT_LENGTH_SQL),
    (contracts.run_team_salary_rank, contracts.TEAM_SALARY_RANK_SQL),
    (contracts.run_contract_name_mismatch, contracts.CONTRACT_NAME_MISMATCH_SQL),
    (contracts.run_players_without_contract, contracts.PLAYERS_WITHOUT_CONTRACT_SQL),
    (contracts.run_contracts_without_stats, contracts.CONTRACTS_WITHOUT_STATS_SQL),
    (dimensions.run_team_payroll_bridge, dimensions.TEAM_PAYROLL_BRIDGE_SQL),
    (contracts.run_contract_team_mismatch, contracts.CONTRACT_TEAM_MISMATCH_SQL),
]


def _id(case):
    fn = case[0]
    return getattr(fn, "__name__", "job").removeprefix("run_")


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("case", CASES, ids=[f"{i}" for i in range(len(CASES))])
def test_matches_equivalent_sql(spark, request, which, case):
    d = request.getfixturevalue(which)
    job, sql = case
    assert_same(job(spark, d), d, sql)
