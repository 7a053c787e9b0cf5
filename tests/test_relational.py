"""University and football queries, the vehicle fill and the relational operators on
small hand-made tables (names made up)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators.profile import column_profile
from tessera.operators.relational import divide, key_violations, not_in
from tessera.plans import football, university, vehicles


def test_not_in_follows_sql_null_rules(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    right = spark.createDataFrame([(2,)], "k int")
    assert sorted(r.k for r in not_in(left, right, "k", "k").collect()) == [1]
    with_null = spark.createDataFrame([(2,), (None,)], "k int")
    assert not_in(left, with_null, "k", "k").count() == 0


def test_division_counts_rows_or_items(spark):
    facts = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (2, "a"), (3, "a"), (3, "b"), (3, "c")],
                                  "s int, c string")
    need = spark.createDataFrame([("a",), ("b",)], "c string")
    assert sorted(r.s for r in divide(facts, need, "s", "c").collect()) == [1, 2, 3]
    assert sorted(r.s for r in divide(facts, need, "s", "c", distinct=True).collect()) == [1, 3]


def test_key_violations(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (None, 3)], "a int, b int")
    got = sorted(((r.a is None, r.a or 0), r.b, r.rows) for r in key_violations(df, ["a", "b"]).collect())
    assert got == [((False, 1), 1, 2), ((True, 0), 3, 1)]


def test_profile_is_typed_and_handles_single_values(spark):
    df = spark.createDataFrame([("x", 1.0, 5), ("x", 3.0, None), ("y", 2.0, 7)], "s string, a double, b long")
    rows = {(r.s, r.column_name): r for r in column_profile(df, ["s"], ["a", "b"]).collect()}
    assert rows[("x", "a")].mean == 2.0 and rows[("x", "a")].stddev == pytest.approx(2 ** 0.5)
    assert rows[("x", "b")].non_null == 1 and rows[("x", "b")].stddev is None
    assert rows[("y", "b")].min == 7.0 and rows[("y", "b")].max == 7.0


def test_vehicle_fill_takes_greatest_sale(spark):
    rows = [
        (1, "I", "V1", "Nissan", "Sentra", 2003), (2, "A", "V1", "", "", None),
        (3, "I", "V2", "Mercedes", "C300", 2015), (4, "A", "V2", "", "", None), (5, "A", "V2", "", "", None),
        (6, "I", "V3", "Mercedes", "E350", 2016), (7, "I", "V3", "Mercedes", "E350", None), (8, "A", "V3", "", "", None),
        (9, "A", "V4", "", "", None), (10, "R", "V4", "", "", None),
        (11, "I", "V5", "Land Rover", "Defender", 2001), (12, "A", "V5", "", "", None),
    ]
    df = spark.createDataFrame(rows, "incident_id long, incident_type string, vin string, make string, "
                                     "model string, year int")
    acc = vehicles.accidents_with_make(df)
    assert sorted(tuple(r) for r in acc.collect()) == [
        (2, "V1", "Nissan", 2003), (4, "V2", "Mercedes", 2015), (5, "V2", "Mercedes", 2015),
        (8, "V3", "Mercedes", 2016), (9, "V4", None, None), (12, "V5", "Land Rover", 2001)]
    counts = sorted((r.make or "", r.year or 0, r.accidents) for r in vehicles.accident_counts_by_make(acc).collect())
    assert counts == [("", 0, 1), ("Land Rover", 2001, 1), ("Mercedes", 2015, 2), ("Mercedes", 2016, 1), ("Nissan", 2003, 1)]


@pytest.fixture(scope="module")
def school(spark):
    return {
        "student": spark.createDataFrame([(1, "Ann"), (2, "Ben"), (3, "Cy"), (7, "Dee")], "id long, name string"),
        "professor": spark.createDataFrame([(3,), (4,)], "id long"),
        "course": spark.createDataFrame([("P1", "PROMO"), ("P2", "PROMO"), ("P3", "PROMO"), ("E1", "ECONOMY")],
                                        "crsCode string, deptId string"),
        "teaching": spark.createDataFrame([("P1", 3, "2020"), ("P2", 4, "2020"), ("E1", 3, "2021")],
                                          "crsCode string, profId long, semester string"),
        "transcript": spark.createDataFrame([
            (1, "P1", "2020"), (1, "P2", "2020"), (2, "P1", "2020"), (2, "P1", "2021"), (3, "P1", "2020"),
            (3, "E1", "2021"), (None, "P2", "2020")], "studId long, crsCode string, semester string"),
    }


def test_university(school, spark):
    assert [r.name for r in university.student_by_id(school, 7).collect()] == ["Dee"]
    assert sorted(r.name for r in university.students_in_range(school, 2, 3).collect()) == ["Ben", "Cy"]
    assert sorted(r.name for r in university.students_in_course(school, "P1").collect()) == ["Ann", "Ben", "Ben", "Cy"]
    assert sorted(r.name for r in university.students_of_professor(school, 3).collect()) == ["Ann", "Ben", "Cy", "Cy"]
    kept = sorted(tuple(r) for r in university.students_in_dept_not_other(school, "PROMO", "ECONOMY").collect())
    assert kept == [(1, "Ann", 1), (1, "Ann", 1), (2, "Ben", 2), (2, "Ben", 2)]
    # Taught PROMO courses are P1 and P2; Ben's retake of P1 counts as two rows.
    assert sorted(r.name for r in university.students_with_all_courses(school, "PROMO").collect()) == ["Ann", "Ben"]
    assert sorted(r.name for r in university.students_with_all_courses(school, "PROMO", distinct=True).collect()) == ["Ann"]
    # A NULL student among the excluded rows empties a NOT IN result.
    nulls = dict(school)
    nulls["transcript"] = school["transcript"].unionByName(
        spark.createDataFrame([(None, "E1", "2021")], "studId long, crsCode string, semester string"))
    assert university.students_in_dept_not_other(nulls, "PROMO", "ECONOMY").count() == 0


@pytest.fixture(scope="module")
def cup(spark):
    def df(rows, schema):
        return spark.createDataFrame(rows, schema)
    return {
        "soccer_country": df([(1, "GER", "Germany"), (2, "ENG", "England")], "country_id int, country_abbr string, country_name string"),
        "player_mast": df([(10, 1, 1, "Keeper G", "GK", "Club A"), (11, 1, 4, "Def G", "DF", "Club A"),
                           (20, 2, 1, "Keeper E", "GK", "Liverpool"), (21, 2, 5, "Def E", "DF", "Liverpool")],
                          "player_id int, team_id int, jersey_no int, player_name string, posi_to_play string, playing_club string"),
        "referee_mast": df([(100, "Ref One", 1), (101, "Ref Two", 2)], "referee_id int, referee_name string, country_id int"),
        "asst_referee_mast": df([(200, "Ast A", 1), (201, "Ast B", 2), (202, "Ast C", 2)], "ass_ref_id int, ass_ref_name string, country_id int"),
        "soccer_venue": df([(1, "Arena"), (2, "Park")], "venue_id int, venue_name string"),
        "match_mast": df([(1, "G", "2016-06-10", "WIN", "N", "2-1", 1, 100, 0), (2, "R", "2016-06-20", "WIN", "P", "1-1", 1, 100, 120),
                          (3, "G", "2016-06-11", "WIN", "N", "10-9", 2, 101, 0), (4, "F", "2016-07-10", "WIN", "P", "0-0", 1, 101, 60)],
                         "match_no int, play_stage string, play_date string, results string, decided_by string, goal_score string, "
                         "venue_id int, referee_id int, stop1_sec int").withColumn("play_date", F.to_date("play_date")),
        "match_details": df([(1, "G", 1, 10, 200), (1, "G", 2, 20, 201), (2, "R", 1, 10, 202), (2, "R", 2, 20, 201),
                             (4, "F", 1, 10, 200), (4, "F", 2, 20, 202)],
                            "match_no int, play_stage string, team_id int, player_gk int, ass_ref int"),
        "match_captain": df([(1, 10), (1, 21), (2, 10)], "match_no int, player_captain int"),
        "goal_details": df([(1, 11, 1), (1, 21, 2), (3, 21, 2)], "match_no int, player_id int, team_id int"),
        "penalty_shootout": df([(2, 10, 1), (2, 20, 2), (4, 10, 1), (4, 20, 2), (4, 11, 3)], "match_no int, player_id int, kick_no int"),
        "player_booked": df([(1, 11, "NT"), (1, 21, "ST"), (2, 11, "NT"), (3, 20, "ST")], "match_no int, player_id int, play_schedule string"),
        "player_in_out": df([(1, 11, "O", 60, "NT", 2), (1, 21, "I", 60, "NT", 2), (2, 20, "O", 30, "NT", 1), (3, 21, "I", 91, "ST", 2)],
                            "match_no int, player_id int, in_out string, time_in_out int, play_schedule string, play_half int"),
    }


def test_football(cup):
    assert str(football.start_date(cup).first()[0]) == "2016-06-10"
    assert football.shootout_matches(cup).first()[0] == 2
    assert sorted(r.match_no for r in football.no_stoppage_matches(cup).collect()) == [1, 3]
    assert [tuple(r) for r in football.substitutions_by_minute(cup).collect()] == [(30, 1), (60, 1)]
    assert football.stoppage_bookings(cup).first()[0] == 2
    assert football.one_goal_wins(cup).first()[0] == 2
    assert sorted(r.venue_name for r in football.shootout_venues(cup).collect()) == ["Arena", "Arena"]
    assert sorted(tuple(r) for r in football.longest_shootout(cup).collect()) == [(4, "England", 3), (4, "Germany", 3)]
    assert [tuple(r) for r in football.stage_goalkeepers(cup, "GER", "G").collect()] == [("Keeper G", 1, "Germany")]
    assert [r.player_name for r in football.club_players(cup, "ENG", "Liverpool").orderBy("player_id").collect()] == ["Keeper E", "Def E"]
    assert [tuple(r) for r in football.squad_goalkeepers(cup, "ENG").collect()] == [("Keeper E", 1, "Liverpool")]
    assert [tuple(r) for r in football.goals_by_position(cup).collect()] == [("England", "DF", 2), ("Germany", "DF", 1)]
    assert [tuple(r) for r in football.scoring_defenders(cup).collect()] == [("Def G", 1)]
    assert [tuple(r) for r in football.referee_bookings(cup).collect()] == [(100, "Ref One", 3, 2), (101, "Ref Two", 1, 1)]
    assert [tuple(r)[:3] for r in football.referee_ranking(cup).collect()] == [(100, "Ref One", 3), (101, "Ref Two", 1)]
    assert sorted(tuple(r) for r in football.referee_venues(cup).collect()) == [
        (100, "Ref One", "Arena", 2), (101, "Ref Two", "Arena", 1), (101, "Ref Two", "Park", 1)]
    assert [tuple(r) for r in football.top_assistant_country(cup).collect()] == [("England", 2)]
    assert [tuple(r) for r in football.most_carded_match(cup).collect()] == [(1, 2)]
    assert football.goalkeeper_captains(cup).first()[0] == 1
    assert [r.player_name for r in football.substitutes_in(cup, 2, "NT").collect()] == ["Def E"]


def test_union_aligned_pads_and_tags(spark):
    from tessera.operators.relational import union_aligned

    trades = spark.createDataFrame([("ABC", 5.0)], "symbol string, trade_pr double")
    quotes = spark.createDataFrame([("ABC", 4.9, 5.1)], "symbol string, bid_pr double, ask_pr double")
    rows = union_aligned([trades, quotes], tag="rec_type", tags=["T", "Q"]).collect()
    got = sorted((r.rec_type, r.trade_pr, r.bid_pr, r.ask_pr) for r in rows)
    assert got == [("Q", None, 4.9, 5.1), ("T", 5.0, None, None)]


def test_sizing_conf_scales_with_input():
    from tessera.session import sizing_conf

    small = sizing_conf(50 * 10**6, cores=8)
    large = sizing_conf(100 * 10**12, cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 24
    assert int(large["spark.sql.shuffle.partitions"]) == 100_000
    assert large["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == large["spark.sql.shuffle.partitions"]
