"""Tournament queries over a football schema, passed as a mapping from table name to
DataFrame: match_mast, match_details, match_captain, goal_details, penalty_shootout,
player_booked, player_in_out, player_mast, referee_mast, asst_referee_mast,
soccer_country and soccer_venue.

Codes: in_out ``I``/``O``; play_schedule ``NT`` (normal time) / ``ST`` (stoppage time);
decided_by ``N`` (normal) / ``P`` (penalties); results ``WIN``; posi_to_play ``GK``/``DF``.
Dimension tables (players, referees, venues, countries) are small, so Spark broadcasts
them by its size estimate; the fact tables are only ever aggregated or hash-joined.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Tables = Mapping[str, DataFrame]


def start_date(t: Tables) -> DataFrame:
    """Earliest match date."""
    return t["match_mast"].agg(F.min("play_date").alias("start_date"))


def shootout_matches(t: Tables) -> DataFrame:
    """Number of distinct matches with a penalty shoot-out."""
    return t["penalty_shootout"].agg(F.count_distinct("match_no").alias("matches"))


def no_stoppage_matches(t: Tables) -> DataFrame:
    """Number, date and score of matches without first-half stoppage time."""
    return t["match_mast"].where(F.col("stop1_sec") == 0).select("match_no", "play_date", "goal_score")


def substitutions_by_minute(t: Tables) -> DataFrame:
    """Players going off per minute of play, in time order."""
    off = t["player_in_out"].where(F.col("in_out") == "O")
    return off.groupBy("time_in_out").agg(F.count(F.lit(1)).alias("players")).orderBy("time_in_out")


def stoppage_bookings(t: Tables) -> DataFrame:
    """Bookings given in stoppage time."""
    return t["player_booked"].where(F.col("play_schedule") == "ST").agg(F.count(F.lit(1)).alias("bookings"))


def _score(i: int):
    return F.get(F.split(F.col("goal_score"), "-"), F.lit(i)).try_cast("int")


def one_goal_wins(t: Tables) -> DataFrame:
    """Matches won in normal time by exactly one goal. The score text ``a-b`` is split and
    each side cast, so two-digit scores work."""
    m = t["match_mast"].where((F.col("results") == "WIN") & (F.col("decided_by") == "N"))
    return m.where(F.abs(_score(0) - _score(1)) == 1).agg(F.count(F.lit(1)).alias("matches"))


def shootout_venues(t: Tables) -> DataFrame:
    """Venue name of every match decided by penalties, repeats kept."""
    m = t["match_mast"].where(F.col("decided_by") == "P").select("venue_id")
    return m.join(t["soccer_venue"], "venue_id", "inner").select("venue_name")


def longest_shootout(t: Tables) -> DataFrame:
    """The match with the most penalty kicks (ties to the lowest match number), one row per
    country that played it."""
    kicks = t["penalty_shootout"].groupBy("match_no").agg(F.count(F.lit(1)).alias("kicks"))
    top = kicks.orderBy(F.col("kicks").desc(), "match_no").limit(1)
    teams = t["match_details"].select("match_no", F.col("team_id").alias("country_id"))
    return (
        top.join(teams, "match_no", "inner")
        .join(t["soccer_country"], "country_id", "inner")
        .select("match_no", "country_name", "kicks")
    )


def stage_goalkeepers(t: Tables, country: str = "GER", stage: str = "G") -> DataFrame:
    """Distinct goalkeepers of ``country`` (abbreviation) who kept goal in ``stage``."""
    keepers = t["player_mast"].where(F.col("posi_to_play") == "GK")
    games = t["match_details"].where(F.col("play_stage") == stage).select(
        F.col("player_gk").alias("player_id"), F.col("team_id").alias("country_id"))
    countries = t["soccer_country"].where(F.col("country_abbr") == country).select("country_id", "country_name")
    return (
        games.join(keepers.select("player_id", "player_name", "jersey_no"), "player_id", "inner")
        .join(countries, "country_id", "inner")
        .select("player_name", "jersey_no", "country_name").distinct()
    )


def _squad(t: Tables, country: str) -> DataFrame:
    c = t["soccer_country"].where(F.col("country_abbr") == country).select(F.col("country_id").alias("team_id"))
    return t["player_mast"].join(c, "team_id", "left_semi")


def club_players(t: Tables, country: str = "ENG", club: str = "Liverpool") -> DataFrame:
    """Every column of the players of ``country`` who play for ``club``."""
    return _squad(t, country).where(F.col("playing_club") == club).select(*t["player_mast"].columns)


def squad_goalkeepers(t: Tables, country: str = "ENG") -> DataFrame:
    """Name, jersey number and club of ``country``'s goalkeepers."""
    return _squad(t, country).where(F.col("posi_to_play") == "GK").select("player_name", "jersey_no", "playing_club")


def goals_by_position(t: Tables) -> DataFrame:
    """Goals per scoring team's country and scorer's position."""
    g = t["goal_details"].select("player_id", F.col("team_id").alias("country_id"))
    return (
        g.join(t["soccer_country"].select("country_id", "country_name"), "country_id", "inner")
        .join(t["player_mast"].select("player_id", "posi_to_play"), "player_id", "inner")
        .groupBy("country_name", "posi_to_play").agg(F.count(F.lit(1)).alias("goals"))
        .orderBy("country_name", "posi_to_play")
    )


def scoring_defenders(t: Tables) -> DataFrame:
    """Defenders with exactly one goal."""
    defenders = t["player_mast"].where(F.col("posi_to_play") == "DF").select("player_id", "player_name")
    per_player = t["goal_details"].groupBy("player_id").agg(F.count(F.lit(1)).alias("goals"))
    return per_player.where(F.col("goals") == 1).join(defenders, "player_id", "inner").select("player_name", "goals")


def _bookings_by_referee(t: Tables) -> DataFrame:
    matches = t["match_mast"].select("match_no", "referee_id")
    refs = t["referee_mast"].select("referee_id", "referee_name")
    return t["player_booked"].select("match_no").join(matches, "match_no", "inner").join(refs, "referee_id", "inner")


def referee_bookings(t: Tables) -> DataFrame:
    """Per referee: bookings and distinct matches with a booking, most bookings first."""
    return (
        _bookings_by_referee(t).groupBy("referee_id", "referee_name")
        .agg(F.count(F.lit(1)).alias("bookings"), F.count_distinct("match_no").alias("matches"))
        .orderBy(F.col("bookings").desc(), "referee_id")
    )


def referee_ranking(t: Tables) -> DataFrame:
    """Every referee who gave a booking, most bookings first."""
    return (
        _bookings_by_referee(t).groupBy("referee_id", "referee_name")
        .agg(F.count(F.lit(1)).alias("bookings"))
        .orderBy(F.col("bookings").desc(), "referee_id")
    )


def referee_venues(t: Tables) -> DataFrame:
    """Distinct matches per referee and venue."""
    return (
        t["match_mast"].select("match_no", "referee_id", "venue_id")
        .join(t["referee_mast"].select("referee_id", "referee_name"), "referee_id", "inner")
        .join(t["soccer_venue"].select("venue_id", "venue_name"), "venue_id", "inner")
        .groupBy("referee_id", "referee_name", "venue_name").agg(F.count_distinct("match_no").alias("matches"))
    )


def top_assistant_country(t: Tables) -> DataFrame:
    """The country with most distinct assistant referees who worked a match (ties to the
    smaller name)."""
    worked = t["match_details"].select(F.col("ass_ref").alias("ass_ref_id")).distinct()
    refs = t["asst_referee_mast"].select("ass_ref_id", "country_id")
    return (
        worked.join(refs, "ass_ref_id", "inner")
        .join(t["soccer_country"].select("country_id", "country_name"), "country_id", "inner")
        .groupBy("country_name").agg(F.count_distinct("ass_ref_id").alias("assistant_referees"))
        .orderBy(F.col("assistant_referees").desc(), "country_name").limit(1)
    )


def most_carded_match(t: Tables) -> DataFrame:
    """The match with most bookings (ties to the lowest match number) and its count."""
    return (
        t["player_booked"].groupBy("match_no").agg(F.count(F.lit(1)).alias("bookings"))
        .orderBy(F.col("bookings").desc(), "match_no").limit(1)
    )


def goalkeeper_captains(t: Tables) -> DataFrame:
    """Distinct match captains who are goalkeepers."""
    keepers = t["player_mast"].where(F.col("posi_to_play") == "GK").select("player_id")
    captains = t["match_captain"].select(F.col("player_captain").alias("player_id"))
    return captains.join(keepers, "player_id", "inner").agg(F.count_distinct("player_id").alias("captain_gks"))


def substitutes_in(t: Tables, half: int = 2, schedule: str = "NT") -> DataFrame:
    """Distinct names of players who came on in ``half`` under ``schedule``."""
    came_on = t["player_in_out"].where(
        (F.col("in_out") == "I") & (F.col("play_half") == half) & (F.col("play_schedule") == schedule)
    ).select("player_id")
    return came_on.join(t["player_mast"].select("player_id", "player_name"), "player_id", "inner") \
        .select("player_name").distinct()
