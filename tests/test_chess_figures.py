"""Forced mates, monthly figures and archive reruns, computed by hand. All games are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.plans import chess, chess_archive, pgn


def record(game, plies, month="2020-03", result="1-0", eco="C20"):
    """A record from (move, evaluation) pairs."""
    moves = " ".join(f"{i // 2 + 1}{'...' if i % 2 else '.'} {move}" + (f" {{ [%eval {score}] }}" if score else "") for i, (move, score) in enumerate(plies))
    site = f'[Site "https://example.org/{game}"]\n' if game is not None else ""
    return f"archive_standard_rated_{month}.pgn.bz2", (f'[Event "Rated Blitz game"]\n{site}[White "w"]\n[Black "b"]\n[Result "{result}"]\n'
                                                       f'[WhiteElo "1510"]\n[BlackElo "1620"]\n[ECO "{eco}"]\n\n{moves} {result}\n')


def records(spark, *rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "record_id long, archive string, record string")


def test_forced_mates_look_as_far_as_their_distance(spark):
    games = {
        "found_at_once": [("a", "#3"), ("x#", "-")],  # Black's move, White to mate in three
        "found_in_three": [("a", "#3"), ("x", "1"), ("y", "1"), ("x", "1"), ("y", "1"), ("x#", "-")],
        "too_late": [("a", "#2"), ("x", "1"), ("y", "1"), ("x", "1"), ("y", "1"), ("x#", "-")],
        "mated_instead": [("a", "#3"), ("x", "1"), ("y#", "-")],
        "gave_up": [("a", "#3"), ("x", "1"), ("y", "1")],
        "for_the_other": [("a", "#-3"), ("x#", "-")],  # Black's own mate after Black's move: no chance
    }
    moves = [(g, i + 1, m, e, i % 2, "m") for g, plies in games.items() for i, (m, e) in enumerate(plies)]
    table = [(g, 1500, 1600) for g in games]
    found = chess.forced_mates(spark.createDataFrame(table, "game_id string, white_elo int, black_elo int"),
                               spark.createDataFrame(moves, "game_id string, move_number int, move string, eval string, white int, month string"))
    assert {r.game_id: (r.mate_in, r.holder_elo, r.found) for r in found.collect()} == {
        "found_at_once": (3, 1500, True), "found_in_three": (3, 1500, True), "too_late": (2, 1500, False), "mated_instead": (3, 1500, False)}


def test_one_month_by_hand(spark, tmp_path):
    mated = [("e4", "0.1"), ("e5", "#1"), ("Qh5#", None)]
    missed = [("e4", "0.1"), ("e5", "#1"), ("a3", "#-1"), ("a6", "#1"), ("Qh5#", None)]
    quiet = [("e4", "0.1"), ("e5", "0.2")]
    rows = [record("g1", mated), record("g2", missed), record("g3", quiet), record("g4", quiet), record("g1", missed, "2020-04"), record(None, mated),
            record("g5", [("e4", None)]), record("g6", quiet * 250)]
    found = chess_archive.archive_report(records(spark, *rows), str(tmp_path / "out")).collect()
    # g1 once, from its first record; g6 has too many plies to count in more than games. Chances: one in g1 and three
    # in g2, of which the first two were missed and turned over.
    assert [tuple(r) for r in found] == [("2020-03", 5, 40.0, 40.0, 4, 50.0, 50.0, 2, 2)]


def test_reruns_replace_months_that_lost_their_rows(spark, tmp_path):
    out, quiet = str(tmp_path / "out"), [("e4", "0.1"), ("e5", "0.2")]
    run = lambda *rows: [tuple(r) for r in pgn.ingest_records(records(spark, *rows), out).collect()]

    def stored(name):
        read = spark.read.option("header", "true")
        tables = read.parquet(f"{out}/{name}"), read.csv(f"{out}/{name}_csv")
        counts = [{r.month: r["count"] for r in t.groupBy(F.col("month").cast("string").alias("month")).count().collect()} for t in tables]
        assert counts[0] == counts[1]
        return counts[0]

    assert run(record("g1", quiet), record("g2", quiet, "2020-04"), record("g3", quiet, "2020-05")) == [(f"2020-0{m}", 1, 2) for m in (3, 4, 5)]
    # Now March has only a game that is too long, and April none with evaluations.
    assert run(record("g1", quiet * 250), record("g2", [("e4", None)], "2020-04")) == [("2020-03", 1, 0), ("2020-04", 0, 0)]
    assert stored("games") == {"2020-03": 1, "2020-05": 1}
    assert stored("moves") == {"2020-05": 2}


def test_openings_count_a_game_once(spark):
    quiet = [("e4", None)]
    rows = [record("g1", quiet, result="1-0"), record("g1", quiet, "2020-04", result="0-1"), record("g2", quiet, result="1/2-1/2"),
            record("", quiet, result="0-1"), record("", quiet, result="*"), record("g3", quiet, result="*", eco="A00")]
    found = {r.eco: tuple(r)[1:] for r in pgn.opening_scores(records(spark, *rows)).collect()}
    assert found == {"C20": (4, 1, 1, 1, 50.0), "A00": (1, 0, 0, 0, None)}
