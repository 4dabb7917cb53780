"""Column expressions specific to football results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outcome labels, from the home side's point of view.
HOME_WIN, DRAW, AWAY_WIN = "Home win", "Draw", "Away win"
# League points for a win, a draw and a loss.
WIN_POINTS, DRAW_POINTS, LOSS_POINTS = 3, 1, 0


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def scoreline_to_outcome(home_goals: Column | str, away_goals: Column | str) -> Column:
    """'Home win', 'Draw' or 'Away win'; null when either goal count is null."""
    h, a = _c(home_goals), _c(away_goals)
    return F.when(h > a, F.lit(HOME_WIN)).when(h == a, F.lit(DRAW)).when(h < a, F.lit(AWAY_WIN))


def points(goals_for: Column | str, goals_against: Column | str) -> Column:
    """League points of one side of a played match."""
    gf, ga = _c(goals_for), _c(goals_against)
    return (
        F.when(gf > ga, F.lit(WIN_POINTS))
        .when(gf == ga, F.lit(DRAW_POINTS))
        .when(gf < ga, F.lit(LOSS_POINTS))
    )


def log_loss(p: Column | str, floor: float = 1e-15) -> Column:
    """-ln(max(p, floor)); a missing probability counts as 0."""
    return -F.log(F.greatest(F.coalesce(_c(p), F.lit(0.0)), F.lit(floor)))
