"""Price history reconstructed from the change feed, since the warehouse overwrites earlier prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zellige.operators.periods import build_validity_periods
from zellige.operators.quantiles import compute_group_quantiles
from zellige.sources.scratch import materialize


def build_price_history(change_feed: DataFrame) -> DataFrame:
    """Return `annonce_id, version, prix, valid_from, valid_to`, based on each version's modification time."""
    return build_validity_periods(
        change_feed, "annonce_id", "modifie_le", "prix", tie_break="maj_id"
    )


def weekly_price_changes(change_feed: DataFrame) -> DataFrame:
    """Return `week, direction, changes, median_change` for cuts and rises between positive prices.

    `median_change` is a fraction of the previous price. Cuts signal a market slowdown well before the
    mean asking price does. Weeks start on Monday.
    """
    history = materialize(build_price_history(change_feed))
    previous_prices = history.selectExpr(
        "annonce_id", "version + 1 AS version", "prix AS previous"
    )
    change_date = F.col("valid_from").cast("date")
    changes = (
        history.join(previous_prices, ["annonce_id", "version"])
        .filter("prix > 0 AND previous > 0")
        .select(
            F.date_sub(change_date, F.weekday(change_date)).alias("week"),
            F.expr("IF(prix < previous, 'cut', 'rise') AS direction"),
            F.expr("prix / previous - 1 AS change"),
        )
    )
    medians = compute_group_quantiles(
        materialize(changes), ["week", "direction"], ["change"], {"median_change": 0.5}
    )
    return medians.selectExpr(
        "week", "direction", "value_count AS changes", "median_change"
    )
