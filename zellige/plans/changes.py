"""Change detection between warehouse versions, and the distribution drift a full refresh would cause."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zellige.functions.logic import concat_matching_labels
from zellige.operators.columns import COLUMN_NAME
from zellige.plans.schema import ATTRIBUTES, FACT, MEASURES
from zellige.plans.star import Star
from zellige.sources.scratch import materialize

DRIFT_COLUMNS = [
    "ville",
    "type_bien",
    "type_transaction",
    "categorie_prix",
    "cat_surface",
]


def find_changed_listings(old_star: Star, new_star: Star) -> DataFrame:
    """Return the facts 'added' or 'changed' in `new_star`, with their `changed_columns` and old and new prices.

    Compares values rather than surrogate keys, so a fact remapped to an identical dimension member is unchanged.
    """
    old_facts = old_star.flat().select(
        FACT.key, F.struct(*ATTRIBUTES, *MEASURES).alias("old")
    )
    is_changed = {
        column: ~F.col(column).eqNullSafe(F.col("old")[column])
        for column in (*ATTRIBUTES, *MEASURES)
    }
    return (
        new_star.flat()
        .join(old_facts, FACT.key, "left")
        .select(
            FACT.key,
            F.when(F.isnull("old"), "added").otherwise("changed").alias("change"),
            F.when(F.isnotnull("old"), concat_matching_labels(is_changed)).alias(
                "changed_columns"
            ),
            F.col("old.prix").alias("old_prix"),
            F.col("prix").alias("new_prix"),
        )
        .filter("changed_columns IS DISTINCT FROM ''")
    )


def compute_distribution_drift(star: Star, new_listings: DataFrame) -> DataFrame:
    """Compare listing counts and shares between the warehouse and `new_listings`, per drift column and label.

    A column's `drift` is the total variation distance between the two distributions: 0 if they are equal,
    and 1 if they have no label in common.
    """
    stored_listings = star.listings(*DRIFT_COLUMNS).select(
        *DRIFT_COLUMNS, F.lit(False).alias("is_new")
    )
    counts = materialize(
        stored_listings.union(new_listings.select(*DRIFT_COLUMNS, F.lit(True)))
        .unpivot("is_new", DRIFT_COLUMNS, COLUMN_NAME, "label")
        .groupBy(COLUMN_NAME, "label")
        .agg(
            F.count_if(~F.col("is_new")).alias("stored_listings"),
            F.count_if("is_new").alias("new_listings"),
        )
    )
    first_column_counts = counts.filter(F.col(COLUMN_NAME) == DRIFT_COLUMNS[0])
    stored_total, new_total = first_column_counts.agg(
        F.sum("stored_listings"), F.sum("new_listings")
    ).first()
    shares = counts.withColumns(
        {
            "stored_share": F.try_divide("stored_listings", F.lit(stored_total or 0)),
            "new_share": F.try_divide("new_listings", F.lit(new_total or 0)),
        }
    )
    drift_by_column = shares.groupBy(COLUMN_NAME).agg(
        F.expr("sum(abs(stored_share - new_share)) / 2 AS drift")
    )
    return shares.join(F.broadcast(drift_by_column), COLUMN_NAME)
