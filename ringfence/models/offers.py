"""Next-program recommendations based on consecutive purchases across buyers."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    desc,
    explode,
    get,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
)

from ringfence.operators.filters import filter_time_window
from ringfence.operators.joins import join_lookup
from ringfence.operators.ranking import top_per_key
from ringfence.plans.sales.orders import filter_production_orders
from ringfence.sources.tables import Tables
from ringfence.storage import materialize

# Shrinkage: a program with n transitions has its affinities scaled by n / (n + AFFINITY_PRIOR).
AFFINITY_PRIOR = 20
# Weight of a program's overall popularity, which is added to its affinity score.
POPULARITY_WEIGHT = 0.05


def _build_purchase_sequences(tables: Tables, cutoff: date) -> DataFrame:
    """Collect each buyer's programs in first-purchase order. Catalogue size bounds the array."""
    orders = filter_time_window(
        filter_production_orders(tables.purchases), "datahora", before=cutoff
    )
    return (
        tables.purchase_items.join(tables.products, "produtoid")
        .join(orders, "compraid")
        .dropna(subset=["clienteid", "nomeresumido"])
        .groupBy("clienteid", col("nomeresumido").alias("program"))
        .agg(F.min("datahora").alias("first_at"))
        .groupBy("clienteid")
        .agg(
            sort_array(collect_list(struct("first_at", "program")))["program"].alias(
                "path"
            )
        )
    )


def _compute_affinities(sequences: DataFrame) -> DataFrame:
    """Score each `program` by its smoothed share of purchases directly before or after `owned`."""
    transitions = sequences.select(
        "path", posexplode("path").alias("index", "later")
    ).filter("index > 0")
    pair_counts = (
        transitions.withColumn("earlier", get("path", col("index") - 1))
        .selectExpr("stack(2, earlier, later, later, earlier) AS (owned, program)")
        .groupBy("owned", "program")
        .count()
    )
    affinity = col("count") / (
        F.sum("count").over(Window.partitionBy("owned")) + AFFINITY_PRIOR
    )
    return pair_counts.select("owned", "program", affinity.alias("score"))


def next_program_offers(tables: Tables, cutoff: date, num_offers: int = 3) -> DataFrame:
    """Recommend the top programs each buyer did not own at `cutoff`, using only earlier orders.

    Buyers who own the same programs get the same offers, so each distinct basket is scored once.
    """
    sequences = materialize(_build_purchase_sequences(tables, cutoff))
    buyers = sequences.select("clienteid", sort_array("path").alias("basket"))
    baskets = buyers.select("basket").distinct()
    basket_items = baskets.withColumn("owned", explode("basket"))
    affinity_candidates = join_lookup(
        basket_items, _compute_affinities(sequences), ["owned"], "inner"
    )

    # Best sellers are the fallback for baskets with too few affinity candidates.
    popularity_window = Window.orderBy(desc("count"), "program")
    share = col("count") / F.sum("count").over(Window.partitionBy())
    best_sellers = (
        sequences.select(explode("path").alias("program"))
        .groupBy("program")
        .count()
        .withColumns(
            {
                "rank": row_number().over(popularity_window),
                "score": POPULARITY_WEIGHT * share,
            }
        )
    )
    ranks = explode(sequence(lit(1), size("basket") + num_offers))
    popular_candidates = join_lookup(
        baskets.withColumn("rank", ranks), best_sellers, ["rank"], "inner"
    )

    candidates = (
        affinity_candidates.unionByName(popular_candidates, allowMissingColumns=True)
        .filter(~array_contains("basket", col("program")))
        .groupBy("basket", "program")
        .agg(F.round(F.sum("score"), 9).alias("score"))
    )
    top_offers = top_per_key(
        candidates, ["basket"], [desc("score"), "program"], num_offers, "position"
    )
    return join_lookup(buyers, top_offers, ["basket"], "inner").select(
        "clienteid", "position", "program", "score"
    )
