"""Job: products to offer to every customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import recommend
from basketry.plans.common import output_dir, records
from basketry.sources.tables import write_report, write_table


def product_recommendation_run(spark: SparkSession, data_dir: str, n: int = 5, rank: int = 8, seed: int = 42,
                               out: str | None = None) -> DataFrame:
    """The ``n`` products that each customer is likeliest to want and hasn't bought, learned from all purchases.

    Copies of a line change nothing, as a purchase counts once per customer and product. Beside the suggestions it writes
    ``held_out_share``: how many purchases kept from the model are among the suggestions, and among the best-sellers.
    """
    base = output_dir(spark, "product_recommendation", out)
    purchases = write_report(spark, recommend.numbered_purchases(records(spark, data_dir)), f"{base}/purchases")
    if purchases.isEmpty():
        return write_report(spark, spark.createDataFrame([], "customer_id long, rank int, product_id long, score double"), f"{base}/suggestions")
    write_table(recommend.held_out_share(purchases, n, rank, seed), f"{base}/held_out_share")
    model = recommend.factors(purchases, rank, seed)
    return write_report(spark, recommend.suggest(purchases, model, n), f"{base}/suggestions")
