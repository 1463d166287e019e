"""Spreading a cost pool over lines by revenue share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repairlens.functions import month_start
from repairlens.operators.costs import company_monthly_unlinked_costs
from repairlens.operators.sequence import number_within_key


def allocate_pro_rata(lines: DataFrame, pools: DataFrame, keys: Sequence[str], weight: str,
                      pool: str, out: str = "allocated") -> DataFrame:
    """Spread each pool over the lines of its keys in proportion to ``weight``.

    ``lines`` holds one row per line (already aggregated) and ``pools`` one
    row per key tuple.  ``out = pool * weight / sum(weight over keys)``; a
    missing pool counts as 0 and the result is null when the key's total
    weight is 0 or null.  Pools whose keys have no line are not allocated.
    The key total is a window over aggregated lines, so there is no self-join.
    """
    total = F.sum(weight).over(Window.partitionBy(*keys))
    pool_amount = F.coalesce(F.col(pool), F.lit(0))
    joined = lines.join(pools.select(*keys, pool), list(keys), "left")
    return joined.withColumn("_alloc_total", total).withColumn(
        out,
        F.when(F.col("_alloc_total") != 0, pool_amount * F.col(weight) / F.col("_alloc_total")),
    ).drop("_alloc_total")


def allocate_whole_cents(lines: DataFrame, pools: DataFrame, keys: Sequence[str], weight: str, pool: str,
                         order: str, out: str = "allocated") -> DataFrame:
    """Spread each pool over the lines of its keys in whole cents that add up to it exactly.

    Shares in proportion to ``weight`` (above 0) are cut to the cent below.  The cents still missing go one each to the lines
    with the largest cut-off fractions, ties to the smaller ``order``.  A negative pool is spread like its positive amount.
    Lines are numbered by range and not in one window, since one key may hold very many.
    """
    exact = "decimal(38,0)"
    cents = (F.col(pool) * 100).cast(exact)
    totals = lines.groupBy(*keys).agg(F.sum((F.col(weight) * 100).cast(exact)).cast(exact).alias("_total"))
    shares = lines.join(pools.select(*keys, cents.alias("_pool")).filter("_pool != 0").join(totals, list(keys)), list(keys))
    shares = shares.withColumn("_product", (F.abs("_pool") * (F.col(weight) * 100).cast("decimal(19,0)")).cast(exact))
    shares = shares.withColumn("_cents", F.expr("_product div _total")).withColumn("_rest", F.expr("_product % _total"))
    numbered = number_within_key(shares, keys, [F.desc("_rest"), order], "_place")
    missing = numbered.groupBy(*keys).agg((F.first(F.abs("_pool")) - F.sum("_cents")).alias("_missing"))
    amount = F.col("_cents") + F.when(F.col("_place") <= F.col("_missing"), 1).otherwise(0)
    signed = (F.signum(F.col("_pool")).cast("int") * amount).cast("decimal(28,0)")
    spread = numbered.join(missing, list(keys)).withColumn(out, (signed * F.lit("0.01").cast("decimal(2,2)")).cast("decimal(28,2)"))
    return spread.select(*lines.columns, out)


def overhead_postings(orders: DataFrame, costs: DataFrame) -> DataFrame:
    """Each company's monthly overhead as a ledger line for every order it closed in that month with revenue."""
    lines = orders.filter(F.col("closed_at").isNotNull() & (F.col("approved_revenue") > 0)).select(
        "order_id", "company_id", month_start("closed_at").alias("cost_month"), "approved_revenue")
    spread = allocate_whole_cents(lines, company_monthly_unlinked_costs(costs), ["company_id", "cost_month"],
                                  "approved_revenue", "unlinked_cost", "order_id", "cost_amount")
    return spread.filter("cost_amount != 0").select("order_id", "company_id", "cost_month", "cost_amount")
