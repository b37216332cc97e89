"""The flow model applied to goods traded between nations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowfit.operators.ipf import fit_flows
from flowfit.session import work_dir
from flowfit.sources.tables import read_table

ENDS, SEGMENT = ("supplier_nation", "customer_nation"), "market_segment"


def trade_history(spark: SparkSession, data_dir: str, first_year: int, last_year: int) -> DataFrame:
    """Quantity traded per supplier's nation, customer's nation, market segment
    and year.  Repeated order lines count once; lines without a known nation,
    segment or date, or without a valid quantity, are left out."""
    table = lambda name: read_table(spark, data_dir, name)
    orders = (table("orders").select(F.col("o_orderkey").alias("l_orderkey"), "o_custkey", F.year("o_orderdate").alias("year"))
              .where(F.col("year").between(first_year, last_year)))
    # Joined on the order first, repeated lines are already in one partition.
    lines = (table("lineitem").where("l_quantity >= 0 and not isnan(l_quantity)").join(orders, "l_orderkey").distinct())
    nation = table("nation").where("n_name is not null")
    side = lambda key, name: nation.select(F.col("n_nationkey").alias(key), F.col("n_name").alias(name))
    suppliers = (table("supplier").join(side("s_nationkey", ENDS[0]), "s_nationkey")
                 .select(F.col("s_suppkey").alias("l_suppkey"), ENDS[0]))
    customers = (table("customer").where("c_mktsegment is not null").join(side("c_nationkey", ENDS[1]), "c_nationkey")
                 .select(F.col("c_custkey").alias("o_custkey"), ENDS[1], F.col("c_mktsegment").alias(SEGMENT)))
    return (lines.join(suppliers, "l_suppkey").join(customers, "o_custkey")
            .groupBy(*ENDS, SEGMENT, "year").agg(F.sum("l_quantity").alias("quantity")))


def model_trade_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goods traded between nations in 2000 by market segment, modelled from
    the trade of 1995-1999 and each nation's totals of 2000."""
    work_dir(spark)
    trade = trade_history(spark, data_dir, 1995, 2000).checkpoint()
    total = lambda rows, *ends: rows.groupBy(*ends, SEGMENT).agg(F.sum("quantity").alias("quantity"))
    past, target = trade.where("year < 2000"), trade.where("year = 2000")
    fitted = fit_flows(total(past, *ENDS), total(target, ENDS[0]), total(target, ENDS[1]), [SEGMENT], *ENDS, "quantity")
    return fitted.select(*ENDS, SEGMENT, F.lit(2000).alias("year"), "quantity")
