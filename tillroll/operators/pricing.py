"""How sales react to prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import key_date, week_start
from tillroll.operators.facts import dated_fact

#: Weeks that a product needs for an estimate.
MIN_WEEKS = 10


def price_elasticity(fact: DataFrame, min_weeks: int = MIN_WEEKS) -> DataFrame:
    """Per product: the slope of log weekly units on log average price, with its standard error.

    A slope of -2 means that a price one percent higher goes with units two
    percent lower. Products with fewer than ``min_weeks`` weeks of sales, or
    that always sold at one price, are left out. Lines are summed per product
    and day before they are shuffled, and a product's weeks are reduced to
    five moments, so best sellers cost no more than others.
    """
    weekly = (
        dated_fact(fact)
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id", week_start(key_date("date_id")).alias("week"))
        .agg(F.sum("quantity").alias("units"), F.sum("order_amount").alias("amount"))
        .select("product_id", "units", (F.col("amount") / F.col("units")).alias("price"))
        .withColumns({"x": F.log("price"), "y": F.log("units")})
    )
    fitted = weekly.groupBy("product_id").agg(
        F.count("*").alias("weeks"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_sxy("y", "x").alias("sxy"),
        F.regr_syy("y", "x").alias("syy"),
        (F.min("price") < F.max("price")).alias("prices_differ"),
        (F.min("units") == F.max("units")).alias("units_same"),
    )
    unexplained = F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0))
    return fitted.where((F.col("weeks") >= min_weeks) & F.col("prices_differ")).select(
        "product_id",
        "weeks",
        F.when(F.col("units_same"), 0.0).otherwise(F.col("sxy") / F.col("sxx")).alias("elasticity"),
        F.when(F.col("units_same"), 0.0)
        .otherwise(F.sqrt(unexplained / (F.col("weeks") - 2) / F.col("sxx")))
        .alias("std_error"),
    )
