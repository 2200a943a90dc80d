"""Sales analytics over the fact and the daily store mart.

Every operator pre-aggregates to the coarsest grain it needs before any
window or join, so windows run over per-day or per-product rows whose count
is bounded by the calendar or the catalogue, never over raw lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import date_key, key_date, order_time, week_start, weekend_label
from tillroll.functions.lines import line_amount, valid_price, valid_quantity
from tillroll.operators.dimensions import with_category, with_category_name, with_store
from tillroll.operators.facts import dated_fact
from tillroll.sources import storage


def _year(date_id="date_id"):
    return (F.col(date_id) / 10000).cast("int")


def _month(date_id="date_id"):
    return ((F.col(date_id) / 100).cast("int") % 100).cast("int")


def _day_number(date_id="date_id"):
    """Days since 1970-01-01, for calendar-day range windows."""
    return F.unix_date(key_date(date_id))


def known_store_days(store_revenue: DataFrame) -> DataFrame:
    return store_revenue.where(F.col("store_id").isNotNull())


def monthly_store_revenue(fact: DataFrame) -> DataFrame:
    """Revenue, units and distinct orders per store and calendar month.

    Lines are first folded per order, so the distinct count is a plain count
    of the second aggregate instead of an expanded distinct aggregate.
    """
    per_order = (
        dated_fact(fact)
        .groupBy(_year().alias("year"), _month().alias("month"), "store_id", "order_id")
        .agg(F.sum("order_amount").alias("revenue"), F.sum("quantity").alias("units"))
    )
    return per_order.groupBy("year", "month", "store_id").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("units").alias("units"),
        F.count(F.lit(1)).alias("orders"),
    )


def moving_average(store_revenue: DataFrame, days: int = 7) -> DataFrame:
    """Trailing average over ``days`` calendar days; missing days count as zero."""
    w = Window.partitionBy("store_id").orderBy("day_no").rangeBetween(-(days - 1), 0)
    return (
        known_store_days(store_revenue)
        .withColumn("day_no", _day_number())
        .select(
            "store_id",
            "date_id",
            F.col("daily_store_revenue").alias("revenue"),
            (F.sum("daily_store_revenue").over(w) / F.lit(float(days))).alias("avg_7d"),
            F.count(F.lit(1)).over(w).cast("int").alias("days_with_sales"),
        )
    )


def week_over_week(store_revenue: DataFrame) -> DataFrame:
    """Sunday-to-Saturday revenue per store against the week before."""
    weekly = (
        known_store_days(store_revenue)
        .withColumn("week_start", week_start(key_date("date_id")))
        .groupBy("store_id", "week_start")
        .agg(F.sum("daily_store_revenue").alias("revenue"))
    )
    w = Window.partitionBy("store_id").orderBy("week_no").rangeBetween(-7, -7)
    prev = F.coalesce(F.sum("revenue").over(w), F.lit(0)).cast("long")
    return (
        weekly.withColumn("week_no", F.unix_date("week_start"))
        .withColumn("prev_revenue", prev)
        .select(
            "store_id",
            "week_start",
            "revenue",
            "prev_revenue",
            F.when(
                F.col("prev_revenue") != 0,
                (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue"),
            ).alias("growth"),
        )
    )


def store_daily_rank(store_revenue: DataFrame) -> DataFrame:
    """Stores of each day ranked by revenue with their share of the day."""
    w_rank = Window.partitionBy("date_id").orderBy(F.col("daily_store_revenue").desc())
    w_day = Window.partitionBy("date_id")
    return known_store_days(store_revenue).select(
        "date_id",
        "store_id",
        F.col("daily_store_revenue").alias("revenue"),
        F.rank().over(w_rank).cast("int").alias("rank"),
        (F.col("daily_store_revenue") / F.sum("daily_store_revenue").over(w_day)).alias("share"),
    )


def city_daily_sales(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue and trading stores per city and day; unknown stores fall under a null city."""
    per_store = dated_fact(fact).groupBy("date_id", "store_id").agg(F.sum("order_amount").alias("revenue"))
    return (
        with_store(per_store, stores)
        .groupBy("date_id", "city")
        .agg(F.sum("revenue").alias("revenue"), F.count("store_id").alias("stores"))
    )


def basket_metrics(fact: DataFrame) -> DataFrame:
    """Orders, lines, units, revenue and averages per store and day."""
    per_order = (
        dated_fact(fact)
        .groupBy("date_id", "store_id", "order_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum("order_amount").alias("revenue"),
        )
    )
    return (
        per_order.groupBy("date_id", "store_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("lines").alias("lines"),
            F.sum("units").alias("units"),
            F.sum("revenue").alias("revenue"),
        )
        .withColumn("avg_order_value", F.col("revenue") / F.col("orders"))
        .withColumn("lines_per_order", F.col("lines") / F.col("orders"))
    )


def hourly_profile(lines: DataFrame) -> DataFrame:
    """Valid lines with a valid order time, per store and hour of day as written."""
    ts = order_time("order_timestamp")
    return (
        lines.where(valid_quantity() & valid_price() & ts.isNotNull())
        .groupBy("store_id", F.hour(ts).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum(line_amount()).alias("revenue"),
        )
    )


def _days_of_kind() -> Column:
    """How many days of the row's ``year`` and ``month`` are weekend days, or weekdays, as ``is_weekend`` says."""
    first = F.make_date("year", "month", F.lit(1))
    days = F.sequence(first, F.last_day(first), F.expr("INTERVAL 1 DAY"))
    return F.size(F.filter(days, lambda day: weekend_label(day) == F.col("is_weekend")))


def weekday_weekend_trend(store_revenue: DataFrame) -> DataFrame:
    """Average daily revenue on weekdays and on weekends per store and month."""
    known = known_store_days(store_revenue)
    d = key_date("date_id")
    per_kind = known.groupBy(
        "store_id",
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        weekend_label(d).alias("is_weekend"),
    ).agg(F.sum("daily_store_revenue").alias("revenue"), F.count(F.lit(1)).alias("trading_days"))
    return per_kind.withColumn("calendar_days", _days_of_kind()).select(
        "store_id",
        "year",
        "month",
        "is_weekend",
        "revenue",
        "trading_days",
        "calendar_days",
        (F.col("revenue") / F.col("calendar_days")).alias("avg_daily_revenue"),
    )


def product_pareto(fact: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Per store, products by revenue with cumulative share; ``core`` marks the first 80%."""
    per_product = (
        dated_fact(fact)
        .where(F.col("store_id").isNotNull())
        .groupBy("store_id", "product_id")
        .agg(F.sum("order_amount").alias("revenue"))
    )
    order = Window.partitionBy("store_id").orderBy(
        F.col("revenue").desc(), F.col("product_id").asc_nulls_last()
    )
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy("store_id")
    return (
        per_product.withColumn("position", F.row_number().over(order).cast("int"))
        .withColumn("running", F.sum("revenue").over(running))
        .withColumn("store_total", F.sum("revenue").over(total))
        .select(
            "store_id",
            "product_id",
            "revenue",
            "position",
            (F.col("running") / F.col("store_total")).alias("cumulative_share"),
            (((F.col("running") - F.col("revenue")) / F.col("store_total")) < F.lit(threshold)).alias("core"),
        )
    )


def product_sales_span(fact: DataFrame) -> DataFrame:
    """First and last selling day, selling days, stores, units and revenue per product."""
    per_day_store = (
        dated_fact(fact)
        .groupBy("product_id", "date_id", "store_id")
        .agg(F.sum("quantity").alias("units"), F.sum("order_amount").alias("revenue"))
    )
    return per_day_store.groupBy("product_id").agg(
        F.min("date_id").alias("first_day"),
        F.max("date_id").alias("last_day"),
        F.count_distinct("date_id").alias("selling_days"),
        F.count_distinct("store_id").alias("stores"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
    )


def dormant_products(fact: DataFrame, products: DataFrame, window_days: int = 90) -> DataFrame:
    """Catalogue products without a sale in the last ``window_days`` days of the data."""
    last_sale = dated_fact(fact).groupBy("product_id").agg(F.max("date_id").alias("last_sold_day"))
    last_sale = storage.cut_lineage(fact.sparkSession, last_sale)
    horizon = last_sale.agg(
        F.date_sub(key_date(F.max("last_sold_day")), window_days - 1).alias("window_start")
    ).withColumn("one", F.lit(1))
    catalogue = products.select("product_id").distinct()
    return (
        catalogue.join(last_sale, "product_id", "left")
        .withColumn("one", F.lit(1))
        .join(F.broadcast(horizon), "one")
        .where(
            F.col("last_sold_day").isNull()
            | (key_date("last_sold_day") < F.col("window_start"))
        )
        .select("product_id", "last_sold_day")
    )


def store_category_share(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Each store's revenue per category as a share of the store's total."""
    per_product = (
        dated_fact(fact)
        .where(F.col("store_id").isNotNull())
        .groupBy("store_id", "product_id")
        .agg(F.sum("order_amount").alias("revenue"))
    )
    per_category = (
        with_category(per_product, products)
        .groupBy("store_id", "category_id")
        .agg(F.sum("revenue").alias("revenue"))
    )
    w = Window.partitionBy("store_id")
    return per_category.withColumn("share", F.col("revenue") / F.sum("revenue").over(w))


def category_revenue_trend(fact: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Monthly revenue and units per category with its name."""
    per_product = (
        dated_fact(fact)
        .groupBy(_year().alias("year"), _month().alias("month"), "product_id")
        .agg(F.sum("order_amount").alias("revenue"), F.sum("quantity").alias("units"))
    )
    per_category = (
        with_category(per_product, products)
        .groupBy("year", "month", "category_id")
        .agg(F.sum("revenue").alias("revenue"), F.sum("units").alias("units"))
    )
    return with_category_name(per_category, categories).select(
        "year", "month", "category_id", "category_name", "revenue", "units"
    )


def sales_rollup(fact: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue and units by year, month, city and category with every coarser subtotal.

    ``level`` counts the rolled-up columns, so a null city at level 0 (an
    unknown store) is told apart from the subtotal over all cities.
    """
    base = (
        dated_fact(fact)
        .groupBy(_year().alias("year"), _month().alias("month"), "store_id", "product_id")
        .agg(F.sum("order_amount").alias("revenue"), F.sum("quantity").alias("units"))
    )
    attributed = with_store(with_category(base, products), stores)
    return attributed.rollup("year", "month", "city", "category_id").agg(
        F.bit_count(F.grouping_id()).cast("int").alias("level"),
        F.sum("revenue").alias("revenue"),
        F.sum("units").alias("units"),
    ).select("level", "year", "month", "city", "category_id", "revenue", "units")


def top_products_range(fact: DataFrame, products: DataFrame, first: int, last: int, k: int = 10) -> DataFrame:
    """Top ``k`` products per category over a day range, ties at the cut included."""
    in_range = fact.where(F.col("date_id").between(first, last))
    per_product = in_range.groupBy("product_id").agg(
        F.sum("order_amount").alias("revenue"), F.sum("quantity").alias("units")
    )
    w = Window.partitionBy("category_id").orderBy(F.col("revenue").desc())
    return (
        with_category(per_product, products)
        .withColumn("rank", F.rank().over(w).cast("int"))
        .where(F.col("rank") <= F.lit(k))
        .select("category_id", "product_id", "revenue", "units", "rank")
    )


def anomaly_store_days(
    store_revenue: DataFrame, baseline_days: int = 28, min_days: int = 14, sigmas: float = 3.0
) -> DataFrame:
    """Store-days far from the store's trailing baseline (missing days count as zero).

    Sums of revenue and of its square are kept as exact decimals, so the
    population variance has no floating-point cancellation.
    """
    w = Window.partitionBy("store_id").orderBy("day_no").rangeBetween(-baseline_days, -1)
    r = F.col("daily_store_revenue").cast("decimal(38,0)")
    n = F.lit(baseline_days)
    stats = (
        known_store_days(store_revenue)
        .withColumn("day_no", _day_number())
        .withColumn("s1", F.coalesce(F.sum(r).over(w), F.lit(0).cast("decimal(38,0)")))
        .withColumn("s2", F.coalesce(F.sum(r * r).over(w), F.lit(0).cast("decimal(38,0)")))
        .withColumn("seen", F.count(F.lit(1)).over(w))
    )
    mean = (F.col("s1") / n).cast("double")
    var = ((F.col("s2") * n - F.col("s1") * F.col("s1")) / (n * n)).cast("double")
    scored = stats.select(
        "store_id",
        "date_id",
        F.col("daily_store_revenue").alias("revenue"),
        "seen",
        mean.alias("baseline_mean"),
        F.sqrt(F.greatest(var, F.lit(0.0))).alias("baseline_std"),
    )
    dev = F.abs(F.col("revenue") - F.col("baseline_mean"))
    return scored.where(
        (F.col("seen") >= min_days)
        & (F.col("baseline_std") > 0)
        & (dev > F.lit(sigmas) * F.col("baseline_std"))
    ).select(
        "store_id",
        "date_id",
        "revenue",
        "baseline_mean",
        "baseline_std",
        ((F.col("revenue") - F.col("baseline_mean")) / F.col("baseline_std")).alias("z"),
    )


def returns_report(lines: DataFrame) -> DataFrame:
    """Lines with negative quantity and a valid order time, per day and store."""
    ts = order_time("order_timestamp")
    returned = lines.where((F.col("quantity") < 0) & ts.isNotNull()).withColumn(
        "date_id", date_key(F.to_date(ts))
    )
    priced = F.when(F.col("unit_price") > 0, line_amount())
    return returned.groupBy("date_id", "store_id").agg(
        F.count(F.lit(1)).alias("return_lines"),
        (-F.sum("quantity")).alias("returned_units"),
        (-F.coalesce(F.sum(priced), F.lit(0).cast("long"))).alias("returned_value"),
    )


def basket_size_distribution(fact: DataFrame) -> DataFrame:
    """Orders per month by how many distinct products they hold."""
    per_order_product = (
        dated_fact(fact)
        .groupBy(_year().alias("year"), _month().alias("month"), "order_id", "product_id")
        .agg(F.sum("order_amount").alias("revenue"))
    )
    per_order = per_order_product.groupBy("year", "month", "order_id").agg(
        F.count("product_id").cast("int").alias("size"), F.sum("revenue").alias("revenue")
    )
    return per_order.groupBy("year", "month", "size").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue")
    )


def batch_day_coverage(fact: DataFrame) -> DataFrame:
    """Order days each landing batch contributes to, with rows and sales."""
    return fact.groupBy("batch_id", "date_id").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("order_amount").alias("sales")
    )


def late_arrival_report(fact: DataFrame) -> DataFrame:
    """Distribution of days from order day to landing day."""
    lag = F.datediff(key_date("batch_id"), key_date("date_id")).cast("int")
    return (
        dated_fact(fact)
        .groupBy(lag.alias("lag_days"))
        .agg(
            F.count(F.lit(1)).alias("fact_rows"),
            F.sum("quantity").alias("units"),
            F.sum("order_amount").alias("sales"),
        )
    )


def store_missing_days(store_revenue: DataFrame) -> DataFrame:
    """Per store: trading span and the calendar days inside it without sales."""
    spans = known_store_days(store_revenue).groupBy("store_id").agg(
        F.min("date_id").alias("first_day"),
        F.max("date_id").alias("last_day"),
        F.count(F.lit(1)).alias("trading_days"),
    )
    span_days = F.datediff(key_date("last_day"), key_date("first_day")) + 1
    return spans.withColumn("missing_days", (span_days - F.col("trading_days")).cast("long"))


def like_for_like_sales(monthly: DataFrame) -> DataFrame:
    """Year-over-year growth of the stores that traded in a month and in the same month a year before.

    ``monthly`` is ``monthly_store_revenue``. ``other_sales`` is what the
    other named stores took. Months without a comparable store have no row.
    """
    named = monthly.where(F.col("store_id").isNotNull()).select("year", "month", "store_id", "revenue")
    # A month and the one a year later are neighbours in the order of a store's same-named months.
    years = Window.partitionBy("store_id", "month").orderBy("year").rangeBetween(-1, -1)
    paired = named.withColumn("prior", F.first("revenue").over(years))
    comparable = F.col("prior").isNotNull()
    return (
        paired.groupBy("year", "month")
        .agg(
            F.count("prior").alias("comparable_stores"),
            F.sum(F.when(comparable, F.col("revenue"))).alias("sales"),
            F.sum("prior").alias("prior_sales"),
            F.sum(F.when(comparable, 0).otherwise(F.col("revenue"))).alias("other_sales"),
        )
        .where(F.col("comparable_stores") > 0)
        .select(
            "year",
            "month",
            "comparable_stores",
            "sales",
            "prior_sales",
            ((F.col("sales") - F.col("prior_sales")) / F.col("prior_sales")).alias("growth"),
            "other_sales",
        )
    )


def suspected_stockouts(fact: DataFrame, chance: float = 0.001) -> DataFrame:
    """Gaps in a product's sales at a store that are longer than chance explains, with the units lost.

    Only the store's trading days count. From a product's first sale on, ``n``
    trading days hold ``s`` days with a sale, so a gap of ``days`` happens by
    chance with probability ``(1 - s/n) ** days``; gaps below ``chance`` are
    suspected. An ``open`` gap reaches the store's last trading day.
    """
    known = dated_fact(fact).where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
    sold = known.groupBy("store_id", "product_id", "date_id").agg(F.sum("quantity").alias("units"))
    sold = storage.cut_lineage(fact.sparkSession, sold)
    # A store's trading days, numbered from 1: at most one array entry per calendar day.
    trading = sold.groupBy("store_id").agg(F.array_sort(F.collect_set("date_id")).alias("days_open"))
    numbered = trading.select("store_id", F.posexplode("days_open").alias("place", "date_id"))
    placed = sold.join(numbered.withColumn("place", F.col("place") + 1), ["store_id", "date_id"])
    product = Window.partitionBy("store_id", "product_id")
    gaps = (
        placed.join(trading.select("store_id", F.size("days_open").alias("last_place")), "store_id")
        .withColumn("next_place", F.lead("place").over(product.orderBy("place")))
        .withColumn("open", F.col("next_place").isNull())
        .withColumn("days", F.coalesce("next_place", F.col("last_place") + 1) - F.col("place") - 1)
        .withColumn("n", F.col("last_place") - F.min("place").over(product) + 1)
        .withColumn("s", F.count(F.lit(1)).over(product))
        .withColumn("all_units", F.sum("units").over(product))
        .where((F.col("days") > 0) & (F.pow(1 - F.col("s") / F.col("n"), F.col("days")) < chance))
    )
    return gaps.join(trading, "store_id").select(
        "store_id",
        "product_id",
        F.expr("days_open[place]").alias("first_day"),
        F.expr("days_open[place + days - 1]").alias("last_day"),
        F.col("days").cast("long").alias("days"),
        (F.col("days") * F.col("all_units") / F.col("n")).alias("lost_units"),
        "open",
    )
