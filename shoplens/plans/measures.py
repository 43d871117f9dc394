"""The 62 business measures as one-row DataFrames.

Measures are grouped as a reader would look for them (financial, sales,
customer, growth, year-to-date, product, category, segment, operational,
inventory, returns, marketing, cohort).  Each group is built from a few
shared *grains* of the order table instead of one scan per measure:

* ``totals``      - one row: rows, revenue, cost, discount, profit, units and
                    the peak hour, reduced from a per-hour grain of at most
                    25 groups (one for a null timestamp);
* ``by_customer`` - per buyer: rows, first and last order date, revenue;
* ``by_product``  - per product: revenue;
* ``by_day``      - per order day: revenue and rows (all calendar measures,
                    growth, trailing means, weekend share, pooled months and
                    year-to-date figures come from this calendar-bounded grain).

Every grain is a map-side-combined aggregate, so a hot key is reduced before
the shuffle.  With ``shared_scan`` the grains are computed once, written and
read by every measure.  Each group reads a few one-row *parts* (aggregates
over the grains and the other sources); the parts are combined with scalar
subqueries (each row packed into a struct), never with joins, so no step
pairs rows of two large inputs.

Conventions: sums skip nulls and are 0 when empty; ratios are 0 unless the
divisor is positive; names default to ``Unknown``; seasonality defaults to 1.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import argmax, day_of_week, hour_of_day, money, month_start, pct, safe_ratio, sum0
from shoplens.operators.aggregates import cohort_sizes, product_revenue
from shoplens.operators.ranking import rank_with_running_total
from shoplens.operators.timepoint import cutoff_date, day_of_year, parse_as_of
from shoplens.session import checkpoint_root

MEASURE_GROUPS = {
    "financial": [
        "total_revenue", "total_cost", "total_discount", "net_revenue", "gross_profit",
        "gross_margin", "total_profit", "profit_margin",
    ],
    "sales": [
        "total_orders", "total_units_sold", "avg_order_value", "avg_unit_price",
        "avg_items_per_order", "unique_customers", "unique_products_sold",
    ],
    "customer": [
        "customer_lifetime_value", "repeat_purchase_rate", "avg_purchase_frequency",
        "customer_acquisition_cost", "new_customers_last_30d", "returning_customers_last_30d",
        "churn_rate",
    ],
    "growth": [
        "revenue_yoy_growth", "revenue_mom_growth", "rolling_7d_avg", "rolling_30d_avg",
        "rolling_90d_avg",
    ],
    "ytd": ["revenue_ytd", "orders_ytd", "revenue_pytd"],
    "product": [
        "total_products_available", "top_product_revenue", "top_product_id",
        "pareto_80_20_ratio", "top_10_percent_revenue", "revenue_concentration",
    ],
    "category": ["best_category", "best_category_revenue_pct", "category_count"],
    "segment": [
        "premium_segment_revenue_pct", "gold_segment_revenue_pct", "silver_segment_revenue_pct",
        "bronze_segment_revenue_pct", "premium_aov",
    ],
    "operational": [
        "avg_daily_revenue", "peak_order_hour", "peak_hour_volume", "weekend_revenue_pct",
        "best_month", "best_month_revenue", "seasonality_factor",
    ],
    "inventory": ["avg_inventory_value", "stockout_rate", "inventory_turnover"],
    "returns": ["total_return_amount", "return_rate"],
    "marketing": ["total_marketing_spend", "marketing_roi", "cac_ltv_ratio"],
    "cohort": ["total_cohorts", "largest_cohort", "largest_cohort_size"],
}

TEXT_MEASURES = ("best_category", "largest_cohort")

# The exact segment labels whose revenue shares are measured.
SEGMENT_LABELS = ("Premium", "Gold", "Silver", "Bronze")


def _packed(part: DataFrame) -> Column:
    """A one-row frame as a struct-valued scalar subquery."""
    return part.select(F.struct(*[F.col(c) for c in part.columns])).scalar()


def combine(*parts: DataFrame) -> DataFrame:
    """Put the columns of several one-row frames side by side in one row.

    Each part becomes a scalar subquery returning a struct; the parts run as
    independent jobs and no join is planned.
    """
    spark = parts[0].sparkSession
    packed = []
    names = []
    for i, part in enumerate(parts):
        packed.append(_packed(part).alias(f"_p{i}"))
        names.extend(F.col(f"_p{i}.{c}").alias(c) for c in part.columns)
    return spark.range(1).select(*packed).select(*names)


class OrderGrains:
    """Shared aggregates of one order table, built lazily and reused by every group.

    With ``shared_scan`` the customer grain, the product grain and a grain of
    days and hours are each computed once and written as a table in the shared
    checkpoint folder (``spark.checkpoint.dir``), which cuts their lineage and
    lets every measure and view read a small table instead of the orders; a
    lost executor re-reads that table, not the orders.  Each grain reads only
    the order columns it needs and keeps only the sums that are asked of it:
    exact money sums cost far more than another read of a few columns.  This
    pays off on large order tables; on small ones the writes cost more than
    they save.  Without ``shared_scan`` each grain is its own lazy aggregate.
    """

    def __init__(self, orders: DataFrame, shared_scan: bool = False):
        self.orders = orders
        self.shared_scan = shared_scan

    def _kept(self, grain: DataFrame) -> DataFrame:
        """``grain`` written to the shared checkpoint folder and read back."""
        spark = self.orders.sparkSession
        path = f"{checkpoint_root(spark).rstrip('/')}/shoplens/grains/{uuid.uuid4().hex}"
        grain.write.parquet(path)
        return spark.read.parquet(path)

    @cached_property
    def _day_hours(self) -> DataFrame:
        """Per order day and hour of day, nulls included: rows and the additive
        sums.  Bounded by the calendar."""
        return self._kept(
            self.orders.groupBy("order_date", hour_of_day("order_timestamp").alias("hour")).agg(
                F.count(F.lit(1)).alias("rows"),
                F.sum("revenue").alias("revenue"),
                F.count("revenue").alias("revenue_n"),
                F.sum("cost").alias("cost"),
                F.sum("discount").alias("discount"),
                F.sum("profit").alias("profit"),
                F.sum("quantity").alias("units"),
            )
        )

    @cached_property
    def _products(self) -> DataFrame:
        return self._kept(product_revenue(self.orders).select("product_id", "revenue", "quantity", "n"))

    @cached_property
    def by_hour_all(self) -> DataFrame:
        """Per hour of day, with one extra group for a null timestamp: rows and
        the additive sums.  Twenty-five groups at most."""
        if self.shared_scan:
            sums = ["rows", "revenue", "revenue_n", "cost", "discount", "profit", "units"]
            return self._day_hours.groupBy("hour").agg(*[F.sum(c).alias(c) for c in sums])
        return self.orders.groupBy(hour_of_day("order_timestamp").alias("hour")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("revenue").alias("revenue"),
            F.sum("cost").alias("cost"),
            F.sum("discount").alias("discount"),
            F.sum("profit").alias("profit"),
            F.sum("quantity").alias("units"),
        )

    @cached_property
    def totals(self) -> DataFrame:
        """One row: rows, revenue, cost, discount, profit, units and the peak hour."""
        h = self.by_hour_all
        known = F.col("hour").isNotNull()
        return h.agg(
            sum0("rows").cast("bigint").alias("rows"),
            sum0("revenue").alias("revenue"),
            sum0("cost").alias("cost"),
            sum0("discount").alias("discount"),
            sum0("profit").alias("profit"),
            sum0("units").cast("bigint").alias("units"),
            F.min_by(F.col("hour"), F.when(known, F.struct(-F.col("rows"), F.col("hour")))).alias("peak_hour"),
            F.max(F.when(known, F.col("rows"))).alias("peak_volume"),
        )

    def total(self, column: str) -> Column:
        """One figure of ``totals`` as a scalar-subquery column.

        The subquery is the same packed row that ``combine`` reads, so Spark
        evaluates it once for both.
        """
        return _packed(self.totals).getField(column)

    @cached_property
    def by_customer(self) -> DataFrame:
        """Per buyer: rows, first and last order date, revenue (null if all
        null) and its count of non-null values."""
        grain = (
            self.orders.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(
                F.count(F.lit(1)).alias("n"),
                F.min("order_date").alias("first_order"),
                F.max("order_date").alias("last_order"),
                F.sum("revenue").alias("revenue"),
                F.count("revenue").alias("revenue_n"),
            )
        )
        return self._kept(grain) if self.shared_scan else grain

    @cached_property
    def by_product(self) -> DataFrame:
        """Per ordered product: revenue as money, 0 if all null."""
        if self.shared_scan:
            return self._products.select("product_id", money(sum0_of("revenue")).alias("revenue"))
        return (
            self.orders.where(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(money(sum0("revenue")).alias("revenue"))
        )

    @cached_property
    def by_day(self) -> DataFrame:
        """Per order day: revenue (0 if all null) and rows."""
        if self.shared_scan:
            return self.day_grain().select("order_date", sum0_of("revenue").alias("revenue"), "rows")
        return (
            self.orders.where(F.col("order_date").isNotNull())
            .groupBy("order_date")
            .agg(sum0("revenue").alias("revenue"), F.count(F.lit(1)).alias("rows"))
        )

    def day_grain(self) -> DataFrame | None:
        """``order_date, rows, revenue, profit, units`` for the daily view; None
        unless the grains are kept, as the view then reads the orders once itself."""
        if not self.shared_scan:
            return None
        days = self._day_hours.where(F.col("order_date").isNotNull())
        return days.groupBy("order_date").agg(*[F.sum(c).alias(c) for c in ("rows", "revenue", "profit", "units")])

    def customer_grain(self) -> DataFrame:
        """``customer_id, revenue, n`` for the segment view."""
        return self.by_customer.select("customer_id", "revenue", "n")

    def product_grain(self) -> DataFrame:
        """``product_id, revenue, quantity, n`` for the category view."""
        if self.shared_scan:
            return self._products
        return product_revenue(self.orders).select("product_id", "revenue", "quantity", "n")

    def hour_grain(self) -> DataFrame:
        """``hour, revenue, revenue_n, rows`` for the hourly view."""
        if self.shared_scan:
            return self.by_hour_all.select("hour", "revenue", "revenue_n", "rows")
        return (
            self.orders.where(F.col("order_timestamp").isNotNull())
            .groupBy(hour_of_day("order_timestamp").alias("hour"))
            .agg(
                F.sum("revenue").alias("revenue"),
                F.count("revenue").alias("revenue_n"),
                F.count(F.lit(1)).alias("rows"),
            )
        )


def sum0_of(c: str) -> Column:
    """An already summed column with null (nothing summed) read as 0."""
    return F.coalesce(F.col(c), F.lit(0))


# ---------------------------------------------------------------- parts ---
#
# A part is a one-row aggregate.  Each measure group names the parts it reads
# and the expressions it computes from their columns; a group, or all of them
# together, is one ``combine`` of the needed parts followed by one ``select``.


class Inputs:
    """The sources one measure run reads, with the shared order grains."""

    def __init__(
        self, orders, customers=None, products=None, marketing=None, stock=None, returns=None, as_of=None,
        shared_scan: bool = False,
    ):
        self.g = OrderGrains(orders, shared_scan) if orders is not None else None
        self.customers, self.products = customers, products
        self.marketing, self.stock, self.returns = marketing, stock, returns
        self.as_of = as_of


def _part_totals(i: Inputs) -> DataFrame:
    return i.g.totals


def _part_buyers(i: Inputs) -> DataFrame:
    """Buyer counts at the point in time and, when customers are given, the
    revenue of the four segment labels.

    Each customer id's rows are counted per exact label first; revenue over
    all (order, customer row) pairs of a label is the buyer's revenue times
    that count, so the buyer grain meets a customer-sized table once and no
    pair is materialized.
    """
    c30 = F.lit(cutoff_date(i.as_of, 30))
    c90 = F.lit(cutoff_date(i.as_of, 90))
    first, last = F.col("first_order"), F.col("last_order")
    buyers = i.g.by_customer
    segment_sums = []
    if i.customers is not None:
        labels = (
            i.customers.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(*[F.count_if(F.col("segment") == s).alias(f"rows_{s.lower()}") for s in SEGMENT_LABELS])
        )
        buyers = buyers.join(labels, "customer_id", "left")
        segment_sums = [
            sum0(F.col("revenue") * F.col(f"rows_{s.lower()}")).alias(f"seg_{s.lower()}") for s in SEGMENT_LABELS
        ] + [sum0(F.col("revenue_n") * F.col("rows_premium")).alias("premium_n")]
    return buyers.agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("n") > 1).alias("repeat"),
        F.coalesce(F.avg("n"), F.lit(0.0)).alias("freq"),
        F.count_if(first >= c30).alias("new"),
        F.count_if((last >= c30) & (first < c30)).alias("returning"),
        F.count_if(last < c90).alias("churned"),
        *segment_sums,
    )


def _part_products(i: Inputs) -> DataFrame:
    ranked = rank_with_running_total(i.g.by_product, "product_id", "revenue", count_col="n")
    total = i.g.total("revenue")
    return ranked.agg(
        F.count(F.lit(1)).alias("n_products"),
        F.max("revenue").alias("top_revenue"),
        argmax("product_id", "revenue").alias("top_id"),
        F.count_if(F.col("cumulative") * 10 <= total * 8).alias("pareto_n"),
        sum0(F.when(F.col("rank") <= F.floor(F.col("n") / 10), F.col("revenue"))).alias("top10"),
    )


def _part_assortment(i: Inputs) -> DataFrame:
    """The number of products sold, for groups that need no ranking."""
    return i.g.by_product.agg(F.count(F.lit(1)).alias("n_products"))


def _part_days(i: Inputs) -> DataFrame:
    """Day-grain figures, month-grain growth and pooled months in one aggregate.

    The day series is bounded by the calendar, so the windows that number
    days and months and total the pooled months run in one partition.
    """
    ts = parse_as_of(i.as_of)
    year, d = F.year("order_date"), F.col("order_date")
    this_year = year == ts.year
    prior = (year == ts.year - 1) & (F.dayofyear(d) <= day_of_year(ts))
    month = month_start(d)
    newest = Window.orderBy(d.desc())
    days = i.g.by_day.select(
        "*",
        F.row_number().over(newest).alias("k"),
        F.dense_rank().over(Window.orderBy(month.desc())).alias("mk"),
        F.month(d).alias("moy"),
        F.sum("revenue").over(Window.partitionBy(F.month(d))).alias("pooled"),
        (F.row_number().over(Window.partitionBy(month).orderBy(d)) == 1).alias("month_first"),
    )
    k, mk, rev = F.col("k"), F.col("mk"), F.col("revenue")
    return days.agg(
        F.count(F.lit(1)).alias("days"),
        *[F.sum(F.when(k <= n, rev)).alias(f"s{n}") for n in (7, 30, 90)],
        sum0(F.when(day_of_week(d) >= 5, rev)).alias("weekend"),
        sum0(F.when(this_year, rev)).alias("ytd"),
        sum0(F.when(this_year, F.col("rows"))).alias("ytd_rows"),
        sum0(F.when(prior, rev)).alias("pytd"),
        F.count_if(F.col("month_first")).alias("months"),
        sum0(F.when(mk <= 12, rev)).alias("a12"),
        sum0(F.when((mk > 12) & (mk <= 24), rev)).alias("b12"),
        sum0(F.when(mk == 1, rev)).alias("a1"),
        sum0(F.when(mk == 2, rev)).alias("b1"),
        argmax("moy", "pooled").alias("best_month"),
        F.max("pooled").alias("best_month_revenue"),
        (F.sum(rev).cast("double") / F.count_distinct("moy")).alias("mean_month_revenue"),
    )


def _part_categories(i: Inputs) -> DataFrame:
    dim = i.products.select("product_id", "category").where(
        F.col("product_id").isNotNull() & F.col("category").isNotNull()
    )
    per_category = i.g.by_product.join(dim, "product_id").groupBy("category").agg(sum0("revenue").alias("revenue"))
    return per_category.agg(
        argmax("category", "revenue").alias("best"),
        F.max("revenue").alias("best_revenue"),
        F.count(F.lit(1)).alias("categories"),
    )




def _part_stock(i: Inputs) -> DataFrame:
    """Inventory figures from one pass over the stock table.

    The stock grain keeps a group for a null product id so that row counts
    cover every snapshot row.  Costs are summed per product id before the
    join: the value over all (product, catalogue row) pairings equals the
    mean stock times the summed cost, and the join cannot repeat a product.
    """
    grain = i.stock.groupBy("product_id").agg(
        F.try_divide(F.sum("stock_level").cast("double"), F.count("stock_level")).alias("avg_stock"),
        F.count_if(F.col("stock_level") == 0).alias("outs"),
        F.count(F.lit(1)).alias("rows"),
    )
    cost = (
        i.products.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum(F.col("cost_price").cast("double")).alias("cost"))
    )
    known = F.col("product_id").isNotNull()
    return grain.join(cost, "product_id", "left").agg(
        F.coalesce(F.sum(F.when(known, F.col("avg_stock") * F.col("cost"))), F.lit(0.0)).alias("stock_value"),
        F.avg(F.when(known, F.col("avg_stock"))).alias("mean_stock"),
        sum0("outs").alias("outs"),
        sum0("rows").alias("stock_rows"),
    )


def _part_returns(i: Inputs) -> DataFrame:
    return i.returns.agg(sum0("refund_amount").alias("refunds"), F.count(F.lit(1)).alias("return_rows"))


def _part_spend(i: Inputs) -> DataFrame:
    return i.marketing.agg(sum0("spend").alias("spend"))


def _part_catalogue(i: Inputs) -> DataFrame:
    return i.products.agg(F.count(F.lit(1)).alias("catalogue"))


def _part_cohorts(i: Inputs) -> DataFrame:
    return cohort_sizes(i.customers).agg(
        F.count(F.lit(1)).alias("n_cohorts"),
        argmax("cohort_month", "cohort_size").alias("cohort_best"),
        F.max("cohort_size").alias("cohort_best_size"),
    )


PARTS = {
    "totals": _part_totals,
    "buyers": _part_buyers,
    "products": _part_products,
    "assortment": _part_assortment,
    "days": _part_days,
    "categories": _part_categories,
    "stock": _part_stock,
    "returns": _part_returns,
    "spend": _part_spend,
    "catalogue": _part_catalogue,
    "cohorts": _part_cohorts,
}

GROUP_PARTS = {
    "financial": ["totals"],
    "sales": ["totals", "buyers", "assortment"],
    "customer": ["totals", "buyers", "spend"],
    "growth": ["days"],
    "ytd": ["days"],
    "product": ["catalogue", "products", "totals"],
    "category": ["categories", "totals"],
    "segment": ["buyers", "totals"],
    "operational": ["totals", "days"],
    "inventory": ["stock", "totals"],
    "returns": ["returns", "totals"],
    "marketing": ["spend", "buyers", "totals"],
    "cohort": ["cohorts"],
}


def _c(name: str) -> Column:
    return F.col(name)


def _trailing(n: int) -> Column:
    return F.when(_c("days") >= n, _c(f"s{n}").cast("double") / float(n)).otherwise(F.lit(0.0))


def _exprs(group: str) -> list[Column]:
    r, c, d, p = _c("revenue"), _c("cost"), _c("discount"), _c("profit")
    if group == "financial":
        return [
            money(r).alias("total_revenue"), money(c).alias("total_cost"), money(d).alias("total_discount"),
            money(r - d).alias("net_revenue"), money(r - c).alias("gross_profit"),
            pct(r - c, r).alias("gross_margin"), money(p).alias("total_profit"), pct(p, r).alias("profit_margin"),
        ]
    if group == "sales":
        return [
            _c("rows").alias("total_orders"), _c("units").alias("total_units_sold"),
            safe_ratio("revenue", "rows").alias("avg_order_value"),
            safe_ratio("revenue", "units").alias("avg_unit_price"),
            safe_ratio("units", "rows").alias("avg_items_per_order"),
            _c("buyers").alias("unique_customers"), _c("n_products").alias("unique_products_sold"),
        ]
    if group == "customer":
        return [
            safe_ratio("revenue", "buyers").alias("customer_lifetime_value"),
            pct("repeat", "buyers").alias("repeat_purchase_rate"),
            _c("freq").alias("avg_purchase_frequency"),
            safe_ratio("spend", "buyers").alias("customer_acquisition_cost"),
            _c("new").alias("new_customers_last_30d"),
            _c("returning").alias("returning_customers_last_30d"),
            pct("churned", "buyers").alias("churn_rate"),
        ]
    if group == "growth":
        return [
            F.when(_c("months") >= 24, pct(_c("a12") - _c("b12"), "b12"))
            .otherwise(F.lit(0.0))
            .alias("revenue_yoy_growth"),
            F.when(_c("months") >= 2, pct(_c("a1") - _c("b1"), "b1"))
            .otherwise(F.lit(0.0))
            .alias("revenue_mom_growth"),
            _trailing(7).alias("rolling_7d_avg"),
            _trailing(30).alias("rolling_30d_avg"),
            _trailing(90).alias("rolling_90d_avg"),
        ]
    if group == "ytd":
        return [
            money("ytd").alias("revenue_ytd"), _c("ytd_rows").cast("bigint").alias("orders_ytd"),
            money("pytd").alias("revenue_pytd"),
        ]
    if group == "product":
        return [
            _c("catalogue").alias("total_products_available"),
            money(F.coalesce("top_revenue", F.lit(0))).alias("top_product_revenue"),
            F.coalesce("top_id", F.lit(0)).cast("bigint").alias("top_product_id"),
            pct("pareto_n", "n_products").alias("pareto_80_20_ratio"),
            money("top10").alias("top_10_percent_revenue"),
            pct("top10", "revenue").alias("revenue_concentration"),
        ]
    if group == "category":
        return [
            F.coalesce("best", F.lit("Unknown")).alias("best_category"),
            pct(F.coalesce("best_revenue", F.lit(0)), "revenue").alias("best_category_revenue_pct"),
            _c("categories").alias("category_count"),
        ]
    if group == "segment":
        return [pct(f"seg_{s.lower()}", "revenue").alias(f"{s.lower()}_segment_revenue_pct") for s in SEGMENT_LABELS] + [
            safe_ratio("seg_premium", "premium_n").alias("premium_aov")
        ]
    if group == "operational":
        return [
            safe_ratio("revenue", "days").alias("avg_daily_revenue"),
            F.coalesce("peak_hour", F.lit(0)).cast("bigint").alias("peak_order_hour"),
            F.coalesce("peak_volume", F.lit(0)).cast("bigint").alias("peak_hour_volume"),
            pct("weekend", "revenue").alias("weekend_revenue_pct"),
            F.coalesce("best_month", F.lit(0)).cast("bigint").alias("best_month"),
            money(F.coalesce("best_month_revenue", F.lit(0))).alias("best_month_revenue"),
            F.when(_c("mean_month_revenue") > 0, _c("best_month_revenue").cast("double") / _c("mean_month_revenue"))
            .otherwise(F.lit(1.0))
            .alias("seasonality_factor"),
        ]
    if group == "inventory":
        return [
            _c("stock_value").alias("avg_inventory_value"),
            pct("outs", "stock_rows").alias("stockout_rate"),
            safe_ratio("units", "mean_stock").alias("inventory_turnover"),
        ]
    if group == "returns":
        return [money("refunds").alias("total_return_amount"), pct("return_rows", "rows").alias("return_rate")]
    if group == "marketing":
        return [
            money("spend").alias("total_marketing_spend"),
            pct(r - _c("spend"), "spend").alias("marketing_roi"),
            safe_ratio(safe_ratio("spend", "buyers"), safe_ratio("revenue", "buyers")).alias("cac_ltv_ratio"),
        ]
    if group == "cohort":
        return [
            _c("n_cohorts").alias("total_cohorts"),
            F.coalesce("cohort_best", F.lit("Unknown")).alias("largest_cohort"),
            F.coalesce("cohort_best_size", F.lit(0)).cast("bigint").alias("largest_cohort_size"),
        ]
    raise ValueError(f"unknown measure group {group}")


def measure_groups(inputs: Inputs, groups: list[str]) -> DataFrame:
    """The measures of ``groups`` in one row, reading each needed part once."""
    needed = []
    for group in groups:
        for part in GROUP_PARTS[group]:
            if part not in needed:
                needed.append(part)
    if "products" in needed and "assortment" in needed:
        needed.remove("assortment")  # the ranking counts the products too
    row = combine(*[PARTS[name](inputs) for name in needed])
    return row.select(*[e for group in groups for e in _exprs(group)])


# ------------------------------------------------------- public entries ---

def financial_measures(orders: DataFrame) -> DataFrame:
    """Revenue, cost, discount, net revenue, gross and stored profit, margins."""
    return measure_groups(Inputs(orders), ["financial"])


def sales_measures(orders: DataFrame) -> DataFrame:
    """Order rows, units, average order value, unit price, items per order, distinct buyers and products."""
    return measure_groups(Inputs(orders), ["sales"])


def customer_measures(orders: DataFrame, marketing: DataFrame, as_of=None) -> DataFrame:
    """Lifetime value, repeat rate, frequency, acquisition cost, new, returning and churned buyers."""
    return measure_groups(Inputs(orders, marketing=marketing, as_of=as_of), ["customer"])


def growth_measures(orders: DataFrame) -> DataFrame:
    """Growth and trailing means counted back over observed months and days."""
    return measure_groups(Inputs(orders), ["growth"])


def ytd_measures(orders: DataFrame, as_of=None) -> DataFrame:
    """Revenue and rows in the year of ``as_of`` and prior-year revenue to the same day number."""
    return measure_groups(Inputs(orders, as_of=as_of), ["ytd"])


def product_measures(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Catalogue size, top product, Pareto share and top-decile concentration."""
    return measure_groups(Inputs(orders, products=products), ["product"])


def category_measures(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Best category, its revenue share and the number of categories sold."""
    return measure_groups(Inputs(orders, products=products), ["category"])


def segment_measures(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue share of the four segments and the mean Premium order revenue."""
    return measure_groups(Inputs(orders, customers=customers), ["segment"])


def operational_measures(orders: DataFrame) -> DataFrame:
    """Revenue per order day, peak hour, weekend share, best pooled month, seasonality."""
    return measure_groups(Inputs(orders), ["operational"])


def inventory_measures(stock: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Value of mean stock at cost, stock-out rate and turnover."""
    return measure_groups(Inputs(orders, products=products, stock=stock), ["inventory"])


def returns_measures(returns: DataFrame, orders: DataFrame) -> DataFrame:
    """Total refunds and return rows as a percentage of order rows."""
    return measure_groups(Inputs(orders, returns=returns), ["returns"])


def marketing_measures(marketing: DataFrame, orders: DataFrame) -> DataFrame:
    """Total spend, return on spend, and acquisition cost over lifetime value."""
    return measure_groups(Inputs(orders, marketing=marketing), ["marketing"])


def cohort_measures(customers: DataFrame) -> DataFrame:
    """Number of signup months, the largest cohort and its size."""
    return measure_groups(Inputs(None, customers=customers), ["cohort"])


def all_measures(sources, as_of=None, shared_scan: bool = False, grains: OrderGrains | None = None) -> DataFrame:
    """All 62 measures in one row from ten one-row parts.

    ``shared_scan`` computes each order grain once and materializes it (see ``OrderGrains``); use it for large order tables.
    ``grains`` reuses an ``OrderGrains`` built by the caller (for example to
    feed the summary views from the same grains).
    """
    inputs = Inputs(
        sources.orders, sources.customers, sources.products, sources.marketing, sources.stock, sources.returns, as_of,
        shared_scan=shared_scan,
    )
    if grains is not None:
        inputs.g = grains
    return measure_groups(inputs, list(MEASURE_GROUPS))


def metrics_long(measures: DataFrame) -> DataFrame:
    """The measure row as (metric_name, metric_value, metric_text) rows.

    Numeric measures carry a double value and a null text; the text measures
    carry a null value and their text.
    """
    entries = []
    for name in measures.columns:
        if name in TEXT_MEASURES:
            value, text = F.lit(None).cast("double"), F.col(name).cast("string")
        else:
            value, text = F.col(name).cast("double"), F.lit(None).cast("string")
        entries.append(
            F.struct(F.lit(name).alias("metric_name"), value.alias("metric_value"), text.alias("metric_text"))
        )
    return measures.select(F.explode(F.array(*entries)).alias("m")).select("m.*")


# ------------------------------------------------ SQL for the default as_of ---
# The same measures stated in SQL over the six sources, with as_of at
# 2025-12-31 00:00:00 (cutoffs 2025-12-01 for 30 days and 2025-10-02 for 90
# days; day of year 365).

_FINANCIAL_BODY = """
WITH t AS (SELECT COALESCE(SUM(revenue), 0) r, COALESCE(SUM(cost), 0) c, COALESCE(SUM(discount), 0) d,
                  COALESCE(SUM(profit), 0) p FROM shop_orders)
SELECT CAST(r AS DECIMAL(18,2)), CAST(c AS DECIMAL(18,2)), CAST(d AS DECIMAL(18,2)), CAST(r - d AS DECIMAL(18,2)),
  CAST(r - c AS DECIMAL(18,2)),
  CASE WHEN r > 0 THEN CAST(r - c AS DOUBLE) / CAST(r AS DOUBLE) * 100.0 ELSE 0.0 END,
  CAST(p AS DECIMAL(18,2)),
  CASE WHEN r > 0 THEN CAST(p AS DOUBLE) / CAST(r AS DOUBLE) * 100.0 ELSE 0.0 END
FROM t
"""

_SALES_BODY = """
WITH t AS (SELECT COUNT(*) n, COALESCE(SUM(quantity), 0) u, COALESCE(SUM(revenue), 0) r,
                  COUNT(DISTINCT customer_id) b, COUNT(DISTINCT product_id) pr FROM shop_orders)
SELECT n, CAST(u AS BIGINT),
  CASE WHEN n > 0 THEN CAST(r AS DOUBLE) / n ELSE 0.0 END,
  CASE WHEN u > 0 THEN CAST(r AS DOUBLE) / u ELSE 0.0 END,
  CASE WHEN n > 0 THEN CAST(u AS DOUBLE) / n ELSE 0.0 END, b, pr
FROM t
"""

_CUSTOMER_BODY = """
WITH a AS (SELECT customer_id, COUNT(*) n, MIN(order_date) f, MAX(order_date) l
           FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY 1),
s AS (SELECT COUNT(*) b, COUNT(*) FILTER (WHERE n > 1) rep, AVG(n) freq,
             COUNT(*) FILTER (WHERE f >= DATE '2025-12-01') new,
             COUNT(*) FILTER (WHERE l >= DATE '2025-12-01' AND f < DATE '2025-12-01') ret,
             COUNT(*) FILTER (WHERE l < DATE '2025-10-02') ch FROM a),
t AS (SELECT COALESCE(SUM(revenue), 0) r FROM shop_orders),
m AS (SELECT COALESCE(SUM(spend), 0) sp FROM marketing_spend)
SELECT CASE WHEN b > 0 THEN CAST(r AS DOUBLE) / b ELSE 0.0 END,
  CASE WHEN b > 0 THEN CAST(rep AS DOUBLE) / b * 100.0 ELSE 0.0 END,
  COALESCE(freq, 0.0),
  CASE WHEN b > 0 THEN CAST(sp AS DOUBLE) / b ELSE 0.0 END,
  new, ret,
  CASE WHEN b > 0 THEN CAST(ch AS DOUBLE) / b * 100.0 ELSE 0.0 END
FROM s, t, m
"""

_GROWTH_BODY = """
WITH mo AS (SELECT date_trunc('month', order_date) p, SUM(revenue) r FROM shop_orders
            WHERE order_date IS NOT NULL GROUP BY 1),
mk AS (SELECT r, ROW_NUMBER() OVER (ORDER BY p DESC) k FROM mo),
ms AS (SELECT COUNT(*) n_months, COALESCE(SUM(r) FILTER (WHERE k <= 12), 0) a12,
              COALESCE(SUM(r) FILTER (WHERE k > 12 AND k <= 24), 0) b12,
              COALESCE(SUM(r) FILTER (WHERE k = 1), 0) a1, COALESCE(SUM(r) FILTER (WHERE k = 2), 0) b1 FROM mk),
da AS (SELECT order_date p, COALESCE(SUM(revenue), 0) r FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1),
dk AS (SELECT r, ROW_NUMBER() OVER (ORDER BY p DESC) k FROM da),
ds AS (SELECT COUNT(*) n_days, SUM(r) FILTER (WHERE k <= 7) s7, SUM(r) FILTER (WHERE k <= 30) s30,
              SUM(r) FILTER (WHERE k <= 90) s90 FROM dk)
SELECT CASE WHEN n_months >= 24 AND b12 > 0 THEN CAST(a12 - b12 AS DOUBLE) / CAST(b12 AS DOUBLE) * 100.0 ELSE 0.0 END,
  CASE WHEN n_months >= 2 AND b1 > 0 THEN CAST(a1 - b1 AS DOUBLE) / CAST(b1 AS DOUBLE) * 100.0 ELSE 0.0 END,
  CASE WHEN n_days >= 7 THEN CAST(s7 AS DOUBLE) / 7.0 ELSE 0.0 END,
  CASE WHEN n_days >= 30 THEN CAST(s30 AS DOUBLE) / 30.0 ELSE 0.0 END,
  CASE WHEN n_days >= 90 THEN CAST(s90 AS DOUBLE) / 90.0 ELSE 0.0 END
FROM ms, ds
"""

_YTD_BODY = """
SELECT CAST(COALESCE(SUM(revenue) FILTER (WHERE year(order_date) = 2025), 0) AS DECIMAL(18,2)),
  COUNT(*) FILTER (WHERE year(order_date) = 2025),
  CAST(COALESCE(SUM(revenue) FILTER (WHERE year(order_date) = 2024 AND dayofyear(order_date) <= 365), 0)
       AS DECIMAL(18,2))
FROM shop_orders
"""

_PRODUCT_BODY = """
WITH pr AS (SELECT product_id, CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(18,2)) r FROM shop_orders
            WHERE product_id IS NOT NULL GROUP BY 1),
rk AS (SELECT product_id, r, ROW_NUMBER() OVER (ORDER BY r DESC, product_id) k,
              SUM(r) OVER (ORDER BY r DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) cum FROM pr),
t AS (SELECT COALESCE(SUM(revenue), 0) tr FROM shop_orders),
n AS (SELECT COUNT(*) n FROM pr),
s AS (SELECT MAX(r) top_r, MAX(product_id) FILTER (WHERE k = 1) top_id,
             COUNT(*) FILTER (WHERE cum * 10 <= (SELECT tr FROM t) * 8) pareto,
             COALESCE(SUM(r) FILTER (WHERE k <= (SELECT n FROM n) // 10), 0) top10 FROM rk)
SELECT (SELECT COUNT(*) FROM shop_products), CAST(COALESCE(top_r, 0) AS DECIMAL(18,2)), COALESCE(top_id, 0),
  CASE WHEN n > 0 THEN CAST(pareto AS DOUBLE) / n * 100.0 ELSE 0.0 END,
  CAST(top10 AS DECIMAL(18,2)),
  CASE WHEN tr > 0 THEN CAST(top10 AS DOUBLE) / CAST(tr AS DOUBLE) * 100.0 ELSE 0.0 END
FROM s, t, n
"""

_CATEGORY_BODY = """
WITH c AS (SELECT p.category, COALESCE(SUM(o.revenue), 0) r FROM shop_orders o
           JOIN shop_products p ON o.product_id = p.product_id WHERE p.category IS NOT NULL GROUP BY 1),
t AS (SELECT COALESCE(SUM(revenue), 0) tr FROM shop_orders),
b AS (SELECT category, r FROM c ORDER BY r DESC, category LIMIT 1)
SELECT COALESCE((SELECT category FROM b), 'Unknown'),
  CASE WHEN tr > 0 THEN COALESCE(CAST((SELECT r FROM b) AS DOUBLE), 0.0) / CAST(tr AS DOUBLE) * 100.0 ELSE 0.0 END,
  (SELECT COUNT(*) FROM c)
FROM t
"""

_SEGMENT_BODY = """
WITH j AS (SELECT c.segment, o.revenue FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id),
t AS (SELECT COALESCE(SUM(revenue), 0) tr FROM shop_orders),
s AS (SELECT COALESCE(SUM(revenue) FILTER (WHERE segment = 'Premium'), 0) pr,
             COALESCE(SUM(revenue) FILTER (WHERE segment = 'Gold'), 0) go,
             COALESCE(SUM(revenue) FILTER (WHERE segment = 'Silver'), 0) si,
             COALESCE(SUM(revenue) FILTER (WHERE segment = 'Bronze'), 0) br,
             COUNT(revenue) FILTER (WHERE segment = 'Premium') pn FROM j)
SELECT CASE WHEN tr > 0 THEN CAST(pr AS DOUBLE) / CAST(tr AS DOUBLE) * 100.0 ELSE 0.0 END,
  CASE WHEN tr > 0 THEN CAST(go AS DOUBLE) / CAST(tr AS DOUBLE) * 100.0 ELSE 0.0 END,
  CASE WHEN tr > 0 THEN CAST(si AS DOUBLE) / CAST(tr AS DOUBLE) * 100.0 ELSE 0.0 END,
  CASE WHEN tr > 0 THEN CAST(br AS DOUBLE) / CAST(tr AS DOUBLE) * 100.0 ELSE 0.0 END,
  CASE WHEN pn > 0 THEN CAST(pr AS DOUBLE) / pn ELSE 0.0 END
FROM s, t
"""

_OPERATIONAL_BODY = """
WITH t AS (SELECT COALESCE(SUM(revenue), 0) tr FROM shop_orders),
d AS (SELECT COUNT(DISTINCT order_date) n_days,
             COALESCE(SUM(revenue) FILTER (WHERE isodow(order_date) >= 6), 0) wk
      FROM shop_orders WHERE order_date IS NOT NULL),
h AS (SELECT hour(order_timestamp) h, COUNT(*) c FROM shop_orders WHERE order_timestamp IS NOT NULL GROUP BY 1),
hb AS (SELECT h, c FROM h ORDER BY c DESC, h LIMIT 1),
m AS (SELECT month(order_date) m, COALESCE(SUM(revenue), 0) r FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1),
mb AS (SELECT m, r FROM m ORDER BY r DESC, m LIMIT 1),
mm AS (SELECT CAST(SUM(r) AS DOUBLE) / COUNT(*) mean_r FROM m)
SELECT CASE WHEN n_days > 0 THEN CAST(tr AS DOUBLE) / n_days ELSE 0.0 END,
  COALESCE((SELECT CAST(h AS BIGINT) FROM hb), 0), COALESCE((SELECT c FROM hb), 0),
  CASE WHEN tr > 0 THEN CAST(wk AS DOUBLE) / CAST(tr AS DOUBLE) * 100.0 ELSE 0.0 END,
  COALESCE((SELECT CAST(m AS BIGINT) FROM mb), 0),
  CAST(COALESCE((SELECT r FROM mb), 0) AS DECIMAL(18,2)),
  CASE WHEN mean_r > 0 THEN CAST((SELECT r FROM mb) AS DOUBLE) / mean_r ELSE 1.0 END
FROM t, d, mm
"""

_INVENTORY_BODY = """
WITH a AS (SELECT product_id, SUM(stock_level)::DOUBLE / NULLIF(COUNT(stock_level), 0) av
           FROM stock_levels WHERE product_id IS NOT NULL GROUP BY 1),
v AS (SELECT COALESCE(SUM(a.av * CAST(p.cost_price AS DOUBLE)), 0.0) val
      FROM a JOIN shop_products p ON a.product_id = p.product_id),
m AS (SELECT AVG(av) mean_av FROM a),
s AS (SELECT COUNT(*) FILTER (WHERE stock_level = 0) outs, COUNT(*) n FROM stock_levels),
u AS (SELECT COALESCE(SUM(quantity), 0) units FROM shop_orders)
SELECT val, CASE WHEN n > 0 THEN CAST(outs AS DOUBLE) / n * 100.0 ELSE 0.0 END,
  CASE WHEN mean_av > 0 THEN CAST(units AS DOUBLE) / mean_av ELSE 0.0 END
FROM v, m, s, u
"""

_RETURNS_BODY = """
WITH r AS (SELECT COALESCE(SUM(refund_amount), 0) amt, COUNT(*) n FROM order_returns),
o AS (SELECT COUNT(*) n FROM shop_orders)
SELECT CAST(r.amt AS DECIMAL(18,2)), CASE WHEN o.n > 0 THEN CAST(r.n AS DOUBLE) / o.n * 100.0 ELSE 0.0 END
FROM r, o
"""

_MARKETING_BODY = """
WITH s AS (SELECT COALESCE(SUM(spend), 0) sp FROM marketing_spend),
t AS (SELECT COALESCE(SUM(revenue), 0) tr, COUNT(DISTINCT customer_id) b FROM shop_orders),
x AS (SELECT sp, tr, CASE WHEN b > 0 THEN CAST(sp AS DOUBLE) / b ELSE 0.0 END cac,
             CASE WHEN b > 0 THEN CAST(tr AS DOUBLE) / b ELSE 0.0 END clv FROM s, t)
SELECT CAST(sp AS DECIMAL(18,2)),
  CASE WHEN sp > 0 THEN CAST(tr - sp AS DOUBLE) / CAST(sp AS DOUBLE) * 100.0 ELSE 0.0 END,
  CASE WHEN clv > 0 THEN cac / clv ELSE 0.0 END
FROM x
"""

_COHORT_BODY = """
WITH c AS (SELECT strftime(signup_date, '%Y-%m') m, COUNT(*) n FROM shop_customers
           WHERE signup_date IS NOT NULL GROUP BY 1),
b AS (SELECT m, n FROM c ORDER BY n DESC, m LIMIT 1)
SELECT (SELECT COUNT(*) FROM c), COALESCE((SELECT m FROM b), 'Unknown'), COALESCE((SELECT n FROM b), 0)
"""

GROUP_SQL = {
    "financial": _FINANCIAL_BODY,
    "sales": _SALES_BODY,
    "customer": _CUSTOMER_BODY,
    "growth": _GROWTH_BODY,
    "ytd": _YTD_BODY,
    "product": _PRODUCT_BODY,
    "category": _CATEGORY_BODY,
    "segment": _SEGMENT_BODY,
    "operational": _OPERATIONAL_BODY,
    "inventory": _INVENTORY_BODY,
    "returns": _RETURNS_BODY,
    "marketing": _MARKETING_BODY,
    "cohort": _COHORT_BODY,
}


def _named(group: str) -> str:
    """A group's SQL with its columns named after the measures."""
    return f"SELECT * FROM ({GROUP_SQL[group]}) AS {group}({', '.join(MEASURE_GROUPS[group])})"


FINANCIAL_MEASURES_SQL = _named("financial")
SALES_MEASURES_SQL = _named("sales")
CUSTOMER_MEASURES_SQL = _named("customer")
GROWTH_MEASURES_SQL = _named("growth")
YTD_MEASURES_SQL = _named("ytd")
PRODUCT_MEASURES_SQL = _named("product")
CATEGORY_MEASURES_SQL = _named("category")
SEGMENT_MEASURES_SQL = _named("segment")
OPERATIONAL_MEASURES_SQL = _named("operational")
INVENTORY_MEASURES_SQL = _named("inventory")
RETURNS_MEASURES_SQL = _named("returns")
MARKETING_MEASURES_SQL = _named("marketing")
COHORT_MEASURES_SQL = _named("cohort")

ALL_MEASURES_SQL = "SELECT * FROM " + ",\n  ".join(
    f"({sql}) AS {group}({', '.join(MEASURE_GROUPS[group])})" for group, sql in GROUP_SQL.items()
)


def _metrics_sql() -> str:
    rows = []
    for names in MEASURE_GROUPS.values():
        for name in names:
            if name in TEXT_MEASURES:
                value, text = "CAST(NULL AS DOUBLE)", f"CAST({name} AS VARCHAR)"
            else:
                value, text = f"CAST({name} AS DOUBLE)", "CAST(NULL AS VARCHAR)"
            rows.append(f"SELECT '{name}' AS metric_name, {value} AS metric_value, {text} AS metric_text FROM m")
    return f"WITH m AS ({ALL_MEASURES_SQL})\n" + "\nUNION ALL\n".join(rows)


METRICS_TABLE_SQL = _metrics_sql()
