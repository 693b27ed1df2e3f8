"""Sales by product, brand, department and promotion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import to_total_amount, safe_divide, sum_columns, total
from tillhouse.layers import Layers, open_layers
from tillhouse.model import CHANNELS, CUSTOMER, PRODUCT, PROMOTION
from tillhouse.operators.dedup import top_n_per_key
from tillhouse.operators.numbering import add_running_totals

# A product gets the first class whose threshold exceeds the cumulative revenue percentage of higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def brand_loyalty_cube(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate sales and distinct customers for every combination of channel, brand and loyalty tier.

    A distinct count over a plain cube would expand every sale into eight rows. Instead, each customer's totals are
    sorted once and their first row in each group is flagged. The flags are additive, even across tiers, because a
    customer has only one tier. The cube therefore only expands the totals per channel, brand and tier.
    """
    layers = open_layers(spark, source)
    measures = [*sum_columns("lines", "quantity"), total("net_amount")]
    sales = layers.sales({PRODUCT: ["brand_name"]}).selectExpr(
        "*", "1 AS lines", "net_sales_amount AS net_amount"
    )
    grouped_sales = sales.groupBy("customer_key", "channel", "brand_name")
    with_tier = layers.describe(grouped_sales.agg(*measures), CUSTOMER, "loyalty_level")

    customer_window = "PARTITION BY customer_key ORDER BY brand_name, channel"
    running_window = f"OVER ({customer_window} ROWS UNBOUNDED PRECEDING)"
    channel_cases = " ".join(
        f"WHEN '{channel.name}' THEN count_if(channel = '{channel.name}') {running_window}"
        for channel in CHANNELS
    )
    first_row_flags = {
        "in_both": "true",
        "in_channel": f"CASE channel {channel_cases} END = 1",
        "in_brand": f"NOT brand_name <=> lag(brand_name) OVER ({customer_window})",
        "in_all": f"row_number() {running_window} = 1",
    }
    cube_columns = ["channel", "brand_name", "loyalty_level"]
    flagged = with_tier.selectExpr(
        "*",
        *(f"int({is_first}) AS {name}" for name, is_first in first_row_flags.items()),
    )
    cube = (
        flagged.groupBy(*cube_columns)
        .agg(*sum_columns(*first_row_flags), *measures)
        .cube(*cube_columns)
    )
    count_exprs = ", ".join(f"sum({name})" for name in first_row_flags)
    customer_count = F.expr(
        f"array({count_exprs})[2 * grouping(channel) + grouping(brand_name)] AS customers"
    )
    return cube.agg(
        *sum_columns("lines"),
        customer_count,
        *sum_columns("quantity"),
        total("net_amount"),
    )


def channel_drill_across(spark: SparkSession, source: str) -> DataFrame:
    """Compare in-store and online sales per product and month."""
    layers = open_layers(spark, source)
    measures = []
    for name in (channel.name for channel in CHANNELS):
        measures.append(
            F.expr(f"sum(if(channel = '{name}', quantity, 0)) AS {name}_quantity")
        )
        measures.append(
            total(f"if(channel = '{name}', net_sales_amount, NULL)", f"{name}_amount")
        )
    monthly_sales = layers.describe(
        layers.sales().groupBy("product_key", "month").agg(*measures),
        PRODUCT,
        "product_id",
    )
    return monthly_sales.selectExpr(
        "product_id",
        "* EXCEPT (product_id, product_key)",
        f"{safe_divide('online_amount', 'store_amount + online_amount')} AS online_share",
    )


def top_products_by_department(
    spark: SparkSession, source: str, count: int = 10
) -> DataFrame:
    """Find the best-selling products of each department in each month, with their share of its sales."""
    layers = open_layers(spark, source)
    monthly_sales = (
        layers.sales()
        .groupBy("product_key", "month")
        .agg(*sum_columns("quantity"), total("net_sales_amount"))
    )
    enriched = layers.describe(
        monthly_sales, PRODUCT, "product_id", "product_name", "department_name"
    )
    # Rank the department subtotal ahead of its products so a single pass yields both the total and the ranking.
    group_columns = ["department_name", "month"]
    product_columns = ["product_id", "product_name"]
    totals = enriched.groupingSets(
        [group_columns, [*group_columns, *product_columns]],
        *group_columns,
        *product_columns,
    ).agg(*sum_columns("quantity"), total("net_sales_amount", "net_amount"))
    sort_order = ["product_id IS NOT NULL", "net_amount DESC", "product_id"]
    department_amount = (
        "first(net_amount) OVER (PARTITION BY department_name, month ORDER BY place)"
    )
    ranked = top_n_per_key(
        totals, group_columns, sort_order, count + 1, "place"
    ).selectExpr(
        *group_columns,
        "place - 1 AS sales_rank",
        *product_columns,
        "quantity",
        "net_amount",
        f"{safe_divide('net_amount', department_amount)} AS department_share",
    )
    return ranked.filter("sales_rank > 0")


def product_abc_classes(spark: SparkSession, source: str) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative revenue share."""
    products = (
        _compute_product_totals(open_layers(spark, source))
        .filter("net_amount > 0")
        .select("product_id", "net_amount")
    )
    ranked = add_running_totals(
        products,
        [F.desc("net_amount"), "product_id"],
        {"products": "1", "amount": "net_amount"},
    )
    preceding_amount = to_total_amount("running_amount - net_amount")
    overall_amount = to_total_amount("overall_amount")
    class_cases = " ".join(
        f"WHEN {preceding_amount} * 100 < {overall_amount} * {threshold} THEN '{name}'"
        for name, threshold in ABC_THRESHOLDS.items()
    )
    return ranked.selectExpr(
        "product_id",
        "net_amount",
        "running_products AS sales_rank",
        f"{safe_divide('running_amount', 'overall_amount')} AS cumulative_share",
        f"CASE {class_cases} ELSE 'C' END AS abc_class",
    )


def product_margin(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each product's margin from its sales and its cheapest supplier offer."""
    layers = open_layers(spark, source)
    with_offer = _compute_product_totals(layers).join(
        get_cheapest_offers(layers), "product_id", "left"
    )
    return with_offer.selectExpr(
        "product_id",
        "quantity",
        "net_amount",
        "coalesce(suppliers, 0) AS suppliers",
        "supplier_id",
        "supply_price",
        "cast(net_amount - quantity * supply_price AS decimal(32,2)) AS margin_amount",
    )


def promotion_uplift(spark: SparkSession, source: str) -> DataFrame:
    """Compare units sold of each promotion's products during the promotion with the preceding period of equal length.

    To avoid joining each sale to every promotion of its product, a promoted sale adds three boundary events to the
    product's timeline: before, between and at the end of the two periods. The quantity for a period is the difference
    between the product's running totals at its two boundaries.
    """
    layers = open_layers(spark, source)
    sales = layers.describe(layers.sales(), PROMOTION, "start_date", "end_date")
    event_types = "if(sale_date BETWEEN start_date AND end_date, array('sale', 'before', 'between', 'end'), array('sale'))"
    events = sales.selectExpr("*", f"explode({event_types}) AS kind").selectExpr(
        "product_key",
        """CASE kind WHEN 'sale' THEN unix_date(sale_date)
                     WHEN 'before' THEN unix_date(start_date) - 1 - (datediff(end_date, start_date) + 1)
                     WHEN 'between' THEN unix_date(start_date) - 1
                     ELSE unix_date(end_date) END AS day""",
        "kind",
        "if(kind = 'sale', NULL, promotion_key) AS promotion_key",
        "if(kind = 'sale', quantity, 0) AS quantity",
        "if(kind = 'end', discount_amount, NULL) AS discount",
    )
    daily_events = events.groupBy("product_key", "day", "kind", "promotion_key").agg(
        *sum_columns("quantity"), total("discount")
    )
    running_totals = daily_events.selectExpr(
        "*", "sum(quantity) OVER (PARTITION BY product_key ORDER BY day) AS so_far"
    )
    period_totals = running_totals.groupBy("promotion_key").agg(
        F.expr("count_if(kind = 'end') AS products"),
        total("discount"),
        F.expr(
            "sum(CASE kind WHEN 'end' THEN so_far WHEN 'between' THEN -so_far END) AS window_quantity"
        ),
        F.expr(
            "sum(CASE kind WHEN 'between' THEN so_far WHEN 'before' THEN -so_far END) AS prior_quantity"
        ),
    )
    promotions = (
        layers.dimension(PROMOTION)
        .filter("start_date <= end_date")
        .join(period_totals, "promotion_key", "left")
    )
    return promotions.selectExpr(
        "promotion_id",
        "coalesce(products, 0) AS products",
        f"{to_total_amount('discount')} AS discount_amount",
        "coalesce(window_quantity, 0) AS window_quantity",
        "coalesce(prior_quantity, 0) AS prior_quantity",
        f"{safe_divide('window_quantity', 'prior_quantity')} AS uplift",
    )


def get_cheapest_offers(layers: Layers) -> DataFrame:
    """Return the supplier count and cheapest offer per product with offers, breaking ties by lowest supplier id."""
    offers_by_product = layers.silver("product_suppliers").groupBy("product_id")
    cheapest_offers = offers_by_product.agg(
        F.expr("count(DISTINCT supplier_id) AS suppliers"),
        F.expr("min(struct(supply_price, supplier_id)) AS offer"),
    )
    return cheapest_offers.selectExpr("product_id", "suppliers", "offer.*")


def _compute_product_totals(layers: Layers) -> DataFrame:
    totals = (
        layers.sales()
        .groupBy("product_key")
        .agg(*sum_columns("quantity"), total("net_sales_amount", "net_amount"))
    )
    return layers.describe(totals, PRODUCT, "product_id")
