"""Transform silver tables into gold dimensions and sales facts."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_columns, total
from tillhouse.functions.times import (
    date_key,
    day_name,
    month_name,
    month_start,
    week_of_year,
)
from tillhouse.model import (
    CHANNELS,
    EMPLOYEE,
    LINE_DIMENSIONS,
    NO_PROMOTION_ID,
    PROMOTION,
    SalesChannel,
    Dimension,
)
from tillhouse.operators.dedup import (
    BUNDLE_COLUMNS,
    first_per_key,
    flag_first_per_key,
    compress_duplicates,
    expand_duplicates,
)
from tillhouse.operators.joins import SHARD_COLUMN, lookup_join, sharded_lookup_join
from tillhouse.operators.numbering import (
    add_row_numbers_by_bucket,
    add_row_numbers_by_shard,
)
from tillhouse.operators.screening import REJECT_REASON_COLUMN, validate_rows
from tillhouse.operators.stacking import create_literal_df, union_by_name

# Returns a silver table by name.
SilverTables = Callable[[str], DataFrame]

# Adds a dimension's surrogate key by looking up its business key, and drops unmatched rows.
KeyResolver = Callable[[DataFrame, Dimension], DataFrame]

# Deduplication keeps the first line per grain in this order: latest extract first, then lowest values to break ties.
_LINE_DEDUP_ORDER = (
    "-unix_date(extract_date)",
    "product_id",
    "promotion_id",
    "quantity",
    "unit_price",
)


def build_date_dimension(silver: SilverTables) -> DataFrame:
    """Build the calendar attributes for every date with a receipt in either channel."""
    dates = union_by_name(
        silver(channel.headers).selectExpr(f"{channel.receipt_date} AS full_date")
        for channel in CHANNELS
    )
    return dates.distinct().selectExpr(
        f"{date_key('full_date')} AS date_key",
        "full_date",
        "dayofweek(full_date) AS day_number_of_week",
        f"{day_name('full_date')} AS day_name",
        "dayofmonth(full_date) AS day_number_of_month",
        "dayofyear(full_date) AS day_number_of_year",
        f"{week_of_year('full_date')} AS week_number_of_year",
        "month(full_date) AS month_number",
        f"{month_name('full_date')} AS month_name",
        "quarter(full_date) AS quarter_number",
        "year(full_date) AS year_number",
        "weekday(full_date) >= 5 AS is_weekend",
    )


def get_dimension_members(dimension: Dimension, silver: SilverTables) -> DataFrame:
    """Return the members of a dimension sourced from a silver table, before surrogate keys are assigned."""
    members = silver(dimension.silver_table)
    if dimension == EMPLOYEE:
        return members.withColumnRenamed("name", "employee_name")
    if dimension == PROMOTION:
        schema = "promotion_id bigint, promo_type string, discount_percent decimal(5,2), promo_duration_days int"
        return union_by_name(
            [
                members,
                create_literal_df(
                    members.sparkSession,
                    schema,
                    [(NO_PROMOTION_ID, "No Promotion", 0, 0)],
                ),
            ]
        )
    return members


def get_member_sort_order(dimension: Dimension) -> list[str]:
    """Return the sort order for assigning surrogate keys: the 'No Promotion' member first, then by business key."""
    leading_exprs = (
        [f"promotion_id <> {NO_PROMOTION_ID}"] if dimension == PROMOTION else []
    )
    return [*leading_exprs, dimension.business_key]


def resolve_headers(
    channel: SalesChannel, headers: DataFrame, resolve: KeyResolver, *extra_columns: str
) -> DataFrame:
    """Resolve header dimension keys and select fact columns. Anonymous receipts match no customer and are dropped."""
    return reduce(resolve, channel.header_dimensions, headers).selectExpr(
        f"{channel.receipt_id} AS {channel.receipt_number}",
        f"{date_key(channel.receipt_date)} AS date_key",
        *(dimension.key for dimension in channel.header_dimensions),
        *channel.header_attributes,
        f"{channel.receipt_time} AS sale_time",
        f"{channel.receipt_date} AS sale_date",
        f"{month_start(channel.receipt_date)} AS month",
        *extra_columns,
    )


def resolve_lines(
    channel: SalesChannel, lines: DataFrame, resolve: KeyResolver, *extra_columns: str
) -> DataFrame:
    """Resolve line dimension keys and select fact columns. Lines with an unknown product or promotion are dropped."""
    return reduce(resolve, LINE_DIMENSIONS, lines).selectExpr(
        f"{channel.receipt_id} AS {channel.receipt_number}",
        f"{channel.line_id} AS {channel.line_number}",
        *(
            column
            for dimension in LINE_DIMENSIONS
            for column in (dimension.key, dimension.business_key)
        ),
        "quantity",
        "unit_price",
        "sales_amount AS gross_sales_amount",
        "discount_amount",
        "net_sales_amount",
        "extract_date",
        *extra_columns,
    )


def join_headers(
    channel: SalesChannel, lines: DataFrame, headers: DataFrame
) -> DataFrame:
    """Join resolved lines to their headers to produce sales rows. Lines without a header are dropped."""
    return lookup_join(lines, headers, channel.receipt_number)


def deduplicate_lines(
    lines: DataFrame, receipt_column: str, line_column: str
) -> DataFrame:
    """Keep one row per receipt and line, so resent lines count once and corrections replace the original."""
    return first_per_key(lines, [line_column, receipt_column], _LINE_DEDUP_ORDER)


def validate_sales(
    channel: SalesChannel, silver: SilverTables, resolve: KeyResolver, spread: bool
) -> DataFrame:
    """Return a channel's candidate fact rows, flagging for quarantine those that ``deduplicate_lines`` would drop.

    Normally the shuffle for the header join also co-locates duplicate lines. Use ``spread`` when a skewed receipt is
    too large for that; identical lines are then compressed before the shuffle and returned in compressed form.
    """
    lines, bundle_columns = (
        (compress_duplicates(silver(channel.lines)), BUNDLE_COLUMNS)
        if spread
        else (silver(channel.lines), ())
    )
    headers = resolve_headers(channel, silver(channel.headers), resolve)
    sales = join_headers(
        channel, resolve_lines(channel, lines, resolve, *bundle_columns), headers
    )
    grain = [channel.line_number, channel.receipt_number]
    flagged_sales = flag_first_per_key(
        sales, grain, [*_LINE_DEDUP_ORDER, *bundle_columns], "is_current", spread
    )
    return _flag_duplicate_lines(channel, flagged_sales, *bundle_columns)


def _flag_duplicate_lines(
    channel: SalesChannel, flagged_sales: DataFrame, *extra_columns: str
) -> DataFrame:
    validated_sales = validate_rows(
        flagged_sales, required=[], faults={"repeated_grain": "NOT is_current"}
    )
    return validated_sales.selectExpr(
        *channel.fact_columns,
        "sale_time",
        "month",
        REJECT_REASON_COLUMN,
        *extra_columns,
    )


def fact_rows(
    channel: SalesChannel,
    silver: SilverTables,
    resolve: KeyResolver,
    spread: bool,
    shards: int,
) -> DataFrame:
    """Build fact rows with surrogate keys, plus quarantined rows, hashing each month into ``shards`` for writing.

    ``spread`` and ``shards`` select the execution plan. Results are identical apart from the order of surrogate keys.
    """
    sales = validate_sales(channel, silver, resolve, spread)
    shard_expr = f"pmod(hash({', '.join(sales.columns)}), {shards})"
    sort_columns = ["date_key", channel.line_number, channel.receipt_number]
    numbered_sales = add_row_numbers_by_bucket(
        sales,
        channel.surrogate_key,
        f"{REJECT_REASON_COLUMN} IS NULL",
        ["month", shard_expr],
        sort_columns,
    )
    return expand_duplicates(numbered_sales) if spread else numbered_sales


def sharded_fact_rows(
    channel: SalesChannel, silver: SilverTables, resolve: KeyResolver, shards: int
) -> DataFrame:
    """Build the rows of ``fact_rows`` with one shuffle and one sort of the lines, for large facts without receipt skew.

    Receipts are partitioned into ``shards``, each of which writes one file per month. The shuffle output is read
    twice: to count the distinct grain keys per shard, and to deduplicate the sales and assign surrogate keys.
    """
    receipt_column, line_column = channel.grain
    lines = resolve_lines(channel, silver(channel.lines), resolve)
    headers = resolve_headers(channel, silver(channel.headers), resolve).drop(
        "date_key", "month"
    )
    sales = sharded_lookup_join(
        lines, headers.hint("shuffle_hash"), receipt_column, shards
    )
    # Count each receipt's distinct line numbers with 64-bit bitmaps. Spark reuses a shuffle only if both readers
    # need the same columns, so ``lot`` hashes every column for a small sample of lines to prevent column pruning.
    bitmap_counts = sales.groupBy(
        SHARD_COLUMN, receipt_column, F.shiftright(line_column, 6)
    ).agg(
        F.expr(f"bit_count(bit_or(shiftleft(1L, int({line_column} & 63)))) AS size"),
        F.expr(
            f"min(if({line_column} % 1024 = 0, hash({', '.join(sales.columns)}), 0)) AS lot"
        ),
    )
    shard_sizes = bitmap_counts.groupBy(SHARD_COLUMN).agg(
        *sum_columns("size"), F.min("lot").alias("lot")
    )
    # Sorting is much faster when the leading sort key is nearly unique.
    sales_with_sort_key = sales.selectExpr(
        "*",
        f"shiftleft(bigint(unix_date(sale_date)), 40) + pmod({line_column}, {2**40}) AS _position",
    )
    flagged_sales = flag_first_per_key(
        sales_with_sort_key,
        ["_position", line_column, receipt_column],
        _LINE_DEDUP_ORDER,
        "is_current",
        spread=False,
    )
    sales_with_dates = flagged_sales.selectExpr(
        "*",
        f"{date_key('sale_date')} AS date_key",
        f"{month_start('sale_date')} AS month",
    )
    return add_row_numbers_by_shard(
        _flag_duplicate_lines(channel, sales_with_dates, SHARD_COLUMN),
        channel.surrogate_key,
        f"{REJECT_REASON_COLUMN} IS NULL",
        shard_sizes,
    )


def current_line_value_sql(column: str) -> str:
    """Return a SQL aggregate that selects ``column`` from the line ``deduplicate_lines`` would keep for a grain key."""
    return f"min_by({column}, struct({', '.join(_LINE_DEDUP_ORDER)}))"


def sum_sales(sales: DataFrame, *keys: str) -> DataFrame:
    """Count sales lines and sum their measures, grouped by ``keys``."""
    return sales.groupBy(*keys).agg(
        F.expr("count(*) AS lines"),
        *sum_columns("quantity"),
        total("gross_sales_amount", "gross_amount"),
        total("discount_amount"),
        total("net_sales_amount", "net_amount"),
    )
