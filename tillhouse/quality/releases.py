"""Row-level diff between two gold releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import TOTAL_AMOUNT_TYPE
from tillhouse.layers import Warehouse
from tillhouse.model import (
    CUSTOMER,
    DATE,
    DIMENSIONS,
    FACTS,
    GOLD,
    GOLD_TABLES,
    MEASURES,
    PRODUCT,
    SalesChannel,
    Dimension,
)
from tillhouse.operators.joins import broadcast_if_small, lookup_join
from tillhouse.operators.stacking import union_by_name
from tillhouse.quality.audits import AUDIT
from tillhouse.storage.scratch import stage, resolve_target
from tillhouse.storage.tables import replace_table

_DIFF_JOIN_KEYS = ["business_key", "line_number"]

# Fact tables with fewer rows than this in either release skip the checksum pre-filter and are joined in full.
MIN_SCREENED_SALES = 1_000_000

# Small enough that scattered corrections leave most blocks unchanged.
_SALES_PER_BLOCK = 32


def gold_release_diff(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    old: int | None = None,
    new: int | None = None,
) -> DataFrame:
    """Return the dimension and fact rows added, removed or changed between two releases of a persisted warehouse.

    ``old`` and ``new`` are release numbers; by default the latest release is compared with the previous one.
    Rows are joined on business keys, so renumbered surrogate keys do not count as changes. The diff is written
    under ``<target>/audit``.
    """
    warehouse = Warehouse.at(spark, source)
    release_numbers = warehouse.release_numbers()
    new = new or max(release_numbers, default=0)
    old = old or max((number for number in release_numbers if number < new), default=0)
    if not {old, new} <= set(release_numbers):
        raise ValueError(
            f"Two releases are needed, and {source} has these: {release_numbers}"
        )
    old_release = warehouse.at_release(old)
    new_release = warehouse.at_release(new)
    diff_df = union_by_name(
        _diff_table(table, old_release, new_release) for table in GOLD_TABLES
    )
    return replace_table(
        diff_df, resolve_target(spark, target) / AUDIT / "gold_release_diff"
    )


def _diff_table(
    table: str, old_release: Warehouse, new_release: Warehouse
) -> DataFrame:
    dfs = [release.gold(table) for release in (old_release, new_release)]
    if old_release.table_folder(GOLD, table) == new_release.table_folder(GOLD, table):
        # A table is reused across releases only if its key mappings are unchanged, so skip the scan.
        dfs = [df.limit(0) for df in dfs]
    elif (
        table in FACTS
        and (row_count := min(df.count() for df in dfs)) >= MIN_SCREENED_SALES
    ):
        dfs = _filter_to_changed_blocks(
            FACTS[table], old_release, new_release, row_count
        )
    dfs = [
        _replace_surrogate_keys(release, table, df)
        for release, df in zip((old_release, new_release), dfs, strict=True)
    ]
    join_keys = [column for column in _DIFF_JOIN_KEYS if column in dfs[0].columns]
    value_cols = sorted(set(dfs[0].columns) - set(join_keys))
    old_df, new_df = (
        df.selectExpr(*join_keys, f"struct({', '.join(value_cols)}) AS {alias}")
        for df, alias in zip(dfs, ("old", "new"), strict=True)
    )
    changed_cols_sql = ", ".join(
        f"if(old.{column} <=> new.{column}, NULL, '{column}')" for column in value_cols
    )
    net_diff_sql = (
        "coalesce(new.net_sales_amount, 0) - coalesce(old.net_sales_amount, 0)"
        if table in FACTS
        else "NULL"
    )
    changed_df = old_df.join(new_df, join_keys, "full").filter("NOT old <=> new")
    return changed_df.selectExpr(
        f"'{table}' AS table_name",
        "string(business_key) AS business_key",
        "line_number" if table in FACTS else "bigint(NULL) AS line_number",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
        f"if(old IS NULL OR new IS NULL, NULL, concat_ws(',', {changed_cols_sql})) AS changed_columns",
        f"cast({net_diff_sql} AS {TOTAL_AMOUNT_TYPE}) AS net_difference",
    )


def _filter_to_changed_blocks(
    channel: SalesChannel,
    old_release: Warehouse,
    new_release: Warehouse,
    row_count: int,
) -> list[DataFrame]:
    """Filter both releases of a fact table to the blocks that differ. A block is a hash bucket of one day's receipts.

    Most historical rows are unchanged between releases, so comparing block checksums avoids shuffling them.
    """
    blocks_per_day = (
        row_count
        // (
            _SALES_PER_BLOCK
            * max(new_release.fact(channel).select(DATE.key).distinct().count(), 1)
        )
        + 1
    )
    block_sql = f"shiftleft(bigint({DATE.key}), 32) + pmod(hash({channel.receipt_number}), {blocks_per_day}) AS block"
    old_df, new_df = (
        release.fact(channel).selectExpr("*", block_sql)
        for release in (old_release, new_release)
    )
    checksums_df = union_by_name(
        [
            _compute_checksums(old_release, channel, old_df, -1),
            _compute_checksums(new_release, channel, new_df, 1),
        ]
    )
    has_changes = F.expr(
        "sum(side) <> 0 OR bit_xor(low) <> 0 OR bit_xor(high) <> 0 AS differs"
    )
    changed_blocks_df = broadcast_if_small(
        stage(
            checksums_df.groupBy("block")
            .agg(has_changes)
            .filter("differs")
            .select("block")
        )
    )
    return [
        lookup_join(df, changed_blocks_df, "block", how="left_semi")
        for df in (old_df, new_df)
    ]


def _compute_checksums(
    release: Warehouse, channel: SalesChannel, sales_df: DataFrame, side: int
) -> DataFrame:
    """Compute a 128-bit checksum over the compared columns of each fact row.

    The customer business key is hashed last because its lookup may require a shuffle.
    """
    lookup_dims = [
        dimension
        for dimension in channel.dimensions
        if dimension not in (DATE, CUSTOMER)
    ]
    columns = [
        *channel.grain,
        *(dim.business_key for dim in lookup_dims),
        *channel.header_attributes,
        *MEASURES,
    ]
    # xxhash64 skips nulls, so include a bitmask of the null columns in the hash.
    null_mask_sql = " + ".join(
        f"if({column} IS NULL, {2**index}, 0)" for index, column in enumerate(columns)
    )
    hash_cols = ("low", "high")
    hash_exprs = (
        f"xxhash64({seed}, {null_mask_sql}, {', '.join(columns)}) AS {hash_col}"
        for seed, hash_col in enumerate(hash_cols)
    )
    hashed_df = _with_business_keys(release, sales_df, *lookup_dims).selectExpr(
        "block", CUSTOMER.key, *hash_exprs
    )
    checksum_exprs = (
        f"xxhash64({hash_col}, {CUSTOMER.business_key}) AS {hash_col}"
        for hash_col in hash_cols
    )
    return _with_business_keys(release, hashed_df, CUSTOMER).selectExpr(
        "block", f"{side} AS side", *checksum_exprs
    )


def _with_business_keys(
    release: Warehouse, sales_df: DataFrame, *dimensions: Dimension
) -> DataFrame:
    for dimension in dimensions:
        if dimension == PRODUCT:
            sales_df = lookup_join(
                sales_df,
                broadcast_if_small(release.member_keys(PRODUCT)),
                PRODUCT.key,
                how="left",
            )
        else:
            sales_df = release.describe(sales_df, dimension, dimension.business_key)
    return sales_df


def _replace_surrogate_keys(
    release: Warehouse, table: str, rows: DataFrame
) -> DataFrame:
    """Replace a gold table's surrogate keys, including fact foreign keys, with business keys."""
    if table == DATE.table:
        return rows.withColumnRenamed(DATE.key, "business_key")
    if table in DIMENSIONS:
        return rows.drop(DIMENSIONS[table].key).withColumnRenamed(
            DIMENSIONS[table].business_key, "business_key"
        )
    channel = FACTS[table]
    lookup_dims = [dimension for dimension in channel.dimensions if dimension != DATE]
    rows = _with_business_keys(release, rows, *lookup_dims)
    grain_exprs = (
        f"{column} AS {alias}"
        for column, alias in zip(channel.grain, _DIFF_JOIN_KEYS, strict=True)
    )
    business_keys = (dimension.business_key for dimension in lookup_dims)
    return rows.selectExpr(
        *grain_exprs, DATE.key, *business_keys, *channel.header_attributes, *MEASURES
    )
