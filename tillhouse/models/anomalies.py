"""Anomaly detection on daily register activity, for loss prevention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import discount_amount, gross_amount, sum_columns, total
from tillhouse.functions.times import month_index
from tillhouse.layers import Layers, open_layers
from tillhouse.operators.dedup import get_latest_records
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.numbering import add_row_numbers
from tillhouse.storage.scratch import stage
from tillhouse.transforms.silver import with_canonical_transaction_id

# Minimum weighted score to flag a register-day. About one in ten thousand reaches it.
ANOMALY_THRESHOLD = 3.5

# Maps each signal to its monitored count and the exposure that the count is normally proportional to.
SIGNALS = {
    "returns": ("return_lines", "lines"),
    "untimely_promotions": ("untimely_receipts", "lines"),
    "discounts": ("discounted_lines", "lines"),
    "receipts": ("receipts", "1"),
}

# Valid discounts and high receipt counts are usually benign, so their scores are downweighted in the ranking.
_BENIGN_WEIGHT = 0.65
# Pseudocount that shrinks the chain-wide daily rate towards the baseline.
_PRIOR_COUNT = 2
_LINE_COUNT_COLUMNS = ("lines", "return_lines", "discounted_lines")
_REGISTER_WINDOW = "OVER (PARTITION BY register_id)"
_DATE_WINDOW = "OVER (PARTITION BY business_date)"


def till_anomaly_detection(spark: SparkSession, source: str) -> DataFrame:
    """Rank register-days by how far their returns, discounts or receipts deviate from the register's baseline."""
    scored = score_register_days(
        fill_idle_days(stage(aggregate_register_days(open_layers(spark, source))))
    )
    return add_row_numbers(
        scored, "anomaly_rank", ["-anomaly_score", "register_id", "business_date"]
    )


def aggregate_register_days(layers: Layers) -> DataFrame:
    """Aggregate activity by register and day. Line items are read from bronze because silver drops returns.

    Promotions used outside their valid dates count once per receipt, since one wrong clock affects all its lines.
    """
    raw_lines = with_canonical_transaction_id(layers.bronze("transaction_items"))
    promotions = layers.silver("promotions").select(
        "promotion_id", "discount_percent", "start_date", "end_date"
    )
    lines = lookup_join(
        get_latest_records(raw_lines, "line_id", "transaction_id"),
        promotions,
        "promotion_id",
        how="left",
    )
    gross_sales = f"if(quantity > 0 AND unit_price > 0, {gross_amount('quantity', 'unit_price')}, NULL)"
    receipts = lines.groupBy("transaction_id").agg(
        F.expr("max(start_date) AS valid_from"),
        F.expr("min(end_date) AS valid_to"),
        F.expr("count(*) AS lines"),
        F.expr("count_if(quantity < 0) AS return_lines"),
        F.expr("count_if(discount_percent > 0) AS discounted_lines"),
        total(gross_sales, "gross_amount"),
        total(discount_amount(gross_sales, "discount_percent"), "discount_amount"),
    )
    headers = layers.silver("pos_transactions").filter("register_id IS NOT NULL")
    return (
        headers.join(receipts, "transaction_id", "left")
        .groupBy("register_id", F.col("transaction_date").alias("business_date"))
        .agg(
            F.mode("store_id", deterministic=True).alias("store_id"),
            F.expr("count(*) AS receipts"),
            F.expr(
                "count_if(transaction_date < valid_from OR transaction_date > valid_to) AS untimely_receipts"
            ),
            *sum_columns(*_LINE_COUNT_COLUMNS),
            total("gross_amount"),
            total("discount_amount"),
        )
    )


def fill_idle_days(register_days: DataFrame) -> DataFrame:
    """Add zero-filled rows for chain trading days when a register was idle, between its first and last active day."""
    month = month_index("business_date")
    registers = register_days.groupBy("register_id").agg(
        F.mode("store_id", deterministic=True).alias("store_id"),
        F.expr("min(business_date) AS first_day"),
        F.expr("max(business_date) AS last_day"),
    )
    months = registers.selectExpr(
        "*",
        f"explode(sequence({month_index('first_day')}, {month_index('last_day')})) AS month",
    )
    trading_days = register_days.selectExpr(
        "business_date", f"{month} AS month"
    ).distinct()
    calendar = lookup_join(months, trading_days, "month").filter(
        "business_date BETWEEN first_day AND last_day"
    )
    join_keys = ["register_id", "business_date"]
    return (
        calendar.select("store_id", *join_keys)
        .join(register_days.drop("store_id"), join_keys, "left")
        .fillna(0)
    )


def score_register_days(register_days: DataFrame) -> DataFrame:
    """Score daily counts in standard deviations from the expected value for the register and date.

    Each register's baseline is scaled by the rest of the chain's activity that day, so holidays and campaigns are not
    flagged. The day's largest outlier is excluded from that adjustment so it cannot skew the other registers. A score
    is the Poisson deviance residual, which accounts for line volume, divided by the register's dispersion on its other
    days. Receipts are tested two-sided; other signals flag only high counts. Windows hold one row per day or register.
    """
    baselines = {}
    expected = {}
    residuals = {}
    scores = {}
    for signal, (count, exposure) in SIGNALS.items():
        baseline, mean, residual = (
            f"{signal}_usual",
            f"{signal}_expected",
            f"{signal}_gap",
        )
        baselines[baseline] = (
            f"{exposure} * (sum({count}) {_REGISTER_WINDOW} + 1) / (sum({exposure}) {_REGISTER_WINDOW} + 1)"
        )
        outlier = f"(max(struct(abs({count} - {baseline}), {count}, {baseline})) {_DATE_WINDOW})"
        trimmed_sums = [
            f"sum({column}) {_DATE_WINDOW} - {outlier}.{column}"
            for column in (count, baseline)
        ]
        expected[mean] = (
            f"{baseline} * ({trimmed_sums[0]} + {_PRIOR_COUNT}) / ({trimmed_sums[1]} + {_PRIOR_COUNT})"
        )
        deviance = f"2 * (if({count} > 0, {count} * ln({count} / {mean}), 0) - {count} + {mean})"
        residuals[residual] = f"sign({count} - {mean}) * sqrt(greatest({deviance}, 0))"
        variance = f"try_divide(sum({residual} * {residual}) {_REGISTER_WINDOW} - {residual} * {residual}, count(*) {_REGISTER_WINDOW} - 1)"
        scores[f"{signal}_score"] = (
            f"round({residual} / sqrt(greatest({variance}, 1)), 4)"
        )
    scored = register_days
    for step in (baselines, expected, residuals, scores):
        scored = scored.withColumns({name: F.expr(expr) for name, expr in step.items()})

    weighted_scores = {signal: f"{signal}_score" for signal in SIGNALS}
    weighted_scores["discounts"] = f"round({_BENIGN_WEIGHT} * discounts_score, 4)"
    weighted_scores["receipts"] = (
        f"greatest(-receipts_score, round({_BENIGN_WEIGHT} * receipts_score, 4))"
    )
    with_max_score = scored.selectExpr(
        *register_days.columns,
        *scores,
        f"greatest({', '.join(weighted_scores.values())}) AS anomaly_score",
    )
    cases = " ".join(
        f"WHEN {score} THEN '{signal}'" for signal, score in weighted_scores.items()
    )
    return with_max_score.selectExpr(
        "*",
        f"CASE anomaly_score {cases} END AS main_signal",
        f"anomaly_score >= {ANOMALY_THRESHOLD} AS is_unusual",
    )
