"""Models outperform simple baselines on holdout data, with no leakage from after the cut-off date."""

import math
import os
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from tests.support import (
    EXTRACT_TABLES,
    collect_sorted_rows,
    run_sql,
    run_reference_query,
    write_extracts,
)
from tillhouse.jobs import find_jobs
from tillhouse.models.anomalies import till_anomaly_detection
from tillhouse.models.classifiers import customer_churn_model, late_delivery_model
from tillhouse.models.forecast import department_demand_forecast, forecast_weeks
from tillhouse.models.recommendations import (
    BASE_PURCHASES,
    product_recommendations,
    recommend,
)
from tillhouse.models.segments import customer_segments
from tillhouse.operators.stacking import create_literal_df
from tillhouse.specification import build_specification_query

MODEL_JOBS = find_jobs("models")


def test_churn_model_beats_mean_baseline_without_leakage(
    spark, warehouse, extracts, tmp_path
):
    cut_off = date(2024, 10, 1)
    sales = run_reference_query(extracts, "sales").to_pandas()
    last_sale_dates = (
        sales[sales.sale_date < cut_off].groupby("customer_id").sale_date.max()
    )
    retained_ids = sales[
        sales.sale_date.between(cut_off, cut_off + timedelta(days=89))
    ].customer_id
    predictions = (
        customer_churn_model(spark, warehouse.root.uri)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    assert predictions.recency_days.to_dict() == {
        customer: (cut_off - day).days for customer, day in last_sale_dates.items()
    }
    assert (predictions.churned == ~predictions.index.isin(retained_ids)).all()
    assert (
        (predictions.churn_probability - predictions.churned) ** 2
    ).mean() <= 0.85 * predictions.churned.var(ddof=0)

    holdout = sales[sales.sale_date >= cut_off]
    holdout_ids = {
        "transaction_items": set(holdout.transaction_line_no),
        "online_order_items": set(holdout.order_item_number),
    }
    train_tables = {}
    for table in EXTRACT_TABLES:
        rows = zip(
            *run_sql(extracts, f"FROM {table}").to_pydict().values(), strict=True
        )
        train_tables[table] = [
            row for row in rows if row[0] not in holdout_ids.get(table, ())
        ]
    train_only_predictions = (
        customer_churn_model(spark, write_extracts(tmp_path, **train_tables))
        .toPandas()
        .sort_values("customer_id")
    )
    assert train_only_predictions.churned.all()
    assert list(train_only_predictions.churn_probability) == pytest.approx(
        list(predictions.churn_probability), abs=1e-6
    )


def test_late_delivery_model_beats_provider_baseline(spark, warehouse, extracts):
    deliveries = (
        run_reference_query(extracts, "silver_deliveries")
        .to_pandas()
        .dropna(subset="total_delivery_days")
    )
    max_delivery_days = deliveries.groupby(
        ["order_id", "provider_id"], as_index=False
    ).total_delivery_days.max()
    examples = max_delivery_days.merge(
        run_reference_query(extracts, "silver_online_orders").to_pandas()
    )
    examples["late"] = examples.total_delivery_days > 7
    train, holdout = (
        examples[(examples.order_date < date(2024, 7, 1)) == is_train]
        for is_train in (True, False)
    )

    predictions = (
        late_delivery_model(spark, warehouse.root.uri)
        .toPandas()
        .merge(holdout, how="outer")
    )
    baseline = predictions.provider_id.map(
        train.groupby("provider_id").late.mean()
    ).fillna(train.late.mean())
    assert (predictions.is_late == predictions.late).all()
    assert ((predictions.late_probability - predictions.late) ** 2).mean() <= 0.95 * (
        (baseline - predictions.late) ** 2
    ).mean()


def test_late_probability_defaults_to_half_without_training_data(spark, odd_extracts):
    predictions_df = late_delivery_model(spark, odd_extracts, cut_off=date(2000, 1, 1))
    assert set(collect_sorted_rows(predictions_df, "late_probability")) == {(0.5,)}


def test_segments_have_lower_inertia_than_spend_bands(spark, warehouse, extracts):
    segments = customer_segments(spark, warehouse.root.uri).toPandas()
    customers = (
        run_reference_query(extracts, "customer_rfm")
        .to_pandas()
        .merge(segments, how="outer")
    )
    log_features = np.log1p(
        customers[["recency_days", "frequency", "net_amount"]]
        .astype(float)
        .clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((scaled_features - scaled_features.groupby(labels).transform("mean")) ** 2)
            .sum()
            .sum()
        )

    centroids = scaled_features.groupby(customers.segment).mean().to_numpy()
    nearest_centroid = np.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids, axis=2
    ).argmin(axis=1)
    assert set(customers.segment) == {0, 1, 2, 3, 4}
    assert (nearest_centroid == customers.segment).mean() >= 0.95
    assert compute_inertia(customers.segment) < compute_inertia(
        customers.monetary_score
    )


@pytest.mark.parametrize("quantities", [(1, 1, 1), (1, 1, 9)])
def test_segment_count_is_capped_by_distinct_feature_vectors(
    spark, tmp_path, quantities
):
    extract_date = date(2024, 1, 2)
    source = write_extracts(
        tmp_path,
        transaction_items=[
            (1, f"T{customer}", 1, 0, units, Decimal(1), extract_date)
            for customer, units in enumerate(quantities)
        ],
        pos_transactions=[
            (f"T{customer}", 1, 1, 1, customer, "2024-01-01", extract_date)
            for customer in range(3)
        ],
        customers=[
            (customer, "Ash", "Birch", None, None, None, None, extract_date)
            for customer in range(3)
        ],
        products=[(1, "S1", "Jar", None, None, None, extract_date)],
        stores=[(1, "Yard", None, None, None, None, extract_date)],
        registers=[(1, 1, 1, extract_date)],
        employees=[(1, "Elm", None, None, 1, None, extract_date)],
    )
    assert set(collect_sorted_rows(customer_segments(spark, source), "segment")) == set(
        zip(range(len(set(quantities))))
    )


def test_forecast_beats_recent_mean_baseline(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    cut_off = date(2024, 11, 3)
    departments = {
        row["product_id"]: row["department_id"]
        for row in run_reference_query(source, "silver_products").to_pylist()
    }
    units_sold = Counter()
    for sale in (
        run_reference_query(source, "sales")
        .select(["product_id", "sale_date", "quantity"])
        .to_pylist()
    ):
        units_sold[
            departments[sale["product_id"]], (sale["sale_date"] - cut_off).days // 7
        ] += sale["quantity"]

    forecasts = department_demand_forecast(spark, source).collect()
    baseline = {
        row.department_id: sum(
            units_sold[row.department_id, week] for week in range(-8, 0)
        )
        / 8
        for row in forecasts
    }
    assert len(forecasts) == 8 * len(
        {department for department, week in units_sold if week < 0} - {None}
    )
    assert all(
        row.actual_quantity
        == units_sold[row.department_id, (row.week_start - cut_off).days // 7]
        for row in forecasts
    )
    total_abs_error = sum(
        abs(row.forecast_quantity - row.actual_quantity) for row in forecasts
    )
    assert total_abs_error < 0.8 * sum(
        abs(baseline[row.department_id] - row.actual_quantity) for row in forecasts
    )


def test_forecast_scales_seasonality_to_current_level_and_ignores_outliers_and_future_data(
    spark,
):
    def get_quantity(department, week):
        return (
            10**9
            if (department, week) == (1, -49)
            else 30 if week == -50 else 20 if week >= -20 else 10
        )

    full_history = [
        (department, week, get_quantity(department, week))
        for department in (1, 4, 5)
        for week in range(-80, 0)
    ]
    edge_cases = [(2, -2, 5), (2, -1, 7), (1, 3, 9999), (3, 0, 50)]
    forecast_df = forecast_weeks(
        create_literal_df(
            spark,
            "department_id int, week int, quantity bigint",
            full_history + edge_cases,
        )
    )
    assert collect_sorted_rows(
        forecast_df, "department_id", "ahead", "forecast_quantity"
    ) == [
        (
            department,
            weeks_ahead,
            6 if department == 2 else 60 if weeks_ahead == 2 else 20,
        )
        for department in (1, 2, 4, 5)
        for weeks_ahead in range(8)
    ]


def test_forecast_is_monotonic_in_prior_year_peak(spark):
    peaks = dict(enumerate([999, 1_000, 1_001, 5_000, 10**9], start=-52))
    history = [(1, week, peaks.get(week, 100)) for week in range(-80, 0)]
    forecast_df = forecast_weeks(
        create_literal_df(
            spark, "department_id int, week int, quantity bigint", history
        )
    )
    quantities = [
        quantity
        for _, quantity in collect_sorted_rows(
            forecast_df, "ahead", "forecast_quantity"
        )
    ]
    assert quantities[:3] == pytest.approx([999, 1_000, 1_001], abs=0.01)
    assert quantities[2] < quantities[3] < quantities[4] < 20_000
    assert quantities[5:] == [100] * 3


def copy_extracts_with_overrides(extracts, output_dir, **queries):
    """Copy the extracts to ``output_dir``, replacing each table named in ``queries`` with its query result."""
    tables = {
        table: run_sql(extracts, queries.get(table, f"FROM {table}")).to_pydict()
        for table in EXTRACT_TABLES
    }
    return write_extracts(
        output_dir,
        **{
            table: list(zip(*columns.values(), strict=True))
            for table, columns in tables.items()
        },
    )


def test_holdout_delivery_outcomes_do_not_leak_into_predictions(
    spark, warehouse, extracts, tmp_path
):
    predictions = late_delivery_model(spark, warehouse.root.uri).toPandas()
    is_holdout = f"split_part(line_text, ',', 2) IN {tuple(map(str, predictions.order_id))} AND source_name = 'deliveries'"
    delay_expr = r"regexp_replace(line_text, '^((?:[^,]*,){4}[^,]*?)202\d', '\12029')"
    lines_query = f"SELECT * REPLACE (if({is_holdout}, {delay_expr}, line_text) AS line_text) FROM csv_lines"
    comparison = late_delivery_model(
        spark, copy_extracts_with_overrides(extracts, tmp_path, csv_lines=lines_query)
    ).toPandas()
    comparison = comparison.merge(
        predictions, on=["order_id", "provider_id"], suffixes=("", "_before")
    )
    assert len(comparison) == len(predictions) and comparison.is_late.mean() > 0.99
    assert list(comparison.late_probability) == pytest.approx(
        list(comparison.late_probability_before), abs=1e-6
    )


def test_holdout_purchases_do_not_leak_into_recommendations(
    spark, warehouse, extracts, tmp_path
):
    holdout_query = (
        f"(FROM ({build_specification_query('sales')}) WHERE sale_date >= '2024-07-01')"
    )
    train_extracts = copy_extracts_with_overrides(
        extracts,
        tmp_path,
        transaction_items=f"FROM transaction_items ANTI JOIN {holdout_query} ON line_id = transaction_line_no",
        online_order_items=f"FROM online_order_items ANTI JOIN {holdout_query} ON order_item_id = order_item_number",
    )
    assert collect_sorted_rows(
        product_recommendations(spark, train_extracts)
    ) == collect_sorted_rows(product_recommendations(spark, warehouse.root.uri))


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(0)
    departments = {product: rng.choice([1, 2, 3, 4, None]) for product in range(40)}
    weights = range(40, 0, -1)
    history = {
        customer: set(rng.choices(range(40), weights, k=customer % 20 + 1))
        for customer in range(80)
    }
    history |= {-1: set(departments), -2: set(range(2, 40))}
    purchases = [
        (customer, product, departments[product])
        for customer in history
        for product in history[customer]
    ]
    buyer_counts = Counter(row[1] for row in purchases)
    department_totals = Counter(row[2] for row in purchases)

    def score(customer, product):
        department = departments[product]
        purchase_count = (
            sum(departments[other] == department for other in history[customer])
            if department
            else 0
        )
        return (
            BASE_PURCHASES
            + purchase_count * (len(purchases) / department_totals[department])
        ) * buyer_counts[product]

    expected = []
    for customer in sorted(history):
        ranked = sorted(
            (-score(customer, product), product)
            for product in departments.keys() - history[customer]
        )
        expected += [
            (customer, rank, product)
            for rank, (_, product) in enumerate(ranked[:3], start=1)
        ]
    purchases_df = create_literal_df(
        spark, "customer_id bigint, product_id bigint, department_id bigint", purchases
    )
    assert collect_sorted_rows(recommend(purchases_df, count=3)) == expected


def test_recommendations_beat_popularity_baseline(spark, warehouse, extracts):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for sale in run_reference_query(extracts, "sales").to_pylist():
        (train if sale["sale_date"] < date(2024, 7, 1) else holdout)[
            sale["customer_id"]
        ].add(sale["product_id"])
    popular = [
        product
        for product, _ in Counter(
            item for purchased in train.values() for item in purchased
        ).most_common()
    ]
    baseline = {
        customer: [item for item in popular if item not in purchased][:10]
        for customer, purchased in train.items()
    }

    recommendations = product_recommendations(spark, warehouse.root.uri).collect()
    assert Counter(row.customer_id for row in recommendations) == Counter(
        {customer: len(baseline[customer]) for customer in baseline}
    )
    assert not any(row.product_id in train[row.customer_id] for row in recommendations)
    hits = sum(row.product_id in holdout[row.customer_id] for row in recommendations)
    assert hits >= 1.3 * sum(
        len(holdout[customer].intersection(baseline[customer])) for customer in baseline
    )


def test_injected_anomalies_rank_first_and_chain_wide_campaign_is_not_flagged(
    spark, tmp_path
):
    rng = random.Random(0)
    start_date = date(2024, 1, 1)
    campaign_day = 70
    injected_anomalies = {
        (1, 20): "returns",
        (2, 40): "discounts",
        (3, 60): "receipts",
        (3, 30): "receipts",
        (2, 50): "untimely_promotions",
    }
    headers, lines = [], []
    for register_id in (1, 2, 3):
        for day in range(90):
            signal = injected_anomalies.get((register_id, day))
            for index in range(
                {(3, 60): 120, (3, 30): 0}.get(
                    (register_id, day), rng.randint(8, 12) * register_id
                )
            ):
                transaction_number = f"{register_id}-{day}-{index}"
                quantity = (
                    -1 if rng.random() < (0.9 if signal == "returns" else 0.02) else 1
                )
                promotion_id = (
                    1
                    if signal == "discounts"
                    or index < register_id
                    or day == campaign_day
                    else None
                )
                promotion_id = 2 if signal == "untimely_promotions" else promotion_id
                headers.append(
                    (
                        transaction_number,
                        1,
                        register_id,
                        None,
                        None,
                        str(start_date + timedelta(days=day)),
                        start_date,
                    )
                )
                lines.append(
                    (
                        1,
                        transaction_number,
                        1,
                        promotion_id,
                        quantity,
                        Decimal("10.00"),
                        start_date,
                    )
                )
    promotions = [
        (1, "Half price", Decimal("50.00"), None, None, start_date),
        (2, "Last year", Decimal("50.00"), "2023-01-01", "2023-01-31", start_date),
    ]
    source = write_extracts(
        tmp_path,
        pos_transactions=headers,
        transaction_items=lines * 2,
        promotions=promotions,
    )

    ranked = till_anomaly_detection(spark, source).orderBy("anomaly_rank").collect()
    assert [row.anomaly_rank for row in ranked] == list(range(1, 271))
    assert {
        (row.register_id, (row.business_date - start_date).days): row.main_signal
        for row in ranked[:5]
    } == injected_anomalies
    assert [row.is_unusual for row in ranked] == [True] * 5 + [False] * 265


def test_top_anomalies_have_high_precision_for_known_losses(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    cases_df = spark.read.parquet(f"{source}/loss_cases.parquet").where(
        "loss_amount > 0"
    )
    labels_df = cases_df.selectExpr(
        "register_id", "business_date", "1 AS is_loss"
    ).distinct()
    scored_df = (
        till_anomaly_detection(spark, source)
        .join(labels_df, ["register_id", "business_date"], "left")
        .fillna(0)
    )
    precision_at_200, base_rate = scored_df.selectExpr(
        "avg(is_loss) FILTER (WHERE anomaly_rank <= 200)", "avg(is_loss)"
    ).first()
    assert precision_at_200 >= 0.4 > 50 * base_rate


@pytest.mark.parametrize("job", MODEL_JOBS)
def test_models_handle_edge_cases_and_empty_input(
    spark, odd_extracts, empty_extracts, job
):
    options = (
        {"cut_off": date(2024, 3, 10)}
        if job not in ("customer_segments", "till_anomaly_detection")
        else {}
    )
    values = [
        value
        for row in MODEL_JOBS[job](spark, odd_extracts, **options).collect()
        for value in row
    ]
    assert values and None not in values
    assert all(math.isfinite(value) for value in values if isinstance(value, float))
    assert MODEL_JOBS[job](spark, empty_extracts).isEmpty()
