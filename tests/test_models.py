"""Tests for model output on edge-case data and model accuracy on held-out data."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from basketlens.analytics.campaigns import campaign_lift
from basketlens.models.audiences import household_segments, lookalike_households
from basketlens.models.effects import household_uplift_model, matched_control_lift
from basketlens.models.features import with_history_features
from basketlens.models.forecast import department_sales_forecast
from basketlens.models.propensity import (
    campaign_response_model,
    household_lapse_model,
    infer_household_children,
)
from basketlens.models.recommendations import coupon_recommendations
from basketlens.sources.tables import open_tables
from tests.support import (
    assert_rows_equal,
    make_df,
    collect_rows,
    run_sql,
    write_tables,
)

MODELS = [
    campaign_response_model,
    household_lapse_model,
    infer_household_children,
    household_segments,
    lookalike_households,
    coupon_recommendations,
    department_sales_forecast,
    matched_control_lift,
    household_uplift_model,
]


@pytest.fixture(params=["awkward", "large_sample"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def has_signal(folder, large_sample) -> bool:
    """The edge-case tables are random noise, so only check accuracy on the large sample."""
    return folder == large_sample


def auc(labels, scores) -> float:
    positive = np.array(labels, bool)
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[positive].mean() - (positive.sum() + 1) / 2) / (~positive).sum()


def pivot_line_counts(folder: str, attribute: str) -> pd.DataFrame:
    counts = run_sql(
        folder,
        f"""SELECT household_key, {attribute}, count(*) FROM lines JOIN products USING (product_id)
        WHERE household_key IS NOT NULL AND {attribute} IS NOT NULL GROUP BY ALL""",
    )
    return pd.DataFrame(counts).pivot(index=0, columns=1, values=2).fillna(0)


@pytest.mark.parametrize("model", MODELS, ids=lambda model: model.__name__)
def test_empty_input_returns_no_rows(spark, no_rows, model):
    assert collect_rows(model(spark, no_rows)) == []


def test_recommendations_handle_single_candidate_product(spark, tmp_path):
    purchases = [("a", "p"), ("a", "q"), ("b", "q")]
    lines = [
        {"household_key": key, "product_id": name, "day": 1} for key, name in purchases
    ]
    source = write_tables(tmp_path, transaction_data=lines, coupon=[("u", "p", "1")])
    result = coupon_recommendations(spark, source, held_out_days=0)
    assert_rows_equal(result.drop("score"), [("b", 1, "p")])


def test_response_model_auc_meets_past_coupon_use_baseline(spark, folder, has_signal):
    expected = run_sql(
        folder,
        """SELECT campaign, household_key, is_answered, (
            SELECT count(*) FROM lines l
            WHERE is_coupon AND l.household_key = a.household_key AND day < opens
        )
        FROM answers a JOIN (SELECT campaign, min(day) AS opens FROM active GROUP BY ALL)
        USING (campaign) WHERE opens >= 500""",
    )
    scored = collect_rows(campaign_response_model(spark, folder))
    assert_rows_equal([row[:3] for row in scored], [row[:3] for row in expected])
    assert all(0 <= row[3] <= 1 for row in scored)
    if has_signal:
        assert auc(*list(zip(*scored))[2:]) >= auc(*list(zip(*expected))[2:])


def test_lapse_model_auc_meets_recency_baseline(spark, folder, has_signal):
    expected = run_sql(
        folder,
        """SELECT household_key, cutoff - max(day) FILTER (day <= cutoff), max(day) <= cutoff
        FROM (SELECT *, max(day) OVER () - 56 AS cutoff FROM lines WHERE household_key IS NOT NULL)
        GROUP BY household_key, cutoff HAVING min(day) <= cutoff""",
    )
    scored = collect_rows(household_lapse_model(spark, folder))
    assert_rows_equal([row[:3] for row in scored], expected)
    _, recency, lapsed, probability = zip(*scored)
    assert 0 <= min(probability) and max(probability) <= 1
    if has_signal:
        assert auc(lapsed, probability) >= auc(lapsed, recency)


@pytest.mark.parametrize(
    "model, held_out_days, outcome",
    [
        (household_lapse_model, 56, "lapsed"),
        (department_sales_forecast, 28, "actual_sales"),
    ],
)
def test_held_out_days_do_not_leak_into_scores(
    spark, sample, model, held_out_days, outcome
):
    tables = dict(open_tables(spark, sample))
    lines = tables["transaction_data"]
    cutoff = lines.agg(F.max("day")).first()[0] - held_out_days
    perturbed_lines = lines.withColumns(
        {
            name: when(col("day") > cutoff, value).otherwise(col(name))
            for name, value in {"household_key": "1", "sales_value": 99.0}.items()
        }
    )
    before, after = (
        sorted(
            collect_rows(model(spark, tables | {"transaction_data": df}).drop(outcome))
        )
        for df in (lines, perturbed_lines)
    )
    assert [row[:-1] for row in before] == [row[:-1] for row in after]
    assert [row[-1] for row in before] == pytest.approx(
        [row[-1] for row in after], abs=1e-6
    )


def test_children_are_inferred_from_purchases(spark, folder, has_signal):
    expected = run_sql(
        folder,
        """SELECT DISTINCT household_key, CASE
            WHEN kid_category_desc IN ('1', '2', '3+') THEN true
            WHEN kid_category_desc = '0' THEN false END
        FROM lines LEFT JOIN demographics USING (household_key) WHERE household_key IS NOT NULL""",
    )
    scored = collect_rows(infer_household_children(spark, folder))
    assert_rows_equal([row[:2] for row in scored], expected)
    assert all(0 <= row[2] <= 1 for row in scored)
    if has_signal:
        assert auc(*zip(*(row[1:] for row in scored if row[1] is not None))) >= 0.7


def test_household_label_does_not_leak_into_own_score(spark, small_sample):
    tables = dict(open_tables(spark, small_sample))
    before = infer_household_children(spark, tables).where("NOT has_children").first()
    is_selected = col("household_key") == before.household_key
    kid_category = when(is_selected, "2").otherwise(col("kid_category_desc"))
    tables["hh_demographic"] = tables["hh_demographic"].withColumn(
        "kid_category_desc", kid_category
    )
    after = infer_household_children(spark, tables).where(is_selected).first()
    assert after.has_children and after.probability == pytest.approx(before.probability)


def test_segments_are_compact_and_report_centroid_distance(spark, folder):
    counts = pivot_line_counts(folder, "department")
    shares = counts.div(counts.sum(axis=1), axis=0)
    result = (
        household_segments(spark, folder)
        .toArrow()
        .to_pandas()
        .set_index("household_key")
    )
    assert sorted(result.index) == sorted(counts.index)
    result = result.loc[counts.index]
    assert sorted(result["segment"].unique()) == list(range(6))
    assert result["line_count"].tolist() == counts.sum(axis=1).tolist()

    centroids = shares.groupby(result["segment"]).mean().to_numpy()
    distances = np.linalg.norm(shares.to_numpy()[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(result)), result["segment"]]
    assert result["distance"].to_numpy() == pytest.approx(assigned_distances)
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.7 * (
        (shares - shares.mean()) ** 2
    ).to_numpy().sum()


def test_segment_count_is_capped_at_distinct_profiles(spark, tmp_path):
    source = write_tables(
        tmp_path,
        product=[{"product_id": name, "department": name} for name in "ab"],
        transaction_data=[
            {"household_key": str(i), "product_id": name}
            for i in range(30)
            for name in ["a", "abb", "aabbbb"][i % 3]
        ],
    )
    rows = collect_rows(household_segments(spark, source))
    assert len({segment for _, _, segment, _ in rows}) == 2
    assert [distance for *_, distance in rows] == pytest.approx([0] * 30)


def test_lookalikes_have_high_recall_of_nearest_coupon_users(spark, folder):
    counts = pivot_line_counts(folder, "commodity_desc")
    unit_vectors = counts.div(np.linalg.norm(counts, axis=1), axis=0)
    coupon_users = run_sql(
        folder, "SELECT DISTINCT household_key FROM lines WHERE is_coupon"
    )
    is_coupon_user = unit_vectors.index.isin([key for (key,) in coupon_users])
    cosines = unit_vectors[~is_coupon_user] @ unit_vectors[is_coupon_user].T
    top5_thresholds = dict(zip(cosines.index, np.sort(cosines, axis=1)[:, -5]))

    rows = sorted(collect_rows(lookalike_households(spark, folder)))
    expected_ranks = [
        (key, rank) for key in sorted(top5_thresholds) for rank in range(1, 6)
    ]
    assert expected_ranks and [row[:2] for row in rows] == expected_ranks
    assert len({(key, neighbour) for key, _, neighbour, _ in rows}) == len(rows)
    assert [row[3] for row in rows] == pytest.approx(
        [cosines.at[row[0], row[2]] for row in rows]
    )
    assert np.mean([row[3] >= top5_thresholds[row[0]] - 1e-9 for row in rows]) >= 0.88


def test_recommendations_are_new_products_and_beat_popularity_baseline(
    spark, folder, has_signal
):
    purchases = run_sql(
        folder,
        """SELECT DISTINCT household_key, product_id, day <= max(day) OVER () - 91 FROM lines
        WHERE household_key IS NOT NULL AND product_id IS NOT NULL AND day IS NOT NULL""",
    )
    history = defaultdict(set)
    held_out = defaultdict(set)
    buyer_counts = defaultdict(int)
    for household, product, in_history in purchases:
        (history if in_history else held_out)[household].add(product)
        buyer_counts[product] += in_history
    eligible = {
        product
        for _, product, _ in run_sql(folder, "FROM coupon")
        if buyer_counts[product]
    }
    by_popularity = sorted(
        eligible, key=lambda product: (-buyer_counts[product], product)
    )

    recs = defaultdict(list)
    for household, *entry in sorted(
        collect_rows(coupon_recommendations(spark, folder))
    ):
        recs[household].append(entry)
    assert recs and recs.keys() <= history.keys()
    hits = baseline_hits = 0
    for household, purchased in history.items():
        candidates = [product for product in by_popularity if product not in purchased]
        ranks, products, scores = (
            [entry[i] for entry in recs[household]] for i in range(3)
        )
        assert ranks == list(range(1, min(10, len(candidates)) + 1))
        assert len(set(products) & set(candidates)) == len(ranks)
        assert np.isfinite(scores).all() and scores == sorted(scores, reverse=True)
        hits += len(held_out[household].intersection(products))
        baseline_hits += len(held_out[household].intersection(candidates[:10]))
    if has_signal:
        assert hits > baseline_hits


def test_top_k_recommendations_match_full_ranking(spark, sample):
    full_ranking = collect_rows(coupon_recommendations(spark, sample, count=10_000))
    expected = [row for row in full_ranking if row[1] <= 3]
    assert_rows_equal(coupon_recommendations(spark, sample, count=3), expected)


def test_forecast_beats_trailing_four_week_mean(spark, folder, has_signal):
    expected = run_sql(
        folder,
        """WITH daily AS (
            SELECT department, day, sum(paid) AS paid, max(day) OVER () - 28 AS cutoff
            FROM lines LEFT JOIN products USING (product_id) GROUP BY department, day
        )
        SELECT department, ahead, sum(if(day = ahead, paid, 0))::DOUBLE,
            sum(if(day BETWEEN cutoff - 27 AND cutoff, paid, 0)) / 28
        FROM (SELECT *, unnest(generate_series(cutoff + 1, cutoff + 28)) AS ahead FROM daily)
        WHERE department IS NOT NULL GROUP BY ALL HAVING bool_or(day <= cutoff)""",
    )
    forecasts = collect_rows(department_sales_forecast(spark, folder))
    assert_rows_equal([row[:4] for row in forecasts], expected)
    actual, naive, forecast = np.array([row[2:] for row in forecasts]).T
    assert np.isfinite(forecast).all() and forecast.min() >= 0
    if has_signal:
        assert np.abs(forecast - actual).sum() < 0.9 * np.abs(naive - actual).sum()


def test_zero_held_out_days_predicts_beyond_last_day(spark, tmp_path):
    line = {"household_key": "h", "product_id": "p"}
    source = write_tables(
        tmp_path,
        product=[{"product_id": "p", "department": "d"}],
        transaction_data=[
            line | {"day": day, "sales_value": 1 + day % 7} for day in range(1, 141)
        ],
    )
    forecasts = department_sales_forecast(
        spark, source, horizon_days=7, held_out_days=0
    )
    assert_rows_equal(
        forecasts, [("d", day, None, 4.0, 1.0 + day % 7) for day in range(141, 148)]
    )
    risk = household_lapse_model(spark, source, held_out_days=0).first()
    assert (risk.recency_days, risk.lapsed) == (0, None) and risk.probability < 0.5


@pytest.fixture(scope="module")
def experiment(tmp_path_factory) -> str:
    """Synthetic data with a known treatment effect and targeting biased towards high spenders.

    All households spend 50% more during the first campaign, which confounds a naive comparison.
    That campaign adds $5 a week for households that have used coupons; the second has no effect.
    """
    rng = np.random.default_rng(11)
    lines, mailings = [], []
    for i in range(3_000):
        key, weekly_spend, is_coupon_user = str(i), rng.choice([10, 40]), i % 2
        campaigns = [
            name
            for name in "12"
            if rng.random() < (0.7 if weekly_spend == 40 else 0.25)
        ]
        mailings += [(None, key, name) for name in campaigns]
        for week in range(40):
            spend = weekly_spend + rng.normal(0, 2)
            if 16 <= week < 20:
                spend += weekly_spend / 2 + 5 * is_coupon_user * ("1" in campaigns)
            line = {
                "household_key": key,
                "day": 7 * week + 3,
                "sales_value": float(spend),
            }
            lines.append(
                line | {"coupon_disc": -1.0 * is_coupon_user * (week % 4 == 0)}
            )
    return write_tables(
        tmp_path_factory.mktemp("experiment"),
        transaction_data=lines,
        campaign_table=mailings,
        campaign_desc=[("TypeA", "1", 113, 140), ("TypeB", "2", 246, 273)],
    )


def test_matching_recovers_known_treatment_effect(spark, experiment):
    effective, ineffective = (
        matched_control_lift(spark, experiment).orderBy("campaign").collect()
    )
    assert effective.lift == pytest.approx(10, abs=1.5)
    assert ineffective.lift == pytest.approx(0, abs=1.5)
    for campaign in (effective, ineffective):
        assert (
            campaign.targeted + campaign.controls == 3_000
            and 0 < campaign.std_error < 1.5
        )
        assert abs(campaign.matched_gap_before) < campaign.raw_gap_before / 10


def test_uplift_identifies_responsive_households(spark, experiment):
    groups = (
        household_uplift_model(spark, experiment, margin=0.25, mailing_cost=2.5)
        .groupBy("description", col("household_key").cast("int") % 2)
        .agg(count("*"), avg("extra_spend"), count_if("worth_mailing"))
        .collect()
    )
    assert len(groups) == 4
    for (
        description,
        is_coupon_user,
        household_count,
        extra_spend,
        worth_mailing_count,
    ) in groups:
        is_responsive = description == "TypeA" and is_coupon_user
        assert household_count == 1_500
        assert extra_spend == pytest.approx(20 * is_responsive, abs=3)
        assert worth_mailing_count == pytest.approx(
            household_count * is_responsive, abs=30
        )


@pytest.mark.parametrize("model", [matched_control_lift, household_uplift_model])
def test_effect_estimates_are_finite_on_edge_case_data(spark, awkward, model):
    rows = collect_rows(model(spark, awkward))
    assert rows and len({row[:2] for row in rows}) == len(rows)
    assert np.isfinite(
        [value for row in rows for value in row if isinstance(value, float)]
    ).all()


def test_matching_covers_full_audience_including_lapsed_households(spark, sample):
    columns = ["campaign", "targeted", "controls"]
    expected = collect_rows(campaign_lift(spark, sample).select(columns))
    assert_rows_equal(matched_control_lift(spark, sample).select(columns), expected)


def test_campaign_type_without_controls_has_offer_fit_but_null_uplift(spark, tmp_path):
    purchases = [("a", "tea"), ("a", "soap"), ("b", "soap")]
    source = write_tables(
        tmp_path,
        transaction_data=[
            {"household_key": h, "product_id": p, "day": 5} for h, p in purchases
        ],
        product=[
            {"product_id": name, "commodity_desc": commodity}
            for name, commodity in [
                ("tea", "drinks"),
                ("coffee", "drinks"),
                ("soap", "care"),
            ]
        ],
        coupon=[("u", "coffee", "1")],
        campaign_desc=[("TypeA", "1", 1, 9)],
        campaign_table=[(None, "a", "1"), (None, "b", "1")],
    )
    assert_rows_equal(
        household_uplift_model(spark, source).drop("usual_spend"),
        [("a", "TypeA", 0.25, None, None), ("b", "TypeA", 0.0, None, None)],
    )


def test_history_features_are_computed_from_running_totals(spark):
    visits = make_df(
        spark,
        "household_key string, day int, coupon_lines long, sales long",
        [("h", 9, 0, 1), ("h", 10, 1, 10), ("h", 100, 0, 100), ("h", 105, 0, 1_000)],
    )
    spine = make_df(
        spark, "household_key string, as_of int", [("h", 100), ("h", 8), ("x", 8)]
    )
    features = with_history_features(spine, visits, last=-91, next=5)
    total_exprs = ["so_far.visits", "last.sales AS before", "next.sales AS after"]
    assert_rows_equal(
        features.selectExpr("as_of", "recency_days", *total_exprs),
        [(100, 0, 3, 110, 1_000), (8, None, 0, 0, 11), (8, None, 0, 0, 0)],
    )


def test_weekly_seasonality_uses_history_older_than_one_year(spark, tmp_path):
    def get_sales(day: int) -> int:
        return 100 if day <= 140 and day % 7 == 1 else 1

    source = write_tables(
        tmp_path,
        product=[{"product_id": "p", "department": "d"}],
        transaction_data=[
            {"product_id": "p", "day": day, "sales_value": get_sales(day)}
            for day in range(1, 561)
        ],
    )
    forecasts = department_sales_forecast(
        spark, source, horizon_days=2, held_out_days=0
    )
    peak, off_peak = forecasts.orderBy("day").collect()
    assert peak.forecast_sales > 2 * off_peak.forecast_sales
