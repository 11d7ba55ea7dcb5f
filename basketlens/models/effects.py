"""Causal effect estimates for campaigns, adjusted for selection bias in targeting.

Targeting was not randomized, so these estimates are valid only to the extent that purchase history
and demographics explain who was targeted.
"""

from itertools import compress

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    expm1,
    expr,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    regr_intercept,
    regr_slope,
    size,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from basketlens.frames import create_empty_df, collect_bounded, union_all
from basketlens.functions.coupons import line_total_aggs
from basketlens.functions.money import to_dollars
from basketlens.models.classifier import Classifier, assemble_features
from basketlens.models.features import HISTORY_FEATURES, with_history_features
from basketlens.models.weighting import BAND_COLUMNS
from basketlens.operators.campaigns import (
    get_campaign_spans,
    get_campaign_contacts,
    get_offered_products,
)
from basketlens.operators.dimensions import (
    deduplicate_dimension,
    get_campaign_types,
    with_demographics,
)
from basketlens.operators.joins import flag_members, splittable_join
from basketlens.operators.visits import aggregate_household_visits
from basketlens.schemas import BOOLEAN, DOUBLE, TEXT, build_schema
from basketlens.session import run_concurrently
from basketlens.sources.storage import materialize
from basketlens.sources.tables import Source, Tables, open_tables

MAX_CAMPAIGN_TYPES = 100
UPLIFT_DAYS = 28
BAND_HASH_BUCKETS = 256
# Use fixed-window features only: cumulative counts drift between training and scoring.
UPLIFT_FEATURES = ["usual_spend", "log_visits_91", "log_coupon_lines_91", "log_recency"]
UPLIFT_SCHEMA = build_schema(
    household_key=TEXT,
    description=TEXT,
    usual_spend=DOUBLE,
    offer_fit=DOUBLE,
    extra_spend=DOUBLE,
    worth_mailing=BOOLEAN,
)


def _get_distinct_households(tables: Tables) -> DataFrame:
    return tables["transaction_data"].select("household_key").dropna().distinct()


def _build_campaign_panel(tables: Tables, visits: DataFrame) -> DataFrame:
    """Build one row per campaign and household with any purchase, including lapsed and new ones.

    Each row has history features as of the campaign start, the ``targeted`` flag, the
    ``propensity`` score, and spend ``during`` the campaign's observed ``days`` and in an equally
    long period ``before``. Both spend columns are null if the campaign starts after the data ends.
    """
    last_observed_day = least("last_day", visits.agg(F.max("day")).scalar())
    calendar = (
        get_campaign_spans(tables["campaign_desc"])
        .join(get_campaign_types(tables["campaign_desc"]), "campaign")
        .withColumn("as_of", col("first_day").cast("long") - 1)
        .withColumn("days", greatest(last_observed_day - col("as_of"), lit(0)))
        .agg(collect_list(struct("campaign", "description", "as_of", "days")))
    )
    pairs = _get_distinct_households(tables).withColumn("calendar", calendar.scalar())
    pairs = pairs.select("household_key", inline("calendar"))
    labeled_pairs = flag_members(
        pairs, get_campaign_contacts(tables["campaign_table"]), "targeted"
    )

    days = col("days")
    features_df = with_history_features(
        labeled_pairs, visits, before=-days, during=days
    ).withColumns(
        {
            name: when(days > 0, to_dollars(f"{name}.sales"))
            for name in ("before", "during")
        }
    )
    panel = materialize(
        with_demographics(features_df, tables["hh_demographic"], *BAND_COLUMNS), "panel"
    )
    examples = assemble_features(panel, HISTORY_FEATURES, ["campaign", *BAND_COLUMNS])
    scored = Classifier.fit(examples, "targeted", penalty=0.001).score(examples)
    return materialize(
        scored.withColumnRenamed("probability", "propensity"), "scored-panel"
    )


def _weighted_mean(value: Column, weight: Column) -> Column:
    return try_divide(F.sum(value * weight), F.sum(weight))


def _group_summary(in_group: Column, weight: Column) -> Column:
    """Aggregate group size, mean prior spend, and mean change with its squared standard error."""
    weight = when(in_group, weight)
    change = when(in_group, col("during") - col("before"))
    variance = coalesce(var_samp(change), lit(0.0))
    return struct(
        count_if(in_group).alias("size"),
        avg(when(in_group, col("before"))).alias("raw_before"),
        _weighted_mean(col("before"), weight).alias("before"),
        _weighted_mean(change, weight).alias("change"),
        try_divide(variance * F.sum(weight**2), F.sum(weight) ** 2).alias(
            "squared_error"
        ),
    )


def matched_control_lift(
    spark: SparkSession, source: Source, strata: int = 5
) -> DataFrame:
    """Estimate each campaign's effect on the spend of the households it targeted.

    Households are split into ``strata`` by propensity score and compared within each stratum,
    with controls weighted by their odds of being targeted. ``lift`` is the
    difference-in-differences in spend between targeted and control households, and ``std_error``
    is its standard error. ``raw_gap_before`` and ``matched_gap_before`` are the pre-campaign spend
    differences between the groups, without and with matching.
    """
    tables = open_tables(spark, source)
    visits = materialize(
        aggregate_household_visits(tables["transaction_data"]), "visits"
    )
    panel = _build_campaign_panel(tables, visits)

    quantile_levels = [i / strata for i in range(1, strata)]
    quantiles = percentile_approx(
        when(col("targeted"), col("propensity")), quantile_levels
    )
    boundaries = panel.groupBy("campaign").agg(quantiles.alias("cuts"))
    stratum = size(F.filter("cuts", lambda bound: bound < col("propensity"))).alias(
        "stratum"
    )

    odds = try_divide("propensity", 1 - col("propensity"))
    stratum_stats = (
        splittable_join(panel, boundaries, "campaign")
        .groupBy("campaign", stratum)
        .agg(
            _group_summary(col("targeted"), lit(1.0)).alias("mailed"),
            _group_summary(~col("targeted"), odds).alias("control"),
        )
        .withColumn(
            "matched", when(col("control.size") > 0, col("mailed.size")).otherwise(0)
        )
    )

    def mean(value_col: str, weight_col: str) -> Column:
        return _weighted_mean(col(value_col), col(weight_col))

    def matched_gap(measure: str) -> Column:
        return mean(f"mailed.{measure}", "matched") - mean(
            f"control.{measure}", "matched"
        )

    weighted_variance = expr(
        "(mailed.squared_error + control.squared_error) * matched * matched"
    )
    raw_gap = mean("mailed.raw_before", "mailed.size") - mean(
        "control.raw_before", "control.size"
    )
    return stratum_stats.groupBy("campaign").agg(
        F.sum("mailed.size").alias("targeted"),
        F.sum("control.size").alias("controls"),
        F.sum("matched").alias("matched_targeted"),
        raw_gap.alias("raw_gap_before"),
        matched_gap("before").alias("matched_gap_before"),
        matched_gap("change").alias("lift"),
        try_divide(sqrt(F.sum(weighted_variance)), F.sum("matched")).alias("std_error"),
    )


def _zero_constant_features(df: DataFrame, feature_cols: list[str]) -> DataFrame:
    """Set constant ``feature_cols`` to 0 so that a regression gives them no weight.

    Rounding error can give a nonzero constant a tiny variance, and scaling by it breaks the fit.
    """
    is_constant = df.agg(*(F.min(name) == F.max(name) for name in feature_cols)).first()
    return df.withColumns(
        {name: lit(0.0) for name in compress(feature_cols, is_constant)}
    )


def _with_expected_spend(panel: DataFrame) -> DataFrame:
    """Add ``expected``: ``spend`` predicted from history, seasonally calibrated per campaign."""
    feature_cols = ["usual_spend", "propensity", *HISTORY_FEATURES]
    regression = LinearRegression(labelCol="spend", weightCol="days", regParam=0.01)
    model = regression.fit(
        assemble_features(_zero_constant_features(panel, feature_cols), feature_cols)
    )
    predictions = model.transform(assemble_features(panel, feature_cols)).drop(
        "features"
    )
    calibration = predictions.groupBy("campaign").agg(
        coalesce(regr_slope("spend", "prediction"), lit(0.0)).alias("slope"),
        coalesce(regr_intercept("spend", "prediction"), avg("spend")).alias(
            "intercept"
        ),
    )
    joined = splittable_join(
        predictions, materialize(calibration, "seasons"), "campaign"
    )
    return joined.withColumn("expected", expr("intercept + slope * prediction"))


def _visits_with_offers(tables: Tables, campaign_types: list[str]) -> DataFrame:
    """Aggregate visits, adding ``offered_<i>``: the line items campaign type ``i`` could cover.

    Each line item is weighted by the share of its commodity's products that the campaign type has
    had coupons for.
    """
    products = deduplicate_dimension(tables["product"], "product_id", "commodity_desc")
    offers = splittable_join(
        get_offered_products(tables["coupon"]),
        get_campaign_types(tables["campaign_desc"]),
        "campaign",
    )
    types_by_product = offers.groupBy("product_id").agg(
        collect_set("description").alias("types")
    )
    offered_cols = [f"offered_{i}" for i in range(len(campaign_types))]
    coverage_aggs = (
        (count_if(array_contains("types", campaign_type)) / count("*")).alias(name)
        for name, campaign_type in zip(offered_cols, campaign_types)
    )
    coverage = (
        products.join(types_by_product, "product_id", "left")
        .groupBy("commodity_desc")
        .agg(*coverage_aggs)
    )
    product_coverage = splittable_join(products, coverage, "commodity_desc")
    return (
        splittable_join(tables["transaction_data"], product_coverage, "product_id")
        .dropna(subset=["household_key", "day"])
        .groupBy("household_key", "day")
        .agg(*line_total_aggs(), *(F.sum(name).alias(name) for name in offered_cols))
    )


def _residualize(panel: DataFrame) -> DataFrame:
    """Add the R-learner's ``label`` and ``weight``.

    Households whose treatment assignment was almost fully predictable get near-zero weight. Longer
    campaigns measure the spend rate more precisely, so their rows get more weight.
    """
    treatment_residual = col("targeted").cast("double") - col("propensity")
    label = coalesce(
        try_divide(col("spend") - col("expected"), treatment_residual), lit(0.0)
    )
    weight = treatment_residual**2 * col("days")
    return _with_expected_spend(panel).withColumns({"label": label, "weight": weight})


def household_uplift_model(
    spark: SparkSession, source: Source, margin: float = 0.25, mailing_cost: float = 0.5
) -> DataFrame:
    """Predict ``extra_spend`` over the next four weeks for each household and campaign type.

    Uses an R-learner (Nie and Wager, 2021): spend residuals are regressed on treatment residuals,
    both conditional on history, with one model per campaign type. The effect varies with recent
    purchases, demographics and ``offer_fit``, the share of the household's past line items that
    the type's coupons could cover. A household is ``worth_mailing`` if the ``margin`` on its
    incremental spend exceeds ``mailing_cost``. ``extra_spend`` and ``worth_mailing`` are null
    unless the type has been observed with both targeted and untargeted households.
    """
    tables = open_tables(spark, source)
    valid_campaigns = tables["campaign_desc"].dropna(subset=["campaign", "description"])
    type_rows = collect_bounded(
        valid_campaigns.select("description").distinct(), MAX_CAMPAIGN_TYPES, "types"
    )
    campaign_types = sorted(row.description for row in type_rows)
    if not campaign_types:
        return create_empty_df(spark, UPLIFT_SCHEMA)

    visits = materialize(_visits_with_offers(tables, campaign_types), "visits")
    baseline_spend = expm1("log_sales_91") * UPLIFT_DAYS / 91
    panel = (
        _build_campaign_panel(tables, visits)
        .filter(col("days") > 0)
        .withColumn("usual_spend", baseline_spend)
        .withColumn("spend", col("during") * UPLIFT_DAYS / col("days"))
    )
    arm_counts = dict(
        panel.groupBy("description").agg(count_distinct("targeted")).collect()
    )
    residuals = _residualize(panel) if 2 in arm_counts.values() else None

    households = _get_distinct_households(tables).withColumn(
        "as_of", visits.agg(F.max("day")).scalar()
    )
    households = with_history_features(households, visits).withColumn(
        "usual_spend", baseline_spend
    )
    households = with_demographics(households, tables["hh_demographic"], *BAND_COLUMNS)
    households = materialize(households, "households")

    def score_campaign_type(campaign_type: str) -> DataFrame:
        offered_col = f"so_far.offered_{campaign_types.index(campaign_type)}"
        offer_fit = coalesce(try_divide(offered_col, "so_far.line_count"), lit(0.0))
        feature_cols = [*UPLIFT_FEATURES, "offer_fit"]
        scoring_df = assemble_features(
            households.withColumn("offer_fit", offer_fit),
            feature_cols,
            BAND_COLUMNS,
            BAND_HASH_BUCKETS,
        )

        if arm_counts.get(campaign_type) == 2:
            type_residuals = residuals.filter(col("description") == campaign_type)
            train_df = _zero_constant_features(
                type_residuals.withColumn("offer_fit", offer_fit), feature_cols
            )
            regression = LinearRegression(
                weightCol="weight", regParam=1.0, predictionCol="effect"
            )
            model = regression.fit(
                assemble_features(
                    train_df, feature_cols, BAND_COLUMNS, BAND_HASH_BUCKETS
                )
            )
            scored = model.transform(scoring_df)
        else:
            scored = scoring_df.withColumn("effect", lit(None).cast("double"))
        return scored.select(
            "household_key",
            lit(campaign_type).alias("description"),
            "usual_spend",
            "offer_fit",
            col("effect").alias("extra_spend"),
            (col("effect") * margin > mailing_cost).alias("worth_mailing"),
        )

    return union_all(run_concurrently(spark, score_campaign_type, campaign_types))
