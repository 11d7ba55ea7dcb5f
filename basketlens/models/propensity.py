"""Household propensity models for coupon redemption, churn and presence of children."""

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    isnotnull,
    lit,
    log1p,
    log2,
    pmod,
    sequence,
    when,
    xxhash64,
)

from basketlens.frames import union_all
from basketlens.models.classifier import Classifier, assemble_features
from basketlens.models.features import (
    HISTORY_FEATURES,
    compute_purchase_mix,
    with_history_features,
)
from basketlens.operators.attribution import get_contact_responses
from basketlens.operators.campaigns import get_campaign_spans, get_offered_products
from basketlens.operators.dimensions import with_demographics
from basketlens.operators.joins import splittable_join
from basketlens.operators.visits import aggregate_household_visits
from basketlens.session import run_concurrently
from basketlens.sources.storage import materialize
from basketlens.sources.tables import Source, open_tables, read_lines

# Values of kid_category_desc that determine the has_children label.
WITH_CHILDREN = ["1", "2", "3+"]
WITHOUT_CHILDREN = "0"

COMMODITY_HASH_BUCKETS = 8_192
LAPSE_SNAPSHOTS = 6


def campaign_response_model(
    spark: SparkSession, source: Source, split_day: int = 500
) -> DataFrame:
    """Score the contacts of campaigns that start on or after ``split_day``.

    The model is trained on campaigns that ended before that day. Features are the campaign's
    duration and product count, and the household's visit history before the campaign began.
    ``responded`` is the actual outcome, for evaluation. Campaigns without coupons score 0.
    """
    tables = open_tables(spark, source)
    product_counts = get_offered_products(tables["coupon"]).groupBy("campaign").count()
    campaigns = (
        get_campaign_spans(tables["campaign_desc"])
        .join(product_counts, "campaign", "left")
        .filter((col("last_day") < split_day) | (col("first_day") >= split_day))
        .select(
            "campaign",
            (col("last_day") < split_day).alias("finished"),
            (col("first_day").cast("long") - 1).alias("as_of"),
            log1p(col("last_day").cast("long") - col("first_day")).alias("log_days"),
            log1p(coalesce("count", lit(0))).alias("log_products"),
        )
    )
    contacts = splittable_join(
        get_contact_responses(tables), campaigns, "campaign", how="inner"
    )
    features_df = with_history_features(
        contacts, aggregate_household_visits(tables["transaction_data"])
    )
    examples = assemble_features(
        materialize(features_df, "contacts"),
        [*HISTORY_FEATURES, "log_days", "log_products"],
    )

    has_coupons = col("log_products") > 0
    model = Classifier.fit(examples.filter(col("finished") & has_coupons), "answered")
    return model.score(examples.filter(~col("finished"))).select(
        "campaign",
        "household_key",
        col("answered").alias("responded"),
        when(has_coupons, col("probability")).otherwise(0.0).alias("probability"),
    )


def household_lapse_model(
    spark: SparkSession, source: Source, away_days: int = 56, held_out_days: int = 56
) -> DataFrame:
    """Score each household's churn risk, defined as no visits in the ``away_days`` after a cutoff.

    The cutoff is ``held_out_days`` before the end of the data; pass 0 to score future weeks.
    The model is trained on earlier snapshots whose labels were fully observed by the cutoff.
    ``lapsed`` is the actual outcome, for evaluation, and is null until fully observed.
    """
    visits = materialize(
        aggregate_household_visits(read_lines(spark, source)), "visits"
    )
    cutoff = visits.agg(F.max("day").cast("long") - held_out_days).scalar()
    snapshots = (
        visits.select("household_key")
        .distinct()
        .withColumn("steps_back", explode(sequence(lit(0), lit(LAPSE_SNAPSHOTS))))
        .withColumn("as_of", cutoff - col("steps_back") * away_days)
    )
    features_df = with_history_features(snapshots, visits, ahead=away_days)
    features_df = features_df.withColumn("lapsed", col("ahead.visits") == 0)
    examples = assemble_features(
        materialize(features_df.dropna(subset="recency_days"), "snapshots"),
        HISTORY_FEATURES,
    )

    model = Classifier.fit(examples.filter(col("steps_back") > 0), "lapsed")
    outcome = when(lit(held_out_days >= away_days), col("lapsed")).alias("lapsed")
    return model.score(examples.filter(col("steps_back") == 0)).select(
        "household_key", col("recency_days").cast("int"), outcome, "probability"
    )


def infer_household_children(
    spark: SparkSession, source: Source, folds: int = 3
) -> DataFrame:
    """Predict whether each household has children from the commodities it buys.

    Households are hashed by key into ``folds``. To prevent label leakage, each fold is scored by
    a model trained on the labeled households in the other folds.
    """
    tables = open_tables(spark, source)
    lines = tables["transaction_data"]
    # Repeat each commodity floor(log2(lines)) + 1 times to keep per-household arrays small.
    tokens = array_repeat("commodity_desc", (log2("lines") + 1).cast("int"))
    household_tokens = (
        compute_purchase_mix(lines, tables["product"], "commodity_desc")
        .groupBy("household_key")
        .agg(flatten(collect_list(tokens)).alias("commodities"))
    )
    household_keys = lines.select("household_key").dropna().distinct()
    households = with_demographics(
        household_keys.join(household_tokens, "household_key", "left"),
        tables["hh_demographic"],
        "kid_category_desc",
    )
    kid_category = col("kid_category_desc")
    has_children = when(kid_category.isin(WITH_CHILDREN), True).when(
        kid_category == WITHOUT_CHILDREN, False
    )
    examples = households.select(
        "household_key",
        has_children.alias("has_children"),
        pmod(xxhash64("household_key"), lit(folds)).alias("fold"),
        coalesce("commodities", array()).alias("commodities"),
    )
    hashing_tf = HashingTF(
        numFeatures=COMMODITY_HASH_BUCKETS, inputCol="commodities", outputCol="counts"
    )
    normalizer = Normalizer(inputCol="counts", outputCol="features")
    examples = normalizer.transform(hashing_tf.transform(examples)).drop(
        "commodities", "counts"
    )
    examples = materialize(examples, "household-commodities")

    def score_fold(fold: int) -> DataFrame:
        train_df = examples.filter((col("fold") != fold) & isnotnull("has_children"))
        model = Classifier.fit(train_df, "has_children", penalty=1.0)
        return model.score(examples.filter(col("fold") == fold)).drop("fold")

    return union_all(run_concurrently(spark, score_fold, range(folds)))
