"""Weights that balance control households against each campaign's targeted audience."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.pandas.types import to_arrow_schema

from basketlens.frames import collect_bounded
from basketlens.operators.dimensions import deduplicate_dimension
from basketlens.operators.joins import splittable_join
from basketlens.schemas import BIGINT, DOUBLE, TEXT, build_schema
from basketlens.sources.tables import Source, open_tables

BAND_COLUMNS = ["age_desc", "income_desc"]
MAX_CELLS = 100_000

CONTROL_WEIGHTS_SCHEMA = build_schema(
    campaign=TEXT,
    age_desc=TEXT,
    income_desc=TEXT,
    controls=BIGINT,
    targeted=BIGINT,
    weight=DOUBLE,
)


def balanced_control_weights(
    spark: SparkSession, source: Source, passes: int = 20
) -> DataFrame:
    """Weight each campaign's untargeted households to match its audience in age and income.

    Spark counts households per age and income cell, then raking runs per campaign on these small
    aggregates. Each pass scales the weights to the audience's marginals for age, then for income.
    """
    tables = open_tables(spark, source)
    households = deduplicate_dimension(
        tables["hh_demographic"], "household_key", *BAND_COLUMNS
    )
    cells = collect_bounded(
        households.groupBy(*BAND_COLUMNS).count(), MAX_CELLS, "demographic cells"
    )
    ages, incomes, population = ([cell[i] for cell in cells] for i in range(3))

    contacts = tables["campaign_table"].select("campaign", "household_key").distinct()
    audiences = (
        splittable_join(
            contacts, households.withColumn("known", lit(True)), "household_key"
        )
        .dropna(subset="campaign")
        .groupBy("campaign", *BAND_COLUMNS)
        .agg(count("known").alias("targeted"))
    )
    arrow_schema = to_arrow_schema(CONTROL_WEIGHTS_SCHEMA)

    def compute_weights(audience: pa.Table) -> pa.Table:
        rows = audience.to_pylist()
        targeted_by_cell = {
            (row["age_desc"], row["income_desc"]): row["targeted"] for row in rows
        }
        targeted = np.array(
            [targeted_by_cell.get(cell, 0) for cell in zip(ages, incomes)], int
        )
        controls = np.array(population, int) - targeted
        weights = _rake([ages, incomes], controls, targeted, passes)
        columns = [
            [rows[0]["campaign"]] * len(ages),
            ages,
            incomes,
            controls,
            targeted,
            weights,
        ]
        return pa.table(columns, schema=arrow_schema).filter(pa.array(controls > 0))

    return audiences.groupBy("campaign").applyInArrow(
        compute_weights, CONTROL_WEIGHTS_SCHEMA
    )


def _rake(
    margins: Sequence[list], controls: np.ndarray, targeted: np.ndarray, passes: int
) -> np.ndarray:
    """Run iterative proportional fitting, leaving bands with zero control weight unchanged."""
    encoded_margins = []
    for labels in margins:
        label_to_code = {
            label: code for code, label in enumerate(dict.fromkeys(labels))
        }
        encoded_margins.append(
            np.array([label_to_code[label] for label in labels], int)
        )
    weights = np.ones(len(controls))
    for codes in encoded_margins * passes:
        target = np.bincount(codes, targeted)
        current = np.bincount(codes, weights * controls)
        weights *= np.divide(
            target, current, out=np.ones(len(current)), where=current > 0
        )[codes]
    return weights
