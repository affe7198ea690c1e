"""Predict each fund's sector from its measures, mainly for funds with no reported sector."""

import logging

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotalake.checkpoints import materialize
from cotalake.schemas import FUNDS

logger = logging.getLogger(__name__)

# Hold out one in this many labelled funds, selected deterministically by ticker hash.
HOLDOUT_MODULUS = 5

# Fill value for all-null measures. It sorts below any real value so trees can split on missingness.
_MISSING_SENTINEL = -1e300


def predict_sectors(snapshots: DataFrame) -> DataFrame:
    """Return each fund's ``known_sector``, ``predicted_sector`` and ``held_out`` flag.

    Trains a random forest on the mean measures of labelled funds outside the holdout set, and logs
    its holdout accuracy.
    """
    funds = materialize(_build_fund_features(snapshots))
    training = funds.where(F.col("known_sector").isNotNull() & ~F.col("held_out"))
    if training.isEmpty():
        predictions = funds.withColumn("predicted_sector", F.lit(None).cast("string"))
    else:
        indexer = StringIndexer(inputCol="known_sector", outputCol="label").fit(
            training
        )
        assembler = VectorAssembler(
            inputCols=list(FUNDS.measures), outputCol="features"
        )
        model = RandomForestClassifier(numTrees=40, maxDepth=8, seed=0).fit(
            assembler.transform(indexer.transform(training))
        )
        predictions = model.transform(assembler.transform(funds)).withColumn(
            "predicted_sector",
            F.get(F.lit(indexer.labels), F.col("prediction").cast("int")),
        )
    result = materialize(
        predictions.select("papel", "known_sector", "predicted_sector", "held_out")
    )
    n_funds, accuracy = compute_holdout_accuracy(result)
    logger.info("sector accuracy on %d held-out funds: %s", n_funds, accuracy)
    return result


def compute_holdout_accuracy(predictions: DataFrame) -> tuple[int, float | None]:
    """The number of held-out funds, and the share of them that was predicted right."""
    is_correct = (F.col("predicted_sector") == F.col("known_sector")).cast("double")
    return tuple(
        predictions.where("held_out").agg(F.count("*"), F.avg(is_correct)).first()
    )


def _build_fund_features(snapshots: DataFrame) -> DataFrame:
    """Compute each fund's most frequent non-empty sector and mean measures in a single scan."""
    per_sector = snapshots.groupBy("papel", "segmento").agg(
        F.count("*").alias("n_rows"),
        *(F.sum(name).alias(name) for name in FUNDS.measures),
        *(F.count(name).alias(f"n_{name}") for name in FUNDS.measures),
    )
    sector_sort_key = F.when(
        F.col("segmento") != "", F.struct(-F.col("n_rows"), "segmento")
    )
    funds = per_sector.groupBy("papel").agg(
        F.min(sector_sort_key)["segmento"].alias("known_sector"),
        *(
            F.try_divide(F.sum(name), F.sum(f"n_{name}")).alias(name)
            for name in FUNDS.measures
        ),
    )
    in_holdout_bucket = F.pmod(F.xxhash64("papel"), F.lit(HOLDOUT_MODULUS)) == 0
    return funds.fillna(_MISSING_SENTINEL, subset=list(FUNDS.measures)).withColumn(
        "held_out", F.col("known_sector").isNotNull() & in_holdout_bucket
    )
