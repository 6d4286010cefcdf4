"""Resumable end-to-end pipeline from raw pages to predictions."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matchframe.models.checkpoints import Checkpoints
from matchframe.models.evaluation import evaluate
from matchframe.models.regressor import CRAWLED_RECORDS, StatModel, fit_model
from matchframe.models.training import POINTS_OBJECTIVE
from matchframe.operators.cleaning import fill_zero
from matchframe.operators.lookups import get_player_lookups
from matchframe.operators.scaling import MinMaxScaler
from matchframe.operators.splits import train_test_split
from matchframe.schemas import FEATURES
from matchframe.sources import folders
from matchframe.sources.pages import box_scores_and_failures, read_partition
from matchframe.sources.tables import (
    read_table,
    compute_file_metadata_digest,
    write_table,
)

log = logging.getLogger(__name__)

_RECORD_KEYS = ["fetch_id", "pos"]


def pages_to_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten and normalize the box score pages, train the points network and score the player lookups.

    Each lookup is scored on that player's first record. The `flat`, `normalized` and `trained` stages
    each write a directory and then record a digest of the page files in it. A rerun with the same
    `output_dir` and pages skips completed stages and epochs; if the pages have changed, they are
    recomputed. The `flat/landed` table has one partition for flattened box scores and one for
    failed responses.
    """
    output_path = folders.resolve_output_folder(
        spark, output_dir, "pages_to_predictions"
    )
    flat_path, normalized_path, trained_path = (
        f"{output_path}/{stage}" for stage in ("flat", "normalized", "trained")
    )
    digest = compute_file_metadata_digest(spark, data_dir, "stat_pages")
    train = partial(_train, pages_digest=digest)
    stages = [
        (_flatten, data_dir, flat_path),
        (_normalize, flat_path, normalized_path),
        (train, normalized_path, trained_path),
    ]
    for run_stage, source, folder in stages:
        if folders.read_metadata(spark, folder) == digest:
            log.info("Keeping the finished stage %s", folder)
            continue
        folders.write_metadata(spark, folder, None)
        run_stage(spark, source, folder)
        folders.write_metadata(spark, folder, digest)

    df = spark.read.parquet(f"{normalized_path}/box_scores")
    lookups = get_player_lookups(read_table(spark, data_dir, "lookups"))
    predictions = StatModel.load(
        spark, f"{trained_path}/model", CRAWLED_RECORDS
    ).predict_players(df, lookups, _RECORD_KEYS)
    return predictions.selectExpr(
        "lookup_id", *_RECORD_KEYS, f"{POINTS_OBJECTIVE.target} AS target", "prediction"
    )


def _flatten(spark: SparkSession, source: str, folder: str) -> None:
    write_table(
        box_scores_and_failures(read_table(spark, source, "stat_pages")),
        f"{folder}/landed",
        ["part"],
    )


def _normalize(spark: SparkSession, source: str, folder: str) -> None:
    filled = fill_zero(
        read_partition(spark, f"{source}/landed", "box_scores"), FEATURES
    )
    scaler = MinMaxScaler.fit(filled, FEATURES)
    scaler.save(spark, f"{folder}/ranges")
    write_table(scaler.transform(filled), f"{folder}/box_scores")


def _train(spark: SparkSession, source: str, folder: str, pages_digest: str) -> None:
    df = train_test_split(spark.read.parquet(f"{source}/box_scores"), _RECORD_KEYS)
    checkpoints = Checkpoints(spark, f"{folder}/checkpoints", pages_digest)
    model = fit_model(
        df, _RECORD_KEYS, POINTS_OBJECTIVE, fit_scaler_on="all", checkpoints=checkpoints
    )
    model.save(spark, f"{folder}/model", CRAWLED_RECORDS)
    evaluate(df, _RECORD_KEYS, {POINTS_OBJECTIVE.target: model}, folder)
