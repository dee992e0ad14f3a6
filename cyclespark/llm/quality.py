"""Classify document quality by co-training (Blum and Mitchell, 1998).

One classifier uses content features and the other uses page metadata (``quality_views``). In each
round both score all unlabelled documents, and each one's most confident predictions become
pseudo-labels for the other. Finally, each view is calibrated on out-of-fold predictions for the
labelled documents, and the two are combined into one probability.

The text is scanned once. All rounds run on a narrow feature table, which is not shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    exp,
    lit,
    make_valid_utf8,
    pmod,
    when,
    xxhash64,
)

from cyclespark.llm.batches import limit_text_batch_size
from cyclespark.llm.joins import drop_rejected
from cyclespark.llm.linear import fit_logistic, margins
from cyclespark.llm.quality_views import (
    CATEGORY_BUCKETS,
    CONTENT_MEASURES,
    PAGE_MEASURES,
    FeatureView,
    measure,
)
from cyclespark.llm.sampling import sample_by_hash
from cyclespark.sources.folders import materialize

NUM_FOLDS = 4


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("source", "lang"),
    rounds: int = 3,
    per_round: int = 1_000,
    confidence: float = 0.9,
    max_labelled: int = 20_000,
) -> DataFrame:
    """Score the quality of each document.

    Returns one row per document with ``doc_id``, ``content_score``, ``metadata_score``, ``score``,
    ``kept`` and ``text_hash``. Scores are probabilities of good quality, and ``kept`` is true when
    ``score`` is at least 0.5. ``text_hash`` distinguishes rows with duplicate or null ids.

    ``documents`` has ``doc_id``, ``text`` and the metadata columns named in ``categories``;
    ``labels`` has ``doc_id`` and ``quality``, which is 1 for good. The classifiers are trained on
    at most ``max_labelled`` labelled documents, plus up to ``per_round`` additional pseudo-labels
    per round that meet the ``confidence`` threshold. All other documents form the unlabelled pool.

    Null or blank text scores 0, and null is treated as a separate category. Null labels are
    ignored, and conflicting labels resolve to the lower one. If the labels do not cover both
    classes, no model is trained and all non-blank documents are kept. Duplicate rows are
    preserved, extra columns are ignored, and empty input gives an empty result.
    """
    limit_text_batch_size(documents.sparkSession)
    views = [
        FeatureView("content", CONTENT_MEASURES),
        FeatureView("metadata", PAGE_MEASURES, len(categories)),
    ]
    features_df = materialize(
        _extract_features(documents, labels, categories, max_labelled), "measures"
    )
    non_blank_df = features_df.filter("NOT blank")
    labelled = (
        non_blank_df.filter("label IS NOT NULL")
        .orderBy("lot")
        .limit(max_labelled)
        .toArrow()
    )
    targets = labelled["label"].to_numpy()

    if len(np.unique(targets)) < 2:
        log_odds = [lit(0.0)] * 3
    else:
        unlabelled_df = non_blank_df.filter("label IS NULL")
        pseudo_labels = [labelled[:0], labelled[:0]]
        for round_index in range(rounds):
            models = [
                _fit_view(view, labelled, pseudo)
                for view, pseudo in zip(views, pseudo_labels)
            ]
            quota = min(per_round, len(labelled)) * (round_index + 1)
            pseudo_labels = _select_pseudo_labels(
                unlabelled_df, views, models, quota, targets.mean(), confidence
            )[::-1]
        log_odds = _calibrated_log_odds(views, labelled, pseudo_labels)

    score_names = ["content_score", "metadata_score", "score"]
    scores = [when(col("blank"), 0.0).otherwise(1 / (1 + exp(-z))) for z in log_odds]
    return features_df.withColumns(dict(zip(score_names, scores))).select(
        "doc_id", *score_names, (col("score") >= 0.5).alias("kept"), "text_hash"
    )


def drop_low_quality(documents: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Drop the rows that ``score_quality`` rejects with these options, preserving all columns.

    Rows with the same id and text are all dropped if any of them is rejected.
    """
    return drop_rejected(
        documents, score_quality(documents, labels, **options).filter("NOT kept")
    )


def _extract_features(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_labelled: int,
) -> DataFrame:
    """Return each document's feature views, ``label`` if sampled, and tie-breaking hash ``lot``."""
    deduped_labels_df = (
        labels.filter(col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.min(col("quality").cast("boolean")).cast("int").alias("label"))
    )
    sampled_labels_df = sample_by_hash(
        deduped_labels_df, xxhash64("doc_id"), max_labelled, deduped_labels_df.count()
    )
    features_udf = arrow_udf(measure, "content array<float>, page array<float>")
    buckets = [pmod(xxhash64(lit(name), name), CATEGORY_BUCKETS) for name in categories]
    return (
        documents.select(
            "doc_id",
            xxhash64("doc_id", "text").alias("lot"),
            xxhash64("text").alias("text_hash"),
            coalesce(~col("text").rlike(r"\S"), lit(True)).alias("blank"),
            array(*buckets).cast("array<float>").alias("buckets"),
            features_udf(make_valid_utf8("text")).alias("measures"),
        )
        .join(broadcast(sampled_labels_df), "doc_id", "left")
        .withColumn("metadata", concat("measures.page", "buckets"))
        .select(
            "doc_id",
            "lot",
            "text_hash",
            "blank",
            "measures.content",
            "metadata",
            "label",
        )
    )


def _fit_view(view: FeatureView, *examples: pa.Table) -> np.ndarray:
    features = np.vstack([view.features(table[view.column]) for table in examples])
    return fit_logistic(
        features, np.concatenate([table["label"].to_numpy() for table in examples])
    )


def _log_odds(view: FeatureView, model: np.ndarray) -> Column:
    margin_udf = arrow_udf(
        lambda arrays: pa.array(margins(view.features(arrays), model)), "double"
    )
    return margin_udf(view.column)


def _select_pseudo_labels(
    unlabelled_df: DataFrame,
    views: list[FeatureView],
    models: list[np.ndarray],
    quota: int,
    positive_rate: float,
    confidence: float,
) -> list[pa.Table]:
    """Select each view's most confident predictions, following the labelled class distribution.

    Pseudo-labels are reselected from scratch every round, so early errors do not persist.
    """
    candidate_dfs = [
        unlabelled_df.withColumns({"label": lit(label), "view": lit(view.column)})
        .withColumn("sureness", _log_odds(view, model) * (2 * label - 1))
        .orderBy(F.round("sureness", 6).desc(), "lot")
        .limit(math.ceil(quota * class_fraction))
        for view, model in zip(views, models)
        for label, class_fraction in enumerate([1 - positive_rate, positive_rate])
    ]
    candidates = reduce(lambda acc, df: acc.union(df), candidate_dfs).toArrow()
    is_confident = pc.field("sureness") >= math.log(confidence / (1 - confidence))
    return [
        candidates.filter(is_confident & (pc.field("view") == view.column))
        for view in views
    ]


def _calibrated_log_odds(
    views: list[FeatureView], labelled: pa.Table, pseudo_labels: list[pa.Table]
) -> list[Column]:
    """Return the Platt-scaled log-odds of each view, followed by their weighted combination.

    Both stages are fitted on out-of-fold margins. They are regularised towards identity scaling
    and a simple average, so they fall back to those when labels are scarce.
    """
    targets = labelled["label"].to_numpy()
    folds = np.argsort(np.argsort(targets, kind="stable")) % NUM_FOLDS
    columns = []
    oof_log_odds = np.zeros((len(labelled), len(views)))
    for view_index, (view, pseudo) in enumerate(zip(views, pseudo_labels)):
        features = view.features(labelled[view.column])
        oof_margins = np.zeros((len(labelled), 1))
        for fold in range(NUM_FOLDS):
            model = _fit_view(view, labelled.filter(folds != fold), pseudo)
            oof_margins[folds == fold, 0] = margins(features[folds == fold], model)
        calibrator = fit_logistic(oof_margins, targets, prior=np.array([1.0, 0.0]))
        oof_log_odds[:, view_index] = margins(oof_margins, calibrator)
        slope, intercept = calibrator.tolist()
        columns.append(
            slope * _log_odds(view, _fit_view(view, labelled, pseudo)) + intercept
        )
    *weights, intercept = fit_logistic(
        oof_log_odds, targets, prior=np.array([0.5, 0.5, 0.0])
    ).tolist()
    return [
        *columns,
        sum(weight * column for weight, column in zip(weights, columns)) + intercept,
    ]
