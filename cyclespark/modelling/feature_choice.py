"""Select a forecast horizon and a feature set for each economy from the screening results.

The top-ranked series tend to be redundant with each other. A feature set therefore first takes the
best series of each sector that an economy reports, then fills the remaining slots by overall rank.
Series are ranked by a weighted average of their mean and worst-fold scores, since the mean alone
overrates a series that only performs well in some periods.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    create_map,
    desc,
    least,
    lit,
    row_number,
    try_element_at,
    when,
)

from cyclespark.functions.numbers import ratio_or_zero
from cyclespark.modelling.screening import RANKING_KEY, RANKING_DECIMALS
from cyclespark.schemas import ECONOMY_KEY

FEATURE_SET_SIZE = 6
WORST_FOLD_WEIGHT = 0.25
SECTORS = ("credit", "activity", "labor", "production")
# Fallback sectors for series that have no dashboard group because event studies exclude them.
UNGROUPED_SECTORS = {"ACTIVITY": "activity", "OUTPUT": "activity", "PAYROLL": "labor"}


def select_features(
    results: DataFrame,
    groups: DataFrame,
    size: int = FEATURE_SET_SIZE,
    skill_kept: float = 0.8,
    sectors: Sequence[str] = SECTORS,
    fallback_groups: Mapping[str, str] = UNGROUPED_SECTORS,
) -> DataFrame:
    """Return one row per economy and selected feature, at that economy's selected horizon.

    A longer horizon has more positive months, which inflates average precision. Horizons are
    therefore compared by ``skill``: the score rescaled so that 0 is random and 1 is perfect.
    To trade some skill for lead time, the longest horizon whose feature set retains ``skill_kept``
    of the best set's mean skill is selected, among the horizons that cover the most sectors.

    Args:
        results: Output of ``screening.screen``. An economy with no scores gets no features.
        groups: Lookup table with the ``group_name`` of each series code.
        size: Number of features per set, if enough series cover a sector or beat the baseline.
        skill_kept: Minimum fraction of the best skill that a longer horizon must retain.
        sectors: Groups that a feature set should cover.
        fallback_groups: Group names for series codes missing from ``groups``.
    """
    fallback_map = create_map(*map(lit, chain.from_iterable(fallback_groups.items())))
    group_name = coalesce("group_name", try_element_at(fallback_map, "indicator_code"))
    skill = ratio_or_zero(col("mean_pr_auc") - col("chance"), 1 - col("chance"))
    candidates = (
        results.filter(col("mean_pr_auc").isNotNull())
        .join(groups, "indicator_code", "left")
        .withColumns({"group_name": group_name, "skill": skill})
        .withColumn(
            "sector", when(col("group_name").isin(list(sectors)), col("group_name"))
        )
    )

    score = (1 - WORST_FOLD_WEIGHT) * col("mean_pr_auc") + WORST_FOLD_WEIGHT * col(
        "min_pr_auc"
    )
    beats_baseline = F.round("skill", RANKING_DECIMALS) > 0
    rank_order = [
        beats_baseline.desc(),
        F.round(score, RANKING_DECIMALS).desc(),
        "indicator_code",
    ]

    # Only the top `size` series per sector can be selected, and Spark applies this limit per task.
    sector_window = Window.partitionBy(*RANKING_KEY, "sector").orderBy(*rank_order)
    shortlist = (
        candidates.withColumn("sector_rank", row_number().over(sector_window))
        .filter(col("sector_rank") <= size)
        .withColumn("covers", col("sector").isNotNull() & (col("sector_rank") == 1))
        .filter(col("covers") | beats_baseline)
        .repartition(*ECONOMY_KEY)
    )

    horizon_window = Window.partitionBy(*RANKING_KEY)
    economy_window = Window.partitionBy(*ECONOMY_KEY)
    feature_sets = (
        shortlist.withColumn(
            "pick",
            row_number().over(horizon_window.orderBy(desc("covers"), *rank_order)),
        )
        .filter(col("pick") <= size)
        .withColumns(
            {
                "sectors_covered": count_if("covers").over(horizon_window).cast("int"),
                "set_skill": F.round(
                    avg("skill").over(horizon_window), RANKING_DECIMALS
                ),
            }
        )
    )
    best_skill = col("best_skill")
    return (
        feature_sets.withColumn(
            "most_covered", F.max("sectors_covered").over(economy_window)
        )
        .filter(col("sectors_covered") == col("most_covered"))
        .withColumn("best_skill", F.max("set_skill").over(economy_window))
        .filter(col("set_skill") >= least(best_skill, best_skill * skill_kept))
        .withColumn("longest", F.max("horizon").over(economy_window))
        .filter(col("horizon") == col("longest"))
        .select(
            *RANKING_KEY,
            row_number()
            .over(horizon_window.orderBy(*rank_order))
            .alias("feature_rank"),
            "indicator_code",
            "group_name",
            when(col("covers"), "sector").otherwise("leader").alias("chosen_as"),
            "mean_pr_auc",
            "min_pr_auc",
            "skill",
            "set_skill",
            "sectors_covered",
        )
    )
