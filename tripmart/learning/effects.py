"""An additive model over categorical features: an intercept plus one learned effect per grouping."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tripmart.functions.expressions import literal, named_columns, with_columns
from tripmart.operators.joins import broadcast_if_small, null_safe_join
from tripmart.sources.scratch import materialize

Grouping = Sequence[str]


@dataclass(frozen=True)
class EffectModel:
    """An intercept and one lookup table per grouping, containing its key columns and ``effect``."""

    base: float
    effects: tuple[DataFrame, ...] = ()

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. Null is its own category; unseen categories contribute 0."""
        terms = {f"_effect_{i}": table for i, table in enumerate(self.effects)}
        for term, table in terms.items():
            effect_lookup = broadcast_if_small(table.withColumnRenamed("effect", term))
            df = null_safe_join(df, effect_lookup, table.columns[:-1], "left")
        prediction = " + ".join(
            [literal(self.base), *(f"coalesce({term}, 0)" for term in terms)]
        )
        return with_columns(df, prediction=prediction).drop(*terms)


def fit_effects(
    df: DataFrame, target_agg: str, groupings: Sequence[Grouping], prior_rows: int
) -> EffectModel:
    """Fit each grouping sequentially to the residuals of the previous ones.

    The input is scanned once and aggregated with ``target_agg`` to one row per combination of
    categories. Each effect is its group's mean residual, shrunk towards 0 with a pseudo-count of
    ``prior_rows``, so predictions for rare groups stay close to those of their coarser groups.
    """
    group_cols = dict.fromkeys(column for grouping in groupings for column in grouping)
    aggregated = df.groupBy(*group_cols).agg(
        *named_columns(n="count(*)", value=f"double({target_agg})")
    )
    group_stats = materialize(aggregated, "cells")
    model = EffectModel(
        group_stats.selectExpr("coalesce(sum(n * value) / sum(n), 0)").first()[0]
    )
    for grouping in groupings:
        effect_agg = named_columns(
            effect=f"sum(n * (value - prediction)) / (sum(n) + {prior_rows})"
        )
        table = materialize(
            model.predict(group_stats).groupBy(*grouping).agg(*effect_agg), "effects"
        )
        model = EffectModel(model.base, (*model.effects, table))
    return model
