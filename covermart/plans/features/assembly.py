"""Assemble the feature groups into feature table rows."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from covermart.operators.aggregates import Feature
from covermart.operators.joins import spread_join
from covermart.operators.partitions import reduce_by
from covermart.period import Period
from covermart.plans.contracts.staging import (
    stage_core_contracts,
    materialize_core_contracts,
)
from covermart.plans.facts.cards import get_card_covers, price_covers
from covermart.plans.facts.policies import FeedKeyStats
from covermart.plans.features import history, layout
from covermart.plans.features.current import compute_current
from covermart.plans.features.definitions import current_features
from covermart.plans.features.roles import ROLE_EXPRESSIONS, build_life_role_flags
from covermart.sources.catalog import Sources
from covermart.sources.scratch import ScratchSpace, store


@dataclass(frozen=True)
class SharedFeatureInputs:
    """A month's feature inputs that are unaffected by late-arriving feed rows."""

    period: Period
    staged: DataFrame
    history_summary: DataFrame
    roles: DataFrame
    covers: DataFrame
    feeds: FeedKeyStats | None = None

    @classmethod
    def prepare(
        cls,
        sources: Sources,
        history_df: DataFrame,
        period: Period,
        scratch: ScratchSpace,
    ) -> SharedFeatureInputs:
        """Stage the contracts, materialize them for reuse, and build the remaining inputs."""
        (staged,) = materialize_core_contracts(sources, [period], scratch)
        return cls.around(staged, sources, history_df, period, scratch)

    @classmethod
    def around(
        cls,
        staged: DataFrame,
        sources: Sources,
        history_df: DataFrame,
        period: Period,
        scratch: ScratchSpace,
    ) -> SharedFeatureInputs:
        """Build the remaining inputs for ``staged`` contracts that are already materialized.

        Card covers are also materialized, as they are read for task sizing, distinct counts and totals.
        """
        summary = history.summarize_history(history_df, _history_features(period))
        covers = scratch.store(
            price_covers(get_card_covers(sources, period), sources, staged, period),
            "covers",
        )
        return cls(
            period,
            staged,
            summary,
            build_life_role_flags(sources, staged, period.as_of),
            covers,
        )

    def stored(self, sources: Sources, scratch: ScratchSpace) -> SharedFeatureInputs:
        """Return a fully materialized copy for repeated builds of the month from rows of ``sources``."""
        return replace(
            self,
            history_summary=scratch.store(self.history_summary, "history"),
            roles=scratch.store(self.roles, "roles"),
            feeds=FeedKeyStats.of(sources),
        )


def build_feature_rows(
    sources: Sources, inputs: SharedFeatureInputs, verdicts: DataFrame | None = None
) -> DataFrame:
    """Build the month's feature rows, with two key columns and 139 features per customer."""
    period = inputs.period
    features = list(current_features(period).values())
    passthrough_dfs = [inputs.roles, inputs.history_summary]
    current_df = compute_current(
        sources,
        inputs.staged,
        period,
        features,
        passthrough_dfs,
        verdicts,
        inputs.covers,
        inputs.feeds,
    )
    return _select_output_columns(current_df, period)


def find_affected_customers(
    contract_numbers: DataFrame, inputs: SharedFeatureInputs, scratch: ScratchSpace
) -> DataFrame:
    """Materialize the distinct IDs of customers that feed rows with these ``cpz`` keys can affect."""
    matched_contracts = spread_join(
        inputs.staged,
        contract_numbers.selectExpr("cpz AS cont_acct").distinct(),
        "cont_acct",
    )
    policyholders = scratch.store(matched_contracts.select("customerid"), "holders")
    return scratch.store(
        reduce_by(policyholders, ["customerid"], lambda rows: rows.distinct()),
        "customers",
    )


def build_feature_rows_for_customers(
    customers: DataFrame,
    sources: Sources,
    inputs: SharedFeatureInputs,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the ``build_feature_rows`` output for ``customers``, aggregating only their policies."""

    def filter_to_customers(rows: DataFrame) -> DataFrame:
        return spread_join(rows, customers, "customerid", "left_semi")

    period = inputs.period
    current_df = compute_current(
        sources.replace(customer_base=filter_to_customers(sources["customer_base"])),
        scratch.store(filter_to_customers(inputs.staged), "staged"),
        period,
        list(current_features(period).values()),
        [
            filter_to_customers(inputs.roles),
            filter_to_customers(inputs.history_summary),
        ],
        covers=scratch.store(filter_to_customers(inputs.covers), "covers"),
        feeds=inputs.feeds,
    )
    return _select_output_columns(current_df, period)


def _select_output_columns(rows: DataFrame, period: Period) -> DataFrame:
    """Select the output columns from current features joined with role flags and the history summary."""
    expressions = (
        history.build_history_expressions(_history_features(period)) | ROLE_EXPRESSIONS
    )
    columns = (expressions.get(name, name) for name in layout.FEATURES)
    return rows.selectExpr(f"{period.month_id} AS month_id", "customerid", *columns)


def build_features(
    sources: Sources, history_df: DataFrame, period: Period, scratch: ScratchSpace
) -> DataFrame:
    """Build the month's feature rows from the sources and an already deduplicated ``history_df``."""
    return build_feature_rows(
        sources, SharedFeatureInputs.prepare(sources, history_df, period, scratch)
    )


def build_selected_features(
    sources: Sources,
    period: Period,
    features: Sequence[Feature],
    passthrough_dfs: Sequence[DataFrame] = (),
) -> DataFrame:
    """Return ``customerid`` and the given current-month features, computing only their dependencies."""
    sources.validate()
    staged = store(stage_core_contracts(sources, period), "staged")
    return compute_current(sources, staged, period, features, passthrough_dfs)


def build_selected_history_features(
    sources: Sources, period: Period, features: Sequence[Feature]
) -> DataFrame:
    """Return ``customerid`` and the given history features, computing only the current features they use."""
    referenced_names = set(
        re.findall(r"\w+", " ".join(feature.formula for feature in features))
    )
    dependencies = [
        feature
        for name, feature in current_features(period).items()
        if name in referenced_names
    ]
    summary = history.summarize_history(
        history.deduplicate_history(sources["history"]), features
    )
    current_df = build_selected_features(sources, period, dependencies, [summary])
    return current_df.selectExpr(
        "customerid", *history.build_history_expressions(features).values()
    )


def _history_features(period: Period) -> list[Feature]:
    return [feature for group in history.FEATURE_GROUPS for feature in group(period)]
