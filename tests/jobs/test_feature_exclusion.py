"""Tests that feature exclusion produces an efficient query plan."""

from histolake.operators import components
from histolake.plans.genomics.clusters import genomics_feature_exclusion


def test_remaining_features_are_projected_directly_from_source_columns(
    spark, made_up, monkeypatch, capsys
):
    plans = []
    original_column_moments = components.column_moments

    def capture_plan(vectors_df, *args, **kwargs):
        vectors_df.select("features").explain("formatted")
        plans.append(capsys.readouterr().out)
        return original_column_moments(vectors_df, *args, **kwargs)

    monkeypatch.setattr(components, "column_moments", capture_plan)
    genomics_feature_exclusion(spark, made_up.path)
    full_plan, pruned_plan = plans
    assert (
        "bmi" in full_plan
        and "bmi" not in pruned_plan
        and "lambdafunction" not in pruned_plan
    )
