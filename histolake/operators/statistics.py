"""Descriptive statistics and class separability metrics for long-format data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    first,
    greatest,
    lit,
    max_by,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from histolake.functions.numbers import total
from histolake.operators.frames import (
    broadcast_join_params,
    collect_small,
    create_local_df,
)
from histolake.operators.quantiles import compute_interpolated_quartiles
from histolake.operators.repair import compute_iqr_bounds
from histolake.session import run_concurrently

# Keeps the Fisher ratio finite when both classes have zero variance.
FISHER_EPSILON = 1e-9
# Values within this relative tolerance of an IQR bound are not counted as outliers.
IQR_BOUND_TOLERANCE = 1e-9


def summarise(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the counts, mean, sample variance, min_value and max_value for each group.

    ``cells`` is the row count and ``n`` the non-null count. A constant group gets exactly its value
    as the mean and exactly 0 as the variance, regardless of rounding in partial aggregates.
    """
    min_value = F.min("value")
    max_value = F.max("value")
    is_constant = (count("value") > 1) & (min_value == max_value)
    return values.groupBy(*by).agg(
        count("*").alias("cells"),
        count("value").alias("n"),
        when(is_constant, min_value).otherwise(avg("value")).alias("mean"),
        when(is_constant, 0.0).otherwise(var_samp("value")).alias("variance"),
        min_value.alias("min_value"),
        max_value.alias("max_value"),
    )


def describe(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the ``summarise`` statistics plus the exact quartiles p25, p50 and p75.

    Groups can be any size but must be few, as the results are collected to the driver.
    """
    spark = values.sparkSession
    summary_df = summarise(values, by)
    rows, quartiles = run_concurrently(
        spark,
        lambda: collect_small(summary_df),
        lambda: compute_interpolated_quartiles(values, by),
    )
    columns = [
        *summary_df.dtypes,
        ("p25", "double"),
        ("p50", "double"),
        ("p75", "double"),
    ]
    return create_local_df(
        spark,
        [(*row, *quartiles.get(row[: len(by)], (None, None, None))) for row in rows],
        ", ".join(map(" ".join, columns)),
    )


def compute_box_plot_stats(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute n, q1, median, q3, whiskers and the outlier count per group with non-null values."""
    box_params = []
    for group, (q1, median, q3) in compute_interpolated_quartiles(values, by).items():
        lower, upper = compute_iqr_bounds(q1, q3)
        padded_bounds = lower - IQR_BOUND_TOLERANCE * abs(
            lower
        ), upper + IQR_BOUND_TOLERANCE * abs(upper)
        box_params.append((*group, q1, median, q3, *padded_bounds))
    params_schema = (
        "q1 double, median double, q3 double, lower_fence double, upper_fence double"
    )
    value = col("value")
    is_inlier = value.between(col("lower_fence"), col("upper_fence"))
    return (
        broadcast_join_params(values, by, box_params, params_schema)
        .groupBy(*by)
        .agg(
            count(value).alias("n"),
            *(first(name).alias(name) for name in ("q1", "median", "q3")),
            F.min(when(is_inlier, value)).alias("whisker_low"),
            F.max(when(is_inlier, value)).alias("whisker_high"),
            count_if(~is_inlier).alias("outliers"),
        )
    )


def compute_fisher_ratios(
    summary_df: DataFrame, by: Sequence[str], label_col: str, classes: tuple[str, str]
) -> DataFrame:
    """Pivot the summaries of two classes into columns and add their ``fisher_ratio``.

    Each class gets the columns n, mean and var, suffixed with its lower-cased name. min_value
    and max_value span both classes.
    """
    class_aggs = []
    for name in classes:
        is_class = col(label_col) == name
        suffix = name.lower()
        class_aggs += [
            total(when(is_class, col("n"))).alias(f"n_{suffix}"),
            F.max(when(is_class, col("mean"))).alias(f"mean_{suffix}"),
            F.max(when(is_class, col("variance"))).alias(f"var_{suffix}"),
        ]
    pivoted_df = summary_df.groupBy(*by).agg(
        *class_aggs,
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )
    return pivoted_df.withColumn(
        "fisher_ratio", _fisher_ratio(*map(str.lower, classes))
    )


def compute_one_vs_rest_ratios(
    summary_df: DataFrame, label_col: str, feature_col: str
) -> DataFrame:
    """Compute the one-vs-rest Fisher ratio for each class and feature.

    Statistics for the rest are derived by subtracting the class from the pooled moments, so the
    cost is linear rather than quadratic in the number of classes. The class and the rest each need
    at least two values.
    """
    n, shifted_mean = col("n"), col("lead")
    n_rest = col("n_all") - n
    shifted_mean_rest = (col("leads_all") - n * shifted_mean) / n_rest
    ss_rest = (
        col("squares_all")
        - col("squares")
        - n_rest * shifted_mean_rest * shifted_mean_rest
    )
    one_vs_rest_df = (
        _with_pooled_moments(summary_df, feature_col)
        .filter((n > 1) & (n_rest > 1))
        .select(
            label_col,
            feature_col,
            col("mean").alias("mean_in"),
            (col("origin") + shifted_mean_rest).alias("mean_out"),
            col("variance").alias("var_in"),
            (greatest(ss_rest, lit(0.0)) / (n_rest - 1)).alias("var_out"),
        )
    )
    return one_vs_rest_df.withColumn("fisher_ratio", _fisher_ratio("in", "out")).drop(
        "var_in", "var_out"
    )


def compute_standardised_means(
    summary_df: DataFrame, label_col: str, feature_col: str
) -> DataFrame:
    """Compute each class's mean z-score from the overall mean and population standard deviation."""
    shifted_mean_all = try_divide("leads_all", "n_all")
    variance = try_divide("squares_all", "n_all") - shifted_mean_all * shifted_mean_all
    z_score = when(
        variance > 0, (col("lead") - shifted_mean_all) / sqrt(variance)
    ).otherwise(0.0)
    return _with_pooled_moments(summary_df, feature_col).select(
        label_col,
        feature_col,
        "n",
        when(col("n") > 0, z_score).alias("mean_scaled_value"),
    )


def compute_anova(summary_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute a one-way ANOVA from the summaries of groups with non-null values.

    Returns n, group_count, the explained share of variance (eta squared) and the F statistic for
    each value of ``by``. The last two are null on division by zero or if there is only one group.
    """
    n = col("n")
    shifted_mean = col("mean") - col("origin")
    # Shifting by one of the means keeps the sums small, and exactly 0 if all values are equal.
    origins = collect_small(
        summary_df.groupBy(*by).agg(max_by("mean", struct("n", "mean")))
    )
    sums_df = (
        broadcast_join_params(summary_df, by, origins, "origin double")
        .groupBy(*by)
        .agg(
            total(n).alias("n"),
            count(n).alias("group_count"),
            (
                F.sum(n * shifted_mean * shifted_mean)
                - F.sum(n * shifted_mean) ** 2 / F.sum(n)
            ).alias("among"),
            total(col("variance") * (n - 1)).alias("within"),
        )
    )
    group_count = col("group_count")
    ss_within = col("within")
    ss_between = when(group_count > 1, greatest("among", lit(0.0)))
    return sums_df.select(
        *by,
        n,
        group_count,
        try_divide(ss_between, ss_between + ss_within).alias("explained_share"),
        try_divide(ss_between * (n - group_count), ss_within * (group_count - 1)).alias(
            "f_statistic"
        ),
    )


def _with_pooled_moments(summary_df: DataFrame, feature_col: str) -> DataFrame:
    """Add the count, sum and sum of squares over all classes to each class's summary row.

    Values are shifted by the smallest class mean (``origin``), which keeps the sums small, and
    exactly 0 for a constant feature.
    """
    feature_window = Window.partitionBy(feature_col)
    n = col("n")
    shifted_mean = col("mean") - col("origin")
    sum_of_squares = (
        coalesce(col("variance") * (n - 1), lit(0.0)) + n * shifted_mean * shifted_mean
    )
    return summary_df.withColumn(
        "origin", F.min("mean").over(feature_window)
    ).withColumns(
        {
            "lead": shifted_mean,
            "squares": sum_of_squares,
            "n_all": F.sum(n).over(feature_window),
            "leads_all": F.sum(n * shifted_mean).over(feature_window),
            "squares_all": F.sum(sum_of_squares).over(feature_window),
        }
    )


def _fisher_ratio(suffix_a: str, suffix_b: str) -> Column:
    mean_diff = col(f"mean_{suffix_a}") - col(f"mean_{suffix_b}")
    return (
        mean_diff
        * mean_diff
        / (col(f"var_{suffix_a}") + col(f"var_{suffix_b}") + FISHER_EPSILON)
    )
