"""JSON metric reports nested by section, item and statistic, and value counts for run logs."""

import json
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    collect_list,
    count,
    map_from_entries,
    sort_array,
    struct,
    to_json,
)

from histolake.functions.numbers import finite
from histolake.lake import Lake
from histolake.operators.frames import observe_metrics, create_local_df
from histolake.session import run_concurrently
from histolake.sources import storage

# A single report metric: (section, item, statistic, value).
Metric = tuple[str, object, str, float | None]


def write_report(lake: Lake, name: str, *groups: Iterable[Metric]) -> int:
    """Write a fixed set of metrics as one document nested by section and item; return the count.

    The groups are usually generators that trigger Spark jobs, so they are consumed concurrently.
    """
    metrics = list(
        chain(
            *run_concurrently(lake.spark, *(partial(list, group) for group in groups))
        )
    )
    document: dict[str, dict] = {}
    for section, item, statistic, value in metrics:
        document.setdefault(section, {}).setdefault(str(item), {})[statistic] = value
    lake.write_document(name, document)
    return len(metrics)


def read_report(lake: Lake, name: str, item_column: str = "item") -> DataFrame:
    """Read a ``write_report`` document as one row per metric. A missing report yields no rows."""
    metrics = (
        (section, item, statistic, value)
        for section, items in (lake.read_document(name) or {}).items()
        for item, statistics in items.items()
        for statistic, value in statistics.items()
    )
    return build_metric_table(lake.spark, metrics).withColumnRenamed(
        "item", item_column
    )


def build_metric_table(spark: SparkSession, metrics: Iterable[Metric]) -> DataFrame:
    """Build a (section, item, statistic, value) DataFrame from a small set of metrics."""
    rows = (
        (section, str(item), statistic, None if value is None else float(value))
        for section, item, statistic, value in metrics
    )
    return create_local_df(
        spark, rows, "section string, item string, statistic string, value double"
    )


def write_large_report(lake: Lake, table: str, metrics: DataFrame) -> int:
    """Write any number of metrics to a table and to ``<table>.json``, and return the count.

    The JSON document is streamed from the table, one partition at a time.
    """
    metrics, observation = observe_metrics(metrics, figures=count("*"))
    lake.write(metrics, table)
    statistics = sort_array(collect_list(struct("statistic", finite("value"))))
    statistics_json = to_json(map_from_entries(statistics))
    items = lake.read(table).groupBy("section", "item").agg(statistics_json)
    lines = _iter_json_lines(items.sort("section", "item").toLocalIterator())
    storage.write_text_chunks(lake.spark, lake.path(f"{table}.json"), lines)
    return observation.get["figures"]


def write_value_counts(
    lake: Lake, df: DataFrame, column: str, table: str
) -> dict[str, object]:
    """Write a column's value counts, and return the distinct count and table path for the run log."""
    value_counts, observation = observe_metrics(
        df.groupBy(column).count(), distinct=count("*")
    )
    lake.write(value_counts, table)
    return {**observation.get, "table": lake.path(table)}


def _iter_json_lines(items: Iterable[Row]) -> Iterator[str]:
    yield "{"
    for section_index, (section, rows) in enumerate(
        groupby(items, lambda row: row.section)
    ):
        yield f"{',' * bool(section_index)}\n  {json.dumps(section)}: {{"
        for item_index, (_, item, statistics) in enumerate(rows):
            yield f"{',' * bool(item_index)}\n    {json.dumps(item, ensure_ascii=False)}: {statistics}"
        yield "\n  }"
    yield "\n}"
