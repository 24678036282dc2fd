from pathlib import Path
from types import SimpleNamespace

import pytest

from histolake.lake import Lake
from histolake.operators.frames import materialise, create_local_df
from histolake.session import SHARED_DIR_SETTING, run_concurrently, ensure_shared_dir
from histolake.sources import storage
from histolake.sources.extracts import read_extract
from histolake.sources.tables import MissingInput
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize("ascii_only", [False, True])
def test_partition_values_and_column_order_round_trip(
    spark, lake, monkeypatch, ascii_only
):
    if ascii_only:
        monkeypatch.setattr(storage, "takes_unicode_names", lambda *_: False)
    values = ["007", "HR+/X=1%", "a\t", "\xa0é", "*", "..", None]
    rows = [(value, index) for index, value in enumerate(values)]
    lake.write(
        create_local_df(spark, rows, "kind string, at int"),
        "raw/t",
        partition_by=["kind"],
    )
    assert_same_rows(lake.read("raw/t"), rows)
    if ascii_only:
        assert all(
            folder.name.isascii() for folder in Path(lake.path("raw/t")).iterdir()
        )


def test_write_overwrites_all_partitions(spark, lake):
    df = create_local_df(spark, [("a", 1), ("b", 2)], "kind string, at int")
    lake.write(df, "raw/t", partition_by=["kind"])
    lake.write(df.limit(0), "raw/t", partition_by=["kind"])
    assert lake.read("raw/t").dtypes == df.dtypes and lake.read("raw/t").isEmpty()


def test_table_without_commit_marker_is_treated_as_missing(spark, lake):
    spark.range(3).write.parquet(lake.path("raw/t"))
    assert not lake.has("raw/t")
    with pytest.raises(MissingInput):
        lake.read("raw/t")


def test_extract_round_trips_special_characters(spark, lake):
    texts = [
        "a,b",
        'say "x"',
        "a\nb",
        "a\r\nb\r",
        " padded ",
        "再検 ñ",
        "\\",
        '\\"',
        "#",
        None,
    ]
    rows = [(text, str(index)) for index, text in enumerate(texts)]
    df = create_local_df(spark, rows, "text string, at string")
    for _ in range(2):
        assert lake.export(df, "t") == {"t": len(rows)}
    assert_same_rows(read_extract(spark, lake.path("exports/t")), rows)


def test_write_document_serialises_nan_as_null(lake):
    lake.write_document("reports/d.json", {"old": 1})
    lake.write_document("reports/d.json", {"é": [float("nan"), 1.5]})
    assert lake.read_document("reports/d.json") == {"é": [None, 1.5]}
    assert lake.read_document("reports/absent.json") is None


def test_model_is_fitted_once_per_table_version(spark, lake):
    fit_results = []

    def fit(source_lake: Lake, factor: int) -> int:
        fit_results.append(factor * source_lake.read("cleanse/t").count())
        return fit_results[-1]

    for row_count in (2, 3):
        lake.write(spark.range(row_count), "cleanse/t")
        actual = run_concurrently(
            spark, *[lambda: lake.fitted("cleanse/t", fit, 10)] * 3
        )
        assert actual == [10 * row_count] * 3
    assert lake.fitted("cleanse/t", fit, 1) == 3 and fit_results == [20, 30, 3]


def test_check_writable_reports_unwritable_layer(spark, tmp_path):
    (tmp_path / "curated").touch()
    with pytest.raises(PermissionError, match="curated"):
        Lake(spark, str(tmp_path)).check_writable()


def test_intermediate_results_are_written_to_shared_dir(spark):
    shared_dir = spark.conf.get(SHARED_DIR_SETTING)
    existing_checkpoints = set(Path(shared_dir).glob("*/rdd-*"))
    materialised_df = materialise(spark.range(3))
    assert (
        set(Path(shared_dir).glob("*/rdd-*")) - existing_checkpoints
        and materialised_df.count() == 3
    )
    assert Lake.for_query(spark).root.startswith(shared_dir)


def test_cluster_requires_shared_dir_setting():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=SHARED_DIR_SETTING):
        ensure_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
