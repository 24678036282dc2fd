from histolake.operators.frames import create_local_df
from histolake.operators.schema import (
    conform_to_schema,
    empty_columns,
    deduplicate_column_names,
    union_tables,
)


def test_conform_to_schema_adds_casts_and_reorders_columns(spark):
    df = create_local_df(
        spark, [("kept", "1.5"), (None, "n/a")], "note string, size string"
    )
    conformed_df = conform_to_schema(
        df, {"id": "bigint", "size": "double"}, keep_others=True
    )
    assert conformed_df.dtypes == [
        ("id", "bigint"),
        ("size", "double"),
        ("note", "string"),
    ]
    assert conformed_df.collect() == [(None, 1.5, "kept"), (None, None, None)]


def test_union_widens_types_and_fills_missing_columns(spark):
    left_df = create_local_df(spark, [(1, 2, 3)], "a int, b int, c int")
    right_df = create_local_df(
        spark, [(True, "x", 0.5, 2**40)], "d boolean, c string, b double, a long"
    )
    assert union_tables([left_df, right_df]).collect() == [
        (1, 2.0, "3", None),
        (2**40, 0.5, "x", True),
    ]


def test_empty_columns_returns_only_all_null_columns(spark):
    df = create_local_df(
        spark, [(None, None, 1), (None, 2, None)], "a int, b int, c int"
    )
    assert empty_columns(df) == ["a"]
    assert empty_columns(df.limit(0)) == []


def test_source_column_names_are_deduplicated():
    name_mapping = deduplicate_column_names(["Id", "x", "X", "", "${a}"], taken=["id"])
    assert list(name_mapping.values()) == ["Id_2", "x", "X_2", "_2", "_{a}"]
