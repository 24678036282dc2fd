import numpy as np

from histolake.datasets import SUPPORTED_EXTENSIONS
from histolake.plans.images.cleanse import image_cleanse
from histolake.plans.operations.inventory import landing_inventory
from histolake.plans.pipeline import lake_full_run
from histolake.plans.publishing import bi_export, dashboard_tables
from histolake.plans.sql_statements import sql_statement
from histolake.sources.landing import PACKED_TABLES
from tests.support import brute_force as brute
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.expectations import layer_sizes
from tests.support.queries import parametrize_queries


@parametrize_queries(landing_inventory)
def test_inventory_counts_every_landing_file(result, tables):
    def get_extension(file):
        name = file["path"].rpartition("/")[2]
        return name.rpartition(".")[2].lower() if "." in name else ""

    expected = []
    for source, table in PACKED_TABLES.items():
        for extension, files in brute.group_rows(
            tables.rows(table), get_extension
        ).items():
            contents = [file["content"] for file in files]
            sizes = [
                len(content.encode() if isinstance(content, str) else content)
                for content in contents
            ]
            stats = len(sizes), sizes.count(0), sum(sizes), max(sizes)
            expected.append(
                (source, extension, extension in SUPPORTED_EXTENSIONS[source], *stats)
            )
    assert_same_rows(result, expected)


@parametrize_queries(lake_full_run)
def test_full_run_reports_size_of_every_layer(result, tables):
    assert_same_rows(result, layer_sizes(tables))


@parametrize_queries(dashboard_tables)
def test_dashboard_shows_unscaled_pca_and_named_clusters(result, tables):
    space = brute.fit_pca_space(tables.samples, tables.features, ddof=None)
    actual = sorted(collect_rows(result))
    countries = [brute.category(r["country"]) for r in space.rows]
    assert_same_rows(
        [row[:-1] for row in actual], zip(space.ids, countries, *space.points.T[:3])
    )
    assert {row[-1] for row in actual} == {"Cluster A", "Cluster B", "Cluster C"}
    brute.assert_good_clustering(space.plane, [row[-1] for row in actual])


@parametrize_queries(bi_export)
def test_bi_export_round_trip_preserves_row_counts(result, tables):
    expected = {
        "clinical_data_full": len(tables.cases.rows),
        "clinical_feature_importance": np.isfinite(tables.cases.values)
        .any(axis=0)
        .sum(),
        "clinical_radar_means": 10,
        "genomics_data_full": len(tables.samples),
        "images_data_full": len(run_sql(sql_statement(image_cleanse), tables.path)),
    }
    assert_same_rows(result, expected.items())
