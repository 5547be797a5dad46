import numpy as np
import pandas as pd
import pytest
from cratewise.operators import suppliers
from cratewise.queries import segments, segments_sql
from cratewise.runtime import create_literal_df
from cratewise.settings import Settings
from tests.support import answers, make_facts_df, rows, run_sql, make_sale_row

FEW_STARTS_SETTINGS = Settings(cluster_starts=3)

FOUR_SUPPLIER_SALES = [
    make_sale_row(
        month,
        100 * volume,
        name,
        ("BEER", "WINE")[size % 2],
        f"{size}{month}",
        10 * volume,
        20 * volume,
    )
    for size, name in enumerate("ABCD", 1)
    for month, volume in enumerate((size, 2 * size, 3 * size, 4 * size), 1)
]


def test_share_features_are_signed_and_uniquely_named(spark):
    sale_values = [
        (30, "A", "A-B"),
        (-40, "A", "A B"),
        (5, "B", "a b 2"),
        (-5, "B", "&"),
        (1, "C", "WINE"),
    ]
    sales = [make_sale_row(1, *values) for values in sale_values]
    facts_df = make_facts_df(spark, sales)
    item_types = suppliers.get_top_item_types(facts_df, 4)
    assert item_types == [
        ("A B", "share_a_b"),
        ("A-B", "share_a_b_3"),
        ("&", "share_unknown"),
        ("a b 2", "share_a_b_2"),
    ]
    shares = rows(
        suppliers.build_supplier_features(facts_df, item_types),
        "supplier",
        *(share.feature for share in item_types),
    )
    assert shares == [("A", -4, 3, 0, 0), ("B", 0, 0, 0, 0), ("C", 0, 0, 0, 0)]


def test_clusters_are_labelled_relative_to_cluster_medians(spark):
    clusters = [
        (0, 900.0, 9.0, 0.9),
        (1, 800.0, 1.0, 0.8),
        (2, 20.0, 2.0, 0.1),
        (3, 10.0, 8.0, 0.2),
    ]
    schema = "cluster_id int, retail_sales double, products_count double, warehouse_share double"
    members_df = create_literal_df(spark, clusters, schema)
    missing_columns = {
        "warehouse_sales",
        "retail_transfers",
        "source_rows",
        *suppliers.PROFILE_MEAN_COLUMNS,
    } - set(members_df.columns)
    profiles_df = suppliers.build_segment_profiles(
        members_df.selectExpr("*", *(f"0 AS {name}" for name in missing_columns))
    )
    assert rows(profiles_df, "segment_label", "business_recommendation") == [
        ("Segment 0: large_multi_category", "prioritise in stock planning"),
        ("Segment 1: warehouse_channel", "watch warehouse load"),
        ("Segment 2: niche", "review the range item by item"),
        ("Segment 3: stable_mid", "monitor as usual"),
    ]


def run_reference_kmeans(points, labels, max_iterations=300):
    """Run Lloyd's algorithm and return the cluster labels, squared distances and iteration count."""
    centroids = np.zeros((labels.max() + 1, points.shape[1]))
    for iteration in range(1, max_iterations + 1):
        for cluster_id in set(labels):
            centroids[cluster_id] = points[labels == cluster_id].mean(axis=0)
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        labels, previous_labels = squared_distances.argmin(axis=1), labels
        if (labels == previous_labels).all():
            break
    return labels, squared_distances.min(axis=1), iteration


@pytest.fixture(scope="module")
def result(spark, inbox):
    queries = (
        segments.segments_from_tiers,
        segments.segment_suppliers,
        segments.segment_profiles,
        segments.segment_leaders,
        segments.segment_map,
        segments.segment_migration,
        segments.supplier_features,
    )
    with answers(spark, inbox.root, queries) as get_result:
        yield lambda query: get_result(query).to_pandas()


@pytest.fixture(scope="module")
def points(inbox):
    matrix = run_sql(inbox.root, segments_sql.SUPPLIER_FEATURE_MATRIX).to_pandas()
    return matrix.pivot(index="supplier", columns="feature", values="z_score")


@pytest.fixture(scope="module")
def members(result):
    return result(segments.segment_suppliers).sort_values(
        ["retail_sales", "supplier"], ascending=[False, True]
    )


def test_segments_from_tiers_match_reference_kmeans(result, points, members):
    tiers = 4 * np.arange(len(members)) // len(members)
    labels, squared_distances, iterations = run_reference_kmeans(
        points.loc[members.supplier].to_numpy(), tiers
    )
    actual = (
        result(segments.segments_from_tiers).set_index("supplier").loc[members.supplier]
    )
    assert actual.cluster_id.tolist() == labels.tolist()
    assert actual.squared_distance.tolist() == pytest.approx(squared_distances)
    assert set(actual["rounds"]) == {iterations}


def test_random_starts_converge_with_low_inertia(result, points, members):
    labels, squared_distances, iterations = run_reference_kmeans(
        points.loc[members.supplier].to_numpy(), members.cluster_id.to_numpy()
    )
    assert iterations == 1 and set(labels) == {0, 1, 2, 3}
    assert (
        squared_distances.sum()
        <= 1.1 * result(segments.segments_from_tiers).squared_distance.sum()
    )


def test_profiles_leaders_and_map_match_segment_members(result, members):
    profiles = result(segments.segment_profiles).sort_values("cluster_id")
    assert profiles.retail_sales.is_monotonic_decreasing
    assert profiles.retail_sales.tolist() == pytest.approx(
        members.groupby("cluster_id").retail_sales.sum().tolist()
    )
    leaders = result(segments.segment_leaders).set_index("place").sort_index()
    assert (
        leaders.to_numpy().tolist()
        == members[leaders.columns].head(10).to_numpy().tolist()
    )
    markers = result(segments.segment_map).rename(
        columns={"marker_size": "products_count"}
    )
    assert sorted(markers.to_numpy().tolist()) == sorted(
        members[markers.columns].to_numpy().tolist()
    )


def test_wide_features_join_base_features_with_pivoted_shares(result, inbox):
    base_features = (
        run_sql(inbox.root, segments_sql.SUPPLIER_BASE_FEATURES)
        .to_pandas()
        .set_index("supplier")
    )
    shares = run_sql(inbox.root, segments_sql.ITEM_TYPE_SHARES).to_pandas()
    expected = base_features.join(
        shares.pivot(index="supplier", columns="feature", values="share")
    )
    pd.testing.assert_frame_equal(
        result(segments.supplier_features).set_index("supplier"),
        expected,
        check_like=True,
    )


def test_migration_flags_new_removed_and_reassigned_suppliers(result, members):
    changes = result(segments.segment_migration).set_index("supplier")
    assert changes.presence[changes.presence != "both"].to_dict() == {
        "NEWCOMER": "new",
        "LEAVER": "gone",
    }
    assert (
        changes.old_cluster_id.dropna().to_dict()
        == members.set_index("supplier").cluster_id.to_dict()
    )
    assert changes.moved.equals(
        (changes.presence == "both")
        & (changes.old_cluster_id != changes.new_cluster_id)
    )
    assert changes.retail_sales.isna().equals(changes.presence == "gone")
