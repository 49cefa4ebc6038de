"""Compare every built-in query with its SQL or Python reference on sample and edge-case tables."""

import os
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from edgeloom.queries import (
    changes,
    construction,
    estimates,
    link_structure,
    paths,
    propagation,
    rank_files,
    rank_tuning,
    ranking,
    social,
    streams,
    text_dumps,
)
from edgeloom.queries.__main__ import discover_queries, main
from tests import textbook
from tests.compare import assert_same_table, connect
from tests.odd_tables import write_edge_case_tables

REFERENCE_SQL_BY_QUERY = {
    construction.build_graph: construction.KNOWN_LINKS_SQL,
    construction.fill_missing_vertices: construction.COMPLETED_VERTICES_SQL,
    construction.graph_vertices: construction.PERSONS_SQL,
    construction.graph_edges: construction.KNOWN_RELATIONSHIPS_SQL,
    construction.triplets: construction.TRIPLETS_SQL,
    construction.social_graph_job: construction.SOCIAL_ELEMENTS_SQL,
    text_dumps.read_vertices: text_dumps.PARSED_VERTICES_SQL,
    text_dumps.read_edges: text_dumps.PARSED_EDGES_SQL,
    text_dumps.import_dump_job: text_dumps.LINE_OUTCOMES_SQL,
    text_dumps.link_ranking_job: text_dumps.DUMP_TOP_BY_ITERATION_SQL,
    text_dumps.dump_to_rank_stats_job: text_dumps.DUMP_RANK_STATS_SQL,
    rank_files.read_rank_distributions: rank_files.STORED_RANKS_SQL,
    rank_files.write_rank_distributions: rank_files.RANK_COPIES_SQL,
    rank_files.rank_file_stats_job: rank_files.STORED_RANK_STATS_SQL,
    rank_files.rank_histogram: rank_files.RANK_HISTOGRAM_SQL,
    rank_files.rank_concentration: rank_files.RANK_CONCENTRATION_SQL,
    propagation.aggregate_messages: propagation.LARGEST_MESSAGE_SQL,
    propagation.pregel: propagation.THREE_STEP_MAXIMUM_SQL,
    propagation.propagate_max: propagation.PROPAGATED_MAXIMUM_SQL,
    propagation.max_value: propagation.MAX_VALUE_SQL,
    propagation.max_value_job: propagation.MAX_VALUE_REPORT_SQL,
    paths.shortest_path_costs: paths.LEAST_COSTS_SQL,
    paths.shortest_paths: paths.CHEAPEST_ROUTES_SQL,
    paths.shortest_paths_resume: paths.CHEAPEST_ROUTES_SQL,
    paths.cost_report: paths.COST_REPORT_SQL,
    paths.cost_report_job: paths.COST_REPORT_SQL,
    paths.path_report: paths.PATH_REPORT_SQL,
    paths.path_report_job: paths.PATH_REPORT_SQL,
    paths.round_trip_costs: paths.ROUND_TRIP_COSTS_SQL,
    paths.hop_limited_costs: paths.HOP_LIMITED_COSTS_SQL,
    paths.route_load: paths.ROUTE_LOAD_SQL,
    paths.reroute_after_outage: paths.OUTAGE_COSTS_SQL,
    paths.landmark_costs: paths.LANDMARK_COSTS_SQL,
    paths.nearest_landmark: paths.NEAREST_LANDMARK_SQL,
    paths.landmark_betweenness: paths.LANDMARK_BETWEENNESS_SQL,
    ranking.pagerank: ranking.PAGERANK_SQL,
    ranking.top_ranked: ranking.TOP_RANKED_SQL,
    ranking.pagerank_resume: ranking.RANKS_BY_ID_SQL,
    ranking.rank_contributors: ranking.RANK_CONTRIBUTORS_SQL,
    ranking.hubs_and_authorities: ranking.HUBS_AND_AUTHORITIES_SQL,
    ranking.weighted_pagerank: ranking.WEIGHTED_PAGERANK_SQL,
    ranking.personalized_pagerank: ranking.PERSONALIZED_PAGERANK_SQL,
    rank_tuning.ranking_stability: rank_tuning.TOP_BY_ITERATION_SQL,
    rank_tuning.ranking_stability_by_damping: rank_tuning.STABILITY_BY_DAMPING_SQL,
    rank_tuning.rank_convergence_trace: rank_tuning.CONVERGENCE_TRACE_SQL,
    rank_tuning.damping_sweep: rank_tuning.DAMPING_SWEEP_SQL,
    rank_tuning.rank_distribution_stats: rank_tuning.SWEEP_STATS_SQL,
    rank_tuning.damping_position_shift: rank_tuning.POSITION_SHIFT_SQL,
    rank_tuning.damping_rank_agreement: rank_tuning.RANK_AGREEMENT_SQL,
    link_structure.article_degrees: link_structure.ARTICLE_DEGREES_SQL,
    link_structure.degree_distribution: link_structure.DEGREE_DISTRIBUTION_SQL,
    link_structure.missing_articles: link_structure.MISSING_ARTICLES_SQL,
    link_structure.click_depth: link_structure.CLICK_DEPTH_SQL,
    link_structure.connected_components: link_structure.CONNECTED_COMPONENTS_SQL,
    link_structure.strong_components: link_structure.STRONG_COMPONENTS_SQL,
    link_structure.bow_tie_rank_shares: link_structure.BOW_TIE_SHARES_SQL,
    link_structure.link_relatedness: link_structure.LINK_RELATEDNESS_SQL,
    link_structure.approx_similar_articles: link_structure.SIMILAR_ARTICLES_SQL,
    social.follower_age_profile: social.FOLLOWER_AGES_SQL,
    social.mutual_follows: social.MUTUAL_FOLLOWS_SQL,
    social.find_motifs: social.FOLLOWED_STRANGERS_SQL,
    social.rank_by_relationship: social.RANK_BY_RELATIONSHIP_SQL,
    social.friend_suggestions: social.FRIEND_SUGGESTIONS_SQL,
    social.friend_triangles: social.FRIEND_TRIANGLES_SQL,
    social.label_communities: social.LABEL_COMMUNITIES_SQL,
    changes.merge_link_changes: changes.MERGE_OUTCOMES_SQL,
    changes.rank_after_changes: changes.RANK_BEFORE_AND_AFTER_SQL,
    changes.link_farm_detection: changes.LINK_SCHEMES_SQL,
    changes.link_history_job: changes.LINK_PERIODS_SQL,
    streams.stream_edge_ingest: streams.INGESTED_EDGES_SQL,
    streams.stream_link_state: streams.LIVE_LINKS_SQL,
    streams.stream_in_degrees: streams.LIVE_IN_DEGREES_SQL,
    streams.stream_top_ranked: streams.LIVE_TOP_RANKED_SQL,
    streams.stream_link_activity: streams.HOURLY_ACTIVITY_SQL,
    streams.stream_trending_targets: streams.TRENDING_TARGETS_SQL,
    streams.stream_shortest_costs: streams.FINAL_COSTS_SQL,
    streams.stream_friend_components: streams.FRIEND_COMPONENTS_SQL,
    estimates.approx_heavy_vertices: estimates.HEAVY_VERTICES_SQL,
}

PYTHON_REFERENCE_QUERIES = [
    query for name, query in discover_queries().items() if hasattr(textbook, name)
]


@pytest.fixture(scope="module")
def folders(tables, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": tables,
        "larger": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"),
        "odd": write_edge_case_tables(tmp_path_factory.mktemp("odd"), like=tables),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected tests' queries concurrently in one session and yield a future per case."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")

    def run_query(query, dataset: str) -> pa.Table:
        return query(session, folders[dataset]).toArrow()

    selected_tests = (
        item for item in request.session.items if "results" in item.fixturenames
    )
    cases = [
        (item.callspec.params["query"], item.callspec.params["data"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in dict.fromkeys(cases)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "odd"])
@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(results, folders, query, data):
    with connect(folders[data]) as connection:
        assert_same_table(
            results[query, data].result(),
            pa.table(connection.sql(REFERENCE_SQL_BY_QUERY[query])),
        )


@pytest.mark.parametrize("data", ["sample", "odd"])
@pytest.mark.parametrize(
    "query", PYTHON_REFERENCE_QUERIES, ids=lambda query: query.__name__
)
def test_query_matches_python_reference(results, folders, query, data):
    actual = results[query, data].result()
    with connect(folders[data]) as connection:
        expected = getattr(textbook, query.__name__)(connection)
    records = [dict(zip(actual.column_names, row)) for row in expected]
    assert_same_table(actual, pa.Table.from_pylist(records, actual.schema))


def test_cli_runs_query_and_writes_output(spark, tables, tmp_path):
    main(["max_value", tables, "--output", str(tmp_path)])
    output_df = spark.read.parquet(str(tmp_path / "max_value"))
    assert (
        output_df.collect() == connect(tables).sql(propagation.MAX_VALUE_SQL).fetchall()
    )
