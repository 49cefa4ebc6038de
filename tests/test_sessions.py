"""Tests that the library never modifies the caller's session config, even temporarily."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from edgeloom.operators.pagerank import pagerank
from edgeloom.plans.sessions import get_isolated_session
from edgeloom.streaming.growing_graph import FriendComponents
from tests import brute_force
from tests.samples import (
    SOCIAL_EDGES,
    SOCIAL_IDS,
    make_graph,
    make_id_df,
    collect_as_dict,
    table,
)

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def test_concurrent_batch_and_streaming_jobs_leave_session_conf_unchanged(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set(SHUFFLE_PARTITIONS_KEY, "9")
    graph = make_graph(session, SOCIAL_EDGES, SOCIAL_IDS)
    friends_df = table(
        session, [(1, 2, "friend")], "src bigint, dst bigint, relationship string"
    )
    friends_df.write.parquet(str(tmp_path / "inbox"))
    stream = session.readStream.schema(friends_df.schema).parquet(
        str(tmp_path / "inbox")
    )
    consumer = FriendComponents(str(tmp_path / "state"), make_id_df(session, [1, 2]))

    conf_before = session.conf.getAll
    with ThreadPoolExecutor(3) as pool:
        pagerank_futures = [
            pool.submit(lambda: collect_as_dict(pagerank(graph))) for _ in range(2)
        ]
        stream_future = pool.submit(lambda: consumer.start(stream).awaitTermination())
        while wait([*pagerank_futures, stream_future], timeout=0.05).not_done:
            assert session.conf.getAll == conf_before
    assert session.conf.getAll == conf_before
    for future in pagerank_futures:
        assert future.result() == pytest.approx(
            brute_force.page_ranks(SOCIAL_IDS, SOCIAL_EDGES)
        )
    assert collect_as_dict(consumer.result()) == {1: 1, 2: 1}


def test_isolated_session_picks_up_caller_conf_changes(spark):
    session = spark.newSession()
    first_session = get_isolated_session(session, {SHUFFLE_PARTITIONS_KEY: "3"})
    assert get_isolated_session(session, {SHUFFLE_PARTITIONS_KEY: "3"}) is first_session
    session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    updated_session = get_isolated_session(session, {SHUFFLE_PARTITIONS_KEY: "3"})
    assert updated_session.conf.get("spark.sql.session.timeZone") == "Asia/Kolkata"
