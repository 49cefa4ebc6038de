"""Queries on followers, friends and communities in the social graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.graph import Graph
from edgeloom.operators import (
    colouring,
    communities,
    influence,
    modularity,
    motifs,
    social,
    suggestions,
    triangles,
)
from edgeloom.operators.motifs import Edge, Pattern
from edgeloom.queries.shared_sql import FRIEND_GRAPH_CTE, SOCIAL_GRAPH_CTE, pagerank_cte
from edgeloom.sources.tables import read_graph_with_ages, read_social_graph


def follower_age_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each person's follower count, mean follower age and number of older followers."""
    return social.follower_age_profile(read_graph_with_ages(spark, sf_dir))


FOLLOWER_AGES_SQL = f"""
WITH {SOCIAL_GRAPH_CTE},
ages AS (
    SELECT id, max(age) FILTER (age BETWEEN 0 AND 120) AS age
    FROM people WHERE id IS NOT NULL GROUP BY id),
follows AS (SELECT DISTINCT src, dst FROM e WHERE relationship = 'follow' AND src <> dst)
SELECT person.id, count(src) AS followers, avg(fan.age) AS mean_age,
       IF(person.age IS NULL, NULL, count(*) FILTER (fan.age > person.age)) AS older_followers
FROM ages person LEFT JOIN follows ON dst = person.id LEFT JOIN ages fan ON fan.id = src
GROUP BY person.id, person.age"""


def mutual_follows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the pairs of people who follow each other."""
    return social.mutual_follows(read_social_graph(spark, sf_dir))


MUTUAL_FOLLOWS_SQL = f"""
WITH {FRIEND_GRAPH_CTE},
mutual AS (
    SELECT src AS id_a, dst AS id_b FROM e WHERE relationship = 'follow' AND src < dst
    INTERSECT SELECT dst, src FROM e WHERE relationship = 'follow')
SELECT id_a, id_b, EXISTS (FROM friends WHERE src = id_a AND dst = id_b) AS also_friends
FROM mutual"""


def find_motifs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find motifs where two of a person's friends follow someone that person has no edge to."""
    is_friend = "relationship = 'friend'"
    is_follow = "relationship = 'follow'"
    pattern = Pattern(
        required=[
            [Edge("id_a", "id_b", is_friend), Edge("id_b", "id_d", is_follow)],
            [Edge("id_a", "id_c", is_friend), Edge("id_c", "id_d", is_follow)],
        ],
        forbidden=[Edge("id_a", "id_d")],
        ascending=[("id_b", "id_c")],
    )
    matches = motifs.find_motifs(read_social_graph(spark, sf_dir), pattern)
    return matches.select("id_a", "id_b", "id_c", "id_d")


FOLLOWED_STRANGERS_SQL = f"""
WITH {SOCIAL_GRAPH_CTE},
steps AS MATERIALIZED (
    SELECT DISTINCT x.src AS a, x.dst AS b, y.dst AS d FROM e x JOIN e y ON y.src = x.dst
    WHERE x.relationship = 'friend' AND y.relationship = 'follow' AND a <> b AND b <> d AND a <> d)
SELECT a AS id_a, x.b AS id_b, y.b AS id_c, d AS id_d FROM steps x JOIN steps y USING (a, d)
WHERE x.b < y.b AND NOT EXISTS (FROM e WHERE src = a AND dst = d)"""


def rank_by_relationship(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each person's PageRank separately on the friend edges and the follow edges."""
    return social.rank_by_relationship(read_social_graph(spark, sf_dir))


RANK_BY_RELATIONSHIP_SQL = f"""
WITH RECURSIVE {SOCIAL_GRAPH_CTE},
{pagerank_cte("by_friend", edges="(FROM e WHERE relationship = 'friend')")},
{pagerank_cte("by_follow", edges="(FROM e WHERE relationship = 'follow')")}
SELECT 'friend' AS relationship, id, pagerank FROM by_friend
UNION ALL SELECT 'follow', id, pagerank FROM by_follow"""


def friend_suggestions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each person's top ten non-friends by number of common friends."""
    return suggestions.friend_suggestions(_read_friend_graph(spark, sf_dir))


FRIEND_SUGGESTIONS_SQL = f"""
WITH {FRIEND_GRAPH_CTE},
shared AS (
    SELECT a.src AS id, b.dst AS candidate, count(*) AS common_friends
    FROM friends a JOIN friends b ON a.dst = b.src AND a.src <> b.dst GROUP BY ALL)
SELECT id,
       (row_number() OVER (PARTITION BY id ORDER BY common_friends DESC, candidate))::INT
           AS position,
       candidate, common_friends
FROM shared ANTI JOIN friends ON src = id AND dst = candidate
QUALIFY position <= 10"""


def friend_triangles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each person's friend count, triangle count and clustering coefficient."""
    counts = triangles.triangle_counts(_read_friend_graph(spark, sf_dir))
    return counts.withColumnRenamed("neighbours", "friends")


FRIEND_TRIANGLES_SQL = f"""
WITH {FRIEND_GRAPH_CTE},
closed AS (
    SELECT a.src AS id, count(*) AS n
    FROM friends a JOIN friends b ON a.src = b.src AND a.dst < b.dst
    JOIN friends c ON c.src = a.dst AND c.dst = b.dst GROUP BY a.src),
counted AS (
    SELECT id, (SELECT count(*) FROM friends WHERE src = id) AS degree, coalesce(n, 0) AS triangles
    FROM v LEFT JOIN closed USING (id))
SELECT id, degree AS friends, triangles,
       IF(degree < 2, 0, 2 * triangles / (degree * (degree - 1))) AS clustering
FROM counted"""


def core_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each person's core number (k-core decomposition) in the friendship graph."""
    return communities.core_numbers(_read_friend_graph(spark, sf_dir))


def label_communities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect communities with five iterations of label propagation on the friendship graph."""
    return communities.label_communities(_read_friend_graph(spark, sf_dir))


LABEL_COMMUNITIES_SQL = f"""
WITH RECURSIVE {FRIEND_GRAPH_CTE},
voters AS MATERIALIZED (FROM friends UNION ALL SELECT id, id FROM v),
adopted(step, id, community) AS (
    SELECT 0, id, id FROM v
    UNION ALL (
        SELECT step + 1, dst, community FROM adopted JOIN voters ON src = id WHERE step < 5
        GROUP BY step, dst, community
        QUALIFY row_number() OVER (PARTITION BY dst ORDER BY count(*) DESC, community) = 1))
SELECT id, community, count(*) OVER (PARTITION BY community) AS members
FROM adopted WHERE step = 5"""


def modularity_communities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect friend communities by modularity optimisation and print the final modularity."""
    assignments, modularity_score = modularity.modularity_communities(
        _read_friend_graph(spark, sf_dir)
    )
    print(f"Modularity reached: {modularity_score:.4f}")
    return assignments


def friend_colouring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Colour the graph so no two friends share a colour and each class can be processed at once."""
    coloured_vertices = colouring.colour_vertices(_read_friend_graph(spark, sf_dir))
    return coloured_vertices.withColumnRenamed("neighbours", "friends")


def influence_seeds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Greedily select ten seed people by marginal reach within two follower hops."""
    follow_graph = read_social_graph(spark, sf_dir).where_edges(
        f"relationship = '{social.FOLLOW}'"
    )
    return influence.influence_seeds(follow_graph)


def _read_friend_graph(spark: SparkSession, sf_dir: str) -> Graph:
    return social.friendships(read_social_graph(spark, sf_dir))
