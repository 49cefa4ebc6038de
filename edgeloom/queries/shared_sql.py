"""Common table expressions (CTEs) and SQL fragments shared by the queries' SQL statements."""

# Vertices v(id, name) and edges e(src, dst) of the link graph.
LINK_GRAPH_CTE = """
v AS MATERIALIZED (SELECT id, min(name) AS name FROM articles WHERE id IS NOT NULL GROUP BY id),
e AS MATERIALIZED (
    SELECT src, dst FROM links WHERE src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v))"""

# The link graph plus simple(src, dst): its deduplicated edges, excluding self-loops.
SIMPLE_LINK_GRAPH_CTE = f"""{LINK_GRAPH_CTE},
simple AS MATERIALIZED (SELECT DISTINCT src, dst FROM e WHERE src <> dst)"""

# centre(id): the link graph vertex with the highest in-degree.
CENTRE_CTE = """
centre AS MATERIALIZED (
    SELECT id FROM v LEFT JOIN e ON dst = id GROUP BY id ORDER BY count(dst) DESC, id LIMIT 1)"""

# The lines of the text dump, split into fields.
SPLIT_LINES_CTE = r"""
vertex_text AS (
    SELECT regexp_replace(line, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS text
    FROM vertex_lines),
vertex_fields AS (
    SELECT text,
           regexp_extract(text, '^[^ \t\n\v\f\r]*') AS id,
           regexp_replace(text, '^[^ \t\n\v\f\r]*[ \t\n\v\f\r]*', '') AS name
    FROM vertex_text),
edge_parts AS (SELECT line_id, regexp_extract_all(line, '[^ \t\n\v\f\r]+') AS f FROM edge_lines),
edge_fields AS (SELECT line_id, len(f) AS fields, f[1] AS src, f[2] AS dst FROM edge_parts)"""

# Vertices v(id, name) and edges e(src, dst) of the text dump.
TEXT_GRAPH_CTE = f"""{SPLIT_LINES_CTE},
v AS MATERIALIZED (SELECT id, min(name) AS name FROM vertex_fields WHERE name <> '' GROUP BY id),
e AS MATERIALIZED (
    SELECT src, dst FROM edge_fields
    WHERE fields = 2 AND src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v))"""

# ranks(damping, pagerank), parsed from the rank files.
STORED_RANKS_CTE = r"""
rank_text AS (
    SELECT file_name, trim(line, ' ' || chr(9)) AS text FROM rank_lines
    WHERE regexp_full_match(file_name, 'dist_[0-9]\.[0-9]{2}\.txt')),
ranks AS (
    SELECT CAST(file_name[6:9] AS DECIMAL(3, 2)) AS damping, TRY_CAST(text AS DOUBLE) AS pagerank
    FROM rank_text
    WHERE regexp_full_match(text, '[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
      AND pagerank > 0 AND isfinite(pagerank))"""

# Vertices v(id, val, added), valid edges e(src, dst, weight), source(id) and landmarks origins(id).
WEIGHTED_GRAPH_CTE = """
listed AS (SELECT id, max(val) AS val FROM nodes GROUP BY id),
v AS MATERIALIZED (
    SELECT id, val, false AS added FROM listed
    UNION ALL
    SELECT id, 1, true FROM (SELECT src AS id FROM arcs UNION SELECT dst FROM arcs)
    WHERE id NOT IN (SELECT id FROM listed)),
e AS MATERIALIZED (SELECT src, dst, min(weight) AS weight FROM arcs WHERE weight >= 0 GROUP BY ALL),
source AS (SELECT id FROM nodes ORDER BY id LIMIT 1),
origins AS (SELECT id FROM v WHERE id IN (SELECT id FROM landmarks))"""

# Vertices v(id, name, age) and edges e(src, dst, relationship) of the social graph.
SOCIAL_GRAPH_CTE = """
v AS MATERIALIZED (
    SELECT * FROM people WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY age DESC NULLS LAST, name NULLS LAST) = 1),
e AS MATERIALIZED (
    SELECT * FROM relationships WHERE src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v))"""

# The social graph plus friends(src, dst), with every friendship in both directions.
FRIEND_GRAPH_CTE = f"""{SOCIAL_GRAPH_CTE},
friends AS MATERIALIZED (
    SELECT src, dst FROM e WHERE relationship = 'friend' AND src <> dst
    UNION SELECT dst, src FROM e WHERE relationship = 'friend' AND src <> dst)"""

# valid: the deduplicated valid changes, and pairs(src, dst, stored, live, last_change_id).
CHANGED_PAIRS_CTE = """
valid AS (
    SELECT DISTINCT * FROM link_changes
    WHERE op IN ('add', 'remove') AND src IS NOT NULL AND dst IS NOT NULL),
deciding AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY changed_at DESC, change_id DESC) = 1),
earlier AS (
    SELECT DISTINCT src, dst, true AS listed FROM links WHERE src IS NOT NULL AND dst IS NOT NULL),
pairs AS MATERIALIZED (
    SELECT src, dst, listed IS NOT NULL AS stored, coalesce(op = 'add', true) AS live,
           change_id AS last_change_id
    FROM earlier FULL JOIN deciding USING (src, dst))"""

# v(id) and e(src, dst, stored, live): links between known articles, before and after the changes.
CHANGED_GRAPH_CTE = f"""{CHANGED_PAIRS_CTE},
v AS MATERIALIZED (SELECT DISTINCT id FROM articles WHERE id IS NOT NULL),
e AS MATERIALIZED (FROM pairs WHERE src IN (FROM v) AND dst IN (FROM v))"""

SWEEP_DAMPING_FACTORS = "0.70, 0.75, 0.80, 0.85, 0.90, 0.95"
ORDER_BY_RANK_DESC = "ORDER BY round(pagerank, 9) DESC, id"


def pagerank_cte(
    name: str = "ranked",
    edges: str = "e",
    dampings: str = "0.85",
    iterations: int = 11,
    weight: str = "1",
) -> str:
    """Build ``<name>_steps(damping, iteration, id, rank, pagerank)`` and final ranks ``<name>``."""
    return f"""
{name}_shares AS MATERIALIZED (
    SELECT src, dst, {weight}::DOUBLE / sum({weight}) OVER (PARTITION BY src) AS share FROM {edges}
    UNION ALL SELECT id, id, 0 FROM v),
{name}_raw(damping, iteration, id, rank) AS (
    SELECT unnest([{dampings}])::DECIMAL(3, 2), 0, id, 1::DOUBLE FROM v
    UNION ALL
    SELECT damping, iteration + 1, dst, (1 - damping)::DOUBLE + damping::DOUBLE * sum(rank * share)
    FROM {name}_raw JOIN {name}_shares ON src = id
    WHERE iteration < {iterations}
    GROUP BY damping, iteration, dst),
{name}_steps AS (
    SELECT *, rank / avg(rank) OVER (PARTITION BY damping, iteration) AS pagerank FROM {name}_raw),
{name} AS (SELECT damping, id, pagerank FROM {name}_steps WHERE iteration = {iterations})"""


def shortest_paths_cte(
    name: str = "costs", origins: str = "source", edges: str = "e"
) -> str:
    """Build ``<name>(origin, id, cost, hops, path)``: the shortest paths from each origin."""
    return f"""
{name}(origin, id, cost, hops, path) USING KEY (origin, id) AS (
    SELECT id, id, 0::BIGINT, 0, [id] FROM {origins}
    UNION ALL (
        SELECT here.origin, arc.dst, here.cost + arc.weight AS total, here.hops + 1,
               list_append(here.path, arc.dst) AS longer
        FROM {name} here
        JOIN {edges} arc ON arc.src = here.id
        LEFT JOIN recurring.{name} known ON known.origin = here.origin AND known.id = arc.dst
        WHERE known.cost IS NULL OR total < known.cost
        QUALIFY row_number() OVER (
            PARTITION BY here.origin, arc.dst ORDER BY total, longer) = 1))"""


def min_label_cte(name: str, seed_query: str, edges: str) -> str:
    """Build ``<name>(id, label)``: the minimum label that reaches each vertex.

    ``seed_query`` selects the initial ``(id, label)`` rows.
    """
    return f"""
{name}(id, label) USING KEY (id) AS (
    {seed_query}
    UNION ALL (
        SELECT arc.dst, min(here.label)
        FROM {name} here
        JOIN {edges} arc ON arc.src = here.id
        LEFT JOIN recurring.{name} known ON known.id = arc.dst
        WHERE known.label IS NULL OR here.label < known.label
        GROUP BY arc.dst))"""


def top_ranked_cte(dampings: str = "0.85") -> str:
    """Build ``leaders`` (the top ten per iteration) and ``lists(damping, iteration, repeats)``."""
    return f"""{pagerank_cte(dampings=dampings, iterations=19)},
leaders AS MATERIALIZED (
    SELECT *, (row_number() OVER (PARTITION BY damping, iteration {ORDER_BY_RANK_DESC}))::INT AS position
    FROM ranked_steps WHERE iteration > 0 QUALIFY position <= 10),
lists AS (
    SELECT damping, iteration,
           ids = lag(ids) OVER (PARTITION BY damping ORDER BY iteration) AS repeats
    FROM (
        SELECT damping, iteration, list(id ORDER BY position) AS ids
        FROM (SELECT damping, unnest(range(1, 20))::INT AS iteration
              FROM unnest([{dampings}]) AS swept(damping))
        LEFT JOIN leaders USING (damping, iteration) GROUP BY ALL))"""


# Trailing CTEs and final SELECT that list the top ten per iteration until it first repeats.
TOP_UNTIL_STABLE = f"""{top_ranked_cte()},
settled AS (SELECT min(iteration) AS stable_at FROM lists WHERE repeats)
SELECT iteration, position, id, name, pagerank,
       iteration IS NOT DISTINCT FROM (SELECT stable_at FROM settled) AS is_stable
FROM leaders JOIN v USING (id)
WHERE iteration <= (SELECT coalesce(stable_at, 19) FROM settled)"""

# Final SELECT that computes summary statistics over ranks(damping, pagerank).
RANK_STATS = """
SELECT damping, count(*) AS n, avg(pagerank) AS mean, stddev_pop(pagerank) / count(*) AS stddev_norm
FROM ranks GROUP BY damping"""
