"""DuckDB SQL equivalents of the :mod:`filmframe.queries.clustering` queries with deterministic results."""

from filmframe.queries.shared_sql import GENRES_CTE

GENRE_VECTORS_SQL = f"""
WITH {GENRES_CTE},
members AS (
    SELECT row_id, dense_rank() OVER (ORDER BY token) - 1 AS place
    FROM (SELECT row_id, unnest(tokens) AS token FROM genre_sets)
)
SELECT row_id, (SELECT max(place) + 1 FROM members)::INT AS vector_size,
    string_agg(place::VARCHAR, ',' ORDER BY place) AS set_positions
FROM members GROUP BY row_id
"""

# Brute-force DBSCAN: compare all pairs of distinct genre sets.
_DBSCAN_TEMPLATE = """
sets AS (SELECT tokens, min(row_id) AS node, count(*) AS n_rows FROM genre_sets GROUP BY tokens),
near AS (
    SELECT eps, a.node, b.node AS other, b.n_rows AS other_rows
    FROM sets AS a, sets AS b, unnest({radii}::DOUBLE[]) AS radii(eps)
    WHERE sqrt(len(a.tokens) + len(b.tokens) - 2 * len(list_intersect(a.tokens, b.tokens))) <= eps
),
points AS (
    SELECT eps, min_samples, node, sum(other_rows) >= min_samples AS is_core
    FROM near, unnest({sizes}) AS sizes(min_samples) GROUP BY eps, min_samples, node
),
reached AS (
    SELECT eps, min_samples, node, is_core, node AS source FROM points WHERE is_core
    UNION
    SELECT points.*, source
    FROM reached JOIN near USING (eps, node)
    JOIN points ON (points.eps, points.min_samples, points.node) = (reached.eps, reached.min_samples, other)
    WHERE reached.is_core AND (source < other OR NOT points.is_core)
),
clustered AS (
    SELECT eps, min_samples, node, dense_rank() OVER (PARTITION BY eps, min_samples ORDER BY min(source)) - 1 AS cluster
    FROM reached GROUP BY eps, min_samples, node
)
SELECT eps, min_samples, array_to_string(tokens, '|') AS genre_set, n_rows,
    CASE WHEN is_core THEN 'core' WHEN cluster IS NULL THEN 'noise' ELSE 'border' END AS role,
    coalesce(cluster, -1) AS cluster
FROM points JOIN sets USING (node) LEFT JOIN clustered USING (eps, min_samples, node)
"""
DENSITY_CLUSTERS_SQL = f"WITH RECURSIVE {GENRES_CTE}, {_DBSCAN_TEMPLATE.format(radii=[0.9, 0.95, 1, 1.05], sizes=[10, 15, 20])}"
WIDE_DENSITY_CLUSTERS_SQL = f"WITH RECURSIVE {GENRES_CTE}, {_DBSCAN_TEMPLATE.format(radii=[1.5, 1.75], sizes=[50, 200])}"
