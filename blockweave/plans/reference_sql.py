"""DuckDB statements of what the model, codebook and profiling jobs return.

Written cell by cell over views named like the input tables, independently
of the Spark code, so that tests can compare the two.  Distances are sums
over cells ``(G[r, w[j]] - x[i, j])^2``; ties go to the lowest id.
"""

from blockweave.sources.reference_sql import CLEAN_MATRIX_CTE


def model_cte(model_id: str) -> str:
    """Blocks ``g(r, l, p)``, columns ``w(j, l)`` and cell-level row distances ``dist(row_id, r, d)``."""
    return f"""{CLEAN_MATRIX_CTE},
g AS (SELECT row_cluster AS r, col_cluster AS l, prototype AS p FROM coclust_models WHERE model_id = '{model_id}'),
w AS (SELECT channel_id AS j, col_cluster AS l FROM column_clusters WHERE model_id = '{model_id}'),
dist AS (
  SELECT c.row_id, g.r, sum((g.p - c.x) * (g.p - c.x)) AS d
  FROM cells c JOIN w ON w.j = c.j JOIN g ON g.l = w.l
  GROUP BY c.row_id, g.r
),
assigned AS (
  SELECT row_id, r AS row_cluster, d AS dist FROM (
    SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY d, r) AS k FROM dist) WHERE k = 1
)"""


MATRIX_SHAPE_SQL = """
SELECT count(*) AS n_rows, count(*) FILTER (WHERE features IS NULL) AS n_null,
       CAST(min(len(features)) AS INTEGER) AS min_width, CAST(max(len(features)) AS INTEGER) AS max_width
FROM observations
"""

TO_CELLS_SQL = f"WITH {CLEAN_MATRIX_CTE} SELECT row_id, CAST(j AS INTEGER) AS col_id, x AS value FROM cells"

ROW_DISTANCES_SQL = f"WITH {model_cte('cc_mid')} SELECT row_id, r AS row_cluster, d AS dist FROM dist"

NEAREST_ROW_CLUSTER_SQL = f"WITH {model_cte('cc_mid')} SELECT row_id, row_cluster, dist FROM assigned"

ROW_CLUSTER_MOMENTS_SQL = f"""
WITH {model_cte('cc_mid')}
SELECT a.row_cluster, CAST(c.j AS INTEGER) AS channel_id, count(*) AS n, sum(c.x) AS s, sum(c.x * c.x) AS q
FROM assigned a JOIN cells c USING (row_id) GROUP BY ALL
"""

BLOCK_STATS_SQL = f"""
WITH {model_cte('cc_mid')}
SELECT a.row_cluster, w.l AS col_cluster, count(*) AS n, sum(c.x) AS total
FROM assigned a JOIN cells c USING (row_id) JOIN w ON w.j = c.j GROUP BY ALL
"""

COLUMN_COSTS_SQL = f"""
WITH {model_cte('cc_mid')},
costs AS (
  SELECT CAST(c.j AS INTEGER) AS channel_id, g.l AS col_cluster, sum((g.p - c.x) * (g.p - c.x)) AS cost
  FROM assigned a JOIN cells c USING (row_id) JOIN g ON g.r = a.row_cluster GROUP BY ALL
)
SELECT * FROM costs
"""

BEST_COLUMN_SQL = f"""
WITH costs AS ({COLUMN_COSTS_SQL})
SELECT channel_id, col_cluster, cost FROM (
  SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY cost, col_cluster) AS k FROM costs) WHERE k = 1
"""

HARD_UPDATE_SQL = f"""
WITH {model_cte('cc_mid')},
stats AS (
  SELECT a.row_cluster AS r, w.l, count(*) AS n, sum(c.x) AS total
  FROM assigned a JOIN cells c USING (row_id) JOIN w ON w.j = c.j GROUP BY ALL
),
overall AS (SELECT sum(x) / count(*) AS m FROM cells)
SELECT g.r AS row_cluster, g.l AS col_cluster,
       coalesce(s.total / s.n, (SELECT m FROM overall)) AS prototype, coalesce(s.n, 0) AS n
FROM g LEFT JOIN stats s ON s.r = g.r AND s.l = g.l
"""

# Decaying kernel at t = 0: T = 8, h = exp(-(|r - a| + |l - b|) / T).
TOPOLOGICAL_UPDATE_SQL = f"""
WITH {model_cte('cc_mid')},
stats AS (
  SELECT a.row_cluster AS r, w.l, count(*) AS n, sum(c.x) AS total
  FROM assigned a JOIN cells c USING (row_id) JOIN w ON w.j = c.j GROUP BY ALL
),
weighted AS (
  SELECT g.r AS a, g.l AS b, exp(-(abs(s.r - g.r) + abs(s.l - g.l)) / 8.0) AS h, s.n AS wn, s.total AS wt
  FROM g, stats s
),
smoothed AS (SELECT a, b, coalesce(sum(h * wt) / nullif(sum(h * wn), 0), 0) AS prototype
             FROM weighted GROUP BY a, b)
SELECT g.r AS row_cluster, g.l AS col_cluster, coalesce(m.prototype, 0) AS prototype, coalesce(s.n, 0) AS n
FROM g LEFT JOIN smoothed m ON m.a = g.r AND m.b = g.l
LEFT JOIN stats s ON s.r = g.r AND s.l = g.l
"""

ONE_ROUND_BLOCKS_SQL = f"""
WITH {model_cte('cc_small')},
costs AS (
  SELECT c.j, g.l, sum((g.p - c.x) * (g.p - c.x)) AS cost
  FROM assigned a JOIN cells c USING (row_id) JOIN g ON g.r = a.row_cluster GROUP BY ALL
),
w2 AS (SELECT j, l FROM (SELECT *, row_number() OVER (PARTITION BY j ORDER BY cost, l) AS k FROM costs) WHERE k = 1),
stats AS (
  SELECT a.row_cluster AS r, w2.l, count(*) AS n, sum(c.x) AS total
  FROM assigned a JOIN cells c USING (row_id) JOIN w2 ON w2.j = c.j GROUP BY ALL
),
overall AS (SELECT sum(x) / count(*) AS m FROM cells)
SELECT g.r AS row_cluster, g.l AS col_cluster, coalesce(s.n, 0) AS n,
       coalesce(s.total / s.n, (SELECT m FROM overall)) AS prototype
FROM g LEFT JOIN stats s ON s.r = g.r AND s.l = g.l
"""

ORDER_ROWS_SQL = f"""
WITH {model_cte('cc_mid')}
SELECT row_id, row_cluster, row_number() OVER (ORDER BY row_cluster, row_id) - 1 AS position FROM assigned
"""

REORGANIZE_SQL = f"""
WITH {model_cte('cc_mid')},
ordered AS (SELECT row_id, row_cluster, row_number() OVER (ORDER BY row_cluster, row_id) - 1 AS position
            FROM assigned),
perm AS (SELECT j, row_number() OVER (ORDER BY l, j) AS k FROM w)
SELECT o.row_id, o.row_cluster, o.position,
       list(CAST(p.j AS INTEGER) ORDER BY p.k) AS col_order,
       list(c.x ORDER BY p.k) AS features
FROM ordered o JOIN cells c USING (row_id) JOIN perm p ON p.j = c.j
GROUP BY o.row_id, o.row_cluster, o.position
"""

CLUSTER_LABEL_CONTINGENCY_SQL = f"""
WITH {model_cte('cc_mid')}
SELECT a.row_cluster, c.label, count(*) AS n FROM assigned a JOIN clean c USING (row_id) GROUP BY ALL
"""

MODEL_AGREEMENT_SQL = f"""
WITH {model_cte('cc_small')},
first_model AS (SELECT * FROM assigned),
g2 AS (SELECT row_cluster AS r, col_cluster AS l, prototype AS p FROM coclust_models WHERE model_id = 'cc_mid'),
w2 AS (SELECT channel_id AS j, col_cluster AS l FROM column_clusters WHERE model_id = 'cc_mid'),
dist2 AS (
  SELECT c.row_id, g2.r, sum((g2.p - c.x) * (g2.p - c.x)) AS d
  FROM cells c JOIN w2 ON w2.j = c.j JOIN g2 ON g2.l = w2.l GROUP BY ALL
),
second_model AS (
  SELECT row_id, r FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY d, r) AS k FROM dist2)
  WHERE k = 1
)
SELECT f.row_cluster AS cluster_a, s.r AS cluster_b, count(*) AS n
FROM first_model f JOIN second_model s USING (row_id) GROUP BY ALL
"""

QUANTIZATION_ERROR_SQL = f"""
WITH {model_cte('cc_mid')}
SELECT c.instrument_id, count(*) AS n_rows, avg(a.dist) AS mean_dist, max(a.dist) AS max_dist,
       any_value(i.instrument_id) IS NOT NULL AS known, any_value(i.site) AS site
FROM assigned a JOIN clean c USING (row_id)
LEFT JOIN instruments i ON i.instrument_id = c.instrument_id
GROUP BY c.instrument_id
"""

ROW_CLUSTER_SHARE_BY_DAY_SQL = f"""
WITH {model_cte('cc_mid')},
days AS (
  SELECT CAST(timezone('UTC', c.recorded_at) AS DATE) AS day, a.row_cluster
  FROM assigned a JOIN clean c USING (row_id)),
counts AS (SELECT day, row_cluster, count(*) AS n FROM days GROUP BY ALL)
SELECT day, row_cluster, n, n / sum(n) OVER (PARTITION BY day) AS share FROM counts
"""

TOP_OUTLIER_ROWS_SQL = f"""
WITH {model_cte('cc_mid')}
SELECT CAST(row_number() OVER (ORDER BY a.dist DESC, a.row_id) AS INTEGER) AS rank,
       a.row_id, c.instrument_id, a.row_cluster, a.dist
FROM assigned a JOIN clean c USING (row_id)
ORDER BY a.dist DESC, a.row_id LIMIT 20
"""

CLUSTER_EXEMPLARS_SQL = f"""
WITH {model_cte('cc_mid')}
SELECT row_cluster, rank, row_id, dist FROM (
  SELECT row_cluster, CAST(row_number() OVER (PARTITION BY row_cluster ORDER BY dist, row_id) AS INTEGER) AS rank,
         row_id, dist FROM assigned) WHERE rank <= 3
"""

COLUMN_CLUSTER_MEMBERS_SQL = """
SELECT cc.model_id, cc.col_cluster, CAST(count(*) AS INTEGER) AS n_channels,
       list(ch.channel_name ORDER BY cc.channel_id) AS channel_names
FROM column_clusters cc JOIN channels ch USING (channel_id) GROUP BY ALL
"""

ROW_CLUSTER_CENTROIDS_SQL = f"""
WITH {model_cte('cc_mid')},
means AS (SELECT a.row_cluster, c.j, avg(c.x) AS m, count(*) AS n
          FROM assigned a JOIN cells c USING (row_id) GROUP BY ALL)
SELECT row_cluster, any_value(n) AS n, list(m ORDER BY j) AS centroid FROM means GROUP BY row_cluster
"""


def _codebook_cte(model_id: str, name: str) -> str:
    return f"""
{name}_centers AS (SELECT cluster, grid_row, grid_col, center FROM codebook WHERE model_id = '{model_id}'),
{name}_dist AS (
  SELECT c.row_id, k.cluster, sum((k.center[c.j + 1] - c.x) * (k.center[c.j + 1] - c.x)) AS d
  FROM cells c, {name}_centers k GROUP BY ALL
),
{name} AS (
  SELECT row_id, cluster, d AS dist FROM (
    SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY d, cluster) AS k FROM {name}_dist) WHERE k = 1
)"""


NEAREST_PROTOTYPE_SQL = f"""
WITH {CLEAN_MATRIX_CTE}, {_codebook_cte('som_a', 'na')}
SELECT na.row_id, na.cluster, na.dist, k.grid_row, k.grid_col
FROM na JOIN na_centers k USING (cluster)
"""

CODEBOOK_HIT_MAP_SQL = f"""
WITH {CLEAN_MATRIX_CTE}, {_codebook_cte('som_a', 'na')}
SELECT k.cluster, k.grid_row, k.grid_col, count(na.row_id) AS hits, avg(na.dist) AS mean_dist
FROM na_centers k LEFT JOIN na USING (cluster) GROUP BY ALL
"""

CODEBOOK_VERSION_REASSIGNMENT_SQL = f"""
WITH {CLEAN_MATRIX_CTE}, {_codebook_cte('som_a', 'va')}, {_codebook_cte('som_b', 'vb')}
SELECT va.cluster AS cluster_a, vb.cluster AS cluster_b, count(*) AS n
FROM va JOIN vb USING (row_id) GROUP BY ALL
"""

NEAREST_PROTOTYPE_CLASSIFIER_SQL = f"""
WITH {CLEAN_MATRIX_CTE}, {_codebook_cte('som_a', 'na')},
votes AS (
  SELECT na.cluster, c.label, count(*) AS n FROM na JOIN clean c USING (row_id)
  WHERE c.label IS NOT NULL GROUP BY ALL),
classes AS (
  SELECT cluster, label AS predicted_label FROM (
    SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY n DESC, label) AS k FROM votes) WHERE k = 1)
SELECT na.row_id, na.cluster, c.label, k.predicted_label, k.predicted_label = c.label AS correct
FROM na JOIN clean c USING (row_id) LEFT JOIN classes k USING (cluster)
"""

PROTOTYPE_SHIFT_SQL = """
WITH a AS (SELECT cluster, unnest(center) AS x, unnest(range(len(center))) AS j FROM codebook WHERE model_id = 'som_a'),
     b AS (SELECT cluster, unnest(center) AS y, unnest(range(len(center))) AS j FROM codebook WHERE model_id = 'som_b')
SELECT cluster, sum((x - y) * (x - y)) AS shift FROM a JOIN b USING (cluster, j) GROUP BY cluster
"""

PROTOTYPE_DISTANCES_SQL = """
WITH v AS (SELECT cluster, unnest(center) AS x, unnest(range(len(center))) AS j FROM codebook WHERE model_id = 'som_a')
SELECT p.cluster AS a, q.cluster AS b, sum((p.x - q.x) * (p.x - q.x)) AS dist
FROM v p JOIN v q ON p.j = q.j AND p.cluster < q.cluster GROUP BY ALL
"""

SOM_NEIGHBOUR_DISTANCES_SQL = """
WITH k AS (SELECT cluster, grid_row, grid_col, center FROM codebook WHERE model_id = 'som_a'),
v AS (SELECT cluster, unnest(center) AS x, unnest(range(len(center))) AS j FROM k),
pairs AS (
  SELECT p.cluster AS a, q.cluster AS b FROM k p JOIN k q
  ON abs(p.grid_row - q.grid_row) + abs(p.grid_col - q.grid_col) = 1),
d AS (
  SELECT pairs.a, pairs.b, sum((va.x - vb.x) * (va.x - vb.x)) AS d
  FROM pairs JOIN v va ON va.cluster = pairs.a JOIN v vb ON vb.cluster = pairs.b AND vb.j = va.j GROUP BY ALL)
SELECT k.cluster, CAST(count(d.b) AS INTEGER) AS neighbours, avg(d.d) AS mean_neighbour_dist
FROM k LEFT JOIN d ON d.a = k.cluster GROUP BY k.cluster
"""

EVENTS_COUNT_MATRIX_SQL = """
WITH e AS (SELECT user_id, lower(trim(event_type)) AS t FROM events
           WHERE user_id IS NOT NULL AND lower(trim(event_type)) IN ('click', 'error', 'purchase', 'signup', 'view'))
SELECT user_id,
       [CAST(count(*) FILTER (WHERE t = 'click') AS DOUBLE), CAST(count(*) FILTER (WHERE t = 'error') AS DOUBLE),
        CAST(count(*) FILTER (WHERE t = 'purchase') AS DOUBLE), CAST(count(*) FILTER (WHERE t = 'signup') AS DOUBLE),
        CAST(count(*) FILTER (WHERE t = 'view') AS DOUBLE)] AS features,
       count(*) AS total
FROM e GROUP BY user_id
"""

ZSCORE_COLUMNS_SQL = f"""
WITH {CLEAN_MATRIX_CTE},
stats AS (SELECT j, avg(x) AS m, stddev_pop(x) AS s FROM cells GROUP BY j)
SELECT c.row_id, list(CASE WHEN s.s = 0 THEN 0.0 ELSE (c.x - s.m) / s.s END ORDER BY c.j) AS features
FROM cells c JOIN stats s USING (j) GROUP BY c.row_id
"""

CHANNEL_STATS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY ingested_at DESC) AS rn FROM observations),
latest AS (SELECT * FROM ranked WHERE rn = 1 AND features IS NOT NULL),
v AS (SELECT obs_id, unnest(range(40)) AS j FROM latest),
x AS (SELECT v.j, CASE WHEN v.j < len(l.features) THEN l.features[v.j + 1] END AS x
      FROM v JOIN latest l USING (obs_id))
SELECT CAST(j AS INTEGER) AS channel_id,
       count(*) FILTER (WHERE x IS NOT NULL AND isfinite(x)) AS n_finite,
       count(*) FILTER (WHERE x IS NULL) AS n_missing,
       count(*) FILTER (WHERE isnan(x)) AS n_nan,
       count(*) FILTER (WHERE isinf(x)) AS n_inf,
       avg(x) FILTER (WHERE isfinite(x)) AS mean,
       stddev_samp(x) FILTER (WHERE isfinite(x)) AS stddev,
       min(x) FILTER (WHERE isfinite(x)) AS min,
       max(x) FILTER (WHERE isfinite(x)) AS max
FROM x GROUP BY j
"""

INSTRUMENT_QUALITY_SQL = """
WITH rows AS (
  SELECT instrument_id, count(*) AS n_rows,
         count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(recorded_at) > 86400000000) AS late_rows
  FROM observations GROUP BY ALL),
dist AS (SELECT instrument_id, count(*) AS d FROM (SELECT DISTINCT * FROM observations) GROUP BY ALL),
ranked AS (
  SELECT instrument_id, obs_id, features,
         row_number() OVER (PARTITION BY instrument_id, obs_id ORDER BY ingested_at DESC) AS rn,
         count(DISTINCT ingested_at) OVER (PARTITION BY instrument_id, obs_id) AS versions
  FROM observations),
ids AS (
  SELECT instrument_id,
         count(*) FILTER (WHERE versions > 1) AS corrected_ids,
         count(*) FILTER (WHERE NOT coalesce(features IS NOT NULL AND len(features) = 40 AND
               len(list_filter(features, lambda x: x IS NOT NULL AND isfinite(x))) = 40, false)) AS invalid_ids
  FROM ranked WHERE rn = 1 GROUP BY ALL)
SELECT r.instrument_id, r.n_rows, r.n_rows - d.d AS repeated_rows, i.corrected_ids, i.invalid_ids, r.late_rows,
       r.instrument_id IN (SELECT instrument_id FROM instruments) AS known
FROM rows r JOIN dist d USING (instrument_id) JOIN ids i USING (instrument_id)
"""

CHANNEL_CORRELATION_SQL = f"""
WITH {CLEAN_MATRIX_CTE}
SELECT CAST(p.j AS INTEGER) AS a, CAST(q.j AS INTEGER) AS b,
       CASE WHEN stddev_pop(p.x) = 0 OR stddev_pop(q.x) = 0 THEN NULL ELSE corr(p.x, q.x) END AS corr
FROM cells p JOIN cells q ON p.row_id = q.row_id AND p.j < q.j
GROUP BY p.j, q.j
"""

LINEITEM_SCALED_SQL = """
WITH ok AS (
  SELECT l_orderkey, l_linenumber, l_quantity AS a, l_extendedprice AS b, l_discount AS c, l_tax AS d FROM lineitem
  WHERE isfinite(l_quantity) AND isfinite(l_extendedprice) AND isfinite(l_discount) AND isfinite(l_tax)),
s AS (SELECT avg(a) ma, stddev_pop(a) sa, avg(b) mb, stddev_pop(b) sb, avg(c) mc, stddev_pop(c) sc,
             avg(d) md, stddev_pop(d) sd FROM ok)
SELECT l_orderkey, l_linenumber,
       [CASE WHEN sa = 0 THEN 0 ELSE (a - ma) / sa END, CASE WHEN sb = 0 THEN 0 ELSE (b - mb) / sb END,
        CASE WHEN sc = 0 THEN 0 ELSE (c - mc) / sc END, CASE WHEN sd = 0 THEN 0 ELSE (d - md) / sd END] AS features
FROM ok, s
"""

REORGANIZE_TRUNCATED_SQL = f"""
WITH r AS ({REORGANIZE_SQL})
SELECT row_id, row_cluster, position, list_transform(features, lambda v: CAST(trunc(v) AS INTEGER)) AS features
FROM r
"""

SAVED_MODEL_REORGANIZE_SQL = f"""
WITH {model_cte('cc_mid')},
ordered AS (SELECT row_id, row_cluster, dist, row_number() OVER (ORDER BY row_cluster, row_id) - 1 AS position
            FROM assigned),
perm AS (SELECT j, row_number() OVER (ORDER BY l, j) AS k FROM w)
SELECT o.row_id, o.row_cluster, o.dist, o.position, list(c.x ORDER BY p.k) AS features
FROM ordered o JOIN cells c USING (row_id) JOIN perm p ON p.j = c.j
GROUP BY o.row_id, o.row_cluster, o.dist, o.position
"""

# One double k-means round on the embeddings scaled by 1000, from w[j] = j mod 4, G[r, l] = 20 r - 10 l.
EMBEDDINGS_ONE_ROUND_SQL = """
WITH rows AS (
  SELECT vec_id AS row_id, list_transform(embedding, lambda v: round(CAST(v AS DOUBLE) * 1000)) AS f
  FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) = 64
    AND len(list_filter(embedding, lambda v: v IS NOT NULL AND isfinite(v))) = 64),
cells AS (SELECT row_id, unnest(range(64)) AS j, unnest(f) AS x FROM rows),
g AS (SELECT r, l, 20.0 * r - 10.0 * l AS p FROM range(3) t1(r), range(4) t2(l)),
w AS (SELECT j, j % 4 AS l FROM range(64) t(j)),
dist AS (SELECT c.row_id, g.r, sum((g.p - c.x) * (g.p - c.x)) AS d
         FROM cells c JOIN w USING (j) JOIN g ON g.l = w.l GROUP BY ALL),
assigned AS (SELECT row_id, r AS row_cluster FROM (
  SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY d, r) AS k FROM dist) WHERE k = 1),
costs AS (SELECT c.j, g.l, sum((g.p - c.x) * (g.p - c.x)) AS cost
          FROM assigned a JOIN cells c USING (row_id) JOIN g ON g.r = a.row_cluster GROUP BY ALL),
w2 AS (SELECT j, l FROM (SELECT *, row_number() OVER (PARTITION BY j ORDER BY cost, l) AS k FROM costs) WHERE k = 1),
stats AS (SELECT a.row_cluster AS r, w2.l, count(*) AS n, sum(c.x) AS total
          FROM assigned a JOIN cells c USING (row_id) JOIN w2 ON w2.j = c.j GROUP BY ALL),
overall AS (SELECT sum(x) / count(*) AS m FROM cells)
SELECT CAST(g.r AS INTEGER) AS row_cluster, CAST(g.l AS INTEGER) AS col_cluster, coalesce(s.n, 0) AS n,
       coalesce(s.total / s.n, (SELECT m FROM overall)) AS prototype
FROM g LEFT JOIN stats s ON s.r = g.r AND s.l = g.l
"""

PURITY_BY_MODEL_SQL = f"""
WITH {CLEAN_MATRIX_CTE},
g AS (SELECT model_id, row_cluster AS r, col_cluster AS l, prototype AS p FROM coclust_models),
w AS (SELECT model_id, channel_id AS j, col_cluster AS l FROM column_clusters),
labelled AS (SELECT row_id FROM clean WHERE label IS NOT NULL),
dist AS (
  SELECT w.model_id, c.row_id, g.r, sum((g.p - c.x) * (g.p - c.x)) AS d
  FROM cells c JOIN labelled USING (row_id) JOIN w ON w.j = c.j
  JOIN g ON g.model_id = w.model_id AND g.l = w.l GROUP BY ALL),
assigned AS (SELECT model_id, row_id, r FROM (
  SELECT *, row_number() OVER (PARTITION BY model_id, row_id ORDER BY d, r) AS k FROM dist) WHERE k = 1),
votes AS (SELECT a.model_id, a.r, c.label, count(*) AS n FROM assigned a JOIN clean c USING (row_id) GROUP BY ALL),
per AS (SELECT model_id, r, max(n) AS top, sum(n) AS n FROM votes GROUP BY ALL)
SELECT model_id, sum(n) AS n_rows, sum(top) / sum(n) AS purity, CAST(count(*) AS INTEGER) AS n_used_clusters
FROM per GROUP BY model_id
"""

BAND_BLOCK_MEANS_SQL = f"""
WITH {model_cte('cc_mid')}
SELECT a.row_cluster, ch.band, count(*) AS n, avg(c.x) AS mean
FROM assigned a JOIN cells c USING (row_id) JOIN channels ch ON ch.channel_id = c.j GROUP BY ALL
"""

INSTRUMENT_CLUSTER_MIX_SQL = f"""
WITH {model_cte('cc_mid')},
counts AS (SELECT c.instrument_id, a.row_cluster, count(*) AS n FROM assigned a JOIN clean c USING (row_id) GROUP BY ALL)
SELECT instrument_id, row_cluster, n, n / sum(n) OVER (PARTITION BY instrument_id) AS share FROM counts
"""

CLUSTER_SIZES_BY_MODEL_SQL = f"""
WITH {CLEAN_MATRIX_CTE},
g AS (SELECT model_id, row_cluster AS r, col_cluster AS l, prototype AS p FROM coclust_models),
w AS (SELECT model_id, channel_id AS j, col_cluster AS l FROM column_clusters),
dist AS (
  SELECT w.model_id, c.row_id, g.r, sum((g.p - c.x) * (g.p - c.x)) AS d
  FROM cells c JOIN w ON w.j = c.j JOIN g ON g.model_id = w.model_id AND g.l = w.l GROUP BY ALL),
assigned AS (SELECT model_id, r FROM (
  SELECT *, row_number() OVER (PARTITION BY model_id, row_id ORDER BY d, r) AS k FROM dist) WHERE k = 1),
grid AS (SELECT DISTINCT model_id, row_cluster AS r FROM coclust_models)
SELECT grid.model_id, grid.r AS row_cluster, count(assigned.r) AS n
FROM grid LEFT JOIN assigned ON assigned.model_id = grid.model_id AND assigned.r = grid.r
GROUP BY grid.model_id, grid.r
"""

CODEBOOK_DRIFT_BY_DAY_SQL = f"""
WITH {CLEAN_MATRIX_CTE}, {_codebook_cte('som_a', 'na')}
SELECT CAST(timezone('UTC', c.recorded_at) AS DATE) AS day, count(*) AS n, avg(na.dist) AS mean_dist,
       max(na.dist) AS max_dist
FROM na JOIN clean c USING (row_id) GROUP BY ALL
"""

# Distances count usable cells only; a gap takes the prototype of its block.
COMPLETED_READINGS_SQL = """
WITH latest AS (
  SELECT obs_id, features FROM (
    SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY ingested_at DESC) AS k FROM observations)
  WHERE k = 1 AND len(features) = 40),
cells AS (
  SELECT obs_id, i - 1 AS j, features[i] AS x, coalesce(isfinite(features[i]), false) AS usable
  FROM latest, range(1, 41) t(i)),
centers AS (
  SELECT m.row_cluster, c.channel_id AS j, m.prototype AS p
  FROM coclust_models m JOIN column_clusters c USING (model_id, col_cluster) WHERE model_id = 'cc_mid'),
distances AS (
  SELECT obs_id, row_cluster, sum((p - x) * (p - x)) AS d
  FROM cells JOIN centers USING (j) WHERE usable GROUP BY ALL),
nearest AS (
  SELECT obs_id, row_cluster FROM distances
  QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY d, row_cluster) = 1)
SELECT obs_id, row_cluster, list(CASE WHEN usable THEN x ELSE p END ORDER BY j) AS features,
       CAST(count(*) FILTER (WHERE NOT usable) AS INTEGER) AS n_filled
FROM nearest JOIN cells USING (obs_id) JOIN centers USING (row_cluster, j) GROUP BY ALL
"""
