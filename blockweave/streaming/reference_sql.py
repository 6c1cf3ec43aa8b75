"""DuckDB statements of the final results of the cell-stream jobs over the whole table."""


def _current_cells(extra_filter: str = "TRUE") -> str:
    return f"""
kept AS (SELECT * FROM cell_readings WHERE {extra_filter}),
known AS (SELECT * FROM kept WHERE channel_id BETWEEN 0 AND 39),
current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sample_id, channel_id ORDER BY arrived_at DESC) AS k FROM known)
  WHERE k = 1),
samples AS (
  SELECT sample_id, any_value(instrument_id) AS instrument_id, any_value(read_at) AS read_at,
         count(*) FILTER (WHERE value IS NOT NULL AND isfinite(value)) AS usable,
         list(value ORDER BY channel_id) AS features, max(arrived_at) AS last_arrived_at
  FROM current GROUP BY sample_id)"""


ASSEMBLED_ROWS_SQL = f"""
WITH {_current_cells()}
SELECT sample_id, instrument_id, read_at, features, last_arrived_at FROM samples WHERE usable = 40
"""

# Cells that arrive more than one day after their sample was read are ignored.
ASSEMBLED_ROWS_WITHIN_A_DAY_SQL = f"""
WITH {_current_cells("epoch_us(arrived_at) - epoch_us(read_at) <= 86400000000")}
SELECT sample_id, instrument_id, read_at, features, last_arrived_at FROM samples WHERE usable = 40
"""

INCOMPLETE_SAMPLES_SQL = f"""
WITH {_current_cells()},
all_samples AS (
  SELECT sample_id, any_value(instrument_id) AS instrument_id,
         count(*) FILTER (WHERE channel_id NOT BETWEEN 0 AND 39) AS n_unknown_channel_cells
  FROM cell_readings GROUP BY sample_id),
channels AS (SELECT unnest(range(40)) AS channel_id),
grid AS (SELECT a.sample_id, c.channel_id FROM all_samples a, channels c),
status AS (
  SELECT g.sample_id, g.channel_id, cur.sample_id IS NULL AS missing,
         cur.sample_id IS NOT NULL AND NOT coalesce(isfinite(cur.value), false) AS unusable
  FROM grid g LEFT JOIN current cur USING (sample_id, channel_id))
SELECT a.sample_id, a.instrument_id,
       coalesce(list(CAST(s.channel_id AS INTEGER) ORDER BY s.channel_id) FILTER (WHERE s.missing), []) AS missing,
       coalesce(list(CAST(s.channel_id AS INTEGER) ORDER BY s.channel_id) FILTER (WHERE s.unusable), []) AS unusable,
       any_value(a.n_unknown_channel_cells) AS n_unknown_channel_cells
FROM all_samples a JOIN status s USING (sample_id)
GROUP BY a.sample_id, a.instrument_id
HAVING count(*) FILTER (WHERE s.missing OR s.unusable) > 0
"""


def _scored(model_id: str) -> str:
    return f"""
WITH {_current_cells()},
complete AS (SELECT sample_id, instrument_id, features FROM samples WHERE usable = 40),
cells AS (SELECT sample_id, unnest(range(40)) AS j, unnest(features) AS x FROM complete),
g AS (SELECT row_cluster AS r, col_cluster AS l, prototype AS p FROM coclust_models WHERE model_id = '{model_id}'),
w AS (SELECT channel_id AS j, col_cluster AS l FROM column_clusters WHERE model_id = '{model_id}'),
dist AS (SELECT c.sample_id, g.r, sum((g.p - c.x) * (g.p - c.x)) AS d
         FROM cells c JOIN w USING (j) JOIN g ON g.l = w.l GROUP BY ALL),
assigned AS (SELECT sample_id, r AS row_cluster, d AS dist FROM (
  SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY d, r) AS k FROM dist) WHERE k = 1)"""


SCORED_SAMPLES_SQL = _scored("cc_mid") + """
SELECT a.sample_id, c.instrument_id, a.row_cluster, a.dist FROM assigned a JOIN complete c USING (sample_id)
"""

SAMPLE_BLOCK_TOTALS_SQL = _scored("cc_small") + """
SELECT a.row_cluster, w.l AS col_cluster, count(*) AS n, sum(c.x) AS total
FROM assigned a JOIN cells c USING (sample_id) JOIN w USING (j) GROUP BY ALL
"""

CURRENT_OBSERVATION_SCORES_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY ingested_at DESC) AS rn
                 FROM observations) WHERE rn = 1),
flagged AS (
  SELECT obs_id, features, coalesce(features IS NOT NULL AND len(features) = 40 AND
         len(list_filter(features, lambda x: x IS NOT NULL AND isfinite(x))) = 40, false) AS valid FROM latest),
cells AS (SELECT obs_id, unnest(range(40)) AS j, unnest(features) AS x FROM flagged WHERE valid),
g AS (SELECT row_cluster AS r, col_cluster AS l, prototype AS p FROM coclust_models WHERE model_id = 'cc_mid'),
w AS (SELECT channel_id AS j, col_cluster AS l FROM column_clusters WHERE model_id = 'cc_mid'),
dist AS (SELECT c.obs_id, g.r, sum((g.p - c.x) * (g.p - c.x)) AS d
         FROM cells c JOIN w USING (j) JOIN g ON g.l = w.l GROUP BY ALL),
assigned AS (SELECT obs_id, r, d FROM (
  SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY d, r) AS k FROM dist) WHERE k = 1)
SELECT f.obs_id, f.valid, a.r AS row_cluster, a.d AS dist FROM flagged f LEFT JOIN assigned a USING (obs_id)
"""
