"""DuckDB statements of what the source jobs return, used to test them.

Each constant is plain SQL over views named like the input tables.  They are
written cell by cell, independently of the Spark code.
"""

# The clean matrix: latest version per obs_id, exactly 40 non-null finite values.
CLEAN_MATRIX_CTE = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY ingested_at DESC) AS rn
    FROM observations) WHERE rn = 1
),
clean AS (
  SELECT obs_id AS row_id, instrument_id, recorded_at, ingested_at, features, label
  FROM latest
  WHERE features IS NOT NULL AND len(features) = 40
    AND len(list_filter(features, lambda x: x IS NOT NULL AND isfinite(x))) = 40
),
cells AS (
  SELECT row_id, unnest(range(40)) AS j, unnest(features) AS x FROM clean
)"""

CLEAN_OBSERVATIONS_SQL = f"""
WITH {CLEAN_MATRIX_CTE}
SELECT row_id, instrument_id, recorded_at, ingested_at, features, label FROM clean
"""

CURRENT_OBSERVATIONS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY ingested_at DESC) AS rn,
         count(DISTINCT ingested_at) OVER (PARTITION BY obs_id) AS versions
  FROM observations)
SELECT obs_id, instrument_id, recorded_at, ingested_at, features, label, note,
       CAST(versions AS INTEGER) AS versions
FROM ranked WHERE rn = 1
"""

NUMBER_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _delimited_sql(table: str, sep: str, n_values: int, skip: str) -> str:
    sep_re = r"\s*" + "\\" + sep + r"\s*"
    good_re = "^" + NUMBER_RE + "(" + sep_re + NUMBER_RE + "){" + str(n_values) + "}$"
    return f"""
WITH stripped AS (
  SELECT file_name, line_no, line, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS t FROM {table}
),
shaped AS (
  SELECT *, NOT ({skip}) AND regexp_matches(t, '{good_re}') AS ok,
         string_split_regex(t, '{sep_re}') AS f
  FROM stripped
),
parsed AS (
  SELECT file_name, line_no,
         CAST(f[1:{n_values}] AS DOUBLE[]) AS features,
         CAST(f[{n_values + 1}] AS DOUBLE) AS last
  FROM shaped WHERE ok
)
SELECT file_name, line_no, features, CAST(last AS INTEGER) AS label
FROM parsed
WHERE last = floor(last) AND abs(last) < 2147483648
  AND len(list_filter(features, lambda x: isfinite(x))) = {n_values}
"""


WAVE_SKIP = "t = '' OR lower(trim(split_part(t, ',', 1))) = 'x1'"
LABELLED_SKIP = "t = '' OR starts_with(t, '#')"

# Good wave lines: 40 numbers and a whole-valued class, headers and blanks skipped.
WAVE_GOOD_LINES_SQL = ("SELECT file_name, line_no, features, label AS class FROM ("
                       + _delimited_sql("wave_csv_lines", ",", 40, WAVE_SKIP) + ")")

# Good labelled lines: 16 numbers and a whole-valued class, blanks and comments skipped.
LABELLED_GOOD_LINES_SQL = _delimited_sql("labelled_lines", ";", 16, LABELLED_SKIP)

LABELLED_CLASS_BALANCE_SQL = f"""
WITH good AS ({LABELLED_GOOD_LINES_SQL}),
counts AS (SELECT file_name, label, count(*) AS n FROM good GROUP BY ALL)
SELECT file_name, label, n, n / sum(n) OVER (PARTITION BY file_name) AS share FROM counts
"""

CSV_FILE_AUDIT_SQL = f"""
WITH good AS ({WAVE_GOOD_LINES_SQL}),
lines AS (
  SELECT l.*, regexp_replace(l.line, '^\\s+|\\s+$', '', 'g') AS t,
         g.line_no IS NOT NULL AS is_good
  FROM wave_csv_lines l LEFT JOIN good g USING (file_name, line_no)
),
classified AS (
  SELECT *, ({WAVE_SKIP}) AS skipped FROM lines
),
distinct_good AS (
  SELECT file_name, count(DISTINCT line) AS d FROM classified WHERE is_good GROUP BY ALL
)
SELECT c.file_name, count(*) AS n_lines,
       count(*) FILTER (WHERE is_good) AS n_good,
       count(*) FILTER (WHERE skipped) AS n_skipped,
       count(*) FILTER (WHERE NOT is_good AND NOT skipped) AS n_bad,
       count(*) FILTER (WHERE is_good) - coalesce(any_value(d.d), 0) AS n_repeated,
       bool_and(ends_with(line, chr(13))) AS crlf,
       coalesce(max(CASE WHEN line_no = 1 THEN lower(regexp_replace(line, '\\s', '', 'g')) END)
                = 'x1,x2,x3,x4,x5,x6,x7,x8,x9,x10,x11,x12,x13,x14,x15,x16,x17,x18,x19,x20,x21,x22,x23,x24,x25,x26,x27,x28,x29,x30,x31,x32,x33,x34,x35,x36,x37,x38,x39,x40,class',
                false) AS header_ok
FROM classified c LEFT JOIN distinct_good d USING (file_name)
GROUP BY c.file_name
"""

LABELLED_CLUSTER_ACCURACY_SQL = f"""
WITH good AS ({LABELLED_GOOD_LINES_SQL}),
cells AS (SELECT file_name, line_no, label, unnest(range(16)) AS j, unnest(features) AS x FROM good),
k AS (SELECT cluster, center FROM codebook WHERE model_id = 'lab_k5'),
dist AS (SELECT c.file_name, c.line_no, c.label, k.cluster,
                sum((k.center[c.j + 1] - c.x) * (k.center[c.j + 1] - c.x)) AS d
         FROM cells c, k GROUP BY ALL),
assigned AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY d, cluster) AS r
             FROM dist) WHERE r = 1),
votes AS (SELECT cluster, label, count(*) AS n FROM assigned GROUP BY ALL),
best AS (SELECT cluster, label AS majority_label, n AS top FROM (
  SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY n DESC, label) AS r FROM votes) WHERE r = 1),
tot AS (SELECT cluster, sum(n) AS n FROM votes GROUP BY ALL)
SELECT k.cluster, coalesce(t.n, 0) AS n, b.majority_label, b.top / t.n AS accuracy
FROM k LEFT JOIN tot t USING (cluster) LEFT JOIN best b USING (cluster)
"""

# Text files are only the way: what comes back is the labelled part of the clean readings.
LABELLED_READINGS_SQL = f"""
SELECT row_id AS obs_id, features, label FROM ({CLEAN_OBSERVATIONS_SQL}) WHERE label IS NOT NULL
"""
