"""Reference SQL (DuckDB dialect) stating what the deterministic jobs return.

Each constant is one query over the tables registered as views under their
own names. They serve as an independent statement of each job's result and
are compared with the Spark jobs in the test suite. The SQL walks saved
trees with a recursive join and sums each row's tree paths in tree order,
as the scoring kernel does.
"""

from __future__ import annotations

# Strict numeric cell: the untrimmed text matches this pattern and is finite.
_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def _num(e: str) -> str:
    return (f"(CASE WHEN regexp_full_match({e}, '{_PATTERN}') AND isfinite(TRY_CAST({e} AS DOUBLE)) "
            f"THEN TRY_CAST({e} AS DOUBLE) END)")


def _cell(cells: str, p: str) -> str:
    return f"(CASE WHEN {p} >= 0 AND {p} < len({cells}) THEN {cells}[{p} + 1] END)"


def _c(m: str) -> str:
    return (f"(CASE WHEN {m} <= 1 THEN 0.0 WHEN {m} = 2 THEN 1.0 "
            f"ELSE 2.0 * (ln({m} - 1.0) + 0.5772156649) - 2.0 * ({m} - 1.0) / {m} END)")


def _feats(cells: str, pos: str) -> str:
    return f"list_transform({pos}, lambda p: {_num(_cell(cells, 'p'))})"


def _complete(features: str) -> str:
    return f"(len(list_filter({features}, lambda x: x IS NULL)) = 0)"


_LINES = "lines AS (SELECT DISTINCT row_id, file_id, line_no, cells FROM file_rows)"

_FAILURES = """failures AS (
  SELECT request_id, reason FROM (
    SELECT r.request_id,
      CASE WHEN f.file_id IS NULL THEN 'unknown_file'
           WHEN r.num_trees < 0 THEN 'bad_trees'
           WHEN r.sample_size < 1 THEN 'bad_sample'
           WHEN r.top_n < 1 THEN 'bad_top_n'
           WHEN len(r.feature_pos) < 1 THEN 'no_features'
           WHEN len(list_filter(r.feature_pos, lambda p: p < 0 OR p >= f.n_columns)) > 0
             THEN 'feature_out_of_range'
      END AS reason
    FROM detect_requests r LEFT JOIN source_files f ON r.file_id = f.file_id) x
  WHERE reason IS NOT NULL)"""

_VALID = """valid AS (
  SELECT r.*, f.n_columns FROM detect_requests r JOIN source_files f ON r.file_id = f.file_id
  WHERE r.request_id NOT IN (SELECT request_id FROM failures))"""

REQUEST_FAILURES = f"WITH {_FAILURES} SELECT request_id, reason FROM failures"

DISTINCT_LINES = "SELECT DISTINCT row_id, file_id, line_no, cells, observed_at, received_at FROM file_rows"

_REQ_LINES = f"""req_lines AS (
  SELECT r.request_id, r.label_pos, r.feature_pos, l.row_id, l.file_id, l.line_no, l.cells,
         {_feats('l.cells', 'r.feature_pos')} AS features
  FROM detect_requests r JOIN lines l ON r.file_id = l.file_id)"""

ASSEMBLED_FEATURES = f"WITH {_LINES}, {_REQ_LINES} SELECT request_id, row_id, line_no, features FROM req_lines"

NUMERIC_LINES = (f"WITH {_LINES}, {_REQ_LINES} SELECT request_id, row_id, line_no, features FROM req_lines "
                 f"WHERE {_complete('features')}")

REQUEST_LABELS = (f"WITH {_LINES}, {_REQ_LINES} SELECT request_id, row_id, "
                  f"CASE WHEN label_pos >= 0 THEN coalesce({_cell('cells', 'label_pos')}, '') ELSE '' END AS label "
                  f"FROM req_lines")

NUMERIC_LINE_IDS = (f"WITH {_LINES}, {_REQ_LINES} SELECT request_id, "
                    f"row_number() OVER (PARTITION BY request_id ORDER BY line_no, row_id) - 1 AS point_id, "
                    f"row_id, line_no FROM req_lines WHERE {_complete('features')}")

FEATURE_NAMES = """
SELECT request_id, ordinal::INTEGER AS ordinal, position::INTEGER AS position,
  CASE WHEN coalesce(has_header, false) AND position >= 0 AND position < len(header) THEN header[position + 1]
       ELSE 'feature_' || ordinal::VARCHAR END AS name
FROM (SELECT r.request_id, f.has_header, f.header,
             generate_subscripts(r.feature_pos, 1) - 1 AS ordinal, unnest(r.feature_pos) AS position
      FROM detect_requests r LEFT JOIN source_files f ON r.file_id = f.file_id) x"""

REJECTED_LINES = f"""
WITH {_LINES}, {_REQ_LINES},
joined AS (SELECT q.*, f.n_columns, list_position(list_transform(q.features, lambda x: x IS NULL), true) AS bad
           FROM req_lines q JOIN source_files f ON q.file_id = f.file_id)
SELECT request_id, row_id, file_id, line_no,
  CASE WHEN len(cells) <> n_columns THEN 'field_count' ELSE 'not_numeric' END AS reason,
  CASE WHEN len(cells) <> n_columns THEN NULL ELSE feature_pos[bad] END::INTEGER AS bad_pos,
  CASE WHEN len(cells) <> n_columns THEN NULL ELSE {_cell('cells', 'feature_pos[bad]')} END AS bad_value
FROM joined WHERE len(cells) <> n_columns OR bad IS NOT NULL AND bad > 0"""

_POINTS = f"""points AS (
  SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY line_no, row_id) - 1 AS point_id,
         row_id, line_no, features, label FROM (
    SELECT v.request_id, l.row_id, l.line_no, {_feats('l.cells', 'v.feature_pos')} AS features,
           CASE WHEN v.label_pos >= 0 THEN coalesce({_cell('l.cells', 'v.label_pos')}, '') ELSE '' END AS label,
           len(l.cells) = v.n_columns AS width_ok
    FROM valid v JOIN lines l ON v.file_id = l.file_id) x
  WHERE width_ok AND {_complete('features')})"""

REQUEST_POINTS = (f"WITH {_LINES}, {_FAILURES}, {_VALID}, {_POINTS} "
                  f"SELECT request_id, point_id, row_id, line_no, features, label FROM points")

INGESTED_POINTS = (f"WITH {_LINES}, {_FAILURES}, {_VALID}, {_POINTS} "
                   f"SELECT request_id, row_id, line_no, features, label FROM points")

REQUEST_SUMMARY = f"""
WITH {_LINES}, {_FAILURES}, {_VALID}, {_POINTS},
pc AS (SELECT request_id, count(*) AS points FROM points GROUP BY request_id),
lc AS (SELECT file_id, count(*) AS lines FROM lines GROUP BY file_id)
SELECT v.request_id, coalesce(pc.points, 0) AS points, len(v.feature_pos)::INTEGER AS features,
       coalesce(lc.lines, 0) AS lines, coalesce(lc.lines, 0) - coalesce(pc.points, 0) AS rejected
FROM valid v LEFT JOIN pc ON v.request_id = pc.request_id LEFT JOIN lc ON v.file_id = lc.file_id"""

REQUEST_FEATURE_RANGES = f"""
WITH {_LINES}, {_FAILURES}, {_VALID}, {_POINTS},
slots AS (SELECT request_id, unnest(range(len(feature_pos))) AS feature_index FROM valid),
vals AS (SELECT request_id, generate_subscripts(features, 1) - 1 AS feature_index, unnest(features) AS v FROM points),
agg AS (SELECT request_id, feature_index, min(v) AS lo, max(v) AS hi FROM vals GROUP BY ALL)
SELECT s.request_id, s.feature_index::INTEGER AS feature_index, coalesce(a.lo, 0.0) AS min_value,
       coalesce(a.hi, 0.0) AS max_value
FROM slots s LEFT JOIN agg a ON s.request_id = a.request_id AND s.feature_index = a.feature_index"""

REQUEST_IDENTICAL_VECTORS = f"""
WITH {_LINES}, {_FAILURES}, {_VALID}, {_POINTS},
agg AS (SELECT request_id, count(*) AS points, count(DISTINCT features) AS d FROM points GROUP BY request_id)
SELECT v.request_id, coalesce(a.points, 0) AS points, coalesce(a.d, 0) <= 1 AS all_identical,
       coalesce(a.d, 0) AS distinct_vectors
FROM valid v LEFT JOIN agg a ON v.request_id = a.request_id"""

FIELD_COUNTS = f"""
WITH {_LINES},
per AS (SELECT file_id, len(cells) AS cnt, line_no, row_id FROM lines),
first AS (SELECT file_id, arg_min(cnt, {{'l': line_no, 'r': row_id}}) AS first_count FROM per GROUP BY file_id),
st AS (SELECT p.file_id, count(*) AS lines, sum(CASE WHEN cnt <> first_count THEN 1 ELSE 0 END) AS mismatched,
              sum(CASE WHEN cnt < first_count THEN 1 ELSE 0 END) AS short_lines,
              sum(CASE WHEN cnt > first_count THEN 1 ELSE 0 END) AS long_lines
       FROM per p JOIN first f ON p.file_id = f.file_id GROUP BY p.file_id)
SELECT s.file_id, f.first_count::INTEGER AS first_count, coalesce(st.lines, 0) AS lines,
       coalesce(st.mismatched, 0) AS mismatched, coalesce(st.short_lines, 0) AS short_lines,
       coalesce(st.long_lines, 0) AS long_lines,
       coalesce(f.first_count <> s.n_columns, true) AS declared_mismatch,
       coalesce(st.mismatched, 0) = 0 AND coalesce(st.lines, 0) > 0 AS strict_ok
FROM source_files s LEFT JOIN first f ON s.file_id = f.file_id LEFT JOIN st ON s.file_id = st.file_id"""

INGEST_REPORT = """
WITH d AS (SELECT DISTINCT row_id, file_id, cells, observed_at, received_at FROM file_rows),
dl AS (SELECT file_id, count(*) AS delivered FROM file_rows GROUP BY file_id),
agg AS (SELECT file_id, count(*) AS distinct_lines,
               sum(CASE WHEN epoch_us(received_at) - epoch_us(observed_at) > 3600000000 THEN 1 ELSE 0 END) AS late,
               min(observed_at) AS first_observed, max(observed_at) AS last_observed
        FROM d GROUP BY file_id),
rep AS (SELECT file_id, sum(c) AS repeated FROM (SELECT file_id, cells, count(*) AS c FROM d GROUP BY ALL) x
        WHERE c > 1 GROUP BY file_id)
SELECT s.file_id, coalesce(dl.delivered, 0) AS delivered, coalesce(agg.distinct_lines, 0) AS distinct_lines,
       coalesce(dl.delivered, 0) - coalesce(agg.distinct_lines, 0) AS replays,
       coalesce(rep.repeated, 0) AS repeated_content, coalesce(agg.late, 0) AS late_lines,
       agg.first_observed, agg.last_observed
FROM source_files s LEFT JOIN dl ON s.file_id = dl.file_id LEFT JOIN agg ON s.file_id = agg.file_id
LEFT JOIN rep ON s.file_id = rep.file_id"""

_LABELLED = f"""lab AS (
  SELECT l.row_id, l.file_id, coalesce({_cell('l.cells', 's.label_pos')}, '') AS label,
         {_cell('l.cells', 's.label_pos')} AS raw
  FROM lines l JOIN source_files s ON l.file_id = s.file_id WHERE s.label_pos IS NOT NULL)"""


def _is_anom(label: str) -> str:
    return f"(lower(coalesce({label}, '')) NOT IN ('normal', 'normal.', '0', ''))"


ANOMALY_SHARE = f"""
WITH {_LINES}, {_LABELLED},
agg AS (SELECT file_id, count(*) AS lines, sum(CASE WHEN raw = 'anomaly' THEN 1 ELSE 0 END) AS anomalies
        FROM lab GROUP BY file_id)
SELECT s.file_id, coalesce(a.lines, 0) AS lines, coalesce(a.anomalies, 0) AS anomalies,
       CASE WHEN coalesce(a.lines, 0) > 0 THEN 100.0 * a.anomalies / a.lines ELSE 0.0 END AS share_pct
FROM source_files s LEFT JOIN agg a ON s.file_id = a.file_id WHERE s.label_pos IS NOT NULL"""

LABEL_FLAGS = f"WITH {_LINES}, {_LABELLED} SELECT row_id, file_id, label, {_is_anom('label')} AS is_anomaly FROM lab"

LABEL_VOCABULARY = (f"WITH {_LINES}, {_LABELLED} SELECT file_id, label, count(*) AS lines, "
                    f"{_is_anom('label')} AS is_anomaly FROM lab GROUP BY file_id, label")

LEAF_SIZE_NORMALISERS = (f"SELECT size, count(*) AS leaves, {_c('size')} AS c FROM forest_nodes "
                         f"WHERE is_leaf GROUP BY size")

TREE_INTEGRITY = f"""
WITH n AS (SELECT * FROM forest_nodes),
kids AS (SELECT model_id, tree_id, node_id // 2 AS pid, max(CASE WHEN node_id % 2 = 0 THEN 1 ELSE 0 END) AS has_l,
                max(CASE WHEN node_id % 2 = 1 THEN 1 ELSE 0 END) AS has_r, sum(size) AS child_size
         FROM n WHERE node_id > 1 GROUP BY ALL),
flagged AS (
  SELECT n.*, coalesce(
    pow(2.0, n.depth) <= n.node_id AND n.node_id < pow(2.0, n.depth + 1)
    AND (n.node_id = 1 OR (p.is_leaf IS NOT NULL AND NOT p.is_leaf))
    AND CASE WHEN n.is_leaf THEN n.split_feature IS NULL AND n.split_value IS NULL
             ELSE k.has_l = 1 AND k.has_r = 1 AND n.split_feature IS NOT NULL AND n.split_feature >= 0
                  AND n.split_feature < len(m.feature_pos) AND n.split_value IS NOT NULL AND n.size = k.child_size END,
    false) AS node_ok
  FROM n LEFT JOIN n p ON p.model_id = n.model_id AND p.tree_id = n.tree_id AND p.node_id = n.node_id // 2
  LEFT JOIN kids k ON k.model_id = n.model_id AND k.tree_id = n.tree_id AND k.pid = n.node_id
  LEFT JOIN forest_models m ON m.model_id = n.model_id),
per AS (SELECT model_id, tree_id, count(*) AS nodes, sum(CASE WHEN is_leaf THEN 1 ELSE 0 END) AS leaves,
               max(depth) AS max_depth, sum(CASE WHEN is_leaf THEN size ELSE 0 END) AS leaf_size_sum,
               max(CASE WHEN node_id = 1 THEN size END) AS root_size, min(node_ok::INTEGER) AS all_ok
        FROM flagged GROUP BY ALL),
trees AS (SELECT model_id, sample_size, unnest(range(greatest(num_trees, 0))) AS tree_id FROM forest_models),
lim AS (SELECT *, CASE WHEN sample_size <= 1 THEN 0 ELSE ceil(log2(sample_size))::INTEGER END AS lim FROM trees)
SELECT t.model_id, t.tree_id::INTEGER AS tree_id, coalesce(p.nodes, 0) AS nodes, coalesce(p.leaves, 0) AS leaves,
       p.max_depth::INTEGER AS max_depth, coalesce(p.leaf_size_sum, 0) AS leaf_size_sum, t.lim::INTEGER AS "limit",
       coalesce(p.root_size IS NOT NULL AND p.all_ok = 1 AND p.max_depth <= t.lim AND p.root_size = p.leaf_size_sum,
                false) AS ok
FROM lim t LEFT JOIN per p ON t.model_id = p.model_id AND t.tree_id = p.tree_id"""

RUN_TIME_SUMMARY = """
SELECT dataset, mode, threads, count(*) AS runs, avg(time_seconds) AS mean_time
FROM bench_runs WHERE time_seconds IS NOT NULL GROUP BY dataset, mode, threads"""

SPEEDUPS = f"""
WITH s AS ({RUN_TIME_SUMMARY}),
b AS (SELECT dataset, mean_time AS base FROM s WHERE mode = 'sequential' AND threads = 1)
SELECT s.dataset, s.mode, s.threads, s.mean_time,
       CASE WHEN s.mean_time <> 0 THEN b.base / s.mean_time END AS speedup
FROM s JOIN b ON s.dataset = b.dataset"""

# Saved-model scoring ----------------------------------------------------------

_MODEL_LINES = f"""model_lines AS (
  SELECT m.model_id, l.row_id, l.line_no, {_feats('l.cells', 'm.feature_pos')} AS features,
         CASE WHEN s.label_pos >= 0 THEN coalesce({_cell('l.cells', 's.label_pos')}, '') ELSE '' END AS label,
         len(l.cells) = s.n_columns AS width_ok
  FROM forest_models m JOIN source_files s ON m.file_id = s.file_id JOIN lines l ON l.file_id = m.file_id),
valid_lines AS (
  SELECT model_id, row_id, line_no, features, label,
         row_number() OVER (PARTITION BY model_id ORDER BY line_no, row_id) - 1 AS point_id
  FROM model_lines WHERE width_ok AND {_complete('features')})"""


def _walk(rows: str) -> str:
    """Recursive walk of every (model, row) in ``rows`` down each rooted tree."""
    return f"""
roots AS (SELECT n.model_id, n.tree_id FROM forest_nodes n JOIN forest_models m ON n.model_id = m.model_id
          WHERE n.node_id = 1 AND n.tree_id >= 0 AND n.tree_id < m.num_trees),
walk(model_id, row_id, tree_id, node_id, features) AS (
  SELECT r.model_id, r.row_id, t.tree_id, 1::BIGINT, r.features FROM {rows} r JOIN roots t ON r.model_id = t.model_id
  UNION ALL
  SELECT w.model_id, w.row_id, w.tree_id,
         CASE WHEN n.split_feature >= 0 AND n.split_feature < len(w.features)
              AND w.features[n.split_feature + 1] < n.split_value THEN 2 * w.node_id ELSE 2 * w.node_id + 1 END,
         w.features
  FROM walk w JOIN forest_nodes n ON n.model_id = w.model_id AND n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE NOT n.is_leaf),
leaves AS (SELECT w.model_id, w.row_id, w.tree_id, w.node_id AS leaf_node_id,
                  n.depth + {_c('n.size')} AS path_length
           FROM walk w JOIN forest_nodes n ON n.model_id = w.model_id AND n.tree_id = w.tree_id
             AND n.node_id = w.node_id WHERE n.is_leaf),
means AS (SELECT l.model_id, l.row_id, list_sum(list(l.path_length ORDER BY l.tree_id)) AS total
          FROM leaves l GROUP BY l.model_id, l.row_id)"""


def _scores(rows: str, cols: str) -> str:
    return f"""
  SELECT {cols},
         CASE WHEN m.num_trees > 0 THEN coalesce(me.total, 0.0) / m.num_trees ELSE 0.0 END AS avg_path_length,
         CASE WHEN m.num_trees > 0 AND {_c('m.sample_size')} > 0
              THEN pow(2.0, -(coalesce(me.total, 0.0) / m.num_trees) / {_c('m.sample_size')}) ELSE 0.0 END
           AS anomaly_score
  FROM {rows} r JOIN forest_models m ON r.model_id = m.model_id
  LEFT JOIN means me ON me.model_id = r.model_id AND me.row_id = r.row_id"""


_SCORED = (f"{_LINES}, {_MODEL_LINES}, {_walk('valid_lines')}, scored AS "
           f"({_scores('valid_lines', 'r.model_id, r.point_id, r.row_id, r.line_no, r.label')})")

SAVED_TREE_PATHS = (f"WITH RECURSIVE {_LINES}, {_MODEL_LINES}, {_walk('valid_lines')} "
                    f"SELECT model_id, row_id, tree_id, leaf_node_id, path_length FROM leaves")

SAVED_MODEL_SCORES = (f"WITH RECURSIVE {_SCORED} "
                      f"SELECT model_id, point_id, row_id, label, avg_path_length, anomaly_score FROM scored")

STREAM_SCORES = (f"WITH RECURSIVE {_SCORED} "
                 f"SELECT model_id, row_id, label, avg_path_length, anomaly_score FROM scored")

_RANKED = ("ranked AS (SELECT *, row_number() OVER (PARTITION BY model_id "
           "ORDER BY anomaly_score DESC, point_id) AS pos FROM scored)")

SAVED_MODEL_TOP10 = (f"WITH RECURSIVE {_SCORED}, {_RANKED} SELECT model_id, pos::INTEGER AS rank, point_id, label, "
                     f"anomaly_score, avg_path_length FROM ranked WHERE pos <= 10")

STREAM_TOP10 = (f"WITH RECURSIVE {_SCORED}, {_RANKED} SELECT model_id, pos::INTEGER AS rank, row_id, anomaly_score "
                f"FROM ranked WHERE pos <= 10")

SAVED_MODEL_ORDER = (f"WITH RECURSIVE {_SCORED}, {_RANKED} SELECT model_id, pos AS position, point_id, anomaly_score "
                     f"FROM ranked")

_BAND = ("CASE WHEN anomaly_score > 0.6 THEN 'anomaly' WHEN anomaly_score >= 0.5 THEN 'borderline' "
         "WHEN anomaly_score < 0.5 THEN 'normal' END")

SAVED_MODEL_BANDS = f"WITH RECURSIVE {_SCORED} SELECT model_id, point_id, anomaly_score, {_BAND} AS band FROM scored"

SAVED_MODEL_BAND_COUNTS = f"""
WITH RECURSIVE {_SCORED},
b AS (SELECT model_id, {_BAND} AS band FROM scored),
c AS (SELECT model_id, band, count(*) AS points FROM b GROUP BY ALL),
t AS (SELECT model_id, count(*) AS total FROM b GROUP BY model_id),
slots AS (SELECT model_id, total, unnest(['anomaly', 'borderline', 'normal']) AS band FROM t)
SELECT s.model_id, s.band, coalesce(c.points, 0) AS points, coalesce(c.points, 0) / s.total AS share
FROM slots s LEFT JOIN c ON s.model_id = c.model_id AND s.band = c.band"""


def _metrics(cutoffs: tuple[int, ...]) -> str:
    ns = ", ".join(str(n) for n in cutoffs)
    return f"""
WITH RECURSIVE {_SCORED}, {_RANKED},
labelled AS (SELECT m.model_id FROM forest_models m JOIN source_files s ON m.file_id = s.file_id
             WHERE s.label_pos IS NOT NULL),
flags AS (SELECT model_id, pos, {_is_anom('label')}::BIGINT AS a FROM ranked),
cut AS (SELECT model_id, unnest([{ns}]) AS n FROM labelled),
tp AS (SELECT c.model_id, c.n, coalesce(sum(CASE WHEN f.pos <= c.n THEN f.a ELSE 0 END), 0) AS tp
       FROM cut c LEFT JOIN flags f ON c.model_id = f.model_id GROUP BY c.model_id, c.n),
tot AS (SELECT model_id, sum(a) AS total FROM flags GROUP BY model_id)
SELECT tp.model_id, tp.n::INTEGER AS n, tp.tp, coalesce(tot.total, 0) AS total_anomalies,
       100.0 * tp.tp / tp.n AS precision_pct,
       CASE WHEN coalesce(tot.total, 0) > 0 THEN 100.0 * tp.tp / tot.total END AS recall_pct
FROM tp LEFT JOIN tot ON tp.model_id = tot.model_id"""


SAVED_MODEL_METRICS_AT_10 = _metrics((10,))
SAVED_MODEL_METRICS_AT_CUTOFFS = _metrics((10, 50, 100))

SAVED_MODEL_SCORE_BY_CLASS = f"""
WITH RECURSIVE {_SCORED}
SELECT r.model_id, CASE WHEN r.label = 'normal' THEN 'normal' ELSE 'other' END AS label_class,
       count(*) AS points, avg(r.anomaly_score) AS mean_score
FROM scored r JOIN forest_models m ON r.model_id = m.model_id JOIN source_files s ON m.file_id = s.file_id
WHERE s.label_pos IS NOT NULL GROUP BY ALL"""

SAVED_MODEL_SCORE_BY_LABEL = f"""
WITH RECURSIVE {_SCORED}
SELECT model_id, label, count(*) AS points, min(anomaly_score) AS min_score, avg(anomaly_score) AS mean_score,
       max(anomaly_score) AS max_score
FROM scored GROUP BY model_id, label"""

LATE_LINES = """
SELECT DISTINCT row_id, file_id, line_no, (epoch_us(received_at) - epoch_us(observed_at)) / 1e6 AS delay_seconds
FROM file_rows WHERE epoch_us(received_at) - epoch_us(observed_at) > 3600000000"""

HOURLY_COUNTS = f"""
WITH d AS (SELECT DISTINCT row_id, file_id, cells, observed_at, received_at FROM file_rows
           WHERE epoch_us(received_at) - epoch_us(observed_at) <= 345600000000),
j AS (SELECT d.*, s.label_pos FROM d LEFT JOIN source_files s ON d.file_id = s.file_id)
SELECT file_id, make_timestamptz((epoch_us(observed_at) // 3600000000) * 3600000000) AS hour, count(*) AS lines,
       sum(CASE WHEN label_pos IS NOT NULL AND {_is_anom(_cell('cells', 'label_pos'))} THEN 1 ELSE 0 END)
         AS labelled_anomalies
FROM j GROUP BY ALL"""

CROSS_WIDTH_SCORES = f"""
WITH RECURSIVE {_LINES},
files AS (SELECT file_id, n_columns, list_filter(range(n_columns), lambda p: p <> coalesce(label_pos, -1)) AS chosen
          FROM source_files),
pairs AS (SELECT m.model_id, f.file_id, f.n_columns, f.chosen FROM forest_models m JOIN files f
          ON len(f.chosen) = len(m.feature_pos) WHERE m.num_trees > 0),
cand AS (SELECT p.model_id, p.file_id, l.row_id, {_feats('l.cells', 'p.chosen')} AS features,
                len(l.cells) = p.n_columns AS width_ok
         FROM pairs p JOIN lines l ON l.file_id = p.file_id),
cross_rows AS (SELECT * FROM cand WHERE width_ok AND {_complete('features')}),
{_walk('cross_rows')}
{_scores('cross_rows', 'r.model_id, r.file_id, r.row_id')}"""


THROUGHPUT = f"""
WITH s AS ({RUN_TIME_SUMMARY}),
t AS (SELECT s.dataset, s.mode, s.threads, d.n_rows, d.n_features,
             CASE WHEN d.dataset IS NULL THEN NULL
                  WHEN d.sequential_unit = 's' AND lower(trim(s.mode)) = 'sequential' THEN mean_time
                  ELSE mean_time / 1000 END AS mean_seconds
      FROM s LEFT JOIN bench_datasets d ON s.dataset = d.dataset)
SELECT t.*, t.n_rows / nullif(t.mean_seconds, 0) AS rows_per_second,
       b.mean_seconds / nullif(t.mean_seconds, 0) AS speedup
FROM t LEFT JOIN t b ON t.dataset = b.dataset AND b.mode = 'sequential' AND b.threads = 1"""

THROUGHPUT_BY_SIZE = f"""
WITH r AS ({THROUGHPUT}),
g AS (SELECT mode, threads, n_features, n_rows, count(*) AS data_sets, avg(rows_per_second) AS rows_per_second
      FROM r WHERE rows_per_second IS NOT NULL GROUP BY ALL)
SELECT *, rows_per_second / nullif(first_value(rows_per_second) OVER (
         PARTITION BY mode, threads, n_features ORDER BY n_rows), 0) AS vs_smallest
FROM g"""

DETECTION_AUC = f"""
WITH RECURSIVE {_SCORED},
p AS (SELECT model_id, round(anomaly_score, 9) AS score, {_is_anom('label')} AS anomaly FROM scored),
g AS (SELECT model_id, score, count(*) FILTER (anomaly) AS a, count(*) FILTER (NOT anomaly) AS o FROM p GROUP BY ALL),
w AS (SELECT *, a * (sum(o) OVER (PARTITION BY model_id ORDER BY score) - o / 2.0) AS won FROM g)
SELECT m.model_id, coalesce(sum(a), 0) AS anomalies, coalesce(sum(o), 0) AS others,
       sum(won)::DOUBLE / nullif(sum(a)::DOUBLE * sum(o), 0) AS auc
FROM forest_models m JOIN source_files s ON m.file_id = s.file_id AND s.label_pos IS NOT NULL
LEFT JOIN w ON w.model_id = m.model_id GROUP BY m.model_id"""

DRIFT_BY_DAY = f"""
WITH RECURSIVE {_SCORED},
t AS (SELECT s.model_id, s.anomaly_score, l.observed_at, m.trained_at
      FROM scored s JOIN (SELECT DISTINCT row_id, observed_at FROM file_rows) l ON s.row_id = l.row_id
      JOIN forest_models m ON s.model_id = m.model_id),
b AS (SELECT model_id, avg(anomaly_score) AS baseline_score FROM t WHERE observed_at < trained_at GROUP BY model_id)
SELECT t.model_id, observed_at::DATE AS day, count(*) AS points, avg(anomaly_score) AS mean_score,
       avg((anomaly_score > 0.6)::INT) AS anomaly_share, any_value(baseline_score) AS baseline_score,
       observed_at::DATE > any_value(trained_at)::DATE AS after_training
FROM t LEFT JOIN b ON t.model_id = b.model_id GROUP BY t.model_id, day"""
