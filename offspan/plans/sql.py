"""DuckDB reference queries for the jobs at their default settings, over views named after the input tables.

The jobs do not use these queries. They are an independent implementation for tests to compare results against.
"""

from __future__ import annotations


def _is_valid_vector(vector: str, width: int | str) -> str:
    return f"len({vector}) = {width} AND len(list_filter({vector}, lambda x: isfinite(x))) = {width}"


def _with_unit_vector(relation: str, width: int) -> str:
    """Build a subquery that keeps rows with valid ``features`` and adds their ``norm`` and unit vector ``y``."""
    return f"""(
    SELECT *, peak * length AS norm, list_transform(scaled, lambda x: x / greatest(length, 1)) AS y
    FROM (
        SELECT *, sqrt(list_dot_product(scaled, scaled)) AS length
        FROM (
            SELECT *, list_transform(features, lambda x: x / if(peak > 0, peak, 1)) AS scaled
            FROM (
                SELECT *, greatest(list_max(features), -list_min(features)) AS peak
                FROM {relation} WHERE {_is_valid_vector("features", width)}))))"""


def _gram(relation: str, width: int) -> str:
    """Build a subquery that returns the Gram matrix of a relation's ``y`` vectors as a nested list ``g``."""
    return f"""(
    SELECT list(cells ORDER BY i) AS g
    FROM (
        SELECT i, list(cell ORDER BY j) AS cells
        FROM (
            SELECT i, j, fsum(y[i] * y[j]) AS cell
            FROM (SELECT *, unnest(range(1, {width + 1})) AS j
                  FROM (SELECT y, unnest(range(1, {width + 1})) AS i FROM {relation}))
            GROUP BY i, j)
        GROUP BY i))"""


def _projection(cte_name: str, relation: str, width: int, rank: int) -> str:
    """Build CTEs ending in ``cte_name``, whose ``p`` projects onto the top eigenvectors of the Gram matrix.

    SQL has no eigensolver, so this uses trace-correcting purification (Niklasson, Phys. Rev. B 66, 2002). Each step
    applies X^2 or 2X - X^2, whichever moves the trace toward the rank, so every eigenvalue converges to 0 or 1.
    """

    def trace(matrix: str) -> str:
        return f"list_sum(list_transform({matrix}, lambda cells, i: cells[i]))"

    return f"""
{cte_name}_steps(step, p) AS (
    SELECT 0, list_transform(g, lambda cells: list_transform(cells, lambda cell: cell / total))
    FROM (SELECT g, {trace("g")} AS total FROM {_gram(relation, width)})
    UNION ALL
    SELECT step + 1, list_transform(p, lambda a: list_transform(p, lambda b, j:
        if(total > {rank}, list_dot_product(a, b), 2 * a[j] - list_dot_product(a, b))))
    FROM (SELECT *, {trace("p")} AS total, list_sum(list_transform(p, lambda a: list_dot_product(a, a))) AS squares
          FROM {cte_name}_steps)
    WHERE step < 200 AND (abs(total - squares) > 1e-13 OR abs(total - {rank}) > 0.5)),
{cte_name} AS MATERIALIZED (SELECT arg_max(p, step) AS p FROM {cte_name}_steps)"""


def _scored(relation: str, projection: str, threshold: float = 0.333) -> str:
    """Build a subquery that adds residual ``r``, ``score``, ``rounded`` (score to 9 decimals) and ``is_outlier``."""
    return f"""(
    SELECT *, sqrt(list_dot_product(r, r)) AS score, round(score, 9) AS rounded, score >= {threshold} AS is_outlier
    FROM (SELECT * EXCLUDE (p), list_transform(p, lambda cells, i: y[i] - list_dot_product(cells, y)) AS r
          FROM (SELECT *, (SELECT p FROM {projection}) AS p FROM {relation})))"""


def _confusion_counts(prediction: str) -> str:
    return f"""
    count(*) FILTER ({prediction} AND is_positive) AS tp, count(*) FILTER ({prediction} AND NOT is_positive) AS fp,
    count(*) FILTER (NOT {prediction} AND is_positive) AS fn, count(*) FILTER (NOT {prediction} AND NOT is_positive) AS tn"""


_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

_LINES_CTE = rf"""
WITH tokenized AS (
    SELECT *, string_split(regexp_replace(line_text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ' ') AS tokens
    FROM (SELECT 'train' AS feed, * FROM train_lines UNION ALL SELECT 'monitor', * FROM monitor_lines)),
parsed AS (
    SELECT *, CASE
        WHEN list_contains(tokens, '') THEN 'empty_token'
        WHEN NOT list_bool_and([regexp_full_match(t, '{_NUMBER_PATTERN}|[+-]?(NaN|Infinity)') FOR t IN tokens])
            THEN 'not_a_number'
        WHEN NOT list_bool_and([coalesce(isfinite(try_cast(t AS DOUBLE)), false) FOR t IN tokens]) THEN 'non_finite'
        WHEN len(tokens) <> 16 THEN 'wrong_width' END AS reason
    FROM tokenized)"""

# The saved directions may not be orthonormal, so build their projection matrix incrementally (Gram-Schmidt).
_POINTS_CTE = f"""
WITH RECURSIVE used AS {_with_unit_vector("points", 25)},
training AS (SELECT * FROM used WHERE feed = 'train'),
monitored AS (SELECT * FROM used WHERE feed = 'monitor'),
decided AS (
    SELECT point_id, bool_or(is_anomaly) AS is_positive FROM point_labels WHERE is_anomaly IS NOT NULL GROUP BY ALL),
saved_rows AS (
    SELECT *, row_number() OVER (ORDER BY component) AS place
    FROM {_with_unit_vector("(SELECT *, direction AS features FROM saved_sketches WHERE sketch_name = 'points')", 25)}),
saved_steps(step, p) AS (
    SELECT 0::BIGINT, [[0::DOUBLE FOR j IN range(25)] FOR i IN range(25)]
    UNION ALL
    SELECT place, list_transform(p, lambda cells, i: list_transform(cells, lambda cell, j:
        cell + if(list_dot_product(r, r) > 1e-24, r[i] * r[j] / list_dot_product(r, r), 0)))
    FROM (SELECT place, p, list_transform(p, lambda cells, i: y[i] - list_dot_product(cells, y)) AS r
          FROM saved_steps JOIN saved_rows ON place = step + 1)),
saved AS MATERIALIZED (SELECT arg_max(p, step) AS p FROM saved_steps),
{_projection("trusted", "training", 25, 5)},
detected AS {_scored("monitored", "trusted")},
detected_by_saved AS {_scored("monitored", "saved")},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY batch_no ORDER BY rounded, point_id) - 1 AS score_rank,
           count(*) OVER (PARTITION BY batch_no) AS n
    FROM detected)"""

PARSED_VECTORS = f"""{_LINES_CTE}
SELECT feed, line_id, if(reason IS NULL, try_cast(tokens AS DOUBLE[]), NULL) AS features, reason FROM parsed"""

FILE_REPORT = f"""{_LINES_CTE}
SELECT feed, file_name, count(*) AS n_lines, count(reason) AS n_invalid,
       min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line,
       first(reason ORDER BY line_no, line_id) FILTER (reason IS NOT NULL) AS first_reason,
       count(reason) = 0 AS accepted
FROM parsed GROUP BY feed, file_name"""

INVALID_POINTS = f"""
SELECT point_id, batch_no, len(features)::INT AS width, CASE
    WHEN features IS NULL THEN 'missing'
    WHEN len(features) <> 25 THEN 'wrong_width'
    WHEN list_count(features) < 25 THEN 'null_element'
    ELSE 'non_finite' END AS reason
FROM points WHERE ({_is_valid_vector("features", 25)}) IS NOT TRUE"""

TRAINING_WIDTHS = """
SELECT batch_no, width, count(*) AS n_rows, floor(sqrt(width))::INT AS sketch_size,
       least(width // 5, sketch_size) AS subspace_rank, subspace_rank >= 1 AS usable,
       min(point_id) = min(min(point_id)) OVER (PARTITION BY batch_no) AS is_inferred
FROM (SELECT *, len(features)::INT AS width FROM points WHERE feed = 'train' AND features IS NOT NULL)
GROUP BY batch_no, width"""

UNIT_VECTORS = f"{_POINTS_CTE} SELECT point_id, norm, y AS unit_vector FROM used"

THRESHOLD_FLAGS = (
    f"{_POINTS_CTE} SELECT point_id, batch_no, score, is_outlier FROM detected"
)

FRACTION_FLAGS = f"""{_POINTS_CTE}
SELECT point_id, batch_no, score, score_rank >= floor(n * (1 - 0.333::DOUBLE)) AS is_outlier FROM ranked"""

SCORE_RANKS = f"{_POINTS_CTE} SELECT point_id, batch_no, score, score_rank FROM ranked"

BATCH_QUOTAS = f"""{_POINTS_CTE}
SELECT *, floor(n_rows * (1 - fraction_permille / 1000::DOUBLE))::BIGINT AS n_normal, n_rows - n_normal AS n_outliers
FROM (SELECT batch_no, unnest([0, 50, 333, 900, 1000]) AS fraction_permille, count(*) AS n_rows
      FROM monitored GROUP BY batch_no)"""

SAVED_MODEL_SCORES = (
    f"{_POINTS_CTE} SELECT point_id, batch_no, score FROM {_scored('used', 'saved')}"
)

SAVED_MODEL_FLAGS = (
    f"{_POINTS_CTE} SELECT point_id, batch_no, score, is_outlier FROM detected_by_saved"
)

NORMAL_UNIT_VECTORS = f"""{_POINTS_CTE}
SELECT point_id, batch_no, y AS unit_vector FROM detected_by_saved WHERE NOT is_outlier"""

WORST_OUTLIERS = f"""{_POINTS_CTE}
SELECT batch_no, (row_number() OVER (PARTITION BY batch_no ORDER BY rounded DESC, point_id))::INT AS place,
       point_id, source_id, features, score
FROM detected WHERE is_outlier QUALIFY place <= 20"""

OUTLIER_FEATURES = f"""{_POINTS_CTE}
SELECT point_id, (row_number() OVER (PARTITION BY point_id ORDER BY round(share, 9) DESC, feature_no))::INT AS place,
       feature_no, residual, share
FROM (SELECT *, residual * residual / (score * score) AS share
      FROM (SELECT point_id, score, unnest(range(25))::INT AS feature_no, unnest(r) AS residual
            FROM detected WHERE is_outlier))
QUALIFY place <= 3"""

OUTLIER_EPISODES = f"""{_POINTS_CTE},
gaps AS (
    SELECT *, measured_at > lag(measured_at) OVER (PARTITION BY source_id ORDER BY measured_at) + INTERVAL 30 MINUTE
        AS opens
    FROM detected WHERE is_outlier AND source_id IS NOT NULL AND measured_at IS NOT NULL)
SELECT source_id, min(measured_at) AS started_at, max(measured_at) AS ended_at, count(*) AS n_outliers,
       max(score) AS max_score
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY source_id ORDER BY measured_at) AS episode FROM gaps)
GROUP BY source_id, episode"""

SET_SIZES_AFTER_RERUN = f"""{_POINTS_CTE}
SELECT batch_no, count(*) FILTER (score < if(was_rerun, 0.5, 0.333)) AS n_normal, count(*) - n_normal AS n_outliers,
       was_rerun
FROM (SELECT *, batch_no = (SELECT batch_no FROM detected GROUP BY batch_no
                            ORDER BY count(*) FILTER (is_outlier) DESC, batch_no LIMIT 1) AS was_rerun
      FROM detected)
GROUP BY batch_no, was_rerun"""

MERGED_SCORES = f"""{_POINTS_CTE},
untouched AS (
    SELECT point_id, batch_no, 'saved' AS model_name, score, is_outlier
    FROM detected_by_saved WHERE NOT is_outlier AND batch_no < (SELECT max(batch_no) FROM monitored))
SELECT * FROM untouched
UNION ALL
SELECT point_id, batch_no, 'refit', score, is_outlier FROM detected ANTI JOIN untouched USING (point_id)"""

BATCH_MOMENTS = f"""{_POINTS_CTE},
stacked AS (
    SELECT batch_no, y FROM used
    UNION ALL
    SELECT batch_no, unnest((SELECT list([x * sqrt(weight) FOR x IN direction])
                             FROM saved_rows WHERE isfinite(weight) AND weight >= 0))
    FROM (SELECT DISTINCT batch_no FROM used))
SELECT batch_no, i, j, fsum(y[i + 1] * y[j + 1]) AS gram, count(*) AS n_rows
FROM (SELECT *, unnest(range(25))::INT AS j FROM (SELECT *, unnest(range(25))::INT AS i FROM stacked))
GROUP BY batch_no, i, j"""

ROWS_WITH_SKETCH = f"""{_POINTS_CTE}
SELECT point_id, y AS entries, false AS is_sketch FROM training
UNION ALL
SELECT NULL, [x * sqrt(weight) FOR x IN direction], true FROM saved_rows WHERE isfinite(weight) AND weight >= 0"""

RESIDUAL_PROJECTOR = f"""{_POINTS_CTE}
SELECT i, j, (i = j)::INT - p[i + 1][j + 1] AS projector
FROM (SELECT *, unnest(range(25))::INT AS j FROM (SELECT p, unnest(range(25))::INT AS i FROM trusted))"""

MATRIX_PRODUCT = f"""{_POINTS_CTE}
SELECT point_id,
       [{", ".join(f"coalesce(fsum(x * factor) FILTER (output_no = {j}), 0)" for j in range(6))}] AS product
FROM (SELECT point_id, unnest(range(25)) AS feature_no, unnest(features) AS x FROM used)
LEFT JOIN (SELECT * FROM factor_cells WHERE isfinite(factor)) USING (feature_no)
GROUP BY point_id"""

DENSE_TRANSPOSE = f"""{_POINTS_CTE}
SELECT feature_no, place // 1024 AS block_no, list(x ORDER BY place) AS entries
FROM (SELECT place, unnest(range(25))::INT AS feature_no, unnest(features) AS x
      FROM (SELECT features, row_number() OVER (ORDER BY point_id) - 1 AS place FROM used))
GROUP BY feature_no, block_no"""

SPARSE_TRANSPOSE = f"""
WITH used AS (
    SELECT indices, entries, row_number() OVER (ORDER BY row_id) - 1 AS place
    FROM sparse_points
    WHERE width = 16384 AND {_is_valid_vector("entries", "len(indices)")}
      AND indices = list_sort(list_distinct([i FOR i IN indices IF i BETWEEN 0 AND 16383])))
SELECT col_no, place // 4096 AS block_no, list(place ORDER BY place) AS positions, list(x ORDER BY place) AS entries
FROM (SELECT place, unnest(indices) AS col_no, unnest(entries) AS x FROM used)
WHERE x <> 0 GROUP BY col_no, block_no"""

ASSEMBLED_ROWS = f"""
SELECT row_id, [{", ".join(f"coalesce(max(cell_value) FILTER (col_no = {j}), 0)" for j in range(12))}] AS cells,
       count(*)::INT AS n_set
FROM (SELECT * FROM matrix_cells WHERE col_no BETWEEN 0 AND 11 AND isfinite(cell_value)
      QUALIFY row_number() OVER (PARTITION BY row_id, col_no ORDER BY written_at DESC, cell_value DESC) = 1)
GROUP BY row_id"""

HOURLY_ALARM_COUNTS = f"""{_POINTS_CTE}
SELECT source_id, date_trunc('hour', measured_at) AS hour_start, count(*) AS n_rows,
       count(*) FILTER (is_outlier) AS n_outliers, max(score) AS max_score
FROM detected_by_saved WHERE source_id IS NOT NULL AND measured_at IS NOT NULL GROUP BY source_id, hour_start"""

ROC_CURVE = f"""{_POINTS_CTE}
SELECT threshold_percent, {_confusion_counts("(rounded >= threshold_percent / 100::DOUBLE)")},
       tp / nullif(tp + fn, 0) AS tpr, fp / nullif(fp + tn, 0) AS fpr
FROM (SELECT *, unnest(range(101))::INT AS threshold_percent
      FROM (SELECT rounded, is_positive FROM detected JOIN decided USING (point_id) UNION ALL SELECT NULL, NULL))
GROUP BY threshold_percent"""

AUC_BY_BATCH = f"""{_POINTS_CTE}
SELECT batch_no, count(*) FILTER (is_positive) AS n_positive, count(*) - n_positive AS n_negative,
       (sum(mid_rank) FILTER (is_positive) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0)
           AS auc
FROM (SELECT *, rank() OVER (PARTITION BY batch_no ORDER BY rounded)
                + (count(*) OVER (PARTITION BY batch_no, rounded) - 1) / 2 AS mid_rank
      FROM detected_by_saved JOIN decided USING (point_id))
GROUP BY batch_no"""

BEST_F1_THRESHOLD = f"""{_POINTS_CTE},
labelled AS (
    SELECT rounded, is_positive, if(batch_no = max(batch_no) OVER (), 'holdout', 'fit') AS split_name
    FROM detected JOIN decided USING (point_id)),
best AS (
    SELECT rounded,
           2 * count(*) FILTER (is_positive) OVER above / (count(*) OVER above + count(*) FILTER (is_positive) OVER ())
               AS f1
    FROM labelled WHERE split_name = 'fit' WINDOW above AS (ORDER BY rounded DESC)
    ORDER BY f1 DESC, rounded DESC LIMIT 1)
SELECT split_name, threshold, {_confusion_counts("(rounded >= threshold)")}
FROM (SELECT *, (SELECT rounded FROM best) AS threshold FROM labelled)
WHERE threshold IS NOT NULL GROUP BY split_name, threshold"""

ALARMS_AT_TRAINING_PERCENTILE = f"""{_POINTS_CTE},
percentile AS (
    SELECT rounded FROM {_scored("training", "trusted")}
    QUALIFY row_number() OVER (ORDER BY rounded) = (99 * count(*) OVER () + 99) // 100)
SELECT batch_no, threshold, count(*) AS n_rows, count(*) FILTER (rounded >= threshold) AS n_outliers
FROM (SELECT *, (SELECT rounded FROM percentile) AS threshold FROM detected)
GROUP BY batch_no, threshold"""

EMBEDDING_FLAGS = f"""
WITH RECURSIVE used AS {_with_unit_vector("(SELECT vec_id, embedding::DOUBLE[] AS features FROM embeddings)", 64)},
{_projection("own", "used", 64, 8)}
SELECT vec_id, score, is_outlier FROM {_scored("used", "own", 0.97)}"""

ODD_ORDER_LINES = f"""
WITH RECURSIVE vectors AS (
    SELECT l_orderkey, l_linenumber,
           [l_quantity / 50, l_extendedprice / 105000, l_discount / 0.1, l_tax / 0.08, l_linenumber / 7] AS features
    FROM lineitem),
used AS {_with_unit_vector("vectors", 5)},
{_projection("own", "used", 5, 1)}
SELECT l_orderkey, l_linenumber, score FROM {_scored("used", "own", 0.7)} WHERE is_outlier"""
