"""DuckDB statements of the effects model, for the model and tuning reports.

``effects_cte`` states the model over a penalty grid: the fit set is crossed
with the grid, so every effect table carries ``lam``; ``z`` marks a group whose
count plus penalty is zero (its effect and every RMSE at that penalty are NULL).
"""

import re

from ratekit.plans.sql_fragments import SPLIT_FEATURES

#: Clause names of one fit; a second fit in the same statement gets them prefixed.
_FIT_CLAUSES = ["grid", "m", "fitset", "b_item", "r1", "b_user", "r2", "b_genre", "r3",
                "b_week", "r4", "undefined", "scored"]


def _second_fit(text: str, prefix: str = "f_") -> str:
    for name in _FIT_CLAUSES:
        text = re.sub(rf"\b{name}\b", f"{prefix}{name}", text)
    return text


def effects_cte(grid: str, fit: str = "train_f", mu_from: str = "train_f") -> str:
    """``WITH`` clauses ``grid, m, fitset, b_item, b_user, b_genre, b_week, r4``."""
    return SPLIT_FEATURES + f""",
grid AS ({grid}),
m AS (SELECT avg(rating) AS mu, count(*) AS n_rows FROM {mu_from}),
fitset AS (SELECT g.lam, f.* FROM {fit} f CROSS JOIN grid g),
b_item AS (
  SELECT f.lam, f.item_id, count(*) AS n, count(*) + f.lam = 0 AS z,
         CASE WHEN count(*) + f.lam = 0 THEN NULL ELSE sum(f.rating - m.mu) / (count(*) + f.lam) END AS b
  FROM fitset f CROSS JOIN m GROUP BY f.lam, f.item_id
),
r1 AS (
  SELECT f.*, f.rating - m.mu - b.b AS r
  FROM fitset f CROSS JOIN m JOIN b_item b ON f.lam = b.lam AND f.item_id = b.item_id
),
b_user AS (
  SELECT lam, user_id, count(*) AS n, count(*) + lam = 0 AS z,
         CASE WHEN count(*) + lam = 0 THEN NULL ELSE sum(r) / (count(*) + lam) END AS b
  FROM r1 GROUP BY lam, user_id
),
r2 AS (
  SELECT r1.* REPLACE (r1.r - b.b AS r) FROM r1 JOIN b_user b ON r1.lam = b.lam AND r1.user_id = b.user_id
),
b_genre AS (
  SELECT lam, genres, count(*) AS n, count(*) + lam = 0 AS z,
         CASE WHEN count(*) + lam = 0 THEN NULL ELSE sum(r) / (count(*) + lam) END AS b
  FROM r2 GROUP BY lam, genres
),
r3 AS (
  SELECT r2.* REPLACE (r2.r - b.b AS r) FROM r2 JOIN b_genre b ON r2.lam = b.lam AND r2.genres IS NOT DISTINCT FROM b.genres
),
b_week AS (
  SELECT lam, week, count(*) AS n, count(*) + lam = 0 AS z,
         CASE WHEN count(*) + lam = 0 THEN NULL ELSE sum(r) / (count(*) + lam) END AS b
  FROM r3 GROUP BY lam, week
),
r4 AS (
  SELECT r3.* REPLACE (r3.r - b.b AS r) FROM r3 JOIN b_week b ON r3.lam = b.lam AND r3.week = b.week
),
undefined AS (
  SELECT lam, bool_or(z) AS z FROM (
    SELECT lam, z FROM b_item UNION ALL SELECT lam, z FROM b_user
    UNION ALL SELECT lam, z FROM b_genre UNION ALL SELECT lam, z FROM b_week) GROUP BY lam
)"""


def scored_cte(eval_set: str = "holdout_f") -> str:
    """``scored``: every row of ``eval_set`` per penalty with the lookups and predictions
    of the nested models (``p0`` mean only .. ``p4`` four effects) and the fallback."""
    return f""",
scored AS (
  SELECT g.lam, e.*, bi.b AS bi, bu.b AS bu, bg.b AS bg, bw.b AS bw,
         m.mu AS p0, m.mu + bi.b AS p1, m.mu + bi.b + bu.b AS p2, m.mu + bi.b + bu.b + bg.b AS p3,
         m.mu + bi.b + bu.b + bg.b + bw.b AS p4,
         m.mu + coalesce(bi.b, 0) + coalesce(bu.b, 0) + coalesce(bg.b, 0) + coalesce(bw.b, 0) AS p_fallback
  FROM {eval_set} e CROSS JOIN grid g CROSS JOIN m
  LEFT JOIN b_item bi ON bi.lam = g.lam AND bi.item_id = e.item_id
  LEFT JOIN b_user bu ON bu.lam = g.lam AND bu.user_id = e.user_id
  LEFT JOIN b_genre bg ON bg.lam = g.lam AND bg.genres IS NOT DISTINCT FROM e.genres
  LEFT JOIN b_week bw ON bw.lam = g.lam AND bw.week = e.week
)"""


def strict_rmse(pred: str) -> str:
    return (f"CASE WHEN count({pred}) = count(*) AND NOT bool_or(u.z) "
            f"THEN sqrt(avg((rating - {pred}) * (rating - {pred}))) END")


ZERO_GRID = "SELECT 0.0::DOUBLE AS lam"
COARSE_GRID_SQL = "SELECT CAST(i AS DOUBLE) AS lam FROM range(0, 11) t(i)"


def fine_grid_sql(center_sql: str) -> str:
    return f"SELECT (20 * (({center_sql}) - 1) + i) / 20.0 AS lam FROM range(0, 41) t(i)"


def nested_rmse_sql(k: int) -> str:
    """One row ``(rmse, n, n_scored)`` for the nested model with ``k`` factors at lam 0."""
    return ("WITH " + effects_cte(ZERO_GRID) + scored_cte()
            + f"\nSELECT {strict_rmse(f'p{k}')} AS rmse, count(*) AS n, count(p{k}) AS n_scored "
            + "FROM scored s JOIN undefined u ON s.lam = u.lam")


def coarse_curve_cte(on: str) -> str:
    """``curve(lam, rmse)`` over the coarse grid; ``on`` is 'train' or 'holdout'."""
    if on == "train":
        return ("WITH " + effects_cte(COARSE_GRID_SQL) + r""",
curve AS (
  SELECT r4.lam, CASE WHEN count(r4.r) = count(*) AND NOT bool_or(u.z) THEN sqrt(avg(r4.r * r4.r)) END AS rmse
  FROM r4 JOIN undefined u ON r4.lam = u.lam GROUP BY r4.lam
)""")
    return ("WITH " + effects_cte(COARSE_GRID_SQL) + scored_cte() + f""",
curve AS (
  SELECT s.lam, {strict_rmse('p4')} AS rmse FROM scored s JOIN undefined u ON s.lam = u.lam GROUP BY s.lam
)""")


def _argmin(curve: str) -> str:
    return f"(SELECT lam FROM {curve} WHERE rmse IS NOT NULL AND NOT isnan(rmse) ORDER BY rmse, lam LIMIT 1)"


def fine_curve_cte(on: str) -> str:
    """``coarse(lam, rmse)`` and ``curve(lam, rmse)`` over the fine grid around the coarse winner."""
    coarse = coarse_curve_cte(on).replace("curve AS (", "coarse AS (")
    inner = effects_cte(fine_grid_sql(_argmin("coarse")))
    fine = _second_fit(inner[len(SPLIT_FEATURES):])
    if on == "train":
        fine += r""",
curve AS (
  SELECT r.lam, CASE WHEN count(r.r) = count(*) AND NOT bool_or(u.z) THEN sqrt(avg(r.r * r.r)) END AS rmse
  FROM f_r4 r JOIN f_undefined u ON r.lam = u.lam GROUP BY r.lam
)"""
    else:
        fine += _second_fit(scored_cte()) + f""",
curve AS (
  SELECT s.lam, {strict_rmse('p4')} AS rmse FROM f_scored s JOIN f_undefined u ON s.lam = u.lam GROUP BY s.lam
)"""
    return coarse + fine


def best_lambda_sql(on: str) -> str:
    value = "train_rmse" if on == "train" else "holdout_rmse"
    return (fine_curve_cte(on) + f"""
SELECT {_argmin('coarse')} AS lam_coarse, b.lam AS lam_fine, b.rmse AS {value}
FROM (SELECT 1) one LEFT JOIN (
  SELECT lam, rmse FROM curve WHERE rmse IS NOT NULL AND NOT isnan(rmse) ORDER BY rmse, lam LIMIT 1
) b ON TRUE""")


_TUNED_HEAD = """,
best AS (SELECT lam FROM curve WHERE rmse IS NOT NULL AND NOT isnan(rmse) ORDER BY rmse, lam LIMIT 1)"""


def _fit_part(grid: str, fit: str, prefix: str) -> str:
    return _second_fit(effects_cte(grid, fit=fit)[len(SPLIT_FEATURES):] + scored_cte(), prefix)


def tuned_cte(fit: str = "train_f", prefix: str = "t_") -> str:
    """The training-tuned penalty as ``best(lam)`` and a fit at it on ``fit``
    (around the training mean) with clauses prefixed ``prefix``, scored on the holdout."""
    return fine_curve_cte("train") + _TUNED_HEAD + _fit_part("SELECT lam FROM best", fit, prefix)


def results_cte() -> str:
    """Tuned fits on train (``t_``) and on the holdout (``h_``) and the zero-penalty
    fit (``z_``) in one statement."""
    return (fine_curve_cte("train") + _TUNED_HEAD
            + _fit_part("SELECT lam FROM best", "train_f", "t_")
            + _fit_part("SELECT lam FROM best", "holdout_f", "h_")
            + _fit_part(ZERO_GRID, "train_f", "z_"))


def tuned_rmse_select(prefix: str) -> str:
    return (f"SELECT {strict_rmse('p4')} AS rmse, count(*) AS n, count(p4) AS n_scored "
            f"FROM {prefix}scored s JOIN {prefix}undefined u ON s.lam = u.lam")


def refit_part(fit: str, prefix: str) -> str:
    """A fit at the tuned penalty ``best(lam)`` on ``fit`` around its own mean."""
    return _second_fit(effects_cte("SELECT lam FROM best", fit=fit, mu_from=fit)[len(SPLIT_FEATURES):], prefix)


def second_zero_fit(prefix: str = "z_") -> str:
    """The unpenalized fit on train beside another one, scored on the holdout."""
    return _fit_part(ZERO_GRID, "train_f", prefix)
