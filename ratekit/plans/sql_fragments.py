"""DuckDB SQL stating what the reports return, used by the tests as an
independent oracle over the same Parquet tables (registered as views named
``ratings``, ``rating_feed`` and ``catalog_lines``).

The fragments below are the shared ``WITH`` clauses; each report module composes
its own statement from them.
"""

#: Catalogue lines stripped, split into id / title / genres, id read as a whole number.
CATALOG_FIELDS = r"""
cat_stripped AS (
  SELECT regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS line FROM catalog_lines
),
cat_split AS (
  SELECT line,
         CASE WHEN strpos(line, '::') = 0 THEN line ELSE substr(line, 1, strpos(line, '::') - 1) END AS id_text,
         CASE WHEN strpos(line, '::') = 0 THEN NULL ELSE substr(line, strpos(line, '::') + 2) END AS rest
  FROM cat_stripped WHERE line <> ''
),
cat_fields AS (
  SELECT line,
         CASE WHEN regexp_full_match(id_text, '[+-]?[0-9]+(\.0+)?')
              THEN TRY_CAST(regexp_extract(id_text, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS item_id,
         CASE WHEN rest IS NULL THEN ''
              WHEN strpos(rest, '::') = 0 THEN rest
              ELSE substr(rest, 1, strpos(rest, '::') - 1) END AS title,
         CASE WHEN rest IS NULL OR strpos(rest, '::') = 0 THEN ''
              ELSE substr(rest, strpos(rest, '::') + 2) END AS genres
  FROM cat_split
)"""

#: One row per item id: smallest (title, genres) among its distinct lines.
ITEMS = CATALOG_FIELDS + r""",
items AS (
  SELECT item_id,
         first(title ORDER BY title, genres) AS title,
         first(genres ORDER BY title, genres) AS genres
  FROM cat_fields WHERE item_id IS NOT NULL GROUP BY item_id
)"""

#: Valid ratings enriched with the item table.
ENRICHED = ITEMS + r""",
valid AS (
  SELECT user_id, item_id, rating, ts FROM ratings
  WHERE rating IS NOT NULL AND rating >= 0.5 AND rating <= 5 AND ts IS NOT NULL
),
enriched AS (
  SELECT v.user_id, v.item_id, v.rating, v.ts, i.title, i.genres
  FROM valid v LEFT JOIN items i ON v.item_id = i.item_id
)"""

#: The stratified draw and the cold-start repair: ``labelled`` has every
#: enriched row with ``candidate`` and ``split``.
SPLIT = ENRICHED + r""",
cuts AS (
  SELECT min(rating) AS q0, quantile_cont(rating, 0.25) AS q1,
         quantile_cont(rating, 0.5) AS q2, quantile_cont(rating, 0.75) AS q3
  FROM enriched
),
staged AS (
  SELECT e.*,
         CAST((CASE WHEN rating > q1 AND q1 > q0 THEN 1 ELSE 0 END)
            + (CASE WHEN rating > q2 AND q2 > q1 THEN 1 ELSE 0 END)
            + (CASE WHEN rating > q3 AND q3 > q2 THEN 1 ELSE 0 END) AS INTEGER) AS stratum,
         md5(concat_ws(':', '1', CAST(user_id AS VARCHAR), CAST(item_id AS VARCHAR),
                       CAST(CAST(trunc(rating * 2) AS BIGINT) AS VARCHAR), CAST(ts AS VARCHAR))) AS h
  FROM enriched e, cuts
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY h, rating) AS rn,
         count(*) OVER (PARTITION BY stratum) AS stratum_rows
  FROM staged
),
drawn AS (
  SELECT *, (rn - 1) * 10 < stratum_rows AS candidate FROM ranked
),
kept_users AS (SELECT DISTINCT user_id FROM drawn WHERE NOT candidate),
kept_items AS (SELECT DISTINCT item_id FROM drawn WHERE NOT candidate),
labelled AS (
  SELECT user_id, item_id, rating, ts, title, genres, stratum, candidate,
         candidate AND user_id IN (SELECT user_id FROM kept_users)
                   AND item_id IN (SELECT item_id FROM kept_items) AS covered
  FROM drawn
),
split AS (
  SELECT user_id, item_id, rating, ts, title, genres,
         CASE WHEN covered THEN 'holdout' ELSE 'train' END AS split
  FROM labelled
),
train AS (SELECT user_id, item_id, rating, ts, title, genres FROM split WHERE split = 'train'),
holdout AS (SELECT user_id, item_id, rating, ts, title, genres FROM split WHERE split = 'holdout')"""

#: Train and holdout with the nearest week.
SPLIT_FEATURES = SPLIT + r""",
train_f AS (
  SELECT *, ts + 302400 - ((ts + 43200) % 604800 + 604800) % 604800 AS week FROM train
),
holdout_f AS (
  SELECT *, ts + 302400 - ((ts + 43200) % 604800 + 604800) % 604800 AS week FROM holdout
)"""

#: Feed lines stripped, split on '::' and checked in order; ``reason`` is NULL
#: for a line that parses.
FEED_CLASSIFIED = r"""
feed_s AS (
  SELECT regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS stripped, arrived_at, source_file
  FROM rating_feed
),
feed_f AS (SELECT *, string_split(stripped, '::') AS f FROM feed_s),
feed_t AS (
  SELECT stripped, arrived_at, source_file, len(f) AS n_fields,
         CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS item_id,
         CASE WHEN regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(f[3] AS DOUBLE) END AS rating,
         CASE WHEN regexp_full_match(f[4], '[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS ts
  FROM feed_f
),
feed_c AS (
  SELECT *,
         CASE WHEN stripped = '' THEN 'empty'
              WHEN n_fields <> 4 THEN 'field_count'
              WHEN user_id IS NULL THEN 'bad_user'
              WHEN item_id IS NULL THEN 'bad_item'
              WHEN rating IS NULL OR rating < 0.5 OR rating > 5 OR floor(rating * 2) <> rating * 2 THEN 'bad_rating'
              WHEN ts IS NULL THEN 'bad_ts' END AS reason
  FROM feed_t
),
feed_parsed AS (
  SELECT user_id, item_id, rating, ts, arrived_at, source_file FROM feed_c WHERE reason IS NULL
),
feed_events AS (
  SELECT user_id, item_id, rating, ts,
         min(arrived_at) AS arrived_at,
         first(source_file ORDER BY arrived_at, source_file) AS source_file
  FROM feed_parsed GROUP BY user_id, item_id, rating, ts
)"""
