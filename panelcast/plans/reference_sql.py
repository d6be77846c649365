"""Reference SQL (DuckDB) for the jobs whose result is fully determined.

Each constant is the final SELECT of one job, to run after the shared
extract-and-transform prelude in ``wide_table.sql``; tests run both engines
over the same Parquet tables and compare the rows. The SQL is written from the
jobs' specifications, independently of the Spark code.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)

with open(os.path.join(_HERE, "wide_table.sql"), encoding="utf-8") as _f:
    WIDE_TABLE_PRELUDE = _f.read()

# Normal rows: outlier statistics per (entity, period) over non-zero counts, n = 2.
NORMAL_ROWS_CTE = """,
zstats AS (
  SELECT entity, period,
         avg(CASE WHEN actual <> 0 THEN actual END) AS group_mean,
         stddev_samp(CASE WHEN actual <> 0 THEN actual END) AS group_std
  FROM wide GROUP BY 1, 2
),
flagged AS (
  SELECT w.*, z.group_mean, z.group_std,
         coalesce(w.actual > z.group_mean + 2 * z.group_std, false) AS upper_outlier,
         coalesce(w.actual < z.group_mean - 2 * z.group_std, false) AS lower_outlier
  FROM wide w LEFT JOIN zstats z ON z.entity = w.entity AND z.period = w.period
),
normal AS (
  SELECT * FROM flagged
  WHERE strike IS DISTINCT FROM 1 AND actual IS DISTINCT FROM 0 AND actual IS NOT NULL
    AND upper_outlier IS DISTINCT FROM true AND lower_outlier IS DISTINCT FROM true
),
parts AS (
  SELECT *, CASE WHEN date < DATE '2018-09-03' THEN 'train' ELSE 'holdout' END AS part
  FROM normal WHERE date IS NOT NULL
)
"""

WIDE_COLUMNS = ["entity", "date", "actual", "forecast", "period", "capacity",
                "days_until_holiday", "days_since_holiday", "days_until_public", "days_since_public",
                "days_until_christian", "days_since_christian", "days_until_jewish", "days_since_jewish",
                "days_until_muslim", "days_since_muslim", "days_until_ramadan", "days_since_ramadan",
                "christian", "jewish", "muslim", "ramadan", "strike", "district", "price_district_m2",
                "price_flat_m2", "price_house_m2", "longitude", "latitude", "menu_text"]
_STRING_COLUMNS = {"entity", "period", "district", "menu_text"}


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


CANTEEN_DAY_PANEL_SQL = "SELECT * FROM panel"
INGEST_MEAL_COUNTS_SQL = "SELECT * FROM clean_feed"
ASSIGN_SCHOOL_YEAR_SQL = "SELECT entity, date, period FROM panel_period"
CANTEEN_CAPACITY_SQL = "SELECT period, entity, capacity FROM capacity"
PARSE_FEAST_DATES_SQL = "SELECT * FROM feast_parsed"
PARSE_STRIKE_DATES_SQL = "SELECT * FROM strike_parsed"
CANTEEN_GEOGRAPHY_SQL = "SELECT * FROM geography"
DAILY_MENU_TEXT_SQL = "SELECT * FROM menu_text"
BUILD_EVENT_CALENDAR_SQL = "SELECT * FROM event_table"
BUILD_ATTENDANCE_WIDE_SQL = "SELECT * FROM wide"
HOLIDAY_PROXIMITY_SQL = "SELECT date, days_until_holiday, days_since_holiday FROM proximity"
PUBLIC_HOLIDAY_PROXIMITY_SQL = "SELECT date, days_until_public, days_since_public FROM proximity"
FEAST_PROXIMITY_SQL = """SELECT date, days_until_christian, days_since_christian, days_until_jewish,
  days_since_jewish, days_until_muslim, days_since_muslim, days_until_ramadan, days_since_ramadan
FROM proximity"""
DATE_SPINE_SQL = """SELECT s.date, CAST(count(DISTINCT p.entity) AS BIGINT) AS n_entities
FROM spine s LEFT JOIN panel p ON p.date = s.date GROUP BY s.date"""
EVENT_RUNS_SQL = """SELECT kind, min(date) AS first_day, max(date) AS last_day, CAST(count(*) AS INTEGER) AS n_days
FROM (SELECT kind, date, date - CAST(row_number() OVER (PARTITION BY kind ORDER BY date) AS INTEGER) AS grp
      FROM all_events) t
GROUP BY kind, grp"""
STAGE_WIDE_TABLE_SQL = """SELECT entity, date, CAST(year(date) AS INTEGER) AS year, actual, forecast, period,
  capacity, days_until_holiday, days_since_holiday, strike, longitude, latitude, menu_text FROM wide"""

ATTENDANCE_OUTLIER_FLAGS_SQL = (NORMAL_ROWS_CTE + """SELECT entity, date, actual, group_mean, group_std,
  upper_outlier, lower_outlier FROM flagged""")
NORMAL_DAY_PANEL_SQL = NORMAL_ROWS_CTE + "SELECT entity, date, actual, forecast, period, capacity FROM normal"
HOLIDAY_APPROACH_DEMAND_SQL = NORMAL_ROWS_CTE + """SELECT days_until_holiday, count(*) AS n_rows,
  avg(actual) AS mean_actual, avg(CASE WHEN capacity > 0 THEN actual / capacity END) AS mean_ratio
FROM normal GROUP BY 1"""
TRAIN_HOLDOUT_SPLIT_SQL = NORMAL_ROWS_CTE + "SELECT entity, date, part FROM parts"
NEAR_HOLIDAY_FLAG_SQL = """SELECT near_holiday, count(*) AS n_rows, avg(actual) AS mean_actual
FROM (SELECT *, CAST(coalesce(days_until_holiday < 3 AND days_since_holiday < 3, false) AS INTEGER) AS near_holiday
      FROM wide) t GROUP BY 1"""
ATTENDANCE_RATIO_SQL = """SELECT entity, date,
  CASE WHEN capacity <> 0 THEN CAST(actual AS DOUBLE) / capacity END AS actual_ratio,
  CASE WHEN capacity <> 0 THEN CAST(forecast AS DOUBLE) / capacity END AS forecast_ratio
FROM wide"""
MISSING_FLAGS_SQL = """SELECT entity, date,
  CAST(forecast IS NULL AS INTEGER) AS forecast_missing, CAST(price_flat_m2 IS NULL AS INTEGER) AS price_flat_m2_missing,
  CAST(longitude IS NULL AS INTEGER) AS longitude_missing, CAST(menu_text IS NULL AS INTEGER) AS menu_text_missing
FROM wide"""
CATEGORY_CROSSES_SQL = """SELECT entity, date,
  coalesce(entity, 'missing') || '_' || coalesce(period, 'missing') AS entity_period,
  coalesce(entity, 'missing') || '_' || coalesce(district, 'missing') AS entity_district,
  coalesce(period, 'missing') || '_' || coalesce(district, 'missing') AS period_district
FROM wide"""

_CORR_COLS = ["actual", "forecast", "capacity", "days_until_holiday", "days_since_holiday",
              "days_since_public", "price_flat_m2", "longitude", "latitude"]
CORRELATION_MATRIX_SQL = _union([
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
  CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2
        AND var_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0
        AND var_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0
       THEN greatest(-1.0, least(1.0, corr({a}, {b}))) END AS corr,
  CAST(count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS BIGINT) AS n_pairs
FROM wide""" for a in _CORR_COLS for b in _CORR_COLS])

VALUE_HISTOGRAM_SQL = """, hist_long AS (
  SELECT 'actual' AS column_name, CAST(actual AS DOUBLE) AS x FROM wide WHERE actual IS NOT NULL
  UNION ALL SELECT 'forecast', CAST(forecast AS DOUBLE) FROM wide WHERE forecast IS NOT NULL
  UNION ALL SELECT 'capacity', CAST(capacity AS DOUBLE) FROM wide WHERE capacity IS NOT NULL
), hist_bounds AS (
  SELECT column_name, min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 30 AS w FROM hist_long GROUP BY 1
), hist_bins AS (
  SELECT b.column_name, i AS bin, b.lo + (i - 1) * b.w AS bin_low,
         CASE WHEN i = 30 THEN b.hi ELSE b.lo + i * b.w END AS bin_high, b.w, b.hi
  FROM hist_bounds b, range(1, 31) r(i)
)
SELECT h.column_name, CAST(h.bin AS INTEGER) AS bin, h.bin_low, h.bin_high,
       CAST(count(l.x) AS BIGINT) AS n
FROM hist_bins h LEFT JOIN hist_long l ON l.column_name = h.column_name
 AND ((h.w = 0 AND h.bin = 1)
      OR (h.w > 0 AND l.x >= h.bin_low AND (l.x < h.bin_high OR (h.bin = 30 AND l.x <= h.hi))))
GROUP BY 1, 2, 3, 4"""

BOX_SUMMARY_SQL = """, box_groups AS (
  SELECT 'period' AS scope, period, CAST(actual AS DOUBLE) AS x FROM wide WHERE actual IS NOT NULL
  UNION ALL SELECT 'all', NULL, CAST(actual AS DOUBLE) FROM wide WHERE actual IS NOT NULL
), box_q AS (
  SELECT scope, period, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
         quantile_cont(x, 0.75) AS q3
  FROM box_groups GROUP BY 1, 2
)
SELECT q.scope, q.period, CAST(q.n AS BIGINT) AS n, q.q1, q.median, q.q3,
  min(g.x) FILTER (WHERE g.x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS low_whisker,
  max(g.x) FILTER (WHERE g.x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS high_whisker,
  CAST(count(*) FILTER (WHERE g.x < q.q1 - 1.5 * (q.q3 - q.q1) OR g.x > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS n_outliers
FROM box_q q JOIN box_groups g ON g.scope = q.scope AND g.period IS NOT DISTINCT FROM q.period
GROUP BY 1, 2, 3, 4, 5, 6"""

DAILY_TOTALS_SQL = """SELECT date, CAST(coalesce(sum(actual), 0) AS BIGINT) AS total_actual,
  CAST(count(*) AS BIGINT) AS n_entities FROM panel GROUP BY 1"""

WEEKDAY_PROFILE_SQL = """SELECT part, value, count(*) AS n_rows, avg(actual) AS mean_actual,
  quantile_cont(actual, 0.5) AS median_actual
FROM (SELECT 'weekday' AS part, CAST(dayofweek(date) AS VARCHAR) AS value, actual FROM wide WHERE actual IS NOT NULL
      UNION ALL SELECT 'day_of_month', strftime(date, '%d'), actual FROM wide WHERE actual IS NOT NULL) t
GROUP BY 1, 2"""

GROUP_MEAN_INTERVALS_SQL = """SELECT period, near_holiday, count(*) AS n_rows, avg(actual) AS mean_actual,
  CASE WHEN count(*) >= 2 THEN stddev_samp(actual) END AS std_actual,
  CASE WHEN count(*) >= 2 THEN avg(actual) - 1.96 * stddev_samp(actual) / sqrt(count(*)) END AS low,
  CASE WHEN count(*) >= 2 THEN avg(actual) + 1.96 * stddev_samp(actual) / sqrt(count(*)) END AS high
FROM (SELECT *, CAST(coalesce(days_until_holiday < 3 AND days_since_holiday < 3, false) AS INTEGER) AS near_holiday
      FROM wide) t
WHERE actual IS NOT NULL GROUP BY 1, 2"""

CLASSIFY_COLUMNS_SQL = _union([
    f"""SELECT '{c}' AS column_name,
  {"'categorical'" if c in _STRING_COLUMNS else
   f"CASE WHEN count(DISTINCT {c}) + max(CAST({c} IS NULL AS INTEGER)) < 30 THEN 'discrete' ELSE 'continuous' END"} AS kind,
  CAST(count(DISTINCT {c}) + max(CAST({c} IS NULL AS INTEGER)) AS BIGINT) AS n_distinct FROM wide"""
    for c in WIDE_COLUMNS if c != "date"])

MISSING_PROFILE_SQL = "SELECT * FROM (" + _union([
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) / count(*) AS missing_share,
  count(*) FILTER (WHERE {c} IS NULL) / count(*) > 0.10 AS above_guide FROM wide"""
    for c in WIDE_COLUMNS]) + ") t WHERE missing_share > 0"

MISSING_IMPACT_SQL = "SELECT column_name, is_missing, n_rows, mean_actual, std_actual FROM (" + _union([
    f"""SELECT '{c}' AS column_name, {c} IS NULL AS is_missing, CAST(count(*) AS BIGINT) AS n_rows,
  avg(actual) AS mean_actual, stddev_samp(actual) AS std_actual,
  (SELECT count(*) FROM wide WHERE {c} IS NULL) AS any_null
FROM wide GROUP BY 2""" for c in WIDE_COLUMNS if c != "actual"]) + \
    ") t WHERE any_null > 0"

COLUMN_CARDINALITY_SQL = _union([
    f"SELECT '{c}' AS column_name, CAST(count(DISTINCT {c}) AS BIGINT) AS n_distinct FROM wide"
    for c in WIDE_COLUMNS])

RARE_CATEGORIES_SQL = "SELECT * FROM (" + _union([
    f"""SELECT '{c}' AS column_name, {c} AS category, CAST(count(actual) AS BIGINT) AS n_target,
  count(actual) / (SELECT count(*) FROM wide) AS share
FROM wide WHERE {c} IS NOT NULL GROUP BY 2""" for c in ["entity", "period", "district"]]) + \
    ") t WHERE share * 100 < 1"

SHAPE_MOMENTS_SQL = _union([
    f"""SELECT '{c}' AS column_name, '{form}' AS form, CAST(count(x) AS BIGINT) AS n, avg(x) AS mean,
  stddev_pop(x) AS std_pop,
  CASE WHEN count(x) >= 3 AND var_pop(x) > 0 THEN skewness(x) END AS skewness,
  CASE WHEN count(x) >= 4 AND var_pop(x) > 0 THEN kurtosis(x) END AS kurtosis
FROM (SELECT {expr} AS x FROM wide) t"""
    for c in ["actual", "forecast", "capacity"]
    for form, expr in [("raw", f"CAST({c} AS DOUBLE)"),
                       ("sqrt", f"CASE WHEN {c} >= 0 THEN sqrt({c}) END")]])

CALENDAR_PARTS_SQL = """SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
  CAST(day(date) AS INTEGER) AS day, CAST(isodow(date) - 1 AS INTEGER) AS weekday,
  CAST(dayofyear(date) AS INTEGER) AS day_of_year, CAST(quarter(date) AS INTEGER) AS quarter,
  day(date) = 1 AS is_month_start, date = last_day(date) AS is_month_end,
  CAST(weekofyear(date) AS INTEGER) AS iso_week, CAST((day(date) - 1) // 7 + 1 AS INTEGER) AS week_of_month
FROM (SELECT DISTINCT date FROM panel) t"""

SEASONAL_DECOMPOSITION_SQL = """, dt AS (
  SELECT date, CAST(coalesce(sum(actual), 0) AS BIGINT) AS total_actual FROM panel GROUP BY 1
), pos AS (
  SELECT *, row_number() OVER (ORDER BY date) - 1 AS t, count(*) OVER () AS n FROM dt
), tr AS (
  SELECT *, CASE WHEN t >= 50 AND t < n - 50 THEN
      (sum(total_actual) OVER (ORDER BY t ROWS BETWEEN 50 PRECEDING AND 50 FOLLOWING)
       - 0.5 * lag(total_actual, 50) OVER (ORDER BY t) - 0.5 * lead(total_actual, 50) OVER (ORDER BY t)) / 100
    END AS trend FROM pos
), ph AS (
  SELECT t % 100 AS phase, avg(total_actual - trend) AS pm FROM tr GROUP BY 1
), se AS (
  SELECT phase, pm - avg(pm) OVER () AS seasonal FROM ph
)
SELECT tr.date, tr.total_actual, tr.trend, se.seasonal, tr.total_actual - tr.trend - se.seasonal AS resid
FROM tr JOIN se ON se.phase = tr.t % 100"""

AUTOCORRELATION_SQL = """, dt AS (
  SELECT date, CAST(coalesce(sum(actual), 0) AS DOUBLE) AS x FROM panel GROUP BY 1
), pos AS (
  SELECT row_number() OVER (ORDER BY date) - 1 AS t, x - avg(x) OVER () AS d, count(*) OVER () AS n FROM dt
), ac AS (
  SELECT l.lag, sum(a.d * b.d) / (SELECT sum(d * d) FROM pos) AS acf, max(a.n) AS n
  FROM range(0, 201) l(lag) JOIN pos a ON TRUE JOIN pos b ON b.t = a.t - l.lag
  GROUP BY 1
)
SELECT CAST(lag AS INTEGER) AS lag, acf,
  CASE WHEN lag = 0 THEN 0.0 ELSE 1.96 * sqrt((1 + 2 * coalesce(sum(CASE WHEN lag >= 1 THEN acf * acf END)
       OVER (ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / n) END AS band
FROM ac"""

LAG_FEATURES_SQL = "SELECT entity, date, " + ", ".join(
    f"lag(actual, {k}) OVER (PARTITION BY entity ORDER BY date) AS lag_{k}" for k in range(10, 101, 10)) + " FROM wide"

INTERPOLATE_GAPS_SQL = """SELECT entity, date,
  CASE WHEN actual IS NOT NULL THEN CAST(actual AS DOUBLE)
       WHEN d0 IS NULL THEN NULL
       WHEN d1 IS NULL THEN v0
       ELSE v0 + (v1 - v0) * (date - d0) / (d1 - d0) END AS actual_filled
FROM (SELECT entity, date, actual,
        (SELECT max(b.date) FROM wide b WHERE b.entity = w.entity AND b.date <= w.date AND b.actual IS NOT NULL) AS d0,
        (SELECT min(b.date) FROM wide b WHERE b.entity = w.entity AND b.date >= w.date AND b.actual IS NOT NULL) AS d1,
        (SELECT arg_max(CAST(b.actual AS DOUBLE), b.date) FROM wide b WHERE b.entity = w.entity AND b.date <= w.date AND b.actual IS NOT NULL) AS v0,
        (SELECT arg_min(CAST(b.actual AS DOUBLE), b.date) FROM wide b WHERE b.entity = w.entity AND b.date >= w.date AND b.actual IS NOT NULL) AS v1
      FROM wide w) t"""

REGRESSION_METRICS_SQL = NORMAL_ROWS_CTE + """, m AS (
  SELECT entity, CAST(actual AS DOUBLE) AS y, CAST(forecast AS DOUBLE) AS p FROM parts
  WHERE part = 'holdout' AND actual IS NOT NULL AND forecast IS NOT NULL
), scoped AS (SELECT entity, y, p FROM m UNION ALL SELECT NULL, y, p FROM m)
SELECT entity, CAST(count(*) AS BIGINT) AS n, sqrt(avg((y - p) ^ 2)) AS rmse, avg(abs(y - p)) AS mae,
  quantile_cont(abs(y - p), 0.5) AS medae,
  CASE WHEN var_pop(y) > 0 THEN 1 - sum((y - p) ^ 2) / (var_pop(y) * count(*)) END AS r2,
  avg(greatest(0.9 * (y - p), (0.9 - 1) * (y - p))) AS pinball,
  avg(CASE WHEN y <= p THEN 1.0 ELSE 0.0 END) AS coverage
FROM scoped GROUP BY entity"""

TIME_SERIES_FOLDS_SQL = NORMAL_ROWS_CTE + """, tr AS (SELECT entity, date FROM parts WHERE part = 'train'),
d AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS i, count(*) OVER () AS n
      FROM (SELECT DISTINCT date FROM tr) x),
f AS (SELECT d.date, k.fold,
        CASE WHEN d.i < d.n - (3 - k.fold + 1) * (d.n // 4) THEN 'train'
             WHEN d.i < d.n - (3 - k.fold) * (d.n // 4) THEN 'test' END AS role
      FROM d, range(1, 4) k(fold))
SELECT CAST(f.fold AS INTEGER) AS fold, tr.entity, tr.date, f.role
FROM tr JOIN f ON f.date = tr.date WHERE f.role IS NOT NULL"""

TOP_MENUS_BY_ATTENDANCE_SQL = """SELECT CAST(row_number() OVER (ORDER BY mean_actual DESC, menu_text) AS INTEGER) AS rank,
  menu_text, mean_actual, n_rows
FROM (SELECT menu_text, avg(actual) AS mean_actual, CAST(count(*) AS BIGINT) AS n_rows FROM wide
      WHERE menu_text IS NOT NULL AND actual IS NOT NULL GROUP BY 1
      ORDER BY mean_actual DESC, menu_text LIMIT 5) t"""

_KW = {
    "meat": ["boeuf", "bœuf", "veau", "agneau", "dinde", "poulet", "porc", "jambon", "saucisse", "steak",
             "bourguignon"],
    "pork": ["porc", "jambon", "saucisse", "lardons"],
    "greens": ["haricots", "épinards", "brocolis", "petits pois", "carottes", "ratatouille", "salade"],
    "organic": ["bio"], "fries": ["frites"],
    "fish": ["poisson", "colin", "cabillaud", "saumon", "thon"],
}
MENU_KEYWORD_FLAGS_SQL = "SELECT town, menu_date, " + ", ".join(
    "CAST(coalesce(" + " OR ".join(f"contains(menu_text, '{w}')" for w in words) + f", false) AS INTEGER) AS {name}"
    for name, words in _KW.items()) + " FROM menu_text"

MENU_TERM_FREQUENCIES_SQL = """SELECT term, CAST(sum(c) AS BIGINT) AS n, CAST(count(*) AS BIGINT) AS n_days
FROM (SELECT town, menu_date, term, count(*) AS c
      FROM (SELECT town, menu_date, unnest(string_split(coalesce(menu_text, ''), ' ')) AS term FROM menu_text) x
      WHERE term <> '' GROUP BY 1, 2, 3) t
GROUP BY term ORDER BY n DESC, term LIMIT 100"""

MENU_BAG_OF_WORDS_SQL = """, bow AS (
  SELECT entity, date, term, CAST(count(*) AS INTEGER) AS n
  FROM (SELECT entity, date, unnest(string_split(replace(replace(translate(coalesce(menu_text, ''),
          'àâäáãåçéèêëíìîïñóòôöõúùûüýÿ', 'aaaaaaceeeeiiiinooooouuuuyy'), 'œ', 'oe'), 'æ', 'ae'), ' ')) AS term
        FROM wide) x
  WHERE length(term) >= 2 GROUP BY 1, 2, 3
), vocab AS (
  SELECT term FROM bow GROUP BY term
  HAVING count(*) / (SELECT count(*) FROM wide) BETWEEN 0.09 AND 0.90
)
SELECT b.entity, b.date, b.term, b.n FROM bow b JOIN vocab USING (term)"""

LOAD_STAR_SCHEMA_SQL = """SELECT CAST(row_number() OVER (ORDER BY date, entity) AS BIGINT) AS fact_id, date,
  CAST(dense_rank() OVER (ORDER BY date) AS INTEGER) AS day_id,
  CAST(dense_rank() OVER (ORDER BY entity, period) AS INTEGER) AS site_id, actual, forecast
FROM wide"""
STAR_TRAINING_SET_SQL = """SELECT date, forecast, actual, entity, period, capacity, district, price_district_m2,
  price_flat_m2, price_house_m2, longitude, latitude, days_since_holiday, days_since_public, days_since_jewish,
  days_until_ramadan, days_since_ramadan, strike FROM wide"""
WAREHOUSE_SQL_REPORT_SQL = """SELECT period, CAST(dayofweek(date) AS INTEGER) AS weekday, CAST(count(*) AS BIGINT) AS n_rows,
  avg(actual) AS mean_actual, quantile_cont(actual, 0.5) AS median_actual
FROM wide WHERE actual IS NOT NULL GROUP BY 1, 2"""
CHECK_STAR_INTEGRITY_SQL = """SELECT * FROM (VALUES
  ('fact', 'primary_key_duplicate', 'fact_id', 0), ('site', 'primary_key_duplicate', 'site_id', 0),
  ('time', 'primary_key_duplicate', 'day_id', 0), ('menu', 'primary_key_duplicate', 'day_id,town', 0),
  ('event', 'primary_key_duplicate', 'day_id', 0), ('fact', 'foreign_key_missing', 'day_id->time', 0),
  ('fact', 'foreign_key_missing', 'day_id->menu', 0), ('fact', 'foreign_key_missing', 'day_id->event', 0),
  ('fact', 'foreign_key_missing', 'site_id->site', 0), ('fact', 'not_null', 'date', 0),
  ('fact', 'not_null', 'day_id', 0), ('fact', 'not_null', 'site_id', 0)
) t(table_name, check_name, column_name, violations)"""

SEASONAL_PROFILE_SQL = NORMAL_ROWS_CTE + """SELECT entity, iso_week, avg(m) AS rate_mean, avg(s) AS rate_std
FROM (SELECT entity, CAST(weekofyear(date) AS INTEGER) AS iso_week, period, avg(r) AS m, stddev_samp(r) AS s
      FROM (SELECT entity, date, period, sqrt(actual) / capacity AS r FROM parts
            WHERE part = 'train' AND capacity > 0) x
      GROUP BY 1, 2, 3) y
GROUP BY 1, 2"""
IMPUTE_MEDIAN_SQL = NORMAL_ROWS_CTE + """, med AS (
  SELECT quantile_cont(price_district_m2, 0.5) AS a, quantile_cont(price_flat_m2, 0.5) AS b,
         quantile_cont(price_house_m2, 0.5) AS c, quantile_cont(longitude, 0.5) AS d,
         quantile_cont(latitude, 0.5) AS e FROM parts WHERE part = 'train')
SELECT entity, date, coalesce(price_district_m2, a) AS price_district_m2, coalesce(price_flat_m2, b) AS price_flat_m2,
  coalesce(price_house_m2, c) AS price_house_m2, coalesce(longitude, d) AS longitude, coalesce(latitude, e) AS latitude
FROM parts, med"""
IMPUTE_CANTEEN_MEDIAN_SQL = NORMAL_ROWS_CTE + """SELECT p.entity, p.date, coalesce(CAST(p.forecast AS DOUBLE), m.med) AS forecast_filled
FROM parts p LEFT JOIN (SELECT entity, quantile_cont(forecast, 0.5) AS med FROM parts WHERE part = 'train'
                        GROUP BY 1) m ON m.entity = p.entity"""
TARGET_RANK_ENCODING_SQL = NORMAL_ROWS_CTE + """, codes AS (
  SELECT col, cat, CAST(row_number() OVER (PARTITION BY col ORDER BY m, cat) - 1 AS INTEGER) AS code
  FROM (SELECT 'entity' AS col, entity AS cat, avg(sqrt(actual)) AS m FROM parts WHERE part = 'train' AND entity IS NOT NULL GROUP BY 2
        UNION ALL SELECT 'period', period, avg(sqrt(actual)) FROM parts WHERE part = 'train' AND period IS NOT NULL GROUP BY 2
        UNION ALL SELECT 'district', district, avg(sqrt(actual)) FROM parts WHERE part = 'train' AND district IS NOT NULL GROUP BY 2) t)
SELECT p.entity, p.date, a.code AS entity_code, b.code AS period_code, c.code AS district_code
FROM parts p
LEFT JOIN codes a ON a.col = 'entity' AND a.cat = p.entity
LEFT JOIN codes b ON b.col = 'period' AND b.cat = p.period
LEFT JOIN codes c ON c.col = 'district' AND c.cat = p.district"""
TARGET_MEAN_ENCODING_SQL = NORMAL_ROWS_CTE + """, g AS (SELECT avg(actual) AS g FROM parts WHERE part = 'train'),
enc AS (
  SELECT col, cat, w * m + (1 - w) * (SELECT g FROM g) AS v
  FROM (SELECT col, cat, m, 1 / (1 + exp(-(n - 1) / 1.0)) AS w
        FROM (SELECT 'entity' AS col, entity AS cat, count(*) AS n, avg(actual) AS m FROM parts WHERE part = 'train' AND entity IS NOT NULL GROUP BY 2
              UNION ALL SELECT 'period', period, count(*), avg(actual) FROM parts WHERE part = 'train' AND period IS NOT NULL GROUP BY 2
              UNION ALL SELECT 'district', district, count(*), avg(actual) FROM parts WHERE part = 'train' AND district IS NOT NULL GROUP BY 2) t) u)
SELECT p.entity, p.date, coalesce(a.v, (SELECT g FROM g)) AS entity_te, coalesce(b.v, (SELECT g FROM g)) AS period_te,
  coalesce(c.v, (SELECT g FROM g)) AS district_te
FROM parts p
LEFT JOIN enc a ON a.col = 'entity' AND a.cat = p.entity
LEFT JOIN enc b ON b.col = 'period' AND b.cat = p.period
LEFT JOIN enc c ON c.col = 'district' AND c.cat = p.district"""
STANDARDIZE_FEATURES_SQL = NORMAL_ROWS_CTE + ", st AS (SELECT " + ", ".join(
    f"avg({c}) AS {c}_m, stddev_pop({c}) AS {c}_s" for c in
    ["forecast", "capacity", "price_flat_m2", "longitude", "days_since_holiday"]) + \
    " FROM parts WHERE part = 'train')\nSELECT entity, date, " + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN {c}_s = 0 OR {c}_s IS NULL THEN 0.0 ELSE ({c} - {c}_m) / {c}_s END AS {c}"
    for c in ["forecast", "capacity", "price_flat_m2", "longitude", "days_since_holiday"]) + " FROM parts, st"
CYCLIC_DATE_FEATURES_SQL = """, d AS (SELECT DISTINCT date FROM panel),
per AS (SELECT max(isodow(date) - 1) AS pw, max(dayofyear(date)) AS py FROM d WHERE date < DATE '2018-09-03')
SELECT date, sin(2 * pi() * (isodow(date) - 1) / pw) AS weekday_sin, cos(2 * pi() * (isodow(date) - 1) / pw) AS weekday_cos,
  sin(2 * pi() * dayofyear(date) / py) AS day_of_year_sin, cos(2 * pi() * dayofyear(date) / py) AS day_of_year_cos
FROM d, per"""

# Class sizes of strike-flagged wide rows after growing every class to the largest one.
OVERSAMPLE_CLASSES_SQL = """, cls AS (SELECT strike, count(*) AS n FROM wide WHERE strike IS NOT NULL GROUP BY strike)
SELECT CAST(strike AS INTEGER) AS strike, CAST(n AS BIGINT) AS n_before,
       CAST((SELECT max(n) FROM cls) AS BIGINT) AS n_after,
       CAST((SELECT max(n) FROM cls) // n + CASE WHEN (SELECT max(n) FROM cls) % n > 0 THEN 1 ELSE 0 END AS BIGINT)
         AS max_copies,
       CAST((SELECT max(n) FROM cls) // n AS BIGINT) AS min_copies
FROM cls"""

MEALS_BY_DISTRICT_SQL = """, g AS (
  SELECT grouping(period) AS gp, grouping(district) AS gd, period, district, count(DISTINCT entity) AS n_entities,
         CAST(coalesce(sum(actual), 0) AS BIGINT) AS meals,
         sum(CASE WHEN capacity IS NOT NULL THEN actual END)
           / nullif(CAST(sum(CASE WHEN actual IS NOT NULL THEN capacity END) AS DOUBLE), 0) AS rate
  FROM wide GROUP BY CUBE (period, district))
SELECT CASE WHEN a.gp = 1 AND a.gd = 1 THEN 'all' WHEN a.gp = 1 THEN 'district' WHEN a.gd = 1 THEN 'year'
            ELSE 'district_year' END AS scope,
       a.period, a.district, a.n_entities, a.meals, a.meals / nullif(CAST(t.meals AS DOUBLE), 0) AS share, a.rate
FROM g a JOIN g t ON t.gd = 1 AND t.gp = a.gp AND t.period IS NOT DISTINCT FROM a.period"""

CANTEEN_SEASONAL_DECOMPOSITION_SQL = """, x AS (
  SELECT entity, date, coalesce(actual, 0) AS actual, count(*) OVER (PARTITION BY entity) AS n,
         row_number() OVER (PARTITION BY entity ORDER BY date) - 1 AS t FROM panel),
near AS (
  SELECT a.entity, a.t, sum(b.actual * CASE WHEN abs(a.t - b.t) = 150 THEN 0.5 ELSE 1 END) / 300.0 AS trend
  FROM x a JOIN x b ON a.entity = b.entity AND b.t BETWEEN a.t - 150 AND a.t + 150
  WHERE a.n >= 600 AND a.t >= 150 AND a.t < a.n - 150 GROUP BY 1, 2),
phase AS (
  SELECT entity, t % 300 AS p, avg(actual - trend) AS m FROM x JOIN near USING (entity, t) GROUP BY 1, 2),
season AS (SELECT entity, p, m - avg(m) OVER (PARTITION BY entity) AS seasonal FROM phase)
SELECT x.entity, x.date, x.actual, near.trend, seasonal, x.actual - near.trend - seasonal AS resid
FROM x JOIN season s ON s.entity = x.entity AND s.p = x.t % 300
LEFT JOIN near ON near.entity = x.entity AND near.t = x.t WHERE x.n >= 600"""

MEAL_COUNT_HISTORY_SQL = """, states AS (
  SELECT site_name, room_name, service_date, received_at, max(record_id) AS record_id
  FROM meal_counts GROUP BY ALL)
SELECT record_id, service_date, site_name, room_name, any_value(site_code) AS site_code,
       upper(trim(any_value(site_type))) AS site_type,
       any_value(CASE WHEN planned >= 0 THEN planned END) AS planned,
       any_value(CASE WHEN served >= 0 THEN served END) AS served, received_at AS valid_from,
       (SELECT min(l.received_at) FROM states l WHERE l.site_name = s.site_name AND l.room_name = s.room_name
          AND l.service_date = s.service_date AND l.received_at > s.received_at) AS valid_to
FROM states s JOIN meal_counts USING (site_name, room_name, service_date, received_at, record_id)
GROUP BY record_id, service_date, site_name, room_name, received_at"""

BY_QUERY = {
    "meals_by_district": MEALS_BY_DISTRICT_SQL,
    "canteen_seasonal_decomposition": CANTEEN_SEASONAL_DECOMPOSITION_SQL,
    "oversample_classes": OVERSAMPLE_CLASSES_SQL,
    "load_star_schema": LOAD_STAR_SCHEMA_SQL,
    "star_training_set": STAR_TRAINING_SET_SQL,
    "warehouse_sql_report": WAREHOUSE_SQL_REPORT_SQL,
    "check_star_integrity": CHECK_STAR_INTEGRITY_SQL,
    "canteen_day_panel": CANTEEN_DAY_PANEL_SQL,
    "ingest_meal_counts": INGEST_MEAL_COUNTS_SQL,
    "assign_school_year": ASSIGN_SCHOOL_YEAR_SQL,
    "canteen_capacity": CANTEEN_CAPACITY_SQL,
    "parse_feast_dates": PARSE_FEAST_DATES_SQL,
    "parse_strike_dates": PARSE_STRIKE_DATES_SQL,
    "canteen_geography": CANTEEN_GEOGRAPHY_SQL,
    "daily_menu_text": DAILY_MENU_TEXT_SQL,
    "build_event_calendar": BUILD_EVENT_CALENDAR_SQL,
    "build_attendance_wide": BUILD_ATTENDANCE_WIDE_SQL,
    "holiday_proximity": HOLIDAY_PROXIMITY_SQL,
    "public_holiday_proximity": PUBLIC_HOLIDAY_PROXIMITY_SQL,
    "feast_proximity": FEAST_PROXIMITY_SQL,
    "date_spine": DATE_SPINE_SQL,
    "event_runs": EVENT_RUNS_SQL,
    "stage_wide_table": STAGE_WIDE_TABLE_SQL,
    "attendance_outlier_flags": ATTENDANCE_OUTLIER_FLAGS_SQL,
    "normal_day_panel": NORMAL_DAY_PANEL_SQL,
    "holiday_approach_demand": HOLIDAY_APPROACH_DEMAND_SQL,
    "train_holdout_split": TRAIN_HOLDOUT_SPLIT_SQL,
    "near_holiday_flag": NEAR_HOLIDAY_FLAG_SQL,
    "attendance_ratio": ATTENDANCE_RATIO_SQL,
    "missing_flags": MISSING_FLAGS_SQL,
    "category_crosses": CATEGORY_CROSSES_SQL,
    "correlation_matrix": CORRELATION_MATRIX_SQL,
    "value_histogram": VALUE_HISTOGRAM_SQL,
    "box_summary": BOX_SUMMARY_SQL,
    "daily_totals": DAILY_TOTALS_SQL,
    "weekday_profile": WEEKDAY_PROFILE_SQL,
    "group_mean_intervals": GROUP_MEAN_INTERVALS_SQL,
    "classify_columns": CLASSIFY_COLUMNS_SQL,
    "missing_profile": MISSING_PROFILE_SQL,
    "missing_impact": MISSING_IMPACT_SQL,
    "column_cardinality": COLUMN_CARDINALITY_SQL,
    "rare_categories": RARE_CATEGORIES_SQL,
    "shape_moments": SHAPE_MOMENTS_SQL,
    "calendar_parts": CALENDAR_PARTS_SQL,
    "seasonal_decomposition": SEASONAL_DECOMPOSITION_SQL,
    "autocorrelation": AUTOCORRELATION_SQL,
    "lag_features": LAG_FEATURES_SQL,
    "interpolate_gaps": INTERPOLATE_GAPS_SQL,
    "regression_metrics": REGRESSION_METRICS_SQL,
    "time_series_folds": TIME_SERIES_FOLDS_SQL,
    "top_menus_by_attendance": TOP_MENUS_BY_ATTENDANCE_SQL,
    "menu_keyword_flags": MENU_KEYWORD_FLAGS_SQL,
    "menu_term_frequencies": MENU_TERM_FREQUENCIES_SQL,
    "menu_bag_of_words": MENU_BAG_OF_WORDS_SQL,
}


def reference_sql(name: str) -> str:
    """Full DuckDB statement for job ``name``: prelude plus its final SELECT."""
    return WIDE_TABLE_PRELUDE.rstrip() + "\n" + BY_QUERY[name]
