-- Reference SQL (DuckDB) for the extract-and-transform chain, written
-- independently of the Spark jobs. Each CTE is one job's result; the final
-- SELECT of a query is appended after this prelude.
WITH
clean_feed AS (
  SELECT record_id, service_date, site_name, room_name, site_code,
         upper(trim(site_type)) AS site_type,
         CASE WHEN planned >= 0 THEN planned END AS planned,
         CASE WHEN served >= 0 THEN served END AS served,
         received_at
  FROM (SELECT *, row_number() OVER (PARTITION BY site_name, room_name, service_date
                                     ORDER BY received_at DESC, record_id DESC) AS rn
        FROM meal_counts) t
  WHERE rn = 1
),
panel AS (
  SELECT site_name AS entity, service_date AS date,
         CAST(sum(served) AS BIGINT) AS actual, CAST(sum(planned) AS BIGINT) AS forecast,
         CAST(count(*) AS INTEGER) AS rooms
  FROM clean_feed GROUP BY 1, 2
),
spine AS (
  SELECT CAST(unnest(generate_series(min(service_date), max(service_date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM clean_feed
),
years AS (
  SELECT year_label AS period,
         CAST(try_strptime(trim(start_date), '%Y-%m-%d') AS DATE) AS start_date,
         CAST(try_strptime(trim(end_date), '%Y-%m-%d') AS DATE) AS end_date
  FROM school_years
),
panel_period AS (
  SELECT p.*, y.period FROM panel p
  LEFT JOIN years y ON p.date BETWEEN y.start_date AND y.end_date
),
capacity AS (
  SELECT r.school_year AS period, l.canteen_name AS entity, CAST(sum(r.headcount) AS BIGINT) AS capacity
  FROM (SELECT DISTINCT * FROM school_rolls) r
  JOIN (SELECT DISTINCT school_name, canteen_name FROM school_canteens) l USING (school_name)
  GROUP BY 1, 2
),
holiday_ev AS (
  SELECT DISTINCT CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS date
  FROM (SELECT CAST(try_strptime(trim(start_date), '%Y-%m-%d') AS DATE) AS s,
               CAST(try_strptime(trim(end_date), '%Y-%m-%d') AS DATE) AS e
        FROM school_holidays WHERE zone = 'B') h
  WHERE s <= e
),
public_ev AS (
  SELECT DISTINCT CAST(try_strptime(trim(holiday_date), '%Y-%m-%d') AS DATE) AS date
  FROM public_holidays WHERE try_strptime(trim(holiday_date), '%Y-%m-%d') IS NOT NULL
),
months(name, num) AS (
  VALUES ('Janvier', 1), ('Février', 2), ('Mars', 3), ('Avril', 4), ('Mai', 5), ('Juin', 6),
         ('Juillet', 7), ('Août', 8), ('Septembre', 9), ('Octobre', 10), ('Novembre', 11),
         ('Décembre', 12)
),
feast_parsed AS (
  SELECT f.calendar, f.feast_name, f.day_text, f.month_year_text, f.date_text,
    CASE
      WHEN f.calendar IN ('christian', 'jewish') THEN
        CASE WHEN regexp_extract(f.month_year_text, '(\d{4})', 1) <> '' AND m.num IS NOT NULL
                  AND regexp_full_match(trim(right(f.day_text, 2)), '\d{1,2}')
             THEN CAST(try_strptime(regexp_extract(f.month_year_text, '(\d{4})', 1) || '-' ||
                       lpad(CAST(m.num AS VARCHAR), 2, '0') || '-' ||
                       lpad(trim(right(f.day_text, 2)), 2, '0'), '%Y-%m-%d') AS DATE) END
      WHEN f.calendar = 'muslim' THEN
        CASE WHEN regexp_full_match(regexp_replace(f.date_text, '\s', '', 'g'), '\d{2}/\d{2}/\d{4}')
             THEN CAST(try_strptime(regexp_replace(f.date_text, '\s', '', 'g'), '%d/%m/%Y') AS DATE) END
      WHEN f.calendar = 'ramadan' THEN
        CASE WHEN regexp_full_match(f.date_text, '\d{2}/\d{2}/\d{4}')
             THEN CAST(try_strptime(f.date_text, '%d/%m/%Y') AS DATE) END
    END AS feast_date
  FROM (SELECT DISTINCT * FROM feast_days) f
  LEFT JOIN months m ON m.name = regexp_extract(f.month_year_text, '^(\p{Lu}\p{L}*)', 1)
),
strike_parsed AS (
  SELECT strike_date, count(*) AS n_reports, list_sort(list(DISTINCT source)) AS sources
  FROM (SELECT source, coalesce(
          CASE WHEN regexp_full_match(regexp_replace(strike_date, '\s', '', 'g'), '\d{4}-\d{2}-\d{2}')
               THEN CAST(try_strptime(regexp_replace(strike_date, '\s', '', 'g'), '%Y-%m-%d') AS DATE) END,
          CASE WHEN regexp_full_match(regexp_replace(strike_date, '\s', '', 'g'), '\d{2}/\d{2}/\d{2}')
               THEN CAST(try_strptime(regexp_replace(strike_date, '\s', '', 'g'), '%d/%m/%y') AS DATE) END
        ) AS strike_date FROM strike_days) s
  WHERE strike_date IS NOT NULL
  GROUP BY 1
),
all_events AS (
  SELECT 'holiday' AS kind, date FROM holiday_ev
  UNION SELECT 'public', date FROM public_ev
  UNION SELECT calendar, feast_date FROM feast_parsed WHERE feast_date IS NOT NULL
  UNION SELECT 'strike', strike_date FROM strike_parsed
),
kinds(kind) AS (VALUES ('holiday'), ('public'), ('christian'), ('jewish'), ('muslim'), ('ramadan')),
proximity_long AS (
  SELECT s.date, k.kind,
         CAST(coalesce((SELECT min(e.date) FROM all_events e WHERE e.kind = k.kind AND e.date >= s.date) - s.date, 0) AS INTEGER) AS until,
         CAST(coalesce(s.date - (SELECT max(e.date) FROM all_events e WHERE e.kind = k.kind AND e.date <= s.date), 0) AS INTEGER) AS since
  FROM spine s, kinds k
),
proximity AS (
  SELECT date,
    max(until) FILTER (WHERE kind = 'holiday') AS days_until_holiday,
    max(since) FILTER (WHERE kind = 'holiday') AS days_since_holiday,
    max(until) FILTER (WHERE kind = 'public') AS days_until_public,
    max(since) FILTER (WHERE kind = 'public') AS days_since_public,
    max(until) FILTER (WHERE kind = 'christian') AS days_until_christian,
    max(since) FILTER (WHERE kind = 'christian') AS days_since_christian,
    max(until) FILTER (WHERE kind = 'jewish') AS days_until_jewish,
    max(since) FILTER (WHERE kind = 'jewish') AS days_since_jewish,
    max(until) FILTER (WHERE kind = 'muslim') AS days_until_muslim,
    max(since) FILTER (WHERE kind = 'muslim') AS days_since_muslim,
    max(until) FILTER (WHERE kind = 'ramadan') AS days_until_ramadan,
    max(since) FILTER (WHERE kind = 'ramadan') AS days_since_ramadan
  FROM proximity_long GROUP BY date
),
event_table AS (
  SELECT s.date,
    CAST(EXISTS (SELECT 1 FROM all_events e WHERE e.kind = 'christian' AND e.date = s.date) AS INTEGER) AS christian,
    CAST(EXISTS (SELECT 1 FROM all_events e WHERE e.kind = 'jewish' AND e.date = s.date) AS INTEGER) AS jewish,
    CAST(EXISTS (SELECT 1 FROM all_events e WHERE e.kind = 'muslim' AND e.date = s.date) AS INTEGER) AS muslim,
    CAST(EXISTS (SELECT 1 FROM all_events e WHERE e.kind = 'ramadan' AND e.date = s.date) AS INTEGER) AS ramadan,
    CAST(EXISTS (SELECT 1 FROM all_events e WHERE e.kind = 'strike' AND e.date = s.date) AS INTEGER) AS strike
  FROM spine s
),
geo_links AS (
  SELECT regexp_replace(school_name, ' [^ ]*$', '') AS name_key, min(canteen_name) AS entity
  FROM school_canteens GROUP BY 1
),
geography AS (
  SELECT entity, town, district,
         CAST(price_district_m2 AS DOUBLE) AS price_district_m2,
         CAST(price_flat_m2 AS DOUBLE) AS price_flat_m2,
         CAST(price_house_m2 AS DOUBLE) AS price_house_m2,
         CASE WHEN len(nums) >= 2 THEN round(CAST(nums[1] AS DOUBLE), 4) END AS longitude,
         CASE WHEN len(nums) >= 2 THEN round(CAST(nums[2] AS DOUBLE), 4) END AS latitude
  FROM (SELECT l.entity, g.*, regexp_extract_all(g.lon_lat, '(-?\d+(?:\.\d+)?)', 1) AS nums,
               row_number() OVER (PARTITION BY l.entity ORDER BY g.establishment_name,
                   g.price_flat_m2 NULLS LAST, g.official_name, g.address, g.postcode, g.town,
                   g.price_house_m2, g.district_id, g.district, g.price_district_m2,
                   g.district_detail_id, g.district_detail, g.price_detail_m2, g.lon_lat) AS rn
        FROM site_geo g JOIN geo_links l
          ON regexp_replace(g.establishment_name, ' [^ ]*$', '') = l.name_key) t
  WHERE rn = 1
),
menu_tokens AS (
  SELECT town, menu_date, line_no, dish,
         list_filter(regexp_extract_all(lower(regexp_replace(coalesce(dish, ''), '[0-9()\[\]{}./]', '', 'g')),
                                        '([\p{L}\p{N}_]+)', 1),
                     lambda t: NOT list_contains(['de', 'du', 'des', 'd', 'la', 'le', 'les', 'l', 'et', 'à',
                                             'au', 'aux', 'en', 'un', 'une', 'avec'], t)) AS tokens
  FROM menu_lines
),
menu_text AS (
  SELECT town, menu_date,
         array_to_string(flatten(list(tokens ORDER BY line_no, dish NULLS FIRST)), ' ') AS menu_text
  FROM menu_tokens GROUP BY 1, 2
),
wide AS (
  SELECT p.entity, p.date, p.actual, p.forecast, p.period, c.capacity,
         x.days_until_holiday, x.days_since_holiday, x.days_until_public, x.days_since_public,
         x.days_until_christian, x.days_since_christian, x.days_until_jewish, x.days_since_jewish,
         x.days_until_muslim, x.days_since_muslim, x.days_until_ramadan, x.days_since_ramadan,
         e.christian, e.jewish, e.muslim, e.ramadan, e.strike,
         g.district, g.price_district_m2, g.price_flat_m2, g.price_house_m2, g.longitude, g.latitude,
         m.menu_text
  FROM panel_period p
  JOIN capacity c ON c.period = p.period AND c.entity = p.entity
  LEFT JOIN proximity x ON x.date = p.date
  LEFT JOIN event_table e ON e.date = p.date
  LEFT JOIN geography g ON g.entity = p.entity
  LEFT JOIN menu_text m ON m.town = g.town AND m.menu_date = p.date
  WHERE p.period IS NOT NULL
)
