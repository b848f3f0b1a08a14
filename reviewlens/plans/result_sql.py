"""DuckDB SQL stating what the exactly-defined jobs return.

Each constant reads the tables as views named ``businesses``, ``reviews``,
``review_ratings``, ``friendships`` and ``raw_lines`` and returns the same rows as the job of the
same name (floating results agree to about 1e-9).  The test suite runs them
with DuckDB and compares.
"""

# Whole epoch seconds of review_date: the integer before the first '.'.
_SECONDS = (
    "CASE WHEN regexp_full_match(split_part(review_date, '.', 1), '[+-]?[0-9]+') "
    "THEN TRY_CAST(split_part(review_date, '.', 1) AS BIGINT) END"
)
_YEAR = f"CAST(year(make_timestamp(({_SECONDS}) * 1000000)) AS BIGINT)"
_ISO = "strftime(make_timestamp({s} * 1000000), '%Y-%m-%dT%H:%M:%S')"
_CITY = "CASE WHEN city = '' OR city = 'NULL' THEN NULL ELSE city END"
_CATEGORIES = (
    "list_filter(string_split(CASE WHEN categories = '' OR categories = 'NULL' THEN NULL "
    "ELSE categories END, ', '), lambda x: x <> '')"
)

REVIEWS_PER_BUSINESS_SQL = """
SELECT business_id, count(*) AS review_count FROM reviews GROUP BY business_id
"""

REVIEWS_PER_USER_SQL = """
SELECT user_id, count(*) AS review_count FROM reviews GROUP BY user_id
"""

DISTINCT_REVIEWERS_SQL = """
SELECT DISTINCT user_id FROM reviews WHERE user_id IS NOT NULL
"""

DISTINCT_REVIEWER_COUNT_SQL = """
SELECT count(DISTINCT user_id) AS user_count FROM reviews
"""

REVIEWS_PER_YEAR_SQL = f"""
SELECT {_YEAR} AS review_year, count(*) AS review_count FROM reviews GROUP BY 1
"""

REVIEW_YEARS_SQL = f"""
SELECT review_id, {_YEAR} AS review_year FROM reviews
"""

REVIEW_ISO_TIMES_SQL = f"""
SELECT review_id, {_ISO.format(s='(' + _SECONDS + ')')} AS review_time FROM reviews
"""

FIRST_LAST_REVIEW_SQL = f"""
SELECT {_ISO.format(s='min(' + _SECONDS + ')')} AS first_review,
       {_ISO.format(s='max(' + _SECONDS + ')')} AS last_review
FROM reviews
"""

TOP_BUSINESSES_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY review_count DESC, business_id ASC NULLS LAST) AS INTEGER) AS rank,
         business_id, review_count
  FROM (SELECT business_id, count(*) AS review_count FROM reviews GROUP BY business_id)
) WHERE rank <= 10
"""

TOP_REVIEWERS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY reviewed DESC, user_id ASC NULLS LAST) AS INTEGER) AS rank,
         user_id, reviewed
  FROM (SELECT user_id, count(*) AS reviewed FROM reviews GROUP BY user_id)
) WHERE rank <= 20
"""

DISTINCT_REVIEW_ROWS_SQL = """
SELECT DISTINCT review_id, user_id, business_id, review_text, review_date FROM reviews
"""

BUSINESS_REVIEWS_SQL = """
SELECT b.business_id, b.name, r.review_id, r.review_date
FROM businesses b JOIN reviews r ON b.business_id = r.business_id
"""

PREVIEW_ROWS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY r.review_id ASC NULLS FIRST, b.business_id ASC NULLS FIRST,
                                          b.name ASC NULLS FIRST, r.review_date ASC NULLS FIRST) AS INTEGER)
           AS row_number,
         b.business_id, b.name, r.review_id, r.review_date
  FROM businesses b JOIN reviews r ON b.business_id = r.business_id
) WHERE row_number <= 20
"""

ORPHAN_REVIEWS_SQL = """
SELECT review_id, user_id, business_id FROM reviews r
WHERE r.business_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM businesses b WHERE b.business_id = r.business_id)
"""

BUSINESSES_WITHOUT_REVIEWS_SQL = """
SELECT DISTINCT business_id FROM businesses b
WHERE NOT EXISTS (SELECT 1 FROM reviews r WHERE r.business_id = b.business_id)
"""

REVIEW_COUNT_MISMATCH_SQL = """
WITH stored AS (SELECT business_id, max(review_count) AS stored_count FROM businesses GROUP BY business_id),
counted AS (SELECT business_id, count(*) AS counted FROM reviews GROUP BY business_id)
SELECT s.business_id, s.stored_count, coalesce(c.counted, 0) AS counted,
       coalesce(c.counted, 0) - s.stored_count AS difference
FROM stored s LEFT JOIN counted c ON s.business_id = c.business_id
WHERE s.stored_count IS NULL OR s.stored_count <> coalesce(c.counted, 0)
"""

EXPLODE_CATEGORIES_SQL = f"""
SELECT business_id, unnest({_CATEGORIES}) AS category FROM businesses
"""

CATEGORY_COUNTS_SQL = f"""
SELECT category, count(*) AS category_count
FROM (SELECT unnest({_CATEGORIES}) AS category FROM businesses) GROUP BY category
"""

TOP_CATEGORIES_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY category_count DESC, category ASC) AS INTEGER) AS rank,
         category, category_count
  FROM (SELECT category, count(*) AS category_count
        FROM (SELECT unnest({_CATEGORIES}) AS category FROM businesses) GROUP BY category)
) WHERE rank <= 10
"""

AVG_STARS_BY_CITY_SQL = f"""
SELECT {_CITY} AS city, avg(stars) AS avg_stars FROM businesses GROUP BY 1
"""

POSTAL_CENTROIDS_SQL = """
SELECT CASE WHEN postal_code = '' OR postal_code = 'NULL' THEN NULL ELSE postal_code END AS postal_code,
       avg(CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN latitude END) AS latitude,
       avg(CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN longitude END) AS longitude
FROM businesses GROUP BY 1
"""

CITY_REVIEW_VOLUME_SQL = f"""
WITH cities AS (SELECT DISTINCT business_id, {_CITY} AS city FROM businesses WHERE business_id IS NOT NULL)
SELECT c.city, {_YEAR} AS review_year, count(*) AS review_count
FROM reviews r JOIN cities c ON r.business_id = c.business_id
GROUP BY 1, 2
"""

CATEGORY_REVIEW_VOLUME_SQL = f"""
WITH cats AS (SELECT DISTINCT business_id, unnest({_CATEGORIES}) AS category
              FROM businesses WHERE business_id IS NOT NULL)
SELECT c.category, count(*) AS review_count
FROM reviews r JOIN cats c ON r.business_id = c.business_id
GROUP BY 1
"""

TOP_BUSINESSES_PER_CITY_SQL = f"""
WITH cities AS (SELECT DISTINCT business_id, {_CITY} AS city FROM businesses WHERE business_id IS NOT NULL),
counts AS (SELECT business_id, count(*) AS review_count FROM reviews GROUP BY business_id),
ranked AS (
  SELECT c.city, CAST(row_number() OVER (PARTITION BY c.city ORDER BY n.review_count DESC, n.business_id)
                      AS INTEGER) AS rank,
         n.business_id, n.review_count
  FROM counts n JOIN cities c ON n.business_id = c.business_id)
SELECT * FROM ranked WHERE rank <= 3
"""

CITY_YEAR_ROLLUP_SQL = f"""
WITH cities AS (SELECT DISTINCT business_id, {_CITY} AS city FROM businesses WHERE business_id IS NOT NULL),
tagged AS (SELECT c.city, {_YEAR} AS review_year FROM reviews r JOIN cities c ON r.business_id = c.business_id)
SELECT 'city_year' AS level, city, review_year, count(*) AS review_count FROM tagged GROUP BY city, review_year
UNION ALL
SELECT 'city', city, NULL, count(*) FROM tagged GROUP BY city
UNION ALL
SELECT 'all', NULL, NULL, count(*) FROM reviews r
WHERE r.business_id IN (SELECT business_id FROM cities)
"""

OUT_DEGREES_SQL = """
SELECT src_user_id AS user_id, count(*) AS degree FROM friendships
WHERE src_user_id IS NOT NULL GROUP BY 1
"""

IN_DEGREES_SQL = """
SELECT dst_user_id AS user_id, count(*) AS degree FROM friendships
WHERE dst_user_id IS NOT NULL GROUP BY 1
"""

_DEGREES = """
degrees AS (
  SELECT 'out' AS direction, src_user_id AS user_id, count(*) AS degree FROM friendships
  WHERE src_user_id IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'in', dst_user_id, count(*) FROM friendships WHERE dst_user_id IS NOT NULL GROUP BY 2)
"""

DEGREE_MEANS_SQL = f"""
WITH {_DEGREES}
SELECT direction, avg(degree) AS mean_degree FROM degrees GROUP BY direction
"""

DEGREE_MEDIANS_SQL = f"""
WITH {_DEGREES}
SELECT direction, CAST(quantile_cont(degree, 0.5) AS DOUBLE) AS median_degree FROM degrees GROUP BY direction
"""

DEGREE_SUMMARY_SQL = f"""
WITH {_DEGREES},
stats AS (SELECT direction, avg(degree) AS m, CAST(quantile_cont(degree, 0.5) AS DOUBLE) AS md
          FROM degrees GROUP BY direction)
SELECT CASE direction WHEN 'out' THEN 'mean_src' ELSE 'mean_dst' END AS operation, m AS value FROM stats
UNION ALL
SELECT CASE direction WHEN 'out' THEN 'median_src' ELSE 'median_dst' END, md FROM stats
"""

DEGREE_DISTRIBUTION_SQL = f"""
WITH {_DEGREES}
SELECT direction, degree, count(*) AS user_count FROM degrees GROUP BY direction, degree
"""

TOP_OUT_DEGREE_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY degree DESC, user_id) AS INTEGER) AS rank, user_id, degree
  FROM (SELECT src_user_id AS user_id, count(*) AS degree FROM friendships
        WHERE src_user_id IS NOT NULL GROUP BY 1)
) WHERE rank <= 10
"""

TOP_IN_DEGREE_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY degree DESC, user_id) AS INTEGER) AS rank, user_id, degree
  FROM (SELECT dst_user_id AS user_id, count(*) AS degree FROM friendships
        WHERE dst_user_id IS NOT NULL GROUP BY 1)
) WHERE rank <= 10
"""

MUTUAL_FRIENDSHIPS_SQL = """
SELECT DISTINCT a.src_user_id AS user_a, a.dst_user_id AS user_b
FROM friendships a JOIN friendships b
  ON a.src_user_id = b.dst_user_id AND a.dst_user_id = b.src_user_id
WHERE a.src_user_id < a.dst_user_id
"""

REVIEWER_DEGREES_SQL = """
WITH counts AS (SELECT user_id, count(*) AS review_count FROM reviews WHERE user_id IS NOT NULL GROUP BY 1),
outs AS (SELECT src_user_id AS user_id, count(*) AS d FROM friendships GROUP BY 1),
ins AS (SELECT dst_user_id AS user_id, count(*) AS d FROM friendships GROUP BY 1)
SELECT c.user_id, c.review_count, coalesce(o.d, 0) AS out_degree, coalesce(i.d, 0) AS in_degree
FROM counts c LEFT JOIN outs o ON c.user_id = o.user_id LEFT JOIN ins i ON c.user_id = i.user_id
"""

ROW_COUNTS_SQL = """
SELECT 'businesses' AS dataset_name, count(*) AS row_count FROM businesses
UNION ALL SELECT 'reviews', count(*) FROM reviews
UNION ALL SELECT 'friendships', count(*) FROM friendships
"""

STREAM_LISTING_RATINGS_SQL = """
SELECT business_id, count(*) AS rating_count, avg(stars) AS avg_stars
FROM (SELECT DISTINCT review_id, business_id FROM reviews WHERE business_id IS NOT NULL)
JOIN (SELECT DISTINCT review_id, stars FROM review_ratings WHERE stars IS NOT NULL) USING (review_id)
GROUP BY business_id
"""

LAST_FRIEND_REVIEW_SQL = f"""
WITH dated AS (
  SELECT DISTINCT review_id, user_id, business_id, make_timestamp(({_SECONDS}) * 1000000) AS review_time FROM reviews
),
friends AS (SELECT DISTINCT src_user_id, dst_user_id FROM friendships WHERE src_user_id <> dst_user_id)
SELECT r.review_id, r.user_id, r.business_id, r.review_time,
       f.user_id AS friend_id, f.review_id AS friend_review_id, f.review_time AS friend_review_time
FROM dated r
JOIN friends ON src_user_id = r.user_id
JOIN dated f ON f.user_id = dst_user_id AND f.business_id = r.business_id AND f.review_time < r.review_time
WHERE r.review_id IS NOT NULL AND f.review_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY r.review_id, r.user_id, r.business_id, r.review_time
                           ORDER BY f.review_time DESC, f.user_id, f.review_id) = 1
"""
