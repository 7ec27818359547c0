"""Reference SQL (DuckDB dialect) stating what the table-driven jobs return.

Each constant is a complete query over the feed tables registered as views
under their own names (``trend_rows``, ``raw_files``, ``category_docs``,
``file_notices``).  The tests run them in DuckDB and compare the results with
the Spark jobs of :mod:`trendlake.plans.queries`.  Run-time audit columns
(``processed_at``, ``enriched_at``, ``computed_at``) cannot be stated in SQL,
so the statements of tables that carry one leave it out.
"""

from __future__ import annotations

# Building blocks -------------------------------------------------------------

#: Integer part of a counter text, NULL for anything else.
_INT = (
    "CASE WHEN regexp_full_match({c}, ' *(-?[0-9]+)(\\.[0-9]+)? *') "
    "THEN TRY_CAST(regexp_extract({c}, '(-?[0-9]+)', 1) AS {t}) END"
)


def _int(c: str, t: str = "BIGINT") -> str:
    return _INT.format(c=c, t=t)


#: Trending date text, yy?dd?MM in the 2000s.
_DATE = (
    "CASE WHEN regexp_matches({c}, '(?s)^[0-9]{{2}}.[0-9]{{2}}.[0-9]{{2}}') "
    "THEN CAST(try_strptime('20' || substr({c}, 1, 2) || '-' || substr({c}, 7, 2) || '-' "
    "|| substr({c}, 4, 2), '%Y-%m-%d') AS DATE) END"
)

#: Publish time text in the millisecond Z form.
_TIME = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"
    "\\.[0-9]{{3}}Z') THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%S.%gZ') END"
)

_FLAG = (
    "CASE WHEN lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')) IN ('t','true','y','yes','1') THEN TRUE "
    "WHEN lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')) IN ('f','false','n','no','0') THEN FALSE END"
)

_TAGS = "CASE WHEN {c} = '[none]' THEN CAST([] AS VARCHAR[]) WHEN {c} IS NOT NULL THEN string_split({c}, '|') END"

_RATE = (
    "CASE WHEN views > 0 THEN (CAST(likes AS DOUBLE) + dislikes + comment_count) / views * 100 ELSE 0.0 END"
)
_RATIO = (
    "CASE WHEN CAST(likes AS DOUBLE) + dislikes > 0 "
    "THEN CAST(likes AS DOUBLE) / (CAST(likes AS DOUBLE) + dislikes) * 100 ELSE 0.0 END"
)

#: Order of copies that nothing else tells apart: by their texts, column by column.
_TEXT_ORDER = ", ".join(
    f"trend_rows.{c} NULLS LAST"
    for c in (
        "title", "channel_title", "category_id", "publish_time", "tags", "views", "likes", "dislikes", "comment_count",
        "thumbnail_link", "comments_disabled", "ratings_disabled", "video_error_or_removed", "description",
    )
)

#: Raw rows with counters and the category id parsed.
PARSED_ROWS = f"""
parsed AS (
  SELECT file_key, video_id, trending_date, title, channel_title,
         {_int('category_id', 'INTEGER')} AS category_id, publish_time, tags,
         {_int('views')} AS views, {_int('likes')} AS likes, {_int('dislikes')} AS dislikes,
         {_int('comment_count')} AS comment_count, thumbnail_link, comments_disabled,
         ratings_disabled, video_error_or_removed, description, region, ingestion_date,
         row_number() OVER (ORDER BY {_TEXT_ORDER}) AS text_order
  FROM trend_rows
)"""

#: Valid rows, deduplicated by video, raw date text and region.
DEDUPED_ROWS = f"""{PARSED_ROWS},
valid AS (SELECT * FROM parsed WHERE video_id IS NOT NULL AND views >= 0),
deduped AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY video_id, trending_date, region
      ORDER BY ingestion_date NULLS FIRST, file_key NULLS FIRST, views, text_order
    ) AS rn FROM valid
  ) WHERE rn = 1
)"""

#: The clean fact rows, without the run-time ``processed_at``.
CLEAN_ROWS = f"""{DEDUPED_ROWS},
clean0 AS (
  SELECT video_id, {_DATE.format(c='trending_date')} AS trending_date, trim(title, ' ') AS title,
         trim(channel_title, ' ') AS channel_title, category_id,
         {_TIME.format(c='publish_time')} AS published_at, {_TAGS.format(c='tags')} AS tags_array,
         views, likes, dislikes, comment_count,
         {_FLAG.format(c='comments_disabled')} AS comments_disabled,
         {_FLAG.format(c='ratings_disabled')} AS ratings_disabled,
         {_FLAG.format(c='video_error_or_removed')} AS video_error_or_removed,
         coalesce(trim(description, ' '), '') AS description, region
  FROM deduped
),
clean AS (
  SELECT video_id, trending_date, title, channel_title, category_id, published_at, tags_array,
         CAST(len(tags_array) AS INTEGER) AS tag_count, views, likes, dislikes, comment_count,
         comments_disabled, ratings_disabled, video_error_or_removed, description,
         CAST(length(title) AS INTEGER) AS title_length,
         CAST(length(description) AS INTEGER) AS description_length,
         {_RATE} AS engagement_rate, {_RATIO} AS like_ratio, region,
         CAST(year(trending_date) AS INTEGER) AS year, CAST(month(trending_date) AS INTEGER) AS month
  FROM clean0
)"""

#: Category documents with their validity and items.
CHECKED_DOCS = """
docs AS (
  SELECT file_key, region, ingestion_date,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
              AND json_type(json_extract(body, '$.items')) = 'ARRAY'
              THEN json_extract(body, '$.items') END AS items
  FROM category_docs
),
doc_items AS (
  SELECT d.file_key, d.region, d.ingestion_date, i.idx, json_extract(d.items, '$[' || i.idx || ']') AS item
  FROM docs d, LATERAL (SELECT unnest(range(CAST(json_array_length(d.items) AS BIGINT))) AS idx) i
  WHERE d.items IS NOT NULL
),
bad_docs AS (
  SELECT DISTINCT file_key FROM doc_items
  WHERE NOT coalesce(regexp_full_match(json_extract_string(item, '$.id'), '\\s*[-+]?[0-9]+\\s*'), FALSE)
     OR NOT coalesce(json_exists(item, '$.snippet.title'), FALSE)
),
checked AS (
  SELECT d.file_key, d.region, d.ingestion_date,
         d.items IS NOT NULL AND b.file_key IS NULL AS valid,
         CASE WHEN d.items IS NOT NULL AND b.file_key IS NULL
              THEN CAST(json_array_length(d.items) AS INTEGER) END AS item_count
  FROM docs d LEFT JOIN bad_docs b ON d.file_key = b.file_key
)"""

#: The category mapping, without the run-time ``processed_at``.
MAPPING_ROWS = f"""{CHECKED_DOCS},
candidates AS (
  SELECT i.region, i.ingestion_date,
         TRY_CAST(trim(json_extract_string(i.item, '$.id')) AS INTEGER) AS category_id,
         json_extract_string(i.item, '$.snippet.title') AS category_title,
         coalesce(TRY_CAST(json_extract(i.item, '$.snippet.assignable') AS BOOLEAN), FALSE) AS is_assignable
  FROM doc_items i JOIN checked c ON i.file_key = c.file_key AND c.valid
),
mapping AS (
  SELECT region, category_id, category_title, is_assignable FROM (
    SELECT *, row_number() OVER (
      PARTITION BY region, category_id
      ORDER BY ingestion_date DESC, category_title NULLS FIRST, is_assignable NULLS FIRST
    ) AS rn FROM candidates
  ) WHERE rn = 1
)"""

#: The enriched rows, without the audit columns.
ENRICHED_ROWS = f"""{CLEAN_ROWS},
{MAPPING_ROWS.lstrip()},
joined AS (
  SELECT c.*, m.category_title,
         CAST(c.trending_date - CAST(c.published_at AS DATE) AS INTEGER) AS days_to_trend,
         CAST(hour(c.published_at) AS INTEGER) AS publish_hour,
         CAST(dayofweek(c.published_at) + 1 AS INTEGER) AS publish_day_of_week
  FROM clean c LEFT JOIN mapping m ON c.region = m.region AND c.category_id = m.category_id
),
enriched AS (
  SELECT *,
         CASE WHEN days_to_trend > 0 THEN CAST(views AS DOUBLE) / days_to_trend
              ELSE CAST(views AS DOUBLE) END AS views_per_day,
         CAST(row_number() OVER (PARTITION BY region, trending_date ORDER BY views DESC, video_id)
              AS INTEGER) AS trending_rank,
         CAST(row_number() OVER (PARTITION BY region, trending_date, category_title
              ORDER BY views DESC, video_id) AS INTEGER) AS category_rank,
         count(*) OVER (PARTITION BY region, channel_title) AS channel_trending_count,
         percent_rank() OVER (PARTITION BY region, trending_date ORDER BY views) AS views_percentile,
         CASE WHEN engagement_rate >= 10 THEN 'viral' WHEN engagement_rate >= 5 THEN 'high'
              WHEN engagement_rate >= 2 THEN 'medium' ELSE 'low' END AS engagement_tier,
         CASE WHEN description_length > 1000 THEN 'long_form' WHEN description_length > 200
              THEN 'standard' ELSE 'minimal' END AS content_type
  FROM joined
)"""

# Queries ---------------------------------------------------------------------

CAST_METRICS = f"""WITH {PARSED_ROWS.lstrip()}
SELECT file_key, video_id, trending_date, region, ingestion_date, views, likes, dislikes,
       comment_count, category_id FROM parsed"""

PARSE_FLAGS = f"""
SELECT raw_value, {_FLAG.format(c='raw_value')} AS flag_value FROM (
  SELECT comments_disabled AS raw_value FROM trend_rows
  UNION SELECT ratings_disabled FROM trend_rows
  UNION SELECT video_error_or_removed FROM trend_rows
)"""

FILTER_VALID_ROWS = f"""WITH {PARSED_ROWS.lstrip()}
SELECT file_key, video_id, trending_date, region, ingestion_date, views
FROM parsed WHERE video_id IS NOT NULL AND views >= 0"""

DEDUPE_TRENDING_ROWS = f"""WITH {PARSED_ROWS.lstrip()},
valid AS (SELECT * FROM parsed WHERE video_id IS NOT NULL AND views >= 0)
SELECT file_key, video_id, trending_date, region, ingestion_date, views FROM (
  SELECT *, row_number() OVER (PARTITION BY video_id, trending_date, region
                               ORDER BY ingestion_date, file_key, views) AS rn FROM valid
) WHERE rn = 1"""

PARSE_TRENDING_DATE = f"""
SELECT raw_date, d AS trending_date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month
FROM (SELECT raw_date, {_DATE.format(c='raw_date')} AS d
      FROM (SELECT DISTINCT trending_date AS raw_date FROM trend_rows))"""

PARSE_PUBLISH_TIME = f"""
SELECT raw_time, {_TIME.format(c='raw_time')} AS published_at
FROM (SELECT DISTINCT publish_time AS raw_time FROM trend_rows)"""

CLEAN_TEXT_FIELDS = """
SELECT field, raw_value, clean_value, CAST(length(clean_value) AS INTEGER) AS length FROM (
  SELECT field, raw_value,
         CASE WHEN field = 'description' THEN coalesce(trim(raw_value, ' '), '') ELSE trim(raw_value, ' ') END
           AS clean_value
  FROM (SELECT 'title' AS field, title AS raw_value FROM trend_rows
        UNION SELECT 'channel_title', channel_title FROM trend_rows
        UNION SELECT 'description', description FROM trend_rows)
)"""

PARSE_TAGS = f"""
SELECT raw_tags, a AS tags_array, CAST(len(a) AS INTEGER) AS tag_count
FROM (SELECT raw_tags, {_TAGS.format(c='raw_tags')} AS a FROM (SELECT DISTINCT tags AS raw_tags FROM trend_rows))"""

ENGAGEMENT_METRICS = f"""WITH {PARSED_ROWS.lstrip()}
SELECT views, likes, dislikes, comment_count, {_RATE} AS engagement_rate, {_RATIO} AS like_ratio
FROM (SELECT DISTINCT views, likes, dislikes, comment_count FROM parsed
      WHERE video_id IS NOT NULL AND views >= 0)"""

VALIDATE_CSV_HEADERS = """
SELECT file_key, len(missing) = 0 AS valid, missing AS missing_columns FROM (
  SELECT file_key, list_sort(list_filter(['video_id', 'title', 'channel_title', 'category_id', 'views', 'likes'],
                                         lambda x: NOT list_contains(string_split(header, ','), x))) AS missing
  FROM raw_files
  WHERE starts_with(file_key, 'csv/') AND ends_with(file_key, '.csv') AND byte_size > 0 AND header IS NOT NULL
)"""

VALIDATE_CATEGORY_DOCS = f"""WITH {CHECKED_DOCS.lstrip()}
SELECT file_key, region, valid, item_count FROM checked"""

FILE_ROW_COUNTS = f"""WITH {CHECKED_DOCS.lstrip()}
SELECT file_key, 'csv' AS file_type, count(*) AS row_count FROM trend_rows GROUP BY file_key
UNION ALL
SELECT file_key, 'json', CAST(item_count AS BIGINT) FROM checked WHERE valid"""

LATE_ARRIVALS = f"""
SELECT region, lag_days, count(*) AS row_count, count(DISTINCT video_id) AS distinct_videos FROM (
  SELECT region, video_id, CAST(CAST(ingestion_date AS DATE) - d AS INTEGER) AS lag_days
  FROM (SELECT region, video_id, ingestion_date, {_DATE.format(c='trending_date')} AS d FROM trend_rows)
  WHERE d IS NOT NULL
) GROUP BY region, lag_days"""

FILE_QUALITY_REPORT = f"""
WITH flagged AS (
  SELECT file_key, video_id, trending_date, region,
         CASE WHEN video_id IS NULL OR coalesce({_int('views')} < 0, TRUE) THEN 1 ELSE 0 END AS invalid,
         CASE WHEN {_DATE.format(c='trending_date')} IS NULL THEN 1 ELSE 0 END AS bad_date
  FROM trend_rows
),
per_file AS (
  SELECT file_key, count(*) AS raw_rows, CAST(sum(invalid) AS BIGINT) AS invalid_rows,
         CAST(sum(bad_date) AS BIGINT) AS bad_dates,
         count(*) - count(DISTINCT (video_id, trending_date, region)) AS repeated_rows
  FROM flagged GROUP BY file_key
),
headers AS ({VALIDATE_CSV_HEADERS})
SELECT p.file_key, raw_rows, invalid_rows, bad_dates, repeated_rows, h.valid AS header_ok
FROM per_file p LEFT JOIN headers h ON p.file_key = h.file_key"""

CLEAN_TRENDING_WITHOUT_AUDIT = f"""WITH {CLEAN_ROWS.lstrip()}
SELECT * FROM clean"""

CATEGORY_MAPPING_WITHOUT_AUDIT = f"""WITH {MAPPING_ROWS.lstrip()}
SELECT * FROM mapping"""

GLOBAL_CATEGORIES_WITHOUT_AUDIT = f"""WITH {MAPPING_ROWS.lstrip()}
SELECT category_id, category_title, list_sort(list(DISTINCT region)) AS available_regions,
       bool_or(is_assignable) AS is_assignable, CAST(count(DISTINCT region) AS INTEGER) AS region_count
FROM mapping GROUP BY category_id, category_title"""

ENRICHED_TRENDING_WITHOUT_AUDIT = f"""WITH {ENRICHED_ROWS.lstrip()}
SELECT * FROM enriched"""

TRENDING_SUMMARY_WITHOUT_AUDIT = f"""WITH {ENRICHED_ROWS.lstrip()}
SELECT region, year, month, category_title, count(*) AS video_count, CAST(sum(views) AS BIGINT) AS total_views,
       avg(views) AS avg_views, avg(engagement_rate) AS avg_engagement_rate,
       avg(days_to_trend) AS avg_days_to_trend, count(DISTINCT channel_title) AS unique_channels
FROM enriched GROUP BY region, year, month, category_title"""

TOP_TRENDING_BY_REGION = f"""WITH {ENRICHED_ROWS.lstrip()}
SELECT region, trending_rank, title, channel_title, category_title, views, likes, comment_count,
       engagement_rate, like_ratio, days_to_trend, trending_date
FROM enriched WHERE trending_rank <= 10 AND trending_date >= DATE '2024-01-21'
ORDER BY region, trending_date DESC, trending_rank"""

ENGAGEMENT_ANALYSIS = f"""WITH {ENRICHED_ROWS.lstrip()}
SELECT region, category_title, count(*) AS video_count,
       round(avg(views), 0) AS avg_views, round(avg(engagement_rate), 2) AS avg_engagement_rate,
       round(avg(like_ratio), 1) AS avg_like_ratio, round(avg(days_to_trend), 1) AS avg_days_to_trend,
       round(avg(tag_count), 1) AS avg_tag_count, round(avg(title_length), 0) AS avg_title_length
FROM enriched WHERE year >= 2024 GROUP BY region, category_title
ORDER BY region NULLS LAST, avg_engagement_rate DESC NULLS LAST, category_title NULLS LAST"""

CATEGORY_TRENDS = f"""WITH {ENRICHED_ROWS.lstrip()},
stats AS (
  SELECT year, month, region, category_title, count(*) AS trending_video_count,
         CAST(sum(views) AS BIGINT) AS total_views, avg(engagement_rate) AS avg_engagement,
         count(DISTINCT channel_title) AS unique_channels
  FROM enriched GROUP BY year, month, region, category_title
)
SELECT year, month, region, category_title, trending_video_count, total_views,
       round(avg_engagement, 2) AS avg_engagement, unique_channels,
       round(CAST(trending_video_count AS DOUBLE)
             / sum(trending_video_count) OVER (PARTITION BY year, month, region) * 100, 1) AS category_share_pct
FROM stats
ORDER BY year DESC NULLS LAST, month DESC NULLS LAST, region NULLS LAST,
         trending_video_count DESC NULLS LAST, category_title NULLS LAST"""

DAILY_TOP_BY_CATEGORY = f"""WITH {ENRICHED_ROWS.lstrip()}
SELECT region, trending_date, category_title, category_rank, video_id, title, views, engagement_rate
FROM enriched WHERE category_rank <= 3"""

CHANNEL_LEADERBOARD = f"""WITH {ENRICHED_ROWS.lstrip()},
channels AS (
  SELECT region, channel_title, count(*) AS trending_rows, count(DISTINCT video_id) AS distinct_videos,
         CAST(sum(views) AS BIGINT) AS total_views, min(trending_rank) AS best_rank
  FROM enriched WHERE channel_title IS NOT NULL GROUP BY region, channel_title
)
SELECT region, channel_rank, channel_title, trending_rows, distinct_videos, total_views, best_rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY region ORDER BY trending_rows DESC, channel_title)
                 AS INTEGER) AS channel_rank FROM channels
) WHERE channel_rank <= 20"""

ENGAGEMENT_TIER_MIX = f"""WITH {ENRICHED_ROWS.lstrip()}
SELECT region, year, month, engagement_tier, n AS row_count,
       CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY region, year, month) * 100 AS share_pct
FROM (SELECT region, year, month, engagement_tier, count(*) AS n FROM enriched
      GROUP BY region, year, month, engagement_tier)"""

CONTENT_TYPE_MIX = f"""WITH {ENRICHED_ROWS.lstrip()}
SELECT region, content_type, count(*) AS row_count, avg(views) AS avg_views,
       avg(engagement_rate) AS avg_engagement_rate, count(DISTINCT video_id) AS distinct_videos
FROM enriched GROUP BY region, content_type"""

PUBLISH_HOUR_PROFILE = f"""WITH {ENRICHED_ROWS.lstrip()}
SELECT region, publish_day_of_week, publish_hour, count(*) AS row_count,
       avg(engagement_rate) AS avg_engagement_rate, avg(days_to_trend) AS avg_days_to_trend,
       avg(views_per_day) AS avg_views_per_day
FROM enriched GROUP BY region, publish_day_of_week, publish_hour"""

VIDEO_TREND_RUNS = f"""WITH {ENRICHED_ROWS.lstrip()}
SELECT video_id, region, min(trending_date) AS first_day, max(trending_date) AS last_day,
       count(DISTINCT trending_date) AS trending_days, max(views) AS peak_views, min(trending_rank) AS best_rank
FROM enriched WHERE trending_date IS NOT NULL GROUP BY video_id, region"""

MULTI_REGION_VIDEOS = f"""WITH {CLEAN_ROWS.lstrip()}
SELECT video_id, list_sort(list(DISTINCT region)) AS regions, CAST(count(DISTINCT region) AS INTEGER) AS region_count,
       count(*) AS total_rows
FROM clean GROUP BY video_id HAVING count(DISTINCT region) >= 2"""

CHANNEL_TRENDING_COUNT = f"""WITH {CLEAN_ROWS.lstrip()}
SELECT region, channel_title, count(*) AS channel_trending_count FROM clean GROUP BY region, channel_title"""

JOIN_CATEGORIES = f"""WITH {ENRICHED_ROWS.lstrip()}
SELECT video_id, trending_date, region, category_id, views, category_title FROM joined"""

VIEWS_PERCENTILE = f"""WITH {ENRICHED_ROWS.lstrip()}
SELECT DISTINCT region, trending_date, views, views_percentile FROM enriched"""

TRENDING_RANK = f"""WITH {ENRICHED_ROWS.lstrip()}
SELECT region, trending_date, trending_rank, video_id, views FROM enriched"""

CATEGORY_RANK = f"""WITH {ENRICHED_ROWS.lstrip()}
SELECT region, trending_date, category_title, category_rank, video_id, views FROM enriched"""

DAYS_TO_TREND = f"""WITH {ENRICHED_ROWS.lstrip()}
SELECT DISTINCT trending_date, published_at, days_to_trend FROM joined"""

PUBLISH_TIME_PARTS = f"""WITH {ENRICHED_ROWS.lstrip()}
SELECT DISTINCT published_at, publish_hour, publish_day_of_week FROM joined"""

VIEWS_PER_DAY = f"""WITH {ENRICHED_ROWS.lstrip()}
SELECT DISTINCT views, days_to_trend, views_per_day FROM enriched"""

ENGAGEMENT_TIER = f"""WITH {ENRICHED_ROWS.lstrip()}
SELECT DISTINCT engagement_rate, engagement_tier FROM enriched"""

CONTENT_TYPE = f"""WITH {ENRICHED_ROWS.lstrip()}
SELECT DISTINCT description_length, content_type FROM enriched"""

STAGE_ROW_COUNTS = f"""WITH {ENRICHED_ROWS.lstrip()}
SELECT 'raw_rows' AS stage, (SELECT count(*) FROM trend_rows) AS row_count
UNION ALL SELECT 'valid_rows', (SELECT count(*) FROM valid)
UNION ALL SELECT 'clean_rows', (SELECT count(*) FROM clean)
UNION ALL SELECT 'category_rows', (SELECT count(*) FROM mapping)
UNION ALL SELECT 'enriched_rows', (SELECT count(*) FROM enriched)"""

#: Object records of all notifications, with their decoded keys and file types.
NOTICE_RECORDS = """
records AS (
  SELECT received_at, unnest(CAST(json_extract(body, '$.Records') AS JSON[])) AS r FROM file_notices
  WHERE json_type(json_extract(body, '$.Records')) = 'ARRAY'
),
keyed AS (
  SELECT received_at, url_decode(replace(json_extract_string(r, '$.s3.object.key'), '+', ' ')) AS object_key,
         json_extract_string(r, '$.s3.bucket.name') AS bucket,
         coalesce(CAST(json_extract(r, '$.s3.object.size') AS BIGINT), 0) AS byte_size
  FROM records
),
routed AS (
  SELECT *, CASE WHEN starts_with(object_key, 'csv/') AND ends_with(object_key, '.csv') THEN 'csv'
                 WHEN starts_with(object_key, 'json/') AND ends_with(object_key, '.json') THEN 'json' END AS file_type
  FROM keyed
)"""

ROUTE_FILE_EVENTS = f"""WITH {NOTICE_RECORDS.lstrip()}
SELECT object_key, arg_max(bucket, (received_at, byte_size, bucket)) AS bucket,
       arg_max(byte_size, (received_at, byte_size)) AS byte_size, arg_max(file_type, received_at) AS file_type,
       CASE WHEN len(string_split(object_key, '/')) >= 3 THEN string_split(object_key, '/')[2] ELSE 'unknown' END
         AS region,
       CASE WHEN len(string_split(object_key, '/')) >= 4 THEN string_split(object_key, '/')[3] ELSE 'unknown' END
         AS file_date
FROM routed WHERE byte_size <> 0 AND file_type IS NOT NULL GROUP BY object_key"""

MISSED_FILES = f"""WITH {NOTICE_RECORDS.lstrip()},
typed AS (
  SELECT *, string_split(file_key, '/') AS parts,
         CASE WHEN starts_with(file_key, 'csv/') AND ends_with(file_key, '.csv') THEN 'csv'
              WHEN starts_with(file_key, 'json/') AND ends_with(file_key, '.json') THEN 'json' END AS file_type
  FROM raw_files WHERE byte_size > 0
)
SELECT file_key, file_type, CASE WHEN len(parts) >= 3 THEN parts[2] ELSE 'unknown' END AS region,
       CASE WHEN len(parts) >= 4 THEN parts[3] ELSE 'unknown' END AS file_date, byte_size, landed_at,
       CASE WHEN file_key IN (SELECT object_key FROM keyed) THEN 'no_size' ELSE 'no_notice' END AS reason
FROM typed
WHERE file_type IS NOT NULL AND file_key NOT IN (SELECT object_key FROM keyed WHERE byte_size <> 0)"""

QUARANTINE_REJECTED_ROWS = f"""
WITH checked AS ({VALIDATE_CSV_HEADERS}
),
reasoned AS (
  SELECT *, list_filter([
      CASE WHEN coalesce({_int('views')}, -1) < 0 THEN 'invalid_views' END,
      CASE WHEN video_id IS NULL THEN 'missing_video_id' END,
      CASE WHEN file_key NOT IN (SELECT file_key FROM checked WHERE valid) THEN 'rejected_file' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM trend_rows
)
SELECT * FROM reasoned WHERE len(reasons) > 0"""

ACTIVE_CHANNELS = f"""WITH {CLEAN_ROWS.lstrip()},
seen AS (
  SELECT DISTINCT region, trending_date AS day, channel_title FROM clean
  WHERE trending_date IS NOT NULL AND channel_title IS NOT NULL
),
firsts AS (SELECT region, channel_title, min(day) AS day FROM seen GROUP BY ALL),
calendar AS (
  SELECT region, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS trending_date
  FROM seen GROUP BY region
)
SELECT c.region, c.trending_date,
       count(DISTINCT channel_title) FILTER (s.day = c.trending_date) AS channels_1d,
       count(DISTINCT channel_title) FILTER (s.day > c.trending_date - 7) AS channels_7d,
       count(DISTINCT channel_title) AS channels_30d,
       (SELECT count(*) FROM firsts f WHERE f.region = c.region AND f.day = c.trending_date) AS new_channels
FROM calendar c LEFT JOIN seen s ON s.region = c.region AND s.day BETWEEN c.trending_date - 29 AND c.trending_date
GROUP BY c.region, c.trending_date"""

CATEGORY_AFFINITY = f"""WITH {ENRICHED_ROWS.lstrip()},
counted AS (
  SELECT region, category_id, max(category_title) AS category_title, count(*) AS trending_rows
  FROM joined WHERE category_id IS NOT NULL GROUP BY region, category_id
),
shares AS (
  SELECT *, trending_rows / sum(trending_rows) OVER (PARTITION BY region) * 100 AS region_share_pct,
         sum(trending_rows) OVER (PARTITION BY category_id) / sum(trending_rows) OVER () * 100 AS overall_share_pct
  FROM counted
)
SELECT region, category_id, category_title, trending_rows, region_share_pct, overall_share_pct,
       region_share_pct / overall_share_pct AS affinity,
       CAST(row_number() OVER (PARTITION BY region ORDER BY trending_rows DESC, category_id) AS INTEGER) AS category_position
FROM shares"""

MONTHLY_RESTATEMENTS = f"""WITH {PARSED_ROWS.lstrip()},
dated AS (
  SELECT *, {_DATE.format(c='trending_date')} AS day FROM parsed WHERE video_id IS NOT NULL AND views >= 0
),
snapshots AS (
  SELECT region, day, arg_max(views, (ingestion_date, file_key, views)) AS current_views,
         arg_max(views, (ingestion_date, file_key, views)) FILTER (CAST(ingestion_date AS DATE) <= last_day(day)) AS reported_views
  FROM dated WHERE day IS NOT NULL GROUP BY video_id, trending_date, region, day
),
months AS (
  SELECT region, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
         count(s.reported_views) AS reported_rows, CAST(coalesce(sum(s.reported_views), 0) AS BIGINT) AS reported_views,
         count(*) AS current_rows, CAST(sum(s.current_views) AS BIGINT) AS current_views,
         count(*) FILTER (s.reported_views <> s.current_views) AS corrected_rows
  FROM snapshots s GROUP BY ALL
)
SELECT *, CASE WHEN reported_views <> 0 THEN (current_views - reported_views) / reported_views * 100 END AS views_change_pct
FROM months"""

TREND_SURVIVAL = f"""WITH {CLEAN_ROWS.lstrip()},
videos AS (
  SELECT region, video_id, max(trending_date) - min(trending_date) + 1 AS lasted, max(trending_date) AS last_day
  FROM clean WHERE trending_date IS NOT NULL GROUP BY region, video_id
),
ends AS (SELECT region, max(last_day) AS data_end, max(lasted) AS longest FROM videos GROUP BY region),
numbers AS (SELECT region, data_end, CAST(unnest(range(1, longest + 1)) AS INTEGER) AS day_number FROM ends),
days AS (
  SELECT n.region, day_number, count(*) AS at_risk, count(*) FILTER (lasted = day_number AND last_day < data_end) AS ended
  FROM numbers n JOIN videos v ON v.region = n.region AND v.lasted >= day_number GROUP BY n.region, day_number
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY region ORDER BY day_number) AS survival FROM days"""

CHANNEL_NAME_VARIANTS = """
SELECT region, channel_title, list_sort(list(raw_name)) AS raw_names, count(*) AS variant_count,
       CAST(sum(n) AS BIGINT) AS row_count
FROM (SELECT region, trim(channel_title, ' ') AS channel_title, channel_title AS raw_name, count(*) AS n
      FROM trend_rows WHERE channel_title IS NOT NULL GROUP BY ALL)
GROUP BY region, channel_title HAVING count(*) > 1"""

CATEGORY_TITLE_CHANGES = f"""WITH {MAPPING_ROWS.lstrip()},
titles AS (
  SELECT region, category_id, ingestion_date, min(category_title) AS category_title
  FROM candidates GROUP BY ALL
),
history AS (
  SELECT *, lag(category_title) OVER w AS previous_title, lag(ingestion_date) OVER w AS previous_day
  FROM titles WINDOW w AS (PARTITION BY region, category_id ORDER BY ingestion_date)
)
SELECT region, category_id, previous_day, previous_title, ingestion_date, category_title
FROM history WHERE previous_day IS NOT NULL AND previous_title IS DISTINCT FROM category_title"""

#: Reference SQL of each job without a run-time column, by job name.
_FIRST_COPY = """SELECT * FROM {rows} QUALIFY row_number() OVER (
  PARTITION BY video_id, trending_date, region ORDER BY ingestion_date, file_key, views) = 1"""

WITHDRAW_LANDED_FILES = f"""WITH {PARSED_ROWS.lstrip()},
valid AS (SELECT * FROM parsed WHERE video_id IS NOT NULL AND views >= 0),
remaining AS (SELECT * FROM valid WHERE ingestion_date NOT BETWEEN '2024-01-08' AND '2024-01-14'),
old AS ({_FIRST_COPY.format(rows='valid')}),
new AS ({_FIRST_COPY.format(rows='remaining')})
SELECT old.video_id, old.trending_date, old.region, old.file_key AS old_file_key, old.views AS old_views,
       new.file_key AS new_file_key, new.views AS new_views,
       CASE WHEN new.video_id IS NULL THEN 'removed' ELSE 'restored' END AS outcome
FROM old LEFT JOIN new ON old.video_id = new.video_id AND old.region = new.region
  AND old.trending_date IS NOT DISTINCT FROM new.trending_date
WHERE old.ingestion_date BETWEEN '2024-01-08' AND '2024-01-14'"""

REPAIR_VIDEO_IDS = f"""WITH {PARSED_ROWS.lstrip()},
valid AS (SELECT * FROM parsed WHERE video_id IS NOT NULL AND views >= 0),
named AS (
  SELECT * REPLACE (split_part(substr(thumbnail_link, strpos(thumbnail_link, '/vi/') + 4), '/', 1) AS video_id)
  FROM parsed WHERE (video_id IS NULL OR video_id = '#NAME?') AND views >= 0 AND regexp_matches(thumbnail_link, '/vi/[^/]*/')
),
repaired AS (SELECT * FROM named WHERE regexp_full_match(video_id, '[A-Za-z0-9_-]{{11}}')),
single AS ({_FIRST_COPY.format(rows='repaired')})
SELECT video_id, trending_date, region, views, ingestion_date, file_key,
       CASE WHEN EXISTS (
         SELECT 1 FROM valid WHERE valid.video_id = single.video_id AND valid.region = single.region
           AND valid.trending_date IS NOT DISTINCT FROM single.trending_date
       ) THEN 'stored' ELSE 'added' END AS status
FROM single"""

BY_QUERY = {
    "cast_metrics": CAST_METRICS,
    "parse_flags": PARSE_FLAGS,
    "filter_valid_rows": FILTER_VALID_ROWS,
    "dedupe_trending_rows": DEDUPE_TRENDING_ROWS,
    "parse_trending_date": PARSE_TRENDING_DATE,
    "parse_publish_time": PARSE_PUBLISH_TIME,
    "clean_text_fields": CLEAN_TEXT_FIELDS,
    "parse_tags": PARSE_TAGS,
    "engagement_metrics": ENGAGEMENT_METRICS,
    "validate_csv_headers": VALIDATE_CSV_HEADERS,
    "validate_category_docs": VALIDATE_CATEGORY_DOCS,
    "file_row_counts": FILE_ROW_COUNTS,
    "late_arrivals": LATE_ARRIVALS,
    "file_quality_report": FILE_QUALITY_REPORT,
    "top_trending_by_region": TOP_TRENDING_BY_REGION,
    "engagement_analysis": ENGAGEMENT_ANALYSIS,
    "category_trends": CATEGORY_TRENDS,
    "daily_top_by_category": DAILY_TOP_BY_CATEGORY,
    "channel_leaderboard": CHANNEL_LEADERBOARD,
    "engagement_tier_mix": ENGAGEMENT_TIER_MIX,
    "content_type_mix": CONTENT_TYPE_MIX,
    "publish_hour_profile": PUBLISH_HOUR_PROFILE,
    "video_trend_runs": VIDEO_TREND_RUNS,
    "multi_region_videos": MULTI_REGION_VIDEOS,
    "channel_trending_count": CHANNEL_TRENDING_COUNT,
    "join_categories": JOIN_CATEGORIES,
    "views_percentile": VIEWS_PERCENTILE,
    "trending_rank": TRENDING_RANK,
    "category_rank": CATEGORY_RANK,
    "days_to_trend": DAYS_TO_TREND,
    "publish_time_parts": PUBLISH_TIME_PARTS,
    "views_per_day": VIEWS_PER_DAY,
    "engagement_tier": ENGAGEMENT_TIER,
    "content_type": CONTENT_TYPE,
    "quarantine_rejected_rows": QUARANTINE_REJECTED_ROWS,
    "active_channels": ACTIVE_CHANNELS,
    "category_affinity": CATEGORY_AFFINITY,
    "monthly_restatements": MONTHLY_RESTATEMENTS,
    "trend_survival": TREND_SURVIVAL,
    "channel_name_variants": CHANNEL_NAME_VARIANTS,
    "category_title_changes": CATEGORY_TITLE_CHANGES,
}

#: Reference SQL of the jobs with an audit column, which the statement leaves out.
WITHOUT_AUDIT = {
    "clean_trending": (CLEAN_TRENDING_WITHOUT_AUDIT, "processed_at"),
    "build_category_mapping": (CATEGORY_MAPPING_WITHOUT_AUDIT, "processed_at"),
    "build_global_categories": (GLOBAL_CATEGORIES_WITHOUT_AUDIT, "processed_at"),
    "enrich_trending": (ENRICHED_TRENDING_WITHOUT_AUDIT, "processed_at", "enriched_at"),
    "trending_summary": (TRENDING_SUMMARY_WITHOUT_AUDIT, "computed_at"),
}
