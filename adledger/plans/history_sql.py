"""DuckDB SQL stating what the history, DSP-load and platform jobs return.

Tables are registered as views under their names.  Latest-row picks use
ROW_NUMBER with every remaining column as a descending tie-break (NULLs
last), which is the order the Spark jobs implement with ``max(struct)``.
"""

LATEST_CAMPAIGN_VERSION = """
SELECT campaign_id, updated_at, _fivetran_synced, advertiser_id, campaign_name, objective_type, budget
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY campaign_id
    ORDER BY updated_at DESC NULLS LAST, _fivetran_synced DESC NULLS LAST, advertiser_id DESC NULLS LAST,
             campaign_name DESC NULLS LAST, objective_type DESC NULLS LAST, budget DESC NULLS LAST) AS rn
  FROM campaign_history)
WHERE rn = 1
"""

DEDUPE_HISTORY_BY_NAME = """
SELECT ad_id, updated_at, _fivetran_synced, advertiser_id, adgroup_id, campaign_id, ad_name, video_id,
       optimization_event, 1 AS dedupe
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY ad_id
    ORDER BY updated_at DESC NULLS LAST, _fivetran_synced DESC NULLS LAST, advertiser_id DESC NULLS LAST,
             adgroup_id DESC NULLS LAST, campaign_id DESC NULLS LAST, ad_name DESC NULLS LAST,
             video_id DESC NULLS LAST, optimization_event DESC NULLS LAST) AS rn
  FROM ad_history)
WHERE rn = 1
"""

DEDUPE_HISTORY_STRICT = """
SELECT adgroup_id, updated_at, _fivetran_synced, advertiser_id, campaign_id, optimization_goal, optimization_event
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY adgroup_id
    ORDER BY updated_at DESC NULLS LAST, _fivetran_synced DESC NULLS LAST, advertiser_id DESC NULLS LAST,
             campaign_id DESC NULLS LAST, optimization_goal DESC NULLS LAST,
             optimization_event DESC NULLS LAST) AS rn
  FROM adgroup_history)
WHERE rn = 1
"""

CURRENT_SHORT_VIDEO_ENTITIES = """
WITH ad AS (""" + DEDUPE_HISTORY_BY_NAME + """),
grp AS (""" + DEDUPE_HISTORY_STRICT + """),
camp AS (""" + LATEST_CAMPAIGN_VERSION + """)
SELECT ad.ad_id, ad.adgroup_id, ad.campaign_id, ad.advertiser_id, ad.ad_name, ad.video_id, ad.optimization_event,
       grp.optimization_goal, grp.optimization_event AS adgroup_optimization_event,
       camp.campaign_name, camp.objective_type
FROM ad LEFT JOIN grp ON ad.adgroup_id = grp.adgroup_id LEFT JOIN camp ON ad.campaign_id = camp.campaign_id
"""

_RECENT = """
SELECT * FROM (
  SELECT *, row_number() OVER (
    PARTITION BY day, campaign_name, line_item_name, basis_tactic, placement, creative_name,
                 creative_grouping_creative_grouping, basis_dsp_tactic_group
    ORDER BY gmail_dt DESC NULLS LAST, meta_data_date_pull DESC NULLS LAST, delivered_spend DESC NULLS LAST,
             impressions DESC NULLS LAST, clicks DESC NULLS LAST, video_audio_plays DESC NULLS LAST,
             video_views DESC NULLS LAST, video_audio_fully_played DESC NULLS LAST,
             viewable_impressions DESC NULLS LAST, meta_data_date_range DESC NULLS LAST,
             latest_record DESC NULLS LAST, n DESC NULLS LAST) AS rn
  FROM dsp_feed
  WHERE latest_record = 1 AND day >= DATE '2025-05-31')
WHERE rn = 1
"""

RECENT_RESTATEMENTS = """
SELECT day, campaign_name, line_item_name, basis_tactic, placement, creative_name,
       creative_grouping_creative_grouping, basis_dsp_tactic_group, delivered_spend, impressions, clicks,
       video_audio_plays, video_views, video_audio_fully_played, viewable_impressions, gmail_dt, latest_record
FROM (""" + _RECENT + """)
"""

DSP_MASTER_MERGE = """
WITH s AS (""" + _RECENT + """),
m AS (SELECT *, TRUE AS m_hit FROM dsp_master)
SELECT
  CASE WHEN m.m_hit THEN m.date ELSE s.day END AS date,
  CASE WHEN m.m_hit THEN m.campaign ELSE s.campaign_name END AS campaign,
  CASE WHEN m.m_hit THEN m.package_roadblock ELSE s.line_item_name END AS package_roadblock,
  CASE WHEN m.m_hit THEN m.tactic ELSE s.basis_tactic END AS tactic,
  CASE WHEN m.m_hit THEN m.placement ELSE s.placement END AS placement,
  CASE WHEN m.m_hit THEN m.creative_name ELSE s.creative_name END AS creative_name,
  CASE WHEN m.m_hit THEN m.creative_grouping ELSE s.creative_grouping_creative_grouping END AS creative_grouping,
  CASE WHEN m.m_hit THEN m.basis_dsp_tactic_group ELSE s.basis_dsp_tactic_group END AS basis_dsp_tactic_group,
  CASE WHEN s.rn IS NOT NULL THEN s.delivered_spend ELSE m.media_cost END AS media_cost,
  CASE WHEN s.rn IS NOT NULL THEN s.impressions ELSE m.impressions END AS impressions,
  CASE WHEN s.rn IS NOT NULL THEN s.clicks ELSE m.clicks END AS clicks,
  CASE WHEN s.rn IS NOT NULL THEN s.video_audio_plays ELSE m.video_audio_plays END AS video_audio_plays,
  CASE WHEN s.rn IS NOT NULL THEN s.video_views ELSE m.video_views END AS video_views,
  CASE WHEN s.rn IS NOT NULL THEN s.video_audio_fully_played ELSE m.video_audio_fully_played END
    AS video_audio_fully_played,
  CASE WHEN s.rn IS NOT NULL THEN s.viewable_impressions ELSE m.viewable_impressions END AS viewable_impressions,
  m.meta_data_date_range, m.meta_data_date_pull, m.key, m.gmail_dt, m.latest_record, m.n
FROM m FULL OUTER JOIN s
  ON m.date IS NOT DISTINCT FROM s.day AND m.campaign IS NOT DISTINCT FROM s.campaign_name
 AND m.package_roadblock IS NOT DISTINCT FROM s.line_item_name AND m.tactic IS NOT DISTINCT FROM s.basis_tactic
 AND m.placement IS NOT DISTINCT FROM s.placement AND m.creative_name IS NOT DISTINCT FROM s.creative_name
 AND m.creative_grouping IS NOT DISTINCT FROM s.creative_grouping_creative_grouping
 AND m.basis_dsp_tactic_group IS NOT DISTINCT FROM s.basis_dsp_tactic_group
"""

_BRIDGE = """
br AS (SELECT DISTINCT date_day, account_id, campaign_id, ad_set_id, ad_id FROM social_ad_report)
"""

SOCIAL_ACTION_PIVOT = "WITH " + _BRIDGE + """
SELECT a.date, br.account_id, br.campaign_id, br.ad_set_id, try_cast(a.ad_id AS BIGINT) AS ad_id,
       sum(CASE WHEN a.action_type = 'page_engagement' THEN a.value END) AS page_engagement,
       sum(CASE WHEN a.action_type = 'post_reaction' THEN a.value END) AS post_reaction,
       sum(CASE WHEN a.action_type = 'post_engagement' THEN a.value END) AS post_engagement,
       sum(CASE WHEN a.action_type = 'video_view' THEN a.value END) AS video_view,
       sum(CASE WHEN a.action_type = 'purchase' THEN a.value END) AS purchase
FROM social_actions a LEFT JOIN br ON a.date = br.date_day AND a.ad_id = CAST(br.ad_id AS VARCHAR)
GROUP BY 1, 2, 3, 4, 5
"""

THREE_SECOND_VIEWS = "WITH " + _BRIDGE + """
SELECT a.ad_id, br.campaign_id, br.ad_set_id, a.date, a.action_type, a.value
FROM social_actions a LEFT JOIN br ON a.date = br.date_day AND a.ad_id = CAST(br.ad_id AS VARCHAR)
WHERE a.action_type = 'video_view'
"""

VIDEO_KEYWORD_FLAG = """
SELECT date_day, campaign_id, campaign_name, ad_group_id, ad_group_name, ad_id, ad_name, impressions, spend,
       CASE WHEN contains(lower(campaign_name), 'video') OR contains(lower(ad_group_name), 'video')
                 OR contains(lower(ad_name), 'video') THEN 'video' END AS video_flag
FROM ad_report
"""

CAMPAIGN_NAME_FILTER = """
SELECT date_day, account_id, campaign_id, campaign_name, ad_set_id, ad_id, clicks, impressions, spend
FROM social_ad_report WHERE campaign_name LIKE '%_gs_%'
"""

DELIVERY_PROFILE = """
SELECT site, count(*) AS n_rows, avg(impressions) AS avg_impressions, avg(clicks) AS avg_clicks,
       avg(total_conversions) AS avg_total_conversions, avg(rich_media_video_plays) AS avg_video_plays
FROM ad_delivery GROUP BY site
"""

DUPLICATE_AUDIT = """
WITH n AS (SELECT ad, count(*) AS n FROM ad_delivery GROUP BY ad),
     m AS (SELECT Ad_Name, count(*) AS m FROM ad_tags WHERE Ad_Name IS NOT NULL GROUP BY Ad_Name)
SELECT n.ad, n.n, coalesce(m.m, 0) AS m,
       CAST(greatest(coalesce(m.m, 0), 1) * n.n * (n.n + 1) / 2 AS BIGINT) AS score
FROM n LEFT JOIN m ON n.ad = m.Ad_Name
"""

REPORT_UNION = """
SELECT date_day, advertiser_id, advertiser_name, campaign_id, campaign_name, ad_group_id, ad_group_name, ad_id,
       ad_name, spend, impressions, clicks, reach, video_watched_2_s, video_watched_6_s, video_views_p_25,
       video_views_p_50, video_views_p_75, video_views_p_100, video_play_actions,
       CAST(NULL AS BIGINT) AS account_id, CAST(NULL AS VARCHAR) AS account_name, CAST(NULL AS BIGINT) AS ad_set_id,
       CAST(NULL AS VARCHAR) AS ad_set_name, CAST(NULL AS VARCHAR) AS conversion_domain,
       CAST(NULL AS DOUBLE) AS conversions, CAST(NULL AS DOUBLE) AS conversions_value, 'ad_report' AS source_table
FROM ad_report
UNION ALL
SELECT date_day, NULL, NULL, campaign_id, campaign_name, NULL, NULL, ad_id, ad_name, spend, impressions, clicks,
       NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, account_id, account_name, ad_set_id, ad_set_name,
       conversion_domain, conversions, conversions_value, 'social_ad_report'
FROM social_ad_report
"""

_CORE = r"^(?:\d+_)?([^_]+.*?)(?:_\d+x\d+.*)?$"
_LIGHT = (
    "lower(replace(CASE WHEN regexp_matches(creative_name, '" + _CORE + "') "
    "THEN regexp_extract(creative_name, '" + _CORE + "', 1) END, ' ', ''))"
)
_STRICT = (
    "lower(regexp_replace(regexp_replace(" + _LIGHT + ", '^peacock_|_peacock$', '', 'g'), '[^a-zA-Z0-9]', '', 'g'))"
)

STAGED_DSP_DELIVERY = r"""
SELECT date, campaign, placement, creative_name, impressions, media_cost,
       CASE WHEN regexp_matches(placement, 'CP_(\d+)') THEN regexp_extract(placement, 'CP_(\d+)', 1) END AS id,
       """ + _STRICT + """ AS cleaned_creative_name,
       coalesce(lower(placement) || ' || ' || """ + _STRICT + """, placement || ' || ' || creative_name) AS del_key
FROM dsp_master
"""

DEDUPE_HISTORY_NO_TIME = """
SELECT campaign_id, advertiser_id, campaign_name, objective_type, budget
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY campaign_id
    ORDER BY updated_at DESC NULLS LAST, _fivetran_synced DESC NULLS LAST, advertiser_id DESC NULLS LAST,
             campaign_name DESC NULLS LAST, objective_type DESC NULLS LAST, budget DESC NULLS LAST) AS rn
  FROM campaign_history)
WHERE rn = 1
"""

DSP_FEED_VALIDATED = r"""
SELECT day, campaign_name, line_item_name, placement, creative_name, impressions, delivered_spend, gmail_dt,
       latest_record, meta_data_date_pull, CAST(try_strptime(meta_data_date_pull, '%Y-%m-%d') AS DATE) AS pull_date
FROM dsp_feed
WHERE day IS NOT NULL AND impressions IS NOT NULL AND impressions >= 0 AND gmail_dt IS NOT NULL
  AND coalesce(latest_record IN (0, 1), FALSE)
  AND coalesce(regexp_matches(meta_data_date_pull, '^\d{4}-\d{2}-\d{2}$')
               AND try_strptime(meta_data_date_pull, '%Y-%m-%d') IS NOT NULL, FALSE)
"""

DSP_FEED_STREAM_MERGE = "SELECT date, campaign, package_roadblock, tactic, placement, creative_name, creative_grouping, " \
    "basis_dsp_tactic_group, media_cost, impressions, clicks, video_audio_plays, video_views, " \
    "video_audio_fully_played, viewable_impressions FROM (" + DSP_MASTER_MERGE + ")"

DEDUPE_ALL_HISTORIES = """
SELECT 'ad_history' AS table_name, 'ad_id' AS id_column, (SELECT count(*) FROM ad_history) AS rows_in,
       (SELECT count(DISTINCT ad_id) FROM ad_history) AS rows_out, CAST(NULL AS VARCHAR) AS error
UNION ALL
SELECT 'adgroup_history', 'adgroup_id', (SELECT count(*) FROM adgroup_history),
       (SELECT count(DISTINCT adgroup_id) FROM adgroup_history), NULL
UNION ALL
SELECT 'campaign_history', 'campaign_id', (SELECT count(*) FROM campaign_history),
       (SELECT count(DISTINCT campaign_id) FROM campaign_history), NULL
"""

HISTORY_TABLES_BY_PATTERN = """
WITH w AS (
  SELECT table_name, CAST(count(*) AS INTEGER) AS n_columns FROM information_schema.columns
  WHERE table_name LIKE '%\\_history' ESCAPE '\\' GROUP BY table_name
)
SELECT w.table_name, w.n_columns, r.n_rows
FROM w JOIN (
  SELECT 'ad_history' AS t, count(*) AS n_rows FROM ad_history
  UNION ALL SELECT 'adgroup_history', count(*) FROM adgroup_history
  UNION ALL SELECT 'campaign_history', count(*) FROM campaign_history
) r ON w.table_name = r.t
"""

HISTORY_UNION = """
SELECT _fivetran_synced, ad_id, ad_name, adgroup_id, advertiser_id, CAST(NULL AS DOUBLE) AS budget, campaign_id,
       CAST(NULL AS VARCHAR) AS campaign_name, CAST(NULL AS VARCHAR) AS objective_type, optimization_event,
       CAST(NULL AS VARCHAR) AS optimization_goal, updated_at, video_id, 'ad_history' AS source_table
FROM ad_history
UNION ALL
SELECT _fivetran_synced, NULL, NULL, adgroup_id, advertiser_id, NULL, campaign_id, NULL, NULL, optimization_event,
       optimization_goal, updated_at, NULL, 'adgroup_history'
FROM adgroup_history
UNION ALL
SELECT _fivetran_synced, NULL, NULL, NULL, advertiser_id, budget, campaign_id, campaign_name, objective_type, NULL,
       NULL, updated_at, NULL, 'campaign_history'
FROM campaign_history
"""

DSP_FEED_QUARANTINE = r"""
WITH c AS (
  SELECT *, list_filter([
      CASE WHEN day IS NULL THEN 'day_missing' END,
      CASE WHEN impressions IS NULL OR impressions < 0 THEN 'impressions_invalid' END,
      CASE WHEN gmail_dt IS NULL THEN 'gmail_dt_missing' END,
      CASE WHEN NOT coalesce(latest_record IN (0, 1), FALSE) THEN 'latest_record_invalid' END,
      CASE WHEN NOT coalesce(regexp_matches(meta_data_date_pull, '^\d{4}-\d{2}-\d{2}$')
                             AND try_strptime(meta_data_date_pull, '%Y-%m-%d') IS NOT NULL, FALSE)
           THEN 'pull_date_invalid' END], lambda x: x IS NOT NULL) AS fails
  FROM dsp_feed
)
SELECT day, campaign_name, line_item_name, placement, creative_name, impressions, gmail_dt, latest_record,
       meta_data_date_pull, array_to_string(fails, ',') AS reason
FROM c WHERE len(fails) > 0
"""
