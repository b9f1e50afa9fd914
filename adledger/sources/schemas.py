"""Declared schemas of the input tables.

Tables are checked against them when read, so a feed that lost a column fails
at once; column order here is the order the jobs see.
"""

from __future__ import annotations

from pyspark.sql import types as T

AD_DELIVERY = (
    "date date, advertiser string, campaign string, site string, package_roadblock string, "
    "package_id string, placement_id string, placement string, KEY string, ad string, creative string, "
    "impressions bigint, clicks bigint, total_conversions bigint, rich_media_video_plays bigint, "
    "rich_media_video_completions bigint, click_rate double, media_cost double"
)

MEDIA_PLAN = (
    "package_id string, cost_method string, p_package_friendly string, channel_group string, "
    "advertiser_name string, campaign_name string, start_date date, end_date date, total_days bigint, "
    "planned_imps_pk bigint, planned_cost_pk double, planned_daily_spend_pk double, "
    "planned_daily_impressions_pk double"
)

AD_TAGS = (
    "Ad_Name string, Placement_Name string, _UTM_Source string, _UTM_Medium string, "
    "_UTM_Campaign string, _UTM_Content string, _UTM_Term string"
)

DSP_FEED = (
    "day date, campaign_name string, line_item_name string, basis_tactic string, placement string, "
    "creative_name string, creative_grouping_creative_grouping string, basis_dsp_tactic_group string, "
    "delivered_spend double, impressions bigint, clicks bigint, video_audio_plays bigint, "
    "video_views bigint, video_audio_fully_played bigint, viewable_impressions bigint, "
    "meta_data_date_range string, meta_data_date_pull string, gmail_dt timestamp, "
    "latest_record bigint, n bigint"
)

DSP_MASTER = (
    "date date, campaign string, package_roadblock string, tactic string, placement string, "
    "creative_name string, creative_grouping string, basis_dsp_tactic_group string, media_cost double, "
    "impressions bigint, clicks bigint, video_audio_plays bigint, video_views bigint, "
    "video_audio_fully_played bigint, viewable_impressions bigint, meta_data_date_range string, "
    "meta_data_date_pull string, key string, gmail_dt timestamp, latest_record bigint, n bigint"
)

SHEET_ROWS = "sheet_id string, row_no int, cells array<string>"

CAMPAIGN_HISTORY = (
    "campaign_id bigint, updated_at timestamp, _fivetran_synced timestamp, advertiser_id bigint, "
    "campaign_name string, objective_type string, budget double"
)

ADGROUP_HISTORY = (
    "adgroup_id bigint, updated_at timestamp, _fivetran_synced timestamp, advertiser_id bigint, "
    "campaign_id bigint, optimization_goal string, optimization_event string"
)

AD_HISTORY = (
    "ad_id bigint, updated_at timestamp, _fivetran_synced timestamp, advertiser_id bigint, "
    "adgroup_id bigint, campaign_id bigint, ad_name string, video_id string, optimization_event string"
)

AD_REPORT = (
    "date_day date, advertiser_id bigint, advertiser_name string, campaign_id bigint, "
    "campaign_name string, ad_group_id bigint, ad_group_name string, ad_id bigint, ad_name string, "
    "spend double, impressions bigint, clicks bigint, reach bigint, video_watched_2_s bigint, "
    "video_watched_6_s bigint, video_views_p_25 bigint, video_views_p_50 bigint, "
    "video_views_p_75 bigint, video_views_p_100 bigint, video_play_actions bigint"
)

SOCIAL_AD_REPORT = (
    "date_day date, account_id bigint, account_name string, campaign_id bigint, campaign_name string, "
    "ad_set_id bigint, ad_set_name string, ad_id bigint, ad_name string, conversion_domain string, "
    "clicks bigint, impressions bigint, spend double, conversions double, conversions_value double"
)

SOCIAL_ACTIONS = "date date, ad_id string, action_type string, value double"

SCHEMAS: dict[str, str] = {
    "ad_delivery": AD_DELIVERY,
    "media_plan": MEDIA_PLAN,
    "ad_tags": AD_TAGS,
    "dsp_feed": DSP_FEED,
    "dsp_master": DSP_MASTER,
    "sheet_rows": SHEET_ROWS,
    "campaign_history": CAMPAIGN_HISTORY,
    "adgroup_history": ADGROUP_HISTORY,
    "ad_history": AD_HISTORY,
    "ad_report": AD_REPORT,
    "social_ad_report": SOCIAL_AD_REPORT,
    "social_actions": SOCIAL_ACTIONS,
}


def declared_columns(name: str) -> list[str]:
    """Names of the columns declared for a table; none if it is not declared."""
    return T.StructType.fromDDL(SCHEMAS[name]).names if name in SCHEMAS else []
