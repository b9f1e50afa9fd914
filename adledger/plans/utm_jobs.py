"""Trafficking-sheet and UTM jobs: sheets -> staged UTM table -> tagged delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.operators import cost, utm
from adledger.sources import sheets
from adledger.sources.tables import fresh_location, read_table, write_table


def _sheet_parts(spark: SparkSession, data_dir: str):
    rows = read_table(spark, data_dir, "sheet_rows")
    headers = sheets.find_headers(rows)
    data, rejected = sheets.promote_header(rows, headers=headers)
    columns = utm.slot_columns(headers)
    return data, rejected, columns


def creative_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    data, _, columns = _sheet_parts(spark, data_dir)
    return utm.unpivot_slots(data, columns)


def staged_utms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged UTM table (not written), with the raw creative name kept for the strict key."""
    return utm.stage_utms(creative_slots(spark, data_dir))


def sheet_headers(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Data rows of every sheet keyed by its header; sheets without a header are written as rejected."""
    data, rejected, _ = _sheet_parts(spark, data_dir)
    root = out_root or fresh_location(spark, "sheet_headers")
    rejected.write.parquet(f"{root}/rejected_sheets")
    return data


def sheet_slot_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, columns = _sheet_parts(spark, data_dir)
    return columns


def sheet_creative_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return creative_slots(spark, data_dir).select(
        "sheet_id", "row_no", *utm.ID_COLUMNS, "creative_num", *[F.col(f"`{a}`") for a in utm.SLOT_ATTRIBUTES]
    )


def standardized_creatives(spark: SparkSession, data_dir: str) -> DataFrame:
    return utm.standardize_creatives(creative_slots(spark, data_dir)).select(
        "sheet_id", "row_no", "creative_num", "name", "creative_name_clean"
    )


def sheet_url_utms(spark: SparkSession, data_dir: str) -> DataFrame:
    return utm.extract_utms(creative_slots(spark, data_dir)).select(
        "sheet_id", "row_no", "creative_num", "url", "id", "utm_source", "utm_medium", "utm_campaign",
        "utm_content", "utm_term",
    )


def url_tag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTM tags of every trafficking-sheet URL, with missing, repeated and misread ones named."""
    slots = creative_slots(spark, data_dir).where("url IS NOT NULL")
    return utm.audit_url_tags(slots.select("sheet_id", "row_no", "creative_num", "url"))


STAGED_UTM_COLUMNS = [
    "sheet_id", "row_no", "creative_num", "package_name", "placement", "formats", "size", "start_date", "end_date",
    "creative_name", "cleaned_creative_name", "url", "id", "utm_source", "utm_medium", "utm_campaign",
    "utm_content", "utm_term",
]


def sheet_utm_table(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Whole sheet job: find headers, reject sheets without one, write the staged UTM table."""
    data, rejected, columns = _sheet_parts(spark, data_dir)
    root = out_root or fresh_location(spark, "sheet_utm_table")
    rejected.write.parquet(f"{root}/rejected_sheets")
    staged = utm.stage_utms(utm.unpivot_slots(data, columns)).select(STAGED_UTM_COLUMNS)
    return write_table(staged, f"{root}/utms")


def staged_dsp(spark: SparkSession, data_dir: str) -> DataFrame:
    return utm.stage_dsp_delivery(read_table(spark, data_dir, "dsp_master"))


def staged_dsp_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_dsp(spark, data_dir).select(
        "date", "campaign", "placement", "creative_name", "impressions", "media_cost", "id",
        "cleaned_creative_name", "del_key",
    )


def dsp_with_utms(spark: SparkSession, data_dir: str, symmetric: bool = False) -> DataFrame:
    """Staged DSP rows with UTM tags, all master columns kept."""
    return utm.attach_utms_by_creative(staged_dsp(spark, data_dir), staged_utms(spark, data_dir), symmetric)


def dsp_delivery_with_utms(spark: SparkSession, data_dir: str) -> DataFrame:
    return dsp_with_utms(spark, data_dir).select(
        "date", "campaign", "placement", "creative_name", "impressions", "del_key", "creative__utms",
        "package__utms", "placement__utms", "pl_id__utm", "utm_source", "utm_medium", "utm_campaign",
        "utm_term", "utm_content", "utm_key",
    )


def dsp_delivery_with_utms_symmetric(spark: SparkSession, data_dir: str) -> DataFrame:
    return dsp_with_utms(spark, data_dir, symmetric=True).select(
        "date", "campaign", "placement", "creative_name", "impressions", "del_key", "utm_source", "utm_medium",
        "utm_campaign", "utm_term", "utm_content", "utm_key",
    )


def ad_server_with_utms(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Costed ad-server rows (all fields) with the ad-name tag lookup attached."""
    costed = cost.cost_model(read_table(spark, data_dir, "ad_delivery"), read_table(spark, data_dir, "media_plan"),
                             as_of)
    return utm.attach_utms_by_ad(costed, read_table(spark, data_dir, "ad_tags"))


def untagged_delivery(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Delivery that ends up without UTM tags and why, costliest first, so that sheets and tags can be mended."""
    costed = cost.cost_model(read_table(spark, data_dir, "ad_delivery"), read_table(spark, data_dir, "media_plan"),
                             as_of)
    return utm.untagged_delivery(
        costed, read_table(spark, data_dir, "ad_tags"), read_table(spark, data_dir, "dsp_master"),
        staged_utms(spark, data_dir),
    ).orderBy(F.col("cost").desc_nulls_last(), "source", "campaign", "placement", "creative")


def delivery_with_ad_utms(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return ad_server_with_utms(spark, data_dir, as_of).select(
        "date", "package_id", "placement_id", "ad", "creative", "impressions", "daily_recalculated_cost", "utm_key",
        "ad_name", "placement_name", "utm_source", "utm_medium", "utm_campaign", "utm_content", "utm_term",
    )
