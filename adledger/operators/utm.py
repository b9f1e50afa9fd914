"""Trafficking sheets to a UTM table, DSP creative keys, and UTM joins.

Sheets are reshaped without shuffling data rows: each sheet's header is
reduced to a small layout (column name -> position, slot numbers) that is
joined to its rows, and the unpivot is a per-row ``inline`` over the slots.
UTM lookups are dimension tables: they are broadcast once their size is
checked, so a placement or ad name carrying a large share of delivery
never concentrates on one shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adledger.operators.joins import broadcast_if_small
from adledger.functions.text import (
    PLACEMENT_ID_PATTERN,
    URL_ID_PATTERN,
    UTM_TAG_PATTERN,
    UTM_TERM_PATTERN,
    extract_first,
    light_creative_key,
    strict_creative_key,
    title_clean,
)

SLOT_PATTERN = r"^creative_?(\d+)_(.+)$"  # numbered creative columns, e.g. creative_2_url
ID_COLUMNS = ["line_item", "tag_placement", "formats", "size", "start_date", "end_date"]
SLOT_ATTRIBUTES = ["name", "asset_link", "edo_tag", "disqo_tag", "video_amp_tag", "3p_or_1p_tag", "url"]
UTM_NAMES = ["source", "medium", "campaign", "content"]
EXCLUDED_CAMPAIGNS = ["%GE%", "Ritual%"]  # DSP campaigns left out of the UTM join (LIKE, case-sensitive)


def normalize_name(raw: Column, position: Column) -> Column:
    """Snake-case a header cell: lower-case, non ``a-z0-9`` runs to ``_``, trimmed; empty -> col_<n>."""
    snake = F.regexp_replace(F.regexp_replace(F.lower(raw), r"[^a-z0-9]+", "_"), r"^_+|_+$", "")
    return F.when(snake.isNull() | (snake == ""), F.concat(F.lit("col_"), position.cast("string"))).otherwise(snake)


def slot_columns(headers: DataFrame) -> DataFrame:
    """One row per sheet and header position: raw name, normalized name, slot and attribute."""
    exploded = headers.select("sheet_id", F.posexplode("header").alias("_pos", "raw_name"))
    position = (F.col("_pos") + 1).cast("int")
    base = normalize_name(F.col("raw_name"), position)
    slot = extract_first(base, SLOT_PATTERN, 1).try_cast("int")  # NULL for numbers too long for a slot
    attribute = extract_first(base, SLOT_PATTERN, 2)
    return exploded.select(
        "sheet_id",
        position.alias("position"),
        "raw_name",
        F.when(slot.isNotNull(), F.concat(F.lit("creative_"), slot.cast("string"), F.lit("_"), attribute))
        .otherwise(base)
        .alias("column_name"),
        slot.alias("slot"),
        attribute.alias("attribute"),
    )


def sheet_layouts(columns: DataFrame) -> DataFrame:
    """Per sheet: ``_layout`` map column name -> first position, and sorted ``_slots``.

    Bounded by header width, not by the number of data rows.
    """
    first_pos = columns.groupBy("sheet_id", "column_name").agg(
        F.min("position").alias("position"), F.max("slot").alias("slot")
    )
    return first_pos.groupBy(F.col("sheet_id").alias("_layout_sid")).agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "position"))).alias("_layout"),
        F.array_sort(F.collect_set("slot")).alias("_slots"),
    )


def _cell(name: Column) -> Column:
    return F.get(F.col("cells"), F.try_element_at(F.col("_layout"), name) - 1)


def unpivot_slots(data: DataFrame, columns: DataFrame) -> DataFrame:
    """One row per data row and creative slot, with the id columns and seven slot attributes.

    A cell maps to the header position with the same index; missing cells
    are NULL and surplus cells ignored.  Slots whose attributes are all NULL
    are dropped; values stay untrimmed text.
    """
    layouts = sheet_layouts(columns)
    rows = data.join(layouts, data["sheet_id"] == layouts["_layout_sid"], "inner")
    slots = F.transform(
        F.col("_slots"),
        lambda s: F.struct(
            s.alias("creative_num"),
            *[_cell(F.concat(F.lit("creative_"), s.cast("string"), F.lit(f"_{a}"))).alias(a) for a in SLOT_ATTRIBUTES],
        ),
    )
    out = rows.select(
        "sheet_id", "row_no", *[_cell(F.lit(c)).alias(c) for c in ID_COLUMNS], F.inline(slots)
    )
    return out.filter(F.coalesce(*[F.col(f"`{a}`") for a in SLOT_ATTRIBUTES]).isNotNull())


def standardize_creatives(slots: DataFrame) -> DataFrame:
    """Adds ``creative_name_clean``: title-cased name with only ASCII letters and digits kept."""
    return slots.withColumn("creative_name_clean", title_clean(F.col("name")))


def extract_utms(df: DataFrame, url: str = "url") -> DataFrame:
    """Adds ``id`` and the five ``utm_*`` tags from a tagged URL (no decoding; NULL when absent)."""
    u = F.col(url)
    return df.withColumns(
        {
            "id": extract_first(u, URL_ID_PATTERN),
            **{f"utm_{n}": extract_first(u, UTM_TAG_PATTERN.format(name=n)) for n in UTM_NAMES},
            "utm_term": extract_first(u, UTM_TERM_PATTERN),
        }
    )


def url_parameters(url: Column) -> Column:
    """Parameters of a URL's query string in order: an array of ``(name, value)``, names in lower case.

    The query string runs from the first ``?`` to the next ``#``.  Values stay
    encoded; one without ``=`` is empty.
    """
    query = F.regexp_extract(url, r"(?s)^[^?]*\?([^#]*)", 1)
    return F.transform(F.split(query, "&"), lambda p: F.struct(
        F.lower(F.substring_index(p, "=", 1)).alias("name"),
        F.when(p.contains("="), F.regexp_replace(p, r"(?s)^[^=]*=", "")).otherwise("").alias("value")))


def decoded(value: Column) -> Column:
    """Percent-decoded text, ``+`` being a space; what is no valid UTF-8 stays as written."""
    plain = F.try_url_decode(value)
    # Java decodes broken UTF-8 to U+FFFD, which a value may also hold of its own.
    own = value.contains("\ufffd") | F.upper(value).contains("%EF%BF%BD")
    return F.when(plain.isNull() | (plain.contains("\ufffd") & ~own), value).otherwise(plain)


def audit_url_tags(slots: DataFrame, url: str = "url") -> DataFrame:
    """Adds the UTM tags as analytics tools read them, and what is wrong with them.

    Tags are found in any order and letter case; of several the first with a
    value counts.  ``missing_tags`` have no value, ``repeated_tags`` come more than
    once, and ``misread_tags`` are those that ``extract_utms`` reads otherwise.
    """
    names = [f"utm_{n}" for n in [*UTM_NAMES, "term"]]
    read = extract_utms(slots.select("*", url_parameters(F.col(url)).alias("_all")), url)

    def of_name(name: str) -> Column:
        return F.filter("_all", lambda p: p["name"] == name)

    found = {n: of_name(n) for n in names}
    first = {n: decoded(F.get(F.filter(found[n], lambda p: p["value"] != ""), F.lit(0))["value"]) for n in names}
    audited = read.withColumns({f"_{n}": first[n] for n in names})

    def named(test) -> Column:
        return F.array_join(F.array_compact(F.array(*[F.when(test(n), n) for n in names])), ", ")

    return audited.select(
        *slots.columns, *[F.col(f"_{n}").alias(n) for n in names],
        named(lambda n: F.col(f"_{n}").isNull()).alias("missing_tags"),
        named(lambda n: F.size(found[n]) > 1).alias("repeated_tags"),
        named(lambda n: ~F.col(f"_{n}").eqNullSafe(F.col(n))).alias("misread_tags"),
    )


def stage_utms(slots: DataFrame) -> DataFrame:
    """The staged UTM table: sheet fields renamed, tags extracted, light creative key added."""
    s = extract_utms(standardize_creatives(slots))
    return s.select(
        "sheet_id", "row_no", "creative_num",
        F.col("line_item").alias("package_name"),
        F.col("tag_placement").alias("placement"),
        "formats", "size", "start_date", "end_date",
        F.col("creative_name_clean").alias("creative_name"),
        light_creative_key(F.col("creative_name_clean")).alias("cleaned_creative_name"),
        "asset_link", "edo_tag", "disqo_tag", "video_amp_tag", F.col("`3p_or_1p_tag`"), "url", "id",
        "utm_source", "utm_medium", "utm_campaign", "utm_content", "utm_term",
        F.col("name").alias("raw_creative_name"),
    )


def stage_dsp_delivery(master: DataFrame) -> DataFrame:
    """DSP rows with placement ``id``, the strict creative key and ``del_key``."""
    key = strict_creative_key(F.col("creative_name"))
    return master.withColumns(
        {
            "id": extract_first(F.col("placement"), PLACEMENT_ID_PATTERN),
            "cleaned_creative_name": key,
        }
    ).withColumn(
        "del_key",
        F.coalesce(
            F.concat(F.lower(F.col("placement")), F.lit(" || "), F.col("cleaned_creative_name")),
            F.concat(F.col("placement"), F.lit(" || "), F.col("creative_name")),
        ),
    )


def utm_join_key(utms: DataFrame, symmetric: bool = False) -> DataFrame:
    """UTM rows keyed as ``lower(placement) || key``: the light key, or (symmetric) the strict key of the raw name."""
    key = strict_creative_key(F.col("raw_creative_name")) if symmetric else F.col("cleaned_creative_name")
    return utms.withColumn("utm_key", F.concat(F.lower(F.col("placement")), F.lit(" || "), key))


def without_campaigns(rows: DataFrame, like: list[str]) -> DataFrame:
    """Rows with a campaign that fits none of the patterns."""
    keep = F.col("campaign").isNotNull()
    for pattern in like:
        keep = keep & ~F.col("campaign").like(pattern)
    return rows.filter(keep)


def attach_utms_by_creative(dsp: DataFrame, utms: DataFrame, symmetric: bool = False,
                            exclude_like: list[str] = EXCLUDED_CAMPAIGNS) -> DataFrame:
    """Left-join UTM rows to staged DSP rows on the placement + creative key; fan-out kept.

    Rows of excluded campaigns (and NULL campaigns) are dropped first.
    """
    rows = without_campaigns(dsp, exclude_like)
    u = utm_join_key(utms, symmetric).select(
        F.col("creative_name").alias("creative__utms"),
        F.col("package_name").alias("package__utms"),
        F.col("placement").alias("placement__utms"),
        F.col("id").alias("pl_id__utm"),
        "utm_source", "utm_medium", "utm_campaign", "utm_term", "utm_content", "utm_key",
    ).filter(F.col("utm_key").isNotNull())
    u = broadcast_if_small(u, materialize=True)
    return rows.join(u, rows["del_key"] == u["utm_key"], "left")


def _known_keys(rows: DataFrame, key: str, tags: list[str], name: str) -> DataFrame:
    """Each non-NULL ``key`` once, as ``_<name>``, and ``name``: whether any of its rows holds a tag."""
    keys = rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(f"_{name}"))
    return broadcast_if_small(keys.agg(F.max(F.coalesce(*tags).isNotNull()).alias(name)), materialize=True)


def untagged_delivery(costed: DataFrame, ad_tags: DataFrame, dsp: DataFrame, utms: DataFrame,
                      exclude_like: list[str] = EXCLUDED_CAMPAIGNS) -> DataFrame:
    """Delivery that no UTM tag reaches, with the reason, by source, campaign, placement and creative.

    Ad-server rows (``costed``) are looked up by ad name, DSP rows by placement
    and creative, as ``attach_utms_by_ad`` and ``attach_utms_by_creative`` do.  The
    first reason that fits is given:

    ``no_name``       the row names no creative
    ``empty_tags``    there are tag rows for it, but they hold no tag
    ``no_placement``  no trafficking sheet has the placement (DSP only)
    ``key_style``     only the two sides' ways of cleaning the name differ (DSP only)
    ``no_creative``   the creative is unknown

    Delivery is summed before the lookups, which hold each key once, so no row
    counts twice.
    """
    def totals(rows: DataFrame, source: str, creative: str, spend: str) -> DataFrame:
        return rows.groupBy(F.lit(source).alias("source"), "campaign", "placement", F.col(creative).alias("creative")).agg(
            F.count("*").alias("n_rows"), F.sum("impressions").alias("impressions"), F.sum(spend).alias("cost"))

    def untagged(rows: DataFrame, *reasons: Column) -> DataFrame:
        reason = F.coalesce(F.when(F.col("creative").isNull(), "no_name"),
                            F.when(~F.col("tagged"), "empty_tags"), *reasons, F.lit("no_creative"))
        return rows.where(~F.coalesce("tagged", F.lit(False))).select(
            "source", "campaign", "placement", "creative", reason.alias("reason"), "n_rows", "impressions", "cost")

    ads = _known_keys(ad_tags, "Ad_Name", [f"_UTM_{n.title()}" for n in [*UTM_NAMES, "term"]], "tagged")
    served = totals(costed, "ad_server", "ad", "daily_recalculated_cost")
    served = served.join(ads, F.col("creative") == F.col("_tagged"), "left")

    tags = [f"utm_{n}" for n in [*UTM_NAMES, "term"]]
    lookups = {
        "tagged": _known_keys(utm_join_key(utms), "utm_key", tags, "tagged"),
        "same_style": _known_keys(utm_join_key(utms, symmetric=True), "utm_key", tags, "same_style"),
        "placed": _known_keys(utms.withColumn("place", F.lower("placement")), "place", tags, "placed"),
    }
    bought = totals(without_campaigns(dsp, exclude_like), "dsp", "creative_name", "media_cost")
    bought = stage_dsp_delivery(bought.withColumn("creative_name", F.col("creative")))
    for name, known in lookups.items():
        key = F.lower("placement") if name == "placed" else F.col("del_key")
        bought = bought.join(known, key == F.col(f"_{name}"), "left")
    return untagged(served).unionByName(untagged(
        bought, F.when(F.col("placed").isNull(), "no_placement"), F.when(F.col("same_style"), "key_style")))


def attach_utms_by_ad(costed: DataFrame, tags: DataFrame) -> DataFrame:
    """Left-join the ad tag lookup on ad name (exact); every matching tag row yields a row."""
    t = tags.filter(F.col("Ad_Name").isNotNull()).select(
        F.col("Ad_Name").alias("ad_name"),
        F.col("Placement_Name").alias("placement_name"),
        F.col("_UTM_Source").alias("utm_source"),
        F.col("_UTM_Medium").alias("utm_medium"),
        F.col("_UTM_Campaign").alias("utm_campaign"),
        F.col("_UTM_Content").alias("utm_content"),
        F.col("_UTM_Term").alias("utm_term"),
    )
    t = broadcast_if_small(t)
    return costed.join(t, costed["ad"] == t["ad_name"], "left").withColumn(
        "utm_key", F.concat(F.col("placement_id"), F.lit(" || "), F.col("creative"))
    )
