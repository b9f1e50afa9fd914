"""DuckDB SQL stating what the trafficking-sheet and UTM jobs return.

Sheets are handled with list indexing and one join per named column, a
different route from the Spark jobs' per-sheet layout maps.
"""

from adledger.plans.history_sql import STAGED_DSP_DELIVERY

SHEET_CTE = r"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY sheet_id ORDER BY row_no) AS rn FROM sheet_rows
), h AS (
  SELECT sheet_id, min(row_no) AS hrow FROM r WHERE rn <= 20 AND cells[1] = 'Property' GROUP BY sheet_id
), hd AS (
  SELECT h.sheet_id, h.hrow, s.cells AS header
  FROM h JOIN sheet_rows s ON s.sheet_id = h.sheet_id AND s.row_no = h.hrow
), aft AS (
  SELECT s.sheet_id, s.row_no, s.cells, hd.header,
         row_number() OVER (PARTITION BY s.sheet_id ORDER BY s.row_no) AS k
  FROM sheet_rows s JOIN hd ON s.sheet_id = hd.sheet_id AND s.row_no > hd.hrow
), dat AS (
  SELECT sheet_id, row_no, header, cells FROM aft WHERE k > 1
), hp AS (
  SELECT sheet_id, unnest(range(1, len(header) + 1)) AS position, header FROM hd
), nm AS (
  SELECT sheet_id, CAST(position AS INTEGER) AS position, header[position] AS raw_name,
         regexp_replace(regexp_replace(lower(header[position]), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') AS sn
  FROM hp
), nb AS (
  SELECT sheet_id, position, raw_name,
         CASE WHEN sn IS NULL OR sn = '' THEN 'col_' || position ELSE sn END AS base
  FROM nm
), cols AS (
  SELECT sheet_id, position, raw_name,
         CASE WHEN regexp_matches(base, '^creative_?(\d+)_(.+)$')
              THEN 'creative_' || CAST(CAST(regexp_extract(base, '^creative_?(\d+)_(.+)$', 1) AS INTEGER) AS VARCHAR)
                   || '_' || regexp_extract(base, '^creative_?(\d+)_(.+)$', 2)
              ELSE base END AS column_name,
         CASE WHEN regexp_matches(base, '^creative_?(\d+)_(.+)$')
              THEN CAST(regexp_extract(base, '^creative_?(\d+)_(.+)$', 1) AS INTEGER) END AS slot,
         CASE WHEN regexp_matches(base, '^creative_?(\d+)_(.+)$')
              THEN regexp_extract(base, '^creative_?(\d+)_(.+)$', 2) END AS attribute
  FROM nb
), pos AS (
  SELECT sheet_id, column_name, min(position) AS p FROM cols GROUP BY sheet_id, column_name
), sl AS (
  SELECT DISTINCT sheet_id, slot FROM cols WHERE slot IS NOT NULL
), ds AS (
  SELECT d.sheet_id, d.row_no, d.cells, sl.slot FROM dat d JOIN sl ON d.sheet_id = sl.sheet_id
), wide AS (
  SELECT ds.sheet_id, ds.row_no,
         ds.cells[p1.p] AS line_item, ds.cells[p2.p] AS tag_placement, ds.cells[p3.p] AS formats,
         ds.cells[p4.p] AS size, ds.cells[p5.p] AS start_date, ds.cells[p6.p] AS end_date,
         ds.slot AS creative_num,
         ds.cells[a1.p] AS name, ds.cells[a2.p] AS asset_link, ds.cells[a3.p] AS edo_tag,
         ds.cells[a4.p] AS disqo_tag, ds.cells[a5.p] AS video_amp_tag, ds.cells[a6.p] AS "3p_or_1p_tag",
         ds.cells[a7.p] AS url
  FROM ds
  LEFT JOIN pos p1 ON p1.sheet_id = ds.sheet_id AND p1.column_name = 'line_item'
  LEFT JOIN pos p2 ON p2.sheet_id = ds.sheet_id AND p2.column_name = 'tag_placement'
  LEFT JOIN pos p3 ON p3.sheet_id = ds.sheet_id AND p3.column_name = 'formats'
  LEFT JOIN pos p4 ON p4.sheet_id = ds.sheet_id AND p4.column_name = 'size'
  LEFT JOIN pos p5 ON p5.sheet_id = ds.sheet_id AND p5.column_name = 'start_date'
  LEFT JOIN pos p6 ON p6.sheet_id = ds.sheet_id AND p6.column_name = 'end_date'
  LEFT JOIN pos a1 ON a1.sheet_id = ds.sheet_id AND a1.column_name = 'creative_' || ds.slot || '_name'
  LEFT JOIN pos a2 ON a2.sheet_id = ds.sheet_id AND a2.column_name = 'creative_' || ds.slot || '_asset_link'
  LEFT JOIN pos a3 ON a3.sheet_id = ds.sheet_id AND a3.column_name = 'creative_' || ds.slot || '_edo_tag'
  LEFT JOIN pos a4 ON a4.sheet_id = ds.sheet_id AND a4.column_name = 'creative_' || ds.slot || '_disqo_tag'
  LEFT JOIN pos a5 ON a5.sheet_id = ds.sheet_id AND a5.column_name = 'creative_' || ds.slot || '_video_amp_tag'
  LEFT JOIN pos a6 ON a6.sheet_id = ds.sheet_id AND a6.column_name = 'creative_' || ds.slot || '_3p_or_1p_tag'
  LEFT JOIN pos a7 ON a7.sheet_id = ds.sheet_id AND a7.column_name = 'creative_' || ds.slot || '_url'
), slots AS (
  SELECT * FROM wide
  WHERE coalesce(name, asset_link, edo_tag, disqo_tag, video_amp_tag, "3p_or_1p_tag", url) IS NOT NULL
), std AS (
  SELECT *,
         regexp_replace(array_to_string(list_transform(regexp_extract_all(name, '[\p{L}\p{Nd}]+'),
                                                       lambda w: upper(w[1]) || lower(w[2:])), ''),
                        '[^A-Za-z0-9]', '', 'g') AS creative_name_clean
  FROM slots
), tags AS (
  SELECT *,
         CASE WHEN regexp_matches(url, '-(\d+)&utm_term') THEN regexp_extract(url, '-(\d+)&utm_term', 1) END AS id,
         CASE WHEN regexp_matches(url, 'utm_source=(.*?)&') THEN regexp_extract(url, 'utm_source=(.*?)&', 1) END
           AS utm_source,
         CASE WHEN regexp_matches(url, 'utm_medium=(.*?)&') THEN regexp_extract(url, 'utm_medium=(.*?)&', 1) END
           AS utm_medium,
         CASE WHEN regexp_matches(url, 'utm_campaign=(.*?)&') THEN regexp_extract(url, 'utm_campaign=(.*?)&', 1) END
           AS utm_campaign,
         CASE WHEN regexp_matches(url, 'utm_content=(.*?)&') THEN regexp_extract(url, 'utm_content=(.*?)&', 1) END
           AS utm_content,
         CASE WHEN regexp_matches(url, 'utm_term=(.*)') THEN regexp_extract(url, 'utm_term=(.*)', 1) END AS utm_term
  FROM std
), utm AS (
  SELECT *,
         lower(replace(CASE WHEN regexp_matches(creative_name_clean, '^(?:\d+_)?([^_]+.*?)(?:_\d+x\d+.*)?$')
                            THEN regexp_extract(creative_name_clean, '^(?:\d+_)?([^_]+.*?)(?:_\d+x\d+.*)?$', 1) END,
                       ' ', '')) AS cleaned_creative_name
  FROM tags
)
"""

SHEET_HEADERS = SHEET_CTE + "SELECT sheet_id, row_no, header, cells FROM dat"

SHEET_SLOT_COLUMNS = SHEET_CTE + "SELECT sheet_id, position, raw_name, column_name, slot, attribute FROM cols"

SHEET_CREATIVE_SLOTS = SHEET_CTE + """
SELECT sheet_id, row_no, line_item, tag_placement, formats, size, start_date, end_date, creative_num, name,
       asset_link, edo_tag, disqo_tag, video_amp_tag, "3p_or_1p_tag", url
FROM slots
"""

STANDARDIZED_CREATIVES = SHEET_CTE + "SELECT sheet_id, row_no, creative_num, name, creative_name_clean FROM std"

SHEET_URL_UTMS = SHEET_CTE + """
SELECT sheet_id, row_no, creative_num, url, id, utm_source, utm_medium, utm_campaign, utm_content, utm_term FROM tags
"""

SHEET_UTM_TABLE = SHEET_CTE + """
SELECT sheet_id, row_no, creative_num, line_item AS package_name, tag_placement AS placement, formats, size,
       start_date, end_date, creative_name_clean AS creative_name, cleaned_creative_name, url, id, utm_source,
       utm_medium, utm_campaign, utm_content, utm_term
FROM utm
"""

_DSP_STAGED = STAGED_DSP_DELIVERY.replace(
    "SELECT date, campaign, placement, creative_name, impressions, media_cost,",
    "SELECT date, campaign, package_roadblock, placement, creative_name, impressions, media_cost, clicks,", 1)

DSP_DELIVERY_WITH_UTMS = SHEET_CTE + """
, dsp AS (""" + _DSP_STAGED + """),
u AS (
  SELECT creative_name_clean AS creative__utms, line_item AS package__utms, tag_placement AS placement__utms,
         id AS pl_id__utm, utm_source, utm_medium, utm_campaign, utm_term, utm_content,
         lower(tag_placement) || ' || ' || cleaned_creative_name AS utm_key
  FROM utm
)
SELECT d.date, d.campaign, d.placement, d.creative_name, d.impressions, d.del_key, u.creative__utms, u.package__utms,
       u.placement__utms, u.pl_id__utm, u.utm_source, u.utm_medium, u.utm_campaign, u.utm_term, u.utm_content,
       u.utm_key
FROM dsp d LEFT JOIN u ON d.del_key = u.utm_key
WHERE d.campaign IS NOT NULL AND d.campaign NOT LIKE '%GE%' AND d.campaign NOT LIKE 'Ritual%'
"""

_STRICT_RAW = (
    "lower(regexp_replace(regexp_replace(lower(replace(CASE WHEN regexp_matches(name, "
    r"'^(?:\d+_)?([^_]+.*?)(?:_\d+x\d+.*)?$') THEN regexp_extract(name, '^(?:\d+_)?([^_]+.*?)(?:_\d+x\d+.*)?$', 1) "
    "END, ' ', '')), '^peacock_|_peacock$', '', 'g'), '[^a-zA-Z0-9]', '', 'g'))"
)

DSP_DELIVERY_WITH_UTMS_SYMMETRIC = SHEET_CTE + """
, dsp AS (""" + _DSP_STAGED + """),
u AS (
  SELECT utm_source, utm_medium, utm_campaign, utm_term, utm_content,
         lower(tag_placement) || ' || ' || """ + _STRICT_RAW + """ AS utm_key
  FROM utm
)
SELECT d.date, d.campaign, d.placement, d.creative_name, d.impressions, d.del_key, u.utm_source, u.utm_medium,
       u.utm_campaign, u.utm_term, u.utm_content, u.utm_key
FROM dsp d LEFT JOIN u ON d.del_key = u.utm_key
WHERE d.campaign IS NOT NULL AND d.campaign NOT LIKE '%GE%' AND d.campaign NOT LIKE 'Ritual%'
"""
