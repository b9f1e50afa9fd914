"""Trafficking sheets to UTM rows, creative keys and UTM extraction."""

from __future__ import annotations

from pyspark.sql import functions as F

from adledger.functions.text import light_creative_key, strict_creative_key, title_clean
from adledger.operators import utm
from adledger.sources import sheets
from builders import frame

HEADER = ["Property", "Line Item", "Tag Placement", "Formats", "Size", "Start Date", "End Date",
          "Creative 1 Name", "CREATIVE 1 URL", "creative_2_Name", "Creative 2 URL"]


def sheet_rows(spark):
    # Made-up sheets: "s1" has title rows, a header, an instruction row and data; "s2" has no header.
    rows = [
        ("s1", 1, ["Media plan Q3"]),
        ("s1", 2, [None]),
        ("s1", 3, HEADER),
        ("s1", 4, ["instructions"]),
        ("s1", 5, ["P", "LI-1", "Tag A", "video", "300x250", "1/1", "2/1", " big deal ",
                   "https://x.test/a-123&utm_term=t1?utm_source=s&utm_medium=m&utm_campaign=c&utm_content=k"]),
        ("s1", 6, ["P", "LI-2", "Tag B", "video", "728x90", "1/1", "2/1", None, None, None,
                   "https://x.test/?utm_term=a&utm_source=b"]),
        ("s1", 7, ["P", "LI-3"]),
        ("s2", 1, ["no header here"]),
    ]
    return spark.createDataFrame(rows, "sheet_id string, row_no int, cells array<string>")


def test_header_promotion_and_rejects(spark):
    data, rejected = sheets.promote_header(sheet_rows(spark))
    assert sorted(r["row_no"] for r in data.collect()) == [5, 6, 7]
    assert [(r["sheet_id"], r["reason"]) for r in rejected.collect()] == [("s2", "no header")]


def test_slot_columns_and_unpivot(spark):
    rows = sheet_rows(spark)
    headers = sheets.find_headers(rows)
    cols = {r["position"]: r for r in utm.slot_columns(headers).collect()}
    assert cols[9]["column_name"] == "creative_1_url" and cols[9]["slot"] == 1
    assert cols[10]["column_name"] == "creative_2_name" and cols[2]["column_name"] == "line_item"
    data, _ = sheets.promote_header(rows, headers=headers)
    slots = {(r["row_no"], r["creative_num"]): r for r in utm.unpivot_slots(data, utm.slot_columns(headers)).collect()}
    assert set(slots) == {(5, 1), (6, 2)}
    assert slots[(5, 1)]["name"] == " big deal " and slots[(6, 2)]["name"] is None
    assert slots[(5, 1)]["line_item"] == "LI-1"


def test_utm_extraction_edge_cases(spark):
    df = spark.createDataFrame(
        [("https://x.test/a-123&utm_term=t1?utm_source=s&utm_medium=m&",), ("?utm_term=a&utm_source=b",),
         ("?UTM_SOURCE=z&",), (None,)], "url string")
    out = utm.extract_utms(df).collect()
    assert out[0]["id"] == "123" and out[0]["utm_source"] == "s" and out[0]["utm_term"] == "t1?utm_source=s&utm_medium=m&"
    assert out[1]["utm_term"] == "a&utm_source=b" and out[1]["utm_source"] is None
    assert out[2]["utm_source"] is None and out[3]["id"] is None


def test_creative_keys(spark):
    df = spark.createDataFrame([(" big deal ",), ("Big-Deal",), ("Café Latte",), ("7_peacock_Big-Deal_728x90",),
                                ("!!!",), (None,)], "n string")
    got = df.select(title_clean(F.col("n")).alias("t"), strict_creative_key(F.col("n")).alias("s"),
                    light_creative_key(F.col("n")).alias("l")).collect()
    assert [r["t"] for r in got] == ["BigDeal", "BigDeal", "CafLatte", "7PeacockBigDeal728x90", "", None]
    assert got[3]["s"] == "bigdeal" and got[3]["l"] == "peacock_big-deal"


def test_staged_dsp_key_falls_back_to_raw_names(spark):
    master = frame(spark, "dsp_master", [
        {"placement": "Site CP_42", "creative_name": "7_peacock_Big-Deal_728x90"},
        {"placement": "Site", "creative_name": "_"},
    ])
    rows = utm.stage_dsp_delivery(master).collect()
    assert rows[0]["id"] == "42" and rows[0]["del_key"] == "site cp_42 || bigdeal"
    assert rows[1]["id"] is None and rows[1]["del_key"] == "Site || _"
