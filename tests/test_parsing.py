"""Field parsers on literal cases, including full-width digits and ideographic spaces."""

from __future__ import annotations

import re

from dwelling.functions.parsing import with_parsed_fields
from dwelling.plans.cleaning import clean_snapshots

COLS = "hourseType string, level string, direction string, buildTime string, area string, fitment string"


def parse(spark, **values):
    row = {k: None for k in ("hourseType", "level", "direction", "buildTime", "area", "fitment")}
    row.update(values)
    df = spark.createDataFrame([tuple(row[k] for k in row)], COLS)
    return with_parsed_fields(df).first()


def test_layout(spark):
    cases = {"5室2厅1厨3卫": (5, 2), "7室": (7, 0), "２室１厅": (2, 1), "12室3厅": (12, 3), "1厅": (None, None),
             "商铺": (None, None), "": (None, None), None: (None, None)}
    for text, expected in cases.items():
        r = parse(spark, hourseType=text)
        assert (r.rooms, r.halls) == expected, text


def test_level(spark):
    cases = {
        "顶层(共9层)": ("顶层", 9), "底层 (22层)": ("底层", 22), "中楼层共８层": ("中楼层", 8), "高楼层（共40层": ("高楼层", 40),
        "中楼层/共28层": ("未知", 28), "阁楼(共5层)": ("未知", 5), "11层": ("未知", 11), "底层((共7层)": ("未知", 7),
        "　底层": ("底层", None), "3至4层复式": ("未知", 3), "未标明": ("未知", None), "": ("未知", None), None: ("未知", None),
    }
    for text, expected in cases.items():
        r = parse(spark, level=text)
        assert (r.floor_pos, r.total_floors) == expected, text
    assert parse(spark, level="地下室").floor_ordinal == 0.0
    assert parse(spark, level="高楼层(共9层)").floor_ordinal == 0.8
    assert parse(spark, level="6层").floor_ordinal == 0.5


def test_direction(spark):
    r = parse(spark, direction="朝西北 西")
    assert (r.dir_main, r.dir_south, r.dir_north, r.dir_east, r.dir_west, r.dir_count) == ("西", 0, 1, 0, 1, 2)
    r = parse(spark, direction="北 东 南 西")
    assert (r.dir_main, r.dir_count) == ("北", 4)
    for text in (None, "", "　", "不详"):
        r = parse(spark, direction=text)
        assert (r.dir_main, r.dir_count) == ("未知", 0), text


def test_build_year(spark):
    cases = {"2005年建": 2005, "板楼": None, "１９７８年": None, "1750年建": None, "2005年建板楼": 2005,
             "暂无数据": None, None: None}
    for text, expected in cases.items():
        assert parse(spark, buildTime=text).build_year == expected, text


def test_district(spark):
    cases = {"朝阳区": "朝阳", "通州": "通州", " 泓鸿区　": "泓鸿", "泓珑新区": "泓珑", "区": "区",
             "": None, None: None, "新区": "新", "顺义县": "顺义"}
    for text, expected in cases.items():
        assert parse(spark, area=text).district == expected, text


def test_renovation(spark):
    cases = {" 精装 ": "精装", "精装修": "其他", None: "其他", "毛坯": "毛坯", "其他": "其他"}
    for text, expected in cases.items():
        assert parse(spark, fitment=text).renovation == expected, text


def test_cleaning_compiles_to_methods_that_java_optimises(spark, sf_tiny, capsys):
    """Java leaves methods of over 8000 bytes to its interpreter, which made cleaning several times slower."""
    rows = spark.read.parquet(f"{sf_tiny}/snapshot_rows.parquet")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        clean_snapshots(rows).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000, sizes
