"""Domain constants. Every job takes them as parameters with these defaults."""

from __future__ import annotations

# The city whose listings are cleaned of bad districts and modelled.
MODEL_CITY = "bj"

# Reference year for building age.
REFERENCE_YEAR = 2024

# The valid districts of the modelled city (the whitelist used by district repair).
DISTRICT_WHITELIST = (
    "泓鸿", "岫璟", "泓珑", "榆湘", "泓桦", "瑜溪", "槐澄", "璟朗", "苇柏",
    "鸿松", "霁榆", "松晴", "瑜瑜", "青云", "桦岫", "晴桐", "蔚桐",
)

# Floor bands, lowest first; a band's ordinal is its index divided by 5.
FLOOR_ORDER = ("地下室", "底层", "低楼层", "中楼层", "高楼层", "顶层")
UNKNOWN = "未知"
# Catch-all value of districts that cannot be repaired and of unlisted renovations.
OTHER = "其他"
RARE_CATEGORY = "__other__"

# Renovation values kept as they are; anything else becomes 其他.
RENOVATIONS = ("精装", "简装", "毛坯")

# District suffixes, tried in this order; the first that leaves text is removed.
DISTRICT_SUFFIXES = ("新区", "区", "县", "市")

# Valid ranges of a clean listing row (inclusive).
UNIT_PRICE_MIN, UNIT_PRICE_MAX = 5_000.0, 250_000.0
AREA_MIN, AREA_MAX = 10.0, 800.0
ROOMS_MAX = 10

# Category vocabularies keep values seen at least this often.
VOCAB_MIN_COUNT = 30
# Smoothing weight of target encoding.
ENCODING_SMOOTHING = 20.0

# Out-of-time split defaults.
TIME_TRAIN_UNTIL = "2024-03-21"
TIME_TEST_FROM = "2024-04-04"
TIME_EXCLUDED_DATES = ("2024-09-26",)
TIME_MIN_TEST = 1000

# Groups smaller than this are left out of ranked district and business-area reports.
MIN_GROUP_ROWS = 30
# Snapshot dates with fewer listings are partial crawls.
MIN_SNAPSHOT_ROWS = 5000

# Request defaults.
DEFAULT_FLOOR_POS = "中楼层"
DEFAULT_DIR_MAIN = "南"
DEFAULT_RENOVATION = "简装"

# Feature lists of the price models.
NUMERIC_FEATURES = (
    "area_sqm", "rooms", "halls", "halls_per_room", "total_floors", "floor_ordinal",
    "building_age", "age_missing", "dir_south", "dir_north", "dir_east", "dir_west",
    "dir_count",
)
CATEGORICAL_CORE = ("district", "renovation")
CATEGORICAL_FULL = ("district", "bizcircle", "renovation")
ENCODED_FEATURES = ("te_community", "te_bizcircle")
ENCODED_COLUMNS = ("community", "bizcircle")
