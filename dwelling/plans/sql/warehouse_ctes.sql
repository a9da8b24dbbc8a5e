-- Warehouse layers in DuckDB SQL, written independently of the Spark plans and used
-- as reference results in tests. Placeholders: :city (modelled city), :whitelist.
typed_src AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(hhid_t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(trunc(TRY_CAST(hhid_t AS DOUBLE)) AS BIGINT) END AS hhid_n
    FROM (
        SELECT *,
            regexp_replace(hhid, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS hhid_t
        FROM snapshot_rows
    )
),
trimmed AS (
    SELECT *,
        regexp_replace(translate(level, '０１２３４５６７８９', '0123456789'), '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS lv,
        regexp_replace(area, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS ar,
        translate(hourseType, '０１２３４５６７８９', '0123456789') AS ht,
        coalesce(direction, '') AS dr,
        regexp_replace(unit_price, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS up_t,
        regexp_replace(total_price, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS tp_t,
        regexp_replace(hourseSize, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS hs_t
    FROM typed_src
),
parsed AS (
    SELECT *,
        regexp_extract(lv, '[0-9]+层[)）]?$') AS lv_storeys,
        regexp_replace(regexp_replace(left(lv, length(lv) - length(lv_storeys)), '共$', ''), '[(（]$', '') AS lv_before,
        lv_storeys <> '' AND NOT regexp_matches(lv_before, '[(（]') AS lv_ok,
        regexp_replace(lv_before, '^[\s\x{3000}]+|[\s\x{3000}]+$', '', 'g') AS lv_label,
        CASE WHEN regexp_extract(ht, '([0-9]+)室', 1) <> '' THEN TRY_CAST(regexp_extract(ht, '([0-9]+)室', 1) AS INTEGER) END AS rooms_p,
        CASE WHEN ends_with(ar, '新区') AND length(ar) > 2 THEN left(ar, length(ar) - 2)
             WHEN ends_with(ar, '区') AND length(ar) > 1 THEN left(ar, length(ar) - 1)
             WHEN ends_with(ar, '县') AND length(ar) > 1 THEN left(ar, length(ar) - 1)
             WHEN ends_with(ar, '市') AND length(ar) > 1 THEN left(ar, length(ar) - 1)
             ELSE ar END AS dist_p,
        CASE WHEN regexp_full_match(up_t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(up_t AS DOUBLE) END AS up_v,
        CASE WHEN regexp_full_match(tp_t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(tp_t AS DOUBLE) END AS tp_v,
        CASE WHEN regexp_full_match(hs_t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(hs_t AS DOUBLE) END AS hs_v
    FROM trimmed
),
all_typed AS (
    SELECT
        source_file,
        line_no,
        split_part(source_file, '__', 1) AS city,
        strptime(regexp_extract(source_file, '([0-9]{8})', 1), '%Y%m%d')::DATE AS snapshot_date,
        hhid_n AS hhid,
        nullif(dist_p, '') AS district,
        regexp_replace(position, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS bizcircle,
        regexp_replace(community, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS community,
        regexp_replace(title, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS title,
        CASE WHEN isfinite(tp_v) THEN tp_v END AS total_price_wan,
        CASE WHEN isfinite(up_v) THEN up_v END AS unit_price,
        rooms_p AS rooms,
        CASE WHEN rooms_p IS NOT NULL THEN coalesce(TRY_CAST(nullif(regexp_extract(ht, '([0-9]+)厅', 1), '') AS INTEGER), 0) END AS halls,
        CASE WHEN isfinite(hs_v) THEN hs_v END AS area_sqm,
        CASE WHEN lv_ok THEN (CASE WHEN lv_label IN ('地下室','底层','低楼层','中楼层','高楼层','顶层') THEN lv_label ELSE '未知' END)
             WHEN lv IN ('地下室','底层','低楼层','中楼层','高楼层','顶层') THEN lv
             ELSE '未知' END AS floor_pos,
        CASE WHEN lv_ok THEN TRY_CAST(regexp_extract(lv_storeys, '[0-9]+') AS INTEGER)
             WHEN lv IN ('地下室','底层','低楼层','中楼层','高楼层','顶层') THEN NULL
             ELSE TRY_CAST(nullif(regexp_extract(lv, '([0-9]+)', 1), '') AS INTEGER) END AS total_floors,
        CASE WHEN contains(dr, '南') THEN 1 ELSE 0 END AS dir_south,
        CASE WHEN contains(dr, '北') THEN 1 ELSE 0 END AS dir_north,
        CASE WHEN contains(dr, '东') THEN 1 ELSE 0 END AS dir_east,
        CASE WHEN contains(dr, '西') THEN 1 ELSE 0 END AS dir_west,
        coalesce(nullif(left(regexp_replace(dr, '[^东南西北]', '', 'g'), 1), ''), '未知') AS dir_main,
        CASE WHEN regexp_replace(fitment, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') IN ('精装', '简装', '毛坯')
             THEN regexp_replace(fitment, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')
             ELSE '其他' END AS renovation,
        TRY_CAST(nullif(regexp_extract(buildTime, '(1[89][0-9]{2}|20[0-2][0-9])', 1), '') AS INTEGER) AS build_year,
        coalesce(regexp_replace(tax, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS tax,
        regexp_replace(link, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS link
    FROM parsed
),
typed AS (
    SELECT * EXCLUDE (line_no) FROM all_typed WHERE hhid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_file, hhid ORDER BY line_no) = 1
),
clean AS (
    SELECT source_file, city, snapshot_date, hhid, district, bizcircle, community, title,
        total_price_wan, unit_price, rooms, halls, area_sqm, floor_pos,
        CASE floor_pos WHEN '地下室' THEN 0.0 WHEN '底层' THEN 0.2 WHEN '低楼层' THEN 0.4
             WHEN '中楼层' THEN 0.6 WHEN '高楼层' THEN 0.8 WHEN '顶层' THEN 1.0 ELSE 0.5 END AS floor_ordinal,
        total_floors, dir_main, dir_south, dir_north, dir_east, dir_west,
        dir_south + dir_north + dir_east + dir_west AS dir_count,
        renovation, build_year, tax, link
    FROM typed
    WHERE unit_price BETWEEN 5000 AND 250000
      AND area_sqm BETWEEN 10 AND 800
      AND rooms IS NOT NULL AND rooms <= 10
      AND district IS NOT NULL
      AND total_price_wan > 0
),
vote1 AS (
    SELECT bizcircle, district AS d1 FROM (
        SELECT bizcircle, district, count(*) AS n FROM clean
        WHERE city = :city AND district IN (:whitelist) AND bizcircle IS NOT NULL
        GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY bizcircle ORDER BY n DESC, district) = 1
),
step1 AS (
    SELECT c.*,
        CASE WHEN c.city = :city AND c.district NOT IN (:whitelist) AND v.d1 IS NOT NULL THEN v.d1 ELSE c.district END AS dist1,
        (c.city = :city AND c.district NOT IN (:whitelist) AND v.d1 IS NOT NULL) AS fixed1
    FROM clean c LEFT JOIN vote1 v ON c.bizcircle = v.bizcircle
),
vote2 AS (
    SELECT community, dist1 AS d2 FROM (
        SELECT community, dist1, count(*) AS n FROM step1
        WHERE city = :city AND dist1 IN (:whitelist) AND community IS NOT NULL
        GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY community ORDER BY n DESC, dist1) = 1
),
repaired AS (
    SELECT s.*,
        CASE WHEN s.city = :city AND s.dist1 NOT IN (:whitelist) AND v.d2 IS NOT NULL THEN 'by_community'
             WHEN s.city = :city AND s.dist1 NOT IN (:whitelist) THEN 'other'
             WHEN s.fixed1 THEN 'by_bizcircle' END AS stage,
        CASE WHEN s.city = :city AND s.dist1 NOT IN (:whitelist) THEN coalesce(v.d2, '其他') ELSE s.dist1 END AS new_district
    FROM step1 s LEFT JOIN vote2 v ON s.community = v.community
),
listings_all AS (
    SELECT source_file, city, snapshot_date, hhid, new_district AS district, bizcircle, community, title,
        total_price_wan, unit_price, rooms, halls, area_sqm, floor_pos, floor_ordinal, total_floors,
        dir_main, dir_south, dir_north, dir_east, dir_west, dir_count, renovation, build_year, tax, link
    FROM repaired
),
listings AS (
    SELECT * EXCLUDE (source_file, snapshot_date, rn) FROM (
        SELECT *,
            min(snapshot_date) OVER (PARTITION BY hhid) AS first_seen,
            max(snapshot_date) OVER (PARTITION BY hhid) AS last_seen,
            count(*) OVER (PARTITION BY hhid) AS n_snapshots,
            row_number() OVER (PARTITION BY hhid ORDER BY snapshot_date DESC, source_file DESC) AS rn
        FROM listings_all)
    WHERE rn = 1
),
dated AS (
    SELECT * FROM (
        SELECT hhid, city, district, bizcircle, community, snapshot_date, unit_price,
            dense_rank() OVER (PARTITION BY hhid ORDER BY snapshot_date DESC) AS dr,
            row_number() OVER (PARTITION BY hhid, snapshot_date ORDER BY source_file DESC) AS fr
        FROM listings_all)
    WHERE fr = 1 AND dr <= 2
),
price_change AS (
    SELECT l.hhid, l.city, l.district, l.bizcircle, l.community,
        p.snapshot_date AS prev_date, p.unit_price AS prev_price,
        l.snapshot_date AS last_date, l.unit_price AS last_price,
        round((l.unit_price - p.unit_price) * 100.0 / p.unit_price, 2) AS pct_change
    FROM dated l JOIN dated p ON l.hhid = p.hhid AND l.dr = 1 AND p.dr = 2
    WHERE l.unit_price <> p.unit_price
)
