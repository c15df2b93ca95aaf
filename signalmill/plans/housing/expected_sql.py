"""Independent DuckDB reference queries for the expected housing results."""

from itertools import product

_NUMERIC_COLUMNS = (
    "brokered_by",
    "price",
    "bed",
    "bath",
    "acre_lot",
    "street",
    "house_size",
)
_STRING_COLUMNS = ("status", "city", "state", "zip_code", "prev_sold_date")

_FINITE_EXPRESSIONS = ", ".join(
    f"if(isfinite({name}), {name}, NULL) AS {name}" for name in _NUMERIC_COLUMNS
)
_FINITE_LISTINGS = f"(SELECT * REPLACE ({_FINITE_EXPRESSIONS}) FROM property_listings)"
_IMPUTED_EXPRESSIONS = ", ".join(
    f"coalesce({name}, median({name}) OVER ()) AS {name}" for name in _NUMERIC_COLUMNS
)

CLEANED_LISTINGS = rf"""
WITH filled AS (SELECT * REPLACE ({_IMPUTED_EXPRESSIONS}) FROM {_FINITE_LISTINGS})
SELECT listing_id, try_cast(trunc(brokered_by) AS BIGINT) AS brokered_by, coalesce(status, 'Unknown') AS status,
    price, try_cast(trunc(bed) AS BIGINT) AS bed, bath, acre_lot, street,
    coalesce(city, 'Unknown') AS city, coalesce(state, 'Unknown') AS state,
    repeat('0', 5 - length(replace(zip_code, '.0', ''))) || replace(zip_code, '.0', '') AS zip_code, house_size,
    if(regexp_full_match(prev_sold_date, '\d{{4}}-\d\d-\d\d') AND prev_sold_date >= '0001',
       try_cast(prev_sold_date AS DATE), NULL) AS prev_sold_date
FROM filled
WHERE price BETWEEN (SELECT quantile_cont(price, 0.01) FROM filled)
                AND (SELECT quantile_cont(price, 0.99) FROM filled)"""

PROPERTY_FEATURES = f"""
SELECT listing_id, coalesce(bed, 0) + coalesce(bath, 0) AS total_rooms,
    if(house_size > 0, price / house_size, NULL) AS price_per_sqft,
    acre_lot * 43560 AS lot_sqft,
    if(lot_sqft > 0, house_size / lot_sqft, NULL) AS size_to_lot_ratio,
    if(bath > 0, bed / bath, NULL) AS bed_bath_ratio,
    prev_sold_date IS NOT NULL AS has_prev_sale,
    coalesce(house_size > median(house_size) OVER (), false) AS is_large_house,
    (dense_rank() OVER (ORDER BY state) - 1)::INT AS state_encoded,
    (dense_rank() OVER (ORDER BY city) - 1)::INT AS city_encoded,
    (dense_rank() OVER (ORDER BY status) - 1)::INT AS status_encoded,
    CASE WHEN price <= quantile_cont(price, 0.25) OVER () THEN 'low'
         WHEN price <= quantile_cont(price, 0.5) OVER () THEN 'medium'
         WHEN price <= quantile_cont(price, 0.75) OVER () THEN 'high' ELSE 'luxury' END AS price_category
FROM ({CLEANED_LISTINGS})"""

FEATURE_STATISTICS = f"""
SELECT coalesce(price_category, 'all') AS price_category, count(*) AS total_records,
    avg(price_per_sqft) AS avg_price_per_sqft, avg(total_rooms) AS avg_total_rooms,
    avg(bed_bath_ratio) AS avg_bed_bath_ratio,
    count(*) FILTER (has_prev_sale) AS with_prev_sale, count(*) FILTER (is_large_house) AS large_houses,
    count(*) FILTER (abs(total_rooms) >= 9999.95 OR abs(price_per_sqft) >= 99999999.995
        OR abs(lot_sqft) >= 99999999.995 OR abs(bed_bath_ratio) >= 999.995
        OR abs(size_to_lot_ratio) >= 9.99995) AS overflow_rows
FROM ({PROPERTY_FEATURES}) GROUP BY ROLLUP (price_category)"""

_COLUMN_COUNTS = " UNION ALL ".join(
    [f"""SELECT '{name}' AS column_name, 'string' AS data_type, count(*) AS row_count,
            count(*) - count({name}) AS missing_count, count(DISTINCT {name}) AS distinct_count
            FROM property_listings""" for name in _STRING_COLUMNS]
    + [
        f"""SELECT '{name}', 'double', count(*), count(*) FILTER ({name} IS NULL OR isnan({name})), NULL
            FROM property_listings"""
        for name in _NUMERIC_COLUMNS
    ]
)

COLUMN_PROFILE = f"""
SELECT column_name, data_type, row_count, missing_count, 100 * missing_count / nullif(row_count, 0) AS missing_pct,
    distinct_count,
    if(missing_count > 0, row_number() OVER (ORDER BY missing_count DESC, column_name), NULL)::INT AS missing_rank
FROM ({_COLUMN_COUNTS})"""

PRICE_HISTOGRAM = f"""
WITH points AS (
    SELECT *, min(x) OVER scale AS lo, max(x) OVER scale AS hi FROM (
        SELECT 'raw' AS price_scale, price AS x FROM {_FINITE_LISTINGS} WHERE price IS NOT NULL
        UNION ALL SELECT 'log1p', ln(1 + price) FROM {_FINITE_LISTINGS} WHERE price > -1)
    WINDOW scale AS (PARTITION BY price_scale))
SELECT price_scale, b::INT AS bin, lo + b * (hi - lo) / 30 AS bin_low, lo + (b + 1) * (hi - lo) / 30 AS bin_high,
    count(*) FILTER (b = if(hi = lo, 0, least(29, floor(30 * (x - lo) / (hi - lo))))) AS listing_count
FROM (SELECT *, unnest(range(30)) AS b FROM points) GROUP BY ALL"""

PRICE_BOX_PLOT = f"""
SELECT count(price) AS listing_count, min(q[1]) AS q1, min(q[2]) AS median_price, min(q[3]) AS q3,
    min(price) FILTER (price >= q[1] - reach) AS whisker_low, max(price) FILTER (price <= q[3] + reach) AS whisker_high,
    count(*) FILTER (price < q[1] - reach) AS outliers_low, count(*) FILTER (price > q[3] + reach) AS outliers_high
FROM (SELECT price, quantile_cont(price, [0.25, 0.5, 0.75]) OVER () AS q, 1.5 * (q[3] - q[1]) AS reach
      FROM {_FINITE_LISTINGS})"""

_PAIRWISE_CORRELATIONS = " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pair_count,
        if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
        FROM property_listings WHERE isfinite({a}) AND isfinite({b})"""
    for a, b in product(_NUMERIC_COLUMNS, repeat=2)
)

CORRELATIONS = f"""
SELECT *, if(column_a = 'price' AND correlation IS NOT NULL,
    row_number() OVER (PARTITION BY column_a ORDER BY correlation DESC NULLS LAST, column_b), NULL)::INT AS price_rank
FROM ({_PAIRWISE_CORRELATIONS})"""

MARKET_BREAKDOWN = f"""
SELECT 'state' AS breakdown, (row_number() OVER (ORDER BY count(*) DESC, state))::INT AS row_no, state,
       NULL::DOUBLE AS bed, count(*) AS listing_count, median(price) AS median_price
FROM {_FINITE_LISTINGS} WHERE state IS NOT NULL GROUP BY state QUALIFY row_no <= 20
UNION ALL
SELECT 'bed', (row_number() OVER (ORDER BY bed))::INT, NULL, bed, count(*), median(price)
FROM {_FINITE_LISTINGS} WHERE bed IS NOT NULL GROUP BY bed"""
