WITH dated AS (
    SELECT
        brand, price_double,
        [run FOR run IN regexp_extract_all(yop, '\d+')
            IF length(run) = 4 AND run BETWEEN '1800' AND '2099'][1]::INTEGER AS made
    FROM priced
    WHERE price_double > 0
)
SELECT brand, count(*) AS listing_count, exp(regr_slope(ln(price_double), made)) AS yearly_factor
FROM dated
WHERE made IS NOT NULL
GROUP BY brand
HAVING count(DISTINCT made) > 1 AND count(DISTINCT price_double) > 1
