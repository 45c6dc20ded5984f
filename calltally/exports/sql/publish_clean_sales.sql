WITH spellings AS (
    SELECT country, first(country) OVER (PARTITION BY lower(trim(country, ' ')) ORDER BY count(*) DESC, country) AS usual
    FROM call_sales
    GROUP BY country
), countries AS (
    SELECT country, coalesce((
        SELECT min(other.usual)
        FROM spellings other
        WHERE length(trim(own.country, ' ')) IN (2, 3) AND length(trim(other.usual, ' ')) > 3
          AND starts_with(lower(trim(other.usual, ' ')), lower(trim(own.country, ' ')))
        HAVING count(DISTINCT other.usual) = 1
    ), usual) AS usual
    FROM spellings own
), products AS (
    SELECT product_sold,
           first(product_sold) OVER (PARTITION BY lower(trim(product_sold, ' ')) ORDER BY count(*) DESC, product_sold)
               AS usual
    FROM call_sales
    GROUP BY product_sold
)
SELECT sale_id, caller_id, company, countries.usual AS country, products.usual AS product_sold,
       TRY_CAST(regexp_extract(quantity, '^ *[+-]?[0-9]{1,9} *$') AS BIGINT) AS quantity,
       TRY_CAST(regexp_extract(age, '^ *[+-]?[0-9]{1,9} *$') AS INTEGER) AS age,
       make_timestamp(epoch_us(sold_at)) AS sold_at, make_timestamp(epoch_us(received_at)) AS received_at,
       strftime(make_timestamp(epoch_us(sold_at)), '%Y%m')::INTEGER AS sale_month
FROM call_sales LEFT JOIN countries USING (country) LEFT JOIN products USING (product_sold)
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY call_sales.received_at DESC) = 1
