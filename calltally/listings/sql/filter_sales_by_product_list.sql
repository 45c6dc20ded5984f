SELECT sale_id, caller_id, company, country, product_sold, quantity, age,
       make_timestamp(epoch_us(sold_at)) AS sold_at, make_timestamp(epoch_us(received_at)) AS received_at
FROM call_sales
WHERE product_sold IN ('Headset', 'Café Corner', 'Cable Kit, Long', 'Fax Roll')
