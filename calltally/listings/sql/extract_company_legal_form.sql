SELECT sale_id, company,
       regexp_extract(company, '(^|[^A-Za-z])(B\.V\.|N\.V\.|S\.A\.|SARL|GmbH|AG|ApS|A/S|Ltd|PLC)([^A-Za-z]|$)', 2)
           AS legal_form
FROM call_sales
