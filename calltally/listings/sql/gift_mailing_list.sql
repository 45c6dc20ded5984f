WITH addresses AS (
    SELECT trim(address, ' ') AS address, count(DISTINCT id) AS presents
    FROM employee_sales
    WHERE address IS NOT NULL AND id IN (SELECT id FROM employee_calls WHERE area = 'Marketing')
    GROUP BY 1
), split AS (
    SELECT *, list_transform(string_split(address, ','), lambda piece: trim(piece, ' ')) AS pieces
    FROM addresses
), located AS (
    SELECT *, list_position(list_transform(pieces, lambda p: regexp_full_match(p, '[0-9]{4} *[A-Za-z]{2}')), true) AS n
    FROM split
)
SELECT address, pieces[n - 1] AS street, left(pieces[n], 4) || ' ' || upper(right(pieces[n], 2)) AS postcode,
       pieces[n + 1] AS place, presents
FROM located
