WITH labels (field, names) AS (
    VALUES
        ('region', ['North', 'South', 'East', 'West', 'Unknown']),
        ('payment_method', ['Card', 'Wallet', 'Cash', 'Unknown']),
        ('order_status', ['Completed', 'Cancelled', 'Returned']),
        ('currency', ['EUR'])
), matched AS (
    SELECT order_id, given.field, text, label, coalesce(label, text) AS standard
    FROM day_orders UNPIVOT INCLUDE NULLS (text FOR field IN (region, payment_method, order_status, currency)) AS given
    LEFT JOIN (SELECT field, unnest(names) AS label FROM labels) AS known
        ON given.field = known.field AND lower(trim(text, ' ')) = lower(label) AND strlen(text) = length(text)
)
SELECT
    order_id,
    max(standard) FILTER (field = 'region') AS region,
    max(standard) FILTER (field = 'payment_method') AS payment_method,
    max(standard) FILTER (field = 'order_status') AS order_status,
    max(standard) FILTER (field = 'currency') AS currency,
    count(*) FILTER (label <> text)::INT AS repaired,
    count(text) FILTER (label IS NULL)::INT AS unrecognized
FROM matched
GROUP BY order_id
