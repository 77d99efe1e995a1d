-- The :k stores with the lowest revenue from day :start to day :end.
WITH weakest AS (
    SELECT ss_store_sk AS store_sk, sum(ss_net_paid) AS net_paid
    FROM IDENTIFIER(:sales)
    WHERE ss_sold_date_sk BETWEEN :start AND :end AND ss_store_sk IS NOT NULL
    GROUP BY store_sk
    ORDER BY net_paid NULLS FIRST, store_sk
    LIMIT :k
)
SELECT
    bigint(row_number() OVER (ORDER BY net_paid NULLS FIRST, store_sk)) AS place,
    'ss_store_sk_' || store_sk AS store,
    net_paid
FROM weakest
ORDER BY place
