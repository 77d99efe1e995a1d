-- The :k stores with the highest revenue from day :start to day :end, with their floor space.
-- Sales are totalled before the join, so only one row per store meets the store table.
WITH revenue AS (
    SELECT ss_store_sk AS store_sk, sum(ss_net_paid) AS store_total
    FROM IDENTIFIER(:sales)
    WHERE ss_sold_date_sk BETWEEN :start AND :end
    GROUP BY store_sk
),
strongest AS (
    SELECT store_sk, s_floor_space AS floor_space, CAST(sum(store_total) AS DECIMAL(17, 2)) AS net_paid
    FROM revenue JOIN IDENTIFIER(:stores) ON s_store_sk = store_sk
    GROUP BY store_sk, floor_space
    ORDER BY net_paid DESC NULLS LAST, floor_space DESC NULLS LAST, store_sk
    LIMIT :k
)
SELECT
    bigint(row_number() OVER (ORDER BY net_paid DESC NULLS LAST, floor_space DESC NULLS LAST, store_sk)) AS place,
    store_sk,
    floor_space,
    net_paid
FROM strongest
ORDER BY place
