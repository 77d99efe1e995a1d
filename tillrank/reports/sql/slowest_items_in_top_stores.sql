-- The :m least-sold items in each of the :n stores that sold the most units from day :start to day :end.
-- The stores are chosen first, so item totals are shuffled for those stores only.
WITH sold AS (
    SELECT ss_store_sk AS store_sk, ss_item_sk AS item_sk, ss_quantity AS units
    FROM IDENTIFIER(:sales)
    WHERE ss_sold_date_sk BETWEEN :start AND :end
),
busiest AS (
    SELECT store_sk, sum(units) AS store_quantity
    FROM sold
    GROUP BY store_sk
    ORDER BY store_quantity DESC NULLS LAST, store_sk NULLS FIRST
    LIMIT :n
),
totals AS (
    SELECT store_sk, store_quantity, item_sk, sum(units) AS quantity
    FROM sold JOIN busiest USING (store_sk)
    GROUP BY store_sk, store_quantity, item_sk
),
-- Spark cuts a list of up to 1000 items in every task before it gathers a store. A longer list is first cut in
-- each of 256 lanes, so that no task sorts all items of a store.
lanes AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY store_sk, pmod(hash(item_sk), 256) ORDER BY quantity NULLS FIRST, item_sk NULLS FIRST
        ) AS lane_place
    FROM totals
),
contenders AS (
    SELECT * FROM totals WHERE :m <= 1000
    UNION ALL
    SELECT * EXCEPT (lane_place) FROM lanes WHERE :m > 1000 AND lane_place <= :m
),
items AS (
    SELECT *, row_number() OVER (PARTITION BY store_sk ORDER BY quantity NULLS FIRST, item_sk NULLS FIRST) AS item_place
    FROM contenders
)
SELECT
    bigint(row_number() OVER (ORDER BY store_quantity DESC NULLS LAST, store_sk, item_place)) AS place,
    'ss_store_sk_' || store_sk AS store,
    'ss_item_sk_' || item_sk AS item,
    quantity
FROM items
WHERE item_place <= :m
ORDER BY place
