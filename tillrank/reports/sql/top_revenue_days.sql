-- The :k days from :start to :end with the highest revenue including tax.
WITH best AS (
    SELECT ss_sold_date_sk AS sold_date_sk, sum(ss_net_paid_inc_tax) AS net_paid_inc_tax
    FROM IDENTIFIER(:sales)
    WHERE ss_sold_date_sk BETWEEN :start AND :end
    GROUP BY sold_date_sk
    ORDER BY net_paid_inc_tax DESC NULLS LAST, sold_date_sk
    LIMIT :k
)
SELECT
    bigint(row_number() OVER (ORDER BY net_paid_inc_tax DESC NULLS LAST, sold_date_sk)) AS place,
    'ss_sold_date_sk_' || sold_date_sk AS sold_date,
    net_paid_inc_tax
FROM best
ORDER BY place
