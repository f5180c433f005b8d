-- Daily Meta spend per client key and campaign name.
SELECT cgid, date_spend, campaign_name, CAST(sum(CAST(total_spend AS DECIMAL(20, 2))) AS DOUBLE) AS total_spend
FROM meta_ads_daily
GROUP BY ALL
