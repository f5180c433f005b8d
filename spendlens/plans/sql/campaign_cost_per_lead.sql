-- Lifetime Meta leads, spend and cost per lead per client campaign.
WITH g AS (
  SELECT cgid, campaign_name,
         CAST(sum(subscribe_survey_meta_ghl + subscribe_form_meta_ghl + subscribe_chat_fbfunnel_ghl) AS BIGINT) AS leads,
         CAST(sum(CAST(total_spend AS DECIMAL(20, 2))) AS DOUBLE) AS spend,
         min(report_date) AS first_date, max(report_date) AS last_date
  FROM meta_spend_leads WHERE cgid IS NOT NULL GROUP BY ALL
)
SELECT cgid, campaign_name, leads, spend, CASE WHEN leads > 0 THEN round_even(spend / leads, 2) ELSE 0 END AS cpl,
       first_date, last_date
FROM g
