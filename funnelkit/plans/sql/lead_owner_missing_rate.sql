SELECT CAST(count(*) AS BIGINT) AS leads,
       CAST(count(*) FILTER (WHERE coalesce(lead_owner, '') = '') AS BIGINT) AS without_owner,
       CAST(count(*) FILTER (WHERE coalesce(lead_email, '') = '') AS BIGINT) AS without_email,
       count(*) FILTER (WHERE coalesce(lead_owner, '') = '') / nullif(count(*), 0) AS owner_missing_share,
       count(*) FILTER (WHERE coalesce(lead_email, '') = '') / nullif(count(*), 0) AS email_missing_share
FROM stored_leads
