SELECT category, CAST(count(*) AS BIGINT) AS bookings, count(*) / sum(count(*)) OVER () AS share
FROM (
  SELECT CASE WHEN campaign_raw IS NULL THEN 'null'
              WHEN regexp_full_match(campaign_raw, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
                   AND list_bool_and(list_transform(string_split(campaign_raw, '.'), lambda x: CAST(x AS INTEGER) <= 255)) THEN 'ip_address'
              WHEN campaign_raw IN ('facebook_paid_ads', 'youtube_paid_ads', 'tiktok_paid_ads') THEN 'tracked_channel'
              ELSE 'other' END AS category
  FROM bookings
) GROUP BY category
