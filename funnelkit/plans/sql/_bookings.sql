-- Processed bookings from booking_files and channel_map: one row per JSON-object document.
docs AS (
  SELECT source_file, body FROM booking_files
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
fields AS (
  SELECT source_file, body,
    body->>'$.payload.uri' AS uri,
    body->>'$.payload.scheduled_event.event_type' AS event_type_url,
    body->>'$.payload.tracking.utm_campaign' AS campaign,
    body->>'$.payload.tracking.utm_source' AS utm_source,
    CASE WHEN json_type(body, '$.payload.questions_and_answers') = 'ARRAY'
         THEN from_json(json_extract(body, '$.payload.questions_and_answers'), '[{"question":"VARCHAR","answer":"VARCHAR"}]')
    END AS qa
  FROM docs
),
ids AS (
  SELECT *,
    CASE WHEN uri IS NOT NULL AND uri <> '' THEN nullif(regexp_extract(regexp_extract(regexp_replace(uri, '^([A-Za-z][A-Za-z0-9+.\-]*:)?//[^/?#]*', ''), '^([^?#]*)', 1), '([^/]+)/*$', 1), '') END AS booking_id,
    CASE WHEN event_type_url IS NOT NULL AND event_type_url <> '' THEN nullif(regexp_extract(regexp_extract(regexp_replace(event_type_url, '^([A-Za-z][A-Za-z0-9+.\-]*:)?//[^/?#]*', ''), '^([^?#]*)', 1), '([^/]+)/*$', 1), '') END AS event_type_id,
    regexp_replace((list_filter(qa, lambda x: (lower(x.question) LIKE '%channel%' OR lower(x.question) LIKE '%source%')
        AND regexp_replace(x.answer, '^\s+|\s+$', '', 'g') IN ('facebook_paid_ads', 'youtube_paid_ads', 'tiktok_paid_ads')))[1].answer,
        '^\s+|\s+$', '', 'g') AS qa_channel
  FROM fields
),
bookings AS (
  SELECT
    i.booking_id,
    i.body->>'$.payload.name' AS invitee_name,
    i.body->>'$.payload.email' AS invitee_email,
    coalesce(m.channel,
      CASE WHEN i.campaign IN ('facebook_paid_ads', 'youtube_paid_ads', 'tiktok_paid_ads') THEN i.campaign END,
      CASE WHEN i.utm_source IN ('facebook_paid_ads', 'youtube_paid_ads', 'tiktok_paid_ads') THEN i.utm_source END,
      i.qa_channel) AS channel,
    i.campaign AS campaign_raw,
    i.event_type_url,
    i.event_type_id,
    CASE WHEN regexp_full_match(i.body->>'$.payload.created_at', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
         THEN timezone('UTC', try_cast(i.body->>'$.payload.created_at' AS TIMESTAMPTZ)) END AS booked_at,
    i.body->>'$.payload.scheduled_event.name' AS meeting_name,
    CASE WHEN regexp_full_match(i.body->>'$.payload.scheduled_event.start_time', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
         THEN timezone('UTC', try_cast(i.body->>'$.payload.scheduled_event.start_time' AS TIMESTAMPTZ)) END AS meeting_start_time,
    CASE WHEN regexp_full_match(i.body->>'$.payload.scheduled_event.end_time', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
         THEN timezone('UTC', try_cast(i.body->>'$.payload.scheduled_event.end_time' AS TIMESTAMPTZ)) END AS meeting_end_time,
    i.body->>'$.payload.scheduled_event.event_memberships[0].user_email' AS employee_email,
    i.body->>'$.payload.scheduled_event.event_memberships[0].user_name' AS employee_name,
    i.body->>'$.payload.timezone' AS timezone,
    i.body->>'$.payload.status' AS status,
    try_cast(i.body->>'$.payload.rescheduled' AS BOOLEAN) AS rescheduled,
    i.source_file
  FROM ids i LEFT JOIN channel_map m ON m.event_type_id = i.event_type_id
)
