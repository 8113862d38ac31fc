-- Queue totals per campaign at 2026-02-16 10:00 UTC.
SELECT c.id AS campaign_id, count(q.id) AS total,
       count(q.id) FILTER (WHERE q.state = 'processed') AS processed,
       count(q.id) FILTER (WHERE q.state = 'queued') AS queued,
       count(q.id) FILTER (WHERE q.state = 'processing') AS processing,
       count(q.id) FILTER (WHERE q.state = 'failed') AS failed,
       count(q.id) FILTER (WHERE q.state = 'queued' AND (q.scheduled_for IS NULL OR q.scheduled_for <= TIMESTAMPTZ '2026-02-16 10:00:00+00')) AS due,
       count(q.id) FILTER (WHERE q.state = 'queued' AND q.scheduled_for > TIMESTAMPTZ '2026-02-16 10:00:00+00') AS future
FROM campaigns c LEFT JOIN queued_runs q ON q.campaign_id = c.id GROUP BY c.id
