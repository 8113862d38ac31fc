-- Typed run table: workflow's organization and promoted JSON fields.
SELECT r.id, w.organization_id, r.workflow_id, r.campaign_id, r.created_at,
       CAST(timezone('UTC', r.created_at) AS DATE) AS run_date,
       r.mode, r.call_type, r.state, r.is_completed,
       r.gathered_context ->> '$.call_disposition' AS disposition,
       r.gathered_context ->> '$.mapped_call_disposition' AS mapped_disposition,
       COALESCE(
         CASE WHEN json_type(r.cost_info, '$.call_duration_seconds') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN CAST(r.cost_info ->> '$.call_duration_seconds' AS DOUBLE)
              WHEN json_type(r.cost_info, '$.call_duration_seconds') = 'VARCHAR'
                   AND regexp_full_match(trim(r.cost_info ->> '$.call_duration_seconds'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                THEN CAST(trim(r.cost_info ->> '$.call_duration_seconds') AS DOUBLE) END,
         CASE WHEN json_type(r.usage_info, '$.call_duration_seconds') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN CAST(r.usage_info ->> '$.call_duration_seconds' AS DOUBLE) END) AS duration_seconds,
       CASE WHEN json_type(r.cost_info, '$.total_cost_usd') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN CAST(r.cost_info ->> '$.total_cost_usd' AS DOUBLE) END AS total_cost_usd,
       CASE WHEN json_type(r.cost_info, '$.credits') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN CAST(r.cost_info ->> '$.credits' AS DOUBLE) END AS credits,
       r.gathered_context ->> '$.call_id' AS call_id,
       COALESCE(CAST(json_extract(r.gathered_context, '$.call_tags') AS VARCHAR[]), []) AS call_tags
FROM runs r LEFT JOIN workflows w ON w.id = r.workflow_id
