-- Report text fields with quotes stripped and defaults applied.
SELECT id AS run_id,
       translate(CASE WHEN json_type(gathered_context, '$.mapped_call_disposition') IS NULL THEN 'UNKNOWN'
                      WHEN json_type(gathered_context, '$.mapped_call_disposition') = 'NULL' THEN 'null'
                      ELSE gathered_context ->> '$.mapped_call_disposition' END, '''"', '') AS disposition,
       translate(COALESCE(gathered_context ->> '$.customer_phone_number',
                          initial_context ->> '$.phone_number', ''), '''"', '') AS phone,
       translate(COALESCE(cost_info ->> '$.call_duration_seconds', '0'), '''"', '') AS duration
FROM runs
