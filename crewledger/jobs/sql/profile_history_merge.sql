WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY freelancer_id ORDER BY active_start_time, system_key)
              - row_number() OVER (PARTITION BY freelancer_id, business_unit, worker_type, engagement_status,
                                                agreement_type, employed_by
                                   ORDER BY active_start_time, system_key) AS run
    FROM worker_profiles
    WHERE freelancer_id IS NOT NULL AND active_start_time IS NOT NULL
), periods AS (
    SELECT first(system_key ORDER BY active_start_time, system_key) AS system_key, freelancer_id, business_unit,
           worker_type, engagement_status, agreement_type, employed_by, min(active_start_time) AS valid_from,
           count(*) AS versions
    FROM runs
    GROUP BY freelancer_id, business_unit, worker_type, engagement_status, agreement_type, employed_by, run
)
SELECT * EXCLUDE (versions), lead(valid_from) OVER career AS valid_to, versions,
       (lead(valid_from) OVER career IS NULL)::INT AS is_current
FROM periods
WINDOW career AS (PARTITION BY freelancer_id ORDER BY valid_from, system_key)
