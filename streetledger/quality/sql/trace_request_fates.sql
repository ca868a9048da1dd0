WITH
kept AS ({{process_recent_requests}}),
stand_ins AS (
    SELECT staged.sr_number, min(kept.sr_number) AS stand_in
    FROM ({{stage_requests}}) AS staged JOIN kept
        ON (staged.latitude, staged.longitude, staged.created_date, staged.sr_category, staged.sr_subcategory)
        IS NOT DISTINCT FROM (kept.latitude, kept.longitude, kept.created_date, kept.sr_category, kept.sr_subcategory)
        AND staged.sr_type = kept.sr_type AND (staged.completion_days IS NULL) = (kept.status = 'Open')
    GROUP BY ALL
),
stops AS (
    SELECT sr_number, max(CASE
        WHEN sr_type = 'Aircraft Noise Complaint' THEN '1 excluded_type'
        WHEN (sr_type IN (SELECT sr_type FROM sr_categories)) IS NOT TRUE THEN '2 unlisted_type'
        WHEN latitude IS NULL AND longitude IS NULL THEN '3 no_coordinates'
        WHEN (status IN ('Open', 'Completed')) IS NOT TRUE THEN '4 other_status'
        WHEN community_area IS NULL THEN '5 no_area'
        ELSE '6 collapsed'
    END)[3:] AS furthest, sr_number IN (SELECT sr_number FROM kept) AS is_kept
    FROM requests_raw GROUP BY sr_number
)
SELECT sr_number, if(is_kept, 'kept', furthest) AS fate, if(is_kept, sr_number, stand_in) AS kept_as
FROM stops LEFT JOIN stand_ins USING (sr_number)
