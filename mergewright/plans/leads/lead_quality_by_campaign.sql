-- Of the merged columns only the notes enter the score, through its activity part.
WITH scored AS (
    SELECT m.*, score - activity_points + if(
        activities_count > 0 OR json_array_length(CASE WHEN json_valid(notes) THEN notes END) > 0, 10, 0) AS score
    FROM ${merged_deals} m JOIN ${lead_quality_scores} USING (crm_id)
)
SELECT source_name, utm_source, count(*) AS deal_count,
       (((200 * sum(score) + count(*)) // (2 * count(*)))::BIGINT * 0.01)::DECIMAL(5, 2) AS avg_score,
       count(*) FILTER (status = 'won') AS won_count,
       coalesce(sum(amount) FILTER (status = 'won'), 0)::DECIMAL(25, 2) AS won_amount
FROM scored
GROUP BY source_name, utm_source
