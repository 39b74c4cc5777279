WITH ${items},
votes AS (
    SELECT specification, count(*) AS size, median(total) AS vote
    FROM items WHERE specification IS NOT NULL GROUP BY specification, study_id
)
SELECT specification, sum(size)::BIGINT AS row_count, count(*) AS study_count,
    median(vote) AS consensus_total, min(vote) AS lowest_vote, max(vote) AS highest_vote,
    mad(vote) AS spread
FROM votes GROUP BY specification
