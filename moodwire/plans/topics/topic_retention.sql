WITH visits AS (
    SELECT DISTINCT topic, name, tweet_day FROM v_posts JOIN v_topic_hits USING (row_no)
    WHERE date IS NOT NULL AND name IS NOT NULL
), members AS (
    SELECT topic, name, min(tweet_day) AS cohort_day FROM visits GROUP BY ALL
), cohorts AS (
    SELECT topic, cohort_day, count(*) AS n_cohort FROM members GROUP BY ALL
)
SELECT topic, cohort_day, (tweet_day - cohort_day)::INTEGER AS days_after, n_cohort, count(*) AS n_active,
       count(*) / n_cohort AS retention
FROM visits JOIN members USING (topic, name) JOIN cohorts USING (topic, cohort_day)
GROUP BY topic, cohort_day, days_after, n_cohort
