-- uses: mobile_last_seen
SELECT * FROM mobile_last_seen
WHERE submission_date = (SELECT min(submission_date_s3) FROM core_pings)
