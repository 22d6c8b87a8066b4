-- uses: raw_counted
SELECT * FROM raw_counted
