-- uses: matrix=usable, target_gaps
SELECT * FROM target_gaps
