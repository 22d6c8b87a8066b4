-- uses: matrix=counted, centred_errors
SELECT * FROM centred_errors
