-- uses: matrix=counted, target_predictions
SELECT * FROM target_predictions
