-- uses: profiles=publication_date_profiles, profile_predictions
SELECT user_id, recipe_id, prediction, truth, abs_error FROM profile_predictions
