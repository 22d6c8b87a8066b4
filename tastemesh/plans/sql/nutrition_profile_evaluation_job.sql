-- uses: profiles=measured_nutrition_profiles, profile_errors_per_user
SELECT * FROM profile_errors_per_user
