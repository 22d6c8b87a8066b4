-- uses: profiles=rating_date_profiles, profile_errors_per_user
SELECT * FROM profile_errors_per_user
