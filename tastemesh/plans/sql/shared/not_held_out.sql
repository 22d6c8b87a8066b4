-- uses: held_out
SELECT * FROM counted ANTI JOIN held_out USING (user_id, recipe_id)
