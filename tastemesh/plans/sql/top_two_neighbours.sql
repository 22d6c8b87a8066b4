-- uses: matrix=counted, two_nearest_rated
SELECT user_id, recipe_id, place, neighbour_id, if(abs(cosine) < 1e-9, 0, cosine) AS similarity, rating
FROM two_nearest_rated
