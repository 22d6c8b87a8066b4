-- uses: ingredient_mentions
SELECT ingredient, count(*) OVER () AS vocabulary_size FROM (SELECT DISTINCT ingredient FROM ingredient_mentions)
