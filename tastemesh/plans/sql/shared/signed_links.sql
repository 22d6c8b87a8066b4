-- uses: links, signatures
SELECT l.*, a.signature AS raw_a, b.signature AS raw_b, a.centred_signature AS centred_a,
    b.centred_signature AS centred_b
FROM links l JOIN signatures a ON a.recipe_id = l.recipe_id JOIN signatures b ON b.recipe_id = l.neighbour_id
