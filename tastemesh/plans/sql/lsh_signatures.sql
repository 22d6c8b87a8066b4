-- uses: matrix=counted, sides
SELECT recipe_id, plane, side AS signature_sign FROM sides WHERE plane < 20
