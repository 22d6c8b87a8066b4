-- uses: matrix=usable, planes
SELECT * FROM planes WHERE plane < 20
