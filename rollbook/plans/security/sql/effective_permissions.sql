-- uses: rights
SELECT * FROM rights
