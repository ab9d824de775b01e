-- uses: past_versions
SELECT * FROM past_versions
