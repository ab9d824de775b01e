-- Each activity with a score once.
SELECT DISTINCT * FROM activities WHERE score IS NOT NULL
