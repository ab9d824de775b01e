-- uses: walks
SELECT course_id, if(circles, NULL, reached) AS first_course_id,
    if(circles, NULL, w.depth) AS depth, if(circles, NULL, total) AS chain_credits,
    circles AS endless
FROM walks w QUALIFY w.depth = max(w.depth) OVER (PARTITION BY course_id)
