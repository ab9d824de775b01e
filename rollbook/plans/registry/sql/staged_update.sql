SELECT course_id, credits AS credits_before,
    if(kept BETWEEN 4 AND 6, kept + 1, kept)::SMALLINT AS credits_staged, kept::SMALLINT AS credits
FROM (SELECT *, if(credits BETWEEN 1 AND 3, credits + 1, credits) AS kept FROM courses)
