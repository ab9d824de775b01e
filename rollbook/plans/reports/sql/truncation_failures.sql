-- uses: tallied
SELECT sheet_id, student_id, course_id, exact_points, points AS cut_points
FROM tallied LEFT JOIN enrolments USING (enrolment_id) WHERE exact_points >= 61 AND points < 61
