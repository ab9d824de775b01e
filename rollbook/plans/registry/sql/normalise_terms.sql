SELECT enrolment_id, e.term AS old_term, upper(rtrim(e.term, ' ')) AS term FROM enrolments e
WHERE regexp_full_match(e.term, '[12][0-9](s[12] *|S[12] +)')
