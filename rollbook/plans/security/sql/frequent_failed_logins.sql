-- uses: folded_log
SELECT principal, count(*) AS failures
FROM folded_log WHERE action = 'LOGIN_FAILED' AND principal IS NOT NULL
GROUP BY principal QUALIFY 100 * failures >= sum(failures) OVER ()
