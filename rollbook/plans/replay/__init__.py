"""Batch replay of all inbox statements, with the same result as serial execution.

Whether a statement is accepted depends only on the stored tables and on the accepted statements
before it. The first pass therefore validates all statements at once against the stored tables. Each
later pass revalidates only those that read data which an earlier statement is now expected to have
changed, until none remain. Every pass resolves at least the earliest unresolved statement, so the
result exactly matches serial execution. The number of passes equals the length of the longest
dependency chain, in which each statement changes the outcome of the next, and does not grow with
the number of independent statements.
"""
