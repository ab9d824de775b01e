"""The academic pipeline: admission, enrolment, scores, grades, approvals, credits, and the credit
requirements for the next enrolment."""
