"""Models trained on trip data: duration, user type, demand and station usage patterns."""

# MLlib requires an iteration limit. Use its maximum so only the convergence tolerance stops a fit.
UNBOUNDED_MAX_ITER = 2**31 - 1
