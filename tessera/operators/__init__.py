"""DataFrame-to-DataFrame jobs.  Each takes input tables as DataFrames and returns
the result (or the next version of a table) as a DataFrame; callers write it."""
