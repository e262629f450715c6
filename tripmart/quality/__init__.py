"""Data quality: reusable check types, check suites and the jobs that act on their results."""
