"""DataFrame operators: cleaning, checks, profiling, variance, duplicates and estimates."""
