"""DataFrame transformations for cleaning, profiling, ordering, splitting, text processing and evaluation."""
