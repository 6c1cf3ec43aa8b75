"""Jobs built from the operators: scoring and reports, training, codebooks, profiling, end-to-end runs."""
