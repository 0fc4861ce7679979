"""Multiple imputation: sampling, chained equations, pooling and diagnostics."""
