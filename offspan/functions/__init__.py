"""Column expressions and the vectorized kernels used by their Arrow UDFs."""
