"""Column expressions and per-batch kernels shared by the operators."""
