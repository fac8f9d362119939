"""Column expressions shared by the jobs: session ids, checkout progress, money, text folding."""
