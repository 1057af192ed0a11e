"""Column expressions shared by the jobs: clock times, money and text folding."""
