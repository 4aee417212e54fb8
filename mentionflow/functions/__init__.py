"""Column expressions shared by batch and streaming jobs.

Everything here returns a `Column` built from native Spark functions, so it
stays inside whole-stage code generation and works on streaming frames too.
"""
