"""Analysis and generation jobs: each takes DataFrames and returns a lazy DataFrame.

Functions named ``run_<job>(spark, root)`` load the tables a job reads from a
dataset root and run it end to end.
"""
