"""Ready-made jobs for a shop's database, each a function of a session and an extract's folder.

A job wires the operators to the shop's tables, writes to a scratch warehouse of its own and
returns its result. Where SQL can state that result, a constant beside the job does so in
DuckDB's dialect, and the tests compare the two.
"""
