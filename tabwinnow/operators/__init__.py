"""DataFrame transformations used to build the jobs.

Inputs and outputs are wide tables, but intermediate rows are *packed*: their features are stored in one array column.
A query plan over packed rows is the same size for 8 features as for 631, which keeps planning fast and the
generated code small enough for the JVM to compile.
"""
