"""Column-level transformations that need no joins or shuffles.

Larger expressions are written as SQL strings and take column names. Building them with the
Column API would cost hundreds of JVM round trips each, in every plan and micro-batch.
"""
