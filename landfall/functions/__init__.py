"""Column-level functions: decoders, calendar fields, geometry, code lists.

All are native Spark expressions, so they stay inside whole-stage codegen.
"""
