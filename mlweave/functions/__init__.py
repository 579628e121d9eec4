"""Column-level building blocks: number validation, seeded draws keyed by a
row id, and distribution functions. All of them are Spark SQL expressions
(or, for special functions of a few aggregated scalars, vectorised pandas
UDFs) so they run inside whole-stage code generation."""
