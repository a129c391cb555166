"""Column-level helpers shared by the operators: texts, metrics, ordering."""
