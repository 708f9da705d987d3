"""Iterative and machine learning models. Unlike most operators, these run Spark jobs eagerly."""
