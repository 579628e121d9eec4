"""Operators: DataFrame-in, DataFrame-out building blocks for statistics,
sampling, distributed matrices, model fitting, evaluation and tuning."""
