"""Column expressions shared by the operators: seeded hashing and vector math."""

from rankfold.functions.hashing import DEFAULT_SEED, hashed_vector, uniform
from rankfold.functions.vectors import all_finite, dot, scale, squared_norm

__all__ = ["DEFAULT_SEED", "all_finite", "dot", "hashed_vector", "scale", "squared_norm", "uniform"]
