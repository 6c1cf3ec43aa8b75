"""Column expressions shared by the operators: vector arithmetic, kernels, seeded draws."""

from blockweave.functions.vectors import all_finite, permute, truncate_to_int
from blockweave.functions.kernels import (
    coded_temperature,
    documented_temperature,
)
from blockweave.functions.seeds import seeded_uniform_int

__all__ = [
    "all_finite",
    "permute",
    "truncate_to_int",
    "coded_temperature",
    "documented_temperature",
    "seeded_uniform_int",
]
