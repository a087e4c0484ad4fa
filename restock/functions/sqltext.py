"""Pieces of DuckDB SQL text for the oracle queries the tests compare against.

DuckDB divides decimals in floating point, so exact rounding of a ratio is written
with integer arithmetic here: round(n / d) half away from zero is
sign(n) * sign(d) * ((2|n| + |d|) // (2|d|)).
"""

from __future__ import annotations


def round_ratio(num_int: str, den_int: str, digits: int) -> str:
    """SQL for num/den rounded half away from zero to ``digits``, as a double.

    Both arguments must be exact integer expressions (HUGEINT).
    """
    scale = 10**digits
    n = f"(({num_int})::HUGEINT * {scale})"
    d = f"(({den_int})::HUGEINT)"
    q = f"(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))))"
    return f"(CASE WHEN {d} = 0 THEN NULL ELSE {q}::DOUBLE / {scale} END)"


def scaled(expr: str, scale: int) -> str:
    """An exact decimal expression with ``scale`` fraction digits as an integer."""
    return f"(({expr}) * {10**scale})::HUGEINT"
