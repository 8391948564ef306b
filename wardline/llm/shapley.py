"""Compute Shapley values by constrained least squares (Charnes et al., 1988), using exact rational arithmetic.

A *coalition* is a set of players, encoded as a bitmask. The Shapley values form the additive game that
best approximates the actual game, with each coalition weighted by the Shapley kernel, subject to the
efficiency constraint that they sum to the payoff of the grand coalition.
"""

from __future__ import annotations

from fractions import Fraction
from math import comb


def kernel_weight(num_players: int, coalition: int) -> Fraction:
    """Return the Shapley kernel weight, or zero for the empty and grand coalitions, which the constraint fits exactly."""
    size = coalition.bit_count()
    if size in (0, num_players):
        return Fraction(0)
    return Fraction(
        num_players - 1, comb(num_players, size) * size * (num_players - size)
    )


def _solve_linear_system(
    matrix: list[list[Fraction]], rhs: list[list[Fraction]]
) -> list[list[Fraction]]:
    """Solve a linear system with multiple right-hand sides by Gauss-Jordan elimination."""
    rows = [
        [Fraction(value) for value in left + right] for left, right in zip(matrix, rhs)
    ]
    for column in range(len(rows)):
        pivot = rows.pop(
            next(
                row_idx for row_idx in range(column, len(rows)) if rows[row_idx][column]
            )
        )
        pivot = [value / pivot[column] for value in pivot]
        rows = [
            [
                value - row[column] * pivot_value
                for value, pivot_value in zip(row, pivot)
            ]
            for row in rows
        ]
        rows.insert(column, pivot)
    return [row[len(rows) :] for row in rows]


def shapley_coefficients(num_players: int) -> list[list[Fraction]]:
    """Return coefficients expressing each player's Shapley value as a linear combination of coalition payoffs.

    The normal equations, bordered by the constraint, have the same matrix in every game, and their
    right-hand side is linear in the payoffs. Solving them once per coalition therefore solves all games.
    """
    coalitions = range(2**num_players)
    weights = [
        [
            kernel_weight(num_players, coalition) * (coalition >> player & 1)
            for coalition in coalitions
        ]
        for player in range(num_players)
    ]
    normal_matrix = [
        [
            sum(
                player_weights[coalition]
                for coalition in coalitions
                if coalition >> other & 1
            )
            for other in range(num_players)
        ]
        for player_weights in weights
    ]
    bordered_matrix = [*[[*row, 1] for row in normal_matrix], [*[1] * num_players, 0]]
    efficiency_rhs = [int(coalition == coalitions[-1]) for coalition in coalitions]
    return _solve_linear_system(bordered_matrix, [*weights, efficiency_rhs])[
        :num_players
    ]
