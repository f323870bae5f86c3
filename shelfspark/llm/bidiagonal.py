"""Singular values and right singular vectors of a square matrix, computed by bidiagonalization.

The values come from dqds (Fernando and Parlett, "Accurate singular values and differential qd
algorithms", 1994) and the vectors from twisted factorizations (Dhillon and Parlett, "Orthogonal
eigenvectors and relative gaps", 2004). Neither forms the Gram matrix, so small singular values
retain their relative accuracy in the presence of large ones.
"""

import math
from typing import NamedTuple

import numpy as np

EPSILON = float(np.finfo(np.float64).eps)

# A shift must stay below the smallest eigenvalue. Try these fractions of an upper bound in order.
_SHIFT_FRACTIONS = (
    1 - 1e-6,
    0.99,
    0.9,
    *(0.5**exponent for exponent in range(1, 16)),
    0.0,
)


class Bidiagonal(NamedTuple):
    """An upper bidiagonal matrix ``B`` and a ``basis`` such that ``A = U @ B @ basis.T``."""

    diagonal: np.ndarray
    upper: np.ndarray
    basis: np.ndarray


def bidiagonalize(matrix: np.ndarray) -> Bidiagonal:
    """Reduce a square matrix to upper bidiagonal form using Householder reflections."""
    work = np.array(matrix, np.float64)
    basis = np.eye(len(matrix))
    for step in range(len(work) - 1):
        trailing = slice(step + 1, None)
        reflector = _householder_vector(work[step:, step])
        work[step:, step:] -= np.outer(2 * reflector, reflector @ work[step:, step:])
        reflector = _householder_vector(work[step, trailing])
        work[step:, trailing] -= np.outer(
            work[step:, trailing] @ reflector, 2 * reflector
        )
        basis[:, trailing] -= np.outer(basis[:, trailing] @ reflector, 2 * reflector)
    return Bidiagonal(work.diagonal().copy(), work.diagonal(1).copy(), basis)


def _householder_vector(vector: np.ndarray) -> np.ndarray:
    """Return the unit normal that reflects ``vector`` onto the first axis, or zero if aligned."""
    if not vector[1:].any():
        return np.zeros(len(vector))
    normal = vector / np.abs(vector).max()
    normal[0] += math.copysign(np.linalg.norm(normal), normal[0])
    return normal / np.linalg.norm(normal)


def singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Return a bidiagonal matrix's singular values, descending, to nearly full precision."""
    scale = _scale_factor(diagonal, upper)
    eigenvalues = []
    pending = [
        (((diagonal / scale) ** 2).tolist(), ((upper / scale) ** 2).tolist(), 0.0)
    ]
    while pending:
        q, e, total_shift = pending.pop()
        bound = min(q)
        while e and (k := _find_deflation_index(q, e, total_shift)) is None:
            bound = min(bound, _smallest_trailing_eigenvalue(q, e))
            for fraction in _SHIFT_FRACTIONS:
                if step := _dqds_step(q, e, fraction * bound):
                    total_shift += fraction * bound
                    q, e, bound = step
                    break
        if e:
            pending += [
                (q[: k + 1], e[:k], total_shift),
                (q[k + 1 :], e[k + 1 :], total_shift),
            ]
        else:
            eigenvalues.append(q[0] + total_shift)
    return scale * np.sqrt(sorted(eigenvalues, reverse=True))


def _dqds_step(q: list, e: list, shift: float) -> tuple[list, list, float] | None:
    """Return qd arrays with eigenvalues lowered by ``shift``, and an upper bound on the smallest.

    Return None if the shift is too large. Only the shift is subtracted, which avoids cancellation.
    """
    next_q, next_e = [], []
    min_pivot = pivot = q[0] - shift
    for off_diagonal, next_diagonal in zip(e, q[1:]):
        if pivot < 0:
            return None
        total = pivot + off_diagonal
        next_q.append(total)
        next_e.append(next_diagonal * (off_diagonal / total))
        pivot = next_diagonal * (pivot / total) - shift
        min_pivot = min(min_pivot, pivot)
    return None if pivot < 0 else ([*next_q, pivot], next_e, min_pivot)


def _find_deflation_index(q: list, e: list, total_shift: float) -> int | None:
    """Return the index of a negligible off-diagonal entry that splits the problem, if any."""
    if e[-1] <= EPSILON**2 * (total_shift + q[-1]):
        return len(e) - 1
    min_e = min(e)
    return e.index(min_e) if min_e <= EPSILON**2 * total_shift else None


def _smallest_trailing_eigenvalue(q: list, e: list) -> float:
    half_trace = (q[-2] + e[-1] + q[-1]) / 2
    ratio = (q[-2] / half_trace) * (q[-1] / half_trace)
    return half_trace * ratio / (1 + math.sqrt(max(1 - ratio, 0)))


def right_singular_vectors(
    diagonal: np.ndarray, upper: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return orthonormal columns for the largest positive singular ``values``, given descending.

    One twisted factorization yields each vector in linear time. Repeated values yield the same
    vector, so inverse iteration with a twisted factorization is used to find an orthogonal one.
    """
    scale = _scale_factor(diagonal, upper)
    diagonal, upper = diagonal / scale, upper / scale
    vectors = np.zeros((len(diagonal), len(values)))
    for i, eigenvalue in enumerate((values / scale) ** 2):
        basis = vectors[:, :i]
        vector = _orthogonalize(
            basis, _TwistedFactorization(diagonal, upper, eigenvalue).null_vector()
        )
        if np.linalg.norm(vector) < 0.9:
            # Perturb the shift so that all directions in the eigenspace are amplified equally.
            perturbed = _TwistedFactorization(
                diagonal, upper, eigenvalue * (1 + 64 * EPSILON)
            )
            vector = np.random.default_rng(i).standard_normal(len(diagonal))
            for _ in range(4):
                vector = _orthogonalize(
                    basis, perturbed.solve(_orthogonalize(basis, vector))
                )
        vectors[:, i] = vector / np.linalg.norm(vector)
    return vectors


def _orthogonalize(basis: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Normalize ``vector``, then subtract its projection onto an orthonormal ``basis``."""
    vector = vector / np.abs(vector).max()
    vector /= np.linalg.norm(vector)
    for _ in range(2):
        vector -= basis @ (vector @ basis)
    return vector


class _TwistedFactorization:
    """Factorization of ``B.T @ B - shift`` from both ends, meeting at the smallest twist pivot."""

    def __init__(self, diagonal: np.ndarray, upper: np.ndarray, shift: float):
        q = (diagonal**2).tolist()
        e = (upper**2).tolist()
        size = len(diagonal)

        def compute_pivot_and_ratio(entry: float, carry: float) -> tuple[float, float]:
            """Clamp the pivot away from zero, equivalent to a rounding error in the shift."""
            if abs(pivot := entry + carry) < EPSILON * shift:
                pivot = math.copysign(EPSILON * shift, pivot)
                carry = pivot - entry
            return pivot, carry / pivot

        top_carry = [-shift] * size
        bottom_carry = [q[-1] - shift] * size
        top_pivots = np.ones(size)
        bottom_pivots = np.ones(size)
        for row in range(size - 1):
            top_pivots[row], ratio = compute_pivot_and_ratio(q[row], top_carry[row])
            top_carry[row + 1] = e[row] * ratio - shift
        for row in range(size - 1, 0, -1):
            bottom_pivots[row], ratio = compute_pivot_and_ratio(
                e[row - 1], bottom_carry[row]
            )
            bottom_carry[row - 1] = q[row - 1] * ratio - shift

        gamma = np.add(top_carry, bottom_carry) + shift
        self._twist = twist = int(np.abs(gamma).argmin())
        twist_pivot, _ = compute_pivot_and_ratio(0.0, gamma[twist])
        self._pivots = np.r_[
            top_pivots[:twist], twist_pivot, bottom_pivots[twist + 1 :]
        ]
        off_diagonal = diagonal[:-1] * upper
        # Each elimination step subtracts a multiple of one row from the next row toward the twist.
        self._steps = [
            *(
                (row, row + 1, off_diagonal[row] / top_pivots[row])
                for row in range(twist)
            ),
            *(
                (row, row - 1, off_diagonal[row - 1] / bottom_pivots[row])
                for row in range(size - 1, twist, -1)
            ),
        ]

    def null_vector(self) -> np.ndarray:
        """Return the vector that is 1 at the twist index and has zero residual in other rows."""
        return self._outward(
            (np.arange(len(self._pivots)) == self._twist).astype(np.float64)
        )

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        """Solve the shifted linear system for the right-hand side ``rhs``."""
        vector = rhs.copy()
        for outer, inner, multiplier in self._steps:
            vector[inner] -= multiplier * vector[outer]
        return self._outward(vector / self._pivots)

    def _outward(self, vector: np.ndarray) -> np.ndarray:
        for outer, inner, multiplier in reversed(self._steps):
            vector[outer] -= multiplier * vector[inner]
        return vector


def _scale_factor(diagonal: np.ndarray, upper: np.ndarray) -> float:
    """Return a power of two near the largest entry, so scaling is exact and squares stay finite."""
    return math.ldexp(0.5, math.frexp(np.abs(np.r_[diagonal, upper]).max())[1])
