"""Leading eigenpairs of a symmetric matrix that is known only by its products with vectors."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

EPS = np.finfo(float).eps
INNER_STEPS = 4
MAX_ROUNDS = 200
_SPARE = 8


def _outside(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The parts of ``vectors`` orthogonal to the orthonormal ``basis``."""
    for _ in range(2):
        vectors = vectors - basis @ (basis.T @ vectors)
    return vectors


def new_directions(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``vectors`` add to ``basis``; it may have no columns."""
    lengths = np.linalg.norm(vectors, axis=0)
    vectors = _outside(vectors[:, lengths > 0] / lengths[lengths > 0], basis)
    left, size, _ = np.linalg.svd(vectors, full_matrices=False)
    left = _outside(left[:, size > 1e-10], basis)
    return np.linalg.qr(left)[0][:, :len(basis) - basis.shape[1]]


def minres(product: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``product(x) = right``, one system per column, all advanced together."""
    def over(a, b):
        return np.divide(a, b, out=np.zeros_like(a), where=b != 0)

    solution, beta = np.zeros_like(right), np.linalg.norm(right, axis=0)
    before, vector, rest = np.zeros_like(right), over(right, beta + np.zeros_like(right)), beta.copy()
    turn = [np.ones_like(beta), np.zeros_like(beta), np.ones_like(beta), np.zeros_like(beta)]
    way, way_before, beta = np.zeros_like(right), np.zeros_like(right), np.zeros_like(beta)
    for _ in range(steps):
        cos_before, sin_before, cos, sin = turn
        image = product(vector) - beta * before
        alpha = np.sum(vector * image, axis=0)
        image -= alpha * vector
        following = np.linalg.norm(image, axis=0)
        delta = cos * alpha - cos_before * sin * beta
        size = np.hypot(delta, following)
        ahead = over(vector - sin_before * beta * way_before - (sin * alpha + cos_before * cos * beta) * way,
                     size + np.zeros_like(right))
        turn = [cos, sin, over(delta, size), over(following, size)]
        solution += turn[2] * rest * ahead
        rest = -turn[3] * rest
        way_before, way = way, ahead
        before, vector, beta = vector, over(image, following + np.zeros_like(right)), following
    return solution


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], size: int, count: int,
                       seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Jacobi-Davidson for several pairs at once. ``product`` multiplies the ``size`` x
    ``size`` matrix with the columns it is given. Every round takes the best
    approximations within a search space, locks those whose residual is down to
    rounding errors, and adds for each other one the solution of its correction
    equation, projected away from everything found so far.
    """
    count = min(count, size)
    largest = max(4 * count, count + 2 * _SPARE)
    locked, values = np.empty((size, 0)), np.empty(0)
    space = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, min(size, count + _SPARE))))[0]
    image = product(space)
    scale = 0.0
    for _ in range(MAX_ROUNDS):
        inner = space.T @ image
        ritz_values, turn = np.linalg.eigh((inner + inner.T) / 2)
        ritz_values, turn = ritz_values[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        scale = max(scale, abs(ritz_values[0]))
        residual = image - space * ritz_values
        wanted = count - len(values)
        far = np.linalg.norm(residual[:, :wanted], axis=0) > 4 * max(size, 64) * EPS * scale
        done = int(np.argmax(far)) if far.any() else len(far)
        locked, values = np.hstack([locked, space[:, :done]]), np.append(values, ritz_values[:done])
        if len(values) == count:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        space, image, residual = space[:, done:largest], image[:, done:largest], residual[:, done:wanted]
        shifts, known = ritz_values[done:wanted], np.hstack([locked, space[:, :wanted - done]])
        corrections = minres(lambda v: _outside(product(v) - shifts * v, known), -_outside(residual, known), INNER_STEPS)
        added = new_directions(corrections, np.hstack([locked, space]))
        if added.shape[1]:
            space, image = np.hstack([space, added]), np.hstack([image, product(added)])
        else:
            # Nothing is left to search: only rounding errors of earlier rounds can be in the way.
            space = np.linalg.qr(_outside(space, locked))[0]
            image = product(space)
    raise ArithmeticError(f"only {len(values)} of {count} eigenpairs converged in {MAX_ROUNDS} rounds")
